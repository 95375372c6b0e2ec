"""Find collocations: phrases whose words occur together far more often than their parts would by chance.

Each shard of texts is indexed by itself and lists its phrases with counts; Spark
sums them over all shards. Only phrases that are frequent in the whole corpus are
scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.arrays import LOWER, slices, words
from quayside.llm.tables import saved
from quayside.llm.word_index import phrase_counts

LONGEST = 3
LEAST = 10
#: A phrase is dropped if a longer one that contains it has at least this share of its count, in percent.
COVERED_PERCENT = 50
BEST = 2000
UNKNOWN_LANG = "und"
SCORE_UNIT = 1_000_000
#: Bytes of text, and words, in an index; and rows sent on at once.
SHARD_BYTES = 12 << 20
SHARD = 1 << 21
ROWS = 1 << 17
#: Parts in which a language's phrases are ranked before the final ranking.
PARTS = 64

BREAKS = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
INSIDE = ~(BREAKS | np.isin(np.arange(256), list(b" \t")))


def word_ids(column: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Ids from 1 of the lower-cased words of all texts, with a zero wherever a phrase must end; and the words."""
    found = words(column, INSIDE)
    member = INSIDE[found.data]
    ends = np.append(0, np.cumsum(found.ends - found.starts))
    spelled = pa.LargeStringArray.from_buffers(len(found), pa.py_buffer(ends), pa.py_buffer(LOWER[found.data[member]])).dictionary_encode()
    marks = np.searchsorted(np.flatnonzero(BREAKS[found.data]), found.starts)
    parted = np.append(False, (np.diff(marks) > 0) | (np.diff(found.rows) > 0))[: len(found)]
    ids = np.zeros(len(found) + int(parted.sum()), np.int64)
    ids[np.arange(len(found)) + np.cumsum(parted)] = spelled.indices.to_numpy() + 1
    return ids, spelled.dictionary


def _spelled(phrases: np.ndarray, spelling: pa.Array) -> pa.Array:
    """Phrases of word ids as text; a break is an empty word."""
    columns = [pc.fill_null(spelling.take(pa.array(column - 1, mask=column == 0)), "") for column in phrases.T]
    return pc.binary_join_element_wise(*columns, pa.scalar(" ", pa.large_string())).cast(pa.string())


def _shard_counts(longest: int):
    """The longest phrases as ``phrase`` and ``last`` word (empty where the text breaks), the others but the second longest as ``phrase`` alone.

    The second longest ones are sums over their last words, so they need no rows.
    """

    def rows(lang: str, phrases: pa.Array, last: pa.Array | None, counts: np.ndarray) -> pa.RecordBatch:
        langs = pa.DictionaryArray.from_arrays(np.zeros(len(counts), np.int8), [lang]).cast(pa.string())
        return pa.record_batch([langs, phrases, pa.nulls(len(counts), pa.string()) if last is None else last, pa.array(counts, pa.int64())], ["lang", "phrase", "last", "count"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch.column("lang").unique().to_pylist():
                for part in slices(batch.filter(pc.equal(batch.column("lang"), lang)), limit=SHARD_BYTES):
                    ids, spelling = word_ids(part.column("text"))
                    yield rows(lang, pa.array([""]), None, np.array([np.count_nonzero(ids)]))
                    for start in range(0, len(ids), SHARD):
                        *shorter, (phrases, counts) = phrase_counts(ids[start : start + SHARD + longest - 1], SHARD, longest)
                        for begin in range(0, len(counts), ROWS):
                            some = phrases[begin : begin + ROWS]
                            yield rows(lang, _spelled(some[:, :-1], spelling), _spelled(some[:, -1:], spelling), counts[begin : begin + ROWS])
                        for phrases, counts in shorter[:-1]:
                            yield rows(lang, _spelled(phrases, spelling), None, counts)

    return run


def frequent_phrases(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", longest: int = LONGEST, least: int = LEAST) -> DataFrame:
    """``lang``, ``phrase`` and ``count`` of all phrases of up to ``longest`` words (2 or more) that occur ``least`` times or more.

    The empty phrase has the number of all words of the language.
    """
    rows = docs.select(F.coalesce(F.col(lang_col), F.lit(UNKNOWN_LANG)).alias("lang"), F.col(text_col).alias("text")).where("text <> ''")
    counts = rows.mapInArrow(_shard_counts(longest), "lang string, phrase string, last string, count long")
    dealt = counts.repartition("lang", "phrase")  # a shard's counts are sums already, so they are dealt as they are
    # Both sums use all columns and filter afterwards: only then does Spark deal the rows out once for the two.
    sums = [F.sum("count").alias("count"), F.sum(F.length("last")).alias("letters")]
    full = dealt.groupBy("lang", "phrase", "last").agg(*sums).where((F.col("count") >= least) & (F.col("letters") > 0))
    shorter = dealt.groupBy("lang", "phrase").agg(*sums).where(((F.col("count") >= least) | (F.col("phrase") == "")) & (F.coalesce("letters", F.lit(0)) >= 0))
    shorter = shorter.drop("letters")
    return shorter.unionByName(full.select("lang", F.concat_ws(" ", "phrase", "last").alias("phrase"), "count"))


def _joined(words: F.Column, start, length) -> F.Column:
    return F.array_join(F.slice(words, start, length), " ")


def collocations(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    longest: int = LONGEST,
    least: int = LEAST,
    covered_percent: int = COVERED_PERCENT,
    best: int = BEST,
) -> DataFrame:
    """The ``best`` phrases of each ``lang`` by ``score``: ``rank``, ``phrase``, its count ``a``, those of its parts ``l`` and ``r``, and the language's words ``n``.

    Words are lower-cased in A-Z; phrases never span a punctuation mark or a line end. The score is a * a / (l * r)
    in millionths, for the cut into two parts with the lowest one. A phrase that occurs mostly inside a longer frequent
    one is left out. Texts that are null or empty count nothing, rows without a language share one of their own
    (``und``), repeated rows count each time, and equal scores go by count, then by the phrase's bytes.
    """
    counts = saved(frequent_phrases(docs, text_col, lang_col, longest, least))
    candidates = counts.withColumn("words", F.split("phrase", " ")).withColumn("length", F.size("words")).where("length > 1")
    cuts = candidates.select("lang", "phrase", F.col("count").alias("a"), "words", F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", _joined(F.col("words"), 1, F.col("k")).alias("first"), _joined(F.col("words"), F.col("k") + 1, F.size("words")).alias("rest"))
    left, right = (counts.select("lang", F.col("phrase").alias(part), F.col("count").alias(name)) for part, name in (("first", "l"), ("rest", "r")))
    big = {c: F.col(c).cast("decimal(19,0)") for c in "alr"}  # products pass 64 bits
    scores = cuts.join(left, ["lang", "first"]).join(right, ["lang", "rest"]).withColumns({"over": F.lit(SCORE_UNIT).cast("decimal(7,0)") * big["a"] * big["a"], "under": big["l"] * big["r"]})
    lowest = scores.groupBy("lang", "phrase", "a").agg(F.min(F.struct(F.expr("over div under").alias("score"), "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")

    inner = candidates.where("length > 2").withColumn("size", F.explode(F.sequence(F.lit(2), F.col("length") - 1)))
    inner = inner.withColumn("start", F.explode(F.sequence(F.lit(1), F.col("length") - F.col("size") + 1)))
    inner = inner.select("lang", _joined(F.col("words"), F.col("start"), F.col("size")).alias("phrase"), "count").groupBy("lang", "phrase").agg(F.max("count").alias("longer"))
    kept = lowest.join(inner, ["lang", "phrase"], "left").where(~F.coalesce(100 * F.col("longer") >= covered_percent * F.col("a"), F.lit(False)))

    order = [F.desc("score"), F.desc("a"), "phrase"]
    part = F.pmod(F.xxhash64("phrase"), F.lit(PARTS))
    first = kept.withColumn("place", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).where(F.col("place") <= best)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= best)
    totals = counts.where("phrase = ''").select("lang", F.col("count").alias("n"))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
