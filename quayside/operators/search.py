"""Batch retrieval: postings, BM25 ranking, top-k hits and the search log.

A table of queries goes in and a table of ranked hits comes out. The
postings table is the inverted index: ``(doc_id, term, tf, dl)``. Queries
join it on ``term``: the postings are broadcast only when their counted row
count is under ``BROADCAST_POSTINGS_ROWS``, otherwise both sides shuffle on
``term`` and adaptive execution splits hot terms. Partial scores sum per
``(query, doc)``, and a ``row_number`` filter becomes a per-group limit that
runs before and after the shuffle.
"""

from __future__ import annotations

import datetime as dt
import heapq
import math
from collections import Counter, deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.analysis import Analyzer
from ..session import stored
from .search_index import index_entries
from .top_hits import match_counts, top_hits

K1 = 1.2
B = 0.75
# A frequent-items summary of n items misses a count by at most this share of all rows, divided by n.
SUMMARY_ERROR = 3.5
ANSWER = pa.schema({"request_id": pa.string(), "at": pa.int64(), "user_name": pa.string(), "rank": pa.int32(), "name": pa.string(), "hits": pa.int64()})
# Postings rows (about 50 bytes each) up to which the index is shipped whole to every task.
BROADCAST_POSTINGS_ROWS = 2_000_000


def current_documents(docs: DataFrame, id_col: str = "doc_id", order: tuple[str, ...] = ("bulk_file", "line_no")) -> DataFrame:
    """Per id the document with the greatest ``order``: a later bulk line replaces an earlier one."""
    cols = [c for c in docs.columns if c != id_col]
    return (
        docs.groupBy(id_col)
        .agg(F.max_by(F.struct(*cols), F.struct(*order)).alias("d"))
        .select(id_col, "d.*")
    )


def analyzed_positions(df: DataFrame, text_col: str, analyzer: Analyzer, id_col: str = "doc_id") -> DataFrame:
    """``id, positions`` (terms per position after replacement) for rows with non-NULL text."""
    return analyzer.analyze(df.filter(F.col(text_col).isNotNull()).select(id_col, text_col), text_col).select(id_col, "positions")


def build_postings(docs: DataFrame, text_col: str, analyzer: Analyzer, id_col: str = "doc_id") -> tuple[DataFrame, DataFrame]:
    """Term frequencies and lengths: (postings ``doc_id, term, tf, dl``; doc lengths ``doc_id, dl, terms``).

    ``dl`` counts positions after replacement; equivalent members added at a
    position do not lengthen the document.
    """
    pos = analyzed_positions(docs, text_col, analyzer, id_col).withColumn("dl", F.size("positions").cast("bigint"))
    # Distinct terms per document: the number of postings rows it yields.
    lengths = pos.select(id_col, "dl", F.size(F.array_distinct(F.flatten(
        F.transform("positions", analyzer.expand)))).cast("bigint").alias("terms"))
    terms = pos.select(id_col, "dl", F.explode("positions").alias("p")).select(
        id_col, "dl", F.explode(F.array_distinct(analyzer.expand(F.col("p")))).alias("term"))
    postings = terms.groupBy(id_col, "term").agg(F.count(F.lit(1)).alias("tf"), F.first("dl").alias("dl"))
    return postings.select(id_col, "term", F.col("tf").cast("bigint").alias("tf"), "dl"), lengths


def corpus_stats(lengths: DataFrame) -> tuple[int, float, int]:
    """Document count, mean length and postings row count: three scalars, collected."""
    row = lengths.agg(F.count(F.lit(1)).alias("n"), F.avg("dl").alias("avgdl"), F.sum("terms").alias("postings")).first()
    return int(row["n"] or 0), float(row["avgdl"] or 0.0), int(row["postings"] or 0)


def query_terms(queries: DataFrame, analyzer: Analyzer, query_col: str = "query") -> DataFrame:
    """Distinct analysed terms per query: ``query, term``."""
    pos = analyzer.analyze(queries.select(query_col), query_col)
    return pos.select(query_col, F.explode("positions").alias("p")).select(
        query_col, F.explode(analyzer.expand(F.col("p"))).alias("term")).distinct()


def bm25(tf: Column, dl: Column, df_: Column, n: int, avgdl: float) -> Column:
    idf = F.log(F.lit(1.0) + (F.lit(float(n)) - df_ + 0.5) / (df_ + 0.5))
    norm = F.lit(K1) * (F.lit(1 - B) + F.lit(B) * dl / F.lit(avgdl if avgdl > 0 else 1.0))
    return idf * tf * F.lit(K1 + 1) / (tf + norm)


def score(qterms: DataFrame, postings: DataFrame, n: int, avgdl: float, id_col: str = "doc_id",
          query_col: str = "query", extra_keys: tuple[str, ...] = (), postings_rows: int | None = None) -> DataFrame:
    """Summed BM25 per (query, doc) over distinct query terms; ``extra_keys`` keeps e.g. a field apart.

    ``postings_rows`` is the counted size of ``postings``. Under
    ``BROADCAST_POSTINGS_ROWS`` the postings are broadcast and the query terms
    are hashed by query into a fixed number of partitions (adaptive execution
    would merge such a small input into one task): the (query, doc) pairs, their
    sum and the per-query top-k then run spread out with no further shuffle.
    Above it, or when unknown, the join shuffles both sides on ``term``.
    """
    keys = ["term", *extra_keys]
    dfs = postings.groupBy(*keys).agg(F.count(F.lit(1)).alias("df"))
    if postings_rows is not None and postings_rows <= BROADCAST_POSTINGS_ROWS:
        parts = int(qterms.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        hits = qterms.repartition(parts, query_col).join(F.broadcast(postings), "term").join(F.broadcast(dfs), keys)
    else:
        hits = qterms.join(postings, "term").join(dfs, keys)
    return hits.groupBy(query_col, id_col, *extra_keys).agg(
        F.sum(bm25(F.col("tf"), F.col("dl"), F.col("df"), n, avgdl)).alias("score"))


def top_k(scored: DataFrame, k: int, query_col: str = "query", id_col: str = "doc_id") -> DataFrame:
    """Ranks 1..k per query by score (rounded to 6 decimals) descending, ties by id.

    k = 1 is a plain aggregation (combined map-side); larger k is a ranked
    window whose limit Spark applies per group before and after the shuffle.
    """
    rounded = scored.withColumn("score", F.round("score", 6))
    if k == 1:
        best = rounded.groupBy(query_col).agg(F.min_by(F.struct(F.col(id_col), F.col("score")),
                                                       F.struct(-F.col("score"), F.col(id_col))).alias("b"))
        return best.select(query_col, F.col("b")[id_col].alias(id_col), F.col("b.score").alias("score"), F.lit(1).alias("rank"))
    w = Window.partitionBy(query_col).orderBy(F.col("score").desc(), F.col(id_col).asc())
    return rounded.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)


def asked_entries(texts: DataFrame, query_terms: DataFrame) -> DataFrame:
    """Index rows ``doc_id, terms, dl`` of ``doc_id, toks``, with only those terms that a query asks for."""
    held = texts.select("doc_id", F.explode("toks").alias("term")).join(query_terms.select("term").distinct(), "term", "left_semi")
    counted = held.groupBy("doc_id", "term").agg(F.count(F.lit(1)).alias("tf")).groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("term", "tf"))).alias("terms"))
    return texts.select("doc_id", F.size("toks").cast("long").alias("dl")).join(counted, "doc_id", "left").select(
        "doc_id", F.coalesce("terms", F.expr("cast(array() as array<struct<term: string, tf: bigint>>)")).alias("terms"), "dl")


def search_text(q: Column) -> Column:
    """Text of a ``text/user`` query: everything before the last slash (all of ``q`` without one)."""
    return F.when(q.contains("/"), F.regexp_extract(q, r"(?s)^(.*)/[^/]*\z", 1)).otherwise(q)


def search_user(q: Column) -> Column:
    return F.when(q.contains("/"), F.regexp_extract(q, r"/([^/]*)\z", 1))


def rank_products(queries: DataFrame, docs: DataFrame, analyzer: Analyzer, k: int, index: DataFrame | None = None) -> DataFrame:
    """Top-k current products per distinct query text: ``query, rank, doc_id, name, prd_no, score``.

    ``index`` has the rows of the stored search index; without it the products are analysed anew.
    """
    qs = queries.filter(F.col("query").isNotNull() & (F.col("query") != "")).select("query").distinct()
    ranked = top_hits(query_terms(qs, analyzer), index_entries(docs, "name", analyzer) if index is None else index, k)
    return ranked.join(docs.select("doc_id", "name", "prd_no"), "doc_id").select(
        "query", F.col("rank").cast("int").alias("rank"), "doc_id", "name", "prd_no", "score")


def search_requests(requests: DataFrame, action: str = "search") -> DataFrame:
    """One row per request id of ``action`` (retries are exact copies): word and user split at the last slash."""
    return (
        requests.filter(F.col("action") == action)
        .dropDuplicates(["request_id"])
        .select("request_id", "ts", search_user(F.col("q")).alias("user_name"), search_text(F.col("q")).alias("search_word"))
    )


def search_log(requests: DataFrame, docs: DataFrame, analyzer: Analyzer, ranked: DataFrame | None = None, index: DataFrame | None = None) -> DataFrame:
    """Each search request with its top hit's name and product number (NULL on a miss).

    ``ranked`` may supply hits already ranked for these texts (rank 1 is used).
    """
    reqs = search_requests(requests)
    if ranked is None:
        ranked = rank_products(reqs.select(F.col("search_word").alias("query")), docs, analyzer, 1, index)
    top = ranked.filter(F.col("rank") == 1)
    return reqs.join(top.select(F.col("query").alias("search_word"), "name", "prd_no"), "search_word", "left").select(
        "request_id", "ts", "user_name", "search_word", "name", "prd_no")


def recent_top_items(log: DataFrame, as_of, lookback_hours: float = 3, k: int = 10) -> DataFrame:
    """Per user the k names found most often in ``[as_of - lookback, as_of)``."""
    start = as_of - dt.timedelta(hours=lookback_hours)
    recent = log.filter((F.col("ts") >= F.lit(start)) & (F.col("ts") < F.lit(as_of))
                        & F.col("user_name").isNotNull() & F.col("name").isNotNull())
    counts = recent.groupBy("user_name", "name").agg(F.count(F.lit(1)).alias("hits"))
    w = Window.partitionBy("user_name").orderBy(F.col("hits").desc(), F.col("name").asc())
    return counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k).select(
        "user_name", F.col("rank").cast("int").alias("rank"), "name", "hits")


def _running_top(span: int, k: int):
    """Answers requests from rows in order of user, period and time (``at``): counts names over the last ``span`` while the rows pass by."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, recent, hits = None, deque(), Counter()
        for batch in batches:
            answers = []
            for user, period, at, name, n, request in zip(*(column.to_pylist() for column in batch.columns)):
                if group != (user, period):
                    group, recent, hits = (user, period), deque(), Counter()
                while recent and recent[0][0] < at - span:
                    _, old, less = recent.popleft()
                    hits[old] -= less
                    if not hits[old]:
                        del hits[old]
                if n is not None:
                    recent.append((at, name, n))
                    hits[name] += n
                else:
                    best = heapq.nsmallest(k, hits.items(), key=lambda hit: (-hit[1], hit[0]))
                    answers += [(request, at, user, rank, *hit) for rank, hit in enumerate(best, 1)]
            columns = zip(*answers) if answers else [[]] * len(ANSWER)
            yield pa.record_batch([pa.array(values, kind) for values, kind in zip(columns, ANSWER.types)], schema=ANSWER)

    return run


def rank_list(requests: DataFrame, log: DataFrame, lookback_hours: int = 3, k: int = 10, timed: bool = False) -> DataFrame:
    """Per rank-list request at time t: the user's k most found names in ``[t - lookback, t)``.

    Finds and requests of a user are read together in order of time, one period of
    ``lookback_hours`` after the other, so that no request is joined with the names found before it.
    ``timed`` answers also have the ``ts`` of their request.
    """
    span = lookback_hours * 3_600_000_000
    keys = ["user_name", "period"]

    def period(at: str) -> Column:
        return F.floor(F.col(at) / span)

    asked = (
        requests.filter((F.col("action") == "rank-list") & F.col("q").isNotNull())
        .dropDuplicates(["request_id"])
        .select("request_id", F.col("q").alias("user_name"), F.unix_micros("ts").alias("at"))
        .withColumn("period", period("at"))
    )
    found = log.filter(F.col("user_name").isNotNull() & F.col("name").isNotNull()).groupBy(
        "user_name", "name", F.unix_micros("ts").alias("at")).agg(F.count("*").alias("n"))
    # The lookback reaches into the request's own period and the one before.
    lately = found.withColumn("period", F.explode(F.array(period("at"), period("at") + 1))).join(asked.select(*keys).distinct(), keys, "left_semi")
    rows = lately.unionByName(asked, allowMissingColumns=True).select(*keys, "at", "name", "n", "request_id")
    # At equal times a request comes first: it counts what was found before.
    in_order = rows.repartition(*keys).sortWithinPartitions(*keys, "at", F.asc_nulls_first("n"))
    answers = in_order.mapInArrow(_running_top(span, k), "request_id string, at long, user_name string, rank int, name string, hits long")
    columns = ["request_id", "user_name", "rank", "name", "hits"]
    return answers.select(*columns, *([F.timestamp_micros("at").alias("ts")] if timed else []))


def terms_count(log: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent exact search words: ``rank, search_word, docs``."""
    counts = log.filter(F.col("search_word").isNotNull()).groupBy("search_word").agg(F.count(F.lit(1)).alias("docs"))
    w = Window.orderBy(F.col("docs").desc(), F.col("search_word").asc())
    top = counts.orderBy(F.col("docs").desc(), F.col("search_word").asc()).limit(k)
    return top.withColumn("rank", F.row_number().over(w).cast("int")).select("rank", "search_word", "docs")


def terms_count_approx(log: DataFrame, k: int = 10, error: float = 0.005) -> DataFrame:
    """As :func:`terms_count`, without a count for each distinct word.

    Each task keeps a frequent-items summary of fixed size; merged, it holds every
    word with more than ``error`` of all rows. Only the words in it are then counted, exactly.
    So a reported count is right, and a word that is missing has at most ``error`` of all rows.
    """
    size = math.ceil(SUMMARY_ERROR / error)
    summary = log.filter(F.col("search_word").isNotNull()).agg(F.expr(f"approx_top_k(search_word, {size}, {size})").alias("items"))
    likely = summary.select(F.explode("items.item").alias("search_word"))
    return terms_count(log.join(F.broadcast(likely), "search_word", "left_semi"), k)


def misses(log: DataFrame) -> DataFrame:
    m = log.filter(F.col("name").isNull() & F.col("search_word").isNotNull() & (F.col("search_word") != ""))
    return m.groupBy("search_word").agg(
        F.count(F.lit(1)).alias("misses"),
        F.count_distinct("user_name").alias("users"),
        F.max("ts").alias("last_ts"),
    )


def term_doc_count(postings: DataFrame) -> DataFrame:
    return postings.groupBy("term").agg(F.count_distinct("doc_id").alias("docs"))


def hits_per_query(queries: DataFrame, docs: DataFrame, analyzer: Analyzer) -> DataFrame:
    """Per distinct query text with a hit: ``hits``, the documents holding any of its terms, and ``top``, the id ranked first."""
    entries, terms = stored(index_entries(docs, "name", analyzer)), stored(query_terms(queries.select("query").distinct(), analyzer))
    return match_counts(terms, entries).join(top_hits(terms, entries, 1).select("query", F.col("doc_id").alias("top")), "query")


def synonym_impact(requests: DataFrame, docs: DataFrame, analyzer: Analyzer) -> DataFrame:
    """Hits and top product of each search text with the synonym rules and without any; dictionary words stay."""
    texts = stored(search_requests(requests).filter(F.col("search_word") != "").groupBy(F.col("search_word").alias("query")).agg(
        F.count(F.lit(1)).alias("searches")))
    ruled = hits_per_query(texts, docs, analyzer).select("query", F.col("hits").alias("hits_with"), F.col("top").alias("top_with"))
    plain = hits_per_query(texts, docs, Analyzer(words=analyzer.words)).select(
        "query", F.col("hits").alias("hits_without"), F.col("top").alias("top_without"))
    return texts.join(ruled, "query", "left").join(plain, "query", "left").fillna(0, ["hits_with", "hits_without"]).select(
        "query", "searches", "hits_with", "hits_without", "top_with", "top_without",
        (~F.col("top_with").eqNullSafe(F.col("top_without"))).alias("changed"))


def click_through(log: DataFrame, requests: DataFrame, answers: DataFrame) -> DataFrame:
    """Per search word, the share of logged searches whose product a later rank-list answer shows the same user.

    Answers list names, so a product is shown when the log has it under a listed
    name. Only the last time that a user was shown a product matters. The times of
    answers without a ``ts`` are looked up in ``requests``.
    """
    if "ts" not in answers.columns:
        answers = answers.join(requests.dropDuplicates(["request_id"]).select("request_id", "ts"), "request_id")
    listed = answers.groupBy("user_name", "name").agg(F.max("ts").alias("last"))
    products = log.filter(F.col("name").isNotNull() & F.col("prd_no").isNotNull()).select("name", "prd_no").distinct()
    shown = listed.join(products, "name").groupBy("user_name", "prd_no").agg(F.max("last").alias("last"))
    searches = log.filter(F.col("search_word") != "").join(shown, ["user_name", "prd_no"], "left")
    return searches.groupBy("search_word").agg(
        F.count(F.lit(1)).alias("searches"), F.count_if(F.col("ts") < F.col("last")).alias("shown")).withColumn(
        "share", F.col("shown") / F.col("searches"))
