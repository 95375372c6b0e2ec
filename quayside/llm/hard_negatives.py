"""Find hard negatives for contrastive training: rows of another label that score high with an anchor, but safely below its positives.

Candidates are dealt to shards, each with a cover tree over its rows. Every anchor
searches every shard for the windows of scores that its positives allow.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.cover_tree import CoverTree
from quayside.llm.tables import saved

POSITIVES = 5
NEGATIVES = 3
#: A negative's score, in percent of the positive's.
LEAST_PERCENT = 50
MOST_PERCENT = 95
#: Components are compared as whole numbers, floor(SCALE * x), so that scores are exact (below 2**53) and the same on every machine.
SCALE = 256
#: Candidates in a tree, anchors that search it in one task, and those that search it together.
SHARD = 1 << 14
BLOCK = 1 << 13
TOGETHER = 512


def _matrix(table: pa.Table, size: int) -> np.ndarray:
    return np.floor(table.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE).reshape(-1, size)


def _results(*columns) -> pa.Table:
    names = ("anchor", "positive", "positive_score", "found", "score")
    return pa.table({name: pa.array(column, pa.int64()) for name, column in zip(names, columns or [[]] * len(names))})


def _found(anchors: pa.Table, candidates: pa.Table, lows: np.ndarray, highs: np.ndarray, count: int, column: str) -> tuple[np.ndarray, ...]:
    """Anchor, window, id and score of the first ``count`` candidates in each window that differ from the anchor in ``column``."""
    size = len(candidates.column("vector")[0])
    tree, queries, ids = CoverTree(_matrix(candidates, size)), _matrix(anchors, size), candidates.column("vec").to_numpy()
    own, values = (np.array(table.column(column).to_pylist()) for table in (anchors, candidates))
    parts = []
    for begin in range(0, len(queries), TOGETHER):
        some = slice(begin, begin + TOGETHER)
        slots, scores, places = tree.search_all(queries[some], lows[some], highs[some], count, own[some], values, ids)
        parts.append((begin + slots // lows.shape[1], slots % lows.shape[1], ids[places], scores.astype(np.int64)))
    return tuple(np.concatenate(part) for part in zip(*parts))


def _positives(count: int):
    def run(anchors: pa.Table, candidates: pa.Table) -> pa.Table:
        if not len(anchors) or not len(candidates):
            return _results()
        everything = np.full((len(anchors), 1), np.inf)
        anchor, _, found, scores = _found(anchors, candidates, -everything, everything, count, "vec")
        nothing = pa.nulls(len(anchor), pa.int64())
        return _results(anchors.column("vec").to_numpy()[anchor], nothing, nothing, found, scores)

    return run


def _negatives(count: int, least: int, most: int):
    def run(anchors: pa.Table, candidates: pa.Table) -> pa.Table:
        if not len(anchors) or not len(candidates):
            return _results()
        positives = anchors.column("positives").to_pylist()
        # An anchor with fewer positives than others has empty windows for the rest.
        shape = len(anchors), max(map(len, positives))
        ids, bars, lows, highs = np.zeros(shape, np.int64), np.zeros(shape, np.int64), np.full(shape, np.inf), np.full(shape, -np.inf)
        for n, row in enumerate(positives):
            ids[n, : len(row)], bars[n, : len(row)] = [p["vec"] for p in row], [p["score"] for p in row]
            lows[n, : len(row)], highs[n, : len(row)] = -(-bars[n, : len(row)] * least // 100), bars[n, : len(row)] * most // 100
        anchor, window, found, scores = _found(anchors, candidates, lows, highs, count, "label")
        return _results(anchors.column("vec").to_numpy()[anchor], ids[anchor, window], bars[anchor, window], found, scores)

    return run


def _search(anchors: DataFrame, candidates: DataFrame, within: list[str], find) -> DataFrame:
    """Let every anchor search all shards of the candidates that share the columns ``within``; large sets of anchors are dealt to blocks."""
    counts = candidates.groupBy(*within).agg(F.ceil(F.count("*") / SHARD).cast("int").alias("shards"))
    counts = counts.join(anchors.groupBy(*within).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")), within)
    every = {name: F.explode(F.sequence(F.lit(0), F.col(name + "s") - 1)) for name in ("shard", "block")}
    own = {name: F.pmod(F.xxhash64("vec"), F.col(name + "s")).cast("int") for name in ("shard", "block")}
    asking = anchors.join(counts, within).withColumn("block", own["block"]).withColumn("shard", every["shard"]).drop("shards", "blocks")
    asked = candidates.join(counts, within).withColumn("shard", own["shard"]).withColumn("block", every["block"]).drop("shards", "blocks")
    asked = asked.select(*(F.col(c).alias(c) for c in asked.columns))  # columns of their own: both sides stem from one table
    keys = [*within, "shard", "block"]
    return asking.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(find, "anchor long, positive long, positive_score long, found long, score long")


def hard_negatives(
    vectors: DataFrame,
    anchors: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    least_percent: int = LEAST_PERCENT,
    most_percent: int = MOST_PERCENT,
) -> DataFrame:
    """``anchor``, ``positive``, ``rank``, ``negative``, ``positive_score`` and ``negative_score`` for the rows that ``anchors`` holds for.

    An anchor's positives are the rows of its label with the highest inner products
    (ties: smallest id). For each, the negatives are the highest-scoring rows of
    other labels with ``least_percent`` to ``most_percent`` of the positive's score;
    a positive without any has no row. Rows without an id or label, and vectors
    that are null, empty or hold null or non-finite numbers, take no part; vectors
    of different lengths are never compared. Rows with one id count as one: the
    smallest label, then vector. An anchor is never its own positive.
    """
    usable = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & (F.size(vector_col) > 0)
    rows = vectors.where(usable).select(F.col(id_col).cast("long").alias("vec"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"), anchors.alias("asks"))
    one = rows.dropna(subset=["vec", "label"]).groupBy("vec").agg(F.min(F.struct("label", "vector", "asks")).alias("row"))
    candidates = saved(one.select("vec", "row.*", F.size("row.vector").alias("length")))
    asking, candidates = candidates.where("asks").drop("asks"), candidates.drop("asks")
    near = _search(asking, candidates, ["label", "length"], _positives(positives))
    first = near.groupBy("anchor").agg(F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("below"), F.col("found").alias("vec"), "score"))), 1, positives).alias("positives"))
    asking = asking.join(first, asking["vec"] == first["anchor"]).drop("anchor")
    far = _search(asking, candidates, ["length"], _negatives(negatives, least_percent, most_percent))
    best = far.groupBy("anchor", "positive", "positive_score").agg(F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("below"), F.col("found").alias("vec"), "score"))), 1, negatives).alias("negatives"))
    ranked = best.select("anchor", "positive", "positive_score", F.posexplode("negatives").alias("place", "row"))
    return ranked.select("anchor", "positive", (F.col("place") + 1).alias("rank"), F.col("row.vec").alias("negative"), "positive_score", F.col("row.score").alias("negative_score"))
