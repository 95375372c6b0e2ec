"""Connected components of links between rows, entirely on the executors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.tables import saved


def _pairs(links: DataFrame) -> DataFrame:
    return links.where("node != root").distinct()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first())


def components(links: DataFrame) -> DataFrame:
    """For links ``a``, ``b`` (longs): each linked ``node`` with the smallest node it can reach as ``root``.

    Every round hangs all greater neighbours of a node on its smallest
    neighbour, then the smaller ones too, until only stars are left. That takes
    about the logarithm of the longest path in rounds. Rounds are saved, so a
    lost executor repeats one round at most; only counts reach Spark's driver.
    """
    stars = saved(_pairs(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))))
    before, now = None, _state(stars)
    while before != now:
        near = stars.unionAll(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = near.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("least"))
        greater = near.where("root > node").join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        least = greater.groupBy("node").agg(F.min("root").alias("least"))
        smaller = greater.join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        stars = saved(_pairs(smaller.unionAll(least.select("node", F.col("least").alias("root")))))
        before, now = now, _state(stars)
    return stars
