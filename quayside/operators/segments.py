"""Segments of customers with similar measures."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# k-means ends in a local optimum; the best of this many starts is kept.
STARTS = 4


def segments(rows: DataFrame, measures: list[str], k: int = 5) -> DataFrame:
    """Add ``segment``, 1 to ``k``, to rows with non-NULL ``measures``, numbered by the mean of the first measure.

    Each measure is divided by its standard deviation, so all weigh the same. The
    fit runs over the distinct measures, weighted by their rows, and rows with equal
    measures share a segment. With ``k`` or fewer distinct ones, each is a segment.
    """
    points = rows.groupBy(*measures).agg(F.count(F.lit(1)).cast("double").alias("_weight")).persist()
    if len(points.take(k + 1)) <= k:
        placed = points.withColumn("segment", F.row_number().over(Window.orderBy(*measures)))
        return rows.join(placed.drop("_weight"), measures)
    spread = rows.agg(*[F.stddev_pop(m).alias(m) for m in measures]).first()
    scaled = points.select("*", *[(F.col(m) / F.lit(spread[m] or 1.0)).alias(f"_{m}") for m in measures])
    vectors = VectorAssembler(inputCols=[f"_{m}" for m in measures], outputCol="_point").transform(scaled).persist()
    fits = [KMeans(k=k, seed=seed, maxIter=50, tol=1e-3, featuresCol="_point", weightCol="_weight", predictionCol="_cluster").fit(vectors)
            for seed in range(STARTS)]
    best = min(fits, key=lambda fit: fit.summary.trainingCost)
    clusters = best.transform(vectors)
    means = clusters.groupBy("_cluster").agg(*[(F.sum(F.col(m) * F.col("_weight")) / F.sum("_weight")).alias(m) for m in measures])
    numbers = means.select("_cluster", F.row_number().over(Window.orderBy(*measures)).alias("segment"))
    return rows.join(clusters.join(F.broadcast(numbers), "_cluster").select(*measures, "segment"), measures)
