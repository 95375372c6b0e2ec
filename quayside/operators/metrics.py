"""Dashboard rollups of search-domain metric samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The statistic each dashboard metric is reduced with over a period.
METRIC_STATS = {
    "ClusterStatus.green": "sum",
    "ClusterStatus.yellow": "sum",
    "ClusterStatus.red": "sum",
    "FreeStorageSpace": "sum",
    "ClusterIndexWritesBlocked": "max",
    "Nodes": "max",
    "AutomatedSnapshotFailure": "max",
    "CPUUtilization": "max",
    "KibanaHealthyNodes": "avg",
    "SearchableDocuments": "avg",
}

SERIES = ["namespace", "domain", "account", "metric"]
KEYS = ["period_start", *SERIES]


def stat_of(metric):
    expr = None
    for m, s in METRIC_STATS.items():
        expr = (F.when(metric == m, F.lit(s)) if expr is None else expr.when(metric == m, F.lit(s)))
    return expr


def with_period(samples: DataFrame, period: str = "5 minutes") -> DataFrame:
    return samples.filter(F.col("metric").isin(list(METRIC_STATS))).withColumn(
        "period_start", F.window("ts", period).getField("start"))


def partial_periods(samples: DataFrame) -> DataFrame:
    """Per period and series the sum, count and maximum of the non-NULL values: what any of the statistics needs."""
    return samples.groupBy(*KEYS).agg(F.sum("value").alias("total"), F.count("value").alias("samples"), F.max("value").alias("highest"))


def merge_periods(partials: DataFrame) -> DataFrame:
    """Per period and series the metric's fixed statistic, from the partial values of disjoint sets of samples."""
    merged = partials.groupBy(*KEYS).agg(F.sum("total").alias("total"), F.sum("samples").alias("samples"), F.max("highest").alias("highest"))
    stat = stat_of(F.col("metric"))
    value = F.when(stat == "sum", F.col("total")).when(stat == "max", F.col("highest")).otherwise(F.try_divide("total", "samples"))
    return merged.select(*KEYS, stat.alias("stat"), value.cast("double").alias("value"))


def reduce_periods(samples: DataFrame) -> DataFrame:
    """Per period and series, the metric's fixed statistic over non-NULL values."""
    agg = samples.groupBy(*KEYS).agg(
        F.sum("value").alias("s"), F.max("value").alias("mx"), F.avg("value").alias("a"))
    stat = stat_of(F.col("metric"))
    value = F.when(stat == "sum", F.col("s")).when(stat == "max", F.col("mx")).otherwise(F.col("a"))
    return agg.select(*KEYS, stat.alias("stat"), value.cast("double").alias("value"))


def metric_rollup(samples: DataFrame, period: str = "5 minutes") -> DataFrame:
    """Five-minute dashboard values; exact repeated samples count once.

    The samples are hash-partitioned once by (period, series): that one
    shuffle serves both the de-duplication and the period aggregation.
    """
    periodic = with_period(samples, period).repartition(*KEYS)
    unique = periodic.dropDuplicates(["ts", "value", *KEYS])
    return reduce_periods(unique)


# Metrics that are above zero while a domain is in trouble.
ALARMS = ["ClusterStatus.red", "ClusterIndexWritesBlocked", "AutomatedSnapshotFailure"]


def incidents(periods: DataFrame) -> DataFrame:
    """Longest runs of failing periods per series, from dashboard values of the alarm metrics.

    A period fails when its value is not 0. Periods without a value neither end
    nor lengthen a run. Each healthy period opens a group with the failing
    ones behind it, so the next group's healthy period is the recovery.
    """
    known = periods.filter(F.col("metric").isin(ALARMS) & F.col("value").isNotNull())
    healthy = F.when(F.col("value") == 0, F.col("period_start"))
    failing = F.when(F.col("value") != 0, F.col("period_start"))
    grouped = known.withColumn("run", F.count(healthy).over(Window.partitionBy(*SERIES).orderBy("period_start")))
    runs = grouped.groupBy(*SERIES, "run").agg(
        F.min(healthy).alias("healthy"), F.min(failing).alias("started"), F.count(failing).alias("periods"))
    return runs.withColumn("recovered", F.lead("healthy").over(Window.partitionBy(*SERIES).orderBy("run"))).filter(
        F.col("periods") > 0).select("namespace", "domain", "account", "metric", "started", "recovered", "periods")
