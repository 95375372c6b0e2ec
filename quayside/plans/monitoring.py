"""Jobs over the cloud inventory snapshot and the search-domain metric samples."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import audit
from ..operators import metrics as me
from ..session import prepare, read_table, work_dir
from ..sinks import parquet_sink

AS_OF = dt.datetime(2026, 3, 30, tzinfo=dt.timezone.utc)


def _inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, tables_dir, "cloud_inventory")


def active_resources(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Running instances, available clusters and available non-aurora database instances."""
    return audit.active_resources(_inventory(spark, tables_dir)).select("resource_id", "region", "kind", "state", "engine")


def open_ingress(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Active resources attached to a security group open to any IPv4 address."""
    inv = _inventory(spark, tables_dir)
    return audit.open_ingress(audit.active_resources(inv), inv)


def missing_tags(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Which required tag keys each tagged active resource lacks."""
    return audit.missing_tags(audit.active_resources(_inventory(spark, tables_dir)))


def expired_resources(spark: SparkSession, tables_dir: str, out_dir: str | None = None, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Active resources with a passed expiry tag date, and expiry tags that are not dates."""
    return audit.expired_resources(audit.active_resources(_inventory(spark, tables_dir)), as_of)


def resource_stop_verdict(spark: SparkSession, tables_dir: str, out_dir: str | None = None, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Reasons each active resource must be stopped; writes the list and the per-region summary."""
    out = work_dir(spark, "resource_stop_verdict", out_dir)
    inv = _inventory(spark, tables_dir)
    parquet_sink(audit.stop_verdict(inv, as_of), f"{out}/verdicts")
    parquet_sink(audit.verdict_summary(inv, as_of), f"{out}/summary")
    return spark.read.parquet(f"{out}/verdicts")


def stop_verdict_summary(spark: SparkSession, tables_dir: str, out_dir: str | None = None, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Per region and kind: active resources, resources to stop and counts per reason."""
    return audit.verdict_summary(_inventory(spark, tables_dir), as_of)


def resource_tag_owners(spark: SparkSession, tables_dir: str, out_dir: str | None = None, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Active resources and those to stop per owner; writes the ones to stop with their reasons under each owner."""
    out = work_dir(spark, "resource_tag_owners", out_dir)
    found = audit.owner_verdicts(_inventory(spark, tables_dir), as_of)
    parquet_sink(found.filter(F.size("reasons") > 0), f"{out}/to_stop")
    return found.groupBy("owner").agg(
        F.count_distinct("resource_id").alias("active"),
        F.count_distinct(F.when(F.size("reasons") > 0, F.col("resource_id"))).alias("to_stop"),
    )


def domain_metric_rollup(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Five-minute dashboard values per domain, account and metric."""
    prepare(spark)
    return me.metric_rollup(read_table(spark, tables_dir, "domain_metrics"))


def domain_incidents(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """When each search domain was red, blocked writes or failed snapshots, and when it recovered."""
    return me.incidents(domain_metric_rollup(spark, tables_dir))
