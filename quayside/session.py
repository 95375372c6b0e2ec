"""Session settings and shared working folders.

Jobs never write to machine-local scratch space: every output or staging
folder lives under the shared folder that the cluster names in
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16KB",
    "spark.sql.legacy.javaCharsets": "true",
    "spark.sql.legacy.codingErrorAction": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "quayside", conf: dict | None = None) -> SparkSession:
    """Create (or fetch) a session with the settings every job relies on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the runtime SQL settings the jobs need to an existing session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.legacy.javaCharsets", "true")
    # Small shuffles feeding CPU-heavy steps (text analysis, CSV parsing) stay
    # spread over the task slots; large shuffles are sized by the byte target.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "16KB")
    # Undecodable bytes become replacement characters instead of failing the job.
    spark.conf.set("spark.sql.legacy.codingErrorAction", "true")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (else the shared warehouse folder)."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir") + "/_quayside_work"
    return root.rstrip("/")


def work_dir(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """``out_dir`` if given, else a fresh folder for one run of ``job`` under the shared root."""
    if out_dir:
        return out_dir.rstrip("/")
    return f"{checkpoint_root(spark)}/quayside/{job}/{uuid.uuid4().hex}"


def stored(df: DataFrame) -> DataFrame:
    """The rows, stored in the shared folder: used again without new work, also after a lost executor."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(f"{checkpoint_root(df.sparkSession)}/quayside/checkpoints")
    return df.checkpoint()


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str):
    """Read one Parquet table of a tables folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether Spark's own file system has something at ``path``."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def folders_in(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path``."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    found = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(target)
    return [entry.getPath().getName() for entry in found if entry.isDirectory()]


def shared_uri(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme of Spark's own file system, for writers outside Spark that would take it as local."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    uri = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(target).toString()
    return uri.replace("file:/", "file:///", 1) if uri.startswith("file:/") and not uri.startswith("file://") else uri
