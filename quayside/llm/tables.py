"""Reading the corpus tables and cutting lineage in the shared folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def shared_folder(spark: SparkSession) -> str:
    """The checkpoint folder that the cluster shares, named by ``spark.checkpoint.dir``.

    Only a session without it (a local run) gets a temporary folder.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None) or tempfile.mkdtemp(prefix="quayside-"))
    return context.getCheckpointDir()


def saved(df: DataFrame) -> DataFrame:
    """Store the rows in the shared folder, so that a lost executor costs no recomputation."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the id and the text (null: empty) of each row, as ``doc`` and ``text``."""
    return docs.select(F.col(id_col).cast("long").alias("doc"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def span_list(spans, kinds: list[str]) -> F.Column:
    """``kind:start:end`` of the spans whose kind is listed, by start and then by the order of ``kinds``, comma-joined."""
    order = F.array(*map(F.lit, kinds))
    listed = F.filter(spans, lambda s: F.array_contains(order, s["kind"]))
    rows = F.array_sort(F.transform(listed, lambda s: F.struct(s["start"], F.array_position(order, s["kind"]), s["end"], s["kind"].alias("kind"))))
    return F.array_join(F.transform(rows, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
