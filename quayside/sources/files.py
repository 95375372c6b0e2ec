"""Landed files as rows.

A landing bucket is read with Spark's ``binaryFile`` source, which yields one
row per file. Jobs work on the normalised shape
``(file_path, body, size_bytes, modified_at)`` so that a bucket listing and a
stored inventory table of the same files are interchangeable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def binary_files(spark: SparkSession, root: str, recursive: bool = True) -> DataFrame:
    """List a folder tree as landed-file rows, paths relative to ``root``."""
    reader = spark.read.format("binaryFile")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    raw = reader.load(root)
    base = _strip_scheme(F.lit(root.rstrip("/") + "/"))
    path = _strip_scheme(F.col("path"))
    return raw.select(
        F.when(path.startswith(base), path.substr(F.length(base) + 1, F.lit(1 << 30))).otherwise(path).alias("file_path"),
        F.col("content").alias("body"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified_at"),
    )


def _strip_scheme(path: Column) -> Column:
    return F.regexp_replace(path, r"^[A-Za-z][A-Za-z0-9+.-]*:/*", "/")


def under(files: DataFrame, prefix: str) -> DataFrame:
    """Files whose path starts with ``prefix`` (pushed down to the scan)."""
    return files.filter(F.col("file_path").startswith(prefix))


def spread(files: DataFrame) -> DataFrame:
    """Spread file rows over the cluster's task slots when they arrived in fewer splits.

    A listing read with ``binaryFile`` is already split per file; a stored
    inventory of small files may come as one split, which would parse every
    file in one task. Only the partition count is inspected (no job runs).
    """
    slots = files.sparkSession.sparkContext.defaultParallelism
    if files.isStreaming or files.rdd.getNumPartitions() >= slots:
        return files
    return files.repartition(slots, "file_path")


def folder_of(path: Column) -> Column:
    """Path up to, not including, its last slash (empty for a top-level file)."""
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def decoded(body: Column, charset: str = "UTF-8") -> Column:
    """File bytes as text in ``charset`` (legacy charsets need spark.sql.legacy.javaCharsets)."""
    return F.decode(body, charset)
