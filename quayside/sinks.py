"""Sinks: CSV, Parquet, JSON lines, and whole files written under their names."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from .session import shared_uri


def csv_sink(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    single_file: bool = False,
    null_value: str | None = None,
    header: list[str] | None = None,
) -> str:
    """Write header CSV; cells with commas, quotes or line breaks are quoted (``""`` escapes).

    ``single_file`` coalesces to one task so the folder holds one file; the
    input order (e.g. a global sort) is kept. ``header`` renames the columns
    for the header line only.
    """
    out = df.toDF(*header) if header else df
    if single_file:
        out = out.coalesce(1)
    writer = out.write.mode(mode).option("header", "true").option("escape", '"')
    # Cells keep their leading and trailing spaces.
    writer = writer.option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
    if null_value is not None:
        writer = writer.option("nullValue", null_value)
    writer.csv(path)
    return path


def parquet_sink(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> str:
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def catalog_sink(df: DataFrame, table: str, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Store ``df`` as Parquet under ``path`` and name it ``table`` in the catalog, where later sessions find it.

    A name that already stands for data at another path moves to the new data; the
    old files stay. A table whose files the catalog itself owns is never replaced.
    """
    spark = df.sparkSession
    if spark.catalog.tableExists(table):
        if spark.catalog.getTable(table).tableType != "EXTERNAL":
            raise ValueError(f"{table} is a table or view with data of its own")
        spark.sql(f"DROP TABLE {table}")
    writer = (df.hint("rebalance", *partition_by) if partition_by else df).write.mode("overwrite").option("path", path)
    (writer.partitionBy(*partition_by) if partition_by else writer).saveAsTable(table)
    return spark.table(table)


def named_csv_sink(df: DataFrame, path: str) -> str:
    """Write one header CSV file named ``path``; fails when there is such a file already."""
    spark = df.sparkSession
    staged = f"{path}.{uuid.uuid4().hex}"
    csv_sink(df, staged, mode="error", single_file=True)
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    folder, target = hadoop.Path(staged), hadoop.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    part = fs.globStatus(hadoop.Path(folder, "part-*"))[0].getPath()
    if fs.exists(target) or not fs.rename(part, target):
        raise FileExistsError(path)
    fs.delete(folder, True)
    return path


def _write_partition(root: str):
    def run(rows):
        import pyarrow.fs as pafs

        fs, base = pafs.FileSystem.from_uri(root)
        made = set()
        for row in rows:
            target = f"{base.rstrip('/')}/{row['file_path']}"
            parent = target.rsplit("/", 1)[0]
            if parent not in made:
                fs.create_dir(parent, recursive=True)
                made.add(parent)
            with fs.open_output_stream(target) as out:
                out.write(bytes(row["body"]) if row["body"] is not None else b"")

    return run


def files_sink(files: DataFrame, root: str) -> str:
    """Write each row's ``body`` bytes to ``root/<file_path>``, in parallel on the executors."""
    files.select("file_path", "body").foreachPartition(_write_partition(shared_uri(files.sparkSession, root)))
    return root
