"""Migration jobs: document loads and exports, bounded dumps, snapshots, archives, copies, reconciliation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import migrate as mg
from ..operators import search as se
from ..operators.files import bulk_pairs
from ..session import prepare, read_table, work_dir
from ..sinks import csv_sink, files_sink, parquet_sink
from . import landing
from . import search as search_jobs

UTC = dt.timezone.utc
MOVIE_MAPPING = {
    "title": "string", "plot": "string", "type": "string", "image_url": "string",
    "directors": "array<string>", "actors": "array<string>", "genres": "array<string>",
    "release_date": "timestamp", "rating": "double", "rank": "int", "year": "int", "running_time_secs": "int",
}
MOVIE_COLUMNS = ["id", "type", "title", "plot", "image_url", "directors", "actors", "genres",
                 "release_date", "rating", "rank", "year", "running_time_secs"]


def movie_document_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load movies into a collection under their id with the field mapping; record the loaded count."""
    out = work_dir(spark, "movie_document_load", out_dir)
    prepare(spark)
    docs = mg.apply_mapping(read_table(spark, tables_dir, "movies"), MOVIE_MAPPING, "id")
    parquet_sink(docs, f"{out}/collection")
    loaded = spark.read.parquet(f"{out}/collection")
    loaded.agg(F.count(F.lit(1)).alias("loaded"), F.count_distinct("id").alias("ids")).write.mode("overwrite").parquet(f"{out}/report")
    return loaded.select(*MOVIE_COLUMNS)


def json_array_scan(spark: SparkSession, paths: list[str] | str, schema: str | None = None) -> DataFrame:
    """One row per element of each file's top-level JSON array (files may be pretty-printed)."""
    reader = spark.read.option("multiLine", "true").option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX")
    if schema:
        reader = reader.schema(schema)
    return reader.json(paths)


MOVIE_SCHEMA = ("id string, type string, title string, plot string, image_url string, directors array<string>, "
                "actors array<string>, genres array<string>, release_date timestamp, rating double, rank int, "
                "year int, running_time_secs int")


def document_export_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export every movie with all fields as CSV text; nested values as compact JSON; one header per file."""
    out = work_dir(spark, "document_export_csv", out_dir)
    prepare(spark)
    text = mg.export_text(read_table(spark, tables_dir, "movies").select(*MOVIE_COLUMNS))
    csv_sink(text, f"{out}/export")
    return text


def json_dump_bounded(spark: SparkSession, tables_dir: str, out_dir: str | None = None, target_bytes: int = 10 * 1024 * 1024) -> DataFrame:
    """Dump current product documents as JSON lines in files of about ``target_bytes``; read them back."""
    out = work_dir(spark, "json_dump_bounded", out_dir)
    prepare(spark)
    docs = se.current_documents(read_table(spark, tables_dir, "product_docs"))
    mg.dump_json_lines(mg.bulk_json_lines(docs, "doc_id", ["name", "price", "img_url", "prd_no"]), f"{out}/dump", target_bytes)
    back = spark.read.schema("_id string, _source struct<name string, price int, img_url string, prd_no string>").json(f"{out}/dump")
    return back.select(F.col("_id").alias("doc_id"), "_source.*")


def snapshot_restore(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Snapshot three tables twice (the second writes only changed buckets), restore, and reconcile.

    Returns one row per requested table: rows in the source, rows restored,
    buckets written by each snapshot, and whether the restored rows equal the
    source (same row count and row-hash sum in every bucket).
    """
    out = work_dir(spark, "snapshot_restore", out_dir)
    prepare(spark)
    names = ["product_docs", "movies", "search_requests"]
    tables = {n: read_table(spark, tables_dir, n) for n in names}
    repo = f"{out}/repo"
    first = mg.snapshot(spark, tables, repo, "snap-1")
    second = mg.snapshot(spark, tables, repo, "snap-2")
    restored, skipped = mg.restore(spark, repo, "snap-2", names + ["no_such_table"])
    rows = []
    for n in names:
        src = tables[n]
        back = restored.get(n)
        saved = {(r["bucket"], r["rows"], r["fingerprint"]) for r in second.filter(F.col("table") == n).collect()}
        got = set() if back is None else {(r["bucket"], r["rows"], r["fingerprint"])
                                          for r in mg.fingerprints(back.select(*src.columns)).collect()}
        w1 = first.filter((F.col("table") == n) & F.col("written")).count()
        w2 = second.filter((F.col("table") == n) & F.col("written")).count()
        rows.append((n, sum(r[1] for r in saved), sum(r[1] for r in got), w1, w2, got == saved))
    for n in skipped:
        rows.append((n, 0, 0, 0, 0, False))
    return spark.createDataFrame(rows, "table string, source_rows long, restored_rows long, buckets_first long, buckets_second long, equal boolean")


def archive_aged_days(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                      as_of: dt.datetime = dt.datetime(2026, 3, 30, tzinfo=UTC)) -> DataFrame:
    """Archive each day of the search log once it is a day old, exactly once; a rerun archives nothing."""
    out = work_dir(spark, "archive_aged_days", out_dir)
    search_jobs.append_search_log(search_jobs.build_search_log(spark, tables_dir), f"{out}/search_log")
    log = spark.read.parquet(f"{out}/search_log")
    first = mg.archive_aged_days(spark, log, "day", as_of, dt.timedelta(days=1), f"{out}/archive")
    return first.select("day", "docs")


def incremental_copy(spark: SparkSession, files: DataFrame, dst_root: str, out_dir: str | None = None) -> DataFrame:
    """Copy files whose destination copy is missing or differs in size; returns the copied ``file_path, size_bytes``.

    The destination is checked once and the decision written as a listing, so
    the copy and the returned rows agree even though the destination changes.
    """
    out = work_dir(spark, "incremental_copy", out_dir)
    mg.files_to_copy(files, dst_root).select("file_path", "size_bytes").write.parquet(f"{out}/listing")
    listing = spark.read.parquet(f"{out}/listing")
    files_sink(files.join(listing.select("file_path"), "file_path", "left_semi"), dst_root)
    return listing


def migration_reconcile(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Compare the key-value store with the customers loaded from CSV; label keys and count them per status and side."""
    out = work_dir(spark, "migration_reconcile", out_dir)
    files = landing.landing(spark, tables_dir)
    source = landing._kv_customers(files).select(
        F.col("CustomerID").alias("customerid"), F.col("Gender").alias("gender"), F.col("Age").alias("age"),
        F.col("Annual_Income").alias("annual_income"), F.col("Spending_Score").alias("spending_score"))
    target, _ = landing.kv_loaded(files)
    labels = mg.reconcile(source, target, "customerid", ["gender", "age", "annual_income", "spending_score"])
    parquet_sink(labels, f"{out}/labels")
    labels = spark.read.parquet(f"{out}/labels")
    labels.groupBy("status").agg(
        F.count(F.lit(1)).alias("keys"), F.count_if(F.col("status") != "extra").alias("in_source"),
        F.count_if(F.col("status") != "missing").alias("in_target")).write.mode("overwrite").parquet(f"{out}/counts")
    return labels


def bulk_collections_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load bulk files into their collections, the latest document per id; count loaded and rejected pairs per file."""
    out = work_dir(spark, "bulk_collections_load", out_dir)
    prepare(spark)
    pairs = bulk_pairs(read_table(spark, tables_dir, "bulk_files")).persist()
    pairs.groupBy("file_path").agg(F.count_if("loaded").alias("loaded"), F.count_if(~F.col("loaded")).alias("rejected")) \
        .write.mode("overwrite").parquet(f"{out}/report")
    latest = pairs.filter("loaded").groupBy("collection", "doc_id").agg(
        F.max_by(F.struct("file_path", "line_no", "document"), F.struct("file_path", "line_no")).alias("d")).select("collection", "doc_id", "d.*")
    # Each collection is a folder of its own; the column stays in the rows, so any name is kept as it is.
    tables = latest.withColumn("table", F.col("collection"))
    parquet_sink(tables, f"{out}/collections", partition_by=["table"])
    pairs.unpersist()
    return spark.read.schema(tables.schema).parquet(f"{out}/collections").drop("table")
