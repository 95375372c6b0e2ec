"""Round trips and re-runs of the migration jobs."""

import csv
import datetime as dt
import glob
import io
import os
from collections import Counter

from pyspark.sql import functions as F

from quayside.operators import migrate as mg
from quayside.plans import migration
from quayside.session import read_table

from .compare import norm
from .conftest import tables


def rows(df):
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def test_snapshot_restore_reconciles_and_second_snapshot_writes_nothing(spark, scratch):
    got = {r["table"]: r for r in migration.snapshot_restore(spark, tables("odd"), out_dir=scratch).collect()}
    for name in ["product_docs", "movies", "search_requests"]:
        assert got[name]["equal"] and got[name]["source_rows"] == got[name]["restored_rows"]
        assert got[name]["buckets_second"] == 0
    assert got["no_such_table"]["restored_rows"] == 0


def test_snapshot_writes_only_changed_buckets(spark, scratch):
    movies = read_table(spark, tables("sf0.001"), "movies")
    first = mg.snapshot(spark, {"movies": movies}, scratch, "a", buckets=8)
    changed = movies.withColumn("rating", F.when(F.col("id") == movies.first()["id"], F.lit(9.9)).otherwise(F.col("rating")))
    second = mg.snapshot(spark, {"movies": changed}, scratch, "b", buckets=8)
    assert first.filter("written").count() == 8
    # Rows are bucketed by their own hash: the changed row leaves one bucket and enters another.
    assert 1 <= second.filter("written").count() <= 2
    back, skipped = mg.restore(spark, scratch, "b", ["movies", "gone"])
    assert skipped == ["gone"]
    assert rows(back["movies"].select(*changed.columns)) == rows(changed)


def test_incremental_copy_copies_only_differences_then_nothing(spark, scratch):
    files = read_table(spark, tables("odd"), "landing_files")
    dst = f"{scratch}/dst"
    os.makedirs(f"{dst}/mall/full", exist_ok=True)
    first = files.filter(F.col("file_path").startswith("mall/full/")).first()
    with open(f"{dst}/{first['file_path']}", "wb") as fh:
        fh.write(bytes(first["body"]))
    copied = migration.incremental_copy(spark, files, dst).collect()
    assert first["file_path"] not in {r["file_path"] for r in copied}
    assert len(copied) == files.count() - 1
    for r in files.collect():
        with open(f"{dst}/{r['file_path']}", "rb") as fh:
            assert fh.read() == bytes(r["body"])
    assert migration.incremental_copy(spark, files, dst).count() == 0


def test_json_dump_files_are_bounded_and_read_back_whole(spark, scratch):
    got = migration.json_dump_bounded(spark, tables("sf0.01"), out_dir=scratch, target_bytes=20_000)
    sizes = [os.path.getsize(p) for p in glob.glob(f"{scratch}/dump/part-*")]
    assert len(sizes) > 1 and max(sizes) < 20_000 * 1.5
    assert got.count() == got.select("doc_id").distinct().count()


def test_document_export_csv_parses_back(spark, scratch):
    text = migration.document_export_csv(spark, tables("odd"), out_dir=scratch)
    parsed = []
    for p in glob.glob(f"{scratch}/export/part-*.csv"):
        with open(p, encoding="utf-8", newline="") as fh:
            rs = list(csv.reader(io.StringIO(fh.read())))
        assert rs[0] == migration.MOVIE_COLUMNS
        assert all(r != migration.MOVIE_COLUMNS for r in rs[1:])
        parsed += [tuple(None if v == "" else v for v in r) for r in rs[1:]]
    expected = Counter(tuple(None if v == "" else v for v in r) for r in text.collect())
    assert Counter(parsed) == expected


def test_archive_aged_days_runs_once(spark, scratch):
    first = migration.archive_aged_days(spark, tables("sf0.001"), out_dir=scratch)
    days = {r["day"] for r in first.collect()}
    assert days and max(days).isoformat() <= "2026-03-29"
    log = spark.read.parquet(f"{scratch}/search_log")
    again = mg.archive_aged_days(spark, log, "day", dt.datetime(2026, 3, 30), dt.timedelta(days=1), f"{scratch}/archive")
    assert again.count() == 0
    archived = spark.read.parquet(f"{scratch}/archive/data")
    assert archived.count() == log.filter(F.col("day") <= "2026-03-29").count()
