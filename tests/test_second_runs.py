"""Jobs run a second time over what the first run left."""

import datetime as dt
import glob
import os

from quayside.operators.migrate import archive_aged_days
from quayside.plans import landing

from .conftest import tables


def test_each_order_report_is_a_file_of_its_own(spark, scratch):
    for runs in (1, 2):
        report = landing.customer_order_report(spark, tables("sf0.001"), scratch, table="orders_reported_twice")
        files = glob.glob(f"{scratch}/exports/*")
        assert len(files) == runs and all("customer_orders.csv" in os.listdir(f) for f in files)
        assert spark.read.option("header", "true").csv(max(files)).count() == report.count() > 0


def test_days_are_archived_once(spark, scratch):
    day = dt.date(2026, 3, 1)
    log = spark.createDataFrame([(1, day), (2, day), (3, day + dt.timedelta(1)), (4, day + dt.timedelta(2))], "n int, day date")

    def archive(as_of):
        return {r["day"].day: r["docs"] for r in archive_aged_days(spark, log, "day", as_of, dt.timedelta(days=1), scratch).collect()}

    at = dt.datetime(2026, 3, 3, tzinfo=dt.timezone.utc)
    assert archive(at) == {1: 2, 2: 1}
    assert archive(at) == {}
    assert archive(at + dt.timedelta(days=1)) == {3: 1}
    assert spark.read.parquet(f"{scratch}/data").count() == 4


def test_connections_meet_the_table_of_the_run_before(spark, scratch):
    first = landing.connections_reimport(spark, tables("sf0.001"), scratch)
    known = first.agg({"total": "max"}).first()[0]
    again = landing.connections_reimport(spark, tables("sf0.001"), scratch).collect()
    assert known > 0 and all(r["inserted"] == 0 and r["total"] == known for r in again)
    assert landing.connections_upsert(spark, tables("sf0.001"), scratch).count() == known
