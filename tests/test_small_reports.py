"""Reports and loads on a few made-up rows, with expected rows worked out by hand."""

import datetime as dt
import json

import pytest

from quayside.functions.analysis import parse_rules
from quayside.operators import files as fo
from quayside.operators.search import click_through, synonym_impact
from quayside.operators.segments import segments
from quayside.sinks import catalog_sink, named_csv_sink


def landed(spark, bodies):
    return spark.createDataFrame([(path, body.encode()) for path, body in bodies.items()], "file_path string, body binary")


def test_bulk_lines_pair_up(spark):
    def action(collection, key):
        return json.dumps({"index": {"_index": collection, "_id": key}})

    body = "\n".join([
        action("a", "1") + "\r", '{"n": 1,  "x": " "}\r', "  \t", action("a", "2"), '{"n": 2', action("a", 3), '{"n": 3}',
        '{"index": {"_index": "a"', '{"n": 4}', action("b", "5"), "", '{"n": 5}', action("b", "6"), '{"n": 6}]', action("b", "7")])
    got = fo.bulk_pairs(landed(spark, {"f": body, "empty": ""})).collect()
    assert [(r["collection"], r["doc_id"], r["line_no"], r["document"]) for r in got if r["loaded"]] == [
        ("a", "1", 2, '{"n": 1,  "x": " "}'), ("b", "5", 12, '{"n": 5}')]
    assert len(got) == 7


def test_import_report(spark):
    # Made-up connections; the password is not a real one.
    files = landed(spark, {
        "1": '{"a": {"host": "h", "port": 1}, "b": {"host": "h"}}',
        "2": '{"a": {"host": "h", "port": 2}, "b": {"host": "h", "login": null}, "c": {"password": "made-up"}}',
        "3": '{"d": {}} more', "4": '{"d": {}, "d": {}}', "5": "", "6": '{"z": {}, "d": {}}'})
    records, rejected = fo.connection_records(files)
    table = fo.latest_connections(records).limit(0).unionByName(spark.createDataFrame(
        [("z", None, None, "old", None, None, None, None, None)], fo.latest_connections(records).schema))
    assert {r["file_path"] for r in rejected.collect()} == {"3", "4", "5"}
    assert sorted(tuple(r) for r in fo.import_report(files, records, table).collect()) == [
        ("1", 2, 0, 0, 3), ("2", 1, 1, 1, 4), ("3", 0, 0, 0, 4), ("4", 0, 0, 0, 4), ("5", 0, 0, 0, 4), ("6", 1, 1, 0, 5)]


def test_orders_per_customer(spark):
    orders = spark.createDataFrame([
        ("1", "7", "O", "1.5", "2026-03-01 10:00:00", "O"), ("1", "7", "O", "1.5", "2026-03-01 10:00:00", "O"),
        ("2", "07", "F", "2e3", "2026-03-02", "F"), ("3", "x", "F", "", "2026-02-30 10:00:00", "F"), ("4", None, "O", "-2", None, "O"),
    ], "o_orderkey string, o_custkey string, o_orderstatus string, o_totalprice string, o_orderdate string, folder string")
    customers = spark.createDataFrame([(7, "F", 30, 50, 60)], "CustomerID long, Gender string, Age long, Annual_Income long, Spending_Score long")
    got = {r["customerid"]: tuple(r)[1:] for r in fo.orders_per_customer(orders, customers).collect()}
    assert {k: v[:-1] for k, v in got.items()} == {7: ("F", 30, 50, 60, 2, 1, 1.5), None: (None, None, None, None, 2, 1, -2.0)}
    assert got[7][-1].strftime("%d %H") == "01 10" and got[None][-1] is None


def test_segments_of_few_and_of_clear_groups(spark):
    few = spark.createDataFrame([(1, 5, 1), (2, 5, 1), (3, 9, 1), (4, 5, 0)], "id int, income long, score long")
    assert {r["id"]: r["segment"] for r in segments(few, ["income", "score"]).collect()} == {1: 2, 2: 2, 3: 3, 4: 1}
    groups = [(100 * g + i, 100 * g + i % 5, 7) for g in range(5) for i in range(20)]
    got = segments(spark.createDataFrame(groups, "id int, income long, score long"), ["income", "score"]).collect()
    assert len(got) == 100 and all(r["segment"] == r["id"] // 100 + 1 for r in got)


def test_click_through(spark):
    def at(hour):
        return dt.datetime(2026, 3, 5, hour, tzinfo=dt.timezone.utc)

    log = spark.createDataFrame([
        ("1", at(1), "ann", "tea", "Tea", "p1"), ("2", at(5), "ann", "tea", "Tea", "p1"), ("3", at(1), "bo", "tea", "Tea", "p1"),
        ("4", at(1), "ann", "old tea", "Old tea", "p1"), ("5", at(1), None, "tea", "Tea", "p1"), ("6", at(1), "ann", "zzz", None, None),
        ("7", at(1), "ann", "", None, None),
    ], "request_id string, ts timestamp, user_name string, search_word string, name string, prd_no string")
    requests = spark.createDataFrame([("r", at(5))] * 2, "request_id string, ts timestamp")
    answers = spark.createDataFrame([("r", "ann", "Tea")], "request_id string, user_name string, name string")
    got = {r["search_word"]: (r["searches"], r["shown"], r["share"]) for r in click_through(log, requests, answers).collect()}
    assert got == {"tea": (4, 1, 0.25), "old tea": (1, 1, 1.0), "zzz": (1, 0, 0.0)}


def test_synonym_impact(spark):
    docs = spark.createDataFrame([("d1", "green tea", "p1"), ("d2", "cha", "p2"), ("d3", "soap", "p3")], "doc_id string, name string, prd_no string")
    now = dt.datetime(2026, 3, 5, tzinfo=dt.timezone.utc)
    requests = spark.createDataFrame(
        [("1", now, "search", "tea/ann"), ("1", now, "search", "tea/ann"), ("2", now, "search", "tea"), ("3", now, "search", "zzz"),
         ("4", now, "Search", "soap"), ("5", now, "search", None), ("6", now, "search", "/ann")],
        "request_id string, ts timestamp, action string, q string")
    got = sorted(tuple(r) for r in synonym_impact(requests, docs, parse_rules([("synonym", "tea=>cha")])).collect())
    assert got == [("tea", 2, 2, 1, "d2", "d1", True), ("zzz", 1, 0, 0, None, None, False)]


def test_named_outputs(spark, scratch):
    rows = spark.createDataFrame([(1, " a "), (2, 'b"')], "n int, t string")
    path = named_csv_sink(rows.orderBy("n"), f"{scratch}/rows.csv")
    assert open(path).read() == 'n,t\n1, a \n2,"b"""\n'
    with pytest.raises(FileExistsError):
        named_csv_sink(rows, path)
    catalog_sink(rows, "some_rows", f"{scratch}/first")
    assert catalog_sink(rows.limit(1), "some_rows", f"{scratch}/second", partition_by=["n"]).count() == 1
    assert spark.read.parquet(f"{scratch}/first").count() == 2
