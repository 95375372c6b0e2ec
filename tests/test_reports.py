"""Late log lines and resource owners on a few made-up rows, with expected rows worked out by hand."""

import datetime as dt

from quayside.operators.audit import owner_verdicts
from quayside.streaming.logs import late_lines


def test_late_lines(spark):
    def at(text):
        return dt.datetime.fromisoformat(f"2026-03-05T{text}+00:00")

    rows = [
        ("log.a", 1, at("12:01:10"), "2026-03-05 12:00:01,123 - on time"),
        ("log.a", 2, at("12:01:11"), "2026-03-05 12:00:59,000 é late"),
        ("log.a", 2, at("12:01:11"), "2026-03-05 12:00:59,000 é late"),
        ("log.a", 3, at("13:00:00"), "2026-03-05 12:00:00,000late"),
        ("log.a", 4, at("13:00:00"), "2026-03-04 23:59:00,000 -"),
        ("log.a", 5, at("13:00:00"), ""), ("log.a", 6, at("13:00:00"), "2026-02-30 12:00:00,000 x"), ("log.a", 7, at("13:00:00"), " 2026-03-05 12:00:00,000"),
        ("log.b", 1, at("12:00:30"), "2026-03-05 12:00:01,123"),
    ]
    got = late_lines(spark.createDataFrame(rows, "tag string, byte_offset long, read_at timestamp, line string")).collect()
    assert sorted(tuple(r) for r in got) == [
        ("log.a", dt.date(2026, 3, 4), 1, 1, 1, 26),
        ("log.a", dt.date(2026, 3, 5), 3, 2, 1, 32 + 28),
        ("log.b", dt.date(2026, 3, 5), 1, 0, 0, 0),
    ]


def test_resources_under_each_owner(spark):
    day = dt.datetime(2026, 3, 29, tzinfo=dt.timezone.utc)
    whole = [("name", "n"), ("expiry-date", "2027-01-01")]
    rows = [
        ("i-1", [*whole, (" Owner ", " Ann "), ("owner", "Bo"), ("OWNER", "Ann")]),
        ("i-2", [*whole, ("owner", " ")]),
        ("i-3", None),
        ("i-4", [("owner", "Bo"), ("owners", "X")]),
    ]
    schema = ("resource_id string, region string, kind string, state string, engine string, group_ids array<string>, "
              "tags array<struct<key:string,value:string>>, rules array<struct<protocol:string,from_port:int,cidrs:array<string>>>, captured_at timestamp")
    inventory = spark.createDataFrame([(i, "r", "instance", "running", None, [], tags, None, day) for i, tags in rows], schema)
    got = {(r["owner"], r["resource_id"]): r["reasons"] for r in owner_verdicts(inventory, day).collect()}
    assert got == {("Ann", "i-1"): [], ("Bo", "i-1"): [], (None, "i-2"): [], (None, "i-3"): ["no_tags"], ("Bo", "i-4"): ["missing_tags"]}
