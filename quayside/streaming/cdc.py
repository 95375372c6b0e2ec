"""Database change feeds: envelopes unwrapped to rows and applied to keyed targets.

An envelope is ``{before, after, source{name, db, table, ts_ms}, op, seq, ts_ms}``
with ``op`` one of ``c`` (create), ``u`` (update), ``d`` (delete) and ``r``
(snapshot read); ``seq`` orders the changes of one database.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import is_json_object

#: Marks a change that removes its row.
DELETED = "_deleted"

ROW = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("EVENT_TIME", T.LongType()),
])

ENVELOPE = T.StructType([
    T.StructField("before", ROW),
    T.StructField("after", ROW),
    T.StructField("source", T.StructType([
        T.StructField("name", T.StringType()),
        T.StructField("db", T.StringType()),
        T.StructField("table", T.StringType()),
        T.StructField("ts_ms", T.LongType()),
    ])),
    T.StructField("op", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("ts_ms", T.LongType()),
])

TARGET_COLUMNS = ["id", "title", "status", "user_name", "event_time_ms"]


def route_topic(topic: Column) -> Column:
    """``server.db.table`` (exactly three dot-separated parts) becomes ``table``; other names pass through."""
    return F.regexp_replace(topic, r"^[^.]+\.[^.]+\.([^.]+)$", "$1")


def envelopes(records: DataFrame) -> DataFrame:
    """Parse change envelopes; NULL (tombstone) and malformed values are left out."""
    ok = records.filter(F.col("value").isNotNull() & is_json_object(F.col("value")))
    return ok.withColumn("env", F.from_json("value", ENVELOPE))


def unwrap(records: DataFrame, database: str = "test") -> DataFrame:
    """New row images of one database's creates, updates and snapshot reads."""
    env = envelopes(records).filter((F.col("env.source.db") == database) & F.col("env.op").isin("c", "u", "r"))
    return env.select(
        "topic", "partition", "offset",
        F.col("env.op").alias("op"), F.col("env.seq").alias("seq"),
        F.col("env.after.id").alias("id"), F.col("env.after.title").alias("title"),
        F.col("env.after.status").alias("status"), F.col("env.after.user_name").alias("user_name"),
        F.col("env.after.EVENT_TIME").alias("event_time_ms"),
    )


def table_changes(records: DataFrame, table: str = "todo", database: str = "test", apply_deletes: bool = False) -> DataFrame:
    """Changes for one routed table: ``id, seq, _deleted`` and the target columns.

    Deletes take their key from ``before``; without ``apply_deletes`` they are ignored.
    """
    routed = records.filter(route_topic(F.col("topic")) == table)
    env = envelopes(routed).filter(F.col("env.source.db") == database)
    ops = ["c", "u", "r", "d"] if apply_deletes else ["c", "u", "r"]
    env = env.filter(F.col("env.op").isin(*ops))
    deleted = F.col("env.op") == "d"
    img = F.when(deleted, F.col("env.before")).otherwise(F.col("env.after"))
    return env.select(
        img["id"].alias("id"),
        F.col("env.seq").alias("seq"),
        deleted.alias(DELETED),
        F.when(~deleted, F.col("env.after.title")).alias("title"),
        F.when(~deleted, F.col("env.after.status")).alias("status"),
        F.when(~deleted, F.col("env.after.user_name")).alias("user_name"),
        F.when(~deleted, F.col("env.after.EVENT_TIME")).alias("event_time_ms"),
    ).filter(F.col("id").isNotNull())


def current_rows(changes: DataFrame) -> DataFrame:
    """The target table: per id the row of the greatest ``seq``, unless that change deleted it.

    Changes may come in any order and more than once. A delete that shares its
    ``seq`` with another change wins.
    """
    columns = [c for c in changes.columns if c != "id"]
    latest = changes.groupBy("id").agg(F.max_by(F.struct(*columns), F.struct("seq", DELETED)).alias("row"))
    return latest.select("id", "row.*").filter(~F.col(DELETED)).drop(DELETED)


def malformed(records: DataFrame) -> DataFrame:
    """Records whose value is neither NULL nor one JSON object."""
    return records.filter(F.col("value").isNotNull() & ~is_json_object(F.col("value"))).select("topic", "partition", "offset", "value")


def malformed_count(rejected: DataFrame) -> DataFrame:
    """Malformed records per topic; a replayed one counts once."""
    return rejected.dropDuplicates(["topic", "partition", "offset"]).groupBy("topic").agg(F.count(F.lit(1)).alias("malformed"))


def row_versions(records: DataFrame, table: str = "todo", database: str = "test") -> DataFrame:
    """Every version a row of one routed table had, valid until the row's next change.

    The changes of a row are ordered by ``seq``; changes equal in id and ``seq``
    are one. A delete ends the version before it and makes none.
    """
    env = envelopes(records.filter(route_topic(F.col("topic")) == table))
    env = env.filter((F.col("env.source.db") == database) & F.col("env.op").isin("c", "u", "r", "d"))
    deleted = F.col("env.op") == "d"
    changes = env.select(
        F.when(deleted, F.col("env.before.id")).otherwise(F.col("env.after.id")).alias("id"),
        "env.seq", "env.op", "env.after.title", "env.after.status", "env.after.user_name",
        F.timestamp_millis("env.source.ts_ms").alias("valid_from"),
    ).filter(F.col("id").isNotNull()).dropDuplicates(["id", "seq"])
    history = Window.partitionBy("id").orderBy("seq")
    return changes.select(
        "id", F.count(F.when(F.col("op") != "d", 1)).over(history).alias("version"), "op", "title", "status", "user_name",
        "valid_from", F.lead("valid_from").over(history).alias("valid_to"),
    ).filter(F.col("op") != "d")
