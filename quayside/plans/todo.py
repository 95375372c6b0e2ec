"""Checks over the polled todo table: role views, previews and derived columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import strip_ws
from ..session import prepare, read_table

FIELD_ORDER = ["id", "title", "body", "status", "user_name"]


def role_view(df: DataFrame, roles: list[tuple[Column, list[str]]], field_order: list[str]) -> DataFrame:
    """Rows granted by any role (predicates ORed) with the union of granted fields, in ``field_order``.

    A data filter for reports, not a security boundary.
    """
    pred = None
    fields: set[str] = set()
    for p, f in roles:
        pred = p if pred is None else (pred | p)
        fields |= set(f)
    return df.filter(F.coalesce(pred, F.lit(False))).select(*[c for c in field_order if c in fields])


def todo_role_view(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Todo rows and fields visible to a user holding the reviewer and owner roles."""
    prepare(spark)
    todo = read_table(spark, tables_dir, "todo_rows")
    reviewer = (F.lower(strip_ws(F.col("status"))) == "done", ["id", "title", "status"])
    owner = (F.col("user_name") == "guest01", ["id", "title", "body", "user_name"])
    return role_view(todo, [reviewer, owner], FIELD_ORDER)


def preview(df: DataFrame, n: int, order: str, cols: list[str]) -> DataFrame:
    """First and last ``n`` rows by ``order`` (two top-k scans, no full sort)."""
    first = df.orderBy(F.col(order).asc()).limit(n).withColumn("end", F.lit("first"))
    last = df.orderBy(F.col(order).desc()).limit(n).withColumn("end", F.lit("last"))
    both = first.unionByName(last)
    w = Window.partitionBy("end").orderBy(F.when(F.col("end") == "first", F.col(order)).otherwise(-F.col(order)))
    return both.withColumn("pos", F.row_number().over(w).cast("int")).select("end", "pos", *cols)


def todo_preview(spark: SparkSession, tables_dir: str, out_dir: str | None = None, n: int = 10) -> DataFrame:
    """The first and the last ten todo rows in id order."""
    prepare(spark)
    return preview(read_table(spark, tables_dir, "todo_rows"), n, "id", ["id", "title", "status", "event_time"])


def derive_columns(df: DataFrame, **exprs: Column) -> DataFrame:
    """Add computed columns (any Column expression, native or a user function)."""
    return df.withColumns(exprs)


def todo_derive_columns(spark: SparkSession, tables_dir: str, out_dir: str | None = None, other: int = 50000) -> DataFrame:
    """``plus_ten`` and an exact comparison flag over each todo id."""
    prepare(spark)
    todo = read_table(spark, tables_dir, "todo_rows").select(F.col("id").alias("number"))
    exact = F.col("number").cast("decimal(38,0)")
    return derive_columns(
        todo,
        plus_ten=F.try_add(F.col("number"), F.lit(10).cast("bigint")),
        flag=(((exact + 5) * 200) - 6) < F.lit(other).cast("decimal(38,0)"),
    ).select("number", "plus_ten", "flag")
