"""File-level operators: folder merges, line filters, charset rewrites, listings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import is_json_object
from ..sources.delimited import by_name, csv_records, fields, records
from ..sources.files import decoded, folder_of, spread


def merge_csv_folders(files: DataFrame, schema: list[str], folder_pattern: str = r"status=([^/]+)/") -> tuple[DataFrame, DataFrame]:
    """Concatenate same-schema CSV files, matching columns by header name.

    Returns (rows, rejected): one row per data line of every accepted file,
    values as text exactly as in the file plus ``folder`` from the path; and
    one row per rejected file whose header names differ from ``schema``.
    Header-only and empty files add no rows. Duplicates are kept.
    """
    recs = csv_records(files)
    want = F.array_sort(F.array(*[F.lit(c) for c in schema]))
    ok = F.array_sort(F.col("header")) == want
    rows = recs.filter(ok).select(
        *[by_name(F.col("header"), F.col("fields"), c).alias(c) for c in schema],
        F.regexp_extract("file_path", folder_pattern, 1).alias("folder"),
    )
    headers = files.select("file_path", F.get(records(decoded(F.col("body"))), 0).alias("header")).filter(F.col("header") != "")
    rejected = headers.filter(F.array_sort(fields(F.col("header"))) != want)
    return rows, rejected


def drop_lines(files: DataFrame, pattern: str) -> DataFrame:
    """Per file, the lines that do not match ``pattern`` (a case-sensitive regular expression).

    Returns ``file_path``, ``kept`` (array of ``struct(line_no, line)``) and
    ``body`` (the filtered file's bytes). Works within each file's row: no shuffle.
    """
    per_file = spread(files).select(
        "file_path",
        F.split(decoded(F.col("body")), "\n", -1).alias("lines"),
    )
    per_file = per_file.withColumn(
        "lines",
        F.when(F.get(F.col("lines"), F.size("lines") - 1) == "", F.slice("lines", 1, F.size("lines") - 1)).otherwise(F.col("lines")),
    )
    numbered = F.transform("lines", lambda l, i: F.struct((i + 1).cast("bigint").alias("line_no"), F.regexp_replace(l, "\r$", "").alias("line"), l.alias("raw")))
    kept = F.filter(numbered, lambda s: ~s["line"].rlike(pattern))
    return per_file.select(
        "file_path",
        F.transform(kept, lambda s: F.struct(s["line_no"], s["line"])).alias("kept"),
        F.encode(F.array_join(F.transform(kept, lambda s: F.concat(s["raw"], F.lit("\n"))), ""), "UTF-8").alias("body"),
    )


def transcode(files: DataFrame, charset: str, line_end: str = "\r\n") -> DataFrame:
    """Decode files from ``charset``; returns ``file_path, lines`` (array) and the UTF-8 ``body``."""
    text = decoded(F.col("body"), charset)
    per_file = spread(files).select("file_path", text.alias("text"), F.split(text, "\r?\n", -1).alias("lines"))
    per_file = per_file.withColumn(
        "lines",
        F.when(F.get(F.col("lines"), F.size("lines") - 1) == "", F.slice("lines", 1, F.size("lines") - 1)).otherwise(F.col("lines")),
    )
    return per_file.select("file_path", "lines", F.encode("text", "UTF-8").alias("body"))


def files_per_folder(listing: DataFrame) -> DataFrame:
    """Files and bytes per folder plus a total row (folder NULL), in one rolled-up aggregation."""
    return (
        listing.select(folder_of(F.col("file_path")).alias("folder"), "size_bytes")
        .rollup("folder")
        .agg(F.count(F.lit(1)).alias("files"), F.sum("size_bytes").cast("bigint").alias("bytes"))
    )


CONNECTION_FIELDS = ["conn_type", "description", "host", "login", "password", "schema", "port", "extra"]


def keyed_json(files: DataFrame, fields: list[str]) -> tuple[DataFrame, DataFrame]:
    """One row per key of each file's top-level JSON object: ``file_path, key, rec``, field values as text.

    Files that are not one JSON object or name a key twice are rejected whole: their paths come second.
    """
    value_type = T.MapType(T.StringType(), T.StructType([T.StructField(f, T.StringType()) for f in fields]))
    text = decoded(F.col("body"))
    per_file = spread(files).select("file_path", text.alias("text"), F.json_object_keys(text).alias("keys"))
    good = is_json_object(F.col("text")) & (F.size("keys") == F.size(F.array_distinct("keys")))
    parsed = per_file.filter(good).select("file_path", F.explode(F.from_json("text", value_type)).alias("key", "rec"))
    return parsed, per_file.filter(~good).select("file_path")


def connection_records(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Connection definitions per file, ``file_path, conn_id`` and the fields, and the paths of rejected files."""
    entries, rejected = keyed_json(files, CONNECTION_FIELDS)
    return entries.select("file_path", F.col("key").alias("conn_id"), *[
        (F.col(f"rec.{f}").try_cast("bigint") if f == "port" else F.col(f"rec.{f}")).alias(f) for f in CONNECTION_FIELDS
    ]), rejected


def latest_connections(records: DataFrame) -> DataFrame:
    """Each connection as the last file (by path) that holds it defines it."""
    return records.groupBy("conn_id").agg(F.max_by(F.struct(*CONNECTION_FIELDS), "file_path").alias("r")).select("conn_id", "r.*")


def import_report(files: DataFrame, records: DataFrame, table: DataFrame) -> DataFrame:
    """What each file changes when all are imported in path order into ``table``.

    Per file: ids ``inserted``, ``replaced`` (a field differs) and ``unchanged``, and
    the ``total`` of ids afterwards. A file without records changes nothing.
    """
    history = Window.partitionBy("conn_id").orderBy(F.col("file_path").asc_nulls_first())
    steps = records.unionByName(table.withColumn("file_path", F.lit(None).cast("string"))).select(
        "file_path", "conn_id", F.struct(*CONNECTION_FIELDS).alias("rec")).select(
        "file_path", "rec", F.lag("rec").over(history).alias("before"), F.row_number().over(history).alias("n"))
    new, same = F.col("n") == 1, F.col("rec").eqNullSafe(F.col("before"))
    counts = steps.filter(F.col("file_path").isNotNull()).groupBy("file_path").agg(
        F.count_if(new).alias("inserted"), F.count_if(~new & ~same).alias("replaced"), F.count_if(~new & same).alias("unchanged"))
    per_file = files.select("file_path").join(counts, "file_path", "left").fillna(0)
    # The running total passes one row of counts per file, not the records.
    so_far = F.sum("inserted").over(Window.orderBy("file_path"))
    return per_file.select("file_path", "inserted", "replaced", "unchanged", (so_far + F.lit(table.count())).alias("total"))


def orders_per_customer(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Count and sum the orders of each customer key and add the customer's profile.

    ``orders`` holds text cells and ``folder``; repeated rows count once. Keys that are
    not whole numbers share one row. Prices that are no plain decimal add nothing,
    and dates in another form are ignored.
    """
    key, price, day = F.col("o_custkey"), F.col("o_totalprice"), F.col("o_orderdate")
    totals = orders.dropDuplicates().select(
        F.when(key.rlike(r"^[+-]?[0-9]+\z"), key.try_cast("bigint")).alias("customerid"), "folder",
        F.when(price.rlike(r"^[+-]?[0-9]+(\.[0-9]+)?\z"), price.try_cast("double")).alias("price"),
        F.when(day.rlike(r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"), F.try_to_timestamp(day, F.lit("yyyy-MM-dd HH:mm:ss"))).alias("at"),
    ).groupBy("customerid").agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(F.col("folder") == "O").alias("open_orders"),
        F.coalesce(F.sum("price"), F.lit(0.0)).alias("total_price"), F.max("at").alias("last_order"))
    profiles = customers.toDF(*[c.lower() for c in customers.columns])
    return totals.join(profiles, "customerid", "left").select(
        "customerid", "gender", "age", "annual_income", "spending_score", "orders", "open_orders", "total_price", "last_order")


def keyed_upsert(target: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Rows of ``target`` whose key is not in ``updates``, plus every update row."""
    return target.join(updates.select(key), key, "left_anti").unionByName(updates)


def json_text(value: Column, path: str) -> Column:
    """The string at ``path`` of a JSON value; NULL when it is absent or of another type."""
    found = F.try_variant_get(F.try_parse_json(value), path, "variant")
    return F.when(F.schema_of_variant(found) == "STRING", F.get_json_object(value, path))


def bulk_pairs(files: DataFrame) -> DataFrame:
    """The action and document lines of bulk files, paired in order: one row per pair.

    Returns ``collection``, ``doc_id``, ``file_path``, ``line_no`` and ``document``
    (the document's line, unchanged) and ``loaded``, which is false when the
    action does not name a collection and an id as text or the document is not
    one whole JSON object. Lines end at LF; blank ones are skipped.
    """
    lines = F.transform(F.split(decoded(F.col("body")), "\n", -1), lambda line, i: F.struct(
        (i + 1).cast("bigint").alias("line_no"), F.regexp_replace(line, r"\r\z", "").alias("line")))
    filled = spread(files).select("file_path", F.filter(lines, lambda s: s["line"].rlike(r"\S")).alias("lines"))
    halves = filled.select(
        "file_path",
        F.filter("lines", lambda s, i: i % 2 == 0).alias("action"),
        F.filter("lines", lambda s, i: i % 2 == 1).alias("document"))
    pairs = halves.select("file_path", F.explode(F.arrays_zip("action", "document")).alias("pair")).select(
        "file_path", F.col("pair.action.line").alias("action"), "pair.document.line_no", F.col("pair.document.line").alias("document"))
    named = pairs.select(
        F.when(is_json_object(F.col("action")), json_text(F.col("action"), "$.index._index")).alias("collection"),
        F.when(is_json_object(F.col("action")), json_text(F.col("action"), "$.index._id")).alias("doc_id"),
        "file_path", "line_no", "document")
    return named.withColumn("loaded", F.col("collection").isNotNull() & F.col("doc_id").isNotNull() & is_json_object(F.col("document")))
