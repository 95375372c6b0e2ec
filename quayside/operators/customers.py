"""Customer table cleaning, key-value items and profile/spend joins.

The landed customer files come as one full table (``mall/full/``), as a
profile and a spending table that share the customer id (``mall/profile/``,
``mall/spend/``), and as key-value store exports (``export/kv/``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.cleaning import (
    DIGITS,
    blank_to_null,
    catalog_names,
    clean_names,
    plain_decimal,
    stripped_bigint,
    trimmed,
    whitespace_cleaned,
)
from ..sources.delimited import by_name, by_position, csv_records, header_names
from ..sources.files import decoded, spread

CUSTOMER_FIELDS = ["CustomerID", "Gender", "Age", "Annual_Income", "Spending_Score"]


def cleaned_customers(full_files: DataFrame) -> DataFrame:
    """Full customer CSV rows with clean names, spaces stripped and numbers cast.

    Every column but ``Gender`` loses all spaces and becomes BIGINT (NULL when
    not a whole number); ``Gender`` is trimmed text. Names follow the header
    rule of :func:`clean_names`; columns are taken by header position.
    """
    names = clean_names(header_names(full_files))
    recs = csv_records(full_files)
    cols = []
    for i, n in enumerate(names):
        v = F.trim(by_position(F.col("fields"), i))
        cols.append((blank_to_null(v) if n == "Gender" else stripped_bigint(v)).alias(n))
    return recs.select(*cols)


def distinct_sorted(df: DataFrame, by: str, tiebreak: list[str]) -> DataFrame:
    """Exact duplicates removed first, then a total order (NULLs first) so ties are stable."""
    order = [F.col(by).asc_nulls_first()] + [F.col(c).asc_nulls_first() for c in tiebreak]
    return df.dropDuplicates().orderBy(*order)


def declared_table(full_files: DataFrame, view: str | None = None) -> tuple[DataFrame, list[str]]:
    """All-text table over the CSV files, named by the header; optionally registered as a view."""
    header = header_names(full_files)
    recs = csv_records(full_files)
    safe = [f"c{i}" for i in range(len(header))]
    table = recs.select(*[by_position(F.col("fields"), i).alias(safe[i]) for i in range(len(header))])
    if view:
        table.toDF(*header).createOrReplaceTempView(view)
    return table, header


def clean_and_infer(table: DataFrame) -> tuple[DataFrame, list[bool]]:
    """Cells lose carriage returns and surrounding white space (empty is NULL).

    A column is integer when every non-NULL cell over the whole input is only
    ASCII digits; one aggregation pass decides all columns. Integer columns are
    rewritten in plain decimal.
    """
    cleaned = table.select(*[whitespace_cleaned(F.col(c)).alias(c) for c in table.columns])
    flags_row = cleaned.agg(
        *[F.coalesce(F.bool_and(F.col(c).rlike(DIGITS)), F.lit(True)).alias(c) for c in cleaned.columns]
    ).collect()[0]
    flags = [bool(flags_row[c]) for c in cleaned.columns]
    out = cleaned.select(
        *[(plain_decimal(F.col(c)) if f else F.col(c)).alias(c) for c, f in zip(cleaned.columns, flags)]
    )
    return out, flags


def numeric_text_order(c: Column, integer: bool) -> list[Column]:
    """Sort keys for text holding plain-decimal integers (by length, then text) or for text."""
    if integer:
        return [F.length(c).asc_nulls_first(), c.asc_nulls_first()]
    return [c.asc_nulls_first()]


def catalog_columns(full_files: DataFrame) -> DataFrame:
    """All-text table over the CSV files, trimmed, its columns named by the header in lower case."""
    names = catalog_names(header_names(full_files))
    return csv_records(full_files).select(*[F.trim(by_position(F.col("fields"), i)).alias(n) for i, n in enumerate(names)])


def strip_cast(df: DataFrame, keep_as_string: list[str]) -> DataFrame:
    """Every column except ``keep_as_string`` loses all spaces and becomes BIGINT."""
    return df.select(*[(df[f"`{c}`"] if c in keep_as_string else stripped_bigint(df[f"`{c}`"])).alias(c) for c in df.columns])


def profile_spend_join(profile_files: DataFrame, spend_files: DataFrame, key: str = "customerid") -> DataFrame:
    """Inner join of profile and spend lines on the trimmed text key (any letter case).

    Repeated lines multiply; the key is cast to BIGINT after the join.
    """
    prof = csv_records(profile_files).select(
        trimmed(by_name(F.col("header"), F.col("fields"), key, case_insensitive=True)).alias("k"),
        trimmed(by_name(F.col("header"), F.col("fields"), "gender", case_insensitive=True)).alias("gender"),
        trimmed(by_name(F.col("header"), F.col("fields"), "age", case_insensitive=True)).alias("age"),
    )
    spend = csv_records(spend_files).select(
        trimmed(by_name(F.col("header"), F.col("fields"), key, case_insensitive=True)).alias("k"),
        trimmed(by_position(F.col("fields"), 1)).alias("annual_income"),
        trimmed(by_position(F.col("fields"), 2)).alias("spending_score"),
    )
    joined = prof.filter(F.col("k").isNotNull()).join(spend.filter(F.col("k").isNotNull()), "k", "inner")
    return joined.select(
        F.when(F.col("k").rlike(r"^[+-]?[0-9]+$"), F.col("k").try_cast("bigint")).alias("customerid"),
        "gender", "age", "annual_income", "spending_score",
    )


# --- key-value items -------------------------------------------------------

KV_ITEM_SCHEMA = T.StructType([
    T.StructField("Item", T.MapType(T.StringType(), T.StructType([
        T.StructField("S", T.StringType()),
        T.StructField("N", T.StringType()),
    ])))
])


def file_lines(files: DataFrame, charset: str = "UTF-8") -> DataFrame:
    """One row per line: ``file_path, line_no`` (1-based), ``line`` (CR of CRLF removed).

    A trailing line end does not start an extra line; a last line without one counts.
    """
    per_file = spread(files).select(
        "file_path",
        F.split(decoded(F.col("body"), charset), "\n", -1).alias("lines"),
    ).withColumn(
        "lines",
        F.when(F.get(F.col("lines"), F.size("lines") - 1) == "", F.slice("lines", 1, F.size("lines") - 1)).otherwise(F.col("lines")),
    )
    return per_file.select("file_path", F.posexplode("lines").alias("pos", "raw")).select(
        "file_path",
        (F.col("pos") + 1).cast("bigint").alias("line_no"),
        F.regexp_replace("raw", "\r$", "").alias("line"),
    )


def kv_items(export_files: DataFrame, key: str = "CustomerID") -> DataFrame:
    """Parse exported items ``{"Item": {attr: {"S"|"N": text}}}`` with their order.

    Returns ``key_value`` (the key's N value as BIGINT), the attribute map,
    and ``file_path, line_no`` for ordering. Every line of every file is read.
    """
    lines = file_lines(export_files).filter(F.trim("line") != "")
    parsed = lines.select(
        "file_path", "line_no",
        F.from_json("line", KV_ITEM_SCHEMA).getField("Item").alias("item"),
    )
    return parsed.select(
        F.try_element_at("item", F.lit(key)).getField("N").try_cast("bigint").alias("key_value"),
        "item", "file_path", "line_no",
    )


def kv_store(items: DataFrame) -> DataFrame:
    """One item per key: the last line (files in path order, then line order) replaces earlier ones whole."""
    return (
        items.filter(F.col("key_value").isNotNull())
        .groupBy("key_value")
        .agg(F.max_by("item", F.struct("file_path", "line_no")).alias("item"))
    )


def kv_attr(item: Column, name: str, kind: str) -> Column:
    v = F.try_element_at(item, F.lit(name)).getField(kind)
    return v.try_cast("bigint") if kind == "N" else v


def kv_typed(store: DataFrame, schema: list[tuple[str, str]], key_name: str) -> DataFrame:
    """Typed columns from stored items: ``schema`` lists (attribute, ``S`` or ``N``); absent is NULL."""
    return store.select(
        F.col("key_value").alias(key_name),
        *[kv_attr(F.col("item"), a, k).alias(a) for a, k in schema],
    )


def kv_load(rows: DataFrame, key: str, order: list[str]) -> tuple[DataFrame, DataFrame]:
    """Keyed items from rows: the last row per key (by ``order``) replaces the whole item.

    Rows whose key is NULL are returned separately as rejected.
    """
    attrs = [c for c in rows.columns if c not in (key, *order)]
    latest = (
        rows.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max_by(F.struct(*attrs), F.struct(*order)).alias("r"))
        .select(key, "r.*")
    )
    return latest, rows.filter(F.col(key).isNull())


def kv_item_json(items: DataFrame, key: str, numeric: list[str]) -> DataFrame:
    """Items as export lines ``{"Item": {attr: {"S"|"N": text}}}``; NULL attributes are omitted."""
    entries = [
        F.struct(F.lit(c).alias("k"), F.struct((F.lit(None).cast("string") if c in numeric else F.col(c).cast("string")).alias("S"),
                                               (F.col(c).cast("string") if c in numeric else F.lit(None).cast("string")).alias("N")).alias("v"))
        for c in items.columns
    ]
    m = F.map_from_entries(F.filter(F.array(*entries), lambda e: F.coalesce(e["v"]["S"], e["v"]["N"]).isNotNull()))
    return items.select(F.col(key), F.to_json(F.struct(m.alias("Item")), {"ignoreNullFields": "true"}).alias("value"))
