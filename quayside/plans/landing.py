"""Jobs over the landing bucket: customer tables, key-value exports, merges, text files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.cleaning import stripped_bigint, trimmed
from ..operators import customers as cu
from ..operators import files as fo
from ..operators.segments import segments
from ..session import path_exists, prepare, read_table, work_dir
from ..sinks import catalog_sink, csv_sink, files_sink, named_csv_sink, parquet_sink
from ..sources.delimited import by_name, csv_records
from ..sources.files import under

FULL = "mall/full/"
PROFILE = "mall/profile/"
SPEND = "mall/spend/"
KV_EXPORT = "export/kv/"


def landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, tables_dir, "landing_files")


def customer_csv_to_parquet(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the full customer CSV files, drop exact duplicates, write Parquet sorted by spending score."""
    out = work_dir(spark, "customer_csv_to_parquet", out_dir)
    cleaned = cu.cleaned_customers(under(landing(spark, tables_dir), FULL))
    ordered = cu.distinct_sorted(cleaned, "Spending_Score", [c for c in cleaned.columns if c != "Spending_Score"])
    parquet_sink(ordered, f"{out}/customers")
    return spark.read.parquet(f"{out}/customers")


def customer_table_clean_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Declare a text table over the full customer files, clean cells, pick integer columns, export sorted CSV."""
    out = work_dir(spark, "customer_table_clean_export", out_dir)
    table, header = cu.declared_table(under(landing(spark, tables_dir), FULL), view="mall_customers_text")
    cleaned, integer = cu.clean_and_infer(table)
    cleaned = cleaned.persist()
    score = cleaned.columns[4]
    ordered = cleaned.orderBy(*cu.numeric_text_order(F.col(score), integer[4]))
    csv_sink(ordered, f"{out}/export", single_file=True, null_value="NaN", header=header)
    names = ["customer_id", "gender", "age", "annual_income", "spending_score", "note"]
    return cleaned.toDF(*names[: len(cleaned.columns)])


def profile_spend_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Join profile and spend CSV files on the customer id and write the report in id order."""
    out = work_dir(spark, "profile_spend_report", out_dir)
    files = landing(spark, tables_dir)
    joined = cu.profile_spend_join(under(files, PROFILE), under(files, SPEND)).persist()
    ordered = joined.orderBy(F.col("customerid").asc_nulls_first())
    csv_sink(ordered, f"{out}/report", single_file=True,
             header=["customerid", "gender", "age", "Annual Income (k$)", "Spending Score (1-100)"])
    return joined


def _kv_customers(files: DataFrame) -> DataFrame:
    store = cu.kv_store(cu.kv_items(under(files, KV_EXPORT)))
    return cu.kv_typed(store, [("Gender", "S"), ("Age", "N"), ("Annual_Income", "N"), ("Spending_Score", "N")], "CustomerID")


def kv_items_sorted_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read every exported key-value item, type it and write one CSV sorted by spending score."""
    out = work_dir(spark, "kv_items_sorted_export", out_dir)
    items = _kv_customers(landing(spark, tables_dir)).persist()
    ordered = items.orderBy(F.col("Spending_Score").asc_nulls_first(), F.col("CustomerID").asc_nulls_first())
    csv_sink(ordered, f"{out}/export", single_file=True)
    return items


def spend_typed(spend_files: DataFrame) -> DataFrame:
    """Spend CSV lines with the key and both values stripped of spaces and cast to BIGINT."""
    recs = csv_records(spend_files)
    return recs.select(
        stripped_bigint(F.trim(by_name(F.col("header"), F.col("fields"), "customerid", True))).alias("customerid"),
        stripped_bigint(F.trim(F.get(F.col("fields"), 1))).alias("annual_income"),
        stripped_bigint(F.trim(F.get(F.col("fields"), 2))).alias("spending_score"),
    )


def kv_spend_join_append(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Join the stored key-value customers to the spend files and append the joined rows as CSV."""
    out = work_dir(spark, "kv_spend_join_append", out_dir)
    files = landing(spark, tables_dir)
    items = _kv_customers(files).select(
        F.col("CustomerID").alias("customerid"), F.col("Gender").alias("gender"), F.col("Age").alias("age"))
    spend = spend_typed(under(files, SPEND)).filter(F.col("customerid").isNotNull())
    joined = items.join(spend, "customerid", "inner").select(
        "customerid", "gender", "age", "annual_income", "spending_score").persist()
    csv_sink(joined.orderBy("customerid"), f"{out}/joined", mode="append", single_file=True)
    return joined


def kv_load_rows(files: DataFrame) -> DataFrame:
    recs = csv_records(under(files, FULL))
    return recs.select(
        "file_path", "record",
        stripped_bigint(F.trim(F.get(F.col("fields"), 0))).alias("customerid"),
        trimmed(F.get(F.col("fields"), 1)).alias("gender"),
        stripped_bigint(trimmed(F.get(F.col("fields"), 2))).alias("age"),
        stripped_bigint(trimmed(F.get(F.col("fields"), 3))).alias("annual_income"),
        stripped_bigint(trimmed(F.get(F.col("fields"), 4))).alias("spending_score"),
    )


def kv_loaded(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    return cu.kv_load(kv_load_rows(files), "customerid", ["file_path", "record"])


def kv_load_from_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the full customer rows as key-value items keyed by customer id, omitting empty cells."""
    out = work_dir(spark, "kv_load_from_csv", out_dir)
    items, rejected = kv_loaded(landing(spark, tables_dir))
    items = items.select("customerid", "gender", "age", "annual_income", "spending_score").persist()
    cu.kv_item_json(items, "customerid", ["customerid", "age", "annual_income", "spending_score"]) \
        .select("value").write.mode("overwrite").text(f"{out}/items")
    rejected.write.mode("overwrite").parquet(f"{out}/rejected")
    return items


def catalog_sort_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Register the full customer files as a catalog table, strip spaces, cast, export sorted by score."""
    out = work_dir(spark, "catalog_sort_export", out_dir)
    columns = cu.catalog_columns(under(landing(spark, tables_dir), FULL))
    table = catalog_sink(columns, "mall_customers", f"{out}/mall_customers")
    typed = cu.strip_cast(table, keep_as_string=["gender"]).persist()
    csv_sink(typed.orderBy(typed[f"`{typed.columns[4]}`"].asc_nulls_first()), f"{out}/export", single_file=True)
    return typed.toDF("customerid", "gender", "age", "annual_income", "spending_score", "note_1")


ORDER_COLUMNS = ["o_orderkey", "o_custkey", "o_orderstatus", "o_totalprice", "o_orderdate"]


def merge_csv_folders(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Concatenate the order CSV files of all status folders into one CSV with one header."""
    out = work_dir(spark, "merge_csv_folders", out_dir)
    rows, rejected = fo.merge_csv_folders(under(landing(spark, tables_dir), "orders/"), ORDER_COLUMNS)
    rows = rows.persist()
    csv_sink(rows, f"{out}/merged", single_file=True)
    rejected.write.mode("overwrite").parquet(f"{out}/rejected")
    return rows


def _connection_table(spark: SparkSession, path: str) -> tuple[DataFrame | None, int]:
    """The newest version of the connection table that earlier imports left, and its number (0: none yet)."""
    if not path_exists(spark, path):
        return None, 0
    versions = spark.read.parquet(path)
    newest = versions.agg(F.max("version")).first()[0] or 0
    return versions.filter(F.col("version") == newest).drop("version"), newest


def _import_connections(spark: SparkSession, tables_dir: str, out: str) -> tuple[DataFrame, DataFrame]:
    """Import the connection files into the table under ``out`` as its next version; returns the table and the report."""
    files = under(landing(spark, tables_dir), "config/")
    records, rejected = fo.connection_records(files)
    updates = fo.latest_connections(records)
    table, version = _connection_table(spark, f"{out}/connections")
    if table is None:
        table = spark.createDataFrame([], updates.schema)
    rejected.write.mode("overwrite").parquet(f"{out}/rejected_files")
    report = f"{out}/reports/{version + 1}"
    parquet_sink(fo.import_report(files, records, table), report)
    parquet_sink(fo.keyed_upsert(table, updates, "conn_id"), f"{out}/connections/version={version + 1}")
    return _connection_table(spark, f"{out}/connections")[0], spark.read.parquet(report)


def connections_upsert(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply exported connection files in path order to the connection table: replace known ids, insert new ones."""
    return _import_connections(spark, tables_dir, work_dir(spark, "connections_upsert", out_dir))[0]


def connections_reimport(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Import connection files into the table that earlier runs left and report what each file changed."""
    return _import_connections(spark, tables_dir, work_dir(spark, "connections_reimport", out_dir))[1]


def customer_order_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None, table: str = "landed_orders") -> DataFrame:
    """Each customer's profile with their orders; the merged orders stay in the catalog as ``table``.

    Every run adds ``exports/<UTC time>/customer_orders.csv`` and leaves earlier reports alone.
    """
    out = work_dir(spark, "customer_order_report", out_dir)
    files = landing(spark, tables_dir)
    rows, _ = fo.merge_csv_folders(under(files, "orders/"), ORDER_COLUMNS)
    rows = rows.select(*[F.trim(c).alias(c) for c in ORDER_COLUMNS], "folder")
    orders = catalog_sink(rows, table, f"{out}/orders", partition_by=["folder"])
    parquet_sink(fo.orders_per_customer(orders, _kv_customers(files)), f"{out}/report")
    report = spark.read.parquet(f"{out}/report")
    named_csv_sink(report.orderBy("customerid"), f"{out}/exports/{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}/customer_orders.csv")
    return report


def customer_segments(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Five segments of customers with similar income and spending score, numbered from the lowest income."""
    rows = customer_csv_to_parquet(spark, tables_dir, work_dir(spark, "customer_segments", out_dir))
    rows = rows.select("CustomerID", "Annual_Income", "Spending_Score").dropna()
    return segments(rows, ["Annual_Income", "Spending_Score"]).select("CustomerID", "Annual_Income", "Spending_Score", "segment")


def drop_matching_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None, pattern: str = "test") -> DataFrame:
    """Delete text lines containing ``pattern`` (case-sensitive) and write each file under its name."""
    out = work_dir(spark, "drop_matching_lines", out_dir)
    filtered = fo.drop_lines(under(landing(spark, tables_dir), "text/"), pattern).cache()
    files_sink(filtered.select("file_path", "body"), f"{out}/files")
    result = filtered.select("file_path", F.explode("kept").alias("k")).select("file_path", "k.line_no", "k.line")
    return result


def transcode_to_utf8(spark: SparkSession, tables_dir: str, out_dir: str | None = None, charset: str = "EUC-KR") -> DataFrame:
    """Rewrite the legacy EUC-KR customer export as UTF-8 CSV files."""
    out = work_dir(spark, "transcode_to_utf8", out_dir)
    rewritten = fo.transcode(under(landing(spark, tables_dir), "mall/legacy_euckr/"), charset).persist()
    files_sink(rewritten.select("file_path", "body"), f"{out}/files")
    return rewritten.select("file_path", F.posexplode("lines").alias("pos", "line")).select(
        "file_path", (F.col("pos") + 1).cast("bigint").alias("line_no"), "line")


def split_columns(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split the cleaned customer table into profile and spend tables sharing the key."""
    out = work_dir(spark, "split_columns", out_dir)
    cleaned = cu.cleaned_customers(under(landing(spark, tables_dir), FULL)).dropDuplicates()
    cleaned = cleaned.select(*cu.CUSTOMER_FIELDS).cache()
    profile = cleaned.select("CustomerID", "Gender", "Age")
    spend = cleaned.select("CustomerID", "Annual_Income", "Spending_Score")
    csv_sink(profile, f"{out}/profile")
    csv_sink(spend, f"{out}/spend")
    return profile.withColumn("part", F.lit("profile")).unionByName(
        spend.withColumn("part", F.lit("spend")), allowMissingColumns=True
    ).select("part", *cu.CUSTOMER_FIELDS)


def profile_csv_validate(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check profile records against ``customerid BIGINT, gender STRING, age INT``; quarantine failures with a reason."""
    out = work_dir(spark, "profile_csv_validate", out_dir)
    recs = csv_records(under(landing(spark, tables_dir), PROFILE))
    key = F.trim(F.get(F.col("fields"), 0))
    age = F.trim(F.get(F.col("fields"), 2))
    key_ok = key.rlike(r"^[0-9]+$") & key.try_cast("bigint").isNotNull()
    age_ok = (age == "") | (age.rlike(r"^[0-9]+$") & age.try_cast("int").isNotNull())
    reason = (
        F.when(F.size("fields") != 3, F.lit("field_count"))
        .when(~key_ok, F.lit("bad_key"))
        .when(~age_ok, F.lit("bad_age"))
    )
    checked = recs.select(
        "file_path", "record", reason.alias("reason"), key.alias("k"), age.alias("a"),
        trimmed(F.get(F.col("fields"), 1)).alias("gender"),
    ).select(
        "file_path", "record",
        F.when(F.col("reason").isNull(), F.col("k").try_cast("bigint")).alias("customerid"),
        "gender",
        F.when(F.col("reason").isNull() & (F.col("a") != ""), F.col("a").try_cast("int")).alias("age"),
        F.col("reason").isNull().alias("valid"),
        "reason",
    )
    checked.write.mode("overwrite").parquet(f"{out}/checked")
    result = spark.read.parquet(f"{out}/checked")
    result.filter("valid").select("customerid", "gender", "age").write.mode("overwrite").parquet(f"{out}/valid")
    result.filter(~F.col("valid")).select("file_path", "record", "reason").write.mode("overwrite").parquet(f"{out}/quarantine")
    return result


def files_per_folder(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Count landed files and bytes per folder, with a total row."""
    return fo.files_per_folder(landing(spark, tables_dir).select("file_path", "size_bytes"))
