"""Migration work: document loads and exports, bounded dumps, snapshots, archives, copies, reconciliation."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import shared_uri


# --- documents ------------------------------------------------------------

def apply_mapping(docs: DataFrame, mapping: dict[str, str], id_col: str) -> DataFrame:
    """Cast each mapped field to its declared type (``try_cast``: a bad value becomes NULL); keep extra fields."""
    cols = []
    for c in docs.columns:
        target = mapping.get(c)
        cols.append(F.col(c).try_cast(target).alias(c) if target and target != dict(docs.dtypes)[c] else F.col(c))
    return docs.select(*cols).dropDuplicates([id_col])


def export_text(docs: DataFrame) -> DataFrame:
    """Every field as text: numbers in plain decimal, timestamps as UTC ``yyyy-MM-ddTHH:mm:ssZ``, lists as JSON."""
    cols = []
    for name, dtype in docs.dtypes:
        c = F.col(name)
        if dtype.startswith("array") or dtype.startswith("struct") or dtype.startswith("map"):
            cols.append(F.to_json(c).alias(name))
        elif dtype == "timestamp":
            cols.append(F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias(name))
        else:
            cols.append(c.cast("string").alias(name))
    return docs.select(*cols)


def bulk_json_lines(docs: DataFrame, id_col: str, source_cols: list[str]) -> DataFrame:
    """One JSON line per document ``{_id, _source: {...}}``, NULL fields written as null."""
    body = F.struct(F.col(id_col).alias("_id"), F.struct(*[F.col(c) for c in source_cols]).alias("_source"))
    return docs.select(F.to_json(body, {"ignoreNullFields": "false"}).alias("value"))


def records_per_file(lines: DataFrame, target_bytes: int) -> int:
    """Rows per output file so files come out near ``target_bytes`` (from the mean line size; approximate)."""
    mean = lines.agg(F.avg(F.octet_length("value") + 1)).first()[0] or 1.0
    return max(1, int(target_bytes // mean))


def dump_json_lines(lines: DataFrame, path: str, target_bytes: int) -> int:
    n = records_per_file(lines, target_bytes)
    lines.write.mode("overwrite").option("maxRecordsPerFile", n).text(path)
    return n


# --- snapshots --------------------------------------------------------------

SNAPSHOT_BUCKETS = 32
# A NULL keeps its place in the text, so moving a value between columns changes the hash; times keep their microseconds.
ROW_TEXT = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def _bucketed(df: DataFrame, buckets: int) -> DataFrame:
    row_hash = F.xxhash64(F.to_json(F.struct(*[F.col(c) for c in df.columns]), ROW_TEXT))
    return df.withColumn("_row_hash", row_hash).withColumn("_bucket", F.pmod("_row_hash", F.lit(buckets)).cast("int"))


def snapshot(spark: SparkSession, tables: dict[str, DataFrame], repo: str, name: str, buckets: int = SNAPSHOT_BUCKETS) -> DataFrame:
    """Save ``tables`` as snapshot ``name``; only buckets whose content changed since the repository's
    latest snapshot are written. Returns the snapshot's manifest rows.

    Rows are spread over hash buckets; a bucket's fingerprint is its row count
    and the sum of its row hashes. The manifest maps each (table, bucket) to
    the snapshot that holds its data.
    """
    manifest_path = f"{repo}/_manifest"
    try:
        prior = spark.read.parquet(manifest_path)
        last = prior.agg(F.max("taken_at")).first()[0]
        prior = prior.filter(F.col("taken_at") == F.lit(last))
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        prior = None
    taken = dt.datetime.now(dt.timezone.utc)
    rows = []
    for table, df in tables.items():
        b = _bucketed(df, buckets).cache()
        prints = b.groupBy("_bucket").agg(F.count(F.lit(1)).alias("rows"), F.sum(F.col("_row_hash").cast("decimal(38,0)")).alias("fingerprint"))
        if prior is not None:
            old = prior.filter(F.col("table") == table).select(F.col("bucket").alias("_bucket"), F.col("rows").alias("old_rows"),
                                                                F.col("fingerprint").alias("old_fp"), F.col("holder").alias("old_holder"))
            cmp = prints.join(old, "_bucket", "left")
        else:
            cmp = prints.withColumn("old_rows", F.lit(None).cast("long")).withColumn("old_fp", F.lit(None).cast("decimal(38,0)")) \
                .withColumn("old_holder", F.lit(None).cast("string"))
        cmp = cmp.withColumn("changed", F.col("old_fp").isNull() | (F.col("old_fp") != F.col("fingerprint")) | (F.col("old_rows") != F.col("rows")))
        plan = cmp.select("_bucket", "rows", "fingerprint", "changed",
                          F.when(F.col("changed"), F.lit(name)).otherwise(F.col("old_holder")).alias("holder")).collect()
        changed = [r["_bucket"] for r in plan if r["changed"]]
        if changed:
            (b.filter(F.col("_bucket").isin(changed)).drop("_row_hash").hint("rebalance", "_bucket").write.mode("overwrite")
             .partitionBy("_bucket").parquet(f"{repo}/data/snapshot={name}/table={table}"))
        rows += [(name, table, int(r["_bucket"]), int(r["rows"]), r["fingerprint"], r["holder"], bool(r["changed"]), taken) for r in plan]
        b.unpersist()
    schema = "snapshot string, table string, bucket int, rows long, fingerprint decimal(38,0), holder string, written boolean, taken_at timestamp"
    man = spark.createDataFrame(rows, schema)
    man.write.mode("append").parquet(manifest_path)
    return man


def fingerprints(df: DataFrame, buckets: int = SNAPSHOT_BUCKETS) -> DataFrame:
    """Per hash bucket: row count and the sum of row hashes (equal multisets give equal fingerprints)."""
    return _bucketed(df, buckets).groupBy(F.col("_bucket").alias("bucket")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.col("_row_hash").cast("decimal(38,0)")).alias("fingerprint"))


def restore(spark: SparkSession, repo: str, name: str, tables: list[str]) -> tuple[dict[str, DataFrame], list[str]]:
    """Tables of snapshot ``name`` read from the buckets that hold them; names not in it are skipped and returned."""
    man = spark.read.parquet(f"{repo}/_manifest").filter(F.col("snapshot") == name).collect()
    out, skipped = {}, []
    for t in tables:
        parts = [r for r in man if r["table"] == t]
        if not parts:
            skipped.append(t)
            continue
        paths = [f"{repo}/data/snapshot={r['holder']}/table={t}/_bucket={r['bucket']}" for r in parts if r["rows"] > 0]
        out[t] = spark.read.parquet(*paths) if paths else None
    return out, skipped


# --- aged partitions -------------------------------------------------------

def archive_aged_days(spark: SparkSession, log: DataFrame, day_col: str, as_of: dt.datetime, min_age: dt.timedelta,
                      archive: str) -> DataFrame:
    """Copy each day at least ``min_age`` old and not yet archived; record it in the manifest. Deletes nothing.

    Returns the days archived by this call. A day copied by a run that stopped before
    the manifest was written is copied again in place, not twice.
    """
    manifest_path = f"{archive}/_manifest"
    cutoff = (as_of - min_age).date() if isinstance(as_of, dt.datetime) else as_of - min_age
    aged = log.filter(F.col(day_col) <= F.lit(cutoff))
    try:
        done = spark.read.parquet(manifest_path).select(F.col("day").alias(day_col))
        aged = aged.join(done, day_col, "left_anti")
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
    aged = aged.cache()
    aged.hint("rebalance", day_col).write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy(day_col).parquet(f"{archive}/data")
    archived = aged.groupBy(F.col(day_col).alias("day")).agg(F.count(F.lit(1)).alias("docs"))
    recorded = f"{manifest_path}/run={uuid.uuid4().hex}"
    archived.write.parquet(recorded)
    aged.unpersist()
    return spark.read.parquet(recorded)


# --- copies ----------------------------------------------------------------

def destination_sizes(files: DataFrame, dst_root: str) -> DataFrame:
    """Each source path with the size of the same path under ``dst_root`` (NULL when absent), stat'ed on executors."""
    root = shared_uri(files.sparkSession, dst_root.rstrip("/"))

    def stat(batches):
        import pandas as pd
        import pyarrow.fs as pafs

        fs, base = pafs.FileSystem.from_uri(root)
        for pdf in batches:
            infos = fs.get_file_info([f"{base}/{p}" for p in pdf["file_path"]])
            sizes = [i.size if i.type == pafs.FileType.File else None for i in infos]
            yield pd.DataFrame({"file_path": pdf["file_path"], "dst_size": pd.array(sizes, dtype="Int64")})

    return files.select("file_path").mapInPandas(stat, "file_path string, dst_size long")


def files_to_copy(files: DataFrame, dst_root: str) -> DataFrame:
    """Source files with no destination file of the same size."""
    sizes = destination_sizes(files, dst_root)
    return files.join(sizes, "file_path").filter(F.col("dst_size").isNull() | (F.col("dst_size") != F.col("size_bytes"))).drop("dst_size")


# --- reconciliation ----------------------------------------------------------

def reconcile(source: DataFrame, target: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """Label each key in either side equal, changed, missing (source only) or extra (target only)."""
    s = source.select(key, F.struct(*[F.col(f) for f in fields]).alias("s"))
    t = target.select(key, F.struct(*[F.col(f) for f in fields]).alias("t"))
    j = s.join(t, key, "full_outer")
    same = F.lit(True)
    for f in fields:
        same = same & F.col(f"s.{f}").eqNullSafe(F.col(f"t.{f}"))
    status = (F.when(F.col("t").isNull(), F.lit("missing")).when(F.col("s").isNull(), F.lit("extra"))
              .when(same, F.lit("equal")).otherwise(F.lit("changed")))
    return j.select(key, status.alias("status"))
