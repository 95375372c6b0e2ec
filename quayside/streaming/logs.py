"""Application log collection: minute slices per tag, and dated message documents."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import path_exists, shared_uri
from .ledger import RecordLedger
from .sinks import epoch_append

LINE_COLUMNS = ["host", "tag", "path", "byte_offset", "read_at", "line"]
SLICE_WAIT_SECONDS = 10
# Lines per file; a larger slice is split over several files.
SLICE_FILE_LINES = 1_000_000


def slice_rows(lines: DataFrame) -> DataFrame:
    """Each line in its slice: (tag, UTC minute of ``read_at``); the text is not parsed."""
    return lines.select(
        "tag", F.date_trunc("minute", "read_at").alias("slice_start"), "host", F.col("line").alias("message"), "read_at",
        F.sha2(F.concat_ws("\u0001", *[F.col(c).cast("string") for c in LINE_COLUMNS]), 256).alias("line_key"),
    )


def with_closed_slices(lines: DataFrame) -> DataFrame:
    """The slice rows of a line stream, and once for each slice a row without ``line_key`` when its wait is over.

    The stream's watermark trails the latest ``read_at`` by the wait, and its state
    holds one count for each open slice, whatever the number of lines.
    """
    timed = lines.withWatermark("read_at", f"{SLICE_WAIT_SECONDS} seconds")
    closed = timed.groupBy("tag", F.window("read_at", "1 minute").alias("minute")).count()
    return slice_rows(lines).unionByName(closed.select("tag", F.col("minute.start").alias("slice_start")), allowMissingColumns=True)


def slice_name(tag, start):
    return F.concat(tag, F.lit("."), F.date_format(start, "yyyyMMddHHmm"))


def _file_writer(root: str):
    """Write sorted rows to one file for each ``file``; returns its name and number of lines. A file appears only when it is whole."""

    def run(batches):
        import pyarrow as pa
        import pyarrow.fs as pafs

        store, base = pafs.FileSystem.from_uri(root)
        path = part = out = None
        count, made = 0, set()

        def finish():
            out.close()
            store.move(part, f"{base}/{path}")
            return pa.record_batch([pa.array([path]), pa.array([count], pa.int64())], ["file", "lines"])

        for batch in batches:
            names = batch.column("file").to_pylist()
            texts = batch.column("json").to_pylist()
            starts = [n for n in range(len(names)) if n == 0 or names[n] != names[n - 1]]
            for start, end in zip(starts, [*starts[1:], len(names)]):
                if names[start] != path:
                    if path is not None:
                        yield finish()
                    path, count = names[start], 0
                    folder, name = path.rsplit("/", 1)
                    if folder not in made:
                        store.create_dir(f"{base}/{folder}", recursive=True)
                        made.add(folder)
                    part = f"{base}/{folder}/_{name}.{uuid.uuid4().hex}"
                    out = store.open_output_stream(part)
                out.write(("\n".join(texts[start:end]) + "\n").encode())
                count += end - start
        if path is not None:
            yield finish()

    return run


def write_slices(spark: SparkSession, batch: DataFrame, root: str, epoch: int) -> None:
    """Store a micro-batch of ``with_closed_slices``, and write the files of the slices that it closes.

    A slice's lines go to ``logs/<yyyy-MM-dd>/<tag>.<yyyyMMddHHmm>.0.json`` as JSON
    lines ``{"message": ...}``, all at once when it closes. Lines that come after
    that go to a further file with the number of the batch instead of 0, so none is
    dropped. A slice of more than ``SLICE_FILE_LINES`` lines is spread by a hash of
    each line over several files (``.0-1.json`` and so on) written by separate tasks.
    Until then lines wait in a ledger that also tells repeated ones; a batch reads
    only the days that it touches there, and a rerun of a batch replaces its own files.
    """
    batch = batch.withColumn("day", F.to_date("slice_start")).persist()
    try:
        ledger = RecordLedger(spark, f"{root}/lines", ["line_key"])
        new = ledger.admit(batch.filter("line_key IS NOT NULL"), epoch)
        closing = batch.filter("line_key IS NULL").select("day", "tag", "slice_start")
        clock = None
        if path_exists(spark, f"{root}/clock"):
            clock = spark.read.parquet(f"{root}/clock").filter(F.col("_epoch") < epoch).agg(F.max("latest")).first()[0]
        batch.filter("line_key IS NOT NULL").agg(F.max("read_at").alias("latest")).withColumn("_epoch", F.lit(epoch)).write.mode("overwrite") \
            .option("partitionOverwriteMode", "dynamic").partitionBy("_epoch").parquet(f"{root}/clock")
        due = F.col("slice_start") + F.expr(f"INTERVAL {60 + SLICE_WAIT_SECONDS} SECONDS") <= F.lit(clock)
        ready = new.filter(due).join(closing, ["day", "tag", "slice_start"], "left_anti").withColumn("part", F.lit(epoch))
        days = [r[0] for r in closing.select("day").distinct().collect()]
        if days:
            whole = ledger.records(days).join(closing, ["day", "tag", "slice_start"], "left_semi")
            ready = ready.unionByName(whole.withColumn("part", F.lit(0)))
        _write_files(spark, ready, root, epoch)
    finally:
        batch.unpersist()


def _write_files(spark: SparkSession, rows: DataFrame, root: str, epoch: int) -> None:
    """Write rows with ``part`` to the files of their slices, and list the files in ``files``."""
    keys = ["day", "tag", "slice_start", "part"]
    large = rows.groupBy(*keys).count().filter(F.col("count") > SLICE_FILE_LINES).select(*keys, F.ceil(F.col("count") / SLICE_FILE_LINES).alias("files"))
    number = F.pmod(F.xxhash64("line_key"), F.coalesce("files", F.lit(1)))
    suffix = F.concat(F.col("part").cast("string"), F.when(number > 0, F.concat(F.lit("-"), number.cast("string"))).otherwise(""))
    name = F.concat(F.lit("logs/"), F.date_format("slice_start", "yyyy-MM-dd"), F.lit("/"), slice_name(F.col("tag"), F.col("slice_start")), F.lit("."), suffix, F.lit(".json"))
    dealt = rows.join(large, keys, "left").select(name.alias("file"), F.to_json(F.struct("message")).alias("json"))
    written = dealt.repartition("file").sortWithinPartitions("file").mapInArrow(_file_writer(shared_uri(spark, root)), "file string, lines long")
    epoch_append(written, f"{root}/files", epoch)


def stored_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line collected so far with its tag, slice and host, those of open slices included."""
    if not path_exists(spark, f"{root}/lines"):
        return spark.createDataFrame([], "tag string, dt string, slice_start timestamp, host string, message string")
    return spark.read.parquet(f"{root}/lines").select("tag", F.date_format("slice_start", "yyyy-MM-dd").alias("dt"), "slice_start", "host", "message")


def read_slice_files(spark: SparkSession, root: str) -> DataFrame:
    """The slice files as written: ``message`` with ``dt``, ``slice`` and ``part`` (0, or the batch of late lines) from their names."""
    raw = spark.read.schema("message string").json(f"{root}/logs/*/*.json").withColumn("f", F.input_file_name())
    return raw.select(
        "message",
        F.regexp_extract("f", r"/logs/([^/]+)/", 1).alias("dt"),
        F.regexp_extract("f", r"/([^/]+)\.[0-9]+(?:-[0-9]+)?\.json$", 1).alias("slice"),
        F.regexp_extract("f", r"\.([0-9]+)(?:-[0-9]+)?\.json$", 1).cast("long").alias("part"),
    )


def line_events(lines: DataFrame) -> DataFrame:
    """Each incoming line as a message document stamped with its read time, for its UTC day."""
    return lines.select(F.to_date("read_at").alias("day"), F.col("read_at").alias("ts"), "host", F.col("line").alias("message"))


def slice_counts(lines: DataFrame) -> DataFrame:
    """Distinct lines, hosts and bytes (UTF-8 length plus a line end) per (tag, minute) slice."""
    unique = lines.dropDuplicates(LINE_COLUMNS)
    return unique.groupBy("tag", F.date_trunc("minute", "read_at").alias("slice_start")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("host").alias("hosts"),
        F.sum(F.octet_length("line") + 1).cast("bigint").alias("bytes"),
    )


def late_lines(lines: DataFrame) -> DataFrame:
    """Per tag and UTC day: lines with a time, and how many were read over SLICE_WAIT_SECONDS after their minute.

    Repeated rows are one line. Lines that do not start with a valid time have no minute and are left out.
    """
    written = F.regexp_extract("line", r"^([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}),[0-9]{3}", 1)
    timed = lines.distinct().withColumn("minute", F.date_trunc("minute", F.try_to_timestamp(written, F.lit("yyyy-MM-dd HH:mm:ss")))).filter(F.col("minute").isNotNull())
    late = F.col("read_at") > F.col("minute") + F.expr(f"interval {60 + SLICE_WAIT_SECONDS} seconds")
    return timed.groupBy("tag", F.to_date("minute").alias("day")).agg(
        F.count("*").alias("lines"),
        F.count_if(late).alias("late_lines"),
        F.count_distinct(F.when(late, F.col("minute"))).alias("late_slices"),
        F.coalesce(F.sum(F.when(late, F.octet_length("line") + 1)), F.lit(0)).cast("long").alias("late_bytes"),
    )
