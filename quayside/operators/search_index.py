"""The search index of the products, kept between jobs.

Each indexed document is one row: its text, its terms with their counts, and its
length. A job brings the index up to date before it searches: only documents
whose text changed are analysed, and their rows are appended as a new load. The
latest load of a document counts. Other rules make another index.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.analysis import Analyzer
from ..session import folders_in, path_exists

ENTRY = ["text", "terms", "dl"]


def index_entries(docs: DataFrame, text_col: str, analyzer: Analyzer, id_col: str = "doc_id") -> DataFrame:
    """``doc_id, text, terms, dl`` of documents with a text: ``terms`` by name with ``tf``, the positions that hold the term; ``dl`` counts positions."""
    texts = docs.filter(F.col(text_col).isNotNull()).select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    held = F.flatten(F.transform("positions", lambda p: F.array_distinct(analyzer.expand(p))))
    found = analyzer.analyze(texts, "text").select("doc_id", "text", F.size("positions").cast("long").alias("dl"), held.alias("held"))
    counted = F.transform(F.array_sort(F.array_distinct("held")), lambda t: F.struct(
        t.alias("term"), F.size(F.filter("held", lambda other: other == t)).cast("long").alias("tf")))
    return found.select("doc_id", "text", counted.alias("terms"), "dl")


def index_folder(root: str, analyzer: Analyzer) -> str:
    return f"{root}/rules={analyzer.fingerprint()}"


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """The current row of each indexed document."""
    rows = spark.read.parquet(folder)
    if len(folders_in(spark, folder)) > 1:
        rows = rows.groupBy("doc_id").agg(F.max_by(F.struct(*ENTRY), "load").alias("entry")).select("doc_id", "entry.*")
    return rows.select("doc_id", *ENTRY).filter(F.col("text").isNotNull())


def add_load(entries: DataFrame, folder: str) -> None:
    """Append rows that replace earlier ones of the same documents; a NULL text takes a document out."""
    entries.select("doc_id", *ENTRY).write.parquet(f"{folder}/load={time.time_ns()}")


def update_index(docs: DataFrame, text_col: str, analyzer: Analyzer, root: str) -> DataFrame:
    """Bring the index under ``root`` in line with ``docs``, one row per ``doc_id``, and return its rows."""
    spark, folder = docs.sparkSession, index_folder(root, analyzer)
    if not path_exists(spark, folder):
        add_load(index_entries(docs, text_col, analyzer), folder)
        return read_index(spark, folder)
    known = read_index(spark, folder).select("doc_id", F.col("text").alias("known"))
    texts = docs.filter(F.col(text_col).isNotNull()).select("doc_id", F.col(text_col).alias("text"))
    changed = texts.join(known, "doc_id", "full_outer").filter(~F.col("text").eqNullSafe(F.col("known"))).select("doc_id", "text").persist()
    if not changed.isEmpty():
        gone = changed.filter(F.col("text").isNull()).select("doc_id", F.lit(None).cast("string").alias("text"))
        add_load(index_entries(changed, "text", analyzer).unionByName(gone, allowMissingColumns=True), folder)
    changed.unpersist()
    return read_index(spark, folder)


def postings(entries: DataFrame) -> DataFrame:
    """``doc_id, term, tf, dl``: one row per term of each document."""
    return entries.select("doc_id", "dl", F.explode("terms").alias("t")).select("doc_id", "t.term", "t.tf", "dl")


def load_versions(known: DataFrame, index: DataFrame, loads: DataFrame, analyzer: Analyzer) -> DataFrame:
    """What each load makes of each of its documents: ``load, doc_id``, the new index row, ``kind`` and ``delta``.

    ``known`` has the ids that the index knows, also of documents without a text;
    ``loads`` has ``load, doc_id, text``, one row per document of a load, and loads
    follow each other by name. ``kind`` is ``added``, ``changed`` or ``unchanged``, ``delta`` the postings gained.
    """
    texts = loads.select(F.struct("load", "doc_id").alias("key"), "text")
    entries = index_entries(texts, "text", analyzer, "key").select("doc_id.load", "doc_id.doc_id", *ENTRY)
    silent = loads.filter(F.col("text").isNull()).select("load", "doc_id", F.lit(None).cast("string").alias("text"))
    before = known.select("doc_id").join(index, "doc_id", "left").withColumn("load", F.lit(None).cast("string"))
    versions = before.unionByName(entries).unionByName(silent, allowMissingColumns=True)
    postings_of = F.when(F.size("terms") > 0, F.struct("terms", "dl"))
    in_order = Window.partitionBy("doc_id").orderBy(F.asc_nulls_first("load"))
    versions = versions.withColumn("now", postings_of).withColumn("seen", F.lag(F.lit(True)).over(in_order)).withColumn("past", F.lag("now").over(in_order))
    kind = F.when(F.col("seen").isNull(), "added").when(F.col("now").eqNullSafe(F.col("past")), "unchanged").otherwise("changed")
    count = {side: F.coalesce(F.size(F.col(side)["terms"]), F.lit(0)) for side in ("now", "past")}
    count = {side: F.when(F.col(side).isNull(), 0).otherwise(size) for side, size in count.items()}
    return versions.filter(F.col("load").isNotNull()).select("load", "doc_id", *ENTRY, kind.alias("kind"), (count["now"] - count["past"]).cast("long").alias("delta"))


def load_report(names: DataFrame, versions: DataFrame, postings_before: int) -> DataFrame:
    """Per load in ``names``: documents ``added``, ``changed`` and ``unchanged``, and the ``postings`` of the index after it."""
    kinds = [F.count_if(F.col("kind") == kind).alias(kind) for kind in ("added", "changed", "unchanged")]
    totals = names.select("load").join(versions.groupBy("load").agg(*kinds, F.sum("delta").alias("delta")), "load", "left").fillna(0)
    so_far = F.sum("delta").over(Window.orderBy("load"))  # one row per load
    return totals.withColumn("postings", F.lit(postings_before) + so_far).drop("delta")
