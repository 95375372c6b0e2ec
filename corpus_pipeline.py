"""Prepare the documents for training, stage by stage.

Each stage gets the documents that the one before it kept, stored as Parquet, and
returns those that it keeps; the last one returns packed sequences.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.contamination import drop_contaminated
from quayside.llm.near_texts import near_texts
from quayside.llm.packing import pack_documents
from quayside.llm.quality import keep_good, learn_quality
from quayside.llm.queries import tokenizer_path
from quayside.llm.repeated_lines import remove_repeated_lines
from quayside.llm.tables import read, shared_folder


def quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that are predicted as good, after learning from the labelled ones."""
    return keep_good(docs, learn_quality(docs, read(spark, tables_dir, "labels")))


def repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove blocks of lines that an earlier document has."""
    return remove_repeated_lines(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    others = near_texts(docs).where("doc <> component").select(F.col("doc").alias("_other"))
    return docs.join(others, docs["doc_id"] == others["_other"], "left_anti")


def contamination(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that hold a passage of the benchmark."""
    return drop_contaminated(docs, read(spark, tables_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the tokenized documents into sequences."""
    return pack_documents(docs, tokenizer_path()).withColumnRenamed("doc", "doc_id")


STAGES = [
    ("quality", quality),
    ("repeated lines", repeated_lines),
    ("near duplicates", near_duplicates),
    ("contamination", contamination),
    ("packing", packing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; what each returns is stored in a new folder of the shared checkpoint folder."""
    docs, folder = read(spark, tables_dir, "documents"), f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
