"""The corpus operators applied to whole tables, with the columns that reports and checks compare."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.byte_tokens import decode_tokens, encode_texts
from quayside.llm.chat import format_conversations
from quayside.llm.contamination import find_contamination
from quayside.llm.disclosure import PATTERNS, find_disclosures
from quayside.llm.near_texts import near_texts
from quayside.llm.near_vectors import near_vectors
from quayside.llm.packing import pack_documents
from quayside.llm.phrases import collocations
from quayside.llm.quality import CUTOFF, learn_quality, score_quality
from quayside.llm.repeated_lines import remove_repeated_lines
from quayside.llm.repeated_windows import remove_repeated_windows
from quayside.llm.secret_scan import RULES, find_secrets
from quayside.llm.tables import read, span_list

TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"
#: One in so many documents, by the CRC-32 of its id, is held out from learning.
HELD_OUT_ONE_IN = 5


def tokenizer_path(name: str = TOKENIZER) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: str) -> F.Column:
    return F.crc32(F.encode(F.col(doc_id).cast("string"), "UTF-8")) % HELD_OUT_ONE_IN == 0


def near_duplicate_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_texts(read(spark, tables_dir, "documents"))
    return found.select(F.col("doc").alias("doc_id"), F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), F.col("component").alias("component_id"))


def text_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels of those that are not held out."""
    docs = read(spark, tables_dir, "documents")
    ranker = learn_quality(docs, read(spark, tables_dir, "labels").where(~held_out("doc_id")))
    scores = score_quality(docs, ranker).withColumnRenamed("doc", "doc_id")
    return scores.select("doc_id", F.coalesce(held_out("doc_id"), F.lit(False)).alias("held_out"), "score", (F.col("score") >= CUTOFF).cast("int").alias("predicted"))


def _span_report(found: DataFrame, base: list[str], kinds: list[str]) -> DataFrame:
    """Counts of the base kinds, a digest of their spans, and all spans."""
    kinds_found = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size("spans") - F.size(F.array_remove(kinds_found, kind))).cast("long").alias(f"n_{kind}") for kind in base]
    return found.select(F.col("doc").alias("doc_id"), *counts, F.sha2(span_list("spans", base), 256).alias("base_sha256"), span_list("spans", kinds).alias("spans"))


def secrets_in_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document."""
    return _span_report(find_secrets(read(spark, tables_dir, "documents")), ["assign", "access", "hex"], list(RULES))


def formatted_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every turn with its repaired role and its part of the rendered conversation."""
    return format_conversations(read(spark, tables_dir, "conversations")).withColumnRenamed("conv", "conv_id")


def personal_data_in_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document, and nearby words that give it away."""
    return _span_report(find_disclosures(read(spark, tables_dir, "documents")), list(PATTERNS), [*PATTERNS, "term"])


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that lie in a passage of a benchmark item, and the items found."""
    found = find_contamination(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
    return found.select(
        F.col("doc").alias("doc_id"),
        "n_words",
        F.size("hits").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding; one of each group is kept."""
    found = near_vectors(read(spark, tables_dir, "embeddings"))
    kept = F.coalesce(F.col("vec") == F.col("component"), F.lit(False))
    return found.select(F.col("vec").alias("vec_id"), F.col("links").alias("n_links"), F.col("component").alias("component_id"), kept.alias("kept"))


def texts_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's words that are left once repeated passages are removed, as counts and a digest."""
    left = remove_repeated_windows(read(spark, tables_dir, "documents"))
    return left.select(F.col("doc").alias("doc_id"), "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def texts_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its text less the blocks of lines that an earlier one has."""
    return remove_repeated_lines(read(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every piece of every tokenized document with its sequence and its place there."""
    packed = pack_documents(read(spark, tables_dir, "documents"), tokenizer_path())
    return packed.select(F.col("doc").alias("doc_id"), F.col("piece").cast("int"), "start", "length", F.col("crc32").alias("ids_crc32"), F.col("sequence").alias("sequence_id"), "offset")


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations(read(spark, tables_dir, "documents"))


def byte_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded by a byte-level vocabulary and decoded again, as digests."""
    path = tokenizer_path(BYTE_RANKS)
    back = decode_tokens(encode_texts(read(spark, tables_dir, "documents"), path), path)
    return back.select(
        F.col("doc").alias("doc_id"),
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"),
    )
