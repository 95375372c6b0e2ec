"""Product and movie search jobs: postings, ranked hits, the search log and reports over it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.analysis import Analyzer, load_analyzer, plain_tokens
from ..operators import search as se
from ..operators import search_index as si
from ..operators.files import bulk_pairs, json_text
from ..operators.top_hits import top_hits
from ..session import checkpoint_root, path_exists, prepare, read_table, stored, work_dir
from ..sinks import parquet_sink

UTC = dt.timezone.utc
AS_OF = dt.datetime(2026, 3, 30, tzinfo=UTC)
SEARCH_K = 25
PRODUCTS = "master_product"
SUGGEST_K = 10


def _products(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, Analyzer]:
    prepare(spark)
    docs = se.current_documents(read_table(spark, tables_dir, "product_docs"))
    return docs, load_analyzer(read_table(spark, tables_dir, "analyzer_rules"))


def product_index(docs: DataFrame, analyzer: Analyzer) -> DataFrame:
    """The product search index that all jobs of this cluster share, brought up to date with ``docs``."""
    return si.update_index(docs, "name", analyzer, f"{checkpoint_root(docs.sparkSession)}/quayside/product_index")


def product_bulk_scan(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current product document per id: a later bulk line replaces an earlier one."""
    prepare(spark)
    return se.current_documents(read_table(spark, tables_dir, "product_docs")).select(
        "doc_id", "name", "price", "img_url", "prd_no", "bulk_file", "line_no")


def product_postings_build(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Analyse product names and write term-frequency postings sorted by term."""
    out = work_dir(spark, "product_postings_build", out_dir)
    docs, analyzer = _products(spark, tables_dir)
    parquet_sink(si.postings(product_index(docs, analyzer)).orderBy("term", "doc_id"), f"{out}/postings")
    return spark.read.parquet(f"{out}/postings")


def product_index_update(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load bulk files into the search index, one after another, and report what each changed in it."""
    out = work_dir(spark, "product_index_update", out_dir)
    docs, analyzer = _products(spark, tables_dir)
    index = stored(si.update_index(docs, "name", analyzer, f"{out}/index"))
    files = read_table(spark, tables_dir, "bulk_files")
    products = bulk_pairs(files).filter(F.col("loaded") & (F.col("collection") == PRODUCTS))
    latest = products.groupBy(F.col("file_path").alias("load"), "doc_id").agg(F.max_by("document", "line_no").alias("document"))
    versions = stored(si.load_versions(docs, index, latest.select("load", "doc_id", json_text(F.col("document"), "$.Name").alias("text")), analyzer))
    last = versions.groupBy("doc_id").agg(F.max_by(F.struct(*si.ENTRY), "load").alias("entry")).select("doc_id", "entry.*")
    si.add_load(last, si.index_folder(f"{out}/index", analyzer))
    before = index.agg(F.sum(F.size("terms"))).first()[0] or 0
    return si.load_report(files.select(F.col("file_path").alias("load")), versions, before).withColumnRenamed("load", "file_path")


def term_doc_count(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Number of current products whose analysed name holds each term."""
    docs, analyzer = _products(spark, tables_dir)
    return se.term_doc_count(si.postings(product_index(docs, analyzer)))


def product_search(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Top 25 BM25 hits over product names for every distinct search text."""
    docs, analyzer = _products(spark, tables_dir)
    reqs = read_table(spark, tables_dir, "search_requests").filter(F.col("action") == "search")
    queries = reqs.select(se.search_text(F.col("q")).alias("query"))
    return se.rank_products(queries, docs, analyzer, SEARCH_K, product_index(docs, analyzer))


def autocomplete_suggest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Up to ten product names for each autocomplete text longer than two characters (whole terms only)."""
    docs, analyzer = _products(spark, tables_dir)
    reqs = read_table(spark, tables_dir, "search_requests")
    queries = reqs.filter((F.col("action") == "autocomplete") & (F.length("q") > 2)).select(F.col("q").alias("query"))
    return se.rank_products(queries, docs, analyzer, SUGGEST_K, product_index(docs, analyzer)).select("query", "rank", "doc_id", "name")


def build_search_log(spark: SparkSession, tables_dir: str, wanted: Column | None = None) -> DataFrame:
    """The search log of all requests, or of the ``wanted`` ones: only their texts are ranked."""
    docs, analyzer = _products(spark, tables_dir)
    requests = read_table(spark, tables_dir, "search_requests")
    return se.search_log(requests if wanted is None else requests.filter(wanted), docs, analyzer, index=product_index(docs, analyzer))


def _before(as_of: dt.datetime, hours: int) -> Column:
    """Requests of the last ``hours`` before ``as_of``."""
    return (F.col("ts") >= F.lit(as_of - dt.timedelta(hours=hours))) & (F.col("ts") < F.lit(as_of))


def append_search_log(log: DataFrame, path: str) -> str:
    """Append log rows to a collection partitioned by UTC day of ``ts``; requests that it already holds are left out."""
    if path_exists(log.sparkSession, path):
        log = log.join(log.sparkSession.read.parquet(path).select("request_id"), "request_id", "left_anti").select(*log.columns)
    log.withColumn("day", F.to_date("ts")).hint("rebalance", "day").write.mode("append").partitionBy("day").parquet(path)
    return path


def search_log_append(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Log each search request's top hit (NULL product on a miss) into the dated search log."""
    out = work_dir(spark, "search_log_append", out_dir)
    append_search_log(build_search_log(spark, tables_dir), f"{out}/search_log")
    return spark.read.parquet(f"{out}/search_log").drop("day")


def term_time_filter(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                     user: str = "guest01", as_of: dt.datetime = AS_OF, lookback_hours: int = 24) -> DataFrame:
    """Search-log rows of one user in ``[as_of - lookback, as_of)``."""
    return build_search_log(spark, tables_dir, _before(as_of, lookback_hours) & (se.search_user(F.col("q")) == user))


def user_recent_top_items(spark: SparkSession, tables_dir: str, out_dir: str | None = None, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Per user, the ten product names found most often in the last three hours."""
    return se.recent_top_items(build_search_log(spark, tables_dir, _before(as_of, 3)), as_of, 3, 10)


def rank_list_responses(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each rank-list request answered with the user's ten most found names in the prior three hours."""
    log = build_search_log(spark, tables_dir)
    return se.rank_list(read_table(spark, tables_dir, "search_requests"), log, 3, 10)


def _searches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows of the search log without their products: it has one for each search, whatever was found."""
    prepare(spark)
    return se.search_requests(read_table(spark, tables_dir, "search_requests"))


def search_terms_count(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The ten most frequent search words of the log."""
    return se.terms_count(_searches(spark, tables_dir), 10)


def search_terms_top_approx(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The ten most frequent search words, found with a summary of fixed size."""
    return se.terms_count_approx(_searches(spark, tables_dir), 10)


def search_misses(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Search words that found no product, with miss count, distinct users and last time."""
    return se.misses(build_search_log(spark, tables_dir))


def synonym_impact(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """What the synonym rules do to each search text: hits gained or lost and a changed top product."""
    docs, analyzer = _products(spark, tables_dir)
    return se.synonym_impact(read_table(spark, tables_dir, "search_requests"), docs, analyzer)


def search_click_through(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per search word, how many searches found a product that a later rank-list answer showed the same user."""
    out = work_dir(spark, "search_click_through", out_dir)
    append_search_log(build_search_log(spark, tables_dir), f"{out}/search_log")
    log = spark.read.parquet(f"{out}/search_log").drop("day")
    requests = read_table(spark, tables_dir, "search_requests")
    return se.click_through(log, requests, se.rank_list(requests, log, 3, 10, timed=True))


def search_api_responses(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Answer every request by action: ranked hits, suggestions or a user's recent top items."""
    out = work_dir(spark, "search_api_responses", out_dir)
    docs, analyzer = _products(spark, tables_dir)
    requests = read_table(spark, tables_dir, "search_requests").dropDuplicates(["request_id"])
    texts = requests.filter(~F.col("action").isin("rank-list", "login")).select(
        "request_id", "action",
        F.when(F.col("action") == "search", se.search_text(F.col("q"))).otherwise(F.col("q")).alias("query"))
    texts = texts.filter(F.col("query").isNotNull() & (F.col("query") != ""))
    # One ranking of every distinct text serves both the answers and the search log.
    parquet_sink(se.rank_products(texts.select("query"), docs, analyzer, SEARCH_K, product_index(docs, analyzer)), f"{out}/hits")
    hits = spark.read.parquet(f"{out}/hits")
    log = se.search_log(requests, docs, analyzer, ranked=hits)
    append_search_log(log, f"{out}/search_log")
    log = spark.read.parquet(f"{out}/search_log").drop("day")
    answered = texts.join(hits, "query").select("request_id", "action", "rank", "doc_id", "name", "score")
    ranks = se.rank_list(requests, log, 3, 10).select(
        "request_id", F.lit("rank-list").alias("action"), "rank", F.lit(None).cast("string").alias("doc_id"), "name",
        F.lit(None).cast("double").alias("score"))
    return answered.unionByName(ranks)


def movie_multi_field_search(spark: SparkSession, tables_dir: str, out_dir: str | None = None, k: int = SEARCH_K) -> DataFrame:
    """Search movies by every actor name over title, plot, actors and directors; best field scores."""
    prepare(spark)
    movies = read_table(spark, tables_dir, "movies")
    return movie_search(movies, k)


MOVIE_FIELDS = ["title", "plot", "actors", "directors"]


def movie_search(movies: DataFrame, k: int) -> DataFrame:
    """The ``k`` best movies of every actor name. A movie among them is also among the ``k`` best of the field that it scores best in."""
    def tokens_of(field: str, dtype: str):
        if dtype.startswith("array"):
            return F.flatten(F.transform(F.coalesce(F.col(field), F.array().cast("array<string>")), plain_tokens))
        return F.coalesce(plain_tokens(F.col(field)), F.array().cast("array<string>"))

    types = dict(movies.dtypes)
    queries = movies.select(F.explode("actors").alias("a")).select(F.trim("a").alias("query")).filter(
        F.col("query").isNotNull() & (F.col("query") != "")).distinct()
    terms = stored(queries.select("query", F.explode(plain_tokens(F.col("query"))).alias("term")).distinct())
    best = None
    for f in MOVIE_FIELDS:
        texts = movies.select(F.col("id").alias("doc_id"), tokens_of(f, types[f]).alias("toks")).filter(F.size("toks") > 0)
        entries = stored(se.asked_entries(texts, terms))
        found = top_hits(terms, entries, k).select("query", "doc_id", "score")
        best = found if best is None else best.unionByName(found)
    ranked = se.top_k(best.groupBy("query", "doc_id").agg(F.max("score").alias("score")), k)
    return ranked.join(movies.select(F.col("id").alias("doc_id"), "title"), "doc_id").select(
        "query", F.col("rank").cast("int").alias("rank"), F.col("doc_id").alias("id"), "title", "score")
