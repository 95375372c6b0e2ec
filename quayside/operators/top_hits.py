"""The best BM25 hits of many queries at once, without scoring every document that matches.

Documents with equal terms and length have equal scores, so they are scored
once, as one profile. Each query first scores the profiles that hold its
strongest term. The k-th best of those scores is a bar: a profile without that
term is scored only if the greatest possible scores of its terms can reach it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import stored

K1 = 1.2
B = 0.75
DIGITS = 6
# Pairs of a query and a profile that one slice of a frequent term makes, and how many such slices one task takes at most on average.
SLICE_PAIRS = 1 << 18
TASK_SLICES = 4


def _weight(tf: Column, dl: Column, mean: float) -> Column:
    """The part of a term's BM25 score that depends on the document."""
    return tf * (K1 + 1) / (tf + K1 * (1 - B + B * dl / F.lit(mean)))


def profiles(entries: DataFrame, k: int) -> DataFrame:
    """The first ``k`` documents of each profile (equal terms and length), by id; ``profile`` is the first one's id."""
    same = Window.partitionBy("terms", "dl").orderBy("doc_id")
    placed = entries.withColumn("place", F.row_number().over(same)).filter(F.col("place") <= k)
    return placed.withColumn("profile", F.first("doc_id").over(same)).select("profile", "place", "doc_id", "terms", "dl")


def paired(asking: DataFrame, lists: DataFrame) -> DataFrame:
    """Join queries with the profiles that hold their ``term``. A frequent term is dealt to several slices of its list, so that tasks stay small however many pairs there are."""
    counts = asking.groupBy("term").agg(F.count("*").alias("asked_by")).join(lists.groupBy("term").agg(F.count("*").alias("held_by")), "term")
    counts = stored(counts.select("term", (F.col("asked_by") * F.col("held_by")).alias("pairs")))
    total = counts.agg(F.sum("pairs")).first()[0] or 0
    tasks = max(int(lists.sparkSession.conf.get("spark.sql.shuffle.partitions")), total // (SLICE_PAIRS * TASK_SLICES))
    # Merged, as the lists are too long to be sent to every task.
    slices = counts.select("term", F.ceil(F.col("pairs") / SLICE_PAIRS).cast("int").alias("slices")).hint("merge")
    wanted = asking.join(slices, "term").withColumn("slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))).drop("slices")
    held = lists.join(slices, "term").withColumn("slice", F.pmod(F.xxhash64("profile"), "slices").cast("int")).drop("slices")
    return wanted.repartition(tasks, "term", "slice").hint("merge").join(held.repartition(tasks, "term", "slice"), ["term", "slice"]).drop("slice")


def match_counts(query_terms: DataFrame, entries: DataFrame) -> DataFrame:
    """``query, hits``: the number of documents that hold any of a query's terms; queries without a hit have no row.

    The documents of a query's most frequent term are known from that term's count.
    Of its other terms, only documents without an earlier one are added. Documents with the same terms count together.
    """
    same = entries.groupBy(F.col("terms.term").alias("terms")).agg(F.count("*").alias("documents"), F.min("doc_id").alias("profile"))
    lists = stored(same.select("profile", "documents", "terms", F.explode("terms").alias("term")))
    counts = lists.groupBy("term").agg(F.sum("documents").alias("df"))
    asked = stored(query_terms.join(counts, "term").groupBy("query").agg(F.sort_array(F.collect_list(F.struct("df", "term")), asc=False).alias("asked")))
    later = asked.select("asked").distinct().select("asked", F.posexplode("asked").alias("place", "one")).filter("place > 0").select(
        "asked", F.expr("slice(asked.term, 1, place)").alias("earlier"), F.col("one.term").alias("term"))
    more = paired(later, lists).filter(~F.arrays_overlap("terms", "earlier")).groupBy("asked").agg(F.sum("documents").alias("more"))
    return asked.join(more, "asked", "left").select("query", (F.get("asked.df", F.lit(0)) + F.coalesce("more", F.lit(0))).alias("hits"))


def top_hits(query_terms: DataFrame, entries: DataFrame, k: int) -> DataFrame:
    """``query, rank, doc_id, score``: up to ``k`` documents per query that hold any of its terms.

    ``query_terms`` has distinct ``query, term``; ``entries`` are the rows of the
    search index. Scores are rounded to six decimals; ties go by document id.
    """
    size = entries.agg(F.count("*").alias("n"), F.avg("dl").alias("mean")).first()
    n, mean = size["n"], size["mean"] or 1.0
    members = profiles(entries.filter(F.size("terms") > 0), k)
    # Each profile once, with the weight of each of its terms and the number of its documents (k at most).
    weighed = F.map_from_entries(F.transform("terms", lambda t: F.struct(t["term"], _weight(t["tf"], F.col("dl"), mean))))
    held = members.groupBy("profile").agg(F.max("place").alias("size"))
    rows = members.filter("place = 1").join(held, "profile").select("profile", "size", weighed.alias("weights"))
    lists = stored(rows.select("profile", "size", "weights", F.explode("weights").alias("term", "weight")))

    counts = entries.select(F.explode("terms.term").alias("term")).groupBy("term").agg(F.count("*").alias("df"))
    idf = F.log(1 + (n - F.col("df") + 0.5) / (F.col("df") + 0.5))
    strength = lists.groupBy("term").agg(F.max("weight").alias("most")).join(counts, "term").select("term", idf.alias("idf"), (idf * F.col("most")).alias("most"))

    # Queries with the same terms are answered together; their terms are in order of strength.
    terms = query_terms.join(strength, "term").groupBy("query").agg(F.sort_array(F.collect_list(F.struct("most", "term", "idf")), asc=False).alias("asked"))
    asked = terms.groupBy("asked").agg(F.min("query").alias("set"))

    def scored(wanted: DataFrame) -> DataFrame:
        """Scores of the profiles found by ``wanted`` terms; each is taken by the strongest wanted term that it holds."""
        pairs = paired(wanted.withColumn("term", F.explode("by")), lists.drop("weight"))
        first = F.get(F.filter("asked.term", lambda t: F.map_contains_key("weights", t)), 0)
        score = F.aggregate("asked", F.lit(0.0), lambda total, q: total + q["idf"] * F.coalesce(F.try_element_at("weights", q["term"]), F.lit(0.0)))
        return pairs.filter(first == F.col("term")).select("set", "profile", "size", F.round(score, DIGITS).alias("score"))

    best = Window.partitionBy("set").orderBy(F.desc("score"), "profile")
    strongest = scored(asked.select("set", "asked", F.slice("asked.term", 1, 1).alias("by")))
    strongest = stored(strongest.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).drop("rank"))
    so_far = F.sum("size").over(best.rowsBetween(Window.unboundedPreceding, 0))
    bars = strongest.withColumn("documents", so_far).filter(F.col("documents") >= k).groupBy("set").agg(F.max("score").alias("bar"))
    # The terms after the first, from the strongest down: one is needed while it and all weaker ones can reach the bar together.
    left = F.transform("asked.most", lambda _, i: F.aggregate(F.slice("asked.most", i + 1, F.size("asked")), F.lit(0.0), lambda a, b: a + b))
    needed = F.filter("asked.term", lambda _, i: (i > 0) & (F.get("left", i) + 10.0**-DIGITS >= F.coalesce("bar", F.lit(0.0))))
    others = asked.join(bars, "set", "left").withColumn("left", left).select("set", "asked", needed.alias("by")).filter(F.size("by") > 0)

    ranked = strongest.unionByName(scored(others)).withColumn("rank", F.row_number().over(best))
    documents = ranked.filter(F.col("rank") <= k).select("set", "profile", "score").join(members.select("profile", "doc_id"), "profile")
    placed = documents.withColumn("rank", F.row_number().over(Window.partitionBy("set").orderBy(F.desc("score"), "doc_id"))).filter(F.col("rank") <= k)
    return terms.join(asked, "asked").select("query", "set").join(placed, "set").select("query", "rank", "doc_id", "score")
