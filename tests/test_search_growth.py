"""Search jobs where a few terms or one user make most pairs of queries and documents."""

import datetime as dt
import random

from pyspark.sql import functions as F

from quayside.operators import search as se
from quayside.operators import top_hits as th
from quayside.plans import search


def test_match_counts_with_frequent_terms_in_slices(spark, monkeypatch):
    monkeypatch.setattr(th, "SLICE_PAIRS", 20)
    rng = random.Random(3)
    docs = {f"d{n:03}": sorted({rng.choice("aaabbcdefg") for _ in range(rng.randint(0, 4))}) for n in range(300)}
    queries = {f"q{n}": {rng.choice("aabcdefgxy") for _ in range(rng.randint(1, 4))} for n in range(60)} | {"none": {"x", "y"}}
    entries = spark.createDataFrame([(d, [(t, 1) for t in held], len(held)) for d, held in docs.items()], "doc_id string, terms array<struct<term: string, tf: bigint>>, dl long")
    asked = spark.createDataFrame([(q, t) for q, terms in queries.items() for t in terms], "query string, term string")
    want = {q: sum(1 for held in docs.values() if terms & set(held)) for q, terms in queries.items()}
    assert {r["query"]: r["hits"] for r in th.match_counts(asked, entries).collect()} == {q: n for q, n in want.items() if n}
    ranked = {k: {(r["query"], r["rank"], r["doc_id"], r["score"]) for r in th.top_hits(asked, entries, k).collect()} for k in (1, 400)}
    assert {q for q, *_ in ranked[1]} == {q for q, n in want.items() if n} and len(ranked[400]) == sum(want.values())
    assert ranked[1] == {r for r in ranked[400] if r[1] == 1}


def test_a_movie_search_shuffles_only_the_best_of_each_field(spark, monkeypatch):
    # People and titles are made up for the test.
    rows = [(f"m{n:03}", "Ann Lee" if n % 7 == 0 else "Plain", f"A film with Ann and {'Lee ' * (n % 5)}", ["Ann Lee", f"Ann Nr{n}"][: 1 + n % 2], None) for n in range(200)]
    movies = spark.createDataFrame(rows, "id string, title string, plot string, actors array<string>, directors array<string>")
    sizes, top_k = [], se.top_k
    monkeypatch.setattr(se, "top_k", lambda scored, k: sizes.append(scored.groupBy("query").count().agg(F.max("count")).first()[0]) or top_k(scored, k))
    few = {tuple(r) for r in search.movie_search(movies, 5).collect()}
    every = {tuple(r) for r in search.movie_search(movies, 200).collect()}
    assert sizes[0] <= 4 * 5 and few == {r for r in every if r[1] <= 5}


def test_rank_lists_join_no_request_with_the_names_before_it(spark):
    start = dt.datetime(2026, 3, 5)
    requests = spark.createDataFrame([("r", "rank-list", "busy", start)], "request_id string, action string, q string, ts timestamp")
    log = spark.createDataFrame([("busy", "x", start - dt.timedelta(hours=h)) for h in (0, 1, 3, 4)], "user_name string, name string, ts timestamp")
    answers = se.rank_list(requests, log, 3, 10)
    assert [tuple(r) for r in answers.collect()] == [("r", "busy", 1, "x", 2)]
    assert "Join Inner" not in answers._jdf.queryExecution().optimizedPlan().toString()


def _broadcast_rows(df):
    """Rows that each broadcast of the finished query ``df`` sent to every task."""
    plan, sent = df._jdf.queryExecution().executedPlan(), []

    def walk(node):
        kind = node.getClass().getSimpleName()
        if kind == "BroadcastExchangeExec":
            sent.append(node.metrics().apply("numOutputRows").value())
        inner = node.executedPlan() if kind == "AdaptiveSparkPlanExec" else node.plan() if kind.endswith("QueryStageExec") else None
        if inner is not None:
            walk(inner)
        children = node.children()
        for i in range(children.size()):
            walk(children.apply(i))

    walk(plan)
    return sent


def test_pairing_sends_no_lists_to_every_task(spark):
    lists = th.stored(spark.range(4000).select(F.format_string("d%05d", "id").alias("profile"), F.concat(F.lit("t"), F.col("id") % 4).alias("term")))
    asking = th.stored(spark.createDataFrame([("q", "t1"), ("r", "t2"), ("r", "none")], "set string, term string"))
    pairs = th.paired(asking, lists)
    assert len(pairs.collect()) == 2000
    assert _broadcast_rows(pairs) == []


def test_answers_know_the_time_of_their_request(spark):
    start = dt.datetime(2026, 3, 5)
    requests = spark.createDataFrame([("r", "rank-list", "ann", start)], "request_id string, action string, q string, ts timestamp")
    log = spark.createDataFrame([("ann", "tea", "Tea", "p1", start - dt.timedelta(hours=1))], "user_name string, search_word string, name string, prd_no string, ts timestamp")
    answers = se.rank_list(requests, log, 3, 10, timed=True)
    assert [tuple(r) for r in answers.collect()] == [("r", "ann", 1, "Tea", 1, start)]
    # No requests are needed to look the time up.
    assert [tuple(r) for r in se.click_through(log, requests.limit(0), answers).collect()] == [("tea", 1, 1, 1.0)]


def test_answers_to_requests_are_not_joined_with_all_requests(spark, scratch):
    # Requests and products are made up for the test.
    start = dt.datetime(2026, 3, 5)
    asked = [("1", start, "search", "tea/ann"), ("2", start + dt.timedelta(hours=1), "rank-list", "ann")]
    spark.createDataFrame(asked, "request_id string, ts timestamp, action string, q string").write.parquet(f"{scratch}/search_requests.parquet")
    docs = "doc_id string, bulk_file string, line_no long, name string, price long, img_url string, prd_no string"
    spark.createDataFrame([("d1", "b", 2, "tea", 5, None, "p1")], docs).write.parquet(f"{scratch}/product_docs.parquet")
    spark.createDataFrame([(1, "user_word", "tea")], "rule_id long, kind string, line string").write.parquet(f"{scratch}/analyzer_rules.parquet")
    answers = search.search_api_responses(spark, scratch)
    assert sorted(tuple(r)[:5] for r in answers.collect()) == [("1", "search", 1, "d1", "tea"), ("2", "rank-list", 1, None, "tea")]
    assert "Join Inner, (request_id" not in answers._jdf.queryExecution().optimizedPlan().toString()
