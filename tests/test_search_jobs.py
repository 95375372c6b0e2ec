"""Search jobs against a plain-Python analyzer, BM25 ranker and search log."""

import datetime as dt
import math
from collections import Counter

import pytest

from quayside.functions.analysis import parse_rules
from quayside.operators import search as se
from quayside.plans import search

from . import search_brute as sb
from .compare import norm
from .conftest import tables

DATA = ["sf0.001", "odd"]
AS_OF = dt.datetime(2026, 3, 30)


def rows(df):
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


@pytest.fixture(scope="module", params=DATA)
def world(request):
    folder = tables(request.param)
    log, an, docs, idx = sb.search_log(folder)
    return folder, log, an, docs, idx


def test_analysis_rules(spark):
    an = parse_rules([("user_word", "아이스커피"), ("user_word", "무선이어폰"),
                      ("synonym", "아이스 커피,냉커피=>아이스커피"), ("synonym", "이어폰,earbuds=>무선이어폰"),
                      ("synonym", "# comment"), ("synonym", ""), ("synonym", "노트북,랩탑,laptop")])
    df = spark.createDataFrame([("500ml 아이스커피맛",), ("아이스 커피 커피",), ("랩탑 이어폰",), ("",)], "t string")
    got = [r["positions"] for r in an.analyze(df, "t").collect()]
    assert got == [["500", "ml", "아이스커피", "맛"], ["아이스커피", "커피"], ["랩탑", "무선이어폰"], []]


def test_bm25_hand_computed(spark):
    an = parse_rules([])
    docs = spark.createDataFrame([("a", "red apple"), ("b", "red red car"), ("c", "blue car")], "doc_id string, name string")
    got = se.rank_products(spark.createDataFrame([("red",)], "query string"),
                           docs.withColumn("prd_no", docs.doc_id), an, 25).collect()
    # N = 3, df(red) = 2, avgdl = 7/3; tf: a = 1 (dl 2), b = 2 (dl 3).
    idf = math.log(1 + (3 - 2 + 0.5) / (2 + 0.5))
    sa = idf * 1 * 2.2 / (1 + 1.2 * (0.25 + 0.75 * 2 / (7 / 3)))
    sb_ = idf * 2 * 2.2 / (2 + 1.2 * (0.25 + 0.75 * 3 / (7 / 3)))
    assert [(r["rank"], r["doc_id"], r["score"]) for r in got] == [(1, "b", round(sb_, 6)), (2, "a", round(sa, 6))]


def test_product_search(spark, world):
    folder, log, an, docs, idx = world
    queries = {sb.split_q(r["q"])[0] for r in sb.read(folder, "search_requests") if r["action"] == "search"}
    expected = [(q, rk, d, docs[d]["name"], docs[d]["prd_no"], s)
                for q in queries if q for rk, d, s in sb.rank(q, an, idx, 25)]
    assert rows(search.product_search(spark, folder)) == Counter(tuple(norm(x) for x in e) for e in expected)


def test_product_search_shuffled_index(spark, world, monkeypatch):
    """A postings table too large to broadcast is shuffle-joined on term, with the same hits."""
    folder, log, an, docs, idx = world
    queries = {sb.split_q(r["q"])[0] for r in sb.read(folder, "search_requests") if r["action"] == "search"}
    expected = [(q, rk, d, docs[d]["name"], docs[d]["prd_no"], s)
                for q in queries if q for rk, d, s in sb.rank(q, an, idx, 25)]
    monkeypatch.setattr(se, "BROADCAST_POSTINGS_ROWS", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        ranked = search.product_search(spark, folder)
        got = rows(ranked)
        plan = ranked._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" not in plan
    assert got == Counter(tuple(norm(x) for x in e) for e in expected)


def test_autocomplete_suggest(spark, world):
    folder, log, an, docs, idx = world
    queries = {r["q"] for r in sb.read(folder, "search_requests")
               if r["action"] == "autocomplete" and r["q"] is not None and len(r["q"]) > 2}
    expected = [(q, rk, d, docs[d]["name"]) for q in queries for rk, d, _ in sb.rank(q, an, idx, 10)]
    assert rows(search.autocomplete_suggest(spark, folder)) == Counter(expected)


def test_search_log_append(spark, world):
    folder, log, *_ = world
    assert rows(search.search_log_append(spark, folder)) == Counter(log)


def test_term_doc_count(spark, world):
    folder, log, an, docs, idx = world
    post = idx[0]
    expected = Counter(t for tf in post.values() for t in tf)
    assert rows(search.term_doc_count(spark, folder)) == Counter(expected.items())


def test_product_postings_build(spark, world):
    folder, log, an, docs, idx = world
    post, dl = idx[0], idx[1]
    expected = [(d, t, c, dl[d]) for d, tf in post.items() for t, c in tf.items()]
    assert rows(search.product_postings_build(spark, folder)) == Counter(expected)


def test_user_recent_top_items(spark, world):
    folder, log, *_ = world
    start = AS_OF - dt.timedelta(hours=3)
    expected = []
    for user, rs in sb.by_user(log).items():
        names = [r[4] for r in rs if user is not None and r[4] is not None and start <= r[1] < AS_OF]
        expected += [(user, rk, n, h) for rk, n, h in sb.top_names(names, 10)]
    assert rows(search.user_recent_top_items(spark, folder)) == Counter(expected)


def test_rank_list_responses(spark, world):
    folder, log, *_ = world
    users = sb.by_user(log)
    expected, seen = [], set()
    for r in sb.read(folder, "search_requests"):
        if r["action"] != "rank-list" or r["q"] is None or r["request_id"] in seen:
            continue
        seen.add(r["request_id"])
        t = r["ts"].astimezone(dt.timezone.utc).replace(tzinfo=None)
        names = [x[4] for x in users.get(r["q"], []) if x[4] is not None and t - dt.timedelta(hours=3) <= x[1] < t]
        expected += [(r["request_id"], r["q"], rk, n, h) for rk, n, h in sb.top_names(names, 10)]
    assert rows(search.rank_list_responses(spark, folder)) == Counter(expected)


def test_search_terms_count(spark, world):
    folder, log, *_ = world
    counts = Counter(r[3] for r in log if r[3] is not None)
    expected = [(i + 1, w, c) for i, (w, c) in enumerate(sorted(counts.items(), key=lambda x: (-x[1], x[0]))[:10])]
    got = search.search_terms_count(spark, folder).collect()
    assert sorted(tuple(r) for r in got) == expected
    approx = search.search_terms_top_approx(spark, folder).collect()
    total = sum(counts.values())
    tenth = sorted(counts.values(), reverse=True)[:10][-1] if counts else 0
    for r in approx:
        assert abs(r["docs"] - counts[r["search_word"]]) <= 0.01 * counts[r["search_word"]]
        assert counts[r["search_word"]] >= tenth - 0.01 * total
    assert len(approx) == min(10, len(counts))


def test_search_misses(spark, world):
    folder, log, *_ = world
    groups = {}
    for r in log:
        if r[4] is None and r[3]:
            groups.setdefault(r[3], []).append(r)
    expected = [(w, len(rs), len({r[2] for r in rs if r[2] is not None}), max(r[1] for r in rs)) for w, rs in groups.items()]
    assert rows(search.search_misses(spark, folder)) == Counter(expected)


def test_term_time_filter(spark, world):
    folder, log, *_ = world
    start = AS_OF - dt.timedelta(hours=24)
    expected = [r for r in log if r[2] == "guest01" and start <= r[1] < AS_OF]
    assert rows(search.term_time_filter(spark, folder)) == Counter(expected)


def test_search_api_responses(spark, world):
    folder, log, an, docs, idx = world
    users = sb.by_user(log)
    expected, seen = [], set()
    for r in sb.read(folder, "search_requests"):
        if r["request_id"] in seen:
            continue
        seen.add(r["request_id"])
        a = r["action"]
        if a == "login":
            continue
        if a == "rank-list":
            if r["q"] is None:
                continue
            t = r["ts"].astimezone(dt.timezone.utc).replace(tzinfo=None)
            names = [x[4] for x in users.get(r["q"], []) if x[4] is not None and t - dt.timedelta(hours=3) <= x[1] < t]
            expected += [(r["request_id"], a, rk, None, n, None) for rk, n, _ in sb.top_names(names, 10)]
            continue
        text = sb.split_q(r["q"])[0] if a == "search" else r["q"]
        if text:
            expected += [(r["request_id"], a, rk, d, docs[d]["name"], s) for rk, d, s in sb.rank(text, an, idx, 25)]
    assert rows(search.search_api_responses(spark, folder)) == Counter(tuple(norm(x) for x in e) for e in expected)


def test_movie_multi_field_search(spark):
    import regex

    folder = tables("sf0.001")
    movies = sb.read(folder, "movies")
    tok = regex.compile(r"[\p{L}\p{N}]+")
    fields = {}
    for f in ["title", "plot", "actors", "directors"]:
        post = {}
        for m in movies:
            v = m[f]
            text = " ".join(x for x in v if x is not None) if isinstance(v, list) else (v or "")
            toks = tok.findall(text.lower())
            if toks:
                post[m["id"]] = (Counter(toks), len(toks))
        n = len(post)
        avg = sum(x[1] for x in post.values()) / n if n else 0
        df = Counter(t for tf, _ in post.values() for t in tf)
        fields[f] = (post, n, avg, df)
    titles = {m["id"]: m["title"] for m in movies}
    queries = {a.strip() for m in movies for a in (m["actors"] or []) if a is not None and a.strip()}
    expected = []
    for q in queries:
        terms = set(tok.findall(q.lower()))
        best = {}
        for f, (post, n, avg, df) in fields.items():
            for d, (tf, dl) in post.items():
                hit = [t for t in terms if t in tf]
                if hit:
                    s = sum(math.log(1 + (n - df[t] + 0.5) / (df[t] + 0.5)) * tf[t] * 2.2 / (tf[t] + 1.2 * (0.25 + 0.75 * dl / avg)) for t in hit)
                    best[d] = max(best.get(d, s), s)
        ranked = sorted(((d, round(s, 6)) for d, s in best.items()), key=lambda x: (-x[1], x[0]))[:25]
        expected += [(q, i + 1, d, titles[d], s) for i, (d, s) in enumerate(ranked)]
    assert rows(search.movie_multi_field_search(spark, folder)) == Counter(tuple(norm(x) for x in e) for e in expected)
