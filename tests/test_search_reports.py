"""Rank lists and frequent words where one user or very many words make up most of the log."""

import datetime as dt
import random
from collections import Counter

from quayside.operators import search as se

START = dt.datetime(2026, 3, 5)


def test_rank_lists_of_a_user_with_most_of_the_traffic(spark):
    rng = random.Random(6)

    def moment():
        return START + dt.timedelta(minutes=rng.randrange(0, 900, 5))

    log = [("busy" if rng.random() < 0.9 else rng.choice(["a", "b", None]), rng.choice(["x", "y", "z", "w", None]), moment()) for _ in range(3000)]
    asked = [(f"r{n}", "rank-list", rng.choice(["busy", "busy", "a", "gone", None]), moment()) for n in range(120)]
    requests = spark.createDataFrame(asked + asked[:5] + [("s", "search", "busy", START)], "request_id string, action string, q string, ts timestamp")
    got = sorted(tuple(r) for r in se.rank_list(requests, spark.createDataFrame(log, "user_name string, name string, ts timestamp"), 3, 3).collect())
    want = []
    for request, _, user, t in asked:
        hits = Counter(n for u, n, at in log if user and u == user and n and t - dt.timedelta(hours=3) <= at < t)
        want += [(request, user, r, n, c) for r, (n, c) in enumerate(sorted(hits.items(), key=lambda h: (-h[1], h[0]))[:3], 1)]
    assert len(want) > 200 and got == sorted(want)


def test_frequent_words_among_very_many(spark):
    words = [f"rare{n}" for n in range(30_000)] + [f"word{n}" for n in range(1, 13) for _ in range(300 + 40 * n)] + [None] * 500
    random.Random(1).shuffle(words)
    log = spark.createDataFrame([(w,) for w in words], "search_word string").repartition(7)
    want = [(r, f"word{n}", 300 + 40 * n) for r, n in enumerate(range(12, 2, -1), 1)]
    assert [tuple(r) for r in se.terms_count_approx(log).collect()] == [tuple(r) for r in se.terms_count(log).collect()] == want
    assert [tuple(r) for r in se.terms_count_approx(spark.createDataFrame([("one",), (None,)], "search_word string")).collect()] == [(1, "one", 1)]
    assert se.terms_count_approx(log.limit(0)).collect() == []
