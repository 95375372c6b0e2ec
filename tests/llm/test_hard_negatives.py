"""Hard negatives against a full comparison, over vectors of all kinds of norms, with ties, copies and unusable rows."""

import numpy as np
from pyspark.sql import functions as F

from quayside.llm import cover_tree as ct
from quayside.llm import hard_negatives as hn


def brute(rows, every):
    """(anchor, positive, rank, negative, positive_score, negative_score) by comparing all rows."""
    whole = {i: (label, [int(np.floor(256 * float(x))) for x in v]) for i, v, label in rows}
    out = []
    for a, (label, v) in whole.items():
        if a % every:
            continue
        near = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, (other, w) in whole.items() if len(w) == len(v) and i != a)
        for score, positive, _ in [n for n in near if n[2] == label][:5]:
            fits = [(s, i) for s, i, other in near if other != label and 50 * -score <= 100 * -s <= 95 * -score]
            out += [(a, positive, r, i, -score, -s) for r, (s, i) in enumerate(fits[:3], 1)]
    return sorted(out)


def test_equals_a_full_comparison(spark, monkeypatch):
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((12, 8))
    vectors = [(centres[n % 12] + rng.standard_normal(8) * rng.choice([0, 0.1, 1])) * rng.choice([0.01, 1, 3]) for n in range(500)] + [np.zeros(8)] * 3
    good = [(n, v.astype(np.float32).tolist(), int(rng.integers(3))) for n, v in enumerate(vectors)] + [(1000 + n, [1.0, float(n)], n % 2) for n in range(9)]
    odd = [(None, [1.0] * 8, 1), (700, None, 1), (750, [], 1), (800, [None] * 8, 1), (850, [float("nan")] * 8, 1), (900, [float("inf")] * 8, 2), (950, [1.0] * 8, None), good[10], good[10]]
    frame = spark.createDataFrame([(*r, "clash") for r in good + odd], "vec_id long, embedding array<float>, label int, shard string")
    want = brute(good, 10)
    assert len(want) > 400
    for shard, block, leaf in ((hn.SHARD, hn.BLOCK, ct.LEAF), (40, 7, 4)):
        monkeypatch.setattr(hn, "SHARD", shard)
        monkeypatch.setattr(hn, "BLOCK", block)
        monkeypatch.setattr(ct, "LEAF", leaf)
        assert sorted(tuple(r) for r in hn.hard_negatives(frame, F.expr("vec_id % 10 = 0")).collect()) == want
    assert hn.hard_negatives(frame.limit(0), F.lit(True)).collect() == []


def test_a_tree_skips_most_rows_of_clustered_vectors():
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((200, 16))
    rows = np.floor(256 * (np.repeat(centres, 100, axis=0) + 0.02 * rng.standard_normal((20_000, 16))))
    tree, ids = ct.CoverTree(rows), np.arange(len(rows))
    for node in range(len(tree.begins)):
        own = rows[tree.order[tree.begins[node] : tree.begins[node] + tree.sizes[node]]]
        low, high = tree.bounds(rows[7], np.array([node]))
        assert low[0] <= (own @ rows[7]).min() and (own @ rows[7]).max() <= high[0]

    class Watched(np.ndarray):
        read = 0

        def __getitem__(self, at):
            Watched.read += np.size(at)
            return np.asarray(self)[at]

    tree.rows = rows.view(Watched)
    scores = rows @ rows[7]
    ((found, places),) = tree.search(rows[7], np.array([-np.inf]), np.array([np.inf]), 5, ids >= 0, ids)
    assert found.tolist() == np.sort(scores)[::-1][:5].tolist() and (scores[places] == found).all()
    assert Watched.read < len(rows) / 10


def test_a_tree_answers_many_queries_with_few_calls():
    rng = np.random.default_rng(2)
    rows = np.floor(256 * rng.standard_normal((3000, 32)))
    tree, ids = ct.CoverTree(rows), np.arange(3000)
    products = []

    class Watched(np.ndarray):
        def __getitem__(self, at):
            products.append(np.size(at))
            return np.asarray(self)[at]

    tree.rows = rows.view(Watched)
    slots, scores, _ = tree.search_all(rows[:500], np.full((500, 1), -np.inf), np.full((500, 1), np.inf), 5, ids[:500], ids, ids)
    want = rows[:500] @ rows.T
    want[np.arange(500), np.arange(500)] = -np.inf
    assert scores.reshape(500, 5).tolist() == np.sort(want, axis=1)[:, :-6:-1].tolist() and len(slots) == 2500
    assert len(products) < 50
