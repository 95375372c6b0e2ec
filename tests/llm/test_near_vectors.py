"""Links between vectors against all cosines."""

import numpy as np

from quayside.llm import near_vectors as nv


def vectors():
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((60, 32))
    rows = [c + rng.standard_normal(32) * s for c in centres for s in (0.02, 0.1, 0.2, 0.3)]
    return [r.astype(np.float32).tolist() for r in rows] + [rows[0].astype(np.float32).tolist()] * 5 + [(rows[0].astype(np.float32) * 3).tolist()]


def test_links_equal_all_cosines(spark, monkeypatch):
    good = vectors()
    odd = [None, [], [0.0] * 32, [None] + [1.0] * 31, [float("nan")] + [1.0] * 31, [float("inf")] + [1.0] * 31, [1.0, 2.0], [1.0, 2.0]]
    frame = spark.createDataFrame([(n, v, "clash") for n, v in enumerate(good + odd)] + [(None, good[0], "")], "vec_id long, embedding array<float>, links string")
    unit = np.array(good, float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95 - 1e-12
    want, root = linked.sum(axis=1) - 1, np.arange(len(good))
    while (root != (new := np.where(linked, root, len(root)).min(axis=1))).any():
        root = new
    for chunk in (nv.CHUNK, 3):
        monkeypatch.setattr(nv, "CHUNK", chunk)
        got = {r["vec"]: (r["links"], r["component"]) for r in nv.near_vectors(frame).collect()}
        assert got.pop(None) == (0, None)
        links = np.array([got[n][0] for n in range(len(good))])
        assert (links <= want).all() and links.sum() >= 0.99 * want.sum()
        assert np.mean([got[n][1] == root[n] for n in range(len(good))]) >= 0.98
        n = len(good)
        assert [got[n + k] for k in range(6)] == [(0, n + k) for k in range(6)]
        assert got[n + 6] == (1, n + 6) and got[n + 7] == (1, n + 6)
    assert nv.near_vectors(frame.limit(0)).collect() == []


def test_estimates_lose_no_close_pair():
    rng = np.random.default_rng(9)
    base = rng.standard_normal((40, 64))
    rows = np.concatenate([base, base + 0.25 * rng.standard_normal(base.shape)])
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    i, j = np.nonzero(np.triu(rows @ rows.T >= 0.95, 1))
    a, b = nv.close_in_bucket(rows, 0.95)
    assert set(zip(a.tolist(), b.tolist())) == set(zip(i.tolist(), j.tolist())) and len(i)
