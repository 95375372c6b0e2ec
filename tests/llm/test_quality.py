"""The ranker on made-up good and bad texts, by the accuracy on documents that it has not seen."""

import random

import numpy as np
import pyarrow as pa

from quayside.llm import quality as ql


def rows(count, seed):
    """Invented prose, and the same with marks behind each word, in capitals or with repeated words."""
    rng, out = random.Random(seed), []
    for n in range(count):
        words = ["".join(rng.choice(["ta", "re", "lo", "é", "nim", "s"]) for _ in range(rng.choice([1, 2, 3]))) for _ in range(rng.choice([30, 90, 400]))]
        good = n % 3 > 0
        spoil = rng.choice([lambda w: w + "$$%", str.upper, lambda w: f"{w} {w} {w}"])
        out.append((n, " ".join(words if good else map(spoil, words)) + ".", int(good)))
    return out


def test_held_out_documents_are_told_apart(spark):
    train, test = rows(300, 1), rows(150, 2)
    docs = spark.createDataFrame([(n, t, "clash") for n, t, _ in train], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(n, q) for n, _, q in train] + [(5, None), (None, 1), (9999, 0)], "doc_id long, quality int")
    ranker = ql.learn_quality(docs, labels)
    others = spark.createDataFrame([(n, t, "clash") for n, t, _ in test], "doc_id long, text string, good string")
    scores = {r["doc"]: r["score"] for r in ql.score_quality(others, ranker).collect()}
    assert all(0 <= s <= 1 for s in scores.values())
    assert np.mean([(scores[n] >= ql.CUTOFF) == bool(q) for n, _, q in test]) > 0.97
    kept = {r["doc_id"] for r in ql.keep_good(others, ranker).collect()}
    assert kept == {n for n, s in scores.items() if s >= ql.CUTOFF}


def test_odd_texts_get_a_score_and_missing_labels_none(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "a"), (3, "\n\n"), (3, "\n\n"), (4, "w " * 90000)], "doc_id long, text string")
    ranker = ql.learn_quality(docs, spark.createDataFrame([], "doc_id long, quality int"))
    got = ql.score_quality(docs, ranker).collect()
    assert len(got) == 6 and all(abs(r["score"] - 0.5) < 1e-9 for r in got)
    assert ql.score_quality(docs.limit(0), ranker).collect() == []


def test_measures_do_not_depend_on_the_neighbours():
    texts = ["One two two.", "", "ÀB | c\nx\nx", "Z"]
    together = ql.measures(pa.array(texts))
    assert np.allclose(together, np.vstack([ql.measures(pa.array([t])) for t in texts]))
