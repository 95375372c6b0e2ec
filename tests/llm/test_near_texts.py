"""Fingerprints, close pairs and components against plain Python."""

import random

import numpy as np
import xxhash

from quayside.llm import near_texts as nt
from quayside.llm.components import components


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints):
    """Smallest id reachable over fingerprints within three bits."""
    root = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            for j in prints:
                if (prints[i] ^ prints[j]).bit_count() <= 3 and root[j] < root[i]:
                    root[i], changed = root[j], True
    return root


def test_near_texts_equal_brute_force(spark):
    rng = random.Random(3)
    vocabulary = [f"word{n}" for n in range(40)] + ["Été", "ÀB"]
    rows = []
    for n in range(60):
        text = [rng.choice(vocabulary) for _ in range(rng.choice([1, 2, 3, 30, 200]))]
        rows.append(" ".join(text))
        for _ in range(rng.choice([0, 0, 3])):
            text[rng.randrange(len(text))] = "other"
            rows.append("\t".join(text))
    rows += [None, "", " \n ", "A b C", "a B c", "a b", rows[0], rows[0], "x " * 30000]
    docs = spark.createDataFrame([(n, t, "clash", "clash", 1) for n, t in enumerate(rows)], "doc_id long, text string, component string, print string, bucket int")
    got = {r["doc"]: (r["print"] & (2**64 - 1), r["component"]) for r in nt.near_texts(docs).collect()}
    prints = {n: plain_fingerprint(t) for n, t in enumerate(rows)}
    assert {k: v[0] for k, v in got.items()} == prints
    assert {k: v[1] for k, v in got.items()} == plain_components(prints)


def test_no_rows_and_missing_ids(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert nt.near_texts(empty).collect() == []
    rows = nt.near_texts(spark.createDataFrame([(None, "a b c d"), (5, "a b c d"), (None, "quite another text here")], "doc_id long, text string")).collect()
    assert sorted((r["doc"] is None, r["component"] or 0) for r in rows) == [(False, 5), (True, 0), (True, 5)]


def test_large_buckets_are_compared_in_chunks(spark, monkeypatch):
    monkeypatch.setattr(nt, "CHUNK", 4)
    rows = [(n, " ".join(["same"] * 50 + [f"w{n % 40}"] * (n % 5))) for n in range(120)]
    got = {r["doc"]: r["component"] for r in nt.near_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == plain_components({n: plain_fingerprint(t) for n, t in rows})


def test_close_pairs_for_each_radius():
    rng = np.random.default_rng(5)
    prints = rng.integers(0, 2**63, 30, dtype=np.uint64)
    prints = np.concatenate([prints ^ np.uint64(sum(1 << int(b) for b in rng.integers(0, 64, n))) for n in range(6) for _ in range(3)])
    buckets = np.sort(rng.integers(0, 3, len(prints)))
    followers = np.searchsorted(buckets, buckets, side="right") - np.arange(len(buckets)) - 1
    for radius in range(4):
        got = {(int(a), int(b)) for i, j in nt.close_pairs(prints, followers, radius) for a, b in zip(i, j)}
        n = range(len(prints))
        assert got == {(i, j) for i in n for j in n if i < j and buckets[i] == buckets[j] and int(prints[i] ^ prints[j]).bit_count() <= radius}


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(n, n + 1) for n in range(100, 160)] + [(7, n) for n in range(200, 260)] + [(9, 9), (300, 5), (5, 300)]
    got = {r["node"]: r["root"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{n: 100 for n in range(101, 161)}, **{n: 7 for n in range(200, 260)}, 300: 5}
