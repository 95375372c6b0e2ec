"""Repeated windows of words and repeated blocks of lines against plain Python."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa

import corpus_pipeline
from quayside.llm import repeated_lines as rl
from quayside.llm import repeated_windows as rw


def word_rows():
    rng = random.Random(4)
    vocabulary = ["a", "B", "b", "Été", "x-y", "1"]
    passages = [[rng.choice(vocabulary) for _ in range(n)] for n in (19, 20, 21, 60)]
    docs = [None, "", " \n", "same " * 70, "tail " * 19]
    for _ in range(60):
        docs.append(rng.choice([" ", "\n", "\t "]).join([rng.choice(vocabulary) for _ in range(rng.choice([0, 5, 40]))] + rng.choice(passages) + ["end"] * rng.choice([0, 1])))
    return [(3 * n % 101, t) for n, t in enumerate(docs)]


def plain_windows(rows, size=20):
    seen, out = {}, {}
    for doc, text in sorted(rows, key=lambda r: r[0]):
        words, gone = (text or "").encode().split(), set()
        for i in range(len(words) - size + 1):
            if seen.setdefault(tuple(words[i : i + size]), (doc, i)) != (doc, i):
                gone.update(range(i, i + size))
        out[doc] = len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()
    return out


def test_repeated_windows_equal_plain_search(spark, monkeypatch):
    rows = word_rows()
    docs = spark.createDataFrame([(*r, 1, "clash") for r in rows], "doc_id long, text string, start int, runs string").repartition(5)
    want = plain_windows(rows)
    for block in (rw.BLOCK, 50):
        monkeypatch.setattr(rw, "BLOCK", block)
        got = {r["doc"]: (r["n_words"], r["n_removed"], r["text"]) for r in rw.remove_repeated_windows(docs).collect()}
        assert got == want
    assert sum(w[1] for w in want.values()) > 500


def test_the_sketch_lets_few_single_windows_through(spark, monkeypatch):
    """A table as large as the repeated anchors ask for; one of fixed small size still loses no repeat."""
    rng = random.Random(5)
    passage = " ".join(f"p{n}" for n in range(40))
    rows = [(n, " ".join(f"w{rng.random()}" for _ in range(400)) + " " + (passage if n % 10 == 0 else "")) for n in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    found = rw.words(pa.array([text for _, text in rows]))
    _, at, places, runs = rw._anchored(found, 20)
    keys = runs[np.unique(places)]
    bits = rw.sketch(docs.selectExpr("doc_id as doc", "text"), 20)
    often = rw.estimated(bits, keys)
    repeated = np.isin(keys, [k for k, n in Counter(keys.tolist()).items() if n > 1])
    assert often[repeated].all() and often[~repeated].mean() < 0.05
    want = plain_windows(rows)
    monkeypatch.setattr(rw, "MOST_BITS", rw.SHARD_BITS + 3)
    got = {r["doc"]: (r["n_words"], r["n_removed"], r["text"]) for r in rw.remove_repeated_windows(docs).collect()}
    assert got == want and sum(w[1] for w in want.values()) == 29 * 40


def test_equal_rows_are_one_document_and_a_missing_id_comes_first(spark):
    text = " ".join(f"w{n}" for n in range(30))
    docs = spark.createDataFrame([(1, text), (1, text), (None, "x " + text), (0, "y")], "doc_id long, text string")
    got = sorted((r["doc"] if r["doc"] is not None else -1, r["n_removed"]) for r in rw.remove_repeated_windows(docs).collect())
    assert got == [(-1, 0), (0, 0), (1, 30), (1, 30)]
    assert rw.remove_repeated_windows(docs.limit(0)).collect() == []


def test_repeated_blocks_of_lines(spark, monkeypatch):
    rng = random.Random(6)
    passage = [f"shared line {n} of a longer passage" for n in range(30)]
    rows = [(n, "\n".join([f"own {n} {k}" for k in range(rng.choice([0, 3, 9]))] + passage[: rng.choice([1, 30])] + [f"last {n}"])) for n in range(40)]
    rows += [(50, None), (51, ""), (52, "\n\n\n\n"), (53, "\n\n\n\n"), (54, "one line"), (55, "one line"), (56, "no end\n" * 2), (57, "Ünï\r\nx")]
    docs = spark.createDataFrame([(*r, r[0] * 2, "clash") for r in rows], "doc_id long, text string, start int, body string").repartition(4)
    texts = dict(rows)
    for block in (rl.BLOCK_BYTES, 100):
        monkeypatch.setattr(rl, "BLOCK_BYTES", block)
        got = {r["doc_id"]: r for r in rl.remove_repeated_lines(docs).collect()}
        assert set(got) == set(texts) and all(r["start"] == 2 * n and r["body"] == "clash" for n, r in got.items())
        whole = [n for n, t in rows if t and passage[-1] in t]
        assert got[whole[0]]["text"] == texts[whole[0]]
        for n in whole[1:]:
            left = got[n]["text"].split("\n")
            assert not any(line in passage for line in left)
            assert [line for line in texts[n].split("\n") if line not in passage] == [line for line in left if line not in passage]
        for n in (50, 51, 52, 53, 54, 55, 57):
            assert got[n]["text"] == texts[n]


def test_line_removal_with_equal_rows_and_no_rows(spark):
    text = "\n".join(f"line {n}" for n in range(40))
    docs = spark.createDataFrame([(2, text), (2, text), (None, text)], "doc_id long, text string")
    got = sorted((r["doc_id"] or 0, len(r["text"].split("\n"))) for r in rl.remove_repeated_lines(docs).collect())
    assert got[0] == (0, 40) and got[1] == got[2] and got[1][1] < 20
    assert rl.remove_repeated_lines(docs.limit(0)).collect() == []


def plain_lines(rows, size=2):
    seen, out = {}, {}
    for doc, text in sorted(rows):
        lines, gone = text.split("\n"), set()
        for i in range(len(lines) - size + 1):
            first = seen.setdefault(tuple(lines[i : i + size]), (doc, i))
            if first != (doc, i) and "".join(lines[i : i + size]).strip():
                gone.update(range(max(i, first[1] + size) if first[0] == doc else i, i + size))
        left = "\n".join(line for i, line in enumerate(lines) if i not in gone)
        out[doc] = left if left.strip() or not gone else ""
    return out


def test_short_blocks_of_lines_equal_plain_search(spark, monkeypatch):
    rng = random.Random(8)
    passages = [[f"passage {p} line {n}" for n in range(size)] for p, size in enumerate([2, 2, 3, 3, 4, 5, 7])]
    rows = [(n, "\n".join([f"own {n}"] + rng.choice(passages) + [f"between {n}"] + rng.choice(passages) + rng.choice([[], ["", ""], ["again"] * 5]))) for n in range(80)]
    want = plain_lines(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    for block in (rl.BLOCK_BYTES, 100):
        monkeypatch.setattr(rl, "BLOCK_BYTES", block)
        assert {r["doc_id"]: r["text"] for r in rl.remove_repeated_lines(docs).collect()} == want
    assert sum("passage" in text for text in want.values()) <= len(passages)


def test_no_fragment_of_a_copy_stays_in_the_corpus(spark):
    originals = [(n, "\n".join(f"text {n} has line {k}" if k % 5 else "" for k in range(1, 3 + n))) for n in range(20)]
    docs = spark.createDataFrame(originals + [(100 * c + n, text) for c in (1, 2) for n, text in originals], "doc_id long, text string")
    left = corpus_pipeline.near_duplicates(spark, corpus_pipeline.repeated_lines(spark, docs, ""), "")
    assert not [r for r in left.where("doc_id >= 100").collect() if r["text"]]


def test_rows_that_share_an_id_lose_only_their_own_repeats(spark):
    """Two texts under one id, and two without any: what repeats in one must not be cut from the other."""
    passage = [f"shared line {n} with some more words" for n in range(6)]
    first, short, long = "\n".join(passage), "a short text", "\n".join(f"alone {n} but of many words" for n in range(20))
    for doc in (5, None):
        rows = [(doc, "\n".join(["before", *passage, "after"])), (doc, short), (doc, long), (-9 if doc else None, first)]
        docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
        for size, left in ((2, rl.remove_repeated_lines(docs)), (20, rw.remove_repeated_windows(docs))):
            got = Counter(r["text"] for r in left.collect())
            whole = {" ".join(t.split()) if size == 20 else t for t in (short, long)}
            assert whole <= set(got)
            assert sum(text.count("shared line 3") for text in got.elements()) == 1
