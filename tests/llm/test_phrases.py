"""Collocations against counting every phrase in Python."""

import random
import re
from collections import Counter

import numpy as np

from quayside.llm import phrases as ph
from quayside.llm.word_index import phrase_counts


def brute(rows, longest=3, least=10, covered=50, best=2000):
    counts, total = Counter(), Counter()
    for lang, text in rows:
        lower = re.sub("[A-Z]+", lambda m: m.group().lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            counts.update((lang or "und", *words[i : i + d]) for d in range(1, longest + 1) for i in range(len(words) - d + 1))
    frequent = {p: a for p, a in counts.items() if a >= least and len(p) > 2}
    longer = Counter()
    for (lang, *words), a in frequent.items():
        for d in range(2, len(words)):
            for i in range(len(words) - d + 1):
                longer[(lang, *words[i : i + d])] = max(a, longer[(lang, *words[i : i + d])])
    out = []
    for lang in total:
        found = []
        for (own, *words), a in frequent.items():
            if own == lang and 100 * longer[(lang, *words)] < covered * a:
                parts = [(counts[(lang, *words[:k])], counts[(lang, *words[k:])]) for k in range(1, len(words))]
                score, _, l, r = min((10**6 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(parts))
                found.append((-score, -a, " ".join(words).encode(), l, r))
        out += [(lang, n, p.decode(), -a, l, r, total[lang], -s) for n, (s, a, p, l, r) in enumerate(sorted(found)[:best], 1)]
    return sorted(out)


def invented_rows():
    """Made-up texts over few words, so that phrases repeat, with signs, odd white space and several languages."""
    rng = random.Random(3)
    vocabulary = ["New", "york", "the", "of", "ÉTÉ", "été", "a", "b", "日本", "x-y", "\x1c", "\xa0"]
    joints = [" "] * 12 + ["  ", "\t", ". ", ",", "\n", "\r\n", "\x0b", "; ", "!", "?", ":"]
    rows = [(rng.choice(["en", "fr", None]), "".join(rng.choice(vocabulary) + rng.choice(joints) for _ in range(rng.choice([1, 5, 60])))) for _ in range(900)]
    return rows + [("en", None), ("en", ""), (None, " . "), ("de", "only rare words")] + [("en", "rank order tie " * 20)] * 3


def test_equals_counting_every_phrase(spark, monkeypatch):
    rows = invented_rows()
    frame = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, count int")
    for shard, longest, best in ((ph.SHARD, 3, 2000), (50, 3, 7), (64, 4, 2000)):
        monkeypatch.setattr(ph, "SHARD", shard)
        want = brute(rows, longest, best=best)
        assert len(want) > 20 and sorted(tuple(r) for r in ph.collocations(frame, longest=longest, best=best).collect()) == want
    assert ph.collocations(frame.limit(0)).collect() == []


def test_index_counts_phrases_that_begin_in_the_counted_part():
    rng = np.random.default_rng(8)
    for top in (3, 40, 1 << 20):
        words = rng.integers(0, top, 300)
        for n, (phrases, counts) in enumerate(phrase_counts(words, 250, 5), 1):
            padded = np.append(words, 0)
            want = Counter(tuple(padded[i : i + n].tolist()) for i in range(250) if (padded[i : i + n - (n == 5)] > 0).all())
            assert dict(zip(map(tuple, phrases.tolist()), counts.tolist())) == want


def test_scores_are_exact_beyond_64_bits(spark, monkeypatch):
    a, l, r = 7_000_000_000, 9_000_000_001, 8_000_000_003
    rows = [("en", "p q", a), ("en", "p", l), ("en", "q", r), ("en", "", 10**12)]
    monkeypatch.setattr(ph, "frequent_phrases", lambda *_: spark.createDataFrame(rows, "lang string, phrase string, count long"))
    assert [tuple(x) for x in ph.collocations(spark.range(0)).collect()] == [("en", 1, "p q", a, l, r, 10**12, 10**6 * a * a // (l * r))]
