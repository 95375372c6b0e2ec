"""Benchmark passages against a search with plain Python sets."""

import random
import re

from quayside.llm import contamination as co

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(text, items):
    own, hit, found = words(text), set(), set()
    for item, passage in items:
        theirs = words(passage)
        size = min(10, len(theirs))
        windows = {tuple(theirs[i : i + size]) for i in range(len(theirs) - size + 1)} if theirs else ()
        for i in range(len(own) - size + 1 if theirs else 0):
            if tuple(own[i : i + size]) in windows:
                hit.update(range(i, i + size))
                found.add("" if item is None else str(item))
    return len(own), sorted(hit), sorted(found)


def rows():
    rng = random.Random(8)
    vocabulary = ["Über", "the", "of", "a1", "plan", "Ist", "x", "night", "é"]
    items = [(n, " ".join(rng.choice(vocabulary) for _ in range(rng.choice([3, 9, 10, 11, 25])))) for n in range(12)]
    items += [(3, "one more text of item three that is long enough to count twice"), (20, None), (21, "... !"), (None, "an item without any id whose text is found in documents all the same")]
    docs = [None, "", "?!", "x " * 9000]
    for _ in range(80):
        text = [rng.choice(vocabulary) for _ in range(rng.choice([0, 2, 12, 60]))]
        passage = rng.choice(items)[1] or ""
        text[len(text) // 2 : len(text) // 2] = re.split(r"\s", passage.upper().replace("É", "é").replace("Ü", "Ü") if rng.random() < 0.3 else passage)
        docs.append(rng.choice([" ", ", ", "\n- "]).join(text))
    return list(enumerate(docs)), items


def found(spark, docs, items):
    frame = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, items string")
    table = spark.createDataFrame(items, "item_id long, text string")
    return {r["doc"]: (r["n_words"], r["hits"], r["items"]) for r in co.find_contamination(frame, table).collect()}


def test_hits_equal_plain_search(spark):
    docs, items = rows()
    assert found(spark, docs, items) == {n: plain(t, items) for n, t in docs}


def test_a_large_benchmark_is_scanned_in_parts(spark, monkeypatch):
    docs, items = rows()
    monkeypatch.setattr(co, "PART_BYTES", 300)
    assert found(spark, docs, items) == {n: plain(t, items) for n, t in docs}


def test_empty_tables_and_dropping(spark):
    docs, items = rows()
    assert found(spark, [], items) == {}
    assert found(spark, docs, []) == {n: (len(words(t)), [], []) for n, t in docs}
    frame = spark.createDataFrame([*docs, (None, "free of any passage"), docs[4]], "doc_id long, text string")
    left = co.drop_contaminated(frame, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r["doc_id"] is None, r["doc_id"]) for r in left if r["doc_id"] is not None) == sorted((False, n) for n, t in [*docs, docs[4]] if not plain(t, items)[1])
    assert sum(r["doc_id"] is None for r in left) == 1


def test_a_clean_row_stays_beside_a_contaminated_one_with_its_id(spark):
    passage = "one made up passage of a test that has more than ten words"
    docs = spark.createDataFrame([(n, t) for n in (7, None) for t in ("so " + passage, "clean", None)], "doc_id long, text string")
    left = co.drop_contaminated(docs, spark.createDataFrame([(1, passage)], "item_id long, text string"))
    assert sorted(map(str, left.collect())) == sorted(str(r) for r in docs.collect() if r["text"] is None or r["text"] == "clean")
