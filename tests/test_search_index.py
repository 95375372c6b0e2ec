"""The stored search index: updates against a new build, loads against a plain replay, and pruned ranking against scoring everything."""

import json
import os

import pytest

from quayside.functions.analysis import Analyzer, load_analyzer
from quayside.operators import search as se
from quayside.operators import search_index as si
from quayside.operators.top_hits import top_hits
from quayside.plans import search

from . import search_brute as twin
from .conftest import tables


def rows(df):
    return sorted(map(str, df.collect()))


def test_only_changed_documents_are_written_again(spark, scratch):
    analyzer = Analyzer(words=["red"], equivalent={"tea": ["tea", "chai"]})

    def docs(**names):
        return spark.createDataFrame(list(names.items()), "doc_id string, name string")

    for names, written in (({"a": "red tea tea", "b": "cup", "c": None, "d": ""}, 3), ({"a": "red tea tea", "b": "big cup", "c": "new"}, 3), ({"a": "red tea tea", "b": "big cup", "c": "new"}, 0)):
        before = set(os.listdir(si.index_folder(scratch, analyzer))) if os.path.isdir(si.index_folder(scratch, analyzer)) else set()
        index = si.update_index(docs(**names), "name", analyzer, scratch)
        assert rows(index) == rows(si.index_entries(docs(**names), "name", analyzer))
        new = set(os.listdir(si.index_folder(scratch, analyzer))) - before
        assert sum(spark.read.parquet(f"{si.index_folder(scratch, analyzer)}/{load}").count() for load in new) == written
    assert rows(si.postings(index)) == rows(se.build_postings(docs(**names), "name", analyzer)[0])


@pytest.mark.parametrize("k", [1, 3, 25])
def test_pruned_ranking_equals_scoring_every_document(spark, k):
    analyzer = Analyzer()
    words = ["common"] * 6 + ["often"] * 3 + ["some", "rare", "odd"]
    names = [" ".join(words[(n * s) % 12] for s in (1, 5, 7)[: n % 3 + 1]) for n in range(400)] + ["common " * 9, "rare rare"]
    docs = spark.createDataFrame([(f"{n:04}", name) for n, name in enumerate(names)], "doc_id string, name string")
    queries = spark.createDataFrame([("common",), ("rare common",), ("odd often some",), ("common common rare odd often some",), ("none",), ("none rare",)], "query string")
    terms = se.query_terms(queries, analyzer)
    postings, lengths = se.build_postings(docs, "name", analyzer)
    n, mean, _ = se.corpus_stats(lengths)
    columns = ["query", "rank", "doc_id", "score"]
    assert rows(top_hits(terms, si.index_entries(docs, "name", analyzer), k).select(columns)) == rows(se.top_k(se.score(terms, postings, n, mean), k).select(columns))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_loads_change_the_index_as_a_plain_replay_does(spark, scratch, folder):
    got = {r["file_path"]: (r["added"], r["changed"], r["unchanged"], r["postings"]) for r in search.product_index_update(spark, tables(folder), out_dir=scratch).collect()}
    analyzer = twin.Analyzer(twin.read(tables(folder), "analyzer_rules"))

    def postings(name):
        found = [] if not isinstance(name, str) else analyzer.positions(name)
        held = [analyzer.equiv.get(p, [p]) for p in found]
        return {t: (sum(t in h for h in held), len(found)) for h in held for t in h}

    latest = {}
    for r in twin.read(tables(folder), "product_docs"):
        latest[r["doc_id"]] = max(latest.get(r["doc_id"], ("", 0, None)), (r["bulk_file"], r["line_no"], r["name"]), key=lambda v: v[:2])
    index, want = {i: postings(v[2]) for i, v in latest.items()}, {}
    for file in sorted(twin.read(tables(folder), "bulk_files"), key=lambda f: f["file_path"]):
        lines = [line.removesuffix("\r") for line in file["body"].decode().split("\n") if line.strip()]
        documents = {}
        for action, document in zip(lines[::2], lines[1::2]):
            try:
                target, content = json.loads(action)["index"], json.loads(document)
            except ValueError:
                continue
            if target["_index"] == "master_product":
                documents[target["_id"]] = postings(content.get("Name"))
        kinds = ["added" if i not in index else "unchanged" if index[i] == p else "changed" for i, p in documents.items()]
        index.update(documents)
        want[file["file_path"]] = (*(kinds.count(k) for k in ("added", "changed", "unchanged")), sum(map(len, index.values())))
    assert got == want
    stored = si.postings(si.read_index(spark, si.index_folder(f"{scratch}/index", load_analyzer(spark.read.parquet(f"{tables(folder)}/analyzer_rules.parquet")))))
    assert {(r["doc_id"], r["term"]): (r["tf"], r["dl"]) for r in stored.collect()} == {(i, t): v for i, p in index.items() for t, v in p.items()}
