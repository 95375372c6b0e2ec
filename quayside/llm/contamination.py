"""Find benchmark passages in documents: a broadcast hash set of normalised n-grams, verified word by word.

Words are runs of letters and digits (every non-ASCII character counts as a
letter), with A-Z lower-cased. A window is ``size`` consecutive words of a
benchmark item; a shorter item is one window.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.arrays import BYTE_VALUES, LOWER, covered, slices, window_hashes, window_starts, words
from quayside.llm.tables import texts

WINDOW = 10
#: Benchmark text in one broadcast; a larger benchmark is scanned for part by part.
PART_BYTES = 8 << 20
FILTER_BITS = np.uint64((1 << 22) - 1)
IN_WORD = np.array([chr(b).isalnum() or b > 127 for b in range(128)] + [True] * 128)


class Windows:
    """The windows of some benchmark items, by size: sorted hashes, and where each window's words are."""

    def __init__(self, items: list[str], column: pa.Array, size: int):
        found = words(column, IN_WORD)
        text, hashes, counts = LOWER[found.data].tobytes(), found.hashes(BYTE_VALUES[LOWER]), np.diff(found.first)
        self.items = items
        self.words = [text[a:b] for a, b in zip(found.starts, found.ends)]
        self.sizes = {}
        rows = found.rows
        for n in sorted({min(size, int(c)) for c in counts if c}):
            at = window_starts(found.first, n)
            at = at if n == size else at[counts[rows[at]] == n]
            keys = window_hashes(hashes, n)[at]
            order = np.argsort(keys, kind="stable")
            maybe = np.zeros(int(FILTER_BITS) + 1, bool)
            maybe[keys & FILTER_BITS] = True
            self.sizes[n] = maybe, keys[order], at[order], rows[at[order]]

    def find(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, dict[int, set[str]]]:
        """Of each text: its number of words, which words are hit (all texts' words in a row), and the items found."""
        found = words(column, IN_WORD)
        hashes, rows = found.hashes(BYTE_VALUES[LOWER]), found.rows
        starts, sizes, items = [], [], defaultdict(set)
        for n, (maybe, keys, places, owners) in self.sizes.items():
            at = window_starts(found.first, n)
            all_keys = window_hashes(hashes, n)
            at = at[maybe[all_keys[at] & FILTER_BITS]]
            low = np.searchsorted(keys, all_keys[at])
            high = np.searchsorted(keys, all_keys[at], side="right")
            for i, a, b in zip(*(x[high > low].tolist() for x in (at, low, high))):
                own = [LOWER[found.data[s:e]].tobytes() for s, e in zip(found.starts[i : i + n], found.ends[i : i + n])]
                same = [k for k in range(a, b) if self.words[places[k] : places[k] + n] == own]
                if same:
                    starts.append(i)
                    sizes.append(n)
                    items[int(rows[i])].update(self.items[owners[k]] for k in same)
        hit = covered(np.array(starts, np.int64), np.array(sizes, np.int64), len(found))
        return found.first, hit, items


def _scan(shared):
    schema = pa.schema([("doc", pa.int64()), ("mark", pa.int64()), ("n_words", pa.int64()), ("hits", pa.list_(pa.int32())), ("items", pa.list_(pa.string()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = shared.value
        for batch in batches:
            for part in slices(batch):
                first, hit, items = windows.find(part.column("text"))
                at = np.flatnonzero(hit)
                places = at - np.repeat(first[:-1], np.diff(np.searchsorted(at, first)))
                hits = pa.ListArray.from_arrays(pa.array(np.searchsorted(at, first), pa.int32()), pa.array(places, pa.int32()))
                names = pa.array([sorted(items.get(row, ())) for row in range(len(part))], pa.list_(pa.string()))
                yield pa.record_batch([part.column("doc"), part.column("mark"), pa.array(np.diff(first)), hits, names], schema)

    return run


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", size: int = WINDOW) -> DataFrame:
    """One row per document: ``doc``, ``mark`` (hash of its text), ``n_words``, ``hits`` (positions of words inside any occurring window) and ``items``.

    Rows equal in id and text are one document. A null text has no words; an
    item without an id goes by the empty name, an item without words is never found.
    The benchmark is broadcast in parts of about PART_BYTES, each scanned for in turn.
    """
    items = benchmark.select(F.coalesce(F.col(item_col).cast("string"), F.lit("")).alias("item"), F.coalesce(F.col("text"), F.lit("")).alias("text"))
    parts = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES
    rows = texts(docs, id_col, text_col).withColumn("mark", F.xxhash64("text"))
    found = None
    for part in range(parts):
        table = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).toArrow()
        windows = Windows(table.column("item").to_pylist(), pa.array(table.column("text").to_pylist(), pa.string()), size)
        scan = rows.mapInArrow(_scan(docs.sparkSession.sparkContext.broadcast(windows)), "doc long, mark long, n_words long, hits array<int>, items array<string>")
        found = scan if found is None else found.unionAll(scan)
    return found.groupBy("doc", "mark").agg(
        F.max("n_words").alias("n_words"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("hits")))).alias("hits"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents in which no benchmark window occurs, with all their columns.

    Rows that share an id, or have none, are judged each by its own text.
    """
    bad = find_contamination(docs, benchmark, id_col, text_col).where(F.size("hits") > 0).select(F.col("doc").alias("_found"), F.col("mark").alias("_mark"))
    mark = F.xxhash64(F.coalesce(docs[text_col], F.lit("")))
    return docs.join(bad, docs[id_col].cast("long").eqNullSafe(bad["_found"]) & (mark == bad["_mark"]), "left_anti")
