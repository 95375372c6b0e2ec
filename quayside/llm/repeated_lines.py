"""Remove blocks of lines that an earlier document, or an earlier place of the same one, already has.

Every run of two neighbouring lines is looked up by a 128-bit BLAKE2 digest of
its bytes, so a shared passage is found wherever it stands and whatever
surrounds it: its runs overlap, and together they cover all of its lines.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.arrays import covered, lines, slices, window_starts
from quayside.llm.tables import texts

LEAST_LINES = 2
#: Bytes of text whose digests a task gathers before it sends them on.
BLOCK_BYTES = 16 << 20
DIGEST_BYTES = 16
NO_ID = -(2**63)


def _digests(size: int):
    """Runs of ``size`` lines by digest, once a block; without ``check``, those that the block has earlier."""

    def send(digests: list[bytes], doc: np.ndarray, mark: np.ndarray, start: np.ndarray) -> Iterator[pa.RecordBatch]:
        key, check = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T
        order = np.lexsort((start, mark, doc, check, key))
        new = np.ones(len(order), bool)
        new[1:] = (np.diff(key[order]) != 0) | (np.diff(check[order]) != 0)
        first = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
        other = (doc[order] != doc[first]) | (mark[order] != mark[first])
        again = other | (start[order] != start[first])
        own, order, first, other = np.sort(order[new]), order[again], first[again], other[again]
        yield pa.record_batch([key[own], check[own], doc[own], mark[own], start[own], start[own] + size], ["key", "check", "doc", "mark", "start", "end"])
        # Lines that a run shares with its own first place stay there.
        begin = np.where(other, start[order], np.maximum(start[order], start[first] + size))
        yield pa.record_batch([doc[order], pa.nulls(len(order), pa.int64()), doc[order], mark[order], begin, start[order] + size], ["key", "check", "doc", "mark", "start", "end"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digests, docs, marks, starts, held = [], [], [], [], 0
        for batch in batches:
            for part in slices(batch):
                found = lines(part.column("text"))
                at, data = window_starts(found.first, size), found.data.tobytes()
                at = at[np.array([bool(data[a:b].strip()) for a, b in zip(found.starts[at].tolist(), found.ends[at + size - 1].tolist())], bool)]
                digests.append(b"".join(blake2b(data[a:b], digest_size=DIGEST_BYTES).digest() for a, b in zip(found.starts[at].tolist(), found.ends[at + size - 1].tolist())))
                rows = np.searchsorted(found.first, at, side="right") - 1
                docs.append(part.column("doc").to_numpy()[rows])
                marks.append(part.column("mark").to_numpy()[rows])
                starts.append((at - found.first[rows]).astype(np.int32))
                held += len(data)
                if held >= BLOCK_BYTES:
                    yield from send(digests, np.concatenate(docs), np.concatenate(marks), np.concatenate(starts))
                    digests, docs, marks, starts, held = [], [], [], [], 0
        if digests:
            yield from send(digests, np.concatenate(docs), np.concatenate(marks), np.concatenate(starts))

    return run


def _without(column: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, column):
                found, runs = lines(part.column(column)), part.column("_runs")
                counts = runs.value_lengths().fill_null(0).to_numpy()
                flat, owner = runs.flatten(), np.repeat(found.first[:-1], counts)
                starts, ends = flat.field(0).to_numpy(), flat.field(1).to_numpy()
                left = np.flatnonzero(~covered(starts + owner, ends - starts, len(found)))
                kept, data = np.searchsorted(left, found.first), found.data.tobytes()
                pieces = [data[a:b] for a, b in zip(found.starts[left].tolist(), found.ends[left].tolist())]
                joined = [b"\n".join(pieces[a:b]) for a, b in zip(kept[:-1].tolist(), kept[1:].tolist())]
                text = [(new.decode() if new.strip() else "") if n else old.as_py() for new, n, old in zip(joined, counts.tolist(), part.column(column))]
                place = part.schema.get_field_index(column)
                yield part.set_column(place, column, pa.array(text, pa.string())).drop_columns(["_runs"])

    return run


def repeated_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = LEAST_LINES) -> DataFrame:
    """``doc``, ``mark`` (hash of its text) and ``runs`` (start, end: line numbers from 0, end exclusive) of documents with lines to remove.

    A run of ``least`` lines stays where it first occurs: in the row with the
    smallest id (none: before all), then at the first line. Blank runs stay.
    """
    rows = texts(docs, id_col, text_col).withColumn("doc", F.coalesce("doc", F.lit(NO_ID))).withColumn("mark", F.xxhash64("text"))
    found = rows.mapInArrow(_digests(least), "key long, check long, doc long, mark long, start int, end int")
    # Runs without check are repeated within their own block already: they are dealt by document, not compared.
    same = Window.partitionBy("key", "check").orderBy("doc", "mark", "start")
    first, here = F.col("first"), F.struct("doc", "mark", "start")
    later = found.withColumn("first", F.first(here).over(same)).where(F.col("check").isNull() | (first != here))
    begin = F.when(F.col("check").isNotNull() & (first["doc"] == F.col("doc")) & (first["mark"] == F.col("mark")), F.greatest("start", first["start"] + least)).otherwise(F.col("start"))
    return later.groupBy(F.nullif("doc", F.lit(NO_ID)).alias("doc"), "mark").agg(F.collect_set(F.struct(begin.alias("start"), "end")).alias("runs"))


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = LEAST_LINES) -> DataFrame:
    """All rows and columns, with the text less its repeated blocks of ``least`` lines or more; other texts stay as they are.

    A text of which only blank lines would be left becomes empty.
    Repeated rows (equal id and text) are one document and keep equal texts; rows
    that only share an id, or have none, are told apart by a hash of their texts.
    """
    runs = repeated_runs(docs, id_col, text_col, least).withColumnsRenamed({"doc": "_doc", "mark": "_mark", "runs": "_runs"})
    mark = F.xxhash64(F.coalesce(docs[text_col], F.lit("")))
    joined = docs.join(runs, docs[id_col].cast("long").eqNullSafe(runs["_doc"]) & (mark == runs["_mark"]), "left").drop("_doc", "_mark")
    return joined.mapInArrow(_without(text_col), docs.schema)
