"""Remove word sequences that an earlier document, or an earlier place of the same one, already has.

A first pass counts in count-min sketches. It counts not every window but its
anchor, the run of ANCHOR words in it with the smallest hash: equal windows
have equal anchors, and neighbouring windows share theirs, so the sketch holds
about a seventh of the windows. Each task sends its non-empty cells; merged,
they overestimate the counts. Only the cells that count two or more are shared
with the second pass, in a table as large as their number asks for. That pass
groups only windows whose anchor is estimated to occur twice. None is lost: a
full sketch lets more windows through, at the price of a larger shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.arrays import Pieces, covered, mix, slices, window_hashes, window_starts, words
from quayside.llm.tables import saved, texts

WINDOW = 20
ANCHOR = 8
PLACE_BITS = np.uint64(26)
#: The sketch has DEPTH rows of 2 ** (SHARD_BITS + CELL_BITS) cells, merged by shard; only those in use are ever sent.
DEPTH = 2
SHARD_BITS = 9
CELL_BITS = 23
#: Of the cells that count two or more each task gets a table of so many bits a cell, and at most 2 ** MOST_BITS bits a row: 256 MB in all.
BITS_PER_CELL = 8
MOST_BITS = 30
#: Anchors, or windows, that a task gathers before it sends them on.
BLOCK = 1 << 20
NO_ID = -(2**63)


def anchors(hashes: np.ndarray, size: int) -> np.ndarray:
    """For each run of ``size`` word hashes the place of its anchor, the leftmost one of equals."""
    keys = window_hashes(hashes, ANCHOR)
    keys = keys >> PLACE_BITS << PLACE_BITS | np.arange(len(keys), dtype=np.uint64)
    width, reach = size - ANCHOR + 1, 1
    while reach < width:
        step = min(reach, width - reach)
        keys = np.minimum(keys[:-step], keys[step:])
        reach += step
    return (keys & np.uint64((1 << int(PLACE_BITS)) - 1)).astype(np.int64)


def cells(keys: np.ndarray, row: int) -> np.ndarray:
    """The sketch cell of each key in one row."""
    return mix(keys + np.uint64(row + 1)) >> np.uint64(64 - SHARD_BITS - CELL_BITS)


def _anchored(found: Pieces, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, starts of whole windows, their anchors' places and the hashes of all runs of ANCHOR words."""
    hashes = found.hashes()
    at = window_starts(found.first, size)
    return hashes, at, anchors(hashes, size)[at] if len(at) else at, window_hashes(hashes, ANCHOR)


def _count(size: int):
    def send(keys: np.ndarray) -> Iterator[pa.RecordBatch]:
        for row in range(DEPTH):
            own, counts = np.unique(cells(keys, row), return_counts=True)
            shards = own >> np.uint64(CELL_BITS)
            own = (own & np.uint64((1 << CELL_BITS) - 1) | (counts > 1).astype(np.uint64) << np.uint64(31)).astype(np.uint32)
            cuts = np.flatnonzero(np.diff(shards)) + 1
            parts = np.split(own, cuts)
            yield pa.record_batch([pa.array([row << SHARD_BITS | int(shards[c]) for c in (0, *cuts)], pa.int32()), pa.array([p.tobytes() for p in parts], pa.binary())], ["shard", "cells"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, held = [], 0
        for batch in batches:
            for part in slices(batch):
                _, _, places, runs = _anchored(words(part.column("text")), size)
                if len(places):
                    kept.append(runs[places[np.flatnonzero(np.diff(places, prepend=-1))]])
                    held += len(kept[-1])
                if held >= BLOCK:
                    yield from send(np.concatenate(kept))
                    kept, held = [], 0
        if kept:
            yield from send(np.concatenate(kept))

    return run


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of shards in order: the cells that count two or more."""
    shard, once, twice = None, None, None
    schema = pa.schema([("shard", pa.int32()), ("cells", pa.binary())])
    for batch in batches:
        for number, own in zip(batch.column("shard").to_pylist(), batch.column("cells")):
            if number != shard:
                if shard is not None:
                    yield pa.record_batch([[shard], [np.flatnonzero(twice).astype(np.uint32).tobytes()]], schema=schema)
                shard, once, twice = number, np.zeros(1 << CELL_BITS, bool), np.zeros(1 << CELL_BITS, bool)
            own = np.frombuffer(own.as_buffer(), np.uint32)
            cell = own & np.uint32((1 << CELL_BITS) - 1)
            twice[cell] |= once[cell] | (own >> np.uint32(31)).astype(bool)
            once[cell] = True
    if shard is not None:
        yield pa.record_batch([[shard], [np.flatnonzero(twice).astype(np.uint32).tobytes()]], schema=schema)


def _table(bits: int):
    """Each shard's cells as a table of ``2 ** bits`` bits, by the first bits of the cell."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, own in zip(batch.column("shard").to_pylist(), batch.column("cells")):
                marked = np.zeros(1 << bits, bool)
                marked[np.frombuffer(own.as_buffer(), np.uint32) >> np.uint32(CELL_BITS - bits)] = True
                yield pa.record_batch([pa.array([shard], pa.int32()), pa.array([np.packbits(marked).tobytes()], pa.binary())], ["shard", "bits"])

    return run


def sketch(rows: DataFrame, size: int) -> np.ndarray:
    """Packed bits, by row and the first bits of the cell: whether such a cell counts two anchors or more."""
    sent = rows.mapInArrow(_count(size), "shard int, cells binary")
    merged = saved(sent.repartition("shard").sortWithinPartitions("shard").mapInArrow(_merge, "shard int, cells binary"))
    repeated = (merged.agg(F.sum(F.octet_length("cells"))).first()[0] or 0) // 4 // DEPTH
    width = min(MOST_BITS - SHARD_BITS, CELL_BITS, max(3, (BITS_PER_CELL * repeated >> SHARD_BITS).bit_length()))
    bits = np.zeros((DEPTH << SHARD_BITS, (1 << width) // 8), np.uint8)
    for row in merged.mapInArrow(_table(width), "shard int, bits binary").toLocalIterator():
        bits[row["shard"]] = np.frombuffer(row["bits"], np.uint8)
    return bits.reshape(DEPTH, -1)


def estimated(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each anchor is estimated to occur twice or more."""
    often = np.ones(len(keys), bool)
    left_out = np.uint64(SHARD_BITS + CELL_BITS + 1 - (8 * bits.shape[1]).bit_length())
    for row in range(DEPTH):
        cell = cells(keys, row) >> left_out
        often &= (bits[row][cell >> np.uint64(3)] >> (np.uint8(7) - (cell & np.uint64(7)).astype(np.uint8)) & 1).astype(bool)
    return often


def _repeats(shared, size: int):
    """Windows estimated to be repeated, once a block (length 0); and as runs (check null) what a block itself has twice."""
    schema = pa.schema([("key", pa.int64()), ("check", pa.int64()), ("doc", pa.int64()), ("mark", pa.int64()), ("start", pa.int32()), ("length", pa.int32())])

    def send(key: np.ndarray, check: np.ndarray, doc: np.ndarray, mark: np.ndarray, start: np.ndarray) -> Iterator[pa.RecordBatch]:
        order = np.lexsort((start, mark, doc, check, key))
        new = np.ones(len(key), bool)
        new[1:] = (np.diff(key[order]) != 0) | (np.diff(check[order]) != 0)
        # In the order of the texts, ids and places compress well on their way.
        own = np.sort(order[new])
        yield pa.record_batch([key[own], check[own], doc[own], mark[own], start[own], np.broadcast_to(np.int32(0), len(own))], schema=schema)
        doc, mark, start, head = doc[order], mark[order], start[order], np.flatnonzero(new)[np.cumsum(new) - 1]
        again = (doc != doc[head]) | (mark != mark[head]) | (start != start[head])
        doc, mark, start = doc[again], mark[again], start[again]
        order = np.lexsort((start, mark, doc))
        doc, mark, start = doc[order], mark[order], start[order]
        if len(doc):
            cut = np.flatnonzero((doc[1:] != doc[:-1]) | (mark[1:] != mark[:-1]) | (start[1:] > start[:-1] + size)) + 1
            first, last = np.concatenate([[0], cut]), np.concatenate([cut, [len(doc)]]) - 1
            none = pa.nulls(len(first), pa.int64())
            yield pa.record_batch([doc[first], none, doc[first], mark[first], start[first], start[last] - start[first] + np.int32(size)], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, kept, held = shared.value, [], 0
        for batch in batches:
            for part in slices(batch):
                found = words(part.column("text"))
                hashes, at, places, runs = _anchored(found, size)
                if len(at):
                    step = np.flatnonzero(np.diff(places, prepend=-1))
                    at = at[np.repeat(estimated(bits, runs[places[step]]), np.diff(np.append(step, len(at))))]
                if len(at):
                    rows = np.searchsorted(found.first, at, side="right") - 1
                    owners = part.column("doc").to_numpy()[rows], part.column("mark").to_numpy()[rows]
                    keys = window_hashes(hashes, size)[at], window_hashes(mix(hashes), size)[at]
                    kept.append((keys[0].view(np.int64), keys[1].view(np.int64), *owners, (at - found.first[rows]).astype(np.int32)))
                    held += len(at)
                if held >= BLOCK:
                    yield from send(*map(np.concatenate, zip(*kept)))
                    kept, held = [], 0
        if kept:
            yield from send(*map(np.concatenate, zip(*kept)))

    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            found = words(part.column("text"))
            runs = part.column("runs")
            ends = np.concatenate([[0], np.cumsum(runs.value_lengths().fill_null(0).to_numpy())])
            flat = runs.flatten()
            owner = np.repeat(found.first[:-1], np.diff(ends))
            gone = covered(flat.field(0).to_numpy() + owner, flat.field(1).to_numpy(), len(found))
            left = np.flatnonzero(~gone)
            data, kept = found.data.tobytes(), np.searchsorted(left, found.first)
            pieces = [data[a:b] for a, b in zip(found.starts[left].tolist(), found.ends[left].tolist())]
            text = [b" ".join(pieces[a:b]).decode() for a, b in zip(kept[:-1].tolist(), kept[1:].tolist())]
            counts = np.diff(found.first)
            yield pa.record_batch([part.column("doc"), pa.array(counts), pa.array(counts - np.diff(kept)), pa.array(text, pa.string())], ["doc", "n_words", "n_removed", "text"])


def remove_repeated_windows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = WINDOW) -> DataFrame:
    """One row per input row: ``doc``, ``n_words``, ``n_removed`` and ``text``, the words left, joined by spaces.

    A word goes if any window of ``size`` words over it also starts earlier: in a
    row with a smaller id, or before in the same text. Repeated rows (equal id
    and text) are one document and give equal results; rows that only share an id
    are ordered by a hash of their texts, and a row without an id comes before all
    others. A null text has no words.
    """
    rows = texts(docs, id_col, text_col).withColumn("doc", F.coalesce("doc", F.lit(NO_ID))).withColumn("mark", F.xxhash64("text"))
    often = docs.sparkSession.sparkContext.broadcast(sketch(rows, size))
    found = rows.mapInArrow(_repeats(often, size), "key long, check long, doc long, mark long, start int, length int")
    # Runs that a block itself has twice are spread by document; they have no first place to compare with.
    same = Window.partitionBy("key", "check").orderBy("doc", "mark", "start")
    later = found.withColumn("first", F.first(F.struct("doc", "mark", "start")).over(same)).where(F.col("check").isNull() | (F.col("first") != F.struct("doc", "mark", "start")))
    runs = later.groupBy(F.col("doc").alias("owner"), F.col("mark").alias("owner_mark")).agg(F.collect_list(F.struct("start", F.when(F.col("length") == 0, size).otherwise(F.col("length")).alias("length"))).alias("runs"))
    joined = rows.join(runs, (F.col("doc") == F.col("owner")) & (F.col("mark") == F.col("owner_mark")), "left").select("doc", "text", "runs")
    cut = joined.mapInArrow(_cut, "doc long, n_words long, n_removed long, text string")
    return cut.withColumn("doc", F.nullif("doc", F.lit(NO_ID)))
