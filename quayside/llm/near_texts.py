"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

Two fingerprints within three bits agree on at least three of six blocks, so
each fingerprint goes into one bucket per choice of three blocks. Buckets are
compared bit-sliced: one array per bit position holds that bit of 64
fingerprints a word, carry-save counters add up the differing bits of 64 pairs
at once, and words whose pairs all exceed the radius are abandoned.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.components import components
from quayside.llm.tables import saved, texts

SHINGLE = 3
RADIUS = 3
HASH_SEED = 42
BLOCK_BITS = (11, 11, 11, 11, 10, 10)
#: Larger buckets are cut into chunks of about this many fingerprints, which are compared pair by pair in tasks of their own.
CHUNK = 4096
ROWS = 1 << 16
ONES = np.uint64(2**64 - 1)


def fingerprint(text: bytes, shingle: int = SHINGLE) -> int:
    """A bit is set if over half of the shingles' hashes have it; a text without words has fingerprint zero."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = max(1, len(words) - shingle + 1)
    ends = ends[-last:]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(starts[:last].tolist(), ends.tolist())], np.uint64)
    counts = sum(np.unpackbits(hashes[i : i + ROWS].view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64) for i in range(0, last, ROWS))
    return int(np.packbits(2 * counts > last).view(np.uint64)[0])


def _fingerprints(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_buffer().to_pybytes(), shingle) for t in batch.column("text")], np.uint64)
            yield pa.record_batch([batch.column("doc"), pa.array(prints.view(np.int64))], ["doc", "print"])

    return run


def bit_planes(prints: np.ndarray) -> np.ndarray:
    """Row p holds bit p of all fingerprints, 64 to a word, and two more words for shifted reading."""
    bits = np.unpackbits(prints.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").T
    wide = np.zeros((64, (-(-len(prints) // 64) + 2) * 64), np.uint8)
    wide[:, : len(prints)] = bits
    return np.packbits(wide, axis=1, bitorder="little").view(np.uint64)


def close_pairs(prints: np.ndarray, followers: np.ndarray, radius: int = RADIUS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs i < j of one bucket whose fingerprints differ in ``radius`` bits at most (up to three).

    ``followers[i]`` is the number of fingerprints behind i in its bucket.
    """
    planes = bit_planes(prints)
    room = np.zeros(-(-len(prints) // 64) * 64, np.int64)
    room[: len(prints)] = followers
    room = room.reshape(-1, 64)
    most, active, shift = room.max(axis=1), np.arange(len(room)), 1
    while len(active := active[most[active] >= shift]):
        steps = np.arange(shift, shift + max(1, 4096 // len(active)))
        shift = int(steps[-1]) + 1
        word, step = (x.ravel() for x in np.meshgrid(active, steps))
        over = ~np.packbits(room[word] >= step[:, None], axis=1, bitorder="little").view(np.uint64).ravel()
        ones, twos = np.zeros_like(over), np.zeros_like(over)
        for p in range(64):
            if p % 8 == 0:
                if not (alive := over != ONES).all():
                    word, step, over, ones, twos = (x[alive] for x in (word, step, over, ones, twos))
                if not len(word):
                    break
                ahead, bits = np.minimum(word + step // 64, len(room)), (step % 64).astype(np.uint64)
            plane = planes[p]
            differ = plane[word] ^ (plane[ahead] >> bits | plane[ahead + 1] << np.uint64(1) << (np.uint64(63) - bits))
            carry = ones & differ
            ones ^= differ
            over |= twos & carry
            twos ^= carry
        if radius < 3:
            over |= twos if radius < 2 else twos & ones
        if radius < 1:
            over |= ones
        if len(word):
            pair, lane = np.nonzero(np.unpackbits((~over).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
            left = word[pair] * 64 + lane
            yield left, left + step[pair]


def merged(count: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The smallest index that each of ``count`` indices reaches over the pairs."""
    root = np.arange(count)
    for a, b in pairs:
        while len(a):
            a, b = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
            a, b = a[a != b], b[a != b]
            np.minimum.at(root, b, a)
            while (root != (up := root[root])).any():
                root = up
    return root


def _bucket_links(radius: int):
    def link(bucket: np.ndarray, prints: np.ndarray, first: np.ndarray) -> pa.RecordBatch:
        ends = np.searchsorted(bucket, bucket, side="right")
        root = merged(len(bucket), close_pairs(prints, ends - np.arange(len(bucket)) - 1, radius))
        hung = np.flatnonzero(root != np.arange(len(root)))
        return pa.record_batch([pa.array(first[root[hung]]), pa.array(first[hung])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[tuple[np.ndarray, ...]] = []
        for batch in batches:
            kept.append(tuple(c.to_numpy() for c in batch.columns))
            if sum(len(k[0]) for k in kept) >= ROWS:
                bucket, prints, first = (np.concatenate(c) for c in zip(*kept))
                whole = int(np.searchsorted(bucket, bucket[-1]))  # the last bucket may go on in the next batch
                if whole:
                    yield link(bucket[:whole], prints[:whole].view(np.uint64), first[:whole])
                kept = [(bucket[whole:], prints[whole:], first[whole:])]
        if kept:
            bucket, prints, first = (np.concatenate(c) for c in zip(*kept))
            yield link(bucket, np.ascontiguousarray(prints).view(np.uint64), first)

    return run


def _masks() -> list[int]:
    blocks, low = [], 0
    for width in BLOCK_BITS:
        blocks.append(((1 << width) - 1) << low)
        low += width
    return [int(np.uint64(a | b | c).view(np.int64)) for a, b, c in combinations(blocks, 3)]


def near_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """One row per input row: ``doc``, ``print`` (the fingerprint as a signed long) and ``component``.

    ``component`` is the smallest id reachable over links of at most ``radius``
    (0 to 3) differing bits. Documents without words (null and empty texts too)
    share fingerprint zero. A row without an id gets its fingerprint and the
    component of that fingerprint, if a row with an id has it, else null.
    """
    prints = saved(texts(docs, id_col, text_col).mapInArrow(_fingerprints(shingle), "doc long, print long"))
    firsts = prints.where("doc is not null").groupBy("print").agg(F.min("doc").alias("first"))
    keys = F.array(*(F.xxhash64(F.lit(n), F.col("print").bitwiseAND(F.lit(mask))) for n, mask in enumerate(_masks())))
    buckets = firsts.select(F.explode(keys).alias("bucket"), "print", "first")
    chunks = buckets.groupBy("bucket").count().where(F.col("count") > CHUNK).select("bucket", F.ceil(F.col("count") / CHUNK).cast("int").alias("chunks"))
    own = F.pmod(F.xxhash64("print", F.lit(1)), F.coalesce("chunks", F.lit(1))).cast("int")
    dealt = (
        buckets.join(chunks, "bucket", "left")
        .select("bucket", "print", "first", own.alias("own"), F.explode(F.sequence(F.lit(0), F.coalesce("chunks", F.lit(1)) - 1)).alias("other"))
        .select(F.when(F.col("own") + F.col("other") == 0, F.col("bucket")).otherwise(F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other"))).alias("bucket"), "print", "first")
    )
    links = dealt.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_bucket_links(radius), "a long, b long")
    roots = components(links)
    groups = firsts.join(roots, firsts["first"] == roots["node"], "left").select(F.col("print").alias("_print"), F.coalesce("root", "first").alias("component"))
    return prints.join(groups, prints["print"] == groups["_print"], "left").select("doc", "print", "component")

