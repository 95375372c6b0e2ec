"""Link embeddings of high cosine with randomly rotated binary codes.

The signs of a randomly rotated unit vector are its code; with one stored
correction factor the code gives an unbiased estimate of its inner product with
any other vector, and a bound on the error. Only pairs whose bound reaches the
threshold are computed exactly. Which vectors are compared at all is decided by
further rotations: each gives a few sign bits, and vectors with equal bits share a bucket.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.arrays import mix
from quayside.llm.components import components
from quayside.llm.near_texts import merged
from quayside.llm.tables import saved

THRESHOLD = 0.95
#: Chance that a pair right at the threshold shares a bucket; closer pairs have a better one.
RECALL = 0.995
#: Vectors in an average bucket. Buckets beyond CHUNK are cut, and their chunks compared pair by pair in tasks of their own.
BUCKET = 32
CHUNK = 2048
#: Standard errors within which an estimate is trusted.
ERRORS = 4.0
SEED = 11


def rotation(size: int, number: int) -> np.ndarray:
    """A random rotation of ``size`` dimensions."""
    q, r = np.linalg.qr(np.random.default_rng([SEED, size, number]).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def plan(vectors: int, threshold: float, recall: float = RECALL) -> tuple[int, int]:
    """Sign bits in a key, and keys per vector, for so many vectors."""
    bits = max(1, math.ceil(math.log2(max(2, vectors / BUCKET))))
    shared = (1 - math.acos(threshold) / math.pi) ** bits
    return bits, math.ceil(math.log(1 - recall) / math.log(1 - shared))


def unit(column: pa.Array) -> np.ndarray:
    size = len(column[0])
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _keys(bits: int, count: int):
    """Bucket keys of each vector; the number of dimensions and of the key are part of it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("vector").value_lengths().to_numpy()
            for size in np.unique(sizes).tolist():
                part = batch.filter(pa.array(sizes == size))
                rows = unit(part.column("vector"))
                signs = np.hstack([rows @ rotation(size, n + 1) > 0 for n in range(-(-bits * count // size))])[:, : bits * count]
                packed = np.packbits(signs.reshape(-1, bits), axis=1)
                packed = np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8))).view(np.uint64)
                keys = np.full(len(packed), size, np.uint64)
                for word in packed.T:
                    keys = mix(keys ^ word)
                keys = mix(keys.reshape(-1, count) + np.arange(count, dtype=np.uint64)).view(np.int64)
                yield pa.record_batch([part.column("first"), part.column("copies"), part.column("vector"), pa.array(list(keys), pa.list_(pa.int64()))], ["first", "copies", "vector", "keys"])

    return run


def close_in_bucket(rows: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs i < j of unit vectors with a cosine of ``threshold`` or more."""
    size = rows.shape[1]
    turned = rows @ rotation(size, 0)
    codes = np.where(turned > 0, 1.0, -1.0) / math.sqrt(size)
    factor = np.einsum("ij,ij->i", codes, turned)
    error = ERRORS * np.sqrt(np.maximum(0, 1 - factor**2)) / factor / math.sqrt(max(1, size - 1))
    left, right = [], []
    for start in range(0, len(rows), 512):
        estimate = codes[start : start + 512] @ turned.T / factor[start : start + 512, None]
        i, j = np.nonzero(estimate + error[start : start + 512, None] >= threshold)
        i += start
        i, j = i[i < j], j[i < j]
        for part in range(0, len(i), 1 << 16):
            a, b = i[part : part + (1 << 16)], j[part : part + (1 << 16)]
            close = np.einsum("ij,ij->i", rows[a], rows[b]) >= threshold
            left.append(a[close])
            right.append(b[close])
    return (np.concatenate(left), np.concatenate(right)) if left else (np.empty(0, int), np.empty(0, int))


def _bucket_links(threshold: float):
    """Of each bucket: for every linked vector the number of its links found here first, and a chain that joins its group."""

    def link(table: pa.Table) -> pa.RecordBatch:
        table = table.combine_chunks()
        first, copies, chunk = (table.column(c).to_numpy() for c in ("first", "copies", "own"))
        a, b = close_in_bucket(unit(table.column("vector").combine_chunks()), threshold)
        root = merged(len(first), iter([(a, b)]))
        keys = np.array(table.column("keys").to_pylist())
        new = (keys[a] == keys[b]).argmax(axis=1) == table.column("number")[0].as_py()
        if table.column("across")[0].as_py():
            new &= chunk[a] != chunk[b]
        links = np.bincount(a[new], copies[b[new]], len(first)) + np.bincount(b[new], copies[a[new]], len(first))
        linked = np.flatnonzero((links > 0) | (root != np.arange(len(root))))
        return pa.record_batch([pa.array(first[linked]), pa.array(first[root[linked]]), pa.array(links[linked].astype(np.int64))], ["a", "b", "links"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            kept = table if kept is None else pa.concat_tables([kept, table])
            bucket = kept.column("bucket").to_numpy()
            cuts = np.concatenate([[0], np.flatnonzero(np.diff(bucket)) + 1])
            for start, end in zip(cuts[:-1], cuts[1:]):
                if end - start > 1:
                    yield link(kept.slice(start, end - start))
            kept = kept.slice(cuts[-1])
        if kept is not None and len(kept) > 1:
            yield link(kept)

    return run


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", threshold: float = THRESHOLD) -> DataFrame:
    """One row per input row: ``vec``, ``links`` (other rows at the threshold or above) and ``component``.

    ``component`` is the smallest id reachable over links. Rows without an id, and
    vectors that are null, empty, zero or hold null or non-finite numbers, have no
    links; vectors of different lengths have none with each other. Equal vectors
    are compared once and counted as often as they occur.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("vec"), F.col(vector_col).alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("vec").isNotNull() & F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    rows = rows.withColumn("vector", F.when(usable, F.col("vector")))
    distinct = saved(rows.where("vector is not null").groupBy("vector").agg(F.min("vec").alias("first"), F.count("*").alias("copies")))
    bits, count = plan(distinct.count(), threshold)
    keyed = distinct.mapInArrow(_keys(bits, count), f"first long, copies long, vector {distinct.schema['vector'].dataType.simpleString()}, keys array<long>")
    buckets = keyed.select("*", F.posexplode("keys").alias("number", "bucket"))
    sizes = keyed.select(F.explode("keys").alias("bucket")).groupBy("bucket").count().where(F.col("count") > CHUNK).select("bucket", F.ceil(F.col("count") / CHUNK).cast("int").alias("chunks"))
    chunks = F.coalesce("chunks", F.lit(1))
    dealt = (
        buckets.join(sizes, "bucket", "left")
        .withColumn("own", F.pmod(F.xxhash64("first"), chunks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), chunks - 1)))
        .withColumn("across", F.col("own") != F.col("other"))
    )
    pair = F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other"))
    dealt = dealt.select(pair.alias("bucket"), "number", "own", "across", "first", "copies", "vector", "keys")
    found = saved(dealt.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_bucket_links(threshold), "a long, b long, links long"))
    roots = components(found.select("a", "b"))
    links = found.groupBy("a").agg(F.sum("links").alias("links"))
    groups = (
        distinct.join(links, distinct["first"] == links["a"], "left")
        .join(roots, distinct["first"] == roots["node"], "left")
        .select(F.col("vector").alias("_vector"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"), F.coalesce("root", "first").alias("component"))
    )
    return rows.join(groups, rows["vector"] == groups["_vector"], "left").select("vec", F.coalesce("links", F.lit(0)).alias("links"), F.coalesce("component", "vec").alias("component"))
