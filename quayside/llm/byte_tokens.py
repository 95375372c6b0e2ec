"""Encode texts with a byte-level BPE vocabulary, and decode them again.

A vocabulary encodes each piece of a text by itself, and where a piece ends
depends only on the text from its start on. So long texts are cut into
overlapping chunks that separate tasks split into pieces. Two neighbours may
disagree where the second begins, in the middle of a word, but from the first
boundary that both have they agree for good. There they are stitched, and each
chunk encodes the pieces between its two stitches.
"""

from __future__ import annotations

import base64
import zlib
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.tables import saved, texts

#: How the byte-level vocabularies split texts into pieces.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: After the first character here every reading of a text has a boundary: no piece goes on from a letter to anything else, or into white space.
SURE_BOUNDARY = regex.compile(r"\p{L}(?=\P{L})|\S(?=\s)")
WHITE = regex.compile(r"\s")
#: So many characters behind its end can decide where a piece ends.
LOOK_AHEAD = 3
#: Characters of a chunk, without what it shares with the next one.
CHUNK = 1 << 16
CHUNKS = pa.schema([*((name, pa.int64()) for name in ("row", "doc", "part", "start", "before", "next", "after")), ("text", pa.string())])

_encoders: dict[int, tiktoken.Encoding] = {}


def encoder(ranks: bytes) -> tiktoken.Encoding:
    """The encoder of a rank file's content; a worker process keeps it from task to task."""
    key = zlib.crc32(ranks)
    if key not in _encoders:
        _encoders.clear()
        table = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, ranks.splitlines())}
        _encoders[key] = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
    return _encoders[key]


def encode(text: str, own: tiktoken.Encoding) -> bytes:
    """Ids of a text as little-endian unsigned 32-bit integers; nothing in it counts as a special token."""
    return own.encode_to_numpy(text, disallowed_special=()).astype("<u4").tobytes()


def chunks(text: str, size: int) -> Iterator[dict]:
    """Overlapping chunks: ``start``, ``text``, the start of the ``next`` one, and places where the text shared with the one ``before`` and ``after`` surely has a boundary.

    Where the text has no such place any more, the chunk runs to the end.
    """
    start, before = 0, 0
    while sure := SURE_BOUNDARY.search(text, start + size):
        following, after = sure.start() // size * size, sure.start() + 1
        yield {"start": start, "before": before, "next": following, "after": after, "text": text[start : after + LOOK_AHEAD]}
        start, before = following, after
    yield {"start": start, "before": before, "next": None, "after": None, "text": text[start:]}


def _cut(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                for part, chunk in enumerate(chunks(row["text"], size)):
                    yield pa.RecordBatch.from_pylist([{**row, "part": part, **chunk}], CHUNKS)

    return run


def shared_boundaries(chunk: dict) -> tuple[list[int], list[int]]:
    """Split a chunk into pieces; of their ends, those in the text shared with the chunk before and with the one after.

    How white space is split depends on what follows it, so a text must not be cut behind it.
    """
    ends = [chunk["start"] + m.end() for m in regex.finditer(PATTERN, chunk["text"]) if not WHITE.match(m.group(), len(m.group()) - 1)]
    tail = [] if chunk["after"] is None else [e for e in ends if chunk["next"] < e <= chunk["after"]]
    return [e for e in ends if e <= chunk["before"]], tail


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for chunk in batch.to_pylist():
            for part, places in enumerate(shared_boundaries(chunk), chunk["part"]):
                rows += [(chunk["row"], part, place) for place in places]
        yield pa.record_batch([pa.array([r[n] for r in rows], pa.int64()) for n in range(3)], ["row", "part", "place"])


def _encode(ranks):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(ranks.value)
        for batch in batches:
            ids = [encode(text, own) for text in batch.column("text").to_pylist()]
            others = [c for c in batch.schema.names if c != "text"]
            yield pa.record_batch([*(batch.column(c) for c in others), pa.array(ids, pa.binary())], [*others, "ids"])

    return run


def _decode(ranks):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(ranks.value)
        pieces = [own.decode_single_token_bytes(n) for n in range(own.n_vocab)]
        for batch in batches:
            out = [b"".join([pieces[n] for n in memoryview(ids).cast("I")]) for ids in batch.column("ids").to_pylist()]
            yield pa.record_batch([*batch.columns, pa.array(out, pa.binary())], [*batch.schema.names, "bytes"])

    return run


def _long_texts(long: DataFrame, ranks, size: int) -> DataFrame:
    """``doc`` and ``ids`` of texts of more than one chunk."""
    numbered = long.withColumn("row", F.monotonically_increasing_id())
    cut = saved(numbered.mapInArrow(_cut(size), "row long, doc long, part long, start long, before long, next long, after long, text string").repartition("row", "part"))
    shared = cut.mapInArrow(_shared, "row long, part long, place long")
    both = shared.groupBy("row", "part", "place").count().where("count = 2")
    stitches = saved(both.groupBy("row", "part").agg(F.min("place").alias("first")))
    ends = stitches.select("row", (F.col("part") - 1).alias("part"), F.col("first").alias("end"))
    own = cut.join(stitches, ["row", "part"], "left").join(ends, ["row", "part"], "left")
    first, end = F.coalesce("first", "start"), F.coalesce("end", F.col("start") + F.length("text"))
    pieces = own.select("row", "doc", "part", F.substring("text", (first - F.col("start") + 1).cast("int"), (end - first).cast("int")).alias("text"))
    encoded = pieces.mapInArrow(_encode(ranks), "row long, doc long, part long, ids binary")
    parts = encoded.groupBy("row").agg(F.first("doc").alias("doc"), F.array_sort(F.collect_list(F.struct("part", F.hex("ids").alias("ids")))).alias("parts"))
    return parts.select("doc", F.unhex(F.array_join("parts.ids", "")).alias("ids"))


def encode_texts(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text", chunk: int = CHUNK) -> DataFrame:
    """One row per input row: ``doc`` and ``ids``, the text's ids as little-endian unsigned 32-bit integers.

    ``ranks_path`` is a rank file on Spark's driver. A null or empty text has no
    ids; rows that share an id, or have none, are encoded each by itself. Texts of
    one chunk are encoded where they are read; only longer ones are shuffled.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(Path(ranks_path).read_bytes())
    rows = texts(docs, id_col, text_col)
    short = rows.where(F.length("text") <= chunk).mapInArrow(_encode(ranks), "doc long, ids binary")
    return short.unionByName(_long_texts(rows.where(F.length("text") > chunk), ranks, chunk))


def decode_tokens(tokens: DataFrame, ranks_path: str) -> DataFrame:
    """``tokens`` with the ``bytes`` that their ``ids`` stand for, one after another; an unknown id is an error."""
    ranks = tokens.sparkSession.sparkContext.broadcast(Path(ranks_path).read_bytes())
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in tokens.schema)
    return tokens.mapInArrow(_decode(ranks), f"{kinds}, bytes binary")
