"""Split and hash the texts of Arrow batches with numpy, many documents at a time.

Texts are handled as UTF-8 bytes. A slice of a batch holds a few megabytes of
text (or one longer text alone), so memory stays bounded whatever a batch holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
BASE = 0x9E3779B97F4A7C1D | 1
WHITE = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)
#: One random 64-bit value for each byte.
BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE and its inverse modulo 2**64, raised to 0 .. n - 1."""
    if len(_powers["up"]) < n:
        size = max(n, SLICE_BYTES + 1)
        for name, base in (("up", BASE), ("down", pow(BASE, -1, 2**64))):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps)
    return _powers["up"][:n], _powers["down"][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xA3B195354A39B70D)
    return h ^ (h >> np.uint64(32))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets (one more than rows) and bytes of a text column; null is an empty text."""
    if column.null_count:
        column = column.fill_null("")
    large = pa.types.is_large_string(column.type)
    _, places, data = column.buffers()
    offsets = np.frombuffer(places, np.int64 if large else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    if data is None or offsets[-1] == offsets[0]:
        return offsets - offsets[0], np.empty(0, np.uint8)
    return offsets - offsets[0], np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]


def slices(batch: pa.RecordBatch, text: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts have ``limit`` bytes at most together; a longer text is alone."""
    if not len(batch):
        return
    ends, _ = utf8(batch.column(text))
    first = 0
    while first < len(batch):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + limit, side="right")) - 1)
        yield batch.slice(first, last - first)
        first = last


class Pieces:
    """The words or lines of a slice: byte ranges ``starts`` to ``ends``; row ``d`` has pieces ``first[d]`` to ``first[d + 1]``."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray):
        self.data, self.offsets, self.starts, self.ends, self.first = data, offsets, starts, ends, first

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def rows(self) -> np.ndarray:
        """The row of each piece."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def hashes(self, values: np.ndarray = BYTE_VALUES) -> np.ndarray:
        """A 64-bit hash of each piece's bytes; ``values`` gives each byte its value (equal values: equal bytes)."""
        up, down = powers(len(self.data) + 1)
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(values[self.data] * up[:-1], out=sums[1:])
        return mix((sums[self.ends] - sums[self.starts]) * down[self.starts])


def words(column: pa.Array, inside: np.ndarray = ~WHITE) -> Pieces:
    """Maximal runs of bytes for which ``inside`` holds, never across two texts."""
    offsets, data = utf8(column)
    member = inside[data]
    begins, stops = member.copy(), member.copy()
    begins[1:] &= ~member[:-1]
    stops[:-1] &= ~member[1:]
    joints = offsets[1:-1]
    joints = joints[(joints > 0) & (joints < len(data))]
    joints = joints[member[joints] & member[joints - 1]] if len(joints) else joints
    begins[joints], stops[joints - 1] = True, True
    starts = np.flatnonzero(begins)
    return Pieces(data, offsets, starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, offsets))


def lines(column: pa.Array) -> Pieces:
    """Lines between line feeds, without them; a text has one line more than line feeds."""
    offsets, data = utf8(column)
    feeds = np.flatnonzero(data == 10)
    counts = np.searchsorted(feeds, offsets[1:]) - np.searchsorted(feeds, offsets[:-1]) + 1
    first = np.concatenate([[0], np.cumsum(counts)])
    starts, ends = np.empty(first[-1], np.int64), np.empty(first[-1], np.int64)
    heads, tails = np.zeros(first[-1], bool), np.zeros(first[-1], bool)
    heads[first[:-1]], tails[first[1:] - 1] = True, True
    starts[heads], starts[~heads] = offsets[:-1], feeds + 1
    ends[tails], ends[~tails] = offsets[1:], feeds
    return Pieces(data, offsets, starts, ends, first)


def window_hashes(items: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of each run of ``size`` consecutive item hashes (windows across texts included)."""
    n = len(items) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    up, down = powers(len(items) + 1)
    sums = np.zeros(len(items) + 1, np.uint64)
    np.cumsum(items * up[:-1], out=sums[1:])
    return mix((sums[size:] - sums[:-size]) * down[:n])


def window_starts(first: np.ndarray, size: int) -> np.ndarray:
    """Positions at which a window of ``size`` pieces begins and ends within one text."""
    whole = np.zeros(max(0, int(first[-1]) - size + 1), bool)
    begins, stops = first[:-1], first[1:] - size + 1
    full = stops > begins
    steps = np.zeros(len(whole) + 1, np.int32)
    np.add.at(steps, begins[full], 1)
    np.add.at(steps, stops[full], -1)
    whole[:] = np.cumsum(steps[:-1]) > 0
    return np.flatnonzero(whole)


def covered(starts: np.ndarray, sizes: np.ndarray | int, total: int) -> np.ndarray:
    """Which of ``total`` positions lie in any of the runs."""
    steps = np.zeros(total + 1, np.int32)
    np.add.at(steps, starts, 1)
    np.add.at(steps, starts + sizes, -1)
    return np.cumsum(steps[:-1]) > 0


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices ``starts[i] .. starts[i] + lengths[i] - 1`` of all runs, one after another."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)
