"""Pack documents into as few training sequences as possible.

Documents are tokenized, ended by a separator and, only where longer than a
sequence, cut. Pieces are dealt to groups of bounded size, each packed by one
task: best fit first, then a local search that moves pieces between underfull
sequences, exchanges one for one or two for one, always towards a greater sum of
squared fills, until sequences run empty.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import chain, combinations
from operator import itemgetter
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.arrays import Pieces, ragged, slices, words
from quayside.llm.tables import saved, texts

CAPACITY = 2048
SEPARATOR = 0
#: Pieces packed together; a group wastes about one sequence, whatever the number of groups.
GROUP = 20_000
TABLE_BITS = 20
MOST_IDS = 8 << 20

PLAIN = np.array([chr(b).isalnum() for b in range(128)] + [False] * 128)
#: Punctuation that a tokenizer never joins to a letter or digit: all but the signs of contractions and of special tokens.
MARKS = np.isin(np.arange(256), list(rb"""!"#$%&()*+,-./:;=?@[\]^_`{}~"""))

#: Byte-level vocabularies write the bytes without a sign of their own as the characters from 256 on.
_UNPRINTED = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or 174 <= b)]
BYTE_SIGNS = {b: 256 + n for n, b in enumerate(_UNPRINTED)}
#: If the model alone gives these the same ids as the whole tokenizer, it does so for all words of Latin letters.
PROBES = ["the", "Tokenization", "Straße", "ÉTÉ", "ñandú", "à", "ÿÀ"]


class WordIds:
    """Token ids of words, each tokenized once and then looked up.

    Holds for tokenizers that split at white space before anything else, and
    between letters or digits and the marks above.
    """

    def __init__(self, description: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(description)
        self.model = self.tokenizer.model
        self.letters_go_direct = all(self.direct(w) == self.tokenizer.encode(w, add_special_tokens=False).ids for w in PROBES)
        self.clear()

    def clear(self) -> None:
        self.keys = np.zeros(1 << TABLE_BITS, np.uint64)
        self.starts, self.sizes = np.zeros(1 << TABLE_BITS, np.int64), np.zeros(1 << TABLE_BITS, np.int64)
        self.ids, self.used = np.zeros(1 << 16, np.uint32), 0

    def direct(self, word: str) -> list[int]:
        """Ids of a word of Latin letters, by the tokenizer's model alone: many times faster."""
        return [t.id for t in self.model.tokenize(word.lower().encode().decode("latin-1").translate(BYTE_SIGNS))]

    def encode_words(self, units: list[str]) -> list[list[int]]:
        """Ids of each word."""
        if not self.letters_go_direct:
            return [e.ids for e in self.tokenizer.encode_batch_fast(units, add_special_tokens=False)]
        other = [u for u in units if not (u.isalpha() and (u.isascii() or max(u) < "\u0100"))]
        others = iter([e.ids for e in self.tokenizer.encode_batch_fast(other, add_special_tokens=False)])
        return [self.direct(u) if u.isalpha() and (u.isascii() or max(u) < "\u0100") else next(others) for u in units]

    def add(self, found: Pieces, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize the pieces ``at`` and store their ids; returns where."""
        data = found.data.tobytes()
        units = [data[a:b].decode() for a, b in zip(found.starts[at].tolist(), found.ends[at].tolist())]
        own = self.encode_words(units)
        sizes = np.array([len(x) for x in own], np.int64)
        total = int(sizes.sum())
        if self.used + total > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(max(len(self.ids), total), np.uint32)])
        self.ids[self.used : self.used + total] = np.fromiter(chain.from_iterable(own), np.uint32, total)
        starts = self.used + np.cumsum(sizes) - sizes
        self.used += total
        return starts, sizes

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, and where each text's ids begin (one more than texts)."""
        if self.used > MOST_IDS:
            self.clear()
        found = split_marks(words(column))
        keys = found.hashes() | np.uint64(1)
        slots = keys >> np.uint64(64 - TABLE_BITS)
        starts, sizes = self.starts[slots], self.sizes[slots]
        missing = np.flatnonzero(self.keys[slots] != keys)
        if len(missing):
            new, where, back = np.unique(keys[missing], return_index=True, return_inverse=True)
            new_starts, new_sizes = self.add(found, missing[where])
            starts[missing], sizes[missing] = new_starts[back], new_sizes[back]
            slots = new >> np.uint64(64 - TABLE_BITS)
            self.keys[slots], self.starts[slots], self.sizes[slots] = new, new_starts, new_sizes
        ends = np.concatenate([[0], np.cumsum(sizes)])
        return self.ids[ragged(starts, sizes)], ends[found.first]


def split_marks(found: Pieces) -> Pieces:
    """Cut words where a letter or digit meets one of MARKS."""
    plain, marks = PLAIN[found.data], MARKS[found.data]
    cuts = np.flatnonzero(plain[1:] & marks[:-1] | marks[1:] & plain[:-1]) + 1
    inside = np.searchsorted(found.starts, cuts, side="right") - 1
    if len(found):
        cuts = cuts[(inside >= 0) & (cuts > found.starts[inside]) & (cuts < found.ends[inside])]
    starts, ends = np.sort(np.concatenate([found.starts, cuts])), np.sort(np.concatenate([found.ends, cuts]))
    return Pieces(found.data, found.offsets, starts, ends, np.searchsorted(starts, found.offsets))


_word_ids: dict[int, WordIds] = {}


def _pieces(tokenizer, version: int, capacity: int, separator: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if version not in _word_ids:  # a worker process keeps its words from task to task
            _word_ids.clear()
            _word_ids[version] = WordIds(tokenizer.value)
        table = _word_ids[version]
        for batch in batches:
            for part in slices(batch):
                ids, first = table.encode(part.column("text"))
                rows = []
                for doc, a, b in zip(part.column("doc").to_pylist(), first[:-1].tolist(), first[1:].tolist()):
                    own = np.append(ids[a:b], np.uint32(separator)).astype("<u4")
                    for piece, start in enumerate(range(0, len(own), capacity)):
                        cut = own[start : start + capacity]
                        rows.append((doc, piece, start, len(cut), zlib.crc32(cut)))
                yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*rows)], ["doc", "piece", "start", "length", "crc32"])

    return run


def token_pieces(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = CAPACITY, separator: int = SEPARATOR) -> DataFrame:
    """One row per piece: ``doc``, ``piece``, ``start``, ``length`` and ``crc32`` of its ids as little-endian 32-bit numbers.

    ``tokenizer_path`` is a file on Spark's driver that the tokenizers library reads.
    """
    description = Path(tokenizer_path).read_text()
    tokenizer = docs.sparkSession.sparkContext.broadcast(description)
    return texts(docs, id_col, text_col).mapInArrow(_pieces(tokenizer, zlib.crc32(description.encode()), capacity, separator), "doc long, piece long, start long, length long, crc32 long")


def best_fit(lengths: np.ndarray, capacity: int = CAPACITY) -> np.ndarray:
    """The sequence of each piece: longest pieces first, each to the fullest sequence with room."""
    owner, open_by_room, rooms, count = np.empty(len(lengths), np.int64), [[] for _ in range(capacity + 1)], 0, 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            sequence = open_by_room[room].pop()
            if not open_by_room[room]:
                rooms &= ~(1 << room)
        else:
            room, sequence, count = capacity, count, count + 1
        owner[i] = sequence
        if room > size:
            open_by_room[room - size].append(sequence)
            rooms |= 1 << room - size
    return owner


class Offers:
    """For each total length of no, one or two pieces: the emptiest sequence that can give them away.

    A sequence that gives ``total`` and gets a piece of ``size`` needs room for the difference, so
    ``reach`` holds total and room together.
    """

    def __init__(self, lengths: np.ndarray, owner: np.ndarray, capacity: int):
        self.members: list[list[tuple[int, int]]] = [[] for _ in range(int(owner.max(initial=-1)) + 1)]
        for piece, (size, sequence) in enumerate(zip(lengths.tolist(), owner.tolist())):
            self.members[sequence].append((size, piece))
        self.room = [capacity - sum(size for size, _ in pieces) for pieces in self.members]
        self.given: list[dict[int, tuple]] = [{} for _ in self.members]
        self.version = [0] * len(self.members)
        self.heaps: list[list[tuple[int, int, int]]] = [[] for _ in range(capacity + 1)]
        self.reach = np.full(capacity + 1, -1)

    def add(self, sequence: int) -> None:
        """Offer the pieces of a sequence; a full or an empty one has nothing to offer."""
        room = self.room[sequence]
        if not room or not self.members[sequence]:
            return
        # Pieces of equal length are the same here: two of each length are enough, and few lengths fit together.
        few = _two_of_each(self.members[sequence])
        totals = {a[0] + b[0]: (a, b) for a, b in combinations(few, 2)} | {p[0]: (p,) for p in few} | {0: ()}
        self.given[sequence] = totals
        for total in totals:
            heappush(self.heaps[total], (-room, sequence, self.version[sequence]))
            self.reach[total] = max(self.reach[total], total + room)

    def withdraw(self, sequence: int) -> None:
        self.version[sequence] += 1
        for total in self.given[sequence]:
            heap = self.heaps[total]
            while heap and heap[0][2] != self.version[heap[0][1]]:
                heappop(heap)
            self.reach[total] = total - heap[0][0] if heap else -1
        self.given[sequence] = {}

    def emptiest(self) -> int | None:
        return self.heaps[0][0][1] if self.heaps[0] else None

    def take_from(self, source: int) -> bool:
        """Make the exchange that takes most out of ``source``, which is not on offer; False if there is none."""
        best = (0, None, 0)
        for piece in filter(itemgetter(0), _two_of_each(self.members[source])):
            fits = self.reach[: piece[0]] >= piece[0]
            total = int(fits.argmax())
            if fits[total] and piece[0] - total > best[0]:
                best = piece[0] - total, piece, total
        gain, piece, total = best
        if not gain:
            return False
        target = self.heaps[total][0][1]
        back = self.given[target][total]
        self.withdraw(target)
        self.members[source] = [p for p in self.members[source] if p != piece] + list(back)
        self.members[target] = [p for p in self.members[target] if p not in back] + [piece]
        self.room[source] += gain
        self.room[target] -= gain
        self.add(target)
        return True


def _two_of_each(pieces: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """At most two pieces of each length."""
    pieces = sorted(pieces)
    return [p for n, p in enumerate(pieces) if n < 2 or pieces[n - 2][0] != p[0]]


def empty_by_exchange(lengths: np.ndarray, owner: np.ndarray, capacity: int = CAPACITY) -> np.ndarray:
    """Local search from a packing: returns the sequence of each piece, with fewer sequences where possible.

    From the emptiest sequence on, each gives pieces to fuller ones (a move), or gets a
    shorter piece or two together shorter ones for them. Each step adds to a fuller
    sequence, so the sum of squared fills grows and the search ends: when no exchange
    is left, or when the pieces need all remaining sequences in any case.
    """
    offers, owner = Offers(lengths, owner, capacity), owner.copy()
    spare = sum(map(bool, offers.members)) - -(-int(lengths.sum()) // capacity)
    changed = True
    while changed and spare:
        changed = False
        for sequence in range(len(offers.members)):
            offers.add(sequence)
        while spare and (source := offers.emptiest()) is not None:
            offers.withdraw(source)
            while offers.members[source] and offers.take_from(source):
                changed = True
            spare -= not offers.members[source]
        for sequence in range(len(offers.members)):
            offers.withdraw(sequence)
    for sequence, pieces in enumerate(offers.members):
        owner[[piece for _, piece in pieces]] = sequence
    return owner


def _pack(capacity: int):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        lengths = group["length"].to_numpy()
        owner = empty_by_exchange(lengths, best_fit(lengths, capacity), capacity)
        group = group.assign(sequence=np.unique(owner, return_inverse=True)[1] + (group["group"].to_numpy() << 32))
        return group.assign(offset=group.groupby("sequence")["length"].cumsum() - group["length"]).drop(columns="group")

    return run


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """The pieces with ``sequence`` (any numbers) and ``offset``, their place in it, gapless from 0.

    ``pieces`` has a ``length`` of at most ``capacity`` in each row. Equal rows are separate pieces.
    """
    rows = saved(pieces)
    groups = 1 + rows.count() // GROUP
    # Dealt out in order of length, so that every group has its share of each.
    number = F.monotonically_increasing_id()
    dealt = rows.withColumn("group", number).orderBy("length", "group").withColumn("group", F.pmod(number, F.lit(groups)))
    schema = ", ".join(f"{name} {kind}" for name, kind in rows.dtypes)
    return dealt.groupBy("group").applyInPandas(_pack(capacity), f"{schema}, sequence long, offset long")


def pack_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = CAPACITY, separator: int = SEPARATOR) -> DataFrame:
    """Tokenize and pack all documents; a null or empty text is the separator alone."""
    return pack(token_pieces(docs, tokenizer_path, id_col, text_col, capacity, separator), capacity)
