"""Find credentials in texts with a trigram index in front of the regular expressions.

From each rule's pattern follows a Boolean query over three-byte sequences that
any match must contain. Every task indexes its own documents (postings: which
documents hold which trigram), answers the queries by intersecting postings and
runs the patterns over the candidates only. A rule without a mandatory trigram
scans all texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from re import _constants as ops
from re import _parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quayside.llm.arrays import LOWER, slices, utf8
from quayside.llm.tables import texts

#: kind: pattern, group whose length counts, least length, whether letters match in either case.
RULES = {
    "assign": (r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6, True),
    "access": (r"AKIA[A-Z0-9]+", 0, 20, False),
    "hex": (r"[0-9a-f]+", 0, 24, False),
    "private_key": (r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 0, 0, False),
    "forge_token": (r"(ghp|gho|ghu|ghs|ghr)_[A-Za-z0-9]+", 0, 40, False),
    "chat_token": (r"(xoxb|xoxp|xoxa|xoxr|xoxs)-[A-Za-z0-9-]+", 0, 15, False),
    "web_token": (r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 0, 0, False),
}
#: A query is a set of alternatives, each a set of trigrams that must all occur.
ANYTHING = frozenset([frozenset()])
MOST_STRINGS = 64

SPANS = "array<struct<kind:string,start:int,end:int>>"


def trigrams(text: str) -> frozenset[bytes]:
    """Three-byte sequences with A-Z in lower case, as the index has them."""
    data = text.encode().lower()
    return frozenset(data[i : i + 3] for i in range(len(data) - 2))


def one_of(strings) -> frozenset:
    """At least one of the strings occurs."""
    query = frozenset(map(trigrams, strings))
    return ANYTHING if frozenset() in query else query


def both(a: frozenset, b: frozenset) -> frozenset:
    """Both queries hold; where that needs too many alternatives, only the shorter query is asked."""
    return frozenset(x | y for x in a for y in b) if len(a) * len(b) <= MOST_STRINGS else min(a, b, key=len)


def trigram_query(pattern: str) -> frozenset:
    """The query that every text with a match of ``pattern`` fulfils, in lower case."""
    strings, query = _sequence(_parser.parse(pattern))
    return query if strings is None else one_of(strings)


def _sequence(parts) -> tuple[frozenset[str] | None, frozenset]:
    """All strings that the parts can match, if few, else None and a query."""
    run, query, whole = frozenset([""]), ANYTHING, True
    for part in parts:
        strings, needs = _part(*part)
        if strings is not None and len(run) * len(strings) <= MOST_STRINGS:
            run = frozenset(a + b for a in run for b in strings)
            continue
        query, whole = both(both(query, one_of(run)), needs), False
        run = strings if strings is not None else frozenset([""])
    return (run, ANYTHING) if whole else (None, both(query, one_of(run)))


def _part(kind, value) -> tuple[frozenset[str] | None, frozenset]:
    if kind is ops.LITERAL:
        return frozenset([chr(value)]), ANYTHING
    if kind is ops.AT:
        return frozenset([""]), ANYTHING
    if kind is ops.SUBPATTERN:
        return _sequence(value[3])
    if kind is ops.BRANCH:
        branches = [_sequence(branch) for branch in value[1]]
        if all(strings is not None for strings, _ in branches):
            return frozenset().union(*(strings for strings, _ in branches)), ANYTHING
        query = frozenset().union(*(needs if strings is None else one_of(strings) for strings, needs in branches))
        return None, ANYTHING if frozenset() in query else query
    if kind in (ops.MAX_REPEAT, ops.MIN_REPEAT):
        least, most, inner = value
        strings, needs = _sequence(inner)
        if strings is not None and (least, most) in ((0, 1), (1, 1)):
            return strings | frozenset([""] * (1 - least)), ANYTHING
        return None, ANYTHING if not least else needs if strings is None else one_of(strings)
    return None, ANYTHING


class TrigramIndex:
    """Postings of some texts for the trigrams that the rules ask for."""

    def __init__(self, wanted: list[bytes]):
        self.numbers = {t: k + 1 for k, t in enumerate(wanted)}
        self.table = np.zeros(1 << 24, np.uint8)
        for t, k in self.numbers.items():
            self.table[int.from_bytes(t)] = k

    def postings(self, column: pa.Array) -> np.ndarray:
        """Row k: which texts hold trigram k."""
        offsets, data = utf8(column)
        found = np.zeros((len(self.numbers) + 1, len(column)), bool)
        if len(data) > 2:
            data = LOWER[data].astype(np.uint32)
            numbers = self.table[data[:-2] << 16 | data[1:-1] << 8 | data[2:]]
            at = np.flatnonzero(numbers)
            found[numbers[at], np.searchsorted(offsets, at, side="right") - 1] = True
        return found

    def candidates(self, postings: np.ndarray, query: frozenset) -> np.ndarray:
        """Which texts fulfil the query."""
        held = [postings[[self.numbers[t] for t in needs]].all(axis=0) if needs else np.ones(postings.shape[1], bool) for needs in query]
        return np.logical_or.reduce(held)


def _scan(rules: dict):
    schema = pa.schema([("doc", pa.int64()), ("spans", pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compiled = {kind: (re.compile(pattern, re.ASCII | re.IGNORECASE * fold), group, least) for kind, (pattern, group, least, fold) in rules.items()}
        queries = {kind: trigram_query(rule[0]) for kind, rule in rules.items()}
        index = TrigramIndex(sorted({t for query in queries.values() for needs in query for t in needs}))
        for batch in batches:
            for part in slices(batch):
                column = part.column("text")
                postings = index.postings(column)
                spans: list[list[dict]] = [[] for _ in range(len(part))]
                read = column.to_pylist()
                for kind, (pattern, group, least) in compiled.items():
                    for row in np.flatnonzero(index.candidates(postings, queries[kind])).tolist():
                        for m in pattern.finditer(read[row]):
                            if m.end(group) - m.start(group) >= least:
                                spans[row].append({"kind": kind, "start": m.start(), "end": m.end()})
                yield pa.record_batch([part.column("doc"), pa.array(spans, schema.field("spans").type)], schema)

    return run


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: dict | None = None) -> DataFrame:
    """One row per input row: ``doc`` and ``spans`` (kind, start, end in code points, end exclusive).

    Matches of a kind are leftmost and do not overlap; those shorter than the
    rule's least length are dropped. A null or empty text has no spans.
    """
    return texts(docs, id_col, text_col).mapInArrow(_scan(rules or RULES), f"doc long, spans {SPANS}")
