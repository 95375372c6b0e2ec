"""Token ids against the tokenizer itself, and packings against their rules and the least possible number."""

import os
import zlib

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from quayside.llm import packing as pk

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
#: Invented texts with contractions, special tokens in words, joined marks and several scripts.
TEXTS = [
    None, "", "  ", "It's <|endoftext|>x", "don't!'s 'S a'll' <|startoftext|>", "É éx, ΑΣ Σ. ﬁ ½ ²", "a b　c \x00\x1c d",
    "…a—b¿que? ¡no!", "日本語 テスト。", "1234.5 a1b2 --a-- _x_ :) ^_^", "long text of many words, " * 1200, "x" * 3000,
]


def test_pieces_hold_the_tokenizers_ids(spark):
    docs = spark.createDataFrame([(n, t, "clash") for n, t in enumerate(TEXTS)], "doc_id long, text string, length string")
    got = sorted(tuple(r)[:5] for r in pk.pack_documents(docs, PATH).collect())
    want, tokenizer = [], Tokenizer.from_file(PATH)
    for n, text in enumerate(TEXTS):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        want += [(n, k, s, len(ids[s : s + 2048]), zlib.crc32(ids[s : s + 2048])) for k, s in enumerate(range(0, len(ids), 2048))]
    assert got == want


def test_sequences_are_gapless_in_every_group(spark, monkeypatch):
    monkeypatch.setattr(pk, "GROUP", 100)
    rows = [(n % 50, 1 + n * 37 % 64) for n in range(450)]
    packed = pk.pack(spark.createDataFrame(rows, "doc long, length long"), 64).toPandas().sort_values(["sequence", "offset"])
    assert sorted(zip(packed.doc, packed.length)) == sorted(rows)
    assert (packed.groupby("sequence").length.cumsum() - packed.length == packed.offset).all()
    assert packed.groupby("sequence").length.sum().max() <= 64
    assert packed.sequence.nunique() <= len(set(pk.best_fit(packed.length.to_numpy(), 64))) + 5  # one more for each group
    assert pk.pack(spark.createDataFrame([], "doc long, length long"), 64).collect() == []


def fewest(lengths, capacity):
    """The least possible number of sequences: for each set of pieces the fewest sequences and the least fill of the last."""
    best = {0: (1, 0)}
    for chosen in range(1, 1 << len(lengths)):
        options = []
        for i, size in enumerate(lengths):
            if chosen >> i & 1:
                count, fill = best[chosen ^ 1 << i]
                options.append((count, fill + size) if fill + size <= capacity else (count + 1, size))
        best[chosen] = min(options)
    return best[(1 << len(lengths)) - 1][0]


def test_small_packings_are_near_the_optimum():
    rng, extra = np.random.default_rng(3), 0
    for _ in range(150):
        lengths = rng.integers(2, 12, 9)
        first = pk.best_fit(lengths, 20)
        owner = pk.empty_by_exchange(lengths, first, 20)
        assert np.bincount(owner, lengths).max() <= 20
        assert fewest(lengths.tolist(), 20) <= len(set(owner)) <= len(set(first))
        extra += len(set(owner)) - fewest(lengths.tolist(), 20)
    assert extra <= 3


def test_exchanges_empty_sequences():
    lengths = np.array([6, 4, 5, 3, 2, 5, 5, 0])
    assert len(set(pk.empty_by_exchange(lengths, np.array([0, 1, 2, 1, 0, 3, 4, 4]), 10)[:7])) == 3
    assert len(pk.empty_by_exchange(lengths[:0], lengths[:0])) == 0
    lengths = np.random.default_rng(1).integers(500, 1100, 20_000)
    first = pk.best_fit(lengths)
    better = pk.empty_by_exchange(lengths, first)
    assert np.bincount(better, lengths).max() <= pk.CAPACITY
    assert len(set(first)) > 8_400 and len(set(better)) < 8_200
    assert (np.bincount(better, lengths) ** 2).sum() > (np.bincount(first, lengths) ** 2).sum()


def test_a_full_word_table_starts_anew(monkeypatch):
    table = pk.WordIds(open(PATH).read())
    assert table.letters_go_direct
    monkeypatch.setattr(pk, "MOST_IDS", 10)
    for _ in range(3):
        ids, first = table.encode(pa.array(TEXTS[3:5]))
        assert ids[: first[1]].tolist() == table.tokenizer.encode(TEXTS[3], add_special_tokens=False).ids
