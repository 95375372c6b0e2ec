"""Ids of whole texts and of stitched chunks against the tiktoken library, and the round trip."""

import base64
import os
import random

import numpy as np
import regex
import tiktoken

from quayside.llm import byte_tokens as bt

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def library():
    with open(PATH, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    return tiktoken.Encoding("test", pat_str=bt.PATTERN, mergeable_ranks=ranks, special_tokens={})


def invented_texts():
    """Made-up texts whose words, spaces, signs and contractions meet in every way, with long runs of one kind."""
    rng = random.Random(5)
    parts = ["a", "don't", "we'll", "'", "'re", " ", "  ", "\n", "\t\n ", "12", "٣", "½", "é", "日本", "語。", "!?", "<|endoftext|>", "🙂", " ", "\x1c", "x" * 40, " " * 40, "9" * 35, "\r\n"]
    return ["".join(rng.choices(parts, k=n)) for n in (1, 2, 7, 30, 120, 400) for _ in range(6)] + ["z" * 500, " " * 300, "日" * 200, "-" * 90 + "a"]


def test_ids_equal_the_librarys_at_every_chunk_size(spark):
    rows = [(n, t, "clash") for n, t in enumerate(["", None, *invented_texts()])]
    rows += [(3, "a second text with a shared id " * 9, ""), (None, "no id here " * 12, ""), (None, "no id here " * 12, "")]
    docs, own = spark.createDataFrame(rows, "doc_id long, text string, ids string"), library()
    want = sorted((str(n), np.array(own.encode_ordinary(t or ""), "<u4").tobytes()) for n, t, _ in rows)
    for chunk in (5, 64, bt.CHUNK):
        tokens = bt.encode_texts(docs, PATH, chunk=chunk)
        assert sorted((str(r["doc"]), bytes(r["ids"])) for r in tokens.collect()) == want, chunk
    back = sorted((str(r["doc"]), bytes(r["bytes"]).decode()) for r in bt.decode_tokens(tokens, PATH).collect())
    assert back == sorted((str(n), t or "") for n, t, _ in rows)


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert bt.decode_tokens(bt.encode_texts(none, PATH), PATH).collect() == []


def test_neighbours_share_a_boundary_of_the_whole_text():
    for text in invented_texts():
        whole = {m.end() for m in regex.finditer(bt.PATTERN, text)}
        for size in (5, 16, 64):
            found = list(bt.chunks(text, size))
            assert found[0]["start"] == 0 and found[-1]["start"] + len(found[-1]["text"]) == len(text)
            stitches = [0]
            for one, two in zip(found, found[1:]):
                assert one["next"] == two["start"] < one["after"] == two["before"]
                stitches.append(min(set(bt.shared_boundaries(one)[1]) & set(bt.shared_boundaries(two)[0])))
            assert stitches == sorted(stitches) and whole.issuperset(stitches[1:])
