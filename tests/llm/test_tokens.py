"""Byte-level BPE against the tiktoken library, and packing of tokenised documents."""

from __future__ import annotations

import base64
import os
import random
import zlib

import numpy as np
import pytest

from orderflow.llm.byte_bpe import RankBpe, decode_ids, encode_texts, round_trip_digests
from orderflow.llm.packing import best_fit_decreasing, pack_documents, pretoken_ids
from orderflow.llm.pretokens import SPLIT_PATTERN, split_text

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def odd_texts() -> list[str]:
    """Made-up texts of letters, signs, marks, spaces and emoji from many scripts."""
    rng = random.Random(3)
    sign = lambda: chr(rng.choice([
        rng.randrange(1, 0x250), rng.randrange(0x370, 0x3000), rng.randrange(0x4E00, 0x9FFF),
        rng.randrange(0x1F300, 0x1F900), 32, 32, 10, 9, 0x2581, 0xA0, 39, 115]))
    return ["", " ", "  two  spaces ", "it's <|endoftext|>", "a" * 5000,
            *("".join(sign() for _ in range(rng.randrange(80))) for _ in range(2000))]


def test_encoding_equals_tiktoken(odd_texts):
    import tiktoken

    with open(RANKS, "rb") as file:
        data = file.read()
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, data.splitlines())}
    other = tiktoken.Encoding("other", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                              special_tokens={})
    bpe = RankBpe(data)
    for text, ids in zip(odd_texts, bpe.encode(odd_texts), strict=True):
        assert ids.tolist() == other.encode_ordinary(text)
        assert bpe.decode(ids) == text.encode()
        assert "".join(split_text(text)) == text


def test_round_trip_through_tables(spark, odd_texts):
    docs = spark.createDataFrame([*enumerate(odd_texts), (-1, None)], "doc_id long, text string")
    decoded = decode_ids(encode_texts(docs, RANKS), RANKS).collect()
    assert {r["doc_id"]: bytes(r["decoded"]).decode() for r in decoded} == {
        -1: "", **dict(enumerate(odd_texts))}
    assert round_trip_digests(docs.limit(0), RANKS).count() == 0


def test_best_fit_takes_the_tightest_open_sequence():
    rng = np.random.default_rng(2)
    lengths = rng.integers(1, 101, 3000)
    sequence, offset = best_fit_decreasing(lengths, 100)
    left: list[int] = []
    for i in np.argsort(-lengths, kind="stable"):
        fits = [room for room in left if room >= lengths[i]]
        room = min(fits) if fits else 100
        if fits:
            left.remove(room)
        left.append(room - int(lengths[i]))
        assert offset[i] == 100 - room
    assert sequence.max() + 1 == len(left)


def test_documents_are_packed_whole(spark, odd_texts):
    from tokenizers import Tokenizer

    texts = [*odd_texts[:300], "word " * 900, None]
    tokenizer = Tokenizer.from_file(TOKENIZER)
    tokenizer.encode_special_tokens = True
    ids = [np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0], "<u4")
           for t in texts]
    docs = spark.createDataFrame([*enumerate(texts), (1, " ")], "doc_id long, text string")
    rows = pack_documents(docs, TOKENIZER, capacity=256, group_pieces=100).collect()
    for r in rows:
        piece = ids[r["doc_id"]][r["start"]:r["start"] + r["length"]]
        assert zlib.crc32(piece.tobytes()) == r["ids_crc32"]
        assert r["length"] == 256 or r["piece"] == 0
    assert sum(r["length"] for r in rows) == sum(map(len, ids)) + len(ids[1])
    end: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == end.get(r["sequence_id"], 0)
        end[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(end.values()) <= 256


def test_merges_alone_give_the_ids_of_a_whole_encoding(odd_texts, tmp_path):
    from tokenizers import Tokenizer
    from tokenizers.normalizers import Lowercase

    tokenizer = Tokenizer.from_file(TOKENIZER)
    tokenizer.encode_special_tokens = True
    lower = Tokenizer.from_file(TOKENIZER)
    lower.normalizer = Lowercase()
    lower.save(str(tmp_path / "lower.json"))
    lower.encode_special_tokens = True
    pieces = sorted({p for text in odd_texts for p in split_text(text or "")} | {" ÀÉ", "\x00", "Ab"})
    for path, whole in ((TOKENIZER, tokenizer), (str(tmp_path / "lower.json"), lower)):
        expected = [whole.encode(p, add_special_tokens=False).ids for p in pieces]
        assert list(pretoken_ids(path)(pieces)) == expected
