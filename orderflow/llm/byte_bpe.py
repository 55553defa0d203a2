"""Byte-level BPE encoding and decoding with a rank file, run by sentencepiece.

A rank file lists byte strings in merge order.  They are written as a
sentencepiece BPE model: every byte maps to one printable character, a piece's
score is its negative rank, so the lowest rank merges first, and the text is
taken as it is (identity normalisation).  Pre-tokens are encoded one by one;
decoding maps ids back to their bytes.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm.frames import text_slices
from orderflow.llm.pretokens import PretokenEncoder

# Bytes appear in pieces as the characters from U+0100 on: no white space, no
# character that sentencepiece treats specially.
FIRST_CHARACTER = 0x100
_CONTROL, _UNKNOWN, _NORMAL, _BPE = 3, 2, 1, 2
_RESERVED = 1  # the unknown piece, which a model must have


def read_ranks(data: bytes) -> list[bytes]:
    """Byte strings of a rank file in id order."""
    pairs = [line.split() for line in data.splitlines() if line.strip()]
    tokens = [b""] * (max(int(rank) for _, rank in pairs) + 1)
    for token, rank in pairs:
        tokens[int(rank)] = base64.b64decode(token)
    return tokens


def _characters(data: bytes) -> str:
    return "".join(chr(FIRST_CHARACTER + b) for b in data)


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 0x7F:
        out.append(n & 0x7F | 0x80)
        n >>= 7
    out.append(n)
    return bytes(out)


def _message(field: int, data: bytes) -> bytes:
    return _varint(field << 3 | 2) + _varint(len(data)) + data


def _number(field: int, n: int) -> bytes:
    return _varint(field << 3) + _varint(n)


def sentencepiece_model(tokens: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model whose piece ``i + 1`` is token ``i``."""
    def piece(text: str, score: float, kind: int) -> bytes:
        return _message(1, _message(1, text.encode()) + _varint(2 << 3 | 5)
                        + struct.pack("<f", score) + _number(3, kind))

    pieces = [piece("<unk>", 0.0, _UNKNOWN)]
    pieces += [piece(_characters(t) or f"<empty{i}>", -float(i), _NORMAL if t else _CONTROL)
               for i, t in enumerate(tokens)]
    trainer = _message(2, _number(3, _BPE) + _number(4, len(pieces)))
    normaliser = _message(3, _message(1, b"identity") + _number(3, 0) + _number(4, 0)
                          + _number(5, 0))
    return b"".join(pieces) + trainer + normaliser


class RankBpe:
    """Encoder and decoder of one rank file."""

    def __init__(self, data: bytes):
        self.tokens = read_ranks(data)
        self._processor = sentencepiece.SentencePieceProcessor(
            model_proto=sentencepiece_model(self.tokens))
        whole = {}
        for i, token in enumerate(self.tokens):  # a pre-token that is a token is its id
            try:
                whole[token.decode()] = struct.pack("<I", i)
            except UnicodeDecodeError:
                continue
        self._encoder = PretokenEncoder(self._encode_new, whole)

    def _encode_new(self, pieces: list[str]) -> list[list[int]]:
        mapped = [_characters(p.encode("utf-8", "surrogatepass")) for p in pieces]
        return [[i - _RESERVED for i in ids]
                for ids in self._processor.encode(mapped, num_threads=1)]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text, without special tokens."""
        return [np.frombuffer(ids, dtype="<u4") for ids in self._encoder.encode(texts)]

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that ``ids`` stand for."""
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


@lru_cache(maxsize=2)
def _loaded(name: str) -> RankBpe:
    with open(SparkFiles.get(name), "rb") as file:
        return RankBpe(file.read())


def encode_texts(docs: DataFrame, rank_file: str, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id and ``ids``, the token ids of the whole text.

    NULL and empty texts give an empty list.  ``rank_file`` is a path on the
    machine that starts the job; Spark ships the file to the executors.
    """
    docs.sparkSession.sparkContext.addFile(rank_file)
    name = rank_file.rsplit("/", 1)[-1]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _loaded(name)
        for batch in text_slices(batches):
            ids = bpe.encode(batch.column(1).to_pylist())
            offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
            flat = np.concatenate(ids) if ids else np.empty(0, np.uint32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column(0), lists], ["id", "ids"])

    return (docs.select(F.col(id_column).cast("long").alias("id"),
                        F.coalesce(F.col(text_column), F.lit("")).alias("text"))
            .mapInArrow(encode, "id long, ids array<int>").withColumnRenamed("id", id_column))


def decode_ids(codes: DataFrame, rank_file: str, id_column: str = "doc_id",
               ids_column: str = "ids") -> DataFrame:
    """One row per row of ``codes``: its id and ``decoded``, the bytes of its token ids.

    A NULL list gives empty bytes.
    """
    codes.sparkSession.sparkContext.addFile(rank_file)
    name = rank_file.rsplit("/", 1)[-1]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _loaded(name)
        for batch in batches:
            texts = [bpe.decode(np.asarray(x or [], np.int64)) for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.binary())],
                                             ["id", "decoded"])

    return (codes.select(F.col(id_column).cast("long").alias("id"), F.col(ids_column).alias("ids"))
            .mapInArrow(decode, "id long, decoded binary").withColumnRenamed("id", id_column))


def round_trip_digests(docs: DataFrame, rank_file: str, id_column: str = "doc_id",
                       text_column: str = "text") -> DataFrame:
    """Encode and decode every whole text; return counts and digests in one pass.

    n_tokens, ids_sha256 (decimal ids joined by commas) and decoded_sha256 (the
    decoded bytes), one row per row of ``docs``; NULL texts count as empty.
    """
    docs.sparkSession.sparkContext.addFile(rank_file)
    name = rank_file.rsplit("/", 1)[-1]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _loaded(name)
        for batch in text_slices(batches):
            counts, codes, texts = [], [], []
            for ids in bpe.encode(batch.column(1).to_pylist()):
                counts.append(len(ids))
                codes.append(hashlib.sha256(",".join(map(str, ids.tolist())).encode()).hexdigest())
                texts.append(hashlib.sha256(bpe.decode(ids)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(codes, pa.string()),
                 pa.array(texts, pa.string())], ["id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return (docs.select(F.col(id_column).cast("long").alias("id"),
                        F.coalesce(F.col(text_column), F.lit("")).alias("text"))
            .mapInArrow(digest, "id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
            .withColumnRenamed("id", id_column))
