"""Packing tokenised documents into sequences of fixed length, best fit first.

Documents are tokenised where they lie; from then on only piece lengths move.
Pieces are dealt at random into groups of bounded size and each group is packed
by best-fit decreasing: the longest piece goes first, into the open sequence
that it fills most, which a segment tree over the remaining capacities finds in
logarithmic time.  A group of 25,000 pieces leaves a few sequences part-filled,
so splitting the work costs next to nothing.
"""

from __future__ import annotations

import math
import os
import zlib
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm.frames import checkpointed, text_slices
from orderflow.llm.pretokens import PretokenEncoder

SEQUENCE_LENGTH = 2048
GROUP_PIECES = 25_000


class OpenSequences:
    """Open sequences by remaining capacity, in a segment tree."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._count = [0] * (2 * self._leaves)
        self._open: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _add(self, capacity: int, by: int) -> None:
        node = self._leaves + capacity
        while node:
            self._count[node] += by
            node >>= 1

    def put(self, capacity: int, sequence: int) -> None:
        """Register a sequence that has ``capacity`` tokens left."""
        self._open[capacity].append(sequence)
        self._add(capacity, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return (capacity, sequence) of the tightest fit, or None."""
        node = self._leaves + length
        if not self._count[node]:
            # Climb to the first subtree on the right that holds a sequence.
            while node > 1 and (node & 1 or not self._count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self._leaves:
                node = 2 * node if self._count[2 * node] else 2 * node + 1
        capacity = node - self._leaves
        self._add(capacity, -1)
        return capacity, self._open[capacity].pop()


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece; every length is 1 .. capacity."""
    sequence = np.zeros(len(lengths), np.int64)
    offset = np.zeros(len(lengths), np.int64)
    tree, used = OpenSequences(capacity), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        found = tree.take(length)
        if found is None:
            left, number = capacity, used
            used += 1
        else:
            left, number = found
        sequence[i], offset[i] = number, capacity - left
        if left > length:
            tree.put(left - length, number)
    return sequence, offset


def _byte_characters() -> dict[int, int]:
    """The visible character that byte-level tokenizers write for each other byte."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    return {byte: 0x100 + k for k, byte in enumerate(b for b in range(0x100) if b not in visible)}


def pretoken_ids(path: str) -> Callable[[Sequence[str]], Iterator[Sequence[int]]]:
    """Function from pre-tokens to their token ids, by the tokenizer file at ``path``.

    A pre-token needs no more splitting, so a plain byte-level tokenizer's merges
    are applied to it at once; that takes about half the time of a whole encoding.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one core per task
    from tokenizers import Tokenizer
    from tokenizers.pre_tokenizers import ByteLevel

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
    splitter = tokenizer.pre_tokenizer
    if (tokenizer.normalizer is None and isinstance(splitter, ByteLevel)
            and not splitter.add_prefix_space
            and all(t.special for t in tokenizer.get_added_tokens_decoder().values())):
        merge, characters = tokenizer.model.tokenize, _byte_characters()
        return lambda pieces: (
            [token.id for token in merge(piece.encode().decode("latin-1").translate(characters))]
            for piece in pieces)
    return lambda pieces: (
        e.ids for e in tokenizer.encode_batch_fast(pieces, add_special_tokens=False))


@lru_cache(maxsize=2)
def _encoder(name: str) -> PretokenEncoder:
    return PretokenEncoder(pretoken_ids(SparkFiles.get(name)))


def token_pieces(docs: DataFrame, tokenizer_file: str, id_column: str = "doc_id",
                 text_column: str = "text", capacity: int = SEQUENCE_LENGTH,
                 end_id: int = 0) -> DataFrame:
    """Pieces of at most ``capacity`` tokens: doc_id, piece, start, length, ids_crc32.

    A document is its token ids and then ``end_id``; NULL counts as empty, so
    every row gives at least one piece.  Only documents longer than ``capacity``
    are cut, and of those only the first piece can be shorter.
    """
    docs.sparkSession.sparkContext.addFile(tokenizer_file)
    name = tokenizer_file.rsplit("/", 1)[-1]
    end = np.asarray([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(name)
        for batch in text_slices(batches):
            rows = []
            for id_, ids in zip(batch.column(0).to_pylist(),
                                encoder.encode(batch.column(1).to_pylist()), strict=True):
                ids += end
                total = len(ids) // 4
                first = total % capacity or capacity
                starts = [0, *range(first, total, capacity)]
                rows += [(id_, k, a, b - a, zlib.crc32(ids[4 * a:4 * b])) for k, (a, b) in
                         enumerate(zip(starts, [*starts[1:], total], strict=True))]
            columns = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, kind) for x, kind in zip(columns, (
                    pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()), strict=True)],
                ["id", "piece", "start", "length", "ids_crc32"])

    return (docs.select(F.col(id_column).cast("long").alias("id"),
                        F.coalesce(F.col(text_column), F.lit("")).alias("text"))
            .mapInArrow(cut, "id long, piece int, start long, length long, ids_crc32 long")
            .withColumnRenamed("id", id_column))


def pack_documents(docs: DataFrame, tokenizer_file: str, id_column: str = "doc_id",
                   text_column: str = "text", capacity: int = SEQUENCE_LENGTH,
                   end_id: int = 0, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """The pieces of ``token_pieces`` with their place: sequence_id and offset.

    Sequences are filled from offset 0 without gaps and hold at most
    ``capacity`` tokens.  Repeated rows are packed one by one; an empty table
    gives an empty result.
    """
    pieces = checkpointed(token_pieces(docs, tokenizer_file, id_column, text_column,
                                       capacity, end_id))
    groups = max(1, math.ceil(pieces.count() / group_pieces))
    dealt = pieces.withColumn("pack_group", F.pmod(
        F.xxhash64(id_column, "piece", "ids_crc32"), F.lit(groups)))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        sequence, offset = best_fit_decreasing(group["length"].to_numpy(), capacity)
        return group.assign(
            sequence_id=sequence * groups + group["pack_group"], offset=offset,
        ).drop(columns="pack_group")

    schema = (f"`{id_column}` long, piece int, start long, length long, ids_crc32 long, "
              "sequence_id long, offset long")
    return dealt.groupBy("pack_group").applyInPandas(pack, schema)
