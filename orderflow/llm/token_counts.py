"""Token counts of whole texts, from one count for each distinct pre-token.

Byte-level BPE never merges across pre-tokens, so the tokens of a text are the
tokens of its pre-tokens.  A first pass over the texts gathers the distinct
pre-tokens, and the tokenizer sees each of them once.  A second pass joins these
counts to every document's pre-token frequencies and adds them up; no ids are
kept.  The join has two parts.  Pre-tokens that make up at least a
``FREQUENT_SHARE`` of all occurrences can't be more than its inverse, so they are
broadcast and most frequencies are summed where the text lies.  The others are
joined by a shuffle, in which no key can be hot.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm.frames import checkpointed, text_slices
from orderflow.llm.pretokens import split_text

FREQUENT_SHARE = 1 / 2_000_000
TASK_ENTRIES = 500_000   # distinct pre-tokens that a task gathers before it passes them on
_BATCH = 20_000


@lru_cache(maxsize=2)
def _tokenizer(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one core per task
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def special_strings(tokenizer_file: str) -> list[str]:
    """Strings that the tokenizer turns into one token wherever a text holds them.

    Longer ones come first, as they win where several begin.  Raises ValueError
    if one of them also takes in the white space or the words around it.
    """
    added = _tokenizer(tokenizer_file).get_added_tokens_decoder().values()
    if any(t.lstrip or t.rstrip or t.single_word for t in added):
        raise ValueError(f"{tokenizer_file}: special strings that depend on their surroundings")
    return sorted((t.content for t in added), key=lambda s: (-len(s), s))


def text_frequencies(text: str, special: re.Pattern[str] | None) -> tuple[Counter[str], int]:
    """How often each pre-token occurs in a text, and its number of special strings."""
    if special is None or not special.search(text):
        return Counter(split_text(text)), 0
    parts = special.split(text)
    found: Counter[str] = Counter()
    for part in parts:
        found.update(split_text(part))
    return found, len(parts) - 1


def count_tokens(docs: DataFrame, tokenizer_file: str, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, n_bytes (UTF-8) and n_tokens.

    ``tokenizer_file`` is a byte-level BPE file of the tokenizers library.  Counts
    are those of its default encoding without added special tokens: a special
    string inside a text is one token.  NULL counts as the empty text, which has
    no tokens.  Repeated rows and ids are counted row by row; an empty table gives
    an empty result.
    """
    spark = docs.sparkSession
    strings = special_strings(tokenizer_file)
    special = re.compile("|".join(map(re.escape, strings))) if strings else None
    spark.sparkContext.addFile(tokenizer_file)
    name = os.path.basename(tokenizer_file)
    texts = docs.select(F.col(id_column).cast("long").alias("id"),
                        F.coalesce(F.col(text_column), F.lit("")).alias("text"))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        batch_of = lambda: pa.RecordBatch.from_arrays(
            [pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())],
            ["piece", "n"])
        for batch in text_slices(batches, max_bytes=1 << 20):
            for text in batch.column(1).to_pylist():
                found.update(text_frequencies(text, special)[0])
            if len(found) > TASK_ENTRIES:
                yield batch_of()
                found.clear()
        yield batch_of()

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(SparkFiles.get(name))
        for whole in batches:
            for start in range(0, whole.num_rows, _BATCH):
                batch = whole.slice(start, _BATCH)
                codes = tokenizer.encode_batch_fast(batch.column(0).to_pylist(),
                                                    add_special_tokens=False)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array([len(c.ids) for c in codes], pa.int64())],
                    ["piece", "n", "tokens"])

    pieces = checkpointed(
        texts.mapInArrow(gather, "piece string, n long").groupBy("piece").agg(F.sum("n").alias("n"))
        .mapInArrow(measure, "piece string, n long, tokens long"))
    total = pieces.agg(F.sum("n")).first()[0] or 0
    frequent = pieces.where(F.col("n") >= total * FREQUENT_SHARE).select("piece", "tokens").toArrow()
    known = spark.sparkContext.broadcast(
        dict(zip(frequent["piece"].to_pylist(), frequent["tokens"].to_pylist(), strict=True)))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row, tokens_of = TaskContext.get().partitionId() << 40, known.value.get
        for batch in text_slices(batches, max_bytes=1 << 20):
            rows, ids, sizes, pieces, times = [], [], [], [], []
            for id_, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                found, n_tokens = text_frequencies(text, special)
                rare = []
                for piece, n in found.items():
                    tokens = tokens_of(piece)
                    if tokens is None:
                        rare.append((piece, n))
                    else:
                        n_tokens += tokens * n
                # The first row of a document has its size and the sum so far.  Without rare
                # pre-tokens its key is made up, so that such documents don't share one.
                rare = rare or [(str(row), 0)]
                rows += [row] * len(rare)
                ids += [id_] + [None] * (len(rare) - 1)
                sizes += [(len(text.encode()), n_tokens)] + [(0, 0)] * (len(rare) - 1)
                pieces += [piece for piece, _ in rare]
                times += [n for _, n in rare]
                row += 1
            n_bytes, summed = zip(*sizes, strict=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows, pa.int64()), pa.array(ids, pa.int64()),
                 pa.array(n_bytes, pa.int64()), pa.array(summed, pa.int64()),
                 pa.array(pieces, pa.string()), pa.array(times, pa.int64())],
                ["row", "id", "n_bytes", "summed", "piece", "times"])

    schema = "row long, id long, n_bytes long, summed long, piece string, times long"
    tokens = F.col("summed") + F.col("times") * F.coalesce("tokens", F.lit(0))
    return (texts.mapInArrow(add_up, schema).join(pieces.drop("n"), "piece", "left")
            .groupBy("row").agg(F.max("id").alias(id_column), F.sum("n_bytes").alias("n_bytes"),
                                F.sum(tokens).alias("n_tokens")).drop("row"))
