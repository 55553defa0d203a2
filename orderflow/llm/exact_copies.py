"""Exact duplicate texts found by one distributed sort of the texts themselves.

Rows are range-partitioned on the normalised text and the id with sampled
splitters and sorted inside each partition by Spark's external sort, so equal texts lie next
to each other.  A scan compares each text with its neighbour in full and closes
a group when they differ.  Because the id takes part in the splitters, a text
that fills a third of the table is dealt over many partitions; only the first
and last group of a partition can go on in another one, and those few groups
are joined again by their full text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.llm.frames import checkpointed

PREFIX_CHARACTERS = 32
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

_SCHEMA = ("id long, part int, run long, best long, size long, "
           "text_sha256 string, edge_text string")
_ARROW = pa.schema([("id", pa.int64()), ("part", pa.int32()), ("run", pa.int64()),
                    ("best", pa.int64()), ("size", pa.int64()),
                    ("text_sha256", pa.string()), ("edge_text", pa.string())])
_FLUSH_ROWS = 20_000


def ascii_lower(text: Column) -> Column:
    """Text with A-Z in lower case and NULL as the empty text."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, UPPER.lower())


def _group_neighbours(keep_largest: bool):
    """Scan sorted (id, text) batches and describe each run of equal texts."""
    pick = max if keep_largest else min

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        run, text, ids = 0, None, []

        def close(last: bool) -> Iterator[pa.RecordBatch]:
            known = [i for i in ids if i is not None]
            best = pick(known) if known else None
            digest = hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()
            edge = text if run == 0 or last else None
            for at in range(0, len(ids), _FLUSH_ROWS):
                some = ids[at:at + _FLUSH_ROWS]
                n = len(some)
                yield pa.RecordBatch.from_arrays([
                    pa.array(some, pa.int64()), pa.array([part] * n, pa.int32()),
                    pa.array([run] * n, pa.int64()), pa.array([best] * n, pa.int64()),
                    pa.array([len(ids)] * n, pa.int64()), pa.array([digest] * n, pa.string()),
                    pa.array([edge if at == 0 and i == 0 else None for i in range(n)],
                             pa.string())], schema=_ARROW)

        pending: list[pa.RecordBatch] = []
        rows = 0
        for batch in batches:
            for id_, norm in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(),
                                 strict=True):
                if norm != text:
                    if text is not None:
                        pending.extend(close(last=False))
                        rows += len(ids)
                        run += 1
                    text, ids = norm, []
                    if rows >= _FLUSH_ROWS:
                        yield from pa.Table.from_batches(pending).combine_chunks().to_batches()
                        pending, rows = [], 0
                ids.append(id_)
        if text is not None:
            pending.extend(close(last=True))
            yield from pa.Table.from_batches(pending).combine_chunks().to_batches()

    return scan


def exact_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 keep: str = "smallest") -> DataFrame:
    """One row per row of ``docs``: its id, keep_id, group_size, kept, text_sha256.

    Texts are equal when identical after lower-casing A-Z; NULL counts as the
    empty text, so NULL and empty texts form one group.  ``keep`` names which id
    of a group stays, "smallest" or "largest"; NULL ids stay only where a group
    has no other.  Rows that repeat both text and kept id are all marked kept.
    An empty table gives an empty result; other columns are ignored.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep is 'smallest' or 'largest'")
    largest = keep == "largest"
    texts = docs.select(F.col(id_column).cast("long").alias("id"),
                        ascii_lower(F.col(text_column)).alias("norm"))
    # Splitters go through the driver, so they hold the start of a text and a hash of
    # the rest; equal texts stay adjacent in that order too.
    place = [F.substring("norm", 1, PREFIX_CHARACTERS), F.xxhash64("norm")]
    ordered = (texts.repartitionByRange(*place, "id")
               .sortWithinPartitions(*place, "norm", "id"))
    rows = checkpointed(ordered.mapInArrow(_group_neighbours(largest), _SCHEMA))

    # Two groups at most per partition can continue in a neighbouring one.
    best = F.max("best") if largest else F.min("best")
    runs = (rows.where(F.col("edge_text").isNotNull())
            .groupBy("edge_text")
            .agg(best.alias("whole_best"), F.sum("size").alias("whole_size"),
                 F.collect_list(F.struct("part", "run")).alias("runs"))
            .select("whole_best", "whole_size", F.explode("runs").alias("at"))
            .select("whole_best", "whole_size", "at.part", "at.run"))
    whole = rows.join(F.broadcast(runs), ["part", "run"], "left")
    keep_id = F.when(F.col("whole_size").isNotNull(), F.col("whole_best")).otherwise(F.col("best"))
    return whole.select(
        F.col("id").alias(id_column), keep_id.alias("keep_id"),
        F.coalesce("whole_size", "size").alias("group_size"),
        F.col("id").eqNullSafe(keep_id).alias("kept"), "text_sha256")


def drop_exact_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      keep: str = "smallest") -> DataFrame:
    """``docs`` with one row of each group of equal texts and all its columns."""
    verdicts = (exact_copies(docs, id_column, text_column, keep).where("kept")
                .select(F.col(id_column).alias("__id"), F.col("text_sha256").alias("__sha"))
                .distinct())
    sha = F.sha2(ascii_lower(F.col(text_column)).cast("binary"), 256)
    stays = (docs.withColumn("__text_sha", sha)
             .join(verdicts, F.col(id_column).eqNullSafe(F.col("__id"))
                   & (F.col("__text_sha") == F.col("__sha")), "left_semi"))
    return stays.dropDuplicates([id_column, "__text_sha"]).drop("__text_sha")
