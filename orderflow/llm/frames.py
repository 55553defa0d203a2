"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.session import ensure_checkpoint_dir


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in the folder ``tables``."""
    return spark.read.parquet(f"{tables}/{name}.parquet")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read from there."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def id_fold(id_column: Column | str, folds: int) -> Column:
    """Fold 0 .. folds-1 of a row, from the CRC-32 of its id written as text."""
    column = F.col(id_column) if isinstance(id_column, str) else id_column
    return F.pmod(F.crc32(column.cast("string").cast("binary")), F.lit(folds))


def filter_texts(docs: DataFrame, text_column: str,
                 keep: Callable[[list[str | None]], Sequence[bool]]) -> DataFrame:
    """Rows of ``docs`` whose text ``keep`` accepts, with all their columns."""
    place = docs.columns.index(text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, column=place):
            accepted = keep(batch.column(place).to_pylist())
            yield batch.filter(pa.array(accepted, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def text_slices(batches: Iterator[pa.RecordBatch], max_bytes: int = 1 << 20,
                column: int = 1) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each holds at most ``max_bytes`` of text, or one row.

    Keeps the memory of a task flat when a batch holds many long texts.
    """
    for batch in batches:
        start, size = 0, 0
        lengths = pa.compute.binary_length(batch.column(column)).fill_null(0).to_pylist()
        for row, length in enumerate(lengths):
            if size and size + length > max_bytes:
                yield batch.slice(start, row - start)
                start, size = row, 0
            size += length
        if start < batch.num_rows:
            yield batch.slice(start)
