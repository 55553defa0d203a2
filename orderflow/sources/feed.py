"""Carrier milestone feed: delivered CSV files and the daily full refresh.

Each delivery is a CSV file with a header and six text columns.  Loading a
delivery reads the landing folder with a declared schema (no inference),
fails fast on a malformed file with one clear error, keeps only the newest
delivery and publishes it as a new version of the feed table, so the table
is replaced in full and readers never see it empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderflow.operators.relations import newest_delivery
from orderflow.sinks.publish import (
    PublishError,
    Version,
    publish,
    read_current,
    write_version,
)
from orderflow.sources.tables import FEED_DATE_COLUMNS

FEED_COLUMNS = ("container_number", *FEED_DATE_COLUMNS)
FEED_CSV_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in FEED_COLUMNS])
# The header must name the declared columns in order.  An empty field is missing and
# "" is an empty text: the NULL mark is a character that no feed holds.
FEED_CSV_OPTIONS = {"header": True, "enforceSchema": False, "mode": "FAILFAST",
                    "nullValue": "\u0001"}


class FeedLoadError(PublishError):
    """A feed delivery could not be loaded; the previous feed table is kept."""


def read_feed_files(spark: SparkSession, landing_dir: str, pattern: str = "*.csv") -> DataFrame:
    """Delivered feed files with ``delivered_at`` and ``feed_file`` of each file.

    The header must name the declared columns; a row that does not fit the
    schema fails the read (FAILFAST).  An empty field reads as missing, "" as
    empty text.
    """
    df = (spark.read.schema(FEED_CSV_SCHEMA)
          .options(**FEED_CSV_OPTIONS)
          .option("pathGlobFilter", pattern)
          .csv(landing_dir))
    return df.select(
        *FEED_COLUMNS,
        F.col("_metadata.file_modification_time").alias("delivered_at"),
        F.col("_metadata.file_name").alias("feed_file"),
    )


def newest_feed_rows(feed: DataFrame) -> DataFrame:
    """Rows of the newest delivery, the six delivered columns as delivered."""
    return newest_delivery(feed).select(*FEED_COLUMNS)


@contextmanager
def _one_clear_error() -> Iterator[None]:
    try:
        yield
    except PublishError as exc:
        cause = exc.__cause__ or exc
        raise FeedLoadError(f"carrier feed load failed, previous feed kept: {cause}") from exc


def write_feed(feed: DataFrame, target: str) -> Version:
    """Write the newest delivery of ``feed`` as a version of ``target``, to be committed later."""
    with _one_clear_error():
        return write_version(newest_feed_rows(feed), target)


def load_feed(feed: DataFrame, target: str) -> str:
    """Replace the feed table at ``target`` with the newest delivery of ``feed``."""
    with _one_clear_error():
        return publish(newest_feed_rows(feed), target)


def load_feed_files(spark: SparkSession, landing_dir: str, target: str) -> DataFrame:
    """Load the newest delivered CSV file into the feed table and return it."""
    load_feed(read_feed_files(spark, landing_dir), target)
    return read_current(spark, target)
