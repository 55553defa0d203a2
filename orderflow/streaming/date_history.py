"""History of the milestone dates that the carrier has reported.

The feed table is replaced with every delivery, so revised and withdrawn dates
are lost there.  This stream reads each delivered file once and merges its
dates into a published table.  Merging takes the smallest and greatest delivery
time per date, so late, repeated or reprocessed deliveries change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.sinks.publish import current_version, publish, read_current
from orderflow.sources.tables import FEED_DATE_COLUMNS, TABLE_SCHEMAS

HISTORY_KEY = ("container_number", "milestone", "value")
PROGRESS_FOLDER = "_progress"


def reported_dates(feed: DataFrame) -> DataFrame:
    """One row per container, milestone and text value, with its first and last delivery.

    Values stay as delivered; missing and empty ones give no row.
    """
    reported = F.explode(F.array(*[
        F.struct(F.lit(c).alias("milestone"), F.col(c).alias("value")) for c in FEED_DATE_COLUMNS]))
    return (feed.select("container_number", "delivered_at", reported.alias("m"))
            .select("container_number", "m.*", "delivered_at")
            .where(F.col("value") != "")
            .groupBy(*HISTORY_KEY)
            .agg(F.min("delivered_at").alias("first_delivered_at"),
                 F.max("delivered_at").alias("last_delivered_at")))


def merge_histories(one: DataFrame, other: DataFrame) -> DataFrame:
    """Both histories as one, with a row per key."""
    return one.unionByName(other).groupBy(*HISTORY_KEY).agg(
        F.min("first_delivered_at").alias("first_delivered_at"),
        F.max("last_delivered_at").alias("last_delivered_at"))


def update_date_history(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Merge the feed files matching the glob ``source`` that are new since the last run; return the history.

    The stream's progress is kept beside the history, in ``target``.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        history = reported_dates(batch)
        if current_version(batch.sparkSession, target):
            history = merge_histories(history, read_current(batch.sparkSession, target))
        publish(history, target)

    schema = TABLE_SCHEMAS["carrier_feed"]
    (spark.readStream.schema(schema).parquet(source)
     .writeStream.foreachBatch(merge)
     .option("checkpointLocation", f"{target}/{PROGRESS_FOLDER}")
     .trigger(availableNow=True).start().awaitTermination())
    if not current_version(spark, target):
        publish(reported_dates(spark.createDataFrame([], schema)), target)
    return read_current(spark, target)
