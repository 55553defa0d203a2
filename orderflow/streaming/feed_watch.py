"""Watch the feed landing folder and refresh the feed table per delivery.

A Structured Streaming file source picks up each newly delivered CSV file
exactly once (its progress is kept in ``checkpoint_location``).  Every
micro-batch publishes the newest delivery it contains as the new feed table,
so a daily trigger replaces the batch job that polls for the file.  With
``available_now`` the query processes what has landed and stops, which suits
a scheduled run.

Files can land out of order (a resent older delivery arrives after a newer
one).  Each load appends the delivery time it published to
``<target>/_deliveries``; a micro-batch whose newest delivery is older than
the newest one already published leaves the feed table as it is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from orderflow.sinks.publish import read_log
from orderflow.sources.feed import FEED_COLUMNS, FEED_CSV_OPTIONS, FEED_CSV_SCHEMA, load_feed

DELIVERIES = "_deliveries"
_DELIVERY_SCHEMA = T.StructType([
    T.StructField("delivered_at", T.TimestampType(), False),
    T.StructField("batch_id", T.LongType(), False),
])


def newest_published_delivery(spark: SparkSession, target: str) -> dt.datetime | None:
    """Delivery time of the newest feed delivery the watcher has published."""
    log = read_log(spark, f"{target.rstrip('/')}/{DELIVERIES}", _DELIVERY_SCHEMA)
    return log.agg(F.max("delivered_at")).first()[0] if log is not None else None


def watch_feed_landing(spark: SparkSession, landing_dir: str, target: str,
                       checkpoint_location: str, available_now: bool = True,
                       pattern: str = "*.csv") -> StreamingQuery:
    """Start the landing-folder watcher; returns the running query."""
    stream = (spark.readStream.schema(FEED_CSV_SCHEMA)
              .options(**FEED_CSV_OPTIONS)
              .option("pathGlobFilter", pattern)
              .csv(landing_dir)
              .select(*FEED_COLUMNS,
                      F.col("_metadata.file_modification_time").alias("delivered_at"),
                      F.col("_metadata.file_name").alias("feed_file")))

    def refresh(batch: DataFrame, batch_id: int) -> None:
        newest = batch.agg(F.max("delivered_at")).first()[0]
        if newest is None:
            return
        published = newest_published_delivery(batch.sparkSession, target)
        if published is not None and newest < published:
            return
        load_feed(batch, target)
        batch.sparkSession.createDataFrame([(newest, batch_id)], _DELIVERY_SCHEMA).write.mode(
            "append").parquet(f"{target.rstrip('/')}/{DELIVERIES}")

    writer = stream.writeStream.foreachBatch(refresh).option("checkpointLocation",
                                                              checkpoint_location)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 hour")
    return writer.start()
