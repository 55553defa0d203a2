"""Refresh stamps of a published snapshot: time in US Central and user."""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CENTRAL = ZoneInfo("America/Chicago")


def format_refresh_time(moment: dt.datetime) -> str:
    """US Central time as en-US text, e.g. '1/9/2023, 4:05:07 PM'."""
    local = moment.astimezone(CENTRAL)
    hour = local.hour % 12 or 12
    half = "AM" if local.hour < 12 else "PM"
    return f"{local.month}/{local.day}/{local.year}, {hour}:{local:%M:%S} {half}"


def refresh_user(spark: SparkSession) -> str:
    """Name of the user the Spark application runs as."""
    return spark.sparkContext.sparkUser()


def with_refresh_stamp(df: DataFrame, moment: dt.datetime | None = None,
                       user: str | None = None) -> DataFrame:
    """Add ``refreshed_at`` and ``refreshed_by``, the same on every row."""
    moment = moment or dt.datetime.now(dt.timezone.utc)
    user = user or refresh_user(df.sparkSession)
    return df.withColumn("refreshed_at", F.lit(format_refresh_time(moment))).withColumn(
        "refreshed_by", F.lit(user))
