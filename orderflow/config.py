"""Business settings of the backlog jobs.

Fixed rule constants (cutoff dates, lead times, plan buffers) live in
``BacklogRules``; settings that operations change (excluded POs, vendor paths,
capacities, the path-A container list) are rows of the ``backlog_config``
table and are applied through joins, so they never pass through the driver.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Settings kinds of the backlog_config table.
EXCLUDE_CONTAINER = "exclude_container"
EXCLUDE_VENDOR = "exclude_vendor"
EXCLUDE_PO = "exclude_po"
PATH_B_VENDOR = "path_b_vendor"
PATH_C_VENDOR = "path_c_vendor"
RESTART_A_CONTAINER = "restart_a_container"

# Carton statuses of lines that have not left the factory yet.
UNSHIPPED_STATUSES = ("PO Complete", "PO Confirmed", "PO Created")


@dataclass(frozen=True)
class BacklogRules:
    """Dates and durations used by the classification and planning rules."""

    # Backlog scope: PO created on or after this date.
    po_year_floor: int = 2020
    # Open/closed and exception cutoffs.
    so_date_cutoff: dt.date = dt.date(2020, 1, 1)
    launch_cutoff: dt.date = dt.date(2021, 1, 1)
    arrival_closed_cutoff: dt.date = dt.date(2022, 1, 1)
    arrival_exception_cutoff: dt.date = dt.date(2022, 3, 1)
    arrival_exception_cutoff_po_line: dt.date = dt.date(2022, 1, 1)
    # Exceptions report: launches from this date on are kept even with a port arrival.
    exceptions_launch_floor: dt.date = dt.date(2022, 5, 29)
    # Delivery plan scope.
    plan_so_date_floor: dt.date = dt.date(2022, 1, 1)
    # Delivery plan dates and durations (days).
    as_of: dt.date = dt.date(2023, 1, 20)
    restart_a_date: dt.date = dt.date(2022, 11, 14)
    restart_c_floor: dt.date = dt.date(2022, 12, 1)
    buffer_days: int = 14
    plan_a_lead_days: int = 28
    containers_per_week_a: int = 60
    volume_per_container: int = 60
    late_window_days: int = 70
    late_threshold: dt.date = dt.date(2023, 1, 9)
    late_extra_days: int = 21
    # Remaining lead time by carton status (days).
    lead_time_days: dict = field(default_factory=lambda: {
        "unshipped": 84,
        "On Water": 77,
        "At Arrival Port": 49,
        "At Drayage Partner": 42,
        "At GTZ": 35,
    })


DEFAULT_RULES = BacklogRules()


class BacklogSettings:
    """Settings rows of ``backlog_config``, exposed as small DataFrames.

    Spark measures them and broadcasts them where they are small.
    """

    def __init__(self, config: DataFrame):
        self.config = config

    def values(self, kind: str) -> DataFrame:
        """Distinct values of one settings kind, column ``value``."""
        return self.config.where(F.col("kind") == kind).select("value").distinct()

    def amounts(self, kind: str) -> DataFrame:
        """(value, amount) rows of one kind; one amount per value (the largest)."""
        return (self.config.where(F.col("kind") == kind)
                .groupBy("value").agg(F.max("amount").alias("amount")))

    def flag(self, df: DataFrame, column: str, kind: str, flag: str) -> DataFrame:
        """Add boolean ``flag``: ``column`` equals one of the values of ``kind``.

        A NULL in ``column`` never matches, so the flag is false there.
        """
        vals = self.values(kind).select(F.col("value").alias(f"__{flag}"), F.lit(True).alias(flag))
        out = df.join(vals, df[column] == vals[f"__{flag}"], "left").drop(f"__{flag}")
        return out.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))

    def amount_of(self, df: DataFrame, column: str, kind: str, out: str) -> DataFrame:
        """Add ``out``: the amount of the ``kind`` row whose value equals ``column``."""
        amt = self.amounts(kind).select(F.col("value").alias(f"__{out}"), F.col("amount").alias(out))
        return df.join(amt, df[column] == amt[f"__{out}"], "left").drop(f"__{out}")
