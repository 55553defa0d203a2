"""When open PO lines will be delivered, judged by how long comparable lines took."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderflow.config import DEFAULT_RULES, BacklogRules, BacklogSettings
from orderflow.plans.follow_up import (
    MILESTONES,
    delivery_dates,
    label_of,
    line_states,
    milestone_dates,
)
from orderflow.session import ensure_checkpoint_dir
from orderflow.sources.tables import BacklogTables


def waiting_times(dates: DataFrame) -> DataFrame:
    """Per status, ``waits``: how many delivered lines took up to so many days from it.

    The array is in order of days and has one entry per number of days that occurs,
    so it grows with the calendar and not with the lines.
    """
    days = dates.where(F.col("delivered").isNotNull()).select(F.explode(F.array(*[
        F.struct(F.lit(label).alias("carton_status"), F.datediff("delivered", column).alias("days"))
        for label, column in MILESTONES.items()])).alias("m")).select("m.*")
    counts = days.where(F.col("days") >= 0).groupBy("carton_status", "days").agg(
        F.count(F.lit(1)).alias("n"))
    upto = F.sum("n").over(Window.partitionBy("carton_status").orderBy("days"))
    return counts.select("carton_status", F.struct("days", "n", upto.alias("upto")).alias("wait")).groupBy(
        "carton_status").agg(F.array_sort(F.collect_list("wait")).alias("waits"))


def delivery_forecast(t: BacklogTables, rules: BacklogRules = DEFAULT_RULES,
                      as_of: dt.date | None = None) -> DataFrame:
    """Likely and late delivery date of every open line without a delivery date.

    A line is compared with delivered lines that took at least as long from the same
    status as it has waited already: half of them were there by ``likely_date``, nine
    in ten by ``late_date``.  Without such lines, both dates are NULL.
    """
    today = F.lit(as_of or rules.as_of)
    ensure_checkpoint_dir(t.spark)
    dates = milestone_dates(
        t, t.po_lines.join(delivery_dates(t), "po_item_wid", "left"), rules).checkpoint()
    since = F.coalesce(*[F.when(F.col("carton_status") == label, F.col(column))
                         for label, column in MILESTONES.items()])
    lines = (line_states(t, BacklogSettings(t.backlog_config), rules).where("is_open")
             .select("po_item_wid", label_of(F.col("place")).alias("carton_status"))
             .join(dates.where(F.col("delivered").isNull()), "po_item_wid")
             .select("po_item_wid", "carton_status", since.alias("since"))
             .withColumn("waited", F.datediff(today, "since")))

    # Lines that have waited equally long share one look at the waiting times.
    asked = lines.where(F.col("waited").isNotNull()).select("carton_status", "waited").distinct()
    longer = asked.join(waiting_times(dates), "carton_status").select(
        "carton_status", "waited", F.filter("waits", lambda w: w["days"] >= F.col("waited")).alias("waits")
    ).where(F.size("waits") > 0)
    before = F.col("waits")[0]["upto"] - F.col("waits")[0]["n"]
    comparable = F.element_at("waits", -1)["upto"] - before

    def days_of(tenths: int) -> Column:
        reached = F.filter("waits", lambda w: (w["upto"] - before) * 10 >= comparable * tenths)
        return reached[0]["days"]

    answers = longer.select("carton_status", "waited", comparable.alias("comparable_lines"),
                            days_of(5).alias("likely"), days_of(9).alias("late"))
    # At most one answer per status and day of the calendar, so they fit every executor,
    # and lines that have waited equally long needn't meet in one task.
    return lines.join(F.broadcast(answers), ["carton_status", "waited"], "left").select(
        "po_item_wid", "carton_status", "since",
        F.coalesce("comparable_lines", F.lit(0)).cast("long").alias("comparable_lines"),
        F.date_add("since", F.col("likely")).alias("likely_date"),
        F.date_add("since", F.col("late")).alias("late_date"))
