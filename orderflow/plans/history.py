"""Status history of backlog lines over all carrier feed deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderflow.config import DEFAULT_RULES, BacklogRules
from orderflow.functions.text import blank_to_null
from orderflow.operators.assemble import assemble_backlog
from orderflow.operators.joins import busy_keys, left_join_spread_busy
from orderflow.operators.status import with_carton_status
from orderflow.plans.follow_up import label_of, place_of
from orderflow.session import ensure_checkpoint_dir
from orderflow.sources.tables import FEED_DATE_COLUMNS, BacklogTables

_FACTS = ("flexport_container_number", *FEED_DATE_COLUMNS)


def reported_facts(feed: DataFrame, deliveries: DataFrame) -> DataFrame:
    """container_name, number, facts: what is known of a container from a delivery on.

    ``deliveries`` numbers the delivery times from 1.  There is a row for each
    delivery that reports a container differently from the one before it.  A
    delivery that leaves it out has no facts.
    """
    facts = F.struct(blank_to_null("container_number").alias(_FACTS[0]),
                     *(blank_to_null(c).alias(c) for c in FEED_DATE_COLUMNS))
    told = feed.join(F.broadcast(deliveries), "delivered_at").groupBy(
        F.col("container_number").alias("container_name"), "number").agg(
        F.array_sort(F.collect_set(facts)).alias("facts"))
    order = Window.partitionBy("container_name").orderBy("number")
    left_out = F.col("number") + 1 != F.coalesce(F.lead("number").over(order), F.lit(0))
    last = deliveries.select(F.max("number")).scalar()
    gaps = told.withColumn("gap", left_out).where(F.col("gap") & (F.col("number") < last)).select(
        "container_name", (F.col("number") + 1).alias("number"))
    begins = told.groupBy("container_name").agg(F.min("number").alias("number")).where(
        "number > 1").select("container_name", F.lit(1).alias("number"))
    nothing = F.lit(None).cast(told.schema["facts"].dataType).alias("facts")
    states = told.unionByName(gaps.unionByName(begins).select("*", nothing))
    before = F.struct(F.lag("facts").over(order).alias("facts"))
    is_first = F.lag("number").over(order).isNull()
    return states.withColumn("new", is_first | (before != F.struct("facts"))).where("new").drop("new")


def status_as_of(t: BacklogTables, rules: BacklogRules = DEFAULT_RULES) -> DataFrame:
    """Carton status of every line from each delivery that changed it until the next.

    po_item_wid, carton_status, valid_from, valid_to; the last status has no end.  The
    backlog is assembled once, without a feed.  Each line then meets the facts of its
    container, one set for every delivery that changed them, and is judged with each.
    """
    ensure_checkpoint_dir(t.spark)
    number = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy("delivered_at"))
    # One row per delivery: a few hundred a year.
    deliveries = t.carrier_feed.select("delivered_at").distinct().select(
        "delivered_at", number.alias("number")).checkpoint()
    if deliveries.isEmpty():
        return t.spark.createDataFrame([], "po_item_wid long, carton_status string, "
                                           "valid_from timestamp, valid_to timestamp")
    silent = t.replacing(carrier_feed=t.carrier_feed.where(F.lit(False)))
    lines = assemble_backlog(silent, year_floor=rules.po_year_floor).drop(*_FACTS)
    judged = left_join_spread_busy(lines, reported_facts(t.carrier_feed, deliveries), "container_name",
                                   busy_keys(t.po_lines, "container_name"), ["po_item_wid"])
    judged = judged.withColumn("number", F.coalesce("number", F.lit(1))).withColumn(
        "fact", F.explode_outer("facts")).drop("facts").select("*", "fact.*").drop("fact")
    states = with_carton_status(judged).groupBy("po_item_wid", "number").agg(
        F.min(place_of(F.col("carton_status"))).alias("place"))

    order = Window.partitionBy("po_item_wid").orderBy("number")
    runs = states.withColumn("before", F.lag("place").over(order)).where(
        "before IS NULL OR before <> place")
    runs = runs.withColumn("until", F.lead("number").over(order))
    ends = deliveries.select(F.col("number").alias("until"), F.col("delivered_at").alias("valid_to"))
    return (runs.join(F.broadcast(deliveries), "number").join(F.broadcast(ends), "until", "left")
            .select("po_item_wid", label_of(F.col("place")).alias("carton_status"),
                    F.col("delivered_at").alias("valid_from"), "valid_to"))
