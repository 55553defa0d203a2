"""Tables about containers as a whole: when they can be received, and where they pile up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderflow.config import DEFAULT_RULES, BacklogRules, BacklogSettings
from orderflow.functions.dates import iso_date_lenient, key_to_date
from orderflow.operators.ordered import SortKey, running_sum
from orderflow.operators.relations import newest_delivery
from orderflow.operators.status import AT_GTZ
from orderflow.plans.delivery import PATH_A
from orderflow.plans.follow_up import CANCELLED, PROGRESS, line_states
from orderflow.session import ensure_checkpoint_dir
from orderflow.sources.tables import BacklogTables

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def capacity_schedule(plan: DataFrame, rules: BacklogRules = DEFAULT_RULES) -> DataFrame:
    """Week in which each planned container is received, first in, first out.

    ``plan`` is the delivery plan.  Path A is one queue, paths B and C have one per
    vendor.  A container waits from its planned week on until a week has room, so no
    queue receives more than its capacity in any week.  Containers without a planned
    date, or whose queue has no capacity, get no week and take no place.

    Places are numbered through all weeks of a queue.  Those that arrive in a week
    begin at the week's first place or behind the ones still waiting, whichever is
    later; that is a running maximum over one small row per week.
    """
    is_a = F.col("restart_path") == PATH_A
    queue = ["restart_path", "vendor"]
    containers = (
        plan.where("container_name <> ''")
        .select("restart_path", F.when(~is_a, F.col("vendor")).alias("vendor"), "container_name",
                F.when(is_a, rules.containers_per_week_a).otherwise(F.col("cbm_con_cap"))
                .cast("int").alias("capacity"), "exp_deliv_date")
        .groupBy(*queue, "container_name")
        .agg(F.max("capacity").alias("capacity"), F.min("exp_deliv_date").alias("planned_date")))
    monday = F.date_trunc("week", "planned_date").cast("date")
    week = F.when(F.col("capacity") > 0, F.datediff(monday, F.lit(dt.date(1970, 1, 5))) / 7)
    containers = containers.withColumn("week", week.cast("long"))

    before = Window.partitionBy(*queue).orderBy("week")
    weeks = containers.where("week IS NOT NULL").groupBy(*queue, "week").agg(
        F.count(F.lit(1)).alias("arriving"), F.max("capacity").alias("weekly"))
    earlier = F.coalesce(F.sum("arriving").over(before.rowsBetween(Window.unboundedPreceding, -1)),
                         F.lit(0))
    weeks = weeks.withColumn("earlier", earlier).withColumn("start", F.col("earlier") + F.max(
        F.col("week") * F.col("weekly") - F.col("earlier")).over(
            before.rowsBetween(Window.unboundedPreceding, Window.currentRow)))

    turn = F.row_number().over(
        Window.partitionBy(*queue, "week").orderBy("planned_date", "container_name")) - 1
    starts = weeks.select(*[F.col(c).alias(f"_{c}") for c in (*queue, "week")], "start")
    placed = containers.withColumn("turn", turn).join(
        starts, F.col("restart_path").eqNullSafe(F.col("_restart_path"))
        & F.col("vendor").eqNullSafe(F.col("_vendor")) & (F.col("week") == F.col("_week")), "left")
    received = F.floor((F.col("start") + F.col("turn")) / F.col("capacity")).cast("int")
    return placed.withColumn("received", F.when(F.col("week").isNotNull(), received)).select(
        *queue, "container_name", "capacity", "planned_date",
        F.date_add(F.lit(dt.date(1970, 1, 5)), F.col("received") * 7).alias("scheduled_week"),
        (F.col("received") - F.col("week")).cast("int").alias("weeks_late"))


def containers_in_port(containers: DataFrame, carrier_feed: DataFrame, as_of: dt.date) -> DataFrame:
    """Containers standing in the arrival port on each day up to ``as_of``.

    The newest carrier feed goes before the container records, and of several values
    the earliest counts.  Names that differ only in the case of A-Z are one container.
    Containers that never arrived, or left before they arrived, count nowhere.
    Arrivals and departures are summed per day first, so only days are swept.
    """
    def name(column: str):
        return F.translate(column, _UPPER, _UPPER.lower()).alias("name")

    missing = F.lit(None).cast("date")
    reported = newest_delivery(carrier_feed).select(
        name("container_number"), F.lit(1).alias("reported"),
        iso_date_lenient("arrival_port_actual_arrival_date").alias("feed_arrival"),
        iso_date_lenient("arrival_port_actual_departure_date").alias("feed_departure"),
        iso_date_lenient("destination_actual_arrival_date").alias("delivered"),
        missing.alias("arrival"), missing.alias("stored"))
    recorded = containers.select(
        name("container_name"), F.lit(0).alias("reported"), missing.alias("feed_arrival"),
        missing.alias("feed_departure"), missing.alias("delivered"),
        key_to_date("actual_arrival_port_wid").alias("arrival"),
        key_to_date("actual_arrival_wh_wid").alias("stored"))
    stays = reported.unionByName(recorded).where("name IS NOT NULL").groupBy("name").agg(
        F.max("reported").alias("reported"),
        F.coalesce(F.min("feed_arrival"), F.min("arrival")).alias("arrival"),
        F.coalesce(F.min("feed_departure"), F.least(F.min("delivered"), F.min("stored")))
        .alias("departure"),
    ).where("arrival IS NOT NULL AND (departure IS NULL OR departure >= arrival)")

    moves = stays.select("reported", F.explode(F.array(
        F.struct(F.col("arrival").alias("day"), F.lit(1).alias("move")),
        F.struct(F.col("departure").alias("day"), F.lit(-1).alias("move")))).alias("m"))
    moves = moves.where(F.col("m.day") <= F.lit(as_of)).groupBy(F.col("m.day").alias("day")).agg(
        F.count_if(F.col("m.move") == 1).alias("arrived"),
        F.count_if(F.col("m.move") == -1).alias("departed"),
        F.sum(F.when(F.col("reported") == 0, F.col("m.move")).otherwise(0)).alias("unreported"))
    first = moves.agg(F.min("day").alias("first")).where("first IS NOT NULL")
    days = first.select(F.explode(F.sequence("first", F.lit(as_of))).alias("day"))
    # One row per calendar day: the window holds some thousands at most.
    so_far = Window.partitionBy(F.lit(0)).orderBy("day")
    counts = days.join(moves, "day", "left").fillna(0)
    return counts.select("day", "arrived", "departed",
                         F.sum(F.col("arrived") - F.col("departed")).over(so_far).alias("in_port"),
                         F.sum("unreported").over(so_far).alias("unreported"))


def container_priority(t: BacklogTables, rules: BacklogRules = DEFAULT_RULES) -> DataFrame:
    """Containers in the order in which logistics should move them.

    First come those whose arrival alone completes the most waiting customer orders:
    orders that wait for nothing outside that container.  Lines without a container
    name wait elsewhere.
    """
    ensure_checkpoint_dir(t.spark)
    waiting = line_states(t, BacklogSettings(t.backlog_config), rules).where(
        F.col("is_open") & (F.col("place") != PROGRESS.index(AT_GTZ))
        & F.col("so_status").isNotNull() & ~F.col("so_status").isin(*CANCELLED))
    orders = t.purchase_orders.select("purchase_order_wid", "order_wid").distinct()
    name = F.when(F.col("container_name") != "", F.col("container_name"))
    shares = waiting.join(orders, "purchase_order_wid").groupBy(
        "order_wid", name.alias("container_name")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("total_amount").alias("amount")).checkpoint()
    places = shares.groupBy("order_wid").agg(F.count(F.lit(1)).alias("places"))
    found = shares.where(F.col("container_name").isNotNull()).join(places, "order_wid").groupBy(
        "container_name").agg(
        F.count_if(F.col("places") == 1).alias("completed_orders"),
        F.count(F.lit(1)).alias("waiting_orders"), F.sum("lines").alias("waiting_lines"),
        F.sum("amount").cast("decimal(28,4)").alias("waiting_amount"))
    first = [SortKey(c, descending=True) for c in ("completed_orders", "waiting_orders", "waiting_amount")]
    ranked = running_sum(found.withColumn("one", F.lit(1)), "one", [*first, SortKey("container_name")],
                         out="priority")
    return ranked.select("container_name", F.col("priority").cast("long").alias("priority"),
                         "completed_orders", "waiting_orders", "waiting_lines", "waiting_amount")
