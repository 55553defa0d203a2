"""Delivery planning: expected delivery dates of open lines per planning path.

* Path A (a list of containers): containers are released in a ranked order,
  60 per week after a fixed restart date.
* Path B (one vendor) and path C (a few vendors): the cumulative unshipped
  volume, in delivery order, is turned into containers (60 volume units
  each) and into weeks through the vendor's weekly container capacity.

Ranks and running sums use the distributed forms of
``orderflow.operators.ordered``: the paths hold very few groups, so a native
window would run each path in a single task.  The running volume is summed per
day of the delivery order, so its rows are shuffled once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.config import (
    DEFAULT_RULES,
    EXCLUDE_VENDOR,
    PATH_B_VENDOR,
    PATH_C_VENDOR,
    BacklogRules,
    BacklogSettings,
)
from orderflow.functions.dates import day_of
from orderflow.operators.ordered import (
    DISTRIBUTED,
    SortKey,
    dense_rank,
    running_sum,
    segmented_running_sum,
)
from orderflow.operators.status import (
    AT_DRAYAGE,
    AT_GTZ,
    AT_PORT,
    ON_WATER,
    OPEN,
    is_unshipped,
)
from orderflow.session import ensure_checkpoint_dir

PATH_A = "Restart A"
PATH_B = "Restart B"
PATH_C = "Restart C"

FLAG_RANK = "flag"
CONTAINER_RANK = "container"

PLAN_COLUMNS = [
    "po_item_wid", "container_name", "vendor", "carton_status", "restart_path", "hbol",
    "unshipped", "con_rank", "restart_date", "cbm_con_cap", "buffer", "con_cnt",
    "restart_logic", "remaining_lead_time", "deliv_date_proto", "exp_deliv_date",
]

# Order of the running volume within a path, and a tie-break that makes the
# result reproducible (rows tied on the first three keys may take any order).
VOLUME_ORDER = [SortKey("carton_status_delivery_sort"), SortKey("act_factory_finish_date"),
                SortKey("so_date")]
VOLUME_TIE_BREAK = [SortKey("po_item_wid"), SortKey("unshipped"),
                    SortKey("container_name"), SortKey("carton_status")]

# Columns of the planned lines that the three paths read.
PLAN_INPUT_COLUMNS = [
    "po_item_wid", "container_name", "vendor", "carton_status", "restart_path",
    "house_bill_of_lading_release_date", "arrival_port_actual_arrival_date",
    "carton_status_delivery_sort", "act_factory_finish_date", "so_date", "unshipped",
]


def planned_lines(classified: DataFrame, settings: BacklogSettings,
                  rules: BacklogRules = DEFAULT_RULES, paths=(PATH_A, PATH_B, PATH_C)) -> DataFrame:
    """Open lines in scope of delivery planning, with ``unshipped`` volume.

    A NULL in any tested column drops the line.
    """
    df = settings.flag(classified, "vendor", EXCLUDE_VENDOR, "_excluded_vendor")
    keep = (
        F.col("restart_path").isin(*paths)
        & (F.col("open_closed_orders") == OPEN)
        & F.col("vendor").isNotNull() & ~F.col("_excluded_vendor")
        & ~F.col("so_status").isin("cancellation", "canceled")
        & (F.col("mto_dropship") != "Dropship")
        & (F.col("so_date") >= F.lit(rules.plan_so_date_floor))
    )
    unshipped = F.when(is_unshipped(F.col("carton_status")), F.col("best_cbm")).otherwise(
        F.lit(0)).cast("decimal(28,4)")
    return df.where(keep).drop("_excluded_vendor").withColumn("unshipped", unshipped)


def plan_input(planned: DataFrame, method: str = DISTRIBUTED, carry: Sequence[str] = ()
               ) -> DataFrame:
    """The planned lines narrowed to the columns the paths read and those to ``carry``.

    For the distributed method they are checkpointed: the star join behind
    them then runs once, and the range partitioning of the ranks and running
    sums samples and shuffles the checkpoint instead of recomputing the join.
    """
    narrow = planned.select(*dict.fromkeys([*PLAN_INPUT_COLUMNS, *carry]))
    if method != DISTRIBUTED:
        return narrow
    ensure_checkpoint_dir(narrow.sparkSession)
    return narrow.checkpoint(eager=True)


def _dates(df: DataFrame, rules: BacklogRules, carry: Sequence[str]) -> DataFrame:
    """The plan's columns with both delivery dates, then the carried ones."""
    proto = F.date_add(
        F.col("restart_date"),
        F.col("buffer") + F.col("restart_logic") + F.col("remaining_lead_time"),
    )
    status = F.col("carton_status")
    late = F.date_sub(F.col("deliv_date_proto"), rules.late_window_days) > F.lit(rules.late_threshold)
    exp = (F.when(status.isNotNull() & ~is_unshipped(status), F.col("deliv_date_proto"))
           .when(late, F.date_add(F.col("deliv_date_proto"), rules.late_extra_days))
           .otherwise(F.col("deliv_date_proto")))
    return df.withColumn("deliv_date_proto", proto).withColumn("exp_deliv_date", exp).select(
        *dict.fromkeys([*PLAN_COLUMNS, *carry]))


def plan_a(planned: DataFrame, rules: BacklogRules = DEFAULT_RULES, rank_by: str = CONTAINER_RANK,
           method: str = DISTRIBUTED, carry: Sequence[str] = ()) -> DataFrame:
    """Path A: containers released by rank, ``containers_per_week_a`` per week.

    ``rank_by='flag'`` ranks only by whether the house bill of lading is
    released; ``rank_by='container'`` ranks distinct (release flag, port
    arrival text, container) triples, first in first out.
    """
    df = planned.where(F.col("restart_path") == PATH_A).withColumn(
        "hbol", F.when(F.col("house_bill_of_lading_release_date").isNull(), 2).otherwise(1))
    if rank_by == FLAG_RANK:
        order = [SortKey("hbol")]
    elif rank_by == CONTAINER_RANK:
        order = [SortKey("hbol"), SortKey("arrival_port_actual_arrival_date"),
                 SortKey("container_name")]
    else:
        raise ValueError(f"unknown rank_by: {rank_by}")
    df = dense_rank(df, order, out="con_rank", method=method)
    per_week = rules.containers_per_week_a
    df = df.select(
        *[c for c in df.columns if c != "con_rank"],
        F.col("con_rank").cast("int").alias("con_rank"),
        F.lit(rules.restart_a_date).alias("restart_date"),
        F.lit(0).alias("cbm_con_cap"),
        F.lit(rules.buffer_days).alias("buffer"),
        F.lit(0).alias("con_cnt"),
        ((F.expr(f"cast(con_rank as int) div {per_week}") + 1) * 7).cast("int").alias("restart_logic"),
        F.lit(rules.plan_a_lead_days).alias("remaining_lead_time"),
    )
    return _dates(df, rules, carry)


def _lead_time(status: Column, rules: BacklogRules) -> Column:
    lt = rules.lead_time_days
    return (F.when(is_unshipped(status), lt["unshipped"])
            .when(status == ON_WATER, lt[ON_WATER])
            .when(status == AT_PORT, lt[AT_PORT])
            .when(status == AT_DRAYAGE, lt[AT_DRAYAGE])
            .when(status == AT_GTZ, lt[AT_GTZ])).cast("int")


def _running_volume(df: DataFrame, partition_by: list[str], method: str) -> DataFrame:
    """Add ``con_rank``: the unshipped volume up to each line, in delivery order."""
    order = VOLUME_ORDER + VOLUME_TIE_BREAK
    if method != DISTRIBUTED:
        return running_sum(df, "unshipped", order, partition_by, out="con_rank", method=method)
    # Segments follow the order: by status, then by the day of the factory finish,
    # then lines without one by the day of the sales order.
    finish = F.col("act_factory_finish_date")
    segments = [F.col("carton_status_delivery_sort"), finish.isNull(),
                F.coalesce(day_of(finish), F.col("so_date"))]
    return segmented_running_sum(df, "unshipped", segments, order, partition_by, out="con_rank")


def _volume_plan(df: DataFrame, restart_date: Column, rules: BacklogRules,
                 carry: Sequence[str]) -> DataFrame:
    """Containers and weeks from the running volume ``con_rank``."""
    vpc = rules.volume_per_container
    con_cnt = F.round((F.col("con_rank") + F.lit(vpc // 2)) / F.lit(vpc), 0).cast("int")
    weeks = F.expr("con_cnt div nullif(cbm_con_cap, 0)")
    status = F.col("carton_status")
    df = (df.withColumn("hbol", F.lit(0))
          .withColumn("restart_date", restart_date)
          .withColumn("buffer", F.lit(rules.buffer_days))
          .withColumn("con_cnt", con_cnt)
          .withColumn("restart_logic",
                      F.when(is_unshipped(status), (weeks + 1) * 7).otherwise(F.lit(0)).cast("int"))
          .withColumn("remaining_lead_time", _lead_time(status, rules)))
    df = df.withColumn("con_rank", F.col("con_rank").cast("decimal(38,4)"))
    return _dates(df, rules, carry)


def plan_b(planned: DataFrame, settings: BacklogSettings, rules: BacklogRules = DEFAULT_RULES,
           as_of: dt.date | None = None, method: str = DISTRIBUTED,
           carry: Sequence[str] = ()) -> DataFrame:
    """Path B: one running volume over the whole path against the vendor capacity."""
    as_of = as_of or rules.as_of
    df = planned.where(F.col("restart_path") == PATH_B)
    df = settings.amount_of(df, "vendor", PATH_B_VENDOR, "cbm_con_cap")
    df = _running_volume(df, [], method)
    return _volume_plan(df, F.lit(as_of), rules, carry)


def plan_c(planned: DataFrame, settings: BacklogSettings, rules: BacklogRules = DEFAULT_RULES,
           as_of: dt.date | None = None, method: str = DISTRIBUTED,
           carry: Sequence[str] = ()) -> DataFrame:
    """Path C: a running volume per vendor against that vendor's capacity."""
    as_of = as_of or rules.as_of
    df = planned.where(F.col("restart_path") == PATH_C)
    df = settings.amount_of(df, "vendor", PATH_C_VENDOR, "cbm_con_cap")
    df = _running_volume(df, ["vendor"], method)
    restart = F.greatest(F.lit(as_of), F.lit(rules.restart_c_floor))
    return _volume_plan(df, restart, rules, carry)


def restart_plan(planned: DataFrame, settings: BacklogSettings, rules: BacklogRules = DEFAULT_RULES,
                 as_of: dt.date | None = None, method: str = DISTRIBUTED,
                 carry: Sequence[str] = ()) -> DataFrame:
    """All three paths in one table; lines of path 'ERROR' are not planned.

    The planned lines are narrowed and checkpointed once (``plan_input``) so
    the three paths read them without assembling the backlog again.  ``carry``
    names more columns of the backlog (PO number, SKU, ...) to return with each
    planned line, since ``po_item_wid`` is not unique and can't be joined back.
    """
    planned = plan_input(planned, method, carry)
    a = plan_a(planned, rules, CONTAINER_RANK, method, carry).withColumn(
        "con_rank", F.col("con_rank").cast("decimal(38,4)"))
    b = plan_b(planned, settings, rules, as_of, method, carry)
    c = plan_c(planned, settings, rules, as_of, method, carry)
    return a.unionByName(b).unionByName(c)


def weekly_delivery_load(plan: DataFrame) -> DataFrame:
    """Expected deliveries per planning path and week (weeks start on Monday).

    Lines, unshipped volume and distinct containers per week show whether the
    plan keeps to the weekly container capacity.
    """
    week = F.date_trunc("week", F.col("exp_deliv_date")).cast("date")
    return plan.groupBy("restart_path", week.alias("delivery_week")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("unshipped").alias("unshipped_volume"),
        F.countDistinct("container_name").alias("containers"),
    )


def plan_capacity_breaches(plan: DataFrame, rules: BacklogRules = DEFAULT_RULES) -> DataFrame:
    """Weeks in which a path expects more containers than it can receive.

    Path A is one capacity group (``containers_per_week_a`` containers a
    week); paths B and C are one group per vendor, whose weekly capacity is
    the plan's ``cbm_con_cap``.  Containers are the distinct named containers
    of the lines expected in the week (Monday-starting, from
    ``exp_deliv_date``) and, on paths B and C, the distinct planned containers
    (``con_cnt``) of lines not shipped yet, which rarely have a name.  Blank names
    count as none; lines without an expected date belong to no week.  A group
    without a capacity setting is never reported.
    """
    is_a = F.col("restart_path") == PATH_A
    per_week = (
        plan.where(F.col("exp_deliv_date").isNotNull())
        .select(
            "restart_path",
            F.when(is_a, F.lit(None).cast("string")).otherwise(F.col("vendor")).alias("vendor"),
            F.date_trunc("week", F.col("exp_deliv_date")).cast("date").alias("delivery_week"),
            F.when(is_a, F.lit(rules.containers_per_week_a)).otherwise(F.col("cbm_con_cap"))
            .alias("_capacity"),
            F.when(~is_a & F.coalesce(is_unshipped(F.col("carton_status")), F.lit(False)),
                   F.concat(F.lit("planned "), F.col("con_cnt").cast("string")))
            .otherwise(F.when(F.trim("container_name") != "", F.col("container_name")))
            .alias("_container"),
        )
        .groupBy("restart_path", "vendor", "delivery_week")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.countDistinct("_container").alias("containers"),
            F.max("_capacity").alias("weekly_capacity"),
        )
    )
    return per_week.where(F.col("containers") > F.col("weekly_capacity")).withColumn(
        "excess", F.col("containers") - F.col("weekly_capacity"))
