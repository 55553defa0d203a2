"""Tables that planners and sales follow up on between two reports.

They answer what moved since the last carrier feed, what was cancelled but is
still on its way, when an order can reach its customer, and whether the lead
times of the delivery plan hold.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.config import DEFAULT_RULES, BacklogRules, BacklogSettings
from orderflow.functions.dates import day_of, iso_date_lenient, key_to_date
from orderflow.functions.text import blank_to_null
from orderflow.operators.assemble import assemble_backlog
from orderflow.operators.joins import left_join_spread_nulls
from orderflow.operators.relations import container_dates, newest_delivery, po_transaction_lines
from orderflow.operators.status import (
    AT_DRAYAGE,
    AT_GTZ,
    AT_PORT,
    DELIVERED,
    ON_WATER,
    OPEN,
    PO_COMPLETE,
    PO_CONFIRMED,
    PO_CREATED,
    with_carton_status,
)
from orderflow.plans.backlog import classified_backlog
from orderflow.plans.delivery import PLAN_INPUT_COLUMNS, planned_lines, restart_plan
from orderflow.session import ensure_checkpoint_dir
from orderflow.sources.tables import FEED_DATE_COLUMNS, BacklogTables

# Carton statuses from the customer back to the factory; no status comes last.
PROGRESS = [DELIVERED, AT_GTZ, AT_DRAYAGE, AT_PORT, ON_WATER, PO_COMPLETE, PO_CONFIRMED, PO_CREATED]
CANCELLED = ("cancellation", "canceled")


def place_of(status: Column) -> Column:
    """Place of a status in ``PROGRESS``, so that a line's furthest status is its minimum."""
    places = F.lit(len(PROGRESS))
    for number, label in enumerate(PROGRESS):
        places = F.when(status == label, number).otherwise(places)
    return places


def label_of(place: Column) -> Column:
    return F.get(F.array(*[F.lit(label) for label in PROGRESS]), place)


def cancelled_lines(backlog: DataFrame) -> DataFrame:
    """PO lines of cancelled sales orders that are still being made or shipped.

    Goods count unless the factory cancelled them too or they were delivered.  Each
    line has one row, with the place of its furthest status.
    """
    rows = backlog.where(
        F.col("so_status").isin(*CANCELLED)
        & ~F.col("factory_status").eqNullSafe("Cancellation")
        & ~F.col("carton_status").eqNullSafe(DELIVERED))
    return rows.groupBy("po_item_wid").agg(
        F.min("sku").alias("sku"), F.min(place_of(F.col("carton_status"))).alias("place"),
        F.min("comp_qty").alias("comp_qty"), F.min("total_amount").alias("total_amount"))


def cancelled_order_stock(t: BacklogTables, rules: BacklogRules = DEFAULT_RULES) -> DataFrame:
    """Goods of cancelled sales orders, per SKU and carton status, to be sold from stock."""
    lines = cancelled_lines(with_carton_status(assemble_backlog(t, year_floor=rules.po_year_floor)))
    return lines.groupBy("sku", label_of(F.col("place")).alias("carton_status")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("comp_qty").alias("units"),
        F.sum("total_amount").alias("amount"))


def _containers_with_news(feed: DataFrame, newest: Column) -> DataFrame:
    """Containers whose rows differ between the newest delivery and the one before."""
    earlier = newest_delivery(feed.where(F.col("delivered_at") < newest))
    both = newest_delivery(feed).withColumn("side", F.lit(1)).unionByName(
        earlier.withColumn("side", F.lit(2)))
    dates = [blank_to_null(F.col(c)).alias(c) for c in FEED_DATE_COLUMNS]
    sides = both.groupBy("container_number", *dates).agg(
        F.min("side").alias("first"), F.max("side").alias("last"))
    return sides.where(F.col("first") == F.col("last")).select(
        F.col("container_number").alias("container_name")).distinct()


def status_movement(t: BacklogTables, rules: BacklogRules = DEFAULT_RULES) -> DataFrame:
    """PO lines whose carton status changed with the newest carrier feed delivery.

    Each line is judged with the newest delivery and with the one before it, and
    counts with its furthest status.  Only lines of containers that the feed
    reports differently can move, so only those are assembled.
    """
    newest = t.carrier_feed.select(F.max("delivered_at")).scalar()
    lines = t.po_lines.join(_containers_with_news(t.carrier_feed, newest), "container_name",
                            "left_semi")
    now = t.replacing(po_lines=lines)
    before = now.replacing(carrier_feed=t.carrier_feed.where(F.col("delivered_at") < newest))

    def places(tables: BacklogTables, is_new: bool) -> DataFrame:
        rows = with_carton_status(assemble_backlog(tables, year_floor=rules.po_year_floor))
        return rows.select("po_item_wid", "po_number", "po_line_number", "container_name",
                           place_of(F.col("carton_status")).alias("place"),
                           F.lit(is_new).alias("is_new"))

    moved = places(now, True).unionByName(places(before, False)).groupBy("po_item_wid").agg(
        F.min("po_number").alias("po_number"), F.min("po_line_number").alias("po_line_number"),
        F.min("container_name").alias("container_name"),
        F.min(F.when(~F.col("is_new"), F.col("place"))).alias("old"),
        F.min(F.when(F.col("is_new"), F.col("place"))).alias("new"),
    ).where(F.col("old") != F.col("new"))
    return moved.select(
        "po_item_wid", "po_number", "po_line_number", "container_name",
        label_of(F.col("old")).alias("previous_status"), label_of(F.col("new")).alias("carton_status"),
        F.when(F.col("new") < F.col("old"), "forward").otherwise("back").alias("direction"))


def order_delivery_promise(t: BacklogTables, rules: BacklogRules = DEFAULT_RULES,
                           as_of: dt.date | None = None) -> DataFrame:
    """First and last expected delivery of every sales order with planned lines.

    ``unplanned_lines`` are open lines that the delivery plan leaves out; while
    there are any, the last date doesn't speak for the whole order.
    """
    settings = BacklogSettings(t.backlog_config)
    ensure_checkpoint_dir(t.spark)
    # Open lines hold all planned ones: the backlog is assembled once for both.
    wanted = {*PLAN_INPUT_COLUMNS, "open_closed_orders", "so_status", "mto_dropship", "best_cbm"}
    open_rows = (classified_backlog(t, settings, rules, restart_path=True)
                 .where(F.col("open_closed_orders") == OPEN)
                 .select(*sorted(wanted - {"unshipped"})).checkpoint())
    plan = restart_plan(planned_lines(open_rows, settings, rules), settings, rules, as_of)
    lines = open_rows.select("po_item_wid", F.lit(0).alias("planned"),
                             F.lit(None).cast("date").alias("day")).unionByName(
        plan.select("po_item_wid", F.lit(1).alias("planned"), F.col("exp_deliv_date").alias("day")))
    lines = lines.groupBy("po_item_wid").agg(
        F.max("planned").alias("planned"), F.min("day").alias("first"), F.max("day").alias("last"))
    owners = t.po_lines.select("po_item_wid", "purchase_order_wid").join(
        t.purchase_orders.where(F.col("order_wid").isNotNull())
        .select("purchase_order_wid", "order_wid"), "purchase_order_wid",
    ).select("po_item_wid", "order_wid").distinct()
    orders = lines.join(owners, "po_item_wid").groupBy("order_wid").agg(
        F.count(F.lit(1)).alias("open_lines"), F.sum("planned").alias("planned_lines"),
        F.min("first").alias("first_deliv_date"), F.max("last").alias("last_deliv_date"),
    ).where(F.col("planned_lines") > 0)
    names = t.sales_orders.select("order_wid", "store_order_id", "multifactory").distinct()
    return orders.join(names, "order_wid").select(
        "order_wid", "store_order_id", "multifactory", "open_lines", "planned_lines",
        (F.col("open_lines") - F.col("planned_lines")).alias("unplanned_lines"),
        "first_deliv_date", "last_deliv_date")


def _latest_by(df: DataFrame, keys: list[str], **dates: Column) -> DataFrame:
    return df.groupBy(*keys).agg(*[F.max(date).alias(name) for name, date in dates.items()])


def line_states(t: BacklogTables, settings: BacklogSettings, rules: BacklogRules) -> DataFrame:
    """One row per PO line: whether it is open and the place of its furthest status."""
    return classified_backlog(t, settings, rules, best_cbm=False).groupBy("po_item_wid").agg(
        F.max(F.col("open_closed_orders").eqNullSafe(OPEN)).alias("is_open"),
        F.min(place_of(F.col("carton_status"))).alias("place"),
        F.min("purchase_order_wid").alias("purchase_order_wid"),
        F.min("so_status").alias("so_status"), F.min("container_name").alias("container_name"),
        F.min("total_amount").alias("total_amount"))


def delivery_dates(t: BacklogTables) -> DataFrame:
    """Latest home-delivery date of every PO line that has one."""
    return _latest_by(t.deliveries.where(F.col("po_item_wid").isNotNull()), ["po_item_wid"],
                      delivered=key_to_date("delivery_pod_wid")).where(F.col("delivered").isNotNull())


# The date from which a line has each status.
MILESTONES = {PO_CREATED: "created", PO_CONFIRMED: "confirmed", PO_COMPLETE: "made", ON_WATER: "departed",
              AT_PORT: "landed", AT_DRAYAGE: "left_port", AT_GTZ: "stored"}


def milestone_dates(t: BacklogTables, lines: DataFrame, rules: BacklogRules) -> DataFrame:
    """Latest date of each of ``MILESTONES`` per PO line, beside its date ``delivered``."""
    orders = t.purchase_orders.withColumn("created", key_to_date("po_created_date_wid")).where(
        F.year("created") >= rules.po_year_floor).select("purchase_order_wid", "erp_po_id", "created")
    made = _latest_by(po_transaction_lines(t.erp_lines, t.erp_transactions),
                      ["transaction_id", "transaction_line_id"],
                      made=day_of("act_factory_finish_date"), confirmed=day_of("confirmation_date"))
    moved = _latest_by(container_dates(t.containers), ["container_name"],
                       departed=F.col("actual_departure_date"),
                       landed=F.col("actual_arrival_port_date"),
                       stored=F.col("actual_arrival_wh_date"))
    left_port = _latest_by(newest_delivery(t.carrier_feed), ["container_number"],
                           left_port=iso_date_lenient("arrival_port_actual_departure_date"))

    lines = lines.select("po_item_wid", "purchase_order_wid", "po_line_number", "container_name",
                         "delivered").join(orders, "purchase_order_wid")
    lines = left_join_spread_nulls(lines, made, ["erp_po_id", "po_line_number"],
                                   ["transaction_id", "transaction_line_id"], ["po_item_wid"])
    for side, name in ((moved, "container_name"), (left_port, "container_number")):
        lines = left_join_spread_nulls(lines, side, ["container_name"], [name], ["po_item_wid"])
    return _latest_by(lines, ["po_item_wid"], **{
        column: F.col(column) for column in ("delivered", *MILESTONES.values())})


def remaining_lead_time_check(t: BacklogTables, rules: BacklogRules = DEFAULT_RULES) -> DataFrame:
    """Days from each milestone to home delivery, against the plan's lead times.

    A line counts once per milestone that it has beside a delivery date, by the
    latest date of each.  Lines delivered before the milestone are only counted
    in ``reversed_lines``.
    """
    lines = milestone_dates(t, t.po_lines.join(delivery_dates(t), "po_item_wid"), rules)
    lead = {PO_COMPLETE: rules.lead_time_days["unshipped"], **{
        label: rules.lead_time_days[label] for label in (ON_WATER, AT_PORT, AT_DRAYAGE, AT_GTZ)}}
    milestones = [(label, allowed, MILESTONES[label]) for label, allowed in lead.items()]
    days = lines.select(F.explode(F.array(*[
        F.struct(F.lit(label).alias("carton_status"), F.lit(allowed).alias("plan_days"),
                 F.datediff("delivered", column).alias("days"))
        for label, allowed, column in milestones])).alias("m")).select("m.*")
    plan = t.spark.createDataFrame([m[:2] for m in milestones], "carton_status string, plan_days int")
    ahead = F.col("days") >= 0

    def up_to(share: float) -> Column:
        return F.expr(f"percentile_disc({share}) WITHIN GROUP (ORDER BY if(days >= 0, days, null))"
                      ).cast("int")

    figures = days.groupBy("carton_status").agg(
        F.count_if(ahead).alias("lines"),
        F.avg(F.when(ahead, F.col("days"))).alias("avg_days"),
        up_to(0.5).alias("median_days"), up_to(0.9).alias("p90_days"),
        F.count_if(ahead & (F.col("days") <= F.col("plan_days"))).alias("within_plan"),
        F.count_if(F.col("days") < 0).alias("reversed_lines"))
    # Milestones that no line has are reported too.
    return plan.join(figures, "carton_status", "left").fillna(
        0, ["lines", "within_plan", "reversed_lines"])
