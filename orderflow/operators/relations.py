"""Building-block relations of the backlog, each a DataFrame -> DataFrame step.

They are computed from the raw warehouse tables and joined into the assembled
backlog.  Every aggregate is a ``groupBy`` (partial aggregation on the map
side), so a hot key is collapsed before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.functions.dates import key_to_date
from orderflow.functions.text import blank_to_null
from orderflow.operators.joins import left_join_spread_nulls
from orderflow.sources.tables import FEED_DATE_COLUMNS

PURCHASE_ORDER_TYPE = "Purchase Order"


def po_transaction_lines(erp_lines: DataFrame, erp_transactions: DataFrame) -> DataFrame:
    """ERP lines of purchase-order transactions, header lines removed.

    A line is kept when its transaction is a 'Purchase Order' (exact text) and
    its line id is not 0.  Lines without a transaction row drop out; repeated
    line rows stay repeated.  ``line_key`` is "<transaction>.<line>".
    """
    po_tx = erp_transactions.where(F.col("transaction_type") == PURCHASE_ORDER_TYPE).select(
        "transaction_id")
    lines = erp_lines.where(F.col("transaction_line_id") != 0)
    # Semi join: each line appears at most once whatever the transaction side holds.
    kept = lines.join(po_tx, "transaction_id", "left_semi")
    return kept.select(
        "transaction_id",
        "transaction_line_id",
        F.concat_ws(".", F.col("transaction_id").cast("string"),
                    F.col("transaction_line_id").cast("string")).alias("line_key"),
        "act_factory_finish_date",
        "confirmation_date",
        "act_loading_date",
        "carton_height",
        "carton_length",
        "carton_width",
        "est_cbm",
        "location_id",
        "quantity_received_in_shipment",
        "shipment_received",
    )


def flagged_purchase_orders(po_lines: DataFrame, year_floor: int = 2020) -> DataFrame:
    """POs with a line that lacks a sales-order item and was created in scope."""
    created = key_to_date(F.col("created_at_wid"))
    return (
        po_lines.where(F.col("sales_order_item_wid").isNull()
                       & (F.year(created) >= year_floor))
        .select("purchase_order_wid")
        .distinct()
        .withColumn("_flagged", F.lit(True))
    )


def std_index_expr(store_order_id, flagged):
    """Order-type index of a PO from its store order number (case-sensitive)."""
    s = store_order_id
    return (
        F.when(~flagged, F.lit("std"))
        .when(s.isNull() | s.startswith("9") | s.startswith("H"), F.lit("non_std"))
        .when(s.startswith("1"), F.lit("miss_soi_wid"))
        .otherwise(F.substring(s, 1, 1))
    )


def order_type_index(purchase_orders: DataFrame, po_lines: DataFrame,
                     year_floor: int = 2020) -> DataFrame:
    """One row per PO: 'std', 'non_std', 'miss_soi_wid' or the first character.

    A PO is examined only when at least one of its lines has no sales-order
    item and a creation date in ``year_floor`` or later; one such line marks
    the whole PO.  Other POs are 'std'.
    """
    flagged = flagged_purchase_orders(po_lines, year_floor)
    po = purchase_orders.select("purchase_order_wid", "store_order_id").join(
        flagged, "purchase_order_wid", "left")
    is_flagged = F.coalesce(F.col("_flagged"), F.lit(False))
    return po.select("purchase_order_wid",
                     std_index_expr(F.col("store_order_id"), is_flagged).alias("std_index"))


def shipment_totals(container_details: DataFrame) -> DataFrame:
    """Per shipped PO item: rows, shipped units and shipped volume.

    Rows are counted as stored (copies count each time); NULL quantities and
    volumes are ignored and an all-NULL sum stays NULL.  NULL item keys drop.
    """
    return (
        container_details.where(F.col("po_item_wid").isNotNull())
        .groupBy("po_item_wid")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.sum("quantity").alias("fc_units"),
            F.sum("unit_cbm").alias("ext_cbm"),
        )
    )


def ordered_units(po_lines: DataFrame) -> DataFrame:
    """Ordered units per PO item."""
    return po_lines.groupBy("po_item_wid").agg(F.sum("quantity").alias("po_units"))


def _mismatch_condition():
    return (F.col("po_units").isNotNull() & F.col("fc_units").isNotNull()
            & (F.col("po_units") != F.col("fc_units")))


def unit_mismatch(po_lines: DataFrame, container_details: DataFrame) -> DataFrame:
    """PO items whose shipped units differ from the ordered units.

    Only items present on both sides with non-NULL sums can mismatch;
    ``diff`` = shipped - ordered.
    """
    shipped = shipment_totals(container_details).select("po_item_wid", "fc_units")
    joined = ordered_units(po_lines).join(shipped, "po_item_wid", "inner")
    return joined.where(_mismatch_condition()).select(
        "po_item_wid", "po_units", "fc_units",
        (F.col("fc_units") - F.col("po_units")).alias("diff"))


def reconciled_volume(po_lines: DataFrame, container_details: DataFrame) -> DataFrame:
    """Shipped volume per PO item, for items whose units reconcile.

    ``ext_cbm`` sums the stored row volumes (not multiplied by quantity).
    Items without a PO line cannot mismatch and are kept.  Shipments are
    aggregated once; the mismatch test reuses the same totals.
    """
    shipped = shipment_totals(container_details)
    joined = shipped.join(ordered_units(po_lines), "po_item_wid", "left")
    return joined.where(~_mismatch_condition()).select("po_item_wid", "ext_cbm")


def _delivery_choice(deliveries: DataFrame) -> DataFrame:
    return deliveries.withColumn("pod_date", key_to_date(F.col("delivery_pod_wid")))


def latest_delivery_choice(deliveries: DataFrame) -> DataFrame:
    """Per order: the delivery row that counts as most recent.

    An undated shipment (no valid pod date) counts as the most recent, so an
    order with any undated shipment gets an undated row.  Ties are broken by
    the smallest shipment-detail key.  The choice is one ``min`` over a struct
    per order, which aggregates partially on the map side: an order with a
    very large number of shipments never gathers its rows in one task.
    """
    d = _delivery_choice(deliveries)
    undated = F.col("pod_date").isNull()
    choice = F.struct(
        F.when(undated, 0).otherwise(1).alias("k_dated"),
        F.when(undated, 0).otherwise(-F.unix_date(F.col("pod_date"))).alias("k_recent"),
        F.col("domestic_shipment_details_wid").alias("k_detail"),
        F.col("domestic_shipment_id"),
        F.col("domestic_shipment_name"),
        F.col("shipment_status"),
        F.col("delivery_pod_wid"),
        F.col("pod_date"),
    )
    best = d.groupBy("order_wid").agg(F.min(choice).alias("c"))
    return best.select(
        "order_wid",
        F.col("c.domestic_shipment_id").alias("domestic_shipment_id"),
        F.col("c.domestic_shipment_name").alias("domestic_shipment_name"),
        F.col("c.shipment_status").alias("shipment_status"),
        F.col("c.delivery_pod_wid").alias("delivery_pod_wid"),
        F.col("c.pod_date").alias("pod_date"),
    )


def latest_delivery_key(deliveries: DataFrame) -> DataFrame:
    """Per order: the delivery date key of its most recent delivery.

    An undated delivery counts as the most recent one; of undated keys NULL goes
    before 0.  Only integers are aggregated, so Spark can do it by hashing.
    """
    key = F.col("delivery_pod_wid")
    dated = key_to_date(key).isNotNull()
    best = deliveries.groupBy("order_wid").agg(
        F.max(key.isNull()).alias("_missing"),
        F.max(F.when(~dated, key)).alias("_undated"),
        F.max(F.when(dated, key)).alias("_latest"))
    return best.select("order_wid", F.when(~F.col("_missing"), F.coalesce("_undated", "_latest"))
                       .alias("delivery_pod_wid"))


def latest_delivery(sales_orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Most recent last-mile delivery of every sales order (NULLs when none)."""
    orders = sales_orders.select("order_wid")
    return orders.join(latest_delivery_choice(deliveries), "order_wid", "left")


def latest_dated_delivery(sales_orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Latest dated delivery of every sales order and its count of undated rows."""
    d = _delivery_choice(deliveries)
    dated = F.col("pod_date").isNotNull()
    choice = F.when(dated, F.struct(
        (-F.unix_date(F.col("pod_date"))).alias("k_recent"),
        F.col("domestic_shipment_details_wid").alias("k_detail"),
        F.col("domestic_shipment_id"),
        F.col("shipment_status"),
        F.col("pod_date"),
    ))
    best = d.groupBy("order_wid").agg(
        F.min(choice).alias("c"),
        F.sum(F.when(dated, 0).otherwise(1)).alias("n_undated"),
    )
    orders = sales_orders.select("order_wid")
    return orders.join(best, "order_wid", "left").select(
        "order_wid",
        F.col("c.domestic_shipment_id").alias("domestic_shipment_id"),
        F.col("c.shipment_status").alias("shipment_status"),
        F.col("c.pod_date").alias("pod_date"),
        F.coalesce(F.col("n_undated"), F.lit(0)).cast("long").alias("n_undated"),
    )


def feed_clean(carrier_feed: DataFrame) -> DataFrame:
    """Carrier feed with '' turned into NULL in the container and date columns."""
    return carrier_feed.select(
        blank_to_null(F.col("container_number")).alias("container_number"),
        "delivered_at",
        "feed_file",
        *[blank_to_null(F.col(c)).alias(c) for c in FEED_DATE_COLUMNS],
    )


def newest_delivery(carrier_feed: DataFrame) -> DataFrame:
    """Rows of the newest feed delivery (greatest ``delivered_at``).

    The newest time is a scalar subquery: Spark runs one global aggregate
    (partial per task) and filters the scan with its value.
    """
    newest = carrier_feed.select(F.max("delivered_at")).scalar()
    return carrier_feed.where(F.col("delivered_at") == newest)


def container_dates(containers: DataFrame) -> DataFrame:
    """Container milestone dates decoded from their date keys."""
    return containers.select(
        "container_wid",
        "container_name",
        "container_tracking_id",
        key_to_date(F.col("actual_departure_wid")).alias("actual_departure_date"),
        key_to_date(F.col("actual_arrival_port_wid")).alias("actual_arrival_port_date"),
        key_to_date(F.col("actual_arrival_wh_wid")).alias("actual_arrival_wh_date"),
    )


def sales_order_number_fallback(purchase_orders: DataFrame, sales_orders: DataFrame) -> DataFrame:
    """Store order number of each PO, preferring the one on its sales order."""
    so = sales_orders.select("order_wid", F.col("store_order_id").alias("_so_num"))
    return left_join_spread_nulls(
        purchase_orders, so, ["order_wid"], ["order_wid"], spread_by=["purchase_order_wid"]).select(
        "purchase_order_wid",
        F.col("store_order_id").alias("so_num_ns"),
        F.coalesce(F.col("_so_num"), F.col("store_order_id")).alias("so_num_co"),
    )


def order_ageing(po_lines: DataFrame, purchase_orders: DataFrame, sales_orders: DataFrame,
                 sales_order_items: DataFrame, as_of: dt.date = dt.date(2023, 1, 20)) -> DataFrame:
    """Age in days of each PO line's sales order and launch, as of ``as_of``."""
    hdr = purchase_orders.select("purchase_order_wid", "order_wid")
    so = sales_orders.select("order_wid", "created_at_wid_ct")
    items = sales_order_items.select("sales_order_item_wid", "bndl_fabric_selected_wid")
    lines = po_lines.select("po_item_wid", "purchase_order_wid", "sales_order_item_wid")
    j = lines.join(hdr, "purchase_order_wid", "left")
    j = left_join_spread_nulls(j, so, ["order_wid"], ["order_wid"], spread_by=["po_item_wid"])
    j = left_join_spread_nulls(j, items, ["sales_order_item_wid"], ["sales_order_item_wid"],
                               spread_by=["po_item_wid"])
    so_date = key_to_date(F.col("created_at_wid_ct"))
    bndl_date = key_to_date(F.col("bndl_fabric_selected_wid"))
    day = F.lit(as_of)
    return j.select(
        "po_item_wid",
        so_date.alias("so_date"),
        bndl_date.alias("bndl_date"),
        F.coalesce(bndl_date, so_date).alias("so_launch_date"),
        F.datediff(day, so_date).alias("so_date_diff"),
        F.datediff(day, F.coalesce(bndl_date, so_date)).alias("so_launch_date_diff"),
    )
