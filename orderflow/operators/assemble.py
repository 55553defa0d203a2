"""Assembly of the backlog: every recent PO line with its surrounding facts.

The star schema is joined per key family rather than table by table, so the
large line table is shuffled once per key (at shipment-detail grain the header
comes in two steps: the ERP id first and the wide texts last):

* header side, keyed by ``purchase_order_wid``: PO header, order-type index,
  sales order and its latest delivery (all pre-joined on the small side);
* item side, keyed by ``sales_order_item_wid``: sales-order item and the
  merchandise hierarchy;
* container side, keyed by ``container_name``: container milestones and the
  newest carrier-feed rows, pre-joined per name;
* ERP side, keyed by (``erp_po_id``, ``po_line_number``);
* shipment side, keyed by ``po_item_wid``: reconciled volume and, at
  shipment-detail grain, the last-mile detail rows.

Every left join keeps fan-out rows (duplicate container names, repeated feed
rows, duplicated ERP lines, SKUs listed twice), as the assembled result is
defined.  NULL join keys and busy container names are spread over many partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.functions.dates import key_to_date
from orderflow.functions.text import blank_to_null
from orderflow.operators.joins import (
    busy_keys,
    left_join_spread_busy,
    left_join_spread_nulls,
)
from orderflow.operators.relations import (
    container_dates,
    flagged_purchase_orders,
    latest_delivery_key,
    newest_delivery,
    po_transaction_lines,
    reconciled_volume,
    std_index_expr,
)
from orderflow.sources.tables import FEED_DATE_COLUMNS, BacklogTables

PO_LINE = "po_line"
SHIPMENT_DETAIL = "shipment_detail"

# Output columns of the assembled backlog, in order.
BACKLOG_COLUMNS = [
    "po_item_wid", "purchase_order_wid", "po_number", "po_line_number", "vendor",
    "po_status", "factory_status", "so_num_ns", "so_num_co", "so_status", "std_index",
    "fulfillment_classification", "sku", "mto_dropship", "po_date", "so_date",
    "bndl_date", "so_launch_date", "confirmation_date", "act_factory_finish_date",
    "act_loading_date", "est_cbm", "actual_departure_date", "actual_arrival_port_date",
    "actual_arrival_wh_date", "delivery_pod_wid", "container_name",
    "flexport_container_number", *FEED_DATE_COLUMNS, "comp_qty", "total_amount", "cbm",
    "email", "shipping_zip",
]

# Extra columns of the shipment-detail grain.
DETAIL_COLUMNS = [
    "domestic_shipment_wid", "domestic_shipment_details_wid",
    "sales_order_line_detail_id", "tracking_number", "domestic_shipment_qty",
]

# What was ordered and by whom: part of the assembled output on request.
DESCRIPTIVE_COLUMNS = [
    "order_type", "multifactory", "shipping_first_name", "shipping_last_name",
    "external_item_id", "product_name", "piece_description",
]


def _header_side(t: BacklogTables, year_floor: int, grain: str) -> DataFrame:
    po = t.purchase_orders.select(
        "purchase_order_wid", "po_number", "store_order_id", "order_wid", "erp_po_id",
        F.col("status").alias("po_status"), "factory_status", "vendor",
        key_to_date(F.col("po_created_date_wid")).alias("po_date"),
    ).where(F.year("po_date") >= year_floor)
    po = po.join(flagged_purchase_orders(t.po_lines, year_floor), "purchase_order_wid", "left")
    po = po.withColumn(
        "std_index",
        std_index_expr(F.col("store_order_id"), F.coalesce(F.col("_flagged"), F.lit(False))),
    ).drop("_flagged")
    so = t.sales_orders.select(
        "order_wid",
        F.col("store_order_id").alias("_so_store_order_id"),
        F.col("status").alias("so_status"),
        "email",
        "shipping_zip",
        "order_type", "multifactory", "shipping_first_name", "shipping_last_name",
        key_to_date(F.col("created_at_wid_ct")).alias("so_date"),
    )
    if grain == PO_LINE:
        so = so.join(latest_delivery_key(t.deliveries), "order_wid", "left")
    po = left_join_spread_nulls(po, so, ["order_wid"], ["order_wid"],
                                spread_by=["purchase_order_wid"])
    return po.withColumn(
        "so_num_co", F.coalesce(F.col("_so_store_order_id"), F.col("store_order_id"))
    ).withColumnRenamed("store_order_id", "so_num_ns").drop("_so_store_order_id")


def _item_side(t: BacklogTables) -> DataFrame:
    items = t.sales_order_items.select(
        "sales_order_item_wid", "sku", "fulfillment_classification", "external_item_id",
        "product_name",
        key_to_date(F.col("bndl_fabric_selected_wid")).alias("bndl_date"),
    )
    merch = t.merch_hierarchy.select(F.col("clean_sku").alias("_sku"), "mto_dropship")
    return items.join(merch, items["sku"] == merch["_sku"], "left").drop("_sku")


def _container_side(t: BacklogTables) -> DataFrame:
    cont = container_dates(t.containers).select(
        "container_name", "actual_departure_date", "actual_arrival_port_date",
        "actual_arrival_wh_date")
    feed = newest_delivery(t.carrier_feed).select(
        F.col("container_number").alias("_feed_name"),
        blank_to_null(F.col("container_number")).alias("flexport_container_number"),
        *[blank_to_null(F.col(c)).alias(c) for c in FEED_DATE_COLUMNS],
    )
    # Lines match containers by name, so unnamed rows can go before the join.
    cont = cont.where(F.col("container_name").isNotNull())
    feed = feed.where(F.col("_feed_name").isNotNull())
    side = cont.join(feed, cont["container_name"] == feed["_feed_name"], "full_outer")
    return side.withColumn("container_name", F.coalesce("container_name", "_feed_name")).drop(
        "_feed_name")


def _erp_side(t: BacklogTables) -> DataFrame:
    return po_transaction_lines(t.erp_lines, t.erp_transactions).select(
        "transaction_id", "transaction_line_id", "confirmation_date",
        "act_factory_finish_date", "act_loading_date", "est_cbm")


def _with_items(b: DataFrame, t: BacklogTables) -> DataFrame:
    return left_join_spread_nulls(b, _item_side(t), ["sales_order_item_wid"],
                                  ["sales_order_item_wid"], spread_by=["po_item_wid"])


def _with_containers(b: DataFrame, t: BacklogTables) -> DataFrame:
    return left_join_spread_busy(b, _container_side(t), "container_name",
                                 busy_keys(t.po_lines, "container_name"), spread_by=["po_item_wid"])


def _with_erp_dates(b: DataFrame, t: BacklogTables) -> DataFrame:
    return left_join_spread_nulls(b, _erp_side(t), ["erp_po_id", "po_line_number"],
                                  ["transaction_id", "transaction_line_id"],
                                  spread_by=["po_item_wid"])


def _with_volume(b: DataFrame, t: BacklogTables) -> DataFrame:
    vol = reconciled_volume(t.po_lines, t.container_details).select(
        "po_item_wid", F.col("ext_cbm").alias("cbm"))
    return b.join(vol, "po_item_wid", "left")


def _with_shipments(b: DataFrame, t: BacklogTables) -> DataFrame:
    dd = t.deliveries.where(F.col("po_item_wid").isNotNull()).select(
        "po_item_wid", "delivery_pod_wid", "domestic_shipment_wid",
        "domestic_shipment_details_wid", "sales_order_line_detail_id", "tracking_number",
        F.col("quantity").alias("domestic_shipment_qty"))
    return b.join(dd, "po_item_wid", "left")


def _with_header(b: DataFrame, header: DataFrame) -> DataFrame:
    """Add the order facts to lines that were joined with each ``erp_po_id`` of their order.

    An order can be listed twice with different ids, or with none, so those must be the same.
    """
    h = header.withColumnsRenamed({"purchase_order_wid": "_order", "erp_po_id": "_erp"})
    same = (F.col("purchase_order_wid") == F.col("_order")) & F.col("erp_po_id").eqNullSafe(F.col("_erp"))
    return b.join(h, same).drop("_order", "_erp")


def assemble_backlog(t: BacklogTables, grain: str = PO_LINE, year_floor: int = 2020,
                     containers: DataFrame | None = None) -> DataFrame:
    """Assembled backlog with all output columns plus the descriptive columns.

    ``grain='po_line'`` joins the latest delivery of the line's sales order;
    ``grain='shipment_detail'`` joins every last-mile detail row of the line.
    With ``containers`` (container_name), only lines in one of them are assembled,
    with the values they have in the whole backlog.
    """
    if grain not in (PO_LINE, SHIPMENT_DETAIL):
        raise ValueError(f"unknown grain: {grain}")
    lines = t.po_lines.select(
        "po_item_wid", "purchase_order_wid", "sales_order_item_wid", "po_line_number",
        "piece_description", "container_name", F.col("quantity").alias("comp_qty"),
        "total_amount",
    )
    if containers is not None:
        lines = lines.join(containers, "container_name", "left_semi")
    header = _header_side(t, year_floor, grain)
    extra: list = []
    if grain == SHIPMENT_DETAIL:
        # Read as a whole: what takes few bytes comes first, so that less is shuffled again.
        orders = header.select("purchase_order_wid", "erp_po_id").distinct()
        b = _with_items(lines.join(orders, "purchase_order_wid"), t)
        b = _with_shipments(_with_volume(_with_erp_dates(b, t), t), t)
        b = _with_header(_with_containers(b, t), header)
        extra = DETAIL_COLUMNS
    else:
        # Reports filter by order facts first, which leaves fewer lines for the later joins.
        b = lines.join(header, "purchase_order_wid", "inner")
        b = _with_volume(_with_erp_dates(_with_containers(_with_items(b, t), t), t), t)
    b = b.withColumn("so_launch_date", F.coalesce(F.col("bndl_date"), F.col("so_date")))
    return b.select(*BACKLOG_COLUMNS, *extra, *DESCRIPTIVE_COLUMNS)


def backlog_lines(t: BacklogTables, year_floor: int = 2020, descriptive: bool = False,
                  containers: DataFrame | None = None) -> DataFrame:
    """Assembled backlog at PO-line grain (latest delivery per sales order).

    ``descriptive`` adds order type, customer name and product columns;
    ``containers`` restricts it to lines in one of these.
    """
    return assemble_backlog(t, PO_LINE, year_floor, containers).select(
        *BACKLOG_COLUMNS, *(DESCRIPTIVE_COLUMNS if descriptive else []))


def backlog_lines_detail(t: BacklogTables, year_floor: int = 2020,
                         descriptive: bool = False) -> DataFrame:
    """Assembled backlog at last-mile shipment-detail grain."""
    return assemble_backlog(t, SHIPMENT_DETAIL, year_floor).select(
        *BACKLOG_COLUMNS, *DETAIL_COLUMNS, *(DESCRIPTIVE_COLUMNS if descriptive else []))
