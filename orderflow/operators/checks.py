"""Data-quality checks on the source tables.

Each check finds rows that silently change the assembled backlog: names that
multiply rows when joined, lines that drop out of a join, shipments without
an order line, unreadable feed dates, feed and container records that disagree.  All are aggregates or anti joins on the
raw tables; aggregates run before anti joins so the shuffle carries one row
per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.functions.dates import is_iso_date, iso_date_lenient
from orderflow.operators.relations import container_dates, newest_delivery, shipment_totals
from orderflow.sources.tables import FEED_DATE_COLUMNS


def _named(col: str):
    c = F.col(col)
    return c.isNotNull() & (c != "")


def container_name_fanout(containers: DataFrame) -> DataFrame:
    """Container names held by two or more container records."""
    return (containers.groupBy("container_name")
            .agg(F.count(F.lit(1)).alias("n_keys"), F.min("container_wid").alias("first_wid"),
                 F.max("container_wid").alias("last_wid"))
            .where(F.col("n_keys") >= 2))


def sku_hierarchy_conflicts(merch_hierarchy: DataFrame) -> DataFrame:
    """SKUs listed more than once in the merchandise hierarchy."""
    return (merch_hierarchy.groupBy("clean_sku")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.countDistinct("mto_dropship").alias("n_mto"),
                 F.bool_or(F.col("mto_dropship").isNull()).alias("has_null_mto"))
            .where(F.col("n_rows") >= 2))


def erp_lines_without_header(erp_lines: DataFrame, erp_transactions: DataFrame) -> DataFrame:
    """ERP transactions referenced by lines but missing from the transaction table."""
    per_tx = erp_lines.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("transaction_line_id").alias("n_lines"))
    return per_tx.join(erp_transactions.select("transaction_id"), "transaction_id", "left_anti")


def shipped_without_po(po_lines: DataFrame, container_details: DataFrame) -> DataFrame:
    """Shipped PO items that have no PO line."""
    totals = shipment_totals(container_details).select(
        "po_item_wid", "n_rows", "fc_units", F.col("ext_cbm").alias("volume"))
    return totals.join(po_lines.select("po_item_wid"), "po_item_wid", "left_anti")


def never_shipped_lines(po_lines: DataFrame, container_details: DataFrame) -> DataFrame:
    """PO lines assigned to a container without any container shipment row."""
    shipped = container_details.where(F.col("po_item_wid").isNotNull()).select(
        "po_item_wid").distinct()
    lines = po_lines.where(_named("container_name")).select(
        "po_item_wid", "purchase_order_wid", "container_name", "quantity")
    return lines.join(shipped, "po_item_wid", "left_anti")


def feed_date_errors(carrier_feed: DataFrame) -> DataFrame:
    """Unreadable date values in the newest feed delivery, per container and column."""
    newest = newest_delivery(carrier_feed)
    cells = newest.select(
        "container_number",
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
            for c in FEED_DATE_COLUMNS
        ])).alias("cell"),
    ).select("container_number", "cell.column_name", "cell.value")
    v = F.col("value")
    bad = cells.where(v.isNotNull() & (v != "") & ~is_iso_date(v))
    return bad.groupBy("container_number", "column_name", "value").agg(
        F.count(F.lit(1)).alias("n"))


def containers_missing_from_feed(po_lines: DataFrame, carrier_feed: DataFrame) -> DataFrame:
    """Container names on PO lines that the newest feed delivery does not report."""
    per_name = po_lines.where(_named("container_name")).groupBy("container_name").agg(
        F.count(F.lit(1)).alias("n_lines"))
    reported = newest_delivery(carrier_feed).select(
        F.col("container_number").alias("container_name")).distinct()
    return per_name.join(reported, "container_name", "left_anti")


def feed_container_date_conflicts(carrier_feed: DataFrame, containers: DataFrame) -> DataFrame:
    """Containers whose feed port arrival differs from the container record's arrival.

    The newest feed delivery's port arrival text is read leniently (text that
    is not an ISO date counts as missing) and compared with the container
    record's decoded arrival date on the exact container name.  One row per
    container name and pair of differing dates; ``days_apart`` is the
    container date minus the feed date, ``n`` the matching feed-row and
    container-record pairs.
    """
    feed = newest_delivery(carrier_feed).select(
        F.col("container_number").alias("container_name"),
        iso_date_lenient("arrival_port_actual_arrival_date").alias("feed_arrival_date"),
    ).where(F.col("feed_arrival_date").isNotNull())
    cont = container_dates(containers).select(
        "container_name", F.col("actual_arrival_port_date").alias("container_arrival_date"),
    ).where(F.col("container_arrival_date").isNotNull())
    # Repeated rows are counted on each side before the join, not paired by it.
    feed = feed.groupBy(*feed.columns).agg(F.count(F.lit(1)).alias("_feed_rows"))
    cont = cont.groupBy(*cont.columns).agg(F.count(F.lit(1)).alias("_records"))
    pairs = feed.join(cont, "container_name", "inner").where(
        F.col("feed_arrival_date") != F.col("container_arrival_date"))
    return pairs.select(
        "container_name", "feed_arrival_date", "container_arrival_date",
        F.datediff(F.col("container_arrival_date"), F.col("feed_arrival_date")).alias("days_apart"),
        (F.col("_feed_rows") * F.col("_records")).alias("n"),
    )
