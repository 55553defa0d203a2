"""Runnable backlog jobs: each takes a SparkSession and the folder of the
warehouse tables and returns a DataFrame.

Jobs that publish (the delivery plan, the feed table, the reports and the
snapshot) also write their output to ``output_dir`` (or the folder named in
``orderflow.output.dir``) as a new version, and return what they wrote.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.config import DEFAULT_RULES, BacklogRules, BacklogSettings
from orderflow.operators import assemble, checks, relations, status
from orderflow.operators.ordered import DISTRIBUTED
from orderflow.plans import allocation, containers, delivery, follow_up, forecast, history, reports, updates
from orderflow.plans.backlog import classified_backlog
from orderflow.session import resolve_output_dir, short_lived_shuffles, stored_rows
from orderflow.sinks.publish import commit, publish, read_current, read_version, write_version
from orderflow.sinks.stamps import with_refresh_stamp
from orderflow.sources.feed import load_feed, write_feed
from orderflow.sources.tables import BacklogTables
from orderflow.streaming import date_history

STATUS_COLUMNS = ["po_item_wid", "container_name", "flexport_container_number", "carton_status"]


def _tables(spark: SparkSession, base_dir: str) -> BacklogTables:
    return BacklogTables(spark, base_dir)


# --- building blocks -------------------------------------------------------------------------

def po_transaction_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """ERP purchase-order lines without header lines or other transaction types."""
    t = _tables(spark, base_dir)
    return relations.po_transaction_lines(t.erp_lines, t.erp_transactions)


def order_type_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order-type index (std / non_std / miss_soi_wid / first character) per PO."""
    t = _tables(spark, base_dir)
    return relations.order_type_index(t.purchase_orders, t.po_lines)


def unit_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """PO items whose shipped units differ from the ordered units."""
    t = _tables(spark, base_dir)
    return relations.unit_mismatch(t.po_lines, t.container_details)


def reconciled_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shipped volume per PO item whose units reconcile."""
    t = _tables(spark, base_dir)
    return relations.reconciled_volume(t.po_lines, t.container_details)


def latest_delivery(spark: SparkSession, base_dir: str) -> DataFrame:
    """Most recent last-mile delivery per sales order (undated counts as most recent)."""
    t = _tables(spark, base_dir)
    return relations.latest_delivery(t.sales_orders, t.deliveries)


def latest_dated_delivery(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest dated last-mile delivery per sales order, with its undated count."""
    t = _tables(spark, base_dir)
    return relations.latest_dated_delivery(t.sales_orders, t.deliveries)


def feed_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Carrier feed with blank text turned into missing values."""
    return relations.feed_clean(_tables(spark, base_dir).carrier_feed)


def container_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Container milestone dates decoded from date keys."""
    return relations.container_dates(_tables(spark, base_dir).containers)


def order_ageing(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_RULES.as_of) -> DataFrame:
    """Age in days of each PO line's sales order and launch."""
    t = _tables(spark, base_dir)
    return relations.order_ageing(t.po_lines, t.purchase_orders, t.sales_orders,
                                  t.sales_order_items, as_of)


def sales_order_number_fallback(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales-order number per PO, preferring the one on the sales order."""
    t = _tables(spark, base_dir)
    return relations.sales_order_number_fallback(t.purchase_orders, t.sales_orders)


# --- assembly and classification -------------------------------------------------------------

def backlog_lines(spark: SparkSession, base_dir: str, descriptive: bool = False) -> DataFrame:
    """Assembled backlog at PO-line grain; ``descriptive`` adds order, customer and product."""
    return assemble.backlog_lines(_tables(spark, base_dir), descriptive=descriptive)


def backlog_lines_detail(spark: SparkSession, base_dir: str, descriptive: bool = False) -> DataFrame:
    """Assembled backlog at last-mile shipment-detail grain; ``descriptive`` as above."""
    return assemble.backlog_lines_detail(_tables(spark, base_dir), descriptive=descriptive)


def _status(spark: SparkSession, base_dir: str, ruleset: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return classified_backlog(t, ruleset=ruleset, open_closed=False, best_cbm=False).select(
        *STATUS_COLUMNS)


def carton_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Carton status of every backlog line (canonical rules)."""
    return _status(spark, base_dir, status.CANONICAL)


def carton_status_po_line(spark: SparkSession, base_dir: str) -> DataFrame:
    """Carton status as the PO-line reports label it."""
    return _status(spark, base_dir, status.PO_LINE)


def carton_status_exceptions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Carton status under the exceptions rule set."""
    return _status(spark, base_dir, status.EXCEPTIONS)


def open_closed_flag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Open/closed flag of every backlog line."""
    t = _tables(spark, base_dir)
    df = classified_backlog(t, best_cbm=False)
    return df.select(*STATUS_COLUMNS, "po_number", "open_closed_orders")


def _exception_flags(spark: SparkSession, base_dir: str, po_line: bool,
                     rule_column: str | None = None) -> DataFrame:
    t = _tables(spark, base_dir)
    settings = BacklogSettings(t.backlog_config)
    ruleset = status.PO_LINE if po_line else status.CANONICAL
    df = classified_backlog(t, settings, ruleset=ruleset, open_closed=False, best_cbm=False)
    return status.with_exception_flag(df, settings, po_line=po_line, rule_column=rule_column)


def exception_flag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exception flag of every backlog line."""
    return _exception_flags(spark, base_dir, False).select(*STATUS_COLUMNS, "po_number",
                                                           "exception_flag")


def exception_flag_po_line(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exception flag as the PO-line backlog computes it."""
    return _exception_flags(spark, base_dir, True).select(*STATUS_COLUMNS, "po_number",
                                                          "exception_flag")


def exception_reasons(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines, amount and PO lines per deciding exception rule."""
    df = _exception_flags(spark, base_dir, False, rule_column="exception_rule")
    return reports.exception_reasons(df)


def best_cbm_sort(spark: SparkSession, base_dir: str) -> DataFrame:
    """Best known volume and delivery-order rank of every backlog line."""
    df = classified_backlog(_tables(spark, base_dir), open_closed=False)
    return df.select(*STATUS_COLUMNS, "cbm", "est_cbm", "best_cbm", "carton_status_delivery_sort")


def restart_path(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivery-planning path of every backlog line."""
    df = classified_backlog(_tables(spark, base_dir), open_closed=False, best_cbm=False,
                            restart_path=True)
    return df.select(*STATUS_COLUMNS, "vendor", "restart_path")


# --- delivery plan ---------------------------------------------------------------------------

def _planned(spark: SparkSession, base_dir: str, rules: BacklogRules = DEFAULT_RULES):
    return _planned_of(_tables(spark, base_dir), rules)


def _planned_of(t: BacklogTables, rules: BacklogRules = DEFAULT_RULES):
    settings = BacklogSettings(t.backlog_config)
    classified = classified_backlog(t, settings, rules, restart_path=True)
    return delivery.planned_lines(classified, settings, rules), settings


def _plan_input(spark: SparkSession, base_dir: str, method: str):
    planned, settings = _planned(spark, base_dir)
    return delivery.plan_input(planned, method), settings


def plan_a_flag_rank(spark: SparkSession, base_dir: str, method: str = DISTRIBUTED) -> DataFrame:
    """Path-A delivery dates ranked by house-bill release only."""
    planned, _ = _plan_input(spark, base_dir, method)
    return delivery.plan_a(planned, rank_by=delivery.FLAG_RANK, method=method)


def plan_a_container_rank(spark: SparkSession, base_dir: str, method: str = DISTRIBUTED) -> DataFrame:
    """Path-A delivery dates, containers released first in first out, 60 per week."""
    planned, _ = _plan_input(spark, base_dir, method)
    return delivery.plan_a(planned, rank_by=delivery.CONTAINER_RANK, method=method)


def plan_b(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_RULES.as_of,
           method: str = DISTRIBUTED) -> DataFrame:
    """Path-B delivery dates from the running unshipped volume."""
    planned, settings = _plan_input(spark, base_dir, method)
    return delivery.plan_b(planned, settings, as_of=as_of, method=method)


def plan_c(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_RULES.as_of,
           method: str = DISTRIBUTED) -> DataFrame:
    """Path-C delivery dates from the running unshipped volume per vendor."""
    planned, settings = _plan_input(spark, base_dir, method)
    return delivery.plan_c(planned, settings, as_of=as_of, method=method)


def restart_plan(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_RULES.as_of,
                 output_dir: str | None = None, method: str = DISTRIBUTED,
                 carry: Sequence[str] = ()) -> DataFrame:
    """Whole delivery plan across the three paths, published as one table.

    ``carry`` names more backlog columns to publish with each planned line.
    """
    planned, settings = _planned(spark, base_dir)
    plan = delivery.restart_plan(planned, settings, as_of=as_of, method=method, carry=carry)
    target = f"{resolve_output_dir(spark, output_dir)}/restart_plan"
    publish(plan, target)
    return read_current(spark, target)


# --- reports ---------------------------------------------------------------------------------

# Written values read back unchanged: quotes are doubled and spaces at the edges stay.
CSV_OPTIONS = {"header": "true", "nullValue": "", "emptyValue": "", "escape": '"',
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def priority_extract(spark: SparkSession, base_dir: str, method: str = DISTRIBUTED) -> DataFrame:
    """Prioritised ten-column extract of open standard made-to-order lines."""
    return reports.priority_extract(_tables(spark, base_dir), method=method)


def backlog_detail_report(spark: SparkSession, base_dir: str, output_dir: str | None = None,
                          single_file: bool = False) -> DataFrame:
    """Backlog detail report, written as a folder of ordered CSV files with a header each.

    ``single_file`` has one task write one file, for reports known to be small.
    """
    report = reports.materialized_report(reports.backlog_detail_rows(_tables(spark, base_dir)))
    publish(report, f"{resolve_output_dir(spark, output_dir)}/backlog_detail_report",
            options=CSV_OPTIONS, fmt="csv", single_file=single_file)
    return report


def exceptions_report(spark: SparkSession, base_dir: str, output_dir: str | None = None,
                      single_file: bool = False) -> DataFrame:
    """Exceptions report, written as a folder of ordered CSV files with a header each.

    ``single_file`` has one task write one file, for reports known to be small.
    """
    report = reports.materialized_report(reports.exceptions_rows(_tables(spark, base_dir)))
    publish(report, f"{resolve_output_dir(spark, output_dir)}/exceptions_report",
            options=CSV_OPTIONS, fmt="csv", single_file=single_file)
    return report


def snapshot_publish(spark: SparkSession, base_dir: str, output_dir: str | None = None,
                     user: str | None = None) -> DataFrame:
    """Publish the backlog detail report as the current stamped snapshot."""
    # A table has no row order: the snapshot is published unsorted.
    report = reports.backlog_detail_report(_tables(spark, base_dir), sort=False)
    target = f"{resolve_output_dir(spark, output_dir)}/backlog_snapshot"
    publish(with_refresh_stamp(report, user=user), target)
    return read_current(spark, target)


def status_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines per carton status before and after the report filters."""
    return reports.status_profile(_tables(spark, base_dir))


def order_type_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines per order-type index before and after the report filters."""
    return reports.order_type_profile(_tables(spark, base_dir))


def backlog_totals_by_po_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines and ordered amount of the assembled backlog per PO month."""
    return reports.backlog_totals_by_po_month(assemble.backlog_lines(_tables(spark, base_dir)))


def open_backlog_by_vendor_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Open backlog per vendor and carton status."""
    return reports.open_backlog_by_vendor_status(classified_backlog(_tables(spark, base_dir)))


def container_open_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Open and unshipped volume per container name."""
    return reports.container_open_volume(classified_backlog(_tables(spark, base_dir)))


def weekly_delivery_load(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_RULES.as_of,
                         method: str = DISTRIBUTED) -> DataFrame:
    """Expected deliveries per planning path and week, from the delivery plan."""
    planned, settings = _planned(spark, base_dir)
    plan = delivery.restart_plan(planned, settings, as_of=as_of, method=method)
    return delivery.weekly_delivery_load(plan)


def plan_capacity_breaches(spark: SparkSession, base_dir: str,
                           as_of: dt.date = DEFAULT_RULES.as_of,
                           method: str = DISTRIBUTED) -> DataFrame:
    """Weeks in which a planning path expects more containers than its capacity."""
    planned, settings = _planned(spark, base_dir)
    plan = delivery.restart_plan(planned, settings, as_of=as_of, method=method)
    return delivery.plan_capacity_breaches(plan)


def exception_ageing(spark: SparkSession, base_dir: str,
                     as_of: dt.date = DEFAULT_RULES.as_of) -> DataFrame:
    """Open exception lines per deciding rule and sales-order age band."""
    t = _tables(spark, base_dir)
    settings = BacklogSettings(t.backlog_config)
    df = classified_backlog(t, settings, best_cbm=False)
    flagged = status.with_exception_flag(df, settings, rule_column="exception_rule")
    return reports.exception_ageing(flagged, as_of)


def vendor_factory_lead_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days from factory confirmation to factory finish per vendor."""
    t = _tables(spark, base_dir)
    return reports.vendor_factory_lead_time(
        t.po_lines, t.purchase_orders, relations.po_transaction_lines(t.erp_lines, t.erp_transactions))


def cancelled_order_stock(spark: SparkSession, base_dir: str) -> DataFrame:
    """Goods still on their way for cancelled sales orders, per SKU and carton status."""
    return follow_up.cancelled_order_stock(_tables(spark, base_dir))


def status_movement(spark: SparkSession, base_dir: str) -> DataFrame:
    """PO lines whose carton status changed between the last two carrier feed deliveries."""
    return follow_up.status_movement(_tables(spark, base_dir))


def order_delivery_promise(spark: SparkSession, base_dir: str,
                           as_of: dt.date = DEFAULT_RULES.as_of) -> DataFrame:
    """First and last expected delivery of each sales order, and its lines without a plan."""
    return follow_up.order_delivery_promise(_tables(spark, base_dir), as_of=as_of)


def cancelled_stock_allocation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units of cancelled orders given to waiting customers of the same SKU."""
    return allocation.cancelled_stock_allocation(_tables(spark, base_dir))


def capacity_schedule(spark: SparkSession, base_dir: str,
                      as_of: dt.date = DEFAULT_RULES.as_of) -> DataFrame:
    """Week in which each planned container is received without exceeding any capacity."""
    planned, settings = _planned(spark, base_dir)
    return containers.capacity_schedule(delivery.restart_plan(planned, settings, as_of=as_of))


def containers_in_port(spark: SparkSession, base_dir: str,
                       as_of: dt.date = DEFAULT_RULES.as_of) -> DataFrame:
    """Containers standing in the arrival port per day, with arrivals and departures."""
    t = _tables(spark, base_dir)
    return containers.containers_in_port(t.containers, t.carrier_feed, as_of)


def container_priority(spark: SparkSession, base_dir: str) -> DataFrame:
    """Containers ranked by how many waiting customer orders their arrival alone completes."""
    return containers.container_priority(_tables(spark, base_dir))


def delivery_forecast(spark: SparkSession, base_dir: str,
                      as_of: dt.date = DEFAULT_RULES.as_of) -> DataFrame:
    """Likely and late delivery date of each open line, from how long comparable lines took."""
    return forecast.delivery_forecast(_tables(spark, base_dir), as_of=as_of)


def status_as_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Carton status of every line over time, as the feed deliveries told it."""
    return history.status_as_of(_tables(spark, base_dir))


def remaining_lead_time_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Actual days from each milestone to delivery, against the days the plan assumes."""
    return follow_up.remaining_lead_time_check(_tables(spark, base_dir))


def daily_refresh(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_RULES.as_of,
                  output_dir: str | None = None) -> DataFrame:
    """Load the newest carrier feed, renew every published output from it and count them.

    The backlog is assembled once, with only the lines and columns that some output
    needs, and its shuffle files go before the outputs are made from it.
    All five outputs become current with one commit at the end: whatever fails before,
    readers keep the outputs of the last run.
    """
    out = resolve_output_dir(spark, output_dir)
    t = _tables(spark, base_dir)
    loaded = write_feed(t.carrier_feed, f"{out}/carrier_feed_current")
    feed = read_version(spark, loaded)
    # All outputs are made from the loaded rows, which are one delivery.
    t = t.replacing(carrier_feed=feed.withColumn("delivered_at", F.current_timestamp()))
    with short_lived_shuffles(spark), stored_rows(reports.daily_lines(t)) as lines:
        t = t.with_assembled(lines)
        planned, settings = _planned_of(t)
        plan = write_version(delivery.restart_plan(planned, settings, as_of=as_of), f"{out}/restart_plan")
        detail = reports.materialized_report(reports.backlog_detail_rows(t))
        exceptions = reports.materialized_report(reports.exceptions_rows(t))
    snapshot = write_version(with_refresh_stamp(detail), f"{out}/backlog_snapshot")
    files = [write_version(report, f"{out}/{name}", options=CSV_OPTIONS, fmt="csv") for name, report
             in (("backlog_detail_report", detail), ("exceptions_report", exceptions))]
    commit(spark, [loaded, plan, snapshot, *files])

    written = {
        "feed_load": feed, "backlog_detail_report": detail, "exceptions_report": exceptions,
        "restart_plan": read_version(spark, plan), "snapshot_publish": read_version(spark, snapshot),
    }
    counts = [rows.agg(
        F.lit(name).alias("output"), F.count(F.lit(1)).alias("n_rows"),
        (F.sum("total_amount") if "total_amount" in rows.columns else F.lit(None))
        .cast("decimal(28,4)").alias("amount")) for name, rows in written.items()]
    return reduce(DataFrame.unionByName, counts)


def backlog_update(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Bring the backlog published with the last feed delivery but one up to date.

    Returns the rows that the newest delivery changed.
    """
    target = f"{resolve_output_dir(spark, output_dir)}/backlog"
    t = _tables(spark, base_dir)
    publish(assemble.backlog_lines(updates.before_newest_delivery(t)), target)
    return updates.update_backlog(t, target)


# --- feed ------------------------------------------------------------------------------------

def carrier_date_history(spark: SparkSession, base_dir: str,
                         output_dir: str | None = None) -> DataFrame:
    """Every milestone date the carrier has reported per container, and when.

    The history belongs to the feed in ``base_dir`` and goes on where the last run stopped.
    """
    source = f"{base_dir.rstrip('/')}/carrier_feed.parquet*"
    target = f"{resolve_output_dir(spark, output_dir)}/carrier_date_history/{crc32(source.encode()):08x}"
    return date_history.update_date_history(spark, source, target)



def feed_load(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Replace the feed table with the newest delivery of the carrier feed."""
    target = f"{resolve_output_dir(spark, output_dir)}/carrier_feed_current"
    load_feed(_tables(spark, base_dir).carrier_feed, target)
    return read_current(spark, target)


# --- data checks -----------------------------------------------------------------------------

def container_name_fanout(spark: SparkSession, base_dir: str) -> DataFrame:
    """Container names held by more than one container record."""
    return checks.container_name_fanout(_tables(spark, base_dir).containers)


def sku_hierarchy_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """SKUs listed more than once in the merchandise hierarchy."""
    return checks.sku_hierarchy_conflicts(_tables(spark, base_dir).merch_hierarchy)


def erp_lines_without_header(spark: SparkSession, base_dir: str) -> DataFrame:
    """ERP lines whose transaction record is missing."""
    t = _tables(spark, base_dir)
    return checks.erp_lines_without_header(t.erp_lines, t.erp_transactions)


def shipped_without_po(spark: SparkSession, base_dir: str) -> DataFrame:
    """Container shipment rows for PO items without a PO line."""
    t = _tables(spark, base_dir)
    return checks.shipped_without_po(t.po_lines, t.container_details)


def never_shipped_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """PO lines with a container but no container shipment record."""
    t = _tables(spark, base_dir)
    return checks.never_shipped_lines(t.po_lines, t.container_details)


def feed_date_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unreadable dates in the newest carrier feed delivery."""
    return checks.feed_date_errors(_tables(spark, base_dir).carrier_feed)


def feed_container_date_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Containers whose feed port arrival differs from the container record's."""
    t = _tables(spark, base_dir)
    return checks.feed_container_date_conflicts(t.carrier_feed, t.containers)


def containers_missing_from_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Container names on PO lines missing from the newest feed delivery."""
    t = _tables(spark, base_dir)
    return checks.containers_missing_from_feed(t.po_lines, t.carrier_feed)


__all__ = [name for name, obj in list(globals().items())
           if callable(obj) and not name.startswith("_") and getattr(obj, "__module__", "") == __name__]
