"""Reports on the classified backlog: extracts, detail reports and rollups.

The detail and exceptions reports apply the planners' exclusions with
NULL-keeping inequalities (a missing value passes), then date cutoffs that
also keep missing dates.  Dates that the report parses strictly stop the job
with an error naming the value; lenient columns turn junk into NULL.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.config import (
    DEFAULT_RULES,
    EXCLUDE_CONTAINER,
    EXCLUDE_PO,
    EXCLUDE_VENDOR,
    BacklogRules,
    BacklogSettings,
)
from orderflow.functions.dates import day_of, iso_date_lenient, iso_date_strict, key_to_date
from orderflow.functions.text import not_equal_keep_null
from orderflow.operators.assemble import PO_LINE, assemble_backlog
from orderflow.operators.ordered import DISTRIBUTED, SortKey, rank
from orderflow.operators.status import (
    CANONICAL,
    DELIVERED,
    EXCEPTION,
    EXCEPTIONS,
    OPEN,
    is_unshipped,
)
from orderflow.plans.backlog import classified_backlog
from orderflow.session import ensure_checkpoint_dir, short_lived_shuffles
from orderflow.sources.tables import BacklogTables

# Columns of the backlog detail and exceptions reports, in order.
REPORT_COLUMNS = [
    "so_launch_date", "so_num_ns", "po_number", "po_line_number", "sku", "piece_description",
    "comp_qty", "total_amount", "carton_status", "container_name", "flexport_container_number",
    "vendor", "shipping_zip", "email", "est_cbm", "cbm", "confirmation_date",
    "act_factory_finish_date", "departure_port_actual_departure_date", "actual_departure_date",
    "arrival_port_actual_arrival_date", "actual_arrival_port_date",
    "arrival_port_actual_departure_date", "destination_actual_arrival_date",
    "actual_arrival_wh_date",
]

# Report order: furthest progressed first; destination, warehouse, port
# departure, port arrival (feed, ERP), origin departure (feed, ERP), factory
# finish, launch.  NULLs last.
REPORT_ORDER = [
    "destination_actual_arrival_date", "actual_arrival_wh_date",
    "arrival_port_actual_departure_date", "arrival_port_actual_arrival_date",
    "actual_arrival_port_date", "departure_port_actual_departure_date", "actual_departure_date",
    "act_factory_finish_date", "so_launch_date",
]

# What the reports and the delivery plan read of the backlog.
DAILY_COLUMNS = [
    "po_item_wid", *[c for c in REPORT_COLUMNS if c != "carton_status"], "so_date", "so_status",
    "factory_status", "std_index", "mto_dropship", "delivery_pod_wid",
    "house_bill_of_lading_release_date",
]

PRIORITY_COLUMNS = [
    "destination_actual_arrival_date", "actual_arrival_wh_date",
    "arrival_port_actual_departure_date", "arrival_port_actual_arrival_date",
    "actual_arrival_port_date", "departure_port_actual_departure_date", "actual_departure_date",
    "act_factory_finish_date", "so_launch_date", "best_cbm", "priority",
]


def _all(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, conds)


def _on_or_after_or_null(c: Column, day) -> Column:
    return c.isNull() | (c >= F.lit(day))


def _with_exclusions(df: DataFrame, settings: BacklogSettings, out: str,
                     more: list[Column]) -> DataFrame:
    """Add ``out``: no exclusion of reports and delivery plan hits the line, and ``more`` holds."""
    df = settings.flag(df, "vendor", EXCLUDE_VENDOR, "_x_vendor")
    df = settings.flag(df, "container_name", EXCLUDE_CONTAINER, "_x_container")
    df = settings.flag(df, "po_number", EXCLUDE_PO, "_x_po")
    passes = _all([
        *more,
        not_equal_keep_null("mto_dropship", "Dropship"),
        not_equal_keep_null("factory_status", "Cancellation"),
        not_equal_keep_null("so_status", "cancellation"),
        ~F.col("_x_vendor"), ~F.col("_x_container"), ~F.col("_x_po"),
    ])
    return df.withColumn(out, passes).drop("_x_vendor", "_x_container", "_x_po")


def _standard_order() -> Column:
    return not_equal_keep_null("std_index", "miss_soi_wid") & not_equal_keep_null("std_index", "non_std")


def _report_exclusions(df: DataFrame, settings: BacklogSettings) -> DataFrame:
    """Add ``_passes``: the line survives the planners' NULL-keeping exclusions."""
    return _with_exclusions(df, settings, "_passes", [
        not_equal_keep_null("carton_status", DELIVERED), _standard_order()])


def daily_lines(t: BacklogTables, settings: BacklogSettings | None = None,
                rules: BacklogRules = DEFAULT_RULES) -> DataFrame:
    """Backlog lines that the reports or the delivery plan may show, with the columns they read.

    Only lines that all of them drop are left out.  The conditions here are on facts
    of the order and the item, so most such lines go before the later joins.
    """
    settings = settings or BacklogSettings(t.backlog_config)
    first = min(rules.so_date_cutoff, rules.arrival_closed_cutoff, rules.plan_so_date_floor)
    df = _with_exclusions(assemble_backlog(t, PO_LINE, rules.po_year_floor), settings, "_needed", [
        not_equal_keep_null("so_status", "delivered"),
        _on_or_after_or_null(F.col("so_date"), first),
        # The plan takes orders of every type, but only recent ones.
        _standard_order() | (F.col("so_date") >= F.lit(rules.plan_so_date_floor)),
    ])
    return df.where("_needed").select(*DAILY_COLUMNS)


def _detail_base(t: BacklogTables, settings: BacklogSettings,
                 rules: BacklogRules) -> DataFrame:
    return classified_backlog(t, settings, rules, CANONICAL, open_closed=False, best_cbm=False)


def with_detail_membership(df: DataFrame, settings: BacklogSettings,
                           rules: BacklogRules = DEFAULT_RULES) -> DataFrame:
    """Add ``_in_report``: the classified line belongs to the backlog detail report.

    The destination arrival of lines that pass the exclusions is parsed
    strictly (unreadable text fails the job) and replaces the text column.
    """
    df = _report_exclusions(df, settings)
    passes = F.col("_passes")
    dest = F.when(passes, iso_date_strict(F.col("destination_actual_arrival_date"),
                                          "destination_actual_arrival_date"))
    df = df.withColumn("destination_actual_arrival_date", dest)
    keep = passes & _all([
        _on_or_after_or_null(F.col("destination_actual_arrival_date"), rules.arrival_closed_cutoff),
        _on_or_after_or_null(F.col("so_date"), rules.so_date_cutoff),
        _on_or_after_or_null(F.col("so_launch_date"), rules.launch_cutoff),
    ])
    return df.withColumn("_in_report", keep).drop("_passes")


def backlog_detail_rows(t: BacklogTables, settings: BacklogSettings | None = None,
                        rules: BacklogRules = DEFAULT_RULES) -> DataFrame:
    """Backlog detail report rows, with all backlog columns (report types applied)."""
    settings = settings or BacklogSettings(t.backlog_config)
    df = with_detail_membership(_detail_base(t, settings, rules), settings, rules)
    return df.where(F.col("_in_report")).select(
        *[c for c in df.columns if c not in (
            "_in_report", "confirmation_date", "act_factory_finish_date",
            "departure_port_actual_departure_date", "arrival_port_actual_departure_date")],
        day_of("confirmation_date").alias("confirmation_date"),
        day_of("act_factory_finish_date").alias("act_factory_finish_date"),
        iso_date_lenient("departure_port_actual_departure_date").alias(
            "departure_port_actual_departure_date"),
        iso_date_lenient("arrival_port_actual_departure_date").alias(
            "arrival_port_actual_departure_date"),
    )


def exceptions_rows(t: BacklogTables, settings: BacklogSettings | None = None,
                    rules: BacklogRules = DEFAULT_RULES,
                    launch_or_missing: str = "arrival_port_actual_arrival_date") -> DataFrame:
    """Exceptions report rows (exceptions rule set, recent lines only).

    Besides the recency cutoffs, a line is kept when it launched on or after
    ``rules.exceptions_launch_floor`` or when ``launch_or_missing`` is
    missing.  The planners' report tests the feed's port arrival there; pass
    another milestone column to test that one instead.
    """
    settings = settings or BacklogSettings(t.backlog_config)
    df = classified_backlog(t, settings, rules, EXCEPTIONS, open_closed=False, best_cbm=False)
    df = _report_exclusions(df, settings)
    passes = F.col("_passes")
    for name in ("destination_actual_arrival_date", "arrival_port_actual_arrival_date"):
        df = df.withColumn(name, F.when(passes, iso_date_strict(F.col(name), name)))
    recent = rules.arrival_closed_cutoff  # one cutoff for the three dates
    keep = passes & _all([
        _on_or_after_or_null(F.col("destination_actual_arrival_date"), recent),
        _on_or_after_or_null(F.col("so_date"), recent),
        _on_or_after_or_null(F.col("so_launch_date"), recent),
        (F.col("so_launch_date") >= F.lit(rules.exceptions_launch_floor))
        | F.col(launch_or_missing).isNull(),
    ])
    return df.where(keep).drop("_passes").select(
        *[c for c in df.columns if c not in ("_passes", "confirmation_date",
                                             "act_factory_finish_date")],
        day_of("confirmation_date").alias("confirmation_date"),
        day_of("act_factory_finish_date").alias("act_factory_finish_date"),
    )


def report_view(rows: DataFrame, sort: bool = True) -> DataFrame:
    """The 25 report columns, optionally in report order."""
    out = rows.select(*REPORT_COLUMNS)
    if sort:
        out = out.orderBy(*[F.col(c).asc_nulls_last() for c in REPORT_ORDER])
    return out


def materialized_report(rows: DataFrame) -> DataFrame:
    """The report in report order, computed once and kept in the checkpoint folder.

    The 25 report columns are checkpointed before sorting, so the sort's
    sampling pass and its shuffle read them instead of recomputing the star
    join; the sorted result is checkpointed too, so writing the file and
    reading the returned frame do not sort again.  Partition order of the
    checkpoint is the report order.  The shuffle files of the star join are gone
    before the sort begins.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    with short_lived_shuffles(rows.sparkSession):
        narrow = report_view(rows, sort=False).checkpoint(eager=True)
        return report_view(narrow, sort=True).checkpoint(eager=True)


def backlog_detail_report(t: BacklogTables, settings: BacklogSettings | None = None,
                          rules: BacklogRules = DEFAULT_RULES, sort: bool = True) -> DataFrame:
    """Open, relevant PO lines with status, container and milestone dates."""
    return report_view(backlog_detail_rows(t, settings, rules), sort)


def exceptions_report(t: BacklogTables, settings: BacklogSettings | None = None,
                      rules: BacklogRules = DEFAULT_RULES, sort: bool = True) -> DataFrame:
    """Recent open PO lines under the exceptions rule set."""
    return report_view(exceptions_rows(t, settings, rules), sort)


def priority_extract(t: BacklogTables, settings: BacklogSettings | None = None,
                     rules: BacklogRules = DEFAULT_RULES, method: str = DISTRIBUTED) -> DataFrame:
    """Open standard made-to-order lines ranked by how far each has progressed.

    ``priority`` = 1 + number of kept rows strictly earlier in the order, so
    equal rows share it.  In the port-departure key a missing date on a line
    with a feed row sorts before every date; lines without a feed row last.
    """
    settings = settings or BacklogSettings(t.backlog_config)
    df = classified_backlog(t, settings, rules, CANONICAL)
    df = settings.flag(df, "vendor", EXCLUDE_VENDOR, "_x_vendor")
    keep = _all([
        F.col("open_closed_orders") == OPEN,
        F.col("vendor").isNotNull(), ~F.col("_x_vendor"),
        F.col("std_index") == "std",
        ~F.col("so_status").isin("cancellation", "canceled"),
        F.col("mto_dropship") == "MTO",
    ])
    pd_col = F.col("arrival_port_actual_departure_date")
    pd_class = (F.when(pd_col.isNull() & F.col("flexport_container_number").isNotNull(), 0)
                .when(pd_col.isNotNull(), 1).otherwise(2))
    df = df.where(keep).select(*PRIORITY_COLUMNS[:-2], "best_cbm",
                               pd_class.alias("_pd_class"))
    if method == DISTRIBUTED:
        # The rank reads its input twice (distinct keys, then the rows); the
        # narrow extract is checkpointed so the star join runs once.
        ensure_checkpoint_dir(df.sparkSession)
        df = df.checkpoint(eager=True)
    order = [SortKey(c) for c in PRIORITY_COLUMNS[:2]] + [SortKey("_pd_class")] + [
        SortKey(c) for c in PRIORITY_COLUMNS[2:9]]
    return rank(df, order, out="priority", method=method).select(*PRIORITY_COLUMNS)


def _stage_profile(t: BacklogTables, settings: BacklogSettings | None, rules: BacklogRules,
                   column: str) -> DataFrame:
    """Lines per ``column`` value in the assembled backlog and in the detail report.

    Both stages come from one aggregate over one assembly: each line counts
    once for 'assembled' and once more for 'report' when it belongs to the
    report; a value with no report lines has no 'report' row.
    """
    settings = settings or BacklogSettings(t.backlog_config)
    df = with_detail_membership(_detail_base(t, settings, rules), settings, rules)
    counts = df.groupBy(column).agg(
        F.count(F.lit(1)).alias("_assembled"),
        F.count(F.when(F.col("_in_report"), F.lit(1))).alias("_report"),
    )
    stages = F.explode(F.array(
        F.struct(F.lit("assembled").alias("stage"), F.col("_assembled").alias("n")),
        F.struct(F.lit("report").alias("stage"), F.col("_report").alias("n")),
    )).alias("_s")
    return (counts.select(column, stages)
            .where(F.col("_s.n") > 0)
            .select(F.col("_s.stage").alias("stage"), column, F.col("_s.n").alias("n")))


def status_profile(t: BacklogTables, settings: BacklogSettings | None = None,
                   rules: BacklogRules = DEFAULT_RULES) -> DataFrame:
    """Lines per carton status in the assembled backlog and in the report."""
    return _stage_profile(t, settings, rules, "carton_status")


def order_type_profile(t: BacklogTables, settings: BacklogSettings | None = None,
                       rules: BacklogRules = DEFAULT_RULES) -> DataFrame:
    """Lines per order-type index in the assembled backlog and in the report."""
    return _stage_profile(t, settings, rules, "std_index")


def backlog_totals_by_po_month(backlog: DataFrame) -> DataFrame:
    """Lines and ordered amount of the assembled backlog per PO creation month."""
    return backlog.groupBy(
        F.year("po_date").alias("po_year"), F.month("po_date").alias("po_month")
    ).agg(F.count(F.lit(1)).alias("lines"), F.sum("total_amount").alias("amount"))


def open_backlog_by_vendor_status(classified: DataFrame) -> DataFrame:
    """Open lines, ordered amount and best volume per vendor and carton status."""
    return classified.where(F.col("open_closed_orders") == OPEN).groupBy(
        "vendor", "carton_status"
    ).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("total_amount").alias("amount"),
        F.sum("best_cbm").alias("volume"),
    )


def container_open_volume(classified: DataFrame) -> DataFrame:
    """Open total and unshipped volume per container name."""
    name = F.col("container_name")
    return classified.where(
        (F.col("open_closed_orders") == OPEN) & name.isNotNull() & (name != "")
    ).groupBy("container_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("best_cbm").alias("volume"),
        F.sum(F.when(is_unshipped(F.col("carton_status")), F.col("best_cbm"))).alias("unshipped"),
    )


def exception_reasons(classified_with_rule: DataFrame) -> DataFrame:
    """Lines, amount and distinct PO lines per deciding exception rule."""
    return classified_with_rule.groupBy(
        F.col("exception_rule").alias("rule"), "exception_flag"
    ).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("total_amount").alias("amount"),
        F.countDistinct("po_item_wid").alias("po_lines"),
    )


# Age bands of a sales order, in days from its order date: inclusive upper
# bound and label.  Older orders fall in OLDEST_BAND.
AGE_BANDS = [(30, "0-30"), (90, "31-90"), (180, "91-180"), (365, "181-365")]
OLDEST_BAND = "over 365"


def age_band(days: Column) -> Column:
    """Band label of an age in days; 'unknown' without a date, 'future' below 0."""
    band = F.when(days.isNull(), "unknown").when(days < 0, "future")
    for upper, label in AGE_BANDS:
        band = band.when(days <= upper, label)
    return band.otherwise(OLDEST_BAND)


def exception_ageing(flagged: DataFrame, as_of) -> DataFrame:
    """Open exception lines per deciding rule and sales-order age band.

    ``flagged`` carries ``open_closed_orders``, ``exception_flag`` and the
    deciding ``exception_rule``.  Stale bands show exceptions nobody fixed.
    """
    age = F.datediff(F.lit(as_of), F.col("so_date"))
    open_exceptions = flagged.where(
        (F.col("exception_flag") == EXCEPTION) & (F.col("open_closed_orders") == OPEN))
    return open_exceptions.groupBy(
        F.col("exception_rule").alias("rule"), age_band(age).alias("age_band")
    ).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("total_amount").alias("amount"),
        F.min("so_date").alias("oldest_so_date"),
    )


def vendor_factory_lead_time(po_lines: DataFrame, purchase_orders: DataFrame,
                             transaction_lines: DataFrame,
                             rules: BacklogRules = DEFAULT_RULES) -> DataFrame:
    """Days from factory confirmation to actual factory finish, per vendor.

    Each PO line of a recent order counts once, with the latest of either date
    where its ERP line is repeated; only lines with both dates count (calendar
    days, UTC).  Planners compare these with the lead times that the delivery plan
    assumes for unshipped lines.
    """
    orders = purchase_orders.where(
        F.year(key_to_date(F.col("po_created_date_wid"))) >= rules.po_year_floor
    ).select("purchase_order_wid", "erp_po_id", "vendor")
    dates = transaction_lines.groupBy(
        F.col("transaction_id").alias("erp_po_id"),
        F.col("transaction_line_id").cast("int").alias("po_line_number"),
    ).agg(F.max("confirmation_date").alias("confirmed"),
          F.max("act_factory_finish_date").alias("finished"))
    lines = (po_lines.select("purchase_order_wid", F.col("po_line_number").cast("int"))
             .join(orders, "purchase_order_wid").join(dates, ["erp_po_id", "po_line_number"]))
    return (lines.withColumn("_lead", F.datediff(day_of("finished"), day_of("confirmed")))
            .where(F.col("_lead").isNotNull()).groupBy("vendor").agg(
                F.count(F.lit(1)).alias("lines"),
                F.avg("_lead").alias("avg_lead_days"),
                F.min("_lead").alias("min_lead_days"),
                F.max("_lead").alias("max_lead_days"),
            ))
