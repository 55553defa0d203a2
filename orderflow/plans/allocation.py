"""Goods of cancelled sales orders, given to customers who wait for the same SKU."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.config import DEFAULT_RULES, BacklogRules, BacklogSettings
from orderflow.operators.ordered import SortKey, running_sum
from orderflow.operators.status import DELIVERED, OPEN, PO_COMPLETE, PO_CONFIRMED, PO_CREATED
from orderflow.plans.backlog import classified_backlog
from orderflow.plans.follow_up import CANCELLED, PROGRESS, cancelled_lines, label_of, place_of
from orderflow.session import ensure_checkpoint_dir
from orderflow.sources.tables import BacklogTables

STRETCH = 64   # units of a SKU that are matched in one place


def share_units(supply: DataFrame, demand: DataFrame) -> DataFrame:
    """from_line, to_line, units: the n-th unit offered of a SKU goes to the n-th unit wanted.

    Both sides have line, sku, units (1 or more) and ``turn``, by which lines of a SKU
    queue up, then by line.  Each line holds a range of unit numbers, and lines that
    share units have overlapping ranges.  Ranges are cut into stretches of ``STRETCH``
    units, which are joined by SKU and stretch: a stretch holds at most one line per
    unit, however many lines wait for one SKU.
    """
    def ranges(lines: DataFrame, side: str) -> DataFrame:
        order = [SortKey("turn"), SortKey("line")]
        ended = running_sum(lines, "units", order, ["sku"], out="upto")
        first, last = F.col("upto") - F.col("units"), F.col("upto") - 1
        return ended.select(
            "sku", F.col("line").alias(f"{side}_line"), first.alias(f"{side}_first"),
            last.alias(f"{side}_last"), F.explode(F.sequence(
                F.floor(first / STRETCH), F.floor(last / STRETCH))).alias("stretch"))

    start = F.greatest("from_first", "to_first")
    units = F.least("from_last", "to_last") - start + 1
    pairs = ranges(supply, "from").join(ranges(demand, "to"), ["sku", "stretch"])
    # Lines that share several stretches count in the first of them.
    return pairs.where((units > 0) & (F.floor(start / STRETCH) == F.col("stretch"))).select(
        "from_line", "to_line", "sku", units.cast("long").alias("units"))


def cancelled_stock_allocation(t: BacklogTables, rules: BacklogRules = DEFAULT_RULES) -> DataFrame:
    """Which open PO line gets how many units of which cancelled one.

    Cancelled goods nearest to the customer go first, and the oldest sales orders are
    served first.  Lines wait while they are open and not shipped.
    """
    settings = BacklogSettings(t.backlog_config)
    ensure_checkpoint_dir(t.spark)
    rows = classified_backlog(t, settings, rules, best_cbm=False).select(
        "po_item_wid", "sku", "so_status", "so_date", "factory_status", "carton_status",
        "comp_qty", "total_amount", "open_closed_orders").checkpoint()
    usable = F.col("sku").isNotNull() & (F.col("comp_qty") > 0)

    supply = cancelled_lines(rows).where(usable).select(
        F.col("po_item_wid").alias("line"), "sku", F.col("comp_qty").alias("units"),
        F.col("place").alias("turn"))
    waiting = rows.where(F.col("so_status").isNotNull() & ~F.col("so_status").isin(*CANCELLED)).groupBy(
        "po_item_wid").agg(
        F.min("sku").alias("sku"), F.min("comp_qty").alias("comp_qty"), F.min("so_date").alias("so_date"),
        F.max(F.col("open_closed_orders") == OPEN).alias("is_open"),
        F.min(F.when(~F.col("carton_status").eqNullSafe(DELIVERED), place_of(F.col("carton_status"))))
        .alias("place"))
    unshipped = [PROGRESS.index(label) for label in (PO_COMPLETE, PO_CONFIRMED, PO_CREATED)]
    demand = waiting.where(usable & F.col("is_open") & F.col("place").isin(unshipped)).select(
        F.col("po_item_wid").alias("line"), "sku", F.col("comp_qty").alias("units"),
        F.coalesce("so_date", F.lit("9999-12-31").cast("date")).alias("turn"))

    shared = share_units(supply, demand)
    statuses = supply.select(F.col("line").alias("from_line"), label_of(F.col("turn")).alias("carton_status"))
    return shared.join(statuses, "from_line").select(
        F.col("from_line").alias("from_po_item_wid"), F.col("to_line").alias("to_po_item_wid"), "sku",
        "carton_status", "units")
