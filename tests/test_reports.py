"""Report options beyond the statements the oracle tests check."""

from __future__ import annotations

import csv
import datetime as dt
import glob

import pytest
from pyspark.sql import functions as F

from orderflow import jobs

from orderflow.config import DEFAULT_RULES
from orderflow.operators.relations import po_transaction_lines
from orderflow.plans.reports import exceptions_rows, vendor_factory_lead_time
from orderflow.sources.tables import TABLE_SCHEMAS, BacklogTables


def test_exceptions_launch_filter_can_test_another_milestone(spark, data_dir):
    t = BacklogTables(spark, f"{data_dir}/odd")
    floor = F.lit(DEFAULT_RULES.exceptions_launch_floor)
    default = exceptions_rows(t)
    other = exceptions_rows(t, launch_or_missing="actual_arrival_port_date")
    assert default.where(~((F.col("so_launch_date") >= floor)
                           | F.col("arrival_port_actual_arrival_date").isNull())).count() == 0
    assert other.where(~((F.col("so_launch_date") >= floor)
                         | F.col("actual_arrival_port_date").isNull())).count() == 0
    # Lines launched on or after the floor are kept under either column.
    recent = F.col("so_launch_date") >= floor
    assert default.where(recent).count() == other.where(recent).count()


def _written(folder: str) -> list[list[str]]:
    """Rows of all part files in order, without their headers."""
    rows = []
    for part in sorted(glob.glob(f"{folder}/part-*.csv")):
        with open(part, newline="") as file:
            rows += list(csv.reader(file))[1:]
    return rows


@pytest.mark.parametrize("job", [jobs.backlog_detail_report, jobs.exceptions_report])
def test_written_report_equals_the_returned_rows(spark, data_dir, scratch, job):
    report = job(spark, f"{data_dir}/odd", output_dir=scratch)
    text = [name for name, kind in report.dtypes if kind == "string"]
    written = _written(f"{scratch}/{job.__name__}/v*")
    place = [report.columns.index(name) for name in text]
    assert [[row[i] for i in place] for row in written] == [
        [row[name] or "" for name in text] for row in report.collect()]


def _table(spark, name: str, rows: list[dict]):
    """Made-up rows of a warehouse table; unnamed columns are NULL."""
    schema = TABLE_SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema)


def test_lead_time_counts_each_po_line_once(spark):
    day = lambda n: dt.datetime(2022, 5, n)
    orders = _table(spark, "purchase_orders", [
        {"purchase_order_wid": 1, "erp_po_id": 9, "vendor": "V", "po_created_date_wid": 20220101},
        {"purchase_order_wid": 2, "erp_po_id": 9, "vendor": "V", "po_created_date_wid": 20190101}])
    lines = _table(spark, "po_lines", [
        {"po_item_wid": i, "purchase_order_wid": 1 + (i > 2), "po_line_number": min(i, 2)}
        for i in (1, 2, 3)])
    erp = [{"transaction_id": 9, "transaction_line_id": 1, "confirmation_date": day(1),
            "act_factory_finish_date": day(11)}] * 3
    erp += [{"transaction_id": 9, "transaction_line_id": 2, "confirmation_date": day(1),
             "act_factory_finish_date": day(21)}]
    types = _table(spark, "erp_transactions", [
        {"transaction_id": 9, "transaction_type": "Purchase Order"}])
    got = vendor_factory_lead_time(lines, orders, po_transaction_lines(
        _table(spark, "erp_lines", erp), types)).collect()
    assert [tuple(r) for r in got] == [("V", 2, 15.0, 10, 20)]
