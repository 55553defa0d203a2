"""Outputs switched together, the backlog renewed after a feed delivery, and busy containers."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from frames import backlog_rows, config, tables
from orderflow import jobs
from orderflow.config import BacklogSettings
from orderflow.operators.assemble import PO_LINE, assemble_backlog, backlog_lines
from orderflow.operators.joins import busy_keys, left_join_spread_busy
from orderflow.plans import backlog, delivery, reports
from orderflow.session import stored_rows

OUTPUTS = ["backlog_detail_report", "backlog_snapshot", "carrier_feed_current",
           "exceptions_report", "restart_plan"]


def test_daily_run_keeps_no_whole_backlog(spark, data_dir, scratch, monkeypatch):
    frame, widths = type(spark.range(1)), []
    checkpoint = frame.checkpoint

    def counted(df, *args, **kwargs):
        widths.append(len(df.columns))
        return checkpoint(df, *args, **kwargs)

    monkeypatch.setattr(frame, "checkpoint", counted)
    jobs.daily_refresh(spark, f"{data_dir}/odd", output_dir=scratch)
    assert widths and max(widths) == len(reports.REPORT_COLUMNS)


def test_daily_run_assembles_the_backlog_once(spark, data_dir, scratch, monkeypatch):
    grains = []

    def counted(t, grain, *args):
        grains.append(grain)
        return assemble_backlog(t, grain, *args)

    for module in (backlog, reports):
        monkeypatch.setattr(module, "assemble_backlog", counted, raising=False)
    jobs.daily_refresh(spark, f"{data_dir}/odd", output_dir=scratch)
    assert grains == [PO_LINE]


def test_daily_lines_are_all_that_some_output_shows(spark, monkeypatch):
    values = {
        "so_status": [None, "delivered", "cancellation", "canceled", "open"],
        "std_index": [None, "std", "non_std", "miss_soi_wid"],
        "so_date": [None, dt.date(2019, 12, 31), dt.date(2020, 1, 1), dt.date(2021, 12, 31), dt.date(2022, 1, 1)],
        "mto_dropship": [None, "Dropship", "MTO"],
        "factory_status": [None, "Cancellation", "Closed"],
        ("vendor", "container_name", "po_number"): [
            (None, None, None), ("Vendor B", None, "P"), ("Vendor C1", "ACON0000001", None),
            ("Excluded Vendor", None, "P"), ("Vendor B", "XCON0000001", "P"), ("Vendor B", None, "PO-EXCLUDED-1")],
    }
    *names, together = values
    lines = [{**dict(zip(names, row)), **dict(zip(together, row[-1]))} for row in product(*values.values())]
    whole = backlog_rows(spark, lines, T.StructType([T.StructField("piece_description", T.StringType())]))
    monkeypatch.setattr(reports, "assemble_backlog", lambda *args: whole)
    t = tables(spark).replacing(backlog_config=config(spark))
    settings = BacklogSettings(t.backlog_config)

    def outputs(lines):
        of = t.with_assembled(lines)
        classified = backlog.classified_backlog(of, settings, restart_path=True)
        planned = delivery.planned_lines(classified, settings).select(*delivery.PLAN_INPUT_COLUMNS)
        shown = [reports.backlog_detail_rows(of), reports.exceptions_rows(of)]
        return [Counter(df.collect()) for df in (
            planned, *(df.select("po_item_wid", *reports.REPORT_COLUMNS) for df in shown))]

    few = reports.daily_lines(t)
    assert few.count() < len(lines)
    assert all(outputs(whole)) and outputs(few) == outputs(whole)


def test_stored_rows_go_with_their_block(spark):
    with stored_rows(spark.range(5).selectExpr("id", "nullif(id, 3) AS x")) as rows:
        folder = os.path.dirname(rows.inputFiles()[0].removeprefix("file://"))
        assert os.path.isdir(folder)
        assert sorted(r.id for r in rows.where("x IS NULL OR x > 3").collect()) == [3, 4]
    assert not os.path.exists(folder) and os.path.isdir(os.path.dirname(folder))


def test_busy_container_is_spread_over_tasks(spark):
    """A third of the lines lie in one container and a third in none; nothing is broadcast."""
    name = F.when(F.col("id") % 3 == 0, "busy").when(F.col("id") % 3 == 1, F.concat(
        F.lit("c"), (F.col("id") % 2000).cast("string")))
    lines = spark.range(30_000).withColumn("name", name)
    right = lines.select("name").distinct().withColumn("day", F.length("name")).union(
        spark.createDataFrame([("busy", 9), (None, 1)], "name string, day int"))
    assert [r[0] for r in busy_keys(lines, "name", 0.01).collect()] == ["busy"]
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        joined = left_join_spread_busy(lines, right, "name", busy_keys(lines, "name", 0.01), ["id"])
        sizes = sorted(r["count"] for r in joined.groupBy(
            F.spark_partition_id().alias("task")).count().collect())
        plain = lines.join(right, "name", "left").select("id", "name", "day")
        assert joined.columns == ["id", "name", "day"]
        assert joined.exceptAll(plain).count() == plain.exceptAll(joined).count() == 0
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert len(sizes) == 8 and sizes[-1] < 2 * sizes[4]
