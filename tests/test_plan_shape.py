"""Physical plans keep the properties the jobs rely on at scale.

* a running sum over one hot group is split over several tasks: no
  single-partition exchange and no row-level window over the whole group;
* scans read only the columns a job uses;
* filters reach the Parquet scans.
"""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from orderflow import jobs
from orderflow.operators.ordered import DISTRIBUTED, SortKey, running_sum


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _scans(plan: str, table: str) -> list[str]:
    return [line for line in plan.splitlines()
            if "FileScan" in line and f"/{table}.parquet" in line]


def test_distributed_running_sum_has_no_single_partition_step(spark):
    # One group holds every row: the distributed form must still use many tasks.
    df = spark.range(0, 2000, numPartitions=4).select(
        F.lit("hot").alias("grp"), F.col("id"), (F.col("id") % 7).alias("v"))
    out = running_sum(df, "v", [SortKey("id")], ["grp"], out="rs", method=DISTRIBUTED,
                      num_partitions=8)
    plan = _plan(out)
    assert "SinglePartition" not in plan
    windows = [line for line in plan.splitlines() if re.search(r"\bWindow \[", line)]
    assert windows, plan
    # The row-level window is partitioned by the group and the range partition, not the
    # group alone.
    assert any(re.search(r"windowspecdefinition\(grp#\d+L?, __pid#", w) for w in windows), windows
    used = out.select(F.spark_partition_id().alias("p")).distinct().count()
    assert used > 1


def test_backlog_scan_reads_only_used_columns(spark, data_dir):
    plan = _plan(jobs.backlog_lines(spark, f"{data_dir}/sf0.001"))
    line_scans = _scans(plan, "po_lines")
    assert line_scans
    for scan in line_scans:
        schema = scan.split("ReadSchema:")[-1]
        # The line's unit rate and creation key are not part of the assembled backlog.
        assert "rate" not in schema
    order_scans = _scans(plan, "sales_orders")
    assert order_scans
    for scan in order_scans:
        schema = scan.split("ReadSchema:")[-1]
        assert "shipping_first_name" not in schema and "multifactory" not in schema


def _shuffles_with(df, column: str) -> int:
    """Shuffles of the plan whose rows hold ``column``."""
    found, nodes = 0, [df._jdf.queryExecution().executedPlan().executedPlan()]
    while nodes:
        node = nodes.pop()
        found += node.nodeName() == "Exchange" and f"{column}#" in node.output().mkString(" ")
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return found


def test_detail_lines_get_wide_order_texts_last(spark, data_dir):
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    try:
        lines = jobs.backlog_lines_detail(spark, f"{data_dir}/sf0.001")
        # Once with the sales order and once with the purchase order, never with the lines.
        assert _shuffles_with(lines, "email") == 2
    finally:
        spark.conf.set(name, before)


def test_newest_feed_filter_reaches_the_scan(spark, data_dir):
    plan = _plan(jobs.containers_missing_from_feed(spark, f"{data_dir}/sf0.001"))
    feed_scans = [s for s in _scans(plan, "carrier_feed") if "container_number" in s]
    assert feed_scans
    assert any("PushedFilters: [IsNotNull(delivered_at)" in s for s in feed_scans), feed_scans


def test_erp_type_filter_is_pushed_down(spark, data_dir):
    plan = _plan(jobs.po_transaction_lines(spark, f"{data_dir}/sf0.001"))
    scans = _scans(plan, "erp_transactions")
    assert scans
    assert all("EqualTo(transaction_type,Purchase Order)" in s for s in scans), scans


def test_backlog_reads_containers_once_and_aggregates_by_hashing(spark, data_dir):
    plan = _plan(jobs.backlog_lines(spark, f"{data_dir}/sf0.001"))
    assert len(_scans(plan, "containers")) == 1
    assert "SortAggregate" not in plan


def test_volume_plan_shuffles_its_rows_once(spark, data_dir):
    df = jobs.plan_c(spark, f"{data_dir}/sf0.001")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(df.select("*"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # Above the window of the rows there is no exchange up to the top of the plan.
    above = plan.split("Window [")[0]
    assert "Exchange" not in above, above
