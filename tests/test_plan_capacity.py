"""Capacity breaches of the delivery plan: hand-built plan rows and the plan of real tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

from compare import diff, duckdb_for
from orderflow import jobs
from orderflow.oracle import job_sql
from orderflow.plans.delivery import PATH_A, PATH_B, PATH_C, plan_capacity_breaches

PLAN_FIELDS = T.StructType([
    T.StructField("restart_path", T.StringType()),
    T.StructField("vendor", T.StringType()),
    T.StructField("container_name", T.StringType()),
    T.StructField("cbm_con_cap", T.IntegerType()),
    T.StructField("exp_deliv_date", T.DateType()),
    T.StructField("carton_status", T.StringType()),
    T.StructField("con_cnt", T.IntegerType()),
])

MONDAY = dt.date(2023, 3, 6)


def _plan(spark, rows):
    return spark.createDataFrame([(*r, "On Water", 0)[:7] if len(r) == 5 else r for r in rows],
                                 PLAN_FIELDS)


def _result(df):
    return sorted(
        (r.restart_path, r.vendor, r.delivery_week, r.lines, r.containers, r.weekly_capacity,
         r.excess)
        for r in df.collect())


def test_breaches_per_path_and_vendor(spark):
    sunday = MONDAY + dt.timedelta(days=6)
    rows = []
    # Path A: 61 distinct containers in one week (one over 60), over two vendors, and one
    # repeated container name that must count once.
    rows += [(PATH_A, "V1" if i % 2 else "V2", f"A{i}", None, MONDAY) for i in range(61)]
    rows += [(PATH_A, "V1", "A0", None, sunday)]
    # Path A next week: exactly 60 containers, not a breach.
    rows += [(PATH_A, "V1", f"B{i}", None, MONDAY + dt.timedelta(days=7)) for i in range(60)]
    # Path B vendor with capacity 2: three containers, a NULL name and a line without a date.
    rows += [(PATH_B, "VB", c, 2, MONDAY) for c in ("C1", "C2", "C3")]
    rows += [(PATH_B, "VB", None, 2, MONDAY), (PATH_B, "VB", "C9", 2, None)]
    # Path C: one vendor within capacity, one without a capacity setting.
    rows += [(PATH_C, "VC", c, 3, MONDAY) for c in ("D1", "D2", "D3")]
    rows += [(PATH_C, "VX", c, None, MONDAY) for c in ("E1", "E2", "E3", "E4")]

    got = _result(plan_capacity_breaches(_plan(spark, rows)))
    assert got == [
        (PATH_A, None, MONDAY, 62, 61, 60, 1),
        (PATH_B, "VB", MONDAY, 4, 3, 2, 1),
    ]


def test_unshipped_lines_count_by_planned_container(spark):
    rows = [(PATH_C, "VC", name, 2, MONDAY, "PO Created", n)
            for name, n in ((None, 1), ("", 2), (None, 2), ("X1", 3))]
    rows += [(PATH_B, "VB", name, 1, MONDAY, "On Water", 5) for name in ("C1", "", " ", None)]
    assert _result(plan_capacity_breaches(_plan(spark, rows))) == [
        (PATH_C, "VC", MONDAY, 4, 3, 2, 1)]


def test_empty_plan_has_no_breaches(spark):
    assert plan_capacity_breaches(_plan(spark, [])).count() == 0


def test_breaches_of_the_plan_equal_sql(spark, data_dir):
    # The larger table set is the one whose plan crowds some weeks past capacity.
    folder = f"{data_dir}/sf0.1"
    result = jobs.plan_capacity_breaches(spark, folder)
    assert result.count() > 0
    problem = diff(result, duckdb_for(folder), job_sql("plan_capacity_breaches"))
    assert problem is None, problem
