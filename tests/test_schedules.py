"""Container schedule, stock allocation and status history against plain loops."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from orderflow import jobs
from orderflow.operators.status import with_carton_status
from orderflow.operators.assemble import assemble_backlog
from orderflow.plans.allocation import share_units
from orderflow.plans.containers import capacity_schedule
from orderflow.plans.follow_up import PROGRESS
from orderflow.plans.history import status_as_of
from orderflow.sources.tables import BacklogTables

DAY = dt.date(2023, 1, 4)


def test_containers_wait_for_a_week_with_room(spark):
    rng = random.Random(8)
    queues = [("Restart A", "any", 0, 60), ("Restart B", "Vendor B", 4, 4), ("Restart C", "C1", 1, 1),
              ("Restart C", None, 2, 2), ("Restart C", "C0", 0, 0), ("Restart C", "CN", None, None)]
    rows = []
    for path, vendor, setting, _ in queues:
        for i in range(200):
            day = None if i % 50 == 7 else DAY + dt.timedelta(days=int(rng.expovariate(0.02)))
            rows += [(path, vendor, f"c{i}", setting, day)] * rng.randrange(1, 3)
    rows += [("Restart A", "other", name, 0, DAY) for name in (None, "")]
    schema = "restart_path string, vendor string, container_name string, cbm_con_cap int, exp_deliv_date date"
    got = capacity_schedule(spark.createDataFrame(rows, schema)).collect()
    want = {}
    for path, vendor, _, capacity in queues:
        vendor_key = None if path == "Restart A" else vendor
        full: Counter = Counter()
        mine = {name: day for p, v, name, _, day in rows if (p, v) == (path, vendor) and name}
        for name, day in sorted(mine.items(), key=lambda item: (item[1] or dt.date.max, item[0])):
            week = None
            if day and capacity:
                planned = week = day - dt.timedelta(days=day.weekday())
                while full[week] >= capacity:
                    week += dt.timedelta(days=7)
                full[week] += 1
            want[path, vendor_key, name] = (capacity, day, week, week and (week - planned).days // 7)
    assert len(got) == len(want)
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == want


def test_each_unit_is_given_once(spark):
    rng = random.Random(9)
    sides = [[(i, rng.choice(["busy", "busy", "s1", "s2"]), rng.choice([1, 1, 2, 9, 300]),
               rng.randrange(5)) for i in range(first, first + 200)] for first in (0, 1000)]
    frames = [spark.createDataFrame(rows, "line long, sku string, units long, turn int") for rows in sides]
    got = {tuple(r) for r in share_units(*frames).collect()}
    want: Counter = Counter()
    for sku in ("busy", "s1", "s2"):
        offered, wanted = ([line for line, s, units, turn in sorted(rows, key=lambda r: (r[3], r[0]))
                            if s == sku for _ in range(units)] for rows in sides)
        want.update((a, b, sku) for a, b in zip(offered, wanted, strict=False))
    assert got == {(*pair, units) for pair, units in want.items()} and len(got) > 100


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_history_equals_the_status_at_each_delivery(spark, data_dir, folder):
    t = BacklogTables(spark, f"{data_dir}/{folder}")
    history = defaultdict(list)
    for r in status_as_of(t).collect():
        history[r["po_item_wid"]].append(tuple(r)[1:])
    times = sorted(r[0] for r in t.carrier_feed.select("delivered_at").distinct().collect())
    assert len(times) > 1
    for at in times:
        then = t.replacing(carrier_feed=t.carrier_feed.where(F.col("delivered_at") <= F.lit(at)))
        labels = defaultdict(set)
        for line, status in with_carton_status(assemble_backlog(then)).select(
                "po_item_wid", "carton_status").collect():
            labels[line].add(status)
        assert set(labels) == set(history)
        for line, found in labels.items():
            best = min(found, key=lambda s: PROGRESS.index(s) if s else len(PROGRESS))
            valid = [s for s, start, end in history[line] if start <= at and (end is None or at < end)]
            assert valid == [best], (line, at)
    for runs in history.values():
        runs.sort(key=lambda r: r[1])
        assert runs[0][1] == times[0] and runs[-1][2] is None
        assert all(a[2] == b[1] and a[0] != b[0] for a, b in zip(runs, runs[1:], strict=False))


def test_allocation_on_tables(spark, data_dir):
    rows = jobs.cancelled_stock_allocation(spark, f"{data_dir}/sf0.01").collect()
    lines = dict(spark.read.parquet(f"{data_dir}/sf0.01/po_lines.parquet").select(
        "po_item_wid", "quantity").collect())
    for side in ("from_po_item_wid", "to_po_item_wid"):
        used: Counter = Counter()
        for r in rows:
            used[r[side]] += r["units"]
        assert used and all(units <= lines[line] for line, units in used.items())
