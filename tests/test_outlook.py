"""Container priority and delivery forecast against plain loops."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict
from decimal import Decimal

import pytest

from frames import tables
from orderflow import jobs
from orderflow.config import DEFAULT_RULES
from orderflow.plans.containers import container_priority
from orderflow.plans.follow_up import MILESTONES, PROGRESS, delivery_dates, milestone_dates
from orderflow.plans.forecast import delivery_forecast
from orderflow.sources.tables import BacklogTables


def _open_lines(spark, folder):
    """Label of the furthest status of every line with an open row."""
    labels, is_open = defaultdict(set), set()
    for r in jobs.open_closed_flag(spark, folder).collect():
        labels[r.po_item_wid].add(r.carton_status)
        if r.open_closed_orders == "open_order":
            is_open.add(r.po_item_wid)
    return {line: min(labels[line], key=lambda s: PROGRESS.index(s) if s else len(PROGRESS))
            for line in is_open}


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_containers_that_complete_orders_come_first(spark, data_dir, name):
    folder = f"{data_dir}/{name}"
    t = BacklogTables(spark, folder)
    order_of = dict(t.purchase_orders.select("purchase_order_wid", "order_wid").collect())
    status_of = dict(t.sales_orders.select("order_wid", "status").collect())
    lines = {r.po_item_wid: r for r in t.po_lines.collect()}
    orders, held, amount = defaultdict(set), defaultdict(set), defaultdict(set)
    for line, label in _open_lines(spark, folder).items():
        row = lines[line]
        order = order_of[row.purchase_order_wid]
        if label != "At GTZ" and status_of.get(order) not in (None, "cancellation", "canceled"):
            orders[order].add(row.container_name or None)
            held[row.container_name or None].add(order)
            amount[row.container_name or None].add((line, row.total_amount))
    want = [(sum(orders[o] == {c} for o in held[c]), len(held[c]), sum(a for _, a in amount[c]), c,
             len(amount[c])) for c in held if c]
    want.sort(key=lambda w: (-w[0], -w[1], -w[2], w[3]))
    got = sorted(jobs.container_priority(spark, folder).collect(), key=lambda r: r.priority)
    assert [r.priority for r in got] == list(range(1, len(want) + 1)) and want
    assert [(r.completed_orders, r.waiting_orders, r.waiting_amount, r.container_name, r.waiting_lines)
            for r in got] == want


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_forecast_equals_a_look_at_every_comparable_line(spark, data_dir, name):
    folder, today = f"{data_dir}/{name}", DEFAULT_RULES.as_of
    t = BacklogTables(spark, folder)
    dates = {r.po_item_wid: r for r in milestone_dates(
        t, t.po_lines.join(delivery_dates(t), "po_item_wid", "left"), DEFAULT_RULES).collect()}
    history = {label: sorted((r.delivered - r[column]).days for r in dates.values()
                             if r.delivered and r[column] and r.delivered >= r[column])
               for label, column in MILESTONES.items()}
    want = {}
    for line, label in _open_lines(spark, folder).items():
        if dates[line].delivered:
            continue
        since = dates[line][MILESTONES[label]] if label in MILESTONES else None
        longer = [d for d in history[label] if d >= (today - since).days] if since else []
        likely, late = [since + dt.timedelta(days=longer[math.ceil(len(longer) * tenths / 10) - 1])
                        if longer else None for tenths in (5, 9)]
        want[line] = (label, since, len(longer), likely, late)
    got = jobs.delivery_forecast(spark, folder).collect()
    assert {r[0]: tuple(r)[1:] for r in got} == want and len(got) == len(want) > 0
    assert any(w[2] for w in want.values())


def test_forecast_and_priority_of_made_up_lines(spark):
    order = {"po_created_date_wid": 20221201, "factory_status": "Open", "status": "Open"}
    t = tables(
        spark, purchase_orders=[{**order, "purchase_order_wid": i, "po_number": f"P{i}", "order_wid": i}
                                for i in (1, 2)],
        sales_orders=[{"order_wid": i, "status": "processing"} for i in (1, 2)],
        po_lines=[{"po_item_wid": i, "purchase_order_wid": po, "po_line_number": i, "container_name": c,
                   "total_amount": Decimal(i)}
                  for i, po, c in [(1, 1, "A"), (2, 1, "B"), (3, 2, "B"), (4, 2, "B"), (5, 1, "")]],
        deliveries=[{"po_item_wid": 4, "delivery_pod_wid": 20230201}])
    first = container_priority(t).orderBy("priority").first()
    assert (first.container_name, first.completed_orders, first.waiting_orders) == ("B", 1, 2)
    got = {r.po_item_wid: r for r in delivery_forecast(t).collect()}
    assert set(got) == {1, 2, 3, 5}
    assert (got[1].since, got[1].comparable_lines, got[1].likely_date, got[1].late_date) == (
        dt.date(2022, 12, 1), 1, dt.date(2023, 2, 1), dt.date(2023, 2, 1))
    for job in (container_priority, delivery_forecast):
        assert job(tables(spark)).count() == 0
