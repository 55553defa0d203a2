"""Follow-up tables, the snapshot and the daily run, on made-up rows and small tables."""

from __future__ import annotations

import datetime as dt

import pytest

from frames import TS, tables
from orderflow import jobs
from orderflow.plans.follow_up import remaining_lead_time_check, status_movement
from orderflow.streaming.date_history import update_date_history

LATER = TS + dt.timedelta(days=1)
LINE = {"purchase_order_wid": 1, "po_line_number": 1}
ORDER = {"purchase_order_wid": 1, "po_number": "P1", "erp_po_id": 7, "factory_status": "Open",
         "po_created_date_wid": 20220101}


def test_status_movement(spark):
    port = {"arrival_port_actual_arrival_date": "2022-05-01"}
    gone = {"departure_port_actual_departure_date": "2022-04-01"}
    t = tables(
        spark, purchase_orders=[ORDER],
        po_lines=[{**LINE, "po_item_wid": i, "container_name": name}
                  for i, name in enumerate(["same", "ahead", "back", "lost", None, "ahead"])] * 2,
        carrier_feed=[{"container_number": name, "delivered_at": at, **facts} for name, at, facts in [
            ("same", TS, gone), ("same", LATER, gone), ("ahead", TS, gone), ("ahead", LATER, port),
            ("ahead", LATER, gone), ("back", TS, port), ("back", LATER, gone), ("lost", TS, port),
            ("lost", TS - dt.timedelta(days=1), gone), ("same", TS, gone)]])
    got = sorted(tuple(r) for r in status_movement(t).collect())
    assert got == [
        (1, "P1", 1, "ahead", "On Water", "At Arrival Port", "forward"),
        (2, "P1", 1, "back", "At Arrival Port", "On Water", "back"),
        (3, "P1", 1, "lost", "At Arrival Port", "PO Created", "back"),
        (5, "P1", 1, "ahead", "On Water", "At Arrival Port", "forward")]
    assert status_movement(tables(spark)).count() == 0


def test_remaining_lead_time_counts_each_line_once(spark):
    t = tables(
        spark, purchase_orders=[ORDER],
        po_lines=[{**LINE, "po_item_wid": i, "container_name": "C"} for i in (1, 2, 3, 4)] * 2,
        containers=[{"container_name": "C", "actual_arrival_wh_wid": day} for day in (20220501, 20220510)],
        deliveries=[{"po_item_wid": i, "delivery_pod_wid": day} for i, day in [
            (1, 20220520), (1, 20220515), (2, 20220630), (3, 20220509), (4, 0)]])
    got = {r[0]: tuple(r[1:]) for r in remaining_lead_time_check(t).collect()}
    assert got["At GTZ"] == (35, 2, 30.5, 10, 51, 1, 1)
    assert got["PO Complete"] == (84, 0, None, None, None, 0, 0)
    assert len(got) == 5
    assert remaining_lead_time_check(tables(spark)).count() == 5


def test_date_history_survives_a_restart_and_late_files(spark, scratch):
    def deliver(name, at, value):
        t = tables(spark, carrier_feed=[{"container_number": "C", "delivered_at": at,
                                         "destination_actual_arrival_date": value}] * 2)
        t.carrier_feed.coalesce(1).write.parquet(f"{scratch}/feed/{name}.parquet")

    def history():
        rows = update_date_history(spark, f"{scratch}/feed/*.parquet", f"{scratch}/history")
        return {r["value"]: (r["first_delivered_at"], r["last_delivered_at"]) for r in rows.collect()}

    deliver("a", LATER, "TBD")
    assert history() == {"TBD": (LATER, LATER)}
    deliver("b", TS, "TBD")
    deliver("c", TS, "")
    deliver("d", TS, "2022-05-01")
    assert history() == history() == {"TBD": (TS, LATER), "2022-05-01": (TS, TS)}


def test_daily_run_writes_what_each_job_writes_alone(spark, data_dir, scratch):
    folder = f"{data_dir}/odd"
    got = {r.output: (r.n_rows, r.amount) for r in jobs.daily_refresh(
        spark, folder, output_dir=scratch).collect()}
    for name in ("feed_load", "backlog_detail_report", "exceptions_report", "restart_plan"):
        alone = getattr(jobs, name)(spark, folder, output_dir=f"{scratch}/alone")
        amount = alone.selectExpr("sum(total_amount)").first()[0] if "total_amount" in alone.columns else None
        assert got[name] == (alone.count(), amount), name
    assert got["snapshot_publish"] == got["backlog_detail_report"]
