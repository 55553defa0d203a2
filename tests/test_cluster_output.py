"""Jobs publish where all executors of a cluster can read, if no output folder is named."""

from __future__ import annotations

import tempfile
from glob import glob
from types import SimpleNamespace

import pytest

from frames import TS, tables
from orderflow import jobs, session
from orderflow.sources.tables import TABLE_SCHEMAS

# Where each job's commit log lies in its output folder.
LOGS = {
    "feed_load": "carrier_feed_current/_commits",
    "carrier_date_history": "carrier_date_history/*/_commits",
    "backlog_update": "backlog/_commits",
    "daily_refresh": "_commits",
    "restart_plan": "restart_plan/_commits",
    "backlog_detail_report": "backlog_detail_report/_commits",
    "exceptions_report": "exceptions_report/_commits",
    "snapshot_publish": "backlog_snapshot/_commits",
}


@pytest.fixture(scope="module")
def folder(spark):
    """Tables with one order line and one delivery of the carrier feed."""
    path = tempfile.mkdtemp(prefix="orderflow-test-tables-")
    t = tables(
        spark,
        purchase_orders=[{"purchase_order_wid": 1, "po_created_date_wid": 20220101}],
        po_lines=[{"purchase_order_wid": 1, "po_item_wid": 1, "container_name": "one",
                   "created_at_wid": 20220101}],
        carrier_feed=[{"container_number": "one", "delivered_at": TS,
                       "arrival_port_actual_arrival_date": "2022-05-01"}])
    for name in TABLE_SCHEMAS:
        getattr(t, name).write.parquet(f"{path}/{name}.parquet")
    return path


@pytest.mark.parametrize("master, local", [
    ("local", True), ("local[4]", True), ("local-cluster[3,2,1024]", False), ("yarn", False)])
def test_only_one_process_counts_as_local(master, local):
    found = session._is_local(SimpleNamespace(sparkContext=SimpleNamespace(master=master)))
    assert found is local


@pytest.mark.parametrize("job", LOGS)
def test_job_publishes_in_the_warehouse_of_a_cluster(spark, folder, monkeypatch, job):
    monkeypatch.setattr(session, "_is_local", lambda spark: False)
    warehouse = spark.conf.get("spark.sql.warehouse.dir").removeprefix("file:")
    before = set(glob(f"{warehouse}/*"))
    getattr(jobs, job)(spark, folder).collect()
    output, = set(glob(f"{warehouse}/*")) - before
    assert len(glob(f"{output}/{LOGS[job]}")) == 1
