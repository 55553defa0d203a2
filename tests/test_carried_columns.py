"""Optional columns of the assembled backlog and of the delivery plan, on made-up rows."""

from __future__ import annotations

from frames import tables
from orderflow import jobs
from orderflow.operators.assemble import BACKLOG_COLUMNS, DESCRIPTIVE_COLUMNS, backlog_lines
from orderflow.plans.delivery import PLAN_COLUMNS


def test_backlog_describes_order_customer_and_product(spark):
    order = {"purchase_order_wid": 1, "po_created_date_wid": 20220101}
    t = tables(
        spark, purchase_orders=[{**order, "order_wid": 5}, {**order, "purchase_order_wid": 2}],
        sales_orders=[{"order_wid": 5, "order_type": "Retail", "multifactory": True,
                       "shipping_first_name": " Ada", "shipping_last_name": "Example"}],
        sales_order_items=[{"sales_order_item_wid": 9, "external_item_id": 77,
                            "product_name": "Sofa"}],
        po_lines=[{"po_item_wid": 1, "purchase_order_wid": 1, "sales_order_item_wid": 9,
                   "piece_description": "left arm"},
                  {"po_item_wid": 2, "purchase_order_wid": 2}])
    full = backlog_lines(t, descriptive=True)
    assert full.columns == BACKLOG_COLUMNS + DESCRIPTIVE_COLUMNS
    assert [tuple(r) for r in full.orderBy("po_item_wid").select(*DESCRIPTIVE_COLUMNS).collect()] == [
        ("Retail", True, " Ada", "Example", 77, "Sofa", "left arm"), (None,) * 7]
    assert backlog_lines(t).columns == BACKLOG_COLUMNS


def test_plan_carries_backlog_columns(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    plain = jobs.restart_plan(spark, folder, output_dir=f"{scratch}/plain")
    # so_date is also read by the plan itself, vendor is one of its own columns.
    wide = jobs.restart_plan(spark, folder, output_dir=f"{scratch}/wide",
                             carry=["po_number", "sku", "so_date", "vendor", "product_name"])
    assert wide.columns == [*PLAN_COLUMNS, "po_number", "sku", "so_date", "product_name"]
    assert plain.columns == PLAN_COLUMNS
    assert plain.count() == wide.count() > 0
    assert plain.exceptAll(wide.select(*PLAN_COLUMNS)).isEmpty()
    assert wide.where("po_number is null or so_date is null").isEmpty()
