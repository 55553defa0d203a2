"""Building blocks and data checks on made-up rows, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

from frames import TS, dec, tables
from orderflow.operators import checks, relations
from orderflow.plans.follow_up import cancelled_order_stock

EARLIER = TS - dt.timedelta(days=1)


def rows(df) -> set[tuple]:
    got = [tuple(r) for r in df.collect()]
    assert len(got) == len(set(got))
    return set(got)


def test_order_type_index(spark):
    numbers = {1: None, 2: "9x", 3: "H7", 4: "h7", 5: "17", 6: "27", 7: "", 8: "17", 9: "17", 10: " 9"}
    lines = [{"purchase_order_wid": wid, "created_at_wid": 20200101} for wid in numbers if wid < 8 or wid > 9]
    lines += [{"purchase_order_wid": 5, "created_at_wid": 20200101, "sales_order_item_wid": 3},
              {"purchase_order_wid": 8, "created_at_wid": 20191231},       # too old
              {"purchase_order_wid": 8, "created_at_wid": 0},
              {"purchase_order_wid": 9, "created_at_wid": 20220101, "sales_order_item_wid": 4}]
    t = tables(spark, po_lines=lines, purchase_orders=[
        {"purchase_order_wid": wid, "store_order_id": number} for wid, number in numbers.items()])
    assert rows(relations.order_type_index(t.purchase_orders, t.po_lines)) == {
        (1, "non_std"), (2, "non_std"), (3, "non_std"), (4, "h"), (5, "miss_soi_wid"), (6, "2"), (7, ""),
        (8, "std"), (9, "std"), (10, " ")}


def test_shipped_against_ordered_units(spark):
    shipped = [(1, 4, "1.5"), (1, 4, "1.5"), (2, 5, "2"), (2, None, None), (3, None, None), (5, 1, "7"),
               (None, 9, "9"), (6, 2, None)]
    t = tables(spark, po_lines=[{"po_item_wid": i, "quantity": n, "container_name": name} for i, n, name in [
        (1, 4, "C"), (2, 5, "C"), (3, 6, "C"), (4, 7, "C"), (6, None, "C"), (7, 1, ""), (8, 1, None)]],
        container_details=[{"po_item_wid": i, "quantity": n, "unit_cbm": dec(v)} for i, n, v in shipped])
    both = t.po_lines, t.container_details
    assert rows(relations.unit_mismatch(*both)) == {(1, 4, 8, 4)}  # copies count each time
    assert rows(relations.reconciled_volume(*both)) == {(2, dec(2)), (3, None), (5, dec(7)), (6, None)}
    assert rows(checks.shipped_without_po(*both)) == {(5, 1, 1, dec(7))}
    assert rows(checks.never_shipped_lines(*both)) == {(4, None, "C", 7)}


def test_latest_deliveries(spark):
    t = tables(spark, sales_orders=[{"order_wid": i} for i in (1, 2, 3, 4)], deliveries=[
        {"order_wid": order, "domestic_shipment_details_wid": i, "domestic_shipment_id": 10 * i,
         "shipment_status": f"s{i}", "delivery_pod_wid": day}
        for i, (order, day) in enumerate([(1, 20220101), (1, 20220301), (1, 20220201), (2, 20220101),
                                          (2, 0), (3, None), (9, 20220101)])])
    latest = relations.latest_delivery(t.sales_orders, t.deliveries)
    assert rows(latest.select("order_wid", "domestic_shipment_id", "delivery_pod_wid", "pod_date")) == {
        (1, 10, 20220301, dt.date(2022, 3, 1)), (2, 40, 0, None), (3, 50, None, None),
        (4, None, None, None)}
    dated = relations.latest_dated_delivery(t.sales_orders, t.deliveries)
    assert rows(dated.select("order_wid", "domestic_shipment_id", "pod_date")) == {
        (1, 10, dt.date(2022, 3, 1)), (2, 30, dt.date(2022, 1, 1)), (3, None, None), (4, None, None)}
    assert {r["order_wid"]: r["n_undated"] or 0 for r in dated.collect()} == {1: 0, 2: 1, 3: 1, 4: 0}


def test_order_number_and_age(spark):
    t = tables(
        spark, sales_orders=[{"order_wid": 1, "store_order_id": "S1", "created_at_wid_ct": 20230110},
                             {"order_wid": 2, "store_order_id": ""}, {"order_wid": 3}],
        purchase_orders=[{"purchase_order_wid": 10 + i, "order_wid": i, "store_order_id": f"P{i}"}
                         for i in (1, 2, 3, 4)] + [{"purchase_order_wid": 15, "store_order_id": "P5"}],
        sales_order_items=[{"sales_order_item_wid": 7, "bndl_fabric_selected_wid": 20230118},
                           {"sales_order_item_wid": 8, "bndl_fabric_selected_wid": 0}],
        po_lines=[{"po_item_wid": 1, "purchase_order_wid": 11, "sales_order_item_wid": 7},
                  {"po_item_wid": 2, "purchase_order_wid": 11, "sales_order_item_wid": 8},
                  {"po_item_wid": 3, "purchase_order_wid": 99}])
    assert rows(relations.sales_order_number_fallback(t.purchase_orders, t.sales_orders)) == {
        (11, "P1", "S1"), (12, "P2", ""), (13, "P3", "P3"), (14, "P4", "P4"), (15, "P5", "P5")}
    ages = relations.order_ageing(t.po_lines, t.purchase_orders, t.sales_orders, t.sales_order_items,
                                  dt.date(2023, 1, 20))
    assert rows(ages.select("po_item_wid", "so_date_diff", "so_launch_date_diff")) == {
        (1, 10, 2), (2, 10, 10), (3, None, None)}


def test_names_and_records_that_do_not_match(spark):
    t = tables(
        spark, containers=[{"container_name": name, "container_wid": i, "actual_departure_wid": day}
                           for i, (name, day) in enumerate([("A", 20220101), ("A", 0), ("a", 20221301)])],
        merch_hierarchy=[{"clean_sku": s, "mto_dropship": v} for s, v in [
            ("X", "MTO"), ("X", None), ("Y", "MTO"), ("Z", "MTO"), ("Z", "Stock")]],
        erp_transactions=[{"transaction_id": 1}],
        erp_lines=[{"transaction_id": i, "transaction_line_id": n} for i, n in [(1, 1), (2, 1), (2, 1), (2, 0)]],
        carrier_feed=[{"container_number": name, "delivered_at": at, "destination_actual_arrival_date": day}
                      for name, at, day in [("A", TS, "TBD"), ("A", TS, "TBD"), ("b", TS, "2022-02-30"),
                                            ("B", EARLIER, "old"), ("d", TS, ""), ("d", TS, "2022-02-03")]],
        po_lines=[{"container_name": name} for name in ("A", "B", "B", "", None, "d ")])
    assert rows(checks.container_name_fanout(t.containers)) == {("A", 2, 0, 1)}
    assert rows(relations.container_dates(t.containers).select("container_wid", "actual_departure_date")) == {
        (0, dt.date(2022, 1, 1)), (1, None), (2, None)}
    assert rows(checks.sku_hierarchy_conflicts(t.merch_hierarchy)) == {("X", 2, 1, True), ("Z", 2, 2, False)}
    assert rows(checks.erp_lines_without_header(t.erp_lines, t.erp_transactions)) == {(2, 3, 2)}
    assert rows(checks.containers_missing_from_feed(t.po_lines, t.carrier_feed)) == {("B", 2), ("d ", 1)}
    column = "destination_actual_arrival_date"
    assert rows(checks.feed_date_errors(t.carrier_feed)) == {("A", column, "TBD", 2), ("b", column, "2022-02-30", 1)}


def test_stock_of_cancelled_orders(spark):
    orders = [(1, "canceled", "Open"), (2, "cancellation", "Cancellation"), (3, "Canceled", "Open"),
              (4, "cancellation", None)]
    t = tables(
        spark, sales_orders=[{"order_wid": i, "status": status} for i, status, _ in orders],
        purchase_orders=[{"purchase_order_wid": i, "order_wid": i, "factory_status": made,
                          "po_created_date_wid": 20220101} for i, _, made in orders],
        sales_order_items=[{"sales_order_item_wid": 1, "sku": "X"}],
        po_lines=[{"po_item_wid": i, "purchase_order_wid": i, "sales_order_item_wid": 1, "quantity": 2,
                   "total_amount": dec(5), "container_name": "C" if i == 1 else None} for i in (1, 2, 3, 4)],
        # Two records of one name: the line counts once, with the status nearer to the customer.
        containers=[{"container_name": "C", "container_wid": 1, "actual_departure_wid": 20220201},
                    {"container_name": "C", "container_wid": 2, "actual_departure_wid": 20220201,
                     "actual_arrival_port_wid": 20220301}])
    assert rows(cancelled_order_stock(t)) == {("X", "At Arrival Port", 1, 2, dec(5)),
                                              ("X", None, 1, 2, dec(5))}  # nothing known of line 4
