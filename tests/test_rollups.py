"""Profiles, rollups and extracts of made-up backlog lines, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import types as T

from frames import DAY, TS, backlog_rows, config, dec, tables
from orderflow.config import BacklogSettings
from orderflow.operators import status
from orderflow.operators.assemble import backlog_lines, backlog_lines_detail
from orderflow.operators.relations import feed_clean
from orderflow.plans import reports
from orderflow.plans.backlog import classified_backlog
from orderflow.plans.delivery import PATH_C, plan_c, weekly_delivery_load

OLD = dt.date(2019, 12, 31)
MADE = {"act_factory_finish_date": TS}              # PO Complete
SAILED = {"actual_departure_date": DAY}             # On Water
STORED = {"actual_arrival_wh_date": DAY}            # At GTZ
DELIVERED = {"so_status": "delivered"}


def backlog(spark, rows):
    return tables(spark).replacing(backlog_config=config(spark)).with_assembled(backlog_rows(spark, rows))


def rows(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


def test_best_volume_and_place(spark):
    lines = [{**STORED, "cbm": dec(0), "est_cbm": dec(9)}, {"actual_arrival_port_date": DAY, "est_cbm": dec(2)},
             {"arrival_port_actual_departure_date": "2022-01-01"}, SAILED, MADE, DELIVERED, {},
             {"factory_status": "Open"}]
    got = classified_backlog(backlog(spark, lines)).orderBy("po_item_wid").select(
        "best_cbm", "carton_status_delivery_sort").collect()
    assert [tuple(r) for r in got] == [
        (0, 0), (2, 1), (None, 2), (None, 3), (None, 4), (None, 5), (None, 6), (None, 5)]


def test_profiles_count_lines_before_and_after_the_report(spark):
    t = backlog(spark, [
        {**MADE, "std_index": "std"}, {**MADE, "std_index": "std", "po_number": "PO-EXCLUDED-1"},
        {**MADE, "std_index": "non_std"}, {**MADE, "mto_dropship": "Dropship"},
        {**MADE, "vendor": "Excluded Vendor"}, {**MADE, "so_status": "cancellation"},
        {**MADE, "so_status": "canceled"}, {**DELIVERED, "std_index": "std"}, {"std_index": "std"},
        {**SAILED, "so_date": OLD}, {**SAILED, "destination_actual_arrival_date": "2021-12-31",
                                     "delivery_pod_wid": 0}])
    assert rows(reports.status_profile(t)) == Counter([
        ("assembled", "PO Complete", 7), ("assembled", "Delivered", 1), ("assembled", None, 1),
        ("assembled", "On Water", 2), ("report", "PO Complete", 2), ("report", None, 1)])
    assert rows(reports.order_type_profile(t)) == Counter([
        ("assembled", "std", 4), ("assembled", "non_std", 1), ("assembled", None, 6),
        ("report", "std", 2), ("report", None, 1)])


def test_rollups_of_open_lines(spark):
    line = {"vendor": "V", "container_name": "C", "so_date": DAY, "total_amount": dec(10), "po_date": DAY}
    t = backlog(spark, [
        {**line, **MADE, "cbm": dec(2)}, {**line, **MADE, "est_cbm": dec(3)}, {**line, **SAILED, "cbm": dec(5)},
        {**line, **DELIVERED}, {**line, **MADE, "vendor": None, "container_name": "", "total_amount": None},
        {**line, **SAILED, "container_name": "c", "po_date": dt.date(2021, 6, 30)},
        {**line, **MADE, "factory_status": "Cancellation"}])
    lines = classified_backlog(t).cache()
    assert rows(reports.open_backlog_by_vendor_status(lines)) == Counter([
        ("V", "PO Complete", 2, 20, 5), ("V", "On Water", 2, 20, 5), (None, "PO Complete", 1, None, None)])
    assert rows(reports.container_open_volume(lines)) == Counter([("C", 3, 10, 5), ("c", 1, None, None)])
    assert rows(reports.backlog_totals_by_po_month(lines)) == Counter([(2022, 6, 6, 50), (2021, 6, 1, 10)])
    lines.unpersist()


def test_deciding_exception_rules(spark):
    line = {**MADE, "total_amount": dec(1), "so_date": DAY, "so_launch_date": DAY}
    t = backlog(spark, [
        {**line, "po_item_wid": 1}, {**line, "po_item_wid": 1}, {**line, "so_date": OLD, "std_index": "miss_soi_wid"},
        {**line, "so_launch_date": OLD, "so_date": dt.date(2022, 5, 2)}, {**line, "so_launch_date": OLD},
        {**line, **DELIVERED, "so_date": OLD}, {**line, "destination_actual_arrival_date": "2022-02-28",
                                                "delivery_pod_wid": 0, "total_amount": None}])
    settings = BacklogSettings(t.backlog_config)
    flagged = status.with_exception_flag(classified_backlog(t), settings, rule_column="exception_rule")
    assert rows(reports.exception_reasons(flagged)) == Counter([
        (9, "OK", 2, 2, 1), (5, "Exception", 1, 1, 1), (6, "Exception", 2, 2, 2), (1, "OK", 1, 1, 1),
        (10, "Exception", 1, None, 1)])
    # The line of 2019 is open by its launch date.
    assert rows(reports.exception_ageing(flagged, dt.date(2022, 6, 1))) == Counter([
        (5, "over 365", 1, 1, OLD), (6, "0-30", 2, 2, dt.date(2022, 5, 2)), (10, "0-30", 1, None, DAY)])


def test_priority_follows_progress(spark):
    line = {**MADE, "vendor": "V", "std_index": "std", "so_status": "processing", "mto_dropship": "MTO",
            "so_date": DAY}
    departed = "arrival_port_actual_departure_date"
    lines = [  # expected priority, or None for a line that is left out
        (line, 7), ({**line, "flexport_container_number": "F"}, 4), ({**line, departed: "2022-01-02"}, 6),
        ({**line, departed: "2022-01-01"}, 5), ({**line, "actual_arrival_wh_date": DAY}, 3),
        ({**line, "destination_actual_arrival_date": "TBD"}, 1),
        ({**line, "destination_actual_arrival_date": "TBD"}, 1), (line, 7),
        ({**line, "vendor": None}, None), ({**line, "vendor": "Excluded Vendor"}, None),
        ({**line, "so_status": None}, None), ({**line, "so_status": "canceled"}, None),
        ({**line, "mto_dropship": "mto"}, None), ({**line, "std_index": None}, None),
        ({**line, "factory_status": "Cancellation"}, None)]
    t = backlog(spark, [{**r, "est_cbm": dec(i)} for i, (r, _) in enumerate(lines)])
    got = {int(r["best_cbm"]): r["priority"] for r in reports.priority_extract(t).collect()}
    assert got == {i: priority for i, (_, priority) in enumerate(lines) if priority}


def test_volume_plan_restarts_for_each_vendor(spark):
    extra = T.StructType([T.StructField("carton_status", T.StringType()), T.StructField("restart_path", T.StringType()),
                          T.StructField("carton_status_delivery_sort", T.IntegerType()),
                          T.StructField("unshipped", T.DecimalType(28, 4))])
    planned = backlog_rows(spark, [
        {"restart_path": PATH_C, "vendor": vendor, "carton_status": label, "so_date": DAY,
         "carton_status_delivery_sort": place, "unshipped": dec(volume)}
        for vendor, label, place, volume in [("Vendor C1", "PO Created", 5, 30), ("Vendor C1", "PO Complete", 4, 300),
                                             ("Vendor C2", "PO Complete", 4, 300)]], extra)
    got = plan_c(planned, BacklogSettings(config(spark)), as_of=dt.date(2022, 11, 1)).orderBy("po_item_wid")
    first, c1, c2 = dt.date(2022, 12, 1), dt.date(2023, 3, 23), dt.date(2023, 3, 16)
    assert [tuple(r) for r in got.select("con_rank", "restart_date", "cbm_con_cap", "con_cnt", "restart_logic",
                                         "deliv_date_proto").collect()] == [
        (330, first, 5, 6, 14, c1), (300, first, 5, 6, 14, c1), (300, first, 20, 6, 7, c2)]


def test_weekly_load_starts_on_monday(spark):
    plan = spark.createDataFrame(
        [("Restart A", dt.date(2023, 1, day) if day else None, dec(1), name)
         for day, name in [(8, "C"), (9, "C"), (15, "C"), (15, None), (None, "D")]],
        "restart_path string, exp_deliv_date date, unshipped decimal(28,4), container_name string")
    assert rows(weekly_delivery_load(plan)) == Counter([
        ("Restart A", dt.date(2023, 1, 2), 1, 1, 1), ("Restart A", dt.date(2023, 1, 9), 3, 3, 1),
        ("Restart A", None, 1, 1, 1)])


def test_each_delivery_row_repeats_its_line(spark):
    t = tables(spark, purchase_orders=[{"purchase_order_wid": 1, "order_wid": 5, "po_created_date_wid": 20220101}],
               sales_orders=[{"order_wid": 5}],
               po_lines=[{"po_item_wid": i, "purchase_order_wid": 1, "po_line_number": i} for i in (1, 2)],
               deliveries=[{"po_item_wid": 1, "order_wid": 5, "domestic_shipment_wid": i, "quantity": i,
                            "delivery_pod_wid": day} for i, day in [(7, 20220301), (8, None)]])
    got = backlog_lines_detail(t).select("po_item_wid", "domestic_shipment_wid", "domestic_shipment_qty",
                                         "delivery_pod_wid")
    assert rows(got) == Counter([(1, 7, 7, 20220301), (1, 8, 8, None), (2, None, None, None)])


def test_repeated_orders_keep_their_own_erp_lines(spark):
    orders = [("a", 8), ("b", 9), ("b", 9), ("c", None), ("d", None)]
    t = tables(spark, purchase_orders=[{"purchase_order_wid": 1, "po_number": name, "erp_po_id": erp,
                                        "po_created_date_wid": 20220101} for name, erp in orders],
               po_lines=[{"po_item_wid": 1, "purchase_order_wid": 1, "po_line_number": 1}],
               erp_transactions=[{"transaction_id": i, "transaction_type": "Purchase Order"} for i in (8, 9)],
               erp_lines=[{"transaction_id": i, "transaction_line_id": 1, "est_cbm": dec(i)} for i in (8, 9)])
    assert rows(backlog_lines_detail(t).select("po_number", "est_cbm")) == rows(
        backlog_lines(t).select("po_number", "est_cbm")) == Counter(
            (name, dec(erp)) for name, erp in orders)


def test_blank_feed_text_is_missing(spark):
    feed = tables(spark, carrier_feed=[{"container_number": "C", "delivered_at": TS, "feed_file": "f",
                                        "destination_actual_arrival_date": value} for value in ("", "TBD", None)])
    got = feed_clean(feed.carrier_feed).select("container_number", "destination_actual_arrival_date")
    assert rows(got) == Counter({("C", None): 2, ("C", "TBD"): 1})
