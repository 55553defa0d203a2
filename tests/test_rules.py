"""Status, flag, path and plan rules on made-up rows, with results worked out by hand.

Most rows match several rules, so a rule out of its place changes a result.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import types as T

from frames import DAY, TS, backlog_rows, config, dec
from orderflow.config import BacklogSettings
from orderflow.operators import status
from orderflow.plans.delivery import PATH_A, PATH_B, plan_a, plan_b

TEXT = "2022-06-01"
D, PD = "destination_actual_arrival_date", "arrival_port_actual_departure_date"
PA, OD = "arrival_port_actual_arrival_date", "departure_port_actual_departure_date"
W, P, X = "actual_arrival_wh_date", "actual_arrival_port_date", "actual_departure_date"
FINISH, CONFIRMED = "act_factory_finish_date", "confirmation_date"
VALUES = {**dict.fromkeys((D, PD, PA, OD), TEXT), **dict.fromkeys((W, P, X), DAY),
          FINISH: TS, CONFIRMED: TS, "flexport_container_number": "C1"}
C = "flexport_container_number"

# Facts that are set, other columns, and the status under the three rule sets.
STATUS = [
    ([D, W, PD, PA], {"so_status": "delivered"}, "Delivered", "Delivered", "Delivered"),
    ([D, W], {"delivery_pod_wid": 20220601}, "Delivered", "Delivered",
     "Issue: Delivery POD Date but SO_Status not 'delivered'"),
    ([D, W, C, PD, PA, P], {"so_status": "Delivered"}, "At GTZ", "At GTZ", "At GTZ"),
    ([W, C, PD, PA, P], {}, "At GTZ", "At GTZ",
     "Issue: Netsuite WH Arrival Date but NO Flexport Arrival Date"),
    ([W, PD, PA, P], {}, "At GTZ", "At GTZ", "At GTZ - Non-Flexport Container"),
    ([PD, PA, P], {"delivery_pod_wid": 0}, *["At Drayage Partner"] * 3),
    ([D, PD, PA, P], {"delivery_pod_wid": 0}, "At Drayage Partner", "At Drayage Partner",
     "Issue: Netsuite "),
    ([PA, P, X, FINISH], {}, *["At Arrival Port"] * 3),
    ([D, W, PD, PA, P, FINISH], {"delivery_pod_wid": 0}, "At Arrival Port", "At Arrival Port 2",
     "At Arrival Port 2"),
    ([P, OD, FINISH], {}, "At Arrival Port", "At Arrival Port 2", "At Arrival Port 2"),
    ([OD, FINISH], {}, *["On Water"] * 3),
    ([X, FINISH], {}, *["On Water"] * 3),
    ([FINISH, CONFIRMED], {"factory_status": "Open"}, *["PO Complete"] * 3),
    ([OD, PA, PD, D, W, FINISH], {"delivery_pod_wid": 0}, *["PO Complete"] * 3),
    ([CONFIRMED], {"factory_status": "Open"}, *["PO Confirmed"] * 3),
    ([CONFIRMED], {"factory_status": "Cancellation"}, *["PO Confirmed"] * 3),
    ([CONFIRMED], {"factory_status": "Closed"}, None, None, None),
    ([CONFIRMED], {}, None, None, None),
    ([], {"factory_status": "Open"}, *["PO Created"] * 3),
    ([], {"factory_status": "Cancellation"}, None, None, None),
    ([], {"factory_status": "Closed"}, None, None, None),
    ([], {}, None, None, None),
]


def _column(df, name: str) -> list:
    return [r[name] for r in df.orderBy("po_item_wid").select(name).collect()]


@pytest.mark.parametrize(("place", "ruleset"), list(enumerate(
    [status.CANONICAL, status.PO_LINE, status.EXCEPTIONS])))
def test_carton_status(spark, place, ruleset):
    rows = backlog_rows(spark, [{**{c: VALUES[c] for c in facts}, **more}
                                for facts, more, *_ in STATUS])
    assert _column(status.with_carton_status(rows, ruleset), "carton_status") == [
        expected[place] for _, _, *expected in STATUS]


EXTRA = T.StructType([T.StructField("carton_status", T.StringType())])
OLD, NEW = dt.date(2019, 12, 31), dt.date(2022, 5, 1)
EARLY_LAUNCH, LAUNCH = dt.date(2020, 12, 31), dt.date(2021, 1, 1)


def _flag_rows(spark, rows):
    return backlog_rows(spark, [{"carton_status": "On Water", **r} for r, *_ in rows], EXTRA)


def test_open_and_closed_lines(spark):
    rows = [
        ({"carton_status": "Delivered", "so_date": NEW}, "closed_order"),
        ({"factory_status": "Cancellation", "so_date": NEW}, "closed_order"),
        ({"container_name": "XCON0000001", "so_date": NEW}, "closed_order"),
        ({"po_number": "PO-EXCLUDED-2", "so_date": NEW}, "closed_order"),
        ({"so_date": dt.date(2020, 1, 1), D: "2021-06-01"}, "open_order"),
        ({"so_date": OLD, "so_launch_date": LAUNCH, D: "2021-06-01"}, "open_order"),
        ({"so_date": OLD, "so_launch_date": EARLY_LAUNCH, D: "2021-12-31"}, "closed_order"),
        ({"so_date": OLD, "so_launch_date": EARLY_LAUNCH, D: "2022-01-01"}, "open_order"),
        ({D: "2021-12-31"}, "closed_order"),
        ({D: "31/12/2021"}, "open_order"),
        ({"carton_status": None}, "open_order"),
    ]
    got = status.with_open_closed(_flag_rows(spark, rows), BacklogSettings(config(spark)))
    assert _column(got, "open_closed_orders") == [want for _, want in rows]


@pytest.mark.parametrize("po_line", [False, True])
def test_exception_flag(spark, po_line):
    good = {"so_date": NEW, "so_launch_date": NEW}
    rows = [  # expected for every line, and by the PO-line rules
        ({"carton_status": "Delivered", "container_name": "XCON0000001"}, "OK", "OK"),
        ({"factory_status": "Cancellation", "po_number": "PO-EXCLUDED-1"}, "OK", "OK"),
        ({**good, "container_name": "XCON0000001"}, "Exception", "Exception"),
        ({**good, "po_number": "PO-EXCLUDED-1"}, "Exception", "Exception"),
        ({**good, "so_date": OLD}, "Exception", "Exception"),
        ({"so_date": dt.date(2020, 1, 1), "so_launch_date": EARLY_LAUNCH}, "Exception", "Exception"),
        ({"so_date": dt.date(2020, 1, 1), "so_launch_date": LAUNCH}, "OK", "OK"),
        ({**good, "std_index": "miss_soi_wid"}, "Exception", "Exception"),
        ({**good, "carton_status": None}, "Exception", "OK"),
        ({**good, D: "2021-12-31"}, "Exception", "Exception"),
        ({**good, D: "2022-01-01"}, "Exception", "OK"),
        ({**good, D: "2022-03-01"}, "OK", "OK"),
        ({**good, D: "TBD"}, "OK", "OK"),
        ({}, "OK", "OK"),
    ]
    got = status.with_exception_flag(_flag_rows(spark, rows), BacklogSettings(config(spark)),
                                     po_line=po_line)
    assert _column(got, "exception_flag") == [want[po_line] for _, *want in rows]


def test_restart_path(spark):
    rows = [({"container_name": "ACON0000001", "vendor": "Vendor B"}, "Restart A"),
            ({"container_name": "acon0000001", "vendor": "Vendor B"}, "Restart B"),
            ({"vendor": "Vendor C2"}, "Restart C"), ({"vendor": "Vendor C2 "}, "ERROR"), ({}, "ERROR")]
    got = status.with_restart_path(_flag_rows(spark, rows), BacklogSettings(config(spark)))
    assert _column(got, "restart_path") == [want for _, want in rows]


PLANNED = T.StructType([
    *EXTRA.fields, T.StructField("restart_path", T.StringType()),
    T.StructField("carton_status_delivery_sort", T.IntegerType()),
    T.StructField("unshipped", T.DecimalType(28, 4))])


def test_volume_plan_of_one_vendor(spark):
    def line(label, place, volume, **more):
        return {"restart_path": PATH_B, "vendor": "Vendor B", "so_date": NEW, "carton_status": label,
                "carton_status_delivery_sort": place, "unshipped": dec(volume), **more}

    planned = backlog_rows(spark, [
        line("PO Created", 5, 1290), line("PO Complete", 4, 1200, act_factory_finish_date=TS),
        line("At GTZ", 0, 0)], PLANNED)
    got = plan_b(planned, BacklogSettings(config(spark)), as_of=dt.date(2023, 1, 20))
    columns = ("con_rank", "con_cnt", "restart_logic", "remaining_lead_time", "deliv_date_proto",
               "exp_deliv_date")
    assert [tuple(r) for r in got.orderBy("po_item_wid").select(*columns).collect()] == [
        (2490, 42, 21, 84, dt.date(2023, 5, 19), dt.date(2023, 6, 9)),
        (1200, 21, 14, 84, dt.date(2023, 5, 12), dt.date(2023, 6, 2)),
        (0, 1, 0, 35, dt.date(2023, 3, 10), dt.date(2023, 3, 10))]


def test_containers_are_released_sixty_a_week(spark):
    # The first name comes last: its bill of lading isn't released.
    planned = backlog_rows(spark, [
        {"restart_path": PATH_A, "container_name": f"A{i:02}", "carton_status": "On Water",
         "house_bill_of_lading_release_date": TEXT if i else None} for i in range(61)], PLANNED)
    got = {r.container_name: (r.con_rank, r.restart_logic, r.exp_deliv_date)
           for r in plan_a(planned).collect()}
    assert got["A01"] == (1, 7, dt.date(2023, 1, 2))
    assert got["A59"] == (59, 7, dt.date(2023, 1, 2))
    assert got["A60"] == (60, 14, dt.date(2023, 1, 9))
    assert got["A00"] == (61, 14, dt.date(2023, 1, 9))
