"""Ordered classification rules of the backlog.

Each classifier adds columns to the assembled backlog; rule order matters and
the first matching rule decides (see ``orderflow.functions.rules``).

Carton status letters used below: D feed destination arrival, PD feed port
departure, PA feed port arrival, OD feed origin departure (text dates, ''
already NULL); W warehouse arrival, P port arrival, X origin departure
(container dates); F factory finish, K confirmation (ERP timestamps); pod the
raw delivery date key of the chosen delivery.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.config import (
    DEFAULT_RULES,
    EXCLUDE_CONTAINER,
    EXCLUDE_PO,
    PATH_B_VENDOR,
    PATH_C_VENDOR,
    RESTART_A_CONTAINER,
    UNSHIPPED_STATUSES,
    BacklogRules,
    BacklogSettings,
)
from orderflow.functions.dates import iso_date_lenient
from orderflow.functions.rules import Rule, first_match, first_match_number

# Rule sets of the carton status.
CANONICAL = "canonical"  # backlog detail report and delivery plan
PO_LINE = "po_line"  # PO-line backlog: container-only port arrival labelled separately
EXCEPTIONS = "exceptions"  # exceptions report: conflicts between sources get own labels

# Carton status labels.
DELIVERED = "Delivered"
AT_GTZ = "At GTZ"
AT_DRAYAGE = "At Drayage Partner"
AT_PORT = "At Arrival Port"
AT_PORT_2 = "At Arrival Port 2"
ON_WATER = "On Water"
PO_COMPLETE = "PO Complete"
PO_CONFIRMED = "PO Confirmed"
PO_CREATED = "PO Created"
# Labels of the exceptions rule set, exactly as the planners read them.
ISSUE_POD_NOT_DELIVERED = "Issue: Delivery POD Date but SO_Status not 'delivered'"
ISSUE_WH_WITHOUT_FEED = "Issue: Netsuite WH Arrival Date but NO Flexport Arrival Date"
AT_GTZ_NON_FEED = "At GTZ - Non-Flexport Container"
ISSUE_NETSUITE = "Issue: Netsuite "

OPEN = "open_order"
CLOSED = "closed_order"
OK = "OK"
EXCEPTION = "Exception"


def _set(name: str) -> Column:
    return F.col(name).isNotNull()


def _null(name: str) -> Column:
    return F.col(name).isNull()


def carton_status_rules(ruleset: str = CANONICAL) -> list[Rule]:
    """Ordered carton-status rules of one rule set."""
    D, PD, PA, OD = ("destination_actual_arrival_date", "arrival_port_actual_departure_date",
                     "arrival_port_actual_arrival_date", "departure_port_actual_departure_date")
    W, P, X = "actual_arrival_wh_date", "actual_arrival_port_date", "actual_departure_date"
    Fin, K = "act_factory_finish_date", "confirmation_date"
    pod = F.col("delivery_pod_wid")
    so_delivered = F.col("so_status") == "delivered"
    factory = F.col("factory_status")
    tail = [
        Rule(8, _set(OD) & _null(PA), ON_WATER),
        Rule(9, _set(X) & _null(P), ON_WATER),
        Rule(10, _set(Fin) & _null(OD), PO_COMPLETE),
        Rule(11, _set(Fin) & _null(X), PO_COMPLETE),
        Rule(12, _set(K) & (factory != "Closed") & _null(Fin), PO_CONFIRMED),
        Rule(13, _null(K) & (factory != "Closed") & (factory != "Cancellation"), PO_CREATED),
    ]
    if ruleset in (CANONICAL, PO_LINE):
        return [
            Rule(1, so_delivered | (pod > 0), DELIVERED),
            Rule(2, _set(D) & pod.isNull(), AT_GTZ),
            Rule(3, _set(W) & pod.isNull(), AT_GTZ),
            Rule(4, _set(PD) & _null(D), AT_DRAYAGE),
            Rule(5, _set(PD) & _null(W), AT_DRAYAGE),
            Rule(6, _set(PA) & _null(PD), AT_PORT),
            Rule(7, _set(P), AT_PORT if ruleset == CANONICAL else AT_PORT_2),
            *tail,
        ]
    if ruleset == EXCEPTIONS:
        C = "flexport_container_number"
        return [
            Rule(1, so_delivered, DELIVERED),
            Rule(1, pod > 0, ISSUE_POD_NOT_DELIVERED),
            Rule(2, _set(D) & pod.isNull(), AT_GTZ),
            Rule(3, _set(W) & _set(C) & pod.isNull(), ISSUE_WH_WITHOUT_FEED),
            Rule(3, _set(W) & pod.isNull(), AT_GTZ_NON_FEED),
            Rule(4, _set(PD) & _null(D), AT_DRAYAGE),
            Rule(5, _set(PD) & _null(W), ISSUE_NETSUITE),
            Rule(6, _set(PA) & _null(PD), AT_PORT),
            Rule(7, _set(P), AT_PORT_2),
            *tail,
        ]
    raise ValueError(f"unknown carton status rule set: {ruleset}")


def with_carton_status(df: DataFrame, ruleset: str = CANONICAL,
                       out: str = "carton_status") -> DataFrame:
    """Add the carton status of each line under ``ruleset``."""
    return df.withColumn(out, first_match(carton_status_rules(ruleset)))


def _exclusion_flags(df: DataFrame, settings: BacklogSettings) -> DataFrame:
    df = settings.flag(df, "container_name", EXCLUDE_CONTAINER, "_excluded_container")
    return settings.flag(df, "po_number", EXCLUDE_PO, "_excluded_po")


def _arrival() -> Column:
    return iso_date_lenient(F.col("destination_actual_arrival_date"))


def open_closed_rules(rules: BacklogRules = DEFAULT_RULES) -> list[Rule]:
    """Ordered open/closed rules; needs the exclusion flags on the frame."""
    D = _arrival()
    return [
        Rule(1, F.col("carton_status") == DELIVERED, CLOSED),
        Rule(2, F.col("factory_status") == "Cancellation", CLOSED),
        Rule(3, F.col("_excluded_container"), CLOSED),
        Rule(4, F.col("_excluded_po"), CLOSED),
        Rule(5, F.col("so_date") >= F.lit(rules.so_date_cutoff), OPEN),
        Rule(6, F.col("so_launch_date") >= F.lit(rules.launch_cutoff), OPEN),
        Rule(7, D.isNull(), OPEN),
        Rule(8, D < F.lit(rules.arrival_closed_cutoff), CLOSED),
        Rule(9, F.lit(True), OPEN),
    ]


def exception_rules(rules: BacklogRules = DEFAULT_RULES, po_line: bool = False) -> list[Rule]:
    """Ordered exception rules.

    The PO-line variant has no rule for a missing status and an earlier
    arrival cutoff; its rules are numbered 1 to 10.
    """
    D = _arrival()
    head = [
        Rule(1, F.col("carton_status") == DELIVERED, OK),
        Rule(2, F.col("factory_status") == "Cancellation", OK),
        Rule(3, F.col("_excluded_container"), EXCEPTION),
        Rule(4, F.col("_excluded_po"), EXCEPTION),
        Rule(5, F.col("so_date") < F.lit(rules.so_date_cutoff), EXCEPTION),
        Rule(6, F.col("so_launch_date") < F.lit(rules.launch_cutoff), EXCEPTION),
        Rule(7, F.col("std_index") == "miss_soi_wid", EXCEPTION),
    ]
    if po_line:
        return [*head,
                Rule(8, D.isNull(), OK),
                Rule(9, D < F.lit(rules.arrival_exception_cutoff_po_line), EXCEPTION),
                Rule(10, F.lit(True), OK)]
    return [*head,
            Rule(8, F.col("carton_status").isNull(), EXCEPTION),
            Rule(9, D.isNull(), OK),
            Rule(10, D < F.lit(rules.arrival_exception_cutoff), EXCEPTION),
            Rule(11, F.lit(True), OK)]


def with_open_closed(df: DataFrame, settings: BacklogSettings,
                     rules: BacklogRules = DEFAULT_RULES) -> DataFrame:
    """Add ``open_closed_orders`` (needs ``carton_status``)."""
    flagged = _exclusion_flags(df, settings)
    return flagged.withColumn("open_closed_orders", first_match(open_closed_rules(rules))).drop(
        "_excluded_container", "_excluded_po")


def with_exception_flag(df: DataFrame, settings: BacklogSettings,
                        rules: BacklogRules = DEFAULT_RULES, po_line: bool = False,
                        rule_column: str | None = None) -> DataFrame:
    """Add ``exception_flag`` and optionally the deciding rule number."""
    flagged = _exclusion_flags(df, settings)
    rs = exception_rules(rules, po_line)
    out = flagged.withColumn("exception_flag", first_match(rs))
    if rule_column:
        out = out.withColumn(rule_column, first_match_number(rs))
    return out.drop("_excluded_container", "_excluded_po")


def delivery_sort_expr(status: Column) -> Column:
    """Delivery-order rank of a carton status (closest to the customer first)."""
    return (F.when(status == AT_GTZ, 0).when(status == AT_PORT, 1).when(status == AT_DRAYAGE, 2)
            .when(status == ON_WATER, 3).when(status == PO_COMPLETE, 4)
            .when(status.isNull(), 6).otherwise(5)).cast("int")


def with_best_cbm(df: DataFrame) -> DataFrame:
    """Add ``best_cbm`` (reconciled volume, else ERP estimate) and the sort rank."""
    return df.withColumn("best_cbm", F.coalesce(F.col("cbm"), F.col("est_cbm")).cast(
        "decimal(28,4)")).withColumn("carton_status_delivery_sort",
                                     delivery_sort_expr(F.col("carton_status")))


def with_restart_path(df: DataFrame, settings: BacklogSettings) -> DataFrame:
    """Add ``restart_path``: planning path from the container list and vendors.

    The container list wins over the vendor; a line matching nothing, or with
    NULL container and vendor, gets 'ERROR'.
    """
    df = settings.flag(df, "container_name", RESTART_A_CONTAINER, "_path_a")
    df = settings.flag(df, "vendor", PATH_B_VENDOR, "_path_b")
    df = settings.flag(df, "vendor", PATH_C_VENDOR, "_path_c")
    path = (F.when(F.col("_path_a"), "Restart A").when(F.col("_path_b"), "Restart B")
            .when(F.col("_path_c"), "Restart C").otherwise("ERROR"))
    return df.withColumn("restart_path", path).drop("_path_a", "_path_b", "_path_c")


def is_unshipped(status: Column) -> Column:
    """Carton status says the goods have not left the factory."""
    return status.isin(*UNSHIPPED_STATUSES)
