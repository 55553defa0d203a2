"""DuckDB statements of the jobs whose results SQL can state.

Each statement lives in a ``.sql`` file beside the module that computes the
job.  Statements that build on another one name it with a token such as
``__BACKLOG_LINES__``, replaced here by the referenced statement as a
subquery.  They read the warehouse tables as views under their own names and
serve as independent checks of the Spark jobs.
"""

from __future__ import annotations

import re
from importlib import resources

_OPS = "orderflow.operators"
_PLANS = "orderflow.plans"
_SOURCES = "orderflow.sources"
_STREAMING = "orderflow.streaming"

# Shared statements that others embed, by token.
_SHARED: dict[str, tuple[str, str]] = {
    "BACKLOG_LINES": (_OPS, "backlog_lines"),
    "CLASSIFIED": (_PLANS, "classified_backlog"),
    "PLANNED": (_PLANS, "planned_lines"),
    "PLAN_A_CONTAINER_RANK": (_PLANS, "plan_a_container_rank"),
    "VOLUME_PLAN": (_PLANS, "volume_plan"),
    "PLAN_B": (_PLANS, "plan_b"),
    "PLAN_C": (_PLANS, "plan_c"),
    "RESTART_PLAN": (_PLANS, "restart_plan"),
    "BACKLOG_DETAIL_ROWS": (_PLANS, "backlog_detail_rows"),
}

# Job name -> statement file.
_JOBS: dict[str, tuple[str, str]] = {
    "backlog_lines": (_OPS, "backlog_lines"),
    "backlog_lines_detail": (_OPS, "backlog_lines_detail"),
    "po_transaction_lines": (_OPS, "po_transaction_lines"),
    "order_type_index": (_OPS, "order_type_index"),
    "unit_mismatch": (_OPS, "unit_mismatch"),
    "reconciled_volume": (_OPS, "reconciled_volume"),
    "latest_delivery": (_OPS, "latest_delivery"),
    "latest_dated_delivery": (_OPS, "latest_dated_delivery"),
    "feed_clean": (_OPS, "feed_clean"),
    "container_dates": (_OPS, "container_dates"),
    "order_ageing": (_OPS, "order_ageing"),
    "sales_order_number_fallback": (_OPS, "sales_order_number_fallback"),
    "carton_status": (_OPS, "carton_status"),
    "carton_status_po_line": (_OPS, "carton_status_po_line"),
    "carton_status_exceptions": (_OPS, "carton_status_exceptions"),
    "open_closed_flag": (_OPS, "open_closed_flag"),
    "exception_flag": (_OPS, "exception_flag"),
    "exception_flag_po_line": (_OPS, "exception_flag_po_line"),
    "exception_reasons": (_OPS, "exception_reasons"),
    "best_cbm_sort": (_OPS, "best_cbm_sort"),
    "restart_path": (_OPS, "restart_path"),
    "container_name_fanout": (_OPS, "container_name_fanout"),
    "sku_hierarchy_conflicts": (_OPS, "sku_hierarchy_conflicts"),
    "erp_lines_without_header": (_OPS, "erp_lines_without_header"),
    "shipped_without_po": (_OPS, "shipped_without_po"),
    "never_shipped_lines": (_OPS, "never_shipped_lines"),
    "feed_date_errors": (_OPS, "feed_date_errors"),
    "containers_missing_from_feed": (_OPS, "containers_missing_from_feed"),
    "feed_container_date_conflicts": (_OPS, "feed_container_date_conflicts"),
    "plan_a_flag_rank": (_PLANS, "plan_a_flag_rank"),
    "plan_a_container_rank": (_PLANS, "plan_a_container_rank"),
    "plan_b": (_PLANS, "plan_b"),
    "plan_c": (_PLANS, "plan_c"),
    "restart_plan": (_PLANS, "restart_plan"),
    "priority_extract": (_PLANS, "priority_extract"),
    "backlog_detail_report": (_PLANS, "backlog_detail_report"),
    "exceptions_report": (_PLANS, "exceptions_report"),
    "status_profile": (_PLANS, "status_profile"),
    "order_type_profile": (_PLANS, "order_type_profile"),
    "backlog_totals_by_po_month": (_PLANS, "backlog_totals_by_po_month"),
    "open_backlog_by_vendor_status": (_PLANS, "open_backlog_by_vendor_status"),
    "container_open_volume": (_PLANS, "container_open_volume"),
    "cancelled_order_stock": (_PLANS, "cancelled_order_stock"),
    "order_delivery_promise": (_PLANS, "order_delivery_promise"),
    "backlog_update": (_PLANS, "backlog_update"),
    "containers_in_port": (_PLANS, "containers_in_port"),
    "feed_load": (_SOURCES, "feed_load"),
    "carrier_date_history": (_STREAMING, "carrier_date_history"),
    "weekly_delivery_load": (_PLANS, "weekly_delivery_load"),
    "plan_capacity_breaches": (_PLANS, "plan_capacity_breaches"),
    "exception_ageing": (_PLANS, "exception_ageing"),
    "vendor_factory_lead_time": (_PLANS, "vendor_factory_lead_time"),
}

_TOKEN = re.compile(r"__([A-Z_]+?)__")


def sql_text(package: str, name: str) -> str:
    """Text of ``<package>/<name>.sql``."""
    return resources.files(package).joinpath(f"{name}.sql").read_text()


def resolve(text: str) -> str:
    """Replace every ``__TOKEN__`` by its statement, as a subquery."""
    def sub(m: re.Match) -> str:
        key = m.group(1)
        if key not in _SHARED:
            return m.group(0)
        return "(\n" + resolve(sql_text(*_SHARED[key])) + "\n)"
    return _TOKEN.sub(sub, text)


def job_sql(job: str) -> str:
    """Complete DuckDB statement of one job."""
    return resolve(sql_text(*_JOBS[job]))


def oracle_queries() -> dict[str, str]:
    """Job name -> complete DuckDB statement."""
    return {job: job_sql(job) for job in _JOBS}
