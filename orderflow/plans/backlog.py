"""The classified backlog shared by the plans and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame

from orderflow.config import DEFAULT_RULES, BacklogRules, BacklogSettings
from orderflow.operators.assemble import PO_LINE, assemble_backlog
from orderflow.operators.status import (
    CANONICAL,
    with_best_cbm,
    with_carton_status,
    with_open_closed,
    with_restart_path,
)
from orderflow.sources.tables import BacklogTables


def classified_backlog(t: BacklogTables, settings: BacklogSettings | None = None,
                       rules: BacklogRules = DEFAULT_RULES, ruleset: str = CANONICAL,
                       open_closed: bool = True, best_cbm: bool = True,
                       restart_path: bool = False) -> DataFrame:
    """Assembled PO-line backlog with carton status and the requested flags.

    A backlog that comes with the tables is used as it is.
    """
    settings = settings or BacklogSettings(t.backlog_config)
    lines = t.assembled
    if lines is None:
        lines = assemble_backlog(t, PO_LINE, rules.po_year_floor)
    df = with_carton_status(lines, ruleset)
    if open_closed:
        df = with_open_closed(df, settings, rules)
    if best_cbm:
        df = with_best_cbm(df)
    if restart_path:
        df = with_restart_path(df, settings)
    return df
