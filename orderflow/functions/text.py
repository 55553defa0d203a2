"""Text helpers shared by the backlog rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: Column | str) -> Column:
    """Turn the empty string into NULL; every other value is kept exactly."""
    x = _col(c)
    return F.when(x != "", x)


def not_equal_keep_null(c: Column | str, value) -> Column:
    """``c <> value`` that keeps rows where ``c`` is NULL (a NULL passes)."""
    return ~_col(c).eqNullSafe(F.lit(value))
