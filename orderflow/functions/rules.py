"""Ordered business rules: the first rule whose condition holds decides.

A condition that evaluates to NULL counts as not holding, so a test on a
missing value falls through to the next rule, as in SQL ``CASE WHEN``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """One arm of an ordered rule set."""

    number: int
    condition: Column
    label: str | int | None


def _chain(rules: Sequence[Rule], value) -> Column:
    if not rules:
        raise ValueError("a rule set needs at least one rule")
    expr = F.when(rules[0].condition, F.lit(value(rules[0])))
    for rule in rules[1:]:
        expr = expr.when(rule.condition, F.lit(value(rule)))
    return expr


def first_match(rules: Sequence[Rule], default=None) -> Column:
    """Label of the first matching rule, else ``default``."""
    return _chain(rules, lambda r: r.label).otherwise(F.lit(default))


def first_match_number(rules: Sequence[Rule], default: int | None = None) -> Column:
    """Number of the first matching rule, else ``default``."""
    return _chain(rules, lambda r: r.number).otherwise(F.lit(default)).cast("int")
