"""Column-level helpers: date keys, text dates, blanks and ordered rules."""

from orderflow.functions.dates import (
    day_of,
    iso_date_lenient,
    iso_date_strict,
    is_iso_date,
    key_to_date,
)
from orderflow.functions.rules import Rule, first_match, first_match_number
from orderflow.functions.text import blank_to_null, not_equal_keep_null

__all__ = [
    "Rule",
    "blank_to_null",
    "day_of",
    "first_match",
    "first_match_number",
    "is_iso_date",
    "iso_date_lenient",
    "iso_date_strict",
    "key_to_date",
    "not_equal_keep_null",
]
