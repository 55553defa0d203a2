"""Date decoding for warehouse date keys and carrier-feed text dates.

All helpers are pure Column expressions, so they stay inside whole-stage
code generation and do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text dates in the carrier feed are ISO calendar dates: four, two and two digits.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def key_to_date(key: Column | str) -> Column:
    """Decode a yyyyMMdd integer date key.

    0, NULL and any value that is not a calendar date give NULL, so a key can
    be tested for presence with ``isNotNull()`` after decoding.
    """
    k = _col(key)
    in_range = (k >= 10000101) & (k <= 99991231)
    return F.when(in_range, F.try_to_date(k.cast("string"), "yyyyMMdd"))


def is_iso_date(text: Column | str) -> Column:
    """True when the text is a valid calendar date written yyyy-MM-dd."""
    t = _col(text)
    return t.rlike(ISO_DATE_PATTERN) & F.try_to_date(t, "yyyy-MM-dd").isNotNull()


def iso_date_lenient(text: Column | str) -> Column:
    """Parse yyyy-MM-dd text; anything else (blank, junk, NULL) becomes NULL."""
    t = _col(text)
    return F.when(is_iso_date(t), F.try_to_date(t, "yyyy-MM-dd"))


def iso_date_strict(text: Column | str, column_name: str) -> Column:
    """Parse yyyy-MM-dd text and fail the job on anything that is not a date.

    NULL and '' are missing values and give NULL.  Other text raises an error
    that names the column and the offending value, independent of ANSI mode.
    """
    t = _col(text)
    message = F.concat(F.lit(f"{column_name} is not an ISO date: '"), t, F.lit("'"))
    return (
        F.when(t.isNull() | (t == ""), F.lit(None).cast("date"))
        .when(is_iso_date(t), F.try_to_date(t, "yyyy-MM-dd"))
        .otherwise(F.raise_error(message).cast("date"))
    )


def day_of(ts: Column | str) -> Column:
    """Calendar day (UTC) of a timestamp, independent of the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))
