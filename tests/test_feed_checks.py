"""Feed-against-container date check on hand-built feed deliveries and container records."""

from __future__ import annotations

import datetime as dt

from orderflow.operators.checks import feed_container_date_conflicts
from orderflow.sources.tables import TABLE_SCHEMAS

OLD = dt.datetime(2023, 1, 1, 6, 0, 0)
NEW = dt.datetime(2023, 1, 2, 6, 0, 0)


def _feed(spark, rows):
    """Made-up feed rows: (container, port arrival text, delivered at)."""
    full = [(c, t, "feed.csv", None, arrival, None, None, None) for c, arrival, t in rows]
    return spark.createDataFrame(full, TABLE_SCHEMAS["carrier_feed"])


def _containers(spark, rows):
    """Made-up container records: (wid, name, port arrival key)."""
    full = [(wid, name, f"T{wid}", None, key, None) for wid, name, key in rows]
    return spark.createDataFrame(full, TABLE_SCHEMAS["containers"])


def test_conflicts_use_the_newest_delivery_and_readable_dates(spark):
    feed = _feed(spark, [
        ("C1", "2022-12-01", NEW),   # differs from the record: reported
        ("C1", "2022-12-01", NEW),   # repeated feed row: counted twice
        ("C2", "2022-12-05", NEW),   # same as the record: not reported
        ("C3", "not a date", NEW),   # unreadable: missing, not reported
        ("C4", "", NEW),             # blank: missing
        ("C5", "2022-12-20", NEW),   # record has no arrival key
        ("C6", "2022-11-30", OLD),   # older delivery only: ignored
        ("c1", "2022-12-02", NEW),   # names match exactly, case counts
        ("C7", "2022-12-10", NEW),   # two container records, one differing
    ])
    containers = _containers(spark, [
        (1, "C1", 20221204), (2, "C2", 20221205), (3, "C3", 20221201), (4, "C4", 20221201),
        (5, "C5", 0), (6, "C6", 20221201), (7, "C7", 20221210), (8, "C7", 20221208),
    ])
    got = sorted(tuple(r) for r in feed_container_date_conflicts(feed, containers).collect())
    assert got == [
        ("C1", dt.date(2022, 12, 1), dt.date(2022, 12, 4), 3, 2),
        ("C7", dt.date(2022, 12, 10), dt.date(2022, 12, 8), -2, 1),
    ]


def test_no_feed_rows_no_conflicts(spark):
    containers = _containers(spark, [(1, "C1", 20221204)])
    assert feed_container_date_conflicts(_feed(spark, []), containers).count() == 0
