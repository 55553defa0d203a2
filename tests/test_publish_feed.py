"""Versioned publishing, feed deliveries, the landing watcher, stamps and JDBC options."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest
from orderflow.sinks.stamps import format_refresh_time, with_refresh_stamp
from orderflow.sources.feed import (
    FEED_COLUMNS,
    load_feed_files,
    read_feed_files,
)
from orderflow.sources.jdbc import warehouse_query_options

HEADER = ",".join(FEED_COLUMNS)


def _write_delivery(folder: str, name: str, lines: list[str], mtime: float) -> str:
    """A made-up carrier feed delivery file with a given modification time."""
    path = os.path.join(folder, name)
    with open(path, "w") as fh:
        fh.write("\n".join([HEADER, *lines]) + "\n")
    os.utime(path, (mtime, mtime))
    return path


def _rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


# --- publishing ------------------------------------------------------------------------------


def _csv_rows(path):
    parts = sorted(p for p in os.listdir(path) if p.endswith(".csv"))
    headers, rows = [], []
    for part in parts:
        with open(os.path.join(path, part)) as fh:
            lines = fh.read().splitlines()
        if lines:
            headers.append(lines[0])
            rows.extend(int(x) for x in lines[1:])
    return parts, headers, rows


# --- feed deliveries -------------------------------------------------------------------------

def test_feed_load_takes_newest_delivery(spark, scratch):
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    now = time.time()
    _write_delivery(landing, "feed_old.csv", ["CONT1,2022-01-01,,,,", "CONT2,,,,,"], now - 7200)
    _write_delivery(landing, "feed_new.csv", ["CONT1,2022-02-01,TBD,,,", "CONT3,,,,,2022-03-01"],
                    now - 60)
    _write_delivery(landing, "notes.txt", ["ignored"], now)

    feed = read_feed_files(spark, landing)
    assert sorted({r.feed_file for r in feed.collect()}) == ["feed_new.csv", "feed_old.csv"]

    current = load_feed_files(spark, landing, f"{scratch}/feed_table")
    assert current.columns == list(FEED_COLUMNS)
    assert _rows(current, "container_number", "departure_port_actual_departure_date",
                 "arrival_port_actual_arrival_date") == [
        ("CONT1", "2022-02-01", "TBD"), ("CONT3", None, None)]


def test_quoted_blank_is_kept_apart_from_a_missing_value(spark, scratch):
    _write_delivery(scratch, "feed.csv", ['CONTA,"",,,,'], time.time())
    row = read_feed_files(spark, scratch).first()
    assert (row[FEED_COLUMNS[1]], row[FEED_COLUMNS[2]]) == ("", None)


# --- stamps ----------------------------------------------------------------------------------

def test_refresh_time_is_us_central_text():
    utc = dt.timezone.utc
    assert format_refresh_time(dt.datetime(2023, 1, 9, 22, 5, 7, tzinfo=utc)) == "1/9/2023, 4:05:07 PM"
    assert format_refresh_time(dt.datetime(2023, 7, 4, 5, 0, 0, tzinfo=utc)) == "7/4/2023, 12:00:00 AM"
    assert format_refresh_time(dt.datetime(2023, 7, 4, 17, 30, 0, tzinfo=utc)) == "7/4/2023, 12:30:00 PM"


def test_stamps_are_the_same_on_every_row(spark):
    moment = dt.datetime(2023, 1, 9, 22, 5, 7, tzinfo=dt.timezone.utc)
    out = with_refresh_stamp(spark.range(50, numPartitions=5), moment, user="planner")
    assert out.select("refreshed_at", "refreshed_by").distinct().collect() == [
        ("1/9/2023, 4:05:07 PM", "planner")]


# --- JDBC options ----------------------------------------------------------------------------

def test_partitioned_warehouse_read_options():
    opts = warehouse_query_options("jdbc:postgresql://db/wh", "select * from t;", "id", 1, 1000, 8,
                                   properties={"user": "reader"})
    assert opts["dbtable"] == "(select * from t) AS warehouse_query"
    assert (opts["partitionColumn"], opts["lowerBound"], opts["upperBound"],
            opts["numPartitions"]) == ("id", "1", "1000", "8")
    assert opts["user"] == "reader" and "query" not in opts


def test_unpartitioned_and_invalid_warehouse_reads():
    assert warehouse_query_options("jdbc:x", "select 1")["query"] == "select 1"
    with pytest.raises(ValueError):
        warehouse_query_options("jdbc:x", "  ")
    with pytest.raises(ValueError):
        warehouse_query_options("jdbc:x", "select 1", "id", 1, None, 4)
    with pytest.raises(ValueError):
        warehouse_query_options("jdbc:x", "select 1", "id", 10, 1, 4)
