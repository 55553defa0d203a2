"""Distributed running sum and ranks equal the native window definitions.

The inputs hold one hot group (most rows), NULL sort keys, NULL values and
rows tied on the order keys; the distributed form runs on more partitions
than groups so every group is split across tasks.
"""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from orderflow.operators.ordered import (
    DISTRIBUTED,
    WINDOW,
    SortKey,
    dense_rank,
    rank,
    running_sum,
    segmented_running_sum,
)


def _rows(n: int = 400, seed: int = 7) -> list[tuple]:
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        group = "hot" if rnd.random() < 0.7 else rnd.choice(["g1", "g2", None])
        k1 = rnd.choice([None, 1, 2, 3, 4, 5])
        k2 = rnd.choice([None, "a", "b", "c"])
        value = None if rnd.random() < 0.1 else rnd.randint(-5, 50)
        rows.append((i, group, k1, k2, value))
    # a group whose values are all NULL, and an empty-string group
    rows += [(n, "nulls", 1, "a", None), (n + 1, "nulls", 2, "a", None), (n + 2, "", 1, None, 3)]
    return rows


SCHEMA = "id long, grp string, k1 int, k2 string, v int"


@pytest.fixture(scope="module")
def frame(spark):
    return spark.createDataFrame(_rows(), SCHEMA)


def _by_id(df, col: str) -> dict:
    return {r.id: r[col] for r in df.select("id", col).collect()}


@pytest.mark.parametrize("partitions", [1, 3, 16])
def test_running_sum_matches_window_with_unique_order(frame, partitions):
    order = [SortKey("k1", nulls_first=True), SortKey("k2", descending=True), SortKey("id")]
    want = _by_id(running_sum(frame, "v", order, ["grp"], out="s", method=WINDOW), "s")
    got = _by_id(running_sum(frame, "v", order, ["grp"], out="s", method=DISTRIBUTED,
                             num_partitions=partitions), "s")
    assert got == want


def test_running_sum_without_groups(frame):
    order = [SortKey("k2", nulls_first=False), SortKey("id", descending=True)]
    want = _by_id(running_sum(frame, "v", order, out="s", method=WINDOW), "s")
    got = _by_id(running_sum(frame, "v", order, out="s", num_partitions=5), "s")
    assert got == want


def test_running_sum_keeps_every_row_and_type(frame):
    out = running_sum(frame, "v", ["k1", "id"], ["grp"], out="s", num_partitions=6)
    assert out.count() == frame.count()
    assert out.columns == frame.columns + ["s"]
    window = running_sum(frame, "v", ["k1", "id"], ["grp"], out="s", method=WINDOW)
    assert out.schema["s"].dataType == window.schema["s"].dataType


def test_all_null_group_sums_to_null(frame):
    got = _by_id(running_sum(frame, "v", ["k1", "id"], ["grp"], out="s", num_partitions=4)
                 .where("grp = 'nulls'"), "s")
    assert set(got.values()) == {None}


@pytest.mark.parametrize("fn", [dense_rank, rank])
@pytest.mark.parametrize("partitions", [2, 9])
def test_ranks_match_window_with_ties(frame, fn, partitions):
    order = [SortKey("k1", nulls_first=True), SortKey("k2")]
    want = _by_id(fn(frame, order, ["grp"], out="r", method=WINDOW), "r")
    got = _by_id(fn(frame, order, ["grp"], out="r", num_partitions=partitions), "r")
    assert got == want


def test_dense_rank_of_one_hot_key(spark):
    # every row tied on the order key: one rank for all, however many rows
    df = spark.createDataFrame([(i, 1) for i in range(300)] + [(300, 2), (301, None)],
                               "id long, k int")
    got = Counter(_by_id(dense_rank(df, ["k"], out="r", num_partitions=8), "r").values())
    assert got == Counter({1: 300, 2: 1, 3: 1})
    got = Counter(_by_id(rank(df, ["k"], out="r", num_partitions=8), "r").values())
    assert got == Counter({1: 300, 301: 1, 302: 1})


def test_unknown_method_is_refused(frame):
    with pytest.raises(ValueError):
        running_sum(frame, "v", ["id"], method="single-task")


def test_segmented_running_sum_matches_window(frame):
    order = [SortKey("k1", nulls_first=True), SortKey("k2"), SortKey("id")]
    for groups in ([], ["grp"]):
        want = _by_id(running_sum(frame, "v", order, groups, out="s", method=WINDOW), "s")
        got = segmented_running_sum(frame, "v", [F.col("k1")], order, groups, out="s")
        assert got.columns == [*frame.columns, "s"]
        assert _by_id(got, "s") == want


def test_segment_too_large_for_one_task_is_divided(spark, frame):
    """Half of the rows fall on one day, which is summed by several tasks."""
    busy = frame.withColumn("k1", F.when(F.col("id") % 2 == 0, 3).otherwise(F.col("k1")))
    order = [SortKey("k1", nulls_first=True), SortKey("k2"), SortKey("id")]
    for groups in ([], ["grp"]):
        want = _by_id(running_sum(busy, "v", order, groups, out="s", method=WINDOW), "s")
        got = segmented_running_sum(busy, "v", [F.col("k1")], order, groups, out="s", segment_rows=40)
        assert got.columns == [*busy.columns, "s"]
        assert _by_id(got, "s") == want
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # keeps small tasks apart
    try:
        inner = running_sum(busy.where("k1 = 3"), "v", order, ["k1"], out="s")
        tasks = inner.groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert len(tasks) > 2
