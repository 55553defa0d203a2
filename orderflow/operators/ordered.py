"""Running sums and ranks over a global order, computed in parallel.

The delivery plan ranks and accumulates over very few groups (one planning
path, a handful of vendors).  A plain window puts each group into one task,
so one vendor holding a third of the backlog would be sorted and scanned by a
single core.  The distributed form used here:

1. range-partition the rows by (group, order keys); equal keys land in the
   same partition and partitions follow the global order;
2. checkpoint that partitioning, so both passes below see the same partitions
   even if a stage is recomputed after an executor loss;
3. per (group, partition): a local running sum (window over one partition)
   and a partition total (aggregate);
4. exclusive prefix of the totals per group over the partition ids: a table
   with at most one row per (group, partition), joined back.

Dense rank and rank reduce to a running sum over the distinct order keys
(weights 1 or the key's row count), joined back to the rows on the keys; the
distinct step aggregates partially, so a hot key never lands whole in a task.

Where the order starts with columns that cut the rows into many bounded
segments (such as days), ``segmented_running_sum`` needs no range partitioning:
it shuffles the rows once, by group and segment.

``method='window'`` computes the same result with a native window; it is the
plain definition the tests compare against and is fine for small inputs.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderflow.session import ensure_checkpoint_dir

DISTRIBUTED = "distributed"
WINDOW = "window"


@dataclass(frozen=True)
class SortKey:
    """One order key: column name, direction and NULL placement."""

    name: str
    descending: bool = False
    nulls_first: bool = False

    def column(self) -> Column:
        c = F.col(self.name)
        if self.descending:
            return c.desc_nulls_first() if self.nulls_first else c.desc_nulls_last()
        return c.asc_nulls_first() if self.nulls_first else c.asc_nulls_last()


def _keys(order_by: Sequence[SortKey | str]) -> list[SortKey]:
    return [k if isinstance(k, SortKey) else SortKey(k) for k in order_by]


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def _null_safe_on(left: DataFrame, right: DataFrame, pairs: Sequence[tuple[str, str]]) -> Column:
    return reduce(lambda a, b: a & b, [left[lc].eqNullSafe(right[rc]) for lc, rc in pairs])


def running_sum(df: DataFrame, value: str, order_by: Sequence[SortKey | str],
                partition_by: Sequence[str] = (), out: str = "running_sum",
                method: str = DISTRIBUTED, num_partitions: int | None = None) -> DataFrame:
    """Add ``out`` = SUM(value) over rows up to and including this row.

    The frame is ROWS UNBOUNDED PRECEDING .. CURRENT ROW within each group of
    ``partition_by``, in ``order_by`` order; rows tied on every order key are
    summed in an unspecified order.  NULL values are ignored and the sum is
    NULL while every value so far is NULL.
    """
    keys = _keys(order_by)
    order_cols = [k.column() for k in keys]
    if method == WINDOW:
        w = (Window.partitionBy(*partition_by).orderBy(*order_cols)
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        return df.withColumn(out, F.sum(value).over(w))
    if method != DISTRIBUTED:
        raise ValueError(f"unknown method: {method}")

    ensure_checkpoint_dir(df.sparkSession)
    n = _partitions(df, num_partitions)
    group_cols = [F.col(c).asc_nulls_last() for c in partition_by]
    ranged = df.repartitionByRange(n, *group_cols, *order_cols).checkpoint(eager=True)
    ranged = ranged.withColumn("__pid", F.spark_partition_id())

    w_local = (Window.partitionBy(*partition_by, "__pid").orderBy(*order_cols)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = ranged.withColumn("__local", F.sum(value).over(w_local))

    totals = ranged.groupBy(*partition_by, "__pid").agg(F.sum(value).alias("__total"))
    w_prev = (Window.partitionBy(*partition_by).orderBy("__pid")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(
        *[F.col(c).alias(f"__g{i}") for i, c in enumerate(partition_by)],
        F.col("__pid").alias("__opid"),
        F.sum("__total").over(w_prev).alias("__offset"),
    )
    pairs = [(c, f"__g{i}") for i, c in enumerate(partition_by)] + [("__pid", "__opid")]
    joined = local.join(offsets, _null_safe_on(local, offsets, pairs), "left")
    both_null = F.col("__local").isNull() & F.col("__offset").isNull()
    total = F.coalesce(F.col("__local"), F.lit(0)) + F.coalesce(F.col("__offset"), F.lit(0))
    result_type = local.schema["__local"].dataType
    summed = F.when(both_null, F.lit(None)).otherwise(total).cast(result_type)
    drop = ["__pid", "__local", "__opid", "__offset"] + [f"__g{i}" for i in range(len(partition_by))]
    return joined.withColumn(out, summed).drop(*drop)


def segmented_running_sum(df: DataFrame, value: str, segment_by: Sequence[Column],
                          order_by: Sequence[SortKey | str], partition_by: Sequence[str] = (),
                          out: str = "running_sum", segment_rows: int = 2_000_000) -> DataFrame:
    """``running_sum`` in the order ``segment_by`` (ascending, NULLs first), then ``order_by``.

    Rows are summed within their segment, and each segment starts from the sum
    of the segments before it, which come from one small row per segment.  A
    segment of more than ``segment_rows`` rows gets a prefix sum of its own: its
    rows are dealt into ranges of the order, and each range starts from the ranges
    before it.  No task holds more than a range or such a segment.
    """
    # As one struct, group and segment match whatever is NULL in them, and the
    # window and the join need the same partitioning: the rows move once.
    key = F.struct(*[F.col(c).alias(f"g{i}") for i, c in enumerate(partition_by)],
                   *[c.alias(f"s{i}") for i, c in enumerate(segment_by)])
    rows = df.withColumn("__segment", key)
    within = (Window.partitionBy("__segment").orderBy(*[k.column() for k in _keys(order_by)])
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    before = (Window.partitionBy(*[f"__segment.g{i}" for i in range(len(partition_by))])
              .orderBy("__segment").rowsBetween(Window.unboundedPreceding, -1))
    totals = rows.groupBy("__segment").agg(F.sum(value).alias("__total"),
                                           F.count(F.lit(1)).alias("__n"))
    starts = totals.select("__segment", F.sum("__total").over(before).alias("__start"))
    large = totals.where(F.col("__n") > segment_rows).select("__segment")
    if large.isEmpty():
        inside = rows.withColumn("__within", F.sum(value).over(within))
    else:
        # At most one segment for every segment_rows rows.
        large = F.broadcast(large)
        inside = rows.join(large, "__segment", "left_anti").withColumn(
            "__within", F.sum(value).over(within)).unionByName(
            running_sum(rows.join(large, "__segment", "left_semi"), value, order_by,
                        ["__segment"], out="__within"))
        inside = inside.select(*rows.columns, "__within")
    summed = inside.join(starts, "__segment")
    total = F.coalesce(F.col("__within") + F.col("__start"), F.col("__within"), F.col("__start"))
    return summed.withColumn(out, total.cast(summed.schema["__within"].dataType)).drop(
        "__segment", "__within", "__start")


def _rank(df: DataFrame, order_by: Sequence[SortKey | str], partition_by: Sequence[str],
          out: str, dense: bool, method: str, num_partitions: int | None) -> DataFrame:
    keys = _keys(order_by)
    if method == WINDOW:
        w = Window.partitionBy(*partition_by).orderBy(*[k.column() for k in keys])
        fn = F.dense_rank() if dense else F.rank()
        return df.withColumn(out, fn.over(w))
    if method != DISTRIBUTED:
        raise ValueError(f"unknown method: {method}")
    names = list(partition_by) + [k.name for k in keys]
    distinct = df.groupBy(*names).agg(F.count(F.lit(1)).alias("__n"))
    weight = F.lit(1).cast("long") if dense else F.col("__n")
    # A hot key is one row here: it is counted partially before the shuffle.
    ranked = running_sum(distinct.withColumn("__w", weight), "__w", keys, partition_by,
                         out="__upto", method=method, num_partitions=num_partitions)
    ranked = ranked.select(
        *[F.col(c).alias(f"__k{i}") for i, c in enumerate(names)],
        (F.col("__upto") - F.col("__w") + 1).cast("long").alias(out),
    )
    pairs = [(c, f"__k{i}") for i, c in enumerate(names)]
    joined = df.join(ranked, _null_safe_on(df, ranked, pairs), "inner")
    return joined.drop(*[f"__k{i}" for i in range(len(names))])


def dense_rank(df: DataFrame, order_by: Sequence[SortKey | str], partition_by: Sequence[str] = (),
               out: str = "dense_rank", method: str = DISTRIBUTED,
               num_partitions: int | None = None) -> DataFrame:
    """Add ``out`` = DENSE_RANK() over ``order_by`` within ``partition_by``.

    The distinct order keys are ranked by the distributed running sum and joined
    back to the rows.
    """
    return _rank(df, order_by, partition_by, out, True, method, num_partitions)


def rank(df: DataFrame, order_by: Sequence[SortKey | str], partition_by: Sequence[str] = (),
         out: str = "rank", method: str = DISTRIBUTED, num_partitions: int | None = None) -> DataFrame:
    """Add ``out`` = RANK(): 1 + number of rows strictly earlier in the order."""
    return _rank(df, order_by, partition_by, out, False, method, num_partitions)
