"""Join helpers for the large line tables.

Left joins from PO lines use keys that are often NULL (a fifth of the lines
have no sales-order item, a tenth no container).  Hash partitioning sends all
NULL keys to one shuffle partition, so one task would carry them all although
they can never match.  ``left_join_spread_nulls`` adds a salt that is 0 for
every non-NULL key and a row-hash bucket for NULL keys: NULL rows spread over
``buckets`` partitions and matching rows are unchanged.

A few keys can be busy without being NULL: one container holds a tenth of all
lines.  ``left_join_spread_busy`` finds such keys first and spreads their rows
too, so the join doesn't rely on skew handling at run time.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_NULL_BUCKETS = 256


def left_join_spread_nulls(
    left: DataFrame,
    right: DataFrame,
    left_keys: Sequence[str],
    right_keys: Sequence[str],
    spread_by: Sequence[str],
    buckets: int = DEFAULT_NULL_BUCKETS,
) -> DataFrame:
    """``left LEFT JOIN right ON left_keys = right_keys`` with NULL keys spread.

    ``spread_by`` names left columns that vary between rows (e.g. the line
    key); their hash picks the bucket of a NULL-key row, deterministically, so
    a recomputed partition after an executor loss lands in the same place.
    Right-side key columns are dropped from the result.
    """
    if len(left_keys) != len(right_keys):
        raise ValueError("left_keys and right_keys differ in length")
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in left_keys])
    salt_l = F.when(any_null, F.pmod(F.xxhash64(*[F.col(c) for c in spread_by]),
                                     F.lit(buckets))).otherwise(F.lit(0))
    l = left.withColumn("__salt", salt_l.cast("long"))
    # Zero for every row, written so that the optimizer cannot fold it to a
    # constant and drop it from the join keys.
    rk = [f"__rk{i}" for i in range(len(right_keys))]
    r = right.select(
        *[F.col(k).alias(a) for k, a in zip(right_keys, rk)],
        *[c for c in right.columns if c not in right_keys],
    )
    r = r.withColumn("__salt_r", F.pmod(F.xxhash64(*[F.col(a) for a in rk]), F.lit(1)).cast("long"))
    cond: Column = reduce(
        lambda a, b: a & b,
        [l[k] == r[a] for k, a in zip(left_keys, rk)] + [l["__salt"] == r["__salt_r"]],
    )
    return l.join(r, cond, "left").drop("__salt", "__salt_r", *rk)


def busy_keys(df: DataFrame, key: str, share: float = 0.001) -> DataFrame:
    """Values of ``key`` that at least ``share`` of the rows have, so 1 / ``share`` at most."""
    total = df.select(F.count(F.lit(1))).scalar()
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
    return counts.where(F.col("__n") >= total * F.lit(share)).select(key)


def left_join_spread_busy(left: DataFrame, right: DataFrame, key: str, busy: DataFrame,
                          spread_by: Sequence[str], buckets: int = DEFAULT_NULL_BUCKETS) -> DataFrame:
    """``left LEFT JOIN right USING (key)`` with NULL and busy keys spread over many tasks.

    Rows of ``left`` with a key in ``busy`` are dealt into ``buckets`` by their
    ``spread_by`` columns, and the few matches of such a key are repeated for every
    bucket.  ``busy`` comes from ``busy_keys``, which bounds what is broadcast here.
    """
    names = F.broadcast(busy.select(F.col(key).alias("__busy")))
    dealt = F.pmod(F.xxhash64(*spread_by), F.lit(buckets)).cast("int")
    l = left.join(names, F.col(key) == F.col("__busy"), "left").withColumn(
        "__salt", F.when(F.col(key).isNull() | F.col("__busy").isNotNull(), dealt).otherwise(0))
    salts = F.when(F.col("__busy").isNotNull(), F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(
        F.array(F.lit(0)))
    r = right.join(names, F.col(key) == F.col("__busy"), "left").withColumn("__salt", F.explode(salts))
    joined = l.drop("__busy").join(r.drop("__busy"), [key, "__salt"], "left")
    return joined.select(*left.columns, *[c for c in right.columns if c != key])
