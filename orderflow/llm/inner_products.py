"""Exact search for the largest inner products, pruned by vector length.

All vectors are sorted by length into buckets.  While a query walks the buckets
from the longest vectors to the shortest, its k-th best product so far sets the
cosine that a vector of a bucket must reach.  Above 1 the bucket is skipped; a
high cosine confines the largest coordinates of the query to narrow ranges, and
only vectors within them are multiplied; otherwise those long enough are.
Every product that could matter is computed, so the answer is exact.

All queries search the longest vectors first.  Each takes its k-th best product along
to the others and goes only to the parts whose longest vector can still reach it.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderflow.llm.frames import checkpointed

BUCKET_ROWS = 1024       # vectors that share one cosine threshold
TASK_VECTORS = 8192      # vectors that one task walks through
TASK_QUERIES = 4096      # queries that walk them together
_FOCUS = 3               # query coordinates checked against their ranges
_HIGH_COSINE = 0.5       # from here on ranges are narrow enough to pay
_SLACK = 1e-9            # of cosines and lengths, against rounding
_NO_ID = np.iinfo(np.int64).max


def scaled_vector(vector: Column, scale: int = 256) -> Column:
    """floor(scale * x) of every component; NULL unless all are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) < F.lit(float("inf"))))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k best of each row: highest score first, then smallest id."""
    order = np.lexsort((ids, -scores), axis=1)[:, :k]
    return np.take_along_axis(ids, order, 1), np.take_along_axis(scores, order, 1)


def search_products(query_rows: np.ndarray, queries: np.ndarray, rows_of: np.ndarray,
                    ids: np.ndarray, vectors: np.ndarray, k: int, floor: np.ndarray
                    ) -> tuple[np.ndarray, np.ndarray]:
    """Ids and products of the k best vectors per query, without the query's own row.

    Products below a query's ``floor`` may be left out.  Missing places have a product
    of -inf.
    """
    best_ids = np.full((len(queries), k), _NO_ID)
    best = np.full((len(queries), k), -np.inf)
    query_length = np.linalg.norm(queries, axis=1)
    unit_queries = queries / np.maximum(query_length, 1e-300)[:, None]
    focus = np.argsort(-np.abs(queries), axis=1)[:, :_FOCUS]
    length = np.linalg.norm(vectors, axis=1)
    order = np.argsort(-length, kind="stable")
    for low in range(0, len(order), BUCKET_ROWS):
        rows = order[low:low + BUCKET_ROWS]
        longest = length[rows[0]]
        reach = query_length * longest
        to_beat = np.maximum(best[:, -1], floor)
        needed = np.where(np.isneginf(to_beat), -1.0, to_beat / np.maximum(reach, 1e-300))
        alive = needed <= 1 + _SLACK
        pruned = alive & (needed >= _HIGH_COSINE)
        full = np.flatnonzero(alive & ~pruned)
        if len(full):
            # Only vectors long enough for the least demanding of these queries.
            enough = length[rows] >= longest * max(0.0, needed[full].min()) * (1 - _SLACK)
            some = np.sort(rows[enough])
            product = queries[full] @ vectors[some].T
            product[query_rows[full][:, None] == rows_of[some][None, :]] = -np.inf
            found = np.broadcast_to(ids[some], product.shape)
            if product.shape[1] > 4 * k:  # every id that ties with the k-th stays in play
                edge = np.partition(product, -k, axis=1)[:, -k]
                most = int((product >= edge[:, None]).sum(axis=1).max())
                if most < product.shape[1] // 2:
                    top = np.argpartition(-product, most - 1, axis=1)[:, :most]
                    found, product = ids[some][top], np.take_along_axis(product, top, 1)
            best_ids[full], best[full] = _best(
                np.hstack([best_ids[full], found]), np.hstack([best[full], product]), k)
        if pruned.any():
            units = (vectors[rows] / np.maximum(length[rows], 1e-300)[:, None]).T.copy()
            for q in np.flatnonzero(pruned):
                spread = math.acos(min(1.0, needed[q] * (1 - _SLACK)))
                inside = np.ones(len(rows), bool)
                for f in focus[q]:
                    angle = math.acos(max(-1.0, min(1.0, unit_queries[q, f])))
                    inside &= units[f] >= math.cos(min(math.pi, angle + spread)) - _SLACK
                    inside &= units[f] <= math.cos(max(0.0, angle - spread)) + _SLACK
                some = rows[inside]
                product = vectors[some] @ queries[q]
                good = (product >= to_beat[q]) & (rows_of[some] != query_rows[q])
                if good.any():
                    found, score = _best(np.hstack([best_ids[q], ids[some][good]])[None],
                                         np.hstack([best[q], product[good]])[None], k)
                    best_ids[q], best[q] = found[0], score[0]
    return best_ids, best


def largest_products(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256,
                     id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """query_id, rank (from 1), vec_id, score of each query's k largest products.

    Products are of the scaled whole-number vectors; ties go to the smaller id.
    A query meets every row but its own, fewer than k if there are no more.  Rows
    without id, and vectors that are NULL or hold NULL or non-finite components,
    take no part.  Rows equal in id and vector count once; other rows that repeat an
    id are rows of their own.  Vectors of different dimension don't meet.
    """
    valid = (vectors.select(F.col(id_column).cast("long").alias("vec_id"),
                            scaled_vector(F.col(vector_column), scale).alias("vector"),
                            F.coalesce(is_query, F.lit(False)).alias("is_query"))
             .where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull())
             .groupBy("vec_id", "vector").agg(F.max("is_query").alias("is_query"))
             .withColumn("length", F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)))
    counts = valid.agg(F.count("*"), F.count_if("is_query")).first()
    parts = max(1, math.ceil(counts[0] / TASK_VECTORS))
    blocks = max(1, math.ceil(counts[1] / TASK_QUERIES))
    # Range splitters on (length, id) give parts of like size even if all lengths are equal.
    sorted_parts = checkpointed(
        valid.repartitionByRange(parts, F.desc("length"), "vec_id")
        .select("vec_id", "vector", "is_query", F.spark_partition_id().alias("part"),
                "length", F.monotonically_increasing_id().alias("row")))

    left = sorted_parts.select("row", "vec_id", "vector", "part", F.explode(
        F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    queries = sorted_parts.where("is_query").select(
        "row", "vec_id", "vector", "length",
        F.pmod(F.xxhash64("row"), F.lit(blocks)).cast("int").alias("block"))

    def search(candidates: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        sizes = candidates["vector"].map(len), queries["vector"].map(len)
        for size in set(sizes[0]) & set(sizes[1]):
            c, q = candidates[sizes[0] == size], queries[sizes[1] == size]
            query_ids, query_rows = q["vec_id"].to_numpy(), q["row"].to_numpy()
            ids, score = search_products(
                query_rows, np.stack(q["vector"].to_list()).astype(np.float64), c["row"].to_numpy(),
                c["vec_id"].to_numpy(), np.stack(c["vector"].to_list()).astype(np.float64), k,
                q["floor"].to_numpy())
            row, place = np.nonzero(~np.isneginf(score))
            found.append(pd.DataFrame({"row": query_rows[row], "query_id": query_ids[row], "vec_id": ids[row, place],
                                       "score": score[row, place].astype(np.int64)}))
        if not found:
            return pd.DataFrame({"row": [], "query_id": [], "vec_id": [], "score": []}).astype("int64")
        return pd.concat(found)

    def met(asking: DataFrame) -> DataFrame:
        # New names keep the columns apart from those of ``left``, which has the same origin.
        own = asking.select(*(F.col(c).alias(c) for c in (
            "row", "vec_id", "vector", "floor", "part", "block")))
        return (left.groupBy("part", "block").cogroup(own.groupBy("part", "block"))
            .applyInPandas(search, "row long, query_id long, vec_id long, score long"))

    near = met(queries.withColumns({"floor": F.lit(float("-inf")), "part": F.lit(0)}))
    if parts > 1:
        near = checkpointed(near)
        floors = near.groupBy("row").agg(
            F.when(F.count("*") >= k, F.min("score").cast("double")).alias("floor"))
        others = sorted_parts.where("part > 0").groupBy("part").agg(F.max("length").alias("longest"))
        reach = F.sqrt("length") * F.sqrt("longest") * (1 + _SLACK)
        near = near.union(met(
            queries.join(floors, "row", "left").fillna(float("-inf"), "floor")
            .withColumn("part", F.explode(F.sequence(F.lit(1), F.lit(parts - 1))))
            .join(others, "part").where(reach >= F.col("floor"))))
    rank = F.row_number().over(
        Window.partitionBy("row").orderBy(F.desc("score"), "vec_id"))
    return (near.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
