"""Hard negatives: rows of another label that score almost as high as a positive.

Candidates are dealt into parts, and each part is held in a cover tree.  One more
coordinate gives all vectors of a part the same length, so that a high inner product
with an anchor is a short distance to it, and the angle that a node covers bounds
the products of everything below it.  An anchor descends each tree from the most
promising node on.  It leaves out nodes whose products lie outside its score windows
or can't reach its best rows so far, and multiplies the vectors of the others, so
the answer is exact.  The trees are built once and searched twice: for positives,
then for the negatives in the windows that these positives set.
"""

from __future__ import annotations

import heapq
import math
import pickle

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderflow.llm.frames import checkpointed
from orderflow.llm.inner_products import scaled_vector

PART_VECTORS = 8192      # vectors of one cover tree
BLOCK_ANCHORS = 4096     # anchors that one task leads through it
LEAF_VECTORS = 32        # a node that covers no more isn't divided
_STEP = 256              # centres whose distances are computed at once
_SLACK = 1e-9            # of cosines, against rounding


class CoverTree:
    """Vectors below nodes that each cover a ball around one of them.

    The balls below a node have half its radius at most, and their centres lie further
    apart than that.  ``start`` and ``end`` delimit the vectors a node holds itself:
    those of small balls, which cost less to multiply than to bound.
    """

    def __init__(self, ids: np.ndarray, rows: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        vectors = vectors.astype(np.float64)
        squares = (vectors * vectors).sum(axis=1)
        self.longest = math.sqrt(squares.max())
        self._added = np.sqrt(np.maximum(0.0, squares.max() - squares))
        self._vectors, self._squares = vectors, squares
        self.centre, self.radius, self.start, self.end, self.below = [], [], [], [], []
        order: list[np.ndarray] = []
        self._divide(np.arange(len(vectors)), 0, order)
        order = np.concatenate(order)
        self.ids, self.rows, self.labels = ids[order], rows[order], labels[order]
        self.centres = vectors[self.centre]
        self.vectors = vectors[order]
        self.angle = 2 * np.arcsin(np.minimum(1.0, np.array(self.radius)
                                              / max(2 * self.longest, 1e-300)))
        del self._vectors, self._squares, self._added

    def _distances(self, some: np.ndarray, others: np.ndarray) -> np.ndarray:
        squared = (self._squares[some][:, None] + self._squares[others]
                   - 2 * (self._vectors[some] @ self._vectors[others].T)
                   + (self._added[some][:, None] - self._added[others]) ** 2)
        return np.sqrt(np.maximum(0.0, squared))

    def _divide(self, members: np.ndarray, centre: int, order: list[np.ndarray]) -> int:
        """Add the node of ``members`` around ``centre``, and all below it; return its number."""
        node, radius = len(self.centre), float(self._distances(np.array([centre]), members).max())
        self.centre.append(centre)
        self.radius.append(radius)
        self.below.append(np.empty(0, np.int64))
        self.start.append(sum(map(len, order)))
        self.end.append(0)
        balls: list[tuple[int, np.ndarray]] = []
        if radius == 0 or len(members) <= LEAF_VECTORS:
            order.append(members)
        else:
            left = np.concatenate([[centre], members[members != centre]])
            loose = []
            while len(left):
                some = left[:_STEP]
                near = self._distances(some, left) <= radius / 2
                near[np.arange(len(some)), np.arange(len(some))] = True
                free = np.ones(len(left), bool)
                for i, around in enumerate(near):
                    if free[i]:
                        ball = left[around & free]
                        free[around] = False
                        if len(ball) > LEAF_VECTORS:
                            balls.append((int(some[i]), ball))
                        else:
                            loose.append(ball)
                left = left[free]
            order += loose
        self.end[node] = sum(map(len, order))
        self.below[node] = np.array([self._divide(ball, c, order) for c, ball in balls], np.int64)
        return node

    def search(self, vector: np.ndarray, row: int, label: int, same: bool,
               windows: np.ndarray, k: int) -> tuple[list[tuple[np.ndarray, np.ndarray]], int]:
        """Ids and products of the k best vectors in each window; number of products computed.

        ``windows`` has a lowest and a highest product in each line.  Only rows of the
        same label, or only those of other labels, count, and never ``row`` itself.
        """
        length = float(np.linalg.norm(vector)) * self.longest
        best = [(np.empty(0, np.int64), np.empty(0))] * len(windows)
        needed = windows[:, 0].copy()
        waiting = [(-math.inf, 0, math.inf, -math.inf)]
        multiplied = 0
        while waiting:
            _, node, high, low = heapq.heappop(waiting)
            if high < needed.min():
                break
            if not ((high >= needed) & (low <= windows[:, 1])).any():
                continue
            a, b = self.start[node], self.end[node]
            multiplied += b - a
            product = self.vectors[a:b] @ vector
            useful = (product >= needed.min()) & (product <= windows[:, 1].max())
            found = a + np.flatnonzero(useful)
            found = found[((self.labels[found] == label) == same) & (self.rows[found] != row)]
            for w, (lowest, highest) in enumerate(windows):
                score = product[found - a]
                inside = (score >= max(lowest, needed[w])) & (score <= highest)
                if inside.any():
                    ids = np.concatenate([best[w][0], self.ids[found[inside]]])
                    score = np.concatenate([best[w][1], score[inside]])
                    top = np.lexsort((ids, -score))[:k]
                    best[w] = ids[top], score[top]
                    if len(top) == k:
                        needed[w] = score[top[-1]]
            below = self.below[node]
            if len(below):
                cosine = self.centres[below] @ vector / max(length, 1e-300)
                angle = np.arccos(np.clip(cosine, -1, 1))
                highs = np.cos(np.maximum(0, angle - self.angle[below])) + _SLACK
                lows = np.cos(np.minimum(np.pi, angle + self.angle[below])) - _SLACK
                for entry in zip((-highs * length).tolist(), below.tolist(),
                                 (highs * length).tolist(), (lows * length).tolist(), strict=True):
                    heapq.heappush(waiting, entry)
        return best, multiplied


def _trees(part: pd.DataFrame) -> pd.DataFrame:
    """Cover trees of one part's vectors, one for each dimension."""
    size = part["vector"].map(len)
    trees = {int(n): CoverTree(some["vec_id"].to_numpy(), some["row"].to_numpy(),
                               some["label"].to_numpy(), np.stack(some["vector"].to_list()))
             for n, some in part.groupby(size) if n}
    return pd.DataFrame({"part": part["part"].iloc[:1], "trees": [pickle.dumps(trees)]})


def _search_all(trees: DataFrame, parts: int, blocks: int, anchors: DataFrame, same: bool,
                k: int) -> DataFrame:
    """anchor (its row), window, vec_id, score: the k best of each window over all trees.

    ``anchors`` has row, label, vector and windows, a list of pairs of products.
    """
    places = trees.select("part", "trees", F.explode(
        F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    asking = anchors.select("row", "label", "vector", "windows", F.pmod(
        F.xxhash64("row"), F.lit(blocks)).cast("int").alias("block"),
        F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))

    def search(held: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = {"anchor": [], "window": [], "vec_id": [], "score": []}
        here = pickle.loads(held["trees"].iloc[0]) if len(held) else {}
        for row, label, vector, windows in zip(
                asked["row"], asked["label"], asked["vector"], asked["windows"], strict=True):
            tree = here.get(len(vector))
            if tree is None:
                continue
            best, _ = tree.search(np.asarray(vector, np.float64), row, label, same,
                                  np.array([list(w) for w in windows], np.float64), k)
            for window, (ids, scores) in enumerate(best):
                found["anchor"] += [row] * len(ids)
                found["window"] += [window] * len(ids)
                found["vec_id"] += ids.tolist()
                found["score"] += scores.tolist()
        return pd.DataFrame(found).astype("int64")

    near = places.groupBy("part", "block").cogroup(asking.groupBy("part", "block")).applyInPandas(
        search, "anchor long, window long, vec_id long, score long")
    rank = F.row_number().over(
        Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                   least_percent: int = 80, scale: int = 256, id_column: str = "vec_id",
                   vector_column: str = "embedding", label_column: str = "label") -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    Scores are inner products of the scaled whole-number vectors; higher ones come
    first, ties go to the smaller id.  An anchor's positives are its best other rows
    of the same label.  For each of them the best rows of another label are returned
    whose score is at most the positive's and at least ``least_percent`` of it; a
    positive without such rows gives none.  Rows without id or label, and vectors that
    are NULL, empty or hold NULL or non-finite components, take no part.  Rows equal
    in id, label and vector count once; other rows that repeat an id are rows of their
    own.  Vectors of different dimension don't meet.
    """
    rows = (vectors.select(F.col(id_column).cast("long").alias("vec_id"),
                           F.col(label_column).cast("long").alias("label"),
                           scaled_vector(F.col(vector_column), scale).alias("vector"),
                           F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
            .where("vec_id IS NOT NULL AND label IS NOT NULL AND size(vector) > 0")
            .groupBy("vec_id", "label", "vector").agg(F.max("is_anchor").alias("is_anchor")))
    rows = checkpointed(rows.withColumn("row", F.monotonically_increasing_id()))
    counts = rows.agg(F.count("*"), F.count_if("is_anchor")).first()
    parts = max(1, math.ceil(counts[0] / PART_VECTORS))
    blocks = max(1, math.ceil(counts[1] / BLOCK_ANCHORS))
    trees = checkpointed(
        rows.withColumn("part", F.pmod(F.xxhash64("row"), F.lit(parts)).cast("int"))
        .groupBy("part").applyInPandas(_trees, "part int, trees binary"))

    anchors = rows.where("is_anchor").select("row", "vec_id", "label", "vector")
    everything = F.array(F.array(F.lit(float("-inf")), F.lit(float("inf"))))
    best = checkpointed(_search_all(trees, parts, blocks, anchors.withColumn("windows", everything),
                                    True, positives))
    # In the order of their ranks, so that a window's number leads back to its positive.
    ranked = (best.groupBy(F.col("anchor").alias("row")).agg(
        F.sort_array(F.collect_list(F.struct("rank", "vec_id", "score"))).alias("positives")))
    windows = F.transform("positives", lambda p: F.array(
        p["score"] * least_percent / F.lit(100.0), p["score"].cast("double")))
    asking = anchors.join(ranked, "row").withColumn("windows", windows)
    mined = _search_all(trees, parts, blocks, asking, False, negatives)
    positive = F.get("positives", F.col("window").cast("int"))
    return (mined.withColumnRenamed("vec_id", "negative_id").withColumnRenamed("score", "found")
            .join(asking.select(F.col("row").alias("anchor"), "vec_id", "positives"), "anchor")
            .select(F.col("vec_id").alias("anchor_id"), positive["vec_id"].alias("positive_id"),
                    "rank", "negative_id", positive["score"].alias("positive_score"),
                    F.col("found").alias("negative_score")))
