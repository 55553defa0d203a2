"""Hard negatives against sorting all products, and the pruning of the cover tree."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderflow.llm import hard_negatives as module
from orderflow.llm.hard_negatives import CoverTree, hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, part int, row int"


def expected(rows: list[tuple], every: int) -> set[tuple]:
    """Rows are (id, vector, label) without odd values; products are of whole numbers."""
    rows = [(i, [math.floor(256 * np.float32(x).item()) for x in v], l) for i, v, l in rows]
    found = set()
    for a, (anchor, vector, label) in enumerate(rows):
        if anchor % every:
            continue
        scored = sorted((-sum(map(lambda x, y: x * y, vector, v)), i, l)
                        for b, (i, v, l) in enumerate(rows) if b != a and len(v) == len(vector))
        for score, positive, _ in [s for s in scored if s[2] == label][:5]:
            inside = [(s, i) for s, i, l in scored
                      if l != label and 80 * -score <= 100 * -s <= 100 * -score]
            found |= {(anchor, positive, rank + 1, i, -score, -s)
                      for rank, (s, i) in enumerate(inside[:5])}
    return found


@pytest.mark.parametrize("spread", [0.02, 1.0])
def test_equals_sorting_all_products(spark, monkeypatch, spread):
    """Close groups and scattered vectors, many ties, over several trees and blocks."""
    monkeypatch.setattr(module, "PART_VECTORS", 150)
    monkeypatch.setattr(module, "BLOCK_ANCHORS", 20)
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(8, 6))
    vectors = centres[rng.integers(0, 8, 500)] + spread * rng.normal(size=(500, 6))
    vectors[100:160] = vectors[100]  # one vector under many ids
    rows = [(i, v.astype(np.float32).tolist(), int(l)) for i, (v, l) in enumerate(
        zip(vectors, rng.integers(0, 4, 500), strict=True))]
    rows += [(700, [1.0, 2.0], 1), (701, [1.0, 2.5], 1), (703, [1.0, 2.1], 2)]  # other dimension
    odd = [(None, [1.0] * 6, 1), (900, None, 1), (800, [1.0] * 6, None), (910, [], 1),
           (920, [None] * 6, 1), (930, [float("nan")] * 6, 1), (940, [float("inf")] * 6, 1)]
    docs = spark.createDataFrame([(*r, 0, 0) for r in [*rows, *odd, rows[3]]], SCHEMA)
    result = hard_negatives(docs, F.col("vec_id") % 10 == 0).collect()
    want = expected(rows, 10)
    assert len(want) > 100
    assert len(result) == len(want) and {tuple(r) for r in result} == want


def test_repeated_id_with_another_vector(spark):
    rows = [(0, [1.0, 0.0], 1), (0, [0.0, 1.0], 1), (1, [0.9, 0.9], 1), (2, [0.8, 0.8], 2)]
    docs = spark.createDataFrame([(*r, 0, 0) for r in rows], SCHEMA)
    result = [tuple(r) for r in hard_negatives(docs, F.col("vec_id") == 0).collect()]
    assert sorted(result) == [(0, 1, 1, 2, 256 * 230, 256 * 204)] * 2


def test_empty_table_and_no_anchor(spark):
    docs = spark.createDataFrame([(1, [1.0], 1, 0, 0), (2, [1.0], 2, 0, 0)], SCHEMA)
    assert hard_negatives(docs, F.lit(None).cast("boolean")).count() == 0
    assert hard_negatives(docs.limit(0), F.lit(True)).count() == 0


def test_balls_outside_the_window_are_skipped():
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(50, 16)) * 300
    vectors = np.floor(np.repeat(centres, 100, axis=0) + 5 * rng.normal(size=(5000, 16)))
    ids = np.arange(5000)
    tree = CoverTree(ids, ids, ids % 3, vectors)
    for row in range(0, 5000, 250):
        product = vectors @ vectors[row]
        high = np.sort(product)[-200]
        ((found, scores),), multiplied = tree.search(
            vectors[row], row, row % 3, False, np.array([[0.8 * high, high]]), 5)
        fits = (ids % 3 != row % 3) & (product <= high) & (product >= 0.8 * high)
        best = sorted(zip(-product[fits], ids[fits], strict=True))[:5]
        assert best == list(zip(-scores, found, strict=True))
        assert multiplied < 1500
