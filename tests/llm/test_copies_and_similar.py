"""Exact copies and similar texts against brute-force versions on small made-up rows."""

from __future__ import annotations

import hashlib
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from orderflow.llm.components import connected_components
from orderflow.llm.exact_copies import drop_exact_copies, exact_copies
from orderflow.llm.frames import text_slices
from orderflow.llm.similar_texts import _links, choose_bands, drop_similar_texts, similar_texts

ODD_TEXTS = [None, "", "Same Text", "same text", "same text ", "É", "é", "x" * 300_000, "\n"]


def _rows(seed: int = 1) -> list[tuple]:
    rng = random.Random(seed)
    texts = ODD_TEXTS + [rng.choice(["hot", "other", "third"]) for _ in range(400)] + ["hot"] * 300
    return [(i * 7 % 1009, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_exact_copies_match_grouping_by_text(spark, keep):
    rows = _rows()
    lower = lambda t: "".join(c.lower() if "A" <= c <= "Z" else c for c in t or "")
    size = Counter(lower(t) for _, t in rows)
    pick = min if keep == "smallest" else max
    best = {text: pick(i for i, t in rows if lower(t) == text) for text in size}
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    got = {r["doc_id"]: tuple(r)[1:] for r in exact_copies(docs, keep=keep).collect()}
    assert got == {i: (best[lower(t)], size[lower(t)], best[lower(t)] == i,
                       hashlib.sha256(lower(t).encode()).hexdigest()) for i, t in rows}


def test_dropping_copies_keeps_columns_and_one_row_each(spark):
    docs = spark.createDataFrame(
        [(1, "a", "x"), (1, "a", "x"), (2, "A", "y"), (3, None, "z"), (None, "b", "w")],
        "doc_id long, text string, best string")
    kept = drop_exact_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == [
        (1, "a", "x"), (3, None, "z"), (None, "b", "w")]
    assert drop_exact_copies(docs.limit(0)).count() == 0


def _ngrams(text: str | None) -> frozenset:
    words = (text or "").lower().split()
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else None


def test_similar_texts_match_comparing_all_pairs(spark):
    rng = random.Random(4)
    base = [f"w{rng.randrange(500)}" for _ in range(120)]
    rows = [(0, None), (1, ""), (2, "one two"), (3, "One two"), (4, "one two")]
    for i in range(5, 700):  # more near copies than one block of a group holds
        words = list(base) if i < 620 else [f"v{rng.randrange(500)}" for _ in range(60)]
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = f"n{rng.randrange(10_000)}"
        rows.append((i, " ".join(words)))
    sets = {i: _ngrams(t) for i, t in rows}
    links, root = Counter(), {i: i for i in sets}
    some = [i for i in sets if sets[i]]
    for at, a in enumerate(some):
        for b in some[:at]:
            shared = len(sets[a] & sets[b])
            if shared >= 0.8 * (len(sets[a]) + len(sets[b]) - shared) - 1e-9:
                links.update((a, b))
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = {k: new if v == old else v for k, v in root.items()}
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: (r["class_id"], r["links"]) for r in similar_texts(docs).collect()}
    assert got == {i: (root[i], links[i]) for i in sets}


def test_similar_texts_of_repeated_rows_and_of_nothing(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (2, "c")], "doc_id long, text string")
    got = sorted(map(tuple, similar_texts(docs).select("doc_id", "class_id", "links").collect()))
    assert got == [(1, 1, 1), (1, 1, 1), (2, 2, 0)]
    assert similar_texts(docs.limit(0)).count() == 0


def test_repeated_id_with_another_text_is_a_row_of_its_own(spark):
    """Made-up rows: id 5 has two unrelated texts, and id 6 nearly copies one of them."""
    one, other = (" ".join(f"{letter}{i}" for i in range(90)) for letter in "ab")
    rows = [(5, one), (5, other), (6, other + " more"), (7, "short"), (None, other)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, row int")
    got = sorted(map(tuple, similar_texts(docs).collect()))
    assert got == [(5, 5, 0, 1), (5, 5, 1, 1), (6, 5, 1, 1), (7, 7, 0, 1)]
    left = drop_similar_texts(docs)
    assert left.columns == docs.columns
    assert {(r["doc_id"], r["text"]) for r in left.collect()} == set(rows) - {rows[2]}


def test_bands_reach_the_recall():
    bands, rows = choose_bands(0.8, 0.9995)
    assert 1 - (1 - 0.8 ** rows) ** bands >= 0.9995 and bands <= 32


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, 101), (7, 7), (101, 100)]
    got = dict(map(tuple, connected_components(
        spark.createDataFrame(edges, "x long, y long")).collect()))
    assert got == {**dict.fromkeys(range(61), 0), 100: 100, 101: 100}


def test_a_task_holds_about_a_megabyte_of_text_at_a_time():
    texts = ["x" * 300_000] * 20 + [None, "y" * 3_000_000, ""]
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts)], ["id", "text"])
    slices = [s.column(1).to_pylist() for s in text_slices(iter([batch]))]
    assert [t for some in slices for t in some] == texts
    assert max(sum(len(t or "") for t in some) for some in slices if len(some) > 2) <= 1 << 20


def test_comparing_two_full_blocks_takes_little_memory():
    rng = np.random.default_rng(1)
    sets = [np.unique(rng.integers(0, 20_000, 400).astype(np.uint64)) for _ in range(1024)]
    tracemalloc.start()
    linked = _links(sets, np.arange(512), np.arange(512, 1024), 0.01)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 40 << 20
    for a, b in ((0, 0), (3, 500), (511, 511)):
        both = len(np.intersect1d(sets[a], sets[512 + b]))
        assert linked[a, b] == (both >= 0.01 * (len(sets[a]) + len(sets[512 + b]) - both))
