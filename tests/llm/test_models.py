"""Language, quality and language-model operators on small made-up corpora."""

from __future__ import annotations

import random
from pathlib import Path

import numpy as np
import pytest

from orderflow.llm import pitman_yor
from orderflow.llm.language import identify_language, learn_profiles
from orderflow.llm.pitman_yor import PitmanYorModel, draw_tables, fit, score_texts
from orderflow.llm.quality import (
    SAMPLE_FEATURES,
    feature_shares,
    learn_quality,
    score_quality,
    text_features,
)

SYLLABLES = {"aa": ["tha", "the", "ing", "was", "her"], "bb": ["ción", "ado", "que", "los", "ara"]}


def _text(lang: str, rng: random.Random, words: int = 30) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(words))


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    """Made-up documents in two invented languages; a third repeat one word."""
    rng = random.Random(9)
    rows = []
    for i in range(300):
        lang = rng.choice(["aa", "bb"])
        text = _text(lang, rng)
        rows.append((i, f"{text.split()[0]} " * 30 if i % 3 == 0 else text, lang, int(i % 3 > 0)))
    return rows


SCHEMA = "doc_id long, text string, lang string, quality int"


def test_language_of_unseen_texts(spark, corpus):
    profiles = learn_profiles(spark.createDataFrame([*corpus[:200], (-1, None, "aa", 1),
                                                     (-2, "x", None, 1)], SCHEMA))
    asked = [*corpus[200:], (-1, None, None, None), (-2, "12 !", None, None)]
    got = {r["doc_id"]: r for r in identify_language(
        spark.createDataFrame(asked, SCHEMA), profiles).collect()}
    assert np.mean([got[i]["lang_pred"] == lang for i, _, lang, _ in corpus[200:]]) > 0.97
    assert (got[-1]["lang_pred"], got[-2]["lang_pred"], got[-1]["score"]) == ("und", "und", 0.0)
    assert all(0 <= r["score"] <= 1 for r in got.values())


def test_language_without_labelled_texts(spark, corpus):
    docs = spark.createDataFrame(corpus[:3], SCHEMA)
    rows = identify_language(docs, learn_profiles(docs.limit(0))).collect()
    assert [r["lang_pred"] for r in rows] == ["und"] * 3


def test_quality_of_unseen_texts(spark, corpus):
    docs = spark.createDataFrame([*corpus, (-1, None, None, None), (-2, "", None, None)], SCHEMA)
    labels = docs.where("doc_id between 0 and 199").select("doc_id", "quality")
    model = learn_quality(docs, labels.union(labels.limit(2)))
    got = {r["doc_id"]: r for r in score_quality(docs, model).collect()}
    assert np.mean([got[i]["predicted"] == q for i, _, _, q in corpus[200:]]) > 0.95
    assert got[-1]["score"] == got[-2]["score"] and 0 <= got[-1]["score"] <= 1
    nothing = learn_quality(docs, labels.limit(0))
    assert {r["score"] for r in score_quality(docs, nothing).collect()} == {0.5}


def test_model_probabilities_sum_to_one(spark, corpus):
    model = fit(spark.createDataFrame(corpus, SCHEMA))
    new = spark.createDataFrame([(1,)], "word long")
    contexts = model.contexts.select("context").union(new)
    words = model.words.select("word").union(new)
    rows = model.chances(contexts.crossJoin(words)).groupBy("context").agg({"chance": "sum"}).collect()
    assert len(rows) > 100 and np.allclose([r[1] for r in rows], 1, atol=1e-9)


@pytest.mark.parametrize("partitions", ["3", "40"])
def test_size_of_the_texts_sets_the_number_of_shards(spark, corpus, monkeypatch, partitions):
    docs = spark.createDataFrame(corpus, SCHEMA)
    size = sum(len((text or "").encode()) for _, text, *_ in corpus)
    monkeypatch.setattr(pitman_yor, "_SHARD_BYTES", size // 6 + 1)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        model = fit(docs)
        assert model.shards == model.keys.count() == 6 and 1 < model.pairs.count() <= 6
        tokens = model.contexts.select("context").limit(3).crossJoin(
            model.words.select("word").union(spark.createDataFrame([(1,)], "word long")))
        rows = model.chances(tokens).groupBy("context").agg({"chance": "sum"}).collect()
        assert np.allclose([r[1] for r in rows], 1, atol=1e-9)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_only_repeated_pairs_are_seated_anew(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "one two three"), (2, "five one two six")], "doc_id long, text string")
    moved, sweep = [], pitman_yor._sweep
    monkeypatch.setattr(pitman_yor, "_sweep", lambda pairs, *more: moved.append(pairs) or sweep(pairs, *more))
    fit(docs)
    assert len(moved) == pitman_yor.SWEEPS
    for pairs in moved:
        assert [pitman_yor._unpacked(r["arrays"][3]).tolist() for r in pairs.collect()] == [[2]]


def test_model_of_texts_without_repeated_pairs(spark):
    docs = spark.createDataFrame([(1, "one two three"), (2, "five six")], "doc_id long, text string")
    model = fit(docs)
    new = spark.createDataFrame([(1,)], "word long")
    tokens = model.contexts.select("context").crossJoin(model.words.select("word").union(new))
    rows = model.chances(tokens).groupBy("context").agg({"chance": "sum"}).collect()
    assert len(rows) == 6 and np.allclose([r[1] for r in rows], 1, atol=1e-9)


def test_the_word_before_tells_the_next(spark):
    texts = ["redat apple", "bluat berry"] * 20 + ["redat berry"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["score"] for r in score_texts(docs, docs.where("doc_id < 40")).collect()}
    assert got[0] > got[40] + 0.5


def test_scores_of_unseen_texts_beat_word_frequencies(spark, corpus):
    docs = spark.createDataFrame([*corpus, corpus[0], (-1, None, None, None)], SCHEMA)
    rows = score_texts(docs, docs.where("doc_id between 0 and 199")).collect()
    assert len(rows) == len(corpus) + 2
    unseen = [r for r in rows if r["doc_id"] >= 200]
    assert sum(r["score"] for r in unseen) > sum(r["base_score"] for r in unseen)
    assert all(r["score"] < 0 for r in rows)
    first = [r for r in rows if r["doc_id"] == corpus[0][0]]
    assert len(first) == 2 and first[0] == first[1] and first[0]["n_tokens"] == 31
    assert [r["n_tokens"] for r in rows if r["doc_id"] == -1] == [1]
    nothing = score_texts(docs, docs.limit(0)).collect()
    assert {(r["n_known"], r["base_score"], r["score"]) for r in nothing} == {(0, 0.0, 0.0)}


def test_more_weight_opens_more_tables():
    rng = np.random.default_rng(1)
    customers = np.full(2000, 50)
    few = draw_tables(customers, np.full(2000, 0.1), 0.5, rng)
    many = draw_tables(customers, np.full(2000, 5.0), 0.5, rng)
    assert 1 <= few.min() and many.max() <= 50 and few.mean() < many.mean()
    expected = np.zeros(2000)  # one customer at a time
    for i in range(2000):
        tables = 1
        for seated in range(1, 50):
            tables += rng.random() < 5.0 / (5.0 + seated - 0.5 * tables)
        expected[i] = tables
    assert abs(many.mean() - expected.mean()) < 0.5
    assert PitmanYorModel(1).tokens == 0


def test_long_training_texts_send_a_bounded_number_of_features():
    text = " ".join(f"w{i * 7919}" for i in range(40_000))
    buckets, share = feature_shares(text)
    assert len(buckets) == len(share) == SAMPLE_FEATURES < len(np.unique(text_features(text)))
    assert abs(share.sum() - 1) < 1e-9
    assert len(feature_shares("short text")[0]) == len(np.unique(text_features("short text")))


def test_scoring_keeps_little_scratch_data(spark, scratch):
    rng = random.Random(4)
    words = 200_000  # made up; nearly all pairs of neighbours are different
    docs = spark.createDataFrame(
        [(i, " ".join(f"w{rng.randrange(20_000)}" for _ in range(words // 100))) for i in range(100)],
        "doc_id long, text string")
    before = spark.sparkContext.getCheckpointDir()
    spark.sparkContext.setCheckpointDir(scratch)
    try:
        assert score_texts(docs, docs).where("n_known = n_tokens").count() == 100
    finally:
        spark.sparkContext.setCheckpointDir(before.rsplit("/", 1)[0])
    kept = sum(p.stat().st_size for p in Path(scratch).rglob("part-*"))
    assert kept < 20 * words
