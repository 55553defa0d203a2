"""The stages of the corpus pipeline on a small made-up table."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_drop_what_they_reject_and_keep_the_rest(spark, scratch):
    rng = random.Random(5)
    text = lambda: " ".join("".join(rng.choices(["tha", "ing", "ou", "er"], k=3)) for _ in range(60))
    good = [(i, text(), "en", "s", "extra") for i in range(60)]
    copied = good[0][1].split()
    near = " ".join([*copied[:-1], "changed"])
    bad = [(100 + i, f"{rng.choice(copied)} " * 40, "en", "s", "extra") for i in range(30)]
    rows = [*good, *bad, (200, good[1][1].upper(), "en", None, None), (201, near, "en", "s", None),
            (202, None, None, None, None), (203, "12 34", "en", "s", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, id string")
    spark.createDataFrame([(i, int(i < 100)) for i, *_ in [*good, *bad]], "doc_id long, quality int"
                          ).write.parquet(f"{scratch}/labels.parquet")
    docs.write.parquet(f"{scratch}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        assert docs.columns == ["doc_id", "text", "lang", "source", "id"], name
    left = {r["doc_id"] for r in docs.collect()}
    assert left >= set(range(60)) - {0, 1} and not left & {202, 203} and not left & set(range(100, 130))
    assert len(left & {0, 201}) == 1 and 1 in left
    packed = corpus_pipeline.run(spark, scratch)
    assert {r["doc_id"] for r in packed.select("doc_id").distinct().collect()} == left
