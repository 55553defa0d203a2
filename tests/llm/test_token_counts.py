"""Token counts against the tokenizers library, text by text."""

from __future__ import annotations

import os
import random

import pytest

from orderflow.llm import token_counts
from orderflow.llm.jobs import document_token_counts
from orderflow.llm.token_counts import count_tokens

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def odd_texts() -> list[str | None]:
    """Made-up texts with special strings, rare words, marks and spaces, some repeated."""
    rng = random.Random(5)
    words = ["the", "an", "<|endoftext|>", "<|endoftext", "it's", "  ", "\n", "é", "　",
             "12", "!!", "x" * 3000, "\U0001F600", "\u0000"]
    texts = ["".join(rng.choice(words) + rng.choice(["", " ", chr(rng.randrange(97, 600))])
                     for _ in range(rng.randrange(60))) for _ in range(400)]
    return [None, "", " ", "<|endoftext|>", "<|endoftext|><|endoftext|> a", *texts, texts[0]]


def expected(texts: list[str | None]) -> list[tuple[int, int]]:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(TOKENIZER)
    return [(len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False).ids))
            for t in texts]


@pytest.mark.parametrize("share", [token_counts.FREQUENT_SHARE, 0.01, 2.0])
def test_counts_equal_the_library(spark, odd_texts, monkeypatch, share):
    """Whatever share of the pre-tokens is broadcast: all, some or none."""
    monkeypatch.setattr(token_counts, "FREQUENT_SHARE", share)
    docs = spark.createDataFrame(
        [(i, t, "x", 1) for i, t in enumerate(odd_texts)],
        "doc_id long, text string, piece string, tokens int").repartition(3)
    rows = sorted(count_tokens(docs, TOKENIZER).collect())
    assert [tuple(r)[1:] for r in rows] == expected(odd_texts)


def test_repeated_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one two"), (1, "one two"), (None, "three"), (1, None)],
                                 "doc_id long, text string")
    rows = [tuple(r) for r in count_tokens(docs, TOKENIZER).collect()]
    assert sorted(rows, key=str) == sorted([(1, 7, 2), (1, 7, 2), (None, 5, 1), (1, 0, 0)], key=str)
    assert count_tokens(docs.limit(0), TOKENIZER).count() == 0


def test_whole_table(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("doc_id", "text")
    texts = dict(docs.collect())
    rows = document_token_counts(spark, f"{data_dir}/sf0.001").collect()
    found = {r["doc_id"]: (r["n_bytes"], r["n_tokens"], r["over_limit"]) for r in rows}
    assert found == {id_: (*counts, counts[1] > 512) for id_, counts in
                     zip(texts, expected(list(texts.values())), strict=True)}
