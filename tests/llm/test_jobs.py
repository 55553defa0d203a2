"""The corpus jobs on small tables, against results computed row by row."""

from __future__ import annotations

import base64
import hashlib
import math
import os
import re
import zlib
from collections import Counter, defaultdict

import pytest

from orderflow.llm import jobs
from orderflow.llm.language import identify_language, learn_profiles
from orderflow.llm.packing import pack_documents
from orderflow.llm.pretokens import SPLIT_PATTERN
from orderflow.llm.quality import learn_quality, score_quality


def fold(doc_id: int, folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % folds


def sha(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def documents(spark, folder):
    return {r["doc_id"]: r for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def test_word_frequency_scores(spark, folder, documents):
    words = {i: [*re.findall(r"[^ \t-\r]+", (r["text"] or "").encode().lower().decode()), "\n"]
             for i, r in documents.items()}
    counts = Counter(w for i, some in words.items() if fold(i, 7) != 2 for w in some)
    total = sum(counts.values())
    rows = jobs.language_model_scores(spark, folder).collect()
    assert len(rows) == len(documents)
    better = 0
    for r in rows:
        some = words[r["doc_id"]]
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in some)
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (
            fold(r["doc_id"], 7) == 2, len(some), sum(w in counts for w in some), total)
        assert r["base_score"] == pytest.approx(base) and r["score"] <= 0
        better += r["score"] > base
    assert better > 0.8 * len(rows)


def test_languages_of_held_out_documents(spark, folder, documents):
    rows = jobs.document_languages(spark, folder).collect()
    known = [r["lang_pred"] == documents[r["doc_id"]]["lang"] for r in rows
             if r["held_out"] and documents[r["doc_id"]]["lang"]]
    assert {r["doc_id"]: r["held_out"] for r in rows} == {i: fold(i, 3) == 1 for i in documents}
    assert sum(known) >= 0.9 * len(known) > 0


def test_quality_of_held_out_documents(spark, folder, documents):
    rows = {r["doc_id"]: r for r in jobs.document_quality(spark, folder).collect()}
    assert {i: r["held_out"] for i, r in rows.items()} == {i: fold(i, 5) == 0 for i in documents}
    assert all(r["predicted"] == (r["score"] >= 0.3) for r in rows.values())
    labels = spark.read.parquet(f"{folder}/labels.parquet").collect()
    right = [rows[r["doc_id"]]["predicted"] == r["quality"] for r in labels if fold(r["doc_id"], 5) == 0]
    assert sum(right) >= 0.8 * len(right)


def test_digests_of_token_ids(spark, folder, documents):
    import tiktoken

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    other = tiktoken.Encoding("other", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for r in jobs.token_round_trip(spark, folder).collect():
        text = documents[r["doc_id"]]["text"] or ""
        ids = other.encode_ordinary(text)
        assert (r["n_tokens"], r["ids_sha256"], r["decoded_sha256"]) == (
            len(ids), sha(",".join(map(str, ids))), sha(text))


def test_groups_of_equal_texts(spark, folder, documents):
    groups = defaultdict(list)
    for i, r in documents.items():
        groups[(r["text"] or "").encode().lower()].append(i)
    want = {i: (max(ids), len(ids), i == max(ids), sha(text)) for text, ids in groups.items() for i in ids}
    got = {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"], r["text_sha256"])
           for r in jobs.exact_copy_groups(spark, folder).collect()}
    assert got == want


def test_empty_tables(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    assert identify_language(docs.limit(0), learn_profiles(docs)).count() == 0
    assert score_quality(docs.limit(0), learn_quality(docs, labels.limit(0))).count() == 0
    assert pack_documents(docs.limit(0), jobs.tokenizer_file("byte_bpe_50k.json")).count() == 0
