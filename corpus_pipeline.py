"""Cleans a document table step by step and packs what is left into sequences.

Every stage takes (spark, docs, tables_folder) and gets all rows that the stage
before it kept.  The filtering stages return the columns of ``docs``; the last
one returns the places of all token pieces.
"""

from __future__ import annotations

import uuid

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from orderflow.llm.exact_copies import drop_exact_copies
from orderflow.llm.frames import filter_texts, read_table
from orderflow.llm.jobs import tokenizer_file
from orderflow.llm.language import UNDETERMINED, learn_profiles
from orderflow.llm.packing import pack_documents
from orderflow.llm.quality import learn_quality
from orderflow.llm.similar_texts import drop_similar_texts
from orderflow.session import ensure_checkpoint_dir

QUALITY_THRESHOLD = 0.3


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents in one of the languages that the table's own labels teach.

    NULL texts and texts without letters have no language and go.
    """
    profiles = learn_profiles(docs)
    return filter_texts(docs, "text", lambda texts: [
        lang != UNDETERMINED for lang in profiles.predict(texts)[0]])


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the classifier, taught by the table of labels, finds good enough."""
    model = learn_quality(docs, read_table(spark, tables, "labels"))
    return filter_texts(docs, "text", lambda texts: np.asarray(
        model.score(texts) >= QUALITY_THRESHOLD))


def keep_one_of_equals(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Of documents with equal texts, the one with the smallest doc_id."""
    return drop_exact_copies(docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Of each group of near copies, the document with the smallest doc_id.

    Documents without doc_id can't be named as a copy and stay.
    """
    return drop_similar_texts(docs)


def pack(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token pieces of the documents and their places in sequences of 2,048 tokens."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_quality),
    ("exact copies", keep_one_of_equals),
    ("near copies", keep_one_of_similar),
    ("packing", pack),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the table ``documents``; return the packed pieces.

    Each stage's rows are written as Parquet below the shared checkpoint folder
    and read again, so a lost executor never sets the run back to its start.
    """
    folder = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid.uuid4()}"
    docs = read_table(spark, tables, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
