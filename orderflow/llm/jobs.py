"""Corpus operators applied to whole tables; each job takes (spark, tables_folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.byte_bpe import round_trip_digests
from orderflow.llm.exact_copies import exact_copies
from orderflow.llm.frames import id_fold, read_table
from orderflow.llm.inner_products import largest_products
from orderflow.llm.language import identify_language, learn_profiles
from orderflow.llm.main_text import main_texts
from orderflow.llm.packing import pack_documents
from orderflow.llm.pitman_yor import score_texts
from orderflow.llm.quality import learn_quality, score_quality
from orderflow.llm.similar_texts import similar_texts
from orderflow.llm.token_counts import count_tokens


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_copy_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of equal document texts; the largest doc_id of each stays."""
    return exact_copies(read_table(spark, tables, "documents"), keep="largest")


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document; a third of them is held out from learning."""
    docs = read_table(spark, tables, "documents")
    held_out = id_fold("doc_id", 3) == 1
    profiles = learn_profiles(docs.where(~held_out))
    return identify_language(docs, profiles).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every document; a fifth of the labels is held out."""
    docs = read_table(spark, tables, "documents")
    held_out = id_fold("doc_id", 5) == 0
    model = learn_quality(docs, read_table(spark, tables, "labels").where(~held_out))
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted")


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Token pieces of all documents and their places in sequences of 2,048 tokens."""
    return pack_documents(read_table(spark, tables, "documents"),
                          tokenizer_file("byte_bpe_50k.json"))


def token_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Token count and digests of every document, encoded and decoded again."""
    return round_trip_digests(read_table(spark, tables, "documents"),
                              tokenizer_file("byte_bpe_multi_50k.tiktoken"))


def document_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    counts = count_tokens(read_table(spark, tables, "documents"),
                          tokenizer_file("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 512)


def vector_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The five largest inner products of every fiftieth vector with all others."""
    return largest_products(read_table(spark, tables, "embeddings"),
                            is_query=F.col("vec_id") % 50 == 0, k=5, scale=256)


def similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Near-copy class of every document and its number of similar documents."""
    return similar_texts(read_table(spark, tables, "documents"))


def page_main_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of every web page, without menus, adverts, footers and the like."""
    return main_texts(read_table(spark, tables, "pages"))


def language_model_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Log probability of every document; a seventh of them is held out from learning."""
    docs = read_table(spark, tables, "documents")
    held_out = id_fold("doc_id", 7) == 2
    scores = score_texts(docs, docs.where(~held_out))
    return scores.withColumn("held_out", held_out).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
