"""Join of texts whose word n-gram sets have a high Jaccard similarity.

MinHash signatures are cut into bands, with as many rows and bands as the wanted
recall needs, and shuffled on the hash of each band.  Texts that share a band
are candidates; chains of candidates form groups, and inside a group the full
n-gram sets of all pairs are compared.  Texts with equal sets are compared once.
A large group is cut into blocks and every pair of blocks is its own task, so no
task holds more than two blocks and no pair is written out: what leaves a task
is one row per text with its number of links.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm.components import connected_components
from orderflow.llm.frames import checkpointed, text_slices
from orderflow.llm.hashes import mix, word_hashes

NGRAM_WORDS = 5
SIMILARITY = 0.8
RECALL = 0.9995          # of pairs exactly at the similarity; higher above it
_MOST_BANDS = 32
_BLOCK_TEXTS = 512
_TABLE_CELLS = 1 << 20   # of the table of texts and n-grams that is held at a time


def choose_bands(similarity: float, recall: float, most_bands: int = _MOST_BANDS
                 ) -> tuple[int, int]:
    """(bands, rows): the most selective rows that reach ``recall`` within ``most_bands``."""
    best = (most_bands, 1)
    for rows in range(1, 33):
        miss = 1 - similarity ** rows
        bands = 1 if miss <= 0 else math.ceil(math.log(1 - recall) / math.log(miss))
        if bands > most_bands:
            break
        best = (max(1, bands), rows)
    return best


def ngram_set(text: str | None, words: int = NGRAM_WORDS) -> np.ndarray:
    """Sorted distinct hashes of all word n-grams; a shorter text is one n-gram."""
    hashes = word_hashes(text or "")
    if not len(hashes):
        return hashes
    width = min(words, len(hashes))
    grams = np.zeros(len(hashes) - width + 1, np.uint64)
    for k in range(width):
        grams = mix(grams) + hashes[k:len(hashes) - width + 1 + k]
    return np.unique(mix(grams))


def _signatures(bands: int, rows: int, words: int):
    """Arrow function: id, set key (two hashes) and band hashes of every text."""
    rng = np.random.default_rng(5)
    factor = (rng.integers(0, 2**31, (bands * rows, 1)) * 2 + 1).astype(np.uint32)
    shift = rng.integers(0, 2**32, (bands * rows, 1)).astype(np.uint32)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            keys, found = [], []
            for text in batch.column(1).to_pylist():
                grams = ngram_set(text, words)
                if not len(grams):
                    keys.append((None, None))
                    found.append(None)
                    continue
                keys.append((int(grams.sum().view(np.int64)), int(mix(grams).sum().view(np.int64))))
                short = (grams >> np.uint64(32)).astype(np.uint32)
                least = np.full((bands * rows, 1), 2**32 - 1, np.uint32)
                for at in range(0, len(short), 2048):
                    part = (factor * short[None, at:at + 2048] + shift).min(axis=1, keepdims=True)
                    least = np.minimum(least, part)
                band = np.arange(bands, dtype=np.uint64)
                for column in least.reshape(bands, rows).T.astype(np.uint64):
                    band = mix(band + (column << np.uint64(8)))
                found.append(band.view(np.int64))
            first, second = zip(*keys, strict=True)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(first, pa.int64()), pa.array(second, pa.int64()),
                 pa.array(found, pa.list_(pa.int64()))], ["id", "key1", "key2", "bands"])

    return sign


def _links(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray, similarity: float
           ) -> np.ndarray:
    """Which texts of ``left`` are similar to which of ``right``, as a Boolean table."""
    sizes = np.array([len(s) for s in sets], np.float64)
    owner = np.repeat(np.arange(len(sets)), sizes.astype(np.int64))
    distinct, gram, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[gram] > 1  # other n-grams add to no intersection
    owner, gram = owner[shared], (np.cumsum(count > 1) - 1)[gram[shared]]
    order = np.argsort(gram, kind="stable")
    owner, gram = owner[order], gram[order]
    both = np.zeros((len(left), len(right)), np.float32)
    total = int(gram[-1]) + 1 if len(gram) else 0
    step = max(1, min(total, _TABLE_CELLS // len(sets)))
    for low in range(0, total, step):
        a, b = np.searchsorted(gram, (low, low + step))
        table = np.zeros((len(sets), step), np.float32)
        table[owner[a:b], gram[a:b] - low] = 1
        both += table[left] @ table[right].T
    union = sizes[left][:, None] + sizes[right][None, :] - both
    return both >= similarity * union - 1e-6


def _local_roots(ids: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest id that each text reaches over the links a-b."""
    root = ids.copy()
    while True:
        least = root.copy()
        np.minimum.at(least, a, root[b])
        np.minimum.at(least, b, root[a])
        if (least == root).all():
            return root
        root = least


def _verify(words: int, similarity: float):
    """Arrow function over rows sorted by group: links and root of each text per group."""
    def compare(rows: list[tuple]) -> Iterator[tuple]:
        _, low, high = rows[0][0]
        ids = np.array([r[2] for r in rows], np.int64)
        copies = np.array([r[3] for r in rows], np.int64)
        block = np.array([r[1] for r in rows])
        left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
        if len(rows) < 2 or not len(left) or not len(right):
            return
        linked = _links([ngram_set(r[4], words) for r in rows], left, right, similarity)
        if low == high:
            np.fill_diagonal(linked, False)
        a, b = np.nonzero(linked)
        links = np.zeros(len(rows), np.int64)
        np.add.at(links, left[a], copies[right[b]])
        if low != high:
            np.add.at(links, right[b], copies[left[a]])
        root = _local_roots(ids, left[a], right[b])
        yield from (x for x in zip(ids.tolist(), links.tolist(), root.tolist(), strict=True) if x[1])

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        found: list[tuple] = []

        def out() -> pa.RecordBatch:
            columns = zip(*found, strict=True)
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                              ["id", "links", "root"])

        for batch in text_slices(batches, column=6):
            group, low, high, *rest = (c.to_pylist() for c in batch.columns)
            for row in zip(zip(group, low, high, strict=True), *rest, strict=True):
                if held and held[0][0] != row[0]:
                    found += compare(held)
                    held = []
                held.append(row)
            if found:
                yield out()
                found = []
        if held:
            found += compare(held)
        if found:
            yield out()

    return verify


def _with_row(docs: DataFrame, id_column: str, text_column: str) -> tuple[DataFrame, bool]:
    """doc, id, text and ``row``, which tells rows apart, and whether that is the id itself.

    Only where ids repeat are rows numbered, and written once so that numbers stay.
    """
    rows = docs.select(F.struct(*docs.columns).alias("doc")).select(
        "doc", F.col(f"doc.`{id_column}`").cast("long").alias("id"),
        F.col(f"doc.`{text_column}`").alias("text"))
    if rows.where("id IS NOT NULL").groupBy("id").count().where("count > 1").isEmpty():
        return rows.withColumn("row", F.col("id")), True
    number = F.when(F.col("id").isNotNull(), F.monotonically_increasing_id())
    return checkpointed(rows.withColumn("row", number)), False


def similar_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  similarity: float = SIMILARITY, words: int = NGRAM_WORDS,
                  recall: float = RECALL) -> DataFrame:
    """One row per row of ``docs``: its id, class_id, links, copies.

    ``links`` counts the other rows whose set of word n-grams has a Jaccard
    similarity of at least ``similarity`` with its own; ``class_id`` is the
    smallest id that chains of such links reach; ``copies`` counts the rows with
    an equal set, itself included.  A text of fewer than ``words`` words is one
    n-gram.  NULL texts and texts without words have no links and are classes of
    their own.  Rows that repeat an id are rows of their own, linked only if their
    texts are similar; rows without id are left out.
    """
    rows, unique = _with_row(docs, id_column, text_column)
    found = _similar_rows(rows.where("row IS NOT NULL").select(F.col("row").alias("id"), "text"),
                          similarity, words, recall)
    if unique:
        return found.withColumnRenamed("id", id_column)
    named = found.withColumnRenamed("id", "row").join(rows.select("row", "id"), "row")
    least = named.groupBy("class_id").agg(F.min("id").alias("least"))
    return named.join(least, "class_id").select(
        F.col("id").alias(id_column), F.col("least").alias("class_id"), "links", "copies")


def drop_similar_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       similarity: float = SIMILARITY, words: int = NGRAM_WORDS,
                       recall: float = RECALL) -> DataFrame:
    """The rows of ``docs`` without near copies: of each class, the one with the smallest id.

    Rows without id can't be compared and stay.
    """
    rows, unique = _with_row(docs, id_column, text_column)
    found = _similar_rows(rows.where("row IS NOT NULL").select(F.col("row").alias("id"), "text"),
                          similarity, words, recall).select(F.col("id").alias("row"), "class_id")
    if unique:
        copies = found.where("row <> class_id")
    else:
        named = found.join(rows.select("row", "id"), "row")
        kept = named.groupBy("class_id").agg(F.min(F.struct("id", "row"))["row"].alias("row"))
        copies = found.join(kept, "row", "left_anti")
    return rows.join(copies.select("row"), "row", "left_anti").select("doc.*")


def _similar_rows(texts: DataFrame, similarity: float, words: int, recall: float) -> DataFrame:
    """id, class_id, links and copies of texts whose ids differ."""
    bands, rows = choose_bands(similarity, recall)
    signed = checkpointed(texts.mapInArrow(
        _signatures(bands, rows, words), "id long, key1 long, key2 long, bands array<long>"))
    sets = (signed.where(F.col("key1").isNotNull()).groupBy("key1", "key2")
            .agg(F.min("id").alias("id"), F.count("*").alias("copies"),
                 F.first("bands").alias("bands")))

    shared = sets.select("id", F.explode("bands").alias("band"))
    hubs = (shared.groupBy("band").agg(F.min("id").alias("hub"), F.count("*").alias("n"))
            .where(F.col("n") > 1).drop("n"))
    candidates = connected_components(shared.join(hubs, "band").select("id", "hub"))

    # Large groups are cut into blocks; a text goes to every pair that has its block.
    blocks = (candidates.groupBy("root").agg(F.count("*").alias("size"))
              .select("root", F.ceil(F.col("size") / _BLOCK_TEXTS).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    placed = (candidates.withColumnRenamed("node", "id").join(blocks, "root")
              .withColumn("block", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("id", "root", "block", F.least("block", "other").alias("low"),
                      F.greatest("block", "other").alias("high")))
    copies = sets.select("id", "copies")
    full = (texts.join(candidates.select(F.col("node").alias("id")), "id", "left_semi")
            .join(placed.join(copies, "id"), "id")
            .select("root", "low", "high", "block", "id", "copies", "text")
            .repartition("root", "low", "high").sortWithinPartitions("root", "low", "high"))
    verified = checkpointed(full.mapInArrow(_verify(words, similarity),
                                            "id long, links long, root long"))
    roots = connected_components(verified.select("id", "root"))
    linked = (verified.groupBy("id").agg(F.sum("links").alias("linked"))
              .join(roots.withColumnRenamed("node", "id"), "id", "left"))

    classes = sets.select("key1", "key2", "id", "copies").join(linked, "id", "left").select(
        "key1", "key2", "copies", F.coalesce("root", "id").alias("class_id"),
        (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("links"))
    return signed.select("id", "key1", "key2").join(classes, ["key1", "key2"], "left").select(
        "id", F.coalesce("class_id", "id").alias("class_id"),
        F.coalesce("links", F.lit(0)).alias("links"), F.coalesce("copies", F.lit(1)).alias("copies"))

