"""Text quality classifier with supervised subword embeddings.

Words and character n-grams are hashed into buckets with learned vectors; a
document is the average of the vectors of all its features, and a softmax layer
turns that average into class probabilities.  Vectors and layer are trained
together by stochastic gradient descent in numpy, on a bounded sample of
labelled documents; scoring runs over whole tables.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm.frames import text_slices

BUCKETS = 1 << 16
SAMPLE_DOCUMENTS = 4_000
SAMPLE_FEATURES = 16_384   # of one sampled document: 6 bytes each on the way into training
TRAINING_STEPS = 12_000
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_AGAIN = 1  # bucket of the feature for a repeated word


def _mix(keys: np.ndarray, salt: int) -> np.ndarray:
    keys = (keys ^ (keys >> np.uint64(29))) * _MULTIPLIER + np.uint64(salt)
    return ((keys ^ (keys >> np.uint64(32))) * _MULTIPLIER) >> np.uint64(48)


def text_features(text: str | None) -> np.ndarray:
    """Bucket of every word and every character 2-, 3- and 4-gram of the whole text.

    A word that repeats the one before it also counts as the word "again".
    """
    codes = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"),
                          np.uint32).astype(np.uint64)
    codes = np.concatenate([[32], codes, [32]]).astype(np.uint64)
    pairs = codes[:-1] * np.uint64(0x110000) + codes[1:]
    threes = pairs[:-1] * _MULTIPLIER + codes[2:]
    fours = threes[:-1] * _MULTIPLIER + codes[3:]
    with np.errstate(over="ignore"):
        found = [_mix(pairs, 2), _mix(threes, 3), _mix(fours, 4)]
        gap = np.isin(codes, (9, 10, 11, 12, 13, 32))
        starts = np.flatnonzero(gap[:-1] & ~gap[1:]) + 1
        if len(starts):  # a word is the sum of its mixed letters and places
            word = np.cumsum(~gap & np.concatenate([[True], gap[:-1]]))
            place = np.arange(len(codes)) - np.concatenate([[0], starts])[word]
            letters = np.where(gap, 0, (codes + (place.astype(np.uint64) << np.uint64(21)))
                               * _MULTIPLIER)
            letters ^= letters >> np.uint64(31)
            words = _mix(np.add.reduceat(letters * _MULTIPLIER, starts), 1)
            again = np.count_nonzero(words[1:] == words[:-1])
            found += [words, np.full(again, _AGAIN, np.uint64)]
    return np.concatenate(found).astype(np.int64)


@dataclass(frozen=True)
class QualityModel:
    """Log-odds of class 1 that each bucket's vector contributes, and the bias."""

    weights: np.ndarray
    bias: float

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Probability of class 1 of each text."""
        means = [self.weights[text_features(t)].mean(dtype=np.float64) for t in texts]
        return 1 / (1 + np.exp(-np.clip(np.array(means, np.float64) + self.bias, -30, 30)))


def train(features: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, dimensions: int = 16,
          steps: int = TRAINING_STEPS, rate: float = 0.3, seed: int = 11) -> QualityModel:
    """Fit the embeddings; ``features`` has buckets and their shares per document.

    Takes about ``steps`` documents, so a small sample is gone through more often.
    """
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1, 1, (BUCKETS, dimensions)).astype(np.float32) / dimensions
    layer, bias = np.zeros((dimensions, 2), np.float32), np.zeros(2, np.float32)
    epochs = round(steps / len(labels)) or 1 if len(labels) else 0
    steps = max(1, epochs * len(labels))
    done = 0
    for _ in range(epochs):
        for i in rng.permutation(len(labels)).tolist():
            buckets, share = features[i]
            text = share @ vectors[buckets]
            odds = np.exp((z := text @ layer + bias) - z.max())
            error = odds / odds.sum()
            error[labels[i]] -= 1
            error *= rate * (1 - done / steps)
            back = layer @ error
            layer -= np.outer(text, error)
            bias -= error
            # All features of a document share its gradient, as in an average.
            vectors[buckets] -= np.outer(share * min(len(share), 200), back)
            done += 1
    return QualityModel((vectors @ (layer[:, 1] - layer[:, 0])).astype(np.float32),
                        float(bias[1] - bias[0]))


def feature_shares(text: str | None, most: int = SAMPLE_FEATURES) -> tuple[np.ndarray, np.ndarray]:
    """Distinct buckets of a text and their shares; of more than ``most`` the commonest."""
    buckets, n = np.unique(text_features(text), return_counts=True)
    if len(buckets) > most:
        kept = np.sort(np.argsort(-n, kind="stable")[:most])
        buckets, n = buckets[kept], n[kept]
    return buckets, n / n.sum()


def learn_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id",
                  text_column: str = "text", label_column: str = "quality",
                  sample: int = SAMPLE_DOCUMENTS) -> QualityModel:
    """Model of ``labels`` (0 or 1 per id), from at most ``sample`` labelled documents.

    The sample has the lowest hashes of the labelled ids, so it is the same in
    every run.  A sampled document teaches with its ``SAMPLE_FEATURES`` commonest
    features at most, so the whole sample stays below 400 MB however long its texts
    are.  Rows without id or label are ignored; without any labelled row every text
    scores 0.5.
    """
    chosen = (labels.where(F.col(label_column).isin(0, 1) & F.col(id_column).isNotNull())
              .groupBy(F.col(id_column).alias("__id")).agg(F.min(label_column).alias("__label"))
              .orderBy(F.xxhash64("__id"), "__id").limit(sample))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = [feature_shares(t) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([b.astype("<u2").tobytes() for b, _ in found]),
                 pa.array([share.astype("<f4").tobytes() for _, share in found])],
                ["label", "buckets", "shares"])

    rows = (docs.join(F.broadcast(chosen), docs[id_column] == chosen["__id"])
            .select(F.col("__label").cast("int").alias("label"), F.col(text_column).alias("text"))
            .mapInArrow(features, "label int, buckets binary, shares binary")
            .limit(sample).collect())
    rows.sort(key=lambda r: (r["buckets"], r["shares"], r["label"]))
    return train([(np.frombuffer(r["buckets"], "<u2"),
                   np.frombuffer(r["shares"], "<f4")) for r in rows],
                 np.array([r["label"] for r in rows], np.int64))


def score_quality(docs: DataFrame, model: QualityModel, id_column: str = "doc_id",
                  text_column: str = "text", threshold: float = 0.3) -> DataFrame:
    """One row per row of ``docs``: its id, score (0 to 1) and predicted (0 or 1).

    ``predicted`` is 1 from ``threshold`` on.  NULL counts as the empty text.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = model.score(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found), pa.array((found >= threshold).astype(np.int32))],
                ["id", "score", "predicted"])

    return (docs.select(F.col(id_column).cast("long").alias("id"),
                        F.col(text_column).alias("text"))
            .mapInArrow(score, "id long, score double, predicted int")
            .withColumnRenamed("id", id_column))
