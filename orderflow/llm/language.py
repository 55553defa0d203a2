"""Language identification with hyperdimensional letter-trigram profiles.

Every letter has a random vector of +1 and -1.  A trigram's vector binds its
letters' vectors, each permuted by its position, by multiplication; a text's
vector bundles the vectors of all its trigrams by addition.  The prototype of a
language bundles the texts known to be in it, and a text gets the language
whose prototype has the highest cosine with its vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm.frames import text_slices

DIMENSIONS = 1024
UNDETERMINED = "und"
_LETTERS = 128      # 0 is the gap between words, 1-26 a-z, the rest other letters
_SHARPNESS = 20.0   # of the softmax that turns cosines into a score
_UNIT = 10_000      # bundled texts are summed as whole numbers, in any order


@lru_cache(maxsize=1)
def _letter_numbers() -> np.ndarray:
    """Number of every code point: 0 for what is no letter."""
    codes = np.arange(0x110000)
    numbers = (27 + codes % 101).astype(np.uint8)
    numbers[~np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)] = 0
    numbers[97:123] = np.arange(1, 27)
    return numbers


@lru_cache(maxsize=2)
def _letter_vectors(dimensions: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letter vectors permuted for the first, second and third place of a trigram."""
    vectors = np.random.default_rng(7).choice(np.array([-1, 1], np.int8), (_LETTERS, dimensions))
    return np.roll(vectors, 2, axis=1), np.roll(vectors, 1, axis=1), vectors


def _trigrams(text: str) -> np.ndarray:
    """Trigram numbers of the whole text; empty if it has no letter."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = _letter_numbers()[codes]
    if not letters.any():
        return np.empty(0, np.int32)
    letters = np.concatenate([[0], letters, [0]]).astype(np.int32)
    letters = letters[np.concatenate([[True], (letters[1:] > 0) | (letters[:-1] > 0)])]
    return letters[:-2] * _LETTERS**2 + letters[1:-1] * _LETTERS + letters[2:]


def text_vectors(texts: list[str | None], dimensions: int = DIMENSIONS) -> np.ndarray:
    """Unit vector of each text; zeros for a text without letters."""
    first, second, third = _letter_vectors(dimensions)
    out = np.zeros((len(texts), dimensions), np.float32)
    grams = [_trigrams(t or "") for t in texts]
    for at in range(0, len(texts), 64):
        some = grams[at:at + 64]
        distinct, place = np.unique(np.concatenate(some), return_inverse=True)
        rows = np.repeat(np.arange(len(some)), [len(g) for g in some])
        for low in range(0, len(distinct), 4096):
            part = distinct[low:low + 4096]
            vectors = (first[part // _LETTERS**2] * second[part // _LETTERS % _LETTERS]
                       * third[part % _LETTERS]).astype(np.float32)
            here = (place >= low) & (place < low + len(part))
            counts = np.bincount(rows[here] * len(part) + place[here] - low,
                                 minlength=len(some) * len(part))
            out[at:at + 64] += counts.reshape(len(some), -1).astype(np.float32) @ vectors
    length = np.linalg.norm(out, axis=1, keepdims=True)
    return out / np.where(length > 0, length, 1)


@dataclass(frozen=True)
class LanguageProfiles:
    """Languages and their unit prototypes, one row each, around a common centre."""

    languages: list[str]
    prototypes: np.ndarray
    centre: np.ndarray

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Language and score of each text; ``und`` and 0 without letters."""
        vectors = text_vectors(texts, self.centre.shape[0])
        known = np.abs(vectors).sum(axis=1) > 0
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        vectors = vectors - self.centre
        vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
        odds = np.exp(_SHARPNESS * (vectors @ self.prototypes.T).astype(np.float64))
        best = odds.argmax(axis=1)
        score = np.where(known, odds.max(axis=1) / odds.sum(axis=1), 0.0)
        return [self.languages[b] if k else UNDETERMINED
                for b, k in zip(best, known, strict=True)], score


def learn_profiles(labelled: DataFrame, text_column: str = "text", lang_column: str = "lang",
                   dimensions: int = DIMENSIONS) -> LanguageProfiles:
    """Prototypes of all languages in ``labelled``, from all its whole texts.

    Rows without language or without letters are ignored.  Each task adds up its
    own texts, so one vector per task and language is shuffled, and the driver
    gets one vector per language.
    """
    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in text_slices(batches):
            langs = np.array(batch.column(0).to_pylist(), dtype=object)
            vectors = text_vectors(batch.column(1).to_pylist(), dimensions)
            for lang in set(langs):
                total = np.rint(vectors[langs == lang] * _UNIT).astype(np.int64).sum(axis=0)
                sums[lang] = sums.get(lang, 0) + total
        for lang, total in sums.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * dimensions), pa.array(np.arange(dimensions, dtype=np.int32)),
                 pa.array(total)], ["lang", "place", "total"])

    rows = (labelled.where(F.col(lang_column).isNotNull() & F.col(text_column).isNotNull())
            .select(F.col(lang_column).alias("lang"), F.col(text_column).alias("text"))
            .mapInArrow(bundle, "lang string, place int, total long")
            .groupBy("lang", "place").agg(F.sum("total").alias("total"))
            .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("place", "total"))).alias("v"))
            .select("lang", "v.total").orderBy("lang").collect())
    sums = np.array([r["total"] for r in rows], np.float64).reshape(len(rows), dimensions)
    length = np.linalg.norm(sums, axis=1)
    used = length > 0
    unit = sums[used] / length[used, None]
    centre = unit.mean(axis=0) if len(unit) > 1 else np.zeros(dimensions)
    unit = unit - centre
    unit /= np.maximum(np.linalg.norm(unit, axis=1, keepdims=True), 1e-9)
    return LanguageProfiles([r["lang"] for r, u in zip(rows, used, strict=True) if u],
                            unit.astype(np.float32), centre.astype(np.float32))


def identify_language(docs: DataFrame, profiles: LanguageProfiles, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, lang_pred and score (0 to 1).

    NULL texts and texts without letters are ``und`` with score 0.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            langs, score = profiles.predict(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(langs, pa.string()), pa.array(score, pa.float64())],
                ["id", "lang_pred", "score"])

    return (docs.select(F.col(id_column).cast("long").alias("id"),
                        F.col(text_column).alias("text"))
            .mapInArrow(predict, "id long, lang_pred string, score double")
            .withColumnRenamed("id", id_column))
