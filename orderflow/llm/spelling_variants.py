"""Spelling variants of a corpus: words one letter apart, led back to the common form.

Every beginning of a word is a node of a trie and every ending is a node of the
trie of reversed words, and both tries number their nodes.  A word with one
position skipped is then a pair of integers, the node before the gap and the node
after it.  Two words of equal length that share such a pair differ in that one
letter.  A word that has the same pair without a gap, as its beginning and its
ending at some position, is the longer word without the skipped letter.  Equal
pairs therefore give exactly the words one replaced, inserted or deleted letter
apart, and no two words are compared.

The tries are never held anywhere.  Words are sorted in ranges, where equal
beginnings are neighbours, and each range numbers its nodes while it reads them;
the first and last words of the ranges settle the nodes that cross a border.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderflow.llm.frames import checkpointed, text_slices

WORDS = r"[A-Za-zÀ-ÿ]+"
TASK_WORDS = 300_000     # distinct words that a task gathers before it passes them on
WHOLE, REPEAT, GAP = 0, 1, 2
_PART_BITS = 40          # a node number: its range, then its place there


def count_words(docs: DataFrame, text_column: str = "text", pattern: str = WORDS,
                min_length: int = 1) -> DataFrame:
    """word, n: occurrences in all texts of the words ``pattern`` finds, A-Z in lower case."""
    find = re.compile(pattern).findall

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()

        def some() -> pa.RecordBatch:
            words = [w for w in found if len(w) >= min_length]
            return pa.RecordBatch.from_arrays(
                [pa.array(words, pa.string()), pa.array([found[w] for w in words], pa.int64())],
                ["word", "n"])

        for batch in text_slices(batches, max_bytes=1 << 20, column=0):
            for text in batch.column(0).to_pylist():
                if text:
                    found.update(find(text.encode().lower().decode()))  # bytes: A-Z only
            if len(found) > TASK_WORDS:
                yield some()
                found.clear()
        yield some()

    return (docs.select(F.col(text_column).alias("text")).mapInArrow(gather, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


class TrieRange:
    """Numbers the trie nodes of one range of sorted words, given one after another.

    ``entering`` are the numbers of the nodes that the first word shares with the
    range before.  The first ``leaving`` nodes of ``last``, the last word, are
    shared with the range after it, which knows them by range and depth.
    """

    def __init__(self, part: int, entering: list[int], last: str, leaving: int):
        self._base = part << _PART_BITS
        self._path = list(entering)
        self._previous = ""
        self._last = last
        self._leaving = leaving
        self._used = 0

    def crossing(self, depth: int) -> int:
        """Number of the node of the last word at ``depth`` if later ranges share it."""
        return self._base | 1 << (_PART_BITS - 1) | depth

    def number(self, word: str) -> list[int]:
        """Numbers of the beginnings of ``word``, from the empty one to the word itself."""
        if self._used:
            del self._path[len(commonprefix((self._previous, word))) + 1:]
        for depth in range(len(self._path), len(word) + 1):
            if depth < self._leaving and self._last.startswith(word[:depth]):
                self._path.append(self.crossing(depth))
            else:
                self._path.append(self._base | self._used)
            self._used += 1
        self._previous = word
        return list(self._path)


def trie_ranges(bounds: list[tuple[int, str, str]]) -> dict[int, TrieRange]:
    """Ranges by number, from the (number, first word, last word) of all that have words."""
    ranges: dict[int, TrieRange] = {}
    entering: list[int] = []
    for at, (part, first, last) in enumerate(bounds):
        leaving = len(commonprefix((last, bounds[at + 1][1]))) + 1 if at + 1 < len(bounds) else 0
        ranges[part] = TrieRange(part, entering, last, leaving)
        # What already entered and is shared by all words of this range keeps its number.
        through = min(len(entering), len(commonprefix((first, last))) + 1)
        entering = [entering[depth] if depth < through else ranges[part].crossing(depth)
                    for depth in range(leaving)]
    return ranges


def number_beginnings(words: DataFrame) -> DataFrame:
    """``words`` (word, n; no word twice) with ``place``, their number in sorted order, and ``nodes``.

    ``nodes`` are the numbers of the word's beginnings.  Equal beginnings have equal
    numbers, in whatever range of the words they are.
    """
    ordered = checkpointed(words.select("word", "n").repartitionByRange("word")
                           .sortWithinPartitions("word")
                           .select("word", "n", F.spark_partition_id().alias("part")))
    bounds = ordered.groupBy("part").agg(F.min("word"), F.max("word")).collect()
    ranges = trie_ranges(sorted(map(tuple, bounds)))

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, place = None, 0
        for batch in text_slices(batches, max_bytes=1 << 18, column=0):
            if trie is None:
                part = batch.column(2)[0].as_py()
                trie, place = ranges[part], part << _PART_BITS
            nodes = [trie.number(word) for word in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(range(place, place + len(nodes)), pa.int64()),
                 pa.array(nodes, pa.list_(pa.int64()))], ["word", "n", "place", "nodes"])
            place += len(nodes)

    return ordered.mapInArrow(number, "word string, n long, place long, nodes array<long>")


def node_pairs(words: DataFrame) -> DataFrame:
    """All pairs of nodes of each word: head, tail, kind, n, place.

    ``words`` has ``heads``, the nodes of a word's beginnings, and ``tails``, those of
    its endings.  ``kind`` says what lies between them: nothing, a letter equal to
    the one before it, or another letter.  Skipping any of several equal letters in
    a row gives the same word, so only the first of them counts as its deletion.
    """
    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, n, place, heads, tails = batch.columns
            text = "".join(words.to_pylist())
            letters = np.frombuffer(text.encode("utf-32-le"), np.uint32)
            heads, tails = heads.flatten().to_numpy(), tails.flatten().to_numpy()
            size = np.asarray(batch.column(3).value_lengths())
            start = np.cumsum(size) - size
            word = np.repeat(np.arange(len(size)), size)
            at = np.arange(len(heads)) - start[word]
            mirrored = (start + size - 1)[word] - at
            gap = at < size[word] - 1        # every place but the one behind the last letter
            letter = (np.arange(len(heads)) - word)[gap]
            other = (at[gap] == 0) | (letters[letter] != letters[letter - 1])
            owner = np.concatenate([word, word[gap]])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([heads, heads[gap]])),
                 pa.array(np.concatenate([tails[mirrored], tails[mirrored[gap] - 1]])),
                 pa.array(np.concatenate([np.full(len(heads), WHOLE), np.where(other, GAP, REPEAT)])
                          .astype(np.int32)),
                 n.take(pa.array(owner)), place.take(pa.array(owner))],
                ["head", "tail", "kind", "n", "place"])

    return words.select("word", "n", "place", "heads", "tails").mapInArrow(
        pair, "head long, tail long, kind int, n long, place long")


def near_words(pairs: DataFrame) -> DataFrame:
    """place, n_near and best of each word that has near ones, by equal pairs of nodes.

    ``best`` is the near word of largest n, then the first in sorted order.  A pair of
    nodes holds at most one whole word, and one gapped word for each letter there is.
    """
    group = Window.partitionBy("head", "tail").orderBy("place")
    everything = group.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rated = F.struct("n", (-F.col("place")).alias("order"))
    best = F.greatest(F.max(rated).over(group.rowsBetween(Window.unboundedPreceding, -1)),
                      F.max(rated).over(group.rowsBetween(1, Window.unboundedFollowing)))
    whole = F.count_if(F.col("kind") == WHOLE).over(everything)
    deletions = F.count_if(F.col("kind") == GAP).over(everything)
    gapped = F.count_if(F.col("kind") != WHOLE).over(everything)
    near = (F.when(F.col("kind") == WHOLE, deletions)
            .when(F.col("kind") == GAP, gapped - 1 + whole).otherwise(gapped - 1))
    return (pairs.select("place", near.alias("near"), best.alias("best"))
            .where(F.col("best").isNotNull())
            .groupBy("place").agg(F.sum("near").alias("n_near"), F.max("best").alias("best")))


def spelling_variants(docs: DataFrame, text_column: str = "text", pattern: str = WORDS,
                      min_length: int = 5, min_count: int = 3, ratio: int = 2) -> DataFrame:
    """One row per distinct word of the texts: word, form, root, n, n_near, form_n.

    Words are the matches of ``pattern`` with A-Z in lower case that have at least
    ``min_length`` code points and occur ``min_count`` times.  n_near counts the
    words one replaced, inserted or deleted code point away.  The one of them that
    occurs most, ties going to the first in code-point order, is the word's form if
    it occurs at least ``ratio`` (2 or more) times as often as the word; form_n is its
    count.  The root is reached by following forms to the last one, and is the word
    itself if it has none.  NULL texts hold no words; a table without words gives an
    empty result.
    """
    words = checkpointed(count_words(docs, text_column, pattern, min_length)
                         .where(F.col("n") >= min_count))
    heads = number_beginnings(words).withColumnRenamed("nodes", "heads")
    tails = (number_beginnings(words.withColumn("word", F.reverse("word")))
             .select(F.reverse("word").alias("word"), F.col("nodes").alias("tails")))
    near = near_words(node_pairs(heads.join(tails, "word")))
    places = heads.drop("heads")
    known = F.col("best.n") >= ratio * F.col("n")
    forms = checkpointed(places.join(near, "place", "left").select(
        "place", "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(known, -F.col("best.order")).alias("form_place"),
        F.when(known, F.col("best.n")).alias("form_n")))

    # Counts grow by the ratio from form to form, which bounds the steps to a root.
    roots = forms.where(F.col("form_place").isNotNull()).select(
        "place", F.col("form_place").alias("root_place"))
    most = forms.agg(F.max("n")).first()[0] or 1
    steps = max(1, math.ceil(math.log(most, ratio)))
    for _ in range(math.ceil(math.log2(steps))):
        further = roots.select(F.col("place").alias("root_place"),
                               F.col("root_place").alias("further"))
        roots = checkpointed(roots.join(further, "root_place", "left").select(
            "place", F.coalesce("further", "root_place").alias("root_place")))

    named = lambda name: forms.select(F.col("place").alias(f"{name}_place"),
                                      F.col("word").alias(name))
    return (forms.join(roots, "place", "left").join(named("form"), "form_place", "left")
            .join(named("root"), "root_place", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"),
                    "n", "n_near", "form_n"))
