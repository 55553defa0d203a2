"""Hierarchical Pitman-Yor language model over whole corpora.

Words are dishes.  Every word that others follow is a context with a restaurant of
its own, and all contexts share one parent: a customer who opens a table in a
context sends one customer to the parent, whose own tables have a new word each.
Seatings are drawn by Gibbs sampling: in each sweep every word is seated anew by
the Chinese restaurant process, given the restaurants' totals of the sweep before.
The predictive probabilities of several sweeps are averaged.

Pairs of context and word are dealt out to shards, totals of contexts and words to
key ranges.  Every shard exchanges a block with every range, so the size of the
training texts sets their number, not the session's number of partitions.  In each
sweep the shards send the tables that they counted to the key ranges and get the
totals of all shards back.  A pair that occurs once always has one table, so the key
ranges know those, and only repeated pairs take part in the sweeps.  A shard travels
as a few packed arrays, not as a row per token, and texts are scored a part at a time,
so the model needs little scratch space.
Seatings are drawn in a fixed order, so a lost task draws the same again.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm.frames import checkpointed, text_slices
from orderflow.llm.hashes import mix, word_hashes
from orderflow.session import short_lived_shuffles

SWEEPS, SAMPLES = 5, 3   # Gibbs sweeps, and how many of the last are averaged
START, END = mix(np.array([5, 7], np.uint64))
PARTS = 4                # texts are scored in so many parts, each of which reads the model again
_STRENGTH = 1.0
_BLOCK_TOKENS = 1 << 21
_SHARD_BYTES = 1 << 24   # of training text
_ROLE = np.uint64(1)     # the last bit of a key: 1 for a context, 0 for a word

# Arrays on their way to one place: a shard, a key range or the texts of one block.
_BLOCK = "place long, kind string, source long, arrays array<binary>"
_ARROW = pa.schema([("place", pa.int64()), ("kind", pa.string()), ("source", pa.int64()),
                    ("arrays", pa.list_(pa.binary()))])
Block = tuple[int, str, int, list[np.ndarray]]


def _packed(array: np.ndarray) -> bytes:
    raw = array.tobytes()
    return array.dtype.str.encode() + len(raw).to_bytes(8, "little") + (
        pa.compress(raw, codec="zstd", asbytes=True) if raw else b"")


def _unpacked(data: bytes) -> np.ndarray:
    size = int.from_bytes(data[3:11], "little")
    raw = pa.decompress(memoryview(data)[11:], size, codec="zstd") if size else b""
    return np.frombuffer(raw, data[:3].decode())


def _written(blocks: list[Block]) -> pa.Table:
    return pa.Table.from_pylist([
        {"place": int(place), "kind": kind, "source": int(source), "arrays": list(map(_packed, arrays))}
        for place, kind, source, arrays in blocks], _ARROW)


def _read(table: pa.Table) -> dict[str, list[tuple[int, list[np.ndarray]]]]:
    """Source and arrays of the blocks of each kind, in the order of their sources."""
    found = defaultdict(list)
    for row in table.to_pylist():
        found[row["kind"]].append((row["source"], [_unpacked(a) for a in row["arrays"]]))
    return defaultdict(list, {k: sorted(v, key=lambda block: block[0]) for k, v in found.items()})


def _joined(blocks: list[tuple[int, list[np.ndarray]]]) -> list[np.ndarray]:
    return [np.concatenate(arrays) for arrays in zip(*(arrays for _, arrays in blocks))]


def _at_places(blocks: DataFrame, work: Callable[[int, dict], list[Block]]) -> DataFrame:
    """The blocks that ``work`` makes of each place and all blocks sent there."""
    return blocks.groupBy("place").applyInArrow(
        lambda key, table: _written(work(key[0].as_py(), _read(table))), _BLOCK)


def _in_place(blocks: DataFrame, work: Callable[[int, list[np.ndarray]], list[Block]]) -> DataFrame:
    """The blocks that ``work`` makes of the place and arrays of each block, which doesn't move."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for place, arrays in zip(batch.column("place").to_pylist(), batch.column("arrays")):
                yield from _written(work(place, [_unpacked(a) for a in arrays.as_py()])).to_batches()

    return blocks.mapInArrow(run, _BLOCK)


def _added(blocks: DataFrame, measure: Callable[..., list[int]], size: int) -> list[int]:
    """Sums over all blocks of the ``size`` numbers that ``measure`` takes of a block's arrays."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for arrays in batch.column("arrays").to_pylist():
                numbers = measure(*map(_unpacked, arrays))
                yield pa.RecordBatch.from_arrays([pa.array([int(x)]) for x in numbers], names)

    names = [f"n{i}" for i in range(size)]
    sums = blocks.mapInArrow(run, ", ".join(f"{name} long" for name in names)).agg(*map(F.sum, names))
    return [x or 0 for x in sums.first()]


def _by_range(keys: np.ndarray, ranges: int) -> list[slice]:
    """Where each of equal ranges of all keys lies in the sorted ``keys``."""
    bounds = np.array([(i << 64) // ranges for i in range(1, ranges)], np.uint64)
    cuts = [0, *np.searchsorted(keys, bounds), len(keys)]
    return [slice(a, b) for a, b in zip(cuts, cuts[1:])]


def _by_shard(context: np.ndarray, word: np.ndarray, shards: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each shard and its tokens, sorted by context and word.

    With many shards the words after one context are spread over several of them.
    """
    spread = np.uint64(max(1, shards // 16))
    shard = (mix(context + (word >> _ROLE) % spread) % np.uint64(shards)).astype(np.uint32)
    order = np.lexsort((word, context))
    order = order[np.argsort(shard[order], kind="stable")]
    starts = np.flatnonzero(np.diff(shard[order], prepend=-1))
    for start, end in zip(starts, [*starts[1:], len(order)]):
        yield int(shard[order[start]]), order[start:end]


def _groups(*sorted_columns: np.ndarray) -> np.ndarray:
    """Where a new combination of values begins."""
    new = np.zeros(len(sorted_columns[0]), bool)
    new[:1] = True
    for column in sorted_columns:
        new[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(new)


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """Ids of some texts; context, word and text number of each of their words and ends."""
    ids, words, held = [], [], 0

    def block() -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
        sizes = [len(w) for w in words]
        word = np.concatenate(words)
        context = np.concatenate([[START], word[:-1]]).astype(np.uint64)
        context[np.cumsum([0, *sizes[:-1]])] = START
        text = np.repeat(np.arange(len(words), dtype=np.uint32), sizes)
        return pa.concat_arrays(ids), context | _ROLE, word & ~_ROLE, text

    for batch in text_slices(batches):
        ids.append(batch.column(0))
        for text in batch.column(1).to_pylist():
            words.append(np.append(word_hashes(text or ""), END))
            held += len(words[-1])
        if held >= _BLOCK_TOKENS:
            yield block()
            ids, words, held = [], [], 0
    if words:
        yield block()


def _counted_pairs(training: DataFrame, text_column: str, shards: int) -> DataFrame:
    """One block a shard: its keys, and by pair the places of context and word there and the count."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, context, word, _ in _tokens(batches):
            blocks = []
            for shard, order in _by_shard(context, word, shards):
                c, w = context[order], word[order]
                first = _groups(c, w)
                n = np.diff(first, append=len(c)).astype(np.uint32)
                blocks.append((shard, "tokens", 0, [c[first], w[first], n]))
            yield from _written(blocks).to_batches()

    def count(shard: int, blocks: dict) -> list[Block]:
        context, word, n = _joined(blocks["tokens"])
        order = np.lexsort((word, context))
        context, word = context[order], word[order]
        first = _groups(context, word)
        n = np.add.reduceat(n[order].astype(np.int64), first)
        context, word = context[first], word[first]
        keys = np.unique(np.concatenate([context, word]))
        at = [np.searchsorted(keys, k).astype(np.uint32) for k in (context, word)]
        return [(shard, "pairs", 0, [keys, *at, n])]

    texts = training.select(F.lit(0).cast("long").alias("id"), F.col(text_column).alias("text"))
    return checkpointed(_at_places(texts.mapInArrow(split, _BLOCK), count))


def draw_tables(customers: np.ndarray, weight: np.ndarray, discount: float,
                rng: np.random.Generator) -> np.ndarray:
    """Tables that each dish's customers open when they are seated one after another.

    ``weight`` is what speaks for a new table.  From the 32nd customer on, a
    sixteenth of those seated so far come in at once.
    """
    tables = np.ones(len(customers), np.int64)
    active, seated = np.flatnonzero(customers > 1), 1
    while len(active):
        group = max(1, seated // 16)
        new = weight[active] / (weight[active] + seated - discount * tables[active])
        tables[active] += rng.binomial(np.minimum(group, customers[active] - seated),
                                       np.clip(new, 0, 1))
        seated += group
        active = active[customers[active] > seated]
    return tables


def _pairs(blocks: dict) -> tuple[np.ndarray, ...]:
    """A shard's keys; places of context and word, count and sampled tables of its pairs."""
    if not blocks["pairs"]:
        none = np.empty(0, np.int64)
        return none.view(np.uint64), none, none, none, np.empty((SAMPLES, 0), np.int64)
    keys, context, word, n = blocks["pairs"][0][1]
    tables = np.ones((SAMPLES, len(n)), np.int64)
    for _, drawn in blocks["tables"]:
        tables[:, n > 1] = drawn
    return keys, context, word, n, tables


def _sums_by_range(shard: int, keys: np.ndarray, context: np.ndarray, word: np.ndarray,
                   values: Sequence[np.ndarray], ranges: int) -> list[Block]:
    """To each key range: the shard's sums by key of some ``values`` of its pairs."""
    sums = [(np.bincount(context, v, len(keys)) + np.bincount(word, v, len(keys))).astype(np.int64)
            for v in values]
    return [(i, "sums", shard, [keys[part], *(s[part] for s in sums)])
            for i, part in enumerate(_by_range(keys, ranges)) if part.stop > part.start]


def _key_counts(pairs: DataFrame, ranges: int) -> DataFrame:
    """One block a key range: keys, their counts, their pairs and those that occur once."""
    def send(shard: int, arrays: list[np.ndarray]) -> list[Block]:
        *places, n = arrays
        return _sums_by_range(shard, *places, [n, np.ones(len(n)), n == 1], ranges)

    def add(place: int, blocks: dict) -> list[Block]:
        keys, *sums = _joined(blocks["sums"])
        keys, at = np.unique(keys, return_inverse=True)
        return [(place, "keys", 0, [keys, *(np.bincount(at, s).astype(np.int64) for s in sums)])]

    return checkpointed(_at_places(_in_place(pairs, send), add))


def _repeated_pairs(pairs: DataFrame) -> DataFrame:
    """The pairs that occur more than once, in blocks of the same form."""
    def keep(shard: int, arrays: list[np.ndarray]) -> list[Block]:
        keys, context, word, n = arrays
        again = n > 1
        used, at = np.unique(np.concatenate([context[again], word[again]]), return_inverse=True)
        return [(shard, "pairs", 0, [keys[used], *np.split(at.astype(np.uint32), 2), n[again]])
                ] if len(used) else []

    return checkpointed(_in_place(pairs, keep))


def _key_totals(counts: DataFrame, sums: DataFrame) -> DataFrame:
    """One block a key range: keys, their counts and their tables in the newest samples."""
    def add(place: int, blocks: dict) -> list[Block]:
        keys, n, _, once = blocks["keys"][0][1]
        totals = [once] * SAMPLES
        if blocks["sums"]:
            seated, *tables = _joined(blocks["sums"])
            at = np.searchsorted(keys, seated)
            totals = [once + np.bincount(at, t, len(keys)).astype(np.int64) for t in tables]
        return [(place, "keys", 0, [keys, n, *totals])]

    return checkpointed(_at_places(counts.union(sums), add))


def _sweep(repeated: DataFrame, counts: DataFrame, seats: DataFrame | None, sums: DataFrame, number: int,
           discount: float, parent_discount: float, customers: int, ranges: int) -> DataFrame:
    """Seat the customers of all repeated pairs anew; the newest tables come first.

    Returns the shards' tables and their sums for the key ranges.
    """
    samples = SAMPLES if number == SWEEPS - 1 else 1

    def answer(place: int, blocks: dict) -> list[Block]:
        if not blocks["sums"]:
            return []
        keys, tables = _joined(blocks["sums"])
        known, _, _, once = blocks["keys"][0][1]
        keys, at = np.unique(keys, return_inverse=True)
        totals = (np.bincount(at, tables).astype(np.int64) + _looked_up(known, keys, once))[at]
        ends = np.cumsum([len(arrays[0]) for _, arrays in blocks["sums"]])
        return [(shard, "totals", place, [part])
                for (shard, _), part in zip(blocks["sums"], np.split(totals, ends[:-1]))]

    def draw(shard: int, blocks: dict) -> list[Block]:
        keys, context, word, n, tables = _pairs(blocks)
        totals, = _joined(blocks["totals"])
        parent = (totals[word] - parent_discount) / (_STRENGTH + customers)
        weight = (_STRENGTH + discount * totals[context]) * parent
        newest = draw_tables(n, weight, discount, np.random.default_rng([17, shard, number]))
        tables = [newest, *tables[:-1]]
        return [(shard, "tables", 0, tables),
                *_sums_by_range(shard, keys, context, word, tables[:samples], ranges)]

    shards = repeated.union(seats) if seats else repeated
    return checkpointed(_at_places(shards.union(_at_places(counts.union(sums), answer)), draw))


@dataclass
class PitmanYorModel:
    """Pairs and their tables in the last sweeps by shard, totals by key range and of the corpus."""

    pairs: DataFrame
    seats: DataFrame | None = None
    keys: DataFrame | None = None
    shards: int = 1
    tokens: int = 0
    vocabulary: int = 0
    discount: float = 0.5
    parent_discount: float = 0.5
    parents: tuple[int, ...] = ()   # customers of the parent after each of these sweeps

    @property
    def contexts(self) -> DataFrame:
        """Keys of the contexts of the training texts."""
        return self._known("context", 1)

    @property
    def words(self) -> DataFrame:
        """Keys of the words of the training texts."""
        return self._known("word", 0)

    def _known(self, name: str, role: int) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for arrays in batch.column("arrays").to_pylist():
                    keys = _unpacked(arrays[0])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys[keys & _ROLE == role].view(np.int64))], [name])

        return self.keys.mapInArrow(run, f"{name} long")

    def chances(self, tokens: DataFrame) -> DataFrame:
        """The context of each row of ``tokens`` and the averaged chance that its word follows."""
        def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for number, batch in enumerate(batches):
                context, word = (batch.column(i).to_numpy().view(np.uint64) for i in (0, 1))
                yield from _dealt(number, batch.column(0), context | _ROLE, word & ~_ROLE,
                                  np.arange(len(word), dtype=np.uint32), shards)

        shards = self.shards
        return self.scores(tokens.select("context", "word").mapInArrow(split, _BLOCK)).select(
            F.col("id").alias("context"), F.pow(F.lit(10.0), "score").alias("chance"))

    def scores(self, texts: DataFrame) -> DataFrame:
        """Id, token counts and log10 probabilities of the texts whose tokens were dealt out."""
        shards, discount, parent_discount, parents = (
            self.shards, self.discount, self.parent_discount, self.parents)
        new_word = _STRENGTH + parent_discount * self.vocabulary
        base_total = self.tokens + self.vocabulary + 1

        def ask(shard: int, blocks: dict) -> list[Block]:
            if not blocks["tokens"]:
                return []
            context, word, _ = _joined(blocks["tokens"])
            keys = np.unique(np.concatenate([context, word]))
            return [(i, "asked", shard, [keys[part]])
                    for i, part in enumerate(_by_range(keys, shards)) if part.stop > part.start]

        def answer(place: int, blocks: dict) -> list[Block]:
            none = [np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * (1 + SAMPLES)]
            keys, *totals = blocks["keys"][0][1] if blocks["keys"] else none
            return [(shard, "totals", place, [_looked_up(keys, asked, t) for t in totals])
                    for shard, (asked,) in blocks["asked"]]

        def score(tokens: pa.Table, model: pa.Table) -> pa.Table:
            sent, known = _read(tokens), _read(model)
            ids = [(source, "ids", 0, arrays) for source, arrays in sent["ids"]]
            if not sent["tokens"]:
                return _written(ids)
            context, word, text = _joined(sent["tokens"])
            block = np.repeat(np.arange(len(sent["tokens"])), [len(a[0]) for _, a in sent["tokens"]])
            asked, at = np.unique(np.concatenate([context, word]), return_inverse=True)
            context, word = np.split(at, 2)
            n_key, *key_tables = _joined(known["totals"])
            keys, pair_context, pair_word, n, tables = _pairs(known)
            here = _looked_up(keys, asked, np.arange(1, len(keys) + 1))  # 0: not in this shard
            code = lambda c, w: c.astype(np.int64) * (len(keys) + 1) + w
            pair = _looked_up(code(pair_context + 1, pair_word + 1), code(here[context], here[word]),
                              np.arange(1, len(n) + 1))
            n = np.append(0, n)[pair]
            chance = np.zeros(len(pair))
            for drawn, totals, customers in zip(tables, key_tables, parents):
                parent = np.where(n_key[word] > 0, totals[word] - parent_discount, new_word)
                back_off = _STRENGTH + discount * totals[context]
                chance += (n - discount * np.append(0, drawn)[pair]
                           + back_off * parent / (_STRENGTH + customers)) / (_STRENGTH + n_key[context])
            texts, at = np.unique(block << 32 | text, return_inverse=True)
            sums = [np.bincount(at), np.bincount(at, n_key[word] > 0).astype(np.int64),
                    np.bincount(at, np.log10((n_key[word] + 1) / base_total)),
                    np.bincount(at, np.log10(chance / len(parents)))]
            ends = np.searchsorted(texts >> 32, np.arange(len(sent["tokens"]) + 1))
            return _written(ids + [
                (source, "sums", int(tokens["place"][0].as_py()),
                 [(texts[a:b] & 0xFFFFFFFF).astype(np.uint32), *(s[a:b] for s in sums)])
                for (source, _), a, b in zip(sent["tokens"], ends, ends[1:])])

        def add(table: pa.Table) -> pa.Table:
            blocks = _read(table)
            (ids, missing), = [arrays for _, arrays in blocks["ids"]]
            text, *sums = _joined(blocks["sums"])
            n_tokens, n_known, base, total = (np.bincount(text, s, len(ids)) for s in sums)
            return pa.table({"id": pa.array(ids, mask=missing), "n_tokens": n_tokens.astype(np.int64),
                             "n_known": n_known.astype(np.int64), "base_score": base, "score": total})

        totals = _at_places(_at_places(texts, ask).union(self.keys), answer)
        model = reduce(DataFrame.union, [self.pairs, self.seats, totals])
        return (texts.groupBy("place").cogroup(model.groupBy("place")).applyInArrow(score, _BLOCK)
                .groupBy("place").applyInArrow(
                    add, "id long, n_tokens long, n_known long, base_score double, score double"))


def _looked_up(keys: np.ndarray, asked: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The value of each asked key, from sorted keys; 0 if it is not there."""
    if not len(keys):
        return np.zeros(len(asked), np.int64)
    at = np.minimum(np.searchsorted(keys, asked), len(keys) - 1)
    return np.where(keys[at] == asked, values[at], 0)


def _dealt(number: int, ids: pa.Array, context: np.ndarray, word: np.ndarray, text: np.ndarray,
           shards: int) -> Iterator[pa.RecordBatch]:
    """The tokens of some texts for each shard, and the texts' ids."""
    source = (TaskContext.get().partitionId() << 32) + number
    blocks = [(shard, "tokens", source, [context[order], word[order], text[order]])
              for shard, order in _by_shard(context, word, shards)]
    missing = ids.is_null().to_numpy(zero_copy_only=False)
    blocks.append((source % shards, "ids", source, [ids.fill_null(0).to_numpy(), missing]))
    yield from _written(blocks).to_batches()


def _share(once: int, twice: int) -> float:
    return float(np.clip(once / (once + 2 * twice), 0.05, 0.95)) if once else 0.5


def _shards(training: DataFrame, text_column: str) -> int:
    size = training.agg(F.sum(F.octet_length(text_column))).first()[0] or 0
    return 1 + size // _SHARD_BYTES


def fit(training: DataFrame, text_column: str = "text") -> PitmanYorModel:
    """Discounts from the counts of rare pairs and words, then ``SWEEPS`` Gibbs sweeps."""
    def rare_pairs(keys: np.ndarray, context: np.ndarray, word: np.ndarray, n: np.ndarray) -> list[int]:
        return [len(n), (n == 1).sum(), (n == 2).sum()]

    def rare_words(keys: np.ndarray, n: np.ndarray, places: np.ndarray, _: np.ndarray) -> list[int]:
        word = keys & _ROLE == 0
        return [n[word].sum(), word.sum(), (places[word] == 1).sum(), (places[word] == 2).sum()]

    def one_table_each(shard: int, arrays: list[np.ndarray]) -> list[Block]:
        *places, n = arrays
        return _sums_by_range(shard, *places, [np.ones(len(n))], shards)

    shards = _shards(training, text_column)
    with short_lived_shuffles(training.sparkSession):
        pairs = _counted_pairs(training, text_column, shards)
        different, once, twice = _added(pairs, rare_pairs, 3)
        counts = _key_counts(pairs, shards)
        tokens, vocabulary, one, two = _added(counts, rare_words, 4)
        discount, parent_discount = _share(once, twice), _share(one, two)
        repeated = _repeated_pairs(pairs)
        seats, sums, parents = None, _in_place(repeated, one_table_each), [different]
        for number in range(SWEEPS):
            drawn = _sweep(repeated, counts, seats, sums, number, discount, parent_discount, parents[0], shards)
            seats, sums = drawn.where("kind = 'tables'"), drawn.where("kind = 'sums'")
            parents = [once + x for x in _added(seats, lambda *tables: [t.sum() for t in tables], SAMPLES)]
        keys = _key_totals(counts, sums)
    return PitmanYorModel(pairs, seats, keys, shards, tokens, vocabulary, discount, parent_discount,
                          tuple(parents))


def score_texts(docs: DataFrame, training: DataFrame, id_column: str = "doc_id",
                text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``, scored by a model of all texts in ``training``.

    n_tokens counts the words and one end, n_known those that occur in training
    texts, train_tokens all training tokens.  ``base_score`` is the sum of the
    tokens' log10 probabilities by add-one word frequencies and ``score`` that of
    the Pitman-Yor model.  In both a word unknown to the training texts is the
    event "a new word".  NULL counts as the empty text, which still has its end.
    Without training texts every word is new and both scores are 0.
    """
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, (ids, *tokens) in enumerate(_tokens(batches)):
            yield from _dealt(number, ids, *tokens, shards)

    model = fit(training, text_column)
    shards = model.shards
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    part = F.pmod(F.xxhash64("id"), F.lit(PARTS))
    with short_lived_shuffles(docs.sparkSession):
        scored = reduce(DataFrame.union, [
            checkpointed(model.scores(texts.where(part == i).mapInArrow(split, _BLOCK)))
            for i in range(PARTS)])
    return scored.select(F.col("id").alias(id_column), "n_tokens", "n_known",
                         F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
