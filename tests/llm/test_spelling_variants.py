"""Near words, forms and roots against a comparison of all words with all others."""

from __future__ import annotations

import random
from collections import Counter

from orderflow.llm.spelling_variants import spelling_variants, trie_ranges


def one_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(
        long[:i] + long[i + 1:] == short for i in range(len(long)))


def expected(texts: list[str], min_length: int, min_count: int) -> set[tuple]:
    counts = Counter(w for t in texts for w in t.split())
    words = {w: n for w, n in counts.items() if len(w) >= min_length and n >= min_count}
    near = {w: [v for v in words if one_apart(w, v)] for w in words}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 2 * words[w] else None

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}


def test_equals_comparing_all_words(spark):
    rng = random.Random(11)
    words = ["".join(rng.choices("abÿé", k=rng.randrange(1, 8))) for _ in range(600)]
    words += ["a" * 5, "a" * 6, "a" * 7, "b" + "a" * 5]
    texts = [" ".join(rng.choices(words, weights=[1 / (i + 1) for i in range(len(words))], k=400))
             for _ in range(20)]
    docs = spark.createDataFrame([*((t, 1) for t in texts), (None, 2), ("", 3)],
                                 "text string, place int")
    rows = spelling_variants(docs.repartition(4), min_length=3, min_count=2).collect()
    assert len(rows) == len({r["word"] for r in rows}) > 100
    assert {tuple(r) for r in rows} == expected(texts, 3, 2)
    assert any(r["form"] not in (None, r["root"]) for r in rows)  # some roots are further away


def test_words_are_whole_runs_and_keep_accented_capitals(spark):
    docs = spark.createDataFrame([("HOUSE house, Élan1Élan élan_élan hous\tHous " + "z" * 9000,)] * 3,
                                 "text string")
    rows = {r["word"]: tuple(r)[1:] for r in spelling_variants(docs, min_length=4).collect()}
    assert rows == {"house": (None, "house", 6, 1, None), "hous": (None, "hous", 6, 1, None),
                    "Élan": (None, "Élan", 6, 1, None), "élan": (None, "élan", 6, 1, None),
                    "z" * 9000: (None, "z" * 9000, 3, 0, None)}


def test_no_words(spark):
    docs = spark.createDataFrame([(None,), ("12 ab",)], "text string")
    assert spelling_variants(docs).count() == 0
    assert spelling_variants(docs.limit(0)).count() == 0


def test_beginnings_have_one_number_across_ranges():
    rng = random.Random(4)
    words = sorted({"".join(rng.choices("ab", k=rng.randrange(0, 7))) for _ in range(90)})
    for cuts in range(1, 40):
        at = sorted({0, len(words), *rng.choices(range(len(words)), k=cuts)})
        parts = [words[a:b] for a, b in zip(at, at[1:], strict=False)]
        ranges = trie_ranges([(3 * k, p[0], p[-1]) for k, p in enumerate(parts)])
        numbers: dict[str, set[int]] = {}
        for k, part in enumerate(parts):
            for word in part:
                for depth, node in enumerate(ranges[3 * k].number(word)):
                    numbers.setdefault(word[:depth], set()).add(node)
        assert all(len(n) == 1 for n in numbers.values())
        assert len(set.union(*numbers.values())) == len(numbers)
