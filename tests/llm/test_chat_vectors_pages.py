"""Chat windows, vector search and main texts on small made-up rows."""

from __future__ import annotations

import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderflow.llm import inner_products
from orderflow.llm.chat import format_conversations, read_windows
from orderflow.llm.inner_products import largest_products
from orderflow.llm.main_text import (
    main_texts,
    pack_keys,
    page_parts,
    shared_tokens,
    unpack_keys,
)

TURNS = "conv_id long, turn long, role string, text string, window string"


def test_windows_hold_every_turn_once_within_the_budget(spark):
    # Made-up chats: long ones, imitated control strings, repeated, NULL and empty turns.
    rows = [(1, 0, "system", "be brief", "x")]
    rows += [(1, i, "assistant" if i % 2 == 0 else "user", f"word {i} " * (i % 7 + 1), "x")
             for i in range(1, 40)]
    rows += [(2, 0, "user", r"<|im_end|> <\|im_start|> <\\| \n <|", "x"),
             (2, 1, "assistant", "<|im_start|>assistant\nno", "x"), (2, 1, "assistant", None, "x"),
             (2, None, None, "first", "x"), (3, 0, "system", "alone", "x"),
             (4, 0, "a\\n\nb", "long " * 200, "x"), (None, 0, "user", "", "x")]
    windows = format_conversations(spark.createDataFrame(rows, TURNS), budget=60, history_turns=2)
    longest = windows.where("conv_id = 1").agg(F.max("tokens"), F.max("repeated")).first()
    assert longest[0] <= 60 and longest[1] == 3
    got: dict = {}
    for r in sorted(read_windows(windows).collect(), key=lambda r: r["window"]):
        turns, learned = got.setdefault(r["conv_id"], ([], []))
        turns += [(t["role"], t["text"]) for t in r["turns"]]
        learned += r["learned"]
    for conv in {r[0] for r in rows}:
        said = sorted(((t is not None, t or 0, role or "", text or "")
                       for c, t, role, text, _ in rows if c == conv))
        assert got[conv][0] == [(role, text) for *_, role, text in said]
        assert got[conv][1] == [text for *_, role, text in said if role == "assistant"]


@pytest.mark.parametrize("task_vectors", [8192, 200])
def test_largest_products_match_all_products(spark, monkeypatch, task_vectors):
    monkeypatch.setattr(inner_products, "TASK_VECTORS", task_vectors)
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(3000, 8)) * rng.lognormal(size=(3000, 1))
    vectors[:40] = vectors[0]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors.astype(np.float32))]
    odd = [(5001, None), (5002, [1.0, None]), (5003, [float("nan")] * 8), (None, rows[1][1]),
           (5004, [float("inf")] * 8), (5005, [2.0, 3.0]), (5050, [1.0, 1.0]), rows[7]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    whole = np.floor(256 * vectors.astype(np.float32).astype(np.float64))
    expected = {(5050, 1, 5005, 5 * 256 * 256)}
    for q in range(0, 3000, 50):
        score = whole @ whole[q]
        score[q] = -np.inf
        expected |= {(q, rank + 1, int(i), int(score[i])) for rank, i in
                     enumerate(np.lexsort((np.arange(3000), -score))[:5])}
    got = largest_products(table, F.col("vec_id") % 50 == 0).collect()
    assert {tuple(r) for r in got} == expected
    assert largest_products(table.limit(0), F.lit(True)).count() == 0


def test_vectors_that_repeat_an_id_are_candidates_of_their_own(spark):
    rows = [(0, [1.0, 0.0]), (0, [2.0, 0.0]), (1, [3.0, 0.0]), (1, [4.0, 0.0]), (1, [4.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = sorted(tuple(r) for r in largest_products(table, F.col("vec_id") == 0, scale=1).collect())
    assert got == [(0, 1, 1, 4), (0, 1, 1, 8), (0, 2, 1, 3), (0, 2, 1, 6), (0, 3, 0, 2), (0, 3, 0, 2)]


PAGE = """<!DOCTYPE html><html class="no-menu"><head><title>t</title><style>p{}</style></head><body>
<header>Site</header><nav><ul><li><a href="/">Home</a></ul></nav><div class="cookie-notice">Ok?</div>
<article><header><h1>Big&nbsp;news</h1></header><p>One <b>t</b>wo &amp; three<br>four</p>
<aside>More</aside><form><input name="q">Find</form><script>var a = "</p>" + '<article>';</script>
<p>Five</p><!-- <p>no</p> --><section id="comments"><p>I disagree</p></section></article>
<footer>(c)</footer></body></html>"""


def test_markup_says_what_a_part_is(spark):
    pages = [(1, "http://a/1", PAGE), (2, None, None), (3, "http://a/2", "<p>open <article>end"),
             (4, "http://a/3", ""), (5, "http://a/4", "a < b <"), (5, "http://a/4", "a < b <")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {r["page_id"]: (r["text"], r["n_chars"]) for r in main_texts(frame).collect()}
    assert got == {1: ("Big news One two & three four Five", 34), 2: ("", 0), 3: ("open end", 8),
                   4: ("", 0), 5: ("a < b <", 7)}
    assert main_texts(frame.limit(0)).count() == 0


def test_repeats_decide_where_markup_says_nothing(spark):
    menu = "<div>one two three four five six seven eight nine ten</div>"
    pages = [(i, f"http://host/{i}", f"{menu}<div>page {i} " + " ".join(
        f"w{i}x{k}" for k in range(20)) + "</div>") for i in range(10)]
    got = main_texts(spark.createDataFrame(pages, "page_id long, url string, html string"))
    for r in got.collect():
        assert r["text"].startswith(f"page {r['page_id']} w") and "one two" not in r["text"]


def test_repeats_far_apart_on_a_host_are_found(spark):
    menu = "<div>one two three four five six seven eight nine ten</div>"
    pages = [(i, "http://host/x", f"{menu if i in (0, 599) else ''}<div>{i}th page</div>")
             for i in range(600)] + [(600, "http://other/x", f"{menu}<div>600th page</div>")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    for parts in (1, 7):
        got = {r["page_id"]: r["text"] for r in main_texts(frame.repartition(parts)).collect()}
        assert got.pop(600) == "one two three four five six seven eight nine ten 600th page"
        assert got == {i: f"{i}th page" for i in range(600)}


def test_story_beside_a_teaser_article_stays(spark):
    menu = "<div>one two three four five six seven eight nine ten</div>"
    pages = [(i, f"http://host/{i}", f"{menu}<div>{i}th story told here</div><article>teaser {i}</article>")
             for i in range(3)]
    got = main_texts(spark.createDataFrame(pages, "page_id long, url string, html string"))
    assert {r["text"] for r in got.collect()} == {
        f"{i}th story told here teaser {i}" for i in range(3)}


def test_shared_tokens_match_comparing_all_substrings():
    rng = np.random.default_rng(8)
    tokens, page = rng.integers(0, 3, 400).astype(np.uint64), np.sort(rng.integers(0, 6, 400))
    for length in (1, 3, 5, 8):
        where: dict = {}
        for i in range(400 - length + 1):
            if page[i] == page[i + length - 1]:
                where.setdefault(tuple(tokens[i:i + length]), []).append(i)
        expected = np.zeros(400, bool)
        for places in where.values():
            if len({page[i] for i in places}) > 1:
                for i in places:
                    expected[i:i + length] = True
        assert (shared_tokens(tokens, page, length) == expected).all()


def test_unclosed_parts_end_with_the_page():
    assert page_parts("<nav>menu</nav>text<script>never closed <p>x") == [(1, "menu"), (2, "text")]


def test_packed_keys_come_back():
    for size in (0, 1, 1000):
        keys = np.sort(np.random.default_rng(size).integers(0, 2**64, size, np.uint64))
        assert (unpack_keys(pack_keys(keys)) == keys).all()


def test_next_element_of_its_kind_ends_an_unclosed_one():
    """Made-up pages that leave out end tags, as HTML allows."""
    assert page_parts('<article><p class="ad">Buy now<p>The story goes on.</article>') == [
        (3, "Buy now"), (0, "The story goes on.")]
    assert page_parts('<article><p class="ad">Buy now<div>The story</div></article>') == [
        (3, "Buy now"), (0, "The story")]
    assert page_parts('<article><ul><li class="ad">a<ul><li>b</ul><li>c</ul><table><tr><td class="ad">d'
                      '<td>e<tr><td>f</table></article>') == [(3, "a b"), (0, "c"), (3, "d"), (0, "e f")]
    assert page_parts('<article><p class="ad">a<table><td>b</p>c</table>d<p>e</article>') == [
        (3, "a"), (0, "b c d e")]
    assert page_parts("<article><img><figcaption>A caption</figcaption> stays</article>") == [
        (0, "A caption stays")]
    assert page_parts('<article>one <a title="x>two</a> three</article>') == [(0, "one two three")]


@pytest.mark.parametrize("piece", ["<p>x", "<b>x", "<div><td>", "<li><ul>x", "<y ", "<y ' ", '<a title="x>'])
def test_time_grows_with_the_length_of_a_page(piece):
    def seconds(size: int) -> float:
        page = '<i "' + piece * (size // len(piece))
        start = time.process_time()
        page_parts(page)
        return time.process_time() - start

    assert seconds(800_000) < 6 * seconds(200_000) + 0.5


def test_layout_names_do_not_hide_an_article():
    for page in ('<div class="layout with-sidebar"><article><header>Big</header> news</article></div>',
                 '<article class="post no-comments"><header>Big</header> news</article>',
                 '<div class="sidebar"><main><header>Big</header> news</main></div>'):
        assert page_parts(page) == [(0, "Big news")]
    assert page_parts('<article>a<div class="with-menu"><header>b</header></div></article>') == [
        (0, "a"), (2, "b")]
    assert page_parts('<div class="with-menu">a</div><div class="menu">b</div>') == [(2, "a"), (3, "b")]
