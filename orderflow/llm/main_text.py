"""Main text of web pages, told from boilerplate by what a host repeats.

The token streams of a block of pages are joined into one sequence, whose suffix
array gives its distinct long substrings.  Their hashes are counted over all
blocks, which shows every substring that occurs on several pages of a host.  A
part of a page that such substrings cover is boilerplate and goes; the runs that
are unique to the page stay.  Where a page's own markup says what a part is, that
settles it: the text of an article stays even if another page quotes or copies it,
and menus, footers, adverts, forms or comments go even if no other page has them.
Names that only hint at boilerplate leave it to the repeats.

All pages take part in the count, but only hashes of their substrings move.  The
text of a page moves only if the page has an undecided part.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm.frames import checkpointed
from orderflow.llm.hashes import mix, word_hashes

SHARED_TOKENS = 8        # length from which a repeated substring counts
COVERED_SHARE = 0.5      # of a part's tokens, from which on it is boilerplate
BLOCK_PAGES = 256        # pages whose token streams are joined
SHARDS_A_TASK = 4        # groups of substrings that a task counts one after another
ARTICLE, BOILERPLATE, OPEN = 0, 1, 2
NAMED = 3                # boilerplate by name alone, which an article inside it undoes

_ARTICLE_TAGS = {"article", "main"}
_BOILERPLATE_TAGS = {"nav", "footer", "aside", "form", "menu", "dialog", "button", "select",
                     "template"}
_BOILERPLATE_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "banner", "breadcrumb",
    "breadcrumbs", "comment", "comments", "consent", "cookie", "cookies", "disqus", "footer",
    "header", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice",
    "notices", "pager", "pagination", "popup", "promo", "recommended", "related", "replies",
    "share", "sharing", "sidebar", "signup", "social", "sponsored", "subscribe", "toolbar", "widget"}
_ARTICLE_NAMES = {"article", "articlebody", "main"}
_PART_TAGS = {"div", "section", "article", "main"}
_UNREAD_TAGS = {"script", "style", "title", "textarea", "iframe", "svg", "xmp"}
_VOID_TAGS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
              "param", "source", "track", "wbr"}
_INLINE_TAGS = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em",
                "font", "i", "ins", "kbd", "mark", "q", "s", "samp", "small", "span", "strong",
                "sub", "sup", "time", "tt", "u", "var", "wbr"}

# Elements that end by themselves when the next one of their kind begins.
_NEXT_ENDS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"},
              "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"td", "th", "tr"},
              "option": {"option"}, "optgroup": {"option", "optgroup"}}
_BLOCKS_END_P = {"address", "article", "aside", "blockquote", "div", "dl", "fieldset", "footer",
                 "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "main", "menu", "nav",
                 "ol", "pre", "section", "table", "ul"}
# What begins inside these leaves the elements around them open.
_SCOPES = {"ul", "ol", "menu", "dl", "table", "td", "th", "select", "button", "template", "object"}

# A quote that is never closed doesn't hold back the end of its tag.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-zA-Z][^\s/>]*)"
    r"(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)(?:>|\Z|[\"'][^>]*(?:>|\Z))", re.DOTALL)
_NAMES = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))",
                    re.IGNORECASE)


def _kind(tag: str, rest: str, inside: int, in_article: bool) -> int:
    """What an element is by its tag, class, id and role, else what it stands in.

    A name counts as boilerplate if all its parts do.  One such part among others,
    as in "with-sidebar", may speak of the layout only and leaves the element open.
    """
    if inside == BOILERPLATE or tag in _BOILERPLATE_TAGS or (tag == "header" and not in_article):
        return BOILERPLATE
    names: list[set[str]] = []
    if rest and tag not in ("html", "body"):
        names = [{name} if name in _BOILERPLATE_NAMES else set(re.split(r"[-_]+", name)) - {""}
                 for found in _NAMES.findall(rest) for name in "".join(found).lower().split()]
    if any(name and name <= _BOILERPLATE_NAMES for name in names):
        return NAMED
    if tag in _ARTICLE_TAGS:
        return ARTICLE
    if inside == NAMED:
        return NAMED
    if any(name <= _ARTICLE_NAMES for name in names if name):
        return ARTICLE
    if any(name & _BOILERPLATE_NAMES for name in names):
        return OPEN
    return ARTICLE if any(name & _ARTICLE_NAMES for name in names) else inside


class _OpenTags:
    """Elements that are open at some place of a page, and the kind of text there.

    Counts by name say what can be closed, so every element is looked at only once
    more, when it closes.
    """

    def __init__(self) -> None:
        self.kind = OPEN
        self._stack: list[tuple[str, int]] = []
        self._open: defaultdict[str, int] = defaultdict(int)
        self._scopes: list[tuple[str, defaultdict[str, int]]] = [("", defaultdict(int))]
        self._articles = 0

    def _pop(self) -> tuple[str, bool]:
        """Close the innermost element; its name, and whether another part begins."""
        name, before = self._stack.pop()
        self._open[name] -= 1
        self._articles -= before == ARTICLE
        if name in _SCOPES:
            self._scopes.pop()
        else:
            self._scopes[-1][1][name] -= 1
        new_part = before != self.kind or name in _PART_TAGS
        self.kind = before
        return name, new_part

    def close(self, tag: str) -> bool:
        """An end tag: close its element and all inside it; whether another part begins."""
        own_scope = tag in _NEXT_ENDS and tag not in _SCOPES
        if not (self._scopes[-1][1][tag] if own_scope else self._open[tag]):
            return False
        new_part, name = False, ""
        while name != tag:
            name, changed = self._pop()
            new_part |= changed
        return new_part

    def begin(self, tag: str, rest: str) -> bool:
        """A start tag: end what it ends and open its element; whether another part begins."""
        new_part = False
        if tag in _BLOCKS_END_P and self._scopes[-1][1]["p"]:
            new_part = self.close("p")
        if tag in _NEXT_ENDS:
            ends = _NEXT_ENDS[tag]
            while self._scopes[-1][0] in ends or any([self._scopes[-1][1][name] for name in ends]):
                new_part |= self._pop()[1]
        self._stack.append((tag, self.kind))
        self._open[tag] += 1
        self._articles += self.kind == ARTICLE
        if tag in _SCOPES:
            self._scopes.append((tag, defaultdict(int)))
        else:
            self._scopes[-1][1][tag] += 1
        inner = _kind(tag, rest, self.kind, self._articles > 0)
        new_part |= inner != self.kind or tag in _PART_TAGS
        self.kind = inner
        return new_part


def page_parts(page: str | None) -> list[tuple[int, str]]:
    """(kind, text) of the parts of a page in order; empty parts are left out.

    Character references are decoded, scripts, styles and comments are skipped,
    white space becomes single spaces, and blocks are separated by one.  Markup
    that is never closed ends with the page, or where the next paragraph, list item,
    table cell or the like begins.
    """
    page = page or ""
    parts: list[tuple[int, list[str]]] = []
    tags = _OpenTags()
    at, new_part = 0, True

    def add(text: str) -> None:
        nonlocal new_part
        if not text:
            return
        if new_part:
            parts.append((tags.kind, []))
            new_part = False
        parts[-1][1].append(text)

    while True:
        found = _MARKUP.search(page, at)
        add(html.unescape(page[at:found.start() if found else len(page)]))
        if not found:
            break
        at = found.end()
        if not found["tag"]:
            continue
        tag = found["tag"].lower()
        if tag not in _INLINE_TAGS:
            add(" ")
        if found["close"]:
            new_part |= tags.close(tag)
        elif tag in _UNREAD_TAGS:
            end = re.compile(rf"</{re.escape(tag)}[\s/>]", re.IGNORECASE).search(page, at)
            at = end.start() if end else len(page)
        elif tag not in _VOID_TAGS and not found["rest"].endswith("/"):
            new_part |= tags.begin(tag, found["rest"])
    joined = ((kind, " ".join("".join(texts).split())) for kind, texts in parts)
    return [(kind, text) for kind, text in joined if text]


def distinct_substrings(tokens: np.ndarray, page: np.ndarray, length: int = SHARED_TOKENS
                        ) -> tuple[np.ndarray, np.ndarray]:
    """First token of each distinct substring of ``length`` tokens, and if several pages have it.

    Suffixes are ranked by their first token, then by doubled prefixes up to
    ``length`` tokens; suffixes of equal rank share their whole prefix.  A page's
    end is a token of its own, so no substring runs over it.
    """
    ends = np.flatnonzero(np.concatenate([page[1:] != page[:-1], [True]])) + 1
    stream = np.insert(np.unique(tokens, return_inverse=True)[1] + len(ends), ends,
                       np.arange(len(ends)))
    place = np.insert(np.arange(len(tokens)), ends, ends - 1)
    rank, done = stream, 1
    while done < length:
        step = min(done, length - done)
        behind = np.full(len(rank), -1)
        behind[:-step] = rank[step:] if step < len(rank) else behind[:-step]
        rank = np.unique(rank * (len(rank) + len(ends) + 2) + behind + 1, return_inverse=True)[1]
        done += step
    suffixes = np.argsort(rank, kind="stable")
    starts = np.flatnonzero(np.concatenate([[True], rank[suffixes[1:]] != rank[suffixes[:-1]]]))
    pages = page[place[suffixes]]
    several = np.minimum.reduceat(pages, starts) != np.maximum.reduceat(pages, starts)
    first = suffixes[starts]
    whole = np.concatenate([[0], np.cumsum(stream < len(ends))])
    inside = whole[np.minimum(first + length, len(stream))] == whole[first]
    return place[first[inside]], several[inside]


def substring_keys(tokens: np.ndarray, page: np.ndarray, length: int = SHARED_TOKENS
                   ) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the ``length`` tokens from each token on, and if they lie on one page.

    Hashes have 56 bits: one byte less to shuffle, and still 10,000 times as many as
    the tokens of 100 TB of text.
    """
    keys, inside = np.zeros(len(tokens), np.uint64), np.zeros(len(tokens), bool)
    count = len(tokens) - length + 1
    if count > 0:
        for step in range(length):
            keys[:count] = mix(keys[:count] + tokens[step:step + count])
        inside[:count] = page[:count] == page[length - 1:]
    return keys >> np.uint64(8), inside


def shared_tokens(tokens: np.ndarray, page: np.ndarray, length: int = SHARED_TOKENS,
                  shared: np.ndarray | None = None) -> np.ndarray:
    """Which tokens lie in a substring of ``length`` tokens found on two or more pages.

    ``shared`` has the keys of such substrings; without it these pages are all there are.
    """
    keys, inside = substring_keys(tokens, page, length)
    if shared is None:
        first, several = distinct_substrings(tokens, page, length)
        shared = keys[first[several]]
    found = np.flatnonzero(inside & np.isin(keys, shared))
    change = np.zeros(len(tokens) + 1, np.int64)
    np.add.at(change, found, 1)
    np.add.at(change, found + length, -1)
    return np.cumsum(change)[:-1] > 0


def _block_tokens(hosts: list[str], texts: list[list[str]]
                  ) -> tuple[np.ndarray, np.ndarray, list[list[int]]]:
    """Tokens of a block's pages, the page of each, and the sizes of all parts.

    A word of one host is another token than the same word of another host.
    """
    tokens, sizes = [np.empty(0, np.uint64)], []
    salts = {host: word_hashes("host:" + host)[0] for host in set(hosts)}
    for host, parts in zip(hosts, texts, strict=True):
        sizes.append([part.count(" ") + 1 for part in parts])  # single spaces part the words
        tokens.append(mix(word_hashes(" ".join(parts)) ^ salts[host]))
    return np.concatenate(tokens), np.repeat(np.arange(len(texts)), [sum(s) for s in sizes]), sizes


def pack_keys(keys: np.ndarray) -> bytes:
    """Sorted keys as the gaps between them, first the lowest byte of all, then the next ones.

    Gaps are small, so their highest bytes are zeros, which shuffles compress away.
    """
    gaps = np.diff(keys, prepend=np.uint64(0))
    return np.ascontiguousarray(gaps.view(np.uint8).reshape(-1, 8).T).tobytes()


def unpack_keys(packed: bytes) -> np.ndarray:
    """The keys that ``pack_keys`` packed."""
    bytes_of = np.frombuffer(packed, np.uint8).reshape(8, -1).T
    return np.cumsum(np.ascontiguousarray(bytes_of).view(np.uint64).ravel(), dtype=np.uint64)


def _dealt(block: int, keys: np.ndarray, several: np.ndarray, shards: int) -> pa.RecordBatch:
    """A block's keys in order, one row for each shard: neighbouring keys share a shard.

    ``several`` says which of them lie on more than one of the block's pages.
    """
    order = np.argsort(keys)
    keys, several = keys[order], several[order]
    shard = ((keys >> np.uint64(24)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)
    edges = np.searchsorted(shard, np.arange(shards + 1))
    some = np.flatnonzero(edges[1:] > edges[:-1])
    cut = [slice(edges[s], edges[s + 1]) for s in some]
    return pa.RecordBatch.from_arrays(
        [pa.array(some, pa.int32()), pa.array([block] * len(some), pa.int64()),
         pa.array([pack_keys(keys[c]) for c in cut], pa.binary()),
         pa.array([np.packbits(several[c]).tobytes() for c in cut], pa.binary())],
        ["shard", "block", "keys", "several"])


_KEYS = "shard int, block long, keys binary, several binary"


def _shared_keys(counted: pa.Table, asked: pa.Table) -> pa.Table:
    """Of the substrings that blocks ask about, those on two or more pages, for each block."""
    if not asked.num_rows:
        return pa.table({"block": pa.array([], pa.int64()), "keys": pa.array([], pa.binary())})
    held = [unpack_keys(k) for k in counted["keys"].to_pylist()]
    n = 1 + np.concatenate([np.unpackbits(np.frombuffer(bits, np.uint8), count=len(k)) for bits, k in
                            zip(counted["several"].to_pylist(), held, strict=True)])
    keys = np.concatenate(held)
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    many = keys[starts[np.add.reduceat(n[order].astype(np.int64), starts) > 1]]
    return pa.table({"block": asked["block"], "keys": pa.array(
        [np.intersect1d(unpack_keys(k), many).tobytes() for k in asked["keys"].to_pylist()], pa.binary())})


def _texts(pages: pa.RecordBatch | pa.Table, chosen: list[str]) -> dict[str, pa.Array]:
    return {"page_id": pages["page_id"], "url": pages["url"], "text": pa.array(chosen, pa.string()),
            "n_chars": pa.array([len(t) for t in chosen], pa.int64())}


def _select_texts(pages: pa.Table, shared: pa.Table) -> pa.Table:
    """Main texts of one block of pages with undecided parts."""
    kinds, texts = pages["kinds"].to_pylist(), pages["texts"].to_pylist()
    tokens, page, sizes = _block_tokens(pages["host"].to_pylist(), texts)
    covered = shared_tokens(tokens, page, shared=np.frombuffer(
        b"".join(shared["keys"].to_pylist()), np.uint64))
    total = np.concatenate([[0], np.cumsum(covered)])
    at, chosen = 0, []
    for page_kinds, parts, some in zip(kinds, texts, sizes, strict=True):
        kept = []
        for kind, text, size in zip(page_kinds, parts, some, strict=True):
            repeated = total[at + size] - total[at]
            at += size
            if kind == ARTICLE or (kind == OPEN and repeated < COVERED_SHARE * max(size, 1)):
                kept.append(text)
        chosen.append(" ".join(kept))
    return pa.table(_texts(pages, chosen))


Parts = list[list[tuple[int, str]]]


def _parsed(work: Callable[[int, pa.RecordBatch, Parts], pa.RecordBatch | None]) -> Callable:
    """Task that applies ``work`` to blocks of pages and their parts; blocks have numbers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_PAGES):
                pages = batch.slice(start, BLOCK_PAGES)
                result = work(block, pages, [page_parts(page) for page in pages["html"].to_pylist()])
                block += 1
                if result is not None:
                    yield result
    return run


def main_texts(pages: DataFrame, id_column: str = "page_id", url_column: str = "url",
               html_column: str = "html") -> DataFrame:
    """One row per row of ``pages``: page_id, url, text, n_chars.

    Pages without text, NULL pages included, give an empty text.  Pages without
    url count as one host.  Blocks of ``BLOCK_PAGES`` pages only bound the memory
    of a task: repeats are counted over all pages of a host, wherever they are.
    """
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url_column), F.lit("")),
                                    r"^[a-zA-Z][\w+.-]*://([^/?#]*)", 1))
    source = pages.select(host.alias("host"), F.col(id_column).cast("long").alias("page_id"),
                          F.col(url_column).alias("url"), F.col(html_column).alias("html"))
    shards = SHARDS_A_TASK * int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    undecided = lambda parts: any(kind == OPEN for kind, _ in parts)

    def settle(block: int, some: pa.RecordBatch, parts: Parts) -> pa.RecordBatch:
        settled = [not undecided(p) for p in parts]
        chosen = [" ".join(text for kind, text in p if kind == ARTICLE)
                  for p, done in zip(parts, settled, strict=True) if done]
        return pa.RecordBatch.from_pydict(_texts(some.filter(pa.array(settled, pa.bool_())), chosen))

    def keep_undecided(block: int, some: pa.RecordBatch, parts: Parts) -> pa.RecordBatch:
        chosen = some.filter(pa.array([undecided(p) for p in parts], pa.bool_()))
        parts = [p for p in parts if undecided(p)]
        return pa.RecordBatch.from_arrays(
            [pa.array([block] * len(parts), pa.int64()), *chosen.columns[:3],
             pa.array([[kind for kind, _ in p] for p in parts], pa.list_(pa.int32())),
             pa.array([[text for _, text in p] for p in parts], pa.list_(pa.string()))],
            ["block", "host", "page_id", "url", "kinds", "texts"])

    def count(block: int, some: pa.RecordBatch, parts: Parts) -> pa.RecordBatch | None:
        tokens, page, _ = _block_tokens(some["host"].to_pylist(), [[t for _, t in p] for p in parts])
        if not len(tokens):
            return None
        first, several = distinct_substrings(tokens, page)
        return _dealt(block, substring_keys(tokens, page)[0][first], several, shards)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = np.asarray(batch["block"])
            for block in np.unique(blocks):
                some = batch.filter(pa.array(blocks == block))
                tokens, page, _ = _block_tokens(some["host"].to_pylist(), some["texts"].to_pylist())
                keys, inside = substring_keys(tokens, page)
                keys = np.unique(keys[inside])
                yield _dealt(int(block), keys, np.zeros(len(keys), bool), shards)

    schema = "page_id long, url string, text string, n_chars long"
    waiting = checkpointed(source.mapInArrow(
        _parsed(keep_undecided),
        "block long, host string, page_id long, url string, kinds array<int>, texts array<string>"))
    counted = source.mapInArrow(_parsed(count), _KEYS)
    asked = waiting.select("block", "host", "texts").mapInArrow(ask, _KEYS)
    shared = counted.groupBy("shard").cogroup(asked.groupBy("shard")).applyInArrow(
        _shared_keys, "block long, keys binary")
    decided = waiting.groupBy("block").cogroup(shared.groupBy("block")).applyInArrow(
        _select_texts, schema)
    return source.mapInArrow(_parsed(settle), schema).union(decided).withColumnsRenamed(
        {"page_id": id_column, "url": url_column})
