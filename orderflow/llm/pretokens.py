"""Splitting texts into pre-tokens and encoding each distinct one once.

Byte-level BPE never merges across pre-tokens, so the ids of a text are the
ids of its pre-tokens in order.  Most pre-tokens repeat, so a dictionary from
pre-token to packed ids does nearly all of the work; only unseen ones reach
the tokenizer.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterable, Sequence
from itertools import chain, filterfalse

import regex


def _split_pattern(letters: str, digits: str) -> str:
    return (rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{letters}]+| ?[{digits}]+| ?[^\s{letters}{digits}]+"
            r"|\s+(?!\S)|\s+")


SPLIT_PATTERN = _split_pattern(r"\p{L}", r"\p{N}")
# Texts of printable ASCII, tab, line ends and Latin letters have equal matches
# with these classes spelled out, and the standard library finds them faster.
_LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"
_LATIN_TEXT = re.compile(rf"[\t\n\r -~{_LATIN}]*")
_LATIN_SPLIT = re.compile(_split_pattern(_LATIN, "0-9"))
_ANY_SPLIT = regex.compile(SPLIT_PATTERN)


def split_text(text: str) -> list[str]:
    """The matches of ``SPLIT_PATTERN`` in order; together they are the text."""
    return (_LATIN_SPLIT if _LATIN_TEXT.fullmatch(text) else _ANY_SPLIT).findall(text)


class PretokenEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, packed in bytes.

    ``encode_new`` turns a list of distinct pre-tokens into their id lists.
    The dictionary is emptied when it holds ``max_entries``, which bounds a
    worker's memory; results don't depend on it.
    """

    def __init__(self, encode_new: Callable[[Sequence[str]], Iterable[Sequence[int]]],
                 known: dict[str, bytes] | None = None, max_entries: int = 1_000_000):
        self._encode_new = encode_new
        self._known = known or {}
        self._max_entries = max_entries
        self._ids = dict(self._known)

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        """Packed ids of each text."""
        if len(self._ids) > self._max_entries:
            self._ids = dict(self._known)
        pieces = [split_text(t) for t in texts]
        new = list(set(filterfalse(self._ids.__contains__, chain.from_iterable(pieces))))
        for at in range(0, len(new), 20_000):
            some = new[at:at + 20_000]
            for piece, ids in zip(some, self._encode_new(some), strict=True):
                self._ids[piece] = array("I", ids).tobytes()
        get = self._ids.__getitem__
        return [b"".join(map(get, some)) for some in pieces]
