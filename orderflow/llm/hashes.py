"""Vectorised 64-bit hashes of the words of a text."""

from __future__ import annotations

import numpy as np

WORD_GAPS = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)  # a word is a run of other characters


def mix(keys: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers, one to one."""
    keys = (keys ^ (keys >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> np.uint64(31))


def word_hashes(text: str) -> np.ndarray:
    """Hash of each word in order, with A-Z in lower case."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.where((codes >= 65) & (codes <= 90), codes + 32, codes).astype(np.uint64)
    letter = np.ones(len(codes), bool)
    for gap in WORD_GAPS:
        letter &= codes != gap
    starts = np.flatnonzero(letter & ~np.concatenate([[False], letter[:-1]]))
    if not len(starts):
        return np.empty(0, np.uint64)
    word = np.cumsum(np.bincount(starts, minlength=len(codes)))
    place = (np.arange(len(codes)) - np.concatenate([[0], starts])[word]).astype(np.uint64)
    letters = np.where(letter, mix(codes + (place << np.uint64(24)) + np.uint64(1)), 0)
    return mix(np.add.reduceat(letters.astype(np.uint64), starts))
