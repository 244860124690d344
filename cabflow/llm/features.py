"""Sparse hashed features of whole texts, for the text classifiers.

A feature is present or absent in a text; its number is the top bits of a
64-bit hash. Texts are given as ``tokens.Words``.
"""

import numpy as np

from .tokens import _BYTE_VALUES, Words, range_hashes, windows

FEATURE_BITS = 20

_KINDS = np.arange(256, dtype=np.uint8)
_KINDS[ord("a") : ord("z") + 1] = ord("a")
_KINDS[0x80:] = ord("a")
_KINDS[ord("A") : ord("Z") + 1] = ord("A")
_KINDS[ord("0") : ord("9") + 1] = ord("0")

_REPEATED = np.uint64(0x5EED5EED5EED5EED)


def shape_hashes(words: Words) -> np.ndarray:
    """Hash of each word's shape: its runs of letters, capitals and digits, and its signs.

    ``Word,`` and ``Other,`` share a shape. A word equal to the word before it
    in the same text has the shape "repeated".
    """
    if not len(words.starts):
        return np.empty(0, np.uint64)
    kinds = _KINDS[words.data]
    kept = np.ones(len(kinds), bool)
    kept[1:] = kinds[1:] != kinds[:-1]
    kept[words.starts] = True
    ranks = np.zeros(len(kinds) + 1, np.int64)
    np.cumsum(kept, out=ranks[1:])
    shapes = range_hashes(_BYTE_VALUES[kinds[kept]], ranks[words.starts], ranks[words.ends])
    same = np.zeros(len(shapes), bool)
    same[1:] = words.hashes[1:] == words.hashes[:-1]
    same[words.bounds[:-1][words.bounds[:-1] < len(same)]] = False
    shapes[same] = _REPEATED
    return shapes


def _distinct_per_text(hashes: list[tuple[np.ndarray, np.ndarray, np.ndarray]], n_texts: int, bits: int) -> list[np.ndarray]:
    """Sorted distinct feature numbers of each text, from runs (values, first, last) by text."""
    shift = np.uint64(64 - bits)
    out = []
    found = [((values >> shift).astype(np.int64), first, last) for values, first, last in hashes]
    for i in range(n_texts):
        out.append(np.unique(np.concatenate([values[first[i] : max(first[i], last[i])] for values, first, last in found])))
    return out


def shape_features(words: Words, longest: int = 3, bits: int = FEATURE_BITS) -> list[np.ndarray]:
    """Word-shape n-grams of 1 to ``longest`` words in each text."""
    shapes, bounds = shape_hashes(words), words.bounds
    runs = [(windows(shapes, n), bounds[:-1], bounds[1:] - n + 1) for n in range(1, longest + 1)]
    return _distinct_per_text(runs, len(bounds) - 1, bits)


def word_features(words: Words, heads: tuple[int, ...] = (3, 4, 5, 6, 7, 8), bits: int = FEATURE_BITS) -> list[np.ndarray]:
    """Whole words of each text and the first bytes of its longer words."""
    bounds, values = words.bounds, _BYTE_VALUES[words.table[words.data]]
    runs = [(words.hashes, bounds[:-1], bounds[1:])]
    lengths = words.ends - words.starts
    for n in heads:
        longer = np.flatnonzero(lengths > n)
        cut = np.searchsorted(longer, bounds)
        starts = words.starts[longer]
        runs.append((range_hashes(values, starts, starts + n) * np.uint64(2 * n + 1), cut[:-1], cut[1:]))
    return _distinct_per_text(runs, len(bounds) - 1, bits)
