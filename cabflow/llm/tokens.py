"""Vectorized words of text columns inside Python tasks.

A text column arrives as one UTF-8 buffer. Words are found and hashed with a
few NumPy passes over that buffer instead of a Python object per word. A hash
is a polynomial over the word's bytes modulo 2**64, so the hash of any part
of a word follows from two prefix sums.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa

# Bytes handled at once; one longer text is handled alone.
PIECE_BYTES = 1 << 18

_RANDOM = np.random.Generator(np.random.PCG64(20240229))
_BYTE_VALUES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SLOTS = _RANDOM.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_powers = {}


def _lower_ascii(separators: bytes) -> np.ndarray:
    """Byte table: separators become 0, A-Z their small letters, the rest stays."""
    table = np.arange(256, dtype=np.uint8)
    table[ord("A") : ord("Z") + 1] += 32
    table[list(separators)] = 0
    return table


# Ranges of so many values are hashed by a digest.
LONG_RANGE = 1 << 10
SPACES = bytes([*range(0x09, 0x0E), 0x20])
# Words split at white space only.
SPACED = _lower_ascii(SPACES + b"\0")
# Words of letters, digits and every character beyond ASCII.
LETTERS_AND_DIGITS = _lower_ascii(bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the polynomial's base and of its inverse, at least ``n`` of each."""
    if len(_powers.get("up", ())) < n:
        size = max(n, 4 * PIECE_BYTES)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``values[start:end]`` for each range; equal contents, equal hashes."""
    up, down = powers(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def text_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """:func:`range_hashes` of words or lines, which don't overlap.

    Long ones get a digest instead: from about a thousand values on, different texts can be made whose polynomials agree.
    """
    hashes = range_hashes(values, starts, ends)
    for k in np.flatnonzero(ends - starts >= LONG_RANGE):
        digest = hashlib.blake2b(np.ascontiguousarray(values[starts[k] : ends[k]]).tobytes(), digest_size=8)
        hashes[k] = int.from_bytes(digest.digest(), "little")
    return hashes


@dataclass
class Words:
    """The words of some consecutive texts.

    ``starts`` and ``ends`` are byte positions in ``data``; the words of text
    ``i`` are those from ``bounds[i]`` to ``bounds[i + 1]``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    text_starts: np.ndarray
    text_ends: np.ndarray
    table: np.ndarray
    _hashes: np.ndarray | None = field(default=None)

    @property
    def hashes(self) -> np.ndarray:
        if self._hashes is None:
            self._hashes = text_hashes(_BYTE_VALUES[self.table[self.data]], self.starts, self.ends)
        return self._hashes


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` consecutive values, by its first position."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(width):
        total += hashes[k : k + n] * _SLOTS[k]
    return mix(total + np.uint64(width))


def split_words(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> Words:
    """Words of the texts that lie one after another in ``data``, cut at ``offsets``."""
    inside = table[data] != 0
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside
    before[offsets] = False
    after = np.zeros(len(data) + 1, bool)
    after[:-1] = inside
    after[offsets] = False
    starts = np.flatnonzero(inside & ~before[:-1])
    ends = np.flatnonzero(inside & ~after[1:]) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets), offsets[:-1], offsets[1:], table)


def pieces(texts: pa.Array, table: np.ndarray, most: int = PIECE_BYTES) -> Iterator[tuple[int, Words]]:
    """First row and words of runs of rows, about ``most`` bytes each; null counts as empty."""
    texts = (texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts).cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        cut = offsets[first : last + 1]
        yield first, split_words(data[cut[0] : cut[-1]], cut - cut[0], table)
        first = last
