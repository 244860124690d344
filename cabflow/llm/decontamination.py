"""Find and remove benchmark passages in training texts with an FM-index.

The words of each shard of the texts are indexed by their sorted suffixes.
Backward search extends a test phrase word by word to the left with rank
queries on a wavelet matrix; occurrences are located by walking to the
nearest sampled suffix position. Overlapping occurrences merge into spans.

Words that no phrase has can match nothing, so they only end the runs of
words that are indexed, and shorter runs than any phrase are left out.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .columns import with_text_columns
from .tokens import LETTERS_AND_DIGITS, pieces, split_words

WINDOW = 10
# Words indexed together.
SHARD_WORDS = 1 << 19
SAMPLED_EVERY = 8
# Test texts travel to every task; more than this must be searched for in parts.
MAX_ITEM_BYTES = 64 << 20


@dataclass
class Phrases:
    """Distinct test phrases over a vocabulary of word hashes; word numbers start at 1.

    ``words`` has a row for each phrase, filled with 0 behind its end;
    ``items`` of phrase ``i`` are ``item_of[first_item[i]:first_item[i + 1]]``.
    """

    vocabulary: np.ndarray
    words: np.ndarray
    lengths: np.ndarray
    item_of: np.ndarray
    first_item: np.ndarray
    names: list[str]

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Word numbers of hashes; 0 for words of no phrase."""
        out = np.zeros(len(hashes), np.int32)
        if len(self.vocabulary):
            likely = np.zeros(1 << 16, bool)
            likely[self.vocabulary >> np.uint64(48)] = True
            tried = np.flatnonzero(likely[hashes >> np.uint64(48)])
            at = np.minimum(np.searchsorted(self.vocabulary, hashes[tried]), len(self.vocabulary) - 1)
            out[tried] = np.where(self.vocabulary[at] == hashes[tried], at + 1, 0)
        return out


def make_phrases(names: list[str], texts: list[str], width: int = WINDOW) -> Phrases:
    """All runs of ``width`` words of each text; a shorter text that has words is one phrase."""
    hashes = [w.hashes[a:b] for _, w in pieces(pa.array(texts, pa.string()), LETTERS_AND_DIGITS) for a, b in zip(w.bounds[:-1], w.bounds[1:])]
    vocabulary = np.unique(np.concatenate(hashes)) if hashes else np.empty(0, np.uint64)
    found: dict[tuple, set[int]] = {}
    for item, own in enumerate(hashes):
        numbers = (np.searchsorted(vocabulary, own) + 1).tolist()
        for k in range(max(1, len(numbers) - width + 1) if numbers else 0):
            found.setdefault(tuple(numbers[k : k + width]), set()).add(item)
    words = np.zeros((len(found), width), np.int32)
    for i, phrase in enumerate(found):
        words[i, : len(phrase)] = phrase
    items = [sorted(x) for x in found.values()]
    return Phrases(
        vocabulary,
        words,
        np.array([len(p) for p in found], np.int64),
        np.array([k for x in items for k in x], np.int64),
        np.concatenate([[0], np.cumsum([len(x) for x in items])]).astype(np.int64),
        names,
    )


def sorted_suffixes(runs: np.ndarray) -> np.ndarray:
    """Suffix order of word numbers, by doubling; every 0 ends a run and differs from all others."""
    ends = np.flatnonzero(runs == 0)
    rank = runs.astype(np.int64) + len(ends)
    rank[ends] = np.arange(len(ends))
    step = 1
    while True:
        next_rank = np.zeros(len(rank), np.int64)
        next_rank[:-step or None] = rank[step:] + 1 if step < len(rank) else 0
        key = rank * (max(int(rank.max()), len(rank)) + 2) + next_rank
        order = np.argsort(key, kind="stable")
        new = np.empty(len(rank), np.int64)
        new[order] = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
        if new[order[-1]] == len(rank) - 1:
            return order
        rank, step = new, step * 2


class FmIndex:
    """Full-text index of runs of word numbers, each run ended by a 0."""

    def __init__(self, runs: np.ndarray):
        order = sorted_suffixes(runs)
        before = runs[order - 1]
        self.counts = np.bincount(runs)
        self.smaller = np.concatenate([[0], np.cumsum(self.counts)])
        # Run starts are sampled, so no walk leaves its run.
        sampled = (order % SAMPLED_EVERY == 0) | (before == 0)
        self.sampled, self.sample_rank, self.samples = sampled, np.cumsum(sampled) - 1, order[sampled]
        self.levels = []
        for bit in reversed(range(int(runs.max()).bit_length())):
            ones = (before >> bit) & 1
            self.levels.append((bit, np.concatenate([[0], np.cumsum(ones)]), len(ones) - int(ones.sum())))
            before = np.concatenate([before[ones == 0], before[ones == 1]])

    def rank(self, word: np.ndarray, row: np.ndarray) -> np.ndarray:
        """How many of the first ``row`` suffixes have ``word`` before them."""
        start = np.zeros(len(row), np.int64)
        for bit, ones, zeros in self.levels:
            one = ((word >> bit) & 1).astype(bool)
            start = np.where(one, zeros + ones[start], start - ones[start])
            row = np.where(one, zeros + ones[row], row - ones[row])
        return row - start

    def step(self, row: np.ndarray) -> np.ndarray:
        """Rows of the suffixes that are one word longer."""
        word, start, at = np.zeros(len(row), np.int64), np.zeros(len(row), np.int64), row
        for bit, ones, zeros in self.levels:
            one = (ones[at + 1] - ones[at]).astype(bool)
            word += one * (1 << bit)
            start = np.where(one, zeros + ones[start], start - ones[start])
            at = np.where(one, zeros + ones[at], at - ones[at])
        return self.smaller[word] + at - start

    def search(self, words: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Occurrences of all phrases: phrase numbers and start positions."""
        low, high = np.zeros(len(words), np.int64), np.full(len(words), len(self.sampled))
        for k in range(words.shape[1]):
            live = np.flatnonzero((k < lengths) & (low < high))
            word = words[live, lengths[live] - 1 - k]
            known = word < len(self.counts)
            high[live[~known]] = low[live[~known]]
            live, word = live[known], word[known]
            low[live] = self.smaller[word] + self.rank(word, low[live])
            high[live] = self.smaller[word] + self.rank(word, high[live])
        found = np.maximum(high - low, 0)
        phrase = np.repeat(np.arange(len(words)), found)
        row = np.repeat(low - np.concatenate([[0], np.cumsum(found)[:-1]]), found) + np.arange(len(phrase)) if len(phrase) else phrase
        walked, place = np.zeros(len(row), np.int64), np.zeros(len(row), np.int64)
        open_ = np.arange(len(row))
        while len(open_):
            done = self.sampled[row[open_]]
            ended = open_[done]
            place[ended] = self.samples[self.sample_rank[row[ended]]] + walked[ended]
            open_ = open_[~done]
            row[open_] = self.step(row[open_])
            walked[open_] += 1
        return phrase, place


def occurrences(texts: pa.Array, phrases: Phrases) -> Iterator[tuple[np.ndarray, ...]]:
    """Per shard: the text row, first word and phrase number of every occurrence."""
    shortest = int(phrases.lengths.min()) if len(phrases.lengths) else 1 << 62
    runs: list[np.ndarray] = []
    rows: list[np.ndarray] = []
    places: list[np.ndarray] = []
    waiting = 0

    def searched() -> tuple[np.ndarray, ...]:
        phrase, at = FmIndex(np.concatenate(runs)).search(phrases.words, phrases.lengths)
        return np.concatenate(rows)[at], np.concatenate(places)[at], phrase

    for first, words in pieces(texts, LETTERS_AND_DIGITS):
        numbers = phrases.numbers(words.hashes)
        known = np.zeros(len(numbers) + 1, bool)
        known[:-1] = numbers > 0
        text = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
        new = np.ones(len(numbers), bool)
        new[1:] = text[1:] != text[:-1]
        starts = np.flatnonzero(known[:-1] & (new | ~np.concatenate([[False], known[:-2]])[: len(numbers)]))
        ends = np.flatnonzero(known[:-1] & (np.concatenate([new[1:], [True]])[: len(numbers)] | ~known[1:])) + 1
        long = ends - starts >= shortest
        starts, ends = starts[long], ends[long]
        if not len(starts):
            continue
        # Each run's words and one 0 behind them.
        lengths = ends - starts + 1
        at = np.repeat(starts - np.concatenate([[0], np.cumsum(lengths)[:-1]]), lengths) + np.arange(lengths.sum())
        last = np.cumsum(lengths) - 1
        at[last] -= 1
        own = numbers[at]
        own[last] = 0
        runs.append(own)
        rows.append(text[at] + first)
        places.append(at - words.bounds[text[at]])
        waiting += len(own)
        if waiting >= SHARD_WORDS:
            yield searched()
            runs, rows, places, waiting = [], [], [], 0
    if runs:
        yield searched()


def merged_spans(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Spans [first, last) with overlapping and touching ones joined, as rows of two."""
    order = np.argsort(first, kind="stable")
    first, reach = first[order], np.maximum.accumulate(last[order])
    new = np.concatenate([[True], first[1:] > reach[:-1]])
    return np.stack([first[new], reach[np.concatenate([np.flatnonzero(new)[1:] - 1, [len(first) - 1]])]], 1)


def without_spans(text: str, spans: np.ndarray) -> str:
    """``text`` without the words of the spans and what stands between them."""
    data = text.encode()
    words = split_words(np.frombuffer(data, np.uint8), np.array([0, len(data)]), LETTERS_AND_DIGITS)
    kept, at = [], 0
    for first, last in spans:
        kept.append(data[at : words.starts[first]])
        at = words.ends[last - 1]
    return b"".join([*kept, data[at:]]).decode()


def decontaminate(docs: DataFrame, items: DataFrame, width: int = WINDOW, keep_text: bool = True) -> DataFrame:
    """Mark and remove every occurrence of a test phrase in ``text``.

    A phrase is a run of ``width`` words of an item's text, or all words of a
    shorter one. Adds ``n_words`` and ``n_hit`` (words inside any occurrence, counted on
    the old text), ``spans`` (their word ranges, end exclusive) and ``items`` (ids, as
    strings, of the items with a phrase in the text, sorted). Null texts have no words and
    stay null; an item without an id is named by an empty string. Without
    ``keep_text`` the text column is dropped. Raises ValueError for more than
    MAX_ITEM_BYTES of test texts; pass them in parts.
    """
    texts = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("id"), F.coalesce("text", F.lit("")).alias("text")).distinct()
    if (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) > MAX_ITEM_BYTES:
        raise ValueError("too many test texts for one pass")
    rows = texts.orderBy("id", "text").toArrow()
    # Plain arrays travel to workers that don't have this package.
    shared = docs.sparkSession.sparkContext.broadcast(vars(make_phrases(rows.column("id").to_pylist(), rows.column("text").to_pylist(), width)))

    def mark(column: pa.Array) -> list[pa.Array]:
        phrases = Phrases(**shared.value)
        n_words = np.concatenate([np.diff(words.bounds) for _, words in pieces(column, LETTERS_AND_DIGITS)])
        found = [*occurrences(column, phrases)]
        spans: list[list[dict]] = [[] for _ in range(len(column))]
        names: list[list[str]] = [[] for _ in range(len(column))]
        n_hit, changed = np.zeros(len(column), np.int64), {}
        if found:
            row, place, phrase = (np.concatenate(x) for x in zip(*found))
            order = np.argsort(row, kind="stable")
            row, place, phrase = row[order], place[order], phrase[order]
            for own in np.split(np.arange(len(row)), np.flatnonzero(np.diff(row)) + 1) if len(row) else []:
                i = int(row[own[0]])
                merged = merged_spans(place[own], place[own] + phrases.lengths[phrase[own]])
                spans[i] = [{"first": int(a), "last": int(b)} for a, b in merged]
                n_hit[i] = (merged[:, 1] - merged[:, 0]).sum()
                names[i] = sorted({phrases.names[k] for p in set(phrase[own].tolist()) for k in phrases.item_of[phrases.first_item[p] : phrases.first_item[p + 1]]})
                if keep_text:
                    changed[i] = without_spans(column[i].as_py(), merged)
        out = [pa.array(n_words, pa.int64()), pa.array(n_hit), pa.array(spans, pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))), pa.array(names, pa.list_(pa.string()))]
        if keep_text:
            if changed:
                places = np.zeros(len(column), bool)
                places[list(changed)] = True
                column = pc.replace_with_mask(column, pa.array(places), pa.array([changed[i] for i in sorted(changed)], column.type))
            out.append(column)
        return out

    fields = T.StructType.fromDDL("n_words long, n_hit long, spans array<struct<first: long, last: long>>, items array<string>").fields
    if keep_text:
        fields.append(docs.schema["text"])
    return with_text_columns(docs, mark, fields, drop=["text"])
