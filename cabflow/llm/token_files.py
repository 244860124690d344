"""Token ids as raw binary files with keyed access.

Documents are encoded and appended to files in ascending order of their keys.
An index finds any document in constant time: a minimal perfect hash gives
each key its own slot, and the slot holds a fingerprint of the key and the
place of its ids. The index is cut into buckets by a hash of the key, so no
task builds or reads more than a bucket.
"""

import itertools
import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .columns import stored
from .tokens import mix

# Keys in a bucket of the index, on average.
BUCKET_KEYS = 1 << 15
# Bytes of text that are encoded at once; a longer text is encoded alone.
ENCODED_BYTES = 1 << 24

PLACES = "doc_id long, file string, position long, n_tokens long"
INDEX = "bucket long, sizes array<int>, bits binary, ranks binary, fingerprints binary, positions binary, lengths binary, file binary, files array<string>"


def _spots(keys: np.ndarray, level: int) -> np.ndarray:
    """A hash of every key, another one on each level."""
    return mix(keys + np.uint64(0x9E3779B97F4A7C15 * (level + 1) % 2**64))


def fingerprints(keys: np.ndarray) -> np.ndarray:
    """32 bits that tell a stored key from one that was never stored."""
    return (mix(keys ^ np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(32)).astype(np.uint32)


@dataclass
class PerfectHash:
    """Numbers distinct 64-bit keys from 0 without gaps.

    Each level has two bits for each key that is still without a place; a key
    alone on its bit keeps it, the others go to the next level. A key's
    number is the count of set bits before its own.
    """

    sizes: list[int]
    bits: np.ndarray
    ranks: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        sizes, levels, rest = [], [], keys
        while len(rest):
            size = 64 * (len(rest) // 32 + 1)
            spots = (_spots(rest, len(sizes)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(spots, minlength=size) == 1
            sizes.append(size)
            levels.append(alone)
            rest = rest[~alone[spots]]
        marks = np.concatenate([np.empty(0, bool), *levels])
        bits = np.packbits(marks, bitorder="little").view("<u8")
        ranks = np.concatenate([[0], np.cumsum(np.bitwise_count(bits))])[: len(bits)].astype(np.uint32)
        return cls(sizes, bits, ranks)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The number of every key; -1, or the number of another one, for keys that are not in the hash."""
        found = np.full(len(keys), -1, np.int64)
        open_rows, offset = np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            spots = (_spots(keys[open_rows], level) % np.uint64(size)).astype(np.int64) + offset
            word, bit = self.bits[spots // 64], (spots % 64).astype(np.uint64)
            here = (word >> bit) & np.uint64(1) == 1
            before = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            found[open_rows[here]] = (self.ranks[spots // 64] + before)[here]
            open_rows, offset = open_rows[~here], offset + size
        return found


@dataclass
class TokenFiles:
    """Written files: ``files`` has their first ``start`` among all ids, ``index`` the buckets."""

    files: DataFrame
    index: DataFrame
    buckets: int
    width: int


def _repeated(table: np.ndarray, sizes: np.ndarray, codes: np.ndarray, offsets: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Ids of lists of codes, where code ``k`` stands for the ``k``-th run of ``table``: all ids, and their number in each list."""
    counts = np.append(0, np.cumsum(sizes[codes]))
    shift = (np.cumsum(sizes) - sizes)[codes] - counts[:-1]
    bounds = offsets.to_numpy() - offsets[0].as_py()
    return table[np.repeat(shift, sizes[codes]) + np.arange(counts[-1])], np.diff(counts[bounds])


def _word_ids(model, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts in one array, and their number in each text.

    Every distinct word is encoded once, without the punctuation behind it and in lower case.
    """
    words = pc.ascii_split_whitespace(texts)
    coded = words.flatten().dictionary_encode()
    pieces = pc.ascii_split_whitespace(pc.replace_substring_regex(coded.dictionary, r"([A-Za-z0-9])([.,;:!?])", r"\1 \2"))
    parts = pieces.flatten()
    parts = pc.if_else(pc.ascii_is_alnum(parts), pc.ascii_lower(parts), parts).dictionary_encode()
    known, plain = (x.to_numpy(zero_copy_only=False) for x in (parts.dictionary, pc.ascii_is_alnum(parts.dictionary)))
    order, normalizer = np.argsort(~plain, kind="stable"), model.normalizer
    sizes, tables = [np.empty(0, np.int64)], [np.empty(0, np.uint32)]
    # Small ASCII letters and digits are already in normal form.
    for needed, rows in ((None, order[: plain.sum()]), (normalizer, order[plain.sum() :])):
        model.normalizer = needed
        for k in range(0, len(rows), 2_000):
            ids = [encoded.ids for encoded in model.encode_batch_fast(known[rows[k : k + 2_000]].tolist(), add_special_tokens=False)]
            sizes.append(np.fromiter(map(len, ids), np.int64, len(ids)))
            tables.append(np.fromiter(itertools.chain.from_iterable(ids), np.uint32, int(sizes[-1].sum())))
    table, sizes = _repeated(np.concatenate(tables), np.concatenate(sizes), np.argsort(order)[parts.indices.to_numpy()], pieces.offsets)
    return _repeated(table, sizes, coded.indices.to_numpy(), words.offsets)


def _text_ids(model, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The same for tokenizers whose ids depend on what stands around a word."""
    ids = [encoded.ids for text in texts for encoded in model.encode_batch_fast([text.as_py()], add_special_tokens=False)]
    return np.fromiter(itertools.chain.from_iterable(ids), np.uint32), np.array([len(x) for x in ids], np.int64)


def write_ids(docs: DataFrame, folder: str, tokenizer: str, end_id: int | None, width: int, words_apart: bool) -> DataFrame:
    """Encode texts in ascending order of ``doc_id`` and append them to files in ``folder``.

    Returns the place of every document. A task that runs twice writes two
    files; only the one whose places are returned counts.
    """
    encode = _word_ids if words_apart else _text_ids

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark keeps the cores busy; threads of the tokenizer would only compete.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from pyarrow import fs
        from tokenizers import Tokenizer

        model, out, position = Tokenizer.from_str(tokenizer), None, 0
        target, root = fs.FileSystem.from_uri(folder)
        name = f"{uuid.uuid4().hex}.ids"
        try:
            for batch in batches:
                if batch.num_rows and out is None:
                    target.create_dir(root, recursive=True)
                    out = target.open_output_stream(f"{root}/{name}")
                texts = batch.column("text").cast(pa.large_string()).fill_null("")
                ends, first = np.cumsum(pc.binary_length(texts).to_numpy()), 0
                while first < len(texts):
                    done = ends[first - 1] if first else 0
                    last = max(first + 1, int(np.searchsorted(ends, done + ENCODED_BYTES, "right")))
                    ids, lengths = encode(model, texts[first:last])
                    if end_id is not None:
                        ids, lengths = np.insert(ids, np.cumsum(lengths), end_id), lengths + 1
                    out.write(ids.astype(f"<u{width}").tobytes())
                    starts = position + np.cumsum(lengths) - lengths
                    position += len(ids)
                    columns = {"doc_id": batch.column("doc_id")[first:last], "file": [f"{folder}/{name}"] * len(lengths), "position": starts, "n_tokens": lengths}
                    yield pa.RecordBatch.from_pydict(columns)
                    first = last
        finally:
            if out is not None:
                out.close()

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return ordered.mapInArrow(write, PLACES)


def build_index(places: DataFrame, buckets: int) -> DataFrame:
    """One row for each bucket of keys: its perfect hash, fingerprints and places."""

    def build(rows: pa.Table) -> pa.Table:
        keys = rows.column("doc_id").to_numpy().astype(np.uint64)
        hashed = PerfectHash.build(keys)
        order = np.argsort(hashed.slots(keys))
        names = rows.column("file").combine_chunks().dictionary_encode()
        packed = {
            "bits": hashed.bits,
            "ranks": hashed.ranks,
            "fingerprints": fingerprints(keys)[order],
            "positions": rows.column("position").to_numpy()[order],
            "lengths": rows.column("n_tokens").to_numpy()[order],
            "file": names.indices.to_numpy()[order],
        }
        row = {"bucket": rows.column("bucket")[0].as_py(), "sizes": hashed.sizes, "files": names.dictionary.to_pylist()}
        fields = {"bucket": pa.int64(), "sizes": pa.list_(pa.int32()), **dict.fromkeys(packed, pa.binary()), "files": pa.list_(pa.string())}
        return pa.Table.from_pylist([row | {name: values.tobytes() for name, values in packed.items()}], pa.schema(fields))

    # The rows of one key lie one after another in one file and count as one document.
    first = F.min("position").alias("position")
    keys = places.where("doc_id IS NOT NULL").groupBy("doc_id", "file").agg(first, F.sum("n_tokens").alias("n_tokens"))
    return keys.withColumn("bucket", _bucket(buckets)).groupBy("bucket").applyInArrow(build, INDEX)


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.lit(buckets))


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int | None = None, words_apart: bool = False) -> TokenFiles:
    """Encode ``docs`` (``doc_id``, ``text``) with a tokenizer of the tokenizers library, given as its JSON text.

    Writes raw little-endian ids, two bytes each where the vocabulary allows
    it and four otherwise, to files in ``folder``; ``end_id`` follows every document. Null and empty texts give
    only that. Rows that share a ``doc_id`` are read back as one, in order of
    their texts; rows without one are written first and can't be looked up.
    ``words_apart`` says that the tokenizer drops white space, ignores the case of letters, splits punctuation
    off and gives a word the same ids wherever it stands; each word is then encoded once for many texts.
    """
    from tokenizers import Tokenizer

    width = 2 if max(Tokenizer.from_str(tokenizer).get_vocab_size(), end_id or 0) < 1 << 16 else 4
    places = stored(write_ids(docs, folder, tokenizer, end_id, width, words_apart), "token-places")
    before = Window.orderBy(F.col("first").asc_nulls_first(), "file").rowsBetween(Window.unboundedPreceding, -1)
    files = places.groupBy("file").agg(F.min("doc_id").alias("first"), F.sum("n_tokens").alias("n"), F.max(F.col("doc_id").isNull()).alias("unnamed"))
    files = files.withColumn("first", F.when(~F.col("unnamed"), F.col("first")))
    files = files.select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    buckets = places.count() // BUCKET_KEYS + 1
    return TokenFiles(stored(files, "token-file-starts"), stored(build_index(places, buckets), "token-index"), buckets, width)


def find_documents(store: TokenFiles, keys: DataFrame) -> DataFrame:
    """Places of the documents ``doc_id`` in ``keys``; keys that were never written have none.

    A key is taken for a stored one by mistake in one of 4 billion cases.
    """

    def look_up(wanted: pa.Table, index: pa.Table) -> pa.Table:
        row = index.to_pylist()[0] if wanted.num_rows and index.num_rows else None
        if row is None:
            return schema.empty_table()
        keys = wanted.column("doc_id").to_numpy()
        hashed = PerfectHash(row["sizes"], np.frombuffer(row["bits"], np.uint64), np.frombuffer(row["ranks"], np.uint32))
        slots = hashed.slots(keys.astype(np.uint64))
        known = (slots >= 0) & (np.frombuffer(row["fingerprints"], np.uint32)[slots] == fingerprints(keys.astype(np.uint64)))
        slots = slots[known]
        names = pa.DictionaryArray.from_arrays(np.frombuffer(row["file"], np.int32)[slots], pa.array(row["files"], pa.string()))
        return pa.Table.from_arrays(
            [pa.array(keys[known]), names.cast(pa.string()), pa.array(np.frombuffer(row["positions"], np.int64)[slots]), pa.array(np.frombuffer(row["lengths"], np.int64)[slots])], schema=schema
        )

    schema = pa.schema([("doc_id", pa.int64()), ("file", pa.string()), ("position", pa.int64()), ("n_tokens", pa.int64())])
    wanted = keys.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id")).distinct().withColumn("bucket", _bucket(store.buckets))
    return wanted.groupBy("bucket").cogroup(store.index.groupBy("bucket")).applyInArrow(look_up, PLACES)


def read_documents(store: TokenFiles, keys: DataFrame) -> DataFrame:
    """Read documents back from the files by their keys.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``, its
    token ids as little-endian unsigned 32-bit integers.
    """
    width, columns = store.width, ["doc_id", "file", "position", "n_tokens", "start"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        name, source = None, None
        for batch in batches:
            rows = batch.to_pylist()
            for first in range(0, len(rows), 256):
                part, ids = rows[first : first + 256], []
                for row in part:
                    if row["file"] != name:
                        if source is not None:
                            source.close()
                        name = row["file"]
                        system, path = fs.FileSystem.from_uri(name)
                        source = system.open_input_file(path)
                    raw = source.read_at(row["n_tokens"] * width, row["position"] * width)
                    ids.append(np.frombuffer(raw, f"<u{width}").astype("<u4").tobytes())
                kept = batch.slice(first, len(part))
                yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(ids, pa.binary())], names=[*columns, "ids"])
        if source is not None:
            source.close()

    found = find_documents(store, keys).join(store.files, "file").withColumn("start", F.col("start") + F.col("position"))
    ordered = found.select(*columns).repartition("file", F.floor(F.col("position") / (1 << 22))).sortWithinPartitions("file", "position")
    return ordered.mapInArrow(read, f"{PLACES}, start long, ids binary").select("doc_id", "start", "n_tokens", "ids")

