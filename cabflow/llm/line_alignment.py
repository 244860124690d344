"""Remove passages that an earlier document has already, by aligning pairs of documents.

A single line is often boilerplate, so documents meet through rare hashes: a
line together with the next ones up to the length of a passage. Each document
is aligned with the earliest holder of each of its repeated runs, and common
blocks long enough to be passages go from the later one, wherever they stand.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .columns import stored, with_text_columns, without
from .tokens import SPACED, pieces, range_hashes, text_hashes, windows

PASSAGE_WORDS = 50
_LINE_BYTES = np.arange(256, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(0xD1B54A32D192ED03)


def line_hashes(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hash and number of words of every line of each text."""
    for _, words in pieces(texts, SPACED):
        cuts = np.flatnonzero(words.data == 10)
        starts = np.sort(np.concatenate([cuts + 1, words.text_starts]), kind="stable")
        ends = np.sort(np.concatenate([cuts, words.text_ends]), kind="stable")
        hashes = text_hashes(_LINE_BYTES[words.data], starts, ends)
        counts = np.searchsorted(words.starts, ends) - np.searchsorted(words.starts, starts)
        n_lines = np.searchsorted(cuts, words.text_ends) - np.searchsorted(cuts, words.text_starts) + 1
        last = np.cumsum(n_lines)
        yield from ((hashes[b - n : b], counts[b - n : b]) for n, b in zip(n_lines, last))


def passage_hashes(hashes: np.ndarray, counts: np.ndarray, least: int) -> np.ndarray:
    """Hash of the shortest run of lines from each line on that has ``least`` words."""
    total = np.concatenate([[0], np.cumsum(counts)])
    ends = np.searchsorted(total, total[:-1] + least)
    starts = np.flatnonzero((ends <= len(hashes)) & (counts > 0))
    return range_hashes(hashes * np.uint64(0xC2B2AE3D27D4EB4F), starts, ends[starts])


def common_blocks(later: list[int], earlier: list[int], words: list[int], least: int) -> list[int]:
    """Lines of ``later`` in blocks of at least ``least`` words that ``earlier`` has too.

    The documents are aligned at every run of lines that both have, in whatever
    order the runs stand. The shortest runs of ``least`` words from each line on
    and up to each line cover every longer block.
    """
    known = dict(zip(later, words))

    def runs(lines: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        # A line that only one document has ends a run, which then matches nothing.
        total = np.concatenate([[0], np.cumsum([known.get(line, least) for line in lines], dtype=np.int64)])
        places = np.arange(len(total))
        starts = np.concatenate([places[:-1], np.searchsorted(total, total[1:] - least, "right") - 1])
        ends = np.concatenate([np.searchsorted(total, total[:-1] + least), places[1:]])
        inside = (starts >= 0) & (ends < len(total))
        starts, ends = starts[inside], ends[inside]
        # A blank line's hash is 0 and would not count in a run's hash.
        values = np.array(lines, np.int64).view(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F) + np.uint64(0x9E3779B97F4A7C15)
        return starts, ends, range_hashes(values, starts, ends)

    starts, ends, own = runs(later)
    shared = np.isin(own, runs(earlier)[2])
    size = len(later) + 1
    depth = np.cumsum(np.bincount(starts[shared], minlength=size) - np.bincount(ends[shared], minlength=size))
    return np.flatnonzero(depth).tolist()


def remove_repeated_passages(docs: DataFrame, least: int = PASSAGE_WORDS) -> DataFrame:
    """Take passages of ``least`` or more words that an earlier document has out of ``text``.

    Passages are whole lines. Documents are ordered by ``doc_id``, rows of the
    same one by a digest. Adds ``n_lines`` and ``n_removed`` (lines taken out).
    A later copy of a whole document ends up empty. Null texts and rows without
    a ``doc_id`` stay as they are; a row repeated in full counts as one document.
    """
    docs = without(docs, ["n_lines", "n_removed"])
    row = F.xxhash64("doc_id", "text")

    def sketch(texts: pa.Array) -> list[pa.Array]:
        lines = [*line_hashes(texts)]
        runs = [np.unique(passage_hashes(*x, least)).view(np.int64) for x in lines]
        return [pa.array([h.view(np.int64) for h, _ in lines], pa.list_(pa.int64())), pa.array([n for _, n in lines], pa.list_(pa.int32())), pa.array(runs, pa.list_(pa.int64()))]

    fields = T.StructType.fromDDL("lines array<long>, words array<int>, runs array<long>").fields
    known = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", row.alias("row"), "text")
    sketched = stored(with_text_columns(known, sketch, fields, drop=["text"]), "lines")

    listed = sketched.select(F.struct("doc_id", "row").alias("own"), F.explode("runs").alias("run"))
    first = listed.groupBy("run").agg(F.min("own").alias("first"), F.max("own").alias("last")).where("first <> last").select("run", "first")
    pairs = listed.join(first, "run").where("own <> first").select(F.col("own.row").alias("row"), F.col("first.row").alias("other")).distinct()
    texts = sketched.dropDuplicates(["row"])
    both = pairs.join(texts.select("row", "lines", "words"), "row").join(texts.select(F.col("row").alias("other"), F.col("lines").alias("earlier")), "other")

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch.column(name).to_pylist() for name in ("lines", "earlier", "words")))
            removed = [common_blocks(later, earlier, words, least) for later, earlier, words in rows]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(removed, pa.list_(pa.int32()))], names=["_row", "_removed"])

    removed = both.select("row", "lines", "words", "earlier").mapInArrow(align, "_row long, _removed array<int>")
    removed = stored(removed.groupBy("_row").agg(F.array_distinct(F.flatten(F.collect_list("_removed"))).alias("_removed")), "removed-lines")
    lines = F.split("text", "\n")
    kept = F.array_join(F.filter(lines, lambda line, i: ~F.array_contains("_removed", i)), "\n")
    # The removed lines grow with the texts, so they are never broadcast.
    return (
        docs.join(removed.hint("merge"), row == F.col("_row"), "left")
        .withColumn("n_lines", F.coalesce(F.size(lines), F.lit(0)))
        .withColumn("text", F.when(F.size("_removed") > 0, kept).otherwise(F.col("text")))
        .withColumn("n_removed", F.coalesce(F.size("_removed"), F.lit(0)))
        .drop("_row", "_removed")
    )
