"""Hard negatives for training embedding models, by a vertical scan of the vectors.

Vectors lie in blocks, one column for each dimension. An anchor reads the
dimensions in which it is largest first. What the dimensions still unread can
add to a score at least and at most follows from their smallest and largest
values in the block, so most vectors leave the candidates before all their
dimensions are read. The scores of those that stay are exact.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .columns import stored

# Values in a block, on average, and dimensions read between two looks at the candidates.
BLOCK_VALUES = 1 << 20
STEP = 16
# A component counts as the whole number below this many times its value.
SCALE = 256


@dataclass
class Block:
    """Vectors by dimension, ordered by label so that each label is one slice."""

    ids: np.ndarray
    labels: np.ndarray
    columns: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> "Block":
        order = np.argsort(labels, kind="stable")
        return cls(ids[order], labels[order], np.ascontiguousarray(vectors[order].T))

    def __post_init__(self) -> None:
        self.low, self.high = self.columns.min(axis=1), self.columns.max(axis=1)

    def best(self, anchor: np.ndarray, rows: np.ndarray, windows: Sequence[tuple[float, float]], most: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """The ``most`` highest scores of ``rows`` in each window of scores, with their rows; ties by smaller id."""
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = anchor[order] * self.low[order], anchor[order] * self.high[order]
        # Least and most that the dimensions from each place on can add.
        least, greatest = (np.append(np.cumsum(x[::-1])[::-1], 0.0) for x in (np.minimum(*ends), np.maximum(*ends)))
        scores = np.zeros(len(rows))
        for first in range(0, len(order), STEP):
            if not len(rows):
                break
            read = order[first : first + STEP]
            values = self.columns[read] if len(rows) == len(self.ids) else self.columns[np.ix_(read, rows)]
            scores = scores + anchor[read] @ values
            low, high = scores + least[first + len(read)], scores + greatest[first + len(read)]
            stay = np.zeros(len(rows), bool)
            for bottom, top in windows:
                reach = (high >= bottom) & (low <= top)
                sure = low[(low >= bottom) & (high <= top)]
                if len(sure) > most:
                    reach &= high >= np.partition(sure, -most)[-most]
                stay |= reach
            if not stay.all():
                rows, scores = rows[stay], scores[stay]
        found = []
        for bottom, top in windows:
            inside = np.flatnonzero((scores >= bottom) & (scores <= top))
            inside = inside[np.lexsort((self.ids[rows[inside]], -scores[inside]))[:most]]
            found.append((scores[inside], rows[inside]))
        return found


def _scan(vectors: DataFrame, anchors: DataFrame, blocks: int, most: int, same_label: bool) -> DataFrame:
    """Best rows of every block for every anchor and window: ``anchor_id``, ``place`` of the window, ``vec_id`` and ``score``.

    A block's vectors come first in its partition and stay in memory while the anchors stream past.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, parts, block = None, [], None
        for batch in batches:
            keys = np.stack([batch.column(c).to_numpy() for c in ("size", "block")], 1)
            ids, groups, is_anchor = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("vec_id", "label_key", "is_anchor"))
            cuts = np.flatnonzero(np.any(keys[1:] != keys[:-1], axis=1) | (is_anchor[1:] != is_anchor[:-1])) + 1
            found = []
            for a, b in zip([0, *cuts], [*cuts, len(keys)]):
                if a == b:
                    continue
                if tuple(keys[a]) != now:
                    now, parts, block = tuple(keys[a]), [], None
                values = batch.column("vector")[a:b].flatten().to_numpy().reshape(b - a, -1).astype(np.float64)
                if not is_anchor[a]:
                    parts.append((ids[a:b], groups[a:b], values))
                    continue
                if not parts and block is None:
                    continue
                if block is None:
                    block, parts = Block.build(*(np.concatenate(x) for x in zip(*parts))), []
                windows = batch.column("windows")[a:b].to_pylist()
                for k in range(b - a):
                    first, last = np.searchsorted(block.labels, groups[a + k]), np.searchsorted(block.labels, groups[a + k], "right")
                    rows = np.arange(first, last) if same_label else np.delete(np.arange(len(block.ids)), slice(first, last))
                    if same_label:
                        rows = rows[block.ids[rows] != ids[a + k]]
                    bounds = [(w["bottom"], w["top"]) for w in windows[k]]
                    for place, (scores, rows) in enumerate(block.best(values[k], rows, bounds, most)):
                        found += [(ids[a + k], place, i, s) for i, s in zip(block.ids[rows], scores)]
            if found:
                anchor, place, other, score = (np.array(x) for x in zip(*found))
                yield pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in (anchor, place, other, score)], names=["anchor_id", "place", "vec_id", "score"])

    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")
    columns = ["size", "block", "is_anchor", "vec_id", "label_key", "vector"]
    met = anchors.select("*", every).withColumn("is_anchor", F.lit(True)).select(*columns, "windows")
    held = vectors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")).withColumn("is_anchor", F.lit(False))
    rows = held.select(*columns).unionByName(met, allowMissingColumns=True)
    ordered = rows.repartition("size", "block").sortWithinPartitions("size", "block", "is_anchor")
    return ordered.mapInArrow(scan, "anchor_id long, place long, vec_id long, score long")


def _first(found: DataFrame, most: int) -> DataFrame:
    """The ``most`` best rows of each anchor and window over all blocks, ranked from 1."""
    order = Window.partitionBy("anchor_id", "place").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, nearness: tuple[int, int] = (50, 95), scale: int = SCALE
) -> DataFrame:
    """Vectors of other labels that score almost as high as an anchor's own positives.

    ``vectors`` has a whole-number ``vec_id``, ``embedding`` and ``label``. Components become whole numbers
    (``floor(scale * x)``); a score is an inner product of these, higher first, ties by smaller ``vec_id``. An
    anchor's positives are the first ``positives`` other vectors of its label; the negatives of a positive are the first
    ``negatives`` of other labels whose score is within ``nearness`` percent of the positive's.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``. Rows without id, label or vector,
    and vectors with null or non-finite components, take no part; vectors of different lengths never meet; scores must stay
    below 2**53. Equal rows count once; of several rows with one ``vec_id`` none is another's positive.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    usable = vectors.where("vec_id IS NOT NULL AND label IS NOT NULL AND size(embedding) > 0").where(finite)
    named = usable.select(F.col("vec_id").cast("long").alias("vec_id"), F.xxhash64("label").alias("label_key"), F.size("embedding").alias("size"), whole.alias("vector"), is_anchor.alias("is_anchor"))
    rows = stored(named.distinct(), "whole-vectors")
    blocks = (rows.agg(F.sum("size")).first()[0] or 0) // BLOCK_VALUES + 1
    held, anchors = rows.drop("is_anchor"), rows.where("is_anchor").drop("is_anchor")

    window = lambda bottom, top: F.struct(bottom.cast("double").alias("bottom"), top.cast("double").alias("top"))
    everything = F.array(window(F.lit(float("-inf")), F.lit(float("inf"))))
    near = stored(_first(_scan(held, anchors.withColumn("windows", everything), blocks, positives, True), positives), "positives")

    least, most = nearness
    listed = F.sort_array(F.collect_list(F.struct("rank", "score"))).alias("own")
    windows = F.transform("own", lambda p: window(F.ceil(p["score"] * least / 100), F.floor(p["score"] * most / 100)))
    bounded = anchors.join(near.groupBy(F.col("anchor_id").alias("vec_id")).agg(listed), "vec_id").withColumn("windows", windows).drop("own")
    far = _first(_scan(held, bounded, blocks, negatives, False), negatives)
    own = near.select("anchor_id", (F.col("rank") - 1).cast("long").alias("place"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return far.join(own, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
