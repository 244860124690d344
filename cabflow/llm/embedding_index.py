"""Near-duplicate embeddings through a pivot-permutation index.

A vector is described by its nearest reference vectors in order. Inverted
lists hold the vectors by the pivots they share, one list for each set of
``SHARED`` pivots, so vectors meet only if their descriptions have that many in
common. Pairs that meet are verified by their cosine. Equal vectors are
handled as one.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .columns import stored
from .components import connected

# Reference vectors, chosen from a sample of the data; nothing else is fitted on one.
PIVOTS = 128
SAMPLE = 2048
# No two references are closer, so a dense group of vectors has at most a few.
APART = 0.5
NEAREST = 8
SHARED = 4
COSINE = 0.98


def _arrays(column: pa.Array) -> np.ndarray:
    """Vectors of equal length as rows."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def choose_references(sample: list[list[float]], most: int) -> dict[int, np.ndarray]:
    """Unit vectors of the sample that lie apart, at most ``most`` for each length."""
    chosen: dict[int, list[np.ndarray]] = {}
    for vector in sample:
        unit = np.array(vector, float) / np.linalg.norm(vector)
        own = chosen.setdefault(len(unit), [])
        if len(own) < most and (not own or (np.stack(own) @ unit).max() < APART):
            own.append(unit)
    return {n: np.stack(own) for n, own in chosen.items()}


def near_vectors(vectors: DataFrame, cosine: float = COSINE, pivots: int = PIVOTS, nearest: int = NEAREST, shared: int = SHARED) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every row with ``vec_id``, ``embedding`` and ``label``.

    Vectors of the same label and length are linked when their cosine is at
    least ``cosine``. ``n_links`` counts the rows linked directly; ``component_id`` is the
    smallest ``vec_id`` that links reach, and that row is kept. Rows with a null
    label, and vectors that are null, zero, empty or have null or non-finite parts, link with nothing.
    """
    values = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    norm = F.sqrt(F.aggregate(values, F.lit(0.0), lambda s, x: s + x * x))
    usable = F.coalesce(F.col("label").isNotNull() & finite & (norm > 0), F.lit(False))
    rows = stored(vectors.select("vec_id", "embedding", "label", F.when(usable, F.xxhash64("label", "embedding")).alias("node")), "vectors")
    own = stored(
        rows.where("node IS NOT NULL").groupBy("node", "label").agg(F.first("embedding").alias("embedding"), F.count(F.lit(1)).alias("n"), F.min("vec_id").alias("vec_id")),
        "distinct-vectors",
    )
    sample = own.orderBy(F.xxhash64("node"), "node").limit(SAMPLE).select("embedding").collect()
    references = choose_references([vector for (vector,) in sample], pivots)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("embedding").value_lengths().to_numpy()
            for n in np.unique(lengths):
                part = batch.filter(pa.array(lengths == n))
                known = references.get(int(n), np.ones((1, int(n))))
                close = _arrays(part.column("embedding")) @ known.T
                k = min(nearest, len(known))
                best = np.sort(np.argsort(-close, axis=1, kind="stable")[:, :k], axis=1)
                sets = [best[:, list(c)] @ (pivots ** np.arange(min(shared, k))) for c in combinations(range(k), min(shared, k))]
                keys = np.stack(sets, 1) * 4096 + int(n) % 4096
                offsets = np.arange(len(part) + 1, dtype=np.int32) * keys.shape[1]
                yield pa.RecordBatch.from_arrays([part.column("node"), part.column("label"), pa.ListArray.from_arrays(offsets, keys.ravel())], names=["node", "label", "keys"])

    label = own.schema["label"].dataType.simpleString()
    described = stored(own.select("node", "label", "embedding").mapInArrow(describe, f"node long, label {label}, keys array<long>"), "vector-keys")
    lists = described.select("label", "node", F.explode("keys").alias("key"))
    pairs = lists.join(lists.withColumnRenamed("node", "other"), ["label", "key"]).where("node < other").select("node", "other").distinct()

    left = own.select("node", F.col("embedding").alias("x"))
    right = own.select(F.col("node").alias("other"), F.col("embedding").alias("y"))
    product = lambda x, y: F.aggregate(F.zip_with(x, y, lambda a, b: a.cast("double") * b.cast("double")), F.lit(0.0), lambda s, v: s + v)
    close = product("x", "y") >= cosine * F.sqrt(product("x", "x")) * F.sqrt(product("y", "y"))
    same_length = F.size("x") == F.size("y")
    links = stored(pairs.join(left, "node").join(right, "other").where(same_length & close).select(F.col("node").alias("a"), F.col("other").alias("b")), "vector-links")

    sizes = own.select(F.col("node").alias("b"), "n")
    others = links.union(links.select("b", "a")).join(sizes, "b").groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("others"))
    groups = own.join(connected(links), "node", "left").join(others, "node", "left").withColumn("component", F.coalesce("component", "node"))
    groups = stored(groups.select("node", "component", "vec_id", (F.coalesce("others", F.lit(0)) + F.col("n") - 1).alias("n_links")), "vector-groups")
    smallest = groups.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    named = groups.join(smallest, "component").select("node", "n_links", "component_id")
    return rows.join(named, "node", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.col("vec_id").eqNullSafe(F.coalesce("component_id", "vec_id")).alias("kept"),
    )
