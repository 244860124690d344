"""Near-duplicate texts by an exact Jaccard join of their word shingles.

Sets are joined by size. Two small sets are linked if and only if they share a
subset of a fixed size, so all such subsets are listed and equal ones meet.
Larger sets meet in the inverted lists of their rarest shingles and are then
compared in full. The boundary is where listing subsets starts to cost more
than scanning lists. Equal sets are handled as one throughout.
"""

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .columns import stored, with_text_columns
from .components import connected
from .tokens import SPACED, Words, mix, pieces, windows

SHINGLE = 5
PERCENT = 80
# Shingles are counted in so many buckets (4 MB); those of full buckets are looked up last.
BUCKET_BITS = 20
# A bitmap of 2**24 bits (2 MB) tells most texts that are compared from the others.
FILTER_BITS = 24
# Bits of the bitmap that members of a list are compared by before they become a pair.
BRIEF_BITS = 256
# Sets of a group that its others are compared with before all open pairs are.
HEADS = 16


def needed_overlap(a: int, b: int, percent: int = PERCENT) -> int:
    """Shared elements that sets of ``a`` and ``b`` elements need."""
    return -(-percent * (a + b) // (100 + percent))


def partner_sizes(n: int, percent: int = PERCENT) -> range:
    """Sizes of the sets that a set of ``n`` elements can be linked with."""
    return range(-(-percent * n // 100), 100 * n // percent + 1)


def subset_boundary(percent: int = PERCENT) -> int:
    """Largest size for which listing subsets is cheaper than scanning lists.

    Scanning costs the looked-up lists and one comparison of two sets.
    """
    n = 1
    while True:
        size = n + 1
        subsets = sum(comb(size, needed_overlap(size, b, percent)) for b in partner_sizes(size, percent))
        if subsets > size - needed_overlap(size, partner_sizes(size, percent)[0], percent) + 1 + 2 * size:
            return n
        n = size


def shingle_sets(words: Words, width: int = SHINGLE) -> list[np.ndarray]:
    """Distinct shingle hashes of each text, sorted; a shorter text is one shingle."""
    found, hashes = windows(words.hashes, width), words.hashes
    sets = []
    for first, last in zip(words.bounds[:-1], words.bounds[1:]):
        if last - first >= width:
            sets.append(np.unique(found[first : last - width + 1]))
        else:
            sets.append(windows(hashes[first:last], int(last - first)) if last > first else np.empty(0, np.uint64))
    return sets


def bucket_counts(docs: DataFrame, width: int) -> np.ndarray:
    """How many shingles of all texts fall in each bucket of hashes.

    A shingle of many texts fills its bucket well beyond the others. Only the
    order in which shingles are looked up depends on it.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << BUCKET_BITS, np.int64)
        for batch in batches:
            for _, words in pieces(batch.column(0), SPACED):
                np.add.at(counts, buckets(np.concatenate(shingle_sets(words, width))), 1)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(counts[used])], names=["bucket", "n"])

    found = docs.select("text").mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << BUCKET_BITS, np.int64)
    counts[found.column("bucket").to_numpy()] = found.column("n").to_numpy()
    return counts


def buckets(values: np.ndarray) -> np.ndarray:
    """Bucket of each shingle hash."""
    return (values >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def parities(values: np.ndarray, size: int | None = None) -> np.ndarray:
    """A bitmap of ``size`` bits, or about one bit per element, each element flipping one bit.

    Two bitmaps differ in at most as many bits as their sets differ in elements.
    """
    size = size or max(64, 1 << max(len(values) - 1, 0).bit_length())
    odd = np.bincount((values & np.uint64(size - 1)).astype(np.int64), minlength=size) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view(np.int64)


def sketches(docs: DataFrame, width: int, percent: int, boundary: int) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``node`` (digest of the set), ``parity`` and ``brief`` (bitmaps), ``keys`` and ``subsets``.

    ``keys`` are the rarest shingles: linked sets share one of them. ``subsets``
    (``key`` and ``larger``) are those of a small set, for each size that a partner can have.
    """
    ranks = np.unique(bucket_counts(docs, width), return_inverse=True)[1].astype(np.int32)
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def rarest(values: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        n = len(values)
        if n == 0 or partner_sizes(n, percent)[-1] <= boundary:
            return values[:0]
        most = n - partner_sizes(n, percent)[0] + 1
        return values[np.argsort(ranks[buckets(values)], kind="stable")][:most]

    def subsets(values: np.ndarray) -> list[dict]:
        n, out = len(values), []
        for other in partner_sizes(n, percent) if 1 < n <= boundary else ():
            if other > boundary:
                continue
            chosen = np.array(list(combinations(values, needed_overlap(n, other, percent))), np.uint64)
            tag = np.uint64(min(n, other) * 1000 + max(n, other))
            keys = mix(mix(chosen).sum(1, dtype=np.uint64) + tag).view(np.int64).tolist()
            for larger in {n >= other, n > other}:
                out += [{"key": k, "larger": larger} for k in keys]
        return out

    def sketch(texts: pa.Array) -> list[pa.Array]:
        sets = [s for _, words in pieces(texts, SPACED) for s in shingle_sets(words, width)]
        digests = np.array([mix(mix(s ^ np.uint64(0xA5A5A5A5A5A5A5A5)).sum(keepdims=True, dtype=np.uint64) + np.uint64(len(s)))[0] for s in sets], np.uint64)
        return [
            pa.array([len(s) for s in sets], pa.int64()),
            pa.array(digests.view(np.int64), mask=np.array([len(s) == 0 for s in sets])),
            pa.array([parities(s) for s in sets], pa.list_(pa.int64())),
            pa.array([parities(s, BRIEF_BITS) for s in sets], pa.list_(pa.int64())),
            pa.array([rarest(s, shared.value).view(np.int64) for s in sets], pa.list_(pa.int64())),
            pa.array([subsets(s) for s in sets], pa.list_(pa.struct([("key", pa.int64()), ("larger", pa.bool_())]))),
        ]

    fields = T.StructType.fromDDL("n_shingles long, node long, parity array<long>, brief array<long>, keys array<long>, subsets array<struct<key: long, larger: boolean>>").fields
    return with_text_columns(docs.select("doc_id", "text"), sketch, fields, drop=["text"])


def small_links(nodes: DataFrame) -> DataFrame:
    """Links between small sets, by equal subsets: each set with one of the others' side."""
    listed = nodes.where(F.size("subsets") > 0).select("node", F.explode("subsets").alias("s")).select("node", "s.key", "s.larger").distinct()
    sides = listed.groupBy("key").agg(F.min(F.expr("IF(larger, node, NULL)")).alias("large"), F.min(F.expr("IF(larger, NULL, node)")).alias("small"))
    return listed.join(sides.where("large IS NOT NULL AND small IS NOT NULL"), "key").select(F.col("node").alias("a"), F.expr("IF(larger, small, large)").alias("b")).where("a <> b")


def halved(x: Column, y: Column) -> Column:
    """Bitmap ``x``, folded once if it is longer than ``y``."""
    half = F.floor(F.size(x) / 2).cast("int")
    folded = F.zip_with(F.slice(x, F.lit(1), half), F.slice(x, half + 1, half), lambda p, q: p.bitwiseXOR(q))
    return F.when(F.size(x) > F.size(y), folded).otherwise(x)


def may_link(total: Column, differing: Column, percent: int) -> Column:
    """Whether sets of ``total`` elements that differ in ``differing`` or more can be similar enough."""
    return (100 + percent) * (total - differing) >= 2 * percent * total


def verified(pairs: DataFrame, docs: DataFrame, classes: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` of set digests whose full sets are similar enough.

    Their bitmaps, far smaller than the texts, rule most other pairs out first.
    """
    left, right = (classes.select(F.col("node").alias(c), F.col("n").alias(f"{c}_n"), F.col("parity").alias(f"{c}_parity")) for c in "ab")
    x, y = F.col("a_parity"), F.col("b_parity")
    differing = F.aggregate(F.zip_with(halved(x, y), halved(y, x), lambda p, q: F.bit_count(p.bitwiseXOR(q))), F.lit(0), lambda total, n: total + n)
    possible = may_link(F.col("a_n") + F.col("b_n"), differing, percent)
    pairs = stored(pairs.distinct().join(left, "a").join(right, "b").where(possible).select("a", "b"), "shingle-pairs")
    nodes = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    chosen = stored(classes.select("node", "doc_id").join(nodes, "node", "left_semi"), "shingle-chosen")
    # A bitmap of fixed size spares most other texts the shuffle; the join after it is exact.
    place = F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - FILTER_BITS).cast("int")
    marked = chosen.select(place.alias("place")).groupBy(F.shiftright("place", 6).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, place & 63)")).alias("bits")).toArrow()
    bits = np.zeros(1 << FILTER_BITS - 6, np.int64)
    bits[marked.column("word").to_numpy()] = marked.column("bits").to_numpy()
    shared = docs.sparkSession.sparkContext.broadcast(bits)

    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column(1).to_numpy()
            batch = batch.filter(pa.array((shared.value[at >> 6] >> (at & 63)) & 1 == 1))
            for first, words in pieces(batch.column(2), SPACED):
                items = pa.array([s.view(np.int64) for s in shingle_sets(words, width)], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(items)), items], names=["doc_id", "items"])

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.where("doc_id IS NOT NULL").select("doc_id", place.alias("place"), "text")
    sets = texts.mapInArrow(full, f"doc_id {doc_id}, items array<long>").join(chosen, "doc_id").select("node", "items")
    left, right = sets.select(F.col("node").alias("a"), F.col("items").alias("x")), sets.select(F.col("node").alias("b"), F.col("items").alias("y"))
    both = F.size(F.array_intersect("x", "y"))
    enough = 100 * both >= percent * (F.size("x") + F.size("y") - both)
    return pairs.join(left, "a").join(right, "b").where(enough).select("a", "b")


def near_duplicates(docs: DataFrame, width: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Documents are linked when their sets of ``width``-word shingles, letters A-Z
    lower-cased, have a Jaccard similarity of at least ``percent`` / 100;
    ``component_id`` is the smallest ``doc_id`` that links reach. A shorter
    text is one shingle. Null and empty texts have none and stay alone, as
    their own component. Rows that repeat a ``doc_id`` keep a row each.
    """
    boundary = subset_boundary(percent)
    sketched = stored(sketches(docs, width, percent, boundary), "shingle-sketches")
    one = F.min(F.struct("doc_id", F.col("n_shingles").alias("n"), "parity", "brief")).alias("one")
    classes = stored(sketched.where("node IS NOT NULL AND doc_id IS NOT NULL").groupBy("node").agg(one).select("node", "one.*"), "shingle-classes")
    listed = sketched.select("node", F.col("n_shingles").alias("n"), F.posexplode("keys").alias("place", "key"))
    shared = listed.groupBy("key").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first <> last").select("key")
    # Sets of sizes that can be linked lie in the same or in neighbouring bands.
    band = F.floor(F.log(F.col("n")) / float(np.log(100 / percent)))
    lists = stored(listed.join(shared, "key").distinct().withColumn("band", band), "shingle-lists")

    def fits(n: str, place: str, other_n: str, other_place: str):
        left = F.least(F.col(n) - F.col(place), F.col(other_n) - F.col(other_place))
        sizes = (100 * F.least(n, other_n) >= percent * F.greatest(n, other_n)) & (F.greatest(n, other_n) > boundary)
        return sizes & ((100 + percent) * left >= percent * (F.col(n) + F.col(other_n)))

    # First each set with one of its list, band by band. Lists of one group choose among several heads, so most groups become one component.
    choice = F.xxhash64(F.pmod("key", F.lit(HEADS)), "node").alias("order")
    heads = lists.groupBy("key", "band").agg(F.min(F.struct(choice, "node", "n", "place")).alias("head"))
    heads = heads.select("key", "band", *(F.col(f"head.{c}").alias(f"b_{c}") for c in ("node", "n", "place")))
    stars = lists.join(heads, ["key", "band"]).where((F.col("node") != F.col("b_node")) & fits("n", "place", "b_n", "b_place"))
    found = verified(stars.select(F.least("node", "b_node").alias("a"), F.greatest("node", "b_node").alias("b")), docs, classes, width, percent)
    links = stored(small_links(sketched).union(found), "shingle-links")
    grouped = stored(lists.join(connected(links), "node", "left").withColumn("component", F.coalesce("component", "node")), "shingle-groups")

    # Then all pairs of a list that are still in different components and whose short bitmaps are close.
    unsettled = grouped.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high").select("key")
    grouped = stored(grouped.join(unsettled, "key").join(classes.select("node", "brief"), "node"), "shingle-open")
    differing = sum(F.bit_count(F.col("brief")[k].bitwiseXOR(F.col("b_brief")[k])) for k in range(BRIEF_BITS // 64))
    close = fits("n", "place", "b_n", "b_place") & may_link(F.col("n") + F.col("b_n"), differing, percent)
    # Components meet first, single sets only if they are close; the smaller component's members then look through the larger one's.
    one = F.min(F.struct("n", "place", "brief")).alias("one")
    of_key = grouped.groupBy("key", "band", "component").agg(F.count("*").alias("members"), one).select("key", "band", "component", "members", "one.*")
    other = of_key.select("key", *(F.col(c).alias(f"b_{c}") for c in of_key.columns if c != "key"))
    smaller = (F.col("members") < F.col("b_members")) | ((F.col("members") == F.col("b_members")) & (F.col("component") < F.col("b_component")))
    apart = (F.col("component") != F.col("b_component")) & (F.abs(F.col("band") - F.col("b_band")) <= 1)
    meeting = of_key.join(other, "key").where(apart & smaller & ((F.col("b_members") > 1) | close)).select("key", "band", "component", "b_band", "b_component")
    second = grouped.select("key", *(F.col(c).alias(f"b_{c}") for c in grouped.columns if c != "key"))
    rest = (
        meeting.join(grouped, ["key", "band", "component"])
        .join(second, ["key", "b_band", "b_component"])
        .where(close)
        .select(F.least("node", "b_node").alias("a"), F.greatest("node", "b_node").alias("b"))
    )
    links = links.union(verified(rest, docs, classes, width, percent))
    groups = connected(links)
    placed = sketched.join(groups, "node", "left").select("doc_id", "n_shingles", F.coalesce("component", "node").alias("class"))
    placed = stored(placed, "shingle-components")
    smallest = placed.where("class IS NOT NULL").groupBy("class").agg(F.min("doc_id").alias("component_id"))
    return placed.join(smallest, "class", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
