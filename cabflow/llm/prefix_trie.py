"""Trie of the beginnings that conversations share, with totals of every subtree.

A node is a sequence of turns that some conversation starts with. Its key
follows from digests of the turns, so texts are read once and never shuffled.
Subtree totals are rolled up by bands of depths: a node adds its values only
to its ancestors within its band, then the totals of completed band roots pass
to the band above. Band roots form a smaller trie that is rolled up the same
way, so the number of rounds grows with the logarithm of the depth.
"""

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .columns import stored

# Depths in a band.
BAND = 8
# Parents with more than this share of all nodes as children are joined by broadcast: at most 1,000 of them exist.
MANY_CHILDREN = 1000


def _key(a: Column, b: Column) -> Column:
    """Node key: the two running hashes as 16 bytes."""
    return F.unhex(F.concat(*(F.lpad(F.hex(x), 16, "0") for x in (a, b))))


def _running(rows: DataFrame, values: dict[str, Column], fold, combine) -> DataFrame:
    """Add running folds over each conversation's turns, which may lie in several parts.

    Rows are folded within their part; a conversation cut by the border of
    two parts then takes over what its earlier parts hold. Each part has one
    such conversation at most, so that table may be broadcast.
    """
    rows = rows.withColumns({f"_{name}": value for name, value in values.items()})
    within = Window.partitionBy("conv_id", "part").orderBy(F.col("turn").asc_nulls_first(), "digest").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy("conv_id", "part").agg(*(fold(f"_{name}").alias(f"_{name}") for name in values))
    before = totals.select("conv_id", "part", *(fold(f"_{name}").over(earlier).alias(f"_before_{name}") for name in values))
    before = before.where(F.col(f"_before_{next(iter(values))}").isNotNull())
    rows = rows.withColumns({name: fold(f"_{name}").over(within) for name in values}).join(F.broadcast(before), ["conv_id", "part"], "left")
    carried = {name: combine(F.col(name), F.coalesce(f"_before_{name}", F.lit(0))) for name in values}
    return rows.withColumns(carried).drop(*(f"_before_{name}" for name in values))


def prefix_paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every conversation's way down the trie: ``conv_id``, ``depth``, ``node``, ``parent`` and ``chars`` of the last text."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.md5(F.concat_ws(":", F.length(role), role, text)))
    digests = turns.where("conv_id IS NOT NULL").select("conv_id", "turn", digest.alias("digest"), F.length(text).alias("chars"))
    parts = digests.repartitionByRange("conv_id", F.col("turn").asc_nulls_first(), "digest").withColumn("part", F.spark_partition_id())
    placed = _running(stored(parts, "trie-turns"), {"depth": F.lit(1).cast("long")}, F.sum, lambda x, y: x + y)
    hashes = {name: F.xxhash64(F.lit(name), "depth", "digest") for name in ("a", "b")}
    hashed = _running(placed, hashes, F.bit_xor, lambda x, y: x.bitwiseXOR(y))
    parent = _key(*(F.col(name).bitwiseXOR(F.col(f"_{name}")) for name in hashes))
    below = hashed.select("conv_id", "depth", _key(F.col("a"), F.col("b")).alias("node"), parent.alias("parent"), "chars")
    root = F.unhex(F.lit("0" * 32))
    tops = conversations.where("conv_id IS NOT NULL").select("conv_id").distinct()
    return stored(
        below.union(tops.select("conv_id", F.lit(0).cast("long"), root, F.lit(None).cast("binary"), F.lit(0))), "trie-paths"
    )


def _ancestors(paths: DataFrame, height: int) -> DataFrame:
    """For every node its ancestors in its band, itself included, and for a band root those in the band above.

    ``above`` tells the two apart. A group is one conversation's part of one band.
    """
    band = F.floor(F.col("depth") / height)
    rows = paths.select("conv_id", band.alias("band"), "depth", "node")
    roots = rows.where((F.col("depth") > 0) & (F.col("depth") % height == 0)).withColumn("band", F.col("band") - 1)
    line = F.sort_array(F.collect_list(F.struct("depth", "node"))).alias("line")
    lines = rows.union(roots).groupBy("conv_id", "band").agg(line)
    entries = lines.select("band", F.transform("line", lambda x: x["node"]).alias("nodes"), F.posexplode("line").alias("place", "entry"))
    above = F.col("entry.depth") == (F.col("band") + 1) * height
    reached = F.slice("nodes", F.lit(1), F.col("place") + F.when(above, 0).otherwise(1))
    return entries.select(F.col("entry.node").alias("node"), above.alias("above"), reached.alias("ancestors")).groupBy("node", "above").agg(
        F.first("ancestors").alias("ancestors")
    )


def subtree_sums(paths: DataFrame, values: DataFrame, names: list[str], height: int = BAND) -> DataFrame:
    """Sums of the columns ``names`` over every node's subtree, the node included.

    ``paths`` holds ``conv_id``, ``depth`` and ``node``; ``values`` has one row for each node.
    """

    def spread(links: DataFrame, table: DataFrame) -> DataFrame:
        return links.join(table, "node").select(F.explode("ancestors").alias("node"), *names)

    def summed(rows: DataFrame) -> DataFrame:
        return rows.groupBy("node").agg(*(F.sum(name).alias(name) for name in names))

    deepest = paths.agg(F.max("depth")).first()[0] or 0
    links = stored(_ancestors(paths, height), "trie-ancestors")
    inside = stored(summed(spread(links.where("NOT above"), values)), "trie-band-sums")
    if deepest < height:
        return inside
    roots = paths.where(F.col("depth") % height == 0).withColumn("depth", F.floor(F.col("depth") / height))
    complete = subtree_sums(roots, inside.join(roots.select("node").distinct(), "node", "left_semi"), names, height)
    return stored(summed(inside.select("node", *names).union(spread(links.where("above"), complete))), "trie-sums")


def list_digests(members: DataFrame) -> DataFrame:
    """SHA-256 of every node's ``conv_id`` values in ascending order, comma-joined: ``node`` and ``ends_sha256``.

    Sorted runs become pieces of text in parallel; the hash of a node reads
    its pieces one after another and never holds the list.
    """

    def join_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, ids = batch.column("node").to_pylist(), batch.column("conv_id").to_pylist()
            cuts = [k for k in range(len(nodes)) if not k or nodes[k] != nodes[k - 1]]
            texts = [",".join(map(str, ids[a:b])) for a, b in zip(cuts, [*cuts[1:], len(nodes)])]
            yield pa.RecordBatch.from_pydict(
                {"node": pa.array([nodes[k] for k in cuts], pa.binary()), "first": pa.array([ids[k] for k in cuts], pa.int64()), "ids": pa.array(texts, pa.string())}
            )

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(done: list) -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"node": pa.array([n for n, _ in done], pa.binary()), "ends_sha256": pa.array([s.hexdigest() for _, s in done], pa.string())})

        now, state = None, None
        for batch in batches:
            done = []
            for node, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
                if node == now:
                    state.update(b",")
                else:
                    if state:
                        done.append((now, state))
                    now, state = node, hashlib.sha256()
                state.update(ids.encode())
            yield rows(done)
        if state:
            yield rows([(now, state)])

    runs = members.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id").mapInArrow(join_runs, "node binary, first long, ids string")
    return runs.repartition("node").sortWithinPartitions("node", "first").mapInArrow(digest, "node binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, height: int = BAND) -> DataFrame:
    """One row for every distinct beginning of the conversations in ``turns``.

    ``turns`` has a whole-number ``conv_id``, ``turn``, ``role`` and ``text``;
    ``conversations`` may name further ``conv_id`` values that have no turn. Turns are ordered by ``turn``,
    null first, then in a fixed order; null roles and texts are empty, rows without ``conv_id`` are left out.

    A node is named by its ``depth`` and ``conv_id``, the smallest of the
    conversations that start with it. Further columns: ``parent_conv_id``,
    ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes in the subtree),
    ``saved_tokens`` (characters that the subtree's conversations repeat) and
    ``ends_sha256`` (digest of the conversations that end at the node).
    """
    paths = prefix_paths(turns, turns if conversations is None else turns.select("conv_id").union(conversations.select("conv_id")))
    nodes = stored(
        paths.groupBy("node").agg(
            F.min("conv_id").alias("conv_id"),
            F.first("depth").alias("depth"),
            F.first("parent").alias("parent"),
            F.count(F.lit(1)).alias("n_convs"),
            F.first("chars").cast("long").alias("chars"),
        ),
        "trie-nodes",
    )
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = stored(nodes.join(children, "node", "left").fillna(0, ["n_children"]), "trie-nodes")
    own = nodes.select("node", (F.col("n_children") == 0).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens"))
    sums = subtree_sums(paths.select("conv_id", "depth", "node"), own, ["n_leaves", "saved_tokens"], height)

    ends = paths.groupBy("conv_id").agg(F.max(F.struct("depth", "node")).alias("end")).select(F.col("end.node").alias("node"), "conv_id")
    names = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    many = F.broadcast(names.where(F.col("n_children") * MANY_CHILDREN > nodes.count()).drop("n_children"))
    rest = nodes.join(many, "parent", "left_anti")
    named = nodes.join(many, "parent").unionByName(rest.join(names.drop("n_children"), "parent", "left"))
    return (
        named.join(sums, "node")
        .join(list_digests(ends), "node", "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")
        )
    )
