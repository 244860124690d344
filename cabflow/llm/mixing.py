"""Mix sources to target weights by Sainte-Laguë apportionment of equal-token blocks.

All words of a source lie on one line, its documents in a seeded order, cut
into blocks of equal length. Sources with small targets have finer blocks, so
that each comes near its target in a mix of any size. Among the sources with
blocks of one length, the blocks of the mix are seats: the highest quotients
target / (2k + 1) win them, which gives each source a whole number of blocks.
A seeded order of the source's blocks decides which ones it sends; past a full
round the order starts again, so a source can repeat.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .columns import stored, without

# The longest blocks are this part of a mix, whatever its size.
BLOCKS = 10_000
# A source's target has at least so many blocks, or blocks of one word. Planning
# handles rows in proportion to BLOCKS and to the number of sources, not to the words.
LEAST_BLOCKS = 500
# Parts of a source whose documents are laid out independently of each other.
PARTS = 1024
WORD = r"[^\x20\x09-\x0D]+"
OWN = ["size", "source_size", "target", "taken", "pieces"]


def count_words(text: Column) -> Column:
    """Number of words between white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], most_repeats: int) -> DataFrame:
    """Target words of each source: ``source``, ``source_size``, ``target``.

    ``weights`` go round over the sources by name, null last. All targets
    add up to all words. None exceeds ``most_repeats`` times its source; the
    rest is shared by weight among the others. The common level of
    target / weight is the highest that any prefix of sources, by the level at
    which they are exhausted, leaves to the rest.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    place = F.row_number().over(by_name) - 1
    return (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (place % len(weights) + 1).cast("int")))
        .withColumn("limit", F.col("source_size") * most_repeats)
        .withColumn("total", F.sum("source_size").over(everything))
        .withColumn("earlier", F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .withColumn("later_weight", F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("level", F.max((F.col("total") - F.col("earlier")) / F.col("later_weight")).over(everything))
        .select("source", "source_size", F.least(F.col("limit").cast("double"), F.col("level") * F.col("weight")).alias("target"), "total")
    )


def block_plan(targets: DataFrame, blocks: int, most_repeats: int, seed: int) -> DataFrame:
    """Per source: ``block_size`` and ``times``, how often the mix takes each of its blocks."""
    alike = Window.partitionBy("block_size")
    names = alike.orderBy(F.col("quotient").desc(), F.col("source").asc_nulls_last())
    longest = F.greatest(F.lit(1), F.ceil(F.col("total") / blocks))
    halvings = F.greatest(F.lit(0), F.ceil(F.log2(longest * LEAST_BLOCKS / F.greatest(F.lit(1.0), "target"))))
    sources = (
        targets.withColumn("block_size", F.greatest(F.lit(1), F.floor(longest / F.pow(F.lit(2.0), halvings))).cast("long"))
        .withColumn("shared", F.sum("target").over(alike))
        .withColumn("seats", F.round(F.col("shared") / F.col("block_size")))
        .withColumn("own_blocks", F.ceil(F.col("source_size") / F.col("block_size")))
        .withColumn("n_sources", F.count(F.lit(1)).over(alike))
    )
    # At this many candidates a source, at least as many quotients as seats are
    # in, the highest ones first; they exceed the seats by 1.5 a source at most.
    most = F.floor(F.col("target") / F.col("shared") * (F.col("seats") + F.col("n_sources")) + 0.5)
    quotas = (
        sources.where("target > 0")
        .withColumn("k", F.explode(F.sequence(F.lit(0).cast("long"), most)))
        .withColumn("quotient", F.col("target") / (2 * F.col("k") + 1))
        .withColumn("seat", F.row_number().over(names))
        .where(F.col("seat") <= F.col("seats"))
        .groupBy("source")
        .agg(F.count(F.lit(1)).alias("quota"))
        .withColumnRenamed("source", "_source")
    )
    same = F.col("source").eqNullSafe(F.col("_source"))
    chosen = Window.partitionBy("source").orderBy(F.xxhash64(F.lit(seed), "source", "block"), "block")
    rounds = F.least(F.coalesce("quota", F.lit(0)), F.col("own_blocks") * most_repeats)
    per_block = (
        sources.join(quotas, same, "left")
        .select("source", "source_size", "target", "block_size", "own_blocks", rounds.alias("quota"))
        .withColumn("block", F.explode_outer(F.expr("CASE WHEN own_blocks > 0 THEN sequence(0, own_blocks - 1) END")))
        .withColumn("place", F.row_number().over(chosen) - 1)
        .withColumn("times", F.coalesce(F.floor(F.col("quota") / F.col("own_blocks")) + (F.col("place") < F.col("quota") % F.col("own_blocks")).cast("int"), F.lit(0)).cast("tinyint"))
    )
    return per_block.groupBy("source", "source_size", "target", "block_size").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("block", "times"))), lambda b: b["times"]).alias("times")
    )


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most_repeats: int = 3, blocks: int = BLOCKS, seed: int = 7) -> DataFrame:
    """Decide how many words of every document a weighted mix takes.

    Needs ``doc_id``, ``source`` and ``text``, or the number of words in ``size`` where there is no ``text``. Adds ``size``
    (words), ``source_size``, ``target`` (its source's), ``pieces`` (word ranges
    that are taken, with their repeats) and ``taken`` (words, repeats counted).
    The mix is as long as all documents together. Null and empty texts have
    size 0 and nothing taken; a null source is a source of its own. Reruns agree.
    """
    if "text" in docs.columns:
        docs = without(docs, OWN[:1]).withColumn("size", count_words(F.col("text")))
    docs = without(docs, OWN[1:]).withColumn("_part", F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(PARTS)))
    parts = stored(docs.groupBy("source", "_part").agg(F.sum("size").alias("size")), "mix-parts")
    plan = stored(block_plan(source_targets(parts, weights, most_repeats), blocks, most_repeats, seed), "mix-plan")

    earlier = Window.partitionBy("source").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(
        F.col("source").alias("_source"), F.col("_part").alias("_of_part"), F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("_offset")
    )
    within = Window.partitionBy("source", "_part").orderBy(F.xxhash64(F.lit(seed + 1), "doc_id"), "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = (
        docs.withColumn("_end", F.sum("size").over(within))
        .join(offsets, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_part") == F.col("_of_part")))
        .withColumn("_end", F.col("_end") + F.col("_offset"))
        .withColumn("_start", F.col("_end") - F.col("size"))
        .drop("_source", "_of_part", "_offset", "_part")
    )
    plan = plan.withColumnsRenamed({"source": "_source", "block_size": "_block_size", "times": "_times"})
    first = F.floor(F.col("_start") / F.col("_block_size"))
    last = F.floor((F.col("_end") - 1) / F.col("_block_size"))

    def piece(block: Column) -> Column:
        start = F.greatest(block * F.col("_block_size"), F.col("_start"))
        end = F.least((block + 1) * F.col("_block_size"), F.col("_end"))
        return F.struct(
            (start - F.col("_start")).alias("first_word"),
            (end - start).alias("n_words"),
            F.get("_times", block.cast("int")).cast("int").alias("times"),
        )

    pieces = F.when(F.col("size") > 0, F.filter(F.transform(F.sequence(first, last), piece), lambda p: p["times"] > 0))
    return (
        placed.join(plan, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("pieces", pieces)
        .withColumn("taken", F.coalesce(F.aggregate("pieces", F.lit(0).cast("long"), lambda n, p: n + p["n_words"] * p["times"]), F.lit(0)))
        .drop("_source", "_start", "_end", "_times", "_block_size")
    )


def mixed_texts(mixed: DataFrame) -> DataFrame:
    """The mix itself: one row per taken piece of a document, with its text and ``repeats``."""
    words = F.regexp_extract_all("text", F.lit(WORD + r"[\x20\x09-\x0D]*"), F.lit(0))
    cut = F.array_join(F.slice(words, F.col("_piece.first_word").cast("int") + 1, F.col("_piece.n_words").cast("int")), "")
    return (
        mixed.withColumn("_piece", F.explode("pieces"))
        .withColumn("text", F.when(F.col("_piece.n_words") == F.col("size"), F.col("text")).otherwise(cut))
        .withColumn("repeats", F.col("_piece.times"))
        .drop("_piece", *OWN)
    )
