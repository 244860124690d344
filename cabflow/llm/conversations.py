"""Format reply trees as training conversations.

Self-joins with ancestors at doubling distances enumerate every path from a
root to a leaf. Branches are ranked by score, and each chosen path becomes one
text with marked turns and a mask of the characters that count for the loss.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .columns import stored

START, END = "<|turn|>", "<|end|>"
# An opening sign, its escapes, and the rest of a control string of this or of a
# common other chat template.
_REST = r"(\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    """Break control strings inside a text with one more backslash."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _REST, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _REST, "$1$2$3")


def threads(turns: DataFrame) -> DataFrame:
    """A reply tree of one branch for each conversation: every turn answers the one before it.

    Rows of the same turn follow each other by role and text. Null texts and roles are empty.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    place = F.row_number().over(order).cast("long")
    return turns.select(
        "conv_id", place.alias("message_id"), F.when(place > 1, place - 1).alias("parent_id"), "role", "text", F.lit(0.0).alias("score")
    )


def reply_paths(messages: DataFrame) -> DataFrame:
    """Every root-to-leaf path: ``conv_id``, ``leaf``, ``message_id`` and ``up``, the steps from the leaf.

    The work is the length of all paths; a path of n messages takes about
    log2(n) rounds. A message whose parent is missing is a root. Messages in
    a loop have no root and give no path.
    """
    links = stored(messages.select("conv_id", "message_id", "parent_id").distinct(), "reply-links")
    longest = links.groupBy("conv_id").count().agg(F.max("count")).first()[0] or 0

    def join(a: DataFrame, b: DataFrame, left: str, right: str, how: str = "inner") -> DataFrame:
        b = b.withColumnRenamed("conv_id", "_conv")
        return a.join(b, a["conv_id"].eqNullSafe(b["_conv"]) & (a[left] == b[right]), how)

    parents = links.where("parent_id IS NOT NULL").select("conv_id", F.col("parent_id").alias("_parent")).distinct()
    leaves = join(links, parents, "message_id", "_parent", "left_anti")
    known = links.select("conv_id", F.col("message_id").alias("_known"))
    jump = join(links, known, "parent_id", "_known").select("conv_id", "message_id", F.col("parent_id").alias("above"))
    roots = join(links, jump.select("conv_id", F.col("message_id").alias("_below")), "message_id", "_below", "left_anti")
    paths = leaves.select("conv_id", F.col("message_id").alias("leaf"), "message_id", F.lit(0).alias("up"))
    step = 1
    while step < longest:
        jump = stored(jump, "reply-jumps")
        higher = jump.select("conv_id", F.col("message_id").alias("_from"), F.col("above").alias("_above"))
        added = join(paths, higher, "message_id", "_from").select("conv_id", "leaf", F.col("_above").alias("message_id"), (F.col("up") + step).alias("up"))
        paths = stored(paths.unionByName(added), "reply-paths")
        jump = join(jump, higher, "above", "_from").select("conv_id", "message_id", F.col("_above").alias("above"))
        step *= 2
    rooted = join(paths, roots.select("conv_id", F.col("message_id").alias("_root")), "message_id", "_root").select("conv_id", "leaf").distinct()
    rooted = rooted.select("conv_id", F.col("leaf").alias("_leaf"))
    return join(paths, rooted, "leaf", "_leaf", "left_semi")


def format_threads(messages: DataFrame, branches: int | None = None, learned_role: str = "assistant") -> DataFrame:
    """One text for each of the best ``branches`` of every reply tree, or for all of them.

    Needs ``conv_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and
    ``score``; a branch's score is the mean of its messages', null as 0. Returns
    ``conv_id``, ``branch`` (1 is best), ``formatted`` and ``loss_spans`` (start
    and length in code points of each text by ``learned_role``). Null texts and roles are empty; a role is one line.
    """
    paths = reply_paths(messages)
    own = messages.select(
        F.col("conv_id").alias("_conv"),
        F.col("message_id").alias("_message"),
        F.translate(F.coalesce("role", F.lit("")), "\r\n", "  ").alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
    turns = paths.join(own, paths["conv_id"].eqNullSafe(own["_conv"]) & (paths["message_id"] == own["_message"]))
    if branches is not None:
        best = Window.partitionBy("conv_id").orderBy(F.col("_mean").desc(), "leaf")
        ranked = turns.groupBy("conv_id", "leaf").agg(F.avg("score").alias("_mean"))
        ranked = ranked.withColumn("_rank", F.row_number().over(best)).where(F.col("_rank") <= branches).select(F.col("conv_id").alias("_tree"), F.col("leaf").alias("_leaf"))
        turns = turns.join(ranked, turns["conv_id"].eqNullSafe(ranked["_tree"]) & (turns["leaf"] == ranked["_leaf"]), "left_semi")
    order = Window.partitionBy("conv_id", "leaf").orderBy(F.col("up").desc())
    head = F.concat(F.lit(START), escape(F.col("role")), F.lit("\n"))
    body = escape(F.col("text"))
    turn = F.struct(
        F.row_number().over(order).alias("place"),
        F.concat("head", "body", F.lit(END + "\n")).alias("turn"),
        (F.sum(F.length("head") + F.length("body") + len(END) + 1).over(order) - F.length("body") - len(END) - 1).alias("start"),
        F.length("body").alias("length"),
        (F.col("role") == learned_role).alias("learned"),
    )
    texts = (
        turns.withColumn("head", head)
        .withColumn("body", body)
        .select("conv_id", "leaf", "score", turn.alias("turn"))
        .groupBy("conv_id", "leaf")
        .agg(F.sort_array(F.collect_list("turn")).alias("turns"), F.avg("score").alias("mean"))
    )
    rank = Window.partitionBy("conv_id").orderBy(F.col("mean").desc(), "leaf")
    spans = F.transform(F.filter("turns", lambda t: t["learned"]), lambda t: F.struct(t["start"].alias("start"), t["length"].alias("length")))
    return texts.select(
        "conv_id",
        F.row_number().over(rank).alias("branch"),
        F.array_join(F.transform("turns", lambda t: t["turn"]), "").alias("formatted"),
        spans.alias("loss_spans"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text, as an array of ``role`` and ``text``."""
    parts = F.split(formatted, r"<\|turn\|>")

    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        length = F.length(part) - F.length(role) - 1 - len(END) - 1
        return F.struct(unescape(role).alias("role"), unescape(F.substring(part, F.length(role) + 2, length)).alias("text"))

    return F.transform(F.slice(parts, 2, F.size(parts)), turn)


def learned_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped and joined."""
    return F.array_join(F.transform(spans, lambda s: unescape(F.substring(formatted, s["start"].cast("int") + 1, s["length"]))), "")
