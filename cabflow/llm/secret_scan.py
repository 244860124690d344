"""Find secrets in texts: known forms, and strings of high entropy.

A window slides over each candidate string. The entropy of its characters
follows from the counts of the one that enters and the one that leaves; each
class of characters has its own threshold. Allow-listed windows do not count.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
KINDS = ["assign", "access", "hex", "entropy"]

WINDOW = 20
# Bits a character that a window must reach, by class of its characters.
THRESHOLDS = {"hex": 3.2, "mixed": 3.8}
# Names and paths: words in small or capital letters or camel case, at most four digits
# at the end, and never six consonants in a row.
NAME = r"^(?!.*[b-df-hj-np-tv-xzB-DF-HJ-NP-TV-XZ]{6})[a-z]*+(?:[-_/+=]++[a-z]*+|[A-Z]++(?:[a-z]{2,}+|[a-z]?(?![A-Za-z])))*+[0-9]{0,4}$"
# Windows that are no secrets: runs of one sign, counting rows, fillers and names.
ALLOWED = rf"(?i:(.)\1{{7}}|0123456789|abcdefghij|example|placeholder)|{NAME}"


def matches(text: Column, pattern: str) -> Column:
    """All matches, leftmost first: ``start`` and ``end`` in code points, end exclusive, and ``value``."""
    gaps, found = F.split(text, pattern), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    empty = F.array().cast("array<struct<start:int,end:int,value:string>>")
    start = F.struct(F.lit(0).alias("at"), empty.alias("spans"))

    def step(state: Column, pair: Column) -> Column:
        begin = state["at"] + F.length(pair["gap"])
        end = begin + F.length(pair["value"])
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(F.struct(begin.alias("start"), end.alias("end"), pair["value"].alias("value")))).alias("spans"))

    pairs = F.zip_with(found, gaps, lambda value, gap: F.struct(gap.alias("gap"), value.alias("value")))
    return F.when(text.rlike(pattern), F.aggregate(F.filter(pairs, lambda p: p["value"].isNotNull()), start, step, lambda s: s["spans"])).otherwise(empty)


def looks_random(value: Column, width: int = WINDOW) -> Column:
    """Whether any window of ``width`` characters reaches its threshold of Shannon entropy and is not allow-listed.

    Each step sees only its window, so the time grows with the length of ``value``.
    """

    def term(count: Column) -> Column:
        return F.when(count > 1, count * F.log2(count)).otherwise(0.0)

    def count(window: Column, sign: Column) -> Column:
        return (F.length(window) - F.length(F.replace(window, sign, F.lit("")))).cast("double")

    def random(window: Column, total: Column) -> Column:
        entropy = F.log2(F.lit(float(width))) - total / width
        threshold = F.when(window.rlike("^[0-9a-fA-F]+$"), THRESHOLDS["hex"]).otherwise(THRESHOLDS["mixed"])
        return (entropy >= min(THRESHOLDS.values())) & (entropy >= threshold) & ~window.rlike(ALLOWED)

    first = F.substring(value, 1, width)
    signs = F.array_distinct(F.split(first, ""))
    total = F.aggregate(signs, F.lit(0.0), lambda s, c: s + F.when(c != "", term(count(first, c))).otherwise(0.0))

    def step(state: Column, enters: Column) -> Column:
        # The window's inner part is in both windows; only two counts change.
        inner, leaves = F.substring(state["window"], 2, width - 1), F.substring(state["window"], 1, 1)
        gone, new = count(inner, leaves), count(inner, enters)
        now = state["sum"] - term(gone + 1) + term(gone) - term(new) + term(new + 1)
        window = F.concat(inner, enters)
        moved = F.struct(window.alias("window"), now.alias("sum"), random(window, now).alias("found"))
        return F.when(state["found"], state).otherwise(moved)

    later = F.slice(F.split(value, ""), F.lit(width + 1), F.greatest(F.length(value) - width, F.lit(0)))
    start = F.element_at(F.transform(F.array(total), lambda t: F.struct(first.alias("window"), t.alias("sum"), random(first, t).alias("found"))), 1)
    return F.aggregate(later, start, step, lambda s: s["found"])


def find_secrets(docs: DataFrame) -> DataFrame:
    """Add ``secrets``: ``start``, ``kind`` and ``end`` of every secret, by start, then kind.

    Kinds: ``assign`` (a value of 8 or more signs given to a name like
    ``password``), ``access`` (access key ids), ``hex`` (32 or more hex digits) and ``entropy``
    (other strings of 20 or more signs with a window that looks random and is no
    name or filler, outside secrets of another kind). Null and empty texts have none.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    value = F.regexp_extract
    long_enough = lambda m: F.length(value(m["value"], ASSIGN, 2)) >= 8
    base = {"_assign": F.filter(matches(text, ASSIGN), long_enough), "_access": matches(text, ACCESS), "_hex": matches(text, HEX)}

    known = F.concat("_assign", "_access", "_hex")
    outside = lambda m: ~F.exists("_known", lambda k: (k["start"] < m["end"]) & (m["start"] < k["end"]))

    def listed(name: str, order: int) -> Column:
        return F.transform(name, lambda m: F.struct(m["start"].alias("start"), F.lit(order).alias("order"), F.lit(KINDS[order]).alias("kind"), m["end"].alias("end")))

    return (
        docs.withColumns(base)
        .withColumn("_known", known)
        .withColumn("_entropy", F.filter(matches(text, CANDIDATE), lambda m: outside(m) & looks_random(m["value"])))
        .withColumn("secrets", F.sort_array(F.concat(*(listed(f"_{kind}", k) for k, kind in enumerate(KINDS)))))
        .drop("_known", *(f"_{kind}" for kind in KINDS))
    )


def listed_spans(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
