"""Lines of text and a word count with the splitting rules of Java's ``split(" ")``.

A line splits at single spaces. Leading and inner empty words are kept,
trailing empty words dropped, so an empty line is one empty word and a line
of spaces only has no words. Tabs, carriage returns and other white space
belong to words; case and Unicode are kept as written.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def document_lines(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per line of each document: key, ``line_no`` from 1 and the line.

    Lines end at ``\\n``; a trailing newline gives a final empty line and a
    null text gives none. Carriage returns and spaces stay in the line.
    """
    return documents.select(key, F.posexplode(F.split(F.col(text), "\n", -1)).alias("pos", "line")).select(
        key, (F.col("pos") + 1).cast("int").alias("line_no"), "line"
    )


def line_words(line) -> "F.Column":
    """Words of a line: split at single spaces after dropping trailing spaces."""
    line = F.col(line) if isinstance(line, str) else line
    stripped = F.rtrim(line)
    return (
        F.when(line == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, " ", -1))
    )


def word_counts(lines: DataFrame, line: str = "line") -> DataFrame:
    """Occurrences of each distinct word over all lines.

    The count combines on the map side, so a very common word is never
    gathered as raw rows into one task.
    """
    return lines.select(F.explode(line_words(line)).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("count")
    )


def write_word_counts(counts: DataFrame, path: str) -> None:
    """Write ``(word,count)`` text lines; fails if ``path`` already exists."""
    counts.select(F.format_string("(%s,%d)", "word", "count").alias("value")).write.mode("errorifexists").option(
        "lineSep", "\n"
    ).text(path)
