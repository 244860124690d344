"""Word count over the lines of the document table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.operators import text
from cabflow.session import run_folder
from cabflow.sources.tables import read_table
from cabflow.sources.text import read_text_lines


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    return text.document_lines(read_table(spark, folder, "documents"))


DOCUMENT_LINES_SQL = """
SELECT doc_id, CAST(line_no AS INTEGER) AS line_no, line
FROM (
  SELECT doc_id, unnest(string_split(text, chr(10))) AS line,
         unnest(range(1, len(string_split(text, chr(10))) + 1)) AS line_no
  FROM documents WHERE text IS NOT NULL
)"""


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count words over every line of every document, write the counts and read them back."""
    return _written_counts(spark, text.word_counts(document_lines(spark, folder)), run_folder(spark, "word-count"))


def count_text_files(spark: SparkSession, source: str, path: str) -> DataFrame:
    """Count the words of all text files under ``source`` and write the counts to ``path``.

    Lines end at a newline, a carriage return or both. Fails if ``path`` exists.
    """
    return _written_counts(spark, text.word_counts(read_text_lines(spark, source), "value"), path)


def _written_counts(spark: SparkSession, counts: DataFrame, path: str) -> DataFrame:
    """Write word counts as text lines and read them back."""
    text.write_word_counts(counts, path)
    # Lines end at newline only: a carriage return inside a word stays in it.
    written = spark.read.option("lineSep", "\n").text(path)
    pattern = r"(?s)^\((.*),([0-9]+)\)$"
    return written.select(
        F.regexp_extract("value", pattern, 1).alias("word"),
        F.regexp_extract("value", pattern, 2).cast("bigint").alias("count"),
    )


WORD_COUNT_SQL = """
WITH lines AS (
  SELECT unnest(string_split(text, chr(10))) AS line FROM documents WHERE text IS NOT NULL
),
words AS (
  SELECT CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []
              ELSE string_split(rtrim(line, ' '), ' ') END AS ws
  FROM lines
)
SELECT w AS word, count(*) AS count FROM (SELECT unnest(ws) AS w FROM words) GROUP BY w"""
