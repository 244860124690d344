"""Line splitting and word counting rules."""

import os

import pytest

from cabflow.operators import text


def test_words_follow_single_space_splitting(spark):
    lines = spark.createDataFrame([("a  b ",), (" a",), ("",), ("   ",)], "line string")
    counts = {r.word: r["count"] for r in text.word_counts(lines).collect()}
    assert counts == {"": 3, "a": 2, "b": 1}


def test_other_white_space_belongs_to_words(spark):
    lines = spark.createDataFrame([("x\ty\r",), ("É é",), (None,)], "line string")
    counts = {r.word: r["count"] for r in text.word_counts(lines).collect()}
    assert counts == {"x\ty\r": 1, "É": 1, "é": 1}


def test_document_lines_keep_trailing_empty_line_and_skip_null(spark):
    docs = spark.createDataFrame([(1, "a\r\nb\n"), (2, None), (3, "")], "doc_id bigint, text string")
    got = sorted((r.doc_id, r.line_no, r.line) for r in text.document_lines(docs).collect())
    assert got == [(1, 1, "a\r"), (1, 2, "b"), (1, 3, ""), (3, 1, "")]


def test_word_count_sink_refuses_existing_folder(spark, scratch):
    counts = text.word_counts(spark.createDataFrame([("a b a",)], "line string"))
    path = os.path.join(scratch, "counts")
    text.write_word_counts(counts, path)
    written = sorted(r.value for r in spark.read.text(path).collect())
    assert written == ["(a,2)", "(b,1)"]
    with pytest.raises(Exception):
        text.write_word_counts(counts, path)
