"""Rows delivered twice in the pipeline, and tables with columns that operators also use."""

from pyspark.sql import functions as F

import corpus_pipeline
from cabflow.llm.mixing import mix_sources


def test_a_row_delivered_twice_stays_once(spark):
    long = " ".join(f"w{k}" for k in range(60))
    rows = [(1, long), (1, long), (2, long), (3, "other words here"), (None, "no id"), (None, "no id"), (None, None), (3, "changed text")]
    docs = spark.createDataFrame([(i, text, "en", "s", 0) for i, text in rows], "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == corpus_pipeline.COLUMNS
    found = sorted(((r.doc_id, r.text) for r in kept.collect()), key=repr)
    assert found == sorted([(1, long), (3, "other words here"), (3, "changed text"), (None, "no id"), (None, None)], key=repr)


def test_mixing_ignores_clashing_columns(spark):
    rows = [(k, "word " * (1 + k % 50), f"s{k % 4}") for k in range(400)]
    plain = spark.createDataFrame(rows, "doc_id long, text string, source string")
    extra = plain.withColumns({name: F.lit("x") for name in ("size", "times", "block_size", "Target", "quota", "block")})
    taken = lambda docs: {r.doc_id: (r["size"], r.taken) for r in mix_sources(docs).select("doc_id", "size", "taken").collect()}
    assert taken(extra) == taken(plain)
    assert taken(plain)[49][0] == 50
