"""Word hashes on texts that are made to clash."""

import numpy as np

from cabflow.llm.shingle_join import near_duplicates
from cabflow.llm.tokens import range_hashes


def clashing_words():
    """Two words of 2,048 letters that every polynomial modulo 2**64 confuses."""
    ones = [bin(k).count("1") % 2 for k in range(2048)]
    return tuple("".join("ab"[bit ^ flip] for bit in ones) for flip in (0, 1))


def test_long_words_are_told_apart(spark):
    words = clashing_words()
    values = [np.frombuffer(w.encode(), np.uint8).astype(np.uint64) for w in words]
    assert len({int(range_hashes(v, np.array([0]), np.array([2048]))[0]) for v in values}) == 1
    docs = spark.createDataFrame([(1, words[0]), (2, words[1]), (3, words[0].upper())], "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near_duplicates(docs).collect()} == {1: 1, 2: 2, 3: 1}
