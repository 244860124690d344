"""Token files: exact round trips through the keyed index."""

import os
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from cabflow.llm.token_files import PerfectHash, find_documents, read_documents, write_token_files

DOCS = "doc_id long, text string, file string, position long"


@pytest.fixture(scope="module")
def tokenizer():
    return Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8")


@pytest.mark.parametrize("n", [0, 1, 2, 1000, 50_000])
def test_perfect_hash_numbers_keys_without_gaps(n):
    keys = np.random.default_rng(n).integers(0, 2**63, n, dtype=np.uint64)
    hashed = PerfectHash.build(keys)
    assert sorted(hashed.slots(keys)) == list(range(n))
    assert len(hashed.bits) * 64 <= 7 * n + 64 * 30


@pytest.mark.parametrize("words_apart", [True, False])
def test_documents_are_read_back_by_key(spark, scratch, tokenizer, words_apart):
    # Made-up texts: long, empty and null ones, negative keys and clashing column names.
    texts = {k: f" Text\n number {k}\u00a0E\u0301lan,\t don't " * (k % 7) for k in range(-3, 400)} | {1000: None, 1001: "", 1002: "long text " * 60_000}
    texts |= {1003: "A.B,c;; x.\u0301 I'S it's. <|ENDOFTEXT|>, <|endoftext|>. 3.5,7 ...a! ÉA: É. a's,'s"}
    docs = spark.createDataFrame([(k, text, "x", 5) for k, text in texts.items()], DOCS)
    store = write_token_files(docs.repartition(5), scratch, tokenizer, end_id=1, words_apart=words_apart)
    found = {r.doc_id: r for r in read_documents(store, docs).collect()}
    model, start = Tokenizer.from_str(tokenizer), 0
    assert found.keys() == texts.keys()
    for key in sorted(texts):
        ids = model.encode(texts[key] or "", add_special_tokens=False).ids + [1]
        assert (found[key].start, found[key].n_tokens) == (start, len(ids))
        assert np.frombuffer(found[key].ids, "<u4").tolist() == ids
        start += len(ids)
    unknown = spark.createDataFrame([(k,) for k in range(5000, 9000)], "doc_id long")
    assert find_documents(store, unknown).count() == 0


def test_shared_and_missing_keys_and_empty_tables(spark, scratch, tokenizer):
    rows = [(5, "b", "", 0), (5, "a", "", 0), (None, "first", "", 0), (6, "c", "", 0), (6, "c", "", 0)]
    docs = spark.createDataFrame(rows, DOCS)
    store = write_token_files(docs, scratch, tokenizer, end_id=1)
    found = {r.doc_id: r for r in read_documents(store, docs).collect()}
    one = lambda text: Tokenizer.from_str(tokenizer).encode(text, add_special_tokens=False).ids + [1]
    assert {k: np.frombuffer(r.ids, "<u4").tolist() for k, r in found.items()} == {5: one("a") + one("b"), 6: one("c") * 2}
    assert found[5].start == len(one("first"))
    nothing = spark.createDataFrame([], DOCS)
    assert read_documents(write_token_files(nothing, scratch, tokenizer), nothing).count() == 0
