"""Hard negatives against a sort of all scores."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cabflow.llm import hard_negatives as module
from cabflow.llm.hard_negatives import Block, hard_negatives

VECTORS = "vec_id long, embedding array<float>, label int, score string"


def plain_negatives(rows, anchors):
    usable = [r for r in rows if r[0] is not None and r[1] and r[2] is not None and all(x is not None and math.isfinite(x) for x in r[1])]
    whole = {r[0]: (np.floor(256 * np.array(r[1], np.float32).astype(float)), r[2]) for r in usable}
    found = set()
    for a in filter(anchors, whole):
        scores = sorted((-int(whole[a][0] @ v), i, label) for i, (v, label) in whole.items() if len(v) == len(whole[a][0]))
        for s, p, _ in [x for x in scores if x[2] == whole[a][1] and x[1] != a][:5]:
            near = [x for x in scores if x[2] != whole[a][1] and 50 * -s <= 100 * -x[0] <= 95 * -s]
            found |= {(a, p, k + 1, i, -s, -t) for k, (t, i, _) in enumerate(near[:3])}
    return found


@pytest.mark.parametrize("block_values", [400, 1 << 20])
def test_negatives_equal_a_full_sort(spark, monkeypatch, block_values):
    monkeypatch.setattr(module, "BLOCK_VALUES", block_values)
    rng = random.Random(2)
    centres = [[rng.gauss(0, 1) for _ in range(40)] for _ in range(4)]
    rows = [(k, [x + rng.gauss(0, 0.7) for x in rng.choice(centres)], k % 3, "x") for k in range(300)]
    # Ties, another length, a label of its own and rows that take no part.
    rows += [(300 + k, rows[k % 2][1], k % 3, "x") for k in range(30)] + [(400 + k, [1.0, float(k)], k % 2, "x") for k in range(12)]
    rows += [(500, rows[0][1], 99, "x"), (501, None, 1, "x"), (502, rows[0][1], None, "x"), (503, [float("nan")] * 40, 1, "x"), (504, [None, 1.0], 1, "x"), (505, [], 1, "x"), (None, rows[0][1], 1, "x"), (506, [0.0] * 40, 1, "x")]
    found = hard_negatives(spark.createDataFrame([*rows, rows[7]], VECTORS), F.col("vec_id") % 10 == 0).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == plain_negatives(rows, lambda i: i % 10 == 0)


def test_candidates_leave_before_all_dimensions_are_read():
    rng = np.random.default_rng(1)
    vectors = np.round(rng.normal(0, 1, (500, 64)) * np.geomspace(1000, 1, 64))
    block = Block.build(np.arange(500), np.zeros(500, int), vectors)
    read = []

    class Counted(np.ndarray):
        def __getitem__(self, key):
            read.append(np.asarray(key[1]).size if isinstance(key, tuple) else 500)
            return np.asarray(self)[key]

    block.columns = block.columns.view(Counted)
    ((scores, rows),) = block.best(vectors[3], np.arange(500), [(-np.inf, np.inf)], 5)
    exact = vectors @ vectors[3]
    assert scores.tolist() == sorted(exact, reverse=True)[:5] and exact[rows].tolist() == scores.tolist()
    assert len(read) == 4 and read[-1] < 50


def test_no_vectors_give_no_negatives(spark):
    assert hard_negatives(spark.createDataFrame([], VECTORS), F.col("vec_id") % 10 == 0).count() == 0
