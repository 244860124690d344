"""The conversation trie against a plain dictionary of all beginnings."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from cabflow.llm.prefix_trie import prefix_trie

TURNS = "conv_id long, turn long, role string, text string, node string"


def plain_trie(rows, ids):
    turns = {c: [] for c in ids}
    for conv, turn, role, text, _ in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0)):
        if conv is not None:
            turns[conv].append((role or "", text or ""))
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv, line in sorted(turns.items()):
        ends[tuple(line)].append(str(conv))
        for depth in range(len(line) + 1):
            members[tuple(line[:depth])].append(conv)
    leaves, saved = Counter(), Counter()
    for node in members:
        if node:
            children[node[:-1]].add(node)
    for node, own in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += node not in children
            saved[node[:depth]] += (len(own) - 1) * len(node[-1][1]) if node else 0
    return {
        (own[0], len(node)): (
            members[node[:-1]][0] if node else None, len(own), len(children[node]) if node in children else 0, leaves[node], saved[node],
            hashlib.sha256(",".join(ends[node]).encode()).hexdigest(),
        )
        for node, own in members.items()
    }


@pytest.mark.parametrize("height", [2, 8])
def test_trie_equals_plain_dictionary(spark, height):
    # Made-up turns: many copies, one long conversation, null roles and texts, and an extra column.
    rng = random.Random(4)
    rows = [(conv, turn, "user", "same start", "x") for conv in range(60) for turn in range(3)]
    rows += [(conv, 3 + turn, None if turn % 2 else "assistant", rng.choice(["a", "béé", None, "a" * 5000]), "x") for conv in range(40) for turn in range(rng.randrange(6))]
    rows += [(70, turn, "user", str(turn // 3), "x") for turn in range(40)] + [(71, turn, "user", str(turn // 3), "x") for turn in range(38)]
    rows += [(80, None, "user", "first", "x"), (80, -1, "user", "second", "x"), (None, 0, "user", "lost", "x")]
    table = spark.createDataFrame(rows, TURNS)
    silent = spark.createDataFrame([(90,), (91,), (None,)], "conv_id long")
    found = prefix_trie(table.repartition(7), silent, height).collect()
    ids = {r[0] for r in rows if r[0] is not None} | {90, 91}
    assert {(r.conv_id, r.depth): tuple(r)[2:] for r in found} == plain_trie(rows, ids)
    assert len(found) == len({(r.conv_id, r.depth) for r in found})


def test_repeated_rows_and_no_rows(spark):
    twice = spark.createDataFrame([(1, 0, "user", "a", ""), (1, 0, "user", "a", "")], TURNS)
    assert sorted((r.depth, r.n_convs) for r in prefix_trie(twice).collect()) == [(0, 1), (1, 1), (2, 1)]
    assert prefix_trie(spark.createDataFrame([], TURNS)).count() == 0
