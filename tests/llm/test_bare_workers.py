"""Operators run on workers that have no copy of the package."""

import os
import subprocess
import sys
from pathlib import Path

SCRIPT = """
import sys
sys.path.insert(0, {root!r})
from cabflow.llm.decontamination import decontaminate
from cabflow.session import build_session
spark = build_session("local[2]", 2, "bare-workers")
phrase = "one two three four five six seven eight nine ten"
items = spark.createDataFrame([(1, phrase)], "item_id long, text string")
docs = spark.createDataFrame([(1, "and " + phrase + " end"), (2, "nothing")], "doc_id long, text string")
print("hits", sorted(r.n_hit for r in decontaminate(docs, items).collect()))
"""


def test_passages_are_found_by_workers_without_the_package(scratch):
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    root = str(Path(__file__).resolve().parents[2])
    done = subprocess.run([sys.executable, "-c", SCRIPT.format(root=root)], cwd=scratch, env=env, capture_output=True, text=True, timeout=300)
    assert "hits [0, 10]" in done.stdout, done.stderr[-3000:]
