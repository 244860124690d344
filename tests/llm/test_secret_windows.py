"""The entropy windows against a plain loop, and a very long string."""

import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from cabflow.llm import secret_scan


def plain(value, width=secret_scan.WINDOW):
    for k in range(len(value) - width + 1):
        window = value[k : k + width]
        entropy = -sum(n / width * math.log2(n / width) for n in Counter(window).values())
        least = secret_scan.THRESHOLDS["hex" if re.fullmatch("[0-9a-fA-F]+", window) else "mixed"]
        if entropy >= least - 1e-9 and not re.search(secret_scan.ALLOWED, window):
            return True
    return False


def test_windows_equal_a_plain_loop(spark):
    # Made-up strings: some from few signs, some with a random middle, some like names.
    rng = random.Random(9)
    signs = ["ab", "0123456789", "0123456789abcdef", "abcdefghijklmnop", "ABCxyz019_-/", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"]
    texts = ["".join(rng.choices(rng.choice(signs), k=rng.randrange(20, 60))) for _ in range(300)]
    texts += ["some-long-name/" * 3 + "".join(rng.choices(signs[-1], k=n)) for n in range(0, 30)]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, value string").repartition(8)
    found = {r.id: r.found for r in rows.select("id", secret_scan.looks_random(F.col("value")).alias("found")).collect()}
    assert found == {k: plain(text) for k, text in enumerate(texts)}
    assert 50 < sum(found.values()) < 300


def test_very_long_strings_take_linear_time(spark):
    # Made up: one string without an end, as an embedded image would be; its windows never look random.
    rows = spark.range(1).select(F.repeat(F.lit("abab/abba-"), 20_000).alias("text"), F.lit(1).alias("spans"))
    (row,) = secret_scan.find_secrets(rows.withColumn("text", F.concat("text", F.lit(" q9Zr4Tb7Lk2Vw8Xc5Nm1")))).select("secrets", "spans").collect()
    assert [(s.kind, s.start) for s in row.secrets] == [("entropy", 200_001)] and row.spans == 1
