"""Lines delivered more than once, and how little of the others is grouped for them."""

from collections import Counter

from cabflow.operators.profiling import repeated_lines
from cabflow.schemas import RAW_TRIP_SCHEMA


def lines_with_repeats():
    """Lines made up for the test; the hash of a line passes over nulls, so some different lines share one."""
    width = len(RAW_TRIP_SCHEMA.fields)
    line = lambda name, *fields: (name, *fields, *[None] * (width - 1 - len(fields)))
    lines = [line("trips_2017-01.csv", str(k), "x") for k in range(500)]
    lines += [line("trips_2017-01.csv", "7", "x")] * 3 + [line("trips_2017-01.csv", "a", None), line("trips_2017-01.csv", None, "a")]
    lines += [line("trips_2017-01.csv", None, "b")] * 2 + [line("trips_2017-01.csv", "b", None), line("trips_2017-01.csv", " b", None)]
    return lines + [line("trips_2017-01.csv", "VendorID")] * 2 + [line("trips_2017-01.csv")] * 2


def test_only_lines_equal_in_every_field_are_repeats(spark):
    lines = lines_with_repeats()
    found = repeated_lines(spark.createDataFrame(lines, RAW_TRIP_SCHEMA).repartition(5)).collect()
    expected = {x: n for x, n in Counter(lines).items() if n > 1 and x[1] != "VendorID" and any(x[1:])}
    assert {tuple(r)[:-1]: r.copies for r in found} == expected and len(found) == len(expected) == 2


def test_lines_are_counted_by_a_number_first(spark):
    found = repeated_lines(spark.createDataFrame(lines_with_repeats(), RAW_TRIP_SCHEMA))
    plan = found._jdf.queryExecution().executedPlan().toString()
    grouped = [part.split("]")[0] for part in plan.split("HashAggregate(keys=[")[1:]]
    # The innermost groups stand last in the plan; only lines with a mark get to the groups of all columns.
    assert grouped[-1].startswith("line_hash") and "," not in grouped[-1]
    assert "BroadcastHashJoin" in plan
