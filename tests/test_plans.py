"""Physical plans: one shuffle per rollup, pruned scans, no Python in SQL paths."""

from cabflow.plans import demand, enrichment


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _initial_plan(df):
    df.explain("formatted")
    return df._jdf.queryExecution().executedPlan().toString()


def test_daily_rollup_has_one_shuffle_and_no_python(spark, small):
    plan = _plan(demand.daily_demand(spark, small))
    assert plan.count("Exchange ") == 1 and "Exchange hashpartitioning" in plan
    pushed = plan[plan.index("PushedFilters: ") :].split("\n")[0]
    assert "GreaterThanOrEqual(source_file,trips_2016-07.csv)" in pushed
    assert "Python" not in plan and "ArrowEvalPython" not in plan
    assert "partial_sum" in plan


def test_rollup_scan_reads_only_needed_fields(spark, small):
    plan = _plan(demand.daily_demand(spark, small))
    schema = plan[plan.index("ReadSchema: ") :].split("\n")[0]
    for unused in ("fare_amount", "tip_amount", "rate_code", "store_fwd_flag", "surcharge"):
        assert unused not in schema


def test_dimensions_are_broadcast(spark, small):
    plan = _plan(enrichment.borough_daily(spark, small))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert plan.count("Exchange hashpartitioning") == 1
