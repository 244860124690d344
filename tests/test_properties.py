"""Laws the rollups and enrichments obey on the real tables."""

from pyspark.sql import functions as F

from cabflow.operators import rollups
from cabflow.plans import demand, enrichment


def test_three_rollups_have_equal_grand_totals(spark, small):
    rows = demand.reconciliation(spark, small).collect()
    assert len(rows) == 3
    totals = {(r.amount, r.passenger, r.distance, r.tripcount) for r in rows}
    assert len(totals) == 1
    signed = demand.signed_trips_in_range(spark, small)
    direct = signed.agg(F.sum("amount"), F.sum("passengers"), F.sum("distance"), F.sum("trips")).first()
    assert totals == {(float(direct[0]), direct[1], float(direct[2]), direct[3])}


def test_route_rows_add_up_to_daily_rows(spark, small):
    route = demand.route_demand(spark, small).groupBy("realdate").agg(
        F.sum("tripcount").alias("t"), F.sum("passenger").alias("p")
    )
    daily = demand.daily_demand(spark, small).select("realdate", F.col("tripcount").alias("t"), F.col("passenger").alias("p"))
    assert route.exceptAll(daily).count() == 0 and daily.exceptAll(route).count() == 0


def test_repartitioning_changes_no_rollup(spark, small):
    signed = demand.signed_trips_in_range(spark, small)
    a = rollups.hourly_demand(signed)
    b = rollups.hourly_demand(signed.repartition(7, "startlocation"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_enrichment_keeps_row_counts(spark, small):
    n_daily = demand.daily_demand(spark, small).count()
    assert enrichment.daily_with_weather(spark, small).count() == n_daily
    assert enrichment.daily_with_calendar(spark, small).count() == n_daily
    assert enrichment.route_with_census(spark, small).count() == demand.route_demand(spark, small).count()


def test_hot_zone_is_reduced_before_the_shuffle(spark, small):
    signed = demand.signed_trips_in_range(spark, small)
    hot = signed.where(F.col("startlocation") == "132")
    skewed = signed.unionByName(hot).unionByName(hot).unionByName(hot)
    zone = rollups.zone_daily_demand(skewed).where("startlocation = '132'")
    base = rollups.zone_daily_demand(signed).where("startlocation = '132'")
    joined = zone.alias("z").join(base.alias("b"), "realdate")
    assert joined.where(F.col("z.tripcount") != 4 * F.col("b.tripcount")).count() == 0
