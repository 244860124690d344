"""cabflow: trip-demand analytics on Spark.

Cleans raw taxi trip lines, nets out cancellations, rolls trips up by day,
route and hour, enriches the rollups with calendar, weather and zone census
data, and forecasts daily demand with a regression forest and with
per-series ARIMA models fitted in parallel.

Every operator is a function from DataFrame to DataFrame, so that Catalyst
sees one declarative plan per job.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
