"""Default parameters of the jobs: scan range, span, station, split and horizon."""

# Months of trip files a scan covers, inclusive.
FIRST_MONTH = "2016-07"
LAST_MONTH = "2017-12"

# Calendar span of the daily series, inclusive (549 days).
SPAN_FIRST_DAY = "2016-07-01"
SPAN_LAST_DAY = "2017-12-31"

# Weather station whose reports describe the city's day.
WEATHER_STATION = "WX01"

# Day numbers up to the cutoff train the models; the horizon is scored.
TRAIN_CUTOFF = 450
HORIZON = 109

# Regression forest: trees, depth, bins and the fixed seed.
FOREST_TREES = 20
FOREST_DEPTH = 5
FOREST_BINS = 32
FOREST_SEED = 42

# ARIMA order bounds.
MAX_P = 2
MAX_D = 1
MAX_Q = 2

# Day numbers from which past forecasts are repeated.
BACKTEST_CUTOFFS = [270, 300, 330, 360, 390, 420, 450]
