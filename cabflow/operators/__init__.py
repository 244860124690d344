"""DataFrame-to-DataFrame steps of the trip-demand jobs.

``cleaning`` validates and signs trip lines, ``rollups`` totals them,
``profiling`` reports on raw lines, ``enrich`` and ``joins`` add weather,
census and calendar data, ``series`` and ``ranking`` order daily series,
``evaluate`` scores forecasts, ``regression`` holds the forest, ``arima`` and
``arima_model`` fit ARIMA per series, and ``text`` counts words.
"""
