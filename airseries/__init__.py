"""Air-quality sensor analytics and forecasting on Apache Spark.

The package turns raw PM2.5 readings (a JSON-lines feed, a typed archive, per-station CSV files)
into running means, per-reading JSON reports, hourly series, Holt-Winters and ARIMA forecasts and
rolling-origin backtests.  Every operator takes and returns Spark DataFrames:

* ``airseries.sources``    readers for the feed, the archive, CSV text and stored series
* ``airseries.functions``  column expressions: JSON parsing, report formatting, error metrics
* ``airseries.operators``  DataFrame operators: means, running totals, series, folds, models
* ``airseries.plans``      ready-made jobs over a folder of tables, one function per job
* ``airseries.streaming``  Structured Streaming jobs: live reports, running means, delivery
"""

__version__ = "0.1.0"
