"""demandcast: retail demand analytics and forecasting on Apache Spark.

The package turns daily store x item sales into dense log-scaled panels, forecasts
unit sales with a weekday-weighted moving-average model or a principal-component
regression over sliding 42-day windows, and backtests, scores, slices and exports
the forecasts.  Everything is expressed with DataFrames, Spark SQL and MLlib.

Layout:

* ``functions``  column expressions (scaling, calendar, medians, text formats, feed parsing)
* ``sources``    typed readers of the input tables, CSV scans, stored tables and exports
* ``operators``  DataFrame -> DataFrame building blocks (panels, weights, windows, PCA, scores)
* ``plans``      end-to-end jobs that read a folder of tables and return one result
* ``streaming``  Structured Streaming versions of the ingest and scoring jobs
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
