"""dayfold: daily demand forecasting for many series at once, on Spark.

The package turns raw sales invoice lines into daily demand series, derives
lag, rolling and calendar features, trains tree models with Spark MLlib,
backtests them and rolls multi-day recursive forecasts forward, all as
DataFrame-to-DataFrame operators that partition by series key.

Layout:

- ``sources``: declared schemas, table readers and writers (Parquet, CSV,
  JDBC, catalog tables).
- ``functions``: column expressions shared by the operators.
- ``operators``: cleaning, series shaping, features, evaluation, models and
  recursive forecasting.
- ``plans``: runnable jobs, each a function of ``(spark, folder)`` that reads
  the tables in ``folder`` and returns a DataFrame.
- ``streaming``: Structured Streaming jobs that keep tables current from an
  invoice-line stream.
"""

__version__ = "0.1.0"
