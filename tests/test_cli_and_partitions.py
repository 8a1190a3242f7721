"""The command-line job list and the partitioning of series work."""

import inspect

from dayfold.__main__ import jobs
from dayfold.operators.series import fill_calendar, series_partitions


def test_cli_lists_folder_jobs():
    found = jobs()
    for name in ("load_daily_demand", "fill_calendar", "dense_feature_table", "forecast_ensemble",
                 "incremental_invoice_upsert", "write_forecast_table", "demand_outliers"):
        assert name in found
    for fn in found.values():
        assert list(inspect.signature(fn).parameters)[:2] == ["spark", "folder"]


def test_series_work_keeps_every_core_busy(spark):
    daily = spark.createDataFrame([(k, f"2025-01-0{d}", 1.0) for k in range(50) for d in (1, 5)],
                                  "ItemKey long, Date string, Quantity double")
    daily = daily.selectExpr("ItemKey", "CAST(Date AS DATE) AS Date", "Quantity")
    filled = fill_calendar(daily, ["ItemKey"])
    assert filled.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
    assert filled.rdd.getNumPartitions() == series_partitions(spark)
    assert filled.count() == 50 * 5
