"""Outlier review list and chart comparison table."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dayfold.operators.evaluation import forecast_comparison
from dayfold.plans import demand


def test_outliers_match_brute_force(spark, small_dir):
    flagged = demand.demand_outliers(spark, small_dir).toPandas()
    dense = demand.fill_calendar_job(spark, small_dir).toPandas()
    for item, grp in dense.groupby("ItemKey"):
        values = sorted(grp["Quantity"])
        n = len(values)
        mine = flagged[flagged["ItemKey"] == item]
        if mine.empty:
            continue
        threshold = mine["threshold"].iloc[0]
        target = -(-0.99 * n // 1)
        ranks = [i + 1 for i, v in enumerate(values) if v == threshold]
        assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1
        expected = set(grp.loc[grp["Quantity"] > threshold, "Date"])
        assert set(mine["Date"]) == expected
        mean = grp["Quantity"].mean()
        if mean:
            assert mine["times_mean"].iloc[0] == pytest.approx(mine["Quantity"].iloc[0] / mean)


def test_forecast_comparison_lines(spark):
    d = dt.date(2025, 5, 1)
    history = spark.createDataFrame([(1, d + dt.timedelta(days=i), float(i)) for i in range(100)],
                                    "ItemKey long, Date date, Quantity double")
    test = spark.createDataFrame([(1, d, 4.0)], "ItemKey long, Date date, Ensemble double")
    fc = spark.createDataFrame([(1, dt.date(2025, 9, 1), 3, -1.0)],
                               "ItemKey long, Date date, Quantity long, rf_pred double")
    out = forecast_comparison(history, test, fc, members=["rf_pred"])
    counts = {r["line"]: r["count"] for r in out.groupBy("line").count().collect()}
    assert counts == {"actual": 90, "test_prediction": 1, "forecast": 1, "rf_pred": 1}
    oldest = out.filter(F.col("line") == "actual").agg(F.min("value")).first()[0]
    assert oldest == 10.0
    assert out.filter(F.col("line") == "rf_pred").first()["value"] == -1.0
