"""The pooled forest: its flat form, its forecast-day inputs and replays from past dates."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from dayfold.operators.binned_forest import _binned
from dayfold.operators.features import (
    ENSEMBLE_FEATURES,
    dense_features,
    known_before_day_features,
    select_features,
)
from dayfold.operators.pooled import STATE_DAYS, next_day_inputs

LAST = dt.date(2024, 3, 20)


@pytest.fixture(scope="module")
def daily(spark):
    """Made-up series: a long weekly one, one that starts late, one of a single day."""
    def sold(item, back):
        return [(item, LAST - dt.timedelta(days=i), float((i % 7) * item + i % 3)) for i in range(back)]
    rows = sold(1, 200) + sold(2, 5) + sold(3, 1) + sold(4, 90)[40:]
    return spark.createDataFrame(rows, "ItemKey long, Date date, Quantity double")


@pytest.fixture(scope="module")
def holidays(spark):
    return spark.createDataFrame([(LAST, "TH", "made-up day")],
                                 "HolidayDate date, CountryCode string, HolidayName string")


@pytest.mark.parametrize("item, day", [(1, LAST), (1, dt.date(2024, 3, 1)), (2, LAST)])
def test_forecast_day_inputs_equal_the_training_inputs(daily, holidays, item, day):
    series = daily.filter(F.col("ItemKey") == item)
    expected = known_before_day_features(series, holidays).filter(F.col("Date") == F.lit(day)).first()
    known = [r["Quantity"] for r in series.filter(F.col("Date") < F.lit(day)).orderBy("Date").collect()]
    hist = np.full((1, STATE_DAYS), np.nan)
    known = known[-STATE_DAYS:]
    hist[0, STATE_DAYS - len(known):] = known
    inputs = next_day_inputs(hist, day, day == LAST)
    for name in ENSEMBLE_FEATURES:
        value = math.nan if expected[name] is None else float(expected[name])
        assert inputs[name][0] == pytest.approx(value, nan_ok=True), name


@pytest.fixture
def small_batches(spark):
    """Rows reach Python functions seven at a time."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, "7")
    yield
    spark.conf.set(name, before)


def test_inputs_from_earlier_days_equal_the_windows_and_keep_columns(daily, holidays, small_batches):
    rows = daily.withColumn("scale", F.col("ItemKey") * 2)
    found = known_before_day_features(rows, holidays, keep=["scale"]).orderBy("ItemKey", "Date").collect()
    windows = select_features(dense_features(daily, holidays, offset=1, fill=False)).orderBy("ItemKey", "Date").collect()
    assert len(found) == len(windows) == 200 + 5 + 1 + 50
    for row, expected in zip(found, windows):
        assert row["scale"] == row["ItemKey"] * 2
        for name, value in expected.asDict().items():
            assert row[name] == (value if value is None or name == "Date" else pytest.approx(value)), name


def test_equal_rows_of_different_batches_are_stored_once(spark, small_batches):
    rows = spark.range(0, 28, 1, 1).select(F.lit(1.0).alias("x"), F.lit(2.0).alias("y"), F.xxhash64("id").alias("_row"))
    blocks = _binned(rows, ["x"], "y", [np.array([0.5])], np.array([1, 3], np.uint64)).collect()
    assert [len(b["label"]) // 8 for b in blocks] == [1]
