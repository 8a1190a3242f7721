"""One-pass forecasts against the same forecast made day by day from column expressions."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from dayfold.operators.evaluation import  unscale
from dayfold.operators.forecast import next_features_dense, next_features_sparse
from dayfold.operators.rollout import dense_day_inputs, sparse_day_inputs

START, HORIZON = dt.date(2025, 6, 29), 5
FREE = {dt.date(2025, 7, 1)}


@pytest.fixture(scope="module")
def dense(spark):
    """Made-up series: long ones, one of nine days, one of a single day."""
    rows = [(item, START - dt.timedelta(days=i), float((i * item) % 11 * item)) for item, n in ((1, 90), (2, 70), (3, 9), (4, 1))
            for i in range(1, n + 1)]
    return spark.createDataFrame(rows, "ItemKey long, Date date, Quantity double").persist()


@pytest.fixture(scope="module")
def scalers(spark):
    return spark.createDataFrame([(i, 10.0 * i, 2.0 + i) for i in range(1, 5)], "ItemKey long, train_mean double, train_std double")


def training(spark, features):
    """Made-up inputs with a scaled target that depends on some of them."""
    cols = [(F.pmod(F.xxhash64("id", F.lit(c)), F.lit(400)) / 10 - 5).alias(c) for c in features]
    rows = spark.range(500).select(*cols, F.lit(3.0).alias("train_mean"), F.lit(2.0).alias("train_std"))
    rows = rows.withColumn("y_scaled", sum(F.col(c) * (i % 3 - 1) for i, c in enumerate(features)) / 40)
    return rows.withColumn("Quantity", unscale(F.col("y_scaled")))


@pytest.mark.parametrize("length", [1, 2, 4, 7, 40])
def test_day_inputs_equal_the_column_expressions(spark, length):
    values = [float(i * i % 13) for i in range(length)]
    row = spark.createDataFrame([(values,)], "hist array<double>")
    hist = np.full((1, 40), np.nan)
    hist[0, 40 - length:] = values
    months = [np.array([x]) for x in (30.0, 1.0, 0.5)]
    for columns, inputs in (
            (next_features_sparse(F.col("hist"), START), sparse_day_inputs(hist, START)),
            (next_features_dense(F.col("hist"), START, True, *map(F.lit, (30.0, 1.0, 0.5))),
             dense_day_inputs(hist, START, True, months))):
        expected = row.select(*[c.cast("double").alias(name) for name, c in columns.items()]).first().asDict()
        assert inputs.keys() == expected.keys()
        for name, value in expected.items():
            assert inputs[name][0] == pytest.approx(math.nan if value is None else value, nan_ok=True), name


def day_by_day(spark, state, step):
    """Apply ``step`` to one day at a time and append column ``next`` to the history."""
    found, schema = {}, state.schema
    for i in range(HORIZON):
        day = START + dt.timedelta(days=i)
        rows = step(state, i, day).collect()
        found |= {(r["ItemKey"], day): r for r in rows}
        state = spark.createDataFrame([[r["hist"] + [r["next"]] if c == "hist" else r[c] for c in schema.names] for r in rows], schema)
    return found


def history(dense, keep):
    latest = dense.groupBy("ItemKey").agg(F.array_sort(F.collect_list(F.struct("Date", "Quantity"))).alias("all"))
    return latest.select("ItemKey", F.slice(F.reverse(F.transform("all", lambda p: p["Quantity"])), 1, keep).alias("back")).select(
        "ItemKey", F.reverse("back").alias("hist"))
