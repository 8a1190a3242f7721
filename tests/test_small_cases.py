"""Exact results on small inputs built here, including odd rows."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from dayfold.operators.cleaning import clean_lines, rule_reason
from dayfold.operators.evaluation import (
    quantile_match,
    split_by_fraction,
    standardize_target,
)
from dayfold.operators.features import dense_features
from dayfold.operators.series import daily_demand, fill_calendar, previous_month_lookup
from dayfold.sources.schemas import INVOICE_LINES_SCHEMA

D = dt.date
T0 = dt.datetime(2025, 3, 1, 8, 0)


def _line(key, cust, item, rep, day, cur, amount, qty, loaded=T0):
    when = None if day is None else dt.datetime.combine(day, dt.time())
    return (key, "SI25-1", 1, "th01", cust, item, rep, when, cur, amount, qty, "x", loaded)


# Invoice lines covering every loading rule; the rows are made up for the test.
LINES = [
    _line(1, 1, 7, 1, D(2025, 1, 30), "USD", 100.0, 10.0),
    _line(2, 2, 7, 1, D(2025, 1, 30), "EUR", 100.0, 5.0),
    _line(3, 1, 7, 1, D(2025, 1, 31), "INR", 1000.0, 20.0),
    _line(4, 1, 7, 1, D(2025, 2, 2), "THB", -1000.0, -4.0),
    _line(5, 1, 7, 1, D(2025, 2, 3), "USD", None, 8.0),
    _line(6, 1, 7, 1, D(2025, 2, 4), "USD", 50.0, None),
    _line(7, 1, None, 1, D(2025, 1, 30), "USD", 10.0, 99.0),
    _line(8, 1, 7, None, D(2025, 1, 30), "USD", 10.0, 99.0),
    _line(9, 1, 7, 1, D(2025, 1, 30), "USD", 0.0, 99.0),
    _line(10, 1, 8, 1, D(2025, 1, 30), "USD", 10.0, 99.0),
    _line(11, 1, 7, 1, D(2025, 1, 30), "JPY", 10.0, 99.0),
    _line(12, 1, 7, 1, None, "USD", 10.0, 99.0),
    _line(13, 1, 7, 1, D(2025, 1, 30), "usd", 10.0, 99.0),
    _line(14, 1, 7, 1, D(2025, 1, 30), "USD ", 10.0, 99.0),
    # A corrected version of line 1 loaded later, and a duplicate load of it.
    _line(15, 1, 7, 1, D(2025, 1, 29), "USD", -0.0, 3.0),
    _line(16, 1, 7, 1, D(2025, 1, 29), "USD", 10.0, 99.0, loaded=T0),
    _line(16, 1, 7, 1, D(2025, 1, 29), "USD", 10.0, 1.0, loaded=T0 + dt.timedelta(days=3)),
    _line(16, 1, 7, 1, D(2025, 1, 29), "USD", 10.0, 1.0, loaded=T0 + dt.timedelta(days=3)),
]

RATES = [("USD", 1.0), ("EUR", 1.1), ("INR", 0.012), ("THB", 0.031), ("JPY", 0.0068)]


@pytest.fixture(scope="module")
def kept(spark):
    lines = spark.createDataFrame(LINES, INVOICE_LINES_SCHEMA)
    rates = spark.createDataFrame(RATES, "CurrencyCode string, RateToUsd double")
    return clean_lines(lines, rates, items=[7])


def test_loading_rules_and_conversion(kept):
    rows = {r["InvoiceLineKey"]: r for r in kept.collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5, 6, 16]
    assert rows[1]["AmountUsd"] == pytest.approx(100.0)
    assert rows[2]["AmountUsd"] == pytest.approx(110.0)
    assert rows[3]["AmountUsd"] == pytest.approx(12.0)
    assert rows[4]["AmountUsd"] == pytest.approx(-31.0)
    assert rows[5]["AmountUsd"] is None
    assert rows[16]["Quantity"] == 1.0
    assert {r["CurrencyCode"] for r in rows.values()} == {"USD"}


def test_rule_reasons(spark):
    lines = spark.createDataFrame(LINES, INVOICE_LINES_SCHEMA)
    got = {r["InvoiceLineKey"]: r["reason"] for r in
           lines.withColumn("reason", rule_reason()).collect()}
    assert got[7] == "missing_item" and got[8] == "missing_sales_rep"
    assert got[9] == "zero_amount" and got[15] == "zero_amount"
    assert got[11] == "currency" and got[13] == "currency" and got[14] == "currency"
    assert got[12] == "missing_date" and got[5] is None and got[1] is None


def test_daily_and_dense_series(kept):
    daily = daily_demand(kept.filter(F.col("InvoiceLineKey") != 16), ["ItemKey"])
    got = {r["Date"]: r["Quantity"] for r in daily.collect()}
    assert got == {D(2025, 1, 30): 15.0, D(2025, 1, 31): 20.0, D(2025, 2, 2): -4.0,
                   D(2025, 2, 3): 8.0, D(2025, 2, 4): 0.0}
    dense = fill_calendar(daily, ["ItemKey"]).orderBy("Date").collect()
    assert [r["Quantity"] for r in dense] == [15.0, 20.0, 0.0, -4.0, 8.0, 0.0]


def _dense_frame(spark):
    values = [15.0, 20.0, 0.0, -4.0, 8.0, 0.0]
    rows = [(7, D(2025, 1, 30) + dt.timedelta(days=i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "ItemKey long, Date date, Quantity double")


def test_dense_features_reference_values(spark):
    holidays = spark.createDataFrame([(D(2025, 1, 1), "TH", "New Year")],
                                     "HolidayDate date, CountryCode string, HolidayName string")
    raw = dense_features(_dense_frame(spark), holidays, ["ItemKey"], fill=False)
    rows = raw.orderBy("Date").collect()
    assert [r["Lag_1"] for r in rows] == [None, 15.0, 20.0, 0.0, -4.0, 8.0]
    assert [r["diff_1"] for r in rows] == [None, 5.0, -20.0, -4.0, 12.0, -8.0]
    means = [15, 17.5, 11.6667, 5.3333, 1.3333, 1.3333]
    assert [round(r["rolling_mean_3"], 4) for r in rows] == pytest.approx(means, abs=1e-4)
    stds = [None, 3.5355, 10.4083, 12.8582, 6.1101, 6.1101]
    assert [None if r["rolling_std_3"] is None else round(r["rolling_std_3"], 4)
            for r in rows] == stds
    assert [r["rolling_median_3"] for r in rows] == [15, 17.5, 15, 0, 0, 0]
    assert [r["prev_month_sum"] for r in rows] == [None, None, 35, 35, 35, 35]
    filled = dense_features(_dense_frame(spark), holidays, ["ItemKey"], fill=True)
    first = filled.orderBy("Date").first()
    assert first["Lag_1"] == 15.0 and first["diff_1"] == 5.0
    assert first["rolling_std_3"] == pytest.approx(3.5355, abs=1e-4)
    assert first["prev_month_sum"] == 35.0


def test_known_before_day_features_ignore_the_day(spark):
    holidays = spark.createDataFrame([], "HolidayDate date, CountryCode string, HolidayName string")
    base = _dense_frame(spark)
    changed = base.withColumn("Quantity", F.when(F.col("Date") == D(2025, 2, 2), 1000.0)
                              .otherwise(F.col("Quantity")))
    cols = ["Lag_1", "diff_1", "rolling_mean_3", "rolling_std_3", "quantity_vs_mean_7"]

    def upto(df):
        out = dense_features(df, holidays, ["ItemKey"], offset=1, fill=False)
        return [tuple(r[c] for c in cols) for r in
                out.filter(F.col("Date") <= D(2025, 2, 2)).orderBy("Date").collect()]

    assert upto(base) == upto(changed)


def test_standardize_population_std(spark):
    ys = [2, 4, 4, 4, 5, 5, 7, 9]
    df = spark.createDataFrame([(1, D(2024, 1, i + 1), float(y), "train") for i, y in enumerate(ys)],
                               "ItemKey long, Date date, Quantity double, split string")
    row = standardize_target(df).first()
    assert row["train_mean"] == 5.0 and row["train_std"] == 2.0
    const = spark.createDataFrame([(2, D(2024, 1, 1), 3.0, "train"), (2, D(2024, 1, 2), 3.0, "train")],
                                  "ItemKey long, Date date, Quantity double, split string")
    assert standardize_target(const).first()["train_std"] == 1.0


def test_blend_clips_members(spark):
    from dayfold.operators.evaluation import blend
    df = spark.createDataFrame([(14.0, -7.0, 7.0)], "a double, b double, c double")
    w = [F.lit(4 / 7), F.lit(2 / 7), F.lit(1 / 7)]
    got = df.select(blend([F.col("a"), F.col("b"), F.col("c")], w).alias("e")).first()["e"]
    assert got == pytest.approx(9.0)


def test_split_by_fraction_counts(spark):
    rows = [(1, D(2024, 1, 1) + dt.timedelta(days=i)) for i in range(21)]
    rows += [(2, D(2024, 1, 1) + dt.timedelta(days=i)) for i in range(19)]
    df = spark.createDataFrame(rows, "ItemKey long, Date date")
    counts = {(r["ItemKey"], r["split"]): r["count"]
              for r in split_by_fraction(df).groupBy("ItemKey", "split").count().collect()}
    assert counts[(1, "train")] == 19 and counts[(1, "test")] == 2
    assert counts[(2, "train")] == 18 and counts[(2, "test")] == 1


def test_quantile_match_example(spark):
    vals = spark.createDataFrame([(1, D(2025, 1, i + 1), v) for i, v in enumerate([1.0, 2.0, 2.0, 4.0])],
                                 "ItemKey long, Date date, Quantity double")
    ref = spark.createDataFrame([(1, D(2024, 1, i + 1), float(v)) for i, v in
                                 enumerate([10, 20, 30, 40, 50])],
                                "ItemKey long, Date date, Quantity double")
    got = [r["matched"] for r in quantile_match(vals, ref).orderBy("Date").collect()]
    assert got == pytest.approx([20.0, 35.0, 35.0, 50.0])


def test_previous_month_lookup_zero_when_absent(spark):
    stats = spark.createDataFrame([(1, D(2025, 5, 1), 30.0, 1.0, None, 1)],
                                  "ItemKey long, YearMonth date, sum double, mean double, "
                                  "std double, count long")
    days = spark.createDataFrame([(1, D(2025, 6, 1)), (1, D(2025, 7, 1))], "ItemKey long, Date date")
    got = {r["Date"]: r for r in previous_month_lookup(stats, days).collect()}
    assert got[D(2025, 6, 1)]["prev_month_sum"] == 30.0
    assert got[D(2025, 6, 1)]["prev_month_std"] is None
    assert got[D(2025, 7, 1)]["prev_month_sum"] == 0.0 and got[D(2025, 7, 1)]["prev_month_count"] == 0
