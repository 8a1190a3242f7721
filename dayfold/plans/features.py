"""Jobs that build feature tables and their individual feature families.

Each ``*_SQL`` constant states the job's result in DuckDB SQL over the same
tables; the tests compare the Spark job with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dayfold.operators.features import (
    DENSE_DIFFS,
    DENSE_LAGS,
    DENSE_RATIO_WINDOWS,
    DENSE_WINDOWS,
    ENSEMBLE_FEATURES,
    SPARSE_COLUMNS,
    calendar_features,
    dense_features,
    deviation_features,
    diff_features,
    direction_flags,
    fill_forward_backward,
    known_before_day_features,
    lag_features,
    level_ratios,
    rolling_mean,
    rolling_median,
    rolling_std,
    select_features,
    sparse_features,
    volatility,
)
from dayfold.plans.common import HISTORY, History, item_dense, item_history, output_dir
from dayfold.plans.demand import DAILY_CTE, DENSE_CTE, PREV_MONTH_CTE
from dayfold.sources.sinks import read_csv, write_csv
from dayfold.sources.tables import Tables


def item_sparse_features(spark: SparkSession, folder: str, offset: int = 0,
                         history: History = HISTORY) -> DataFrame:
    return sparse_features(item_history(spark, folder, history), ["ItemKey"], offset=offset)


def item_dense_features(spark: SparkSession, folder: str, history: History = HISTORY) -> DataFrame:
    holidays = Tables(spark, folder).public_holidays()
    return dense_features(item_dense(spark, folder, history), holidays, ["ItemKey"])


def sparse_feature_table(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The single model's feature table on observed selling days, also written as CSV."""
    table = item_sparse_features(spark, folder)
    path = out or output_dir(spark, "sparse_feature_table")
    write_csv(table, path)
    return read_csv(spark, path, table.schema)


def dense_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """The ensemble's gap-filled feature table; fails if a model input is missing."""
    table = item_dense_features(spark, folder)
    select_features(table)
    return table


def lag_features_job(spark: SparkSession, folder: str) -> DataFrame:
    return lag_features(item_dense(spark, folder), ["ItemKey"], DENSE_LAGS).drop("Quantity")


def diff_features_job(spark: SparkSession, folder: str) -> DataFrame:
    return diff_features(item_dense(spark, folder), ["ItemKey"], DENSE_DIFFS).drop("Quantity")


def rolling_mean_job(spark: SparkSession, folder: str) -> DataFrame:
    return rolling_mean(item_dense(spark, folder), ["ItemKey"], DENSE_WINDOWS).drop("Quantity")


def rolling_std_job(spark: SparkSession, folder: str) -> DataFrame:
    return rolling_std(item_dense(spark, folder), ["ItemKey"], DENSE_WINDOWS).drop("Quantity")


def rolling_median_job(spark: SparkSession, folder: str) -> DataFrame:
    return rolling_median(item_dense(spark, folder), ["ItemKey"], DENSE_WINDOWS).drop("Quantity")


def fill_forward_backward_job(spark: SparkSession, folder: str) -> DataFrame:
    lags = lag_features_job(spark, folder)
    return fill_forward_backward(lags, [f"Lag_{k}" for k in DENSE_LAGS], ["ItemKey"])


def level_ratios_job(spark: SparkSession, folder: str) -> DataFrame:
    means = rolling_mean(item_dense(spark, folder), ["ItemKey"], DENSE_RATIO_WINDOWS)
    return level_ratios(means).select("ItemKey", "Date", "quantity_vs_mean_7",
                                      "quantity_vs_mean_30")


def volatility_job(spark: SparkSession, folder: str) -> DataFrame:
    dense = item_dense(spark, folder)
    stats = rolling_std(rolling_mean(dense, ["ItemKey"], DENSE_RATIO_WINDOWS), ["ItemKey"],
                        DENSE_RATIO_WINDOWS)
    return volatility(stats).select("ItemKey", "Date", "volatility_7", "volatility_30")


def calendar_features_job(spark: SparkSession, folder: str) -> DataFrame:
    return calendar_features(item_dense(spark, folder)).drop("Quantity")


def deviation_features_job(spark: SparkSession, folder: str) -> DataFrame:
    return deviation_features(item_history(spark, folder), ["ItemKey"])


def direction_flags_job(spark: SparkSession, folder: str) -> DataFrame:
    return direction_flags(item_history(spark, folder), ["ItemKey"])


def drop_incomplete(spark: SparkSession, folder: str) -> DataFrame:
    """Keys of the dense feature rows that hold no null in any column."""
    return item_dense_features(spark, folder).na.drop().select("ItemKey", "Date")


def select_features_job(spark: SparkSession, folder: str) -> DataFrame:
    return select_features(item_dense_features(spark, folder), ENSEMBLE_FEATURES)


def dense_features_known_before_day(spark: SparkSession, folder: str) -> DataFrame:
    holidays = Tables(spark, folder).public_holidays()
    return known_before_day_features(item_dense(spark, folder), holidays, ["ItemKey"])


def residual_std(spark: SparkSession, folder: str) -> DataFrame:
    """Per-item sample std of quantity around its 3-row mean."""
    table = item_sparse_features(spark, folder)
    return table.groupBy("ItemKey").agg(
        F.stddev_samp(F.col("Quantity") - F.col("rolling_mean_3")).alias("sigma"))


SPARSE_FEATURE_SCHEMA = T.StructType(
    [T.StructField("ItemKey", T.LongType()), T.StructField("Date", T.DateType())]
    + [T.StructField(c, T.IntegerType() if c in ("Month", "year", "day_of_week", "IsApril",
                                                  "IsFalling") else T.DoubleType())
       for c in SPARSE_COLUMNS])


def write_csv_exports(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the single-model feature table as CSV with a header and read it back."""
    path = out or output_dir(spark, "write_csv_exports")
    write_csv(item_sparse_features(spark, folder), path)
    return read_csv(spark, path, SPARSE_FEATURE_SCHEMA)


# ---------------------------------------------------------------------------
# DuckDB statements of the same results.

_W = "PARTITION BY ItemKey ORDER BY Date"


def _frame(n: int, offset: int = 0) -> str:
    start = n - 1 + offset
    end = "CURRENT ROW" if offset == 0 else f"{offset} PRECEDING"
    return f"({_W} ROWS BETWEEN {start} PRECEDING AND {end})"


def _ratio(num: str, mean: str) -> str:
    return f"CASE WHEN {mean} + 0.00001 = 0 THEN NULL ELSE {num} / ({mean} + 0.00001) END"


_WEEKDAY = "(isodow(Date) - 1)"

_CALENDAR_SQL = f"""CAST(date_trunc('month', Date) AS DATE) AS YearMonth,
  CAST(month(Date) AS INTEGER) AS Month, CAST(year(Date) AS INTEGER) AS Year,
  CAST({_WEEKDAY} AS INTEGER) AS DayOfWeek, CAST(day(Date) AS INTEGER) AS DayOfMonth,
  CAST(quarter(Date) AS INTEGER) AS Quarter,
  sin(2 * pi() * month(Date) / 12) AS month_sin, cos(2 * pi() * month(Date) / 12) AS month_cos,
  sin(2 * pi() * {_WEEKDAY} / 7) AS day_sin, cos(2 * pi() * {_WEEKDAY} / 7) AS day_cos,
  sin(2 * pi() * quarter(Date) / 4) AS quarter_sin, cos(2 * pi() * quarter(Date) / 4) AS quarter_cos"""

_DAY_FLAGS_SQL = f"""CASE WHEN month(Date) = 4 THEN 1 ELSE 0 END AS is_april,
  CASE WHEN {_WEEKDAY} >= 5 THEN 1 ELSE 0 END AS is_weekend,
  CASE WHEN day(Date) <= 5 THEN 1 ELSE 0 END AS is_month_start,
  CASE WHEN day(Date) >= 25 THEN 1 ELSE 0 END AS is_month_end,
  CASE WHEN {_WEEKDAY} = 6 THEN 1 ELSE 0 END AS is_sunday"""

CALENDAR_FEATURES_SQL = (f"WITH{DENSE_CTE}\nSELECT ItemKey, Date, {_CALENDAR_SQL},\n"
                         f"  {_DAY_FLAGS_SQL}\nFROM dense")

LAG_FEATURES_SQL = (f"WITH{DENSE_CTE}\nSELECT ItemKey, Date, "
                    + ", ".join(f"lag(Quantity, {k}) OVER ({_W}) AS Lag_{k}" for k in DENSE_LAGS)
                    + " FROM dense")

DIFF_FEATURES_SQL = (f"WITH{DENSE_CTE}\nSELECT ItemKey, Date, "
                     + ", ".join(f"Quantity - lag(Quantity, {k}) OVER ({_W}) AS diff_{k}"
                                 for k in DENSE_DIFFS) + " FROM dense")

ROLLING_MEAN_SQL = (f"WITH{DENSE_CTE}\nSELECT ItemKey, Date, "
                    + ", ".join(f"avg(Quantity) OVER {_frame(n)} AS rolling_mean_{n}"
                                for n in DENSE_WINDOWS) + " FROM dense")

ROLLING_STD_SQL = (f"WITH{DENSE_CTE}\nSELECT ItemKey, Date, "
                   + ", ".join(f"stddev_samp(Quantity) OVER {_frame(n)} AS rolling_std_{n}"
                               for n in DENSE_WINDOWS) + " FROM dense")

ROLLING_MEDIAN_SQL = (f"WITH{DENSE_CTE}\nSELECT ItemKey, Date, "
                      + ", ".join(f"median(Quantity) OVER {_frame(n)} AS rolling_median_{n}"
                                  for n in DENSE_WINDOWS) + " FROM dense")


def _ffill(col: str) -> str:
    return (f"coalesce(last_value({col} IGNORE NULLS) OVER ({_W} ROWS BETWEEN UNBOUNDED "
            f"PRECEDING AND CURRENT ROW), first_value({col} IGNORE NULLS) OVER ({_W} ROWS "
            f"BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS {col}")


FILL_FORWARD_BACKWARD_SQL = (
    f"WITH{DENSE_CTE},\nlags AS (SELECT ItemKey, Date, "
    + ", ".join(f"lag(Quantity, {k}) OVER ({_W}) AS Lag_{k}" for k in DENSE_LAGS)
    + " FROM dense)\nSELECT ItemKey, Date, "
    + ", ".join(_ffill(f"Lag_{k}") for k in DENSE_LAGS) + " FROM lags")

LEVEL_RATIOS_SQL = (f"WITH{DENSE_CTE},\nm AS (SELECT ItemKey, Date, Quantity, "
                    + ", ".join(f"avg(Quantity) OVER {_frame(n)} AS m{n}"
                                for n in DENSE_RATIO_WINDOWS)
                    + " FROM dense)\nSELECT ItemKey, Date, "
                    + ", ".join(f"{_ratio('Quantity', f'm{n}')} AS quantity_vs_mean_{n}"
                                for n in DENSE_RATIO_WINDOWS) + " FROM m")

VOLATILITY_SQL = (f"WITH{DENSE_CTE},\nm AS (SELECT ItemKey, Date, "
                  + ", ".join(f"avg(Quantity) OVER {_frame(n)} AS m{n}, "
                              f"stddev_samp(Quantity) OVER {_frame(n)} AS s{n}"
                              for n in DENSE_RATIO_WINDOWS)
                  + " FROM dense)\nSELECT ItemKey, Date, "
                  + ", ".join(f"{_ratio(f's{n}', f'm{n}')} AS volatility_{n}"
                              for n in DENSE_RATIO_WINDOWS) + " FROM m")

SPARSE_FEATURES_CTE = f"""f AS (
  SELECT ItemKey, Date, Quantity,
    lag(Quantity, 1) OVER ({_W}) AS Lag1, lag(Quantity, 2) OVER ({_W}) AS Lag2,
    lag(Quantity, 3) OVER ({_W}) AS Lag3,
    CAST(month(Date) AS INTEGER) AS Month, CAST(year(Date) AS INTEGER) AS year,
    Quantity - lag(Quantity, 1) OVER ({_W}) AS diff1,
    Quantity - lag(Quantity, 3) OVER ({_W}) AS diff3,
    CASE WHEN count(*) OVER {_frame(3)} = 3 THEN avg(Quantity) OVER {_frame(3)} END
      AS rolling_mean_3,
    sin(2 * pi() * month(Date) / 12) AS month_sin, cos(2 * pi() * month(Date) / 12) AS month_cos,
    CAST({_WEEKDAY} AS INTEGER) AS day_of_week,
    sin(2 * pi() * {_WEEKDAY} / 7) AS day_sin, cos(2 * pi() * {_WEEKDAY} / 7) AS day_cos,
    CASE WHEN month(Date) = 4 THEN 1 ELSE 0 END AS IsApril,
    Quantity - lag(Quantity, 1) OVER ({_W}) AS residual_lag1,
    CASE WHEN count(*) OVER {_frame(3)} = 3 THEN stddev_samp(Quantity) OVER {_frame(3)} END
      AS rolling_std_3,
    CASE WHEN count(*) OVER {_frame(6)} = 6 THEN avg(Quantity) OVER {_frame(6)} END
      AS rolling_mean_6
  FROM hist
), g AS (
  SELECT ItemKey, Date, Quantity, Lag1, Lag2, Lag3, Month, year, diff1, diff3, rolling_mean_3,
    month_sin, month_cos, Lag1 - Lag2 AS Lag_Diff, day_of_week, day_sin, day_cos, IsApril,
    residual_lag1, rolling_std_3, rolling_mean_6, Quantity - rolling_mean_3 AS rolling_diff_3,
    IsApril * diff1 AS April_Drop, {_ratio('Lag1', 'rolling_mean_6')} AS Lag1_vs_Mean6,
    CASE WHEN diff1 < 0 THEN 1 ELSE 0 END AS IsFalling
  FROM f
), sparse AS (
  SELECT * FROM g WHERE {' AND '.join(f'{c} IS NOT NULL' for c in SPARSE_COLUMNS)}
)"""

SPARSE_FEATURE_TABLE_SQL = f"WITH{DAILY_CTE},\n{SPARSE_FEATURES_CTE}\nSELECT * FROM sparse"
WRITE_CSV_EXPORTS_SQL = SPARSE_FEATURE_TABLE_SQL

RESIDUAL_STD_SQL = (f"WITH{DAILY_CTE},\n{SPARSE_FEATURES_CTE}\n"
                    "SELECT ItemKey, stddev_samp(Quantity - rolling_mean_3) AS sigma "
                    "FROM sparse GROUP BY 1")

DEVIATION_FEATURES_SQL = f"""WITH{DAILY_CTE}
SELECT ItemKey, Date,
  lag(Quantity, 1) OVER ({_W}) - lag(Quantity, 2) OVER ({_W}) AS Lag_Diff,
  Quantity - lag(Quantity, 1) OVER ({_W}) AS residual_lag1,
  Quantity - CASE WHEN count(*) OVER {_frame(3)} = 3 THEN avg(Quantity) OVER {_frame(3)} END
    AS rolling_diff_3
FROM hist"""

DIRECTION_FLAGS_SQL = f"""WITH{DAILY_CTE},
d AS (SELECT ItemKey, Date, Quantity - lag(Quantity, 1) OVER ({_W}) AS diff1 FROM hist)
SELECT ItemKey, Date, diff1, CASE WHEN diff1 < 0 THEN 1 ELSE 0 END AS IsFalling,
  CASE WHEN month(Date) = 4 THEN 1 ELSE 0 END * diff1 AS April_Drop
FROM d"""


def _dense_sql(offset: int, fill: bool) -> str:
    """The ensemble feature table in DuckDB SQL, as CTE ``feat``."""
    cur = "Quantity" if offset == 0 else f"lag(Quantity, {offset}) OVER ({_W})"
    cols = [f"lag(Quantity, {k}) OVER ({_W}) AS Lag_{k}" for k in DENSE_LAGS]
    for n in DENSE_WINDOWS:
        cols += [f"avg(Quantity) OVER {_frame(n, offset)} AS rolling_mean_{n}",
                 f"stddev_samp(Quantity) OVER {_frame(n, offset)} AS rolling_std_{n}",
                 f"median(Quantity) OVER {_frame(n, offset)} AS rolling_median_{n}"]
    cols += [f"{cur} - lag(Quantity, {k + offset}) OVER ({_W}) AS diff_{k}" for k in DENSE_DIFFS]
    base = f"""b0 AS (
  SELECT ItemKey, Date, Quantity, {_CALENDAR_SQL},
    {', '.join(cols)}, {cur} AS cur_q, {_DAY_FLAGS_SQL},
    CASE WHEN EXISTS (SELECT 1 FROM public_holidays h
                      WHERE h.CountryCode = 'TH' AND h.HolidayDate = dense.Date) THEN 1 ELSE 0 END
      AS is_holiday
  FROM dense
), b AS (
  SELECT b0.*, p.s AS prev_month_sum, p.m AS prev_month_mean, p.sd AS prev_month_std,
    p.c AS prev_month_count
  FROM b0 JOIN prev p ON b0.ItemKey = p.ItemKey AND b0.YearMonth = p.YearMonth
), c AS (
  SELECT *, {', '.join(f"{_ratio('cur_q', f'rolling_mean_{n}')} AS quantity_vs_mean_{n}"
                       for n in DENSE_RATIO_WINDOWS)},
    {', '.join(f"{_ratio(f'rolling_std_{n}', f'rolling_mean_{n}')} AS volatility_{n}"
               for n in DENSE_RATIO_WINDOWS)}
  FROM b
)"""
    ordered = ["ItemKey", "Date", "Quantity", "YearMonth", "Month", "Year", "DayOfWeek",
               "DayOfMonth", "Quarter", "month_sin", "month_cos", "day_sin", "day_cos",
               "quarter_sin", "quarter_cos", *[f"Lag_{k}" for k in DENSE_LAGS],
               *[f"rolling_{s}_{n}" for n in DENSE_WINDOWS for s in ("mean", "std", "median")],
               *[f"diff_{k}" for k in DENSE_DIFFS],
               *[f"quantity_vs_mean_{n}" for n in DENSE_RATIO_WINDOWS],
               *[f"volatility_{n}" for n in DENSE_RATIO_WINDOWS],
               "prev_month_sum", "prev_month_mean", "prev_month_std", "prev_month_count",
               "is_april", "is_weekend", "is_month_start", "is_month_end", "is_sunday",
               "is_holiday"]
    nullable = ("Lag_", "rolling_std_", "diff_", "quantity_vs_mean_", "volatility_",
                "prev_month_")
    sel = [(_ffill(c) if fill and c.startswith(nullable) else c) for c in ordered]
    return f"WITH{PREV_MONTH_CTE},\n{base},\nfeat AS (SELECT {', '.join(sel)} FROM c)"


DENSE_FEATURE_TABLE_SQL = _dense_sql(0, True) + "\nSELECT * FROM feat"

SELECT_FEATURES_SQL = (_dense_sql(0, True) + "\nSELECT ItemKey, Date, Quantity, "
                       + ", ".join(ENSEMBLE_FEATURES) + " FROM feat")

DROP_INCOMPLETE_SQL = (_dense_sql(0, True) + "\nSELECT ItemKey, Date FROM feat WHERE "
                       + " AND ".join(f"{c} IS NOT NULL" for c in
                                      ["Quantity", *[f"Lag_{k}" for k in DENSE_LAGS],
                                       *[f"rolling_std_{n}" for n in DENSE_WINDOWS],
                                       *[f"diff_{k}" for k in DENSE_DIFFS],
                                       *[f"quantity_vs_mean_{n}" for n in DENSE_RATIO_WINDOWS],
                                       *[f"volatility_{n}" for n in DENSE_RATIO_WINDOWS],
                                       "prev_month_sum", "prev_month_mean", "prev_month_std",
                                       "prev_month_count"]))

DENSE_FEATURES_KNOWN_BEFORE_DAY_SQL = (_dense_sql(1, False) + "\nSELECT ItemKey, Date, Quantity, "
                                       + ", ".join(ENSEMBLE_FEATURES) + " FROM feat")
