"""Recursive forecasting jobs that need no fitted model: next-day inputs from
each item's latest values, and a 92-day recursion with a fixed 7-day-mean
scorer that checks the recursion itself.

Each ``*_SQL`` constant states the job's result in DuckDB SQL over the same
tables; the tests compare the Spark job with it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dayfold.operators.features import ENSEMBLE_FEATURES
from dayfold.operators.forecast import (
    history_state,
    mean_of_last,
    next_features_dense,
    next_features_sparse,
    roll_scorer,
)
from dayfold.operators.series import (
    HORIZON_END,
    HORIZON_START,
    DateLike,
    as_date,
    holiday_dates,
    monthly_stats,
)
from dayfold.plans.common import item_dense, item_history
from dayfold.plans.demand import DAILY_CTE, DENSE_CTE
from dayfold.sources.tables import Tables

HORIZON = (as_date(HORIZON_END) - as_date(HORIZON_START)).days + 1

# The single model's forecast-day inputs in report order.
NEXT_SPARSE_COLUMNS = ("Lag1", "Lag2", "Lag3", "diff1", "diff3", "rolling_mean_3",
                       "rolling_std_3", "rolling_mean_6", "rolling_diff_3", "residual_lag1",
                       "Lag1_vs_Mean6", "IsFalling", "day_sin", "day_cos")


def horizon_holidays(holidays: DataFrame, country: str = "TH", start: DateLike = HORIZON_START,
                     end: DateLike = HORIZON_END) -> set[dt.date]:
    """The holiday dates of ``country`` inside the horizon (at most one per day)."""
    rows = (holiday_dates(holidays, country)
            .filter(F.col("_holiday").between(F.lit(as_date(start)), F.lit(as_date(end))))
            .collect())
    return {r["_holiday"] for r in rows}


def with_previous_months(state: DataFrame, dense: DataFrame, keys: Sequence[str],
                         start: DateLike = HORIZON_START, end: DateLike = HORIZON_END,
                         out: str = "prev_stats") -> DataFrame:
    """Add a map from month to (sum, mean, std) of the months the horizon looks up.

    Only the months just before each horizon month take part, so the map
    holds at most one entry per horizon month.
    """
    keys = list(keys)
    months, m = [], dt.date(as_date(start).year, as_date(start).month, 1)
    while m <= as_date(end):
        prev = (m - dt.timedelta(days=1)).replace(day=1)
        months.append(prev)
        m = (m + dt.timedelta(days=32)).replace(day=1)
    stats = monthly_stats(dense, keys).filter(F.col("YearMonth").isin(months))
    entries = stats.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct(
        "YearMonth", F.struct("sum", "mean", "std")))).alias(out))
    return state.join(entries, keys, "left")


def previous_month_inputs(stats_col: Column,
                          day: dt.date | Column) -> tuple[Column, Column, Column]:
    """(sum, mean, std) of the calendar month before ``day`` (a date or a
    date column); 0 when absent."""
    if isinstance(day, Column):
        key = F.add_months(F.trunc(day, "month"), -1)
    else:
        key = F.lit((day.replace(day=1) - dt.timedelta(days=1)).replace(day=1))
    present = F.coalesce(F.map_contains_key(stats_col, key), F.lit(False))
    entry = F.element_at(stats_col, key)
    return tuple(F.when(present, entry[f]).otherwise(F.lit(0.0)) for f in ("sum", "mean", "std"))


def next_features_sparse_job(spark: SparkSession, folder: str,
                             day: DateLike = HORIZON_START) -> DataFrame:
    """Single-model inputs for the first forecast day from each item's latest values."""
    state = history_state(item_history(spark, folder), ["ItemKey"], keep=6)
    state = state.filter(F.size("hist") >= 4)
    feats = next_features_sparse(F.col("hist"), as_date(day))
    return state.select("ItemKey", F.lit(as_date(day)).alias("Date"),
                        *[feats[c].alias(c) for c in NEXT_SPARSE_COLUMNS])


def next_features_dense_job(spark: SparkSession, folder: str, day: DateLike = HORIZON_START,
                            state_rows: int = 60) -> DataFrame:
    """Ensemble inputs for the first forecast day from each item's latest 60 days."""
    dense = item_dense(spark, folder)
    holidays = Tables(spark, folder).public_holidays()
    day = as_date(day)
    state = with_previous_months(history_state(dense, ["ItemKey"], keep=state_rows), dense,
                                 ["ItemKey"], day, day)
    ps, pm, psd = previous_month_inputs(F.col("prev_stats"), day)
    feats = next_features_dense(F.col("hist"), day, day in horizon_holidays(holidays, "TH", day, day),
                                ps, pm, psd)
    return state.select("ItemKey", F.lit(day).alias("Date"),
                        *[feats[c].alias(c) for c in ENSEMBLE_FEATURES])


def recursive_forecast_fixed_scorer(spark: SparkSession, folder: str, window: int = 7,
                                    start: DateLike = HORIZON_START,
                                    horizon: int = HORIZON) -> DataFrame:
    """92-day recursion per item where each day's forecast is the mean of the
    7 newest values (history, then earlier forecasts), floored at 0."""
    state = history_state(item_dense(spark, folder), ["ItemKey"], keep=window)
    values = roll_scorer(F.col("hist"), horizon, lambda hist: mean_of_last(hist, window))
    days = state.select("ItemKey", F.posexplode(values).alias("_day", "y"))
    return days.select("ItemKey", F.date_add(F.lit(as_date(start)), F.col("_day")).alias("Date"), "y")


# ---------------------------------------------------------------------------
# DuckDB statements of the same results.

NEXT_FEATURES_SPARSE_SQL = f"""WITH{DAILY_CTE},
st AS (SELECT ItemKey, list(Quantity ORDER BY Date) AS h FROM hist GROUP BY 1
       HAVING count(*) >= 4)
SELECT ItemKey, DATE '2025-06-01' AS Date, h[-1] AS Lag1, h[-2] AS Lag2, h[-3] AS Lag3,
  h[-1] - h[-2] AS diff1, h[-1] - h[-4] AS diff3, list_avg(h[-3:]) AS rolling_mean_3,
  list_stddev_samp(h[-3:]) AS rolling_std_3, list_avg(h[-6:]) AS rolling_mean_6,
  h[-1] - list_avg(h[-3:]) AS rolling_diff_3, h[-1] - list_avg(h[-3:]) AS residual_lag1,
  CASE WHEN list_avg(h[-6:]) + 0.00001 = 0 THEN NULL
       ELSE h[-1] / (list_avg(h[-6:]) + 0.00001) END AS Lag1_vs_Mean6,
  CASE WHEN h[-1] - h[-2] < 0 THEN 1 ELSE 0 END AS IsFalling,
  sin(2 * pi() * (isodow(DATE '2025-06-01') - 1) / 7) AS day_sin,
  cos(2 * pi() * (isodow(DATE '2025-06-01') - 1) / 7) AS day_cos
FROM st"""

NEXT_FEATURES_DENSE_SQL = f"""WITH{DENSE_CTE},
st AS (
  SELECT ItemKey, list(Quantity ORDER BY Date) AS h, count(*) AS k FROM (
    SELECT ItemKey, Date, Quantity FROM dense
    QUALIFY row_number() OVER (PARTITION BY ItemKey ORDER BY Date DESC) <= 60)
  GROUP BY 1
), ms AS (
  SELECT ItemKey, sum(Quantity) AS s, avg(Quantity) AS m, stddev_samp(Quantity) AS sd FROM dense
  WHERE date_trunc('month', Date) = DATE '2025-05-01' GROUP BY 1
), f AS (
  SELECT st.ItemKey, h, k,
    list_avg(h[-3:]) AS rm3, list_avg(h[-7:]) AS rm7, list_avg(h[-14:]) AS rm14,
    list_avg(h[-30:]) AS rm30,
    coalesce(list_stddev_pop(h[-3:]), 0) AS rs3, coalesce(list_stddev_pop(h[-7:]), 0) AS rs7,
    coalesce(list_stddev_pop(h[-14:]), 0) AS rs14, coalesce(list_stddev_pop(h[-30:]), 0) AS rs30,
    CASE WHEN ms.ItemKey IS NULL THEN 0.0 ELSE ms.s END AS ps,
    CASE WHEN ms.ItemKey IS NULL THEN 0.0 ELSE ms.m END AS pm,
    CASE WHEN ms.ItemKey IS NULL THEN 0.0 ELSE ms.sd END AS psd
  FROM st LEFT JOIN ms ON st.ItemKey = ms.ItemKey
)
SELECT ItemKey, DATE '2025-06-01' AS Date,
  CASE WHEN rm30 + 0.00001 = 0 THEN NULL ELSE h[-1] / (rm30 + 0.00001) END AS quantity_vs_mean_30,
  CASE WHEN rm7 + 0.00001 = 0 THEN NULL ELSE h[-1] / (rm7 + 0.00001) END AS quantity_vs_mean_7,
  rm30 AS rolling_mean_30, rm7 AS rolling_mean_7, rs3 AS rolling_std_3, rm3 AS rolling_mean_3,
  rm14 AS rolling_mean_14, CASE WHEN k >= 2 THEN h[-1] - h[-2] ELSE 0.0 END AS diff_1,
  rs7 AS rolling_std_7, CASE WHEN k >= 8 THEN h[-1] - h[-8] ELSE 0.0 END AS diff_7,
  CASE WHEN k >= 2 THEN h[-2] ELSE 0.0 END AS Lag_2, 1 AS DayOfMonth, rs14 AS rolling_std_14,
  h[-1] AS Lag_1, rs30 AS rolling_std_30, pm AS prev_month_mean,
  CASE WHEN k >= 7 THEN h[-7] ELSE h[-1] END AS Lag_7,
  CASE WHEN k >= 14 THEN h[-14] ELSE h[-1] END AS Lag_14, ps AS prev_month_sum,
  psd AS prev_month_std, CASE WHEN isodow(DATE '2025-06-01') = 7 THEN 1 ELSE 0 END AS is_sunday,
  CASE WHEN EXISTS (SELECT 1 FROM public_holidays WHERE CountryCode = 'TH'
                    AND HolidayDate = DATE '2025-06-01') THEN 1 ELSE 0 END AS is_holiday
FROM f"""

RECURSIVE_FORECAST_FIXED_SCORER_SQL = f"""WITH RECURSIVE{DENSE_CTE},
st AS (
  SELECT ItemKey, list(Quantity ORDER BY Date) AS h FROM (
    SELECT ItemKey, Date, Quantity FROM dense
    QUALIFY row_number() OVER (PARTITION BY ItemKey ORDER BY Date DESC) <= 60)
  GROUP BY 1
), rec(ItemKey, step, h, y) AS (
  SELECT ItemKey, 0, h, CAST(NULL AS DOUBLE) FROM st
  UNION ALL
  SELECT ItemKey, step + 1, list_append(h, greatest(0.0, list_avg(h[-7:]))),
         greatest(0.0, list_avg(h[-7:]))
  FROM rec WHERE step < 92
)
SELECT ItemKey, CAST(DATE '2025-06-01' + (step - 1) AS DATE) AS Date, y FROM rec WHERE step >= 1"""
