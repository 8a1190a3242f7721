"""Forecast-day inputs and recursion over each series' latest values.

A forecast for day ``t + 1`` needs the forecast for day ``t``, so it cannot be
a window. Each series is one state row holding its latest values as an array
(oldest first), from which array functions derive the next day's inputs.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dayfold.functions.columns import cyclical, flag, ratio_to_mean


def history_state(df: DataFrame, keys: Sequence[str], keep: int, value: str = "Quantity",
                  date_col: str = "Date", out: str = "hist") -> DataFrame:
    """One row per series with its ``keep`` latest values, oldest first.

    Rows beyond the latest ``keep`` are cut by a window before grouping, so
    the array per series is bounded by ``keep`` whatever the history length.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy(F.col(date_col).desc())
    recent = df.withColumn("_pos", F.row_number().over(w)).filter(F.col("_pos") <= keep)
    grouped = recent.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct(F.col(date_col).alias("d"),
                                             F.col(value).alias("v")))).alias("_pairs"),
        F.max(date_col).alias("last_date"))
    return grouped.select(*keys, F.transform("_pairs", lambda p: p["v"]).alias(out), "last_date")


# --- array helpers -----------------------------------------------------------

def newest(hist: Column, j: int) -> Column:
    """The ``j``-th newest value (1 = latest), null when the array is shorter."""
    return F.try_element_at(hist, F.lit(-j))


def last_n(hist: Column, n: int) -> Column:
    """The latest ``n`` values, or all of them when there are fewer."""
    size = F.size(hist)
    return F.when(size > n, F.slice(hist, size - F.lit(n - 1), F.lit(n))).otherwise(hist)


def array_mean(a: Column) -> Column:
    return F.try_divide(F.aggregate(a, F.lit(0.0), lambda acc, x: acc + x), F.size(a))


def array_std(a: Column, ddof: int = 1) -> Column:
    """Standard deviation of an array's values; null when too few values."""
    mean = array_mean(a)
    ss = F.aggregate(a, F.lit(0.0), lambda acc, x: acc + (x - mean) * (x - mean))
    n = F.size(a)
    return F.when(n > ddof, F.sqrt(ss / (n - F.lit(ddof))))


def array_median(a: Column) -> Column:
    s = F.array_sort(a)
    n = F.size(s)
    mid_hi = F.try_element_at(s, F.floor(n / 2).cast("int") + 1)
    mid_lo = F.try_element_at(s, F.floor((n - 1) / 2).cast("int") + 1)
    return (mid_lo + mid_hi) / 2


def roll_scorer(hist: Column, horizon: int, scorer: Callable[[Column], Column]) -> Column:
    """The ``horizon`` values that ``scorer`` gives after ``hist``, each one history for the next."""
    grown = F.aggregate(F.sequence(F.lit(1), F.lit(horizon)), hist,
                        lambda values, _: F.concat(values, F.array(scorer(values))))
    return F.slice(grown, F.size(hist) + 1, horizon)


# --- next-day features ---------------------------------------------------------

def as_day(day: dt.date | Column) -> Column:
    return day if isinstance(day, Column) else F.lit(day)


def day_features(day: dt.date | Column) -> dict[str, Column]:
    """Calendar inputs of one forecast day (a date, or a column holding it)."""
    d = as_day(day)
    dow = F.weekday(d)
    dsin, dcos = cyclical(dow, 7)
    return {"DayOfMonth": F.dayofmonth(d), "is_sunday": flag(dow == 6),
            "day_sin": dsin, "day_cos": dcos}


def next_features_sparse(hist: Column, day: dt.date | Column) -> dict[str, Column]:
    """The single model's inputs for ``day`` from the latest observed values.

    These are forecast-time definitions: each uses values strictly before the
    day, so lags are one row older than in the training table, and
    ``residual_lag1`` becomes ``Lag1 - rolling_mean_3``.
    """
    v1, v2, v3, v4 = (newest(hist, j) for j in (1, 2, 3, 4))
    rm3 = array_mean(last_n(hist, 3))
    rs3 = array_std(last_n(hist, 3), ddof=1)
    rm6 = array_mean(last_n(hist, 6))
    diff1 = v1 - v2
    cal = day_features(day)
    return {"Lag1": v1, "Lag2": v2, "Lag3": v3, "diff1": diff1, "diff3": v1 - v4,
            "rolling_mean_3": rm3, "rolling_std_3": rs3, "rolling_mean_6": rm6,
            "rolling_diff_3": v1 - rm3, "residual_lag1": v1 - rm3,
            "Lag1_vs_Mean6": ratio_to_mean(v1, rm6), "IsFalling": flag(diff1 < 0),
            "day_sin": cal["day_sin"], "day_cos": cal["day_cos"]}


def next_features_dense(hist: Column, day: dt.date | Column, is_holiday: bool | Column,
                        prev_sum: Column, prev_mean: Column, prev_std: Column) -> dict[str, Column]:
    """The ensemble's inputs for ``day`` from the latest gap-filled values.

    Short histories follow the forecast-time rules: lags 1-2 and differences
    are 0 when missing, lags 7 and 14 fall back to the latest value, windows
    shrink to the values present, and spreads are population std (0 for one
    value).
    """
    size = F.size(hist)
    v1 = newest(hist, 1)

    def lag_or(j: int, fallback: Column) -> Column:
        return F.when(size >= j, newest(hist, j)).otherwise(fallback)

    out = {"Lag_1": lag_or(1, F.lit(0.0)), "Lag_2": lag_or(2, F.lit(0.0)),
           "Lag_7": lag_or(7, v1), "Lag_14": lag_or(14, v1)}
    for n in (3, 7, 14, 30):
        window = last_n(hist, n)
        out[f"rolling_mean_{n}"] = array_mean(window)
        out[f"rolling_std_{n}"] = F.coalesce(array_std(window, ddof=0), F.lit(0.0))
    out["diff_1"] = F.when(size >= 2, v1 - newest(hist, 2)).otherwise(F.lit(0.0))
    out["diff_7"] = F.when(size >= 8, v1 - newest(hist, 8)).otherwise(F.lit(0.0))
    out["quantity_vs_mean_7"] = ratio_to_mean(v1, out["rolling_mean_7"])
    out["quantity_vs_mean_30"] = ratio_to_mean(v1, out["rolling_mean_30"])
    cal = day_features(day)
    out["DayOfMonth"] = cal["DayOfMonth"]
    out["is_sunday"] = cal["is_sunday"]
    out["is_holiday"] = (is_holiday if isinstance(is_holiday, Column)
                         else F.lit(1 if is_holiday else 0))
    out["prev_month_sum"] = prev_sum
    out["prev_month_mean"] = prev_mean
    out["prev_month_std"] = prev_std
    return out


def mean_of_last(hist: Column, n: int = 7) -> Column:
    """A fixed scorer: the mean of the latest ``n`` values, floored at 0."""
    m = array_mean(last_n(hist, n))
    return F.when(m < 0, F.lit(0.0)).otherwise(m)
