"""Time-series features along each series, as window expressions.

Frames count rows, not days. ``offset`` selects what a feature may see:
``0`` includes the day being described (so a model trained on it sees its
own target through differences and means), ``1`` uses only earlier days.
All features of one series share one window partitioning, so Spark sorts
each series once and evaluates them in a single pass.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from dayfold.functions.columns import cyclical, flag, month_start, ratio_to_mean
from dayfold.operators.series import holiday_flag, previous_month_features, spread_by_series

# Lags, differences and window lengths of the gap-filled (ensemble) table.
DENSE_LAGS = (1, 2, 3, 7, 14, 30)
DENSE_WINDOWS = (3, 7, 14, 30)
DENSE_DIFFS = (1, 7, 30)
DENSE_RATIO_WINDOWS = (7, 30)

# The ensemble's 22 model inputs, in the order the models see them.
ENSEMBLE_FEATURES = (
    "quantity_vs_mean_30", "quantity_vs_mean_7", "rolling_mean_30", "rolling_mean_7",
    "rolling_std_3", "rolling_mean_3", "rolling_mean_14", "diff_1",
    "rolling_std_7", "diff_7", "Lag_2", "DayOfMonth", "rolling_std_14",
    "Lag_1", "rolling_std_30", "prev_month_mean", "Lag_7", "Lag_14",
    "prev_month_sum", "prev_month_std", "is_sunday", "is_holiday",
)

# What a day's inputs take from the earlier days of its series.
EARLIER_COLUMNS = ("Lag_1", "Lag_2", "Lag_7", "Lag_14", "diff_7",
                   *[f"rolling_{s}_{n}" for n in DENSE_WINDOWS for s in ("mean", "std")],
                   "prev_month_sum", "prev_month_mean", "prev_month_std")

# The single boosted model's 14 inputs on observed selling days.
SPARSE_FEATURES = (
    "rolling_diff_3", "diff3", "rolling_mean_3", "residual_lag1", "diff1", "rolling_mean_6",
    "rolling_std_3", "Lag1_vs_Mean6", "day_cos", "IsFalling", "Lag1", "Lag2", "Lag3", "day_sin",
)

SPARSE_COLUMNS = (
    "Quantity", "Lag1", "Lag2", "Lag3", "Month", "year", "diff1", "diff3", "rolling_mean_3",
    "month_sin", "month_cos", "Lag_Diff", "day_of_week", "day_sin", "day_cos", "IsApril",
    "residual_lag1", "rolling_std_3", "rolling_mean_6", "rolling_diff_3", "April_Drop",
    "Lag1_vs_Mean6", "IsFalling",
)

CALENDAR_COLUMNS = (
    "YearMonth", "Month", "Year", "DayOfWeek", "DayOfMonth", "Quarter",
    "month_sin", "month_cos", "day_sin", "day_cos", "quarter_sin", "quarter_cos",
)
DAY_FLAG_COLUMNS = ("is_april", "is_weekend", "is_month_start", "is_month_end", "is_sunday")


def series_window(keys: Sequence[str], date_col: str = "Date") -> Window:
    return Window.partitionBy(*keys).orderBy(date_col)


def trailing(keys: Sequence[str], n: int, offset: int = 0, date_col: str = "Date") -> Window:
    """Frame of ``n`` rows ending ``offset`` rows before the current one."""
    return series_window(keys, date_col).rowsBetween(-(n - 1) - offset, -offset)


def current_value(y: Column, keys: Sequence[str], offset: int, date_col: str = "Date") -> Column:
    """The newest value a feature may use: ``y`` itself, or ``offset`` rows back."""
    return y if offset == 0 else F.lag(y, offset).over(series_window(keys, date_col))


def lag_exprs(keys, lags, y="Quantity", prefix="Lag_", date_col="Date") -> list[Column]:
    w = series_window(keys, date_col)
    return [F.lag(y, k).over(w).alias(f"{prefix}{k}") for k in lags]


def diff_exprs(keys, periods, offset=0, y="Quantity", prefix="diff_", date_col="Date"):
    w = series_window(keys, date_col)
    cur = current_value(F.col(y), keys, offset, date_col)
    return [(cur - F.lag(y, k + offset).over(w)).alias(f"{prefix}{k}") for k in periods]


def rolling_mean_expr(keys, n, offset=0, min_periods=1, y="Quantity", date_col="Date"):
    frame = trailing(keys, n, offset, date_col)
    mean = F.avg(y).over(frame)
    if min_periods <= 1:
        return mean
    return F.when(F.count(F.lit(1)).over(frame) >= min_periods, mean)


def rolling_std_expr(keys, n, offset=0, min_periods=1, ddof=1, y="Quantity", date_col="Date"):
    frame = trailing(keys, n, offset, date_col)
    std = (F.stddev_samp(y) if ddof == 1 else F.stddev_pop(y)).over(frame)
    if min_periods <= 1:
        return std
    return F.when(F.count(F.lit(1)).over(frame) >= min_periods, std)


def rolling_median_expr(keys, n, offset=0, y="Quantity", date_col="Date"):
    """Exact median (mean of the two middle values for an even count)."""
    return F.percentile(F.col(y), F.lit(0.5)).over(trailing(keys, n, offset, date_col))


def lag_features(df: DataFrame, keys=("ItemKey",), lags=DENSE_LAGS, y="Quantity",
                 prefix="Lag_") -> DataFrame:
    return df.select("*", *lag_exprs(list(keys), lags, y, prefix))


def diff_features(df: DataFrame, keys=("ItemKey",), periods=DENSE_DIFFS, offset=0,
                  y="Quantity", prefix="diff_") -> DataFrame:
    return df.select("*", *diff_exprs(list(keys), periods, offset, y, prefix))


def rolling_mean(df: DataFrame, keys=("ItemKey",), windows=DENSE_WINDOWS, offset=0,
                 min_periods=1, y="Quantity") -> DataFrame:
    keys = list(keys)
    return df.select("*", *[rolling_mean_expr(keys, n, offset, min_periods, y)
                            .alias(f"rolling_mean_{n}") for n in windows])


def rolling_std(df: DataFrame, keys=("ItemKey",), windows=DENSE_WINDOWS, offset=0,
                min_periods=1, ddof=1, y="Quantity") -> DataFrame:
    keys = list(keys)
    return df.select("*", *[rolling_std_expr(keys, n, offset, min_periods, ddof, y)
                            .alias(f"rolling_std_{n}") for n in windows])


def rolling_median(df: DataFrame, keys=("ItemKey",), windows=DENSE_WINDOWS, offset=0,
                   y="Quantity") -> DataFrame:
    keys = list(keys)
    return df.select("*", *[rolling_median_expr(keys, n, offset, y)
                            .alias(f"rolling_median_{n}") for n in windows])


def fill_forward_backward(df: DataFrame, cols: Sequence[str], keys=("ItemKey",),
                          date_col: str = "Date") -> DataFrame:
    """Fill nulls from the latest earlier value, else the earliest later one.

    The forward fill is a running frame; the backward fill of leading nulls
    is the first non-null value of the whole series (nothing earlier exists
    for them), computed once per series rather than once per row.
    """
    keys = list(keys)
    running = series_window(keys, date_col).rowsBetween(Window.unboundedPreceding,
                                                        Window.currentRow)
    whole = series_window(keys, date_col).rowsBetween(Window.unboundedPreceding,
                                                      Window.unboundedFollowing)
    wanted = set(cols)
    out = [F.coalesce(F.last(c, True).over(running), F.first(c, True).over(whole)).alias(c)
           if c in wanted else F.col(c) for c in df.columns]
    return df.select(*out)


def calendar_exprs(date_col: str = "Date") -> list[Column]:
    d = F.col(date_col)
    month, dow, quarter = F.month(d), F.weekday(d), F.quarter(d)
    msin, mcos = cyclical(month, 12)
    dsin, dcos = cyclical(dow, 7)
    qsin, qcos = cyclical(quarter, 4)
    return [month_start(d).alias("YearMonth"), month.alias("Month"), F.year(d).alias("Year"),
            dow.alias("DayOfWeek"), F.dayofmonth(d).alias("DayOfMonth"),
            quarter.alias("Quarter"), msin.alias("month_sin"), mcos.alias("month_cos"),
            dsin.alias("day_sin"), dcos.alias("day_cos"), qsin.alias("quarter_sin"),
            qcos.alias("quarter_cos")]


def day_flag_exprs(date_col: str = "Date") -> list[Column]:
    d = F.col(date_col)
    dow, dom = F.weekday(d), F.dayofmonth(d)
    return [flag(F.month(d) == 4).alias("is_april"), flag(dow >= 5).alias("is_weekend"),
            flag(dom <= 5).alias("is_month_start"), flag(dom >= 25).alias("is_month_end"),
            flag(dow == 6).alias("is_sunday")]


def calendar_features(df: DataFrame, date_col: str = "Date") -> DataFrame:
    """Calendar parts, cyclical encodings (Monday is weekday 0) and day flags."""
    return df.select("*", *calendar_exprs(date_col), *day_flag_exprs(date_col))


def level_ratios(df: DataFrame, windows=DENSE_RATIO_WINDOWS, y="Quantity") -> DataFrame:
    """``y / (rolling_mean_n + 1e-5)``; needs the ``rolling_mean_n`` columns."""
    return df.select("*", *[ratio_to_mean(F.col(y), F.col(f"rolling_mean_{n}"))
                            .alias(f"quantity_vs_mean_{n}") for n in windows])


def volatility(df: DataFrame, windows=DENSE_RATIO_WINDOWS) -> DataFrame:
    """Coefficient of variation ``rolling_std_n / (rolling_mean_n + 1e-5)``."""
    return df.select("*", *[ratio_to_mean(F.col(f"rolling_std_{n}"), F.col(f"rolling_mean_{n}"))
                            .alias(f"volatility_{n}") for n in windows])


def sparse_features(history: DataFrame, keys=("ItemKey",), offset: int = 0,
                    drop_incomplete: bool = True, y: str = "Quantity") -> DataFrame:
    """The single model's feature table on observed selling days.

    Means and the std use full windows only (3 and 6 rows). With
    ``drop_incomplete`` the warm-up rows holding a null are removed.
    """
    keys = list(keys)
    history = spread_by_series(history, keys)
    w = series_window(keys)
    yc = F.col(y)
    cur = current_value(yc, keys, offset)
    lag = {k: F.lag(y, k).over(w) for k in (1, 2, 3)}
    rm3 = rolling_mean_expr(keys, 3, offset, min_periods=3, y=y)
    rm6 = rolling_mean_expr(keys, 6, offset, min_periods=6, y=y)
    rs3 = rolling_std_expr(keys, 3, offset, min_periods=3, y=y)
    d = F.col("Date")
    month, dow = F.month(d), F.weekday(d)
    msin, mcos = cyclical(month, 12)
    dsin, dcos = cyclical(dow, 7)
    base = history.select(
        *keys, "Date", yc.alias(y),
        lag[1].alias("Lag1"), lag[2].alias("Lag2"), lag[3].alias("Lag3"),
        month.alias("Month"), F.year(d).alias("year"),
        (cur - F.lag(y, 1 + offset).over(w)).alias("diff1"),
        (cur - F.lag(y, 3 + offset).over(w)).alias("diff3"),
        rm3.alias("rolling_mean_3"), msin.alias("month_sin"), mcos.alias("month_cos"),
        dow.alias("day_of_week"), dsin.alias("day_sin"), dcos.alias("day_cos"),
        flag(month == 4).alias("IsApril"),
        (cur - F.lag(y, 1 + offset).over(w)).alias("residual_lag1"),
        rs3.alias("rolling_std_3"), rm6.alias("rolling_mean_6"),
        cur.alias("_cur"),
    )
    out = base.select(
        *keys, "Date", y, "Lag1", "Lag2", "Lag3", "Month", "year", "diff1", "diff3",
        "rolling_mean_3", "month_sin", "month_cos",
        (F.col("Lag1") - F.col("Lag2")).alias("Lag_Diff"),
        "day_of_week", "day_sin", "day_cos", "IsApril", "residual_lag1", "rolling_std_3",
        "rolling_mean_6", (F.col("_cur") - F.col("rolling_mean_3")).alias("rolling_diff_3"),
        (F.col("IsApril") * F.col("diff1")).alias("April_Drop"),
        ratio_to_mean(F.col("Lag1"), F.col("rolling_mean_6")).alias("Lag1_vs_Mean6"),
        flag(F.col("diff1") < 0).alias("IsFalling"),
    )
    return out.na.drop() if drop_incomplete else out


def deviation_features(history: DataFrame, keys=("ItemKey",), y="Quantity") -> DataFrame:
    """Lag_Diff, residual_lag1 and rolling_diff_3 on observed selling days."""
    keys = list(keys)
    w = series_window(keys)
    lag1, lag2 = F.lag(y, 1).over(w), F.lag(y, 2).over(w)
    rm3 = rolling_mean_expr(keys, 3, 0, min_periods=3, y=y)
    return history.select(*keys, "Date", (lag1 - lag2).alias("Lag_Diff"),
                          (F.col(y) - lag1).alias("residual_lag1"),
                          (F.col(y) - rm3).alias("rolling_diff_3"))


def direction_flags(history: DataFrame, keys=("ItemKey",), y="Quantity") -> DataFrame:
    """diff1, the falling flag and the April-only change on selling days."""
    keys = list(keys)
    diff1 = F.col(y) - F.lag(y, 1).over(series_window(keys))
    base = history.select(*keys, "Date", diff1.alias("diff1"))
    return base.select(*keys, "Date", "diff1", flag(F.col("diff1") < 0).alias("IsFalling"),
                       (flag(F.month("Date") == 4) * F.col("diff1")).alias("April_Drop"))


def dense_features(dense: DataFrame, holidays: DataFrame, keys=("ItemKey",),
                   offset: int = 0, fill: bool = True, country: str = "TH",
                   y: str = "Quantity") -> DataFrame:
    """The ensemble's feature table on a gap-filled daily calendar.

    With ``offset=0`` every window includes the current day, and ``fill``
    then carries values forward (else backward) to fill the warm-up nulls.
    With ``offset=1`` each feature uses earlier days only.
    """
    keys = list(keys)
    yc = F.col(y)
    cur = current_value(yc, keys, offset)
    with_prev = previous_month_features(dense.select(*keys, "Date", y), keys, y)
    window_cols = [*lag_exprs(keys, DENSE_LAGS, y)]
    for n in DENSE_WINDOWS:
        window_cols += [rolling_mean_expr(keys, n, offset, 1, y).alias(f"rolling_mean_{n}"),
                        rolling_std_expr(keys, n, offset, 1, 1, y).alias(f"rolling_std_{n}"),
                        rolling_median_expr(keys, n, offset, y).alias(f"rolling_median_{n}")]
    window_cols += diff_exprs(keys, DENSE_DIFFS, offset, y)
    base = with_prev.select("*", *calendar_exprs(), *window_cols, cur.alias("_cur"))
    base = base.select(
        "*",
        *[ratio_to_mean(F.col("_cur"), F.col(f"rolling_mean_{n}")).alias(f"quantity_vs_mean_{n}")
          for n in DENSE_RATIO_WINDOWS],
        *[ratio_to_mean(F.col(f"rolling_std_{n}"), F.col(f"rolling_mean_{n}"))
          .alias(f"volatility_{n}") for n in DENSE_RATIO_WINDOWS],
        *day_flag_exprs())
    base = holiday_flag(base, holidays, country)
    ordered = [*keys, "Date", y, *CALENDAR_COLUMNS,
               *[f"Lag_{k}" for k in DENSE_LAGS],
               *[f"rolling_{s}_{n}" for n in DENSE_WINDOWS for s in ("mean", "std", "median")],
               *[f"diff_{k}" for k in DENSE_DIFFS],
               *[f"quantity_vs_mean_{n}" for n in DENSE_RATIO_WINDOWS],
               *[f"volatility_{n}" for n in DENSE_RATIO_WINDOWS],
               "prev_month_sum", "prev_month_mean", "prev_month_std", "prev_month_count",
               *DAY_FLAG_COLUMNS, "is_holiday"]
    out = base.select(*ordered)
    if fill:
        nullable = [c for c in ordered if c.startswith(("Lag_", "rolling_std_", "diff_",
                                                        "quantity_vs_mean_", "volatility_",
                                                        "prev_month_"))]
        out = fill_forward_backward(out, nullable, keys)
    return out


def require_columns(df: DataFrame, names: Sequence[str]) -> None:
    """Raise ``ValueError`` naming every column of ``names`` missing from ``df``."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"missing model input columns: {', '.join(missing)}")


def select_features(df: DataFrame, names: Sequence[str] = ENSEMBLE_FEATURES,
                    keys=("ItemKey",), y: str = "Quantity") -> DataFrame:
    """Project keys, date, target and the model inputs; fail on missing inputs."""
    require_columns(df, names)
    return df.select(*keys, "Date", y, *names)


def _earlier_days(keep: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function that adds ``EARLIER_COLUMNS`` to batches of rows in order of series and day.

    A batch holds ``keep`` columns that only pass through, the date, the value and the
    row's position in its series. Of the rows before a batch, those are remembered
    that its series may still look back to: two months and the longest window.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        y, month, position = np.empty(0), np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            if not len(batch):
                continue
            day, value, number = (c.to_numpy(zero_copy_only=False) for c in batch.columns[keep:])
            before = len(y)
            y = np.append(y, value.astype(float))
            month = np.append(month, day.astype("datetime64[M]").astype(np.int64))
            position = np.append(position, number)
            with np.errstate(invalid="ignore", divide="ignore"):
                found = [c[before:] for c in (*_trailing_values(y, position), *_previous_month(y, month, position))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], *(pa.array(c, pa.float64(), from_pandas=True) for c in found)],
                [*batch.schema.names[:-1], *EARLIER_COLUMNS])
            starts = _month_starts(month, position)
            last = slice(max(min(starts[-2:][0], len(y) - max(DENSE_WINDOWS)), 0), None)
            y, month, position = y[last], month[last], position[last]

    return add


def _sum_mean_std(steps: Iterable[tuple[np.ndarray, np.ndarray]]) -> list[np.ndarray]:
    """Sum, mean and sample std over ``steps``, each a value and whether it counts; NaN where too few do.

    Oldest first and by the formulas of the SQL functions, so that both round alike.
    """
    total = n = mean = squares = 0.0
    for value, known in steps:
        n = n + known
        apart = np.where(known, value - mean, 0.0)
        part = apart / np.maximum(n, 1)
        total, mean, squares = total + np.where(known, value, 0.0), mean + part, squares + apart * (apart - part)
    return [total, total / n, np.where(n > 1, np.sqrt(squares / (n - 1)), np.nan)]


def _trailing_values(y: np.ndarray, position: np.ndarray) -> list[np.ndarray]:
    """Lags, the change over 7 days, and mean and sample std of the trailing windows, NaN where missing."""
    known = {k: position > k for k in range(1, max(DENSE_WINDOWS) + 1)}
    back = {k: np.where(known[k], np.append(np.zeros(min(k, len(y))), y[:-k]), np.nan) for k in known}
    out = [back[1], back[2], back[7], back[14], back[1] - back[8]]
    for window in DENSE_WINDOWS:
        out += _sum_mean_std((back[k], known[k]) for k in range(window, 0, -1))[1:]
    return out


def _month_starts(month: np.ndarray, position: np.ndarray) -> np.ndarray:
    """Where a series or one of its months begins."""
    return np.flatnonzero(np.append(True, (month[1:] != month[:-1]) | (position[1:] == 1)))


def _previous_month(y: np.ndarray, month: np.ndarray, position: np.ndarray) -> list[np.ndarray]:
    """Sum, mean and sample std of the series' latest earlier month, NaN in its first."""
    starts = _month_starts(month, position)
    count = np.diff(np.append(starts, len(y)))
    found = _sum_mean_std((y[np.minimum(starts + day, len(y) - 1)], count > day) for day in range(count.max()))
    return [np.repeat(np.where(position[starts] > 1, np.roll(c, 1), np.nan), count) for c in found]


def known_before_day_features(dense: DataFrame, holidays: DataFrame, keys=("ItemKey",),
                              country: str = "TH", y: str = "Quantity", keep: Sequence[str] = ()) -> DataFrame:
    """Leakage-free ensemble inputs: every feature of a day uses earlier days only.

    The values equal those of :func:`dense_features` with ``offset=1``. A window
    brings each series into order, and one pass over its days computes them all.
    Columns named by ``keep`` are passed on.
    """
    keys = list(keys)
    kept = [*keys, *keep]
    ordered = dense.select(*kept, "Date", F.col(y).cast("double").alias(y),
                           F.row_number().over(series_window(keys)).cast("long").alias("_position"))
    schema = StructType([*ordered.schema.fields[:-1], *(StructField(c, DoubleType()) for c in EARLIER_COLUMNS)])
    table = ordered.mapInArrow(_earlier_days(len(kept)), schema).select(
        "*", (F.col("Lag_1") - F.col("Lag_2")).alias("diff_1"), F.dayofmonth("Date").alias("DayOfMonth"),
        flag(F.weekday("Date") == 6).alias("is_sunday"),
        *[ratio_to_mean(F.col("Lag_1"), F.col(f"rolling_mean_{n}")).alias(f"quantity_vs_mean_{n}")
          for n in DENSE_RATIO_WINDOWS])
    return select_features(holiday_flag(table, holidays, country), ENSEMBLE_FEATURES, kept, y)
