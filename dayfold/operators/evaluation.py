"""Splits, target scaling, error metrics, blend weights and forecast adjustments.

Everything is per series: statistics are window or grouped aggregates over
the series keys, never collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dayfold.functions.columns import clip_at_zero, hashed_normal
from dayfold.operators.series import date_lit

# Calendar cut-offs of the date-based split: train up to and including
# TRAIN_END, validation up to and including VALIDATION_END, test after.
TRAIN_END = "2024-12-31"
VALIDATION_END = "2025-03-31"


def split_by_date(df: DataFrame, train_end=TRAIN_END, val_end=VALIDATION_END,
                  date_col: str = "Date", out: str = "split") -> DataFrame:
    d = F.col(date_col)
    return df.withColumn(out, F.when(d <= date_lit(train_end), F.lit("train"))
                         .when(d <= date_lit(val_end), F.lit("validation"))
                         .otherwise(F.lit("test")))


def split_by_fraction(df: DataFrame, keys: Sequence[str] = ("ItemKey",), fraction: float = 0.95,
                      date_col: str = "Date", out: str = "split") -> DataFrame:
    """Each series' earliest ``floor(fraction * n)`` rows are train, the rest test."""
    keys = list(keys)
    rn = F.row_number().over(Window.partitionBy(*keys).orderBy(date_col))
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    cut = F.floor(n * F.lit(fraction))
    return df.withColumn(out, F.when(rn <= cut, F.lit("train")).otherwise(F.lit("test")))


def split_counts(df: DataFrame, keys: Sequence[str] = ("ItemKey",), split: str = "split"):
    return df.groupBy(*keys, split).agg(F.count(F.lit(1)).alias("rows"))


def standardize_target(df: DataFrame, keys: Sequence[str] = ("ItemKey",), y: str = "Quantity",
                       fit_on: Column | None = None, out: str = "y_scaled") -> DataFrame:
    """``(y - mean) / std`` with the mean and population std of each series' fit rows.

    ``fit_on`` selects the fit rows (default: ``split == 'train'``); a std of
    0 is taken as 1. Series without fit rows are dropped. The statistics are
    whole-series window aggregates, so the rows never leave their partition.
    """
    keys = list(keys)
    fit_on = (F.col("split") == "train") if fit_on is None else fit_on
    w = Window.partitionBy(*keys)
    fit_y = F.when(fit_on, F.col(y))
    std = F.stddev_pop(fit_y).over(w)
    out_df = df.select("*", F.avg(fit_y).over(w).alias("train_mean"),
                       F.when(std == 0, F.lit(1.0)).otherwise(std).alias("train_std"))
    out_df = out_df.filter(F.col("train_mean").isNotNull())
    return out_df.withColumn(out, (F.col(y) - F.col("train_mean")) / F.col("train_std"))


def scaler_table(df: DataFrame, keys: Sequence[str] = ("ItemKey",), y: str = "Quantity",
                 fit_on: Column | None = None) -> DataFrame:
    """One row per series with the ``train_mean`` and ``train_std`` of its fit rows."""
    fit_on = (F.col("split") == "train") if fit_on is None else fit_on
    stats = (df.filter(fit_on).groupBy(*keys)
             .agg(F.avg(y).alias("train_mean"), F.stddev_pop(y).alias("_std")))
    return stats.select(*keys, "train_mean",
                        F.when(F.col("_std") == 0, F.lit(1.0)).otherwise(F.col("_std"))
                        .alias("train_std"))


def unscale(scaled: Column, mean: Column | None = None, std: Column | None = None) -> Column:
    """Back to original units: ``z * std + mean`` (default: the series scaler columns)."""
    mean = F.col("train_mean") if mean is None else mean
    std = F.col("train_std") if std is None else std
    return scaled * std + mean


def error_metrics(df: DataFrame, group: Sequence[str], actual: str, pred: str) -> DataFrame:
    """n, MSE, RMSE, MAE and R^2 per group over rows that have a prediction.

    R^2 is ``1 - SSE/SST`` with SST around the group's mean actual; it is null
    when SST is 0.
    """
    scored = df.filter(F.col(pred).isNotNull() & F.col(actual).isNotNull())
    e = F.col(actual) - F.col(pred)
    agg = scored.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"), F.avg(e * e).alias("mse"), F.avg(F.abs(e)).alias("mae"),
        F.var_pop(actual).alias("_var"))
    return agg.select(*group, "n", "mse", F.sqrt("mse").alias("rmse"), "mae",
                      (F.lit(1.0) - F.try_divide(F.col("mse"), F.col("_var"))).alias("r2"))


def naive_predictions(df: DataFrame, keys: Sequence[str] = ("ItemKey",), y: str = "Quantity",
                      date_col: str = "Date") -> DataFrame:
    """Three forecasts from earlier rows only: previous value, value 7 rows
    back, and the mean of the 7 previous rows (fewer at the start)."""
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy(date_col)
    return df.select("*", F.lag(y, 1).over(w).alias("last_value"),
                     F.lag(y, 7).over(w).alias("seasonal_7"),
                     F.avg(y).over(w.rowsBetween(-7, -1)).alias("mean_7"))


NAIVE_METHODS = ("last_value", "seasonal_7", "mean_7")


def to_long(df: DataFrame, ids: Sequence[str], cols: Sequence[str], name: str = "method",
            value: str = "prediction") -> DataFrame:
    """Unpivot ``cols`` into ``(name, value)`` rows."""
    return df.unpivot(list(ids), list(cols), name, value)


def inverse_mse_weights(scores: DataFrame, keys: Sequence[str] = ("ItemKey",),
                        member: str = "member", mse: str = "mse") -> DataFrame:
    """``(1/mse) / sum(1/mse)`` per series; zero-error members share all weight."""
    keys = list(keys)
    w = Window.partitionBy(*keys)
    m = F.col(mse)
    zeros = F.sum(F.when(m == 0, 1).otherwise(0)).over(w)
    inv = F.when(m > 0, F.lit(1.0) / m)
    weight = (F.when(zeros > 0, F.when(m == 0, F.lit(1.0) / zeros).otherwise(F.lit(0.0)))
              .otherwise(inv / F.sum(inv).over(w)))
    return scores.withColumn("weight", weight)


def blend(preds: Sequence[Column], weights: Sequence[Column]) -> Column:
    """``max(0, sum(weight * max(pred, 0)))``."""
    total = None
    for p, wt in zip(preds, weights):
        term = wt * clip_at_zero(p)
        total = term if total is None else total + term
    return clip_at_zero(total)


def round_up(x: Column) -> Column:
    """The smallest integer not below ``x``, as a long."""
    return F.ceil(x).cast("long")


def decay_factor(step: Column, horizon: int, rate: float = 0.3, floor: float = 0.5) -> Column:
    """``max(floor, 1 - rate * step / horizon)``, shrinking adjustments over the horizon."""
    return F.greatest(F.lit(floor), F.lit(1.0) - F.lit(rate) * step / F.lit(float(horizon)))


def weekly_adjustment(sigma: Column, date: Column, step: Column, horizon: int,
                      z: Column | None = None) -> Column:
    """``(0.4*sigma*z + 0.2*sigma*sin(2*pi*weekday/7)) * decay``; ``z`` 0 by default."""
    weekly = F.lit(0.2) * sigma * F.sin(F.lit(2 * math.pi) * F.weekday(date) / F.lit(7.0))
    noise = F.lit(0.0) if z is None else F.lit(0.4) * sigma * z
    return (noise + weekly) * decay_factor(step, horizon)


def proportional_noise(pred: Column, seed: int, parts: Sequence[Column], scale: float = 0.05):
    """``pred * (1 + scale * z)`` with ``z`` a repeatable standard normal of ``parts``."""
    return pred * (F.lit(1.0) + F.lit(scale) * hashed_normal(seed, *parts))


def quantile_match(values: DataFrame, reference: DataFrame, keys: Sequence[str] = ("ItemKey",),
                   value: str = "Quantity") -> DataFrame:
    """Map each value onto the quantiles of the reference values of its series.

    A value's position is ``p = (count below + count at or below + 1) / (2n)``
    among the series' ``n`` values; the result interpolates the sorted
    reference (numbered from 0) at ``p * (m - 1)``. Both sides stay
    partitioned by series: the positions are window ranks and the reference
    lookup is an equi-join on (series, position).
    """
    keys = list(keys)
    order = Window.partitionBy(*keys).orderBy(value)
    below = F.rank().over(order) - 1
    at_or_below = F.count(F.lit(1)).over(order.rangeBetween(Window.unboundedPreceding,
                                                            Window.currentRow))
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    ref = reference.select(*keys, F.col(value).alias("_r"))
    ref = ref.select(*keys, "_r", (F.row_number().over(Window.partitionBy(*keys).orderBy("_r"))
                                   - 1).alias("_idx"),
                     F.count(F.lit(1)).over(Window.partitionBy(*keys)).alias("_m"))
    sizes = ref.select(*keys, "_m").distinct()
    pos = values.select("*", ((below + at_or_below + 1) / (F.lit(2.0) * n)).alias("_p"))
    pos = pos.join(sizes, keys)
    pos = pos.withColumn("_h", F.col("_p") * (F.col("_m") - 1))
    pos = pos.withColumn("_lo", F.floor("_h")).withColumn("_hi", F.ceil("_h"))
    lo = ref.select(*keys, F.col("_idx").alias("_lo"), F.col("_r").alias("_rlo"))
    hi = ref.select(*keys, F.col("_idx").alias("_hi"), F.col("_r").alias("_rhi"))
    out = pos.join(lo, [*keys, "_lo"]).join(hi, [*keys, "_hi"])
    matched = F.col("_rlo") + (F.col("_h") - F.col("_lo")) * (F.col("_rhi") - F.col("_rlo"))
    return out.withColumn("matched", matched).drop("_p", "_m", "_h", "_lo", "_hi", "_rlo", "_rhi")


def forecast_comparison(history: DataFrame, test_predictions: DataFrame, forecast: DataFrame,
                        keys: Sequence[str] = ("ItemKey",), recent: int = 90,
                        members: Sequence[str] = ()) -> DataFrame:
    """Long table ``(keys, Date, line, value)`` for charting a forecast.

    ``actual``: each series' ``recent`` latest history rows (``Quantity``);
    ``test_prediction``: ``Ensemble`` of the test predictions; ``forecast``:
    the forecast's ``Quantity``; plus one line per member column listed in
    ``members`` (taken from the forecast).
    """
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy(F.col("Date").desc())
    actual = (history.withColumn("_pos", F.row_number().over(w)).filter(F.col("_pos") <= recent)
              .select(*keys, "Date", F.lit("actual").alias("line"),
                      F.col("Quantity").cast("double").alias("value")))
    test = test_predictions.select(*keys, "Date", F.lit("test_prediction").alias("line"),
                                   F.col("Ensemble").cast("double").alias("value"))
    fc = forecast.select(*keys, "Date", F.lit("forecast").alias("line"),
                         F.col("Quantity").cast("double").alias("value"))
    out = actual.unionByName(test).unionByName(fc)
    for m in members:
        out = out.unionByName(forecast.select(*keys, "Date", F.lit(m).alias("line"),
                                              F.col(m).cast("double").alias("value")))
    return out
