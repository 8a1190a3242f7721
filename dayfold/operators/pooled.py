"""One forest for all series, and forecasts that feed on themselves.

The forest learns from inputs that use earlier days only, put on each series'
own scale. To forecast, its trees are sent to the tasks as flat arrays and every
batch of series moves through the whole horizon there, so a forecast is one pass
over the series however many days it covers.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayfold.operators.binned_forest import fit_binned_forest
from dayfold.operators.features import ENSEMBLE_FEATURES
from dayfold.operators.models import ForestPreset
from dayfold.operators.rollout import sum_mean_std
from dayfold.operators.trees import FlatTrees

POOLED_FOREST = ForestPreset("pooled", 40, 8, 10, 42, "onethird")

# Days of history a forecast looks at: the longest month before the day's own.
STATE_DAYS = 62

# Inputs measured in the series' own units: levels are centred and scaled by
# the series' training mean and std, spreads and differences only scaled.
LEVEL_INPUTS = ("Lag_1", "Lag_2", "Lag_7", "Lag_14", "rolling_mean_3", "rolling_mean_7",
                "rolling_mean_14", "rolling_mean_30", "prev_month_mean")
SPREAD_INPUTS = ("rolling_std_3", "rolling_std_7", "rolling_std_14", "rolling_std_30",
                 "diff_1", "diff_7", "prev_month_std")
MONTH_DAYS = 30.0


def scale_inputs_by_series(df: DataFrame, month_days: float = MONTH_DAYS) -> DataFrame:
    """Put every series' inputs on a common scale using its ``train_mean``/``train_std``.

    Levels are centred and scaled, spreads and differences scaled, and the
    previous month's total is taken per day of a ``month_days`` month. A tree
    splits a single series' scaled input at the same places as the raw one
    (the map is monotone), while the pooled model sees comparable values
    across series of very different sizes.
    """
    scaled = {c: (F.col(c) - F.col("train_mean")) / F.col("train_std") for c in LEVEL_INPUTS}
    scaled.update({c: F.col(c) / F.col("train_std") for c in SPREAD_INPUTS})
    scaled["prev_month_sum"] = (F.col("prev_month_sum") / F.lit(month_days)
                                - F.col("train_mean")) / F.col("train_std")
    return df.select(*[scaled[c].alias(c) if c in scaled else F.col(c) for c in df.columns])


def fit_pooled_forest(rows: DataFrame, preset: ForestPreset = POOLED_FOREST, count: int | None = None) -> FlatTrees:
    """Fit one forest on the rows of all series.

    ``rows`` holds the model inputs in the series' own units, ``y_scaled``,
    ``train_mean`` and ``train_std``. A missing input counts as 0 on the common
    scale, so a series' first days take part too. ``count`` is the number of rows, if known.
    """
    return fit_binned_forest(scale_inputs_by_series(rows), ENSEMBLE_FEATURES, "y_scaled", ["ItemKey", "Date"], preset, count)


def next_day_inputs(hist: np.ndarray, day: dt.date, holiday: bool) -> dict[str, np.ndarray]:
    """Model inputs of ``day`` from the days before it.

    ``hist`` has one row per series and one column per day, the last being the
    day before ``day``; days before a series' start are NaN. The values equal
    those of ``known_before_day_features``, with NaN for null.
    """
    out = {f"Lag_{k}": hist[:, -k] for k in (1, 2, 7, 14)}
    out |= {f"diff_{k}": hist[:, -1] - hist[:, -1 - k] for k in (1, 7)}
    for n in (3, 7, 14, 30):
        _, out[f"rolling_mean_{n}"], out[f"rolling_std_{n}"] = sum_mean_std(hist[:, -n:])
    for n in (7, 30):
        out[f"quantity_vs_mean_{n}"] = hist[:, -1] / (out[f"rolling_mean_{n}"] + 0.00001)
    month_end = day.replace(day=1) - dt.timedelta(days=1)
    stop = hist.shape[1] - (day.day - 1)
    out["prev_month_sum"], out["prev_month_mean"], out["prev_month_std"] = sum_mean_std(
        hist[:, stop - month_end.day:stop])
    known = {"DayOfMonth": day.day, "is_sunday": day.weekday() == 6, "is_holiday": holiday}
    return out | {name: np.full(len(hist), float(value)) for name, value in known.items()}


def _scaled(inputs: dict[str, np.ndarray], mean: np.ndarray, std: np.ndarray) -> np.ndarray:
    """The inputs as :func:`scale_inputs_by_series` scales them, one column each, 0 where missing."""
    inputs = inputs | {"prev_month_sum": inputs["prev_month_sum"] / MONTH_DAYS}
    columns = [(inputs[c] - mean) / std if c in LEVEL_INPUTS or c == "prev_month_sum"
               else inputs[c] / std if c in SPREAD_INPUTS else inputs[c] for c in ENSEMBLE_FEATURES]
    return np.nan_to_num(np.column_stack(columns), nan=0.0)


def roll_forward(state: DataFrame, forest: FlatTrees, start: dt.date, horizon: int,
                 holidays: Sequence[dt.date] = ()) -> DataFrame:
    """Forecast ``horizon`` days from ``start`` for each series, earlier forecasts serving as history.

    ``state`` has one row per ``ItemKey`` with ``hist`` (its latest days up to
    the one before ``start``, oldest first), ``train_mean`` and ``train_std``.
    Returns ``ItemKey``, ``Date``, ``days_ahead``, ``y_pred`` (at least 0) and
    ``y_naive``, the last known value of the same weekday (0 without one).
    """
    days = [start + dt.timedelta(days=i) for i in range(horizon)]
    free = frozenset(holidays)

    def forecast(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            values = np.full((len(batch), STATE_DAYS + horizon), np.nan)
            for row, known in zip(values, batch["hist"]):
                known = known[-STATE_DAYS:]
                row[STATE_DAYS - len(known):STATE_DAYS] = known
            mean, std = batch["train_mean"].to_numpy(), batch["train_std"].to_numpy()
            for i, day in enumerate(days):
                x = _scaled(next_day_inputs(values[:, i:STATE_DAYS + i], day, day in free), mean, std)
                values[:, STATE_DAYS + i] = np.maximum(forest.predict(x) * std + mean, 0.0)
            week = np.nan_to_num(values[:, STATE_DAYS - 7:STATE_DAYS], nan=0.0)
            yield pd.DataFrame({
                "ItemKey": np.repeat(batch["ItemKey"].to_numpy(), horizon),
                "Date": np.tile(np.array(days, dtype=object), len(batch)),
                "days_ahead": np.tile(np.arange(1, horizon + 1, dtype=np.int32), len(batch)),
                "y_pred": values[:, STATE_DAYS:].ravel(),
                "y_naive": week[:, np.arange(horizon) % 7].ravel()})

    return state.select("ItemKey", "hist", "train_mean", "train_std").mapInPandas(
        forecast, "ItemKey long, Date date, days_ahead int, y_pred double, y_naive double")
