"""Forecasts that feed on themselves, for all series in one pass.

Every batch of series moves through the whole horizon inside its task: the inputs
of a day come from the values before it, the fitted trees score them, and the
result becomes history. So a forecast is one pass over the series however many
days it covers.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayfold.functions.columns import EPS
from dayfold.operators.features import ENSEMBLE_FEATURES, SPARSE_FEATURES
from dayfold.operators.trees import FlatTrees

# Gives the values recorded for one day from the history before it and the day's number.
Step = Callable[[np.ndarray, int], dict[str, np.ndarray]]


def sum_mean_std(values: np.ndarray, ddof: int = 1) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sum, mean and deviation of each row's known values, NaN where undefined."""
    known = ~np.isnan(values)
    n = known.sum(axis=1).astype(float)
    total = np.where(known, values, 0.0).sum(axis=1)
    mean = np.divide(total, n, out=np.full(len(n), np.nan), where=n > 0)
    squares = np.where(known, (values - mean[:, None]) ** 2, 0.0).sum(axis=1)
    std = np.sqrt(np.divide(squares, n - ddof, out=np.full(len(n), np.nan), where=n > ddof))
    return np.where(n > 0, total, np.nan), mean, std


def _ratio_to_mean(x: np.ndarray, mean: np.ndarray) -> np.ndarray:
    return np.divide(x, mean + EPS, out=np.full(len(x), np.nan), where=mean + EPS != 0)


def sparse_day_inputs(hist: np.ndarray, day: dt.date) -> dict[str, np.ndarray]:
    """The values of ``next_features_sparse`` for each row of ``hist``, newest last, NaN where missing."""
    v1, v2, v3, v4 = (hist[:, -j] for j in range(1, 5))
    _, mean_3, std_3 = sum_mean_std(hist[:, -3:])
    _, mean_6, _ = sum_mean_std(hist[:, -6:])
    angle = 2 * math.pi * day.weekday() / 7
    return {"Lag1": v1, "Lag2": v2, "Lag3": v3, "diff1": v1 - v2, "diff3": v1 - v4, "rolling_mean_3": mean_3,
            "rolling_std_3": std_3, "rolling_mean_6": mean_6, "rolling_diff_3": v1 - mean_3, "residual_lag1": v1 - mean_3,
            "Lag1_vs_Mean6": _ratio_to_mean(v1, mean_6), "IsFalling": (v1 < v2).astype(float),
            "day_sin": np.full(len(hist), math.sin(angle)), "day_cos": np.full(len(hist), math.cos(angle))}


def dense_day_inputs(hist: np.ndarray, day: dt.date, holiday: bool,
                     previous_month: Sequence[np.ndarray]) -> dict[str, np.ndarray]:
    """The values of ``next_features_dense`` for each row of ``hist``, newest last, NaN before its start."""
    newest = hist[:, -1]

    def lag(j: int, otherwise: np.ndarray | float) -> np.ndarray:
        return np.where(np.isnan(hist[:, -j]), otherwise, hist[:, -j])

    out = {"Lag_1": lag(1, 0.0), "Lag_2": lag(2, 0.0), "Lag_7": lag(7, newest), "Lag_14": lag(14, newest),
           "diff_1": newest - lag(2, newest), "diff_7": newest - lag(8, newest)}
    for n in (3, 7, 14, 30):
        _, out[f"rolling_mean_{n}"], out[f"rolling_std_{n}"] = sum_mean_std(hist[:, -n:], ddof=0)
    for n in (7, 30):
        out[f"quantity_vs_mean_{n}"] = _ratio_to_mean(newest, out[f"rolling_mean_{n}"])
    known = {"DayOfMonth": day.day, "is_sunday": day.weekday() == 6, "is_holiday": holiday}
    out |= {name: np.full(len(hist), float(value)) for name, value in known.items()}
    return out | dict(zip(("prev_month_sum", "prev_month_mean", "prev_month_std"), previous_month, strict=True))


def rolled_forward(state: DataFrame, keys: Sequence[str], start: dt.date, horizon: int, keep: int,
                   record: Sequence[str], begin: Callable[[pd.DataFrame], Step]) -> DataFrame:
    """Move every series of ``state`` through ``horizon`` days from ``start``.

    ``state`` has one row per series with ``hist``, its latest values, oldest first;
    the last ``keep`` are used. ``begin`` prepares a batch of series and returns its
    step. The first value in ``record`` becomes history. Returns one row per series
    and day: the keys, ``Date`` and the recorded values.
    """
    keys, record = list(keys), list(record)

    def forecast(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = np.full((len(batch), keep + horizon), np.nan)
            for row, known in zip(values, batch["hist"]):
                known = known[-keep:]
                row[keep - len(known):keep] = known
            step, days = begin(batch), []
            for i in range(horizon):
                found = step(values[:, i:keep + i], i)
                values[:, keep + i] = found[record[0]]
                days.append(np.column_stack([found[c] for c in record]))
            table = np.stack(days, axis=1) if len(batch) else np.empty((0, horizon, len(record)))
            yield batch[keys].assign(**{c: list(table[:, :, k]) for k, c in enumerate(record)})

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in state.select(*keys).schema]
    rows = state.mapInPandas(forecast, ", ".join([*fields, *(f"`{c}` array<double>" for c in record)]))
    days = rows.select(*keys, F.posexplode(F.arrays_zip(*record)).alias("_day", "_values"))
    return days.select(*keys, F.date_add(F.lit(start), F.col("_day")).alias("Date"), *[F.col(f"_values.{c}").alias(c) for c in record])


def _columns(inputs: dict[str, np.ndarray], features: Sequence[str]) -> np.ndarray:
    return np.column_stack([inputs[c] for c in features])


def roll_single(state: DataFrame, trees: FlatTrees, keys: Sequence[str], start: dt.date, horizon: int) -> DataFrame:
    """Forecast ``y`` by the single model, each day's adjusted value at least 0 and fed back.

    Beside ``hist``, ``state`` holds the series' ``train_mean``, ``train_std`` and
    ``adjustment``, what is added on each day of the horizon.
    """
    def begin(batch: pd.DataFrame) -> Step:
        mean, std = (batch[c].to_numpy() for c in ("train_mean", "train_std"))
        adjustment = np.array(batch["adjustment"].tolist(), float).reshape(len(batch), horizon)

        def step(hist: np.ndarray, i: int) -> dict[str, np.ndarray]:
            x = _columns(sparse_day_inputs(hist, start + dt.timedelta(days=i)), SPARSE_FEATURES)
            return {"y": np.maximum(trees.predict(x) * std + mean + adjustment[:, i], 0.0)}
        return step

    return rolled_forward(state, keys, start, horizon, 6, ["y"], begin)


def roll_ensemble(state: DataFrame, members: dict[str, FlatTrees], weights: dict[str, float], keys: Sequence[str],
                  start: dt.date, horizon: int, holidays: set[dt.date], keep: int) -> DataFrame:
    """Forecast ``Quantity`` by the weighted members, each day's value rounded up and fed back.

    Beside ``hist``, ``state`` holds the series' ``train_mean`` and ``train_std``, and
    for each day of the horizon ``noise``, a factor, and ``previous_months``, the sum,
    mean and deviation of the month before. ``Ensemble`` is the blend before noise and
    rounding; each ``<member>_pred`` may be negative.
    """
    def begin(batch: pd.DataFrame) -> Step:
        mean, std = (batch[c].to_numpy() for c in ("train_mean", "train_std"))
        noise = np.array(batch["noise"].tolist(), float).reshape(len(batch), horizon)
        months = np.array([list(map(list, days)) for days in batch["previous_months"]], float).reshape(-1, horizon, 3)

        def step(hist: np.ndarray, i: int) -> dict[str, np.ndarray]:
            day = start + dt.timedelta(days=i)
            x = _columns(dense_day_inputs(hist, day, day in holidays, months[:, i].T), ENSEMBLE_FEATURES)
            found = {f"{name}_pred": trees.predict(x) * std + mean for name, trees in members.items()}
            blended = sum(weights[name] * np.maximum(found[f"{name}_pred"], 0.0) for name in members)
            return found | {"Ensemble": blended, "Quantity": np.ceil(np.maximum(blended * noise[:, i], 0.0))}
        return step

    record = ["Quantity", "Ensemble", *(f"{name}_pred" for name in members)]
    return rolled_forward(state, keys, start, horizon, keep, record, begin)
