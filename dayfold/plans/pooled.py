"""Jobs around one forest for all items: the forecast of every item and its replay from past dates."""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayfold.operators.evaluation import scaler_table
from dayfold.operators.features import known_before_day_features
from dayfold.operators.forecast import history_state
from dayfold.operators.models import ForestPreset
from dayfold.operators.pooled import POOLED_FOREST, STATE_DAYS, fit_pooled_forest, roll_forward
from dayfold.operators.series import (
    HISTORY_END,
    HISTORY_START,
    DateLike,
    as_date,
    fill_calendar,
    history_range,
)
from dayfold.plans.common import item_daily, output_dir
from dayfold.plans.forecasting import HORIZON, horizon_holidays
from dayfold.sources.sinks import write_csv
from dayfold.sources.tables import Tables

# Last known days from which past forecasts are replayed.
PAST_ORIGINS = ("2024-05-31", "2024-08-31", "2024-11-30", "2025-02-28")

# Forests that grow side by side: one uses the cores while another waits for its splits. Each stores its own rows.
FITS_AT_ONCE = 2


def forecasts_from(daily: DataFrame, holidays: DataFrame, origins: Sequence[DateLike], horizon: int,
                   history_start: DateLike = HISTORY_START,
                   preset: ForestPreset = POOLED_FOREST) -> DataFrame:
    """Forecast every item of ``daily`` from each origin by a forest trained on days up to it.

    A day without a row counts as a day without demand, from an item's first
    day on. Only these daily quantities are stored: the inputs of a day are many
    times larger and quickly computed, so each forest takes them anew.
    """
    origins = [as_date(o) for o in origins]
    dense = fill_calendar(history_range(daily, history_start, max(origins)), ["ItemKey"], end=max(origins)).persist(
        StorageLevel.MEMORY_AND_DISK)

    def forecast(origin: dt.date) -> DataFrame:
        known = dense.filter(F.col("Date") <= F.lit(origin))
        scales = scaler_table(known, fit_on=F.lit(True))
        scaled = known.join(scales.hint("shuffle_hash"), "ItemKey")
        rows = known_before_day_features(scaled, holidays, keep=("train_mean", "train_std")).withColumn(
            "y_scaled", (F.col("Quantity") - F.col("train_mean")) / F.col("train_std"))
        forest = fit_pooled_forest(rows, preset, known.count())
        start = origin + dt.timedelta(days=1)
        free = horizon_holidays(holidays, "TH", start, origin + dt.timedelta(days=horizon))
        state = history_state(known.filter(F.col("Date") > F.lit(origin - dt.timedelta(days=STATE_DAYS))),
                              ["ItemKey"], keep=STATE_DAYS).join(scales, "ItemKey")
        return roll_forward(state, forest, start, horizon, free).select(F.lit(origin).alias("origin"), "*")

    with ThreadPoolExecutor(FITS_AT_ONCE) as pool:
        fits = [pool.submit(inheritable_thread_target(daily.sparkSession)(partial(forecast, origin))) for origin in origins]
        parts = [fit.result() for fit in fits]
    path = output_dir(daily.sparkSession, "pooled_forecasts")
    reduce(DataFrame.unionByName, parts).write.parquet(path)
    dense.unpersist()
    return daily.sparkSession.read.parquet(path)


def pooled_model_scaled_by_series(spark: SparkSession, folder: str, origin: DateLike = HISTORY_END,
                                  horizon: int = HORIZON, preset: ForestPreset = POOLED_FOREST) -> DataFrame:
    """Forecast the days after ``origin`` for every item with one model on per-item scales."""
    out = forecasts_from(item_daily(spark, folder), Tables(spark, folder).public_holidays(), [origin],
                         horizon, preset=preset)
    return out.select("ItemKey", "Date", F.col("y_pred").alias("Quantity"))


def rolling_origin_backtest(spark: SparkSession, folder: str, origins: Sequence[DateLike] = PAST_ORIGINS,
                            horizon: int = HORIZON, out: str | None = None,
                            preset: ForestPreset = POOLED_FOREST) -> DataFrame:
    """Replay the forecast from past dates and compare it with what was sold.

    Shows the error to expect by days ahead, beside that of repeating the last
    known week. Writes ``errors/`` under ``out``: mean absolute and mean squared
    error of both, per origin and week ahead, as CSV.
    """
    daily = item_daily(spark, folder)
    forecasts = forecasts_from(daily, Tables(spark, folder).public_holidays(), origins, horizon, preset=preset)
    result = forecasts.join(daily.withColumnRenamed("Quantity", "_sold"), ["ItemKey", "Date"], "left").select(
        "origin", "ItemKey", "Date", "days_ahead", F.coalesce("_sold", F.lit(0.0)).alias("y_actual"),
        "y_naive", "y_pred")
    errors = []
    for name in ("y_pred", "y_naive"):
        miss = F.col(name) - F.col("y_actual")
        errors += [F.avg(F.abs(miss)).alias(f"{name}_mae"), F.avg(miss * miss).alias(f"{name}_mse")]
    weeks = result.groupBy("origin", F.ceil(F.col("days_ahead") / 7).alias("week_ahead")).agg(*errors)
    write_csv(weeks, os.path.join(out or output_dir(spark, "rolling_origin_backtest"), "errors"),
              single_file=True, order_by=["origin", "week_ahead"])
    return result
