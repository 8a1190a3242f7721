"""Shared steps of the jobs: the cleaned lines and the daily item series."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from dayfold.operators.cleaning import clean_lines
from dayfold.operators.series import (
    HISTORY_END,
    HISTORY_START,
    DateLike,
    daily_demand,
    fill_calendar,
    history_range,
)
from dayfold.session import checkpoint_dir
from dayfold.sources.tables import Tables

# First and last day of the history that models learn from.
History = tuple[DateLike, DateLike]
HISTORY: History = (HISTORY_START, HISTORY_END)

# The two items the item-selection job keeps: the busiest item and a
# second, ordinary one.
SELECTED_ITEMS = (5700000101, 5700000114)


def cleaned_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Current version of every invoice line that passes the loading rules."""
    t = Tables(spark, folder)
    return clean_lines(t.invoice_lines(), t.currency_rates())


def item_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily quantity per item over all days with kept lines."""
    return daily_demand(cleaned_lines(spark, folder), ["ItemKey"])


def item_history(spark: SparkSession, folder: str, history: History = HISTORY) -> DataFrame:
    """Daily item series restricted to the modelling history window."""
    return history_range(item_daily(spark, folder), *history)


def item_dense(spark: SparkSession, folder: str, history: History = HISTORY) -> DataFrame:
    """Gap-filled daily item series over the history window."""
    return fill_calendar(item_history(spark, folder, history), ["ItemKey"])


def output_dir(spark: SparkSession, job: str) -> str:
    """A fresh output folder for one run of ``job``.

    ``spark.dayfold.output.dir`` names the shared output root; without it the
    folder goes under the session's checkpoint folder, which is shared too.
    """
    root = spark.conf.get("spark.dayfold.output.dir", None) or os.path.join(
        checkpoint_dir(spark), "outputs")
    return os.path.join(root, job, uuid.uuid4().hex)
