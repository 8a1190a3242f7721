"""Daily demand series: aggregation, history window, calendar gap filling and
monthly statistics.

A series is identified by ``keys`` (for example ``["ItemKey"]`` or
``["CustomerKey", "ItemKey"]``) and holds one row per ``Date``. Operators
that look along a series use windows partitioned by the keys, so one series
is one sorted run inside one task; a series is bounded by the number of days
in its history, never by the number of invoice lines behind it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dayfold.functions.columns import month_start
from dayfold.operators.lookup import broadcast_if_small

DateLike = str | dt.date

# The modelling history window and the forecast horizon of the daily models.
HISTORY_START = "2022-01-01"
HISTORY_END = "2025-05-31"
HORIZON_START = "2025-06-01"
HORIZON_END = "2025-08-31"


def as_date(value: DateLike) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def date_lit(value: DateLike) -> Column:
    return F.lit(as_date(value))


def daily_demand(lines: DataFrame, keys: Sequence[str] = ("ItemKey",),
                 value: str = "Quantity", date_col: str = "Date") -> DataFrame:
    """Sum ``value`` per series and day; lines without a day are dropped.

    Nulls are ignored and an all-null day sums to 0.0. Partial aggregation
    runs before the shuffle, so a hot item costs one combined row per task
    and day instead of all its lines.
    """
    keys = list(keys)
    return (lines.filter(F.col(date_col).isNotNull())
            .groupBy(*keys, date_col)
            .agg(F.coalesce(F.sum(value), F.lit(0.0)).alias(value)))


def history_range(df: DataFrame, start: DateLike = HISTORY_START,
                  end: DateLike = HISTORY_END, date_col: str = "Date") -> DataFrame:
    """Keep the days from ``start`` to ``end``, both included."""
    return df.filter(F.col(date_col).between(date_lit(start), date_lit(end)))


def _series_window(keys: Sequence[str], date_col: str = "Date") -> Window:
    return Window.partitionBy(*keys).orderBy(date_col)


def series_partitions(spark: SparkSession) -> int:
    """Partitions for per-series window work: the shuffle setting, at least one per core."""
    configured = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(configured, spark.sparkContext.defaultParallelism)


def spread_by_series(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hash-partition ``df`` by series into :func:`series_partitions` parts.

    Series work (gap filling, then dozens of window features per row) costs
    far more than the bytes of the aggregated rows suggest, so adaptive
    execution would merge this shuffle into very few partitions; an explicit
    partition count keeps every core busy. The series windows reuse this
    partitioning, so it adds no shuffle of its own.
    """
    return df.repartition(series_partitions(df.sparkSession), *keys)


def fill_calendar(daily: DataFrame, keys: Sequence[str] = ("ItemKey",),
                  value: str = "Quantity", date_col: str = "Date",
                  end: DateLike | None = None, fill: float = 0.0,
                  with_day_index: bool = False) -> DataFrame:
    """One row per calendar day from each series' first day to its last day.

    Days without a row get ``value = fill``. With ``end`` given, every
    series runs on to that day instead of stopping at its own last day.
    Each observed row expands itself into the days up to the next observed
    row, so the filling needs no join and keeps the partitioning by series
    that the feature windows reuse.
    """
    keys = list(keys)
    daily = spread_by_series(daily, keys)
    w = _series_window(keys, date_col)
    nxt = F.lead(date_col).over(w)
    if end is None:
        tail = F.col(date_col)
    else:
        tail = F.greatest(F.col(date_col), date_lit(end))
    last_day = F.coalesce(F.date_sub(nxt, 1), tail)
    cols = [*keys, F.col(date_col).alias("_obs_day"), F.col(value).alias("_obs_value"),
            F.sequence(F.col(date_col), last_day).alias("_days")]
    if with_day_index:
        first = F.min(date_col).over(Window.partitionBy(*keys))
        cols.append(first.alias("_first_day"))
    spans = daily.select(*cols)
    out = spans.select(*keys, *(["_first_day"] if with_day_index else []),
                       "_obs_value", F.posexplode("_days").alias("_pos", date_col))
    out = out.withColumn(value, F.when(F.col("_pos") == 0, F.col("_obs_value"))
                         .otherwise(F.lit(float(fill))))
    select = [*keys, date_col, value]
    if with_day_index:
        out = out.withColumn("DayIndex", F.datediff(F.col(date_col), F.col("_first_day")))
        select.append("DayIndex")
    return out.select(*select)


def date_spine(daily: DataFrame, keys: Sequence[str] = ("ItemKey",),
               date_col: str = "Date") -> DataFrame:
    """Every day from each series' first to last day, with ``DayIndex`` from 0."""
    filled = fill_calendar(daily.select(*keys, date_col, F.lit(0.0).alias("_v")),
                           keys, value="_v", date_col=date_col, with_day_index=True)
    return filled.select(*keys, date_col, F.col("DayIndex").cast("int"))


def latest_rows(df: DataFrame, n: int, keys: Sequence[str] = ("ItemKey",),
                date_col: str = "Date", position_col: str = "Position") -> DataFrame:
    """Each series' ``n`` latest rows; ``Position`` 1 is the latest day."""
    w = Window.partitionBy(*keys).orderBy(F.col(date_col).desc())
    return (df.withColumn(position_col, F.row_number().over(w))
            .filter(F.col(position_col) <= n))


def append_forecast(history: DataFrame, forecast: DataFrame) -> DataFrame:
    """History rows followed by forecast rows, matched by column name."""
    return history.unionByName(forecast, allowMissingColumns=True)


def horizon_days(spark: SparkSession, start: DateLike = HORIZON_START,
                 end: DateLike = HORIZON_END, date_col: str = "Date") -> DataFrame:
    """One row per forecast day, both ends included, with ``step`` from 0."""
    one = spark.range(1).select(F.sequence(date_lit(start), date_lit(end)).alias("_d"))
    return one.select(F.posexplode("_d").alias("step", date_col))


def per_series_days(series_keys: DataFrame, start: DateLike = HORIZON_START,
                    end: DateLike = HORIZON_END, date_col: str = "Date",
                    step_col: str | None = "step") -> DataFrame:
    """Each row of ``series_keys`` repeated once per day from ``start`` to ``end``.

    The days come from a generator on each row rather than a join, so the
    result keeps the partitioning of ``series_keys``.
    """
    days = F.posexplode(F.sequence(date_lit(start), date_lit(end))).alias(
        "_step", date_col)
    out = series_keys.select("*", days)
    if step_col:
        return out.withColumnRenamed("_step", step_col)
    return out.drop("_step")


def monthly_stats(df: DataFrame, keys: Sequence[str] = ("ItemKey",),
                  value: str = "Quantity", date_col: str = "Date") -> DataFrame:
    """Sum, mean, sample std and row count per series and calendar month."""
    return (df.groupBy(*keys, month_start(F.col(date_col)).alias("YearMonth"))
            .agg(F.sum(value).alias("sum"), F.avg(value).alias("mean"),
                 F.stddev_samp(value).alias("std"), F.count(F.lit(1)).alias("count")))


def previous_month_features(df: DataFrame, keys: Sequence[str] = ("ItemKey",),
                            value: str = "Quantity", date_col: str = "Date",
                            prefix: str = "prev_month_") -> DataFrame:
    """Statistics of the series' latest earlier month, on every row.

    Months are numbered within each series (1 for its first month present),
    and a range frame over that number covers exactly the previous present
    month's rows. Windows only: the rows never leave their series partition.
    In a series' first month all four columns are null.
    """
    keys = list(keys)
    ym = month_start(F.col(date_col))
    ranked = df.withColumn(
        "_month_no", F.dense_rank().over(Window.partitionBy(*keys).orderBy(ym)))
    frame = Window.partitionBy(*keys).orderBy("_month_no").rangeBetween(-1, -1)
    cnt = F.count(F.lit(1)).over(frame)
    out = ranked.select(
        "*",
        F.sum(value).over(frame).alias(f"{prefix}sum"),
        F.avg(value).over(frame).alias(f"{prefix}mean"),
        F.stddev_samp(value).over(frame).alias(f"{prefix}std"),
        F.when(cnt > 0, cnt).alias(f"{prefix}count"),
    )
    return out.drop("_month_no")


def previous_month_lookup(stats: DataFrame, days: DataFrame,
                          keys: Sequence[str] = ("ItemKey",),
                          date_col: str = "Date", prefix: str = "prev_month_") -> DataFrame:
    """Statistics of the calendar month before each day, 0 where it is absent.

    ``days`` holds one row per series and day. ``stats`` may be limited to the
    months that these days look up.
    """
    keys = list(keys)
    look = days.withColumn("_prev_month", F.add_months(month_start(F.col(date_col)), -1))
    right = stats.select(*keys, F.col("YearMonth").alias("_prev_month"),
                          F.col("sum").alias("_s"), F.col("mean").alias("_m"),
                          F.col("std").alias("_sd"), F.col("count").alias("_c"),
                          F.lit(True).alias("_found"))
    joined = look.join(right, [*keys, "_prev_month"], "left")
    found = F.col("_found").isNotNull()

    def pick(col: str, zero):
        return F.when(found, F.col(col)).otherwise(F.lit(zero))

    return (joined.select(*[c for c in look.columns if c != "_prev_month"],
                          pick("_s", 0.0).alias(f"{prefix}sum"),
                          pick("_m", 0.0).alias(f"{prefix}mean"),
                          pick("_sd", 0.0).alias(f"{prefix}std"),
                          pick("_c", 0).cast("long").alias(f"{prefix}count")))


def holiday_dates(holidays: DataFrame, country: str = "TH") -> DataFrame:
    """Distinct holiday dates of one country, as column ``_holiday``."""
    return (holidays.filter(F.col("CountryCode") == country)
            .select(F.col("HolidayDate").alias("_holiday")).distinct())


def holiday_flag(df: DataFrame, holidays: DataFrame, country: str = "TH",
                 date_col: str = "Date", out: str = "is_holiday") -> DataFrame:
    """1 on days listed for ``country`` in the holiday table, else 0.

    The holiday dates of one country are at most one row per calendar day;
    the broadcast is size-checked before use.
    """
    dates = broadcast_if_small(holiday_dates(holidays, country))
    joined = df.join(dates, F.col(date_col) == F.col("_holiday"), "left")
    return (joined.withColumn(out, F.when(F.col("_holiday").isNotNull(), F.lit(1))
                              .otherwise(F.lit(0)))
            .drop("_holiday"))


def series_coverage(df: DataFrame, keys: Sequence[str] = ("ItemKey",),
                    value: str = "Quantity", date_col: str = "Date") -> DataFrame:
    """First and last day, observed days, span, gap share and total per series."""
    agg = df.groupBy(*keys).agg(
        F.min(date_col).alias("first_date"), F.max(date_col).alias("last_date"),
        F.count(F.lit(1)).alias("observed_days"), F.sum(value).alias("total_quantity"))
    span = (F.datediff("last_date", "first_date") + 1).cast("int")
    return agg.select(
        *keys, "first_date", "last_date", "observed_days", span.alias("span_days"),
        (F.lit(1.0) - F.col("observed_days") / span).alias("gap_share"),
        "total_quantity")
