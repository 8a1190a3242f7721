"""Jobs that shape cleaned invoice lines into daily and monthly demand.

Each ``*_SQL`` constant states the job's result in DuckDB SQL over the same
tables; the tests compare the Spark job with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayfold.functions.columns import month_start
from dayfold.operators.lookup import broadcast_if_small
from dayfold.operators.series import (
    HISTORY_END,
    HORIZON_END,
    HORIZON_START,
    append_forecast,
    date_lit,
    date_spine,
    fill_calendar,
    history_range,
    holiday_flag,
    latest_rows,
    monthly_stats,
    per_series_days,
    previous_month_features,
    previous_month_lookup,
    series_coverage,
)
from dayfold.plans.common import cleaned_lines, item_daily, item_dense, item_history
from dayfold.sources.tables import Tables

# Cleaned lines in DuckDB SQL: NaN to null, the latest version of each line,
# the loading rules, the invoice day and the US-dollar amount.
CLEAN_LINES_CTE = """
lines AS (
  SELECT * REPLACE (
    CASE WHEN isnan(InvoiceAmount) THEN NULL ELSE InvoiceAmount END AS InvoiceAmount,
    CASE WHEN isnan(Quantity) THEN NULL ELSE Quantity END AS Quantity)
  FROM invoice_lines
), current_lines AS (
  SELECT * FROM lines
  QUALIFY row_number() OVER (PARTITION BY InvoiceLineKey ORDER BY LoadedAt DESC) = 1
), kept AS (
  SELECT c.*, CAST(c.InvoiceDate AS DATE) AS Date, c.InvoiceAmount * r.RateToUsd AS AmountUsd
  FROM current_lines c LEFT JOIN currency_rates r ON c.CurrencyCode = r.CurrencyCode
  WHERE c.ItemKey IS NOT NULL AND c.SalesRepKey IS NOT NULL
    AND (c.InvoiceAmount IS NULL OR c.InvoiceAmount <> 0)
    AND c.CurrencyCode IN ('USD', 'EUR', 'INR', 'THB')
    AND c.InvoiceDate IS NOT NULL
)"""

DAILY_CTE = CLEAN_LINES_CTE + """,
daily AS (
  SELECT ItemKey, Date, coalesce(sum(Quantity), 0.0) AS Quantity FROM kept GROUP BY 1, 2
), hist AS (
  SELECT * FROM daily WHERE Date BETWEEN DATE '2022-01-01' AND DATE '2025-05-31'
)"""

DENSE_CTE = DAILY_CTE + """,
bounds AS (SELECT ItemKey, min(Date) AS lo, max(Date) AS hi FROM hist GROUP BY 1),
spine AS (
  SELECT ItemKey, lo, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS Date
  FROM bounds
), dense AS (
  SELECT s.ItemKey, s.Date, coalesce(h.Quantity, 0.0) AS Quantity
  FROM spine s LEFT JOIN hist h ON s.ItemKey = h.ItemKey AND s.Date = h.Date
)"""


def load_daily_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Clean raw invoice lines and sum quantity per item and invoice day."""
    return item_daily(spark, folder)


LOAD_DAILY_DEMAND_SQL = "WITH" + DAILY_CTE + "\nSELECT ItemKey, Date, Quantity FROM daily"


def daily_demand_by_customer_item(spark: SparkSession, folder: str) -> DataFrame:
    """Daily quantity and line count per customer and item."""
    kept = cleaned_lines(spark, folder).filter(F.col("CustomerKey").isNotNull())
    return (kept.groupBy("CustomerKey", "ItemKey", "Date")
            .agg(F.coalesce(F.sum("Quantity"), F.lit(0.0)).alias("Quantity"),
                 F.count(F.lit(1)).alias("LineCount")))


DAILY_DEMAND_BY_CUSTOMER_ITEM_SQL = "WITH" + CLEAN_LINES_CTE + """
SELECT CustomerKey, ItemKey, Date, coalesce(sum(Quantity), 0.0) AS Quantity, count(*) AS LineCount
FROM kept WHERE CustomerKey IS NOT NULL GROUP BY 1, 2, 3
"""


def monthly_sales_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Actual US-dollar sales per customer, item and month ('YYYYMM')."""
    kept = cleaned_lines(spark, folder).filter(F.col("CustomerKey").isNotNull())
    return (kept.groupBy("CustomerKey", "ItemKey",
                         F.date_format("InvoiceDate", "yyyyMM").alias("YearMonth"))
            .agg(F.sum("AmountUsd").alias("SalesAmountUsd")))


MONTHLY_SALES_AMOUNT_SQL = "WITH" + CLEAN_LINES_CTE + """
SELECT CustomerKey, ItemKey, strftime(InvoiceDate, '%Y%m') AS YearMonth,
       sum(AmountUsd) AS SalesAmountUsd
FROM kept WHERE CustomerKey IS NOT NULL GROUP BY 1, 2, 3
"""


def history_range_job(spark: SparkSession, folder: str) -> DataFrame:
    """The daily item series inside the modelling history window."""
    return item_history(spark, folder)


HISTORY_RANGE_SQL = "WITH" + DAILY_CTE + "\nSELECT ItemKey, Date, Quantity FROM hist"


def date_spine_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every day between each item's first and last selling day, numbered from 0."""
    return date_spine(item_history(spark, folder), ["ItemKey"])


DATE_SPINE_SQL = "WITH" + DENSE_CTE + """
SELECT ItemKey, Date, CAST(Date - lo AS INTEGER) AS DayIndex FROM spine
"""


def fill_calendar_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each item's daily series with zero-quantity days filled in."""
    return item_dense(spark, folder)


FILL_CALENDAR_SQL = "WITH" + DENSE_CTE + "\nSELECT ItemKey, Date, Quantity FROM dense"


def customer_item_dense_series(spark: SparkSession, folder: str,
                               end: str = HISTORY_END) -> DataFrame:
    """Gap-filled customer-item series that all run to one common last day."""
    daily = history_range(daily_demand_by_customer_item(spark, folder), end=end)
    return fill_calendar(daily.select("CustomerKey", "ItemKey", "Date", "Quantity"),
                         ["CustomerKey", "ItemKey"], end=end)


CUSTOMER_ITEM_DENSE_SERIES_SQL = "WITH" + CLEAN_LINES_CTE + """,
ci AS (
  SELECT CustomerKey, ItemKey, Date, coalesce(sum(Quantity), 0.0) AS Quantity
  FROM kept WHERE CustomerKey IS NOT NULL
    AND Date BETWEEN DATE '2022-01-01' AND DATE '2025-05-31'
  GROUP BY 1, 2, 3
), b AS (SELECT CustomerKey, ItemKey, min(Date) AS lo FROM ci GROUP BY 1, 2),
s AS (
  SELECT CustomerKey, ItemKey,
         CAST(unnest(generate_series(lo, DATE '2025-05-31', INTERVAL 1 DAY)) AS DATE) AS Date
  FROM b
)
SELECT s.CustomerKey, s.ItemKey, s.Date, coalesce(ci.Quantity, 0.0) AS Quantity
FROM s LEFT JOIN ci ON s.CustomerKey = ci.CustomerKey AND s.ItemKey = ci.ItemKey
  AND s.Date = ci.Date
"""


def demand_by_item_group(spark: SparkSession, folder: str) -> DataFrame:
    """Daily quantity and number of selling items per product group.

    Lines of items missing from the catalog drop out. The catalog is bounded
    in size, so it is broadcast after a size check.
    """
    catalog = Tables(spark, folder).item_catalog().select("ItemKey", "ItemGroup")
    kept = cleaned_lines(spark, folder).select("ItemKey", "Date", "Quantity")
    matched = kept.join(broadcast_if_small(catalog), "ItemKey")
    return (matched.groupBy("ItemGroup", "Date")
            .agg(F.coalesce(F.sum("Quantity"), F.lit(0.0)).alias("Quantity"),
                 F.countDistinct("ItemKey").alias("items")))


DEMAND_BY_ITEM_GROUP_SQL = "WITH" + CLEAN_LINES_CTE + """
SELECT c.ItemGroup, k.Date, coalesce(sum(k.Quantity), 0.0) AS Quantity,
       count(DISTINCT k.ItemKey) AS items
FROM kept k JOIN item_catalog c ON k.ItemKey = c.ItemKey
GROUP BY 1, 2
"""


def series_coverage_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per-item history profile for choosing which series to model."""
    return series_coverage(item_history(spark, folder), ["ItemKey"])


SERIES_COVERAGE_SQL = "WITH" + DAILY_CTE + """
SELECT ItemKey, min(Date) AS first_date, max(Date) AS last_date, count(*) AS observed_days,
       CAST(max(Date) - min(Date) + 1 AS INTEGER) AS span_days,
       1 - count(*) / (max(Date) - min(Date) + 1) AS gap_share,
       sum(Quantity) AS total_quantity
FROM hist GROUP BY 1
"""


def approx_distinct_customers(spark: SparkSession, folder: str,
                              sketch_bits: int = 14) -> DataFrame:
    """Estimated distinct buying customers and exact kept lines per item and month.

    HyperLogLog sketches merge map-side, so a hot item costs one sketch per
    task instead of a set of all its customers.
    """
    kept = cleaned_lines(spark, folder)
    return (kept.groupBy("ItemKey", month_start(F.col("Date")).alias("YearMonth"))
            .agg(F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("CustomerKey", sketch_bits)), F.lit(0))
                 .alias("customers"),
                 F.count(F.lit(1)).alias("lines")))


def approx_daily_demand_quantiles(spark: SparkSession, folder: str,
                                  accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of each item's daily demand."""
    dense = item_dense(spark, folder)
    qs = F.percentile_approx("Quantity", [0.5, 0.9, 0.99], accuracy)
    agg = dense.groupBy("ItemKey").agg(F.count(F.lit(1)).alias("n"), qs.alias("_q"))
    return agg.select("ItemKey", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                      F.col("_q")[2].alias("p99"))


def monthly_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    """Sum, mean, sample std and day count per item and calendar month."""
    return monthly_stats(item_dense(spark, folder), ["ItemKey"])


MONTHLY_STATS_SQL = "WITH" + DENSE_CTE + """
SELECT ItemKey, CAST(date_trunc('month', Date) AS DATE) AS YearMonth, sum(Quantity) AS sum,
       avg(Quantity) AS mean, stddev_samp(Quantity) AS std, count(*) AS count
FROM dense GROUP BY 1, 2
"""

# Monthly statistics of the gap-filled series, with the previous month of
# each item taken by a lag over its months.
PREV_MONTH_CTE = DENSE_CTE + """,
ms AS (
  SELECT ItemKey, CAST(date_trunc('month', Date) AS DATE) AS YearMonth, sum(Quantity) AS s,
         avg(Quantity) AS m, stddev_samp(Quantity) AS sd, count(*) AS c
  FROM dense GROUP BY 1, 2
), prev AS (
  SELECT ItemKey, YearMonth,
         lag(s) OVER w AS s, lag(m) OVER w AS m, lag(sd) OVER w AS sd, lag(c) OVER w AS c
  FROM ms WINDOW w AS (PARTITION BY ItemKey ORDER BY YearMonth)
)"""


def previous_month_features_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each day with the statistics of its item's previous month."""
    out = previous_month_features(item_dense(spark, folder), ["ItemKey"])
    return out.select("ItemKey", "Date", "prev_month_sum", "prev_month_mean",
                      "prev_month_std", "prev_month_count")


PREVIOUS_MONTH_FEATURES_SQL = "WITH" + PREV_MONTH_CTE + """
SELECT d.ItemKey, d.Date, p.s AS prev_month_sum, p.m AS prev_month_mean,
       p.sd AS prev_month_std, p.c AS prev_month_count
FROM dense d JOIN prev p ON d.ItemKey = p.ItemKey
  AND CAST(date_trunc('month', d.Date) AS DATE) = p.YearMonth
"""


def previous_month_lookup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each forecast day with its item's previous calendar month, 0 when absent."""
    dense = item_dense(spark, folder)
    days = per_series_days(dense.select("ItemKey").distinct(), step_col=None)
    first, last = (F.add_months(F.trunc(date_lit(day), "month"), -1) for day in (HORIZON_START, HORIZON_END))
    stats = monthly_stats(dense.filter(month_start(F.col("Date")).between(first, last)), ["ItemKey"])
    return previous_month_lookup(stats, days, ["ItemKey"])


PREVIOUS_MONTH_LOOKUP_SQL = "WITH" + DENSE_CTE + """,
ms AS (
  SELECT ItemKey, CAST(date_trunc('month', Date) AS DATE) AS YearMonth, sum(Quantity) AS s,
         avg(Quantity) AS m, stddev_samp(Quantity) AS sd, count(*) AS c
  FROM dense GROUP BY 1, 2
), days AS (
  SELECT i.ItemKey, CAST(unnest(generate_series(DATE '2025-06-01', DATE '2025-08-31',
                                               INTERVAL 1 DAY)) AS DATE) AS Date
  FROM (SELECT DISTINCT ItemKey FROM ms) i
)
SELECT d.ItemKey, d.Date,
  CASE WHEN ms.ItemKey IS NULL THEN 0.0 ELSE ms.s END AS prev_month_sum,
  CASE WHEN ms.ItemKey IS NULL THEN 0.0 ELSE ms.m END AS prev_month_mean,
  CASE WHEN ms.ItemKey IS NULL THEN 0.0 ELSE ms.sd END AS prev_month_std,
  CASE WHEN ms.ItemKey IS NULL THEN 0 ELSE ms.c END AS prev_month_count
FROM days d LEFT JOIN ms ON d.ItemKey = ms.ItemKey
  AND ms.YearMonth = CAST(date_trunc('month', d.Date) - INTERVAL 1 MONTH AS DATE)
"""


def holiday_flag_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each gap-filled day flagged 1 when it is a Thai public holiday."""
    holidays = Tables(spark, folder).public_holidays()
    return holiday_flag(item_dense(spark, folder), holidays, "TH").select(
        "ItemKey", "Date", "is_holiday")


HOLIDAY_FLAG_SQL = "WITH" + DENSE_CTE + """
SELECT d.ItemKey, d.Date,
  CASE WHEN EXISTS (SELECT 1 FROM public_holidays h
                    WHERE h.CountryCode = 'TH' AND h.HolidayDate = d.Date) THEN 1 ELSE 0 END
  AS is_holiday
FROM dense d
"""


def latest_rows_job(spark: SparkSession, folder: str, n: int = 60) -> DataFrame:
    """Each item's 60 latest gap-filled days, the starting state of a forecast."""
    return latest_rows(item_dense(spark, folder), n, ["ItemKey"]).select(
        "ItemKey", "Date", "Quantity", F.col("Position").cast("int"))


LATEST_ROWS_SQL = "WITH" + DENSE_CTE + """
SELECT * FROM (
  SELECT ItemKey, Date, Quantity,
         CAST(row_number() OVER (PARTITION BY ItemKey ORDER BY Date DESC) AS INTEGER) AS Position
  FROM dense
) WHERE Position <= 60
"""


def append_forecast_job(spark: SparkSession, folder: str) -> DataFrame:
    """History rows followed by a held-last-value forecast for every horizon day."""
    dense = item_dense(spark, folder)
    last = latest_rows(dense, 1, ["ItemKey"]).select("ItemKey", "Quantity")
    stand_in = per_series_days(last, step_col=None).select(
        "ItemKey", "Date", "Quantity", F.col("Quantity").alias("Ensemble"))
    return append_forecast(dense, stand_in)


APPEND_FORECAST_SQL = "WITH" + DENSE_CTE + """,
last AS (
  SELECT ItemKey, Quantity FROM dense
  QUALIFY row_number() OVER (PARTITION BY ItemKey ORDER BY Date DESC) = 1
)
SELECT ItemKey, Date, Quantity, CAST(NULL AS DOUBLE) AS Ensemble FROM dense
UNION ALL
SELECT l.ItemKey, CAST(d AS DATE) AS Date, l.Quantity, l.Quantity AS Ensemble
FROM last l, unnest(generate_series(DATE '2025-06-01', DATE '2025-08-31', INTERVAL 1 DAY)) t(d)
"""


def demand_outliers(spark: SparkSession, folder: str, quantile: float = 0.99,
                    accuracy: int = 10_000) -> DataFrame:
    """Days whose quantity lies above the item's approximate 99th percentile.

    A review list before training: one-off bulk orders and data errors sit
    here. The per-item threshold comes from a mergeable quantile sketch and
    is joined back by item, so no item's days leave their partition.
    """
    dense = item_dense(spark, folder)
    limits = dense.groupBy("ItemKey").agg(
        F.percentile_approx("Quantity", quantile, accuracy).alias("threshold"),
        F.avg("Quantity").alias("mean_quantity"))
    flagged = dense.join(limits, "ItemKey").filter(F.col("Quantity") > F.col("threshold"))
    return flagged.select("ItemKey", "Date", "Quantity", "threshold",
                          F.try_divide(F.col("Quantity"), F.col("mean_quantity"))
                          .alias("times_mean"))
