"""How monthly demand still changes after a month has ended.

Lines are loaded late and corrected for months, so the end of a history looks
lower or higher than it will turn out. The report shows how much, to choose a
last day of history that is safe to train on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayfold.functions.columns import month_start
from dayfold.operators.cleaning import passes_rules
from dayfold.operators.series import HISTORY_END, HISTORY_START, DateLike, history_range
from dayfold.sources.tables import Tables

# Days after the end of a month at which its demand is looked at, by column.
LOOKS = {"at_close": 0, "after_30_days": 30, "after_90_days": 90}
_LINE_COLUMNS = ("ItemKey", "SalesRepKey", "InvoiceDate", "CurrencyCode", "InvoiceAmount", "Quantity")


def line_versions(lines: DataFrame) -> DataFrame:
    """Every version of every line with ``replaced_at``, the load time of the next one (null for the last).

    Copies of a version count once and are merged before the shuffle, so a
    line's group holds its distinct versions only.
    """
    versions = lines.groupBy("InvoiceLineKey").agg(
        F.sort_array(F.collect_set(F.struct("LoadedAt", *_LINE_COLUMNS))).alias("_v"))
    timed = F.transform("_v", lambda v, i: v.withField("replaced_at", F.get("_v", i + 1)["LoadedAt"]))
    return versions.select(F.explode(timed).alias("_v")).select("_v.*")


def demand_revisions(spark: SparkSession, folder: str, start: DateLike = HISTORY_START,
                     end: DateLike = HISTORY_END) -> DataFrame:
    """Each item's monthly demand as known when the month ended, 30 and 90 days later, and now."""
    known = line_versions(Tables(spark, folder).invoice_lines()).filter(passes_rules())
    known = history_range(known.withColumn("Date", F.to_date("InvoiceDate")), start, end)
    known = known.withColumn("Month", month_start(F.col("Date")))
    closed = F.add_months("Month", 1)
    valid = {name: (F.col("LoadedAt") < F.date_add(closed, days).cast("timestamp_ntz"))
             & F.coalesce(F.col("replaced_at") >= F.date_add(closed, days).cast("timestamp_ntz"), F.lit(True))
             for name, days in LOOKS.items()} | {"latest": F.col("replaced_at").isNull()}
    seen = F.lit(False)
    for holds in valid.values():
        seen = seen | holds
    return known.filter(seen).groupBy("ItemKey", "Month").agg(
        *[F.coalesce(F.sum(F.when(holds, F.col("Quantity"))), F.lit(0.0)).alias(name) for name, holds in valid.items()])


DEMAND_REVISIONS_SQL = """
WITH looks AS (
  SELECT CAST(m AS DATE) AS Month, name, m + INTERVAL 1 MONTH + to_days(days) AS seen_at
  FROM generate_series(TIMESTAMP '2022-01-01', TIMESTAMP '2025-05-01', INTERVAL 1 MONTH) s(m),
       (VALUES ('at_close', 0), ('after_30_days', 30), ('after_90_days', 90), ('latest', 99999)) l(name, days)
), known AS (
  SELECT looks.Month, name, i.* FROM invoice_lines i JOIN looks ON i.LoadedAt < seen_at
  QUALIFY row_number() OVER (PARTITION BY looks.Month, name, InvoiceLineKey ORDER BY LoadedAt DESC) = 1
), kept AS (
  SELECT ItemKey, Month, name, CASE WHEN isnan(Quantity) THEN NULL ELSE Quantity END AS Quantity FROM known
  WHERE CAST(date_trunc('month', InvoiceDate) AS DATE) = Month AND ItemKey IS NOT NULL AND SalesRepKey IS NOT NULL
    AND (InvoiceAmount IS NULL OR InvoiceAmount <> 0) AND CurrencyCode IN ('USD', 'EUR', 'INR', 'THB')
)
SELECT ItemKey, Month,
       coalesce(sum(Quantity) FILTER (name = 'at_close'), 0.0) AS at_close,
       coalesce(sum(Quantity) FILTER (name = 'after_30_days'), 0.0) AS after_30_days,
       coalesce(sum(Quantity) FILTER (name = 'after_90_days'), 0.0) AS after_90_days,
       coalesce(sum(Quantity) FILTER (name = 'latest'), 0.0) AS latest
FROM kept GROUP BY 1, 2
"""
