"""Jobs over raw invoice lines: the scan, each loading rule, and routing.

Each ``*_SQL`` constant states the job's result in DuckDB SQL over the same
tables; the tests compare the Spark job with it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayfold.operators.cleaning import (
    convert_currency,
    drop_missing_keys,
    drop_zero_amount,
    keep_currencies,
    normalize_key,
    parse_invoice_date,
    rule_reason,
    select_items,
)
from dayfold.plans.common import SELECTED_ITEMS, output_dir
from dayfold.sources.schemas import INVOICE_COLUMNS
from dayfold.sources.tables import Tables


def read_invoice_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored invoice line under the declared schema, NaN turned into null."""
    return Tables(spark, folder).invoice_lines()


READ_INVOICE_LINES_SQL = """
SELECT InvoiceLineKey, InvoiceId, LineNum, DataAreaId, CustomerKey, ItemKey, SalesRepKey,
       InvoiceDate, CurrencyCode,
       CASE WHEN isnan(InvoiceAmount) THEN NULL ELSE InvoiceAmount END AS InvoiceAmount,
       CASE WHEN isnan(Quantity) THEN NULL ELSE Quantity END AS Quantity,
       LineDescription, LoadedAt
FROM invoice_lines
"""


def drop_missing_keys_job(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that name both an item and a sales representative."""
    lines = Tables(spark, folder).invoice_lines()
    return drop_missing_keys(lines).select("InvoiceLineKey", "LoadedAt", "ItemKey", "SalesRepKey")


DROP_MISSING_KEYS_SQL = """
SELECT InvoiceLineKey, LoadedAt, ItemKey, SalesRepKey FROM invoice_lines
WHERE ItemKey IS NOT NULL AND SalesRepKey IS NOT NULL
"""


def drop_zero_amount_job(spark: SparkSession, folder: str) -> DataFrame:
    """Lines whose amount is not exactly zero (null and negative amounts stay)."""
    lines = Tables(spark, folder).invoice_lines()
    return drop_zero_amount(lines).select("InvoiceLineKey", "LoadedAt", "InvoiceAmount")


DROP_ZERO_AMOUNT_SQL = """
SELECT InvoiceLineKey, LoadedAt, InvoiceAmount FROM invoice_lines
WHERE InvoiceAmount IS NULL OR InvoiceAmount <> 0
"""


def select_items_job(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the busiest item and one ordinary item."""
    lines = Tables(spark, folder).invoice_lines()
    return select_items(lines, SELECTED_ITEMS).select("InvoiceLineKey", "LoadedAt", "ItemKey",
                                                      "Quantity")


SELECT_ITEMS_SQL = """
SELECT InvoiceLineKey, LoadedAt, ItemKey, Quantity FROM invoice_lines
WHERE ItemKey IN (5700000101, 5700000114)
"""


def keep_currencies_job(spark: SparkSession, folder: str) -> DataFrame:
    """Lines in an accepted currency, compared exactly."""
    lines = Tables(spark, folder).invoice_lines()
    return keep_currencies(lines).select("InvoiceLineKey", "LoadedAt", "CurrencyCode")


KEEP_CURRENCIES_SQL = """
SELECT InvoiceLineKey, LoadedAt, CurrencyCode FROM invoice_lines
WHERE CurrencyCode IN ('USD', 'EUR', 'INR', 'THB')
"""


def convert_currency_job(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted-currency lines with their amount in US dollars."""
    t = Tables(spark, folder)
    kept = keep_currencies(t.invoice_lines())
    return convert_currency(kept, t.currency_rates()).select(
        "InvoiceLineKey", "LoadedAt", "OriginalCurrency", "CurrencyCode", "AmountUsd")


CONVERT_CURRENCY_SQL = """
SELECT l.InvoiceLineKey, l.LoadedAt, l.CurrencyCode AS OriginalCurrency, 'USD' AS CurrencyCode,
       l.InvoiceAmount * r.RateToUsd AS AmountUsd
FROM invoice_lines l LEFT JOIN currency_rates r ON l.CurrencyCode = r.CurrencyCode
WHERE l.CurrencyCode IN ('USD', 'EUR', 'INR', 'THB')
"""


def normalize_key_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct item key with its plain digit-string rendering."""
    lines = Tables(spark, folder).invoice_lines()
    keys = lines.filter(F.col("ItemKey").isNotNull()).select("ItemKey").distinct()
    return keys.select("ItemKey", normalize_key(F.col("ItemKey")).alias("ItemKeyText"))


NORMALIZE_KEY_SQL = """
SELECT DISTINCT ItemKey, CAST(ItemKey AS VARCHAR) AS ItemKeyText
FROM invoice_lines WHERE ItemKey IS NOT NULL
"""


def parse_invoice_date_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every line with the calendar day of its invoice timestamp."""
    lines = Tables(spark, folder).invoice_lines()
    return parse_invoice_date(lines).select("InvoiceLineKey", "LoadedAt", "Date")


PARSE_INVOICE_DATE_SQL = """
SELECT InvoiceLineKey, LoadedAt, CAST(InvoiceDate AS DATE) AS Date FROM invoice_lines
"""


def route_lines(lines: DataFrame) -> DataFrame:
    """Every line with the first loading rule it breaks (``reason``), null if none."""
    return lines.withColumn("reason", rule_reason())


def invoice_line_validation(spark: SparkSession, folder: str,
                            out: str | None = None) -> DataFrame:
    """Route every stored line to the clean table or to quarantine with a reason.

    The tables are the folders ``route=clean`` and ``route=quarantine`` of one
    Parquet dataset under ``out``; the result is read back from them. Each is
    written by a pass of its own: lines then go straight to their file, while
    one pass for both would first sort each task's lines by table in memory.
    """
    out = out or output_dir(spark, "invoice_line_validation")
    routed = route_lines(Tables(spark, folder).invoice_lines()).select(*INVOICE_COLUMNS, "reason")
    passes = F.col("reason").isNull()
    for route, chosen in (("clean", passes), ("quarantine", ~passes)):
        routed.filter(chosen).write.mode("overwrite").parquet(os.path.join(out, f"route={route}"))
    return spark.read.parquet(out).select("InvoiceLineKey", "LoadedAt", "reason")


INVOICE_LINE_VALIDATION_SQL = """
SELECT InvoiceLineKey, LoadedAt,
  CASE WHEN ItemKey IS NULL THEN 'missing_item'
       WHEN SalesRepKey IS NULL THEN 'missing_sales_rep'
       WHEN InvoiceAmount = 0 THEN 'zero_amount'
       WHEN CurrencyCode IS NULL OR CurrencyCode NOT IN ('USD', 'EUR', 'INR', 'THB') THEN 'currency'
       WHEN InvoiceDate IS NULL THEN 'missing_date'
  END AS reason
FROM invoice_lines
"""
