"""Jobs that fill the warehouse's monthly customer-item forecast table.

The table has the declared layout ``(CustomerKey, ItemKey, YearMonth
CHAR(6), FORECASTSALESAMOUNT)``. Tables are replaced in full, so a rerun
never leaves a mix of old and new rows.

Each ``*_SQL`` constant states the job's result in DuckDB SQL over the same
tables; the tests compare the Spark job with it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayfold.operators.series import HISTORY_END, date_lit
from dayfold.plans.common import cleaned_lines
from dayfold.plans.demand import CLEAN_LINES_CTE, monthly_sales_amount
from dayfold.plans.pooled import pooled_model_scaled_by_series
from dayfold.sources.schemas import FORECAST_TABLE_SCHEMA
from dayfold.sources.sinks import ensure_table

# Name of the warehouse table the monthly forecast replaces.
FORECAST_TABLE = "monthly_sales_forecast"


def table_location(spark: SparkSession, name: str) -> str:
    """The folder of catalog table ``name``, the same in every session: in the output root or the warehouse."""
    root = spark.conf.get("spark.dayfold.output.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    return os.path.join(root, "dayfold_tables", name)


def replace_forecast_table(spark: SparkSession, rows: DataFrame,
                           name: str = FORECAST_TABLE) -> DataFrame:
    """Replace catalog table ``name`` with ``rows`` in the declared layout; read it back."""
    typed = rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                          for f in FORECAST_TABLE_SCHEMA.fields])
    location = table_location(spark, name)
    ensure_table(spark, name, FORECAST_TABLE_SCHEMA, path=location)
    typed.write.mode("overwrite").option("path", location).saveAsTable(name)
    return spark.table(name)


def write_forecast_table(spark: SparkSession, folder: str,
                         name: str = FORECAST_TABLE) -> DataFrame:
    """Replace the forecast table with monthly customer-item US-dollar amounts."""
    amounts = monthly_sales_amount(spark, folder).withColumnRenamed(
        "SalesAmountUsd", "FORECASTSALESAMOUNT")
    return replace_forecast_table(spark, amounts, name)


WRITE_FORECAST_TABLE_SQL = "WITH" + CLEAN_LINES_CTE + """
SELECT CustomerKey, ItemKey, strftime(InvoiceDate, '%Y%m') AS YearMonth,
       sum(AmountUsd) AS FORECASTSALESAMOUNT
FROM kept WHERE CustomerKey IS NOT NULL GROUP BY 1, 2, 3
"""


def monthly_customer_amounts(quantities: DataFrame, lines: DataFrame, window_end=HISTORY_END,
                             window_days: int = 90) -> DataFrame:
    """Spread each item's daily quantity forecast to customers as monthly amounts.

    Each customer's share of the item's quantity and the item's average
    US-dollar price per unit come from the sales of the last ``window_days``
    days up to the item's own last sale, so an item that has rested keeps its
    customers. Credit lines are left out, which keeps shares and prices
    positive. A customer's amount is the item's forecast quantity for the
    month times share and price; an item's shares sum to one.
    """
    end = date_lit(window_end)
    sales = lines.filter(F.col("CustomerKey").isNotNull() & (F.col("Quantity") > 0)
                         & (F.col("AmountUsd") > 0) & (F.col("Date") <= end))
    last = sales.groupBy("ItemKey").agg(F.max("Date").alias("_last"))
    per_customer = (sales.join(last, "ItemKey").filter(F.col("Date") > F.date_sub("_last", window_days))
                    .groupBy("ItemKey", "CustomerKey")
                    .agg(F.sum("Quantity").alias("_q"), F.sum("AmountUsd").alias("_a")))
    totals = per_customer.groupBy("ItemKey").agg(
        F.sum("_q").alias("_item_q"), (F.sum("_a") / F.sum("_q")).alias("_price"))
    shares = per_customer.join(totals, "ItemKey").select(
        "ItemKey", "CustomerKey", (F.col("_q") / F.col("_item_q")).alias("_share"), "_price")
    monthly = (quantities.groupBy("ItemKey", F.date_format("Date", "yyyyMM").alias("YearMonth"))
               .agg(F.sum("Quantity").alias("_fq")))
    joined = monthly.join(shares, "ItemKey")
    return joined.select("CustomerKey", "ItemKey", "YearMonth",
                         (F.col("_fq") * F.col("_share") * F.col("_price"))
                         .alias("FORECASTSALESAMOUNT"))


def monthly_forecast_table_write(spark: SparkSession, folder: str,
                                 name: str = FORECAST_TABLE) -> DataFrame:
    """Forecast monthly customer-item amounts from the pooled model and replace the table."""
    rows = monthly_customer_amounts(pooled_model_scaled_by_series(spark, folder), cleaned_lines(spark, folder))
    return replace_forecast_table(spark, rows, name)
