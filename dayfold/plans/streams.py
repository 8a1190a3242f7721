"""Streaming jobs over a warehouse folder's invoice-line table.

The invoice table is read as a file stream; on a live system the same jobs
point at the landing folder the loader writes new line files to.

Each ``*_SQL`` constant states the job's final result in DuckDB SQL over the
same tables; the tests compare the Spark job with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dayfold.plans.common import output_dir
from dayfold.plans.demand import LOAD_DAILY_DEMAND_SQL
from dayfold.sources.tables import table_path
from dayfold.streaming.invoices import (
    current_daily_demand,
    current_lines,
    stream_daily_demand,
    upsert_invoice_lines,
)


def invoice_stream_source(folder: str) -> str:
    """A stream path covering the folder's invoice-line table file(s)."""
    return table_path(folder, "invoice_lines").replace("invoice_lines.parquet",
                                                       "invoice_lines*.parquet")


def incremental_invoice_upsert(spark: SparkSession, folder: str, target: str | None = None,
                               files_per_batch: int | None = None) -> DataFrame:
    """Stream the invoice lines and upsert them into a current-lines table."""
    target = target or output_dir(spark, "incremental_invoice_upsert")
    store = upsert_invoice_lines(spark, invoice_stream_source(folder), target, files_per_batch)
    return current_lines(store)


INCREMENTAL_INVOICE_UPSERT_SQL = """
SELECT InvoiceLineKey, InvoiceId, LineNum, DataAreaId, CustomerKey, ItemKey, SalesRepKey,
       InvoiceDate, CurrencyCode,
       CASE WHEN isnan(InvoiceAmount) THEN NULL ELSE InvoiceAmount END AS InvoiceAmount,
       CASE WHEN isnan(Quantity) THEN NULL ELSE Quantity END AS Quantity,
       LineDescription, LoadedAt
FROM invoice_lines
QUALIFY row_number() OVER (PARTITION BY InvoiceLineKey ORDER BY LoadedAt DESC) = 1
"""


def streaming_daily_demand(spark: SparkSession, folder: str, target: str | None = None,
                           files_per_batch: int | None = None) -> DataFrame:
    """Stream the invoice lines and keep daily demand per item current."""
    target = target or output_dir(spark, "streaming_daily_demand")
    store = stream_daily_demand(spark, invoice_stream_source(folder), target, files_per_batch)
    return current_daily_demand(store)


STREAMING_DAILY_DEMAND_SQL = LOAD_DAILY_DEMAND_SQL
