"""Readers for the invoice fact table and its reference tables.

Every reader applies a declared schema instead of inferring one, so a file
with a drifted column type fails at read time rather than deep in a job.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dayfold.sources.schemas import (
    CURRENCY_RATES_SCHEMA,
    INVOICE_COLUMNS,
    INVOICE_LINES_SCHEMA,
    ITEM_CATALOG_SCHEMA,
    PUBLIC_HOLIDAYS_SCHEMA,
)


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return os.path.join(folder, f"{name}.parquet")


def nan_to_null(col: Column) -> Column:
    """Turn a floating-point not-a-number into SQL null."""
    return F.when(~F.isnan(col), col)


def _clean_invoice_frame(df: DataFrame) -> DataFrame:
    return df.select(
        *[nan_to_null(F.col(c)).alias(c) if c in ("InvoiceAmount", "Quantity")
          else F.col(c) for c in INVOICE_COLUMNS])


def read_invoice_lines(spark: SparkSession, path: str) -> DataFrame:
    """Full scan of the invoice fact table (Parquet) with the declared schema.

    Not-a-number amounts and quantities become null; text is left byte for
    byte as stored. Column pruning and filters above this reader reach the
    Parquet scan.
    """
    raw = spark.read.schema(INVOICE_LINES_SCHEMA).parquet(path)
    return _clean_invoice_frame(raw)


def read_invoice_lines_jdbc(spark: SparkSession, url: str, table: str,
                            properties: dict[str, str] | None = None,
                            partition_column: str = "InvoiceLineKey",
                            lower_bound: int | None = None,
                            upper_bound: int | None = None,
                            num_partitions: int = 64) -> DataFrame:
    """Read the invoice fact table over JDBC, split into parallel range reads.

    With bounds given, ``partition_column`` is cut into ``num_partitions``
    ranges that executors fetch in parallel; without them the read is one
    query. Connection details (user, password, driver) come from the caller.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if lower_bound is not None and upper_bound is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound))
                  .option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions)))
    raw = reader.load()
    typed = raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                         for f in INVOICE_LINES_SCHEMA.fields])
    return _clean_invoice_frame(typed)


def read_currency_rates(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CURRENCY_RATES_SCHEMA).parquet(path)


def read_public_holidays(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(PUBLIC_HOLIDAYS_SCHEMA).parquet(path)


def read_item_catalog(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(ITEM_CATALOG_SCHEMA).parquet(path)


class Tables:
    """The input tables of one warehouse folder, read on demand."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def invoice_lines(self) -> DataFrame:
        return read_invoice_lines(self.spark, table_path(self.folder, "invoice_lines"))

    def currency_rates(self) -> DataFrame:
        return read_currency_rates(self.spark, table_path(self.folder, "currency_rates"))

    def public_holidays(self) -> DataFrame:
        return read_public_holidays(self.spark, table_path(self.folder, "public_holidays"))

    def item_catalog(self) -> DataFrame:
        return read_item_catalog(self.spark, table_path(self.folder, "item_catalog"))
