"""Declared schemas of the input tables and of the declared output table."""

from pyspark.sql import types as T

INVOICE_LINES_SCHEMA = T.StructType([
    T.StructField("InvoiceLineKey", T.LongType(), False),
    T.StructField("InvoiceId", T.StringType(), False),
    T.StructField("LineNum", T.IntegerType(), False),
    T.StructField("DataAreaId", T.StringType(), False),
    T.StructField("CustomerKey", T.LongType(), True),
    T.StructField("ItemKey", T.LongType(), True),
    T.StructField("SalesRepKey", T.LongType(), True),
    T.StructField("InvoiceDate", T.TimestampNTZType(), True),
    T.StructField("CurrencyCode", T.StringType(), True),
    T.StructField("InvoiceAmount", T.DoubleType(), True),
    T.StructField("Quantity", T.DoubleType(), True),
    T.StructField("LineDescription", T.StringType(), True),
    T.StructField("LoadedAt", T.TimestampNTZType(), False),
])

INVOICE_COLUMNS = [f.name for f in INVOICE_LINES_SCHEMA.fields]

ITEM_CATALOG_SCHEMA = T.StructType([
    T.StructField("ItemKey", T.LongType(), False),
    T.StructField("ItemId", T.StringType(), False),
    T.StructField("ItemName", T.StringType(), False),
    T.StructField("ItemGroup", T.StringType(), True),
    T.StructField("UnitOfMeasure", T.StringType(), False),
    T.StructField("CreatedAt", T.TimestampNTZType(), False),
])

CURRENCY_RATES_SCHEMA = T.StructType([
    T.StructField("CurrencyCode", T.StringType(), False),
    T.StructField("RateToUsd", T.DoubleType(), False),
])

PUBLIC_HOLIDAYS_SCHEMA = T.StructType([
    T.StructField("HolidayDate", T.DateType(), False),
    T.StructField("CountryCode", T.StringType(), False),
    T.StructField("HolidayName", T.StringType(), False),
])

# Layout of the monthly customer-item forecast table in the warehouse.
FORECAST_TABLE_SCHEMA = T.StructType([
    T.StructField("CustomerKey", T.LongType(), True),
    T.StructField("ItemKey", T.LongType(), True),
    T.StructField("YearMonth", T.StringType(), True),
    T.StructField("FORECASTSALESAMOUNT", T.DoubleType(), True),
])

# Column types of the warehouse table, as JDBC DDL (YearMonth is CHAR(6)).
FORECAST_TABLE_JDBC_TYPES = (
    "CustomerKey BIGINT, ItemKey BIGINT, YearMonth CHAR(6), "
    "FORECASTSALESAMOUNT DOUBLE PRECISION")
