"""Writers: CSV exports, catalog tables and JDBC tables.

Every writer replaces its target in full, so a rerun after a failure leaves
the same contents as one clean run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def sort_series(df: DataFrame, cols) -> DataFrame:
    """Ascending by ``cols`` with nulls last: the order of a written report."""
    return df.orderBy(*[F.asc_nulls_last(c) for c in cols])


def write_csv(df: DataFrame, path: str, single_file: bool = False,
              order_by=None) -> None:
    """Write ``df`` as a CSV folder with one header row per file, replacing it.

    Dates are written as ``yyyy-MM-dd``. ``order_by`` sorts the output (a
    range-partitioned sort, so files come out in key order); ``single_file``
    merges the output into one file, for small reports only.
    """
    out = sort_series(df, order_by) if order_by else df
    out = out.coalesce(1) if single_file else out
    (out.write.mode("overwrite").option("header", True)
     .option("dateFormat", "yyyy-MM-dd").csv(path))


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV folder written by :func:`write_csv` with a declared schema."""
    return (spark.read.option("header", True).option("dateFormat", "yyyy-MM-dd")
            .schema(schema).csv(path))


def replace_table(df: DataFrame, name: str, fmt: str = "parquet") -> None:
    """Replace the catalog table ``name`` with the rows of ``df``."""
    df.write.mode("overwrite").format(fmt).saveAsTable(name)


def ensure_table(spark: SparkSession, name: str, schema: T.StructType,
                 fmt: str = "parquet", path: str | None = None) -> None:
    """Create the catalog table ``name`` with ``schema`` if it does not exist.

    With ``path`` the table's files live there (an external table) instead of
    under the session's warehouse folder.
    """
    if not spark.catalog.tableExists(name):
        writer = spark.createDataFrame([], schema).write.format(fmt).mode("ignore")
        if path:
            writer = writer.option("path", path)
        writer.saveAsTable(name)


def write_jdbc_table(df: DataFrame, url: str, table: str,
                     properties: dict[str, str] | None = None,
                     column_types: str | None = None, truncate: bool = True) -> None:
    """Replace a warehouse table over JDBC.

    With ``truncate`` the existing table keeps its definition and only its
    rows are replaced; ``column_types`` gives the DDL types used when the
    table has to be created.
    """
    writer = (df.write.format("jdbc").mode("overwrite").option("url", url)
              .option("dbtable", table).option("truncate", str(truncate).lower()))
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()


def ensure_jdbc_table(spark: SparkSession, url: str, table: str, schema: T.StructType,
                      properties: dict[str, str] | None = None,
                      column_types: str | None = None) -> None:
    """Create a warehouse table over JDBC if it is absent (an existing one is kept)."""
    writer = (spark.createDataFrame([], schema).write.format("jdbc").mode("ignore")
              .option("url", url).option("dbtable", table))
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()
