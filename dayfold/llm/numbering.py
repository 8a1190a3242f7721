"""Gapless row numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rows of a group that one task sorts, on average.
BUCKET_ROWS = 50_000


def number_rows(rows: DataFrame, group: list[str], order: list[str], name: str) -> DataFrame:
    """Add ``name``, numbering the rows of each group (all rows, without group columns) from 0 without gaps.

    Rows are dealt into buckets by a hash of ``order``, numbered there, and
    moved up by the sizes of the buckets before, so no task holds a whole
    group. The numbers depend on the rows alone; rows that agree in ``group``
    and ``order`` share a bucket and may swap numbers. ``rows`` is read three
    times and should be stored.
    """
    buckets = rows.count() // BUCKET_ROWS + 1
    rows = rows.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    sizes = rows.groupBy(*group, "_bucket").agg(F.count("*").alias("_rows"))
    before = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(*group, "_bucket", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy(*group, "_bucket").orderBy(*order))
    return (rows.withColumn("_place", place).join(starts, [*group, "_bucket"])
            .withColumn(name, F.col("_start") + F.col("_place") - 1)
            .drop("_bucket", "_place", "_start"))
