"""Streaming jobs over the invoice-line feed.

``upsert_invoice_lines`` keeps a current-lines table (one row per line key,
its latest load) and ``stream_daily_demand`` keeps daily demand per item,
both from a stream of invoice-line files read in load order. Each
micro-batch merges into the previous committed snapshot; progress lives in
the stream checkpoint, so a stopped job resumes where it left off.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dayfold.operators.cleaning import ACCEPTED_CURRENCIES, latest_versions, passes_rules
from dayfold.sources.schemas import INVOICE_COLUMNS, INVOICE_LINES_SCHEMA
from dayfold.sources.tables import nan_to_null
from dayfold.streaming.snapshots import SnapshotStore

# Current lines are kept in blocks of this many consecutive line keys. A batch
# rewrites only the blocks it has lines of: the newest, and those of corrected lines.
BLOCK_KEYS = 8_000_000
# Files that a full block is written in.
BLOCK_FILES = 8

# Totals are kept as exact decimals: adding and withdrawing doubles would leave rounding errors behind.
EXACT = T.DecimalType(28, 10)
TOTAL = T.DecimalType(38, 10)

# What decides how much a line adds to daily demand; nothing else of a line is moved or stored for the totals.
DEMAND_COLUMNS = ("InvoiceLineKey", "LoadedAt", "ItemKey", "SalesRepKey", "InvoiceDate", "CurrencyCode",
                  "InvoiceAmount", "Quantity")
DEMAND_LINES_SCHEMA = T.StructType([INVOICE_LINES_SCHEMA[c] for c in DEMAND_COLUMNS])

DAILY_STATE_SCHEMA = T.StructType([
    T.StructField("ItemKey", T.LongType()), T.StructField("Date", T.DateType()),
    T.StructField("Quantity", TOTAL), T.StructField("lines", T.LongType()),
])


def read_invoice_stream(spark: SparkSession, path: str, files_per_batch: int | None = None):
    """Invoice-line files under ``path`` (a folder or a glob) as a stream."""
    reader = spark.readStream.schema(INVOICE_LINES_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    raw = reader.parquet(path)
    return raw.select(*[nan_to_null(F.col(c)).alias(c) if c in ("InvoiceAmount", "Quantity")
                        else F.col(c) for c in INVOICE_COLUMNS])


def merge_lines(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Current lines after a batch: the latest load of each line key wins.

    A batch row no later than the stored row leaves it unchanged (on equal
    load times the rows are copies of one load).
    """
    return latest_versions(current.unionByName(batch))


def _block(block_keys: int) -> Column:
    return F.floor(F.col("InvoiceLineKey") / F.lit(block_keys)).cast("long")


def touched_blocks(batch: DataFrame, block_keys: int) -> set[int]:
    """The blocks that the lines of ``batch`` belong to."""
    return {r[0] for r in batch.select(_block(block_keys)).distinct().collect()}


def _write_lines(store: SnapshotStore, version: int, lines: DataFrame, block_keys: int) -> None:
    lines = lines.withColumn("block", _block(block_keys))
    store.write_blocks("lines", version, lines.repartition("block", F.pmod("InvoiceLineKey", F.lit(BLOCK_FILES))))


def _contributions(lines: DataFrame, sign: float, codes: Sequence[str]) -> DataFrame:
    kept = lines.filter(passes_rules(codes))
    return kept.select("ItemKey", F.to_date("InvoiceDate").alias("Date"),
                       (F.coalesce(F.col("Quantity"), F.lit(0.0)) * F.lit(sign)).cast(EXACT).alias("Quantity"),
                       F.lit(int(sign)).cast("long").alias("lines"))


def daily_changes(before: DataFrame, after: DataFrame,
                  codes: Sequence[str] = ACCEPTED_CURRENCIES) -> DataFrame:
    """Per item and day, the change in quantity and line count between two states of the same lines.

    Lines that stay as they were cancel out exactly, so days without a change are absent.
    """
    changes = (_contributions(after, 1.0, codes).unionByName(_contributions(before, -1.0, codes))
               .groupBy("ItemKey", "Date")
               .agg(F.sum("Quantity").cast(TOTAL).alias("Quantity"), F.sum("lines").alias("lines")))
    return changes.filter((F.col("Quantity") != 0) | (F.col("lines") != 0))


def apply_changes(daily: DataFrame, changes: DataFrame) -> DataFrame:
    """Add the changes to the stored totals; days left with no line stay, with a count of 0."""
    return (daily.unionByName(changes).groupBy("ItemKey", "Date")
            .agg(F.sum("Quantity").cast(TOTAL).alias("Quantity"), F.sum("lines").alias("lines")))


def _month() -> Column:
    """The block of a daily total: its month, counted from year 0."""
    return (F.year("Date") * 12 + F.month("Date") - 1).cast("long")


def _run(stream: DataFrame, checkpoint: str, handler) -> None:
    query = (stream.writeStream.foreachBatch(handler)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def upsert_invoice_lines(spark: SparkSession, source: str, target: str,
                         files_per_batch: int | None = None,
                         block_keys: int = BLOCK_KEYS) -> SnapshotStore:
    """Stream ``source`` and upsert every batch into the current-lines table at ``target``."""
    store = SnapshotStore(spark, target)

    def handle(batch: DataFrame, batch_id: int) -> None:
        done = store.committed_version()
        if done is not None and batch_id <= done:
            return
        batch = batch.persist()
        blocks = touched_blocks(batch, block_keys)
        current = store.read_blocks("lines", INVOICE_LINES_SCHEMA, done, blocks)
        _write_lines(store, batch_id, merge_lines(current, batch), block_keys)
        store.commit(batch_id, {"lines": blocks})
        batch.unpersist()

    _run(read_invoice_stream(spark, source, files_per_batch),
         os.path.join(target, "_stream_checkpoint"), handle)
    return store


def stream_daily_demand(spark: SparkSession, source: str, target: str,
                        files_per_batch: int | None = None,
                        codes: Sequence[str] = ACCEPTED_CURRENCIES,
                        block_keys: int = BLOCK_KEYS) -> SnapshotStore:
    """Stream ``source`` and keep daily demand per item current at ``target``.

    Each batch updates the stored totals by the quantities it adds and the
    ones its corrected lines withdraw; no line is dropped for arriving late.
    Only the months that a batch changes are written again.
    """
    store = SnapshotStore(spark, target)

    def handle(batch: DataFrame, batch_id: int) -> None:
        done = store.committed_version()
        if done is not None and batch_id <= done:
            return
        batch = batch.select(*DEMAND_COLUMNS)
        blocks = touched_blocks(batch, block_keys)
        before = store.read_blocks("lines", DEMAND_LINES_SCHEMA, done, blocks)
        _write_lines(store, batch_id, merge_lines(before, batch), block_keys)
        after = spark.read.schema(DEMAND_LINES_SCHEMA).parquet(store.path("lines", batch_id))
        changes = daily_changes(before, after, codes).persist()
        months = {r[0] for r in changes.select(_month()).distinct().collect()}
        daily = store.read_blocks("daily", DAILY_STATE_SCHEMA, done, months)
        totals = apply_changes(daily, changes).withColumn("block", _month())
        store.write_blocks("daily", batch_id, totals.repartition("block"))
        store.commit(batch_id, {"lines": blocks, "daily": months})
        changes.unpersist()

    _run(read_invoice_stream(spark, source, files_per_batch),
         os.path.join(target, "_stream_checkpoint"), handle)
    return store


def current_lines(store: SnapshotStore) -> DataFrame:
    return store.read_blocks("lines", INVOICE_LINES_SCHEMA)


def current_daily_demand(store: SnapshotStore) -> DataFrame:
    daily = store.read_blocks("daily", DAILY_STATE_SCHEMA).filter(F.col("lines") > 0)
    return daily.select("ItemKey", "Date", F.col("Quantity").cast("double").alias("Quantity"))
