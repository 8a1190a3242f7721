"""Streaming upsert and daily totals survive a stop and restart unchanged."""

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from dayfold.plans.demand import LOAD_DAILY_DEMAND_SQL
from dayfold.plans.streams import INCREMENTAL_INVOICE_UPSERT_SQL
from dayfold.sources.tables import Tables
from dayfold.streaming.invoices import (
    current_daily_demand,
    current_lines,
    stream_daily_demand,
    upsert_invoice_lines,
)
from oracle import assert_same


def _landing_files(spark, folder, parts=4):
    """Split the stored lines into files by load time, as a loader would deliver them."""
    lines = Tables(spark, folder).invoice_lines()
    ranked = lines.withColumn("_part", F.ntile(parts).over(
        Window.orderBy("LoadedAt", "InvoiceLineKey")))
    out = tempfile.mkdtemp(prefix="run-landing-")
    paths = []
    for p in range(1, parts + 1):
        path = os.path.join(out, f"part-{p}")
        ranked.filter(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _stage(paths, upto, landing):
    os.makedirs(landing, exist_ok=True)
    for p in paths[:upto]:
        for name in os.listdir(p):
            if name.endswith(".parquet"):
                target = os.path.join(landing, f"{os.path.basename(p)}-{name}")
                if not os.path.exists(target):
                    os.link(os.path.join(p, name), target)


def test_upsert_stop_and_restart(spark, small_dir):
    paths = _landing_files(spark, small_dir)
    work = tempfile.mkdtemp(prefix="run-upsert-")
    landing, target = os.path.join(work, "landing"), os.path.join(work, "target")
    _stage(paths, 2, landing)
    upsert_invoice_lines(spark, landing, target, files_per_batch=1)
    _stage(paths, 4, landing)
    store = upsert_invoice_lines(spark, landing, target, files_per_batch=1)
    assert store.committed_version() == 3
    assert_same(current_lines(store), INCREMENTAL_INVOICE_UPSERT_SQL, small_dir)


def test_upsert_rewrites_only_the_blocks_of_its_lines(spark, small_dir, tmp_path):
    landing, target = str(tmp_path / "landing"), str(tmp_path / "target")
    lines = Tables(spark, small_dir).invoice_lines()
    lines.write.parquet(landing)
    low, high = lines.agg(F.min("InvoiceLineKey"), F.max("InvoiceLineKey")).first()
    size = (high - low) // 10 + 1
    before = current_lines(upsert_invoice_lines(spark, landing, target, block_keys=size)).count()
    fixed = lines.filter(F.col("InvoiceLineKey") == low).limit(1).withColumn(
        "LoadedAt", F.lit("2030-01-01").cast("timestamp_ntz")).withColumn("Quantity", F.lit(-7.0))
    fixed.write.mode("append").parquet(landing)
    store = upsert_invoice_lines(spark, landing, target, block_keys=size)
    blocks = [n for n in os.listdir(store.path("lines", 1)) if n.startswith("block=")]
    assert blocks == [f"block={low // size}"]
    assert len([n for n in os.listdir(store.path("lines", 0)) if n.startswith("block=")]) > 5
    assert current_lines(store).count() == before
    assert [r["Quantity"] for r in current_lines(store).filter(F.col("InvoiceLineKey") == low).collect()] == [-7.0]


def test_daily_totals_stop_and_restart(spark, small_dir):
    paths = _landing_files(spark, small_dir)
    work = tempfile.mkdtemp(prefix="run-daily-")
    landing, target = os.path.join(work, "landing"), os.path.join(work, "target")
    _stage(paths, 1, landing)
    stream_daily_demand(spark, landing, target, files_per_batch=1)
    _stage(paths, 4, landing)
    store = stream_daily_demand(spark, landing, target, files_per_batch=2)
    assert_same(current_daily_demand(store), LOAD_DAILY_DEMAND_SQL, small_dir, abs_=1e-6)


def test_corrections_leave_exact_totals_and_other_months_alone(spark, tmp_path, small_dir):
    landing, target = str(tmp_path / "landing"), str(tmp_path / "target")
    line = Tables(spark, small_dir).invoice_lines().filter("InvoiceAmount > 0 AND ItemKey IS NOT NULL AND SalesRepKey IS NOT NULL").limit(1)

    def deliver(rows, loaded):
        new = spark.createDataFrame(rows, "key long, day string, n double, paid double")
        (new.crossJoin(line).withColumns({
            "InvoiceLineKey": F.col("key"), "InvoiceDate": F.col("day").cast(line.schema["InvoiceDate"].dataType),
            "Quantity": F.col("n"), "InvoiceAmount": F.col("paid"), "CurrencyCode": F.lit("AZN"),
            "LoadedAt": F.lit(loaded).cast("timestamp_ntz")}).select(*line.columns).coalesce(1).write.mode("append").parquet(landing))
        return stream_daily_demand(spark, landing, target, codes=["AZN"])

    deliver([(1, "2024-01-05", 0.1, 5.0), (2, "2024-01-05", 1e15, 5.0), (3, "2024-02-01", 0.2, 5.0), (4, "2024-03-01", 3.0, 5.0)], "2024-04-01")
    # Line 2 shrinks; line 4 no longer counts, so its month has no demand left.
    store = deliver([(2, "2024-01-05", 0.2, 5.0), (4, "2024-03-01", 3.0, 0.0)], "2024-04-02")
    assert {(str(r["Date"]), r["Quantity"]) for r in current_daily_demand(store).collect()} == {("2024-01-05", 0.3), ("2024-02-01", 0.2)}
    written = {n for n in os.listdir(store.path("daily", 1)) if n.startswith("block=")}
    assert written == {f"block={2024 * 12}", f"block={2024 * 12 + 2}"}


def test_daily_totals_store_only_what_decides_them(spark, small_dir, tmp_path):
    landing, target = str(tmp_path / "landing"), str(tmp_path / "target")
    Tables(spark, small_dir).invoice_lines().write.parquet(landing)
    store = stream_daily_demand(spark, landing, target)
    stored = set(spark.read.parquet(store.path("lines", 0)).columns) - {"block"}
    assert stored == {"InvoiceLineKey", "LoadedAt", "ItemKey", "SalesRepKey", "InvoiceDate", "CurrencyCode",
                      "InvoiceAmount", "Quantity"}
