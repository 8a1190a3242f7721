"""CSV and table round trips, repeatable noise and approximate aggregates."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from dayfold.functions.columns import hashed_normal
from dayfold.plans import demand, evaluation, features, warehouse
from dayfold.sources.sinks import read_csv, write_csv


def test_csv_round_trip_keeps_rows_and_types(spark, small_dir):
    table = features.item_sparse_features(spark, small_dir)
    path = tempfile.mkdtemp(prefix="run-csv-")
    write_csv(table, path)
    write_csv(table, path)
    back = read_csv(spark, path, table.schema)
    assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in table.schema]
    assert back.count() == table.count()
    assert back.exceptAll(table).count() == 0
    assert table.exceptAll(back).count() == 0


def test_forecast_table_is_replaced(spark, small_dir):
    rows = spark.createDataFrame([(1, 2, "202506", 3.5)],
                                 "CustomerKey long, ItemKey long, YearMonth string, "
                                 "FORECASTSALESAMOUNT double")
    before = warehouse.replace_forecast_table(spark, rows, "forecast_replace_check")
    assert before.count() == 1
    after = warehouse.write_forecast_table(spark, small_dir, "forecast_replace_check")
    assert after.count() == demand.monthly_sales_amount(spark, small_dir).count()
    assert after.filter((F.col("CustomerKey") == 1) & (F.col("ItemKey") == 2)).count() == 0
    assert {len(r["YearMonth"]) for r in after.select("YearMonth").distinct().collect()} == {6}


def test_hashed_normal_is_repeatable_and_standard(spark):
    df = spark.range(200_000).select(F.col("id"), F.date_add(F.lit(dt.date(2025, 6, 1)),
                                                             (F.col("id") % 92).cast("int"))
                                     .alias("d"))
    z = df.select("id", hashed_normal(7, F.col("id"), F.col("d")).alias("z"))
    stats = z.agg(F.avg("z"), F.stddev("z")).first()
    assert abs(stats[0]) < 0.01 and abs(stats[1] - 1) < 0.01
    again = df.repartition(13).select("id", hashed_normal(7, F.col("id"), F.col("d")).alias("z"))
    assert z.exceptAll(again).count() == 0


def test_proportional_noise_within_tolerance(spark, mid_dir):
    out = evaluation.proportional_noise_job(spark, mid_dir).filter(F.col("pred") > 0)
    rel = out.select((F.col("noisy") / F.col("pred") - 1).alias("r"))
    n, mean, std = rel.agg(F.count("r"), F.avg("r"), F.stddev("r")).first()
    if n >= 10_000:
        assert abs(mean) <= 0.002 and abs(std - 0.05) <= 0.002
    zero = evaluation.proportional_noise_job(spark, mid_dir).filter(F.col("pred") == 0)
    assert zero.filter(F.col("noisy") != 0).count() == 0


def test_approx_quantiles_rank_tolerance(spark, small_dir):
    approx = {r["ItemKey"]: r for r in demand.approx_daily_demand_quantiles(spark, small_dir).collect()}
    dense = demand.fill_calendar_job(spark, small_dir).toPandas()
    for item, grp in dense.groupby("ItemKey"):
        values = sorted(grp["Quantity"])
        n = len(values)
        row = approx[item]
        assert row["n"] == n and row["p50"] <= row["p90"] <= row["p99"]
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = -(-q * n // 1)
            ranks = [i + 1 for i, v in enumerate(values) if v == row[col]]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("scale", ["small_dir", "mid_dir"])
def test_approx_distinct_customers_within_ten_percent(spark, scale, request):
    small_dir = request.getfixturevalue(scale)
    approx = demand.approx_distinct_customers(spark, small_dir)
    from dayfold.plans.common import cleaned_lines
    exact = (cleaned_lines(spark, small_dir)
             .groupBy("ItemKey", F.trunc("Date", "month").alias("YearMonth"))
             .agg(F.countDistinct("CustomerKey").alias("exact"), F.count(F.lit(1)).alias("n")))
    joined = approx.join(exact, ["ItemKey", "YearMonth"]).collect()
    assert len(joined) == approx.count() == exact.count()
    for r in joined:
        assert abs(r["customers"] - r["exact"]) <= 0.1 * r["exact"]
        assert r["lines"] == r["n"]
