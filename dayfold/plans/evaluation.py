"""Jobs for splits, target scaling, error metrics, blend weights and forecast
post-processing, run on the gap-filled item series.

The blend and weighting jobs use three naive forecasters (previous value,
value a week back, mean of the previous week) as members, so the weighting
and blending logic can be checked exactly without a fitted model.

Each ``*_SQL`` constant states the job's result in DuckDB SQL over the same
tables; the tests compare the Spark job with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dayfold.functions.columns import clip_at_zero
from dayfold.operators.evaluation import (
    NAIVE_METHODS,
    VALIDATION_END,
    blend,
    decay_factor,
    error_metrics,
    forecast_comparison,
    inverse_mse_weights,
    naive_predictions,
    proportional_noise,
    quantile_match,
    round_up,
    split_by_date,
    split_by_fraction,
    split_counts,
    standardize_target,
    to_long,
    unscale,
    weekly_adjustment,
)
from dayfold.operators.series import (
    HORIZON_END,
    HORIZON_START,
    as_date,
    date_lit,
    latest_rows,
    per_series_days,
)
from dayfold.plans.common import item_dense
from dayfold.plans.demand import DAILY_CTE, DENSE_CTE
from dayfold.plans.features import SPARSE_FEATURES_CTE, item_sparse_features, residual_std

HORIZON_DAYS = (as_date(HORIZON_END) - as_date(HORIZON_START)).days + 1


def split_by_date_job(spark: SparkSession, folder: str) -> DataFrame:
    return split_by_date(item_dense(spark, folder)).select("ItemKey", "Date", "split")


def split_by_fraction_job(spark: SparkSession, folder: str) -> DataFrame:
    return split_by_fraction(item_sparse_features(spark, folder)).select("ItemKey", "Date",
                                                                         "split")


def split_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return split_counts(split_by_date(item_dense(spark, folder)))


def standardize_target_job(spark: SparkSession, folder: str) -> DataFrame:
    scaled = standardize_target(split_by_date(item_dense(spark, folder)))
    return scaled.select("ItemKey", "Date", "Quantity", "train_mean", "train_std", "y_scaled")


def unscale_job(spark: SparkSession, folder: str) -> DataFrame:
    scaled = standardize_target(split_by_date(item_dense(spark, folder)))
    return scaled.select("ItemKey", "Date", unscale(F.col("y_scaled")).alias("y"))


def regression_metrics_job(spark: SparkSession, folder: str) -> DataFrame:
    """Validation and test error of a previous-day stand-in prediction per item."""
    dense = split_by_date(item_dense(spark, folder))
    w = Window.partitionBy("ItemKey").orderBy("Date")
    scored = dense.withColumn("pred", F.lag("Quantity", 1).over(w)).filter(
        F.col("split").isin("validation", "test"))
    return error_metrics(scored, ["ItemKey", "split"], "Quantity", "pred")


def naive_baseline_metrics(spark: SparkSession, folder: str,
                           test_after: str = VALIDATION_END) -> DataFrame:
    """Test error of three naive forecasts per item: the bar a model must clear."""
    preds = naive_predictions(item_dense(spark, folder))
    test = preds.filter(F.col("Date") > date_lit(test_after))
    long = to_long(test, ["ItemKey", "Date", "Quantity"], NAIVE_METHODS)
    return error_metrics(long, ["ItemKey", "method"], "Quantity", "prediction").drop("rmse")


def _member_weights(spark: SparkSession, folder: str) -> DataFrame:
    preds = naive_predictions(item_dense(spark, folder))
    val = preds.filter(F.col("Date").between(date_lit("2025-01-01"), date_lit(VALIDATION_END)))
    val = val.na.drop(subset=list(NAIVE_METHODS))
    long = to_long(val, ["ItemKey", "Date", "Quantity"], NAIVE_METHODS, "member")
    e = F.col("Quantity") - F.col("prediction")
    scores = long.groupBy("ItemKey", "member").agg(F.avg(e * e).alias("mse"))
    return inverse_mse_weights(scores, ["ItemKey"], "member", "mse")


def inverse_mse_weights_job(spark: SparkSession, folder: str) -> DataFrame:
    """Blend weights of three stand-in members from their validation error."""
    return _member_weights(spark, folder)


def blend_job(spark: SparkSession, folder: str, test_after: str = VALIDATION_END) -> DataFrame:
    """Weighted blend of the clipped stand-in members on test days."""
    weights = _member_weights(spark, folder)
    wide = weights.groupBy("ItemKey").pivot("member", list(NAIVE_METHODS)).agg(
        F.first("weight"))
    wide = wide.select("ItemKey", *[F.col(m).alias(f"w_{m}") for m in NAIVE_METHODS])
    preds = naive_predictions(item_dense(spark, folder))
    test = preds.filter(F.col("Date") > date_lit(test_after)).na.drop(subset=list(NAIVE_METHODS))
    joined = test.join(wide, "ItemKey")
    ens = blend([F.col(m) for m in NAIVE_METHODS], [F.col(f"w_{m}") for m in NAIVE_METHODS])
    return joined.select("ItemKey", "Date", ens.alias("Ensemble"), *NAIVE_METHODS)


def clip_and_round_job(spark: SparkSession, folder: str,
                       test_after: str = VALIDATION_END) -> DataFrame:
    """A 7-day-mean stand-in forecast floored at zero and rounded up."""
    preds = naive_predictions(item_dense(spark, folder))
    test = preds.filter((F.col("Date") > date_lit(test_after)) & F.col("mean_7").isNotNull())
    clipped = clip_at_zero(F.col("mean_7"))
    return test.select("ItemKey", "Date", F.col("mean_7").alias("x"), clipped.alias("clipped"),
                       round_up(clipped).alias("rounded"))


def weekly_adjustment_job(spark: SparkSession, folder: str) -> DataFrame:
    """The weekday-shaped, decaying adjustment of each item over the horizon."""
    sigma = residual_std(spark, folder).filter(F.col("sigma").isNotNull())
    days = per_series_days(sigma)
    return days.select("ItemKey", "Date", F.col("step").cast("int"),
                       decay_factor(F.col("step"), HORIZON_DAYS).alias("decay"),
                       weekly_adjustment(F.col("sigma"), F.col("Date"), F.col("step"),
                                         HORIZON_DAYS).alias("adjustment"))


def _mean_last_30_forecast(spark: SparkSession, folder: str) -> DataFrame:
    last = latest_rows(item_dense(spark, folder), 30, ["ItemKey"])
    level = last.groupBy("ItemKey").agg(F.avg("Quantity").alias("pred"))
    return per_series_days(level, step_col=None).select("ItemKey", "Date", "pred")


def proportional_noise_job(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """A held 30-day-mean forecast with repeatable 5% proportional Gaussian noise."""
    fc = _mean_last_30_forecast(spark, folder)
    return fc.select("ItemKey", "Date", "pred",
                     proportional_noise(F.col("pred"), seed, [F.col("ItemKey"), F.col("Date")])
                     .alias("noisy"))


def forecast_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast period, day count, total and daily mean per item."""
    fc = _mean_last_30_forecast(spark, folder)
    agg = fc.groupBy("ItemKey").agg(F.min("Date").alias("first_date"),
                                    F.max("Date").alias("last_date"),
                                    F.count(F.lit(1)).alias("days"), F.sum("pred").alias("total"))
    return agg.withColumn("daily_mean", F.col("total") / F.col("days"))


def forecast_comparison_job(spark: SparkSession, folder: str) -> DataFrame:
    """Long table of recent actuals, test predictions and forecast, for charts."""
    fc = _mean_last_30_forecast(spark, folder).withColumnRenamed("pred", "Quantity")
    return forecast_comparison(item_dense(spark, folder), blend_job(spark, folder), fc)


def quantile_match_job(spark: SparkSession, folder: str) -> DataFrame:
    """Map each item's first-quarter 2025 days onto its distribution up to 2024."""
    dense = item_dense(spark, folder)
    values = dense.filter(F.col("Date").between(date_lit("2025-01-01"), date_lit("2025-03-31")))
    reference = dense.filter(F.col("Date") <= date_lit("2024-12-31"))
    out = quantile_match(values, reference, ["ItemKey"])
    return out.select("ItemKey", "Date", F.col("Quantity").alias("value"), "matched")


# ---------------------------------------------------------------------------
# DuckDB statements of the same results.

_SPLIT = """CASE WHEN Date <= DATE '2024-12-31' THEN 'train'
  WHEN Date <= DATE '2025-03-31' THEN 'validation' ELSE 'test' END"""

_W = "PARTITION BY ItemKey ORDER BY Date"

_NAIVE_CTE = DENSE_CTE + f""",
naive AS (
  SELECT ItemKey, Date, Quantity, lag(Quantity, 1) OVER ({_W}) AS last_value,
    lag(Quantity, 7) OVER ({_W}) AS seasonal_7,
    avg(Quantity) OVER ({_W} ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS mean_7
  FROM dense
), weights_in AS (
  SELECT ItemKey, 'last_value' AS member, avg((Quantity - last_value) ^ 2) AS mse FROM naive
  WHERE Date BETWEEN DATE '2025-01-01' AND DATE '2025-03-31'
    AND last_value IS NOT NULL AND seasonal_7 IS NOT NULL AND mean_7 IS NOT NULL GROUP BY 1
  UNION ALL
  SELECT ItemKey, 'seasonal_7', avg((Quantity - seasonal_7) ^ 2) FROM naive
  WHERE Date BETWEEN DATE '2025-01-01' AND DATE '2025-03-31'
    AND last_value IS NOT NULL AND seasonal_7 IS NOT NULL AND mean_7 IS NOT NULL GROUP BY 1
  UNION ALL
  SELECT ItemKey, 'mean_7', avg((Quantity - mean_7) ^ 2) FROM naive
  WHERE Date BETWEEN DATE '2025-01-01' AND DATE '2025-03-31'
    AND last_value IS NOT NULL AND seasonal_7 IS NOT NULL AND mean_7 IS NOT NULL GROUP BY 1
), weights AS (
  SELECT ItemKey, member, mse,
    CASE WHEN sum(CASE WHEN mse = 0 THEN 1 ELSE 0 END) OVER (PARTITION BY ItemKey) > 0
         THEN CASE WHEN mse = 0
                   THEN 1.0 / sum(CASE WHEN mse = 0 THEN 1 ELSE 0 END) OVER (PARTITION BY ItemKey)
                   ELSE 0.0 END
         ELSE (1.0 / mse) / sum(1.0 / mse) OVER (PARTITION BY ItemKey) END AS weight
  FROM weights_in
), blended AS (
  SELECT n.ItemKey, n.Date,
    greatest(0.0, wl.weight * greatest(n.last_value, 0.0) + ws.weight * greatest(n.seasonal_7, 0.0)
             + wm.weight * greatest(n.mean_7, 0.0)) AS Ensemble,
    n.last_value, n.seasonal_7, n.mean_7
  FROM naive n
  JOIN weights wl ON wl.ItemKey = n.ItemKey AND wl.member = 'last_value'
  JOIN weights ws ON ws.ItemKey = n.ItemKey AND ws.member = 'seasonal_7'
  JOIN weights wm ON wm.ItemKey = n.ItemKey AND wm.member = 'mean_7'
  WHERE n.Date > DATE '2025-03-31'
    AND n.last_value IS NOT NULL AND n.seasonal_7 IS NOT NULL AND n.mean_7 IS NOT NULL
), level30 AS (
  SELECT ItemKey, avg(Quantity) AS pred FROM (
    SELECT ItemKey, Quantity, row_number() OVER (PARTITION BY ItemKey ORDER BY Date DESC) AS pos
    FROM dense) WHERE pos <= 30 GROUP BY 1
), held AS (
  SELECT l.ItemKey, CAST(d AS DATE) AS Date, l.pred
  FROM level30 l, unnest(generate_series(DATE '2025-06-01', DATE '2025-08-31', INTERVAL 1 DAY)) t(d)
)"""

SPLIT_BY_DATE_SQL = f"WITH{DENSE_CTE}\nSELECT ItemKey, Date, {_SPLIT} AS split FROM dense"

SPLIT_BY_FRACTION_SQL = f"""WITH{DAILY_CTE},
{SPARSE_FEATURES_CTE}
SELECT ItemKey, Date,
  CASE WHEN row_number() OVER ({_W}) <= floor(count(*) OVER (PARTITION BY ItemKey) * 0.95)
       THEN 'train' ELSE 'test' END AS split
FROM sparse"""

SPLIT_COUNTS_SQL = f"""WITH{DENSE_CTE}
SELECT ItemKey, {_SPLIT} AS split, count(*) AS rows FROM dense GROUP BY 1, 2"""

_SCALED_CTE = DENSE_CTE + f""",
sc AS (
  SELECT ItemKey, avg(Quantity) AS m, stddev_pop(Quantity) AS s FROM dense
  WHERE Date <= DATE '2024-12-31' GROUP BY 1
), scaled AS (
  SELECT d.ItemKey, d.Date, d.Quantity, sc.m AS train_mean,
    CASE WHEN sc.s = 0 THEN 1.0 ELSE sc.s END AS train_std
  FROM dense d JOIN sc ON d.ItemKey = sc.ItemKey
)"""

STANDARDIZE_TARGET_SQL = (f"WITH{_SCALED_CTE}\nSELECT ItemKey, Date, Quantity, train_mean, "
                          "train_std, (Quantity - train_mean) / train_std AS y_scaled FROM scaled")

UNSCALE_SQL = (f"WITH{_SCALED_CTE}\nSELECT ItemKey, Date, "
               "((Quantity - train_mean) / train_std) * train_std + train_mean AS y FROM scaled")

REGRESSION_METRICS_SQL = f"""WITH{DENSE_CTE},
p AS (SELECT ItemKey, Date, Quantity, {_SPLIT} AS split,
             lag(Quantity, 1) OVER ({_W}) AS pred FROM dense)
SELECT ItemKey, split, count(*) AS n, avg((Quantity - pred) ^ 2) AS mse,
  sqrt(avg((Quantity - pred) ^ 2)) AS rmse, avg(abs(Quantity - pred)) AS mae,
  CASE WHEN var_pop(Quantity) = 0 THEN NULL
       ELSE 1 - avg((Quantity - pred) ^ 2) / var_pop(Quantity) END AS r2
FROM p WHERE split IN ('validation', 'test') AND pred IS NOT NULL GROUP BY 1, 2"""

NAIVE_BASELINE_METRICS_SQL = f"""WITH{_NAIVE_CTE},
long AS (
  SELECT ItemKey, Quantity, 'last_value' AS method, last_value AS pred FROM naive
  WHERE Date > DATE '2025-03-31'
  UNION ALL SELECT ItemKey, Quantity, 'seasonal_7', seasonal_7 FROM naive
  WHERE Date > DATE '2025-03-31'
  UNION ALL SELECT ItemKey, Quantity, 'mean_7', mean_7 FROM naive WHERE Date > DATE '2025-03-31'
)
SELECT ItemKey, method, count(*) AS n, avg((Quantity - pred) ^ 2) AS mse,
  avg(abs(Quantity - pred)) AS mae,
  CASE WHEN var_pop(Quantity) = 0 THEN NULL
       ELSE 1 - avg((Quantity - pred) ^ 2) / var_pop(Quantity) END AS r2
FROM long WHERE pred IS NOT NULL GROUP BY 1, 2"""

INVERSE_MSE_WEIGHTS_SQL = f"WITH{_NAIVE_CTE}\nSELECT ItemKey, member, mse, weight FROM weights"

BLEND_SQL = f"WITH{_NAIVE_CTE}\nSELECT * FROM blended"

CLIP_AND_ROUND_SQL = f"""WITH{_NAIVE_CTE}
SELECT ItemKey, Date, mean_7 AS x, CASE WHEN mean_7 >= 0 THEN mean_7 ELSE 0.0 END AS clipped,
  CAST(ceil(CASE WHEN mean_7 >= 0 THEN mean_7 ELSE 0.0 END) AS BIGINT) AS rounded
FROM naive WHERE Date > DATE '2025-03-31' AND mean_7 IS NOT NULL"""

WEEKLY_ADJUSTMENT_SQL = f"""WITH{DAILY_CTE},
{SPARSE_FEATURES_CTE},
sig AS (SELECT ItemKey, stddev_samp(Quantity - rolling_mean_3) AS sigma FROM sparse GROUP BY 1
        HAVING stddev_samp(Quantity - rolling_mean_3) IS NOT NULL),
days AS (
  SELECT s.ItemKey, s.sigma, CAST(d AS DATE) AS Date,
    CAST(date_diff('day', DATE '2025-06-01', CAST(d AS DATE)) AS INTEGER) AS step
  FROM sig s, unnest(generate_series(DATE '2025-06-01', DATE '2025-08-31', INTERVAL 1 DAY)) t(d)
)
SELECT ItemKey, Date, step, greatest(0.5, 1 - 0.3 * step / 92.0) AS decay,
  0.2 * sigma * sin(2 * pi() * (isodow(Date) - 1) / 7) * greatest(0.5, 1 - 0.3 * step / 92.0)
    AS adjustment
FROM days"""

FORECAST_SUMMARY_SQL = f"""WITH{_NAIVE_CTE}
SELECT ItemKey, min(Date) AS first_date, max(Date) AS last_date, count(*) AS days,
  sum(pred) AS total, sum(pred) / count(*) AS daily_mean
FROM held GROUP BY 1"""

FORECAST_COMPARISON_SQL = f"""WITH{_NAIVE_CTE}
SELECT ItemKey, Date, 'actual' AS line, Quantity AS value FROM (
  SELECT ItemKey, Date, Quantity,
    row_number() OVER (PARTITION BY ItemKey ORDER BY Date DESC) AS pos FROM dense)
WHERE pos <= 90
UNION ALL SELECT ItemKey, Date, 'test_prediction', Ensemble FROM blended
UNION ALL SELECT ItemKey, Date, 'forecast', pred FROM held"""

QUANTILE_MATCH_SQL = f"""WITH{DENSE_CTE},
v AS (
  SELECT ItemKey, Date, Quantity AS value,
    (rank() OVER (PARTITION BY ItemKey ORDER BY Quantity) - 1
     + count(*) OVER (PARTITION BY ItemKey ORDER BY Quantity
                      RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) + 1)
    / (2.0 * count(*) OVER (PARTITION BY ItemKey)) AS p
  FROM dense WHERE Date BETWEEN DATE '2025-01-01' AND DATE '2025-03-31'
), r AS (
  SELECT ItemKey, Quantity AS rv,
    row_number() OVER (PARTITION BY ItemKey ORDER BY Quantity) - 1 AS idx,
    count(*) OVER (PARTITION BY ItemKey) AS m
  FROM dense WHERE Date <= DATE '2024-12-31'
), h AS (
  SELECT v.*, v.p * (r0.m - 1) AS h FROM v JOIN (SELECT DISTINCT ItemKey, m FROM r) r0
  ON v.ItemKey = r0.ItemKey
)
SELECT h.ItemKey, h.Date, h.value,
  lo.rv + (h.h - floor(h.h)) * (hi.rv - lo.rv) AS matched
FROM h JOIN r lo ON lo.ItemKey = h.ItemKey AND lo.idx = floor(h.h)
JOIN r hi ON hi.ItemKey = h.ItemKey AND hi.idx = ceil(h.h)"""
