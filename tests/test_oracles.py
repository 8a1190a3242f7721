"""Every job that has a SQL statement of its result matches it on DuckDB."""

import os

import pytest

from dayfold.plans import demand, evaluation, features, forecasting, lines, revisions, streams, warehouse
from oracle import assert_same

CASES = [
    (lines.read_invoice_lines, lines.READ_INVOICE_LINES_SQL),
    (lines.drop_missing_keys_job, lines.DROP_MISSING_KEYS_SQL),
    (lines.drop_zero_amount_job, lines.DROP_ZERO_AMOUNT_SQL),
    (lines.select_items_job, lines.SELECT_ITEMS_SQL),
    (lines.keep_currencies_job, lines.KEEP_CURRENCIES_SQL),
    (lines.convert_currency_job, lines.CONVERT_CURRENCY_SQL),
    (lines.normalize_key_job, lines.NORMALIZE_KEY_SQL),
    (lines.parse_invoice_date_job, lines.PARSE_INVOICE_DATE_SQL),
    (lines.invoice_line_validation, lines.INVOICE_LINE_VALIDATION_SQL),
    (demand.load_daily_demand, demand.LOAD_DAILY_DEMAND_SQL),
    (demand.daily_demand_by_customer_item, demand.DAILY_DEMAND_BY_CUSTOMER_ITEM_SQL),
    (demand.monthly_sales_amount, demand.MONTHLY_SALES_AMOUNT_SQL),
    (demand.history_range_job, demand.HISTORY_RANGE_SQL),
    (demand.date_spine_job, demand.DATE_SPINE_SQL),
    (demand.fill_calendar_job, demand.FILL_CALENDAR_SQL),
    (demand.customer_item_dense_series, demand.CUSTOMER_ITEM_DENSE_SERIES_SQL),
    (demand.demand_by_item_group, demand.DEMAND_BY_ITEM_GROUP_SQL),
    (demand.series_coverage_job, demand.SERIES_COVERAGE_SQL),
    (revisions.demand_revisions, revisions.DEMAND_REVISIONS_SQL),
    (demand.monthly_stats_job, demand.MONTHLY_STATS_SQL),
    (demand.previous_month_features_job, demand.PREVIOUS_MONTH_FEATURES_SQL),
    (demand.previous_month_lookup_job, demand.PREVIOUS_MONTH_LOOKUP_SQL),
    (demand.holiday_flag_job, demand.HOLIDAY_FLAG_SQL),
    (demand.latest_rows_job, demand.LATEST_ROWS_SQL),
    (demand.append_forecast_job, demand.APPEND_FORECAST_SQL),
    (features.calendar_features_job, features.CALENDAR_FEATURES_SQL),
    (features.lag_features_job, features.LAG_FEATURES_SQL),
    (features.diff_features_job, features.DIFF_FEATURES_SQL),
    (features.rolling_mean_job, features.ROLLING_MEAN_SQL),
    (features.rolling_std_job, features.ROLLING_STD_SQL),
    (features.rolling_median_job, features.ROLLING_MEDIAN_SQL),
    (features.fill_forward_backward_job, features.FILL_FORWARD_BACKWARD_SQL),
    (features.level_ratios_job, features.LEVEL_RATIOS_SQL),
    (features.volatility_job, features.VOLATILITY_SQL),
    (features.deviation_features_job, features.DEVIATION_FEATURES_SQL),
    (features.direction_flags_job, features.DIRECTION_FLAGS_SQL),
    (features.sparse_feature_table, features.SPARSE_FEATURE_TABLE_SQL),
    (features.write_csv_exports, features.WRITE_CSV_EXPORTS_SQL),
    (features.residual_std, features.RESIDUAL_STD_SQL),
    (features.dense_feature_table, features.DENSE_FEATURE_TABLE_SQL),
    (features.select_features_job, features.SELECT_FEATURES_SQL),
    (features.drop_incomplete, features.DROP_INCOMPLETE_SQL),
    (features.dense_features_known_before_day, features.DENSE_FEATURES_KNOWN_BEFORE_DAY_SQL),
    (evaluation.split_by_date_job, evaluation.SPLIT_BY_DATE_SQL),
    (evaluation.split_by_fraction_job, evaluation.SPLIT_BY_FRACTION_SQL),
    (evaluation.split_counts_job, evaluation.SPLIT_COUNTS_SQL),
    (evaluation.standardize_target_job, evaluation.STANDARDIZE_TARGET_SQL),
    (evaluation.unscale_job, evaluation.UNSCALE_SQL),
    (evaluation.regression_metrics_job, evaluation.REGRESSION_METRICS_SQL),
    (evaluation.naive_baseline_metrics, evaluation.NAIVE_BASELINE_METRICS_SQL),
    (evaluation.inverse_mse_weights_job, evaluation.INVERSE_MSE_WEIGHTS_SQL),
    (evaluation.blend_job, evaluation.BLEND_SQL),
    (evaluation.clip_and_round_job, evaluation.CLIP_AND_ROUND_SQL),
    (evaluation.weekly_adjustment_job, evaluation.WEEKLY_ADJUSTMENT_SQL),
    (evaluation.forecast_summary_job, evaluation.FORECAST_SUMMARY_SQL),
    (evaluation.forecast_comparison_job, evaluation.FORECAST_COMPARISON_SQL),
    (evaluation.quantile_match_job, evaluation.QUANTILE_MATCH_SQL),
    (forecasting.next_features_sparse_job, forecasting.NEXT_FEATURES_SPARSE_SQL),
    (forecasting.next_features_dense_job, forecasting.NEXT_FEATURES_DENSE_SQL),
    (forecasting.recursive_forecast_fixed_scorer, forecasting.RECURSIVE_FORECAST_FIXED_SCORER_SQL),
    (streams.incremental_invoice_upsert, streams.INCREMENTAL_INVOICE_UPSERT_SQL),
    (streams.streaming_daily_demand, streams.STREAMING_DAILY_DEMAND_SQL),
    (warehouse.write_forecast_table, warehouse.WRITE_FORECAST_TABLE_SQL),
]

# Jobs whose inputs are the raw lines, where the odd copy's nulls, repeats
# and corrected versions matter most.
LINE_LEVEL = {f.__name__ for f, _ in CASES[:24]} | {"incremental_invoice_upsert",
                                                     "streaming_daily_demand",
                                                     "dense_feature_table",
                                                     "sparse_feature_table"}


@pytest.mark.parametrize("job,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_sql_small(spark, small_dir, job, sql):
    assert_same(job(spark, small_dir), sql, small_dir)


@pytest.mark.parametrize("job,sql", [c for c in CASES if c[0].__name__ in LINE_LEVEL],
                         ids=[f.__name__ for f, _ in CASES if f.__name__ in LINE_LEVEL])
def test_matches_sql_odd_rows(spark, odd_dir, job, sql):
    assert os.path.isdir(odd_dir)
    assert_same(job(spark, odd_dir), sql, odd_dir)
