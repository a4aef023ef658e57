"""Check that each batch job expressible in SQL returns the same rows as its reference query."""

import pytest

from tests.support import assert_same_rows, run_sql
from tillcast.plans import (
    backtesting,
    backtesting_sql,
    commercial,
    commercial_sql,
    dashboard,
    dashboard_sql,
    data_quality,
    data_quality_sql,
    feature_tables,
    feature_tables_sql,
    forecast_review,
    forecast_review_sql,
    ingestion,
    ingestion_sql,
    scenarios,
    scenarios_sql,
)

SQL_OF_JOB = {
    dashboard.executive_summary: dashboard_sql.EXECUTIVE_SUMMARY_SQL,
    dashboard.refresh_dashboard_tables: dashboard_sql.PUBLISHED_ROW_COUNTS_SQL,
    ingestion.ingest_sales_files: ingestion_sql.LOADED_SALES_SQL,
    ingestion.ingest_store_files: ingestion_sql.LOADED_STORES_SQL,
    ingestion.check_required_columns: ingestion_sql.HEADER_CHECKS_SQL,
    ingestion.rejected_sales_lines: ingestion_sql.REJECTED_SALES_LINES_SQL,
    ingestion.rejected_store_lines: ingestion_sql.REJECTED_STORE_LINES_SQL,
    ingestion.duplicate_store_records: ingestion_sql.DUPLICATE_STORE_RECORDS_SQL,
    ingestion.upsert_sales_history: ingestion_sql.MERGED_SALES_HISTORY_SQL,
    ingestion.upsert_store_master: ingestion_sql.MERGED_STORE_MASTER_SQL,
    ingestion.incremental_feature_update: ingestion_sql.AFFECTED_FEATURES_SQL,
    ingestion.store_master_history: ingestion_sql.STORE_VERSIONS_SQL,
    data_quality.build_store_day_panel: data_quality_sql.STORE_DAY_PANEL_SQL,
    data_quality.data_quality_report: data_quality_sql.DATA_QUALITY_REPORT_SQL,
    data_quality.duplicate_store_days: data_quality_sql.DUPLICATE_STORE_DAYS_SQL,
    data_quality.superseded_reports: data_quality_sql.SUPERSEDED_REPORTS_SQL,
    data_quality.weekday_label_errors: data_quality_sql.WEEKDAY_LABEL_ERRORS_SQL,
    data_quality.trading_status_conflicts: data_quality_sql.TRADING_STATUS_CONFLICTS_SQL,
    data_quality.missing_fields: data_quality_sql.MISSING_FIELDS_SQL,
    data_quality.metadata_completeness: data_quality_sql.METADATA_COMPLETENESS_SQL,
    data_quality.store_history_gaps: data_quality_sql.STORE_HISTORY_GAPS_SQL,
    data_quality.report_delay_by_store: data_quality_sql.REPORT_DELAY_BY_STORE_SQL,
    data_quality.weekly_missing_inputs: data_quality_sql.WEEKLY_MISSING_INPUTS_SQL,
    feature_tables.build_feature_table: feature_tables_sql.FEATURE_TABLE_SQL,
    feature_tables.category_codes: feature_tables_sql.CATEGORY_CODES_SQL,
    feature_tables.calendar_features: feature_tables_sql.CALENDAR_FEATURES_SQL,
    feature_tables.competition_features: feature_tables_sql.COMPETITION_FEATURES_SQL,
    feature_tables.promo2_features: feature_tables_sql.PROMO2_FEATURES_SQL,
    feature_tables.sales_lags: feature_tables_sql.SALES_LAGS_SQL,
    feature_tables.rolling_sales_stats: feature_tables_sql.ROLLING_SALES_STATS_SQL,
    feature_tables.holdout_split: feature_tables_sql.HOLDOUT_SPLIT_SQL,
    feature_tables.training_tail: feature_tables_sql.TRAINING_TAIL_SQL,
    feature_tables.feature_scaling_stats: feature_tables_sql.FEATURE_SCALING_STATS_SQL,
    feature_tables.feature_drift: feature_tables_sql.FEATURE_DRIFT_SQL,
    backtesting.baseline_backtest: backtesting_sql.BASELINE_BACKTEST_SQL,
    backtesting.baseline_leaderboard: backtesting_sql.BASELINE_LEADERBOARD_SQL,
    backtesting.fixed_origin_backtest: backtesting_sql.FIXED_ORIGIN_BACKTEST_SQL,
    scenarios.future_calendar_template: scenarios_sql.FUTURE_CALENDAR_TEMPLATE_SQL,
    scenarios.approved_future_calendar: scenarios_sql.APPROVED_FUTURE_CALENDAR_SQL,
    scenarios.recursive_baseline_forecast: scenarios_sql.RECURSIVE_BASELINE_FORECAST_SQL,
    commercial.store_summary: commercial_sql.STORE_SUMMARY_SQL,
    commercial.daily_sales: commercial_sql.DAILY_SALES_SQL,
    commercial.monthly_sales: commercial_sql.MONTHLY_SALES_SQL,
    commercial.executive_kpis: commercial_sql.EXECUTIVE_KPIS_SQL,
    commercial.peak_season_trend: commercial_sql.PEAK_SEASON_TREND_SQL,
    commercial.weekday_promo_averages: commercial_sql.WEEKDAY_PROMO_AVERAGES_SQL,
    commercial.store_profile: commercial_sql.STORE_PROFILE_SQL,
    commercial.store_weekday_profile: commercial_sql.STORE_WEEKDAY_PROFILE_SQL,
    commercial.year_over_year_growth: commercial_sql.YEAR_OVER_YEAR_GROWTH_SQL,
    commercial.sales_distribution_by_segment: commercial_sql.SALES_DISTRIBUTION_BY_SEGMENT_SQL,
    commercial.trading_day_sample: commercial_sql.TRADING_DAY_SAMPLE_SQL,
    commercial.customers_sales_trend: commercial_sql.CUSTOMERS_SALES_TREND_SQL,
    commercial.distance_sales_trend: commercial_sql.DISTANCE_SALES_TREND_SQL,
    commercial.sales_customer_correlation: commercial_sql.SALES_CUSTOMER_CORRELATION_SQL,
    commercial.matched_promo_lift: commercial_sql.MATCHED_PROMO_LIFT_SQL,
    commercial.promo_by_type_weekday: commercial_sql.PROMO_BY_TYPE_WEEKDAY_SQL,
    commercial.best_segments: commercial_sql.BEST_SEGMENTS_SQL,
    commercial.calendar_effects: commercial_sql.CALENDAR_EFFECTS_SQL,
    forecast_review.scenario_daily_totals: forecast_review_sql.SCENARIO_DAILY_TOTALS_SQL,
    forecast_review.export_scenario_csv: forecast_review_sql.SCENARIO_EXPORT_SQL,
    forecast_review.store_history_lookup: forecast_review_sql.STORE_HISTORY_LOOKUP_SQL,
    forecast_review.forecast_metrics: forecast_review_sql.FORECAST_METRICS_SQL,
    forecast_review.prediction_intervals: forecast_review_sql.PREDICTION_INTERVALS_SQL,
    forecast_review.backtest_daily: forecast_review_sql.BACKTEST_DAILY_SQL,
    forecast_review.residual_histogram: forecast_review_sql.RESIDUAL_HISTOGRAM_SQL,
    forecast_review.store_accuracy: forecast_review_sql.STORE_ACCURACY_SQL,
    forecast_review.store_wape_deciles: forecast_review_sql.STORE_WAPE_DECILES_SQL,
    forecast_review.weekly_accuracy: forecast_review_sql.WEEKLY_ACCURACY_SQL,
    forecast_review.high_volume_error_stores: forecast_review_sql.HIGH_VOLUME_ERROR_STORES_SQL,
    forecast_review.residuals_by_store_promo: forecast_review_sql.RESIDUALS_BY_STORE_PROMO_SQL,
    forecast_review.interval_coverage: forecast_review_sql.INTERVAL_COVERAGE_SQL,
    forecast_review.schedule_mismatches: forecast_review_sql.SCHEDULE_MISMATCHES_SQL,
    forecast_review.forecast_out_of_range: forecast_review_sql.FORECAST_OUT_OF_RANGE_SQL,
    forecast_review.store_level_shifts: forecast_review_sql.STORE_LEVEL_SHIFTS_SQL,
    forecast_review.store_monitoring_scorecard: forecast_review_sql.STORE_MONITORING_SCORECARD_SQL,
}


@pytest.fixture(scope="module")
def results(spark, odd_dir, sample_dir, start_cases):
    def run_case(job, chain):
        data_dir = {"odd": odd_dir, "sample": sample_dir}[chain]
        return job(spark, data_dir).toArrow(), run_sql(data_dir, SQL_OF_JOB[job])

    return start_cases(test_job_agrees_with_its_sql, run_case)


@pytest.mark.parametrize("chain", ["odd", "sample"])
@pytest.mark.parametrize("job", SQL_OF_JOB, ids=lambda job: job.__name__)
def test_job_agrees_with_its_sql(results, job, chain):
    assert_same_rows(*results(job=job, chain=chain))
