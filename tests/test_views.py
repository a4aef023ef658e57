"""Tests for published dashboard tables and view filters."""

from datetime import date

import pytest

from tests.support import (
    assert_same_rows,
    day,
    index_rows_by_key,
    make_report,
    run_sql,
    store,
    write_tables,
)
from tillcast.plans import (
    commercial,
    commercial_sql,
    dashboard,
    forecast_review,
    forecast_review_sql,
)
from tillcast.plans.dashboard_sql import PUBLISHED_TABLES
from tillcast.sources.reports import read_published

START, END = date(2023, 12, 24), date(2024, 1, 31)


def with_input_filter(sql, table, condition):
    """Wrap a query so that it reads only the rows of ``table`` that match ``condition``."""
    return f"WITH {table} AS (FROM main.{table} WHERE {condition}) FROM ({sql})"


def test_second_refresh_overwrites_all_tables(spark, sample_dir, odd_dir, tmp_path):
    for data_dir in (sample_dir, odd_dir):
        dashboard.refresh_dashboard_tables(spark, data_dir, output_dir=str(tmp_path))
    published = read_published(spark, f"{tmp_path}/dashboard")
    assert published.keys() == PUBLISHED_TABLES.keys()
    for name, (_, sql) in PUBLISHED_TABLES.items():
        assert_same_rows(published[name], run_sql(odd_dir, sql))


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (commercial.executive_kpis, commercial_sql.EXECUTIVE_KPIS_SQL),
        (
            commercial.daily_trend,
            f"SELECT * EXCLUDE (open_stores) FROM ({commercial_sql.DAILY_SALES_SQL})",
        ),
        (commercial.weekday_promo_averages, commercial_sql.WEEKDAY_PROMO_AVERAGES_SQL),
        (
            commercial.sales_distribution_by_segment,
            commercial_sql.SALES_DISTRIBUTION_BY_SEGMENT_SQL,
        ),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_view_filters_by_store_and_inclusive_date_range(spark, odd_dir, job, sql):
    filtered_sql = with_input_filter(
        sql, "store_days", f"store_id = 2 AND sale_date BETWEEN '{START}' AND '{END}'"
    )
    assert_same_rows(
        job(spark, odd_dir, start=START, end=END, store_id=2),
        run_sql(odd_dir, filtered_sql),
    )


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (
            forecast_review.residual_histogram,
            forecast_review_sql.RESIDUAL_HISTOGRAM_SQL,
        ),
        (
            forecast_review.scenario_daily_totals,
            forecast_review_sql.SCENARIO_DAILY_TOTALS_SQL,
        ),
        (forecast_review.export_scenario_csv, forecast_review_sql.SCENARIO_EXPORT_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_forecast_view_filters_by_store(spark, odd_dir, job, sql):
    assert_same_rows(
        job(spark, odd_dir, store_id=2),
        run_sql(odd_dir, with_input_filter(sql, "forecast_log", "store_id = 2")),
    )


def test_store_view_uses_prediction_intervals_from_all_stores(spark, odd_dir):
    interval_columns = ["predicted", "prediction_lower", "prediction_upper"]
    expected_df = forecast_review.prediction_intervals(spark, odd_dir).filter(
        "store_id = 2 AND model_name = 'Incumbent'"
    )
    daily_df = forecast_review.backtest_daily(spark, odd_dir, store_id=2).filter(
        "model_name = 'Incumbent'"
    )
    history_df = forecast_review.store_history_lookup(
        spark, odd_dir, store_id=2, model_name="Incumbent"
    )
    assert_same_rows(
        daily_df.select(interval_columns), expected_df.select(interval_columns)
    )
    assert_same_rows(
        history_df.select(interval_columns).dropna(),
        expected_df.select(interval_columns),
    )


def test_best_segments_breaks_ties_by_lowest_number_or_code_point(spark, tmp_path):
    reports = [
        make_report(1, date(2024, 10, 1), 5.0, day_of_week=10),
        make_report(2, date(2024, 2, 1), 5.0, day_of_week=9),
    ]
    data_dir = write_tables(
        tmp_path, store_days=reports, store_master=[store(1), store(2, store_type="B")]
    )
    actual = {
        name: row.segment
        for name, row in index_rows_by_key(
            commercial.best_segments(spark, data_dir), "dimension"
        ).items()
    }
    assert actual == {
        "store_type": "B",
        "assortment": "a",
        "day_of_week": "9",
        "month": "2",
    }


def test_empty_date_range_returns_portfolio_row(spark, odd_dir):
    kpis_df = commercial.executive_kpis(spark, odd_dir, start=day(999))
    assert kpis_df.collect() == [("portfolio", None, 0, 0, None, None, None)]


def test_trading_day_sample_applies_filters_before_sampling(spark, odd_dir):
    sample = commercial.trading_day_sample(
        spark, odd_dir, size=5, start=START, end=END, store_id=1
    ).collect()
    assert len(sample) == 5
    assert all(row.store_id == 1 and START <= row.sale_date <= END for row in sample)
