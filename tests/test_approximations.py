"""Test that approximate aggregations stay within their documented error bounds."""

import math
from collections import defaultdict

import pytest

from tests.support import index_rows_by_key, run_sql
from tillcast.operators.features import FEATURES
from tillcast.plans import commercial, data_quality, feature_tables, forecast_review
from tillcast.plans.shared_sql import DAYS_CTES, FORECAST_ACTUAL_CTES


def assert_near_quantile(estimate, values, quantile):
    """Assert that the quantile estimate is within a relative rank error of 0.001."""
    sorted_values, count = sorted(values), len(values)
    min_rank = math.floor((quantile - 0.001) * count)
    max_rank = math.ceil((quantile + 0.001) * count) + 1
    assert (
        sorted_values[max(min_rank, 1) - 1]
        <= estimate
        <= sorted_values[min(max_rank, count) - 1]
    )


def query_grouped_values(data_dir, sql):
    groups = defaultdict(list)
    for *key, value in (row.values() for row in run_sql(data_dir, sql).to_pylist()):
        groups[key[0] if len(key) == 1 else tuple(key)].append(value)
    return groups


def test_monthly_sales_quartiles(spark, odd_dir):
    sales = query_grouped_values(
        odd_dir,
        f"""WITH {DAYS_CTES} SELECT strftime(sale_date, '%Y-%m'), store_type, sales_amount
            FROM trading JOIN store_master USING (store_id) WHERE store_type IS NOT NULL""",
    )
    stats = index_rows_by_key(
        commercial.approx_sales_distribution(spark, odd_dir), "sale_month", "store_type"
    )
    assert stats.keys() == sales.keys()
    for key, row in stats.items():
        assert (row.trading_days, row.min_sales, row.max_sales) == (
            len(sales[key]),
            min(sales[key]),
            max(sales[key]),
        )
        for estimate, quantile in (
            (row.q1_sales, 0.25),
            (row.median_sales, 0.5),
            (row.q3_sales, 0.75),
        ):
            assert_near_quantile(estimate, sales[key], quantile)


def test_residual_band(spark, odd_dir):
    residuals = query_grouped_values(
        odd_dir, f"WITH {FORECAST_ACTUAL_CTES} SELECT model_name, y - p FROM pairs"
    )
    bands = index_rows_by_key(
        forecast_review.approx_residual_band(spark, odd_dir), "model_name"
    )
    assert {name: band.pair_count for name, band in bands.items()} == {
        name: len(r) for name, r in residuals.items()
    }
    for name, band in bands.items():
        assert_near_quantile(band.q05, residuals[name], 0.05)
        assert_near_quantile(band.q95, residuals[name], 0.95)


def test_feature_medians(spark, odd_dir, odd_data):
    train = odd_data.train.toArrow()
    medians = index_rows_by_key(
        feature_tables.approx_feature_medians(spark, odd_dir), "feature"
    )
    assert medians.keys() == set(FEATURES)
    for name, row in medians.items():
        values = train[name].drop_null().to_pylist()
        assert (row.value_count, row.null_count) == (
            len(values),
            train[name].null_count,
        )
        assert_near_quantile(row.fill_value, values, 0.5)


def test_distinct_counts(spark, odd_dir):
    exact = run_sql(
        odd_dir,
        """SELECT coalesce(month, 'all'), count(*), count(DISTINCT store_id), count(DISTINCT (store_id, sale_date))
           FROM (SELECT *, strftime(sale_date, '%Y-%m') AS month FROM store_days) GROUP BY ROLLUP (month)""",
    )
    estimates = index_rows_by_key(
        data_quality.approx_distinct_counts(spark, odd_dir), "sale_month"
    )
    assert len(estimates) == exact.num_rows
    for month, row_count, *distinct_counts in (
        row.values() for row in exact.to_pylist()
    ):
        assert estimates[month].row_count == row_count
        assert estimates[month][2:] == pytest.approx(distinct_counts, rel=0.05, abs=2)
