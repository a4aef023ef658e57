"""Test jobs on small inputs against expected values calculated by hand from each job's definition."""

from datetime import date, datetime

import pytest
from pytest import approx

from tests.support import day, index_rows_by_key, make_report, store, write_tables
from tillcast.plans import (
    backtesting,
    commercial,
    data_quality,
    feature_tables,
    forecast_review,
    scenarios,
)

NAN = float("nan")


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: job(spark, write_tables(tmp_path, **tables))


def make_forecast(store_id, offset, predicted, model_name="incumbent"):
    return {
        "store_id": store_id,
        "target_date": day(offset),
        "model_name": model_name,
        "predicted": predicted,
    }


def test_store_summary_handles_corrections_missing_values_and_zero_customers(run):
    reports = [
        make_report(1, day(0), 999.0),
        make_report(1, day(0), 100.0),
        make_report(1, day(1), -20.0, promo=1),
    ]
    reports += [
        make_report(1, day(2), NAN, is_open=0, customers=None),
        make_report(2, day(0), None, customers=0),
    ]
    rows = index_rows_by_key(
        run(commercial.store_summary, store_days=reports, store_master=[store(1)]),
        "store_id",
    )
    assert rows[1] == (
        1,
        80,
        40,
        20,
        2,
        1,
        "a",
        "a",
        1000,
        1,
        2020,
        0,
        None,
        None,
        None,
        4,
    )
    assert rows[2] == (2, 0, None, 0, 1, 0, *[None] * 10)


def test_yoy_growth_maps_leap_day_to_february_28(run):
    amounts = {
        date(2022, 12, 31): 1,
        date(2023, 1, 1): 40,
        date(2023, 2, 28): 60,
        date(2023, 3, 1): 500,
    }
    amounts |= {date(2024, 1, 1): 100, date(2024, 2, 29): 50}
    reports = [
        make_report(1, sale_date, float(amount))
        for sale_date, amount in amounts.items()
    ]
    reports += [
        make_report(2, date(2024, 2, 1), 50.0),
        make_report(3, date(2023, 7, 1), 9.0),
    ]
    assert set(run(commercial.year_over_year_growth, store_days=reports).collect()) == {
        ("store", 1, 150, 100, 0.5),
        ("store", 2, 50, 0, None),
        ("store", 3, 0, 0, None),
        ("portfolio", None, 200, 100, 1),
    }


def test_matched_promo_lift_uses_interpolated_median(run):
    mondays = [
        make_report(1, day(0), 100.0),
        make_report(1, day(7), 140.0, promo=1),
        make_report(1, day(14), 160.0, promo=1),
    ]
    tuesdays = [
        make_report(1, day(1), 50.0),
        make_report(1, day(8), 100.0, promo=1),
        make_report(1, day(15), 0.0),
    ]
    unmatched = [
        make_report(2, day(0), 70.0, promo=1),
        make_report(2, day(7), 10.0, promo=None),
    ]
    assert run(
        commercial.matched_promo_lift, store_days=mondays + tuesdays + unmatched
    ).collect() == [(2, 1, 0.75)]


def test_data_quality_report_counts_raw_rows(run):
    duplicate = make_report(1, day(0), 5.0, is_open=0)
    reports = [
        duplicate,
        duplicate,
        make_report(1, day(1), -1.0, state_holiday=""),
        make_report(2, day(0), NAN, is_open=None),
    ]
    checks = run(
        data_quality.data_quality_report, store_days=reports, store_master=[store(1)]
    ).collect()
    assert len(checks) == 26
    assert {row.check_name: row.check_value for row in checks if row.check_value} == {
        "sales_rows": 4,
        "store_rows": 1,
        "unique_stores_sales": 2,
        "unique_stores_metadata": 1,
        "duplicate_store_date": 1,
        "sales_while_closed": 2,
        "zero_sales_while_open": 1,
        "sales_missing::sales_amount": 1,
        "sales_missing::is_open": 1,
        "stores_missing::promo2_since_week": 1,
        "stores_missing::promo2_since_year": 1,
        "stores_missing::promo_interval": 1,
    }


def make_constant_sales(num_days, overrides):
    """Build reports with default daily sales of 28, so changing one day by 28 shifts the 28-day mean by 1."""
    return [make_report(1, day(n), overrides.get(n, 28.0)) for n in range(num_days)]


def test_baselines_treat_zero_as_valid_and_fall_back_on_null(run):
    reports = make_constant_sales(102, {53: 0, 54: -28, 70: None})
    rows = index_rows_by_key(
        run(backtesting.baseline_backtest, store_days=reports), "sale_date"
    )
    assert (len(rows), min(rows)) == (41, day(60))
    assert [rows[day(n)][2:] for n in (60, 61, 62)] == [
        (28, 0, 25),
        (28, 0, 25),
        (28, 28, 25),
    ]
    assert rows[day(77)][3:] == approx((672 / 27, 672 / 27))


def test_planned_closure_propagates_to_later_baseline_forecasts(run):
    closure = {"plan_id": 1, "store_id": 1, "plan_date": day(28), "is_open": 0}
    forecasts = run(
        scenarios.recursive_baseline_forecast,
        store_days=make_constant_sales(28, {}),
        planned_days=[closure],
    )
    rows = index_rows_by_key(forecasts, "model_name", "forecast_date")
    assert [
        rows["seasonal_naive_7d", day(n)].forecast_sales for n in (28, 29, 35, 69)
    ] == [0, 28, 0, 28]
    assert [
        rows["rolling_mean_28d", day(n)].forecast_sales for n in (28, 29, 30)
    ] == approx([0, 27, 755 / 28])


def test_fixed_origin_forecast_ignores_actuals_after_origin(run):
    reports = make_constant_sales(102, dict.fromkeys(range(60, 102), 56.0))
    rows = index_rows_by_key(
        run(backtesting.fixed_origin_backtest, store_days=reports),
        "model_name",
        "horizon_day",
    )
    assert [rows["seasonal_naive_7d", n][2:] for n in (1, 7, 8)] == [
        (1, 0.5, 0.5),
        (1, 0.5, 0.5),
        (1, 0.5, 0),
    ]
    assert [rows["rolling_mean_28d", n][2:] for n in (1, 15, 42)] == [
        (1, 0.5, 0.5),
        (1, 0.5, 0.25),
        (1, 0.5, 0),
    ]


def test_interval_coverage_uses_inclusive_bounds(run):
    # Residuals of -10 and 10 give offsets of -9 and 9. Test values fall below, on the edge of, inside and above the interval.
    amounts = {0: 90.0, 1: 110.0, 2: 90.0, 3: 91.0, 4: 100.0, 43: 110.0}
    reports = [make_report(1, day(n), amount) for n, amount in amounts.items()]
    forecasts = [make_forecast(1, n, 100.0) for n in amounts] + [
        make_forecast(1, 43, 1.0, "never calibrated")
    ]
    rows = run(
        forecast_review.interval_coverage, store_days=reports, forecast_log=forecasts
    ).collect()
    assert rows == [("incumbent", 2, 4, -9, 9, 1, 1, 0.5, 18)]


def test_max_residual_falls_in_last_bin(run):
    reports = [
        make_report(1, day(n), amount)
        for n, amount in enumerate([40.0, 41.0, 100.0, 60.0])
    ]
    forecasts = [
        make_forecast(1, n, predicted)
        for n, predicted in enumerate([100.0, 100.0, 100.0, -5.0])
    ]
    forecasts += [forecasts[0], make_forecast(1, 0, 30.0, "single")]
    assert set(
        run(
            forecast_review.residual_histogram,
            store_days=reports,
            forecast_log=forecasts,
        ).collect()
    ) == {
        ("incumbent", 0, -60, -58, 2),
        ("incumbent", 30, 0, 2, 1),
        ("incumbent", 59, 58, 60, 1),
        ("single", 0, 10, 10, 1),
    }


def test_drift_for_varying_and_constant_features(run):
    # Half of the training days (56 to 59) have a promo. Half of the 42 recent days have one; the rest are null.
    promos = [0] * 58 + [1] * 23 + [None] * 21
    reports = [
        make_report(1, day(n), 5.0, promo=promo) for n, promo in enumerate(promos)
    ]
    rows = index_rows_by_key(
        run(feature_tables.feature_drift, store_days=reports, store_master=[store(1)]),
        "feature",
    )
    assert rows["promo"][1:] == approx((0.5, 1, 0.5, 1, 0, 0.5, 0.5))
    assert rows["sales_lag_1"][1:] == (5, 5, 0, None, 0, 0, 0)


def test_report_received_exactly_at_5am_is_not_late(run):
    arrivals = [
        (0, datetime(2024, 1, 1, 22)),
        (0, datetime(2024, 1, 3, 2)),
        (1, datetime(2024, 1, 3, 5)),
    ]
    reports = [
        make_report(1, day(n), 1.0, received_at=ts)
        for n, ts in [*arrivals, (2, datetime(2024, 1, 4, 6))]
    ]
    (row,) = run(
        data_quality.report_delay_by_store, store_days=[*reports, reports[-1]]
    ).collect()
    assert tuple(row) == approx((1, 4, 3, 1, 1, 5.5, 23))


def test_weekly_missing_inputs_includes_weeks_without_reports(run):
    reports = [
        make_report(1, day(5), NAN, promo=None),
        make_report(1, day(15), 1.0, state_holiday=""),
    ]
    reports.append(make_report(2, day(6), 1.0, is_open=None, school_holiday=None))
    assert sorted(
        run(
            data_quality.weekly_missing_inputs,
            store_days=reports,
            store_master=[store(1)],
        ).collect()
    ) == [
        (day(0), 3, 1, 1, 1, 1, 0, 1, 1),
        (day(7), 7, 7, 0, 0, 0, 0, 0, 0),
        (day(14), 2, 1, 0, 0, 0, 0, 0, 0),
    ]


def test_store_is_flagged_as_new_for_first_56_days(run):
    reports = [make_report(1, day(n), 0.0 if n == 50 else 100.0) for n in range(57)]
    reports += [make_report(2, day(n), 100.0) for n in range(56)]
    plans = [
        {"plan_id": n, "store_id": 1, "plan_date": day(n), "is_open": 0}
        for n in (14, 15)
    ]
    forecasts = [
        make_forecast(1, 14, 75.0),
        make_forecast(1, 15, 175.0),
        make_forecast(1, 56, 75.0),
        make_forecast(1, 50, 9.0),
    ]
    scorecard = run(
        forecast_review.store_monitoring_scorecard,
        store_days=reports,
        planned_days=plans,
        forecast_log=forecasts,
    )
    assert sorted(scorecard.collect()) == [
        (1, False, 0, 1, 1, 2, 0.5, 0.25, 0.25, 0.25),
        (2, True, 1, 0, 0, 0, None, None, None, None),
    ]


def test_level_shift_is_relative_to_median_store(run):
    # Store 4 has 13 recent days, one below the minimum.
    recent_sales = {1: (125.0, 14), 2: (125.0, 14), 3: (100.0, 14), 4: (900.0, 13)}
    reports = [
        make_report(store_id, day(n), 100.0)
        for store_id in recent_sales
        for n in range(14)
    ]
    reports += [
        make_report(s, day(83 - n), amount)
        for s, (amount, days) in recent_sales.items()
        for n in range(days)
    ]
    rows = index_rows_by_key(
        run(forecast_review.store_level_shifts, store_days=reports), "store_id"
    )
    assert sorted(rows) == [1, 2, 3]
    assert rows[1][1:] == (100, 125, 0.25, 0, False)
    assert rows[3][1:] == (100, 100, 0, approx(-0.2), True)
