"""Tests for aggregating store-days with and without hot-key statistics."""

import pytest

from tests.support import (
    assert_same_rows,
    day,
    make_dataframe,
    index_rows_by_key,
    make_report,
)
from tillcast.operators.panel import store_coverage, materialize_days
from tillcast.operators.skew import HOT_KEY_ROWS


@pytest.mark.parametrize("running_totals", [3, 2 * HOT_KEY_ROWS])
def test_store_coverage_does_not_change_materialized_days(spark, running_totals):
    intraday_reports = [make_report(1, day(0), float(n)) for n in range(running_totals)]
    original = make_report(2, day(0), 1.0)
    correction = make_report(2, day(0), None, state_holiday=None)
    reports_df = make_dataframe(
        spark,
        "store_days",
        [
            *intraday_reports,
            correction,
            original,
            correction,
            make_report(2, day(1), 3.0),
        ],
    )
    days_df = materialize_days(reports_df, store_coverage(reports_df))
    assert_same_rows(days_df, materialize_days(reports_df))
    rows_by_key = index_rows_by_key(days_df, "store_id", "sale_date")
    assert {
        key: (row.report_rows, row.sales_amount, row.state_holiday)
        for key, row in rows_by_key.items()
    } == {
        (1, day(0)): (running_totals, running_totals - 1, "0"),
        (2, day(0)): (3, None, None),
        (2, day(1)): (1, 3.0, "0"),
    }
