"""Tests for building the modelling data with a single shuffle of the reports."""

import re

from tests.support import assert_same_rows, day, make_dataframe, make_report, store
from tillcast.operators import backtests, features
from tillcast.operators.skew import HOT_KEY_ROWS


def test_unskewed_reports_are_shuffled_once(spark, capsys):
    reports = make_dataframe(
        spark, "store_days", [make_report(1, day(n // 2), float(n)) for n in range(20)]
    )
    backtests.build_modelling_data(
        reports, make_dataframe(spark, "store_master", [store(1)]).hint("broadcast")
    ).rows.explain()
    assert len(re.findall(r"\bExchange ", capsys.readouterr().out)) == 1


def test_hot_key_is_preaggregated_without_changing_features(spark, capsys):
    hot_key_rows = [
        make_report(1, day(n % 9), float(n)) for n in range(2 * HOT_KEY_ROWS)
    ]
    corrected_rows = [
        make_report(2, day(n // 2), float(n) if n % 5 else None) for n in range(40)
    ]
    reports = make_dataframe(
        spark, "store_days", [*hot_key_rows, *corrected_rows, *corrected_rows]
    )
    stores = make_dataframe(spark, "store_master", [store(1)])
    data = backtests.build_modelling_data(reports, stores)
    expected = features.with_features(
        features.encode_current_days(reports), stores, data.distance_fill
    )
    assert_same_rows(
        features.feature_table(data.rows), features.feature_table(expected)
    )
    data.rows.explain()
    assert "partial_max_by" in capsys.readouterr().out
