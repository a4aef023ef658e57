"""Tests for the train and validation row counts of a leaderboard built from store histories."""

from dataclasses import replace

from tests.support import assert_same_rows
from tillcast.operators import backtests, bulk_days
from tillcast.sources.tables import read_tables


def test_training_rows_are_counted_once_without_expanding_histories(
    spark, odd_dir, odd_data, monkeypatch
):
    monkeypatch.setattr(bulk_days, "PLAIN_REPORT_LIMIT", 0)
    data = backtests.prepare_modelling_data(
        *read_tables(spark, odd_dir, "store_days", "store_master")
    )
    sizes = replace(data, rows=data.validation).checked_sizes()
    expected = backtests.build_leaderboard(odd_data.rows)
    assert sizes == odd_data.checked_sizes()
    monkeypatch.setattr(type(data.rows), "count", None)
    assert_same_rows(
        backtests.build_leaderboard(data.rows, training_rows=sizes["training_rows"]),
        expected,
    )
