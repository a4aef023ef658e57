"""Tests for scoring the same store-days with two models."""

from tests.support import assert_same_rows
from tillcast.operators import backtests, bulk_days
from tillcast.operators.learners import Ridge
from tillcast.sources.schemas import DAY_KEY
from tillcast.sources.tables import read_tables


def test_store_histories_are_scored_by_both_models_without_shuffle(
    spark, odd_dir, odd_data, odd_model, monkeypatch, capsys
):
    monkeypatch.setattr(bulk_days, "PLAIN_REPORT_LIMIT", 0)
    bulk_data = backtests.prepare_modelling_data(
        *read_tables(spark, odd_dir, "store_days", "store_master")
    )
    ridge_model = odd_data.fit(Ridge())
    original_df, rescored_df = (
        backtests.score_days(model, odd_data.rows, odd_data.cutoff)
        for model in (odd_model, ridge_model)
    )
    expected_df = rescored_df.join(
        original_df.selectExpr(*DAY_KEY, "predicted AS original"), DAY_KEY
    )
    actual_df = backtests.rescore_days(bulk_data, odd_model, ridge_model)
    actual_df.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert_same_rows(actual_df, expected_df)
    assert_same_rows(
        backtests.rescore_days(odd_data, odd_model, ridge_model), expected_df
    )
