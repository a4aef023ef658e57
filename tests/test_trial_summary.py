"""Tests that backtest training statistics from store histories match those from the full feature table."""

import pytest

from tillcast.operators import backtests, bulk_days
from tillcast.operators.features import NULLABLE_FEATURES
from tillcast.sources.tables import read_tables


def test_trial_set_computes_null_flags_and_medians_without_digest(
    spark, odd_dir, odd_data, monkeypatch
):
    monkeypatch.setattr(bulk_days, "PLAIN_REPORT_LIMIT", 0)
    data = backtests.prepare_modelling_data(
        *read_tables(spark, odd_dir, "store_days", "store_master")
    )
    actual = data.trial_set()
    expected = odd_data.trial_set()
    assert actual.days and actual.digest is None
    assert (actual.fill, actual.last_date, actual.target.rows) == (
        expected.fill,
        expected.last_date,
        expected.target.rows,
    )
    assert actual.target.deviation == pytest.approx(
        expected.target.deviation, rel=1e-10
    )
    null_flags = odd_data.train.selectExpr(
        *[f"bool_or({name} IS NULL)" for name in NULLABLE_FEATURES]
    ).first()
    assert actual.days.summary(with_digest=False).first()[4:] == tuple(null_flags)
