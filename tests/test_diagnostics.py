"""Test a saved model's backtest diagnostics against reference values computed in pandas."""

import numpy as np
import pytest

from tests.support import assert_same_rows
from tillcast.operators import backtests, diagnostics
from tillcast.plans import backtesting, feature_tables


@pytest.fixture(scope="module")
def reused(spark, odd_dir, odd_model_dir, tmp_path_factory):
    """Return job options that load precomputed features and a saved model instead of rebuilding them."""
    features_dir = str(tmp_path_factory.mktemp("features"))
    feature_tables.build_feature_table(spark, odd_dir, output_dir=features_dir)
    return {"features_dir": features_dir, "model_dir": odd_model_dir}


@pytest.fixture(scope="module")
def report(spark, odd_dir, reused):
    return backtesting.backtest_report(spark, odd_dir, **reused)


@pytest.fixture(scope="module")
def pairs(report):
    return (
        report.toPandas()
        .eval("residual = actual - predicted")
        .eval("error = abs(residual)")
    )


def test_saved_features_and_model_reproduce_backtest(report, odd_data, odd_model):
    expected = backtests.score(odd_model, odd_data.validation)
    assert_same_rows(report.select(expected.columns), expected)


@pytest.mark.parametrize("store_id", [None, 1])
def test_daily_totals_use_interval_calibrated_on_all_stores(
    spark, odd_dir, reused, pairs, store_id
):
    daily = backtesting.model_backtest_daily(
        spark, odd_dir, store_id=store_id, **reused
    ).toPandas()
    by_date = (
        pairs if store_id is None else pairs[pairs.store_id == store_id]
    ).groupby("sale_date")
    amount_cols = ["actual", "predicted", "prediction_lower", "prediction_upper"]
    assert list(daily.stores) == list(by_date.size())
    np.testing.assert_allclose(daily[amount_cols], by_date[amount_cols].sum())
    np.testing.assert_allclose(daily.wape, by_date.error.sum() / by_date.actual.sum())


def test_stores_are_classified_by_wape_decile(spark, odd_dir, reused, pairs):
    stores = (
        backtesting.model_store_accuracy(spark, odd_dir, **reused)
        .toPandas()
        .sort_values("store_id")
    )
    wape = (
        pairs.groupby("store_id").error.sum() / pairs.groupby("store_id").actual.sum()
    )
    p10, p90 = wape.quantile([0.1, 0.9])
    np.testing.assert_allclose(
        stores[["wape", "wape_p10", "wape_p90"]], [(value, p10, p90) for value in wape]
    )
    assert list(stores.tenth) == [
        "best" if value < p10 else "worst" if value > p90 else "middle"
        for value in wape
    ]


def test_residual_histogram_includes_all_60_bins(spark, odd_dir, reused, pairs):
    bins = backtesting.model_residual_histogram(spark, odd_dir, **reused).toPandas()
    counts, edges = np.histogram(pairs.residual, 60)
    assert (list(bins.row_count), set(bins.validation_rows)) == (
        list(counts),
        {len(pairs)},
    )
    np.testing.assert_allclose([*bins.bin_start, bins.bin_end.iloc[-1]], edges)
    np.testing.assert_allclose(
        bins.absolute_error, np.histogram(pairs.residual, 60, weights=pairs.error)[0]
    )


def test_histogram_handles_constant_residuals_and_empty_input(spark):
    predictions = spark.range(2).selectExpr("5D AS actual", "3D AS predicted")
    assert diagnostics.histogram(predictions, bins=2).collect() == [
        (0, 2, 2, 2, 10, 4, 2),
        (1, 2, 2, 0, 0, 0, 2),
    ]
    assert diagnostics.histogram(predictions.limit(0)).isEmpty()
