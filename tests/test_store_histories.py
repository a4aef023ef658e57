"""Tests that modelling data backed by store histories matches the full feature table."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import day, make_dataframe, make_report, store
from tillcast.functions import day_arrays
from tillcast.operators import (
    backtests,
    bulk_days,
    models,
    packed_trees,
    store_histories,
)
from tillcast.operators.features import FEATURES
from tillcast.operators.learners import BoostedTrees, Ridge
from tillcast.sources.tables import read_tables


@pytest.fixture(scope="module")
def compact(spark, odd_dir):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(bulk_days, "PLAIN_REPORT_LIMIT", 0)
        return backtests.prepare_modelling_data(
            *read_tables(spark, odd_dir, "store_days", "store_master")
        )


def collect_schema_and_rows(df):
    return df.dtypes, sorted(map(repr, df.collect()))


def test_histories_reproduce_feature_rows_without_storing_lags(compact, odd_data):
    assert not [
        name
        for name in compact.histories.table.columns
        if "lag" in name or "rolling" in name
    ]
    assert collect_schema_and_rows(compact.rows) == collect_schema_and_rows(
        odd_data.rows
    )


def test_validation_rows_are_read_without_expanding_histories(compact, capsys):
    compact.validation.explain()
    assert "Python" not in capsys.readouterr().out


def test_map_examples_yields_exact_training_rows(compact, odd_data, monkeypatch):
    monkeypatch.setattr(store_histories, "CHUNK_DAYS", 100)
    feature_names = list(FEATURES)
    scaling = odd_data.training_set.scaling(Ridge())
    expected_df = odd_data.train.select(*map(scaling.apply, feature_names))
    actual_df = compact.training_set.days.map_examples(
        scaling.fill,
        scaling.center,
        lambda batches: (batch.select(feature_names) for batch in batches),
        expected_df.schema.toNullable().toDDL(),
    )
    assert collect_schema_and_rows(actual_df) == collect_schema_and_rows(expected_df)


@pytest.mark.parametrize("days_earlier", [0, 20, 9000])
def test_training_statistics_match_feature_table(
    compact, odd_data, monkeypatch, days_earlier
):
    monkeypatch.setattr(store_histories, "CELL_LIMIT", 3)
    actual, expected = (
        data.training_set_before(data.cutoff - timedelta(days_earlier))
        for data in (compact, odd_data)
    )
    assert actual.days and not expected.days
    assert (actual.fill, actual.last_date, actual.target.rows) == (
        expected.fill,
        expected.last_date,
        expected.target.rows,
    )
    assert actual.target.deviation == pytest.approx(
        expected.target.deviation, rel=1e-10
    )
    assert (actual.digest == compact.training_set.digest) == (
        expected.digest == odd_data.training_set.digest
    )


@pytest.mark.parametrize(
    "learner",
    [Ridge(), BoostedTrees(trees=2, max_depth=3)],
    ids=lambda learner: learner.name,
)
def test_predictions_match_model_fitted_on_feature_table(
    compact, odd_data, monkeypatch, learner
):
    monkeypatch.setattr(models, "UNPACKED_ROW_LIMIT", 0)
    monkeypatch.setattr(packed_trees, "EDGE_SAMPLE_ROWS", 200)
    scored_dfs = [
        backtests.score(data.fit(learner), data.validation)
        for data in (compact, odd_data)
    ]
    np.testing.assert_allclose(
        *[[row.predicted for row in sorted(df.collect())] for df in scored_dfs],
        rtol=1e-8
    )


def test_key_hashes_match_spark(spark):
    keys = [
        (store_id, sale_date)
        for store_id in (0, 7, -3, 2**62 + 1)
        for sale_date in (date(1960, 2, 29), day(5))
    ]
    df = spark.createDataFrame(keys, "store_id BIGINT, sale_date DATE")
    hashed_df = df.select(
        "store_id",
        F.unix_date("sale_date"),
        F.hash(*df.columns),
        F.xxhash64(*df.columns),
    )
    *key_arrays, expected_murmur3, expected_xxhash64 = np.array(hashed_df.collect()).T
    np.testing.assert_array_equal(day_arrays.murmur3(*key_arrays), expected_murmur3)
    np.testing.assert_array_equal(day_arrays.xxhash64(*key_arrays), expected_xxhash64)


def test_duplicate_store_records_fall_back_to_feature_table(spark, monkeypatch):
    monkeypatch.setattr(bulk_days, "PLAIN_REPORT_LIMIT", 0)
    reports_df = make_dataframe(
        spark, "store_days", [make_report(1, day(n), 1.0) for n in range(3)]
    )
    data = backtests.prepare_modelling_data(
        reports_df, make_dataframe(spark, "store_master", [store(1), store(1)])
    )
    assert data.histories is None and data.rows.count() == 6
