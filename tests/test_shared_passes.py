"""Tests for computing statistics and fitting models on overlapping subsets in shared passes."""

from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillcast.operators import backtests, holdout
from tillcast.operators.learners import Ridge
from tillcast.operators.models import TrainingSet, fit_subsets
from tillcast.operators.quantiles import quantiles_by_weight


def test_quantiles_are_exact_for_each_overlapping_subset(spark):
    df = spark.range(900).selectExpr("id", "1000 + sin(id) AS amount")
    sizes = (0, 1, 400, 900)
    actual = quantiles_by_weight(
        df,
        ["amount"],
        [0.1, 0.5],
        [f"int(id < {size})" for size in sizes],
        cell_limit=16,
    )
    assert actual[0] == {"amount": [None, None]}
    for size, quantiles in zip(sizes[1:], actual[1:]):
        assert quantiles["amount"] == pytest.approx(
            np.quantile(1000 + np.sin(range(size)), [0.1, 0.5]), rel=1e-13
        )


def test_fit_subsets_matches_individual_ridge_fits(sample_data):
    eligible_df = holdout.eligible_rows(sample_data.rows)
    distance_fill = sample_data.distance_fill
    conditions = [
        F.col("sale_date") < sample_data.cutoff - timedelta(days=days)
        for days in (9000, 300, 0)
    ]
    empty_subset_model, *subset_models = fit_subsets(
        eligible_df, conditions, distance_fill, Ridge()
    )
    assert empty_subset_model is None
    for condition, actual in zip(conditions[1:], subset_models):
        expected = TrainingSet.describe(
            eligible_df.where(condition), distance_fill, eligible_df
        ).fit(Ridge())
        assert (actual.scaling.fill, actual.training_rows) == (
            expected.scaling.fill,
            expected.training_rows,
        )
        predictions = [
            backtests.score(model, sample_data.validation).toPandas().predicted
            for model in (actual, expected)
        ]
        np.testing.assert_allclose(*predictions, rtol=1e-9)
