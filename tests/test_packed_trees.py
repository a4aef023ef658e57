"""Tests comparing trees trained on packed rows with Spark ML's built-in trainers and the baselines."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import functions as F

from tests.support import (
    SMALL_BOOSTING,
    SMALL_FOREST,
    SMALL_HIST_BOOSTING,
    assert_same_rows,
    run_sql,
)
from tillcast.operators import accuracy, backtests, models, packed_trees
from tillcast.operators.learners import BoostedTrees, RandomForest, Ridge, TargetStats
from tillcast.operators.models import SalesModel
from tillcast.plans.backtesting_sql import BASELINE_LEADERBOARD_SQL


@pytest.fixture
def beyond_the_limit(monkeypatch):
    """Force packed training for any training set size, and fail if a Spark ML tree trainer is called."""
    monkeypatch.setattr(models, "UNPACKED_ROW_LIMIT", 0)
    for trainer in (GBTRegressor, RandomForestRegressor):
        monkeypatch.setattr(
            trainer, "fit", lambda *_: pytest.fail("The rows were not packed")
        )


@pytest.mark.parametrize(
    ("trainer", "settings"),
    [
        (RandomForestRegressor, {"numTrees": 2, "bootstrap": False}),
        (GBTRegressor, {"maxIter": 4, "stepSize": 0.2}),
    ],
)
def test_packed_trees_match_spark_ml_without_subsampling(
    spark, monkeypatch, trainer, settings
):
    monkeypatch.setattr(packed_trees, "TREES_PER_CHECKPOINT", 1)
    feature_exprs = [
        f"double(pmod(hash(id, {cardinality}), {cardinality})) AS {name}"
        for name, cardinality in zip("abcd", (300, 7, 2, 1))
    ]
    df = spark.range(0, 3000, 1, 3).selectExpr("id", *feature_exprs)
    df = df.selectExpr("*", "ln(9 + a * b + 400 * c) + sin(id) / 9 AS label")
    train_df = df.withColumn("features", array_to_vector(F.array(*"abcd")))
    estimator = trainer(
        maxDepth=3,
        maxBins=300,
        minInstancesPerNode=40,
        featureSubsetStrategy="1.0",
        **settings,
    )
    spark_model = estimator.fit(train_df)
    packed_model = packed_trees.fit(
        estimator, df, [*map(F.col, "abcd")], F.col("label"), ["id"], 3000
    )
    predictions = [
        [row.prediction for row in model.transform(train_df).collect()]
        for model in (packed_model, spark_model)
    ]
    np.testing.assert_allclose(*predictions, atol=1e-5)
    np.testing.assert_allclose(
        packed_model.featureImportances.toArray(),
        spark_model.featureImportances.toArray(),
        atol=1e-5,
    )


@pytest.mark.parametrize(
    "learner",
    [SMALL_FOREST, SMALL_BOOSTING, SMALL_HIST_BOOSTING],
    ids=lambda learner: learner.name,
)
def test_packed_model_beats_both_baselines_after_save_and_load(
    spark, sample_dir, sample_data, beyond_the_limit, tmp_path, learner
):
    model = sample_data.fit(learner)
    model.save(spark, str(tmp_path))
    scored_df = backtests.score(
        SalesModel.load(spark, str(tmp_path)), sample_data.validation
    )
    assert_same_rows(scored_df, backtests.score(model, sample_data.validation))
    baselines_pdf = run_sql(sample_dir, BASELINE_LEADERBOARD_SQL).to_pandas()
    assert accuracy.overall_accuracy(scored_df)["wape"] < baselines_pdf.wape.min()
    assert [tree.depth for tree in model.regressor.trees] == [
        learner.max_depth
    ] * learner.trees
    importances = {
        row.feature: row.importance for row in model.importances(spark).collect()
    }
    assert sum(importances.values()) == pytest.approx(1) and importances["is_open"] == 0


def test_packed_fit_is_independent_of_partitioning_and_bins_per_pass(
    odd_data, beyond_the_limit, monkeypatch
):
    learner = RandomForest(trees=2, max_depth=3)
    train = odd_data.training_set
    single_partition_model = replace(train, rows=train.rows.repartition(1)).fit(learner)
    monkeypatch.setattr(packed_trees, "BINS_PER_PASS", 1)
    multi_partition_model = replace(train, rows=train.rows.repartition(7)).fit(learner)
    assert_same_rows(
        backtests.score(single_partition_model, odd_data.validation),
        backtests.score(multi_partition_model, odd_data.validation),
    )
    assert (
        len(
            {
                tree.toDebugString.partition("\n")[2]
                for tree in multi_partition_model.regressor.trees
            }
        )
        == 2
    )


def test_can_fit_rejects_unsupported_estimators(spark):
    gbt_estimator = BoostedTrees().estimator(TargetStats(1, 1.0))
    assert packed_trees.can_fit(gbt_estimator)
    assert not packed_trees.can_fit(gbt_estimator.setLossType("absolute"))
    assert not packed_trees.can_fit(Ridge().estimator(TargetStats(1, 1.0)))
