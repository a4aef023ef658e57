"""Tests comparing ridge regression with its closed-form solution and tree models with the baselines."""

from dataclasses import replace
from datetime import timedelta

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from tests.support import (
    SMALL_BOOSTING,
    SMALL_FOREST,
    SMALL_HIST_BOOSTING,
    assert_same_rows,
    day,
    index_rows_by_key,
    make_report,
    run_sql,
    store,
    write_tables,
)
from tillcast.errors import InputError, MissingDataError
from tillcast.operators import backtests, holdout
from tillcast.operators.features import FEATURES
from tillcast.operators.learners import (
    BoostedTrees,
    HistBoosting,
    RandomForest,
    Ridge,
    TargetStats,
    create_learner,
)
from tillcast.operators.models import SalesModel
from tillcast.plans import backtesting
from tillcast.plans.backtesting_sql import BASELINE_LEADERBOARD_SQL
from tillcast.sources.tables import read_tables

TREE_JOBS = {
    backtesting.backtest_report: SMALL_BOOSTING,
    backtesting.random_forest_backtest: SMALL_FOREST,
    backtesting.hist_boosting_backtest: SMALL_HIST_BOOSTING,
}


def wape(scored_pdf):
    return (
        scored_pdf.actual - scored_pdf.predicted
    ).abs().sum() / scored_pdf.actual.sum()


def closed_form_ridge(train_pdf, validation_pdf):
    """Fit ridge regression in closed form on imputed, standardized features and score the validation rows."""
    features_pdf = train_pdf[list(FEATURES)].astype(float)
    fill_values = features_pdf.median().fillna(0)
    features_pdf = features_pdf.fillna(fill_values)
    mean = features_pdf.mean()
    std = features_pdf.std(ddof=0).where(features_pdf.nunique() > 1, 1)
    z = ((features_pdf - mean) / std).to_numpy()
    target = np.log1p(train_pdf.sales_amount.to_numpy())
    weights = np.linalg.solve(
        z.T @ z + 10 * np.eye(len(FEATURES)), z.T @ (target - target.mean())
    )
    scores = (
        (validation_pdf[list(FEATURES)].astype(float).fillna(fill_values) - mean) / std
    ).to_numpy() @ weights
    # Ignore overflow: one outlier store is so far outside the early folds' training data that its prediction is infinite.
    with np.errstate(over="ignore"):
        return validation_pdf.assign(
            actual=validation_pdf.sales_amount,
            predicted=np.expm1(scores + target.mean()).clip(0),
        )


@pytest.fixture(scope="module")
def chains(odd_dir, sample_dir):
    return {"odd": odd_dir, "sample": sample_dir}


def query_baseline_leaderboard(data_dir):
    return run_sql(data_dir, BASELINE_LEADERBOARD_SQL).to_pandas()


@pytest.mark.parametrize("chain", ["odd", "sample"])
def test_ridge_matches_closed_form_solution(spark, request, chains, chain):
    data = request.getfixturevalue(f"{chain}_data")
    expected_pdf = closed_form_ridge(
        data.train.toPandas(),
        data.validation.orderBy("store_id", "sale_date").toPandas(),
    )
    actual_df = backtesting.ridge_backtest(spark, chains[chain]).orderBy(
        "store_id", "sale_date"
    )
    np.testing.assert_allclose(
        actual_df.toPandas().predicted, expected_pdf.predicted, rtol=1e-8
    )


@pytest.mark.parametrize("chain", ["odd", "sample"])
def test_walk_forward_refits_on_all_earlier_rows(spark, request, chains, chain):
    data = request.getfixturevalue(f"{chain}_data")
    eligible_pdf = holdout.eligible_rows(data.rows).toPandas()
    results = index_rows_by_key(
        backtesting.walk_forward_retraining(spark, chains[chain]), "fold", "policy"
    )
    assert len(results) == 6
    for (fold, policy), result in results.items():
        start = data.last_day - timedelta(days=42 * (4 - fold) - 1)
        train_pdf = eligible_pdf[
            eligible_pdf.sale_date
            < (start if policy == "retrained" else results[1, policy].window_start)
        ]
        scored_pdf = closed_form_ridge(
            train_pdf,
            eligible_pdf[
                eligible_pdf.sale_date.between(start, start + timedelta(days=41))
            ],
        )
        assert (result.window_start, result.training_rows, result.validation_rows) == (
            start,
            len(train_pdf),
            len(scored_pdf),
        )
        assert result.wape == pytest.approx(wape(scored_pdf))
        assert result.bias == pytest.approx(
            scored_pdf.predicted.sum() / scored_pdf.actual.sum() - 1
        )


@pytest.fixture(scope="module")
def tree_backtests(spark, chains, start_cases):
    def run_backtest(job, chain):
        return job(spark, chains[chain], learner=TREE_JOBS[job]).toPandas()

    return start_cases(test_trees_beat_both_baselines, run_backtest)


@pytest.mark.parametrize("chain", ["odd", "sample"])
@pytest.mark.parametrize("job", TREE_JOBS)
def test_trees_beat_both_baselines(tree_backtests, chains, job, chain):
    scored_pdf = tree_backtests(job=job, chain=chain)
    baselines_pdf = query_baseline_leaderboard(chains[chain])
    assert len(scored_pdf) == baselines_pdf.validation_rows[0]
    assert np.isfinite(scored_pdf.predicted).all()
    assert wape(scored_pdf) < baselines_pdf.wape.min()


def test_backtest_prediction_interval_uses_own_residuals(spark, odd_dir):
    scored_pdf = backtesting.backtest_report(
        spark, odd_dir, learner=BoostedTrees(trees=1, max_depth=3)
    ).toPandas()
    q05, q95 = np.quantile(scored_pdf.actual - scored_pdf.predicted, [0.05, 0.95])
    np.testing.assert_allclose(
        scored_pdf.prediction_lower, (scored_pdf.predicted + q05).clip(0)
    )
    np.testing.assert_allclose(scored_pdf.prediction_upper, scored_pdf.predicted + q95)


def test_leaderboard_ranks_four_models_and_reports_fit_time(spark, odd_dir, tmp_path):
    leaderboard_pdf = backtesting.model_leaderboard(
        spark, odd_dir, learner=SMALL_BOOSTING, output_dir=str(tmp_path)
    ).toPandas()
    baselines_pdf = query_baseline_leaderboard(odd_dir)
    assert (
        list(leaderboard_pdf.wape_rank) == [1, 2, 3, 4]
        and leaderboard_pdf.wape.is_monotonic_increasing
    )
    assert set(leaderboard_pdf.model_name[:2]) == {"ridge", "boosted_trees"}
    assert list(leaderboard_pdf.wape[2:]) == pytest.approx(sorted(baselines_pdf.wape))
    assert set(leaderboard_pdf.training_rows) == set(baselines_pdf.training_rows)
    saved_metrics = spark.read.csv(f"{tmp_path}/model_metrics", header=True).collect()
    assert [float(row.fit_seconds) > 0 for row in saved_metrics] == [
        True,
        True,
        False,
        False,
    ]


def test_quick_leaderboard_fits_every_model_on_all_training_rows(spark, odd_dir):
    learners = (Ridge(), RandomForest(1, 2), HistBoosting(1, 2), BoostedTrees(1, 2))
    leaderboard_pdf = backtesting.quick_model_leaderboard(
        spark, odd_dir, learners=learners
    ).toPandas()
    assert (
        list(leaderboard_pdf.wape_rank) == [1, 2, 3, 4, 5, 6]
        and leaderboard_pdf.wape.is_monotonic_increasing
    )
    assert set(leaderboard_pdf.model_name) > {learner.name for learner in learners}
    assert set(leaderboard_pdf.training_rows) == set(
        query_baseline_leaderboard(odd_dir).training_rows
    )


def test_quick_trial_respects_training_row_limit(sample_data):
    assert (
        backtests.run_trials(sample_data, [Ridge()], sample_data.trial_set(500))[
            0
        ].model.training_rows
        == 500
    )


def test_feature_importances_are_normalized_and_ranked(spark, odd_dir):
    ranked = backtesting.feature_importance(
        spark, odd_dir, learner=BoostedTrees(trees=2, max_depth=4)
    ).collect()
    assert [row.importance_rank for row in ranked] == list(range(1, 36))
    assert ranked == sorted(ranked, key=lambda row: (-row.importance, row.feature))
    assert [row.is_top for row in ranked] == [True] * 15 + [False] * 20
    assert sum(row.importance for row in ranked) == pytest.approx(1)
    assert {row.feature: row.importance for row in ranked}["is_open"] == 0


def test_reloaded_model_reproduces_holdout_predictions(spark, odd_dir, odd_data):
    scored_pdf = backtesting.model_save_and_score(
        spark, odd_dir, learner=BoostedTrees(trees=2, max_depth=4)
    ).toPandas()
    assert (
        len(scored_pdf)
        == odd_data.rows.where(f"sale_date >= '{odd_data.cutoff}'").count()
    )
    assert scored_pdf.matches_original.all() and np.isfinite(scored_pdf.predicted).all()
    assert ((scored_pdf.predicted == 0) == (scored_pdf.is_open == 0)).all()


def test_save_overwrites_existing_model(spark, odd_data, odd_model, tmp_path):
    with pytest.raises(MissingDataError, match="saved model"):
        SalesModel.load(spark, str(tmp_path))
    ridge_model = odd_data.fit(Ridge())
    for model in (odd_model, ridge_model):
        model.save(spark, str(tmp_path))
    loaded_model = SalesModel.load(spark, str(tmp_path))
    assert replace(loaded_model, regressor=None) == replace(ridge_model, regressor=None)
    assert_same_rows(
        backtests.score(loaded_model, odd_data.validation),
        backtests.score(ridge_model, odd_data.validation),
    )
    assert {row.importance for row in loaded_model.importances(spark).collect()} == {0}


def test_fit_is_independent_of_input_partitioning_and_validation_sales(
    spark, odd_dir, odd_data, odd_model
):
    reports_df, stores_df = read_tables(spark, odd_dir, "store_days", "store_master")
    tripled_sales_expr = (
        f"if(sale_date >= '{odd_data.cutoff}', 3, 1) * sales_amount AS sales_amount"
    )
    modified_data = backtests.prepare_modelling_data(
        reports_df.selectExpr(
            "* EXCEPT (sales_amount)", tripled_sales_expr
        ).repartition(5),
        stores_df,
    )
    refitted_model = modified_data.fit(BoostedTrees(**odd_model.settings))
    assert_same_rows(
        backtests.score(refitted_model, odd_data.validation),
        backtests.score(odd_model, odd_data.validation),
    )


def test_training_partitioning_depends_only_on_learner_settings(odd_data):
    learner = BoostedTrees(trees=2, max_depth=3, row_share=0.5, rows_per_partition=500)
    train = odd_data.training_set
    single_partition_model, multi_partition_model = (
        replace(train, rows=train.rows.repartition(num_partitions)).fit(learner)
        for num_partitions in (1, 7)
    )
    assert single_partition_model.settings["rows_per_partition"] == 500
    assert_same_rows(
        backtests.score(single_partition_model, odd_data.validation),
        backtests.score(multi_partition_model, odd_data.validation),
    )


def test_insufficient_history_yields_no_training_rows(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        store_days=[make_report(1, day(n), 5.0) for n in range(70)],
        store_master=[store(1)],
    )
    with pytest.raises(InputError, match="no rows to train on"):
        backtesting.ridge_backtest(spark, data_dir)
    folds = backtesting.walk_forward_retraining(spark, data_dir).collect()
    fold_metrics = [(row.training_rows, row.validation_rows, row.wape) for row in folds]
    assert fold_metrics == [(0, 0, None)] * 4 + [(0, 14, None)] * 2


def test_create_learner_resolves_name_and_applies_overrides():
    assert create_learner("hist_boosting", trees=5) == HistBoosting(
        trees=5, max_depth=5, learning_rate=0.08
    )
    with pytest.raises(ValueError, match="no model 'crystal_ball'"):
        create_learner("crystal_ball")
    with pytest.raises(ValueError, match="ridge has no setting trees"):
        create_learner("ridge", trees=5)


def test_fast_mode_caps_model_size_and_never_increases_it():
    assert BoostedTrees().fast() == BoostedTrees(trees=180, max_depth=7)
    assert RandomForest(trees=5).fast() == RandomForest(trees=5, max_depth=14)


def test_boosted_trees_apply_configured_learning_rate(spark):
    df = spark.sql(
        "SELECT * FROM VALUES (0D, 0D), (0D, 1D), (1D, 0D), (1D, 1D) AS corners(a, b)"
    )
    train_df = df.select(
        array_to_vector(F.array("a", "b")).alias("features"),
        F.expr("10 * a + 2 * b AS label"),
    )
    learner = BoostedTrees(
        trees=2, max_depth=1, learning_rate=0.25, row_share=1, feature_share=1
    )
    scored_df = learner.estimator(TargetStats(4, 1.0)).fit(train_df).transform(train_df)
    assert sorted(row.prediction for row in scored_df.collect()) == pytest.approx(
        [0.75, 1.25, 10.75, 11.25]
    )


@pytest.mark.parametrize(
    ("rows", "partitions"),
    [(1, 1), (24_999, 1), (50_000, 4), (100_000, 8), (8_000_001, 101)],
)
def test_tree_training_partition_count_scales_with_row_count(rows, partitions):
    assert (
        BoostedTrees().partitions(rows) == RandomForest().partitions(rows) == partitions
    )
