"""Backtests of the baselines and the candidate models on the last weeks of the sales history.

Every job that fits a model takes a ``learner``, which defaults to the model's full hyperparameter settings. Pass
the ``features_dir`` written by ``build_feature_table`` to read precomputed features instead of building them, or
a ``model_dir`` to load a saved model instead of fitting one.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillcast.functions.dates import period_start
from tillcast.operators import backtests, baselines, diagnostics, holdout
from tillcast.operators.baselines import BASELINE_INPUTS
from tillcast.operators.features import encode_current_days, with_features
from tillcast.operators.holdout import HOLDOUT_DAYS
from tillcast.operators.learners import (
    BoostedTrees,
    HistBoosting,
    Learner,
    RandomForest,
    Ridge,
)
from tillcast.operators.models import SalesModel
from tillcast.operators.panel import latest_date, select_store
from tillcast.plans.feature_tables import load_modelling_data
from tillcast.sources.reports import write_report
from tillcast.sources.tables import read_table, read_tables
from tillcast.sources.workspace import (
    materialize,
    resolve_output_folder,
    releasing_intermediates,
    write_table,
)

# Maximum relative difference allowed between the predictions of a reloaded model and the original.
RELOAD_TOLERANCE = 1e-9


def baseline_backtest(
    spark: SparkSession, data_dir: str, *, holdout_days: int = HOLDOUT_DAYS
) -> DataFrame:
    """Return both baselines' predictions on the validation set."""
    return baselines.backtest(_eligible_history(spark, data_dir, holdout_days))


def baseline_leaderboard(
    spark: SparkSession, data_dir: str, *, holdout_days: int = HOLDOUT_DAYS
) -> DataFrame:
    """Rank the baselines on the validation set and report all six metrics."""
    return backtests.build_leaderboard(
        _eligible_history(spark, data_dir, holdout_days)
    ).drop("fit_seconds")


def fixed_origin_backtest(
    spark: SparkSession, data_dir: str, *, holdout_days: int = HOLDOUT_DAYS
) -> DataFrame:
    """Return the baselines' error per horizon day, for both fixed-origin and daily refreshed forecasts."""
    split_rows = holdout.split_history(
        read_table(spark, data_dir, "store_days"), holdout_days
    )
    history = materialize(split_rows.select(BASELINE_INPUTS))
    return baselines.error_by_horizon(
        history, period_start(latest_date(history), holdout_days)
    )


def ridge_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    learner: Learner = Ridge(),
    features_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write and return ridge regression predictions on the validation set."""
    return _predict_validation(spark, data_dir, learner, features_dir, output_dir)


def random_forest_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    learner: Learner = RandomForest(),
    features_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write and return random forest predictions on the validation set."""
    return _predict_validation(spark, data_dir, learner, features_dir, output_dir)


def hist_boosting_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    learner: Learner = HistBoosting(),
    features_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write and return the lightweight gradient boosting model's predictions on the validation set."""
    return _predict_validation(spark, data_dir, learner, features_dir, output_dir)


@releasing_intermediates()
def backtest_report(
    spark: SparkSession,
    data_dir: str,
    *,
    learner: Learner = BoostedTrees(),
    features_dir: str | None = None,
    model_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write and return the model's validation predictions, with an empirical 90% prediction interval."""
    predictions = _backtest(spark, data_dir, learner, features_dir, model_dir)
    report = backtests.build_interval_report(
        predictions, read_table(spark, data_dir, "store_master")
    )
    return write_report(report, f"{resolve_output_folder(spark, output_dir)}/backtest")


@releasing_intermediates()
def model_backtest_daily(
    spark: SparkSession,
    data_dir: str,
    *,
    learner: Learner = BoostedTrees(),
    store_id: int | None = None,
    features_dir: str | None = None,
    model_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write and return the model's backtest aggregated by date: actuals, predictions, interval bounds and error."""
    totals = diagnostics.daily_totals(
        _backtest(spark, data_dir, learner, features_dir, model_dir), store_id
    )
    return write_report(
        totals, f"{resolve_output_folder(spark, output_dir)}/model_backtest_daily"
    )


@releasing_intermediates()
def model_residual_histogram(
    spark: SparkSession,
    data_dir: str,
    *,
    learner: Learner = BoostedTrees(),
    store_id: int | None = None,
    features_dir: str | None = None,
    model_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write and return a histogram of the model's backtest residuals, with 60 equal-width bins."""
    predictions = select_store(
        _backtest(spark, data_dir, learner, features_dir, model_dir), store_id
    )
    return write_report(
        diagnostics.histogram(predictions),
        f"{resolve_output_folder(spark, output_dir)}/model_residual_histogram",
    )


@releasing_intermediates()
def model_store_accuracy(
    spark: SparkSession,
    data_dir: str,
    *,
    learner: Learner = BoostedTrees(),
    features_dir: str | None = None,
    model_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write and return the model's accuracy per store, with the best and worst decile thresholds."""
    store_metrics = diagnostics.store_accuracy(
        _backtest(spark, data_dir, learner, features_dir, model_dir)
    )
    return write_report(
        store_metrics,
        f"{resolve_output_folder(spark, output_dir)}/model_store_accuracy",
    )


def model_leaderboard(
    spark: SparkSession,
    data_dir: str,
    *,
    learner: Learner = BoostedTrees(),
    tail_rows: int | None = None,
    features_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Rank both baselines, ridge and the learner by error. Only the written report includes fit times.

    Models are fitted on the full training set, unless ``tail_rows`` limits it to the last rows for a quick run.
    """
    path = f"{resolve_output_folder(spark, output_dir)}/model_metrics"
    return _write_leaderboard(
        spark, data_dir, [Ridge(), learner], tail_rows, features_dir, path
    )


def quick_model_leaderboard(
    spark: SparkSession,
    data_dir: str,
    *,
    learners: tuple[Learner, ...] = (
        Ridge(),
        RandomForest().fast(),
        HistBoosting().fast(),
        BoostedTrees().fast(),
    ),
    features_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Rank both baselines and all four models by error, fitting on the full training set with fast settings."""
    path = f"{resolve_output_folder(spark, output_dir)}/quick_model_metrics"
    return _write_leaderboard(spark, data_dir, learners, None, features_dir, path)


@releasing_intermediates()
def feature_importance(
    spark: SparkSession,
    data_dir: str,
    *,
    learner: Learner = BoostedTrees(),
    features_dir: str | None = None,
    model_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write and return the 35 features ranked by their importance in the model."""
    if model_dir is None:
        model = (
            load_modelling_data(spark, data_dir, features_dir).trial_set().fit(learner)
        )
    else:
        model = SalesModel.load(spark, model_dir)
    return write_report(
        model.importances(spark),
        f"{resolve_output_folder(spark, output_dir)}/feature_importance",
    )


@releasing_intermediates()
def model_save_and_score(
    spark: SparkSession,
    data_dir: str,
    *,
    learner: Learner = BoostedTrees(),
    features_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit, save and reload a model, then write and return its predictions for all days from the cutoff onwards.

    ``matches_original`` checks that the save/load round trip preserved each prediction. Later runs need only
    the saved files and the input tables; see :func:`score_with_saved_model`.
    """
    data = load_modelling_data(spark, data_dir, features_dir)
    folder = resolve_output_folder(spark, output_dir)
    model = data.fit(learner)
    model.save(spark, f"{folder}/model")
    reloaded_model = SalesModel.load(spark, f"{folder}/model")

    scored_days = backtests.rescore_days(data, model, reloaded_model).selectExpr(
        "* EXCEPT (original)",
        f"abs(predicted - original) <= {RELOAD_TOLERANCE} * original AS matches_original",
    )
    return write_table(scored_days, f"{folder}/scored_days")


def score_with_saved_model(
    spark: SparkSession, data_dir: str, *, model_dir: str, start: date | None = None
) -> DataFrame:
    """Return a saved model's one-day-ahead prediction per store-day from ``start`` onwards; 0 on closed days."""
    model = SalesModel.load(spark, model_dir)
    reports, stores = read_tables(spark, data_dir, "store_days", "store_master")
    return backtests.score_days(
        model,
        with_features(encode_current_days(reports), stores, model.distance_fill),
        start,
    )


@releasing_intermediates()
def walk_forward_retraining(
    spark: SparkSession,
    data_dir: str,
    *,
    learner: Learner = Ridge(),
    folds: int = 3,
    fold_days: int = HOLDOUT_DAYS,
    features_dir: str | None = None,
) -> DataFrame:
    """Compare retraining before each walk-forward fold with a model fitted once before the first fold."""
    return backtests.walk_forward(
        load_modelling_data(spark, data_dir, features_dir), learner, folds, fold_days
    )


def _eligible_history(
    spark: SparkSession, data_dir: str, holdout_days: int
) -> DataFrame:
    split_rows = holdout.split_history(
        read_table(spark, data_dir, "store_days"), holdout_days
    )
    return materialize(holdout.eligible_rows(split_rows).select(BASELINE_INPUTS))


def _backtest(
    spark: SparkSession,
    data_dir: str,
    learner: Learner,
    features_dir: str | None,
    model_dir: str | None,
) -> DataFrame:
    data = load_modelling_data(spark, data_dir, features_dir)
    model = (
        data.trial_set().fit(learner)
        if model_dir is None
        else SalesModel.load(spark, model_dir)
    )
    return backtests.backtest(data, model)


@releasing_intermediates()
def _predict_validation(
    spark: SparkSession,
    data_dir: str,
    learner: Learner,
    features_dir: str | None,
    output_dir: str | None,
) -> DataFrame:
    data = load_modelling_data(spark, data_dir, features_dir)
    predictions = backtests.score(data.trial_set().fit(learner), data.validation)
    return write_table(
        predictions,
        f"{resolve_output_folder(spark, output_dir)}/{learner.name}_backtest",
    )


@releasing_intermediates()
def _write_leaderboard(
    spark: SparkSession,
    data_dir: str,
    learners: Sequence[Learner],
    tail_rows: int | None,
    features_dir: str | None,
    path: str,
) -> DataFrame:
    data = load_modelling_data(spark, data_dir, features_dir)
    training_row_count = data.checked_sizes()["training_rows"]
    trials = backtests.run_trials(data, learners, data.trial_set(tail_rows))
    return write_report(
        backtests.build_leaderboard(data.rows, trials, training_row_count), path
    ).drop("fit_seconds")
