"""One-day-ahead backtests: a model is fitted once, and each later day is scored from actual history."""

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property, partial, reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.concurrency import run_concurrently, repartition_by_store
from tillcast.errors import InputError
from tillcast.functions.dates import date_literal, period_start
from tillcast.functions.metrics import metric_aggregates
from tillcast.functions.numeric import total
from tillcast.functions.trading import zero_when_closed
from tillcast.operators import accuracy, baselines, bulk_days, holdout
from tillcast.operators.features import (
    FEATURES,
    median_distance,
    store_weights,
    with_distance_fill,
    with_features,
    with_holiday_code,
)
from tillcast.operators.holdout import HOLDOUT_DAYS
from tillcast.operators.learners import Learner
from tillcast.operators.models import SalesModel, TrainingSet, fit_subsets
from tillcast.operators.panel import (
    days_by_store,
    join_stores,
    latest_date,
    select_slice,
    store_coverage,
)
from tillcast.operators.selection import last_rows
from tillcast.operators.store_histories import StoreHistories, TrainDays
from tillcast.sources.schemas import DAY_KEY
from tillcast.sources.workspace import materialize, create_small_dataframe

# Columns of a materialized feature table: the target, the model features and extra columns for reporting.
MODELLING_COLUMNS = (
    "sale_date",
    "sales_amount",
    *FEATURES,
    "customers",
    "distance_imputed",
)

_WALK_FORWARD_DDL = (
    "fold INT, policy STRING, window_start DATE, "
    "training_rows BIGINT, validation_rows BIGINT, wape DOUBLE, bias DOUBLE"
)


@dataclass(frozen=True)
class ModellingData:
    """Store-day rows with their target, features and ``split``, plus the parameters used to build them.

    Large datasets can be materialized with ``to_histories``. Once ``histories`` is set, rows are derived from it.
    """

    rows: DataFrame
    distance_fill: float | None
    cutoff: date | None
    last_day: date | None
    to_histories: Callable[[], StoreHistories] | None = None
    histories: StoreHistories | None = None

    @property
    def train(self) -> DataFrame:
        """The rows used for training."""
        return holdout.train_rows(self.rows)

    @property
    def validation(self) -> DataFrame:
        """The rows used for validation."""
        return holdout.validation_rows(self.rows)

    @cached_property
    def training_set(self) -> TrainingSet:
        """The full training set, for models that may be saved or used to score arbitrary days."""
        return TrainingSet.describe(
            self.train, self.distance_fill, days=self.train_days()
        )

    def training_set_before(self, end_date: date) -> TrainingSet:
        """Return the :attr:`training_set` limited to rows before ``end_date``, or the full set if there are none."""
        train_subset = self.train.filter(F.col("sale_date") < end_date)
        if train_subset.isEmpty():
            return self.training_set
        return TrainingSet.describe(
            train_subset, self.distance_fill, days=self.train_days(end_date)
        )

    def trial_set(self, tail_rows: int | None = None) -> TrainingSet:
        """Build a training set for models that only score the validation rows.

        For a quick run, set ``tail_rows`` to train on only the last rows.
        """
        train, days = self.train, self.train_days()
        if tail_rows is not None:
            train = materialize(
                repartition_by_store(last_rows(train, train, tail_rows), tail_rows)
            )
            days = None
        return TrainingSet.describe(
            train, self.distance_fill, only_for=self.validation, days=days
        )

    def fit(self, learner: Learner) -> SalesModel:
        """Fit the learner on the full training set."""
        return self.training_set.fit(learner)

    def checked_sizes(self) -> dict[str, int]:
        """Return the row counts of both splits. Raise ``InputError`` if either is empty."""
        if days := self.train_days():
            sizes = {
                "training_rows": days.count(),
                "validation_rows": self.validation.count(),
            }
        else:
            sizes = holdout.split_sizes(self.rows)
        if not all(sizes.values()):
            raise InputError(
                f"Comparing models needs rows in both splits, but there are {sizes}"
            )
        return sizes

    def train_days(self, end_date: date = date.max) -> TrainDays | None:
        """Return the training days before ``end_date`` from the materialized histories, or ``None`` without histories."""
        return self.histories and TrainDays(self.histories, min(end_date, self.cutoff))


@dataclass(frozen=True)
class Trial:
    """A fitted model, its materialized validation predictions, and the seconds spent fitting and scoring."""

    model: SalesModel
    pairs: DataFrame
    seconds: float


def build_modelling_data(
    reports: DataFrame, stores: DataFrame, holdout_days: int = HOLDOUT_DAYS
) -> ModellingData:
    """Build the modelling data as a lazy query plan, for callers that read it only once."""
    weights = store_weights(store_coverage(reports), stores)
    return _build_modelling_data_by_store(
        days_by_store(with_holiday_code(reports), weights),
        reports,
        weights,
        stores,
        holdout_days,
    )


def build_modelling_data_from_days(
    days: DataFrame, weights: DataFrame, stores: DataFrame, holdout_days: int
) -> ModellingData:
    """Like :func:`build_modelling_data`, but start from deduplicated store-days and precomputed store weights."""
    day_count = weights.agg(total("reported_days")).first()[0]
    return _build_modelling_data_by_store(
        repartition_by_store(with_holiday_code(days), day_count),
        days,
        weights,
        stores,
        holdout_days,
    )


def _build_modelling_data_by_store(
    days: DataFrame,
    reports: DataFrame,
    weights: DataFrame,
    stores: DataFrame,
    holdout_days: int,
) -> ModellingData:
    day_count_if_unique_stores = F.expr(
        "if(count(*) = count(DISTINCT store_id), sum(reported_days), NULL)"
    )
    distance_fill, (last_day, day_count) = run_concurrently(
        days.sparkSession,
        partial(median_distance, weights),
        weights.agg(F.max("last_date"), day_count_if_unique_stores).first,
    )
    cutoff = period_start(last_day, holdout_days)
    features = with_features(days, stores, distance_fill).select(*MODELLING_COLUMNS)
    data = ModellingData(
        holdout.with_split(features, cutoff), distance_fill, cutoff, last_day
    )
    if day_count and bulk_days.should_bulk_deduplicate(day_count):
        return replace(
            data,
            to_histories=partial(
                StoreHistories.of, reports, day_count, stores, distance_fill
            ),
        )
    return data


def materialize_modelling_data(data: ModellingData) -> ModellingData:
    """Materialize the modelling data once for reuse across all passes and fits in a run.

    For large tables, the full feature set is materialized only for days on or after the cutoff.
    """
    if data.to_histories is None:
        return replace(data, rows=materialize(data.rows))
    histories = data.to_histories()
    train_df = histories.days().filter(F.col("sale_date") < data.cutoff)
    validation_df = histories.days((data.last_day - data.cutoff).days + 1).filter(
        F.col("sale_date") >= data.cutoff
    )
    train_df = holdout.in_period(
        train_df.select(*MODELLING_COLUMNS), F.lit(holdout.TRAIN)
    )
    validation_df = holdout.in_period(
        validation_df.select(*MODELLING_COLUMNS), F.lit(holdout.VALIDATION)
    )
    return replace(
        data, rows=train_df.unionByName(materialize(validation_df)), histories=histories
    )


def prepare_modelling_data(
    reports: DataFrame, stores: DataFrame, holdout_days: int = HOLDOUT_DAYS
) -> ModellingData:
    """Build the modelling data from the input tables and apply :func:`materialize_modelling_data`."""
    return materialize_modelling_data(
        build_modelling_data(reports, stores, holdout_days)
    )


def from_features(
    features: DataFrame, distance_fill: float | None, holdout_days: int = HOLDOUT_DAYS
) -> ModellingData:
    """Build the modelling data from a feature table written by an upstream job."""
    last_day = latest_date(features)
    cutoff = period_start(last_day, holdout_days)
    return ModellingData(
        holdout.with_split(features, cutoff), distance_fill, cutoff, last_day
    )


def score(model: SalesModel, features: DataFrame, *kept: str) -> DataFrame:
    """Score each feature row, returning its key, ``actual``, the ``kept`` passthrough columns and ``predicted``."""
    return model.predict(features).selectExpr(
        *DAY_KEY, "sales_amount AS actual", *kept, "predicted"
    )


def score_days(
    model: SalesModel,
    features: DataFrame,
    start: date | None = None,
    kept: Sequence[str] = (),
) -> DataFrame:
    """Apply :func:`score` to all days on or after ``start``, predicting zero sales for closed days."""
    scored = score(model, select_slice(features, start), "is_open", *kept)
    return scored.select(
        *DAY_KEY,
        "is_open",
        "actual",
        zero_when_closed(F.col("predicted")).alias("predicted"),
        *kept,
    )


def rescore_days(
    data: ModellingData, original_model: SalesModel, model: SalesModel
) -> DataFrame:
    """Run :func:`score_days` from the cutoff onward, adding the predictions of ``original_model`` as ``original``.

    Histories are unique per store-day, so when they are available both models score each row in sequence,
    which avoids a shuffle.
    """
    input_columns = data.rows.drop(*DAY_KEY, "is_open").columns
    original_predictions = score_days(
        original_model, data.rows, data.cutoff, input_columns
    ).withColumnRenamed("predicted", "original")
    if data.histories:
        return score_days(model, original_predictions, kept=["original"])
    return score_days(model, data.rows, data.cutoff).join(
        original_predictions.select(*DAY_KEY, "original"), DAY_KEY
    )


def backtest(data: ModellingData, model: SalesModel) -> DataFrame:
    """Score the validation rows and materialize the predictions. The model may have been fitted on other data."""
    validation_df = with_distance_fill(data.validation, model.distance_fill)
    return materialize(score(model, validation_df, "promo", "is_open", "customers"))


def run_trials(
    data: ModellingData, learners: Sequence[Learner], training_set: TrainingSet
) -> list[Trial]:
    """Run one trial per learner, sequentially so that each is timed in isolation.

    Learners are deduplicated by name, keeping the last. Timings exclude computing the shared statistics.
    """
    trials = []
    for learner in {learner.name: learner for learner in learners}.values():
        start_time = time.perf_counter()
        model = training_set.fit(learner)
        trials.append(
            Trial(model, backtest(data, model), time.perf_counter() - start_time)
        )
    return trials


def build_interval_report(pairs: DataFrame, stores: DataFrame) -> DataFrame:
    """Add store segment attributes and an empirical 90% prediction interval to backtest predictions."""
    return join_stores(accuracy.with_self_calibrated_interval(pairs), stores).select(
        *pairs.drop("predicted").columns,
        "store_type",
        "assortment",
        "predicted",
        "prediction_lower",
        "prediction_upper",
    )


def build_leaderboard(
    history: DataFrame, trials: Sequence[Trial] = (), training_rows: int | None = None
) -> DataFrame:
    """Rank both baselines and any trials by WAPE on a materialized history with a train/validation split.

    Each entry has all six metrics, its row counts and ``fit_seconds`` (0 for baselines).
    Passing the ``training_rows`` count avoids an extra scan of the history.
    """
    if training_rows is None:
        training_rows = holdout.train_rows(history).count()
    metadata_columns = {
        "training_rows": F.lit(training_rows),
        "fit_seconds": F.lit(0.0),
    }
    pair_dfs = [
        baselines.as_pairs(baselines.backtest(history)).withColumns(metadata_columns)
    ]
    for trial in trials:
        metadata_columns = {
            "model_name": F.lit(trial.model.name),
            "training_rows": F.lit(trial.model.training_rows),
            "fit_seconds": F.lit(trial.seconds),
        }
        pair_dfs.append(
            trial.pairs.select("actual", "predicted").withColumns(metadata_columns)
        )
    metrics = (
        reduce(DataFrame.unionByName, pair_dfs)
        .groupBy("model_name")
        .agg(
            *metric_aggregates(),
            F.expr("bigint(max(training_rows)) AS training_rows"),
            F.expr("count(*) AS validation_rows"),
            F.expr("max(fit_seconds) AS fit_seconds"),
        )
    )
    ranked = accuracy.rank_by_wape(metrics)
    return ranked.select(*ranked.drop("fit_seconds").columns, "fit_seconds").orderBy(
        "wape_rank"
    )


def walk_forward(
    data: ModellingData, learner: Learner, num_folds: int, fold_days: int
) -> DataFrame:
    """Compute WAPE and bias per walk-forward fold for a model ``retrained`` before each fold and a ``frozen`` one."""
    spark = data.rows.sparkSession
    eligible_df = holdout.eligible_rows(data.rows)
    fold_starts = [
        period_start(data.last_day, fold_days * remaining)
        for remaining in range(num_folds, 0, -1)
    ]

    def days_since(start: date | None) -> Column:
        return F.datediff("sale_date", date_literal(start))

    def evaluate_fold(
        fold: int, policy: str, model: SalesModel | None
    ) -> dict[str, Any]:
        fold_df = eligible_df.filter(
            days_since(fold_starts[fold]).between(0, fold_days - 1)
        )
        unscored = fold_df.selectExpr(
            "sales_amount AS actual", "double(NULL) AS predicted"
        )
        pairs = score(model, fold_df) if model else unscored
        return {
            "fold": fold + 1,
            "policy": policy,
            "window_start": fold_starts[fold],
            "training_rows": model.training_rows if model else 0,
            **pairs.agg(
                F.count("*").alias("validation_rows"),
                *metric_aggregates("wape", "bias"),
            )
            .first()
            .asDict(),
        }

    models = fit_subsets(
        eligible_df,
        [days_since(start) < 0 for start in fold_starts],
        data.distance_fill,
        learner,
    )
    evaluations = [
        partial(evaluate_fold, fold, policy, model)
        for fold in range(num_folds)
        for policy, model in (("retrained", models[fold]), ("frozen", models[0]))
    ]
    return create_small_dataframe(
        spark, run_concurrently(spark, *evaluations), _WALK_FORWARD_DDL
    )
