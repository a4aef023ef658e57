"""Train a single log-sales model across all stores and save it with everything needed for scoring."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, fields
from datetime import date
from functools import partial
from typing import Any, Self

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.concurrency import run_concurrently
from tillcast.errors import InputError, MissingDataError
from tillcast.functions.numeric import clip_at_zero
from tillcast.operators import moments, packed_trees
from tillcast.operators.features import FEATURES, NULLABLE_FEATURES
from tillcast.operators.learners import Learner, Ridge, TargetStats
from tillcast.operators.scaling import Scaling, median_fill, compute_median_fills
from tillcast.operators.store_histories import TrainDays
from tillcast.sources import files
from tillcast.sources.schemas import DAY_KEY
from tillcast.sources.workspace import create_small_dataframe

MODEL_FILE = "model.json"
TOP_FEATURES = 15

# Spark ML's tree trainer needs a few hundred MB for this many rows. Larger inputs are packed; see ``packed_trees``.
UNPACKED_ROW_LIMIT = 1_000_000


@dataclass(frozen=True)
class SalesModel:
    """A fitted regressor with the preprocessing parameters and metadata from its training data."""

    name: str
    settings: dict[str, Any]
    regressor: Transformer
    scaling: Scaling
    distance_fill: float | None
    training_rows: int
    train_end: date
    train_digest: int | None

    def inputs(self, features: Sequence[str] = FEATURES) -> Column:
        """Return the named feature columns as an array of preprocessed model inputs."""
        return _scaled_features(self.scaling, features)

    def predict(self, features: DataFrame) -> DataFrame:
        """Add ``predicted`` sales to a DataFrame that contains the feature columns."""
        scored = self.regressor.transform(
            features.withColumn("features", array_to_vector(self.inputs()))
        )
        return scored.withColumn("predicted", predicted_sales()).drop(
            "features", "prediction"
        )

    def importances(self, spark: SparkSession, top: int = TOP_FEATURES) -> DataFrame:
        """Rank the features by importance (share of error reduction). Non-tree models return zeros."""
        importance_vector = getattr(self.regressor, "featureImportances", None)
        values = (
            [0.0] * len(FEATURES)
            if importance_vector is None
            else importance_vector.toArray().tolist()
        )
        ranked = sorted(zip(FEATURES, values), key=lambda entry: (-entry[1], entry[0]))
        records = [
            {
                "feature": feature,
                "importance": value,
                "importance_rank": rank,
                "is_top": rank <= top,
            }
            for rank, (feature, value) in enumerate(ranked, start=1)
        ]
        return create_small_dataframe(
            spark,
            records,
            "feature STRING, importance DOUBLE, importance_rank INT, is_top BOOLEAN",
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model, replacing any previous one.

        The regressor is written to the inactive one of two slots, and the model file is updated to point
        to it last, so the previous model keeps serving until the new one is fully written.
        """
        path = f"{folder}/{MODEL_FILE}"
        active_slot = files.read_json(spark, path).get("regressor")
        target_slot = "regressor_b" if active_slot == "regressor_a" else "regressor_a"
        PipelineModel([self.regressor]).write().overwrite().save(
            f"{folder}/{target_slot}"
        )
        metadata = {
            **vars(self),
            "regressor": target_slot,
            "scaling": asdict(self.scaling),
            "features": FEATURES,
        }
        files.write_json(spark, path, metadata)

    @staticmethod
    def is_saved(spark: SparkSession, folder: str) -> bool:
        """Return whether the folder contains a saved model."""
        return bool(files.read_json(spark, f"{folder}/{MODEL_FILE}"))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load the model saved in a folder. Raises if its features differ from the current ``FEATURES``."""
        metadata = files.read_json(spark, f"{folder}/{MODEL_FILE}")
        if not metadata:
            raise MissingDataError(f"Not found: saved model ({folder})")
        if tuple(metadata.pop("features")) != FEATURES:
            raise InputError(
                f"The model in {folder} was fitted on other features; train it again"
            )
        deserialized = {
            "regressor": PipelineModel.load(f"{folder}/{metadata['regressor']}").stages[
                0
            ],
            "scaling": Scaling(**metadata["scaling"]),
            "train_end": date.fromisoformat(metadata["train_end"]),
        }
        return cls(
            **{field.name: metadata.get(field.name) for field in fields(cls)}
            | deserialized
        )


@dataclass(frozen=True)
class TrainingSet:
    """Training rows and their statistics, computed once and shared by all learners.

    If the same rows are available from stored histories as ``days``, scans over all features read those instead.
    """

    rows: DataFrame
    target: TargetStats
    fill: dict[str, float]
    any_row: dict[str, float]
    distance_fill: float | None
    last_date: date
    digest: int | None
    days: TrainDays | None = None

    @classmethod
    def describe(
        cls,
        train_df: DataFrame,
        distance_fill: float | None,
        only_for: DataFrame | None = None,
        fill_values: dict[str, float] | None = None,
        days: TrainDays | None = None,
    ) -> Self:
        """Compute training statistics for rows of a materialized feature table. Raises if there are no rows.

        If the models will score only the ``only_for`` rows, medians are needed just for features with nulls
        there or in training, and the ``digest`` that fingerprints the training rows is skipped.
        Pass precomputed medians as ``fill_values``.
        """
        to_check = NULLABLE_FEATURES if fill_values is None else ()
        null_checks = [
            F.expr(f"bool_or({name} IS NULL) AS {name}") for name in to_check
        ]
        digest = (
            F.bit_xor(F.xxhash64("sales_amount", *FEATURES))
            if only_for is None
            else F.lit(None)
        )
        stats_df = train_df.agg(
            F.count("*"),
            F.stddev_pop(_label()),
            F.max("sale_date"),
            digest,
            *null_checks,
        )
        summary, sample_row, scoring_nulls = run_concurrently(
            train_df.sparkSession,
            (days.summary(with_digest=only_for is None) if days else stats_df).first,
            train_df.first,
            lambda: (
                dict.fromkeys(to_check, True)
                if only_for is None
                else only_for.select(*null_checks).first()
            ),
        )
        count, stddev, last_date, digest = summary[:4]
        if count == 0:
            raise InputError(
                "There are no rows to train on: no store has enough history before the cutoff"
            )
        to_impute = tuple(
            name for name in to_check if summary[name] or scoring_nulls[name]
        )
        compute_medians = days.median_fill if days else partial(median_fill, train_df)
        fill_values = compute_medians(to_impute) if to_impute else fill_values or {}
        imputed_row = {
            name: float(
                fill_values[name] if sample_row[name] is None else sample_row[name]
            )
            for name in FEATURES
        }
        return cls(
            train_df,
            TargetStats(count, stddev),
            fill_values,
            imputed_row,
            distance_fill,
            last_date,
            digest,
            days,
        )

    def scaling(self, learner: Learner) -> Scaling:
        """Return the imputation and centering parameters for the learner's inputs."""
        # Spark standardizes with variances computed from raw moments. Centering on a sample row leaves z-scores
        # unchanged, but keeps them numerically stable and makes a constant feature exactly zero.
        return Scaling(self.fill, center=self.any_row if learner.standardizes else {})

    def fit(
        self, learner: Learner, moment_matched_rows: DataFrame | None = None
    ) -> SalesModel:
        """Fit ``ln(1 + sales_amount)`` on all rows, or on ``moment_matched_rows``. Nulls are median-imputed."""
        scaling = self.scaling(learner)
        return SalesModel(
            name=learner.name,
            settings=asdict(learner),
            regressor=self._regressor(learner, scaling, moment_matched_rows),
            scaling=scaling,
            distance_fill=self.distance_fill,
            training_rows=self.target.rows,
            train_end=self.last_date,
            train_digest=self.digest,
        )

    def would_repeat(self, model: SalesModel, learner: Learner) -> bool:
        """Return whether fitting ``learner`` on this training set would reproduce ``model``."""
        return (model.name, model.settings, model.train_digest) == (
            learner.name,
            asdict(learner),
            self.digest,
        )

    def _regressor(
        self, learner: Learner, scaling: Scaling, moment_matched_rows: DataFrame | None
    ) -> Transformer:
        rows = self.rows
        estimator = learner.estimator(self.target)
        map_examples = self.days and partial(
            self.days.map_examples, scaling.fill, scaling.center
        )
        if moment_matched_rows is None and map_examples and type(learner) is Ridge:
            moment_matched_rows = moments.build_moment_matched_rows_from_examples(
                map_examples
            )
        if moment_matched_rows is not None:
            return estimator.fit(moment_matched_rows)
        if self.target.rows > UNPACKED_ROW_LIMIT and packed_trees.can_fit(estimator):
            inputs = [scaling.apply(feature) for feature in FEATURES]
            return packed_trees.fit(
                estimator,
                rows,
                inputs,
                _label(),
                DAY_KEY,
                self.target.rows,
                map_examples,
            )
        if num_partitions := learner.partitions(self.target.rows):
            rows = rows.repartition(num_partitions, *DAY_KEY).sortWithinPartitions(
                DAY_KEY
            )
        return estimator.fit(
            rows.select(
                array_to_vector(_scaled_features(scaling, FEATURES)).alias("features"),
                _label(),
            )
        )


def fit_subsets(
    rows: DataFrame,
    conditions: Sequence[Column],
    distance_fill: float | None,
    learner: Learner,
) -> list[SalesModel | None]:
    """Fit one model per condition on the matching rows, returning None for empty subsets.

    The models are valid only for scoring ``rows``. The subsets share the scans that compute their medians
    and, for ridge, the scan that fits them.
    """
    spark = rows.sparkSession

    def build_training_set(
        condition: Column, fill_values: dict[str, float]
    ) -> TrainingSet | None:
        train_df = rows.filter(condition)
        return (
            None
            if train_df.isEmpty()
            else TrainingSet.describe(train_df, distance_fill, rows, fill_values)
        )

    fills = compute_median_fills(rows, conditions)
    results = run_concurrently(
        spark,
        *[partial(build_training_set, *subset) for subset in zip(conditions, fills)],
    )
    train_sets = {
        index: train_set for index, train_set in enumerate(results) if train_set
    }
    moment_matched_rows = [None] * len(train_sets)
    if train_sets and type(learner) is Ridge:
        subsets = [
            (conditions[index], train_set.scaling(learner))
            for index, train_set in train_sets.items()
        ]
        moment_matched_rows = moments.build_moment_matched_rows(rows, _label(), subsets)
    fit_tasks = [
        partial(train_set.fit, learner, df)
        for train_set, df in zip(train_sets.values(), moment_matched_rows)
    ]
    models = dict(zip(train_sets, run_concurrently(spark, *fit_tasks)))
    return [models.get(index) for index in range(len(conditions))]


def predicted_sales() -> Column:
    """Convert a regressor's log-sales ``prediction`` to a sales amount, clipped at zero."""
    return clip_at_zero(F.expm1("prediction"))


def _label() -> Column:
    return F.log1p("sales_amount").alias("label")


def _scaled_features(scaling: Scaling, features: Sequence[str]) -> Column:
    return F.array(*[scaling.apply(feature) for feature in features])
