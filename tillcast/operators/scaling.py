"""Feature statistics for null imputation, standardization and drift monitoring."""

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import compress

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillcast.operators.features import FEATURES, NULLABLE_FEATURES
from tillcast.operators.holdout import TRAIN, eligible_rows, validation_rows
from tillcast.operators.quantiles import (
    SKETCH_ACCURACY,
    quantiles_by_weight,
    table_medians,
)


@dataclass(frozen=True)
class Scaling:
    """Preprocessing parameters: impute nulls with ``fill``, then compute ``(value - center) / spread``.

    A step is skipped for features that have no entry in its mapping.
    """

    fill: Mapping[str, float]
    center: Mapping[str, float] = field(default_factory=dict)
    spread: Mapping[str, float] = field(default_factory=dict)

    def apply(self, feature: str) -> Column:
        """Return the imputed and scaled feature column under its original name."""
        expr = f"double({feature})"
        if feature in self.fill:
            expr = f"coalesce({expr}, {self.fill[feature]!r}D)"
        if feature in self.center:
            expr = f"({expr} - {self.center[feature]!r}D)"
        if feature in self.spread:
            expr = f"{expr} / {self.spread[feature]!r}D"
        return F.expr(f"{expr} AS {feature}")


def median_fill(
    train: DataFrame, features: tuple[str, ...] = NULLABLE_FEATURES
) -> dict[str, float]:
    """Return each feature's exact median over the training rows, or 0 if it has no values."""
    return {
        name: median or 0.0 for name, median in table_medians(train, features).items()
    }


def compute_median_fills(
    df: DataFrame, conditions: Sequence[Column]
) -> list[dict[str, float]]:
    """Compute :func:`median_fill` over the rows matching each condition, for features with any nulls in ``df``."""
    has_nulls = df.agg(
        *[F.bool_or(F.isnull(name)) for name in NULLABLE_FEATURES]
    ).first()
    features = list(compress(NULLABLE_FEATURES, has_nulls))
    if not features:
        return [{} for _ in conditions]
    subset_flags = {
        f"in_subset_{i}": condition.cast("int")
        for i, condition in enumerate(conditions)
    }
    subset_medians = quantiles_by_weight(
        df.withColumns(subset_flags), features, [0.5], list(subset_flags)
    )
    return [
        {name: median or 0.0 for name, (median,) in medians.items()}
        for medians in subset_medians
    ]


def fit_standard_scaling(
    profile: Iterable[Row], fill_values: Mapping[str, float]
) -> Scaling:
    """Fit z-score scaling for the imputed features from their :func:`feature_profile`.

    The profile's moments are adjusted analytically for the imputed values, which avoids another pass.
    """
    means, stds = {}, {}
    for stats in profile:
        name = stats["feature"]
        mean = stats["mean"] or 0.0
        null_rate = stats["null_rate"]
        if not stats["std"]:
            means[name], stds[name] = mean, 1.0
            continue
        fill_offset = fill_values.get(name, mean) - mean
        means[name] = mean + null_rate * fill_offset
        stds[name] = math.sqrt(
            (1 - null_rate) * (stats["std"] ** 2 + null_rate * fill_offset**2)
        )
    return Scaling(fill_values, means, stds)


def feature_profile(df: DataFrame) -> DataFrame:
    """Return each feature's ``null_count``, ``null_rate``, and the ``mean`` and ``std`` of its non-null values."""
    return _with_feature_names(
        _unpivot_features(df).groupBy("place").agg(*_profile_aggregates())
    ).fillna(0, ["null_count"])


def approximate_median_fill(train: DataFrame) -> DataFrame:
    """Compute each feature's non-null count, null count and approximate median in a single pass."""
    approx_stats = (
        _unpivot_features(train)
        .groupBy("place")
        .agg(
            F.count("value").alias("value_count"),
            F.expr("count_if(value IS NULL) AS null_count"),
            F.percentile_approx("value", 0.5, SKETCH_ACCURACY).alias("fill_value"),
        )
    )
    return _with_feature_names(approx_stats).fillna(0)


def feature_drift(df: DataFrame, train_profile: DataFrame | None = None) -> DataFrame:
    """Compute each feature's mean shift, in standard deviations, and null rate change from training to validation.

    If ``train_profile`` is given, keyed by feature index (``place``), ``df`` only needs the validation split.
    """
    if train_profile is not None:
        df = validation_rows(df)
    profiles = _unpivot_features(
        eligible_rows(df), f"split = '{TRAIN}' AS is_train"
    ).groupBy("place", "is_train")
    profiles = profiles.agg(*_profile_aggregates())
    if train_profile is not None:
        profiles = profiles.unionByName(
            train_profile.withColumn("is_train", F.lit(True))
        )
    paired_profiles = profiles.groupBy("place").agg(
        F.expr("max(struct(mean, std, null_rate)) FILTER (WHERE is_train) AS train"),
        F.expr("max(struct(mean, null_rate)) FILTER (WHERE NOT is_train) AS recent"),
    )
    return _with_feature_names(paired_profiles).selectExpr(
        "feature",
        "train.mean AS train_mean",
        "recent.mean AS recent_mean",
        "train.std AS train_std",
        "try_divide(recent.mean - train.mean, train.std) AS mean_shift",
        "train.null_rate AS train_null_rate",
        "recent.null_rate AS recent_null_rate",
        "recent.null_rate - train.null_rate AS null_rate_change",
    )


def _unpivot_features(df: DataFrame, *id_exprs: str) -> DataFrame:
    """Unpivot to one row per input row and feature, with the feature's index (``place``) and ``value``."""
    features_sql = ", ".join(f"double({name})" for name in FEATURES)
    return df.selectExpr(
        *id_exprs, f"posexplode(array({features_sql})) AS (place, value)"
    )


def _profile_aggregates() -> list[Column]:
    """Build the profile aggregates. A constant feature gets exactly its value as ``mean`` and exactly 0 as ``std``."""
    return [
        F.expr("count(*) - count(value) AS null_count"),
        F.expr("(count(*) - count(value)) / count(*) AS null_rate"),
        F.expr("if(min(value) = max(value), min(value), avg(value)) AS mean"),
        F.expr("if(min(value) = max(value), 0, stddev_pop(value)) AS std"),
    ]


def _with_feature_names(stats_df: DataFrame) -> DataFrame:
    """Replace the ``place`` index with the ``feature`` name. Every feature gets a row, even if the input is empty."""
    names = ", ".join(f"'{name}'" for name in FEATURES)
    features = stats_df.sparkSession.sql(
        f"SELECT posexplode(array({names})) AS (place, feature)"
    )
    return features.join(stats_df, "place", "left").drop("place")
