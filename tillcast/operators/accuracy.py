"""Forecast evaluation against actual sales: accuracy metrics, residuals and empirical prediction intervals.

These functions accept any ``pairs``, whether from the forecast log or from a model backtest.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.errors import InputError
from tillcast.functions.dates import date_literal, week_start
from tillcast.functions.metrics import (
    METRIC_NAMES,
    prediction_interval_bounds,
    metric_aggregates,
    residual,
)
from tillcast.functions.numeric import finite_or_null
from tillcast.operators.quantiles import (
    SKETCH_ACCURACY,
    group_quantiles,
    table_quantiles,
)
from tillcast.operators.totals import scope
from tillcast.sources.workspace import broadcast_if_small, materialize

# Residual quantiles that bound the empirical 90% prediction interval.
INTERVAL_QUANTILES = {"q05": 0.05, "q95": 0.95}
HISTOGRAM_BINS = 60


def accuracy_by(
    pairs: DataFrame,
    group_keys: Sequence[str],
    metric_names: Sequence[str] = METRIC_NAMES,
) -> DataFrame:
    """Compute ``pair_count``, ``actual_sales`` and the requested metrics for each group."""
    return pairs.groupBy(*group_keys).agg(
        *_volume_aggregates(), *metric_aggregates(*metric_names)
    )


def overall_accuracy(pairs: DataFrame) -> dict[str, float | None]:
    """Compute all six metrics over all pairs. Raise ``InputError`` on empty input or a null or non-finite residual."""
    metrics = pairs.agg(
        F.count("*").alias("pairs"),
        F.count(finite_or_null(residual())).alias("usable"),
        *metric_aggregates(),
    ).first()
    if metrics.pairs == 0 or metrics.usable < metrics.pairs:
        raise InputError(
            f"Cannot score {metrics.pairs} pairs, of which {metrics.usable} hold two numbers"
        )
    return {name: metrics[name] for name in METRIC_NAMES}


def rank_by_wape(metrics: DataFrame) -> DataFrame:
    """Add ``wape_rank`` to a table with one row per model, ranking by ascending WAPE and breaking ties by name."""
    rank_window = Window.orderBy(F.asc_nulls_last("wape"), "model_name")
    return metrics.withColumn("wape_rank", F.row_number().over(rank_window))


def rank_forecast_sources(pairs: DataFrame) -> DataFrame:
    """Compute all six metrics and the WAPE rank for each forecast source."""
    return rank_by_wape(accuracy_by(pairs, ["model_name"]).drop("actual_sales"))


def weekly_accuracy(pairs: DataFrame) -> DataFrame:
    """Compute WAPE and bias per source and week, at both store and portfolio level."""
    group_keys = ["model_name", "week_start"]
    metrics = (
        pairs.withColumn("week_start", week_start("target_date"))
        .groupingSets([group_keys, [*group_keys, "store_id"]], *group_keys, "store_id")
        .agg(scope(), *_volume_aggregates(), *metric_aggregates("wape", "bias"))
    )
    return metrics.select(
        *group_keys, "scope", "store_id", "pair_count", "actual_sales", "wape", "bias"
    )


def store_wape_deciles(pairs: DataFrame) -> DataFrame:
    """Compute the 10th, 50th and 90th percentiles of store-level WAPE for each source."""
    deciles = {"wape_p10": 0.1, "wape_p50": 0.5, "wape_p90": 0.9}
    wape_quantiles = group_quantiles(
        _store_errors(pairs), ["model_name"], "wape", deciles
    )
    return wape_quantiles.withColumnRenamed("value_count", "stores")


def high_volume_error_stores(pairs: DataFrame, quantile: float = 0.75) -> DataFrame:
    """Return the stores at or above the given quantile of both sales and WAPE for each source."""
    store_metrics = _store_errors(pairs)
    sales_thresholds, wape_thresholds = (
        group_quantiles(
            store_metrics, ["model_name"], column, {threshold_column: quantile}
        ).drop("value_count")
        for column, threshold_column in (
            ("actual_sales", "sales_threshold"),
            ("wape", "wape_threshold"),
        )
    )
    with_thresholds = store_metrics.join(
        broadcast_if_small(sales_thresholds.join(wape_thresholds, "model_name")),
        "model_name",
    )
    return with_thresholds.filter(
        "actual_sales >= sales_threshold AND wape >= wape_threshold"
    )


def residuals_by_store_promo(pairs: DataFrame) -> DataFrame:
    """Compute the count, mean and sample standard deviation of residuals per source, store and promotion flag."""
    return (
        pairs.filter("promo IS NOT NULL")
        .groupBy("model_name", "store_id", "promo")
        .agg(
            F.count("*").alias("pair_count"),
            F.avg(residual()).alias("mean_residual"),
            F.stddev_samp(residual()).alias("std_residual"),
        )
    )


def residual_histogram(pairs: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Build an equal-width histogram over each source's residual range. Scans ``pairs`` twice."""
    residuals = _residuals(pairs)
    ranges = residuals.groupBy("model_name").agg(
        F.expr("min(residual) AS low"), F.expr("max(residual) - min(residual) AS width")
    )
    bin_expr = f"int(least({bins - 1}, coalesce(floor(try_divide({bins} * (residual - low), width)), 0)))"
    return (
        residuals.join(broadcast_if_small(ranges), "model_name")
        .groupBy("model_name", F.expr(bin_expr).alias("bin_no"), "low", "width")
        .agg(F.count("*").alias("pair_count"))
        .selectExpr(
            "model_name",
            "bin_no",
            f"low + bin_no * width / {bins} AS bin_start",
            f"low + (bin_no + 1) * width / {bins} AS bin_end",
            "pair_count",
        )
    )


def compute_interval_offsets(pairs: DataFrame) -> DataFrame:
    """Compute ``calibration_pairs`` and the exact prediction interval offsets ``q05`` and ``q95`` per source."""
    offsets = group_quantiles(
        _residuals(pairs), ["model_name"], "residual", INTERVAL_QUANTILES
    )
    return offsets.withColumnRenamed("value_count", "calibration_pairs")


def approximate_interval_offsets(pairs: DataFrame) -> DataFrame:
    """Compute ``pair_count`` and approximate prediction interval offsets per source in a single pass."""
    approx_offsets = (
        _residuals(pairs)
        .groupBy("model_name")
        .agg(
            F.count("*").alias("pair_count"),
            F.percentile_approx(
                "residual", list(INTERVAL_QUANTILES.values()), SKETCH_ACCURACY
            ).alias("offsets"),
        )
    )
    return approx_offsets.selectExpr(
        "model_name", "pair_count", "offsets[0] AS q05", "offsets[1] AS q95"
    )


def with_prediction_interval(forecasts: DataFrame, calibration: DataFrame) -> DataFrame:
    """Add per-source prediction intervals from materialized ``calibration`` pairs, dropping sources that have none."""
    offsets = broadcast_if_small(compute_interval_offsets(calibration))
    return forecasts.join(offsets, "model_name").withColumns(
        prediction_interval_bounds(F.col("q05"), F.col("q95"))
    )


def with_self_calibrated_interval(pairs: DataFrame) -> DataFrame:
    """Add prediction interval bounds to a single model's pairs, calibrated on those same pairs."""
    residuals = pairs.select(residual().alias("residual"))
    lower_offset, upper_offset = table_quantiles(
        residuals, ["residual"], list(INTERVAL_QUANTILES.values())
    )["residual"]
    return pairs.withColumns(
        prediction_interval_bounds(F.lit(lower_offset), F.lit(upper_offset))
    )


def daily_interval_totals(pairs_with_intervals: DataFrame) -> DataFrame:
    """Sum amounts per source and date. The summed bounds are for plotting and are not a 90% interval for the total."""
    amount_columns = ("actual", "predicted", "prediction_lower", "prediction_upper")
    return pairs_with_intervals.groupBy("model_name", "target_date").agg(
        F.count("*").alias("stores"),
        *[F.sum(name).alias(name) for name in amount_columns],
    )


def compute_interval_coverage(pairs: DataFrame, cutoff: date | None) -> DataFrame:
    """Calibrate prediction intervals on pairs before the cutoff and measure coverage on pairs on or after it."""
    is_test = F.col("target_date") >= date_literal(cutoff)
    test_pairs = with_prediction_interval(
        pairs.filter(is_test), calibration=pairs.filter(~is_test)
    )
    return test_pairs.groupBy("model_name").agg(
        F.expr("max(calibration_pairs) AS calibration_pairs"),
        F.expr("count(*) AS test_pairs"),
        F.expr("max(q05) AS q05"),
        F.expr("max(q95) AS q95"),
        F.expr("count_if(actual < prediction_lower) AS below_band"),
        F.expr("count_if(actual > prediction_upper) AS above_band"),
        F.expr(
            "count_if(actual >= prediction_lower AND actual <= prediction_upper) / count(*) AS coverage"
        ),
        F.expr("avg(prediction_upper - prediction_lower) AS mean_width"),
    )


def _volume_aggregates() -> list[Column]:
    return [F.count("*").alias("pair_count"), F.sum("actual").alias("actual_sales")]


def _residuals(pairs: DataFrame) -> DataFrame:
    return pairs.select("model_name", residual().alias("residual"))


def _store_errors(pairs: DataFrame) -> DataFrame:
    return materialize(
        accuracy_by(pairs, ["model_name", "store_id"], ["wape"]).drop("pair_count")
    )
