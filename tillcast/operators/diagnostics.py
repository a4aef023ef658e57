"""Diagnostics for one model's stored backtest: by date, by store and by residual size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions.metrics import metric_aggregates, residual
from tillcast.operators.accuracy import (
    HISTOGRAM_BINS,
    accuracy_by,
    with_self_calibrated_interval,
)
from tillcast.operators.panel import select_store
from tillcast.operators.quantiles import table_quantiles
from tillcast.sources.workspace import materialize


def daily_totals(predictions: DataFrame, store_id: int | None = None) -> DataFrame:
    """Compute totals and WAPE per date.

    The prediction interval is calibrated on all stores' residuals, even when filtering to one store.
    """
    amount_columns = ("actual", "predicted", "prediction_lower", "prediction_upper")
    by_date = select_store(
        with_self_calibrated_interval(predictions), store_id
    ).groupBy("sale_date")
    sums = [F.sum(name).alias(name) for name in amount_columns]
    return by_date.agg(
        F.count("*").alias("stores"), *sums, *metric_aggregates("wape")
    ).orderBy("sale_date")


def store_accuracy(predictions: DataFrame) -> DataFrame:
    """Compute the six accuracy metrics per store. ``tenth`` labels the best and worst WAPE deciles."""
    metrics = materialize(
        accuracy_by(predictions, ["store_id"]).withColumnRenamed(
            "pair_count", "validation_rows"
        )
    )
    p10, p90 = (
        F.lit(quantile).cast("double")
        for quantile in table_quantiles(metrics, ["wape"], [0.1, 0.9])["wape"]
    )
    decile_label = (
        F.when(F.col("wape") < p10, "best")
        .when(F.col("wape") > p90, "worst")
        .otherwise("middle")
    )
    return metrics.withColumns(
        {"wape_p10": p10, "wape_p90": p90, "tenth": decile_label}
    )


def histogram(predictions: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Build an equal-width histogram of residuals, including empty bins. Empty input produces no bins."""
    count, low, high = predictions.agg(
        F.count("*"), F.min(residual()), F.max(residual())
    ).first()
    low, span = (low, high - low) if count else (0.0, 0.0)
    bin_index = (
        F.least(F.lit(bins - 1), F.floor(bins * (residual() - low) / span))
        if span
        else F.lit(0)
    )
    bin_stats = (
        predictions.withColumn("bin_no", bin_index.cast("int"))
        .groupBy("bin_no")
        .agg(
            F.count("*").alias("row_count"),
            F.sum("actual").alias("actual_sales"),
            F.sum(F.abs(residual())).alias("absolute_error"),
        )
    )
    bin_no = F.col("id").cast("int")
    all_bins = predictions.sparkSession.range(
        bins if count else 0, numPartitions=1
    ).select(
        bin_no.alias("bin_no"),
        (low + bin_no * span / bins).alias("bin_start"),
        (low + (bin_no + 1) * span / bins).alias("bin_end"),
    )
    joined = all_bins.join(bin_stats, "bin_no", "left").fillna(0)
    return joined.withColumn("validation_rows", F.lit(count).cast("long")).orderBy(
        "bin_no"
    )
