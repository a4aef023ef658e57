"""Evaluation of issued forecasts: accuracy, residuals, prediction intervals and store monitoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.dates import period_start
from tillcast.functions.metrics import residual
from tillcast.operators import accuracy, issued, monitoring
from tillcast.operators.issued import FORECAST_KEY, INCUMBENT
from tillcast.operators.monitoring import LEVEL_SHIFT_LIMIT, REVIEW_DAYS
from tillcast.operators.panel import (
    current_days,
    latest_date,
    select_store,
    store_coverage,
)
from tillcast.sources.reports import write_report
from tillcast.sources.schemas import DAY_KEY
from tillcast.sources.tables import read_table, read_tables
from tillcast.sources.workspace import materialize, resolve_output_folder

_INTERVAL_COLUMNS = ["prediction_lower", "prediction_upper"]


def forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six accuracy metrics and the WAPE rank for each model."""
    return accuracy.rank_forecast_sources(_load_pairs(spark, data_dir))


def store_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six accuracy metrics for each model and store."""
    return accuracy.accuracy_by(
        _load_pairs(spark, data_dir), ["model_name", "store_id"]
    )


def weekly_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly WAPE and bias for the portfolio and for each store."""
    return accuracy.weekly_accuracy(_load_pairs(spark, data_dir))


def store_wape_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10th, 50th and 90th percentiles of store-level WAPE for each model."""
    return accuracy.store_wape_deciles(_load_pairs(spark, data_dir))


def high_volume_error_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stores in each model's top quartile for both sales and WAPE."""
    return accuracy.high_volume_error_stores(_load_pairs(spark, data_dir))


def residuals_by_store_promo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize residuals by model, store and promotion status to reveal systematic bias."""
    return accuracy.residuals_by_store_promo(_load_pairs(spark, data_dir))


def residual_histogram(
    spark: SparkSession, data_dir: str, *, store_id: int | None = None
) -> DataFrame:
    """Count each model's residuals in 60 equal-width bins, optionally filtered to one store."""
    pairs = select_store(_load_pairs(spark, data_dir), store_id)
    return accuracy.residual_histogram(
        materialize(pairs.select("model_name", "actual", "predicted"))
    )


def prediction_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each forecast-actual pair with its residual and its model's empirical 90% prediction interval."""
    intervals_df = _load_pairs_with_intervals(spark, data_dir)
    return intervals_df.select(
        *FORECAST_KEY,
        "actual",
        "predicted",
        residual().alias("residual"),
        *_INTERVAL_COLUMNS,
    )


def backtest_daily(
    spark: SparkSession, data_dir: str, *, store_id: int | None = None
) -> DataFrame:
    """Sum actuals, forecasts and interval bounds by date, for one store or all. Calibration uses all stores."""
    return accuracy.daily_interval_totals(
        select_store(_load_pairs_with_intervals(spark, data_dir), store_id)
    )


def interval_coverage(
    spark: SparkSession, data_dir: str, *, test_days: int = REVIEW_DAYS
) -> DataFrame:
    """Measure each model's interval coverage over the last ``test_days`` days, calibrating on earlier forecasts."""
    reports, forecasts = read_tables(spark, data_dir, "store_days", "forecast_log")
    pairs = materialize(issued.join_actuals(forecasts, current_days(reports)))
    return accuracy.compute_interval_coverage(
        pairs, period_start(latest_date(reports), test_days)
    )


def approx_residual_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the offsets of each model's 90% prediction interval in a single pass."""
    return accuracy.approximate_interval_offsets(_load_pairs(spark, data_dir))


def store_history_lookup(
    spark: SparkSession,
    data_dir: str,
    *,
    store_id: int | None = None,
    model_name: str = INCUMBENT,
) -> DataFrame:
    """Join one store's full history to one model's forecasts and prediction intervals.

    Defaults to the store with the most reports. Intervals are calibrated on all stores.
    """
    reports, forecasts = read_tables(spark, data_dir, "store_days", "forecast_log")
    if store_id is None:
        report_counts = reports.groupBy("store_id").count()
        store_id = report_counts.selectExpr(
            "min_by(store_id, struct(-count, store_id))"
        ).first()[0]
    days = current_days(reports)
    pairs = materialize(
        issued.join_actuals(forecasts.filter(F.col("model_name") == model_name), days)
    )
    intervals_df = accuracy.with_prediction_interval(
        select_store(pairs, store_id), calibration=pairs
    )
    store_forecasts = intervals_df.selectExpr(
        "store_id", "target_date AS sale_date", "predicted", *_INTERVAL_COLUMNS
    )
    history = select_store(days, store_id).select(
        *DAY_KEY, "sales_amount", "customers", "promo"
    )
    return history.join(store_forecasts, DAY_KEY, "left")


def scenario_daily_totals(
    spark: SparkSession, data_dir: str, *, store_id: int | None = None
) -> DataFrame:
    """Sum issued forecasts for future dates by model and date, optionally filtered to one store."""
    return issued.scenario_totals(_load_scenario(spark, data_dir, store_id))


def export_scenario_csv(
    spark: SparkSession,
    data_dir: str,
    *,
    store_id: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Export issued forecasts for future dates to CSV, optionally for one store, and read the result back."""
    return write_report(
        _load_scenario(spark, data_dir, store_id),
        f"{resolve_output_folder(spark, output_dir)}/scenario_export",
    )


def forecast_out_of_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of open-day forecasts outside each store's historical sales range."""
    reports, forecasts = read_tables(spark, data_dir, "store_days", "forecast_log")
    return issued.out_of_range_shares(forecasts, current_days(reports))


def schedule_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return store-days whose open status differs from the approved plan."""
    reports, plans = read_tables(spark, data_dir, "store_days", "planned_days")
    return monitoring.schedule_mismatches(current_days(reports), plans)


def store_level_shifts(
    spark: SparkSession, data_dir: str, *, limit: float = LEVEL_SHIFT_LIMIT
) -> DataFrame:
    """Measure each store's recent sales level shift relative to the chain. Lag features take weeks to adjust."""
    reports = read_table(spark, data_dir, "store_days")
    return monitoring.level_shifts(
        current_days(reports), latest_date(reports), limit=limit
    )


def store_monitoring_scorecard(
    spark: SparkSession, data_dir: str, *, model_name: str = INCUMBENT
) -> DataFrame:
    """Return each store's recent WAPE, WAPE change, missing days and schedule mismatches for retraining review."""
    reports, plans, forecasts = read_tables(
        spark, data_dir, "store_days", "planned_days", "forecast_log"
    )
    model_forecasts = forecasts.filter(F.col("model_name") == model_name)
    days = current_days(reports)
    coverage = store_coverage(reports)
    return monitoring.store_scorecard(
        days, coverage, plans, model_forecasts, latest_date(reports)
    )


def _load_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    reports, forecasts = read_tables(spark, data_dir, "store_days", "forecast_log")
    return issued.join_actuals(forecasts, current_days(reports))


def _load_pairs_with_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs = materialize(_load_pairs(spark, data_dir).drop("promo"))
    return accuracy.with_prediction_interval(pairs, calibration=pairs)


def _load_scenario(
    spark: SparkSession, data_dir: str, store_id: int | None
) -> DataFrame:
    reports, forecasts = read_tables(spark, data_dir, "store_days", "forecast_log")
    return issued.future_forecasts(
        select_store(forecasts, store_id), latest_date(reports)
    )
