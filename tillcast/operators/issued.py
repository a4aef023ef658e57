"""Operations on the log of forecasts issued by the chain's systems and planners."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions.dates import date_literal
from tillcast.functions.numeric import clip_at_zero, total
from tillcast.functions.trading import is_trading
from tillcast.operators.panel import filter_to_date_range_of

FORECAST_KEY = ["model_name", "store_id", "target_date"]

# The forecast source that the chain currently uses.
INCUMBENT = "incumbent"


def deduplicate_forecasts(forecasts: DataFrame) -> DataFrame:
    """Deduplicate retried forecasts, keeping the highest prediction per key and clipping negatives to zero."""
    return forecasts.groupBy(FORECAST_KEY).agg(
        clip_at_zero(F.max("predicted")).alias("predicted")
    )


def select_actuals(days: DataFrame, *extra_columns: str) -> DataFrame:
    """Select trading-day sales as ``actual``, keyed by store and target date, plus any ``extra_columns``."""
    return days.filter(is_trading()).selectExpr(
        "store_id", "sale_date AS target_date", "sales_amount AS actual", *extra_columns
    )


def join_actuals(forecasts: DataFrame, days: DataFrame) -> DataFrame:
    """Join deduplicated, non-null forecasts to their trading day's ``actual`` sales and ``promo``."""
    valid_forecasts = deduplicate_forecasts(forecasts.filter("predicted IS NOT NULL"))
    actuals = select_actuals(
        filter_to_date_range_of(days, forecasts, "target_date"), "promo"
    )
    return valid_forecasts.join(actuals, ["store_id", "target_date"]).select(
        *FORECAST_KEY, "actual", "predicted", "promo"
    )


def future_forecasts(forecasts: DataFrame, last_date: date | None) -> DataFrame:
    """Return the issued scenario: deduplicated forecasts for dates after ``last_date``, as ``forecast_sales``."""
    future = forecasts.filter(F.col("target_date") > date_literal(last_date))
    return deduplicate_forecasts(future).withColumnRenamed(
        "predicted", "forecast_sales"
    )


def scenario_totals(scenario: DataFrame) -> DataFrame:
    """Compute the store count, missing forecast count and total forecast sales per source and date."""
    return scenario.groupBy("model_name", "target_date").agg(
        F.count("*").alias("stores"),
        F.expr("count_if(forecast_sales IS NULL) AS missing_forecasts"),
        total("forecast_sales").alias("forecast_sales"),
    )


def out_of_range_shares(forecasts: DataFrame, days: DataFrame) -> DataFrame:
    """Compute the share of positive forecasts outside the store's trading-day sales range, per source and store."""
    sales_ranges = (
        days.filter(is_trading())
        .groupBy("store_id")
        .agg(
            F.min("sales_amount").alias("min_sales"),
            F.max("sales_amount").alias("max_sales"),
        )
    )
    counts = (
        deduplicate_forecasts(forecasts.filter("predicted > 0"))
        .join(sales_ranges, "store_id")
        .groupBy("model_name", "store_id", "min_sales", "max_sales")
        .agg(
            F.count("*").alias("forecasts"),
            F.expr("count_if(predicted < min_sales) AS below_range"),
            F.expr("count_if(predicted > max_sales) AS above_range"),
        )
    )
    return counts.withColumn(
        "outside_share", F.expr("(below_range + above_range) / forecasts")
    )
