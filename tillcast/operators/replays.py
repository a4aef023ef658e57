"""Backtests of the multi-day forecast on the holdout, using template, approved and actual calendars."""

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions.dates import date_literal
from tillcast.functions.metrics import metric_aggregates
from tillcast.operators.backtests import ModellingData
from tillcast.operators.calendars import CALENDAR_TYPES, apply_plans, draft_calendar
from tillcast.operators.features import store_series
from tillcast.operators.models import SalesModel
from tillcast.operators.recursion import recursive_forecast
from tillcast.sources.schemas import DAY_KEY
from tillcast.sources.workspace import materialize


def replay_holdout(
    model: SalesModel,
    data: ModellingData,
    days: DataFrame,
    stores: DataFrame,
    plans: DataFrame,
) -> DataFrame:
    """Forecast each validation row as of the cutoff, under three calendars.

    ``template`` is drafted from the days before the cutoff. ``approved`` overlays the plans approved before
    the cutoff, and ``actual`` overlays what was later reported. No forecast uses sales on or after the cutoff.
    """
    cutoff = date_literal(data.cutoff)
    history = days.filter(F.col("sale_date") < cutoff)
    horizon_days = (data.last_day - data.cutoff).days + 1
    template = materialize(
        draft_calendar(history, data.cutoff - timedelta(days=1), horizon_days)
    )
    approved_plans = plans.filter(
        (F.col("approved_at").cast("date") < cutoff) & (F.col("plan_date") >= cutoff)
    )
    reported = days.filter(F.col("sale_date") >= cutoff)
    reported = reported.withColumnsRenamed(
        {"sale_date": "plan_date", "report_id": "plan_id"}
    )
    calendars = {
        "template": template,
        "approved": apply_plans(template, approved_plans),
        "actual": apply_plans(template, reported),
    }
    tagged_dfs = [
        df.select(*CALENDAR_TYPES, F.lit(name).alias("calendar_name"))
        for name, df in calendars.items()
    ]
    all_calendars = materialize(reduce(DataFrame.unionByName, tagged_dfs))
    forecasts = recursive_forecast(
        model, store_series(history), stores, all_calendars, variants=["calendar_name"]
    )
    actuals = data.validation.selectExpr(*DAY_KEY, "sales_amount AS actual")
    horizon_day = (F.datediff("sale_date", cutoff) + 1).alias("horizon_day")
    return (
        forecasts.withColumnRenamed("forecast_date", "sale_date")
        .join(actuals, DAY_KEY)
        .select(
            "calendar_name",
            *DAY_KEY,
            horizon_day,
            "is_open",
            "promo",
            "actual",
            "forecast_sales"
        )
    )


def error_by_calendar(forecasts: DataFrame) -> DataFrame:
    """Compute WAPE and bias per calendar and ``horizon_day``. A null ``horizon_day`` marks the overall result."""
    keys = ["calendar_name", "horizon_day"]
    predictions = forecasts.withColumnRenamed("forecast_sales", "predicted")
    return (
        predictions.groupingSets([keys, keys[:1]], *keys)
        .agg(*metric_aggregates("wape", "bias"))
        .orderBy(keys)
    )
