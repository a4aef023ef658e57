"""Build future operating calendars and forecast sales over them."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.concurrency import run_concurrently
from tillcast.functions.dates import period_start
from tillcast.operators import (
    backtests,
    baselines,
    calendars,
    holdout,
    recursion,
    replays,
)
from tillcast.operators.calendars import CALENDAR_KEY, HORIZON_DAYS, PROMO_REPEAT_DAYS
from tillcast.operators.features import (
    store_series,
    store_weights,
    with_history_features,
)
from tillcast.operators.learners import BoostedTrees, Learner
from tillcast.operators.models import SalesModel
from tillcast.operators.panel import (
    coverage_of_days,
    current_days,
    latest_date,
    materialize_days,
)
from tillcast.sources.reports import read_edited_report, write_report
from tillcast.sources.tables import read_table, read_tables
from tillcast.sources.workspace import (
    materialize,
    resolve_output_folder,
    releasing_intermediates,
    write_table,
)


def future_calendar_template(
    spark: SparkSession,
    data_dir: str,
    *,
    horizon_days: int = HORIZON_DAYS,
    repeat_days: int = PROMO_REPEAT_DAYS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write and return a draft calendar per store for planners to edit and resubmit."""
    reports = read_table(spark, data_dir, "store_days")
    draft = calendars.draft_calendar(
        current_days(reports), latest_date(reports), horizon_days, repeat_days
    )
    return write_report(
        draft, f"{resolve_output_folder(spark, output_dir)}/future_calendar_template"
    )


def approved_future_calendar(
    spark: SparkSession,
    data_dir: str,
    *,
    horizon_days: int = HORIZON_DAYS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write and return the draft calendar with its assumed values overridden by the approved plan."""
    reports, plans = read_tables(spark, data_dir, "store_days", "planned_days")
    calendar = _build_approved_calendar(
        current_days(reports), plans, latest_date(reports), horizon_days
    )
    return write_table(
        calendar, f"{resolve_output_folder(spark, output_dir)}/approved_calendar"
    )


def recursive_baseline_forecast(
    spark: SparkSession, data_dir: str, *, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Forecast over the approved calendar with both baselines, using each prediction as input for later days."""
    reports, plans = read_tables(spark, data_dir, "store_days", "planned_days")
    days = materialize_days(reports)
    last_sale_date = latest_date(days)
    history = holdout.with_split(
        with_history_features(days), period_start(last_sale_date, holdout.HOLDOUT_DAYS)
    )
    median = baselines.train_median(
        materialize(history.select("split", "sales_amount"))
    )
    calendar = _build_approved_calendar(
        days, plans, last_sale_date, horizon_days
    ).select(*CALENDAR_KEY, "is_open")
    return baselines.recursive_forecasts(store_series(days), calendar, median)


@releasing_intermediates()
def scenario_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    calendar: DataFrame | str | None = None,
    learner: Learner = BoostedTrees(),
    model_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write and return the model's forecast for every store over an operating calendar.

    ``calendar`` is a DataFrame or CSV path with the template's schema, and defaults to the approved
    calendar. The model is loaded from ``model_dir`` if given; otherwise ``learner`` is fitted.
    """
    model, series, stores, calendar = _prepare_forecast_inputs(
        spark, data_dir, calendar, learner, model_dir
    )
    forecast = recursion.recursive_forecast(model, series, stores, calendar)
    return write_report(
        forecast, f"{resolve_output_folder(spark, output_dir)}/future_forecast"
    )


@releasing_intermediates()
def promo_scenario_comparison(
    spark: SparkSession,
    data_dir: str,
    *,
    calendar: DataFrame | str | None = None,
    learner: Learner = BoostedTrees(),
    model_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write and return each store's total :func:`scenario_forecast` with and without promotions."""
    comparison_df = recursion.promotion_effect(
        *_prepare_forecast_inputs(spark, data_dir, calendar, learner, model_dir)
    )
    return write_report(
        comparison_df, f"{resolve_output_folder(spark, output_dir)}/promo_comparison"
    )


@releasing_intermediates()
def scenario_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    learner: Learner = BoostedTrees(),
    output_dir: str | None = None,
) -> DataFrame:
    """Write and return holdout forecasts under the draft, approved and actual calendars, with actual sales.

    Also writes the ``scenario_accuracy`` report, which measures the impact of incorrect calendar assumptions:
    error and bias per calendar and horizon day. Rows with a null day hold the overall metrics.
    """
    reports, stores, plans = read_tables(
        spark, data_dir, "store_days", "store_master", "planned_days"
    )
    days = materialize_days(reports)
    modelling_data = _prepare_modelling_data(days, stores)
    folder = resolve_output_folder(spark, output_dir)
    backtest_df = replays.replay_holdout(
        modelling_data.fit(learner), modelling_data, days, stores, plans
    )
    written_df = write_table(backtest_df, f"{folder}/scenario_backtest")
    write_report(replays.error_by_calendar(written_df), f"{folder}/scenario_accuracy")
    return written_df


def _prepare_modelling_data(
    days: DataFrame, stores: DataFrame
) -> backtests.ModellingData:
    weights = store_weights(coverage_of_days(days), stores)
    return backtests.materialize_modelling_data(
        backtests.build_modelling_data_from_days(
            days, weights, stores, holdout.HOLDOUT_DAYS
        )
    )


def _build_approved_calendar(
    days: DataFrame,
    plans: DataFrame,
    last_sale_date: date | None,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    draft = calendars.draft_calendar(days, last_sale_date, horizon_days)
    return calendars.apply_plans(
        draft, plans.filter(F.col("plan_date") > last_sale_date)
    )


def _prepare_forecast_inputs(
    spark: SparkSession,
    data_dir: str,
    calendar: DataFrame | str | None,
    learner: Learner,
    model_dir: str | None,
) -> tuple[SalesModel, DataFrame, DataFrame, DataFrame]:
    """Return the model, per-store sales series, store attributes and calendar, prepared concurrently."""
    reports, stores = read_tables(spark, data_dir, "store_days", "store_master")
    days = materialize_days(reports)
    if calendar is None:
        calendar = _build_approved_calendar(
            days, read_table(spark, data_dir, "planned_days"), latest_date(days)
        )
    else:
        input_calendar = (
            read_edited_report(spark, calendar)
            if isinstance(calendar, str)
            else calendar
        )
        calendar = calendars.checked_calendar(input_calendar, latest_date(days))

    def fit_or_load_model() -> SalesModel:
        return (
            _prepare_modelling_data(days, stores).fit(learner)
            if model_dir is None
            else SalesModel.load(spark, model_dir)
        )

    model, series, calendar = run_concurrently(
        spark,
        fit_or_load_model,
        partial(materialize, store_series(days)),
        partial(materialize, calendar),
    )
    return model, series, stores, calendar
