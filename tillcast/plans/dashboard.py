"""Jobs that publish the dashboard tables and the executive summary."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.concurrency import run_concurrently
from tillcast.functions.dates import period_start
from tillcast.operators import accuracy, findings, issued, patterns, quality, totals
from tillcast.operators.findings import FINDINGS_DDL
from tillcast.operators.holdout import HOLDOUT_DAYS
from tillcast.operators.panel import current_days, latest_date, select_store
from tillcast.plans.training import METADATA_FILE, SUMMARY_FILE
from tillcast.sources import files
from tillcast.sources.reports import publishing, read_published
from tillcast.sources.schemas import DAY_KEY
from tillcast.sources.tables import read_tables
from tillcast.sources.workspace import (
    materialize,
    resolve_output_folder,
    releasing_intermediates,
)

# Page name -> table name -> function that builds the table.
type Pages = dict[str, dict[str, Callable[[], DataFrame]]]

_SUMMARY_DDL = (
    f"commercial STRUCT<{FINDINGS_DDL}>, "
    "model STRUCT<best_model STRING, best_wape DOUBLE>, "
    "validation STRUCT<cutoff DATE, end DATE>"
)


@releasing_intermediates()
def executive_summary(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write ``summary/executive_summary.json``, then read it back and return it as one flattened row.

    The summary contains the commercial findings, the best forecast source and the validation date range.
    """
    reports, stores, forecasts = read_tables(
        spark, data_dir, "store_days", "store_master", "forecast_log"
    )
    days, last_date = run_concurrently(
        spark, partial(_materialize_days, reports), partial(latest_date, reports)
    )
    commercial_findings, best_source = run_concurrently(
        spark,
        partial(findings.commercial_findings, days, stores, last_date),
        lambda: accuracy.rank_forecast_sources(issued.join_actuals(forecasts, days))
        .filter("wape_rank = 1")
        .first(),
    )
    summary = {
        "commercial": commercial_findings,
        "model": {
            "best_model": best_source and best_source.model_name,
            "best_wape": best_source and best_source.wape,
        },
        "validation": {
            "cutoff": period_start(last_date, HOLDOUT_DAYS),
            "end": last_date,
            "days": HOLDOUT_DAYS,
        },
        "takeaways": findings.takeaways(commercial_findings),
    }
    path = f"{resolve_output_folder(spark, output_dir)}/summary/{SUMMARY_FILE}"
    files.write_json(spark, path, summary)
    return spark.read.json(
        path, _SUMMARY_DDL, multiLine=True, mode="FAILFAST"
    ).selectExpr(
        "commercial.*",
        "model.*",
        "validation.cutoff AS validation_cutoff",
        "validation.end AS validation_end",
    )


@releasing_intermediates()
def refresh_dashboard_tables(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Publish the CSV reports for all five dashboard pages, and return the row count of each published report.

    A dashboard loads them from ``<output_dir>/dashboard`` with :func:`tillcast.sources.reports.read_published`.
    """
    pages = _build_pages(
        *read_tables(spark, data_dir, "store_days", "store_master", "forecast_log")
    )
    return _publish(
        spark, pages, f"{resolve_output_folder(spark, output_dir)}/dashboard"
    )


@releasing_intermediates()
def review_training_run(
    spark: SparkSession,
    run_dir: str,
    *,
    store_id: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish model diagnostics from a completed training run, for one store or all stores.

    Builds the tables from the run's reports only, writes them to ``<output_dir>/review`` and returns row counts.
    """
    reports = read_published(spark, run_dir)
    model_name = F.lit(
        files.read_json(spark, f"{run_dir}/{METADATA_FILE}")["model_name"]
    ).alias("model_name")

    def to_forecast_log_format(report_name: str, date_column: str) -> DataFrame:
        report = select_store(reports[report_name], store_id)
        return report.withColumnRenamed(date_column, "target_date").select(
            model_name, "*"
        )

    forecasts_with_actuals = to_forecast_log_format("backtest", "sale_date")
    scenario = to_forecast_log_format("future_forecast", "forecast_date")
    table_builders = {
        "best_model": lambda: reports["model_metrics"].filter("wape_rank = 1"),
        "top_features": lambda: reports["feature_importance"].filter("is_top"),
        "backtest_daily": lambda: accuracy.daily_interval_totals(
            forecasts_with_actuals
        ),
        "residual_histogram": lambda: accuracy.residual_histogram(
            forecasts_with_actuals
        ),
        "store_accuracy": lambda: accuracy.accuracy_by(
            forecasts_with_actuals, ["model_name", "store_id"]
        ),
        "store_wape_deciles": lambda: accuracy.store_wape_deciles(
            forecasts_with_actuals
        ),
        "scenario": lambda: scenario,
        "scenario_daily_totals": lambda: issued.scenario_totals(scenario),
    }
    return _publish(
        spark,
        {"forecast": table_builders},
        f"{resolve_output_folder(spark, output_dir)}/review",
    )


def _publish(spark: SparkSession, pages: Pages, folder: str) -> DataFrame:
    """Publish all tables together, then read them back and return their row counts."""
    with publishing(spark, folder) as publication:
        publication.add(
            {
                name: builder
                for table_builders in pages.values()
                for name, builder in table_builders.items()
            }
        )
    published = read_published(spark, folder)
    row_counts = [
        published[name].selectExpr(
            f"'{name}' AS table_name", f"'{page}' AS page", "count(*) AS row_count"
        )
        for page, table_builders in pages.items()
        for name in table_builders
    ]
    return reduce(DataFrame.unionByName, row_counts)


def _materialize_days(reports: DataFrame) -> DataFrame:
    """Materialize the latest record per store-day so that downstream reports can reuse the result."""
    columns = [*DAY_KEY, "day_of_week", "sales_amount", "customers", "is_open", "promo"]
    return materialize(current_days(reports).select(columns))


def _build_pages(reports: DataFrame, stores: DataFrame, forecasts: DataFrame) -> Pages:
    """Return the table builders for all five pages, ordered so that the slowest tables start first."""
    days = _materialize_days(reports)
    forecasts_with_actuals = materialize(issued.join_actuals(forecasts, days))
    scenario = issued.future_forecasts(forecasts, latest_date(days))
    return {
        "drivers": {
            "sales_distribution_by_segment": lambda: patterns.sales_distribution(
                days, stores
            ),
            "distance_sales_trend": lambda: patterns.distance_trend(days, stores),
        },
        "forecast": {
            "backtest_daily": lambda: accuracy.daily_interval_totals(
                accuracy.with_prediction_interval(
                    forecasts_with_actuals, calibration=forecasts_with_actuals
                )
            ),
            "residual_histogram": lambda: accuracy.residual_histogram(
                forecasts_with_actuals
            ),
            "forecast_metrics": lambda: accuracy.rank_forecast_sources(
                forecasts_with_actuals
            ),
            "scenario_daily_totals": lambda: issued.scenario_totals(scenario),
        },
        "overview": {
            "executive_kpis": lambda: totals.by_store_and_portfolio(
                days, totals.headline_figures()
            ),
            "daily_sales": lambda: totals.daily_totals(days),
            "weekday_promo_averages": lambda: patterns.weekday_promo_averages(days),
        },
        "stores": {
            "store_profile": lambda: totals.store_profile(days, stores),
            "store_weekday_profile": lambda: patterns.store_weekday_profile(days),
            "customers_sales_trend": lambda: patterns.customer_trends(days),
        },
        "quality": {
            "data_quality_report": lambda: quality.quality_report(reports, stores),
            "missing_fields": lambda: quality.missing_fields(reports, stores),
        },
    }
