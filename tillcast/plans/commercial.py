"""Commercial reports on the sales history."""

from datetime import date
from typing import TypedDict, Unpack

from pyspark.sql import DataFrame, SparkSession

from tillcast.operators import patterns, totals
from tillcast.operators.panel import (
    current_days,
    join_stores,
    latest_date,
    select_slice,
    current_days_with_text,
)
from tillcast.operators.selection import SAMPLE_SEED, SAMPLE_SIZE, sample_trading_days
from tillcast.sources.reports import write_report
from tillcast.sources.schemas import DAY_KEY
from tillcast.sources.tables import read_table, read_tables
from tillcast.sources.workspace import resolve_output_folder

# Inclusive date range of the winter peak season, used by :func:`peak_season_trend`.
PEAK_SEASON = (date(2024, 11, 1), date(2025, 1, 31))


class DashboardFilter(TypedDict, total=False):
    """Optional filters for a dashboard view: an inclusive date range and one store. Defaults to all rows."""

    start: date | None
    end: date | None
    store_id: int | None


def daily_sales(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write and return the chain's sales, customers, open stores and stores on promotion per date."""
    report = totals.daily_totals(_read_days(spark, data_dir)).orderBy("sale_date")
    return write_report(
        report, f"{resolve_output_folder(spark, output_dir)}/daily_sales"
    )


def monthly_sales(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write and return the chain's sales and customers per calendar month."""
    report = totals.monthly_totals(_read_days(spark, data_dir)).orderBy("sale_month")
    return write_report(
        report, f"{resolve_output_folder(spark, output_dir)}/monthly_sales"
    )


def store_summary(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write and return each store's totals over its whole history, with its attributes."""
    report = totals.store_summary(*_read_days_and_stores(spark, data_dir)).orderBy(
        "store_id"
    )
    return write_report(
        report, f"{resolve_output_folder(spark, output_dir)}/store_summary"
    )


def executive_kpis(
    spark: SparkSession, data_dir: str, **view: Unpack[DashboardFilter]
) -> DataFrame:
    """Return the five headline KPIs for the portfolio and for each store."""
    return totals.by_store_and_portfolio(
        _read_days(spark, data_dir, **view), totals.headline_figures()
    )


def daily_trend(
    spark: SparkSession, data_dir: str, **view: Unpack[DashboardFilter]
) -> DataFrame:
    """Return sales, customers and the number of stores on promotion per date."""
    return totals.daily_totals(_read_days(spark, data_dir, **view)).drop("open_stores")


def peak_season_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the :func:`daily_trend` for all stores over the winter peak season."""
    start, end = PEAK_SEASON
    return daily_trend(spark, data_dir, start=start, end=end)


def year_over_year_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare year-to-date sales with the same period a year earlier, for the portfolio and each store."""
    reports = read_table(spark, data_dir, "store_days")
    last_date = latest_date(reports)
    in_current_period, in_prior_period = totals.growth_spans(last_date)
    # Only rows in the two periods are shuffled. A null-padded row per store retains stores with no data in either.
    store_ids = reports.select("store_id").distinct()
    days = current_days(
        reports.filter(in_current_period | in_prior_period)
    ).unionByName(store_ids, allowMissingColumns=True)
    return totals.by_store_and_portfolio(days, totals.growth_figures(last_date))


def store_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date range and main attributes of each store with sales reports."""
    return totals.store_profile(
        *read_tables(spark, data_dir, "store_days", "store_master")
    )


def weekday_promo_averages(
    spark: SparkSession, data_dir: str, **view: Unpack[DashboardFilter]
) -> DataFrame:
    """Return mean trading-day sales by weekday, by promotion flag and by both."""
    return patterns.weekday_promo_averages(_read_days(spark, data_dir, **view))


def store_weekday_profile(
    spark: SparkSession, data_dir: str, **view: Unpack[DashboardFilter]
) -> DataFrame:
    """Return mean open-day sales per store and weekday."""
    return patterns.store_weekday_profile(_read_days(spark, data_dir, **view))


def promo_by_type_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean sales on promotion days and regular days, per store type and weekday."""
    return patterns.promo_by_type_weekday(*_read_days_and_stores(spark, data_dir))


def matched_promo_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the promotion lift within each store and weekday, and return the median."""
    return patterns.matched_promo_lift(_read_days(spark, data_dir))


def best_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store type, assortment, weekday and month with the highest mean trading-day sales."""
    return patterns.best_segments(*_read_days_and_stores(spark, data_dir))


def calendar_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean trading-day sales by month of the year and by holiday."""
    return patterns.calendar_effects(
        current_days_with_text(read_table(spark, data_dir, "store_days"))
    )


def sales_distribution_by_segment(
    spark: SparkSession, data_dir: str, **view: Unpack[DashboardFilter]
) -> DataFrame:
    """Return exact box plot statistics of trading-day sales per store type and per assortment."""
    return patterns.sales_distribution(*_read_days_and_stores(spark, data_dir, **view))


def approx_sales_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics per month and store type, with quartiles approximated in a single pass."""
    return patterns.approximate_monthly_distribution(
        *_read_days_and_stores(spark, data_dir)
    )


def trading_day_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    size: int = SAMPLE_SIZE,
    seed: int = SAMPLE_SEED,
    **view: Unpack[DashboardFilter],
) -> DataFrame:
    """Return a deterministic sample of trading days for plotting, with each store's type and assortment."""
    reports, stores = read_tables(spark, data_dir, "store_days", "store_master")
    sample = join_stores(
        sample_trading_days(select_slice(reports, **view), size, seed), stores
    )
    return sample.select(*DAY_KEY, "sales_amount", "store_type", "assortment")


def customers_sales_trend(
    spark: SparkSession, data_dir: str, **view: Unpack[DashboardFilter]
) -> DataFrame:
    """Fit a linear regression of sales on customer count for each store."""
    return patterns.customer_trends(_read_days(spark, data_dir, **view))


def sales_customer_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation between sales and customer count, for the portfolio and for each store."""
    return totals.by_store_and_portfolio(
        _read_days(spark, data_dir), patterns.customer_correlation()
    )


def distance_sales_trend(
    spark: SparkSession, data_dir: str, **view: Unpack[DashboardFilter]
) -> DataFrame:
    """Regress the stores' mean trading-day sales on the log distance to their nearest competitor."""
    return patterns.distance_trend(*_read_days_and_stores(spark, data_dir, **view))


def _read_days(
    spark: SparkSession, data_dir: str, **view: Unpack[DashboardFilter]
) -> DataFrame:
    return select_slice(current_days(read_table(spark, data_dir, "store_days")), **view)


def _read_days_and_stores(
    spark: SparkSession, data_dir: str, **view: Unpack[DashboardFilter]
) -> tuple[DataFrame, DataFrame]:
    reports, stores = read_tables(spark, data_dir, "store_days", "store_master")
    return select_slice(current_days(reports), **view), stores
