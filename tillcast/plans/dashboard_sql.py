"""DuckDB reference queries for the jobs in :mod:`tillcast.plans.dashboard`."""

from tillcast.plans import commercial_sql, data_quality_sql, forecast_review_sql
from tillcast.plans.shared_sql import LAST_SALE_DATE_EXPR

# Maps each published table to its dashboard page and the reference query for its expected contents.
PUBLISHED_TABLES = {
    "executive_kpis": ("overview", commercial_sql.EXECUTIVE_KPIS_SQL),
    "daily_sales": ("overview", commercial_sql.DAILY_SALES_SQL),
    "weekday_promo_averages": ("overview", commercial_sql.WEEKDAY_PROMO_AVERAGES_SQL),
    "store_profile": ("stores", commercial_sql.STORE_PROFILE_SQL),
    "store_weekday_profile": ("stores", commercial_sql.STORE_WEEKDAY_PROFILE_SQL),
    "customers_sales_trend": ("stores", commercial_sql.CUSTOMERS_SALES_TREND_SQL),
    "sales_distribution_by_segment": (
        "drivers",
        commercial_sql.SALES_DISTRIBUTION_BY_SEGMENT_SQL,
    ),
    "distance_sales_trend": ("drivers", commercial_sql.DISTANCE_SALES_TREND_SQL),
    "forecast_metrics": ("forecast", forecast_review_sql.FORECAST_METRICS_SQL),
    "backtest_daily": ("forecast", forecast_review_sql.BACKTEST_DAILY_SQL),
    "residual_histogram": ("forecast", forecast_review_sql.RESIDUAL_HISTOGRAM_SQL),
    "scenario_daily_totals": (
        "forecast",
        forecast_review_sql.SCENARIO_DAILY_TOTALS_SQL,
    ),
    "data_quality_report": ("quality", data_quality_sql.DATA_QUALITY_REPORT_SQL),
    "missing_fields": ("quality", data_quality_sql.MISSING_FIELDS_SQL),
}

PUBLISHED_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, '{page}' AS page, count(*) AS row_count FROM ({sql})"
    for name, (page, sql) in PUBLISHED_TABLES.items()
)

EXECUTIVE_SUMMARY_SQL = f"""
WITH segments AS ({commercial_sql.BEST_SEGMENTS_SQL}),
best_source AS (SELECT * FROM ({forecast_review_sql.FORECAST_METRICS_SQL}) WHERE wape_rank = 1)
SELECT total_sales, open_day_average, sales_per_customer, promo_lift,
       (SELECT matched_lift FROM ({commercial_sql.MATCHED_PROMO_LIFT_SQL})) AS matched_lift,
       (SELECT correlation FROM ({commercial_sql.SALES_CUSTOMER_CORRELATION_SQL}) WHERE scope = 'portfolio')
           AS correlation,
       (SELECT growth FROM ({commercial_sql.YEAR_OVER_YEAR_GROWTH_SQL}) WHERE scope = 'portfolio') AS growth,
       (SELECT segment FROM segments WHERE dimension = 'store_type') AS best_store_type,
       (SELECT segment FROM segments WHERE dimension = 'assortment') AS best_assortment,
       (SELECT segment FROM segments WHERE dimension = 'day_of_week') AS best_day_of_week,
       (SELECT segment FROM segments WHERE dimension = 'month') AS best_month,
       (SELECT model_name FROM best_source) AS best_model,
       (SELECT wape FROM best_source) AS best_wape,
       {LAST_SALE_DATE_EXPR} - 41 AS validation_cutoff,
       {LAST_SALE_DATE_EXPR} AS validation_end
FROM ({commercial_sql.EXECUTIVE_KPIS_SQL}) WHERE scope = 'portfolio'"""
