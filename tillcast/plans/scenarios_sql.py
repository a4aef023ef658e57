"""DuckDB SQL equivalents of the calendar and baseline forecast queries in :mod:`tillcast.plans.scenarios`."""

from tillcast.plans.shared_sql import (
    RECURSIVE_BASELINE_CTES,
    LAST_SALE_DATE_EXPR,
    PLANS_CTE,
    SPLIT_CTES,
)

_CALENDAR_CTES = f"""{SPLIT_CTES}, {PLANS_CTE},
grid AS (
    SELECT store_id, {LAST_SALE_DATE_EXPR} + unnest(generate_series(1, 42))::INT AS forecast_date
    FROM (SELECT DISTINCT store_id FROM days)
),
habits AS (
    SELECT store_id, isodow(sale_date) AS weekday,
           count(*) FILTER (is_open = 0) > count(*) FILTER (is_open = 1) AS mostly_closed
    FROM days GROUP BY ALL
),
template AS (
    SELECT g.store_id, forecast_date, isodow(forecast_date)::INT AS day_of_week,
           if(mostly_closed, 0, 1) AS is_open, coalesce(cycle.promo, 0) AS promo,
           coalesce(last_year.state_holiday, '0') AS state_holiday,
           coalesce(last_year.school_holiday, 0) AS school_holiday
    FROM grid g
    LEFT JOIN habits h ON h.store_id = g.store_id AND h.weekday = isodow(forecast_date)
    LEFT JOIN days cycle ON cycle.store_id = g.store_id AND cycle.sale_date = forecast_date - 42
    LEFT JOIN days last_year
           ON last_year.store_id = g.store_id AND last_year.sale_date = (forecast_date - INTERVAL 1 YEAR)::DATE
),
approved AS (
    SELECT t.store_id, forecast_date, day_of_week,
           coalesce(p.is_open, t.is_open) AS is_open, coalesce(p.promo, t.promo) AS promo,
           coalesce(p.state_holiday, t.state_holiday) AS state_holiday,
           coalesce(p.school_holiday, t.school_holiday) AS school_holiday,
           (p.is_open IS NULL)::INT + (p.promo IS NULL)::INT
               + (p.state_holiday IS NULL)::INT + (p.school_holiday IS NULL)::INT AS assumed_fields
    FROM template t LEFT JOIN plans p ON p.store_id = t.store_id AND p.plan_date = t.forecast_date
)"""

FUTURE_CALENDAR_TEMPLATE_SQL = f"WITH {_CALENDAR_CTES} SELECT * FROM template"

APPROVED_FUTURE_CALENDAR_SQL = f"WITH {_CALENDAR_CTES} SELECT * FROM approved"

RECURSIVE_BASELINE_FORECAST_SQL = f"""
WITH RECURSIVE {_CALENDAR_CTES},
past AS (SELECT * FROM days),
ahead AS (SELECT store_id, forecast_date, is_open, forecast_date - {LAST_SALE_DATE_EXPR} AS step FROM approved),
{RECURSIVE_BASELINE_CTES}
SELECT model_name, store_id, forecast_date, is_open, series[1] AS forecast_sales
FROM steps JOIN ahead USING (store_id, step)"""
