"""DuckDB reference queries for the jobs in :mod:`tillcast.plans.commercial`."""

from tillcast.plans.shared_sql import DAYS_CTES, LAST_SALE_DATE_EXPR, STORES_CTE

_SALES_TOTALS = "coalesce(sum(sales_amount), 0) AS total_sales, coalesce(sum(customers), 0)::BIGINT AS customers"
_SCOPE = "if(grouping(store_id) = 1, 'portfolio', 'store') AS scope, store_id"
_IS_TRADING = "is_open = 1 AND sales_amount > 0"

DAILY_SALES_SQL = f"""
WITH {DAYS_CTES}
SELECT sale_date, {_SALES_TOTALS},
       coalesce(sum(is_open), 0)::BIGINT AS open_stores, coalesce(sum(promo), 0)::BIGINT AS promo_stores
FROM days GROUP BY sale_date"""

MONTHLY_SALES_SQL = f"""
WITH {DAYS_CTES}
SELECT strftime(sale_date, '%Y-%m') AS sale_month, {_SALES_TOTALS} FROM days GROUP BY sale_month"""

PEAK_SEASON_TREND_SQL = f"""
SELECT * EXCLUDE (open_stores) FROM ({DAILY_SALES_SQL})
WHERE sale_date BETWEEN DATE '2024-11-01' AND DATE '2025-01-31'"""

STORE_SUMMARY_SQL = f"""
WITH {DAYS_CTES}, {STORES_CTE},
totals AS (
    SELECT store_id, coalesce(sum(sales_amount), 0) AS total_sales, avg(sales_amount) AS average_sales,
           coalesce(sum(customers), 0)::BIGINT AS customers, coalesce(sum(is_open), 0)::BIGINT AS open_days,
           coalesce(sum(promo), 0)::BIGINT AS promo_days
    FROM days GROUP BY store_id
)
SELECT *, total_sales / nullif(customers, 0) AS sales_per_customer
FROM totals LEFT JOIN stores USING (store_id)"""

EXECUTIVE_KPIS_SQL = f"""
WITH {DAYS_CTES}
SELECT {_SCOPE}, {_SALES_TOTALS},
       avg(sales_amount) FILTER ({_IS_TRADING}) AS open_day_average,
       sum(sales_amount) FILTER ({_IS_TRADING}) / nullif(sum(days.customers) FILTER ({_IS_TRADING}), 0)
           AS sales_per_customer,
       avg(sales_amount) FILTER ({_IS_TRADING} AND promo = 1)
           / avg(sales_amount) FILTER ({_IS_TRADING} AND promo = 0) - 1 AS promo_lift
FROM days GROUP BY ROLLUP (store_id)"""

YEAR_OVER_YEAR_GROWTH_SQL = f"""
WITH {DAYS_CTES},
spans AS (
    SELECT *, {LAST_SALE_DATE_EXPR} AS this_end, ({LAST_SALE_DATE_EXPR} - INTERVAL 1 YEAR)::DATE AS prior_end FROM days
)
SELECT {_SCOPE},
       coalesce(sum(sales_amount) FILTER (year(sale_date) = year(this_end)), 0) AS current_sales,
       coalesce(sum(sales_amount) FILTER (year(sale_date) = year(prior_end) AND sale_date <= prior_end), 0)
           AS prior_sales,
       current_sales / nullif(prior_sales, 0) - 1 AS growth
FROM spans GROUP BY ROLLUP (store_id)"""

STORE_PROFILE_SQL = f"""
WITH {STORES_CTE}
SELECT store_id, min(sale_date) AS first_date, max(sale_date) AS last_date,
       count(DISTINCT sale_date) AS reported_days,
       (SELECT min(sale_date) FROM store_days) AS panel_start, {LAST_SALE_DATE_EXPR} AS panel_end,
       store_type, assortment, competition_distance, if(promo2 = 1, 'Yes', 'No') AS promo2_participant
FROM store_days LEFT JOIN stores USING (store_id)
GROUP BY store_id, store_type, assortment, competition_distance, promo2"""

WEEKDAY_PROMO_AVERAGES_SQL = f"""
WITH {DAYS_CTES},
grains(grain, day_of_week, promo, sales_amount) AS (
    SELECT 'weekday_promo', day_of_week, promo, sales_amount FROM trading
    WHERE day_of_week IS NOT NULL AND promo IS NOT NULL
    UNION ALL SELECT 'weekday', day_of_week, NULL, sales_amount FROM trading WHERE day_of_week IS NOT NULL
    UNION ALL SELECT 'promo', NULL, promo, sales_amount FROM trading WHERE promo IS NOT NULL
)
SELECT grain, day_of_week, promo,
       CASE promo WHEN 0 THEN 'No promotion' WHEN 1 THEN 'Promotion' END AS promo_label,
       count(*) AS trading_days, avg(sales_amount) AS average_sales
FROM grains GROUP BY ALL"""

STORE_WEEKDAY_PROFILE_SQL = f"""
WITH {DAYS_CTES}
SELECT store_id, day_of_week, count(*) AS open_days, avg(sales_amount) AS average_sales
FROM days WHERE is_open = 1 AND day_of_week IS NOT NULL GROUP BY ALL"""

PROMO_BY_TYPE_WEEKDAY_SQL = f"""
WITH {DAYS_CTES}
SELECT store_type, day_of_week,
       count(*) FILTER (promo = 1) AS promo_days, count(*) FILTER (promo = 0) AS regular_days,
       avg(sales_amount) FILTER (promo = 1) AS promo_average,
       avg(sales_amount) FILTER (promo = 0) AS regular_average,
       promo_average / regular_average - 1 AS promo_lift
FROM trading JOIN store_master USING (store_id)
WHERE promo IN (0, 1) AND day_of_week IS NOT NULL AND store_type IS NOT NULL
GROUP BY store_type, day_of_week"""

MATCHED_PROMO_LIFT_SQL = f"""
WITH {DAYS_CTES},
lifts AS (
    SELECT store_id, avg(sales_amount) FILTER (promo = 1) / avg(sales_amount) FILTER (promo = 0) - 1 AS lift
    FROM trading WHERE day_of_week IS NOT NULL GROUP BY store_id, day_of_week
)
SELECT count(*) AS cells, count(DISTINCT store_id) AS stores, median(lift) AS matched_lift
FROM lifts WHERE lift IS NOT NULL"""

BEST_SEGMENTS_SQL = f"""
WITH {DAYS_CTES},
panel AS (SELECT *, month(sale_date) AS month FROM trading LEFT JOIN store_master USING (store_id))
""" + "UNION ALL".join(
    f"""(
    SELECT '{name}' AS dimension, "{name}"::VARCHAR AS segment,
           count(*) AS trading_days, avg(sales_amount) AS average_sales
    FROM panel WHERE "{name}" IS NOT NULL GROUP BY "{name}" ORDER BY average_sales DESC, "{name}" LIMIT 1
)""" for name in ("store_type", "assortment", "day_of_week", "month")
)

CALENDAR_EFFECTS_SQL = f"""
WITH {DAYS_CTES},
labelled AS (
    SELECT sales_amount, month(sale_date)::VARCHAR AS "month", state_holiday,
           school_holiday::VARCHAR AS school_holiday
    FROM trading
)
SELECT dimension, segment, count(*) AS trading_days, avg(sales_amount) AS average_sales,
       average_sales / (SELECT avg(sales_amount) FROM trading) AS sales_index
FROM labelled UNPIVOT (segment FOR dimension IN ("month", state_holiday, school_holiday))
GROUP BY dimension, segment"""

SALES_DISTRIBUTION_BY_SEGMENT_SQL = f"""
WITH {DAYS_CTES},
labelled AS (SELECT sales_amount, store_type, assortment FROM trading JOIN store_master USING (store_id))
SELECT dimension, segment, count(*) AS trading_days, min(sales_amount) AS min_sales,
       quantile_cont(sales_amount, 0.25) AS q1_sales, quantile_cont(sales_amount, 0.5) AS median_sales,
       quantile_cont(sales_amount, 0.75) AS q3_sales, max(sales_amount) AS max_sales
FROM labelled UNPIVOT (segment FOR dimension IN (store_type, assortment))
GROUP BY dimension, segment"""

TRADING_DAY_SAMPLE_SQL = f"""
WITH {DAYS_CTES}
SELECT store_id, sale_date, sales_amount, store_type, assortment
FROM trading LEFT JOIN store_master USING (store_id)
ORDER BY md5('42|' || store_id || '|' || strftime(sale_date, '%Y-%m-%d')), store_id, sale_date
LIMIT 30000"""

CUSTOMERS_SALES_TREND_SQL = f"""
WITH {DAYS_CTES}
SELECT store_id, count(*) AS day_count,
       if(count(DISTINCT customers) > 1, regr_slope(sales_amount, customers), NULL) AS slope,
       avg(sales_amount) - slope * avg(customers) AS intercept,
       if(count(DISTINCT customers) > 1 AND count(DISTINCT sales_amount) > 1,
          corr(sales_amount, customers) ^ 2, NULL) AS r2
FROM days WHERE is_open = 1 AND sales_amount IS NOT NULL AND customers IS NOT NULL GROUP BY store_id"""

SALES_CUSTOMER_CORRELATION_SQL = f"""
WITH {DAYS_CTES},
counted AS (
    SELECT store_id, if({_IS_TRADING}, customers, NULL) AS x, if(x IS NULL, NULL, sales_amount) AS y FROM days
)
SELECT {_SCOPE}, count(x) AS day_count,
       if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, corr(y, x), NULL) AS correlation
FROM counted GROUP BY ROLLUP (store_id)"""

DISTANCE_SALES_TREND_SQL = f"""
WITH {DAYS_CTES}, {STORES_CTE},
points AS (
    SELECT store_id, avg(sales_amount) AS average_sales, competition_distance,
           ln(if(competition_distance > -1, 1 + competition_distance, NULL)) AS log_distance
    FROM trading LEFT JOIN stores USING (store_id) GROUP BY store_id, competition_distance
),
line AS (
    SELECT regr_slope(average_sales, log_distance) AS slope,
           regr_intercept(average_sales, log_distance) AS intercept
    FROM points HAVING count(DISTINCT log_distance) > 1
)
SELECT *, intercept + slope * log_distance AS fitted_sales
FROM (SELECT *, (SELECT slope FROM line) AS slope, (SELECT intercept FROM line) AS intercept FROM points)"""
