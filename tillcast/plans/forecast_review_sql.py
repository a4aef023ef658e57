"""DuckDB SQL equivalents of the queries in :mod:`tillcast.plans.forecast_review`."""

from tillcast.plans.data_quality_sql import TRADING_STATUS_CONFLICTS_SQL
from tillcast.plans.shared_sql import (
    BIAS_EXPR,
    DAYS_CTES,
    LAST_SALE_DATE_EXPR,
    ERROR_METRIC_EXPRS,
    FORECAST_ACTUAL_CTES,
    PLANS_CTE,
    WAPE_EXPR,
)

_PAIRS_WITH_INTERVALS = f"""{FORECAST_ACTUAL_CTES},
offsets AS (
    SELECT model_name, quantile_cont(y - p, 0.05) AS q05, quantile_cont(y - p, 0.95) AS q95
    FROM pairs GROUP BY model_name
),
banded AS (
    SELECT model_name, store_id, target_date, y AS actual, p AS predicted, y - p AS residual,
           greatest(p + q05, 0) AS prediction_lower, greatest(p + q95, prediction_lower) AS prediction_upper
    FROM pairs JOIN offsets USING (model_name)
)"""

_STORE_ERRORS = f"""{FORECAST_ACTUAL_CTES},
store_errors AS (SELECT model_name, store_id, sum(y) AS actual_sales, {WAPE_EXPR} AS wape FROM pairs GROUP BY ALL)"""

FORECAST_METRICS_SQL = f"""
WITH {FORECAST_ACTUAL_CTES}
SELECT model_name, count(*) AS pair_count, {ERROR_METRIC_EXPRS},
       (row_number() OVER (ORDER BY wape, model_name))::INT AS wape_rank
FROM pairs GROUP BY model_name"""

STORE_ACCURACY_SQL = f"""
WITH {FORECAST_ACTUAL_CTES}
SELECT model_name, store_id, count(*) AS pair_count, sum(y) AS actual_sales, {ERROR_METRIC_EXPRS}
FROM pairs GROUP BY model_name, store_id"""

WEEKLY_ACCURACY_SQL = f"""
WITH {FORECAST_ACTUAL_CTES}
SELECT model_name, date_trunc('week', target_date)::DATE AS week_start,
       if(grouping(store_id) = 1, 'portfolio', 'store') AS scope, store_id,
       count(*) AS pair_count, sum(y) AS actual_sales, {WAPE_EXPR} AS wape, {BIAS_EXPR} AS bias
FROM pairs GROUP BY model_name, week_start, ROLLUP (store_id)"""

STORE_WAPE_DECILES_SQL = f"""
WITH {_STORE_ERRORS}
SELECT model_name, count(*) AS stores, quantile_cont(wape, 0.1) AS wape_p10,
       quantile_cont(wape, 0.5) AS wape_p50, quantile_cont(wape, 0.9) AS wape_p90
FROM store_errors GROUP BY model_name"""

HIGH_VOLUME_ERROR_STORES_SQL = f"""
WITH {_STORE_ERRORS}
SELECT *, quantile_cont(actual_sales, 0.75) OVER source AS sales_threshold,
       quantile_cont(wape, 0.75) OVER source AS wape_threshold
FROM store_errors WINDOW source AS (PARTITION BY model_name)
QUALIFY actual_sales >= sales_threshold AND wape >= wape_threshold"""

RESIDUALS_BY_STORE_PROMO_SQL = f"""
WITH {FORECAST_ACTUAL_CTES}
SELECT model_name, store_id, promo, count(*) AS pair_count,
       avg(y - p) AS mean_residual, stddev_samp(y - p) AS std_residual
FROM pairs WHERE promo IS NOT NULL GROUP BY ALL"""

RESIDUAL_HISTOGRAM_SQL = f"""
WITH {FORECAST_ACTUAL_CTES},
ranged AS (
    SELECT model_name, y - p AS r, min(r) OVER source AS lo, max(r) OVER source AS hi
    FROM pairs WINDOW source AS (PARTITION BY model_name)
),
binned AS (SELECT *, if(hi = lo, 0, least(59, floor(60 * (r - lo) / (hi - lo))))::INT AS bin_no FROM ranged)
SELECT model_name, bin_no, lo + bin_no * (hi - lo) / 60 AS bin_start,
       lo + (bin_no + 1) * (hi - lo) / 60 AS bin_end, count(*) AS pair_count
FROM binned GROUP BY ALL"""

PREDICTION_INTERVALS_SQL = f"WITH {_PAIRS_WITH_INTERVALS} SELECT * FROM banded"

BACKTEST_DAILY_SQL = f"""
WITH {_PAIRS_WITH_INTERVALS}
SELECT model_name, target_date, count(*) AS stores, sum(actual) AS actual, sum(predicted) AS predicted,
       sum(prediction_lower) AS prediction_lower, sum(prediction_upper) AS prediction_upper
FROM banded GROUP BY model_name, target_date"""

INTERVAL_COVERAGE_SQL = f"""
WITH {FORECAST_ACTUAL_CTES},
offsets AS (
    SELECT model_name, count(*) AS calibration_pairs,
           quantile_cont(y - p, 0.05) AS q05, quantile_cont(y - p, 0.95) AS q95
    FROM pairs WHERE target_date < {LAST_SALE_DATE_EXPR} - 41 GROUP BY model_name
),
tested AS (
    SELECT *, greatest(p + q05, 0) AS lo, greatest(p + q95, lo) AS hi
    FROM pairs JOIN offsets USING (model_name) WHERE target_date >= {LAST_SALE_DATE_EXPR} - 41
)
SELECT model_name, calibration_pairs, count(*) AS test_pairs, q05, q95,
       count(*) FILTER (y < lo) AS below_band, count(*) FILTER (y > hi) AS above_band,
       avg((y BETWEEN lo AND hi)::INT) AS coverage, avg(hi - lo) AS mean_width
FROM tested GROUP BY ALL"""

STORE_HISTORY_LOOKUP_SQL = f"""
WITH {_PAIRS_WITH_INTERVALS}
SELECT d.store_id, sale_date, sales_amount, customers, promo, predicted, prediction_lower, prediction_upper
FROM days d
LEFT JOIN banded b ON b.model_name = 'incumbent' AND b.store_id = d.store_id AND b.target_date = d.sale_date
WHERE d.store_id = (SELECT store_id FROM store_days GROUP BY 1 ORDER BY count(*) DESC, store_id LIMIT 1)"""

SCENARIO_EXPORT_SQL = f"""
WITH {FORECAST_ACTUAL_CTES}
SELECT model_name, store_id, target_date, p AS forecast_sales FROM forecasts WHERE target_date > {LAST_SALE_DATE_EXPR}"""

SCENARIO_DAILY_TOTALS_SQL = f"""
SELECT model_name, target_date, count(*) AS stores, count(*) - count(forecast_sales) AS missing_forecasts,
       coalesce(sum(forecast_sales), 0) AS forecast_sales
FROM ({SCENARIO_EXPORT_SQL}) GROUP BY model_name, target_date"""

FORECAST_OUT_OF_RANGE_SQL = f"""
WITH {FORECAST_ACTUAL_CTES},
ranges AS (
    SELECT store_id, min(sales_amount) AS min_sales, max(sales_amount) AS max_sales FROM trading GROUP BY 1
)
SELECT model_name, store_id, min_sales, max_sales, count(*) AS forecasts,
       count(*) FILTER (p < min_sales) AS below_range, count(*) FILTER (p > max_sales) AS above_range,
       avg((p NOT BETWEEN min_sales AND max_sales)::INT) AS outside_share
FROM forecasts JOIN ranges USING (store_id) WHERE p > 0 GROUP BY ALL"""

SCHEDULE_MISMATCHES_SQL = f"""
WITH {DAYS_CTES}, {PLANS_CTE}
SELECT d.store_id, sale_date, plan_id, p.is_open AS planned_open, d.is_open AS actual_open, sales_amount
FROM days d JOIN plans p ON p.store_id = d.store_id AND p.plan_date = d.sale_date
WHERE p.is_open <> d.is_open"""

STORE_LEVEL_SHIFTS_SQL = f"""
WITH {DAYS_CTES},
levels AS (
    SELECT store_id, avg(sales_amount) FILTER (periods_ago = 1) AS prior_average,
           avg(sales_amount) FILTER (periods_ago = 0) AS recent_average,
           recent_average / prior_average - 1 AS sales_change
    FROM (SELECT *, ({LAST_SALE_DATE_EXPR} - sale_date) // 42 AS periods_ago FROM trading)
    GROUP BY store_id HAVING count(*) FILTER (periods_ago = 0) >= 14 AND count(*) FILTER (periods_ago = 1) >= 14
)
SELECT *, (1 + sales_change) / (1 + median(sales_change) OVER ()) - 1 AS relative_change,
       abs(relative_change) > 0.15 AS is_shifted
FROM levels"""

STORE_MONITORING_SCORECARD_SQL = f"""
WITH {FORECAST_ACTUAL_CTES},
reporting AS (
    SELECT store_id, count(*) <= 56 AS is_new,
           (42 - count(*) FILTER (sale_date > {LAST_SALE_DATE_EXPR} - 42))::INT AS missing_days
    FROM days GROUP BY store_id
),
conflicts AS (
    SELECT store_id, count(*) AS conflict_days FROM ({TRADING_STATUS_CONFLICTS_SQL})
    WHERE sale_date > {LAST_SALE_DATE_EXPR} - 42 GROUP BY store_id
),
off_plan AS (
    SELECT store_id, count(*) AS off_plan_days FROM ({SCHEDULE_MISMATCHES_SQL})
    WHERE sale_date > {LAST_SALE_DATE_EXPR} - 42 GROUP BY store_id
),
errors AS (
    SELECT store_id, periods_ago, count(*) AS n, {WAPE_EXPR} AS wape, {BIAS_EXPR} AS bias
    FROM (SELECT *, ({LAST_SALE_DATE_EXPR} - target_date) // 42 AS periods_ago FROM pairs WHERE model_name = 'incumbent')
    GROUP BY ALL
)
SELECT r.store_id, is_new, missing_days, coalesce(conflict_days, 0) AS status_conflicts,
       coalesce(off_plan_days, 0) AS plan_mismatches, coalesce(recent.n, 0) AS pair_count,
       recent.wape, recent.bias, earlier.wape AS prior_wape, recent.wape - earlier.wape AS wape_change
FROM reporting r LEFT JOIN conflicts USING (store_id) LEFT JOIN off_plan USING (store_id)
LEFT JOIN errors recent ON recent.store_id = r.store_id AND recent.periods_ago = 0
LEFT JOIN errors earlier ON earlier.store_id = r.store_id AND earlier.periods_ago = 1"""
