"""DuckDB common table expressions and select lists shared by the ``*_sql`` modules."""

REPORTS_CTE = """
reports AS (
    SELECT * REPLACE (CASE WHEN isfinite(sales_amount) THEN sales_amount END AS sales_amount)
    FROM store_days
)"""

STORES_CTE = """
stores AS (
    SELECT * REPLACE (
        CASE WHEN isfinite(competition_distance) THEN competition_distance END AS competition_distance
    )
    FROM store_master
)"""

DAYS_CTES = f"""{REPORTS_CTE},
days AS (
    SELECT * FROM reports
    QUALIFY row_number() OVER (PARTITION BY store_id, sale_date ORDER BY report_id DESC) = 1
),
trading AS (SELECT * FROM days WHERE is_open = 1 AND sales_amount > 0)"""

LAST_SALE_DATE_EXPR = "(SELECT max(sale_date) FROM store_days)"

PLANS_CTE = """
plans AS (
    SELECT * FROM planned_days
    QUALIFY row_number() OVER (PARTITION BY store_id, plan_date ORDER BY plan_id DESC) = 1
)"""

FORECAST_ACTUAL_CTES = f"""{DAYS_CTES},
forecasts AS (
    SELECT DISTINCT model_name, store_id, target_date,
           CASE WHEN isfinite(predicted) THEN greatest(predicted, 0) END AS p
    FROM forecast_log
),
pairs AS (
    SELECT f.*, t.sales_amount AS y, t.promo
    FROM forecasts f JOIN trading t ON t.store_id = f.store_id AND t.sale_date = f.target_date
    WHERE p IS NOT NULL
)"""

WAPE_EXPR = "sum(abs(y - p)) / sum(y)"
BIAS_EXPR = "(sum(p) - sum(y)) / sum(y)"

ERROR_METRIC_EXPRS = f"""
    avg(abs(y - p)) AS mae,
    sqrt(avg((y - p) ^ 2)) AS rmse,
    {WAPE_EXPR} AS wape,
    sqrt(avg(((y - p) / y) ^ 2)) AS rmspe,
    {BIAS_EXPR} AS bias,
    CASE WHEN count(*) = 1 THEN NULL
         WHEN min(y) = max(y) THEN bool_and(y = p)::DOUBLE
         ELSE 1 - sum((y - p) ^ 2) / (count(*) * var_pop(y)) END AS r2"""


def build_history_cte(source_table: str) -> str:
    """Build the ``history`` CTE, which adds lags and rolling statistics to a daily sales table."""
    return f"""
history AS (
    SELECT *,
           lag(sales_amount, 1) OVER timeline AS sales_lag_1,
           lag(sales_amount, 7) OVER timeline AS sales_lag_7,
           lag(sales_amount, 14) OVER timeline AS sales_lag_14,
           lag(sales_amount, 28) OVER timeline AS sales_lag_28,
           lag(sales_amount, 56) OVER timeline AS sales_lag_56,
           CASE WHEN count(sales_amount) OVER w7 >= 3 THEN avg(sales_amount) OVER w7 END AS rolling_mean_7,
           CASE WHEN count(sales_amount) OVER w28 >= 7
                THEN avg(sales_amount) OVER w28 END AS rolling_mean_28,
           CASE WHEN count(sales_amount) OVER w28 >= 7
                THEN stddev_samp(sales_amount) OVER w28 END AS rolling_std_28
    FROM {source_table}
    WINDOW timeline AS (PARTITION BY store_id ORDER BY sale_date),
           w7 AS (PARTITION BY store_id ORDER BY sale_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
           w28 AS (PARTITION BY store_id ORDER BY sale_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)"""


SPLIT_CTES = f"""{DAYS_CTES}, {build_history_cte("days")},
eligible AS (
    SELECT *, CASE WHEN sale_date < {LAST_SALE_DATE_EXPR} - 41 THEN 'train' ELSE 'validation' END AS split
    FROM history
    WHERE is_open = 1 AND sales_amount > 0 AND sales_lag_56 IS NOT NULL
)"""

TRAIN_MEDIAN_EXPR = (
    "(SELECT coalesce(median(sales_amount), 0) FROM eligible WHERE split = 'train')"
)

# ``steps`` computes recursive forecasts for both baselines. It requires the CTEs ``past`` (the sales history
# that seeds each series) and ``ahead`` (the days to forecast, with a 1-based ``step`` and ``is_open``).
RECURSIVE_BASELINE_CTES = f"""
steps(model_name, store_id, step, series) AS (
    SELECT unnest(['seasonal_naive_7d', 'rolling_mean_28d']), store_id, 0::BIGINT, coalesce(amounts, [])
    FROM (SELECT DISTINCT store_id FROM ahead)
    LEFT JOIN (SELECT store_id, list(sales_amount ORDER BY sale_date DESC) AS amounts FROM past GROUP BY 1)
    USING (store_id)
    UNION ALL
    SELECT model_name, s.store_id, a.step,
           list_prepend(
               CASE WHEN a.is_open = 0 THEN 0 ELSE greatest(0, coalesce(
                   CASE WHEN model_name = 'seasonal_naive_7d' THEN series[7] END,
                   CASE WHEN list_count(series[1:28]) >= 7 THEN list_avg(series[1:28]) END,
                   {TRAIN_MEDIAN_EXPR})) END,
               series[1:28])
    FROM steps s JOIN ahead a ON a.store_id = s.store_id AND a.step = s.step + 1
)"""
