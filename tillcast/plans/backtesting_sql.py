"""DuckDB reference queries for the baseline jobs in :mod:`tillcast.plans.backtesting`."""

from tillcast.plans.shared_sql import (
    RECURSIVE_BASELINE_CTES,
    LAST_SALE_DATE_EXPR,
    ERROR_METRIC_EXPRS,
    SPLIT_CTES,
    TRAIN_MEDIAN_EXPR,
    WAPE_EXPR,
)

_BACKTEST = f"""{SPLIT_CTES},
backtest AS (
    SELECT store_id, sale_date, sales_amount AS actual,
           greatest(coalesce(sales_lag_7, rolling_mean_28, {TRAIN_MEDIAN_EXPR}), 0) AS seasonal_naive_7d,
           greatest(coalesce(rolling_mean_28, {TRAIN_MEDIAN_EXPR}), 0) AS rolling_mean_28d
    FROM eligible WHERE split = 'validation'
),
pairs AS (
    SELECT * RENAME (actual AS y)
    FROM backtest UNPIVOT (p FOR model_name IN (seasonal_naive_7d, rolling_mean_28d))
)"""

BASELINE_BACKTEST_SQL = f"WITH {_BACKTEST} SELECT * FROM backtest"

BASELINE_LEADERBOARD_SQL = f"""
WITH {_BACKTEST}
SELECT model_name, {ERROR_METRIC_EXPRS},
       (SELECT count(*) FROM eligible WHERE split = 'train') AS training_rows, count(*) AS validation_rows,
       (row_number() OVER (ORDER BY wape, model_name))::INT AS wape_rank
FROM pairs GROUP BY model_name"""

FIXED_ORIGIN_BACKTEST_SQL = f"""
WITH RECURSIVE {_BACKTEST},
past AS (SELECT * FROM days WHERE sale_date < {LAST_SALE_DATE_EXPR} - 41),
ahead AS (
    SELECT store_id, sale_date, is_open, row_number() OVER (PARTITION BY store_id ORDER BY sale_date) AS step
    FROM days WHERE sale_date >= {LAST_SALE_DATE_EXPR} - 41
),
{RECURSIVE_BASELINE_CTES},
compared AS (
    SELECT *, (42 - ({LAST_SALE_DATE_EXPR} - sale_date))::INT AS horizon_day
    FROM steps JOIN ahead USING (store_id, step) JOIN pairs USING (model_name, store_id, sale_date)
)
SELECT model_name, horizon_day, count(*) AS validation_rows,
       sum(abs(y - series[1])) / sum(y) AS fixed_wape, {WAPE_EXPR} AS refreshed_wape
FROM compared GROUP BY model_name, horizon_day"""
