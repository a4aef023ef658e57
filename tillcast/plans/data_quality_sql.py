"""DuckDB SQL equivalents of the queries in :mod:`tillcast.plans.data_quality`."""

from tillcast.plans.shared_sql import DAYS_CTES, REPORTS_CTE, STORES_CTE

# The ``blanks`` CTE unpivots both inputs into one null flag per row and column.
_MISSING_VALUES = f"""{REPORTS_CTE}, {STORES_CTE},
sales_cells AS (SELECT store_id AS store, COLUMNS(* EXCLUDE (report_id, received_at)) IS NULL FROM reports),
store_cells AS (SELECT store_id AS store, COLUMNS(*) IS NULL FROM stores),
blanks AS (
    SELECT 'store_days' AS table_name, *
    FROM (UNPIVOT sales_cells ON COLUMNS(* EXCLUDE store) INTO NAME column_name VALUE blank)
    UNION ALL
    SELECT 'store_master', *
    FROM (UNPIVOT store_cells ON COLUMNS(* EXCLUDE store) INTO NAME column_name VALUE blank)
)"""

STORE_DAY_PANEL_SQL = f"""
WITH {DAYS_CTES}, {STORES_CTE}
SELECT d.* EXCLUDE (report_id, received_at), s.* EXCLUDE (store_id), s.store_id IS NOT NULL AS has_metadata
FROM days d LEFT JOIN stores s ON s.store_id = d.store_id"""

DATA_QUALITY_REPORT_SQL = f"""
WITH {_MISSING_VALUES},
checks(check_name, check_value) AS (
    SELECT 'sales_rows', count(*) FROM reports
    UNION ALL SELECT 'store_rows', count(*) FROM stores
    UNION ALL SELECT 'unique_stores_sales', count(DISTINCT store_id) FROM reports
    UNION ALL SELECT 'unique_stores_metadata', count(DISTINCT store_id) FROM stores
    UNION ALL SELECT 'duplicate_store_date', count(*) - count(DISTINCT (store_id, sale_date)) FROM reports
    UNION ALL SELECT 'sales_while_closed', count(*) FROM reports WHERE is_open = 0 AND sales_amount > 0
    UNION ALL SELECT 'zero_sales_while_open', count(*) FROM reports WHERE is_open = 1 AND sales_amount <= 0
    UNION ALL
    SELECT if(table_name = 'store_days', 'sales', 'stores') || '_missing::' || column_name,
           count(*) FILTER (blank)
    FROM blanks GROUP BY table_name, column_name
)
SELECT *, 'count' AS unit FROM checks"""

MISSING_FIELDS_SQL = f"""
WITH {_MISSING_VALUES}
SELECT table_name, column_name, count(*) FILTER (blank) AS missing_rows, avg(blank::INT) AS missing_share,
       count(DISTINCT store) FILTER (blank) AS affected_stores, (count(*) OVER ())::INT AS fields_with_missing
FROM blanks GROUP BY table_name, column_name HAVING bool_or(blank)"""

DUPLICATE_STORE_DAYS_SQL = f"""
WITH {REPORTS_CTE}
SELECT store_id, sale_date, count(*) AS row_count, count(DISTINCT report_id) AS report_count,
       max(report_id) AS latest_report_id, count(DISTINCT [sales_amount]) > 1 AS amounts_differ
FROM reports GROUP BY store_id, sale_date HAVING count(*) > 1"""

SUPERSEDED_REPORTS_SQL = f"""
WITH {REPORTS_CTE}
SELECT DISTINCT store_id, sale_date, * EXCLUDE (store_id, sale_date),
       max(report_id) OVER (PARTITION BY store_id, sale_date) AS superseded_by
FROM reports QUALIFY report_id < superseded_by"""

WEEKDAY_LABEL_ERRORS_SQL = f"""
WITH {DAYS_CTES}
SELECT store_id, sale_date, day_of_week AS reported_weekday, isodow(sale_date)::INT AS true_weekday
FROM days WHERE day_of_week IS DISTINCT FROM isodow(sale_date)"""

TRADING_STATUS_CONFLICTS_SQL = f"""
WITH {DAYS_CTES}
SELECT store_id, sale_date, if(is_open = 0, 'sales_while_closed', 'zero_sales_while_open') AS issue,
       report_id, sales_amount, customers
FROM days WHERE (is_open = 0 AND sales_amount > 0) OR (is_open = 1 AND sales_amount <= 0)"""

METADATA_COMPLETENESS_SQL = f"""
WITH {STORES_CTE},
reporting AS (SELECT store_id, count(DISTINCT sale_date) AS dates FROM store_days GROUP BY store_id),
issues(store_id, issue) AS (
    SELECT store_id, 'no_metadata' FROM reporting ANTI JOIN stores USING (store_id)
    UNION ALL SELECT store_id, 'no_sales' FROM stores ANTI JOIN reporting USING (store_id)
    UNION ALL SELECT store_id, 'unknown_type' FROM stores
              WHERE coalesce(store_type, '') NOT IN ('a', 'b', 'c', 'd')
    UNION ALL SELECT store_id, 'unknown_assortment' FROM stores
              WHERE coalesce(assortment, '') NOT IN ('a', 'b', 'c')
    UNION ALL SELECT store_id, 'no_distance' FROM stores WHERE competition_distance IS NULL
    UNION ALL SELECT store_id, 'no_competition_date' FROM stores
              WHERE competition_since_month IS NULL OR competition_since_year IS NULL
    UNION ALL SELECT store_id, 'no_promo2_start' FROM stores
              WHERE promo2 = 1 AND (promo2_since_week IS NULL OR promo2_since_year IS NULL)
    UNION ALL SELECT store_id, 'unknown_interval' FROM stores
              WHERE promo2 = 1 AND coalesce(promo_interval, '')
                    NOT IN ('Jan,Apr,Jul,Oct', 'Feb,May,Aug,Nov', 'Mar,Jun,Sept,Dec')
)
SELECT store_id, issue, coalesce(dates, 0) AS affected_days FROM issues LEFT JOIN reporting USING (store_id)"""

STORE_HISTORY_GAPS_SQL = """
SELECT store_id, sale_date + 1 AS gap_start,
       lead(sale_date) OVER (PARTITION BY store_id ORDER BY sale_date) - 1 AS gap_end,
       (gap_end - sale_date)::INT AS missing_days
FROM store_days QUALIFY missing_days > 0"""

REPORT_DELAY_BY_STORE_SQL = """
WITH delays AS (
    SELECT DISTINCT report_id, store_id, sale_date,
           (epoch_us(received_at) - epoch_us((sale_date + 1)::TIMESTAMP)) / 3.6e9 AS hours
    FROM store_days
),
flagged AS (
    SELECT *, min(hours) OVER same_day > 5 AS late, count(*) OVER same_day > 1 AS revised
    FROM delays WINDOW same_day AS (PARTITION BY store_id, sale_date)
)
SELECT store_id, count(*) AS reports, count(DISTINCT sale_date) AS reported_days,
       count(DISTINCT sale_date) FILTER (late) AS late_days,
       count(DISTINCT sale_date) FILTER (revised) AS revised_days,
       quantile_cont(hours, 0.5) AS median_delay_hours, quantile_cont(hours, 0.95) AS p95_delay_hours
FROM flagged GROUP BY store_id"""

WEEKLY_MISSING_INPUTS_SQL = f"""
WITH {DAYS_CTES},
expected AS (
    SELECT store_id, unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY))::DATE AS sale_date
    FROM days GROUP BY store_id
)
SELECT date_trunc('week', sale_date)::DATE AS week_start,
       count(*) AS expected_days,
       count(*) - count(report_id) AS absent_days,
       count(report_id) - count(sales_amount) AS missing_sales,
       count(report_id) - count(is_open) AS missing_open,
       count(report_id) - count(promo) AS missing_promo,
       count(report_id) - count(state_holiday) AS missing_state_holiday,
       count(report_id) - count(school_holiday) AS missing_school_holiday,
       count(report_id) FILTER (store_id NOT IN (SELECT store_id FROM store_master)) AS missing_metadata
FROM expected LEFT JOIN days USING (store_id, sale_date) GROUP BY week_start"""
