"""DuckDB reference queries for the expected output of the streaming jobs once all input has arrived."""

from tillcast.plans.commercial_sql import DAILY_SALES_SQL
from tillcast.plans.forecast_review_sql import WEEKLY_ACCURACY_SQL
from tillcast.plans.ingestion_sql import SALES_PARSING_CTES
from tillcast.plans.shared_sql import DAYS_CTES, PLANS_CTE, REPORTS_CTE

DAILY_TOTALS_SQL = DAILY_SALES_SQL

ARRIVAL_QUALITY_COUNTS_SQL = f"""
WITH {REPORTS_CTE}
SELECT received_at::DATE AS arrival_date, count(*) AS reports,
       count(*) FILTER (received_at::DATE > sale_date + 1) AS late_reports,
       count(*) - count(sales_amount) AS missing_sales,
       count(*) FILTER (is_open = 0 AND sales_amount > 0) AS sales_while_closed,
       count(*) FILTER (is_open = 1 AND sales_amount <= 0) AS zero_sales_while_open
FROM (SELECT DISTINCT * FROM reports) GROUP BY arrival_date"""

SALES_FILE_LEDGER_SQL = f"""
WITH {SALES_PARSING_CTES}
SELECT file_id, len(missing) = 0 AS accepted,
       count(line_no) - count(reason) AS loaded_lines, count(reason) AS rejected_lines,
       min(sale_date) FILTER (reason IS NULL) AS first_date,
       max(sale_date) FILTER (reason IS NULL) AS last_date,
       coalesce(sum(sales_amount) FILTER (reason IS NULL), 0) AS total_sales
FROM sales_headers LEFT JOIN sales_parsed USING (file_id) GROUP BY file_id, accepted"""

PORTFOLIO_WEEKLY_ACCURACY_SQL = f"""
SELECT model_name, week_start, pair_count, wape, bias FROM ({WEEKLY_ACCURACY_SQL}) WHERE scope = 'portfolio'"""

SCHEDULE_ALERTS_SQL = f"""
WITH {DAYS_CTES}, {PLANS_CTE}
SELECT DISTINCT r.report_id, r.store_id, r.sale_date, p.is_open AS planned_open, r.is_open AS actual_open,
       coalesce(d.is_open = p.is_open, false) AS resolved
FROM reports r
JOIN plans p ON p.store_id = r.store_id AND p.plan_date = r.sale_date
JOIN days d ON d.store_id = r.store_id AND d.sale_date = r.sale_date
WHERE r.is_open <> p.is_open"""

NEXT_DAY_BASELINES_SQL = f"""
WITH {DAYS_CTES}, {PLANS_CTE},
latest AS (
    SELECT store_id, max(sale_date) + 1 AS forecast_date,
           list(sales_amount ORDER BY sale_date DESC)[1:28] AS amounts,
           if(list_count(amounts) >= 7, list_avg(amounts), NULL) AS mean, coalesce(amounts[7], mean) AS weekly
    FROM days GROUP BY store_id
)
SELECT l.store_id, forecast_date,
       if(p.is_open = 0 OR weekly < 0, 0, weekly) AS seasonal_naive_7d,
       if(p.is_open = 0 OR mean < 0, 0, mean) AS rolling_mean_28d
FROM latest l LEFT JOIN plans p ON p.store_id = l.store_id AND p.plan_date = forecast_date"""
