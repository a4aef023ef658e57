"""DuckDB SQL equivalents of the queries in :mod:`tillcast.plans.feature_tables`."""

from tillcast.plans.shared_sql import SPLIT_CTES, STORES_CTE

_CODES = "store_type_code, assortment_code, state_holiday_code, promo_interval_code"
_PROMO2 = "promo2, promo2_active, promo2_in_interval"
_CALENDAR = """cal_year, cal_month, cal_day, week_of_year, day_of_year, cal_quarter,
    is_weekend, is_month_start, is_month_end, dow_sin, dow_cos, month_sin, month_cos"""
_LAGS = "sales_lag_1, sales_lag_7, sales_lag_14, sales_lag_28, sales_lag_56"
_ROLLING = "rolling_mean_7, rolling_mean_28, rolling_std_28"
_MODEL_INPUTS = f"""store_id, day_of_week, is_open, promo, school_holiday, {_CODES},
    competition_distance, competition_open_months, {_PROMO2}, {_CALENDAR}, {_LAGS}, {_ROLLING}"""

_FEATURES = f"""{SPLIT_CTES}, {STORES_CTE},
panel AS (SELECT * RENAME (competition_distance AS distance) FROM history LEFT JOIN stores USING (store_id)),
features AS (
    SELECT *,
           coalesce(list_position(['a', 'b', 'c', 'd'], store_type), 0) - 1 AS store_type_code,
           coalesce(list_position(['a', 'b', 'c'], assortment), 0) - 1 AS assortment_code,
           coalesce(list_position(['0', 'a', 'b', 'c'], coalesce(state_holiday, '0')), 0) - 1
               AS state_holiday_code,
           coalesce(list_position(['missing', 'Jan,Apr,Jul,Oct', 'Feb,May,Aug,Nov', 'Mar,Jun,Sept,Dec'],
                                  coalesce(promo_interval, 'missing')), 0) - 1 AS promo_interval_code,
           coalesce(distance, (SELECT median(distance) FROM panel)) AS competition_distance,
           distance IS NULL AS distance_imputed,
           greatest(0, 12 * (year(sale_date) - coalesce(competition_since_year, year(sale_date)))
                       + month(sale_date) - coalesce(competition_since_month, 1))::DOUBLE
               AS competition_open_months,
           coalesce(promo2_since_year, 2099) AS start_year,
           if(promo2 = 1 AND sale_date - make_date(if(start_year BETWEEN 1 AND 9999, start_year, NULL), 1, 1)
                             >= 7 * (coalesce(promo2_since_week, 1)::BIGINT - 1), 1, 0) AS promo2_active,
           if(promo2_active = 1 AND list_contains(string_split(promo_interval, ','), strftime(sale_date, '%b')),
              1, 0) AS promo2_in_interval,
           year(sale_date)::INT AS cal_year,
           month(sale_date)::INT AS cal_month,
           day(sale_date)::INT AS cal_day,
           weekofyear(sale_date)::INT AS week_of_year,
           dayofyear(sale_date)::INT AS day_of_year,
           quarter(sale_date)::INT AS cal_quarter,
           if(day_of_week >= 6, 1, 0) AS is_weekend,
           if(day(sale_date) = 1, 1, 0) AS is_month_start,
           if(day(sale_date + 1) = 1, 1, 0) AS is_month_end,
           round(sin(2 * pi() * day_of_week / 7), 6) + 0 AS dow_sin,
           round(cos(2 * pi() * day_of_week / 7), 6) + 0 AS dow_cos,
           round(sin(2 * pi() * month(sale_date) / 12), 6) + 0 AS month_sin,
           round(cos(2 * pi() * month(sale_date) / 12), 6) + 0 AS month_cos
    FROM panel
)"""

# The ``cells`` CTE has one row per eligible store-day and feature.
_UNPIVOTED_FEATURES = f"""{_FEATURES},
inputs AS (
    SELECT split, {_MODEL_INPUTS}
    FROM features JOIN (SELECT store_id, sale_date, split FROM eligible) USING (store_id, sale_date)
),
cells AS (
    FROM (SELECT split, COLUMNS(* EXCLUDE split)::DOUBLE FROM inputs)
    UNPIVOT INCLUDE NULLS (x FOR feature IN ({_MODEL_INPUTS}))
)"""

FEATURE_TABLE_SQL = (
    f"WITH {_FEATURES} SELECT sale_date, sales_amount, {_MODEL_INPUTS} FROM features"
)

CATEGORY_CODES_SQL = (
    f"WITH {_FEATURES} SELECT store_id, sale_date, {_CODES} FROM features"
)

CALENDAR_FEATURES_SQL = (
    f"WITH {_FEATURES} SELECT store_id, sale_date, {_CALENDAR} FROM features"
)

COMPETITION_FEATURES_SQL = f"""
WITH {_FEATURES}
SELECT store_id, sale_date, competition_distance, distance_imputed, competition_open_months FROM features"""

PROMO2_FEATURES_SQL = (
    f"WITH {_FEATURES} SELECT store_id, sale_date, {_PROMO2} FROM features"
)

SALES_LAGS_SQL = (
    f"WITH {SPLIT_CTES} SELECT store_id, sale_date, sales_amount, {_LAGS} FROM history"
)

ROLLING_SALES_STATS_SQL = f"""
WITH {SPLIT_CTES}
SELECT store_id, sale_date, {_ROLLING},
       round(rolling_mean_7 / nullif(rolling_mean_28, 0) - 1, 9) AS rolling_trend
FROM history"""

HOLDOUT_SPLIT_SQL = f"""
WITH {SPLIT_CTES}
SELECT store_id, sale_date, split, sales_amount, ln(1 + sales_amount) AS log_sales FROM eligible"""

TRAINING_TAIL_SQL = f"""
WITH {SPLIT_CTES}
SELECT store_id, sale_date, (row_number() OVER (ORDER BY store_id DESC, sale_date DESC))::INT AS from_end,
       sales_amount
FROM eligible WHERE split = 'train' QUALIFY from_end <= 50000"""

FEATURE_SCALING_STATS_SQL = rf"""
WITH {_UNPIVOTED_FEATURES},
filled AS (
    SELECT feature, x, coalesce(median(x) OVER (PARTITION BY feature), 0) AS fill, coalesce(x, fill) AS z
    FROM cells WHERE split = 'train'
)
SELECT feature, list_position(regexp_split_to_array('{_MODEL_INPUTS}', ',\s*'), feature) AS feature_no,
       count(*) - count(x) AS null_count, max(fill) AS fill_value, avg(z) AS center,
       if(min(z) = max(z), 1, stddev_pop(z)) AS spread
FROM filled GROUP BY feature"""

FEATURE_DRIFT_SQL = f"""
WITH {_UNPIVOTED_FEATURES}
SELECT feature,
       avg(x) FILTER (split = 'train') AS train_mean,
       avg(x) FILTER (split = 'validation') AS recent_mean,
       if(count(DISTINCT x) FILTER (split = 'train') = 1, 0, stddev_pop(x) FILTER (split = 'train'))
           AS train_std,
       (recent_mean - train_mean) / nullif(train_std, 0) AS mean_shift,
       avg((x IS NULL)::INT) FILTER (split = 'train') AS train_null_rate,
       avg((x IS NULL)::INT) FILTER (split = 'validation') AS recent_null_rate,
       recent_null_rate - train_null_rate AS null_rate_change
FROM cells GROUP BY feature"""
