"""DuckDB SQL equivalents of the queries in :mod:`tillcast.plans.ingestion`."""

from tillcast.plans.shared_sql import DAYS_CTES, STORES_CTE, build_history_cte

_SALES_HEADERS = (
    "Store DayOfWeek Date Sales Customers Open Promo StateHoliday SchoolHoliday".split()
)
_STORE_HEADERS = """Store StoreType Assortment CompetitionDistance CompetitionOpenSinceMonth
    CompetitionOpenSinceYear Promo2 Promo2SinceWeek Promo2SinceYear PromoInterval""".split()

_SALES_VALUES = "day_of_week sales_amount customers is_open promo state_holiday school_holiday".split()
_STORE_ATTRIBUTE_COLUMNS = """store_type assortment competition_distance competition_since_month competition_since_year
    promo2 promo2_since_week promo2_since_year promo_interval""".split()

_CSV_FIELD_PATTERN = '(?:"(?:[^"]|"")*"|[^",]*)'


def _split_csv_line(line_expr: str) -> str:
    return f"""CASE WHEN regexp_full_match({line_expr}, '{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*') THEN [
        trim(CASE WHEN cell LIKE '"%' THEN replace(cell[2:-2], '""', '"') ELSE cell END, ' ')
        FOR cell IN regexp_extract_all(',' || {line_expr}, ',({_CSV_FIELD_PATTERN})', 1)] END"""


def _build_csv_ctes(kind: str, headers: list[str]) -> str:
    """Build the CTEs ``<kind>_headers`` (one row per file) and ``<kind>_text`` (one row per data line)."""
    select_list = ", ".join(
        f"""cells[list_position(names, '{name}')] AS "{name}" """ for name in headers
    )
    return rf"""
{kind}_split AS (SELECT file_id, regexp_split_to_array(csv_text, '\r?\n') AS lines FROM {kind}_files),
{kind}_headers AS (
    SELECT *, coalesce({_split_csv_line(r"regexp_replace(lines[1], '^\x{FEFF}', '')")}, []) AS names,
           list_sort([name FOR name IN {headers} IF NOT list_contains(names, name)]) AS missing
    FROM {kind}_split
),
{kind}_lines AS (
    SELECT file_id, names, unnest(lines) AS line, generate_subscripts(lines, 1)::INT AS line_no
    FROM {kind}_headers WHERE len(missing) = 0
),
{kind}_cells AS (
    SELECT *, [CASE WHEN c NOT IN ('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null') THEN c END
               FOR c IN {_split_csv_line("line")}] AS cells
    FROM {kind}_lines WHERE line_no > 1 AND line <> ''
),
{kind}_text AS (
    SELECT file_id, line_no, line, len(cells) IS DISTINCT FROM len(names) AS bad_shape, {select_list}
    FROM {kind}_cells
)"""


def _parse_double(header: str) -> str:
    return rf"""try_cast(regexp_extract(t."{header}", '^-?\d{{1,18}}(\.\d+)?$') AS DOUBLE)"""


def _parse_integer(header: str, sql_type: str = "INT") -> str:
    return rf"""try_cast(regexp_extract(t."{header}", '^(-?\d{{1,18}})(\.0+)?$', 1) AS {sql_type})"""


def _is_unparseable(header: str, parsed_expr: str) -> str:
    return f'(t."{header}" IS NOT NULL AND {parsed_expr} IS NULL)'


_PARSED_DATE_EXPR = r"""CASE
    WHEN regexp_full_match("Date", '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime("Date", '%d/%m/%Y')
    WHEN regexp_full_match("Date", '\d{1,2}-\d{1,2}-\d{4}') THEN try_strptime("Date", '%d-%m-%Y')
    WHEN regexp_full_match("Date", '\d{1,2}\.\d{1,2}\.\d{4}') THEN try_strptime("Date", '%d.%m.%Y')
    WHEN regexp_full_match("Date", '\d{4}-\d{2}-\d{2}') THEN try_strptime("Date", '%Y-%m-%d') END::DATE"""

# ``sales_parsed`` holds every data line of the accepted sales files, typed, with a ``reason`` if rejected.
SALES_PARSING_CTES = f"""{_build_csv_ctes("sales", _SALES_HEADERS)},
sales_parsed AS (
    SELECT file_id, line_no,
           {_parse_integer("Store", "BIGINT")} AS store_id,
           {_parse_integer("DayOfWeek")} AS day_of_week,
           {_PARSED_DATE_EXPR} AS sale_date,
           {_parse_double("Sales")} AS sales_amount,
           {_parse_integer("Customers", "BIGINT")} AS customers,
           {_parse_integer("Open")} AS is_open,
           {_parse_integer("Promo")} AS promo,
           "StateHoliday" AS state_holiday,
           {_parse_integer("SchoolHoliday")} AS school_holiday,
           CASE WHEN bad_shape THEN 'bad_shape'
                WHEN store_id IS NULL THEN 'bad_store'
                WHEN sale_date IS NULL OR year(sale_date) < 1900 THEN 'bad_date'
                WHEN {_is_unparseable("Sales", "sales_amount")}
                  OR {_is_unparseable("DayOfWeek", "day_of_week")}
                  OR {_is_unparseable("Customers", _parse_integer("Customers", "BIGINT"))}
                  OR {_is_unparseable("Open", "is_open")}
                  OR {_is_unparseable("Promo", _parse_integer("Promo"))}
                  OR {_is_unparseable("SchoolHoliday", "school_holiday")} THEN 'bad_number' END AS reason,
           line AS raw_line
    FROM sales_text t
),
sales_rows AS (SELECT * EXCLUDE (reason, raw_line) FROM sales_parsed WHERE reason IS NULL)"""

_STORE_PARSING_CTES = f"""{_build_csv_ctes("store", _STORE_HEADERS)},
store_parsed AS (
    SELECT file_id, line_no,
           {_parse_integer("Store", "BIGINT")} AS store_id,
           "StoreType" AS store_type,
           "Assortment" AS assortment,
           {_parse_double("CompetitionDistance")} AS competition_distance,
           {_parse_integer("CompetitionOpenSinceMonth")} AS competition_since_month,
           {_parse_integer("CompetitionOpenSinceYear")} AS competition_since_year,
           {_parse_integer("Promo2")} AS promo2,
           {_parse_integer("Promo2SinceWeek")} AS promo2_since_week,
           {_parse_integer("Promo2SinceYear")} AS promo2_since_year,
           "PromoInterval" AS promo_interval,
           CASE WHEN bad_shape THEN 'bad_shape'
                WHEN store_id IS NULL THEN 'bad_store'
                WHEN {_is_unparseable("CompetitionDistance", "competition_distance")}
                  OR {_is_unparseable("CompetitionOpenSinceMonth", "competition_since_month")}
                  OR {_is_unparseable("CompetitionOpenSinceYear", "competition_since_year")}
                  OR {_is_unparseable("Promo2", _parse_integer("Promo2"))} THEN 'bad_number' END AS reason,
           line AS raw_line
    FROM store_text t
),
store_rows AS (SELECT * EXCLUDE (reason, raw_line) FROM store_parsed WHERE reason IS NULL)"""

_MERGED_HISTORY_CTES = f"""{DAYS_CTES}, {SALES_PARSING_CTES},
changes AS (
    SELECT * EXCLUDE (file_id, line_no) FROM sales_rows
    QUALIFY row_number() OVER (PARTITION BY store_id, sale_date ORDER BY file_id DESC, line_no DESC) = 1
),
merged AS (
    SELECT c.*,
           CASE WHEN d.store_id IS NULL THEN 'inserted'
                WHEN {" OR ".join(f"c.{name} IS DISTINCT FROM d.{name}" for name in _SALES_VALUES)}
                THEN 'updated' ELSE 'unchanged' END AS outcome
    FROM changes c LEFT JOIN days d ON d.store_id = c.store_id AND d.sale_date = c.sale_date
    UNION ALL BY NAME
    SELECT * EXCLUDE (report_id, received_at), 'unchanged' AS outcome
    FROM days ANTI JOIN changes USING (store_id, sale_date)
)"""

HEADER_CHECKS_SQL = f"""
WITH {_build_csv_ctes("sales", _SALES_HEADERS)}, {_build_csv_ctes("store", _STORE_HEADERS)}
SELECT kind, file_id, coalesce(array_to_string(missing, ','), '') AS missing_columns,
       len(missing) = 0 AS accepted
FROM (SELECT 'sales' AS kind, * FROM sales_headers UNION ALL SELECT 'stores', * FROM store_headers)"""

LOADED_SALES_SQL = f"WITH {SALES_PARSING_CTES} SELECT * FROM sales_rows"

REJECTED_SALES_LINES_SQL = f"""
WITH {SALES_PARSING_CTES}
SELECT file_id, line_no, reason, raw_line FROM sales_parsed WHERE reason IS NOT NULL"""

LOADED_STORES_SQL = f"WITH {_STORE_PARSING_CTES} SELECT * FROM store_rows"

REJECTED_STORE_LINES_SQL = f"""
WITH {_STORE_PARSING_CTES}
SELECT file_id, line_no, reason, raw_line FROM store_parsed WHERE reason IS NOT NULL"""

DUPLICATE_STORE_RECORDS_SQL = f"""
WITH {_STORE_PARSING_CTES}
SELECT file_id, store_id, count(*) AS line_count, min(line_no) AS first_line_no,
       max(line_no) AS last_line_no, count(DISTINCT row({", ".join(_STORE_ATTRIBUTE_COLUMNS)})) > 1 AS conflicting
FROM store_rows GROUP BY file_id, store_id HAVING count(*) > 1"""

MERGED_SALES_HISTORY_SQL = f"WITH {_MERGED_HISTORY_CTES} SELECT * FROM merged"

_CHANGED_COLUMN_EXPRS = ", ".join(
    f"if(c.{name} IS DISTINCT FROM s.{name}, '{name}', NULL)"
    for name in _STORE_ATTRIBUTE_COLUMNS
)

MERGED_STORE_MASTER_SQL = f"""
WITH {STORES_CTE}, {_STORE_PARSING_CTES},
changes AS (
    SELECT * EXCLUDE (file_id, line_no) FROM store_rows
    QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY file_id DESC, line_no DESC) = 1
),
compared AS (
    SELECT c.*, s.store_id IS NULL AS is_new, concat_ws(',', {_CHANGED_COLUMN_EXPRS}) AS differing
    FROM changes c LEFT JOIN stores s ON s.store_id = c.store_id
)
SELECT * EXCLUDE (is_new, differing),
       CASE WHEN is_new THEN 'inserted' WHEN differing <> '' THEN 'updated' ELSE 'unchanged' END AS outcome,
       if(is_new, '', differing) AS changed_columns
FROM compared
UNION ALL
SELECT *, 'unchanged', '' FROM stores ANTI JOIN changes USING (store_id)"""

AFFECTED_FEATURES_SQL = f"""
WITH {_MERGED_HISTORY_CTES}, {build_history_cte("merged")}
SELECT store_id, sale_date, sales_amount, sales_lag_1, sales_lag_7, sales_lag_14, sales_lag_28,
       sales_lag_56, rolling_mean_7, rolling_mean_28, rolling_std_28
FROM history
QUALIFY bool_or(outcome <> 'unchanged') OVER (PARTITION BY store_id ORDER BY sale_date ROWS 56 PRECEDING)"""

_STORE_ATTRIBUTE_SELECT_LIST = ", ".join(_STORE_ATTRIBUTE_COLUMNS)
_CHANGED_FROM_PREVIOUS_EXPRS = ", ".join(
    f"if({name} IS DISTINCT FROM lag({name}) OVER in_order, '{name}', NULL)"
    for name in _STORE_ATTRIBUTE_COLUMNS
)

STORE_VERSIONS_SQL = f"""
WITH {STORES_CTE}, {_STORE_PARSING_CTES},
events AS (
    SELECT store_id, DATE '0001-01-01' AS since, NULL AS file_id, NULL AS line_no, {_STORE_ATTRIBUTE_SELECT_LIST} FROM stores
    UNION ALL
    SELECT store_id, received_at::DATE + 1, file_id, line_no, {_STORE_ATTRIBUTE_SELECT_LIST}
    FROM store_rows JOIN store_files USING (file_id)
),
states AS (
    SELECT e.store_id, d.since, {_STORE_ATTRIBUTE_SELECT_LIST}
    FROM (SELECT DISTINCT store_id, since FROM events) d JOIN events e ON e.store_id = d.store_id AND e.since <= d.since
    QUALIFY row_number() OVER (PARTITION BY e.store_id, d.since ORDER BY file_id DESC NULLS LAST, line_no DESC) = 1
),
compared AS (
    SELECT *, row_number() OVER in_order = 1 AS is_first, concat_ws(',', {_CHANGED_FROM_PREVIOUS_EXPRS}) AS differing
    FROM states WINDOW in_order AS (PARTITION BY store_id ORDER BY since)
)
SELECT store_id, (row_number() OVER in_order)::INT AS version_no, nullif(since, DATE '0001-01-01') AS valid_from,
       lead(since) OVER in_order - 1 AS valid_to, {_STORE_ATTRIBUTE_SELECT_LIST}, if(is_first, '', differing) AS changed_columns
FROM compared WHERE is_first OR differing <> '' WINDOW in_order AS (PARTITION BY store_id ORDER BY since)"""
