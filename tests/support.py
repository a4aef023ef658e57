"""Test helpers for building small input tables and comparing results."""

from datetime import date, datetime, time, timedelta
from itertools import count
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tillcast.operators.learners import BoostedTrees, HistBoosting, RandomForest
from tillcast.sources.schemas import TABLE_SCHEMAS

START = date(2024, 1, 1)

# Small tree models that train in seconds.
SMALL_BOOSTING = BoostedTrees(
    trees=8, max_depth=7, learning_rate=0.5, min_leaf_rows=20, max_bins=128
)
SMALL_HIST_BOOSTING = HistBoosting(trees=10, learning_rate=0.6, max_bins=64)
SMALL_FOREST = RandomForest(trees=8, max_depth=9)

_report_ids = count(1)


def day(offset: int) -> date:
    """Return the date ``offset`` days after ``START`` (a Monday)."""
    return START + timedelta(days=offset)


def make_report(
    store_id: int, sale_date: date, sales_amount: float | None, **overrides
) -> dict:
    """Build a report with open-day defaults. IDs increase, so it supersedes earlier ones for the same store and date."""
    return {
        "report_id": next(_report_ids),
        "store_id": store_id,
        "day_of_week": sale_date.isoweekday(),
        "sale_date": sale_date,
        "sales_amount": sales_amount,
        "customers": 10,
        "is_open": 1,
        "promo": 0,
        "state_holiday": "0",
        "school_holiday": 0,
        "received_at": datetime.combine(sale_date, time(22)),
    } | overrides


def store(store_id: int, **overrides) -> dict:
    """Build a store master row with default attributes and optional overrides."""
    return {
        "store_id": store_id,
        "store_type": "a",
        "assortment": "a",
        "competition_distance": 1000.0,
        "competition_since_month": 1,
        "competition_since_year": 2020,
        "promo2": 0,
    } | overrides


def make_raw_file(file_id: int, csv_text: str | None) -> dict:
    """Build a row representing a raw CSV file."""
    return {
        "file_id": file_id,
        "file_name": "office.csv",
        "received_at": datetime(2024, 6, 1),
        "csv_text": csv_text,
    }


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named input table's schema. Omitted columns are null."""
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[table_name]))


def make_dataframe(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Build a DataFrame with the named input table's schema."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Append one Parquet file to each named input table in ``data_dir`` and return the directory path."""
    for name, rows in tables.items():
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(name, rows),
            table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
        )
    return str(data_dir)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query with the input tables in ``data_dir`` registered as views."""
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                conn.sql(
                    f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        return conn.sql(sql).to_arrow_table()


def index_rows_by_key(df: DataFrame, *key_cols: str) -> dict:
    """Collect rows into a dict by unique key. Composite keys are represented as tuples."""
    rows = df.collect()
    by_key = {
        (
            row[key_cols[0]]
            if len(key_cols) == 1
            else tuple(row[name] for name in key_cols)
        ): row
        for row in rows
    }
    assert len(by_key) == len(rows), f"{key_cols} repeats"
    return by_key


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and allowing for floating-point error."""
    tables = [
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    ]
    columns = [
        [
            (field.name, field.type, table[field.name].null_count)
            for field in table.schema
        ]
        for table in tables
    ]
    assert columns[0] == columns[1]
    sort_cols = sorted(
        tables[0].column_names,
        key=lambda name: pa.types.is_floating(tables[0][name].type),
    )
    frames = [
        table.sort_by([(name, "ascending") for name in sort_cols]).to_pandas()
        for table in tables
    ]
    pd.testing.assert_frame_equal(*frames, rtol=1e-9, atol=2e-9)
