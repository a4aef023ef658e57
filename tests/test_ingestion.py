"""Tests for CSV ingestion and upserts into stored tables. All malformed lines are synthetic test data."""

import os
from collections import Counter
from datetime import date

import pytest
from pyspark.errors import PySparkException

from tests import odd_chain
from tests.odd_chain import SALES_HEADER, STORE_HEADER
from tests.support import (
    assert_same_rows,
    make_raw_file,
    index_rows_by_key,
    run_sql,
    write_tables,
)
from tillcast.errors import InputError
from tillcast.operators.features import with_history_features
from tillcast.plans import data_quality, ingestion, ingestion_sql


def test_rejected_lines_report_first_validation_error(spark, odd_dir):
    rejected = index_rows_by_key(
        ingestion.rejected_sales_lines(spark, odd_dir), "file_id", "line_no"
    )
    assert Counter(row.reason for row in rejected.values()) == {
        "bad_shape": 5,
        "bad_store": 4,
        "bad_date": 6,
        "bad_number": 10,
    }
    assert rejected[1, 7].raw_line == SALES_HEADER


def test_fields_are_mapped_by_header_unquoted_and_trimmed(spark, odd_dir):
    rows = index_rows_by_key(
        ingestion.ingest_sales_files(spark, odd_dir), "file_id", "line_no"
    )
    assert rows[2, 2][2:] == (1, 5, date(2024, 3, 1), 9.5, 3, 1, 0, 'x"y', 0)
    assert rows[1, 27][2:] == (2, 1, date(2023, 9, 4), 77.5, None, 1, None, "A", None)


def test_long_fields_and_files_are_not_truncated(spark, tmp_path):
    text = 'a,""' * 100_000
    valid_line = f'1,1,3/4/2025,1,1,1,0,"{text}",0'
    unclosed_quote_line = f'1,1,3/4/2025,1,1,1,0,"{text},0'
    lines = [valid_line, unclosed_quote_line, *["2,1,3/4/2025,1,1,1,0,0,0"] * 9000]
    data_dir = write_tables(
        tmp_path, sales_files=[make_raw_file(1, "\n".join([SALES_HEADER, *lines]))]
    )
    rows = index_rows_by_key(ingestion.ingest_sales_files(spark, data_dir), "line_no")
    assert rows.keys() == {2, *range(4, 9004)}
    assert (rows[2].sale_date, rows[2].state_holiday) == (
        date(2025, 4, 3),
        'a,"' * 100_000,
    )


def test_folder_ingestion_is_idempotent(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "out")
    input_dir.mkdir()
    file_contents = {
        "z first.csv": f"\N{BOM}{SALES_HEADER}\r\n1,1,1/1/2024,10,1,1,0,ä,0\r\n1,1,soon,10,1,1,0,0,0\r\n",
        "a second.csv": f"{SALES_HEADER}\n1,1,1/1/2024,20,1,1,0,0,0\n",
        "short.csv": "Store,Date,Sales,Open,Promo,StateHoliday,SchoolHoliday\n",
        "notes.txt": "not a delivery",
    }
    for mtime_offset, (name, text) in enumerate(file_contents.items()):
        (input_dir / name).write_bytes(text.encode())
        os.utime(input_dir / name, (1_700_000_000 + mtime_offset,) * 2)

    first_run_rows = (
        ingestion.ingest_sales_folder(spark, str(input_dir), output_dir=output_dir)
        .orderBy("file_id")
        .collect()
    )
    assert [(row.sales_amount, row.state_holiday) for row in first_run_rows] == [
        (10, "ä"),
        (20, "0"),
    ]
    assert (
        ingestion.ingest_sales_folder(spark, str(input_dir), output_dir=output_dir)
        .orderBy("file_id")
        .collect()
        == first_run_rows
    )
    assert [
        row[1:3]
        for row in spark.read.parquet(f"{output_dir}/quarantine/sales_files").collect()
    ] == [("short.csv", "Customers,DayOfWeek")]
    assert [
        row.reason
        for row in spark.read.parquet(f"{output_dir}/quarantine/sales_lines").collect()
    ] == ["bad_date"]


def test_store_folder_ingestion_matches_table_ingestion(spark, odd_dir, tmp_path):
    for raw_file in odd_chain.make_input_tables()["store_files"]:
        (tmp_path / f"{raw_file['file_id']}.csv").write_bytes(
            (raw_file["csv_text"] or "").encode()
        )
    loaded_df = ingestion.ingest_store_folder(spark, str(tmp_path))
    assert_same_rows(
        loaded_df.drop("file_id"),
        run_sql(odd_dir, ingestion_sql.LOADED_STORES_SQL).drop("file_id"),
    )


@pytest.mark.parametrize(
    ("job", "message"),
    [
        (
            ingestion.check_required_columns,
            "sales: Customers, Date, .*; stores: Assortment, ",
        ),
        (ingestion.rejected_sales_lines, "cannot be loaded: 25 in all"),
        (ingestion.duplicate_store_records, "Stores repeat"),
        (data_quality.duplicate_store_days, "Store-days repeat"),
    ],
)
def test_strict_mode_raises_on_invalid_input(spark, odd_dir, job, message):
    with pytest.raises(InputError, match=message):
        job(spark, odd_dir, strict=True)


def test_sales_upsert_is_order_independent_and_idempotent(spark, odd_dir, tmp_path):
    tables = odd_chain.make_input_tables()
    newer_files = tables["sales_files"][2:]
    older_files = tables["sales_files"][:2]
    for batch_index, batch in enumerate([newer_files, older_files, older_files]):
        data_dir = write_tables(
            tmp_path / str(batch_index),
            store_days=tables["store_days"],
            sales_files=batch,
        )
        merged_df = ingestion.upsert_sales_history(
            spark, data_dir, output_dir=f"{tmp_path}/out"
        )
    assert_same_rows(
        merged_df, run_sql(odd_dir, ingestion_sql.MERGED_SALES_HISTORY_SQL)
    )


def test_store_master_upsert_is_idempotent(spark, odd_dir, tmp_path):
    ingestion.upsert_store_master(spark, odd_dir, output_dir=str(tmp_path))
    merged_df = ingestion.upsert_store_master(spark, odd_dir, output_dir=str(tmp_path))
    assert_same_rows(merged_df, run_sql(odd_dir, ingestion_sql.MERGED_STORE_MASTER_SQL))


def test_incremental_feature_update_matches_full_rebuild(spark, tmp_path):
    tables = odd_chain.make_input_tables()
    output_dir = f"{tmp_path}/out"
    correction_file = make_raw_file(
        20, f"{SALES_HEADER}\n7,3,28/02/2024,1234.1,7,1,0,0,0"
    )
    data_dir = write_tables(tmp_path, store_days=tables["store_days"])
    for new_files in (tables["sales_files"], [], [correction_file]):
        write_tables(tmp_path, sales_files=new_files)
        ingestion.incremental_feature_update(spark, data_dir, output_dir=output_dir)
        stored_df = spark.read.parquet(f"{output_dir}/history_features").drop(
            "week", "is_affected"
        )
        rebuilt_df = with_history_features(
            spark.read.parquet(f"{output_dir}/sales_history")
        )
        assert_same_rows(stored_df, rebuilt_df.select(stored_df.columns))


def write_csv_exports(
    tmp_path,
    sales_csv,
    stores_csv=f'{STORE_HEADER}\n1,a,c,NA,9.0,2008,1,x,2010,"Jan,Apr,Jul,Oct"',
):
    (tmp_path / "sales.csv").write_text(sales_csv)
    (tmp_path / "stores.csv").write_text(stores_csv)
    return str(tmp_path / "sales.csv"), str(tmp_path / "stores.csv")


def test_export_columns_are_mapped_by_header_and_dates_parsed_day_first(
    spark, tmp_path
):
    header = "Note,Date,Sales,Store,DayOfWeek,Customers,Open,Promo,StateHoliday,SchoolHoliday"
    sales_csv = f"{header}\nx,03/04/2015,0.55e1,1,5,2,1,0,,1"
    row = data_quality.panel_from_exports(
        spark, *write_csv_exports(tmp_path, sales_csv)
    ).first()
    assert row[:9] == (1, 5, date(2015, 4, 3), 5.5, 2, 1, 0, None, 1)
    assert row[9:] == (
        "a",
        "c",
        None,
        9,
        2008,
        1,
        None,
        2010,
        "Jan,Apr,Jul,Oct",
        True,
        "x",
    )


def test_error_lists_missing_columns_of_both_exports(spark, tmp_path):
    paths = write_csv_exports(
        tmp_path,
        SALES_HEADER.replace("Promo,", ""),
        STORE_HEADER.replace("StoreType,Assortment,", ""),
    )
    with pytest.raises(InputError, match="sales: Promo; stores: Assortment, StoreType"):
        data_quality.panel_from_exports(spark, *paths)


@pytest.mark.parametrize("junk", ["12d", "7f", "0x1p3"])
@pytest.mark.parametrize("column", ["Sales", "CompetitionDistance"])
def test_java_specific_numeric_literal_raises(spark, tmp_path, column, junk):
    amounts = {"Sales": "5", "CompetitionDistance": "5", column: junk}
    sales_csv = f"{SALES_HEADER}\n1,5,3/4/2015,{amounts['Sales']},2,1,0,0,1"
    stores_csv = f"{STORE_HEADER}\n1,a,c,{amounts['CompetitionDistance']},,,0,,,"
    with pytest.raises(PySparkException, match=f"Cannot read {column} from '{junk}'"):
        data_quality.panel_from_exports(
            spark, *write_csv_exports(tmp_path, sales_csv, stores_csv)
        )


def test_panel_preserves_extra_columns_of_both_exports(spark, tmp_path):
    sales_csv = f"{SALES_HEADER},Note\n1,5,3/4/2015,5,2,1,0,0,1,x"
    stores_csv = f"{STORE_HEADER},Note,m.2\n1,a,c,,,,0,,,,y,z"
    panel_df = data_quality.panel_from_exports(
        spark, *write_csv_exports(tmp_path, sales_csv, stores_csv)
    )
    assert list(panel_df.first().asDict().items())[-3:] == [
        ("Note", "x"),
        ("Note_store", "y"),
        ("m.2", "z"),
    ]


def test_invalid_date_in_export_raises(spark, tmp_path):
    with pytest.raises(PySparkException, match="Cannot read Date from '31/02/2015'"):
        data_quality.panel_from_exports(
            spark,
            *write_csv_exports(tmp_path, f"{SALES_HEADER}\n1,5,31/02/2015,5,2,1,0,0,1"),
        )


def test_duplicate_store_day_in_export_raises(spark, tmp_path):
    sales_csv = f"{SALES_HEADER}\n1,5,3/4/2015,5,2,1,0,0,1\n1,5,2015-04-03,6,2,1,0,0,1"
    with pytest.raises(InputError, match="Store-days repeat"):
        data_quality.panel_from_exports(spark, *write_csv_exports(tmp_path, sales_csv))
