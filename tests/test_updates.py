"""Tests for incremental runs into an existing output directory. The malformed lines are synthetic."""

from datetime import datetime, time
from pathlib import Path

import pytest

from tests.odd_chain import SALES_HEADER, STORE_HEADER
from tests.support import (
    assert_same_rows,
    day,
    make_raw_file,
    index_rows_by_key,
    make_report,
    run_sql,
    store,
    write_tables,
)
from tillcast.operators.features import with_history_features
from tillcast.plans import ingestion, ingestion_sql


def make_sales_file(file_id, *records):
    lines = [
        f"{store_id},{day(n).isoweekday()},{day(n)},{amount},10,1,0,0,0"
        for store_id, n, amount in records
    ]
    return make_raw_file(
        file_id, "\n".join([SALES_HEADER, *lines, f"bad line of file {file_id}"])
    )


def make_store_file(file_id, arrival_day, *stores):
    lines = [
        f"{store_id},a,{assortment},1000,1,2020,0,,," for store_id, assortment in stores
    ]
    metadata = {"received_at": datetime.combine(day(arrival_day), time(23, 59))}
    return (
        make_raw_file(
            file_id, "\n".join([STORE_HEADER, *lines, f"bad line of file {file_id}"])
        )
        | metadata
    )


def get_parquet_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns for path in Path(directory).rglob("*.parquet")
    }


def get_quarantined_file_ids(spark, output_dir, table):
    return sorted(
        row.file_id
        for row in spark.read.parquet(f"{output_dir}/quarantine/{table}").collect()
    )


@pytest.fixture(scope="module")
def second_run(spark, tmp_path_factory):
    """Run the update twice, adding reports and files in between. Store 2 has a long gap before its latest days."""
    base_dir = tmp_path_factory.mktemp("sales")
    output_dir = f"{base_dir}/out"
    stale_report = make_report(1, day(199), -1.0)
    reports = [make_report(1, day(n), 10.0 + n) for n in range(200)]
    reports += [
        make_report(2, day(n), 20.0 + n) for n in [*range(60), *range(190, 200)]
    ]
    files = [
        make_sales_file(1, (1, 195, 5), (1, 200, 6)),
        make_raw_file(2, "Store,Date"),
    ]
    data_dir = write_tables(base_dir, store_days=reports, sales_files=files)
    ingestion.incremental_feature_update(spark, data_dir, output_dir=output_dir)
    mtimes_before = get_parquet_mtimes(output_dir)

    new_reports = [
        stale_report,
        make_report(1, day(197), 99.0),
        make_report(1, day(195), 5.0),
        make_report(1, day(200), 7.0),
    ]
    write_tables(
        base_dir,
        store_days=[*new_reports, make_report(2, day(200), 77.0)],
        sales_files=[make_sales_file(3, (2, 201, 8))],
    )
    return (
        data_dir,
        output_dir,
        mtimes_before,
        ingestion.incremental_feature_update(spark, data_dir, output_dir=output_dir),
    )


def test_incremental_sales_history_matches_full_rebuild(spark, second_run):
    data_dir, output_dir, _, _ = second_run
    merged_df = ingestion.upsert_sales_history(spark, data_dir, output_dir=output_dir)
    assert_same_rows(
        merged_df, run_sql(data_dir, ingestion_sql.MERGED_SALES_HISTORY_SQL)
    )
    rows_by_date = index_rows_by_key(merged_df.filter("store_id = 1"), "sale_date")
    outcomes = [
        (rows_by_date[day(n)].sales_amount, rows_by_date[day(n)].outcome)
        for n in (195, 197, 199, 200)
    ]
    assert outcomes == [
        (5, "unchanged"),
        (99, "unchanged"),
        (209, "unchanged"),
        (6, "updated"),
    ]


def test_incremental_features_match_full_rebuild(spark, second_run):
    data_dir, output_dir, _, affected_df = second_run
    assert_same_rows(
        affected_df, run_sql(data_dir, ingestion_sql.AFFECTED_FEATURES_SQL)
    )
    assert affected_df.filter("store_id = 2").select(
        "sales_lag_1", "sales_lag_56"
    ).collect() == [(77, 35)]
    stored_df = spark.read.parquet(f"{output_dir}/history_features").drop(
        "week", "is_affected"
    )
    merged_df = spark.createDataFrame(
        run_sql(data_dir, ingestion_sql.MERGED_SALES_HISTORY_SQL)
    )
    assert_same_rows(
        stored_df, with_history_features(merged_df).select(stored_df.columns)
    )


def test_quarantine_retains_earlier_batches(spark, second_run):
    output_dir = second_run[1]
    assert (
        get_quarantined_file_ids(spark, output_dir, "sales_lines"),
        get_quarantined_file_ids(spark, output_dir, "sales_files"),
    ) == ([1, 3], [2])


def test_rewrites_only_affected_partitions_and_rerun_is_noop(spark, second_run):
    data_dir, output_dir, mtimes_before, _ = second_run
    mtimes_after = get_parquet_mtimes(output_dir)
    assert {
        path.parent.name for path in mtimes_before.keys() - mtimes_after.keys()
    } == {"week=202428", "week=202429"}
    ingestion.incremental_feature_update(spark, data_dir, output_dir=output_dir)
    assert get_parquet_mtimes(output_dir) == mtimes_after


def test_store_master_upsert_applies_base_table_and_file_changes(spark, tmp_path):
    first_file = make_store_file(1, 0, (1, "b"), (3, "b"))
    second_file = make_store_file(2, 1, (4, "c"))
    output_dir = f"{tmp_path}/out"
    first_dir = write_tables(
        tmp_path / "a", store_master=[store(1), store(2)], store_files=[first_file]
    )
    ingestion.upsert_store_master(spark, first_dir, output_dir=output_dir)
    stores = [store(1, assortment="b"), store(2, assortment=None), store(3)]
    second_dir = write_tables(
        tmp_path / "b", store_master=stores, store_files=[second_file]
    )
    merged_df = ingestion.upsert_store_master(
        spark, second_dir, output_dir=output_dir
    ).orderBy("store_id")
    assert merged_df.select("assortment", "outcome", "changed_columns").collect() == [
        ("b", "unchanged", ""),
        (None, "unchanged", ""),
        ("b", "updated", "assortment"),
        ("c", "inserted", ""),
    ]
    assert get_quarantined_file_ids(spark, output_dir, "store_lines") == [1, 2]


# File 3 repeats the current values, file 2 arrives late and is ignored, and file 4 reverts to the original values.
STORE_FILES = [
    make_store_file(1, 1, (1, "b")),
    make_store_file(3, 2, (1, "b"), (2, "c")),
    make_store_file(2, 3, (1, "c")),
    make_store_file(4, 4, (1, "c"), (1, "a")),
]


def test_store_versions_are_independent_of_batch_order(spark, tmp_path):
    for name, batch in {"late": STORE_FILES[2:], "early": STORE_FILES[:3]}.items():
        data_dir = write_tables(
            tmp_path / name, store_master=[store(1)], store_files=batch
        )
        versions_df = ingestion.store_master_history(
            spark, data_dir, output_dir=f"{tmp_path}/out"
        )
    assert sorted(
        (*row[:4], row.assortment, row.changed_columns) for row in versions_df.collect()
    ) == [
        (1, 1, None, day(1), "a", ""),
        (1, 2, day(2), day(4), "b", "assortment"),
        (1, 3, day(5), None, "a", "assortment"),
        (2, 1, day(3), None, "c", ""),
    ]


def test_store_features_use_attributes_known_as_of_sale_date(spark, tmp_path):
    reports = [
        make_report(store_id, day(n), 1.0) for store_id in (1, 2) for n in range(5)
    ]
    data_dir = write_tables(
        tmp_path,
        store_days=reports,
        store_master=[store(1, competition_distance=300.0)],
        store_files=STORE_FILES,
        sales_files=[make_sales_file(1, (1, 4, 2), (1, 5, 2))],
    )
    rows = (
        ingestion.point_in_time_store_features(spark, data_dir)
        .orderBy("store_id", "sale_date")
        .collect()
    )
    assert [row.version_no for row in rows] == [
        1,
        1,
        2,
        2,
        2,
        3,
        None,
        None,
        None,
        1,
        1,
    ]
    assert rows[2] == (1, day(2), 2, 0, 1, 0, 1000, 48, 0, 0, 0)
    assert rows[8] == (2, day(2), None, -1, -1, 0, 300, 0, None, 0, 0)
