"""Tests for input validation, CSV reports, keyed tables and checkpoint directories."""

from datetime import date
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from tests.support import (
    make_arrow_table,
    assert_same_rows,
    day,
    make_report,
    run_sql,
    store,
    write_tables,
)
from tillcast.concurrency import run_concurrently
from tillcast.errors import InputError, MissingDataError
from tillcast.plans import data_quality, data_quality_sql
from tillcast.sources import files
from tillcast.sources.reports import publishing, read_published, write_report
from tillcast.sources.schemas import DAY_KEY
from tillcast.sources.tables import read_tables
from tillcast.sources.workspace import (
    checkpoint,
    materialize,
    releasing_intermediates,
    get_checkpoint_folder,
    create_small_dataframe,
)


def test_error_lists_all_missing_tables(spark, tmp_path):
    with pytest.raises(MissingDataError, match="store_days .* store_master"):
        read_tables(spark, str(tmp_path), "store_days", "store_master")


def test_error_lists_all_missing_columns(spark, tmp_path):
    for name, missing_columns in {
        "store_days": ["promo", "customers"],
        "store_master": ["assortment"],
    }.items():
        pq.write_table(
            make_arrow_table(name, []).drop(missing_columns),
            tmp_path / f"{name}.parquet",
        )
    with pytest.raises(
        InputError, match="store_days: customers, promo; store_master: assortment"
    ):
        data_quality.build_store_day_panel(spark, str(tmp_path))


def test_duplicate_store_fails_panel_build_before_writing(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        store_days=[make_report(1, day(0), 1.0)],
        store_master=[store(1), store(1)],
    )
    with pytest.raises(InputError, match="Stores repeat"):
        data_quality.build_store_day_panel(
            spark, data_dir, output_dir=f"{tmp_path}/out"
        )
    assert not (tmp_path / "out").exists()


def test_writes_sorted_panel_and_quarantines_superseded_reports(
    spark, odd_dir, tmp_path
):
    data_quality.build_store_day_panel(spark, odd_dir, output_dir=str(tmp_path))
    part_files = sorted((tmp_path / "store_day_panel").glob("*.parquet"))
    keys = [
        tuple(row.values())
        for path in part_files
        for row in pq.read_table(path, columns=DAY_KEY).to_pylist()
    ]
    assert keys == sorted(set(keys))
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantine/superseded_reports")
    assert_same_rows(
        quarantined_df, run_sql(odd_dir, data_quality_sql.SUPERSEDED_REPORTS_SQL)
    )


def test_intermediates_use_checkpoint_dir_and_are_deleted_on_context_exit(spark):
    outer_df = materialize(spark.range(2, numPartitions=1))
    with releasing_intermediates():
        (inner_df,) = run_concurrently(spark, partial(materialize, outer_df))
        (inner_path,) = inner_df.inputFiles()
        assert get_checkpoint_folder(spark).removeprefix("file:") in inner_path
        assert files.exists(spark, inner_path)
    assert not files.exists(spark, inner_path)
    assert outer_df.count() == 2


def test_checkpoints_are_deleted_on_context_exit(spark):
    def list_checkpoints():
        return files.glob_paths(spark, spark.sparkContext.getCheckpointDir(), "rdd-*")

    get_checkpoint_folder(spark)
    initial_checkpoints = list_checkpoints()
    with releasing_intermediates():
        assert checkpoint(spark.range(3)).count() == 3
        assert len(list_checkpoints()) == len(initial_checkpoints) + 1
    assert list_checkpoints() == initial_checkpoints


def test_checkpoint_dir_defaults_to_warehouse_in_local_mode(spark, tmp_path):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    conf = {"spark.sql.warehouse.dir": str(tmp_path)}
    checkpoint_dir = get_checkpoint_folder(
        SimpleNamespace(
            conf=conf, sparkContext=context, _jvm=spark._jvm, _jsc=spark._jsc
        )
    )
    assert checkpoint_dirs == [checkpoint_dir] and list(tmp_path.iterdir()) == [
        Path(checkpoint_dir)
    ]


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_report_round_trip_is_lossless(spark, tmp_path):
    texts = [
        None,
        "",
        " ",
        " a ",
        'a,"b"',
        '""',
        "x\ny",
        "x\r\ny",
        "x\r",
        "\\N",
        "a\\",
        "#c",
        "null",
        "é",
    ]
    amounts = [None, 0.1 + 0.2, 1e-300, 1.2345678901234567e22]
    rows = [
        {"text": text, "amount": amount, "sale_date": date(1999, 1, 2), "flag": True}
        for text in texts
        for amount in amounts
    ]
    df = create_small_dataframe(
        spark, rows, "text STRING, amount DOUBLE, sale_date DATE, flag BOOLEAN"
    )
    write_report(df.limit(1), str(tmp_path))
    assert write_report(df, str(tmp_path)).collect() == df.collect()


def test_read_published_requires_complete_publication(spark, tmp_path):
    def publish(build_second_report):
        with publishing(spark, str(tmp_path)) as publication:
            publication.add(
                {"first": lambda: spark.range(3), "second": build_second_report}
            )

    with pytest.raises(MissingDataError, match="Not found"):
        read_published(spark, str(tmp_path))
    publish(lambda: spark.range(5))
    with pytest.raises(ZeroDivisionError):
        publish(lambda: spark.range(1 // 0))
    with pytest.raises(MissingDataError, match="did not finish"):
        read_published(spark, str(tmp_path))
    publish(lambda: spark.range(0))
    published = read_published(spark, str(tmp_path))
    assert {name: df.count() for name, df in published.items()} == {
        "first": 3,
        "second": 0,
    }
