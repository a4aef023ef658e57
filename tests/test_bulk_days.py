"""Test that aggregating reports in columnar batches matches row-based aggregation."""

from tests.support import assert_same_rows
from tillcast.operators import bulk_days, panel
from tillcast.sources.tables import read_table


def test_bulk_aggregation_matches_row_based_result_without_row_shuffle(
    spark, odd_dir, monkeypatch, capsys
):
    reports = read_table(spark, odd_dir, "store_days")
    reports = reports.union(reports.filter("store_id % 2 = 0"))
    expected = panel.materialize_days(reports)
    monkeypatch.setattr(bulk_days, "PLAIN_REPORT_LIMIT", 0)
    monkeypatch.setattr(bulk_days, "RUN_ROWS", 500)
    monkeypatch.setattr(panel, "materialize", lambda df: df)
    actual = panel.materialize_days(reports)
    actual.explain()
    assert "hashpartitioning(store_id" not in capsys.readouterr().out
    assert actual.dtypes == expected.dtypes
    assert_same_rows(actual, expected)
