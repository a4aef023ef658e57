"""Tests for daily totals when a micro-batch contains both new dates and corrections to earlier dates."""

from tests.support import day, make_report, write_tables
from tillcast.operators.panel import current_days
from tillcast.streaming import sales


def test_only_dates_seen_in_earlier_batches_are_recomputed(
    spark, tmp_path, monkeypatch
):
    row_counts = []
    monkeypatch.setattr(
        sales,
        "current_days",
        lambda df: row_counts.append(df.count()) or current_days(df),
    )
    stale_report = make_report(2, day(0), 500.0)
    first_batch = [make_report(1, day(0), 1.0), make_report(2, day(0), 2.0)]
    second_batch = [
        stale_report,
        make_report(1, day(0), 10.0),
        make_report(1, day(1), 3.0),
        make_report(1, day(1), 4.0),
    ]
    for batch in (first_batch, second_batch):
        daily = sales.stream_daily_sales(
            spark,
            write_tables(tmp_path, store_days=batch),
            output_dir=f"{tmp_path}/out",
        )
    assert dict(daily.select("sale_date", "total_sales").collect()) == {
        day(0): 12.0,
        day(1): 4.0,
    }
    assert row_counts == [2, 0, 4, 4]
