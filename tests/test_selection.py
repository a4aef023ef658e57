"""Tests that pre-filtering candidate rows does not change which rows are selected."""

import hashlib

import pytest

from tests.support import day, make_dataframe, make_report
from tillcast.operators.selection import last_rows, sample_trading_days

# Trading days are sparse and the highest store IDs have none, so the initial pre-filter returns too few rows.
REPORTS = [
    make_report(store_id, day(n), float(store_id < 30 and n % 5 == 0))
    for store_id in range(-5, 40)
    for n in range(40)
]
TRADING_DAY_KEYS = [
    (row["store_id"], row["sale_date"]) for row in REPORTS if row["sales_amount"]
]


@pytest.mark.parametrize("size", [3, 60, 5000])
def test_sample_selects_keys_with_lowest_hashes(spark, size):
    sorted_keys = sorted(
        TRADING_DAY_KEYS,
        key=lambda key: hashlib.md5(f"7|{key[0]}|{key[1]}".encode()).hexdigest(),
    )
    sample_df = sample_trading_days(
        make_dataframe(spark, "store_days", REPORTS + REPORTS[:500]), size, seed=7
    )
    assert sorted(
        (row.store_id, row.sale_date) for row in sample_df.collect()
    ) == sorted(sorted_keys[:size])


@pytest.mark.parametrize("count", [3, 13, 5000])
def test_last_rows_ranks_by_store_and_date_descending(spark, count):
    reports_df = make_dataframe(spark, "store_days", REPORTS)
    tail_rows = last_rows(
        reports_df.filter("sales_amount > 0"), reports_df, count
    ).collect()
    expected = dict(enumerate(sorted(TRADING_DAY_KEYS, reverse=True)[:count], start=1))
    assert {
        row.from_end: (row.store_id, row.sale_date) for row in tail_rows
    } == expected
