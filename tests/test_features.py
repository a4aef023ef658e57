"""Tests for feature values against hand-computed cases, and for data leakage."""

import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    day,
    make_dataframe,
    index_rows_by_key,
    make_report,
    store,
    write_tables,
)
from tillcast.functions import history
from tillcast.operators import features, holdout
from tillcast.operators.features import FEATURES, HISTORY_FEATURES, NULLABLE_FEATURES
from tillcast.plans import feature_tables
from tillcast.sources import files


def build_feature_rows(spark, reports, stores=(), **options):
    """Return feature rows keyed by store and date. Customer counts are dropped so they cannot leak into features."""
    days_df = make_dataframe(spark, "store_days", reports).drop("customers")
    stores_df = make_dataframe(spark, "store_master", list(stores))
    return index_rows_by_key(
        features.with_features(days_df, stores_df, 500.0, **options),
        "store_id",
        "sale_date",
    )


def make_increasing_sales(store_id=1, days=60):
    return [make_report(store_id, day(n), float(n)) for n in range(days)]


def test_history_features_for_increasing_sales(spark):
    rows = build_feature_rows(spark, make_increasing_sales())
    feature_names = (
        "sales_lag_1",
        "sales_lag_7",
        "sales_lag_56",
        "rolling_mean_7",
        "rolling_mean_28",
        "rolling_std_28",
    )
    expected = {
        0: (None, None, None, None, None, None),
        2: (1, None, None, None, None, None),
        3: (2, None, None, 1, None, None),
        7: (6, 0, None, 3, 3, 2.160247),
        56: (55, 49, 0, 52, 41.5, 8.225975),
        59: (58, 52, 3, 55, 44.5, 8.225975),
    }
    for day_offset, values in expected.items():
        assert [
            rows[1, day(day_offset)][name] for name in feature_names
        ] == pytest.approx(values)


def test_lags_count_rows_not_days(spark):
    rows = build_feature_rows(
        spark, [row for row in make_increasing_sales() if row["sale_date"] != day(9)]
    )
    assert rows[1, day(10)].sales_lag_1 == 8


def test_sales_only_affect_later_features_of_same_store(spark):
    reports = make_increasing_sales(1, 100) + make_increasing_sales(2, 100)
    modified_reports = [
        row | {"sales_amount": 9999.0} if row is reports[30] else row for row in reports
    ]
    before = build_feature_rows(spark, reports)
    after = build_feature_rows(spark, modified_reports)
    affected_keys = {
        key
        for key in before
        if any(before[key][name] != after[key][name] for name in FEATURES)
    }
    assert affected_keys == {(1, day(n)) for n in [*range(31, 59), 86]}


def test_series_features_match_window_features_of_next_row(spark):
    rng = random.Random(1)
    amounts = [None, None, 0.0, -5.0, 0.1, 1e6, 1234.56]
    lengths = (1, 2, 3, 4, 6, 7, 8, 12, 27, 28, 29, 55, 56, 57, 90)
    past_reports = [
        make_report(length, day(n), rng.choice(amounts))
        for length in lengths
        for n in range(length)
    ]
    next_reports = [make_report(length, day(200), 1.0) for length in lengths]

    window_features_df = features.with_history_features(
        make_dataframe(spark, "store_days", past_reports + next_reports)
    )
    series_df = features.store_series(make_dataframe(spark, "store_days", past_reports))
    assert_same_rows(
        series_df.withColumns(history.series_features(F.col("series"))).select(
            "store_id", *HISTORY_FEATURES
        ),
        window_features_df.filter(F.col("sale_date") == day(200)).select(
            "store_id", *HISTORY_FEATURES
        ),
    )


def test_rolling_std_is_exactly_zero_for_constant_sales(spark):
    assert (
        build_feature_rows(spark, [make_report(1, day(n), 0.1) for n in range(30)])[
            1, day(29)
        ].rolling_std_28
        == 0
    )


def test_date_features_use_calendar_year_and_iso_week(spark):
    row = build_feature_rows(
        spark, [make_report(1, date(2024, 12, 30), 1.0, day_of_week=None)]
    )[1, date(2024, 12, 30)]
    assert (
        row.cal_year,
        row.week_of_year,
        row.is_weekend,
        row.dow_sin,
        row.month_cos,
    ) == (2024, 1, 0, None, 1)


def test_store_without_metadata_is_retained_with_defaults(spark):
    row = build_feature_rows(
        spark, [make_report(1, date(2024, 7, 1), 1.0, state_holiday=None)]
    )[1, date(2024, 7, 1)]
    assert (
        row.store_type_code,
        row.assortment_code,
        row.promo_interval_code,
        row.state_holiday_code,
    ) == (-1, -1, 0, 0)
    assert (
        row.competition_distance,
        row.competition_open_months,
        row.promo2_active,
    ) == (500, 6, 0)


def test_promo2_start_week_is_counted_from_january_first(spark):
    dates = [date(2015, 4, 1), date(2015, 4, 2), date(2015, 9, 9), date(2015, 12, 9)]
    reports = [make_report(1, sale_date, 1.0) for sale_date in dates]
    stores = [
        store(
            1,
            promo2=1,
            promo2_since_week=14,
            promo2_since_year=2015,
            promo_interval="Mar,Jun,Sept,Dec",
        )
    ]
    strict = build_feature_rows(spark, reports, stores)
    lenient = build_feature_rows(spark, reports, stores, match_sept=True)
    assert [strict[1, sale_date].promo2_active for sale_date in dates] == [0, 1, 1, 1]
    assert [strict[1, sale_date].promo2_in_interval for sale_date in dates] == [
        0,
        0,
        0,
        1,
    ]
    assert [lenient[1, sale_date].promo2_in_interval for sale_date in dates] == [
        0,
        0,
        1,
        1,
    ]


def test_distance_fill_is_weighted_by_distinct_store_days_and_saved(spark, tmp_path):
    reports = (
        make_increasing_sales(1, 3)
        + make_increasing_sales(2, 1) * 9
        + make_increasing_sales(3, 1)
    )
    stores = [
        store(n, competition_distance=distance)
        for n, distance in ((1, 100.0), (2, 900.0), (3, None))
    ]
    data_dir = write_tables(tmp_path, store_days=reports, store_master=stores)
    features_df = feature_tables.build_feature_table(
        spark, data_dir, output_dir=f"{tmp_path}/out"
    )
    assert features_df.filter("store_id = 3").first().competition_distance == 100
    assert files.read_json(spark, f"{tmp_path}/out/features.json") == {
        "features": [*FEATURES],
        "distance_fill": 100,
    }


def test_only_nullable_features_contain_nulls(odd_data):
    has_nulls = odd_data.rows.selectExpr(
        *[f"any({name} IS NULL) AS {name}" for name in FEATURES]
    ).first()
    assert {name for name in FEATURES if has_nulls[name]} <= set(NULLABLE_FEATURES)


def test_holdout_length_is_configurable(spark):
    split_df = holdout.split_history(
        make_dataframe(spark, "store_days", make_increasing_sales(days=70)),
        holdout_days=4,
    )
    splits = [row.split for row in split_df.orderBy("sale_date").collect()]
    assert splits == [None] * 56 + ["train"] * 10 + ["validation"] * 4


def test_both_splits_are_scaled_with_training_statistics(
    spark, odd_dir, odd_data, tmp_path
):
    stats = index_rows_by_key(
        feature_tables.feature_scaling_stats(spark, odd_dir, output_dir=str(tmp_path)),
        "feature",
    )
    scaled = index_rows_by_key(
        spark.read.parquet(f"{tmp_path}/scaled_features"), "store_key", "sale_date"
    )
    raw = index_rows_by_key(
        holdout.eligible_rows(odd_data.rows), "store_id", "sale_date"
    )

    def standardize(name, value):
        return (
            (stats[name].fill_value if value is None else value) - stats[name].center
        ) / stats[name].spread

    assert scaled.keys() == raw.keys()
    for key, row in raw.items():
        assert scaled[key][-len(FEATURES) :] == pytest.approx(
            [standardize(name, row[name]) for name in FEATURES]
        )
