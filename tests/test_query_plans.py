"""Tests for the physical plan properties that determine job performance at scale."""

import re

import pytest

from tests.support import assert_same_rows, day, make_dataframe, make_report
from tillcast.operators import features, issued, monitoring
from tillcast.operators.panel import (
    current_days,
    superseded_reports,
    current_days_with_text,
)
from tillcast.operators.skew import HOT_KEY_ROWS, salted_join
from tillcast.plans import commercial, forecast_review
from tillcast.sources import workspace
from tillcast.sources.tables import read_tables
from tillcast.sources.workspace import BROADCAST_ROW_LIMIT, broadcast_if_small


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def get_plan_operators(plan):
    """Return the operator names in a formatted plan, in bottom-up order starting from the scans."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_store_days_are_partially_deduplicated_before_shuffle(
    spark, sample_dir, plan_of
):
    (reports_df,) = read_tables(spark, sample_dir, "store_days")
    dfs_by_operator = {
        "HashAggregate": features.encode_current_days(reports_df),
        "WindowGroupLimit": current_days_with_text(reports_df),
    }
    for expected_operator, days_df in dfs_by_operator.items():
        operators = get_plan_operators(plan_of(days_df))
        assert operators[operators.index("Exchange") - 1] == expected_operator


def test_feature_plan_has_two_shuffles_one_sort_and_no_python_udfs(
    spark, sample_dir, plan_of
):
    reports_df, stores_df = read_tables(spark, sample_dir, "store_days", "store_master")
    plan = plan_of(
        features.feature_table(
            features.with_features(
                features.encode_current_days(reports_df), stores_df, 1.0
            )
        )
    )
    assert [
        get_plan_operators(plan).count(name) for name in ("Exchange", "Sort", "Window")
    ] == [2, 1, 1]
    assert not re.search("Python|customers|received_at", plan)


def test_daily_trend_pushes_down_filters_and_prunes_columns(spark, sample_dir, plan_of):
    start, end = commercial.PEAK_SEASON
    plan = plan_of(
        commercial.daily_trend(spark, sample_dir, start=start, end=end, store_id=7)
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(sale_date,2024-11-01\).*EqualTo\(store_id,7\)",
        plan,
    )
    assert "state_holiday" not in plan


def test_join_actuals_pushes_down_forecast_date_filter(spark, sample_dir, plan_of):
    reports_df, forecasts_df = read_tables(
        spark, sample_dir, "store_days", "forecast_log"
    )
    plan = plan_of(issued.join_actuals(forecasts_df, current_days(reports_df)))
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(sale_date", plan)


@pytest.mark.parametrize(
    "job", [forecast_review.backtest_daily, forecast_review.residual_histogram]
)
def test_predictions_are_not_partitioned_by_model_name_alone(
    spark, sample_dir, plan_of, job
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    assert not re.search(
        r"hashpartitioning\(model_name#\d+, \d+\)", plan_of(job(session, sample_dir))
    )


def test_lookup_table_is_broadcast_only_within_row_limit(spark, plan_of):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    for row_count, should_broadcast in (
        (BROADCAST_ROW_LIMIT, True),
        (BROADCAST_ROW_LIMIT + 1, False),
    ):
        plan = plan_of(
            session.range(5).join(broadcast_if_small(session.range(row_count)), "id")
        )
        assert ("BroadcastHashJoin" in plan) == should_broadcast


def test_year_over_year_growth_pushes_down_both_date_ranges(spark, sample_dir, plan_of):
    plan = plan_of(commercial.year_over_year_growth(spark, sample_dir))
    assert re.search(
        r"PushedFilters: \[Or\(And\(GreaterThanOrEqual\(sale_date,2025-01-01\)", plan
    )


def test_hot_store_day_is_salted_when_lookup_exceeds_broadcast_limit(
    spark, plan_of, monkeypatch
):
    monkeypatch.setattr(workspace, "BROADCAST_ROW_LIMIT", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    hot_key_reports = [make_report(1, day(0), float(n)) for n in range(HOT_KEY_ROWS)]
    reports_df = make_dataframe(
        session,
        "store_days",
        [*hot_key_reports, make_report(2, day(0), 1.0), make_report(2, day(0), 2.0)],
    )
    statuses_df = current_days(reports_df).selectExpr(
        "*", "is_open AS actual_open", "0 AS planned_open"
    )
    alerts_df = monitoring.schedule_alerts(
        reports_df.withColumnRenamed("is_open", "actual_open"), statuses_df
    )
    for df, expected_count in (
        (superseded_reports(reports_df), HOT_KEY_ROWS),
        (alerts_df, HOT_KEY_ROWS + 2),
    ):
        assert re.search(
            r"hashpartitioning\(store_id#\d+L, sale_date#\d+, .*join_salt", plan_of(df)
        )
        assert df.count() == expected_count


def test_salted_join_distributes_hot_key_and_preserves_rows(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    skewed_df = session.range(0, 15_000, 1, 8).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )
    lookup_df = session.range(100).selectExpr("id AS key", "-id AS value")
    joined_df = salted_join(skewed_df, lookup_df, ["key"], "left")
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", "left"))
    rows_with_partition_id = joined_df.selectExpr(
        "*", "spark_partition_id() AS task"
    ).collect()
    assert len({row.task for row in rows_with_partition_id if row.key == 0}) > 3
