"""Tests for scenario calendars and recursive forecasting."""

from datetime import datetime, time, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.odd_chain import LAST_DAY
from tests.support import (
    SMALL_BOOSTING,
    assert_same_rows,
    day,
    index_rows_by_key,
    make_report,
    store,
    write_tables,
)
from tillcast.operators import backtests, features
from tillcast.operators.learners import BoostedTrees
from tillcast.operators.panel import current_days
from tillcast.plans import scenarios
from tillcast.sources.tables import read_tables


@pytest.fixture(scope="module")
def calendar(spark, odd_dir):
    return scenarios.approved_future_calendar(spark, odd_dir)


@pytest.fixture(scope="module")
def first_days(calendar):
    return calendar.where(F.col("forecast_date") <= LAST_DAY + timedelta(days=9))


def assert_recursive_forecast_consistent(spark, data_dir, model, calendar, forecast_df):
    """Assert that appending the forecasts to the history as sales and rescoring reproduces them."""
    reports_df, stores_df = read_tables(spark, data_dir, "store_days", "store_master")
    sales_df = forecast_df.selectExpr(
        "store_id", "forecast_date AS sale_date", "forecast_sales AS sales_amount"
    )
    future_df = calendar.withColumnRenamed("forecast_date", "sale_date").join(
        sales_df, ["store_id", "sale_date"], "left"
    )
    extended_df = current_days(reports_df).unionByName(
        future_df, allowMissingColumns=True
    )
    features_df = features.with_features(extended_df, stores_df, model.distance_fill)
    predictions_df = backtests.score_days(
        model, features_df, start=LAST_DAY + timedelta(days=1)
    )
    assert_same_rows(
        sales_df,
        predictions_df.selectExpr("store_id", "sale_date", "predicted AS sales_amount"),
    )


def test_forecast_uses_earlier_predictions_as_history(
    spark, odd_dir, odd_model, odd_model_dir, calendar
):
    forecast_df = scenarios.scenario_forecast(spark, odd_dir, model_dir=odd_model_dir)
    assert_same_rows(
        forecast_df.drop("forecast_sales"),
        calendar.select("store_id", "forecast_date", "is_open", "promo"),
    )
    assert_recursive_forecast_consistent(
        spark, odd_dir, odd_model, calendar, forecast_df
    )


def test_custom_calendar_allows_uneven_ranges_and_new_stores(
    spark, odd_dir, odd_model, odd_model_dir, first_days
):
    new_store_df = first_days.where("store_id = 1").withColumns(
        {"store_id": F.lit(777), "is_open": F.lit(None)}
    )
    calendar_df = first_days.where("dayofmonth(forecast_date) > store_id").unionByName(
        new_store_df
    )
    forecast_df = scenarios.scenario_forecast(
        spark, odd_dir, calendar=calendar_df, model_dir=odd_model_dir
    )
    assert_recursive_forecast_consistent(
        spark, odd_dir, odd_model, calendar_df, forecast_df
    )


def test_exported_template_is_valid_calendar_input(
    spark, odd_dir, odd_model_dir, tmp_path
):
    template_df = scenarios.future_calendar_template(
        spark, odd_dir, horizon_days=2, output_dir=str(tmp_path)
    )
    path = f"{tmp_path}/future_calendar_template"
    forecast_df = scenarios.scenario_forecast(
        spark, odd_dir, calendar=path, model_dir=odd_model_dir
    )
    assert_same_rows(
        forecast_df.drop("forecast_sales"),
        template_df.select("store_id", "forecast_date", "is_open", "promo"),
    )


def test_reads_calendar_csv_exported_from_spreadsheet(
    spark, odd_dir, odd_model_dir, tmp_path
):
    header = "forecast_date,store_id,note,is_open,promo,day_of_week,state_holiday,school_holiday"
    lines = [
        header,
        '2024-03-01,1,"shut, for repairs",0,0,5,0,0',
        "2024-03-02,1,,1,1,6,,",
    ]
    (tmp_path / "edited.csv").write_bytes("\r\n".join(lines).encode("utf-8-sig"))
    forecast_df = scenarios.scenario_forecast(
        spark, odd_dir, calendar=f"{tmp_path}/edited.csv", model_dir=odd_model_dir
    )
    actual = [
        (row.is_open, row.promo, row.forecast_sales > 0)
        for row in forecast_df.orderBy("forecast_date").collect()
    ]
    assert actual == [(0, 0, False), (1, 1, True)]


def test_scenario_backtest_is_point_in_time_correct(spark, tmp_path):
    # Promotions double sales. There are none in the 42 days before the cutoff (day 126), so the template has none.
    promo_days = {60, 65, 70, 75, 126, 127}
    reports = [
        make_report(
            1, day(n), 200.0 if n in promo_days else 100.0, promo=int(n in promo_days)
        )
        for n in range(168)
    ]
    reports.append(make_report(1, day(129), 900.0))
    before_cutoff = datetime.combine(day(125), time.max)
    at_cutoff = datetime.combine(day(126), time.min)
    plans = [
        {
            "plan_id": 1,
            "store_id": 1,
            "plan_date": day(126),
            "promo": 1,
            "approved_at": before_cutoff,
        },
        {
            "plan_id": 2,
            "store_id": 1,
            "plan_date": day(127),
            "promo": 1,
            "approved_at": at_cutoff,
        },
        {
            "plan_id": 3,
            "store_id": 1,
            "plan_date": day(128),
            "is_open": 0,
            "approved_at": before_cutoff,
        },
    ]
    data_dir = write_tables(
        tmp_path, store_days=reports, store_master=[store(1)], planned_days=plans
    )
    learner = BoostedTrees(trees=1, max_depth=1, row_share=1, feature_share=1)
    backtest_df = scenarios.scenario_backtest(
        spark, data_dir, learner=learner, output_dir=f"{tmp_path}/out"
    )

    rows = index_rows_by_key(backtest_df, "calendar_name", "horizon_day")
    expected = {
        "template": [100, 100, 100],
        "approved": [200, 100, 0],
        "actual": [200, 200, 100],
    }
    assert len(rows) == 3 * 42
    for name, initial_sales in expected.items():
        assert [rows[name, n].forecast_sales for n in range(1, 43)] == pytest.approx(
            initial_sales + [100] * 39
        )
    accuracy_df = spark.read.csv(
        f"{tmp_path}/out/scenario_accuracy", header=True, inferSchema=True
    )
    overall_wape = dict(
        accuracy_df.where("horizon_day IS NULL")
        .select("calendar_name", "wape")
        .collect()
    )
    assert overall_wape == pytest.approx(
        {"template": 1000 / 5200, "approved": 1000 / 5200, "actual": 800 / 5200}
    )


def test_promo_comparison_matches_separate_forecast_totals(
    spark, odd_dir, odd_model_dir, first_days
):
    def compute_expected_totals(calendar):
        forecast_df = scenarios.scenario_forecast(
            spark, odd_dir, calendar=calendar, model_dir=odd_model_dir
        )
        return pytest.approx(
            dict(forecast_df.groupBy("store_id").sum("forecast_sales").collect())
        )

    comparison_df = scenarios.promo_scenario_comparison(
        spark, odd_dir, calendar=first_days, model_dir=odd_model_dir
    )
    by_store = index_rows_by_key(comparison_df, "store_id")
    open_days = first_days.where("is_open != 0").collect()
    assert {
        key: row.planned_sales for key, row in by_store.items()
    } == compute_expected_totals(first_days)
    no_promo_df = first_days.withColumn("promo", F.lit(0))
    assert {
        key: row.no_promo_sales for key, row in by_store.items()
    } == compute_expected_totals(no_promo_df)
    for store_id, row in by_store.items():
        promo_flags = [entry.promo for entry in open_days if entry.store_id == store_id]
        assert (row.open_days, row.promo_days) == (
            len(promo_flags),
            promo_flags.count(1),
        )


def test_boosted_forecast_tracks_store_averages_and_predicts_promo_uplift(
    spark, sample_dir, sample_data
):
    recent_sales_df = sample_data.validation.groupBy("store_id").agg(
        F.avg("sales_amount").alias("level"), F.count("*").alias("n")
    )
    comparison_df = scenarios.promo_scenario_comparison(
        spark, sample_dir, learner=SMALL_BOOSTING
    )
    comparison_df = comparison_df.join(recent_sales_df, "store_id", "left").toPandas()
    eligible_df = comparison_df[(comparison_df.n >= 28) & (comparison_df.open_days > 0)]
    assert (
        np.isclose(
            eligible_df.planned_sales / eligible_df.open_days,
            eligible_df.level,
            rtol=0.25,
        ).mean()
        >= 0.75
    )
    assert comparison_df.planned_sales.sum() > comparison_df.no_promo_sales.sum()
