"""Streaming jobs that keep next-day forecasts up to date."""

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.concurrency import run_concurrently
from tillcast.functions.dates import month_start
from tillcast.functions.history import as_series
from tillcast.functions.numeric import total
from tillcast.operators import backtests, baselines, bulk_days, calendars
from tillcast.operators.calendars import OPENING_VOTES
from tillcast.operators.features import latest_days
from tillcast.operators.learners import BoostedTrees, Learner
from tillcast.operators.models import SalesModel
from tillcast.operators.panel import current_days, current_days_with_text
from tillcast.operators.recursion import recursive_forecast
from tillcast.sources.schemas import DAY_KEY
from tillcast.sources.stored_tables import KeyedTable, by_month, by_range, by_week
from tillcast.sources.tables import read_table, read_tables, stream_table
from tillcast.sources.workspace import (
    eager_shuffle_cleanup,
    materialize,
    resolve_output_folder,
    releasing_intermediates,
    disable_arrow_byte_limit,
)
from tillcast.streaming.runner import Pace, run_stream


def stream_next_day_baselines(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Incrementally update both baseline forecasts for the day after each store's latest sale date."""
    job_dir = f"{resolve_output_folder(spark, output_dir)}/baseline_stream"
    recent = KeyedTable(
        spark, f"{job_dir}/recent_days", by_range("store_id"), ["store_id"]
    )
    forecasts_table = KeyedTable(
        spark, f"{job_dir}/forecasts", by_range("store_id"), ["store_id"]
    )

    def process_batch(reports: DataFrame, _batch_id: int) -> None:
        _upsert_recent_days(recent, reports)
        series = _build_sales_series(recent.read_matching(reports, ["store_id"]))
        forecasts_table.upsert(
            baselines.next_day_forecasts(
                series, read_table(spark, data_dir, "planned_days")
            )
        )

    run_stream(
        stream_table(spark, data_dir, "store_days", pace.files_per_batch),
        process_batch,
        job_dir,
        pace,
    )
    return forecasts_table.read()


def daily_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    learner: Learner = BoostedTrees(),
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Run :func:`refresh_forecasts` with the model in ``<output_dir>/model``, where a training run saves it.

    If no saved model exists, ``learner`` is fitted and saved there before the stream starts.
    """
    output_root = resolve_output_folder(spark, output_dir)
    model_dir = f"{output_root}/model"
    if not SalesModel.is_saved(spark, model_dir):
        with releasing_intermediates():
            modelling_data = backtests.prepare_modelling_data(
                *read_tables(spark, data_dir, "store_days", "store_master")
            )
            modelling_data.fit(learner).save(spark, model_dir)
    return refresh_forecasts(
        spark, data_dir, model_dir=model_dir, output_dir=output_root, pace=pace
    )


def refresh_forecasts(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Upsert incoming reports into a history table and forecast the next day after each micro-batch.

    The saved model is loaded once and never refitted. Two small summary tables, holding each store's recent
    days and monthly opening votes, avoid a full scan of the history for each forecast.
    """
    model = SalesModel.load(spark, model_dir)
    job_dir = f"{resolve_output_folder(spark, output_dir)}/daily_refresh"
    history_table = KeyedTable(
        spark,
        f"{job_dir}/history",
        by_week("sale_date"),
        DAY_KEY,
        version=["report_id"],
    )
    votes_table = KeyedTable(
        spark,
        f"{job_dir}/opening_votes",
        by_month("sale_month"),
        ["store_id", "sale_month"],
    )
    recent = KeyedTable(
        spark, f"{job_dir}/recent_days", by_range("store_id"), ["store_id"]
    )
    forecasts_table = KeyedTable(
        spark, f"{job_dir}/forecasts", by_range("store_id"), ["store_id"]
    )

    def upsert_history_and_votes(
        reports: DataFrame, days: DataFrame, report_count: int
    ) -> None:
        history_table.upsert(days, expected_rows=report_count)
        months = reports.select(month_start("sale_date").alias("first")).distinct()
        dates = months.selectExpr(
            "explode(sequence(first, last_day(first))) AS sale_date"
        )
        affected_history = history_table.read_dates_of(dates, "sale_date").withColumn(
            "sale_month", month_start("sale_date")
        )
        votes_table.upsert(calendars.opening_votes(affected_history, "sale_month"))

    def process_batch(reports: DataFrame, _batch_id: int) -> None:
        with eager_shuffle_cleanup(reports.sparkSession), disable_arrow_byte_limit(
            reports.sparkSession
        ):
            days, recent_candidates, report_count = _prepare_batch(reports)
            run_concurrently(
                spark,
                partial(upsert_history_and_votes, reports, days, report_count),
                partial(_upsert_recent_days, recent, recent_candidates),
            )
        stores, plans = read_tables(spark, data_dir, "store_master", "planned_days")
        series = _build_sales_series(recent.read())
        last_day = series.agg(F.max("last_date")).first()[0]
        vote_totals = (
            votes_table.read()
            .groupBy("store_id")
            .agg(*[F.sum(name).alias(name) for name in OPENING_VOTES])
        )
        draft = calendars.draft_calendar(
            history_table.read(), last_day, horizon_days=1, votes=vote_totals
        )
        calendar = calendars.apply_plans(
            draft, plans.filter(F.col("plan_date") > last_day)
        )
        forecasts_table.upsert(recursive_forecast(model, series, stores, calendar))

    run_stream(
        stream_table(spark, data_dir, "store_days", pace.files_per_batch),
        process_batch,
        job_dir,
        pace,
    )
    return forecasts_table.read()


def _prepare_batch(reports: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    """Return a batch's deduplicated store-days, candidates for the recent-days table, and total report count.

    Large batches use bulk deduplication, which partitions by week so that the write needs no further shuffle.
    """
    week = F.expr("floor((unix_date(sale_date) + 3) / 7)")
    report_count, max_weekly_count = (
        reports.groupBy(week).count().agg(total("count"), F.max("count")).first()
    )
    if not bulk_days.should_bulk_deduplicate(report_count):
        return current_days_with_text(reports), reports, report_count
    buckets_per_week = math.ceil(max_weekly_count / bulk_days.RUN_ROWS)
    days = bulk_days.deduplicate_reports(
        reports,
        report_count,
        place=week * buckets_per_week
        + F.pmod(F.hash("store_id"), F.lit(buckets_per_week)),
    )
    daily_sales = bulk_days.deduplicate_reports(
        reports.select(*DAY_KEY, "report_id", "sales_amount"), report_count
    )
    return (
        days.select(reports.columns),
        materialize(latest_days(daily_sales)),
        report_count,
    )


def _upsert_recent_days(recent: KeyedTable, reports: DataFrame) -> None:
    """Merge reports into the table of each store's most recent ``days``.

    Days are never deleted, so no correction can bring back a day that has aged out of the window.
    """
    day_columns = ["sale_date", "report_id", "sales_amount"]
    candidates = reports.select("store_id", *day_columns)
    if recent.exists():
        candidates = candidates.unionByName(
            recent.read_matching(reports, ["store_id"]).select(
                "store_id", F.inline("days")
            )
        )
    sorted_days = F.sort_array(F.collect_list(F.struct(*day_columns)))
    recent.upsert(
        latest_days(current_days(candidates))
        .groupBy("store_id")
        .agg(sorted_days.alias("days"))
    )


def _build_sales_series(recent_days: DataFrame) -> DataFrame:
    series = as_series(F.col("days.sales_amount")).alias("series")
    return recent_days.select(
        "store_id", F.array_max("days.sale_date").alias("last_date"), series
    )
