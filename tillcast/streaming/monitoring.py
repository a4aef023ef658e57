"""Streaming jobs that monitor forecasts and opening plans against incoming reports."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.concurrency import run_concurrently
from tillcast.functions.dates import week_start
from tillcast.functions.metrics import metric_aggregates
from tillcast.operators import issued, monitoring
from tillcast.operators.issued import FORECAST_KEY
from tillcast.operators.panel import current_days
from tillcast.sources.schemas import DAY_KEY
from tillcast.sources.stored_tables import BatchLog, KeyedTable, by_month, by_year
from tillcast.sources.tables import read_table, stream_table
from tillcast.sources.workspace import materialize, resolve_output_folder
from tillcast.streaming.runner import Pace, run_stream

_REPORT_COLUMNS = ["report_id", *DAY_KEY, "sales_amount", "is_open"]


def stream_forecast_accuracy(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Incrementally update each model's weekly WAPE and bias. Forecasts and actuals may arrive in any order.

    The stored table also contains rows with a ``pair_count`` of 0 for weeks whose actuals have not
    arrived yet or were all retracted. These rows are filtered out of the result.
    """
    job_dir = f"{resolve_output_folder(spark, output_dir)}/accuracy_stream"
    days_log = BatchLog(spark, f"{job_dir}/days", by_month("week_start"))
    forecasts_log = BatchLog(spark, f"{job_dir}/forecasts", by_month("week_start"))
    accuracy_table = KeyedTable(
        spark, f"{job_dir}/weekly", by_year("week_start"), ["model_name", "week_start"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = batch_df.withColumn(
            "week_start", week_start(F.coalesce("sale_date", "target_date"))
        )
        reports = batch_df.filter("report_id IS NOT NULL").select(
            *_REPORT_COLUMNS, "week_start"
        )
        forecasts = batch_df.filter("predicted IS NOT NULL").select(
            *FORECAST_KEY, "predicted", "week_start"
        )
        run_concurrently(
            spark,
            partial(days_log.append, current_days(reports), batch_id),
            partial(forecasts_log.append, forecasts, batch_id, rebalance=False),
        )
        affected_forecasts = forecasts_log.read_dates_of(batch_df, "week_start")
        actuals = issued.select_actuals(
            current_days(days_log.read_dates_of(affected_forecasts, "week_start"))
        )
        pairs = issued.deduplicate_forecasts(affected_forecasts).join(
            actuals, ["store_id", "target_date"], "left"
        )
        by_week = pairs.groupBy(
            "model_name", week_start("target_date").alias("week_start")
        )
        accuracy_table.upsert(
            by_week.agg(
                F.count("actual").alias("pair_count"),
                *metric_aggregates("wape", "bias"),
            )
        )

    report_stream = stream_table(spark, data_dir, "store_days", pace.files_per_batch)
    forecast_stream = stream_table(
        spark, data_dir, "forecast_log", pace.files_per_batch
    )
    run_stream(
        report_stream.unionByName(forecast_stream, allowMissingColumns=True),
        process_batch,
        job_dir,
        pace,
    )
    return accuracy_table.read().filter("pair_count > 0")


def stream_schedule_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Emit one alert per report whose open status differs from the opening plan.

    An alert is ``resolved`` as long as the current report for its store and date matches the plan.
    """
    job_dir = f"{resolve_output_folder(spark, output_dir)}/schedule_stream"
    status_log = BatchLog(spark, f"{job_dir}/status", by_month("sale_date"))
    alerts_table = KeyedTable(
        spark, f"{job_dir}/alerts", by_month("sale_date"), ["report_id"]
    )

    def process_batch(reports: DataFrame, batch_id: int) -> None:
        plans = read_table(spark, data_dir, "planned_days")
        # Pre-aggregate to one row per store, date and status, so the join size is independent of reports per day.
        statuses = reports.groupBy(*DAY_KEY, "is_open").agg(
            F.max("report_id").alias("report_id")
        )
        statuses_with_plans = materialize(monitoring.join_plans(statuses, plans))
        status_log.append(statuses_with_plans, batch_id)

        candidates = reports.selectExpr("report_id", *DAY_KEY, "is_open AS actual_open")
        if alerts_table.exists():
            candidates = candidates.unionByName(
                alerts_table.read_partitions_of(statuses_with_plans).select(
                    candidates.columns
                )
            )
        alerts_table.upsert(
            monitoring.schedule_alerts(
                candidates, status_log.read_matching(statuses_with_plans, DAY_KEY)
            )
        )

    run_stream(
        stream_table(spark, data_dir, "store_days", pace.files_per_batch),
        process_batch,
        job_dir,
        pace,
    )
    return alerts_table.read()
