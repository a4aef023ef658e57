"""Batch boundaries, arrival order, stops and restarts never change a stream's final result."""

from concurrent.futures import ThreadPoolExecutor, wait
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tests import odd_chain
from tests.odd_chain import LAST_DAY
from tests.support import (
    SMALL_BOOSTING,
    assert_same_rows,
    day,
    make_report,
    run_sql,
    write_tables,
)
from tillcast.plans import ingestion_sql, scenarios
from tillcast.streaming import final_results_sql, forecasts, monitoring, runner, sales
from tillcast.streaming.runner import Pace

SQL_OF_JOB = {
    sales.stream_daily_sales: final_results_sql.DAILY_TOTALS_SQL,
    sales.stream_quality_counts: final_results_sql.ARRIVAL_QUALITY_COUNTS_SQL,
    sales.stream_ingest_sales_files: final_results_sql.SALES_FILE_LEDGER_SQL,
    monitoring.stream_forecast_accuracy: final_results_sql.PORTFOLIO_WEEKLY_ACCURACY_SQL,
    monitoring.stream_schedule_alerts: final_results_sql.SCHEDULE_ALERTS_SQL,
    forecasts.stream_next_day_baselines: final_results_sql.NEXT_DAY_BASELINES_SQL,
}
STREAMED_TABLES = ("store_days", "forecast_log", "sales_files")


class StoppingPace(Pace):
    """Marks a run that is to stop after handling its second batch, just before Spark commits it."""


@pytest.fixture(scope="module", autouse=True)
def stoppable_streams():
    def run_stream(stream, handle_batch, folder, pace):
        def handle_and_stop(batch, batch_id):
            handle_batch(batch, batch_id)
            if batch_id == 1 and isinstance(pace, StoppingPace):
                raise InterruptedError

        runner.run_stream(stream, handle_and_stop, folder, pace)

    with pytest.MonkeyPatch.context() as patch:
        for module in (sales, monitoring, forecasts):
            patch.setattr(module, "run_stream", run_stream)
        yield


def run_with_restart(job, spark, folder, **options):
    """Feed a job the odd chain's shuffled rows in three pieces, with a stop and a restart halfway."""
    tables = odd_chain.make_input_tables()
    out = f"{folder}/out"
    data_dir = write_tables(
        folder, store_master=tables["store_master"], planned_days=tables["planned_days"]
    )
    for piece in range(3):
        write_tables(
            folder, **{name: tables[name][piece::3] for name in STREAMED_TABLES}
        )
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        job(
            spark,
            data_dir,
            output_dir=out,
            pace=StoppingPace(files_per_batch=1),
            **options,
        )
    return job(spark, data_dir, output_dir=out, pace=Pace(files_per_batch=1), **options)


@pytest.fixture(scope="module")
def results(spark, sample_dir, tmp_path_factory, start_cases):
    root = tmp_path_factory.mktemp("streams")

    def run(job, feed):
        if feed == "one file":
            return job(spark, sample_dir), sample_dir
        return (
            run_with_restart(job, spark, root / job.__name__),
            f"{root}/{job.__name__}",
        )

    return start_cases(test_the_final_result_is_that_of_a_batch_run, run)


@pytest.mark.parametrize("feed", ["one file", "pieces with a replay"])
@pytest.mark.parametrize("job", SQL_OF_JOB, ids=lambda job: job.__name__)
def test_the_final_result_is_that_of_a_batch_run(results, job, feed):
    result, data_dir = results(job=job, feed=feed)
    assert_same_rows(result, run_sql(data_dir, SQL_OF_JOB[job]))


def test_a_replayed_file_is_loaded_once(spark, tmp_path):
    run_with_restart(sales.stream_ingest_sales_files, spark, tmp_path)
    expected = {
        "rows": ingestion_sql.LOADED_SALES_SQL,
        "quarantine": ingestion_sql.REJECTED_SALES_LINES_SQL,
    }
    for table, sql in expected.items():
        stored = spark.read.parquet(f"{tmp_path}/out/sales_file_stream/{table}").drop(
            "batch"
        )
        assert_same_rows(stored, run_sql(str(tmp_path), sql))


def test_a_polling_job_takes_in_new_files_until_it_is_stopped(spark, tmp_path):
    data_dir = write_tables(tmp_path, store_days=[make_report(1, day(0), 10.0)])
    out = f"{tmp_path}/out"
    session = spark.newSession()
    pace = Pace(poll_interval="100 milliseconds")
    with ThreadPoolExecutor(1) as pool:
        running = pool.submit(
            sales.stream_daily_sales, session, data_dir, output_dir=out, pace=pace
        )
        while not session.streams.active and not running.done():
            wait([running], timeout=0.1)
        for query in session.streams.active:
            try:
                query.processAllAvailable()
                write_tables(tmp_path, store_days=[make_report(1, day(0), 25.0)])
                # A poll that began before the file was written may still report that there is nothing new.
                for _ in range(2):
                    query.processAllAvailable()
            finally:
                query.stop()
    assert [row.total_sales for row in running.result().collect()] == [25]


def test_a_correction_withdraws_a_weeks_last_pair(spark, tmp_path):
    def pair_counts_after(new_report):
        data_dir = write_tables(tmp_path, store_days=[new_report])
        weekly = monitoring.stream_forecast_accuracy(
            spark, data_dir, output_dir=f"{tmp_path}/out"
        )
        return [row.pair_count for row in weekly.collect()]

    write_tables(
        tmp_path,
        forecast_log=[
            {"model_name": "m", "store_id": 1, "target_date": day(2), "predicted": 9.0}
        ],
    )
    assert pair_counts_after(make_report(1, day(2), 10.0)) == [1]
    assert pair_counts_after(make_report(1, day(2), 0.0, is_open=0)) == []


def test_the_refreshed_forecast_is_the_scenarios_first_day(
    spark, odd_dir, odd_model_dir, tmp_path
):
    refreshed = run_with_restart(
        forecasts.refresh_forecasts, spark, tmp_path, model_dir=odd_model_dir
    )
    first_day = scenarios.approved_future_calendar(spark, odd_dir, horizon_days=1)
    scenario = scenarios.scenario_forecast(
        spark, odd_dir, calendar=first_day, model_dir=odd_model_dir
    )
    assert_same_rows(refreshed, scenario)


def test_the_daily_refresh_fits_once_and_moves_on_with_the_history(spark, tmp_path):
    data_dir = write_tables(tmp_path, **odd_chain.make_input_tables())
    out = tmp_path / "out"
    first = forecasts.daily_refresh(
        spark, data_dir, learner=SMALL_BOOSTING, output_dir=str(out)
    ).collect()
    fitted_at = (out / "model/model.json").stat().st_mtime_ns

    write_tables(
        tmp_path, store_days=[make_report(500, LAST_DAY + timedelta(days=1), 10.0)]
    )
    second = forecasts.daily_refresh(
        spark, data_dir, learner=SMALL_BOOSTING, output_dir=str(out)
    ).collect()
    assert {row.store_id for row in second} == {row.store_id for row in first} | {500}
    assert {row.forecast_date for row in second} == {LAST_DAY + timedelta(days=2)}
    assert all((row.forecast_sales > 0) == (row.is_open != 0) for row in second)
    assert (out / "model/model.json").stat().st_mtime_ns == fitted_at
