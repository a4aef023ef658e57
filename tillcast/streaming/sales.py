"""Streaming jobs for incoming sales: daily totals, data quality counts and file ingestion."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.concurrency import run_concurrently
from tillcast.operators import deliveries, quality, totals
from tillcast.operators.panel import current_days
from tillcast.sources.schemas import DAY_KEY, SALES_FIELDS
from tillcast.sources.stored_tables import BatchLog, KeyedTable, by_month, by_year
from tillcast.sources.tables import stream_table
from tillcast.sources.workspace import cached, resolve_output_folder, write_table
from tillcast.streaming.runner import Pace, run_stream


def stream_daily_sales(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Incrementally update chain-wide daily totals as running totals, duplicates and corrections arrive."""
    job_dir = f"{resolve_output_folder(spark, output_dir)}/daily_sales_stream"
    days_log = BatchLog(spark, f"{job_dir}/days", by_month("sale_date"))
    totals_table = KeyedTable(
        spark, f"{job_dir}/totals", by_year("sale_date"), ["sale_date"]
    )

    def process_batch(reports: DataFrame, batch_id: int) -> None:
        sales = reports.select(
            *DAY_KEY, "report_id", "sales_amount", "customers", "is_open", "promo"
        )
        batch_days = days_log.append(current_days(sales), batch_id, rebalance=False)
        totals_table.upsert(
            totals.daily_totals(
                _get_current_days(
                    days_log.read_dates_of(batch_days, "sale_date"), batch_days
                )
            )
        )

    run_stream(
        stream_table(spark, data_dir, "store_days", pace.files_per_batch),
        process_batch,
        job_dir,
        pace,
    )
    return totals_table.read()


def stream_quality_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Incrementally update data quality counts for incoming reports, per arrival date.

    Duplicates of a report share its arrival time, so deduplication only reads reports from that date.
    """
    job_dir = f"{resolve_output_folder(spark, output_dir)}/quality_stream"
    reports_log = BatchLog(spark, f"{job_dir}/reports", by_month("arrival_date"))
    counts_table = KeyedTable(
        spark, f"{job_dir}/counts", by_year("arrival_date"), ["arrival_date"]
    )

    def process_batch(reports: DataFrame, batch_id: int) -> None:
        arrival_date = F.col("received_at").cast("date").alias("arrival_date")
        new_reports = reports.select(
            "report_id", arrival_date, "sale_date", "sales_amount", "is_open"
        )
        reports_log.append(new_reports, batch_id, rebalance=False)
        counts_table.upsert(
            quality.arrival_counts(
                reports_log.read_dates_of(new_reports, "arrival_date").distinct()
            )
        )

    run_stream(
        stream_table(spark, data_dir, "store_days", pace.files_per_batch),
        process_batch,
        job_dir,
        pace,
    )
    return counts_table.read()


def stream_ingest_sales_files(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Ingest each delivered sales file once and return the load audit table, ``ledger``.

    Each micro-batch writes its own partition to ``rows``, ``quarantine`` and finally ``ledger``. A batch
    replayed after a restart overwrites only its own partition.
    """
    job_dir = f"{resolve_output_folder(spark, output_dir)}/sales_file_stream"

    def process_batch(sales_files: DataFrame, batch_id: int) -> None:
        def write_partition(table_name: str, df: DataFrame) -> None:
            write_table(df, f"{job_dir}/{table_name}/batch={batch_id}")

        with cached(deliveries.parse_lines(sales_files, SALES_FIELDS)) as parsed_lines:
            run_concurrently(
                spark,
                partial(write_partition, "rows", deliveries.valid_rows(parsed_lines)),
                partial(
                    write_partition,
                    "quarantine",
                    deliveries.rejected_lines(parsed_lines),
                ),
            )
            write_partition(
                "ledger",
                deliveries.build_sales_load_audit(
                    deliveries.check_headers(sales_files, SALES_FIELDS), parsed_lines
                ),
            )

    run_stream(
        stream_table(spark, data_dir, "sales_files", pace.files_per_batch),
        process_batch,
        job_dir,
        pace,
    )
    return spark.read.parquet(f"{job_dir}/ledger").drop("batch")


def _get_current_days(logged_days: DataFrame, batch_days: DataFrame) -> DataFrame:
    """Return the current record per store and date from ``logged_days``, which includes ``batch_days``.

    ``batch_days`` is already deduplicated, so only dates also present in an earlier batch can contain
    duplicates. Only rows for those dates are shuffled.
    """
    logged_counts, batch_counts = (
        dict(df.groupBy("sale_date").count().collect())
        for df in (logged_days, batch_days)
    )
    needs_dedup = F.col("sale_date").isin(
        [day for day, count in logged_counts.items() if count > batch_counts[day]]
    )
    return logged_days.filter(~needs_dedup).unionByName(
        current_days(logged_days.filter(needs_dedup))
    )
