"""Input validation and data quality reports."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillcast.concurrency import run_concurrently
from tillcast.operators import panel, quality
from tillcast.operators.panel import current_days
from tillcast.sources.csv_files import read_exports
from tillcast.sources.reports import write_report
from tillcast.sources.schemas import DAY_KEY, SALES_COLUMNS
from tillcast.sources.tables import read_table, read_tables
from tillcast.sources.workspace import (
    materialize,
    resolve_output_folder,
    releasing_intermediates,
    write_table,
)


@releasing_intermediates()
def build_store_day_panel(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Validate and join the inputs into ``store_day_panel``, ordered by store and date.

    Superseded reports are written to ``quarantine/superseded_reports``. Neither table is written if validation fails.
    """
    reports, stores = read_tables(spark, data_dir, "store_days", "store_master")
    days = panel.materialize_days(reports, materialize(panel.store_coverage(reports)))
    panel_df, superseded_df = run_concurrently(
        spark,
        partial(panel.checked_panel, days.select(SALES_COLUMNS), stores),
        partial(panel.superseded_reports, reports, days),
    )
    output_folder = resolve_output_folder(spark, output_dir)
    written_df, _ = run_concurrently(
        spark,
        partial(
            write_table, panel_df.orderBy(DAY_KEY), f"{output_folder}/store_day_panel"
        ),
        partial(
            write_table, superseded_df, f"{output_folder}/quarantine/superseded_reports"
        ),
    )
    return written_df


def panel_from_exports(
    spark: SparkSession, sales_csv: str, stores_csv: str
) -> DataFrame:
    """Build the store-day panel from two CSV exports, raising on malformed values or duplicate keys."""
    exports = read_exports(spark, sales_csv, stores_csv)
    return panel.checked_panel(
        *run_concurrently(spark, *[partial(materialize, export) for export in exports])
    )


def data_quality_report(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write and return the 26 data quality counts for the raw inputs."""
    report = quality.quality_report(
        *read_tables(spark, data_dir, "store_days", "store_master")
    )
    return write_report(
        report.coalesce(1), f"{resolve_output_folder(spark, output_dir)}/data_quality"
    )


def missing_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the input columns that contain nulls, with their null rate and affected store count."""
    return quality.missing_fields(
        *read_tables(spark, data_dir, "store_days", "store_master")
    )


def duplicate_store_days(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Return store-days reported more than once. If ``strict`` is set, raise when any are found."""
    duplicates = quality.repeated_days(read_table(spark, data_dir, "store_days"))
    if strict:
        panel.require_no_violations(duplicates, "Store-days repeat")
    return duplicates


def superseded_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each superseded report with the current report's ID, as an audit trail of corrections."""
    return panel.superseded_reports(read_table(spark, data_dir, "store_days"))


def weekday_label_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return store-days with a missing or incorrect weekday. Features and reports use that column as is."""
    return quality.mislabelled_weekdays(
        current_days(read_table(spark, data_dir, "store_days"))
    )


def trading_status_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return store-days with sales while closed, or without sales while open."""
    return quality.conflicting_days(
        current_days(read_table(spark, data_dir, "store_days"))
    )


def metadata_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stores with missing or invalid metadata, and the number of days affected by each issue."""
    return quality.metadata_issues(
        *read_tables(spark, data_dir, "store_days", "store_master")
    )


def store_history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's missing date ranges. After a gap, an n-row lag no longer equals an n-day lag."""
    return quality.history_gaps(read_table(spark, data_dir, "store_days"))


def report_delay_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each store's report delays, late arrivals for the morning refresh, and revisions."""
    return quality.report_delays(read_table(spark, data_dir, "store_days"))


def weekly_missing_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing store-days per week, along with missing model inputs on reported days."""
    return quality.weekly_missing_inputs(
        *read_tables(spark, data_dir, "store_days", "store_master")
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct stores and store-days per month as a cheap early check for gaps or duplicates."""
    return quality.approximate_key_counts(read_table(spark, data_dir, "store_days"))
