"""Deduplicate raw reports to one row per store and date, and join them with store attributes."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.concurrency import repartition_by_store
from tillcast.errors import InputError
from tillcast.functions.dates import date_literal
from tillcast.functions.numeric import total
from tillcast.operators import bulk_days
from tillcast.operators.skew import find_hot_keys, lookup_join
from tillcast.sources.schemas import DAY_KEY, SALES_COLUMNS, STORE_ATTRIBUTES
from tillcast.sources.tables import get_extra_columns, quoted
from tillcast.sources.workspace import materialize, disable_arrow_byte_limit


def current_days(reports: DataFrame) -> DataFrame:
    """Return the latest report (highest ``report_id``) for each store and date.

    Partial aggregation deduplicates before the shuffle, so a store with many reports per day costs
    no more downstream than any other. Unused columns are pruned from the scan.
    """
    value_columns = [
        name for name in reports.columns if name not in (*DAY_KEY, "report_id")
    ]
    return reports.groupBy(DAY_KEY).agg(
        F.max("report_id").alias("report_id"),
        *[F.max_by(name, "report_id").alias(name) for name in value_columns],
    )


def get_latest_rows(
    rows: DataFrame, keys: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Return the full row with the highest version per key, treating null versions as oldest.

    This ranks instead of aggregating, which is faster for rows with string columns. Spark applies the rank
    limit on both sides of the shuffle, so hot keys are reduced early here too.
    """
    newest_first = Window.partitionBy(*keys).orderBy(
        *[F.desc(name) for name in version]
    )
    return (
        rows.withColumn("_age", F.row_number().over(newest_first))
        .filter("_age = 1")
        .drop("_age")
    )


def current_days_with_text(reports: DataFrame) -> DataFrame:
    """Return the same rows as :func:`current_days`, but faster when the holiday string column is needed."""
    return get_latest_rows(reports, DAY_KEY, ["report_id"])


def days_by_store(reports: DataFrame, coverage: DataFrame) -> DataFrame:
    """Return :func:`current_days` partitioned by store in one shuffle, given a materialized :func:`store_coverage`.

    Only hot stores, which have very many superseded reports, are deduplicated before repartitioning.
    """
    is_hot, row_count = _find_hot_stores(coverage)
    reduced = reports.filter(~is_hot).unionByName(current_days(reports.filter(is_hot)))
    return current_days_with_text(repartition_by_store(reduced, row_count))


def current_plans(plans: DataFrame) -> DataFrame:
    """Return the latest plan revision for each store and date, keyed by ``DAY_KEY``."""
    return get_latest_rows(
        plans.withColumnRenamed("plan_date", "sale_date"), DAY_KEY, ["plan_id"]
    )


def materialize_days(
    reports: DataFrame, coverage: DataFrame | None = None
) -> DataFrame:
    """Materialize the latest report per store-day, with the day's ``report_rows`` count and ``first_id``.

    An aggregated row is wider than a report, and most days have only one report. So given a materialized
    :func:`store_coverage`, only hot stores are pre-aggregated before the shuffle. Without it, large inputs
    use bulk deduplication.
    """
    values = F.struct(*[name for name in SALES_COLUMNS if name not in DAY_KEY])

    def deduplicate(rows: DataFrame) -> DataFrame:
        days = rows.groupBy(DAY_KEY).agg(
            *_dedup_aggregates(), F.max_by(values, "report_id").alias("valid")
        )
        return days.select("*", "valid.*").drop("valid")

    if coverage is None:
        days, row_count = deduplicate(reports), reports.count()
        if bulk_days.should_bulk_deduplicate(row_count):
            days = bulk_days.deduplicate_reports(
                reports.select("report_id", *SALES_COLUMNS), row_count
            ).select(days.columns)
        with disable_arrow_byte_limit(reports.sparkSession):
            return materialize(days)
    is_hot, row_count = _find_hot_stores(coverage)
    unskewed_reports = repartition_by_store(reports.filter(~is_hot), row_count)
    return materialize(
        deduplicate(unskewed_reports).union(deduplicate(reports.filter(is_hot)))
    )


def superseded_reports(reports: DataFrame, days: DataFrame | None = None) -> DataFrame:
    """Return each superseded report once, with the id of the day's latest report in ``superseded_by``.

    Passing the result of :func:`materialize_days` avoids an extra scan of the reports.
    """
    days = reports.groupBy(DAY_KEY).agg(*_dedup_aggregates()) if days is None else days
    revised = days.filter("first_id < report_id").selectExpr(
        *DAY_KEY, "report_id AS superseded_by"
    )
    superseded = lookup_join(
        reports, revised, DAY_KEY, spread=F.col("report_id")
    ).filter("report_id < superseded_by")
    return superseded.dropDuplicates(["report_id"])


def latest_date(rows: DataFrame) -> date | None:
    """Return the latest ``sale_date``, or None for empty input. Using it as a literal enables predicate pushdown."""
    return rows.agg(F.max("sale_date")).first()[0]


def filter_to_date_range_of(
    rows: DataFrame, other: DataFrame, date_column: str
) -> DataFrame:
    """Filter rows to the date range of ``other``, so that the scan skips the rest of the history."""
    min_date, max_date = other.agg(F.min(date_column), F.max(date_column)).first()
    return rows.filter(
        F.col("sale_date").between(date_literal(min_date), date_literal(max_date))
    )


def select_slice(
    rows: DataFrame,
    start: date | None = None,
    end: date | None = None,
    store_id: int | None = None,
) -> DataFrame:
    """Filter rows by an inclusive date range and a store. Filters set to None are skipped."""
    if start is not None:
        rows = rows.filter(F.col("sale_date") >= start)
    if end is not None:
        rows = rows.filter(F.col("sale_date") <= end)
    return select_store(rows, store_id)


def select_store(rows: DataFrame, store_id: int | None) -> DataFrame:
    """Filter rows to one store, or return all rows if ``store_id`` is None."""
    return rows if store_id is None else rows.filter(F.col("store_id") == store_id)


def store_coverage(reports: DataFrame) -> DataFrame:
    """Compute each store's ``first_date``, ``last_date``, distinct ``reported_days`` and raw ``report_rows``.

    Distinct dates are counted with one bitmap per 64 days, so they can be merged before the shuffle.
    """
    day_number = F.unix_date("sale_date")
    bitmaps = reports.groupBy("store_id", F.shiftright(day_number, 6)).agg(
        F.bit_or(F.expr("shiftleft(1L, unix_date(sale_date) & 63)")).alias("dates"),
        F.min("sale_date").alias("first_date"),
        F.max("sale_date").alias("last_date"),
        F.count("*").alias("report_rows"),
    )
    return bitmaps.groupBy("store_id").agg(
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.sum(F.bit_count("dates")).alias("reported_days"),
        F.sum("report_rows").alias("report_rows"),
    )


def coverage_of_days(days: DataFrame) -> DataFrame:
    """Compute the source reports' :func:`store_coverage` from the result of :func:`materialize_days`."""
    return days.groupBy("store_id").agg(
        F.min("sale_date").alias("first_date"),
        F.max("sale_date").alias("last_date"),
        F.count("*").alias("reported_days"),
        F.sum("report_rows").alias("report_rows"),
    )


def join_stores(rows: DataFrame, stores: DataFrame) -> DataFrame:
    """Left join store attributes and add ``has_metadata``. Rows of unknown stores are kept.

    The store table grows with the retail chain, so Spark broadcasts it only while it is small enough.
    """
    joined = rows.join(
        stores.withColumn("has_metadata", F.lit(True)), "store_id", "left"
    )
    return joined.withColumn("has_metadata", F.col("has_metadata").isNotNull())


def checked_panel(days: DataFrame, stores: DataFrame) -> DataFrame:
    """Build the store-day panel, failing on duplicate keys that would cause join fan-out.

    Extra input columns come last. Conflicting names get a ``_sales`` or ``_store`` suffix.
    """
    require_unique_keys(days, stores)
    base_columns = [*SALES_COLUMNS, *STORE_ATTRIBUTES, "has_metadata"]
    days = _rename_conflicting_columns(days, "store_days", base_columns, "_sales")
    stores = _rename_conflicting_columns(
        stores, "store_master", [*base_columns, *days.columns], "_store"
    )
    extra_columns = [
        *get_extra_columns(days, "store_days"),
        *get_extra_columns(stores, "store_master"),
    ]
    return join_stores(days, stores).select(*base_columns, *map(quoted, extra_columns))


def require_unique_keys(days: DataFrame, stores: DataFrame) -> None:
    """Raise ``InputError`` if there are duplicate store-days or stores."""
    require_no_violations(
        days.groupBy(DAY_KEY).count().filter("count > 1"), "Store-days repeat"
    )
    require_no_violations(
        stores.groupBy("store_id").count().filter("count > 1"),
        "Stores repeat in the metadata",
    )


def require_no_violations(violations: DataFrame, message: str) -> None:
    """Raise ``InputError`` with the violation count and an example if ``violations`` is not empty."""
    count, example = violations.agg(F.count("*"), F.min(F.struct("*"))).first()
    if count:
        raise InputError(f"{message}: {count} in all, for example {example.asDict()}")


def _find_hot_stores(coverage: DataFrame) -> tuple[Column, int]:
    """Return a predicate for stores with very many superseded reports, and the total rows after deduplicating them."""
    superseded_counts = coverage.selectExpr(
        "store_id", "report_rows - reported_days AS count"
    )
    is_hot = F.xxhash64("store_id").isin(
        list(find_hot_keys(superseded_counts, ["store_id"]))
    )
    remaining_rows = F.when(is_hot, F.col("reported_days")).otherwise(
        F.col("report_rows")
    )
    return is_hot, coverage.agg(total(remaining_rows)).first()[0]


def _dedup_aggregates() -> list[Column]:
    return [
        F.max("report_id").alias("report_id"),
        F.min("report_id").alias("first_id"),
        F.count("*").alias("report_rows"),
    ]


def _rename_conflicting_columns(
    rows: DataFrame, table: str, reserved_names: Sequence[str], suffix: str
) -> DataFrame:
    conflicts = [
        name
        for name in get_extra_columns(rows, table)
        if name.lower() in map(str.lower, reserved_names)
    ]
    return rows.withColumnsRenamed({name: name + suffix for name in conflicts})
