"""Change detection for delivered rows: upserts, store version history and incremental feature updates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.dates import date_literal
from tillcast.functions.history import HISTORY_ROWS, store_date_window
from tillcast.operators.deliveries import LINE_KEY
from tillcast.operators.features import (
    HISTORY_FEATURES,
    latest_days,
    with_history_features,
)
from tillcast.operators.panel import get_latest_rows
from tillcast.sources.schemas import DAY_KEY, STORE_ATTRIBUTES
from tillcast.sources.workspace import materialize

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"

# For most stores, this many days covers all the rows that the history features need.
_DEFAULT_LOOKBACK_DAYS = HISTORY_ROWS + 14


def compute_upserts(
    base: DataFrame,
    delivered: DataFrame,
    existing: DataFrame | None,
    keys: Sequence[str],
) -> DataFrame:
    """Return the rows to upsert into the ``existing`` merged table, given base rows and deliveries.

    Each key takes the values of its latest delivered line, ordered by file and then line, falling back to the
    base row with the highest ``report_id``. A delivered row retains its base row in ``replaced``, so ``outcome``
    and ``changed_columns`` stay correct if either changes later. Comparisons are null-safe.
    """
    columns = [name for name in base.columns if name != "report_id"]
    value_columns = [name for name in columns if name not in keys]
    base_struct = F.struct("report_id", *value_columns)
    delivery_struct = F.struct(*LINE_KEY, *value_columns)
    latest_deliveries = get_latest_rows(delivered, keys, LINE_KEY).select(
        *keys, delivery_struct.alias("delivery")
    )
    merged = base.select(*keys, base_struct.alias("base")).join(
        latest_deliveries, list(keys), "full"
    )
    if existing is not None:
        was_delivered = F.isnotnull("file_id")
        previous = existing.select(
            *keys,
            F.when(was_delivered, F.col("replaced"))
            .otherwise(base_struct)
            .alias("old_base"),
            F.when(was_delivered, delivery_struct).alias("old_delivery"),
        )
        merged = (
            merged.join(previous, list(keys), "left")
            .withColumn(
                "base",
                F.expr(
                    "if(base IS NULL OR base.report_id < old_base.report_id, old_base, base)"
                ),
            )
            .withColumn("delivery", F.greatest("delivery", "old_delivery"))
            .filter("NOT (base <=> old_base AND delivery <=> old_delivery)")
        )

    outcome = (
        F.when(F.isnull("base"), INSERTED)
        .when(F.col("changed_columns") != "", UPDATED)
        .otherwise(UNCHANGED)
    )
    resolved = {
        name: F.expr(f"if(delivery IS NULL, base.{name}, delivery.{name})")
        for name in value_columns
    }
    return merged.withColumns(
        resolved
        | {"changed_columns": _changed_fields("delivery", "base", value_columns)}
    ).select(
        *columns,
        outcome.alias("outcome"),
        "changed_columns",
        "base.report_id",
        *[f"delivery.{name}" for name in LINE_KEY],
        F.when(F.isnotnull("delivery"), F.col("base")).alias("replaced"),
    )


def build_store_versions(stores: DataFrame, delivered: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of store attributes. Delivered rows must include their file's ``received_at``.

    A delivery takes effect the day after it arrives, unless superseded by a higher file ID or line number by then.
    """
    state = F.struct(*LINE_KEY, F.struct(*STORE_ATTRIBUTES).alias("attributes"))
    updates = delivered.withColumn(
        "valid_from", F.date_add(F.col("received_at").cast("date"), 1)
    )
    events = updates.unionByName(stores, allowMissingColumns=True).groupBy(
        "store_id", "valid_from"
    )
    version_window = Window.partitionBy("store_id").orderBy("valid_from")
    return (
        events.agg(F.max(state).alias("state"))
        .withColumn("now", F.max("state").over(version_window)["attributes"])
        .withColumn("before", F.lag("now").over(version_window))
        .filter("NOT now <=> before")
        .select(
            "store_id",
            F.row_number().over(version_window).alias("version_no"),
            "valid_from",
            F.date_sub(F.lead("valid_from").over(version_window), 1).alias("valid_to"),
            "now.*",
            _changed_fields("now", "before", STORE_ATTRIBUTES).alias("changed_columns"),
        )
    )


def join_versions_as_of(days: DataFrame, versions: DataFrame) -> DataFrame:
    """Join each day to the store version valid on that date, or nulls if there was none yet."""
    in_valid_range = "coalesce(sale_date >= valid_from, true) AND coalesce(sale_date <= valid_to, true)"
    versions = versions.withColumnRenamed("store_id", "version_of")
    return days.join(
        versions, F.expr(f"store_id = version_of AND {in_valid_range}"), "left"
    ).drop("version_of")


def select_days_with_lookback(changed: DataFrame, days: DataFrame) -> DataFrame:
    """Select each changed store's days from its first change onward, plus the lookback its features need.

    Days before the default lookback are read only for stores with a gap in it or a short history.
    """
    start_dates = changed.groupBy("store_id").agg(
        F.min("sale_date").alias("first_change")
    )
    start_dates = materialize(
        start_dates.withColumn(
            "since", F.date_sub("first_change", _DEFAULT_LOOKBACK_DAYS)
        )
    )
    earliest = date_literal(start_dates.agg(F.min("since")).first()[0])
    recent = (
        days.filter(F.col("sale_date") >= earliest)
        .join(start_dates, "store_id")
        .filter("sale_date >= since")
    )
    lookback_counts = recent.groupBy("store_id", "since").agg(
        F.expr("count_if(sale_date < first_change) AS lead_in")
    )
    incomplete_stores = materialize(
        lookback_counts.filter(F.col("lead_in") < HISTORY_ROWS)
    )
    if incomplete_stores.isEmpty():
        return recent.select(days.columns)
    older = latest_days(
        days.join(incomplete_stores, "store_id").filter("sale_date < since")
    )
    return recent.select(days.columns).union(older.select(days.columns))


def compute_merged_features(
    days: DataFrame, is_changed: Column | None = None
) -> DataFrame:
    """Compute history features for merged days.

    If ``is_changed`` is given, return only changed days and days with a changed row in their lookback window.
    ``is_affected`` flags days that were inserted or updated, or have such a row in their lookback window.
    """

    def any_in_lookback(condition: Column) -> Column:
        running_window = store_date_window().rowsBetween(Window.unboundedPreceding, 0)
        rows_since_match = F.col("row_no") - F.max(
            F.when(condition, F.col("row_no"))
        ).over(running_window)
        return F.coalesce(rows_since_match <= HISTORY_ROWS, F.lit(False))

    needs_recompute = F.lit(True) if is_changed is None else any_in_lookback(is_changed)
    return (
        with_history_features(days)
        .withColumn("row_no", F.row_number().over(store_date_window()))
        .withColumns(
            {
                "reached": needs_recompute,
                "is_affected": any_in_lookback(F.col("outcome") != UNCHANGED),
            }
        )
        .filter("reached")
        .select(*DAY_KEY, "sales_amount", *HISTORY_FEATURES, "is_affected")
    )


def _changed_fields(new: str, old: str, field_names: Sequence[str]) -> Column:
    """Return the comma-separated fields that differ between two structs, or an empty string if either is null."""
    diff_exprs = ", ".join(
        f"if({new}.{name} <=> {old}.{name}, NULL, '{name}')" for name in field_names
    )
    return F.expr(
        f"if({new} IS NULL OR {old} IS NULL, '', concat_ws(',', {diff_exprs}))"
    )
