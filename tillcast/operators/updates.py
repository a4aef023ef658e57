"""Incremental updates of stored tables, with a cost proportional to the changed data.

Each step records its progress only after its writes, and all writes are idempotent, so a run that fails at
any point can safely be restarted.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.concurrency import run_concurrently, repartition_by_store
from tillcast.operators import changes, deliveries
from tillcast.operators.panel import current_days_with_text
from tillcast.sources import files
from tillcast.sources.schemas import DAY_KEY, SALES_COLUMNS, Field
from tillcast.sources.stored_tables import KeyedTable, by_range, by_week
from tillcast.sources.workspace import cached, releasing_intermediates, write_table


@dataclass(frozen=True)
class DeliveryLog:
    """Append-only log of the delivered files of one kind, ingested into a folder in numbered batches.

    Valid rows go to ``<kind>_rows``, invalid lines to ``quarantine/<kind>_lines`` with the reason, and rejected
    files to ``quarantine/<kind>_files`` with their missing columns. ``<kind>_ledger`` lists every file.
    """

    spark: SparkSession
    folder: str
    kind: str
    fields: Sequence[Field]

    def batches(self) -> int:
        """Return the number of committed batches."""
        return len(
            files.glob_paths(
                self.spark, f"{self.folder}/{self.kind}_ledger", "batch=*/_SUCCESS"
            )
        )

    def ledger(self) -> DataFrame:
        """Return the ``file_id`` and ``received_at`` of every ingested file."""
        return self._read("ledger", 0)

    def rows(self, first_batch: int = 0) -> DataFrame:
        """Return the valid rows ingested from ``first_batch`` onwards."""
        return self._read("rows", first_batch)

    def take_in(self, delivered_files: DataFrame) -> None:
        """Parse the files with new IDs and append them as one batch. Earlier batches are never modified."""
        batch_id = self.batches()
        if batch_id:
            delivered_files = delivered_files.join(
                self.ledger(), "file_id", "left_anti"
            )
            if delivered_files.isEmpty():
                return

        def write_batch(table_name: str, df: DataFrame) -> None:
            write_table(df, f"{self.folder}/{table_name}/batch={batch_id}")

        rejected_files = (
            deliveries.check_headers(delivered_files, self.fields)
            .filter("NOT accepted")
            .drop("accepted")
        )
        with cached(
            deliveries.parse_lines(delivered_files, self.fields)
        ) as parsed_lines:
            run_concurrently(
                self.spark,
                partial(
                    write_batch,
                    f"{self.kind}_rows",
                    deliveries.valid_rows(parsed_lines),
                ),
                partial(
                    write_batch,
                    f"quarantine/{self.kind}_lines",
                    deliveries.rejected_lines(parsed_lines),
                ),
                partial(write_batch, f"quarantine/{self.kind}_files", rejected_files),
            )
        write_batch(
            f"{self.kind}_ledger", delivered_files.select("file_id", "received_at")
        )

    def _read(self, table_suffix: str, first_batch: int) -> DataFrame:
        df = self.spark.read.parquet(f"{self.folder}/{self.kind}_{table_suffix}")
        return df.filter(F.col("batch").between(first_batch, self.batches() - 1)).drop(
            "batch"
        )


def merge_sales(reports: DataFrame, delivery_log: DeliveryLog) -> KeyedTable:
    """Upsert the sales reports and delivered rows into the ``sales_history`` table."""
    history = KeyedTable(
        delivery_log.spark,
        f"{delivery_log.folder}/sales_history",
        by_week("sale_date"),
        DAY_KEY,
    )
    _upsert(history, reports.select(*SALES_COLUMNS, "report_id"), delivery_log)
    return history


def merge_stores(stores: DataFrame, delivery_log: DeliveryLog) -> KeyedTable:
    """Upsert the accepted store attributes and delivered rows into the ``store_master`` table."""
    store_master = KeyedTable(
        delivery_log.spark,
        f"{delivery_log.folder}/store_master",
        by_range("store_id"),
        ["store_id"],
    )
    _upsert(store_master, stores, delivery_log)
    return store_master


@releasing_intermediates()
def update_features(history: KeyedTable, path: str) -> KeyedTable:
    """Incrementally update the history feature table from new revisions of the merged sales history."""
    feature_table = KeyedTable(history.spark, path, by_week("sale_date"), DAY_KEY)
    days = history.read()
    applied_revision = feature_table.progress().get("revision", 0)
    changed_days = days.filter(F.col("revision") > applied_revision)
    latest_revision = changed_days.agg(F.max("revision")).first()[0]
    if not feature_table.exists():
        day_count = days.count()
        feature_table.upsert(
            changes.compute_merged_features(repartition_by_store(days, day_count)),
            expected_rows=day_count,
        )
    elif latest_revision is not None:
        feature_table.upsert(
            changes.compute_merged_features(
                changes.select_days_with_lookback(changed_days, days),
                F.col("revision") > applied_revision,
            )
        )
    if latest_revision is not None:
        feature_table.record_progress(revision=latest_revision)
    return feature_table


def _upsert(table: KeyedTable, base_rows: DataFrame, delivery_log: DeliveryLog) -> None:
    """Upsert newly delivered rows, along with the base rows of every partition whose checksum has changed.

    Detecting changed partitions takes one scan and does not shuffle the input rows. Only rows that differ from
    their stored version are written, with a new ``revision``.
    """
    partition_expr = F.expr(table.partitioning.expression)
    partition_stats = base_rows.groupBy(partition_expr).agg(
        F.count("*"),
        F.sum(F.hash(*base_rows.columns, *map(F.isnull, base_rows.columns))),
    )
    checksums = {
        str(partition_id): [count, checksum]
        for partition_id, count, checksum in partition_stats.collect()
    }
    progress = table.progress()
    batch_count = delivery_log.batches()
    stale_partitions = [
        int(partition_id)
        for partition_id, checksum in checksums.items()
        if progress.get("checksums", {}).get(partition_id) != checksum
    ]
    if not stale_partitions and progress.get("batches") == batch_count:
        return

    delivered_rows = delivery_log.rows(progress.get("batches", 0))
    existing_rows = None
    revision = 1
    if table.exists():
        base_rows = base_rows.filter(partition_expr.isin(stale_partitions))
        existing_rows = table.read_partitions(
            {*stale_partitions, *table.partitions_of(delivered_rows)}
        )
        revision += table.read().agg(F.max("revision")).first()[0] or 0
    base_rows = (
        current_days_with_text(base_rows)
        if "report_id" in base_rows.columns
        else base_rows.withColumn("report_id", F.lit(0))
    )
    upserts = changes.compute_upserts(
        base_rows, delivered_rows, existing_rows, table.keys
    ).withColumn("revision", F.lit(revision))
    table.upsert(upserts, expected_rows=sum(count for count, _ in checksums.values()))
    table.record_progress(checksums=checksums, batches=batch_count)
