"""Ingest delivered CSV files and upsert them into the sales history and store master tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions import encodings
from tillcast.operators import changes, deliveries, updates
from tillcast.operators.deliveries import LINE_KEY
from tillcast.operators.features import median_distance, store_weights
from tillcast.operators.panel import require_no_violations, store_coverage
from tillcast.operators.updates import DeliveryLog
from tillcast.sources.csv_files import read_delivery_folder
from tillcast.sources.schemas import (
    DAY_KEY,
    SALES_COLUMNS,
    SALES_FIELDS,
    STORE_COLUMNS,
    STORE_FIELDS,
    Field,
)
from tillcast.sources.tables import read_table, read_tables, raise_on_missing_columns
from tillcast.sources.workspace import (
    cached,
    broadcast_if_small,
    materialize,
    resolve_output_folder,
    write_table,
)

_FIELDS_BY_KIND = {"sales": SALES_FIELDS, "store": STORE_FIELDS}


def check_required_columns(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Return each delivered file with its missing required columns. If ``strict``, raise when any are missing."""
    sales_files, store_files = read_tables(
        spark, data_dir, "sales_files", "store_files"
    )
    sales_checks, store_checks = (
        deliveries.check_headers(files_df, fields).select(
            F.lit(kind).alias("kind"), "*"
        )
        for kind, files_df, fields in (
            ("sales", sales_files, SALES_FIELDS),
            ("stores", store_files, STORE_FIELDS),
        )
    )
    header_checks = sales_checks.unionByName(store_checks).drop("file_name")
    if strict:
        missing_df = header_checks.filter("NOT accepted").selectExpr(
            "kind", "explode(split(missing_columns, ',')) AS name"
        )
        raise_on_missing_columns(
            dict(
                sorted(missing_df.groupBy("kind").agg(F.collect_set("name")).collect())
            )
        )
    return header_checks


def ingest_sales_files(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load the delivered sales files into a typed table; see :func:`ingest`."""
    return ingest(
        read_table(spark, data_dir, "sales_files"), SALES_FIELDS, "sales", output_dir
    )


def ingest_store_files(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load the delivered store files into a typed table; see :func:`ingest`."""
    return ingest(
        read_table(spark, data_dir, "store_files"), STORE_FIELDS, "store", output_dir
    )


def ingest_sales_folder(
    spark: SparkSession, csv_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load a folder of sales CSV files into a typed table; see :func:`ingest`."""
    return ingest(
        read_delivery_folder(spark, csv_dir), SALES_FIELDS, "sales", output_dir
    )


def ingest_store_folder(
    spark: SparkSession, csv_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load a folder of store CSV files into a typed table; see :func:`ingest`."""
    return ingest(
        read_delivery_folder(spark, csv_dir), STORE_FIELDS, "store", output_dir
    )


def ingest(
    files_df: DataFrame, fields: Sequence[Field], kind: str, output_dir: str | None
) -> DataFrame:
    """Ingest files into the output folder's :class:`DeliveryLog` and return their valid rows.

    Invalid lines are quarantined. Previously ingested files are not parsed again, so reruns are idempotent.
    """
    log = DeliveryLog(
        files_df.sparkSession,
        resolve_output_folder(files_df.sparkSession, output_dir),
        kind,
        fields,
    )
    has_prior_batches = log.batches() > 0
    log.take_in(files_df)
    return (
        log.rows().join(
            broadcast_if_small(files_df.select("file_id")), "file_id", "semi"
        )
        if has_prior_batches
        else log.rows()
    )


def rejected_sales_lines(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Quarantine and return invalid sales lines. If ``strict``, raise after the write when there are any."""
    return _quarantine(
        read_table(spark, data_dir, "sales_files"),
        SALES_FIELDS,
        "sales",
        output_dir,
        strict,
    )


def rejected_store_lines(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Quarantine and return invalid store lines. If ``strict``, raise after the write when there are any."""
    return _quarantine(
        read_table(spark, data_dir, "store_files"),
        STORE_FIELDS,
        "store",
        output_dir,
        strict,
    )


def duplicate_store_records(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Return stores duplicated within a single metadata file. If ``strict``, raise when there are any."""
    parsed_df = materialize(
        deliveries.parse_lines(read_table(spark, data_dir, "store_files"), STORE_FIELDS)
    )
    duplicates_df = deliveries.find_duplicate_stores(deliveries.valid_rows(parsed_df))
    if strict:
        require_no_violations(duplicates_df, "Stores repeat within a metadata file")
    return duplicates_df


def upsert_sales_history(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert new reports and delivered sales files into ``sales_history`` and return the full table.

    A delivered row overrides the reported row for the same store and date, and ``outcome`` compares the two.
    Each row tracks its source report, file and line, so the upsert is idempotent and order-independent.
    """
    log = _ingest_deliveries(spark, data_dir, "sales", output_dir)
    return (
        updates.merge_sales(read_table(spark, data_dir, "store_days"), log)
        .read()
        .select(*SALES_COLUMNS, "outcome")
    )


def upsert_store_master(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert existing master records and delivered store files into ``store_master`` and return the table.

    A delivered record overrides the existing one; ``outcome`` and ``changed_columns`` compare the two.
    """
    log = _ingest_deliveries(spark, data_dir, "store", output_dir)
    master_table = updates.merge_stores(
        read_table(spark, data_dir, "store_master"), log
    )
    return master_table.read().select(*STORE_COLUMNS, "outcome", "changed_columns")


def incremental_feature_update(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Update ``history_features`` where sales have changed and return the rows affected by deliveries.

    The updated table matches a full rebuild from the merged history. The result is independent of earlier runs.
    """
    log = _ingest_deliveries(spark, data_dir, "sales", output_dir)
    history_table = updates.merge_sales(read_table(spark, data_dir, "store_days"), log)
    features_table = updates.update_features(
        history_table, f"{log.folder}/history_features"
    )
    return features_table.read().filter("is_affected").drop("is_affected")


def store_master_history(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write and return ``store_versions``, an SCD Type 2 table of store attributes and their validity dates.

    It is built from all store files ever ingested into the output folder, so files may arrive in any order.
    """
    log = _ingest_deliveries(spark, data_dir, "store", output_dir)
    delivered_df = log.rows().join(broadcast_if_small(log.ledger()), "file_id")
    versions = changes.build_store_versions(
        read_table(spark, data_dir, "store_master"), delivered_df
    )
    return write_table(versions, f"{log.folder}/store_versions")


def point_in_time_store_features(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Return the store features as of each reported or delivered sale date.

    Later attribute deliveries never change past features. Dates before a store's first version have no features.
    """
    reports, stores = read_tables(spark, data_dir, "store_days", "store_master")
    delivered_df = _ingest_deliveries(spark, data_dir, "sales", output_dir).rows()
    day_keys = reports.select(DAY_KEY).union(delivered_df.select(DAY_KEY)).distinct()
    as_of_df = changes.join_versions_as_of(
        day_keys, store_master_history(spark, data_dir, output_dir=output_dir)
    )
    competition_exprs = encodings.competition_fields(
        median_distance(store_weights(store_coverage(reports), stores))
    )
    feature_exprs = (
        encodings.store_codes()
        | competition_exprs
        | {"promo2": F.col("promo2")}
        | encodings.recurring_promo_fields()
    )
    return (
        as_of_df.withColumns(feature_exprs)
        .select(*DAY_KEY, "version_no", *feature_exprs)
        .drop("distance_imputed")
    )


def _ingest_deliveries(
    spark: SparkSession, data_dir: str, kind: str, output_dir: str | None
) -> DeliveryLog:
    log = DeliveryLog(
        spark, resolve_output_folder(spark, output_dir), kind, _FIELDS_BY_KIND[kind]
    )
    log.take_in(read_table(spark, data_dir, f"{kind}_files"))
    return log


def _quarantine(
    files_df: DataFrame,
    fields: Sequence[Field],
    kind: str,
    output_dir: str | None,
    strict: bool,
) -> DataFrame:
    path = f"{resolve_output_folder(files_df.sparkSession, output_dir)}/quarantine/rejected_{kind}_lines"
    with cached(
        deliveries.parse_lines(files_df, fields).select(*LINE_KEY, "reason", "raw_line")
    ) as parsed_df:
        rejected_df = write_table(deliveries.rejected_lines(parsed_df), path)
    if strict:
        require_no_violations(rejected_df, f"Lines of {kind} files cannot be loaded")
    return rejected_df
