"""Feature groups, the full feature table and model training datasets."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.concurrency import run_concurrently
from tillcast.functions import encodings
from tillcast.functions.history import LAG_FEATURES, ROLLING_FEATURES
from tillcast.operators import backtests, features, holdout, scaling
from tillcast.operators.features import FEATURES
from tillcast.operators.holdout import HOLDOUT_DAYS
from tillcast.operators.panel import current_days, join_stores, store_coverage
from tillcast.operators.selection import TAIL_ROWS, last_rows
from tillcast.sources import files
from tillcast.sources.schemas import DAY_KEY
from tillcast.sources.tables import read_table, read_tables
from tillcast.sources.workspace import (
    resolve_output_folder,
    releasing_intermediates,
    get_checkpoint_folder,
    create_small_dataframe,
    write_table,
)


def build_feature_table(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write and return the ``features`` table, with the target and 35 model inputs for each store-day.

    ``features.json`` records the feature order and distance fill value so that new days are scored consistently.
    The written table also includes customer counts and an imputed-distance flag so that backtests can reuse it.
    """
    reports, stores = read_tables(spark, data_dir, "store_days", "store_master")
    data = backtests.build_modelling_data(reports, stores)
    output_folder = resolve_output_folder(spark, output_dir)
    written_df = write_table(
        data.rows.select(*backtests.MODELLING_COLUMNS), f"{output_folder}/features"
    )
    files.write_json(
        spark,
        f"{output_folder}/features.json",
        {"features": FEATURES, "distance_fill": data.distance_fill},
    )
    return features.feature_table(written_df)


def load_modelling_data(
    spark: SparkSession, data_dir: str, features_dir: str | None = None
) -> backtests.ModellingData:
    """Load the :func:`build_feature_table` output from ``features_dir``, or compute the features if it is None."""
    if features_dir is None:
        return backtests.prepare_modelling_data(
            *read_tables(spark, data_dir, "store_days", "store_master")
        )
    table_path = f"{features_dir}/features"
    metadata_path = f"{features_dir}/features.json"
    files.require_paths(
        spark, {"feature table": table_path, "its description": metadata_path}
    )
    get_checkpoint_folder(spark)
    return backtests.from_features(
        spark.read.parquet(table_path),
        files.read_json(spark, metadata_path)["distance_fill"],
    )


def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each store-day's store type, assortment, holiday and promotion interval using fixed codes."""
    reports, stores = read_tables(spark, data_dir, "store_days", "store_master")
    encoded_df = join_stores(features.encode_current_days(reports), stores).withColumns(
        encodings.store_codes()
    )
    return encoded_df.select(
        *DAY_KEY,
        "store_type_code",
        "assortment_code",
        "state_holiday_code",
        "promo_interval_code",
    )


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store-day's calendar fields, weekend and month start/end flags, and cyclical encodings."""
    days = current_days(read_table(spark, data_dir, "store_days"))
    fields = encodings.calendar_fields()
    return days.withColumns(fields).select(*DAY_KEY, *fields)


def competition_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store-day's competitor distance (median-imputed) and months since the competitor opened."""
    reports, stores = read_tables(spark, data_dir, "store_days", "store_master")
    fields = encodings.competition_fields(_compute_distance_fill(reports, stores))
    return (
        join_stores(current_days(reports), stores)
        .withColumns(fields)
        .select(*DAY_KEY, *fields)
    )


def promo2_features(
    spark: SparkSession, data_dir: str, *, match_sept: bool = False
) -> DataFrame:
    """Flag whether the recurring promotion has started by each store-day and the date is in a promotion month."""
    reports, stores = read_tables(spark, data_dir, "store_days", "store_master")
    fields = encodings.recurring_promo_fields(match_sept)
    return (
        join_stores(current_days(reports), stores)
        .withColumns(fields)
        .select(*DAY_KEY, "promo2", *fields)
    )


def sales_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store-day's sales with lags of 1, 7, 14, 28 and 56 reported days."""
    days = current_days(read_table(spark, data_dir, "store_days"))
    return features.with_history_features(days).select(
        *DAY_KEY, "sales_amount", *LAG_FEATURES
    )


def rolling_sales_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rolling mean, standard deviation and trend of sales before each store-day."""
    days = features.with_history_features(
        current_days(read_table(spark, data_dir, "store_days"))
    )
    return features.with_rolling_trend(days).select(
        *DAY_KEY, *ROLLING_FEATURES, "rolling_trend"
    )


def holdout_split(
    spark: SparkSession, data_dir: str, *, holdout_days: int = HOLDOUT_DAYS
) -> DataFrame:
    """Return trading days with a full history, labelled train or validation, with the log-transformed target."""
    eligible_df = holdout.eligible_rows(
        holdout.split_history(read_table(spark, data_dir, "store_days"), holdout_days)
    )
    return eligible_df.select(
        *DAY_KEY, "split", "sales_amount", F.log1p("sales_amount").alias("log_sales")
    )


def training_tail(
    spark: SparkSession, data_dir: str, *, rows: int = TAIL_ROWS
) -> DataFrame:
    """Return the last training rows in store and date order, for fitting a quick benchmark."""
    reports = read_table(spark, data_dir, "store_days")
    train_df = holdout.train_rows(holdout.split_history(reports)).select(
        *DAY_KEY, "sales_amount"
    )
    return last_rows(train_df, reports, rows).select(
        *DAY_KEY, "from_end", "sales_amount"
    )


@releasing_intermediates()
def feature_scaling_stats(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Return each feature's fill value, mean and scale, fitted on the training split only.

    Also impute and standardize both splits with these statistics and write them to ``scaled_features``.
    """
    data = backtests.prepare_modelling_data(
        *read_tables(spark, data_dir, "store_days", "store_master")
    )
    fill_values, profile = run_concurrently(
        spark,
        partial(scaling.median_fill, data.train, FEATURES),
        scaling.feature_profile(data.train).collect,
    )
    scaler = scaling.fit_standard_scaling(profile, fill_values)

    # store_id is also a feature and gets scaled, so alias the original to keep it as a key.
    passthrough_columns = [
        F.col("store_id").alias("store_key"),
        "sale_date",
        "split",
        "sales_amount",
    ]
    scaled_df = holdout.eligible_rows(data.rows).select(
        *passthrough_columns, *map(scaler.apply, FEATURES)
    )
    write_table(
        scaled_df, f"{resolve_output_folder(spark, output_dir)}/scaled_features"
    )

    records = [
        {
            "feature": row.feature,
            "feature_no": FEATURES.index(row.feature) + 1,
            "null_count": row.null_count,
            "fill_value": scaler.fill[row.feature],
            "center": scaler.center[row.feature],
            "spread": scaler.spread[row.feature],
        }
        for row in profile
    ]
    schema = "feature STRING, feature_no INT, null_count BIGINT, fill_value DOUBLE, center DOUBLE, spread DOUBLE"
    return create_small_dataframe(spark, records, schema)


def approx_feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature's training median in a single pass, without materializing the features."""
    data = backtests.build_modelling_data(
        *read_tables(spark, data_dir, "store_days", "store_master")
    )
    return scaling.approximate_median_fill(data.train)


def feature_drift(
    spark: SparkSession, data_dir: str, *, recent_days: int = HOLDOUT_DAYS
) -> DataFrame:
    """Compare each feature's recent mean and null rate with those of the training period."""
    data = backtests.build_modelling_data(
        *read_tables(spark, data_dir, "store_days", "store_master"), recent_days
    )
    return scaling.feature_drift(data.rows)


def _compute_distance_fill(reports: DataFrame, stores: DataFrame) -> float | None:
    return features.median_distance(
        features.store_weights(store_coverage(reports), stores)
    )
