"""The modelling table: 35 features per store-day, none of which leaks that day's sales."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions import encodings, history
from tillcast.functions.history import HISTORY_ROWS, LAG_FEATURES, ROLLING_FEATURES
from tillcast.functions.numeric import relative_change
from tillcast.operators.panel import current_days, join_stores
from tillcast.operators.quantiles import table_medians
from tillcast.sources.workspace import materialize

# The model inputs, in order. Customer counts are left out because they are not known in advance.
KNOWN_IN_ADVANCE = (
    "store_id",
    "day_of_week",
    "is_open",
    "promo",
    "school_holiday",
    "store_type_code",
    "assortment_code",
    "state_holiday_code",
    "promo_interval_code",
    "competition_distance",
    "competition_open_months",
    "promo2",
    "promo2_active",
    "promo2_in_interval",
    "cal_year",
    "cal_month",
    "cal_day",
    "week_of_year",
    "day_of_year",
    "cal_quarter",
    "is_weekend",
    "is_month_start",
    "is_month_end",
    "dow_sin",
    "dow_cos",
    "month_sin",
    "month_cos",
)
HISTORY_FEATURES = (*LAG_FEATURES, *ROLLING_FEATURES)
FEATURES = (*KNOWN_IN_ADVANCE, *HISTORY_FEATURES)

# The features that can be null. All others are derived from the key or have a code for "unknown".
NULLABLE_FEATURES = (
    "day_of_week",
    "is_open",
    "promo",
    "school_holiday",
    "competition_distance",
    "promo2",
    "dow_sin",
    "dow_cos",
    *HISTORY_FEATURES,
)


def encode_current_days(reports: DataFrame) -> DataFrame:
    """Return the current row per store-day, with ``state_holiday_code`` in place of the holiday string.

    Encoding first leaves only numeric columns, so Spark can deduplicate the reports without a sort.
    """
    return current_days(with_holiday_code(reports))


def with_holiday_code(df: DataFrame) -> DataFrame:
    """Replace ``state_holiday`` with its code, unless it is already encoded."""
    if "state_holiday" not in df.columns:
        return df
    return df.withColumn("state_holiday_code", encodings.holiday_code()).drop(
        "state_holiday"
    )


def store_weights(coverage: DataFrame, stores: DataFrame) -> DataFrame:
    """Materialize each reporting store's coverage together with its competition distance."""
    return materialize(
        join_stores(coverage, stores).select(*coverage.columns, "competition_distance")
    )


def median_distance(weights: DataFrame) -> float | None:
    """Compute the median distance over all store-days from :func:`store_weights`, to impute missing distances."""
    return table_medians(weights, ["competition_distance"], weight="reported_days")[
        "competition_distance"
    ]


def with_advance_features(
    days: DataFrame,
    stores: DataFrame,
    distance_fill: float | None,
    match_sept: bool = False,
) -> DataFrame:
    """Add the features that are known in advance: store attributes, calendar and promotions."""
    return join_stores(with_holiday_code(days), stores).withColumns(
        {
            **encodings.store_codes(),
            **encodings.competition_fields(distance_fill),
            **encodings.recurring_promo_fields(match_sept),
            **encodings.calendar_fields(),
        }
    )


def with_distance_fill(features: DataFrame, distance_fill: float | None) -> DataFrame:
    """Replace imputed distances with a different fill value, such as a saved model's."""
    distance = F.when(F.col("distance_imputed"), distance_fill).otherwise(
        F.col("competition_distance")
    )
    return features.withColumn("competition_distance", distance)


def with_history_features(days: DataFrame) -> DataFrame:
    """Add lags and rolling statistics. Windows are row-based, so filter on date or open status only afterwards."""
    return days.withColumns(history.window_features())


def with_rolling_trend(features: DataFrame) -> DataFrame:
    """Add ``rolling_trend``: the relative difference of the one-week rolling mean from the four-week mean."""
    return features.withColumn(
        "rolling_trend",
        F.round(relative_change("rolling_mean_7", "rolling_mean_28"), 9),
    )


def with_features(
    days: DataFrame,
    stores: DataFrame,
    distance_fill: float | None,
    match_sept: bool = False,
) -> DataFrame:
    """Add all model features. Window features are computed first to keep the shuffled rows narrow."""
    return with_advance_features(
        with_history_features(days), stores, distance_fill, match_sept
    )


def feature_table(features: DataFrame) -> DataFrame:
    """Select the date, the target and the model inputs, in order."""
    return features.select("sale_date", "sales_amount", *FEATURES)


def latest_days(days: DataFrame, num_rows: int = HISTORY_ROWS) -> DataFrame:
    """Return each store's latest ``num_rows`` rows, regardless of their age."""
    latest_first = Window.partitionBy("store_id").orderBy(F.desc("sale_date"))
    return (
        days.withColumn("_age", F.row_number().over(latest_first))
        .filter(F.col("_age") <= num_rows)
        .drop("_age")
    )


def store_series(days: DataFrame) -> DataFrame:
    """Return each store's ``last_date`` and the sales ``series`` needed to compute its next day's features."""
    sorted_days = F.sort_array(F.collect_list(F.struct("sale_date", "sales_amount")))
    series = history.as_series(sorted_days["sales_amount"])
    return (
        latest_days(days)
        .groupBy("store_id")
        .agg(F.max("sale_date").alias("last_date"), series.alias("series"))
    )
