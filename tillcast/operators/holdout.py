"""Time-based split into training rows and a final validation period."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.dates import date_literal, period_start
from tillcast.functions.history import LAG_FEATURES
from tillcast.functions.trading import is_trading
from tillcast.operators.features import with_history_features
from tillcast.operators.panel import current_days, latest_date

HOLDOUT_DAYS = 42
TRAIN = "train"
VALIDATION = "validation"


def split_history(reports: DataFrame, holdout_days: int = HOLDOUT_DAYS) -> DataFrame:
    """Return the current store-days with history features and ``split``. Validation ends on the latest date."""
    cutoff = period_start(latest_date(reports), holdout_days)
    return with_split(with_history_features(current_days(reports)), cutoff)


def with_split(features: DataFrame, cutoff: date | None) -> DataFrame:
    """Add ``split``: train before the cutoff, validation on or after it.

    It is null for rows excluded from modelling: non-trading days and days missing the longest lag.
    """
    return in_period(
        features,
        F.when(F.col("sale_date") < date_literal(cutoff), TRAIN).otherwise(VALIDATION),
    )


def in_period(features: DataFrame, split_label: Column) -> DataFrame:
    """Like :func:`with_split`, but with an explicit label. A literal lets Spark prune rows for the other split."""
    is_eligible = is_trading() & F.isnotnull(LAG_FEATURES[-1])
    return features.withColumn("split", F.when(is_eligible, split_label))


def eligible_rows(df: DataFrame) -> DataFrame:
    """Return the rows assigned to either split."""
    return df.filter("split IS NOT NULL")


def train_rows(df: DataFrame) -> DataFrame:
    """Return the rows in the training split."""
    return df.filter(f"split = '{TRAIN}'")


def validation_rows(df: DataFrame) -> DataFrame:
    """Return the rows in the validation split."""
    return df.filter(f"split = '{VALIDATION}'")


def split_sizes(df: DataFrame) -> dict[str, int]:
    """Count the rows in each split, as ``training_rows`` and ``validation_rows``."""
    sizes = df.selectExpr(
        f"count_if(split = '{TRAIN}') AS training_rows",
        f"count_if(split = '{VALIDATION}') AS validation_rows",
    )
    return sizes.first().asDict()
