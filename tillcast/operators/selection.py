"""Top-N row selection for the plot sample and the tail of the training data."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.trading import is_trading
from tillcast.operators.panel import current_days
from tillcast.sources.schemas import DAY_KEY
from tillcast.sources.workspace import materialize

SAMPLE_SIZE = 30_000
SAMPLE_SEED = 42
TAIL_ROWS = 50_000

_INITIAL_MARGIN = 2
_MARGIN_GROWTH_FACTOR = 4
_MAX_FRACTION = 0.25


def sample_trading_days(
    reports: DataFrame, size: int = SAMPLE_SIZE, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Sample the ``size`` trading days with the lowest hash values.

    The hash depends only on the seed and the store-day key, so the sample is deterministic across runs and clusters.
    """
    key_hash = F.md5(
        F.concat_ws(
            "|", F.lit(seed), "store_id", F.date_format("sale_date", "yyyy-MM-dd")
        )
    )

    def build_hash_filter(fraction: float) -> Column:
        return F.col("ticket") < f"{int(fraction * 2**128):032x}"

    trading_days = (
        current_days(reports)
        .filter(is_trading())
        .select(*DAY_KEY, "sales_amount", key_hash.alias("ticket"))
    )
    return first_rows(
        trading_days, ["ticket", *DAY_KEY], size, build_hash_filter, reports.count()
    ).drop("ticket")


def last_rows(df: DataFrame, source_df: DataFrame, count: int = TAIL_ROWS) -> DataFrame:
    """Return the last ``count`` rows in store and date order, with a reverse row number in ``from_end``.

    This selects the highest store IDs, not the latest dates. ``source_df`` is the materialized table that
    ``df`` derives from; it is only used to estimate the store ID threshold.
    """

    def build_store_filter(fraction: float) -> Column:
        return (
            F.col("store_id")
            >= source_df.agg(F.percentile_approx("store_id", 1 - fraction)).first()[0]
        )

    descending_order = [F.desc("store_id"), F.desc("sale_date")]
    tail = first_rows(
        df, descending_order, count, build_store_filter, source_df.count()
    )
    return tail.withColumn(
        "from_end", F.row_number().over(Window.orderBy(descending_order))
    )


def first_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    count: int,
    prefilter: Callable[[float], Column],
    estimated_rows: int,
) -> DataFrame:
    """Return exactly the first ``count`` rows in the given sort order.

    By default, Spark sends the first ``count`` rows of every partition to a single task. To reduce that load,
    apply ``prefilter(fraction)``, a predicate matching roughly that fraction of rows from the start of the
    sort order. The fraction grows until enough rows match, falling back to the unfiltered input if needed.
    """
    if count < 1:
        raise ValueError(f"At least one row must be picked, got {count}")
    fraction = _INITIAL_MARGIN * count / max(estimated_rows, 1)
    while fraction < _MAX_FRACTION:
        candidates = materialize(df.filter(prefilter(fraction)))
        if candidates.count() >= count:
            return candidates.orderBy(*order_by).limit(count)
        fraction *= _MARGIN_GROWTH_FACTOR
    return df.orderBy(*order_by).limit(count)
