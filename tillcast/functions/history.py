"""Lag features, rolling statistics and baseline forecasts from a store's sales history.

History is measured in reported rows, not calendar days, and includes closed days. A null amount
occupies a row but is excluded from aggregates. There are two equivalent implementations: window
functions for historical days, and array expressions over a *series* for the next day. A series is
an array of a store's latest amounts, oldest first, with at least ``HISTORY_ROWS`` entries.
"""

from typing import NamedTuple

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from tillcast.functions.numeric import clip_at_zero


class WindowFrame(NamedTuple):
    """The number of preceding rows in a window frame and the minimum number of non-null values required."""

    rows: int
    min_values: int


LAGS = (1, 7, 14, 28, 56)
WEEK = WindowFrame(rows=7, min_values=3)
FOUR_WEEKS = WindowFrame(rows=28, min_values=7)

# Maximum lookback of any feature, in rows.
HISTORY_ROWS = max(LAGS)

LAG_FEATURES = tuple(f"sales_lag_{lag}" for lag in LAGS)
ROLLING_FEATURES = ("rolling_mean_7", "rolling_mean_28", "rolling_std_28")

SEASONAL_NAIVE = "seasonal_naive_7d"
ROLLING_MEAN = "rolling_mean_28d"
BASELINES = (SEASONAL_NAIVE, ROLLING_MEAN)


def store_date_window() -> WindowSpec:
    """Return a window partitioned by store and ordered by date. One row per date keeps partition size bounded."""
    return Window.partitionBy("store_id").orderBy("sale_date")


def window_features() -> dict[str, Column]:
    """Return lags and rolling statistics of ``sales_amount``. All frames exclude the current row."""
    amount = F.col("sales_amount")
    store_window = store_date_window()

    def rolling_agg(agg_expr: Column, frame: WindowFrame) -> Column:
        rolling_window = store_window.rowsBetween(-frame.rows, -1)
        return F.when(
            F.count(amount).over(rolling_window) >= frame.min_values,
            agg_expr.over(rolling_window),
        )

    return {
        **{
            name: F.lag(amount, lag).over(store_window)
            for name, lag in zip(LAG_FEATURES, LAGS)
        },
        "rolling_mean_7": rolling_agg(F.avg(amount), WEEK),
        "rolling_mean_28": rolling_agg(F.avg(amount), FOUR_WEEKS),
        "rolling_std_28": rolling_agg(F.stddev_samp(amount), FOUR_WEEKS),
    }


def series_features(series: Column) -> dict[str, Column]:
    """Return the :func:`window_features` for the day after the series ends."""
    return {
        **{name: _series_lag(series, lag) for name, lag in zip(LAG_FEATURES, LAGS)},
        "rolling_mean_7": _series_mean(series, WEEK),
        "rolling_mean_28": _series_mean(series, FOUR_WEEKS),
        "rolling_std_28": _series_stddev(series, FOUR_WEEKS),
    }


def as_series(amounts: Column) -> Column:
    """Return the last ``HISTORY_ROWS`` elements of an array of amounts, left-padded with nulls."""
    padding = F.array_repeat(F.lit(None).cast("double"), HISTORY_ROWS)
    return F.coalesce(
        F.slice(F.concat(padding, amounts), -HISTORY_ROWS, HISTORY_ROWS), padding
    )


def advance_series(series: Column, amount: Column) -> Column:
    """Advance the series by one day, dropping the oldest entry and appending ``amount``."""
    return F.concat(F.slice(series, 2, HISTORY_ROWS - 1), F.array(amount))


def baseline_forecasts(
    lag_7: Column, mean_28: Column, fallback: float | None = None
) -> dict[str, Column]:
    """Return both baselines by name. Each falls back to the next simpler estimate when history is insufficient."""
    return {
        SEASONAL_NAIVE: clip_at_zero(F.coalesce(lag_7, mean_28, F.lit(fallback))),
        ROLLING_MEAN: clip_at_zero(F.coalesce(mean_28, F.lit(fallback))),
    }


def series_baselines(
    series: Column, fallback: float | None = None
) -> dict[str, Column]:
    """Return the :func:`baseline_forecasts` for the day after the series ends."""
    return baseline_forecasts(
        _series_lag(series, WEEK.rows), _series_mean(series, FOUR_WEEKS), fallback
    )


def _series_lag(series: Column, lag: int) -> Column:
    return F.element_at(series, -lag)


def _series_frame(series: Column, frame: WindowFrame) -> Column:
    return F.slice(series, -frame.rows, frame.rows)


def _series_mean(series: Column, frame: WindowFrame) -> Column:
    values = _series_frame(series, frame)
    total = F.aggregate(values, F.lit(0.0), lambda acc, x: F.coalesce(acc + x, acc))
    count_or_null = F.aggregate(
        values,
        F.lit(0),
        lambda count, x: F.when(x.isNull(), count).otherwise(count + 1),
        lambda count: F.when(count >= frame.min_values, count),
    )
    return total / count_or_null


def _series_stddev(series: Column, frame: WindowFrame) -> Column:
    """Compute the sample standard deviation with Welford's algorithm, which gives exactly zero for constant input."""

    def make_state(count: Column, mean: Column, m2: Column) -> Column:
        return F.struct(count.alias("count"), mean.alias("mean"), m2.alias("squares"))

    def update(acc: Column, value: Column) -> Column:
        count = acc["count"] + 1
        delta = value - acc["mean"]
        return make_state(
            count,
            acc["mean"] + delta / count,
            acc["squares"] + delta * (delta - delta / count),
        )

    def finish(acc: Column) -> Column:
        return F.when(
            acc["count"] >= frame.min_values,
            F.sqrt(acc["squares"] / (acc["count"] - 1)),
        )

    zero = F.lit(0.0)
    return F.aggregate(
        F.array_compact(_series_frame(series, frame)),
        make_state(zero, zero, zero),
        update,
        finish,
    )
