"""Null-aware arithmetic shared by all reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinities with null. Spark would otherwise rank NaN above every number."""
    return F.when(F.abs(value) < float("inf"), value)


def clip_at_zero(value: Column) -> Column:
    """Clip negative values to zero. Unlike ``greatest``, this preserves nulls."""
    return F.when(value < 0, 0.0).otherwise(value)


def relative_change(value: Column | str, base: Column | str) -> Column:
    """Return ``value / base - 1``, or null if the base is zero."""
    return F.try_divide(value, base) - 1


def total(value: Column | str) -> Column:
    """Sum the group's non-null values, returning zero if there are none."""
    return F.coalesce(F.sum(value), F.lit(0))


def has_multiple_values(value: Column | str) -> Column:
    """Return whether the group has more than one distinct value.

    Checking the variance is unreliable because merging partial aggregates introduces rounding error.
    """
    return F.min(value) < F.max(value)


def correlation(x: Column | str, y: Column | str) -> Column:
    """Return the group's Pearson correlation, or null if either column is constant.

    Both columns must be null on the same rows.
    """
    return F.when(
        has_multiple_values(x) & has_multiple_values(y),
        F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)),
    )


def linear_fit(y: str, x: str) -> list[Column]:
    """Return aggregates for the least-squares ``slope`` and ``intercept``. Both are null if x is constant."""
    return [
        F.when(has_multiple_values(x), F.regr_slope(y, x)).alias("slope"),
        F.when(has_multiple_values(x), F.regr_intercept(y, x)).alias("intercept"),
    ]
