"""Predicates and aggregates based on a store-day's open flag and sales amount."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillcast.functions.numeric import relative_change


def is_open() -> Column:
    """Return whether the store is flagged as open, regardless of sales."""
    return F.col("is_open") == 1


def is_closed() -> Column:
    """Return whether the store is flagged as closed. A null status is neither open nor closed."""
    return F.col("is_open") == 0


def is_trading() -> Column:
    """Return whether the store was open with positive sales. Models and most averages use only these days."""
    return is_open() & (F.col("sales_amount") > 0)


def status_conflicts() -> dict[str, Column]:
    """Return named predicates that detect conflicts between the open flag and the sales amount."""
    return {
        "sales_while_closed": is_closed() & (F.col("sales_amount") > 0),
        "zero_sales_while_open": is_open() & (F.col("sales_amount") <= 0),
    }


def zero_when_closed(forecast: Column) -> Column:
    """Set the forecast to zero on days when the store is closed."""
    return F.when(is_closed(), 0.0).otherwise(forecast)


def promo_average(promo_flag: int) -> Column:
    """Return the group's mean sales on trading days with the given promotion flag."""
    return F.avg(
        F.when(is_trading() & (F.col("promo") == promo_flag), F.col("sales_amount"))
    )


def promo_lift() -> Column:
    """Return the group's relative lift in mean sales on promotion days. This is an association, not a causal effect."""
    return relative_change(promo_average(1), promo_average(0))
