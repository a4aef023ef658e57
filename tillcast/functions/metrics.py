"""Forecast accuracy metrics over the ``actual`` and ``predicted`` columns.

Negative predictions are clipped to zero. Ratios are expressed as fractions and are null when undefined.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillcast.functions.numeric import clip_at_zero

_ERROR = "(actual - if(predicted < 0, 0D, predicted))"
_MEAN_SQUARED_ERROR = f"avg({_ERROR} * {_ERROR})"

_FORMULAS = {
    "mae": f"avg(abs({_ERROR}))",
    "rmse": f"sqrt({_MEAN_SQUARED_ERROR})",
    "wape": f"try_divide(sum(abs({_ERROR})), sum(abs(actual)))",
    "rmspe": f"sqrt(avg(pow(try_divide({_ERROR}, actual), 2)))",
    "bias": f"try_divide(sum(-{_ERROR}), sum(actual))",
    # A constant target has zero variance, so R2 is 1 for a perfect forecast and 0 otherwise.
    "r2": f"""CASE WHEN count(actual) < 2 THEN NULL
                   WHEN min(actual) = max(actual) THEN double(every({_ERROR} = 0))
                   ELSE 1 - try_divide({_MEAN_SQUARED_ERROR}, var_pop(actual)) END""",
}

METRIC_NAMES = tuple(_FORMULAS)


def residual() -> Column:
    """Return actual minus predicted sales. A positive value indicates an under-forecast."""
    return F.expr(_ERROR)


def metric_aggregates(*names: str) -> list[Column]:
    """Return aggregate expressions for the given metrics (all by default), aliased by metric name."""
    return [F.expr(_FORMULAS[name]).alias(name) for name in names or METRIC_NAMES]


def prediction_interval_bounds(
    lower_offset: Column, upper_offset: Column
) -> dict[str, Column]:
    """Add residual offsets to the prediction to get interval bounds, clipped so that ``0 <= lower <= upper``."""
    lower = clip_at_zero(F.col("predicted") + lower_offset)
    return {
        "prediction_lower": lower,
        "prediction_upper": F.greatest(F.col("predicted") + upper_offset, lower),
    }
