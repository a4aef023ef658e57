"""Row-level model features for the store-day panel."""

import math
from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Category codes are fixed so that a saved model stays valid when the data changes.
STORE_TYPE_CODES = {"a": 0, "b": 1, "c": 2, "d": 3}
ASSORTMENT_CODES = {"a": 0, "b": 1, "c": 2}
STATE_HOLIDAY_CODES = {"0": 0, "a": 1, "b": 2, "c": 3}
PROMO_INTERVAL_CODES = {
    "missing": 0,
    "Jan,Apr,Jul,Oct": 1,
    "Feb,May,Aug,Nov": 2,
    "Mar,Jun,Sept,Dec": 3,
}
UNKNOWN_CODE = -1

PROMO_CYCLES = tuple(
    months for months, code in PROMO_INTERVAL_CODES.items() if code > 0
)

# Far-future sentinel year for recurring promotions with no start year.
UNSCHEDULED_PROMO_YEAR = 2099


def encode(
    col_name: str, codes: Mapping[str, int], null_code: int = UNKNOWN_CODE
) -> Column:
    """Label-encode a string column. Non-null values without an exact match map to ``UNKNOWN_CODE``."""
    value = F.col(col_name)
    encoded = F.when(value.isNull(), null_code)
    for category, code in codes.items():
        encoded = encoded.when(value == category, code)
    return encoded.otherwise(UNKNOWN_CODE)


def holiday_code() -> Column:
    """Encode ``state_holiday``, treating null as no holiday."""
    return encode("state_holiday", STATE_HOLIDAY_CODES, null_code=0)


def store_codes() -> dict[str, Column]:
    """Encode the store's type, assortment and promotion cycle."""
    return {
        "store_type_code": encode("store_type", STORE_TYPE_CODES),
        "assortment_code": encode("assortment", ASSORTMENT_CODES),
        "promo_interval_code": encode(
            "promo_interval", PROMO_INTERVAL_CODES, null_code=0
        ),
    }


def calendar_fields() -> dict[str, Column]:
    """Return date parts of ``sale_date`` and weekday encodings. The reported ``day_of_week`` is used as is."""
    return {
        "cal_year": F.year("sale_date"),
        "cal_month": F.month("sale_date"),
        "cal_day": F.dayofmonth("sale_date"),
        "week_of_year": F.weekofyear("sale_date"),
        "day_of_year": F.dayofyear("sale_date"),
        "cal_quarter": F.quarter("sale_date"),
        "is_weekend": _flag("day_of_week >= 6"),
        "is_month_start": _flag("dayofmonth(sale_date) = 1"),
        "is_month_end": _flag("sale_date = last_day(sale_date)"),
        "dow_sin": _encode_cyclical("day_of_week", 7, math.sin),
        "dow_cos": _encode_cyclical("day_of_week", 7, math.cos),
        "month_sin": _encode_cyclical("month(sale_date)", 12, math.sin),
        "month_cos": _encode_cyclical("month(sale_date)", 12, math.cos),
    }


def competition_fields(distance_fill: float | None) -> dict[str, Column]:
    """Return the competitor's distance, imputed where null, and the months since it opened.

    A null opening month defaults to January, and a null opening year to the year of ``sale_date``.
    """
    years = "coalesce(year(sale_date) - bigint(competition_since_year), 0)"
    months = "month(sale_date) - bigint(coalesce(competition_since_month, 1))"
    return {
        "competition_distance": F.coalesce(
            "competition_distance", F.lit(distance_fill)
        ),
        "distance_imputed": F.isnull("competition_distance"),
        "competition_open_months": F.expr(
            f"double(greatest(12 * {years} + {months}, 0))"
        ),
    }


def recurring_promo_fields(match_sept: bool = False) -> dict[str, Column]:
    """Flag whether the recurring promotion has started, and whether the date falls in one of its months.

    Start weeks count from 1 January; they are not ISO weeks. Months match by their three-letter
    names, so the March cycle's ``Sept`` counts as September only with ``match_sept``.
    """
    promo_year = f"coalesce(promo2_since_year, {UNSCHEDULED_PROMO_YEAR})"
    year_start = f"make_date(if({promo_year} >= 1 AND {promo_year} <= 9999, {promo_year}, NULL), 1, 1)"
    offset_days = "7 * (bigint(coalesce(promo2_since_week, 1)) - 1)"
    started = f"promo2 = 1 AND datediff(sale_date, {year_start}) >= {offset_days}"

    is_promo_month = "find_in_set(monthname(sale_date), promo_interval) > 0"
    if match_sept:
        is_promo_month += (
            " OR (month(sale_date) = 9 AND find_in_set('Sept', promo_interval) > 0)"
        )
    return {
        "promo2_active": _flag(started),
        "promo2_in_interval": _flag(f"{started} AND ({is_promo_month})"),
    }


def _flag(condition: str) -> Column:
    """Return 1 where the condition is true, and 0 where it is false or null."""
    return F.expr(f"if({condition}, 1, 0)")


def _encode_cyclical(
    position: str, period: int, trig_fn: Callable[[float], float]
) -> Column:
    """Return ``trig_fn(2 * pi * position / period)`` to six decimals, using a precomputed lookup array."""
    lookup_values = ", ".join(
        f"{trig_fn(math.tau * step / period):z.6f}D" for step in range(period)
    )
    return F.expr(f"get(array({lookup_values}), pmod({position}, {period}))")
