"""NumPy implementations of the daily features, for tasks that hold whole store series. NaN represents null.

Each matches its Spark expression exactly, so a model does not depend on which implementation built its features.
"""

import math
import sys
from collections.abc import Callable
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from tillcast.functions.encodings import UNSCHEDULED_PROMO_YEAR
from tillcast.functions.history import (
    FOUR_WEEKS,
    HISTORY_ROWS,
    LAG_FEATURES,
    LAGS,
    WEEK,
)

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The longest window frame, plus the day before it and the current day.
_ROLLING_LOOKBACK = FOUR_WEEKS.rows + 2
_MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)
_XXHASH_PRIMES = (
    0x9E3779B185EBCA87,
    0xC2B2AE3D27D4EB4F,
    0x165667B19E3779F9,
    0x85EBCA77C2B2AE63,
    0x27D4EB2F165667C5,
)


def to_float_array(values: pa.Array) -> np.ndarray:
    """Convert an Arrow array to a float64 NumPy array."""
    return values.to_numpy(zero_copy_only=False).astype(float, copy=False)


def pad_store_series(
    amounts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Left-pad each store's amounts with ``HISTORY_ROWS`` NaNs. Return the flat array and each day's index in it."""
    indices = np.arange(len(amounts)) + HISTORY_ROWS * np.repeat(
        np.arange(1, len(lengths) + 1), lengths
    )
    padded = np.full(len(amounts) + HISTORY_ROWS * len(lengths), np.nan)
    padded[indices] = amounts
    return padded, indices


def _lag(rows: int, line: np.ndarray, places: np.ndarray) -> np.ndarray:
    return line.take(places - rows, axis=0)


def _gather_frames(
    rows: int, line: np.ndarray, places: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the frame preceding each index in ``places`` (oldest first, nulls filled with 0) and its validity mask."""
    amounts = line.take(np.add.outer(np.arange(-rows, 0), places), axis=0)
    null_mask = np.isnan(amounts)
    return np.where(null_mask, 0.0, amounts), 1.0 - null_mask


def _should_gather_frames(line: np.ndarray, places: np.ndarray) -> bool:
    """Return whether gathering only the requested frames is cheaper than sliding a window over the whole series."""
    return 8 * np.size(places) < len(line)


def _rolling_mean(
    rows: int, min_values: int, line: np.ndarray, places: np.ndarray
) -> np.ndarray:
    """Compute the rolling mean, summing oldest first to match ``avg`` over a window."""
    if _should_gather_frames(line, places):
        total, count = (
            reduce(np.add, part, 0.0) for part in _gather_frames(rows, line, places)
        )
    else:
        valid_mask = ~np.isnan(line)
        values = np.where(valid_mask, line, 0.0)
        totals = np.zeros_like(line[rows:])
        for offset in range(rows):
            totals += values[offset : offset - rows]
        cum_counts = valid_mask.cumsum(axis=0)
        total = totals[places - rows]
        count = cum_counts[places - 1] - cum_counts[places - rows - 1]
    return total / np.where(count >= min_values, count, np.nan)


def _rolling_stddev(
    rows: int, min_values: int, line: np.ndarray, places: np.ndarray
) -> np.ndarray:
    """Compute the rolling standard deviation with Welford's algorithm, oldest first to match windowed ``stddev_samp``.

    The first pass assumes full frames and skips per-frame counts. Frames with nulls yield NaN and are then recomputed.
    """
    if _should_gather_frames(line, places):
        return _rolling_stddev_with_nulls(rows, min_values, line, places)
    mean, m2, delta, mean_update = np.zeros((4, len(line) - rows))
    for offset in range(rows):
        np.subtract(line[offset : offset - rows], mean, out=delta)
        mean += np.divide(delta, offset + 1, out=mean_update)
        delta *= np.subtract(delta, mean_update, out=mean_update)
        m2 += delta
    stddevs = np.sqrt(m2.take(places - rows) / (rows - 1))
    partial_frames = np.flatnonzero(np.isnan(stddevs))
    stddevs[partial_frames] = _rolling_stddev_with_nulls(
        rows, min_values, line, places.take(partial_frames)
    )
    return stddevs


def _rolling_stddev_with_nulls(
    rows: int, min_values: int, line: np.ndarray, places: np.ndarray
) -> np.ndarray:
    frames = _gather_frames(rows, line, places)
    count, mean, m2 = np.zeros((3, *frames[0].shape[1:]))
    for values, valid_mask in zip(*frames):
        count += valid_mask
        delta = (values - mean) * valid_mask
        mean_update = delta / np.maximum(count, 1.0)
        mean += mean_update
        m2 += delta * (delta - mean_update)
    return np.sqrt(m2 / np.where(count >= min_values, count - 1, np.nan))


# Each takes the padded series (``line``) and indices (``places``) from ``pad_store_series``
# and returns the matching column of ``history.window_features``.
HISTORY_FEATURE_FUNCTIONS = {
    **{name: partial(_lag, lag) for name, lag in zip(LAG_FEATURES, LAGS)},
    "rolling_mean_7": partial(_rolling_mean, *WEEK),
    "rolling_mean_28": partial(_rolling_mean, *FOUR_WEEKS),
    "rolling_std_28": partial(_rolling_stddev, *FOUR_WEEKS),
}


def latest_history_features(amounts: np.ndarray) -> dict[str, np.ndarray]:
    """Compute the last day's history features from an array of amounts with shape (days, stores)."""
    inputs = {
        name: amounts if name in LAG_FEATURES else amounts[-_ROLLING_LOOKBACK:]
        for name in HISTORY_FEATURE_FUNCTIONS
    }
    return {
        name: HISTORY_FEATURE_FUNCTIONS[name](series, len(series) - 1)
        for name, series in inputs.items()
    }


def weekday_fields(weekdays: np.ndarray) -> dict[str, np.ndarray]:
    """Compute the subset of ``encodings.calendar_fields`` derived from the reported weekday."""
    return {"is_weekend": 1.0 * (weekdays >= 6), **_encode_cyclical("dow", weekdays, 7)}


def date_fields(
    epoch_days: np.ndarray, stores: pa.RecordBatch, store_indices: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute calendar, competition and promotion features. ``store_indices`` maps each day to a row in ``stores``."""
    encoded = pa.array(epoch_days, pa.date32()).dictionary_encode()
    dates = encoded.dictionary
    date_indices = encoded.indices.to_numpy().astype(np.intp)
    fields_by_date = {
        "cal_year": to_float_array(pc.year(dates)),
        "cal_month": to_float_array(pc.month(dates)),
        "cal_day": to_float_array(pc.day(dates)),
        "week_of_year": to_float_array(pc.iso_week(dates)),
        "day_of_year": to_float_array(pc.day_of_year(dates)),
        "cal_quarter": to_float_array(pc.quarter(dates)),
        "is_month_start": 1.0 * (to_float_array(pc.day(dates)) == 1),
        "is_month_end": 1.0
        * (to_float_array(pc.day(dates.to_numpy(zero_copy_only=False) + 1)) == 1),
        **_encode_cyclical("month", to_float_array(pc.month(dates)), 12),
    }
    fields = {
        name: values.take(date_indices) for name, values in fields_by_date.items()
    }

    years = np.nan_to_num(
        fields["cal_year"]
        - to_float_array(stores["competition_since_year"]).take(store_indices)
    )
    months = fields["cal_month"] - to_float_array(
        stores["competition_since_month"].fill_null(1)
    ).take(store_indices)
    promo_year = to_float_array(
        stores["promo2_since_year"].fill_null(UNSCHEDULED_PROMO_YEAR)
    ).astype(np.int64)
    year_start = (
        (promo_year - 1970)
        .astype("datetime64[Y]")
        .astype("datetime64[D]")
        .astype(np.int64)
    )
    promo_start = year_start + 7 * (
        to_float_array(stores["promo2_since_week"].fill_null(1)) - 1
    )
    has_promo = (
        (to_float_array(stores["promo2"]) == 1)
        & (promo_year >= 1)
        & (promo_year <= 9999)
    )
    started = epoch_days >= np.where(has_promo, promo_start, np.inf).take(store_indices)
    cycles = [
        (cycle or "").split(",") for cycle in stores["promo_interval"].to_pylist()
    ]
    is_promo_month = np.array(
        [[month in cycle for month in _MONTHS] for cycle in cycles]
    )
    return fields | {
        "competition_open_months": np.maximum(12 * years + months, 0.0),
        "promo2_active": 1.0 * started,
        "promo2_in_interval": 1.0
        * (
            started
            & is_promo_month[store_indices, fields["cal_month"].astype(np.intp) - 1]
        ),
    }


def murmur3(store_ids: np.ndarray, epoch_days: np.ndarray) -> np.ndarray:
    """Compute Spark's ``hash(store_id, sale_date)``, which seeds each row's random draws."""
    state = np.uint32(42)
    for words in ((store_ids, store_ids >> 32), (epoch_days,)):
        for word in words:
            mixed = _rotate_left(word.astype(np.uint32) * 0xCC9E2D51, 15) * 0x1B873593
            state = _rotate_left(state ^ mixed, 13) * 5 + 0xE6546B64
        state = _avalanche(
            state ^ 4 * len(words), (16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)
        )
    return state.view(np.int32)


def xxhash64(store_ids: np.ndarray, epoch_days: np.ndarray) -> np.ndarray:
    """Compute Spark's ``xxhash64(store_id, sale_date)``, which is used to sample rows."""
    p1, p2, p3, p4, p5 = map(np.uint64, _XXHASH_PRIMES)
    steps = ((33, p2), (29, p3), (32, 1))
    state = (p5 + np.uint64(42 + 8)) ^ _rotate_left(
        store_ids.astype(np.uint64) * p2, 31
    ) * p1
    state = _avalanche(_rotate_left(state, 27) * p1 + p4, *steps)
    state = (state + p5 + 4) ^ epoch_days.astype(np.uint32).astype(np.uint64) * p1
    return _avalanche(_rotate_left(state, 23) * p2 + p3, *steps).view(np.int64)


def _rotate_left(words: np.ndarray, bits: int) -> np.ndarray:
    return words << bits | words >> 8 * words.itemsize - bits


def _avalanche(words: np.ndarray, *steps: tuple[int, int]) -> np.ndarray:
    for shift, factor in steps:
        words = (words ^ words >> shift) * factor
    return words


def _encode_cyclical(
    prefix: str, positions: np.ndarray, period: int
) -> dict[str, np.ndarray]:
    def build_lookup(trig_fn: Callable[[float], float]) -> np.ndarray:
        return np.array(
            [
                *[
                    float(f"{trig_fn(math.tau * step / period):z.6f}")
                    for step in range(period)
                ],
                np.nan,
            ]
        )

    idx = np.where(
        np.isnan(positions), period, np.nan_to_num(positions).astype(np.intp) % period
    )
    return {
        f"{prefix}_sin": build_lookup(math.sin).take(idx),
        f"{prefix}_cos": build_lookup(math.cos).take(idx),
    }
