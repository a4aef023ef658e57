"""Tests comparing rolling statistics of store histories with a reference loop over each day's window."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tillcast.functions.day_arrays import HISTORY_FEATURE_FUNCTIONS, pad_store_series
from tillcast.operators import store_histories


def mean_and_stddev(window):
    total = count = mean = sum_sq_dev = 0.0
    for value in window[~np.isnan(window)].tolist():
        total = total + value
        count = count + 1
        delta = value - mean
        mean = mean + delta / count
        sum_sq_dev = sum_sq_dev + delta * (delta - delta / count)
    return (
        (total / count, math.sqrt(sum_sq_dev / (count - 1)))
        if count >= 7
        else (math.nan, math.nan)
    )


@pytest.mark.parametrize("every", [1, 40])
@pytest.mark.parametrize("missing_share", [0, 0.02, 0.7])
def test_rolling_stats_match_reference_for_dense_and_sparse_indices(
    every, missing_share
):
    rng = np.random.default_rng(1)
    amounts = np.where(
        rng.random(900) < missing_share, np.nan, rng.lognormal(8, 1, 900)
    )
    padded_series, indices = pad_store_series(amounts, np.array([500, 3, 397]))
    actual = [
        HISTORY_FEATURE_FUNCTIONS[name](padded_series, indices[::every])
        for name in ("rolling_mean_28", "rolling_std_28")
    ]
    expected = [
        mean_and_stddev(padded_series[index - 28 : index]) for index in indices[::every]
    ]
    np.testing.assert_array_equal(np.transpose(actual), expected)


def test_sparse_indices_skip_unrequested_windows():
    padded_series, indices = pad_store_series(
        np.append(np.full(500, 1e308), np.full(29, 5.0)), np.array([529])
    )
    with np.errstate(over="raise"):
        actual = [
            HISTORY_FEATURE_FUNCTIONS[name](padded_series, indices[-1:]).item()
            for name in ("rolling_mean_28", "rolling_std_28")
        ]
    assert actual == [5.0, 0.0]


@pytest.mark.parametrize("kind", [pa.binary(), pa.large_binary()])
def test_unpacking_amounts_is_zero_copy(kind):
    entry_dtype = store_histories._ENTRY_DTYPES["sales_amount"]
    packed = pa.array(
        [
            np.array([(size, False)] * size, entry_dtype).tobytes()
            for size in (1, 2, 3, 4)
        ],
        kind,
    )
    entries, lengths = store_histories._unpack("sales_amount", packed[1:3])
    assert (entries["value"].tolist(), lengths.tolist()) == ([2, 2, 3, 3, 3], [2, 3])
    assert np.shares_memory(entries, np.frombuffer(packed.buffers()[2], np.uint8))
