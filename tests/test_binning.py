"""Tests for feature binning and the row sampling used to choose tree split thresholds."""

import numpy as np
import pyarrow as pa
import pytest

from tillcast.functions import day_arrays
from tillcast.operators import packed_trees, store_histories

RNG = np.random.default_rng(1)
EDGES = {
    "none": [],
    "few": [-1.5, 0.0, 2.5],
    "many": np.sort(RNG.lognormal(8, 1, 255)),
    "outlier": [*range(20), 1e300],
    "neighbours": 1e15 + np.arange(20) / 8,
    "tiny": np.arange(20) * 5e-324,
    "vast": np.arange(-10, 11) * 1.7e307,
    "infinite": [*range(20), np.inf],
}


@pytest.mark.parametrize("name", EDGES)
def test_binner_matches_searchsorted(name):
    edges = np.array(EDGES[name], float)
    extremes = [-np.inf, -1e308, -0.0, 1e308, np.inf, np.nan]
    adjacent_values = [
        np.nextafter(edges, direction) for direction in (-np.inf, np.inf)
    ]
    values = np.concatenate(
        [edges, *adjacent_values, extremes, np.linspace(-50, 50_000, 9000)]
    )
    np.testing.assert_array_equal(
        packed_trees._make_binner(edges)(values), np.searchsorted(edges, values)
    )


def test_features_are_computed_only_for_sampled_days(monkeypatch):
    dates, row_counts = np.arange(1000), []
    columns = dict.fromkeys(
        ["store_id", *store_histories.DAY_TYPES], np.ones(1000, int)
    ) | {"sale_date": dates}
    monkeypatch.setitem(
        day_arrays.HISTORY_FEATURE_FUNCTIONS,
        "rolling_std_28",
        lambda _, indices: row_counts.append(len(indices)),
    )
    histories = store_histories._pack(pa.table(columns))
    (actual,) = store_histories._iter_train_columns(
        ["rolling_std_28"], 1000, histories, (1, 50)
    )
    expected = dates[
        (dates >= 56) & (day_arrays.xxhash64(columns["store_id"], dates) % 50 < 1)
    ]
    assert actual["key"][1].tolist() == expected.tolist() and row_counts == [
        len(expected)
    ]
