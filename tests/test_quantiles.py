"""Tests comparing exact quantiles with NumPy, using limits low enough to exercise every code path."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import index_rows_by_key
from tillcast.operators.quantiles import group_quantiles, table_quantiles
from tillcast.sources.workspace import create_small_dataframe

QUANTILES = {"lowest": 0.0, "q05": 0.05, "median": 0.5, "q90": 0.9, "highest": 1.0}

_rng = np.random.default_rng(3)
SAMPLES = {
    "sales": _rng.lognormal(8, 0.4, 3000).tolist(),
    "residuals": _rng.normal(0, 900, 2001).tolist(),
    "crowded": (1e9 + _rng.random(1500) ** 9).tolist(),
    "ties": _rng.integers(0, 3, 1000).astype(float).tolist(),
    "extremes": [-1e308, -1e300, -5e-324, -0.0, 0.0, 5e-324, 1e-300, 1e295, 1.7e308]
    * 5,
    "single": [4.5],
}


def expected_quantiles(values):
    return pytest.approx(
        np.quantile(values, list(QUANTILES.values())).tolist(), rel=1e-15, abs=0
    )


@pytest.fixture(scope="module")
def values(spark):
    groups = SAMPLES | {None: SAMPLES["sales"][:100], "blank": []}
    rows = [
        {"name": name, "x": x}
        for name, sample in groups.items()
        for x in [*sample, None, math.nan, math.inf]
    ]
    return create_small_dataframe(spark, rows, "name STRING, x DOUBLE").repartition(3)


@pytest.mark.parametrize(
    "sort_limit",
    [0, 20, 10_000],
    ids=["all counted", "large ones counted", "all sorted"],
)
def test_group_quantiles(values, sort_limit):
    actual = index_rows_by_key(
        group_quantiles(values, ["name"], "x", QUANTILES, sort_limit), "name"
    )
    groups = SAMPLES | {None: SAMPLES["sales"][:100]}
    assert actual.keys() == groups.keys()
    for name, sample in groups.items():
        assert actual[name].value_count == len(sample)
        assert [actual[name][column] for column in QUANTILES] == expected_quantiles(
            sample
        )


@pytest.mark.parametrize("cell_limit", [16, 10_000])
def test_table_quantiles(values, cell_limit):
    columns = [*SAMPLES, "blank"]
    wide_df = values.selectExpr(
        *[f"if(name = '{name}', x, NULL) AS {name}" for name in columns]
    )
    actual = table_quantiles(
        wide_df, columns, list(QUANTILES.values()), cell_limit=cell_limit
    )
    assert actual == {
        name: expected_quantiles(sample) for name, sample in SAMPLES.items()
    } | {"blank": [None] * 5}


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.tuples(st.floats(0, 1e12), st.integers(1, 5)), min_size=1, max_size=30)
)
def test_weighted_median_matches_median_of_repeated_values(spark, weighted_values):
    df = create_small_dataframe(
        spark,
        [{"x": x, "times": weight} for x, weight in weighted_values],
        "x DOUBLE, times BIGINT",
    )
    repeated_values = [x for x, weight in weighted_values for _ in range(weight)]
    assert table_quantiles(df, ["x"], [0.5], weight="times")["x"] == pytest.approx(
        [np.median(repeated_values)]
    )
