"""Tests for accuracy metrics and prediction intervals against hand-computed cases."""

import math

import pytest

from tillcast.errors import InputError
from tillcast.operators import accuracy
from tillcast.sources.workspace import create_small_dataframe


def pairs(spark, actual, predicted):
    rows = [
        {"actual": y_true, "predicted": y_pred}
        for y_true, y_pred in zip(actual, predicted)
    ]
    return create_small_dataframe(spark, rows, "actual DOUBLE, predicted DOUBLE")


@pytest.mark.parametrize(
    ("actual", "predicted", "expected"),
    [
        pytest.param([10, 20, 30], [10, 20, 30], (0, 0, 0, 0, 0, 1), id="perfect"),
        pytest.param(
            [0, 10, 20],
            [-5, 12, 16],
            (2, 2.581989, 0.2, 0.2, -1 / 15, 0.9),
            id="negative and zero",
        ),
        pytest.param([0, 0], [1, 1], (1, 1, None, None, None, 0), id="nothing sold"),
        pytest.param(
            [0.1] * 3, [0.1] * 3, (0, 0, 0, 0, 0, 1), id="constant and perfect"
        ),
        pytest.param([10], [15], (5, 5, 0.5, 0.5, 0.5, None), id="one pair"),
    ],
)
def test_overall_accuracy_metrics(spark, actual, predicted, expected):
    assert tuple(
        accuracy.overall_accuracy(pairs(spark, actual, predicted)).values()
    ) == pytest.approx(expected)


@pytest.mark.parametrize(
    ("actual", "predicted"), [([], []), ([1.0, 2.0], [1.0, None]), ([math.nan], [1.0])]
)
def test_accuracy_raises_on_empty_input_or_missing_values(spark, actual, predicted):
    with pytest.raises(InputError, match="Cannot score"):
        accuracy.overall_accuracy(pairs(spark, actual, predicted))


def test_prediction_interval_interpolates_between_residuals(spark):
    row = accuracy.with_self_calibrated_interval(
        pairs(spark, [101, 102, 103, 110], [100] * 4)
    ).first()
    assert (row.prediction_lower, row.prediction_upper) == pytest.approx(
        (101.15, 108.95)
    )


def test_prediction_interval_is_clipped_at_zero(spark):
    row = (
        accuracy.with_self_calibrated_interval(
            pairs(spark, [1] * 4, [500, 500, 500, 2])
        )
        .filter("predicted = 2")
        .first()
    )
    assert (row.prediction_lower, row.prediction_upper) == (0, 0)
