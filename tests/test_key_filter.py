"""Tests for join key pre-filtering when the lookup table is too large to broadcast."""

import pytest
from pyspark.sql import functions as F

from tillcast.operators import skew
from tillcast.sources import workspace


@pytest.mark.parametrize(("words", "most_shuffled"), [(1, 20_000), (50, 400)])
def test_key_filter_limits_shuffled_rows_without_dropping_matches(
    spark, monkeypatch, words, most_shuffled
):
    shuffled_counts = []
    original_salted_join = skew.salted_join

    def spy_salted_join(df, *args, **kwargs):
        shuffled_counts.append(df.count())
        return original_salted_join(df, *args, **kwargs)

    monkeypatch.setattr(workspace, "BROADCAST_ROW_LIMIT", 0)
    monkeypatch.setattr(skew, "FILTER_WORDS", words)
    monkeypatch.setattr(skew, "salted_join", spy_salted_join)
    joined_df = skew.lookup_join(
        spark.range(20_000), spark.range(0, 20_000, 100), ["id"], F.col("id")
    )
    assert sorted(row.id for row in joined_df.collect()) == list(range(0, 20_000, 100))
    assert shuffled_counts[0] <= most_shuffled
