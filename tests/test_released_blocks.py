"""Tests for cleanup of on-disk intermediate data when comparing several tree models."""

from pathlib import Path
from urllib.parse import unquote, urlparse

from tillcast.operators import backtests, models, packed_trees
from tillcast.operators.learners import BoostedTrees, HistBoosting, RandomForest
from tillcast.sources.workspace import materialize, releasing_intermediates


def test_packed_rows_are_deleted_after_each_fit(odd_data, monkeypatch):
    materialized_dirs, existing_dir_counts = [], []

    def spy_materialize(df):
        materialized_df = materialize(df)
        materialized_dirs.append(
            Path(unquote(urlparse(materialized_df.inputFiles()[0]).path)).parent
        )
        existing_dir_counts.append(sum(map(Path.exists, materialized_dirs)))
        return materialized_df

    monkeypatch.setattr(models, "UNPACKED_ROW_LIMIT", 0)
    monkeypatch.setattr(packed_trees, "materialize", spy_materialize)
    learners = [RandomForest(1, 1), HistBoosting(1, 1), BoostedTrees(1, 1)]
    with releasing_intermediates():
        trials = backtests.run_trials(odd_data, learners, odd_data.training_set)
        assert existing_dir_counts == [1, 1, 1] and not any(
            map(Path.exists, materialized_dirs)
        )
        assert {trial.pairs.count() for trial in trials} == {
            odd_data.validation.count()
        }
