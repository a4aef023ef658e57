"""Tests for the command-line interface."""

import inspect
from datetime import date

import pytest

from tillcast import cli
from tillcast.operators.learners import (
    BoostedTrees,
    HistBoosting,
    Learner,
    RandomForest,
    Ridge,
)
from tillcast.streaming.runner import Pace


def test_options_override_only_specified_settings():
    _, arguments = cli.parse_job_call(
        "daily_refresh data --set learning_rate=0.1 --files-per-batch 2".split()
    )
    assert arguments["learner"] == BoostedTrees(
        trees=450, max_depth=8, learning_rate=0.1
    )
    assert arguments["pace"] == Pace(files_per_batch=2)
    assert cli.parse_job_call("daily_trend data --start 2024-01-02".split())[1][
        "start"
    ] == date(2024, 1, 2)


def test_all_jobs_use_default_hyperparameters():
    defaults = [
        p.default
        for job in cli.discover_jobs().values()
        for p in inspect.signature(job).parameters.values()
    ]
    learners = [default for default in defaults if isinstance(default, Learner)]
    assert len(learners) > 10 and all(
        learner == type(learner)() for learner in learners
    )


@pytest.mark.parametrize(
    ("options", "learners"),
    [
        ("", [BoostedTrees(450, 8, 0.05), Ridge()]),
        ("--fast", [BoostedTrees(180, 7, 0.05), Ridge()]),
        ("--model ridge", [Ridge(), BoostedTrees(450, 8, 0.05)]),
        (
            "--benchmarks random_forest --set-for random_forest.trees=9",
            [BoostedTrees(), RandomForest(9, 20)],
        ),
    ],
)
def test_training_options_select_expected_learners(options, learners):
    assert (
        cli.parse_job_call(f"train_and_report data {options}".split())[1][
            "settings"
        ].learners()
        == learners
    )


def test_quick_leaderboard_accepts_per_model_overrides():
    _, arguments = cli.parse_job_call(
        "quick_model_leaderboard data --set-for hist_boosting.max_depth=3".split()
    )
    assert arguments["learners"] == (
        Ridge(),
        RandomForest(30, 14),
        HistBoosting(180, 3),
        BoostedTrees(180, 7),
    )


@pytest.mark.parametrize(
    "options",
    ["--model crystal_ball", "--set leaves=3", "--set-for random_forest.trees=3"],
)
def test_rejects_unknown_model_or_setting(options):
    with pytest.raises(SystemExit):
        cli.parse_job_call(f"train_and_report data {options}".split())


def test_main_prints_and_writes_job_result(spark, odd_dir, tmp_path, capsys):
    cli.main(["monthly_sales", odd_dir, "--output-dir", str(tmp_path)])
    assert "2024-02" in capsys.readouterr().out
    assert (
        next((tmp_path / "monthly_sales").glob("*.csv"))
        .read_text()
        .startswith("sale_month,total_sales,customers\n")
    )
