"""Command-line interface: ``python -m tillcast JOB ...`` runs one job and shows the first rows of its result.

CLI arguments are generated from each job's signature, so the two stay in sync.
"""

import argparse
import dataclasses
import inspect
import json
import re
from collections.abc import Callable, Iterator, Sequence
from datetime import date
from typing import Any, get_args

from pyspark.sql import DataFrame, SparkSession

from tillcast.operators.learners import LEARNERS, Learner, create_learner
from tillcast.plans import (
    backtesting,
    commercial,
    dashboard,
    data_quality,
    feature_tables,
    forecast_review,
    ingestion,
    model_watch,
    scenarios,
    training,
)
from tillcast.streaming import forecasts, monitoring, sales

_JOB_MODULES = (
    training,
    ingestion,
    data_quality,
    feature_tables,
    backtesting,
    scenarios,
    commercial,
    forecast_review,
    dashboard,
    model_watch,
    sales,
    monitoring,
    forecasts,
)

_ARG_PARSERS = {int: int, float: float, str: str, date: date.fromisoformat}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job modules' public functions that take a SparkSession and return a DataFrame, keyed by name."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and "spark" in function.__annotations__
        and function.__annotations__["return"] is DataFrame
    }


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. ``@FILE`` reads extra arguments from a file, one per line."""
    parser = argparse.ArgumentParser(
        prog="tillcast", description="Run one job.", fromfile_prefix_chars="@"
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        description = re.sub(r"; see :func:`\w+`|:func:|`", "", inspect.getdoc(job))
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name,
            help=summary,
            description=description,
            argument_default=argparse.SUPPRESS,
        )
        for parameter in _iter_job_parameters(job):
            if parameter.kind is parameter.POSITIONAL_OR_KEYWORD:
                subparser.add_argument(parameter.name)
            else:
                _add_option(
                    subparser,
                    parameter.name,
                    parameter.annotation,
                    parameter.default is parameter.empty,
                )
    return parser


def parse_job_call(
    argv: Sequence[str] | None = None,
) -> tuple[Callable[..., DataFrame], dict[str, Any]]:
    """Parse the command line and return the selected job and its keyword arguments."""
    parser = build_parser()
    cli_args = vars(parser.parse_args(argv))
    job = discover_jobs()[cli_args["job"]]
    try:
        return job, {
            parameter.name: _resolve_argument(
                parameter.name, parameter.default, cli_args
            )
            for parameter in _iter_job_parameters(job)
        }
    except ValueError as error:
        parser.error(str(error))


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job on the SparkSession configured by ``spark-submit``."""
    job, job_kwargs = parse_job_call(argv)
    spark = SparkSession.builder.appName(f"tillcast {job.__name__}").getOrCreate()
    job(spark, **job_kwargs).show(truncate=40)


def _iter_job_parameters(job: Callable[..., DataFrame]) -> Iterator[inspect.Parameter]:
    """Yield a job's parameters after ``spark``, expanding typed ``**kwargs`` into keyword-only parameters."""
    for parameter in list(inspect.signature(job).parameters.values())[1:]:
        if parameter.kind is parameter.VAR_KEYWORD:
            for name, type_hint in get_args(parameter.annotation)[
                0
            ].__annotations__.items():
                yield inspect.Parameter(
                    name, parameter.KEYWORD_ONLY, default=None, annotation=type_hint
                )
        else:
            yield parameter


def _add_option(
    parser: argparse.ArgumentParser, name: str, type_hint: Any, required: bool = False
) -> None:
    flag = f"--{name.replace('_', '-')}"
    if type_hint is Learner:
        parser.add_argument(
            "--model",
            choices=LEARNERS,
            help="use this model with its full default settings",
        )
        parser.add_argument(
            "--set",
            action="append",
            metavar="SETTING=VALUE",
            help="override a model setting",
        )
    elif type_hint == tuple[Learner, ...]:
        parser.add_argument(
            flag, nargs="*", choices=LEARNERS, help="compare these models"
        )
        parser.add_argument(
            "--set-for",
            action="append",
            metavar="MODEL.SETTING=VALUE",
            help="override a compared model's setting",
        )
    elif dataclasses.is_dataclass(type_hint):
        for field in dataclasses.fields(type_hint):
            _add_option(parser, field.name, field.type)
    elif type_hint is bool:
        parser.add_argument(flag, action=argparse.BooleanOptionalAction)
    elif converters := [
        _ARG_PARSERS[arg_type]
        for arg_type in get_args(type_hint) or [type_hint]
        if arg_type in _ARG_PARSERS
    ]:
        parser.add_argument(flag, type=converters[0], required=required)


def _resolve_argument(name: str, default: Any, cli_args: dict[str, Any]) -> Any:
    """Resolve a parameter's value by applying CLI overrides to its default, including any nested fields."""
    if isinstance(default, Learner):
        return _configure_learner(
            cli_args.get("model", default.name),
            [default],
            _parse_overrides(cli_args.get("set", [])),
        )
    if isinstance(default, tuple):
        overrides_by_model = {
            model_name: {}
            for model_name in cli_args.get(name, [learner.name for learner in default])
        }
        for key, value in _parse_overrides(cli_args.get("set_for", [])).items():
            model_name, _, setting = key.partition(".")
            if model_name not in overrides_by_model:
                raise ValueError(
                    f"{model_name} is not among the compared models: {', '.join(overrides_by_model)}"
                )
            overrides_by_model[model_name][setting] = value
        return tuple(
            _configure_learner(model_name, default, overrides)
            for model_name, overrides in overrides_by_model.items()
        )
    if dataclasses.is_dataclass(default):
        return type(default)(
            **{
                field: _resolve_argument(field, value, cli_args)
                for field, value in vars(default).items()
            }
        )
    return cli_args.get(name, default)


def _parse_overrides(assignments: Sequence[str]) -> dict[str, Any]:
    return {
        key: json.loads(raw_value)
        for key, _, raw_value in (item.partition("=") for item in assignments)
    }


def _configure_learner(
    model_name: str, defaults: Sequence[Learner], overrides: dict[str, Any]
) -> Learner:
    """Create the named learner, applying overrides on top of the job's defaults for it, or its own if there are none."""
    settings = next(
        (
            dataclasses.asdict(default)
            for default in defaults
            if default.name == model_name
        ),
        {},
    )
    return create_learner(model_name, **settings | overrides)
