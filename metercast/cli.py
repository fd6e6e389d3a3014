"""CLI that exposes each report, job and reader as a subcommand, with its parameters as options."""

import argparse
import inspect
import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields, is_dataclass
from types import ModuleType
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from metercast.plans import (
    accuracy,
    daily,
    dashboards,
    drift,
    forecasting,
    ingest,
    metrics,
    monitoring,
    series,
    serving,
    tabular,
    tracking,
)
from metercast.session import build_session
from metercast.sources import files, holidays
from metercast.streaming import forecasts, gauges, loop, monitor, readings, served

_BATCH_MODULES = (
    ingest,
    series,
    forecasting,
    tracking,
    serving,
    monitoring,
    daily,
    accuracy,
)
_FEATURE_TABLE_MODULES = (tabular, drift)
_METRICS_MODULES = (dashboards, metrics)
_STREAMING_MODULES = (readings, forecasts, monitor, served, gauges, loop)
_MODULES = (
    files,
    holidays,
    *_BATCH_MODULES,
    *_FEATURE_TABLE_MODULES,
    *_METRICS_MODULES,
    *_STREAMING_MODULES,
)


def discover_commands(
    modules: Sequence[ModuleType] = _MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Find the public functions that take a SparkSession and return a DataFrame, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and "spark" in function.__annotations__
        and function.__annotations__["return"] is DataFrame
    }


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation, default
) -> None:
    if is_dataclass(annotation):
        for field in fields(annotation):
            _add_option(parser, field.name, field.type, field.default)
        return
    if annotation is bool:
        kwargs = {"action": "store_true"}
    elif get_origin(annotation) is Sequence:
        kwargs = {"type": get_args(annotation)[0], "nargs": "+"}
    elif get_origin(annotation) is Mapping:
        kwargs = {"type": json.loads, "metavar": "JSON"}
    else:
        kwargs = {"type": annotation if annotation in (int, float) else str}
    if default is inspect.Parameter.empty:
        kwargs["required"] = True
    else:
        kwargs |= {"default": default, "help": f"default: {default}"}
    parser.add_argument(f"--{name.replace('_', '-')}", **kwargs)


def build_parser(modules: Sequence[ModuleType] = _MODULES) -> argparse.ArgumentParser:
    """Build a parser with a subcommand for each function found by :func:`discover_commands`."""
    parser = argparse.ArgumentParser(
        prog="metercast", description="Run a job or a report."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, function in discover_commands(modules).items():
        description = inspect.getdoc(function).replace("``", "")
        summary = description.split("\n")[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(function=function)
        for parameter in inspect.signature(function).parameters.values():
            if parameter.name != "spark" and parameter.annotation is not Callable:
                _add_option(
                    subparser, parameter.name, parameter.annotation, parameter.default
                )
        subparser.add_argument(
            "--save", metavar="FOLDER", help="new Parquet folder for the result"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _MODULES
) -> None:
    """Run a command, and save its result or show the first rows."""
    options = vars(build_parser(modules).parse_args(argv))
    function = options.pop("function")
    output_path = options.pop("save")
    for name, annotation in function.__annotations__.items():
        if is_dataclass(annotation):
            options[name] = annotation(
                *(options.pop(field.name) for field in fields(annotation))
            )
    result = function(build_session(), **options)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(truncate=40)
