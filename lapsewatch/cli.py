"""Command-line interface with one subcommand per job and options derived from its parameters."""

import argparse
import inspect
import logging
from collections.abc import Callable, Iterable, Sequence
from dataclasses import is_dataclass
from datetime import date
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame

from lapsewatch.plans import (
    analysis,
    drift,
    end_to_end,
    evaluation,
    features,
    loading,
    mart,
    preparation,
    production,
    retention,
    steps,
    training,
)
from lapsewatch.session import build_session
from lapsewatch.streaming import activity, alerts, ingest, scoring

Job = Callable[..., DataFrame]

JOB_MODULES = (
    end_to_end,
    steps,
    production,
    loading,
    mart,
    features,
    analysis,
    preparation,
    training,
    evaluation,
    retention,
    drift,
    ingest,
    activity,
    alerts,
    scoring,
)


def discover_jobs() -> dict[str, Job]:
    """Return the public functions defined in ``JOB_MODULES`` whose first parameter is ``spark``."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(function).parameters), None) == "spark"
    }


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each job."""
    parser = argparse.ArgumentParser(
        prog="lapsewatch", description="Retention analytics on Spark."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        _add_options(subparser, _get_job_parameters(job))
        subparser.add_argument(
            "--show", type=int, default=20, help="result rows to print"
        )
        subparser.add_argument(
            "--result-path", help="a new folder for the result as Parquet"
        )
    return parser


def get_job_arguments(
    options: argparse.Namespace, target: Callable | None = None
) -> dict[str, Any]:
    """Build the job's keyword arguments from parsed options, instantiating dataclass parameters."""
    return {
        parameter.name: (
            parameter.annotation(**get_job_arguments(options, parameter.annotation))
            if is_dataclass(parameter.annotation)
            else getattr(options, parameter.name)
        )
        for parameter in _get_job_parameters(target or options.job)
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job, then write its result to Parquet or print the first rows."""
    options = build_parser().parse_args(argv)
    logging.basicConfig()
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = build_session(f"lapsewatch {options.job.__name__}")
    result_df = options.job(spark, **get_job_arguments(options))
    if options.result_path:
        result_df.write.parquet(options.result_path)
    else:
        result_df.show(options.show, truncate=60)


def _get_job_parameters(target: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(target).parameters
    return [parameter for name, parameter in parameters.items() if name != "spark"]


def _add_options(
    parser: argparse.ArgumentParser, parameters: Iterable[inspect.Parameter]
) -> None:
    for parameter in parameters:
        flag = "--" + parameter.name.replace("_", "-")
        annotation = parameter.annotation
        if is_dataclass(annotation):
            _add_options(parser, _get_job_parameters(annotation))
        elif annotation is bool:
            parser.add_argument(flag, action="store_true")
        else:
            value_type = (get_args(annotation) or [annotation])[0]
            # Always require output_dir; otherwise the job would write results to scratch storage.
            is_required = (
                parameter.default is parameter.empty or parameter.name == "output_dir"
            )
            parser.add_argument(
                flag,
                type=date.fromisoformat if value_type is date else value_type,
                nargs="+" if get_origin(annotation) is Sequence else None,
                required=is_required,
                default=parameter.default,
                help=None if is_required else "default: %(default)s",
            )
