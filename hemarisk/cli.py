"""The command line: `python -m hemarisk JOB DATA_DIR [--output-dir DIR] [--set NAME=VALUE]`."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from hemarisk.catalog import JOBS
from hemarisk.session import build_session
from hemarisk.settings import changed
from hemarisk.sources.store import Store


def _setting(text: str) -> tuple[str, Any]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not NAME=VALUE")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _get_default_arguments(job: Callable) -> dict[str, Any]:
    parameters = inspect.signature(job).parameters.values()
    return {
        p.name: p.default
        for p in parameters
        if p.default is not inspect.Parameter.empty
    }


def _build_parser(jobs: Mapping[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="hemarisk", description="Run a job on a data folder."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        docstring = inspect.getdoc(job)
        first_line = docstring.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=first_line, description=docstring)
        subparser.add_argument("data_dir", help="the folder with the input tables")
        subparser.add_argument(
            "--output-dir", help="where to store the result and other outputs"
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--rows", type=int, default=20, help="how many result rows to print"
        )
        setting_names = (
            ", ".join(
                name for name in _get_default_arguments(job) if name != "output_dir"
            )
            or "none"
        )
        subparser.add_argument(
            "--set",
            type=_setting,
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help=f"change a setting, or by a dotted name a part of one; this job has: {setting_names}",
        )
    return parser


def resolve_job_arguments(
    job: Callable, overrides: Sequence[tuple[str, Any]]
) -> dict[str, Any]:
    """Return the job's default arguments with `overrides` applied."""
    arguments = _get_default_arguments(job)
    for path, value in overrides:
        name, _, subpath = path.partition(".")
        if name not in arguments:
            raise AttributeError(f"{job.__name__} has no setting {name!r}")
        arguments[name] = (
            changed(arguments[name], {subpath: value}) if subpath else value
        )
    return arguments


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    parser = _build_parser(jobs)
    options = parser.parse_args(argv)
    job = jobs[options.job]
    try:
        arguments = resolve_job_arguments(job, options.set)
    except (AttributeError, TypeError) as error:
        parser.error(str(error))
    if "output_dir" in arguments:
        arguments["output_dir"] = options.output_dir

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("hemarisk").setLevel(logging.INFO)
    spark = build_session(options.master)
    result_df = job(spark, options.data_dir, **arguments)
    if options.output_dir:
        result_df = (
            Store(spark, options.output_dir)
            .table(f"results/{options.job}")
            .replace(result_df)
        )
    result_df.show(options.rows, truncate=60)
