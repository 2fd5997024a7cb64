"""Command-line interface: `python -m halfstar JOB FOLDER`, with job parameters as options."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
import typing
from collections.abc import Callable, Sequence

from halfstar.jobs import JOBS
from halfstar.session import build_session


def _get_option_parameters(job: Callable) -> list[inspect.Parameter]:
    """Return the job's parameters, excluding the session and the input folder."""
    return list(inspect.signature(job, eval_str=True).parameters.values())[2:]


def _add_option(
    parser: argparse.ArgumentParser, name: str, hint: object, default: object
) -> None:
    value_type, *_ = typing.get_args(hint) or [hint]
    parser.add_argument(
        f"--{name.replace('_', '-')}",
        type=value_type,
        nargs="+" if typing.get_origin(hint) is Sequence else None,
        default=default,
        help="default: %(default)s",
    )


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(
        prog="halfstar", description="Rating analytics on Spark."
    )
    commands = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        help_text = inspect.getdoc(job).replace("%", "%%")
        command = commands.add_parser(
            name, help=help_text.splitlines()[0], description=job.__doc__
        )
        command.add_argument(
            "folder", help="the folder with the job's input tables or files"
        )
        command.add_argument(
            "--master", help="the Spark master, unless spark-submit names it"
        )
        command.add_argument(
            "--result", help="a new folder for the whole result, as Parquet"
        )
        for option in _get_option_parameters(job):
            if dataclasses.is_dataclass(option.default):
                for field, hint in typing.get_type_hints(option.annotation).items():
                    _add_option(command, field, hint, getattr(option.default, field))
            else:
                _add_option(command, option.name, option.annotation, option.default)
    return parser


def get_job_arguments(args: argparse.Namespace) -> dict[str, object]:
    """Build the selected job's keyword arguments from the parsed command line."""
    kwargs = {}
    for option in _get_option_parameters(JOBS[args.job]):
        if dataclasses.is_dataclass(option.default):
            fields = (field.name for field in dataclasses.fields(option.default))
            kwargs[option.name] = option.annotation(
                *(getattr(args, name) for name in fields)
            )
        else:
            kwargs[option.name] = getattr(args, option.name)
    return kwargs


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, then write its result to Parquet or show the first rows."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("halfstar").setLevel(logging.INFO)
    spark = build_session(f"halfstar {args.job}", args.master)
    result = JOBS[args.job](spark, args.folder, **get_job_arguments(args))
    if args.result:
        result.write.parquet(args.result)
    else:
        result.show(40, truncate=60)
