"""Command-line interface: ``python -m freshet <subject> <job> <input folder> [options]``.

Each job's options are generated from its keyword parameters, and its help text from its docstring.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from types import ModuleType
from typing import get_args, get_origin

from freshet import streaming
from freshet.plans import floods, imagery, landuse, refresh, serving, training, weather
from freshet.session import build_session
from freshet.sources import loads

JOB_MODULES = (
    refresh,
    loads,
    weather,
    floods,
    imagery,
    landuse,
    training,
    serving,
    streaming,
)


def _docstring_summary(obj: object) -> str:
    return inspect.getdoc(obj).splitlines()[0].replace("``", "")


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    arg_type = (get_args(parameter.annotation) or [parameter.annotation])[0]
    flag = f"--{parameter.name.replace('_', '-')}"
    if arg_type is bool:
        parser.add_argument(flag, action="store_true")
        return
    parser.add_argument(
        flag,
        type=date.fromisoformat if arg_type is date else arg_type,
        nargs="+" if get_origin(parameter.annotation) is Sequence else None,
        default=argparse.SUPPRESS,
    )


def _add_job_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    parser.set_defaults(job=job)
    parser.add_argument(
        "input_dir", help="the input tables' folder, or several with commas"
    )
    parser.add_argument(
        "--save", metavar="PATH", help="write the result to a new Parquet folder"
    )
    for parameter in inspect.signature(job).parameters.values():
        if parameter.default is not parameter.empty:
            _add_option(parser, parameter)


def add_job_commands(
    parser: argparse.ArgumentParser, module: ModuleType
) -> argparse.ArgumentParser:
    """Add a subcommand for each job in the module's ``__all__``."""
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in (getattr(module, name) for name in module.__all__):
        command = job.__name__.replace("_", "-")
        _add_job_options(
            subparsers.add_parser(
                command, help=_docstring_summary(job), description=inspect.getdoc(job)
            ),
            job,
        )
    return parser


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with a subcommand for each job in ``JOB_MODULES``."""
    parser = argparse.ArgumentParser(prog="freshet")
    subparsers = parser.add_subparsers(required=True, metavar="subject")
    for module in JOB_MODULES:
        name = module.__name__.rpartition(".")[2]
        add_job_commands(
            subparsers.add_parser(name, help=_docstring_summary(module)), module
        )
    return parser


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    """Run one job, then write its result to Parquet or show the first rows."""
    options = vars((parser or build_parser()).parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("save")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("freshet").setLevel(logging.INFO)
    result_df = job(build_session(), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(truncate=40)
