"""Command-line interface: ``tallyhouse JOB --option value ...``."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date
from typing import get_args

from pyspark.sql import SparkSession

from tallyhouse.jobs import JOBS, QUERIES
from tallyhouse.session import build_session

MAX_DISPLAY_ROWS = 50


def _summary(function: object) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _add_option(parser: argparse.ArgumentParser, param: inspect.Parameter) -> None:
    flag = f"--{param.name.replace('_', '-')}"
    param_type = (get_args(param.annotation) or [param.annotation])[0]
    parse = date.fromisoformat if param_type is date else param_type
    if param_type is bool:
        parser.add_argument(flag, action="store_true")
    elif param.default is param.empty:
        parser.add_argument(flag, type=parse, required=True)
    else:
        parser.add_argument(
            flag, type=parse, default=param.default, help="default: %(default)s"
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyhouse")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    subparsers.add_parser("list", help="List the named queries.")
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=_summary(job), description=inspect.getdoc(job)
        )
        for param in inspect.signature(job).parameters.values():
            if param.kind is param.KEYWORD_ONLY:
                _add_option(subparser, param)
    return parser


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Run one job using ``spark`` or a new session, and print the first rows of its result."""
    options = vars(_build_parser().parse_args(arguments))
    name = options.pop("job")
    if name == "list":
        for query in sorted(QUERIES):
            print(f"{query:30}{_summary(QUERIES[query])}")
        return

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    result = JOBS[name](spark or build_session(f"tallyhouse {name}"), **options)
    if result is not None:
        result.show(MAX_DISPLAY_ROWS, truncate=60)
