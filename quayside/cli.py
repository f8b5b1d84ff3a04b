"""Command-line interface for batch jobs: ``python -m quayside JOB DATA_DIR [options]``.

A job's options are the keyword arguments of its entry point.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from quayside.errors import QuaysideError
from quayside.jobs import JOBS
from quayside.operators.filters import ClientScope, DateRange
from quayside.session import build_session

# Keyword arguments for add_argument, keyed by the job parameter's type annotation.
ARGPARSE_KWARGS_BY_TYPE = {
    "str": {},
    "int": {"type": int},
    "float": {"type": float},
    "bool": {"action": "store_true"},
    "date": {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    "Sequence[str]": {"nargs": "+"},
    "Sequence[int]": {"nargs": "+", "type": int},
    "Layout": {"nargs": "+", "metavar": "COLUMN"},
    "DateRange": {"nargs": 2, "type": date.fromisoformat, "metavar": ("FROM", "TO")},
}
SCOPE_FLAGS = {
    "names": "--clients",
    "patterns": "--client-patterns",
    "unit_prefixes": "--unit-prefixes",
}


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="quayside", description="Customs-brokerage reports on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for job_name, job in JOBS.items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job_name,
            help=docstring.splitlines()[0],
            description=docstring,
            argument_default=argparse.SUPPRESS,
        )
        subparser.add_argument(
            "data_dir", help="folder with one <table>.parquet for each raw table"
        )
        subparser.add_argument(
            "--save",
            default=None,
            help="new folder for the returned rows, instead of showing some",
        )
        subparser.add_argument(
            "--conf",
            default=[],
            action="append",
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
        _add_options(subparser, job)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the job specified in ``argv`` and return the exit code."""
    options = vars(build_parser().parse_args(argv))
    job_name = options.pop("job")
    data_dir = options.pop("data_dir")
    output_path = options.pop("save")
    spark_conf = dict(setting.split("=", 1) for setting in options.pop("conf"))
    if scope_kwargs := {
        field: options.pop(field) for field in SCOPE_FLAGS if field in options
    }:
        options["scope"] = ClientScope(**scope_kwargs)
    if "dates" in options:
        options["dates"] = DateRange(*options["dates"])

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logger = logging.getLogger("quayside")
    logger.setLevel(logging.INFO)
    try:
        result_df = JOBS[job_name](
            build_session(settings=spark_conf, name=job_name), data_dir, **options
        )
    except QuaysideError as error:
        logger.error("%s stopped: %s", job_name, error)
        return 1
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show()
    return 0


def _add_options(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    for param in inspect.signature(job).parameters.values():
        type_name = param.annotation.removesuffix(" | None")
        if type_name == "ClientScope":
            for field, flag in SCOPE_FLAGS.items():
                parser.add_argument(flag, dest=field, nargs="+")
        elif param.kind is param.KEYWORD_ONLY and type_name in ARGPARSE_KWARGS_BY_TYPE:
            flag = "--" + param.name.replace("_", "-")
            parser.add_argument(
                flag,
                required=param.default is param.empty,
                **ARGPARSE_KWARGS_BY_TYPE[type_name],
            )
