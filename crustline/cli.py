"""The command line: ``crustline <job> <data_dir> [--output-dir DIR] [job options]``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from crustline.catalog import discover_jobs
from crustline.session import build_session
from crustline.sources.database import Database
from crustline.streaming.runtime import TriggerConfig

# argparse settings for an option, keyed by the type of the job parameter's default value.
OPTION_TYPES = {
    bool: {"action": argparse.BooleanOptionalAction},
    int: {"type": int},
    float: {"type": float},
    str: {"type": str},
    tuple: {"nargs": "+"},
    date: {"type": date.fromisoformat},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and show its first rows."""
    options = vars(build_parser().parse_args(argv))
    name = options.pop("job")
    num_rows = options.pop("show")
    job = discover_jobs()[name]
    parameters = inspect.signature(job).parameters
    if "pace" in parameters:
        options["pace"] = TriggerConfig(
            options.pop("files_per_batch"), options.pop("interval")
        )
    # If the job does not write its own tables, the CLI writes the returned DataFrame.
    result_dir = None if "output_dir" in parameters else options.pop("output_dir")

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("crustline").setLevel(logging.INFO)
    spark = build_session()
    result = job(spark, **options)
    if result_dir:
        result = Database(spark, result_dir).replace(name, result)
    result.show(num_rows, truncate=40)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and an option for each job parameter."""
    parser = argparse.ArgumentParser(
        prog="crustline", description="Order and delivery analytics."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0]
        _add_options(
            subparsers.add_parser(name, help=summary, description=description), job
        )
    return parser


def _add_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    parser.add_argument("data_dir", help="the folder of raw tables")
    parser.add_argument("--output-dir", help="the folder to store tables in")
    parser.add_argument("--show", type=int, default=20, help="how many rows to print")
    for name, parameter in inspect.signature(job).parameters.items():
        default = parameter.default
        if isinstance(default, TriggerConfig):
            parser.add_argument(
                "--files-per-batch", type=int, default=default.files_per_batch
            )
            parser.add_argument(
                "--interval", help="keep following the input, e.g. '1 minute'"
            )
        elif type(default) in OPTION_TYPES:
            flag = "--" + name.replace("_", "-")
            type_kwargs = OPTION_TYPES[type(default)]
            parser.add_argument(
                flag, default=default, help="default: %(default)s", **type_kwargs
            )
