"""Command-line interface: ``python -m vaxtally JOB SOURCE [options]``.

Every public function in a package's ``jobs`` module becomes a subcommand. Its docstring provides
the help text, and its optional parameters become command-line options.
"""

import argparse
import importlib
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from vaxtally.session import open_session
from vaxtally.sinks.documents import MongoStore, Target
from vaxtally.sources.tables import check_tables

PACKAGES = (
    "plans",
    "reports",
    "sources",
    "sinks",
    "records",
    "quality",
    "trends",
    "streaming",
    "sketches",
    "models",
    "extracts",
)

_OPTION_HELP = {
    "target": "the folder to store in; without it, nothing outlasts the run",
    "rejected": "the folder for the list of rejected files",
    "infer_types": "take the types of CSV numbers from their values",
    "files_per_batch": "the most files in one batch; by default all that are new",
    "statement": "the SQL text",
}


def discover_jobs(
    packages: Sequence[str] = PACKAGES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public job functions in the given packages, keyed by name."""
    modules = [
        importlib.import_module(f"vaxtally.{package}.jobs") for package in packages
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None, packages: Sequence[str] = PACKAGES) -> None:
    """Run one job. Exceptions propagate, so a failed run exits with a non-zero status."""
    options = vars(_build_parser(packages).parse_args(argv))
    job, source, output, num_rows = (
        options.pop(name) for name in ("job", "source", "output", "show")
    )
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    spark = open_session()
    if options.pop("mongodb", False):
        options["target"] = MongoStore.from_session(spark)
        if options["target"] is None:
            raise SystemExit(
                f"--mongodb needs the Spark setting {MongoStore.URI_SETTING}"
            )

    check_tables(spark, source)
    result_df = job(spark, source, **options)
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show(num_rows, truncate=40)


def _build_parser(packages: Sequence[str]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="vaxtally", description="Run a job on a data folder."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs(packages).items():
        docstring = inspect.getdoc(job)
        summary = docstring.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=docstring)
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "source", help="the data folder, or CSV input where the job takes it"
        )
        subparser.add_argument(
            "--output", help="a new folder to write the result to, as Parquet"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print without --output"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, parameter)
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    default = parameter.default
    if parameter.annotation == Target:
        parser = parser.add_mutually_exclusive_group()
        parser.add_argument(
            "--mongodb", action="store_true", help="store in MongoDB instead"
        )
    if isinstance(default, bool):
        kwargs = {"action": "store_true"}
    elif isinstance(default, date):
        kwargs = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    else:
        kwargs = {"type": str if default is None else type(default)}
    help_text = _OPTION_HELP.get(parameter.name, "default: %(default)s")
    parser.add_argument(flag, default=default, help=help_text, **kwargs)
