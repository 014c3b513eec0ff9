"""Command-line interface: ``python -m ringback JOB TABLES_DIR [options]``.

Each job is exposed as a subcommand, with its keyword arguments as options.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

from ringback import plans, streaming
from ringback.plans.ingest.captures import NoCapturesError
from ringback.session import build_session

log = logging.getLogger(__name__)

Job = Callable[..., DataFrame]

JOB_PACKAGES = (plans, streaming)
EXIT_NO_CAPTURES = 3


def find_jobs(packages: Sequence[ModuleType] = JOB_PACKAGES) -> dict[str, Job]:
    """Find public functions in ``packages`` with positional parameters ``(spark, tables_dir)``."""
    jobs = {}
    for package in packages:
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            functions = inspect.getmembers(
                import_module(module.name), inspect.isfunction
            )
            for name, function in functions:
                parameters = inspect.getfullargspec(function).args
                is_exported = (
                    function.__module__ == module.name and not name.startswith("_")
                )
                if is_exported and parameters == ["spark", "tables_dir"]:
                    jobs[name] = function
    return jobs


def build_parser(
    packages: Sequence[ModuleType] = JOB_PACKAGES,
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="ringback", description="Run a job on Spark.")
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in find_jobs(packages).items():
        description = inspect.getdoc(job).replace("``", "")
        command = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        command.set_defaults(job=job)
        command.add_argument("tables_dir", help="the folder of the input tables")
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            command.add_argument(
                "--" + parameter.name.replace("_", "-"), **_argparse_kwargs(parameter)
            )
        command.add_argument(
            "--save", metavar="FOLDER", help="write the result there as Parquet"
        )
        command.add_argument(
            "--show", metavar="ROWS", type=int, help="print so many result rows"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, packages: Sequence[ModuleType] = JOB_PACKAGES
) -> int:
    """Run one job and return the exit status."""
    options = vars(build_parser(packages).parse_args(argv))
    job, output_dir, show_rows = (options.pop(name) for name in ("job", "save", "show"))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ringback").setLevel(logging.INFO)
    try:
        result_df = job(build_session(), **options)
    except NoCapturesError as error:
        log.error("%s", error)
        return EXIT_NO_CAPTURES
    if output_dir:
        result_df.write.parquet(output_dir)
    if show_rows or (show_rows is None and not output_dir):
        result_df.show(show_rows or 20, truncate=False)
    return 0


def _argparse_kwargs(parameter: inspect.Parameter) -> dict:
    """Build the ``add_argument`` kwargs for a job parameter from its annotation and default."""
    annotation = parameter.annotation
    if annotation == "bool":
        return {"action": "store_true"}
    if parameter.default is inspect.Parameter.empty:
        kwargs = {"required": True}
    else:
        kwargs = {"default": parameter.default, "help": "default: %(default)s"}
    if annotation == "Sequence[int]":
        return {**kwargs, "type": int, "nargs": "+"}
    if annotation.startswith("Sequence[str]"):
        return {**kwargs, "nargs": "+"}
    return {
        **kwargs,
        "type": {"int": int, "float": float}.get(annotation.split()[0], str),
    }
