"""Run a job from the command line: ``python -m mapwright JOB DATA_DIR [options]``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from mapwright import plans, streaming
from mapwright.session import build_session
from mapwright.sources.store import Table


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover the jobs registered in ``JOBS`` by the ``plans`` and ``streaming`` modules."""
    modules = (
        importlib.import_module(module.name)
        for package in (plans, streaming)
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    )
    return {
        job.__name__: job for module in modules for job in getattr(module, "JOBS", ())
    }


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per additional job parameter."""
    parser = argparse.ArgumentParser(
        prog="mapwright", description="Run one analytics job on Spark."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in find_jobs().items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(name, help=summary, description=description)
        command.set_defaults(job=job)
        command.add_argument(
            "data_dir", help="the folder with the input tables or delivered files"
        )
        command.add_argument(
            "--result", help="store the result as a table here, instead of showing it"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            option = "--" + parameter.name.replace("_", "-")
            command.add_argument(
                option,
                help="default: %(default)s",
                **_get_argument_options(parameter.default),
            )
    return parser


def _get_argument_options(default: object) -> dict[str, object]:
    """Infer the ``add_argument`` keyword arguments from a parameter's default value."""
    if isinstance(default, bool):
        return {"action": argparse.BooleanOptionalAction, "default": default}
    if isinstance(default, datetime):
        return {
            "type": datetime.fromisoformat,
            "default": datetime.now().replace(microsecond=0),
        }
    return {"type": str if default is None else type(default), "default": default}


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    result_path = options.pop("result")
    logging.basicConfig(format="%(message)s")
    logging.getLogger("mapwright").setLevel(logging.INFO)
    spark = build_session()
    result_df = job(spark, **options)
    if result_path:
        Table(spark, result_path).replace(result_df)
    else:
        result_df.show()
