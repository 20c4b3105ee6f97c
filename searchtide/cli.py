"""Command-line interface for listing the built-in jobs and running one on a data directory."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from pathlib import Path

from pyspark.sql import SparkSession

from searchtide.loading.daily_run import RetryPolicy
from searchtide.plans.registry import Jobs, discover_jobs
from searchtide.session import build_session, get_checkpoint_dir
from searchtide.sources.catalog import Namespace
from searchtide.sources.warehouse import Warehouse


def main(argv: Sequence[str] | None = None, jobs: Jobs | None = None) -> None:
    """Run the job selected on the command line, then write or show its result."""
    options = vars(_build_parser(jobs or discover_jobs()).parse_args(argv))
    job, data_dir, output = (
        options.pop(name) for name in ("job", "data_dir", "output")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = build_session()
    result = job(spark, data_dir, **_build_job_arguments(spark, options))
    if output:
        result.write.parquet(output)
    else:
        result.show()


def _build_parser(jobs: Jobs) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="searchtide", description="Run a job on a data folder."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in sorted(jobs.items()):
        description = inspect.getdoc(job)
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        subparser.add_argument(
            "--output", help="a new folder for the result, as Parquet"
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                _add_option(subparser, parameter)
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    """Expose a job's keyword-only parameter as a CLI option if its type is supported."""
    kwargs_by_type = {
        Sequence[date] | None: {"type": date.fromisoformat, "nargs": "+"},
        int: {"type": int},
        float: {"type": float},
        str: {},
        bool: {"action": argparse.BooleanOptionalAction},
        int | None: {"type": _make_optional_parser(int)},
        str | None: {"type": _make_optional_parser(str)},
    }
    flag = "--" + parameter.name.replace("_", "-")
    if parameter.annotation in (date, date | None):
        is_range_start = parameter.name.startswith("first_")
        date_kwargs = (
            {"required": True} if is_range_start else {"default": date.today()}
        )
        help_text = "yyyy-mm-dd" if is_range_start else "yyyy-mm-dd (default: today)"
        parser.add_argument(
            flag, type=date.fromisoformat, help=help_text, **date_kwargs
        )
    elif parameter.name == "namespace":
        parser.add_argument(
            "--namespace", help="where to keep tables (default: a scratch one)"
        )
        parser.add_argument(
            "--location", help="its folder (default: in the shared folder)"
        )
    elif parameter.name == "warehouse":
        parser.add_argument(
            "--warehouse", type=Path, help="JSON file of url, schema and options"
        )
    elif parameter.name == "retry":
        retries = parameter.default.retries
        delay = parameter.default.delay
        parser.add_argument(
            "--retries", type=int, default=retries, help="default: %(default)s"
        )
        parser.add_argument(
            "--retry-delay", type=_parse_seconds, default=delay, help="in seconds"
        )
    elif parameter.annotation in kwargs_by_type:
        type_kwargs = kwargs_by_type[parameter.annotation]
        parser.add_argument(
            flag, default=parameter.default, help="default: %(default)s", **type_kwargs
        )


def _make_optional_parser(parse: Callable[[str], object]) -> Callable[[str], object]:
    return lambda text: parse(text) if text else None


def _parse_seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _build_job_arguments(spark: SparkSession, options: dict) -> dict:
    """Convert the retry, namespace and warehouse options into the objects that jobs expect."""
    options = dict(options)
    if "retries" in options:
        options["retry"] = RetryPolicy(
            options.pop("retries"), options.pop("retry_delay")
        )
    name = options.pop("namespace", None)
    location = options.pop("location", None)
    if name or location:
        name = name or "searchtide"
        options["namespace"] = Namespace(
            spark, name, location or f"{get_checkpoint_dir(spark)}/{name}"
        )
    if options.get("warehouse"):
        options["warehouse"] = Warehouse(
            spark, **json.loads(options["warehouse"].read_text())
        )
    return options
