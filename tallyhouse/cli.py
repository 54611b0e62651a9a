"""CLI entry point: ``python -m tallyhouse <job> --data <folder> [--warehouse <folder>] [--output <folder>]``."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from importlib import import_module
from pathlib import Path
from types import UnionType
from typing import get_args

from pyspark.sql import DataFrame

from tallyhouse.session import build_session
from tallyhouse.sources.exports import FORMATS, write_export

JOB_MODULES = (
    "plans.registry",
    "plans.registry_days",
    "plans.brokerage",
    "plans.customers",
    "plans.funds",
    "plans.ledger",
    "plans.invoicing",
    "plans.upkeep",
    "registry.jobs",
    "research.jobs",
    "ledger.jobs",
    "brokerage.jobs",
    "funds.jobs",
    "invoicing.jobs",
    "office.jobs",
    "streaming.jobs",
)

# Maps each job parameter type to its argparse converter and metavar. Other types are parsed as JSON.
OPTION_TYPES = {
    str: (str, "TEXT"),
    int: (int, "N"),
    float: (float, "X"),
    date: (date.fromisoformat, "YYYY-MM-DD"),
    bytes: (lambda path: Path(path).read_bytes(), "FILE"),
    DataFrame: (str, "PARQUET_PATH"),
}


def discover_jobs(
    modules: Sequence[str] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name: the public functions in ``modules`` whose first parameters are (spark, data_dir)."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(
            import_module(f"tallyhouse.{module}"), inspect.isfunction
        )
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _get_job_options(job: Callable) -> list[inspect.Parameter]:
    return [
        option
        for option in inspect.signature(job).parameters.values()
        if option.kind is option.KEYWORD_ONLY
    ]


def _get_option_type(option: inspect.Parameter) -> type:
    return (
        get_args(option.annotation)[0]
        if isinstance(option.annotation, UnionType)
        else option.annotation
    )


def _build_parser(jobs: dict[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyhouse", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs.items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=docstring.splitlines()[0].replace("%", "%%"),
            description=docstring,
        )
        subparser.add_argument(
            "--data", required=True, help="folder of the delivered tables"
        )
        if "warehouse_dir" in inspect.signature(job).parameters:
            subparser.add_argument(
                "--warehouse", help="folder that keeps the written tables between runs"
            )
        subparser.add_argument(
            "--output",
            help="new folder for the result; without it the first rows are shown",
        )
        subparser.add_argument(
            "--format", choices=FORMATS, default="parquet", help="format of the output"
        )
        for option in _get_job_options(job):
            converter, metavar = OPTION_TYPES.get(
                _get_option_type(option), (json.loads, "JSON")
            )
            kwargs = (
                {"action": "store_true"}
                if _get_option_type(option) is bool
                else {"type": converter, "metavar": metavar}
            )
            flag = f"--{option.name.replace('_', '-')}"
            is_required = option.default is option.empty
            subparser.add_argument(
                flag, default=argparse.SUPPRESS, required=is_required, **kwargs
            )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[str] = JOB_MODULES
) -> None:
    """Run the job named on the command line, then export or show its result."""
    jobs = discover_jobs(modules)
    args = _build_parser(jobs).parse_args(argv)
    logging.basicConfig()
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    spark = build_session()
    job = jobs[args.job]
    options = {}
    for option in _get_job_options(job):
        if option.name in args:
            value = getattr(args, option.name)
            options[option.name] = (
                spark.read.parquet(value)
                if _get_option_type(option) is DataFrame
                else value
            )
    if "warehouse" in args:
        options["warehouse_dir"] = args.warehouse
    result_df = job(spark, args.data, **options)
    if args.output:
        write_export(result_df, args.output, args.format)
    else:
        result_df.show(truncate=40)
