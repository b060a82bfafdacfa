"""Command-line interface. Run ``python -m tallyhouse --help``, or pass this file to ``spark-submit``."""

import argparse
import importlib
import inspect
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

import tallyhouse
from tallyhouse.plans import bronze
from tallyhouse.plans.audit import Run
from tallyhouse.plans.batch import BatchJob
from tallyhouse.session import build_session
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.lake import LAYERS, Lake
from tallyhouse.sources.landing import Landing
from tallyhouse.support.providers import (
    API_KEY_ENV_VAR,
    CLASSIFIER_NAMES,
    create_classifier,
)

QUERY_PACKAGES = (
    "collaboration",
    "experiments",
    "models",
    "operators",
    "plans",
    "quality",
    "revenue",
    "sources",
    "streaming",
    "support",
    "usage",
)


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    arguments.command(
        SparkSession.getActiveSession() or build_session(arguments.master), arguments
    )


def discover_entry_points() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in each package's ``queries`` module, keyed by name."""
    entry_points = {}
    for package in QUERY_PACKAGES:
        module = importlib.import_module(f"tallyhouse.{package}.queries")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                entry_points[name] = function
    return entry_points


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyhouse", description=tallyhouse.__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    lake = argparse.ArgumentParser(add_help=False)
    lake.add_argument("--lake", required=True, help="root folder of the lake")
    data = argparse.ArgumentParser(add_help=False)
    data.add_argument(
        "--data",
        required=True,
        help="folder of exported Parquet tables, or the root of a lake",
    )
    job = argparse.ArgumentParser(add_help=False, parents=[lake])
    job.add_argument(
        "--landing", required=True, help="folder with one folder of CSV files per drop"
    )
    job.add_argument(
        "--catalog-prefix", help="also register the tables as <prefix>_<layer>.<table>"
    )
    job.add_argument("--classifier", choices=CLASSIFIER_NAMES, default="rules")
    job.add_argument(
        "--address", default="", help="base URL of the external classifier"
    )
    job.add_argument(
        "--api-key-variable",
        default=API_KEY_ENV_VAR,
        help="environment variable that holds its key",
    )

    run = add_command("run", _run, job)
    run.add_argument("batch_ids", nargs="+", metavar="BATCH_ID")
    run.add_argument(
        "--rebuild",
        action="store_true",
        help="rebuild silver and gold from all of bronze",
    )
    add_command("resume", _resume, job)
    add_command("step", _step, job).add_argument(
        "step_name", metavar="STEP", help="its name in the audit log"
    )
    add_command("import", _import, lake, data)
    add_command("tables", _tables, lake)
    query = add_command("query", _query, data)
    query.add_argument("name", choices=sorted(discover_entry_points()), metavar="NAME")
    query.add_argument("--output", help="new folder for the whole result, as Parquet")
    query.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="PARAMETER=VALUE",
        help="may be repeated",
    )
    return parser


def _run(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run the batch job for each batch ID in order."""
    for batch_id in arguments.batch_ids:
        _show_audit(_build_job(spark, arguments).run(batch_id, arguments.rebuild))


def _resume(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Resume the latest run from the failed step."""
    _show_audit(_build_job(spark, arguments).resume())


def _step(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Rerun a single step of the latest run."""
    _show_audit(_build_job(spark, arguments).run_step(arguments.step_name))


def _import(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Import exported feed history and its side tables into bronze."""
    run = Run.start(Lake(spark, arguments.lake))
    history = Dataset(spark, arguments.data)
    run.stage(
        bronze.build_import_steps(run.lake, history)
        | bronze.build_side_table_steps(run.lake, history)
    )
    _show_audit(run)


def _tables(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """List the tables in each layer."""
    for layer in LAYERS:
        print(f"{layer}: {', '.join(Lake(spark, arguments.lake).table_names(layer))}")


def _query(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run one entry point and show its result or write it as Parquet."""
    query = discover_entry_points()[arguments.name]
    result = query(
        spark,
        arguments.data,
        **dict(_parse_parameter(query, setting) for setting in arguments.set),
    )
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(truncate=60)


def _parse_parameter(query: Callable, setting: str) -> tuple[str, object]:
    """Parse ``name=value`` using the entry point's type annotation. Datetimes without an offset default to UTC."""
    name, _, raw_value = setting.partition("=")
    param_types = {
        param.name: param.annotation
        for param in list(inspect.signature(query).parameters.values())[2:]
    }
    value_type = (
        name in param_types and (get_args(param_types[name]) or [param_types[name]])[0]
    )
    if value_type in (str, int, float):
        return name, value_type(raw_value)
    if value_type not in (date, datetime):
        raise SystemExit(
            f"{name!r} can't be set; this entry point has: {', '.join(param_types) or 'no parameters'}."
        )
    value = value_type.fromisoformat(raw_value)
    return name, (
        value.replace(tzinfo=value.tzinfo or UTC) if value_type is datetime else value
    )


def _build_job(spark: SparkSession, arguments: argparse.Namespace) -> BatchJob:
    classifier = create_classifier(
        arguments.classifier, arguments.address, arguments.api_key_variable
    )
    lake = Lake(spark, arguments.lake)
    landing = Landing(spark, arguments.landing)
    return BatchJob(lake, landing, classifier, arguments.catalog_prefix)


def _show_audit(run: Run) -> None:
    entries = run.entries(run.lake.audit_log).orderBy(
        "attempt", "started_at", "step_name"
    )
    entries.drop("started_at", "ended_at").show(100, truncate=50)


if __name__ == "__main__":
    main()
