"""Command-line interface with one subcommand per job, for use by a scheduler. A failed job exits with status 1."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, datetime
from functools import partial, wraps
from itertools import chain
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from clientmart.jobs import daily, exports, serving, upkeep, views
from clientmart.plans.layers import Layers
from clientmart.queries.index import QUERIES
from clientmart.session import create_session_builder
from clientmart.settings import Settings
from clientmart.sources.warehouse import Warehouse, open_tables
from clientmart.streaming import deliveries, layers, monitors
from clientmart.streaming.batches import Pace

_JOBS_WITH_INPUT_DIR = {
    "run": daily.run_warehouse,
    "vendor-deposits-daily": daily.load_vendor_deposits,
    "client-cdc-apply": daily.apply_client_changes,
    "quarantine-release": daily.release_quarantine,
    "gold-curated-refresh": daily.refresh_affected_clients,
    "adopt": upkeep.adopt_tables,
    "wide-record": upkeep.build_wide_record,
}
_JOBS_WITHOUT_INPUT_DIR = {
    "monitor": upkeep.monitor,
    "deposit-marts": upkeep.build_deposit_marts,
    "reload-history": upkeep.reload_history,
    "export": upkeep.export_layers,
    "compact": upkeep.compact_tables,
    "serve": serving.serve,
}
_JOBS_WITH_LIST_INPUT = {
    "repair-clients": upkeep.repair_clients,
    "withdraw-deliveries": upkeep.withdraw_deliveries,
}
_STREAMS = {
    "warehouse": deliveries.run_warehouse,
    "landing": deliveries.land_deliveries,
    "vendor-deposits": layers.upsert_vendor_deposits,
    "client-changes": layers.apply_change_events,
    "trade-totals": layers.total_trades,
    "null-keys": monitors.watch_null_keys,
    "orphan-deposits": monitors.watch_orphan_deposits,
}


def _run_stream(
    spark: SparkSession,
    name: str,
    input_dir: str,
    warehouse_dir: str,
    interval: str | None,
    settings: Settings,
) -> None:
    """Process a stream's available input, or run continuously if a trigger interval is given."""
    _STREAMS[name](
        Warehouse(spark, warehouse_dir), input_dir, settings, Pace(interval)
    ).awaitTermination()


def _with_list_input(job: Callable[..., object]) -> Callable[..., object]:
    @wraps(job)
    def wrapper(
        spark: SparkSession, input_dir: str, warehouse_dir: str, settings: Settings
    ) -> None:
        job(
            spark,
            warehouse_dir,
            spark.read.csv(input_dir, header=True, escape='"'),
            settings,
        )

    return wrapper


def _run_query(
    spark: SparkSession,
    name: str,
    data_dir: str,
    output: str | None,
    settings: Settings,
) -> None:
    """Run a named report or a dry run of a job."""
    _write_or_show(QUERIES[name](spark, data_dir, settings), output)


def _run_sql(
    spark: SparkSession,
    statement: str,
    data_dir: str,
    output: str | None,
    settings: Settings,
) -> None:
    """Run a Spark SQL query against the tables and views of a warehouse."""
    views.publish_all_views(Layers(open_tables(spark, data_dir), settings))
    views.publish_run_views(Warehouse(spark, data_dir))
    _write_or_show(spark.sql(statement), output)


def _folders(
    spark: SparkSession, kind: str, warehouse_dir: str, settings: Settings
) -> None:
    """List the folders of the current CSV exports, or those that the warehouse no longer uses."""
    if kind == "exports":
        folders = chain.from_iterable(
            exports.list_export_folders(Warehouse(spark, warehouse_dir)).values()
        )
    else:
        folders = upkeep.unused_folders(spark, warehouse_dir)
    for folder in folders:
        print(folder)


def _write_or_show(result_df: DataFrame, output: str | None) -> None:
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show(truncate=False)


def _build_settings_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False, argument_default=argparse.SUPPRESS)
    add_arg = parser.add_argument_group("settings").add_argument
    add_arg(
        "--run-time",
        type=datetime.fromisoformat,
        help="stands for now, such as 2026-07-03T00:00:00Z",
    )
    add_arg(
        "--strict",
        action="store_true",
        help="fail on invalid values, repeated lsn values and shared deposit ids",
    )
    add_arg(
        "--null-key-percent",
        type=float,
        help="the share of rows without a key that a file may hold",
    )
    add_arg(
        "--enforce-null-key-gate",
        action="store_true",
        help="fail if a file exceeds that share",
    )
    add_arg(
        "--enforce-sequence-gate",
        action="store_true",
        help="fail if the change log repeats any lsn",
    )
    add_arg(
        "--carry-balance",
        action="store_true",
        help="an event without a balance leaves the balance unchanged",
    )
    add_arg(
        "--signup-wait-days",
        type=int,
        help="how long facts may wait for their client's signup",
    )
    add_arg(
        "--lookback-days",
        type=int,
        help="how far back late vendor rows change the daily totals",
    )
    add_arg(
        "--token-salt-file",
        dest="token_salt",
        type=lambda path: Path(path).read_text().strip(),
        help="holds the salt",
    )
    return parser


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="clientmart", description="Build and query the client activity warehouse."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    settings_parser = _build_settings_parser()

    def add_command(
        name: str, action: Callable[..., object]
    ) -> Callable[..., argparse.Action]:
        subparser = subparsers.add_parser(
            name,
            parents=[settings_parser],
            help=action.__doc__,
            description=action.__doc__,
        )
        subparser.set_defaults(action=action)
        return subparser.add_argument

    list_jobs = {
        name: _with_list_input(job) for name, job in _JOBS_WITH_LIST_INPUT.items()
    }
    jobs = {
        **_JOBS_WITH_INPUT_DIR,
        **_JOBS_WITHOUT_INPUT_DIR,
        **list_jobs,
        "stream": _run_stream,
        "folders": _folders,
    }
    for name, action in jobs.items():
        add_arg = add_command(name, action)
        add_arg(
            "--warehouse",
            dest="warehouse_dir",
            required=True,
            help="the warehouse's root folder",
        )
        if name in (*_JOBS_WITH_INPUT_DIR, "stream"):
            add_arg(
                "--input",
                dest="input_dir",
                required=True,
                help="where the job's input lies",
            )
        if name in list_jobs:
            add_arg(
                "--list",
                dest="input_dir",
                required=True,
                help="the list, as CSV with a header",
            )
    for name, action in {"query": _run_query, "sql": _run_sql}.items():
        add_arg = add_command(name, action)
        add_arg(
            "--data",
            dest="data_dir",
            required=True,
            help="a warehouse, or a folder of input tables",
        )
        add_arg(
            "--output",
            help="a new folder for the whole result as Parquet; without it, the first rows are shown",
        )

    add_arg_to = {
        name: subparser.add_argument for name, subparser in subparsers.choices.items()
    }
    add_arg_to["run"](
        "--job",
        dest="job_name",
        default="all",
        help="the name under which the run is recorded",
    )
    add_arg_to["run"](
        "--no-export", dest="export", action="store_false", help="skip the CSV export"
    )
    add_date_arg = partial(
        add_arg_to["reload-history"],
        type=date.fromisoformat,
        required=True,
        metavar="YYYY-MM-DD",
    )
    add_date_arg("--first-day")
    add_date_arg("--last-day")
    add_arg_to["serve"](
        "--database", required=True, help="the database that gets the views"
    )
    add_arg_to["stream"]("name", choices=_STREAMS)
    add_arg_to["stream"](
        "--interval",
        help="keep running and look for new files this often, such as '5 minutes'",
    )
    add_arg_to["folders"]("kind", choices=["exports", "unused"])
    add_arg_to["query"](
        "name", choices=QUERIES, metavar="NAME", help="one of: %(choices)s"
    )
    add_arg_to["sql"]("statement")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Execute one subcommand and return the exit status."""
    args = vars(_build_parser().parse_args(argv))
    action = args.pop("action")
    overrides = {
        field.name: args.pop(field.name)
        for field in fields(Settings)
        if field.name in args
    }
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger = logging.getLogger("clientmart")
    logger.setLevel(logging.INFO)
    try:
        action(
            spark or create_session_builder().getOrCreate(),
            settings=Settings(**overrides),
            **args,
        )
    except Exception:
        logger.exception("The job failed.")
        return 1
    return 0
