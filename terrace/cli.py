"""Build, update and inspect the layered tables in a folder."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import SparkSession

from terrace.config import Config, load_config
from terrace.plans.corrections import merge_batch_into_layers
from terrace.plans.full_refresh import refresh_layers
from terrace.plans.incremental_run import update_layers
from terrace.plans.landed_files import update_layers_from_files
from terrace.plans.layers import SILVER
from terrace.plans.run_log import expectation_history
from terrace.session import build_session
from terrace.sources.named import DEFAULT_SOURCE
from terrace.streaming.layers import stream_layers
from terrace.streaming.runner import file_stream
from terrace.tables.ddl import execute_ddl
from terrace.tables.store import Store
from terrace.tables.writers import export_table

_MEGABYTE = 1024 * 1024


def main(argv: Sequence[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    args.config = load_config(args.config) if args.config else Config()
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("terrace").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    args.run(Store(spark, args.store), args)


def refresh(store: Store, args: Namespace) -> None:
    """Rebuild all four layers from the whole source."""
    refresh_layers(
        args.source, store, args.run_time, args.config.fact, args.config.expectations
    )


def update(store: Store, args: Namespace) -> None:
    """Take only the source's new rows through all four layers, or finish a run that stopped."""
    update_layers(args.source, store, args.run_time, **vars(args.config))


def merge(store: Store, args: Namespace) -> None:
    """Upsert a batch of trips or corrections into the layers."""
    progress = None if args.batch is None else {"batch": args.batch}
    merge_batch_into_layers(
        args.source, store, args.run_time, **vars(args.config), progress=progress
    )


def load_files(store: Store, args: Namespace) -> None:
    """Take a landing folder's new CSV and JSON files of trips through to gold."""
    update_layers_from_files(
        args.landing,
        store,
        fact=args.config.fact,
        expectations=args.config.expectations,
    )


def stream(store: Store, args: Namespace) -> None:
    """Take a landing folder's new Parquet files of trips through all four layers, as a chain of streams."""
    trips = file_stream(store.spark, args.landing, files_per_batch=args.files_per_batch)
    by_arrival = replace(args.config.fact, time=args.config.order[0])
    stream_layers(trips, store, fact=by_arrival, expectations=args.config.expectations)


def sql(store: Store, args: Namespace) -> None:
    """Show the first rows of a SQL query over the stored tables."""
    store.sql(args.query).show(args.rows, truncate=False)


def ddl(store: Store, args: Namespace) -> None:
    """Run CREATE TABLE, ALTER TABLE and DROP TABLE statements."""
    execute_ddl(store, *args.statements)


def tables(store: Store, args: Namespace) -> None:
    """List the tables whose name fits a pattern."""
    for name in store.names(args.pattern):
        print(name)


def expectations(store: Store, args: Namespace) -> None:
    """Show the expectation counts of a table's latest runs."""
    history = expectation_history(store.table(args.table))
    history.orderBy(
        ["version", "stage", "expectation"], ascending=[False, True, True]
    ).show(args.rows, truncate=False)


def export(store: Store, args: Namespace) -> None:
    """Copy a table to plain Parquet for outside readers, and print the folder."""
    print(
        export_table(
            store.read(args.table),
            args.name or store.table(f"{args.table}_export"),
            args.partition_by,
        )
    )


def publish(store: Store, args: Namespace) -> None:
    """Show a table, from now on and without a copy, under the name of a view in Spark's catalog."""
    store.table(args.table).publish_as(args.view)


def compact(store: Store, args: Namespace) -> None:
    """Join a table's small files."""
    print(store.table(args.table).compact(args.file_mb and args.file_mb * _MEGABYTE))


def unused(store: Store, args: Namespace) -> None:
    """List the folders that a table no longer needs. Nothing is removed."""
    for folder in store.table(args.table).unused_folders(args.keep_versions):
        print(folder)


def _parser() -> ArgumentParser:
    parser = ArgumentParser(prog="terrace", description=__doc__)
    parser.add_argument(
        "--store",
        required=True,
        help="the folder of the tables, which all executors can reach",
    )
    parser.add_argument(
        "--master",
        help="the Spark master; by default that of spark-submit, or local[*]",
    )
    parser.add_argument(
        "--config",
        help="a TOML file of column roles, keys and expectations; by default for trips",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        run: Callable[[Store, Namespace], None], *shared: ArgumentParser
    ) -> ArgumentParser:
        name = run.__name__.replace("_", "-")
        command = commands.add_parser(
            name, help=run.__doc__, description=run.__doc__, parents=shared
        )
        command.set_defaults(run=run)
        return command

    source, landing, table, shown = (ArgumentParser(add_help=False) for _ in range(4))
    source.add_argument(
        "--source", default=DEFAULT_SOURCE, help="a table name, view name or path"
    )
    source.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        help="the time to stamp rows with; by default now",
    )
    landing.add_argument("landing", help="the folder in which the files arrive")
    table.add_argument("table")
    shown.add_argument("--rows", type=int, default=20, help="how many rows to show")

    add(refresh, source)
    add(update, source)
    add(merge, source).add_argument(
        "--batch", type=int, help="a rising number that makes a retry harmless"
    )
    add(load_files, landing)
    add(stream, landing).add_argument("--files-per-batch", type=int)
    add(sql, shown).add_argument("query")
    add(ddl).add_argument("statements", nargs="+")
    add(tables).add_argument("pattern", nargs="?", default="*")
    add(expectations, shown).add_argument("table", nargs="?", default=SILVER)
    exporting = add(export, table)
    exporting.add_argument("--partition-by", nargs="+", default=())
    exporting.add_argument(
        "--name", help="a name in Spark's catalog, which always shows the latest export"
    )
    add(publish, table).add_argument("view")
    add(compact, table).add_argument(
        "--file-mb", type=int, help="the file size to aim for; by default the table's"
    )
    add(unused, table).add_argument("--keep-versions", type=int, default=100)
    return parser
