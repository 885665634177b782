"""Command-line interface with one subcommand per job, for manual or scheduled runs."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.functions.columns import quoted
from smeltery.governance.lineage import dependencies
from smeltery.jobs import (
    bronze,
    change_feed,
    corrections,
    declared,
    end_to_end,
    gold,
    governance,
    silver,
    table_checks,
)
from smeltery.jobs.names import Sources
from smeltery.plans.catalog import discover_queries
from smeltery.retail.access import POLICIES
from smeltery.retail.formats import INFERRED_FILES
from smeltery.session import build_session
from smeltery.sinks import maintenance
from smeltery.sinks.namespaces import DEFAULT_NAME, Namespace
from smeltery.sinks.tables import TableNotFound

Action = Callable[[argparse.Namespace], object]

_SHARED_OPTIONS = {
    "--sources": "the folder with the subfolders orders, events, changes and catalog",
    "--target": "the folder of the tables",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code, which is 1 if a table is missing or a check fails."""
    options = _build_parser().parse_args(argv)
    if options.command == "queries":
        summaries = {
            name: inspect.getdoc(query).splitlines()[0]
            for name, query in discover_queries().items()
        }
        sys.stdout.write(
            "".join(f"{name:31}{summary}\n" for name, summary in summaries.items())
        )
        return 0

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    options.spark = SparkSession.getActiveSession() or build_session(options.master)
    if "sources" in options:
        options.sources = Sources.under(options.sources)
    if "target" in options:
        options.target = Namespace(options.spark, options.target, options.namespace)
    try:
        _write_or_show(options.action(options), options)
    except table_checks.TableChecksError as error:
        _write_or_show(error.report, options)
        print(error, file=sys.stderr)
        return 1
    except TableNotFound as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="smeltery",
        description="Bronze, Silver and Gold tables for an online shop.",
    )
    parser.add_argument(
        "--master",
        help="the Spark master; by default that of spark-submit, or all local cores",
    )
    parser.add_argument(
        "--namespace",
        default=DEFAULT_NAME,
        help="catalog.schema, as tags and lineage name the tables",
    )
    parser.add_argument(
        "--output",
        help="a new folder for the result as Parquet; by default it is printed",
    )
    parser.add_argument(
        "--show", type=int, default=50, help="how many rows of the result to print"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        name: str, description: str, action: Action, *shared_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.set_defaults(action=action)
        for option in shared_options:
            subparser.add_argument(option, required=True, help=_SHARED_OPTIONS[option])
        return subparser

    def add_job(name: str, description: str, action: Action) -> None:
        add_command(name, description, action, "--sources", "--target")

    def add_table_job(
        name: str, description: str, job_fn: Callable[[Namespace], object]
    ) -> None:
        add_command(name, description, lambda o: job_fn(o.target), "--target")

    add_job(
        "run",
        "run both flows, then the table checks",
        lambda o: end_to_end.run_all(o.sources, o.target),
    )
    add_job(
        "bronze",
        "load new order and event files",
        lambda o: bronze.ingest_orders_and_events(o.sources, o.target),
    )
    add_job(
        "silver",
        "log Bronze quality and rebuild Silver",
        lambda o: silver.build_silver(o.sources.catalog, o.target),
    )
    add_table_job("gold", "rebuild Gold from Silver", gold.build_gold)
    add_job(
        "update",
        "take new orders through Silver to Gold",
        lambda o: end_to_end.update_orders(o.sources, o.target),
    )
    add_job(
        "changes",
        "apply new change files",
        lambda o: change_feed.apply_change_feed(o.sources.changes, o.target),
    )
    add_job(
        "refresh",
        "refresh the fully incremental flow",
        lambda o: declared.refresh_declared(o.sources, o.target),
    )
    add_table_job("check", "run the table checks", table_checks.enforce_checks)

    add_job(
        "load",
        "load new order files, inferring all types",
        lambda o: bronze.load_orders(o.sources.orders, o.target),
    )
    add_job(
        "snapshot",
        "replace the flat event snapshot",
        lambda o: bronze.snapshot_events(o.sources.events, o.target),
    )
    typed = add_command(
        "typed",
        "load new order files into fixed columns",
        _refresh_typed_orders,
        "--sources",
        "--target",
    )
    typed.add_argument(
        "--strict",
        action="store_true",
        help="fail on a value that does not fit its type",
    )
    add_table_job(
        "quarantine", "set the invalid Bronze orders aside", silver.quarantine_orders
    )
    ingest = add_command(
        "ingest",
        "load new files, typed by a saved schema",
        _ingest,
        "--sources",
        "--target",
    )
    ingest.add_argument("dataset", choices=INFERRED_FILES)
    ingest.add_argument("table")
    ingest.add_argument(
        "--schema",
        required=True,
        help="the folder of the saved schema; it may be empty",
    )

    withdraw = add_command(
        "withdraw",
        "back bad order loads out of all layers",
        _roll_back_loads,
        "--target",
    )
    withdraw.add_argument(
        "start",
        type=_parse_timestamp,
        help="the first ingest time to withdraw, by default in UTC",
    )
    withdraw.add_argument(
        "end", type=_parse_timestamp, help="the first ingest time to keep again"
    )
    erase = add_command(
        "erase",
        "erase the personal data of inactive customers",
        _erase_expired_pii,
        "--target",
    )
    erase.add_argument(
        "cutoff",
        type=_parse_timestamp,
        help="customers with a row ingested since then keep their data",
    )
    erase.add_argument(
        "columns",
        nargs="*",
        default=corrections.PII_COLUMNS,
        help="the personal columns",
    )

    add_table_job(
        "rules",
        "count the failures of the incremental flow's rules",
        declared.rule_report,
    )
    add_table_job(
        "lineage",
        "list which table was built from which",
        lambda target: dependencies(target.lineage()),
    )
    publish = add_command(
        "publish", "show Silver orders as a reader may see them", _publish, "--target"
    )
    publish.add_argument(
        "--group",
        action="append",
        default=[],
        help="a group of the reader; may be repeated",
    )
    attach = add_command(
        "attach",
        "set the masks and row filters of a table",
        _attach_policies,
        "--target",
    )
    attach.add_argument("table")
    attach.add_argument(
        "--policy",
        action="append",
        default=[],
        choices=POLICIES,
        help="without any, all are lifted",
    )

    compact = add_command(
        "compact", "rewrite a table into few, sorted files", _compact, "--target"
    )
    compact.add_argument("table")
    compact.add_argument("columns", nargs="+", help="the columns that reads filter by")
    compact.add_argument(
        "--z-order",
        action="store_true",
        help="favour all of them equally, not the first",
    )

    history = add_command(
        "history", "list the writes of a table", _get_history, "--target"
    )
    history.add_argument("table")

    show = add_command(
        "show", "read a table", lambda o: o.target[o.table].read(o.version), "--target"
    )
    show.add_argument("table")
    show.add_argument(
        "--version", type=int, help="read the table as it stood after that write"
    )

    sql = add_command(
        "sql",
        "run a reader's SQL query under the tables' masks and row filters",
        _sql,
        "--target",
    )
    sql.add_argument("query")
    sql.add_argument(
        "--group",
        action="append",
        default=[],
        help="a group of the reader; may be repeated",
    )

    create = add_command(
        "create", "create or replace a table from SQL", _create_table, "--target"
    )
    create.add_argument("table")
    create.add_argument("query")

    subparsers.add_parser("queries", help="list the ready-made queries")
    query = add_command(
        "query",
        "run a ready-made query",
        lambda o: discover_queries()[o.name](o.spark, o.data_dir),
    )
    query.add_argument("name", choices=discover_queries(), metavar="name")
    query.add_argument(
        "--data-dir",
        required=True,
        help="the folder of an extract, with one Parquet file per table",
    )
    return parser


def _refresh_typed_orders(options: argparse.Namespace) -> None:
    bronze.refresh_typed_orders(
        options.sources.orders, options.target, strict=options.strict
    )


def _compact(options: argparse.Namespace) -> None:
    table = options.target[options.table]
    sort_columns = [F.col(name) for name in options.columns]
    all_columns = list(map(quoted, table.read().columns))
    maintenance.compact(table, sort_columns, all_columns, interleave=options.z_order)


def _publish(options: argparse.Namespace) -> DataFrame:
    return governance.publish_orders(options.target, options.group)


def _get_history(options: argparse.Namespace) -> DataFrame:
    return (
        options.target[options.table]
        .history()
        .drop("input_files")
        .orderBy("version", ascending=False)
    )


def _sql(options: argparse.Namespace) -> DataFrame:
    return governance.run_query_as_reader(options.target, options.query, options.group)


def _create_table(options: argparse.Namespace) -> None:
    options.target.save_query(options.table, options.query)


def _attach_policies(options: argparse.Namespace) -> None:
    governance.attach_policies(options.target[options.table], options.policy)


def _ingest(options: argparse.Namespace) -> None:
    source_dir = getattr(options.sources, options.dataset)
    table = options.target[options.table]
    bronze.ingest_with_saved_schema(
        source_dir, options.schema, INFERRED_FILES[options.dataset], table
    )


def _roll_back_loads(options: argparse.Namespace) -> None:
    corrections.roll_back_loads(options.target, options.start, options.end)


def _erase_expired_pii(options: argparse.Namespace) -> None:
    if stale_dirs := corrections.erase_expired(
        options.target, options.cutoff, options.columns
    ):
        print(
            "Earlier versions still hold the values. To complete the erasure, remove:",
            *stale_dirs,
            sep="\n",
        )


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def _write_or_show(result: object, options: argparse.Namespace) -> None:
    if not isinstance(result, DataFrame):
        return
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.show, truncate=False)
