"""Command-line interface with one subcommand per job and one for running predefined queries.

Jobs print their steps as JSON. The exit code is 1 if a job is rejected, entirely or for one source,
or if it references a table, column or type that Spark cannot resolve.
"""

from __future__ import annotations

import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from keyloom import queries
from keyloom.errors import Refused
from keyloom.functions.dates import utc_now
from keyloom.jobs import (
    documents,
    history_merge,
    hub_load,
    hub_upkeep,
    link_load,
    mapping_sync,
    release,
    staging,
)
from keyloom.operators.conform import TableSpec
from keyloom.operators.hubs import Hub
from keyloom.operators.links import Link, LinkEnd
from keyloom.operators.scd2 import Dimension
from keyloom.operators.sessions import select_latest_session, parse_session_list
from keyloom.plans.hub_plan import Source
from keyloom.session import build_session
from keyloom.sources.parquet import write_parquet
from keyloom.sources.run_log import Run
from keyloom.sources.scratch import cleanup_scratch
from keyloom.sources.warehouse import Warehouse
from keyloom.streaming.documents import FlattenedPairs
from keyloom.streaming.history import ObservedHistory
from keyloom.streaming.hubs import stream_source

Job = Callable[[Warehouse, Namespace], Run | None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    options = _build_parser().parse_args(argv)
    if options.command == "queries":
        for name, query in queries.get_queries().items():
            print(f"{name:26}{query.__doc__}")
        return 0
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    spark = build_session(f"keyloom {options.command}")
    try:
        return _execute(spark, options)
    finally:
        cleanup_scratch(spark)


def _execute(spark: SparkSession, options: Namespace) -> int:
    if options.command == "query":
        result_df = queries.get_queries()[options.name](spark, options.data)
        if options.out:
            write_parquet(result_df, options.out)
        else:
            result_df.show()
        return 0
    try:
        run = options.job(Warehouse(spark, options.data, options.state), options)
    except Refused as error:
        print(f"Refused: {error}", file=sys.stderr)
        return 1
    except AnalysisException as error:
        print(f"Failed: {error.getMessage()}", file=sys.stderr)
        return 1
    if run is None:
        return 0
    print(run.to_json())
    return int(run.failed)


def _run_stage_extracts(warehouse: Warehouse, options: Namespace) -> Run:
    """Validate CSV extracts, add surrogate keys, and write them to a staging table by session."""
    return staging.stage_extracts(
        warehouse,
        options.table,
        options.extracts,
        TableSpec.from_ddl(options.columns),
        options.own_key,
        options.references,
        parse_session_list(options.sessions) if options.sessions else None,
        sep=options.separator,
    )


def _run_load_hubs(warehouse: Warehouse, options: Namespace) -> Run:
    """Load one source into every hub listed in its metadata."""
    return hub_load.load_hubs(
        warehouse, options.source, options.sessions, day=options.day
    )


def _run_load_sources(warehouse: Warehouse, options: Namespace) -> Run:
    """Load the latest session of multiple sources into their shared hubs."""
    return hub_load.load_sources(warehouse, options.sources, day=options.day)


def _run_catch_up(warehouse: Warehouse, options: Namespace) -> Run:
    """Load all sessions after a source's watermark and advance the watermark."""
    return hub_load.catch_up_source(warehouse, options.source_id, day=options.day)


def _run_load_link(warehouse: Warehouse, options: Namespace) -> Run:
    """Load staged relationships into a link, deferring those whose keys are missing from the hubs."""
    if (staging_df := warehouse.staging(options.staging)) is None:
        raise Refused(f"The staging table {options.staging} does not exist")
    return link_load.load_link(
        warehouse, Link(options.link, tuple(options.ends)), staging_df, options.sessions
    )


def _run_sync_mappings(warehouse: Warehouse, options: Namespace) -> Run:
    """Merge the staged mappings into their history table."""
    return mapping_sync.sync_mappings(warehouse, options.scope, day=options.day)


def _run_release(warehouse: Warehouse, options: Namespace) -> Run:
    """Merge the staged mappings, then use them to load sources. Rerun with the same name to resume."""
    return release.release(warehouse, options.name, options.sources, day=options.day)


def _run_merge_history(warehouse: Warehouse, options: Namespace) -> Run:
    """Merge the latest session of a snapshot table into an SCD2 history table."""
    snapshot_df = select_latest_session(warehouse.catalog.table(options.snapshots))
    dimension = Dimension(
        options.keys, options.tracked, order=options.order, flag=options.flag
    )
    return history_merge.merge_history(
        warehouse,
        options.table,
        snapshot_df,
        dimension,
        options.day,
        refuse_backdated=options.refuse_backdated,
    )


def _run_catch_up_history(warehouse: Warehouse, options: Namespace) -> Run:
    """Merge all snapshots after the watermark into an SCD2 history table, each as of its own date."""
    snapshots_df = warehouse.catalog.table(options.snapshots)
    dimension = Dimension(
        options.keys, options.tracked, order=options.order, flag=options.flag
    )
    return history_merge.catch_up_history(
        warehouse, options.table, snapshots_df, dimension, options.dated_by
    )


def _run_compact_history(warehouse: Warehouse, options: Namespace) -> None:
    """Drop history versions with inverted date ranges and merge adjacent unchanged versions."""
    history_merge.compact_history(warehouse, options.table, options.day)


def _run_deduplicate_hubs(warehouse: Warehouse, _options: Namespace) -> None:
    """Deduplicate the hubs by key, which also compacts the files from previous loads."""
    hub_upkeep.deduplicate_hubs(warehouse.hubs)


def _run_repair_hubs(warehouse: Warehouse, _options: Namespace) -> Run:
    """Assign each business key one unique surrogate key and record the old-to-new key mapping."""
    return hub_upkeep.repair_hubs(warehouse)


def _run_flatten_documents(warehouse: Warehouse, options: Namespace) -> Run:
    """Flatten key/value documents into a table with one row per pair and quarantine malformed records."""
    return documents.flatten_documents(
        warehouse, options.documents, options.column, options.table, options.nested
    )


def _run_stream_hubs(warehouse: Warehouse, options: Namespace) -> None:
    """Stream a source's rows into every hub listed in its metadata."""
    stream_source(
        warehouse, options.source, day=options.day, every=options.every
    ).awaitTermination()


def _run_stream_history(warehouse: Warehouse, options: Namespace) -> None:
    """Maintain an SCD2 history table from a stream of dated rows that may arrive out of order."""
    dimension = Dimension(options.keys, options.tracked, order=options.order)
    observations_df = warehouse.catalog.stream(options.observations)
    history_stream = ObservedHistory(
        warehouse, options.table, observations_df, dimension, options.dated_by
    )
    history_stream.start(options.every).awaitTermination()


def _run_stream_documents(warehouse: Warehouse, options: Namespace) -> None:
    """Flatten a stream of key/value documents with exactly-once semantics."""
    documents_df = warehouse.catalog.stream(options.documents)
    pairs_stream = FlattenedPairs(
        warehouse, options.table, documents_df, options.id, options.column
    )
    pairs_stream.start(options.every).awaitTermination()


def _parse_source(text: str) -> Source:
    return int(text) if text.isdecimal() else text


def _parse_link_end(text: str) -> LinkEnd:
    name, gk_column, hub, source_id = text.split(":")
    return LinkEnd(name, gk_column, Hub(hub, int(source_id)))


def _columns(text: str) -> tuple[str, ...]:
    return tuple(text.split(","))


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser("keyloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, summary: str) -> ArgumentParser:
        command = subparsers.add_parser(name, help=summary, description=summary)
        command.add_argument(
            "--data", required=True, help="input tables: a folder, or catalog:<schema>"
        )
        return command

    def add_job(name: str, job: Job, *, with_day: bool = True) -> ArgumentParser:
        command = add_command(name, job.__doc__)
        command.set_defaults(job=job)
        command.add_argument(
            "--state", required=True, help="folder of the tables that jobs write"
        )
        if with_day:
            today = utc_now().date()
            command.add_argument(
                "--day", type=date.fromisoformat, default=today, help="default: today"
            )
        return command

    def add_streaming_job(
        name: str, job: Job, *, with_day: bool = False
    ) -> ArgumentParser:
        command = add_job(name, job, with_day=with_day)
        command.add_argument(
            "--every",
            help='keep running, such as "1 minute"; default: end after the backlog',
        )
        return command

    def add_dimension_args(command: ArgumentParser) -> None:
        command.add_argument("table", help="the history")
        command.add_argument(
            "--keys", type=_columns, required=True, help="comma-separated columns"
        )
        command.add_argument(
            "--tracked", type=_columns, required=True, help="comma-separated columns"
        )

    def add_document_args(command: ArgumentParser) -> None:
        command.add_argument("table", help="the table of pairs")
        command.add_argument("documents", help="the table of documents")
        command.add_argument(
            "--column", default="properties", help="holds the JSON; default: properties"
        )

    order_help = "of a key's rows, that with the highest value here counts"
    dated_by_kwargs = {
        "required": True,
        "help": "the column with the day that a row shows",
    }
    source_kwargs = {
        "type": _parse_source,
        "help": "id, or name such as stg_shop.order_lines",
    }

    command = add_job("stage-extracts", _run_stage_extracts, with_day=False)
    command.add_argument(
        "table", help="the staging table, such as sdv_shop.order_lines"
    )
    command.add_argument("extracts", help="holds a folder ssn=<n> of files per session")
    command.add_argument(
        "--columns",
        required=True,
        help='such as "id bigint NOT NULL, name varchar(50)"',
    )
    command.add_argument(
        "--own-key", type=_columns, required=True, help="comma-separated columns"
    )
    command.add_argument(
        "--references", type=_columns, default=(), help="comma-separated columns"
    )
    command.add_argument(
        "--separator", default=",", help="of the fields; default: a comma"
    )
    command.add_argument(
        "--sessions", help='a list such as [{"ssn": 9}]; default: those not yet staged'
    )

    command = add_job("load-hubs", _run_load_hubs)
    command.add_argument("source", **source_kwargs)
    command.add_argument(
        "--sessions", help='a list such as [{"ssn": 9}]; default: the latest'
    )

    add_job("load-sources", _run_load_sources).add_argument(
        "sources", nargs="+", **source_kwargs
    )
    add_job("catch-up", _run_catch_up).add_argument("source_id", type=int)
    add_job("sync-mappings", _run_sync_mappings).add_argument(
        "--scope", help="only this schema.table"
    )

    command = add_job("load-link", _run_load_link, with_day=False)
    command.add_argument("link", help="the link, such as rdv.l_ol_pe")
    command.add_argument(
        "staging", help="the staging table, such as sdv_shop.order_lines"
    )
    command.add_argument(
        "ends",
        nargs="+",
        type=_parse_link_end,
        help="each as name:gk_column:hub:source_id",
    )
    command.add_argument(
        "--sessions", help='a list such as [{"ssn": 9}]; default: the latest'
    )

    command = add_job("release", _run_release)
    command.add_argument("name", help="names the release in the log")
    command.add_argument("sources", nargs="+", **source_kwargs)

    merge_command = add_job("merge-history", _run_merge_history)
    merge_command.add_argument(
        "--refuse-backdated",
        action="store_true",
        help="refuse if a version starts after the day",
    )
    catch_up_command = add_job(
        "catch-up-history", _run_catch_up_history, with_day=False
    )
    catch_up_command.add_argument("--dated-by", **dated_by_kwargs)
    for command in (merge_command, catch_up_command):
        add_dimension_args(command)
        command.add_argument(
            "snapshots", help="the table of full snapshots, one per session"
        )
        command.add_argument("--order", help=order_help)
        command.add_argument(
            "--flag", help="only rows with 0 in this column are applied"
        )

    add_job("compact-history", _run_compact_history).add_argument("table")
    add_job("deduplicate-hubs", _run_deduplicate_hubs, with_day=False)
    add_job("repair-hubs", _run_repair_hubs, with_day=False)

    command = add_job("flatten-documents", _run_flatten_documents, with_day=False)
    add_document_args(command)
    command.add_argument(
        "--nested",
        metavar="KEY",
        help="store the pairs of the lists under this key instead",
    )

    add_streaming_job("stream-hubs", _run_stream_hubs, with_day=True).add_argument(
        "source", **source_kwargs
    )

    command = add_streaming_job("stream-history", _run_stream_history)
    add_dimension_args(command)
    command.add_argument("observations", help="the table of dated rows")
    command.add_argument("--dated-by", **dated_by_kwargs)
    command.add_argument("--order", required=True, help=order_help)

    command = add_streaming_job("stream-documents", _run_stream_documents)
    add_document_args(command)
    command.add_argument(
        "--id",
        required=True,
        help="rows that are equal in this column are one document",
    )

    subparsers.add_parser(
        "queries", help="List the ready-made queries, with what each is for."
    )
    command = add_command("query", "Run a ready-made query.")
    command.add_argument("name", choices=sorted(queries.get_queries()), metavar="name")
    command.add_argument(
        "--out", help="a new folder for the result; default: show its first rows"
    )
    return parser
