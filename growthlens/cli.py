"""Command-line interface with one subcommand per entry point."""

from __future__ import annotations

import argparse
import inspect
import os
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from growthlens.domain import REPORT_DATE
from growthlens.jobs import (
    analyses,
    dashboards,
    delivery,
    export,
    inventories,
    loading,
    merges,
    refresh,
)
from growthlens.operators.batching import REQUESTS_PER_SECOND
from growthlens.plans.catalog import QUERIES
from growthlens.runtime import released_scratch, start_session
from growthlens.sources import schemas
from growthlens.sources.csv_files import write_csv
from growthlens.sources.receivers import folder_receiver, http_receiver
from growthlens.sources.warehouse import CORE_TABLES, Warehouse, load_table
from growthlens.streaming import activity, events, onboarding, plumbing, sessions

# Read credentials from the environment to keep them out of code and process listings.
TOKEN_VARIABLE = "GROWTHLENS_TOKEN"
SECRET_VARIABLE = "GROWTHLENS_SECRET"

# Streaming jobs that need only their input stream: name -> (input schema, job function).
_PLAIN_STREAMS = {
    "ingest": (schemas.EVENTS, events.ingest_events),
    "onboarding": (schemas.EVENTS, onboarding.track_onboarding),
    "session-pairs": (schemas.EVENTS, sessions.pair_sessions),
    "visits": (schemas.EVENTS, sessions.track_visits),
    "daily-activity": (schemas.SESSIONS, activity.track_daily_activity),
    "inactivity": (schemas.SESSIONS, activity.track_inactivity),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the subcommand in `argv`, and show or write its result."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:30}{inspect.getdoc(query)}")
        return
    spark = start_session()
    with released_scratch(spark):
        result_df = options.run(spark, options)
        if result_df is not None:
            _output_result(result_df, options)


def _output_result(result_df: DataFrame, options: argparse.Namespace) -> None:
    if options.csv:
        write_csv(result_df, options.csv)
    else:
        result_df.show(options.rows, truncate=60)


def _run_query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a ready-made query."""
    query = QUERIES[options.name]
    parameters = inspect.signature(query).parameters
    query_kwargs = {
        name: value for name in ("target", "as_of") if (value := getattr(options, name))
    } | dict(options.date)
    if "dates" not in parameters and (
        unknown_args := sorted(query_kwargs.keys() - parameters.keys())
    ):
        raise SystemExit(
            f"{options.name} takes no --{unknown_args[0].replace('_', '-')}."
        )
    if "token" in parameters:
        query_kwargs["token"] = _get_credential(TOKEN_VARIABLE)
    return query(spark, options.source, **query_kwargs)


def _run_sql(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run Spark SQL over the views users, sessions, events and subscriptions."""
    Warehouse(spark, options.source).register_views()
    return spark.sql(options.statement)


def _load(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load a folder of CSV files into typed tables."""
    settings = _get_ingest_options(options) | {"enforce_keys": options.enforce_keys}
    return loading.ingest_tables(spark, options.source, options.target, **settings)


def _get_ingest_options(options: argparse.Namespace) -> dict:
    return {
        name: getattr(options, name)
        for name in ("allow_missing", "multiline", "max_rejected_share")
    }


def _run_seal(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Add an inventory of sizes and checksums to a folder of files that is about to be sent."""
    return inventories.write_inventory(spark, options.source)


def _run_check(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compare a folder of files with its inventory, and fail if any differs. Those are listed first."""
    file_status_df = inventories.verify_delivery(spark, options.source)
    is_intact = file_status_df["status"] == inventories.INTACT
    _output_result(file_status_df.orderBy(is_intact, "file_name"), options)
    if not file_status_df.filter(~is_intact).isEmpty():
        raise SystemExit(f"{options.source} differs from its inventory.")


def _run_lookup(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Show the current rows of some ids in a core table."""
    return load_table(spark, options.table, options.source, ids=options.ids)


def _run_analyse(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Save some or all of the eighteen standard analyses."""
    return analyses.run_analyses(
        spark,
        options.source,
        options.target,
        options.names,
        run_id=options.run_id,
        as_of=options.as_of,
    )


def _run_merge(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Apply the change feed in the source to a table of the warehouse in the target."""
    return merges.merge_feed(spark, options.table, options.source, options.target)


def _run_refresh(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load the source into the target, apply later events and the change feeds, reload it, and show the totals."""
    return refresh.refresh_warehouse(
        spark, options.source, options.feeds, options.target, cutoff=options.cutoff
    )


def _run_backfill(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Store the executive figures of every Monday of a period."""
    return dashboards.backfill_weekly_kpis(
        spark, options.source, options.target, options.first, options.last
    )


def _run_export(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Upload a wide CSV export in batches, or resume the upload of the same file whose state is in the target."""
    settings = _get_upload_options(spark, options) | {"ragged": options.ragged}
    return export.export_events(spark, options.source, options.target, **settings)


def _run_process(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load a folder of CSV files, save the standard analyses of its tables, and upload its events."""
    settings = (
        _get_upload_options(spark, options)
        | _get_ingest_options(options)
        | {"as_of": options.as_of}
    )
    return delivery.process_delivery(spark, options.source, options.target, **settings)


def _get_upload_options(spark: SparkSession, options: argparse.Namespace) -> dict:
    token = _get_credential(TOKEN_VARIABLE)
    if options.url:
        receiver = http_receiver(options.url, _get_credential(SECRET_VARIABLE))
    else:
        receiver = folder_receiver(spark, options.folder)
    request_options = {
        "requests_per_second": options.requests_per_second,
        "resend_failed": options.resend_failed,
    }
    return {"token": token, "receiver": receiver, **request_options}


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a streaming job over an inbox of Parquet files."""
    if options.job == "forward":
        schema = (
            spark.read.option("recursiveFileLookup", True)
            .parquet(options.source)
            .schema
        )
        stream_df = plumbing.read_inbox(spark, options.source, schema)
        writer = events.forward_events(
            stream_df, options.target, token=_get_credential(TOKEN_VARIABLE)
        )
    elif options.job == "experiment":
        if not options.warehouse:
            raise SystemExit(
                "The experiment stream needs --warehouse for the user table."
            )
        users = Warehouse(spark, options.warehouse).users
        stream_df = plumbing.read_inbox(spark, options.source, schemas.EVENTS)
        writer = onboarding.monitor_experiment(stream_df, users, options.target)
    else:
        schema, job = _PLAIN_STREAMS[options.job]
        writer = job(plumbing.read_inbox(spark, options.source, schema), options.target)

    if options.every:
        writer = writer.trigger(processingTime=options.every)
        plumbing.start(
            spark, writer, state_stores=options.state_stores
        ).awaitTermination()
    else:
        plumbing.run_available_now(spark, writer, state_stores=options.state_stores)


def _get_credential(env_var: str) -> str:
    if not os.environ.get(env_var):
        raise SystemExit(f"Set {env_var} in the environment.")
    return os.environ[env_var]


def _parse_named_date(text: str) -> tuple[str, date]:
    name, _, value = text.partition("=")
    return name, date.fromisoformat(value)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="growthlens", description="Product-growth analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the ready-made queries.")

    def add_command(
        name: str, handler: Callable, *, needs_target: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument("--source", required=True, help="the folder to read")
        subparser.add_argument(
            "--target",
            required=needs_target,
            help="the folder for the job's output and state",
        )
        subparser.add_argument(
            "--csv",
            help="write all result rows to this new folder instead of showing the first",
        )
        subparser.add_argument(
            "--rows", type=int, default=50, help="how many result rows to show"
        )
        return subparser

    query_parser = add_command("query", _run_query, needs_target=False)
    query_parser.add_argument("name", choices=QUERIES, metavar="name")
    query_parser.add_argument(
        "--as-of",
        type=date.fromisoformat,
        help="the report date, for queries that have one",
    )
    query_parser.add_argument(
        "--date",
        type=_parse_named_date,
        action="append",
        default=[],
        metavar="NAME=DATE",
        help="any other date that it has",
    )

    add_command("sql", _run_sql, needs_target=False).add_argument("statement")
    add_command("merge", _run_merge).add_argument(
        "table", choices=["users", "sessions", "subscriptions"]
    )

    lookup_parser = add_command("lookup", _run_lookup, needs_target=False)
    lookup_parser.add_argument("table", choices=CORE_TABLES)
    lookup_parser.add_argument("ids", nargs="+", metavar="id")

    load_parser = add_command("load", _load)
    process_parser = add_command("process", _run_process)
    load_parser.add_argument(
        "--enforce-keys",
        action="store_true",
        help="set incomplete and conflicting records aside",
    )
    process_parser.add_argument(
        "--as-of", type=date.fromisoformat, default=REPORT_DATE, help="the report date"
    )
    for ingest_parser in (load_parser, process_parser):
        ingest_parser.add_argument(
            "--allow-missing",
            action="store_true",
            help="load a table that has no files as empty",
        )
        ingest_parser.add_argument(
            "--multiline",
            action="store_true",
            help="let quoted fields hold line breaks",
        )
        ingest_parser.add_argument(
            "--max-rejected-share",
            type=float,
            default=1.0,
            help="refuse a delivery with more bad records in a table",
        )

    add_command("seal", _run_seal, needs_target=False)
    add_command("check", _run_check, needs_target=False)

    refresh_parser = add_command("refresh", _run_refresh)
    refresh_parser.add_argument(
        "--feeds", required=True, help="the folder with the change feeds"
    )
    refresh_parser.add_argument(
        "--cutoff",
        type=date.fromisoformat,
        required=True,
        help="events received since are added later",
    )

    backfill_parser = add_command("backfill", _run_backfill)
    backfill_parser.add_argument("first", type=date.fromisoformat)
    backfill_parser.add_argument("last", type=date.fromisoformat)

    analyse_parser = add_command("analyse", _run_analyse)
    analyse_parser.add_argument(
        "names",
        nargs="*",
        choices=analyses.ANALYSES,
        metavar="name",
        help="by default all",
    )
    analyse_parser.add_argument(
        "--as-of", type=date.fromisoformat, default=REPORT_DATE, help="the report date"
    )
    analyse_parser.add_argument(
        "--run-id",
        default=date.today().isoformat(),
        help="repeat it to resume; by default today",
    )

    export_parser = add_command("export", _run_export)
    export_parser.add_argument(
        "--ragged",
        action="store_true",
        help="match each file's columns by name, and pad short rows",
    )
    for upload_parser in (export_parser, process_parser):
        upload_parser.add_argument(
            "--requests-per-second",
            type=float,
            default=REQUESTS_PER_SECOND,
            help="over all tasks",
        )
        upload_parser.add_argument(
            "--resend-failed",
            action="store_true",
            help="try the batches that failed once more",
        )
        destination_group = upload_parser.add_mutually_exclusive_group(required=True)
        destination_group.add_argument(
            "--url", help=f"the import endpoint; needs {SECRET_VARIABLE}"
        )
        destination_group.add_argument(
            "--folder", help="a shared folder to drop the batches in"
        )

    stream_parser = add_command("stream", _stream)
    stream_parser.add_argument(
        "job", choices=[*_PLAIN_STREAMS, "experiment", "forward"]
    )
    stream_parser.add_argument(
        "--warehouse", help="the folder with the user table, for the experiment stream"
    )
    stream_parser.add_argument(
        "--state-stores",
        type=int,
        help="fixed by the first run; by default one per shuffle partition",
    )
    stream_parser.add_argument(
        "--every",
        help="keep running at this interval, such as '5 minutes'; by default catch up once",
    )
    return parser
