"""Run jobs and queries from a shell or scheduler. Exits with a non-zero status on failure."""

import inspect
import json
import sys
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from adtally import catalog, schemas
from adtally.functions.times import parse_utc
from adtally.operators.conform import conform_to_schema
from adtally.operators.summaries import SUMMARIES
from adtally.plans import (
    corrections,
    ingest,
    raw_log,
    refresh,
    relational,
    status,
    upkeep,
    upserts,
)
from adtally.reports import estimates
from adtally.session import build_session
from adtally.sources.cursor import scan_from_cursor
from adtally.sources.database import Database, UnfitTables
from adtally.sources.readers import MissingColumnsError, Source
from adtally.sources.warehouse import Snapshot, Warehouse
from adtally.streaming import billing, flights, live_totals, messages, windows
from adtally.streaming.refresh import stream_refresh, stream_to_database
from adtally.streaming.runner import AlreadyLoadedError

InputSchemas = Mapping[str, StructType]
Handler = Callable[[SparkSession, Namespace], Any]

_EVENT_INPUTS = {"source": schemas.EVENT_SCHEMA}
_WRITE_INPUTS = {"source": schemas.TRACKING_WRITE_SCHEMA}
_MESSAGE_INPUTS = {"source": schemas.EVENT_MESSAGE_SCHEMA}
_REPORT_INPUTS = {"source": schemas.AD_REPORT_SCHEMA}
_DIMENSION_INPUTS = {
    "publishers": schemas.PUBLISHER_SCHEMA,
    "jobs": schemas.JOB_POSTING_SCHEMA,
}
_REWRITE_INPUTS = {
    "source": schemas.TRACKING_SCHEMA,
    "writes": schemas.TRACKING_WRITE_SCHEMA,
}

# Command name -> (job, input schemas). Inputs must be listed in the job's parameter order.
_BATCH_JOBS = {
    "reset": (refresh.reset, {}),
    "prepare": (ingest.prepare_events, _REPORT_INPUTS | _DIMENSION_INPUTS),
    "import-source": (ingest.import_source, {"source": schemas.TRACKING_SCHEMA}),
    "import-jobs": (upserts.import_jobs, {"source": schemas.JOB_POSTING_SCHEMA}),
    "apply-writes": (ingest.apply_writes, _WRITE_INPUTS),
    "check-messages": (ingest.check_messages, _MESSAGE_INPUTS),
    "screen-events": (ingest.screen_events, _EVENT_INPUTS),
    "store-campaign-totals": (corrections.store_campaign_totals, _EVENT_INPUTS),
    "store-daily-totals": (corrections.store_daily_totals, _EVENT_INPUTS),
    "compact-raw": (raw_log.compact_raw, {}),
    "gather-small-batches": (upkeep.gather_small_batches, {}),
}
_BATCH_JOBS_WITH_ID = {
    "merge-placements": (upserts.merge_placements, _EVENT_INPUTS),
    "merge-job-attributes": (upserts.merge_job_attributes, _WRITE_INPUTS),
    "merge-job-lifetimes": (upserts.merge_job_lifetimes, _EVENT_INPUTS),
    "merge-job-sketches": (estimates.update_job_sketches, _EVENT_INPUTS),
    "correct-campaign-totals": (corrections.correct_campaign_totals, _REWRITE_INPUTS),
    "restate-days": (corrections.restate_days, _REWRITE_INPUTS),
}
_STREAMING_JOBS = {
    "stream-messages": (messages.ingest_messages, _MESSAGE_INPUTS),
    "stream-report-totals": (
        live_totals.maintain_report_totals,
        _REPORT_INPUTS | _DIMENSION_INPUTS,
    ),
    "stream-corrected-totals": (live_totals.maintain_corrected_totals, _WRITE_INPUTS),
    "stream-publisher-hours": (windows.maintain_publisher_hours, _EVENT_INPUTS),
    "stream-campaign-days": (windows.maintain_campaign_days, _EVENT_INPUTS),
    "stream-flights": (flights.maintain_flights, _EVENT_INPUTS),
    "stream-corrections": (billing.publish_corrections, _REWRITE_INPUTS),
}
_SUMMARIES_BY_TABLE = {summary.table: summary for summary in SUMMARIES}


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in catalog.discover_queries().items():
            print(f"{name:30}{_get_docstring_summary(query)}")
        return
    spark = SparkSession.getActiveSession() or build_session(args.master)
    try:
        _output_result(args.handler(spark, args), args)
    except (AlreadyLoadedError, MissingColumnsError, UnfitTables) as error:
        sys.exit(f"adtally: {error}")


def build_parser() -> ArgumentParser:
    """Build the argument parser with one subcommand per job, using the job's docstring as its help text."""
    parser = ArgumentParser(prog="adtally", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit, or local"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str,
        handler: Handler,
        *flag_adders: Callable,
        help_from: Callable | None = None,
    ) -> ArgumentParser:
        help_from = help_from or handler
        command = subparsers.add_parser(
            name,
            help=_get_docstring_summary(help_from),
            description=help_from.__doc__.replace("``", ""),
        )
        command.set_defaults(handler=handler)
        for add_flags in flag_adders:
            add_flags(command)
        return command

    _add_refresh_commands(add_command)
    _add_job_commands(add_command)
    _add_read_commands(add_command)
    subparsers.add_parser("list", help="List the ready-made queries.")
    return parser


def _add_refresh_commands(add_command: Callable[..., ArgumentParser]) -> None:
    add_command(
        "refresh",
        _refresh,
        _add_warehouse_flags,
        _add_input_flags,
        _add_start_cursor_flags,
        help_from=refresh.refresh,
    )
    backfill_parser = add_command(
        "backfill",
        _backfill,
        _add_warehouse_flags,
        _add_input_flags,
        help_from=refresh.backfill,
    )
    backfill_parser.add_argument(
        "--since", type=parse_utc, help="look only at events after this ISO-8601 time"
    )
    import_parser = add_command(
        "import-summary",
        _import_summary,
        _add_warehouse_flags,
        _add_input_flags,
        help_from=upserts.import_summary,
    )
    import_parser.add_argument("table", choices=_SUMMARIES_BY_TABLE)
    streaming_flags = [_add_interval_flags, _add_existing_output_flags]
    add_command(
        "stream-refresh",
        _stream_refresh,
        _add_warehouse_flags,
        _add_input_flags,
        *streaming_flags,
        help_from=stream_refresh,
    )
    expire_parser = add_command(
        "expire-raw", _expire_raw, _add_warehouse_flags, help_from=raw_log.expire_raw
    )
    expire_parser.add_argument(
        "--as-of", type=parse_utc, required=True, help="ISO-8601 time of this run"
    )
    expire_parser.add_argument("--keep-days", type=int, required=True)
    adopt_parser = add_command(
        "adopt-database",
        _adopt_database,
        _add_database_flags,
        help_from=relational.adopt_database,
    )
    adopt_parser.add_argument(
        "--widen", action="store_true", help="alter columns that are too narrow"
    )
    load_flags = [_add_database_flags, _add_input_flags]
    add_command(
        "refresh-database",
        _refresh_database,
        *load_flags,
        _add_start_cursor_flags,
        help_from=relational.refresh_database,
    )
    stream_parser = add_command(
        "stream-database",
        _stream_database,
        *load_flags,
        *streaming_flags,
        help_from=stream_to_database,
    )
    stream_parser.add_argument(
        "--checkpoint", required=True, help="shared folder for the stream's progress"
    )
    add_command(
        "reset-database",
        _reset_database,
        _add_database_flags,
        help_from=relational.reset_database,
    )


def _add_job_commands(add_command: Callable[..., ArgumentParser]) -> None:
    for name, (job, inputs) in (
        _BATCH_JOBS | _BATCH_JOBS_WITH_ID | _STREAMING_JOBS
    ).items():
        handler = partial(
            _run_streaming_job if name in _STREAMING_JOBS else _run_batch_job,
            job,
            inputs,
        )
        command = add_command(
            name,
            handler,
            _add_warehouse_flags,
            partial(_add_input_flags, inputs=inputs),
            help_from=job,
        )
        if name in _BATCH_JOBS_WITH_ID:
            command.add_argument(
                "--batch-id", required=True, help="a batch with a known id is skipped"
            )
        if name in _STREAMING_JOBS:
            _add_interval_flags(command)


def _add_read_commands(add_command: Callable[..., ArgumentParser]) -> None:
    add_command("status", _status, _add_warehouse_flags, _add_output_flags)
    add_command("recount", _recount, _add_warehouse_flags, _add_output_flags)
    add_command("show", _show, _add_warehouse_flags, _add_output_flags).add_argument(
        "table", nargs="?"
    )
    list_expired_parser = add_command(
        "list-expired",
        _list_expired,
        _add_warehouse_flags,
        help_from=upkeep.expired_folders,
    )
    list_expired_parser.add_argument("--keep-versions", type=int, default=10)
    scan_parser = add_command(
        "scan", _scan, _add_input_flags, _add_output_flags, help_from=scan_from_cursor
    )
    scan_parser.add_argument("--cursor", required=True, help="JSON file with last_ts")
    query_parser = add_command("query", _query, _add_output_flags)
    query_parser.add_argument(
        "name", choices=catalog.discover_queries(), metavar="NAME"
    )
    query_parser.add_argument(
        "--data", required=True, help="folder with the input tables, as NAME.parquet"
    )
    query_parser.add_argument(
        "--as-of",
        type=parse_utc,
        help="end of the period, for reports and models that have one",
    )


def _add_warehouse_flags(command: ArgumentParser) -> None:
    command.add_argument(
        "--warehouse", required=True, help="folder that holds the output tables"
    )


def _add_database_flags(command: ArgumentParser) -> None:
    command.add_argument(
        "--url", required=True, help="JDBC URL of a MySQL or Derby database"
    )
    command.add_argument(
        "--properties",
        type=Path,
        help="JSON file with user, password and other settings",
    )
    command.add_argument(
        "--raw-table",
        default=refresh.RAW_EVENTS_TABLE,
        help="name of the table of enriched events",
    )


def _add_existing_output_flags(command: ArgumentParser) -> None:
    command.add_argument(
        "--add-to-existing",
        action="store_true",
        help="the stored events are not in this source",
    )


def _add_interval_flags(command: ArgumentParser) -> None:
    command.add_argument(
        "--every", help='keep running at this interval, such as "1 minute"'
    )


def _add_start_cursor_flags(command: ArgumentParser) -> None:
    command.add_argument(
        "--start-after",
        type=parse_utc,
        help="ISO-8601 cursor to use until one is saved",
    )


def _add_input_flags(
    command: ArgumentParser, inputs: InputSchemas = _EVENT_INPUTS
) -> None:
    for name in inputs:
        command.add_argument(
            f"--{name}", required=name != "source", help="a path, or WAREHOUSE#TABLE"
        )
    if inputs:
        command.add_argument(
            "--format", default="parquet", help="Spark data source of --source"
        )
        command.add_argument(
            "--option",
            action="append",
            default=[],
            type=_parse_key_value,
            metavar="KEY=VALUE",
        )
        command.add_argument(
            "--date-column",
            help="partition column of --source that holds the date of ts",
        )


def _add_output_flags(command: ArgumentParser) -> None:
    command.add_argument(
        "--output", help="new folder for all rows; by default a few are shown"
    )
    command.add_argument(
        "--output-format", default="parquet", help="Spark data source to write with"
    )
    command.add_argument(
        "--output-option",
        action="append",
        default=[],
        type=_parse_key_value,
        metavar="KEY=VALUE",
    )
    command.add_argument(
        "--append", action="store_true", help="add to an output that already exists"
    )


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError("expected KEY=VALUE")
    return key, value


def _get_docstring_summary(function: Callable) -> str:
    return function.__doc__.splitlines()[0].replace("``", "")


def _build_source(args: Namespace, name: str = "source") -> Source:
    if name != "source":
        return Source(getattr(args, name))
    if args.source is None and not args.option:
        sys.exit(
            "adtally: give --source, or the --format and --option settings of a connector"
        )
    return Source(args.source, args.format, dict(args.option), args.date_column)


def _resolve_input(
    spark: SparkSession, args: Namespace, name: str = "source"
) -> Source | DataFrame:
    warehouse_dir, separator, table = (getattr(args, name) or "").rpartition("#")
    return (
        catalog.read_stored_table(Warehouse(spark, warehouse_dir), table)
        if separator
        else _build_source(args, name)
    )


def _read_input(
    spark: SparkSession, args: Namespace, name: str, schema: StructType
) -> DataFrame:
    source = _resolve_input(spark, args, name)
    return (
        source.read(spark, schema)
        if isinstance(source, Source)
        else conform_to_schema(source, schema)
    )


def _build_database(spark: SparkSession, args: Namespace) -> Database:
    return Database(
        spark,
        args.url,
        json.loads(args.properties.read_text()) if args.properties else None,
    )


def _run_batch_job(
    job: Callable, inputs: InputSchemas, spark: SparkSession, args: Namespace
) -> Any:
    batch_id_args = [args.batch_id] if "batch_id" in args else []
    input_dfs = [
        _read_input(spark, args, name, schema) for name, schema in inputs.items()
    ]
    return job(Warehouse(spark, args.warehouse), *batch_id_args, *input_dfs)


def _run_streaming_job(
    job: Callable, inputs: InputSchemas, spark: SparkSession, args: Namespace
) -> Snapshot:
    warehouse = Warehouse(spark, args.warehouse)
    input_dfs = [
        (
            _read_input(spark, args, name, schema)
            if name in _DIMENSION_INPUTS
            else _build_source(args, name).stream(spark, schema)
        )
        for name, schema in inputs.items()
    ]
    job(warehouse, *input_dfs, every=args.every).awaitTermination()
    return warehouse.snapshot()


def _refresh(spark: SparkSession, args: Namespace) -> refresh.RunResult:
    return refresh.refresh(
        Warehouse(spark, args.warehouse), _resolve_input(spark, args), args.start_after
    )


def _backfill(spark: SparkSession, args: Namespace) -> refresh.RunResult:
    return refresh.backfill(
        Warehouse(spark, args.warehouse), _resolve_input(spark, args), args.since
    )


def _stream_refresh(spark: SparkSession, args: Namespace) -> Snapshot:
    return _run_streaming_job(
        partial(stream_refresh, add_to_existing=args.add_to_existing),
        _EVENT_INPUTS,
        spark,
        args,
    )


def _expire_raw(spark: SparkSession, args: Namespace) -> Snapshot:
    return raw_log.expire_raw(
        Warehouse(spark, args.warehouse), args.as_of, args.keep_days
    )


def _adopt_database(spark: SparkSession, args: Namespace) -> None:
    relational.adopt_database(_build_database(spark, args), args.raw_table, args.widen)


def _refresh_database(spark: SparkSession, args: Namespace) -> bool:
    return relational.refresh_database(
        _build_database(spark, args),
        _resolve_input(spark, args),
        args.start_after,
        args.raw_table,
    )


def _stream_database(spark: SparkSession, args: Namespace) -> None:
    stream_args = args.checkpoint, args.every, args.add_to_existing, args.raw_table
    stream_to_database(
        _build_database(spark, args), _build_source(args).stream(spark), *stream_args
    ).awaitTermination()


def _reset_database(spark: SparkSession, args: Namespace) -> None:
    relational.reset_database(_build_database(spark, args), args.raw_table)


def _import_summary(spark: SparkSession, args: Namespace) -> bool:
    summary = _SUMMARIES_BY_TABLE[args.table]
    summary_df = _read_input(spark, args, "source", summary.schema)
    return upserts.import_summary(Warehouse(spark, args.warehouse), summary, summary_df)


def _status(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show row counts, click totals and the cursor for the refresh's six output tables."""
    snapshot = Warehouse(spark, args.warehouse).snapshot()
    return status.collect_output_stats({snapshot.version: snapshot}).withColumnRenamed(
        "stage", "version"
    )


def _recount(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the summary counters that differ from a recount of the raw table."""
    return status.find_counter_mismatches(Warehouse(spark, args.warehouse).snapshot())


def _show(spark: SparkSession, args: Namespace) -> DataFrame | list[str]:
    """Show or export a stored table, or list the tables."""
    warehouse = Warehouse(spark, args.warehouse)
    return (
        catalog.read_stored_table(warehouse, args.table)
        if args.table
        else sorted(warehouse.snapshot().tables)
    )


def _list_expired(spark: SparkSession, args: Namespace) -> list[str]:
    return upkeep.expired_folders(Warehouse(spark, args.warehouse), args.keep_versions)


def _scan(spark: SparkSession, args: Namespace) -> DataFrame:
    return scan_from_cursor(spark, _build_source(args), args.cursor)


def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a built-in query against a data directory."""
    query = catalog.discover_queries()[args.name]
    if args.as_of is None:
        return query(spark, args.data)
    if "as_of" not in inspect.signature(query).parameters:
        sys.exit(f"adtally: {args.name} does not take --as-of")
    return query(spark, args.data, as_of=args.as_of)


def _output_result(result: Any, args: Namespace) -> None:
    match result:
        case DataFrame() if args.output or args.output_option:
            writer = result.write.format(args.output_format).options(
                **dict(args.output_option)
            )
            writer.mode("append" if args.append else "errorifexists").save(args.output)
        case DataFrame():
            result.show(truncate=40)
        case refresh.RunResult():
            print(
                f"Took {result.event_count} events; the cursor is at {result.cursor}."
            )
        case Snapshot():
            print(f"The warehouse is at version {result.version}.")
        case list():
            sys.stdout.writelines(f"{line}\n" for line in result)
        case False:
            print("Nothing new to do.")
        case _:
            print("Done.")
