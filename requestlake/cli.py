"""Run a job on a lake, or a query on a data directory. Exits with a non-zero status on failure."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from requestlake.catalog import all_queries
from requestlake.functions.dates import previous_day
from requestlake.operators.filters import BACKFILL_DAYS
from requestlake.plans import (
    analyses,
    bronze,
    daily,
    digest,
    extract,
    gold,
    silver,
    views,
)
from requestlake.plans.lake import REQUESTS, Lake
from requestlake.plans.withdrawals import retire_withdrawn
from requestlake.session import start_session
from requestlake.sources.paged import PAGE_SIZE, PagedSource, TableSource
from requestlake.sources.web import HttpClient, RequestLimits, WebSource
from requestlake.storage.layouts import BRONZE_LAYOUT, SILVER_LAYOUT
from requestlake.streaming import live_tables
from requestlake.streaming.ingest import ingest_new_files

Arguments = argparse.Namespace

_LIVE_TABLES = {
    "silver": live_tables.keep_silver,
    "counts": live_tables.keep_ward_status_counts,
    "overdue": live_tables.keep_overdue_requests,
    "hourly": live_tables.keep_hourly_changes,
    "versions": live_tables.keep_version_log,
}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("requestlake").setLevel(logging.INFO)
    existing_session = SparkSession.getActiveSession()
    try:
        args.run(args)
    finally:
        # Stop the session so streaming state stores close before their files are removed at exit.
        if existing_session is None and (
            created_session := SparkSession.getActiveSession()
        ):
            created_session.stop()


def _backfill(lake: Lake, args: Arguments) -> None:
    """Backfill bronze with recently created requests."""
    bronze.backfill(
        lake, _build_source(lake, args), args.as_of, args.days, args.hold_back
    )


def _extract(lake: Lake, args: Arguments) -> None:
    """Extract records created or modified on the previous day to the landing zone."""
    extract.extract_daily(
        lake, _build_source(lake, args), previous_day(args.as_of), args.look_back
    )


def _load(lake: Lake, args: Arguments) -> None:
    """Merge pending daily files into bronze and archive them."""
    lake = bronze.with_inferred_schema(lake) if args.all_fields else lake
    bronze.load_bronze(lake, args.allow_empty)


def _silver(lake: Lake, args: Arguments) -> None:
    """Rebuild silver from bronze."""
    if args.keep_rejects:
        silver.quarantine_rejects(lake)
    silver.build_silver(lake, args.strict)


def _gold(lake: Lake, args: Arguments) -> None:
    """Rebuild the gold tables from silver."""
    gold.build_gold(lake)


def _digest(lake: Lake, args: Arguments) -> None:
    """Publish the report for the previous day."""
    digest.publish_digest(lake, previous_day(args.as_of)).show(truncate=False)


def _daily(lake: Lake, args: Arguments) -> None:
    """Run or resume all daily steps for the previous day."""
    steps = daily.INCREMENTAL_STEPS if args.incremental else daily.STEPS
    steps = daily.with_look_back(steps, args.look_back)
    daily.run_daily(lake, _build_source(lake, args), args.as_of, steps)
    daily.run_summary(lake, previous_day(args.as_of)).show(truncate=False)


def _status(lake: Lake, args: Arguments) -> None:
    """Show each layer's live tables and the outcome of each run attempt for the previous day."""
    for layer in lake.layers():
        release = layer.current()
        print(
            f"{layer.folder.name}, release {release.number}: {', '.join(release.tables) or '-'}"
        )
    day = previous_day(args.as_of)
    if lake.journal(day).exists():
        attempts = (
            daily.read_journal(lake, day)
            .groupBy("attempt")
            .pivot("step", list(daily.STEPS))
        )
        attempts.agg({"outcome": "first"}).orderBy("attempt").show()
    else:
        print(f"no daily run has been attempted for {day}")


def _catch_up(lake: Lake, args: Arguments) -> None:
    """Extract and load every day that was missed."""
    bronze.catch_up(lake, _build_source(lake, args), args.last_loaded, args.as_of)


def _repair(lake: Lake, args: Arguments) -> None:
    """Upsert the latest archived version of each stale or missing request into bronze."""
    bronze.repair_from_archive(lake, bronze.read_history(lake))


def _rebuild(lake: Lake, args: Arguments) -> None:
    """Rebuild bronze from the archived daily files and backfills after data loss."""
    bronze.rebuild_bronze(lake)


def _reconcile(lake: Lake, args: Arguments) -> None:
    """Reconcile bronze against the full source and publish the mismatched requests."""
    analyses.reconcile(lake, _build_source(lake, args)).groupBy(
        "difference"
    ).count().show()


def _retire(lake: Lake, args: Arguments) -> None:
    """Read the full source and remove requests withdrawn upstream from silver and gold."""
    retire_withdrawn(lake, extract.read_full_source(_build_source(lake, args)))


def _analyze(lake: Lake, args: Arguments) -> None:
    """Publish reports, audits and predictions, each as a table of the same name."""
    analyses.publish_analyses(lake, args.names, args.as_of.date(), args.recent_days)


def _sql(lake: Lake, args: Arguments) -> None:
    """Run SQL on the live tables, such as silver_service_requests or gold_daily_volume."""
    views.register_temp_views(lake)
    _write_or_show(lake.spark.sql(args.statement), args)


def _share(lake: Lake, args: Arguments) -> None:
    """Publish views of the gold tables to a catalog database for dashboards, and keep them synced."""
    views.publish_gold_views(lake, args.database)


def _compact(lake: Lake, args: Arguments) -> None:
    """Compact bronze and silver into fewer, well-sized files."""
    lake.bronze.compact(REQUESTS, BRONZE_LAYOUT)
    lake.silver.compact(REQUESTS, SILVER_LAYOUT)


def _ingest(lake: Lake, args: Arguments) -> None:
    """Ingest daily files as a stream."""
    ingest_new_files(lake, args.every).awaitTermination()


def _maintain_live_table(lake: Lake, args: Arguments) -> None:
    """Update a table incrementally as daily files arrive in the archive."""
    stream_df = lake.landing.read_archive(streaming=True)
    _LIVE_TABLES[args.table](
        stream_df, lake.stream(args.table), args.every
    ).awaitTermination()


def _list_unused(lake: Lake, args: Arguments) -> None:
    """List data directories that are no longer referenced by any live table."""
    for layer in lake.layers():
        for folder in layer.unused_folders():
            print(folder.path)


def _list_queries(args: Arguments) -> None:
    """List the available queries."""
    for name, query in all_queries().items():
        print(f"{name:31}{query.__doc__}")


def _query(args: Arguments) -> None:
    """Run a query on a data directory."""
    _write_or_show(all_queries()[args.name](start_session(), args.data), args)


def _write_or_show(df: DataFrame, args: Arguments) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(truncate=40)


def _build_source(lake: Lake, args: Arguments) -> PagedSource:
    if args.source.startswith(("http://", "https://")):
        limits = RequestLimits(args.readers, args.requests_per_second)
        headers = json.loads(args.headers.read_text()) if args.headers else {}
        return WebSource(
            lake.spark, HttpClient(args.source, headers), args.page_size, limits
        )
    export_df = lake.spark.read.schema(lake.raw_table().schema).parquet(args.source)
    return TableSource(export_df, args.page_size)


def _open_lake(args: Arguments) -> Lake:
    spark = start_session()
    return Lake(
        spark,
        args.root,
        StructType.fromDDL(args.fields) if args.fields else StructType(),
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="requestlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    clock_opts = _clock_options()
    source_opts = _source_options()
    stream_opts = _stream_options()
    lookback_opts = _lookback_options()
    output_opts = _output_options()

    def add_job(
        name: str,
        handler: Callable[[Lake, Arguments], None],
        *parents: argparse.ArgumentParser,
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=handler.__doc__, parents=parents)
        subparser.add_argument("--root", required=True, help="the folder of the lake")
        subparser.add_argument(
            "--fields", help='more fields for bronze, like "tags array<string>"'
        )
        subparser.set_defaults(run=lambda args: handler(_open_lake(args), args))
        return subparser

    backfill_parser = add_job("backfill", _backfill, clock_opts, source_opts)
    backfill_parser.add_argument("--days", type=int, default=BACKFILL_DAYS)
    backfill_parser.add_argument(
        "--hold-back", action="store_true", help="set ambiguous keys aside"
    )
    daily_parser = add_job("daily", _daily, clock_opts, source_opts, lookback_opts)
    daily_parser.add_argument(
        "--incremental", action="store_true", help="refresh instead of rebuilding"
    )
    add_job("status", _status, clock_opts)
    add_job("extract", _extract, clock_opts, source_opts, lookback_opts)
    load_parser = add_job("load", _load)
    load_parser.add_argument("--allow-empty", action="store_true")
    load_parser.add_argument(
        "--all-fields", action="store_true", help="add the files' unknown fields"
    )
    silver_parser = add_job("silver", _silver)
    silver_parser.add_argument(
        "--strict", action="store_true", help="refuse unreadable values"
    )
    silver_parser.add_argument(
        "--keep-rejects", action="store_true", help="store the rows left out"
    )
    add_job("gold", _gold)
    add_job("digest", _digest, clock_opts)
    catch_up_parser = add_job("catch-up", _catch_up, clock_opts, source_opts)
    catch_up_parser.add_argument(
        "--last-loaded", type=date.fromisoformat, required=True
    )
    add_job("repair", _repair)
    add_job("rebuild", _rebuild)
    add_job("reconcile", _reconcile, source_opts)
    add_job("retire", _retire, source_opts)
    analyze_parser = add_job("analyze", _analyze, clock_opts)
    analyze_parser.add_argument(
        "names",
        nargs="+",
        choices=analyses.ANALYSES,
        metavar="name",
        help="any of %(choices)s",
    )
    analyze_parser.add_argument(
        "--recent-days",
        type=int,
        default=analyses.RECENT_DAYS,
        help="models predict for the requests of this many last days",
    )
    add_job("sql", _sql, output_opts).add_argument("statement")
    add_job("share", _share).add_argument("--database", required=True)
    add_job("compact", _compact)
    add_job("ingest", _ingest, stream_opts)
    add_job("keep", _maintain_live_table, stream_opts).add_argument(
        "table", choices=_LIVE_TABLES
    )
    add_job("unused", _list_unused)

    subparsers.add_parser("queries", help=_list_queries.__doc__).set_defaults(
        run=_list_queries
    )
    query_parser = subparsers.add_parser(
        "query", help=_query.__doc__, parents=[output_opts]
    )
    query_parser.add_argument("name", choices=all_queries(), metavar="name")
    query_parser.add_argument("--data", required=True, help="the data folder")
    query_parser.set_defaults(run=_query)
    return parser


def _clock_options() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        default=datetime.now(),
        help="the city's local time to run as of; by default this machine's time now",
    )
    return parser


def _source_options() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--source", required=True, help="a web endpoint, or a Parquet export"
    )
    parser.add_argument("--page-size", type=int, default=PAGE_SIZE)
    parser.add_argument(
        "--headers", type=Path, help="a JSON file of HTTP headers, for a token"
    )
    parser.add_argument("--readers", type=int, default=RequestLimits.readers)
    parser.add_argument(
        "--requests-per-second", type=float, default=RequestLimits.requests_per_second
    )
    return parser


def _lookback_options() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--look-back",
        type=int,
        default=0,
        metavar="DAYS",
        help="extract this many earlier days again, for changes that the source publishes late",
    )
    return parser


def _output_options() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--output", help="a new folder for the whole result, as Parquet"
    )
    return parser


def _stream_options() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--every", help='keep running, with an interval such as "5 minutes"'
    )
    return parser
