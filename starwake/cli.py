"""Command-line interface for the scheduled jobs: ``python -m starwake <command> ...``."""

from __future__ import annotations

import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from starwake.clock import Period, utc
from starwake.defaults import (
    HOT_LIST_SIZE,
    RETENTION_DAYS,
    MAX_REQUESTS,
    SUMMARY_COUNT,
    WINDOW_HOURS,
)
from starwake.operators.summaries import PROMPT_TEMPLATE
from starwake.plans import daily, hourly, ingest, maintenance
from starwake.session import build_session
from starwake.sources.archive import open_archive
from starwake.sources.clients import JsonEndpoint, chat_model, graphql_lookup
from starwake.sources.files import Folder
from starwake.sources.flat_cache import read_cache_folder
from starwake.sources.services import LookupService, ModelChain
from starwake.sources.sql_view import CountsView
from starwake.sources.store import HourlyStore
from starwake.sources.tables import SCHEMAS

# Read tokens from environment variables to keep them out of process listings.
LOOKUP_TOKEN_VARIABLE = "STARWAKE_LOOKUP_TOKEN"
MODEL_TOKEN_VARIABLE = "STARWAKE_MODEL_TOKEN"

_LOCATIONS = {
    "store": "folder of the store of hourly counts",
    "archive": "base URL or folder of the hourly archive files",
    "output": "folder for dated snapshots and the published copy",
    "cache": "folder with one Parquet file per hour",
}


def _hourly(spark: SparkSession, args: Namespace) -> None:
    """Ingest the trailing window, purge and compact the store, and publish the hot list."""
    models = None
    if args.model:
        endpoint = JsonEndpoint(args.model_url, os.environ.get(MODEL_TOKEN_VARIABLE))
        clients = {name: chat_model(endpoint, name) for name in args.model}
        models = ModelChain(clients, args.max_requests)
    hot_list = hourly.run_hourly(
        spark,
        args.as_of,
        args.archive,
        args.store,
        args.output,
        _lookup_service(args),
        models,
        window_hours=args.window_hours,
        size=args.size,
        keep_days=args.keep_days,
        summaries=args.summaries,
        template=args.template,
        system_message=args.system_message,
    )
    hot_list.show(args.rows, truncate=60)


def _daily(spark: SparkSession, args: Namespace) -> None:
    """Write the four daily boards and their digest, the latter also as a Markdown report."""
    if args.metadata:
        metadata = spark.read.schema(SCHEMAS["repo_metadata"]).parquet(args.metadata)
    else:
        metadata = _lookup_service(args)
    counts = HourlyStore(spark, args.store).read(daily.get_report_period(args.as_of))
    entries = daily.run_daily(counts, metadata, args.as_of, args.output)
    report = daily.render_digest_markdown(
        daily.write_digest(entries, args.as_of, args.output), args.as_of
    )
    Folder(spark, args.output).write_text(
        f"report/{args.as_of.date()}.md", f"{report}\n"
    )
    print(report)


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Publish the newest dated hot list as the current one."""
    print(
        hourly.publish_hot_list(spark, args.output) or "there is no snapshot to publish"
    )


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Fill the store's gaps within a range of time."""
    store = HourlyStore(spark, args.store)
    archive = open_archive(spark, args.archive)
    outcomes = ingest.backfill(
        store, archive, Period.between(args.since, args.until), args.as_of
    )
    outcomes.groupBy("outcome").count().show()


def _import_cache(spark: SparkSession, args: Namespace) -> None:
    """Add a flat cache's hours to the store."""
    store = HourlyStore(spark, args.store)
    cache_rows = read_cache_folder(spark, args.cache)
    maintenance.import_flat_cache(store, cache_rows, args.as_of)


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Rewrite the store's old hours as weekly units."""
    maintenance.compact_old_weeks(HourlyStore(spark, args.store), args.as_of)


def _expire(spark: SparkSession, args: Namespace) -> None:
    """List the stored hours that are past retention, and with --apply remove them."""
    store = HourlyStore(spark, args.store)
    expired_hours = maintenance.find_expired_hours(store, args.as_of, args.keep_days)
    for hour in expired_hours:
        print(hour.isoformat())
    if args.apply:
        store.drop(expired_hours)
        store.purge()


def _retired(spark: SparkSession, args: Namespace) -> None:
    """List the folders and manifests that the store no longer needs."""
    for folder in HourlyStore(spark, args.store).table.retired():
        print(folder)


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run Spark SQL over the view hourly_counts(hour, repo_name, count)."""
    CountsView(HourlyStore(spark, args.store)).sql(args.statement).show(
        args.rows, truncate=False
    )


def _lookup_service(args: Namespace) -> LookupService:
    endpoint = JsonEndpoint(args.lookup_url, os.environ.get(LOOKUP_TOKEN_VARIABLE))
    return LookupService(graphql_lookup(endpoint), args.max_requests)


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = ArgumentParser(
        prog="starwake", description="Find trends in repository stars."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[..., None], *locations: str
    ) -> ArgumentParser:
        sub = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        sub.set_defaults(run=handler)
        now = datetime.now(timezone.utc)
        sub.add_argument(
            "--as-of", type=utc, default=now, help="the time to take as the present"
        )
        for location in locations:
            sub.add_argument(f"--{location}", required=True, help=_LOCATIONS[location])
        return sub

    lookup_help = (
        f"GraphQL endpoint for lookups; its token is read from {LOOKUP_TOKEN_VARIABLE}"
    )
    model_help = (
        f"chat-completions endpoint; its token is read from {MODEL_TOKEN_VARIABLE}"
    )

    sub = add_command("hourly", _hourly, "archive", "store", "output")
    sub.add_argument("--lookup-url", required=True, help=lookup_help)
    sub.add_argument("--model-url", help=model_help)
    sub.add_argument(
        "--model", action="append", help="a model for summaries; repeat for fallbacks"
    )
    sub.add_argument(
        "--keep-days",
        type=int,
        default=RETENTION_DAYS,
        help="days that the store keeps",
    )
    sub.add_argument(
        "--window-hours", type=int, default=WINDOW_HOURS, help="hours to rank by"
    )
    sub.add_argument(
        "--size", type=int, default=HOT_LIST_SIZE, help="length of the list"
    )
    sub.add_argument(
        "--summaries", type=int, default=SUMMARY_COUNT, help="leaders to sum up"
    )
    sub.add_argument(
        "--template", default=PROMPT_TEMPLATE, help="the prompt, with its {fields}"
    )
    sub.add_argument("--system-message", help="sent to the models before each prompt")
    sub.add_argument(
        "--max-requests", type=int, default=MAX_REQUESTS, help="requests in flight"
    )
    sub.add_argument("--rows", type=int, default=20, help="rows to show")

    sub = add_command("daily", _daily, "store", "output")
    metadata_source = sub.add_mutually_exclusive_group(required=True)
    metadata_source.add_argument(
        "--metadata", help="Parquet table of repository metadata"
    )
    metadata_source.add_argument("--lookup-url", help=lookup_help)
    sub.add_argument(
        "--max-requests", type=int, default=MAX_REQUESTS, help="requests in flight"
    )

    add_command("publish", _publish, "output")

    sub = add_command("backfill", _backfill, "archive", "store")
    sub.add_argument("--since", type=utc, required=True, help="first time included")
    sub.add_argument("--until", type=utc, required=True, help="first time left out")

    add_command("import-cache", _import_cache, "cache", "store")
    add_command("compact", _compact, "store")

    sub = add_command("expire", _expire, "store")
    sub.add_argument(
        "--keep-days", type=int, default=RETENTION_DAYS, help="days to keep"
    )
    sub.add_argument("--apply", action="store_true", help="remove the listed hours")

    add_command("retired", _retired, "store")

    sub = add_command("sql", _sql, "store")
    sub.add_argument("statement")
    sub.add_argument("--rows", type=int, default=100, help="rows to show")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in the active Spark session, creating one if needed."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.run is _hourly and bool(args.model) != bool(args.model_url):
        parser.error("--model and --model-url go together")
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("starwake").setLevel(logging.INFO)
    args.run(SparkSession.getActiveSession() or build_session(), args)
