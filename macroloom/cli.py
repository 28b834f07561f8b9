"""Command-line interface with one subcommand per job, for scheduled or manual runs.

A command exits with status 1 if it completed but found an issue that needs attention,
such as a rejected batch or a stale source.
"""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from macroloom.domain import SERIES_GROUPS
from macroloom.operators.incremental import incremental_ranges
from macroloom.operators.panel import align_indicators, macro_panel
from macroloom.operators.resample import pivot_indicators
from macroloom.plans import (
    daily,
    ingestion,
    layers,
    marts,
    records,
    summaries,
    warehouse,
)
from macroloom.quality import coverage
from macroloom.quality.drift import panel_drift
from macroloom.queries.registry import QUERIES
from macroloom.schemas import INPUT_TABLES
from macroloom.session import build_session
from macroloom.sinks.store import Store
from macroloom.sources import feeds
from macroloom.sources.catalog import read_description_files
from macroloom.sources.http import HttpFeed
from macroloom.sources.jdbc import Warehouse
from macroloom.sources.tables import load, load_stream, read_table
from macroloom.streaming import ingest, monitors, series
from macroloom.streaming.marts import stream_raw_to_marts, stream_forecast_scores

Args = argparse.Namespace


def import_history(store: Store, args: Args) -> bool:
    """Initialize the raw tables from a data folder's observations and forecasts."""
    observations = load(store.spark, args.data, "observations")
    store.start_from(observations, load(store.spark, args.data, "forecasts"))
    return True


def fetch_series(store: Store, args: Args) -> bool:
    """Incrementally fetch each catalogued series from the live feed and land the responses."""
    catalog = _read_input_table(store, args.catalog, "series_catalog")
    ranges = incremental_ranges(
        catalog, summaries.series_marks(store), args.run_date, args.group
    )
    requests = feeds.series_requests(ranges, args.per_series)
    transport = HttpFeed(args.url, args.connections).series
    outcomes = feeds.fetch_series(
        requests, transport, store.landing("series_payloads", args.label)
    )
    return _check_no_problems(outcomes.filter("outcome <> 'ok'"))


def fetch_forecasts(store: Store, args: Args) -> bool:
    """Fetch each catalogued economy's new surveys from the live feed and land the pages."""
    catalog = _read_input_table(store, args.catalog, "series_catalog")
    requests = feeds.forecast_requests(
        catalog, summaries.forecast_marks(store), args.run_date
    )
    transport = HttpFeed(args.url, args.connections).forecasts
    landing = store.landing("forecast_pages", args.label)
    return _check_no_problems(
        feeds.fetch_forecasts(requests, transport, landing).filter("not complete")
    )


def ingest_series(store: Store, args: Args) -> bool:
    """Validate landed series responses and add their new observations to the raw table."""
    responses = _load_responses(store, args, args.responses, "series_payloads")
    result = ingestion.ingest_series(
        responses, store, _create_run(args), args.group, args.per_series
    )
    return _check_no_problems(result.violations)


def ingest_forecasts(store: Store, args: Args) -> bool:
    """Validate landed survey pages and add their new entries to the raw table."""
    pages = _load_responses(store, args, args.pages, "forecast_pages")
    return _check_no_problems(
        ingestion.ingest_forecasts(pages, store, _create_run(args)).violations
    )


def load_records(store: Store, args: Args) -> bool:
    """Load decoded observations into the raw table."""
    batch = _read_input_table(store, args.records, "series_records")
    run_id = f"records-{_create_run(args).id}"
    if (
        not _check_no_problems(records.report_violations(batch, store, run_id))
        and args.strict
    ):
        return False
    if args.replace:
        records.merge_records(batch, store, run_id)
    else:
        records.insert_records(batch, store, run_id).show()
    return True


def daily_run(store: Store, args: Args) -> bool:
    """Ingest both feeds and publish the economies that pass the coverage check."""
    report = daily.daily_run(
        *_load_series_and_forecast_responses(store, args), store, _create_run(args)
    )
    return _check_no_problems(
        report.filter("not published").select("economy_id", "blocked_by").distinct()
    )


def feeds_to_marts(store: Store, args: Args) -> bool:
    """Run the daily pipeline, then refresh the marts for the published economies."""
    return not daily.feeds_to_marts(
        *_load_series_and_forecast_responses(store, args), store, _create_run(args)
    ).isEmpty()


def catch_up(store: Store, args: Args) -> bool:
    """Backfill multiple days by replaying the daily runs on a data folder's responses."""
    responses = (
        load(store.spark, args.data, name)
        for name in ("series_payloads", "forecast_pages")
    )
    return not daily.replay_daily_runs(*responses, store, _create_run(args)).isEmpty()


def build_marts(store: Store, args: Args) -> bool:
    """Build, validate and publish every layer from the raw tables to the marts."""
    if args.csv:
        lines = read_description_files(store.spark, args.descriptions)
    else:
        lines = _read_input_table(store, args.descriptions, "indicator_lines")
    raw_tables = store.series, store.forecasts
    build = layers.build_layers(
        *raw_tables, lines, store, args.run_date, args.namespace, args.strict
    )
    return _check_no_problems(build.report.filter("failures > 0")) or not args.strict


def refresh_panel(store: Store, args: Args) -> bool:
    """Recompute the panel's last 13 months and append newer ones, or build it if missing."""
    marts.refresh_panel(summaries.series_months(store), store, args.run_date)
    return True


def audit_panel(store: Store, args: Args) -> bool:
    """Report where the stored panel differs from a rebuild, without changing it."""
    rebuilt = macro_panel(
        align_indicators(pivot_indicators(store.series.read()), args.run_date)
    )
    return _check_no_problems(
        store.save("reports/panel_drift", panel_drift(store.panel.read(), rebuilt))
    )


def export_panel(store: Store, args: Args) -> bool:
    """Export the stored panel's headline columns as CSV files in chronological order."""
    marts.export_panel(store.panel.read(), store)
    return True


def freshness(store: Store, args: Args) -> bool:
    """Report stale sources for each economy."""
    checked_at = args.at if args.at.tzinfo else args.at.replace(tzinfo=timezone.utc)
    report = coverage.source_freshness(
        store.series.read(),
        store.forecasts.read(),
        checked_at,
        args.warn_after,
        args.error_after,
    )
    return _check_no_problems(
        store.save("reports/freshness", report).filter("status = 'error'")
    )


def sync_warehouse(store: Store, args: Args) -> bool:
    """Build the marts from a relational warehouse's raw tables and publish them back to it."""
    properties = json.loads(args.properties.read_text()) if args.properties else {}
    database = Warehouse(args.url, properties, args.connections)
    report = warehouse.sync_warehouse(database, store, args.run_date)
    return _check_no_problems(report.filter("rows_built <> rows_published"))


def stream(store: Store, args: Args) -> bool:
    """Run a streaming job on files arriving in a data folder. The marts job reads the store."""

    def load_streams(*tables: str) -> list[DataFrame]:
        return [
            load_stream(store.spark, args.data, name, args.batch_bytes)
            for name in tables
        ]

    match args.job:
        case "series":
            ingest.stream_series(*load_streams("series_payloads"), store, args.every)
        case "forecasts":
            ingest.stream_forecasts(*load_streams("forecast_pages"), store, args.every)
        case "marts":
            stream_raw_to_marts(
                store, lambda: args.run_date or _utc_now().date(), args.every
            )
        case "scores":
            stream_forecast_scores(
                *load_streams("forecasts", "observations"), store, args.every
            )
        case "monthly":
            series.stream_monthly_figures(
                *load_streams("series_records"), store, args.every
            )
        case "cards":
            series.stream_latest_cards(
                *load_streams("series_records"), store, args.every
            )
        case "silences":
            monitors.stream_silences(
                *load_streams("series_records"), store, every=args.every
            )
        case "health":
            responses = load_streams("series_payloads", "forecast_pages")
            monitors.stream_fetch_health(*responses, store, args.every)
    return True


STREAMS = (
    "series",
    "forecasts",
    "marts",
    "scores",
    "monthly",
    "cards",
    "silences",
    "health",
)
OPTIONS = {
    "job": dict(choices=STREAMS),
    "--store": dict(required=True, help="folder of the raw tables, marts and reports"),
    "--data": dict(
        required=True, help="folder with the input tables as <name>.parquet"
    ),
    "--catalog": dict(required=True, help="table of the series to fetch"),
    "--records": dict(required=True, help="table of decoded points"),
    "--descriptions": dict(
        required=True, help="table of CSV lines that describe the series"
    ),
    "--csv": dict(
        action="store_true", help="the descriptions are economy_id=<id>/*.csv files"
    ),
    "--responses": dict(
        help="table of series responses (default: those landed for the day)"
    ),
    "--pages": dict(help="table of survey pages (default: those landed for the day)"),
    "--url": dict(required=True, help="address of the feed or the database"),
    "--properties": dict(
        type=Path, help="JSON file with the database's user, password and so on"
    ),
    "--connections": dict(type=int, default=8, help="most connections at one time"),
    "--group": dict(choices=SERIES_GROUPS, help="only this series group"),
    "--per-series": dict(action="store_true", help="start at each series' own mark"),
    "--run-date": dict(
        type=date.fromisoformat, help="YYYY-MM-DD (default: today in UTC)"
    ),
    "--label": dict(
        default="", help="tells runs of one day apart; repeat it to resume a run"
    ),
    "--replace": dict(action="store_true", help="let revisions replace stored values"),
    "--strict": dict(
        action="store_true", help="let any violation stop what depends on it"
    ),
    "--namespace": dict(default="macro", help="first part of the catalogue namespaces"),
    "--at": dict(type=datetime.fromisoformat, help="time of the check (default: now)"),
    "--warn-after": dict(type=float, default=coverage.WARN_AFTER_HOURS, help="hours"),
    "--error-after": dict(type=float, default=coverage.ERROR_AFTER_HOURS, help="hours"),
    "--every": dict(help="keep running at this interval, such as '1 minute'"),
    "--batch-bytes": dict(type=int, help="most input in one micro-batch"),
}
JOBS: dict[Callable[[Store, Args], bool], str] = {
    import_history: "--data",
    fetch_series: "--catalog --url --connections --group --per-series --run-date --label",
    fetch_forecasts: "--catalog --url --connections --run-date --label",
    ingest_series: "--responses --group --per-series --run-date --label",
    ingest_forecasts: "--pages --run-date --label",
    load_records: "--records --replace --strict --run-date --label",
    daily_run: "--responses --pages --run-date --label",
    feeds_to_marts: "--responses --pages --run-date --label",
    catch_up: "--data --run-date --label",
    build_marts: "--descriptions --csv --namespace --strict --run-date",
    refresh_panel: "--run-date",
    audit_panel: "--run-date",
    export_panel: "",
    freshness: "--at --warn-after --error-after",
    sync_warehouse: "--url --properties --connections --run-date",
    stream: "job --data --every --batch-bytes --run-date",
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("macroloom").setLevel(logging.INFO)
    spark = spark or build_session()
    if args.command != "query":
        return 0 if args.run(Store(spark, args.store), args) else 1
    result = QUERIES[args.name](spark, args.data)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(truncate=False)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("macroloom", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    now = _utc_now()
    for job, options in JOBS.items():
        name = job.__name__.replace("_", "-")
        command = commands.add_parser(name, help=job.__doc__, description=job.__doc__)
        for option in ("--store", *options.split()):
            command.add_argument(option, **OPTIONS[option])
        # Without an explicit run date, a stream uses the current date for each micro-batch.
        command.set_defaults(
            run=job, run_date=None if job is stream else now.date(), at=now
        )
    query = commands.add_parser(
        "query", help="Run a ready-made query on a data folder."
    )
    query.add_argument(
        "name", choices=sorted(QUERIES), metavar="name", help="one of %(choices)s"
    )
    query.add_argument("--data", **OPTIONS["--data"])
    query.add_argument(
        "--out", help="new folder for the result (default: show its first rows)"
    )
    return parser


def _utc_now() -> datetime:
    return datetime.now(timezone.utc)


def _create_run(args: Args) -> ingestion.Run:
    return ingestion.Run(args.run_date, args.label)


def _read_input_table(store: Store, path: str, table: str) -> DataFrame:
    return read_table(store.spark, path, INPUT_TABLES[table])


def _load_responses(
    store: Store, args: Args, path: str | None, table: str
) -> DataFrame:
    if path is None:
        return store.landing(table, args.label).read(col("day") == args.run_date)
    return _read_input_table(store, path, table)


def _load_series_and_forecast_responses(
    store: Store, args: Args
) -> tuple[DataFrame, DataFrame]:
    responses = _load_responses(store, args, args.responses, "series_payloads")
    return responses, _load_responses(store, args, args.pages, "forecast_pages")


def _check_no_problems(problems: DataFrame) -> bool:
    """Return True if `problems` is empty; otherwise show its first rows and return False."""
    if problems.isEmpty():
        return True
    problems.show(truncate=False)
    return False
