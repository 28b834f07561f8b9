"""Streaming queries that process all input in a data directory and return the output table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from macroloom.analytics.dashboards import build_mart_overview
from macroloom.queries import RUN_DATE
from macroloom.session import run_concurrently
from macroloom.sinks.store import Store
from macroloom.sources.tables import load, load_stream
from macroloom.streaming import ingest, marts, monitors, series

# Micro-batch size limit for streams that tolerate out-of-order data. The other streams process
# the backlog in a single batch, because input files are not guaranteed to be in arrival order.
BATCH_BYTES = 256 * 2**30


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the stream of series responses and return the newly inserted observations."""
    store = Store.scratch(spark).start_from(load(spark, data_dir, "observations"))
    return ingest.stream_series(load_stream(spark, data_dir, "series_payloads"), store)


def stream_ingest_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the stream of survey pages and return the newly inserted forecasts."""
    store = Store.scratch(spark).start_from(
        forecasts=load(spark, data_dir, "forecasts")
    )
    return ingest.stream_forecasts(
        load_stream(spark, data_dir, "forecast_pages"), store
    )


def stream_refresh_marts(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Stream raw observations and return the panel for economies that pass the coverage check."""
    observations = load_stream(spark, data_dir, "observations", BATCH_BYTES)
    forecasts = load(spark, data_dir, "forecasts")
    tables = marts.stream_marts(observations, forecasts, Store.scratch(spark), run_date)
    return tables["macro_panel"].read()


def stream_feeds_to_marts(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Stream both feeds through the raw tables and return summary metrics for the live marts."""
    history = load(spark, data_dir, "observations"), load(spark, data_dir, "forecasts")
    store = Store.scratch(spark).start_from(*history)
    run_concurrently(
        spark,
        lambda: ingest.stream_series(
            load_stream(spark, data_dir, "series_payloads"), store
        ),
        lambda: ingest.stream_forecasts(
            load_stream(spark, data_dir, "forecast_pages"), store
        ),
    )
    tables = marts.stream_raw_to_marts(store, lambda: run_date)
    return build_mart_overview({name: table.read() for name, table in tables.items()})


def stream_forecast_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every forecast for which all twelve months of actuals have arrived."""
    forecasts = load_stream(spark, data_dir, "forecasts", BATCH_BYTES)
    observations = load_stream(spark, data_dir, "observations", BATCH_BYTES)
    return marts.stream_forecast_scores(
        forecasts, observations, Store.scratch(spark)
    ).read()


def stream_monthly_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' monthly mean and last value after applying all records and revisions."""
    records = load_stream(spark, data_dir, "series_records", BATCH_BYTES)
    return series.stream_monthly_figures(records, Store.scratch(spark)).read()


def stream_latest_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' latest value and its change from the previous observation."""
    records = load_stream(spark, data_dir, "series_records", BATCH_BYTES)
    return series.stream_latest_cards(records, Store.scratch(spark)).read()


def stream_feed_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every period of source inactivity that exceeded the freshness thresholds."""
    records = load_stream(spark, data_dir, "series_records")
    return monitors.stream_silences(records, Store.scratch(spark)).read()


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly response, retry and failure counts for both feeds."""
    responses = load_stream(spark, data_dir, "series_payloads", BATCH_BYTES)
    pages = load_stream(spark, data_dir, "forecast_pages", BATCH_BYTES)
    return monitors.stream_fetch_health(responses, pages, Store.scratch(spark)).read()
