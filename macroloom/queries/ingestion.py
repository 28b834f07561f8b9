"""Queries that plan fetches, read the feeds and load the raw tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, count, count_distinct, count_if, lit

from macroloom.analytics.dashboards import build_mart_overview
from macroloom.domain import get_history_start
from macroloom.operators import incremental
from macroloom.operators.dedupe import first_per_key
from macroloom.operators.staging import select_group
from macroloom.plans import daily, ingestion, records
from macroloom.plans.ingestion import Run
from macroloom.plans.layers import seed_dimension
from macroloom.plans.marts import stored_marts
from macroloom.quality.contracts import SERIES_CONTRACT
from macroloom.quality.profiles import yearly_totals
from macroloom.queries import RUN_DATE
from macroloom.schemas import ENTRY_ORDER, STORED_SERIES
from macroloom.sinks.store import Store
from macroloom.sinks.table import cast_to_schema
from macroloom.sources import feeds, payloads
from macroloom.sources.tables import load


def catalog_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the indicator dimension from the CSV series metadata."""
    return seed_dimension(
        load(spark, data_dir, "indicator_lines"), Store.scratch(spark)
    )


def catalog_by_group(
    spark: SparkSession, data_dir: str, group: str | None = None
) -> DataFrame:
    """Count the series to fetch by indicator and frequency, for one group or all groups."""
    catalog = select_group(load(spark, data_dir, "series_catalog"), group)
    return catalog.groupBy("series_group", "indicator", "frequency").agg(
        count("*").alias("n_series"), count_distinct("economy_id").alias("n_economies")
    )


def high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest stored date for each economy and series group."""
    observations = load(spark, data_dir, "observations")
    return incremental.high_water_marks(observations, incremental.GROUP_GRAIN)


def incremental_ranges(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    group: str | None = None,
) -> DataFrame:
    """Return the next date range to fetch for each catalogued series."""
    catalog = load(spark, data_dir, "series_catalog")
    observations = load(spark, data_dir, "observations")
    return incremental.incremental_ranges(
        catalog, observations, run_date, group
    ).select(
        "series_id",
        "economy_id",
        "series_group",
        "group_mark",
        "series_mark",
        "start_date",
        "series_start_date",
        "end_date",
    )


def date_range_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the requested date ranges into windows that the series feed accepts."""
    windows = incremental.split_date_ranges(load(spark, data_dir, "fetch_ranges"))
    return windows.select(
        "range_id", "window_no", "series_id", "window_start", "window_end"
    )


def series_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the recorded responses and return the outcome of each series request."""
    responses = load(spark, data_dir, "series_payloads")
    recorded_requests = responses.select(
        "request_id", "series_id", "window_start", "window_end"
    )
    requests = first_per_key(recorded_requests, ["request_id"], [])
    landing = Store.scratch(spark).landing("series_payloads")
    return feeds.fetch_series(
        requests, feeds.replay_transport(responses, ["request_id"]), landing
    )


def forecast_source(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Replay the recorded pages and return the pagination progress of each survey fetch."""
    pages = load(spark, data_dir, "forecast_pages")
    requests = pages.select(*feeds.FETCH_KEY).distinct()
    requests = requests.withColumn("start_date", lit(get_history_start(run_date)))
    landing = Store.scratch(spark).landing("forecast_pages")
    return feeds.fetch_forecasts(
        requests, feeds.replay_transport(pages, feeds.FETCH_KEY), landing
    )


def series_payload_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the landed series responses into typed observations."""
    responses = load(spark, data_dir, "series_payloads").select(
        "response_id", "series_id", "indicator", "http_status", "body"
    )
    decoded = payloads.decode_series(responses)
    return ingestion.save_decoded(decoded, Store.scratch(spark), "series").select(
        "response_id",
        "point_no",
        "series_id",
        "indicator",
        "obs_date",
        "value",
        "fault",
    )


def forecast_payload_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the landed survey pages into typed canonical entries."""
    pages = load(spark, data_dir, "forecast_pages").select(
        "response_id", "economy_id", "http_status", "body"
    )
    decoded = payloads.decode_forecasts(pages)
    return ingestion.save_decoded(decoded, Store.scratch(spark), "forecasts").select(
        "response_id",
        "entry_no",
        "economy_id",
        "indicator",
        "horizon",
        "survey_date",
        "median",
        "mean",
        "respondents",
        "fault",
    )


def forecast_canonical_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total and canonical entries in the landed survey pages, per economy."""
    pages = load(spark, data_dir, "forecast_pages")
    return (
        payloads.select_data_rows(payloads.survey_entries(pages))
        .select(
            "economy_id",
            "response_id",
            "entry_no",
            payloads.is_canonical().alias("canonical"),
        )
        .distinct()
        .groupBy("economy_id")
        .agg(count("*").alias("n_entries"), count_if("canonical").alias("n_canonical"))
    )


def load_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast valid landed observations to the raw schema, with the fetch time as `ingested_at`."""
    decoded = payloads.select_data_rows(
        payloads.decode_series(load(spark, data_dir, "series_payloads"))
    )
    valid_rows = SERIES_CONTRACT.valid_rows(decoded.filter(col("fault").isNull()))
    return cast_to_schema(
        valid_rows.withColumnRenamed("fetched_at", "ingested_at"), STORED_SERIES
    )


def ingest_series(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    group: str | None = None,
) -> DataFrame:
    """Ingest the landed series responses and return the newly inserted observations."""
    responses = select_group(load(spark, data_dir, "series_payloads"), group)
    store = Store.scratch(spark).start_from(load(spark, data_dir, "observations"))
    return ingestion.ingest_series(responses, store, Run(run_date), group).inserted


def ingest_series_per_series_mark(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    group: str | None = None,
) -> DataFrame:
    """Return rows inserted with per-series high-water marks, flagging those a group mark skips."""
    responses = select_group(load(spark, data_dir, "series_payloads"), group)
    run = Run(run_date)
    store = Store.scratch(spark).start_from(load(spark, data_dir, "observations"))
    inserted = ingestion.ingest_series(
        responses, store, run, group, per_series=True
    ).inserted
    return ingestion.with_backfill_flag(inserted, store, run)


def ingest_forecasts(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Ingest the landed survey pages and return the newly inserted forecasts."""
    store = Store.scratch(spark).start_from(
        forecasts=load(spark, data_dir, "forecasts")
    )
    pages = load(spark, data_dir, "forecast_pages")
    return ingestion.ingest_forecasts(pages, store, Run(run_date)).inserted


def initial_backfill(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Backfill an empty store from landed responses and report coverage per catalogued series."""
    store = Store.scratch(spark)
    ingestion.ingest_series(
        load(spark, data_dir, "series_payloads"), store, Run(run_date)
    )
    return ingestion.series_coverage(
        load(spark, data_dir, "series_catalog"), store.series.read()
    )


def daily_ingestion_run(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the daily pipeline and return its load report, with five rows per economy."""
    return daily.daily_run(*_load_feeds_and_store(spark, data_dir), Run(run_date)).drop(
        "blocked_by"
    )


def coverage_gate(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the daily pipeline and return each economy's publish status and blocking reasons."""
    report = daily.daily_run(*_load_feeds_and_store(spark, data_dir), Run(run_date))
    reasons = array_join("blocked_by", ",").alias("blocked_by")
    return report.select("economy_id", "published", reasons).distinct()


def feeds_to_marts(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the daily pipeline and return the panel for the published economies."""
    return daily.feeds_to_marts(*_load_feeds_and_store(spark, data_dir), Run(run_date))


def daily_runs_in_sequence(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Replay each economy's daily runs in order and return the marts' summary metrics."""
    responses, pages, store = _load_feeds_and_store(spark, data_dir)
    published = daily.replay_daily_runs(responses, pages, store, Run(run_date))
    overview = build_mart_overview(stored_marts(store)).drop("n_periods")
    economy_col, period_col, *metric_cols = overview.columns
    return overview.join(published, economy_col).select(
        economy_col, period_col, "published_on", *metric_cols
    )


def series_insert_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the decoded records (first write wins) and return the raw table."""
    store = Store.scratch(spark).start_from(load(spark, data_dir, "observations"))
    records.insert_records(load(spark, data_dir, "series_records"), store, "records")
    return store.series.read().drop("run_id")


def forecast_insert_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the valid landed entries (first write wins) and return the forecast table."""
    store = Store.scratch(spark).start_from(
        forecasts=load(spark, data_dir, "forecasts")
    )
    entries = payloads.select_data_rows(
        payloads.decode_forecasts(load(spark, data_dir, "forecast_pages"))
    )
    valid_rows = entries.filter(col("fault").isNull())
    ingestion.insert_first(
        store.forecasts, valid_rows, ENTRY_ORDER, col("fetched_at"), "pages"
    )
    return store.forecasts.read().drop("run_id")


def keyed_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the decoded records (last write wins) and return the raw table."""
    store = Store.scratch(spark).start_from(load(spark, data_dir, "observations"))
    records.merge_records(load(spark, data_dir, "series_records"), store, "records")
    return store.series.read().drop("run_id")


def raw_table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw tables partitioned by group and year, and return their control totals."""
    store = _create_seeded_store(spark, data_dir)
    return yearly_totals(store.series.read(), store.forecasts.read())


def _create_seeded_store(spark: SparkSession, data_dir: str) -> Store:
    return Store.scratch(spark).start_from(
        load(spark, data_dir, "observations"), load(spark, data_dir, "forecasts")
    )


def _load_feeds_and_store(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, Store]:
    responses = load(spark, data_dir, "series_payloads")
    return (
        responses,
        load(spark, data_dir, "forecast_pages"),
        _create_seeded_store(spark, data_dir),
    )
