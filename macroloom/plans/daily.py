"""Daily job: ingest all sources, apply the coverage gate per economy, and refresh the marts."""

import logging
from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, row_number

from macroloom.domain import FORECAST_SOURCE, SERIES_GROUPS
from macroloom.operators.joins import stored_lookup_join
from macroloom.operators.staging import union_all
from macroloom.plans.ingestion import Run, ingest_forecasts, ingest_series
from macroloom.plans.marts import refresh_marts
from macroloom.quality.coverage import coverage_gate, aggregate_by_source, series_source
from macroloom.session import run_concurrently
from macroloom.sinks.store import Store
from macroloom.sources.feeds import FETCH_KEY
from macroloom.storage import Location, materialize, scratch_scope

log = logging.getLogger(__name__)

_COUNT_COLUMNS = ["batches", "rejected_batches", "sent", "inserted"]


def daily_run(
    responses: DataFrame,
    pages: DataFrame,
    store: Store,
    run: Run,
    required: Sequence[str] = SERIES_GROUPS,
) -> DataFrame:
    """Load both feeds, then publish the economies that pass the coverage gate.

    Returns the saved load report, with five rows per economy and the reasons for any gate
    failure in `blocked_by`. Publication markers are written last, and only once.
    """
    with scratch_scope(store.spark):
        load_stats = _ingest_feeds(responses, pages, store, run)
        report = store.save(
            f"reports/loads/run={run.id}", coverage_gate(load_stats, required)
        )
    passing = report.filter("published").select("economy_id").distinct()
    store.publications.insert_new(passing.withColumn("run_id", lit(run.id)))
    log.info("run %s: the economies that passed the gate are published", run.id)
    return report


def published_economies(store: Store, run: Run) -> DataFrame:
    """Return the IDs of the economies published by `run`."""
    return store.publications.read(col("run") == run.id).select("economy_id")


def feeds_to_marts(
    responses: DataFrame, pages: DataFrame, store: Store, run: Run
) -> DataFrame:
    """Run the daily load, refresh the marts for the published economies, and return their panel.

    A blocked economy keeps its rows from previous runs.
    """
    daily_run(responses, pages, store, run)
    published = published_economies(store, run)
    refresh_marts(store, published.withColumn("published_on", lit(run.run_date)))
    return store.panel.read().join(published, "economy_id", "left_semi")


def replay_daily_runs(
    responses: DataFrame, pages: DataFrame, store: Store, run: Run
) -> DataFrame:
    """Replay multiple days of responses as a sequence of daily runs.

    Economies are independent, so step n processes the nth run date of every economy at once.
    Each step uses the high-water marks from the previous step and refreshes the marts as of its
    own run dates. A restart skips completed steps; it requires the same inputs and the same `run`.

    Returns the latest `published_on` date for each economy.
    """
    run_dates = responses.select(*FETCH_KEY).union(pages.select(*FETCH_KEY)).distinct()
    window = Window.partitionBy("economy_id").orderBy("run_date")
    run_dates = materialize(
        run_dates.withColumn("turn", row_number().over(window)), "turns"
    )
    (n_steps,) = run_dates.agg(coalesce(F.max("turn"), lit(0))).first()

    publications = [_get_publish_dates(run_dates.limit(0), store, run)]
    for step in range(1, n_steps + 1):
        step_run = replace(run, label=f"{run.label}-turn-{step}".lstrip("-"))
        fetch_keys = run_dates.filter(col("turn") == step).select(*FETCH_KEY)
        success_marker = Location(store.spark, store.path(f"finished/{step_run.id}"))
        if not success_marker.exists():
            filter_to_step = partial(
                stored_lookup_join, lookup=fetch_keys, on=FETCH_KEY, how="left_semi"
            )
            daily_run(filter_to_step(responses), filter_to_step(pages), store, step_run)
            refresh_marts(store, _get_publish_dates(fetch_keys, store, step_run))
            success_marker.make_empty_file()
        publications.append(_get_publish_dates(fetch_keys, store, step_run))
    by_economy = union_all(publications).groupBy("economy_id")
    return by_economy.agg(F.max("published_on").alias("published_on"))


def _get_publish_dates(fetch_keys: DataFrame, store: Store, run: Run) -> DataFrame:
    published = fetch_keys.join(
        published_economies(store, run), "economy_id", "left_semi"
    )
    return published.select("economy_id", col("run_date").alias("published_on"))


def _ingest_feeds(
    responses: DataFrame, pages: DataFrame, store: Store, run: Run
) -> DataFrame:
    """Ingest both feeds and return load statistics per economy and source."""
    series, forecasts = run_concurrently(
        store.spark,
        lambda: ingest_series(responses, store, run),
        lambda: ingest_forecasts(pages, store, run),
    )
    stats = series.summary.withColumn("source", series_source()).drop("series_group")
    stats = stats.unionByName(
        forecasts.summary.withColumn("source", lit(FORECAST_SOURCE))
    )
    aggregates = [F.max(name).alias(name) for name in (*_COUNT_COLUMNS, "last_date")]
    return aggregate_by_source(stats, *aggregates).fillna(0, _COUNT_COLUMNS)
