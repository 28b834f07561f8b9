"""Validated, incremental and idempotent ingestion of landed feed responses into the raw tables.

A batch with any violation is rejected entirely, without affecting other batches. Accepted rows at
or after the high-water mark are sent to the table, where the first write of a key wins.

Every inserted row is tagged with its run ID, and high-water marks exclude the current run's rows.
A run restarted with the same ID therefore sees the same high-water marks as its first attempt,
and inserts exactly the rows that are still missing.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, count_if, lit

from macroloom.domain import ECONOMY_KEYS, get_history_start
from macroloom.operators.dedupe import first_per_key
from macroloom.operators.incremental import GROUP_GRAIN, high_water_marks
from macroloom.operators.joins import is_broadcastable, lookup_join, stored_lookup_join
from macroloom.operators.staging import select_group, union_all
from macroloom.plans.summaries import forecast_marks, series_marks
from macroloom.quality.batches import (
    SERIES_BATCH,
    entries_read,
    forecast_violations,
    series_violations,
)
from macroloom.schemas import ENTRY_ORDER, POINT_ORDER
from macroloom.session import run_concurrently
from macroloom.sinks.store import Store
from macroloom.sinks.table import Table
from macroloom.sources.feeds import FETCH_KEY, resolve_pages
from macroloom.sources.payloads import (
    select_data_rows,
    decode_forecasts,
    decode_series,
    responses_without_data,
)
from macroloom.storage import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Run:
    """An ingestion run. Runs on the same date need distinct `label` values."""

    run_date: date
    label: str = ""
    load_time: datetime = field(default_factory=lambda: datetime.now(timezone.utc))

    @property
    def id(self) -> str:
        return "-".join(filter(None, [self.run_date.isoformat(), self.label]))


@dataclass(frozen=True)
class LoadResult:
    """The result of loading one raw table.

    `inserted` is read back from the table, and `violations` from the saved report. `summary`
    holds batch counts, row counts and the stored `last_date` per economy (and group).
    """

    inserted: DataFrame
    violations: DataFrame
    summary: DataFrame


def ingest_series(
    responses: DataFrame,
    store: Store,
    run: Run,
    group: str | None = None,
    per_series: bool = False,
) -> LoadResult:
    """Load series responses, optionally filtered to one group.

    A batch is one day's fetch for one economy and group. It is rejected if any request has no
    usable response, or if any observation cannot be parsed or violates the contract.

    High-water marks are tracked per economy and group by default. With `per_series` they are
    tracked per series, so older observations of a new or lagging series are backfilled too.
    """
    grain = (*GROUP_GRAIN, "series_id") if per_series else GROUP_GRAIN
    responses = select_group(responses, group).drop(
        "window_start", "window_end", "attempt"
    )
    log.info("run %s: validating series responses of %s", run.id, group or "all groups")
    decoded, watermarks = run_concurrently(
        store.spark,
        lambda: materialize(
            _decode_and_deduplicate(decode_series, responses), "points"
        ),
        lambda: _high_water_marks_before_run(
            run, select_group(series_marks(store), group), grain, "obs_date"
        ),
    )
    report_path = f"reports/series_violations/run={run.id}/groups={group or 'all'}"
    violations = store.save(report_path, series_violations(decoded))
    in_range = select_data_rows(decoded).filter(col("obs_date") <= col("run_date"))
    candidates = _filter_from_high_water_mark(
        _drop_rejected_batches(in_range, violations, SERIES_BATCH),
        watermarks,
        "obs_date",
        run,
    )
    inserted = insert_first(
        store.series, candidates, POINT_ORDER, lit(run.load_time), run.id
    )
    summary = _summarize_load(
        GROUP_GRAIN, "obs_date", decoded, violations, candidates, inserted, watermarks
    )
    return LoadResult(inserted, violations, summary)


def ingest_forecasts(pages: DataFrame, store: Store, run: Run) -> LoadResult:
    """Load twelve-month inflation surveys from landed pages.

    A batch is one day's fetch for one economy. It is rejected if pagination is incomplete, or
    if any entry that was read is invalid.
    """
    log.info("run %s: validating survey pages", run.id)
    decoded, resolved_pages, watermarks = run_concurrently(
        store.spark,
        lambda: materialize(
            _decode_and_deduplicate(decode_forecasts, pages), "entries"
        ),
        lambda: materialize(resolve_pages(pages), "pages"),
        lambda: _high_water_marks_before_run(
            run, forecast_marks(store), ECONOMY_KEYS, "survey_date"
        ),
    )
    entries = entries_read(decoded, resolved_pages)
    report_path = f"reports/forecast_violations/run={run.id}"
    violations = store.save(report_path, forecast_violations(entries, resolved_pages))
    candidates = _filter_from_high_water_mark(
        _drop_rejected_batches(entries, violations, FETCH_KEY),
        watermarks,
        "survey_date",
        run,
    )
    inserted = insert_first(
        store.forecasts, candidates, ENTRY_ORDER, lit(run.load_time), run.id
    )
    summary = _summarize_load(
        ECONOMY_KEYS,
        "survey_date",
        resolved_pages,
        violations,
        candidates,
        inserted,
        watermarks,
    )
    return LoadResult(inserted, violations, summary)


def save_decoded(decoded: DataFrame, store: Store, feed: str) -> DataFrame:
    """Save a feed's decoded rows and a report of responses without data; return the data rows."""
    saved = store.save(f"decoded/{feed}", decoded)
    store.save(f"reports/{feed}_replies_without_data", responses_without_data(saved))
    return select_data_rows(saved)


def insert_first(
    table: Table, df: DataFrame, order_by: Sequence[str], load_time: Column, run_id: str
) -> DataFrame:
    """Insert the first row, ordered by `order_by`, for each key not already in the table.

    Returns the run's rows, read back from the partitions and months covered by `df`.
    """
    log.info("run %s: inserting new keys into %s", run_id, table.path)
    required_columns = [
        name for name in df.columns if name in (*table.schema.names, *order_by)
    ]
    deduplicated = first_per_key(df.select(*required_columns), table.key, order_by)
    with_metadata = deduplicated.withColumns(
        {"ingested_at": load_time, "run_id": lit(run_id)}
    )
    return table.read(table.insert_new(with_metadata) & (col("run_id") == run_id)).drop(
        "run_id"
    )


def get_inserted_rows(table: Table, run_id: str) -> DataFrame:
    """Return the rows that the given run inserted into a raw table."""
    return table.read(col("run_id") == run_id).drop("run_id")


def with_backfill_flag(inserted: DataFrame, store: Store, run: Run) -> DataFrame:
    """Flag observations dated before their group's pre-run high-water mark as `backfilled`."""
    watermarks = _high_water_marks_before_run(
        run, series_marks(store), GROUP_GRAIN, "obs_date"
    )
    is_backfilled = col("obs_date") < coalesce(
        "mark", lit(get_history_start(run.run_date))
    )
    joined = stored_lookup_join(inserted, watermarks, GROUP_GRAIN, "left")
    return joined.select(*inserted.columns, is_backfilled.alias("backfilled"))


def series_coverage(catalog: DataFrame, observations: DataFrame) -> DataFrame:
    """Summarize stored observations per catalog series, with zero counts for empty series."""
    stats = observations.groupBy("series_group", "series_id").agg(
        count("*").alias("n_points"),
        count_if(col("value").isNull()).alias("n_null"),
        F.min("obs_date").alias("first_date"),
        F.max("obs_date").alias("last_date"),
        F.sum("value").alias("value_sum"),
    )
    catalog_series = catalog.select("series_group", "series_id", "economy_id")
    coverage = catalog_series.join(stats, ["series_group", "series_id"], "left")
    return coverage.drop("series_group").fillna(0, ["n_points", "n_null"])


def _decode_and_deduplicate(
    decode: Callable[..., DataFrame], responses: DataFrame
) -> DataFrame:
    """Return distinct decoded rows. If few response IDs repeat, unique IDs skip the shuffle."""
    duplicate_ids = materialize(
        responses.groupBy("response_id").count().filter("count > 1"), "repeats"
    )
    if not is_broadcastable(duplicate_ids.count()):
        return decode(responses)
    with_counts = responses.join(
        broadcast(duplicate_ids.toDF("response_id", "_n")), "response_id", "left"
    )
    is_unique = col("_n").isNull() & col("response_id").isNotNull()
    unique, to_deduplicate = (
        with_counts.filter(x).select(responses.columns) for x in (is_unique, ~is_unique)
    )
    return decode(unique, distinct=False).union(decode(to_deduplicate))


def _high_water_marks_before_run(
    run: Run, stored: DataFrame, grain: Sequence[str], date_column: str
) -> DataFrame:
    """Return the high-water `mark` per grain, excluding rows written by `run`."""
    other_runs = stored.filter(~col("run_id").eqNullSafe(run.id))
    return materialize(high_water_marks(other_runs, grain, date_column), "marks")


def _drop_rejected_batches(
    df: DataFrame, violations: DataFrame, batch_key: Sequence[str]
) -> DataFrame:
    return lookup_join(
        df, violations.select(*batch_key).distinct(), batch_key, "left_anti"
    )


def _filter_from_high_water_mark(
    df: DataFrame, watermarks: DataFrame, date_column: str, run: Run
) -> DataFrame:
    start_date = coalesce("mark", lit(get_history_start(run.run_date)))
    joined = stored_lookup_join(df, watermarks, watermarks.drop("mark").columns, "left")
    return joined.filter(col(date_column) >= start_date)


def _summarize_load(
    grain: Sequence[str],
    date_column: str,
    received: DataFrame,
    violations: DataFrame,
    candidates: DataFrame,
    inserted: DataFrame,
    watermarks: DataFrame,
) -> DataFrame:
    metric_inputs = {
        "batches": received.select(*grain, "run_date").distinct(),
        "rejected_batches": violations.select(*grain, "run_date").distinct(),
        "sent": candidates.select(*grain),
        "inserted": inserted.select(*grain, col(date_column).alias("mark")),
    }
    tagged = [
        df.withColumn("kind", lit(metric)) for metric, df in metric_inputs.items()
    ]
    return (
        union_all([watermarks, *tagged])
        .groupBy(*grain)
        .agg(
            *[
                count_if(col("kind") == metric).alias(metric)
                for metric in metric_inputs
            ],
            F.max("mark").alias("last_date"),
        )
    )
