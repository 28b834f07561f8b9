"""Incrementally refresh marts and forecast scores as raw rows arrive, with no lateness limit.

Each micro-batch updates the affected months. Only economies with an affected month are then
recomputed, using just their monthly aggregates.
"""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    current_date,
    least,
    lit,
    year,
)

from macroloom.analytics.surveys import (
    align_forecasts_with_inflation,
    add_realized_inflation,
)
from macroloom.domain import ECONOMY_KEYS
from macroloom.functions.dates import month_start
from macroloom.functions.numbers import round_half_away
from macroloom.operators import forecasts as scoring
from macroloom.operators.panel import align_indicators
from macroloom.operators.resample import GROUP_FLAG_COLUMNS, month_summaries
from macroloom.plans.marts import marts_of
from macroloom.session import run_concurrently
from macroloom.sinks.live_table import LiveTable
from macroloom.sinks.store import Store
from macroloom.sinks.table import Table
from macroloom.storage import temporary_table
from macroloom.streaming.runner import run_stream

_MONTH_KEY = (*ECONOMY_KEYS, "period")


def live_marts(store: Store) -> dict[str, LiveTable]:
    """Return the three live marts by name. Only one stream per store may write to them."""
    aligned = _align_gated_indicators(
        month_summaries(store.series.empty()), current_date()
    )
    empty_marts = marts_of(aligned, scoring.monthly_forecasts(store.forecasts.empty()))
    return {
        name: store.live(name, df.schema, ECONOMY_KEYS)
        for name, df in empty_marts.items()
    }


def stream_raw_to_marts(
    store: Store, run_date: Callable[[], date], every: str | None = None
) -> dict[str, LiveTable]:
    """Refresh the three marts whenever a file is added to either of the store's raw tables.

    New files only identify the months to re-aggregate, so it does not matter which job wrote
    them or whether they contain duplicate rows, as when a partition is rewritten for a revision.
    `run_date` is called for each micro-batch. The completeness gate is as in `stream_marts`.
    """
    sources = {
        "series": (store.series, "obs_date", month_summaries),
        "forecast": (store.forecasts, "survey_date", scoring.monthly_forecasts),
    }
    monthly_states = {
        name: store.state(
            f"raw_{name}_months", aggregate(table.empty()).schema, _MONTH_KEY
        )
        for name, (table, _, aggregate) in sources.items()
    }
    marts = live_marts(store)

    def recompute_months(name: str, changed_months: DataFrame, batch_id: int) -> None:
        table, date_column, aggregate = sources[name]
        source_months = changed_months.filter(col("source") == name)
        scan_bounds = source_months.agg(
            collect_set(year("period")), F.min("period").cast("string")
        )
        years, min_period = scan_bounds.first()
        if years:
            raw = table.read(
                col("year").isin(years)
                & (col(date_column) >= lit(min_period).cast("date"))
            )
            monthly_states[name].write(
                aggregate(raw).join(source_months, list(_MONTH_KEY), "left_semi"),
                batch_id,
                source_months,
            )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with temporary_table(batch.distinct()) as changed_months:
            run_concurrently(
                store.spark,
                *[
                    partial(recompute_months, name, changed_months, batch_id)
                    for name in sources
                ],
            )
            changed_economies = changed_months.select(*ECONOMY_KEYS).distinct()
            monthly_series, monthly_forecasts = (
                table.read(among=changed_economies) for table in monthly_states.values()
            )
            _refresh_marts(
                marts,
                changed_economies,
                _align_gated_indicators(monthly_series, run_date()),
                monthly_forecasts,
                batch_id,
            )

    series_changes, forecast_changes = (
        _stream_changed_months(name, table, date_column)
        for name, (table, date_column, _) in sources.items()
    )
    run_stream(
        series_changes.union(forecast_changes), store, "raw_marts", process_batch, every
    )
    return marts


def stream_marts(
    observations: DataFrame,
    forecasts: DataFrame,
    store: Store,
    run_date: date,
    every: str | None = None,
) -> dict[str, LiveTable]:
    """Refresh the three marts from a stream of raw observations and a static forecast table.

    Spark's state store holds a few aggregates per economy and month, so no observation is read
    twice. A completeness gate excludes an economy until it has a row in every series group, at
    which point all of its earlier data is included.
    """
    changed_months = month_summaries(observations)
    monthly_state = store.state("panel_months", changed_months.schema, _MONTH_KEY)
    marts = live_marts(store)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        changed_economies = (
            monthly_state.write(batch, batch_id).select(*ECONOMY_KEYS).distinct()
        )
        aligned = _align_gated_indicators(
            monthly_state.read(among=changed_economies), run_date
        )
        _refresh_marts(marts, changed_economies, aligned, monthly_forecasts, batch_id)

    with temporary_table(scoring.monthly_forecasts(forecasts)) as monthly_forecasts:
        run_stream(changed_months, store, "marts", process_batch, every)
    return marts


def stream_forecast_scores(
    forecasts: DataFrame,
    observations: DataFrame,
    store: Store,
    every: str | None = None,
) -> LiveTable:
    """Score each month's forecast once inflation is available for the next twelve calendar months.

    Both inputs are streams. A late row on either side updates or retracts earlier scores.
    """
    changed_months = align_forecasts_with_inflation(forecasts, observations)
    monthly_state = store.state("scoring_months", changed_months.schema, _MONTH_KEY)
    scores = store.live(
        "forecast_scores",
        _score_forecasts(monthly_state.read(before=0)).schema,
        ECONOMY_KEYS,
    )

    def update_scores(batch: DataFrame, batch_id: int) -> None:
        changed_economies = (
            monthly_state.write(batch, batch_id).select(*ECONOMY_KEYS).distinct()
        )
        scores.write(
            _score_forecasts(monthly_state.read(among=changed_economies)),
            batch_id,
            replacing=changed_economies,
        )

    run_stream(changed_months, store, "forecast_scores", update_scores, every)
    return scores


def _score_forecasts(monthly: DataFrame) -> DataFrame:
    with_actuals = add_realized_inflation(monthly).withColumn(
        "actual", round_half_away(col("forward"))
    )
    scored = scoring.with_errors(scoring.filter_closed_horizons(with_actuals))
    return scored.select(*_MONTH_KEY, "forecast", "actual", "error")


def _stream_changed_months(
    source_name: str, table: Table, date_column: str
) -> DataFrame:
    """Return a stream with the economy and month of each row written to a raw table."""
    table.create_if_absent()
    raw_stream = table.spark.readStream.schema(table.schema).parquet(
        table.path, recursiveFileLookup=True
    )
    return raw_stream.select(
        lit(source_name).alias("source"),
        *ECONOMY_KEYS,
        month_start(date_column).alias("period"),
    )


def _align_gated_indicators(monthly: DataFrame, run_date: date | Column) -> DataFrame:
    economy_window = Window.partitionBy(*ECONOMY_KEYS)
    has_all_groups = least(
        *[bool_or(name).over(economy_window) for name in GROUP_FLAG_COLUMNS.values()]
    )
    eligible_months = monthly.withColumn("passes", has_all_groups).filter(
        "passes and n_values > 0"
    )
    return align_indicators(eligible_months, run_date)


def _refresh_marts(
    marts: dict[str, LiveTable],
    economies: DataFrame,
    aligned: DataFrame,
    monthly_forecasts: DataFrame,
    batch_id: int,
) -> None:
    with temporary_table(aligned) as materialized:
        writes = [
            partial(marts[name].write, df, batch_id, replacing=economies)
            for name, df in marts_of(materialized, monthly_forecasts).items()
        ]
        run_concurrently(aligned.sparkSession, *writes)
