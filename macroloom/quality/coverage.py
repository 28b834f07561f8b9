"""Source coverage and freshness per economy, and the coverage gate that controls publishing."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    collect_list,
    explode,
    lit,
    map_from_entries,
    size,
    struct,
    try_element_at,
    when,
)

from macroloom.domain import FORECAST_SOURCE, SERIES_GROUPS, SOURCES
from macroloom.functions.dates import hours_between

# Freshness thresholds: a source warns, then errors, when its latest load is older than these.
WARN_AFTER_HOURS = 36
ERROR_AFTER_HOURS = 72


def series_source() -> Column:
    """Return the source name for a row's `series_group`, or null for an unknown group."""
    return when(col("series_group").isin(*SERIES_GROUPS), col("series_group"))


def aggregate_by_source(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate by economy and `source`, returning all five sources for every economy in `df`.

    Missing sources get nulls. Rows with a null source only add their economy to the output.
    """
    aggregated = df.groupBy("economy_id", "source").agg(*aggregates)
    entry = when(
        col("source").isNotNull(), struct("source", struct(*aggregated.columns[2:]))
    )
    return (
        aggregated.groupBy("economy_id")
        .agg(map_from_entries(collect_list(entry)).alias("by_source"))
        .withColumn("source", explode(lit(list(SOURCES))))
        .withColumn("figures", try_element_at("by_source", "source"))
        .select("economy_id", "source", "figures.*")
    )


def source_freshness(
    observations: DataFrame,
    forecasts: DataFrame,
    checked_at: datetime,
    warn_after: float = WARN_AFTER_HOURS,
    error_after: float = ERROR_AFTER_HOURS,
    own_limits: Mapping[str, tuple[float, float]] | None = None,
) -> DataFrame:
    """Return the age in hours and `status` of the latest load for each economy's five sources.

    `own_limits` overrides the thresholds per source, for example for monthly tables.
    """
    loads = observations.select(
        "economy_id", series_source().alias("source"), "ingested_at"
    ).union(forecasts.select("economy_id", lit(FORECAST_SOURCE), "ingested_at"))
    age = col("age_hours")
    status = freshness_status(age, warn_after, error_after)
    for source, thresholds in (own_limits or {}).items():
        status = when(
            col("source") == source, freshness_status(age, *thresholds)
        ).otherwise(status)
    return (
        aggregate_by_source(loads, F.max("ingested_at").alias("last_loaded"))
        .withColumn("age_hours", hours_between("last_loaded", lit(checked_at)))
        .withColumn("status", status)
    )


def freshness_status(
    age_hours: Column, warn_after: float, error_after: float
) -> Column:
    """Classify an age as `pass`, `warn` or `error`. A null age (never loaded) is an error."""
    return (
        when(age_hours.isNull() | (age_hours > error_after), "error")
        .when(age_hours > warn_after, "warn")
        .otherwise("pass")
    )


def coverage_gate(
    load_stats: DataFrame, required: Sequence[str] = SERIES_GROUPS
) -> DataFrame:
    """Add the `published` flag and `blocked_by` reasons to a per-source load report.

    An economy passes if none of its batches was rejected, at least one required source sent
    rows, and every required source has stored data.
    """
    window = Window.partitionBy("economy_id")
    is_required = col("source").isin(*required)
    conditions = {
        "rejected_batch": bool_or(col("rejected_batches") > 0).over(window),
        "nothing_sent": ~bool_or(is_required & (col("sent") > 0)).over(window),
        "empty_source": bool_or(is_required & col("last_date").isNull()).over(window),
    }
    blocked_by = array_compact(
        array(*[when(condition, reason) for reason, condition in conditions.items()])
    )
    report = load_stats.withColumn("blocked_by", blocked_by)
    return report.withColumn("published", size("blocked_by") == 0)
