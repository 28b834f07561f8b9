"""Time series history: period-over-period changes, revisions and point-in-time vintages."""

from collections.abc import Sequence
from datetime import date, datetime, time, timezone

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from macroloom.functions.dates import hours_since_epoch, month_start
from macroloom.functions.numbers import SCALE_FACTOR, to_fixed_point
from macroloom.operators.panel import with_changes
from macroloom.operators.resample import ECONOMY_INDICATOR, resample_monthly
from macroloom.quality.contracts import filter_valid_keys

_SERIES_KEYS = ("series_id",)
_OBSERVATION_KEYS = ("series_id", "obs_date")


def compute_series_changes(observations: DataFrame) -> DataFrame:
    """Compute each series' monthly mean and its changes at lags of 1 and 12 rows."""
    monthly = resample_monthly(observations, _SERIES_KEYS)
    values = monthly.select(*_SERIES_KEYS, "period", col("mean_value").alias("value"))
    return with_changes(
        values, {"mom": ("value", 1), "yoy": ("value", 12)}, _SERIES_KEYS
    )


def revision_history(records: DataFrame) -> DataFrame:
    """Build each observation's SCD Type 2 history, with version numbers and validity intervals.

    An observation can have any number of records, so changes are first detected within hourly
    buckets. The window over the whole observation then sorts only one summary row per hour.
    """
    hour_keys = [*_OBSERVATION_KEYS, "hour"]
    hour_window = Window.partitionBy(*hour_keys).orderBy("valid_from")
    is_first = row_number().over(hour_window) == 1
    value_changed = ~is_first & ~col("value").eqNullSafe(lag("value").over(hour_window))
    candidates = (
        filter_valid_keys(records)
        .groupBy(*_OBSERVATION_KEYS, col("received_at").alias("valid_from"))
        .agg(max_by("value", "record_id").alias("value"))
        .withColumn("hour", hours_since_epoch("valid_from"))
        .withColumns({"is_first": is_first, "differs": value_changed})
        .filter("is_first or differs")
    )
    version_no = col("versions_before") + row_number().over(hour_window)
    valid_to = coalesce(lead("valid_from").over(hour_window), "next_version_from")
    return (
        candidates.join(
            _compute_hourly_boundaries(candidates).hint("merge"), hour_keys, "left"
        )
        .filter("differs or first_opens")
        .select(
            *_OBSERVATION_KEYS,
            version_no.cast("int").alias("version_no"),
            "value",
            "valid_from",
            valid_to.alias("valid_to"),
        )
    )


def _compute_hourly_boundaries(candidates: DataFrame) -> DataFrame:
    """Compute version boundaries per observation and hour.

    Each row holds whether the hour's first record starts a new version, the number of versions in
    earlier hours, and the start time of the first version in a later hour.
    """
    hourly = candidates.groupBy(*_OBSERVATION_KEYS, "hour").agg(
        min_by("value", "valid_from").alias("first_value"),
        max_by("value", "valid_from").alias("last_value"),
        F.min("valid_from").alias("first_from"),
        F.min(when(col("differs"), col("valid_from"))).alias("first_change"),
        count_if("differs").alias("n_changes"),
    )
    observation_window = Window.partitionBy(*_OBSERVATION_KEYS).orderBy("hour")
    preceding_window = observation_window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = preceding_window.orderBy(desc("hour"))
    is_unchanged = col("first_value").eqNullSafe(
        lag("last_value").over(observation_window)
    )
    starts_version = (row_number().over(observation_window) == 1) | ~is_unchanged
    n_versions = col("n_changes") + col("first_opens").cast("int")
    version_start = when(col("first_opens"), col("first_from")).otherwise(
        col("first_change")
    )
    return hourly.withColumn("first_opens", starts_version).select(
        *_OBSERVATION_KEYS,
        "hour",
        "first_opens",
        coalesce(F.sum(n_versions).over(preceding_window), lit(0)).alias(
            "versions_before"
        ),
        F.min(version_start).over(following_window).alias("next_version_from"),
    )


def compute_vintages(
    observations: DataFrame, vintage_dates: Sequence[date]
) -> DataFrame:
    """Return each indicator's latest monthly mean before each vintage date, and its current value.

    Observations are pre-aggregated by the first vintage that includes them, which avoids
    replicating them per vintage.
    """
    vintage_dates = sorted(set(vintage_dates))
    first_vintage = when(col("ingested_at").isNull(), None)
    for vintage_date in vintage_dates:
        cutoff = datetime.combine(vintage_date, time.min, timezone.utc)
        first_vintage = first_vintage.when(col("ingested_at") < cutoff, vintage_date)
    month_window = Window.partitionBy(*ECONOMY_INDICATOR, "period")
    asof_window = month_window.orderBy(asc_nulls_last("known_from"))
    mean_cols = {
        name: F.sum("units").over(window) / (F.sum("n").over(window) * SCALE_FACTOR)
        for name, window in (("value_then", asof_window), ("value_now", month_window))
    }
    snapshots = (
        observations.filter(col("value").isNotNull())
        .groupBy(
            *ECONOMY_INDICATOR,
            month_start("obs_date").alias("period"),
            first_vintage.alias("known_from"),
        )
        .agg(F.sum(to_fixed_point(col("value"))).alias("units"), count("*").alias("n"))
        # Repartition once so the windows and both aggregations below share a single shuffle.
        .repartition(*ECONOMY_INDICATOR)
        .withColumns(mean_cols)
    )
    snapshot = struct("period", "known_from", *mean_cols)
    return (
        snapshots.groupBy(*ECONOMY_INDICATOR, "known_from")
        .agg(F.max(snapshot).alias("state"))
        .withColumn("vintage", explode(lit(vintage_dates)))
        .filter(col("vintage") >= col("known_from"))
        .groupBy(*ECONOMY_INDICATOR, "vintage")
        .agg(F.max("state").alias("state"))
        .select(*ECONOMY_INDICATOR, "vintage", "state.*")
        .drop("known_from")
    )
