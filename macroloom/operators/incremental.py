"""Determine what an incremental run has to fetch or recompute."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    least,
    lit,
    sequence,
)

from macroloom.domain import ECONOMY_KEYS, get_history_start
from macroloom.operators.joins import broadcast_if_small, lookup_join
from macroloom.operators.staging import select_group

GROUP_GRAIN = ("economy_id", "series_group")
SERIES_GRAIN = ("series_group", "series_id")

# Maximum number of days between the start and end dates of a request to the series feed.
MAX_WINDOW_DAYS = 3650
LOOKBACK_MONTHS = 13


def high_water_marks(
    df: DataFrame, grain: Sequence[str], date_col: str = "obs_date", name: str = "mark"
) -> DataFrame:
    """Return the latest stored date per `grain`, including rows with null values."""
    return df.groupBy(*grain).agg(F.max(date_col).alias(name))


def incremental_ranges(
    catalog: DataFrame,
    observations: DataFrame,
    run_date: date,
    group: str | None = None,
) -> DataFrame:
    """Return the next date range to fetch for each catalogued series, optionally for one group.

    `start_date` is the high-water mark of the series' group. `series_start_date` is the series'
    own high-water mark, which also backfills a new or lagging series. Both are inclusive.
    """
    existing = select_group(observations, group)
    group_watermarks = high_water_marks(existing, GROUP_GRAIN, name="group_mark")
    series_watermarks = high_water_marks(existing, SERIES_GRAIN, name="series_mark")
    joined = lookup_join(
        select_group(catalog, group), group_watermarks, GROUP_GRAIN, "left"
    )
    history_start = lit(get_history_start(run_date))
    return joined.join(series_watermarks, list(SERIES_GRAIN), "left").withColumns(
        {
            "start_date": coalesce("group_mark", history_start),
            "series_start_date": coalesce("series_mark", history_start),
            "end_date": lit(run_date),
        }
    )


def split_date_ranges(
    ranges: DataFrame,
    start_col: str = "start_date",
    end_col: str = "end_date",
    max_days: int = MAX_WINDOW_DAYS,
) -> DataFrame:
    """Split inclusive date ranges into numbered windows without gaps or overlaps.

    A window ends at most `max_days` after its start. Ranges with reversed or null bounds are
    dropped.
    """
    stride = max_days + 1
    n_windows = (datediff(end_col, start_col) / stride).cast("int") + 1
    return (
        ranges.filter(col(start_col) <= col(end_col))
        .withColumn("window_no", explode(sequence(lit(1), n_windows)))
        .withColumn(
            "window_start", date_add(start_col, (col("window_no") - 1) * stride)
        )
        .withColumn(
            "window_end", least(date_add("window_start", max_days), col(end_col))
        )
    )


def lookback_filter(
    monthly: DataFrame,
    existing: DataFrame,
    lookback_months: int = LOOKBACK_MONTHS,
    keys: Sequence[str] = ECONOMY_KEYS,
    n_entities: int | None = None,
) -> DataFrame:
    """Keep rows later than their entity's high-water mark minus `lookback_months`.

    An entity with no existing data keeps all its rows. If `n_entities`, the number of entities in
    `existing`, is given and small, the high-water marks are broadcast to avoid shuffling `monthly`.
    """
    watermarks = high_water_marks(existing, keys, "period")
    if n_entities is not None:
        watermarks = broadcast_if_small(watermarks, n_entities)
    joined = monthly.join(watermarks, list(keys), "left")
    is_recent = col("period") > add_months("mark", -lookback_months)
    return joined.filter(col("mark").isNull() | is_recent).drop("mark")
