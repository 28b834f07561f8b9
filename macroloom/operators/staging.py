"""Staging layer: filter raw rows for downstream layers and drop the ingestion metadata."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from macroloom.domain import validate_group

# SQL strings, because the published staging views are defined with the same predicates.
IS_STAGED_POINT = "value is not null"
IS_STAGED_SURVEY = "indicator = 'cpi' and horizon = '12m' and median is not null"

_METADATA_COLUMNS = ("obs_id", "forecast_id", "ingested_at", "run_id", "group", "year")


def group_predicate(group: str, columns: Sequence[str]) -> str:
    """Build the SQL predicate for a series group, including its partition column if present."""
    names = ["series_group", "`group`"] if "group" in columns else ["series_group"]
    return " and ".join(f"{name} = '{validate_group(group)}'" for name in names)


def select_group(df: DataFrame, group: str | None) -> DataFrame:
    """Filter to one series group, or return all rows for `None`. Raises on an unknown group."""
    return df if group is None else df.filter(group_predicate(group, df.columns))


def stage_series(observations: DataFrame, group: str | None = None) -> DataFrame:
    """Return observations with a non-null value, optionally filtered to one group."""
    return (
        select_group(observations, group)
        .filter(IS_STAGED_POINT)
        .drop(*_METADATA_COLUMNS)
    )


def stage_indicators(observations: DataFrame, *indicators: str) -> DataFrame:
    """Return observations with a non-null value for the given indicators."""
    return stage_series(observations).filter(col("indicator").isin(*indicators))


def stage_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return twelve-month inflation surveys with a non-null median (the forecast value)."""
    return forecasts.filter(IS_STAGED_SURVEY).drop(
        *_METADATA_COLUMNS, "mean", "respondents"
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    dfs = list(dfs)
    if len(dfs) < 2:
        return dfs[0]
    # A balanced union tree avoids re-analysing a growing plan for each additional DataFrame.
    left = union_all(dfs[: len(dfs) // 2])
    right = union_all(dfs[len(dfs) // 2 :])
    return left.unionByName(right, allowMissingColumns=True)
