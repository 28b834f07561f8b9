"""Resample daily, weekly, monthly and per-meeting observations to one row per month."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    lead,
    lit,
    sequence,
)

from macroloom.domain import (
    ECONOMY_KEYS,
    LEVEL_INDICATORS,
    MEAN_INDICATORS,
    SERIES_GROUPS,
)
from macroloom.functions.aggregates import (
    exact_mean,
    latest_value,
    rounded_mean,
    indicator_value,
)
from macroloom.functions.dates import month_number, month_start
from macroloom.functions.windows import period_window
from macroloom.operators.staging import stage_indicators, stage_series
from macroloom.schemas import VALUE

AggregationRule = Callable[[Column], Column]

PANEL_RULES: Mapping[str, AggregationRule] = {
    **dict.fromkeys(MEAN_INDICATORS, rounded_mean),
    **dict.fromkeys(LEVEL_INDICATORS, latest_value),
}
ECONOMY_INDICATOR = (*ECONOMY_KEYS, "indicator")
GROUP_FLAG_COLUMNS = {group: f"has_{group}" for group in SERIES_GROUPS}


def resample_monthly(
    observations: DataFrame, keys: Sequence[str] = ECONOMY_INDICATOR
) -> DataFrame:
    """Return long-format `n_points`, `mean_value`, `last_date` and `end_value` by key and month."""
    value = col("value")
    return (
        stage_series(observations)
        .groupBy(*keys, month_start("obs_date").alias("period"))
        .agg(
            count(value).alias("n_points"),
            rounded_mean(value).alias("mean_value"),
            F.max("obs_date").alias("last_date"),
            latest_value(value).cast(VALUE).alias("end_value"),
        )
    )


def monthly_means(
    observations: DataFrame, keys: Sequence[str] = ECONOMY_INDICATOR
) -> DataFrame:
    """Return the unrounded mean `value` per key and month in long format."""
    by_month = stage_series(observations).groupBy(
        *keys, month_start("obs_date").alias("period")
    )
    return by_month.agg(exact_mean(col("value")).alias("value"))


def indicator_columns(
    rules: Mapping[str, AggregationRule] = PANEL_RULES,
) -> list[Column]:
    """Build one aggregate expression per indicator from its aggregation rule."""
    return [
        rule(indicator_value(indicator)).alias(indicator)
        for indicator, rule in rules.items()
    ]


def pivot_indicators(
    observations: DataFrame,
    rules: Mapping[str, AggregationRule] = PANEL_RULES,
    keys: Sequence[str] = ECONOMY_KEYS,
) -> DataFrame:
    """Pivot to one row per key and observed month, with a column per indicator in `rules`.

    Other indicators add no column, but their months still count as observed. Resampling and
    pivoting share one aggregation, so raw observations are never shuffled.
    """
    by_month = stage_series(observations).groupBy(
        *keys, month_start("obs_date").alias("period")
    )
    return by_month.agg(*indicator_columns(rules))


def month_summaries(observations: DataFrame) -> DataFrame:
    """Pivot indicators for every month with a raw row, adding `n_values` and series group flags.

    A month counts as observed if its `n_values` is nonzero.
    """
    by_month = observations.groupBy(
        *ECONOMY_KEYS, month_start("obs_date").alias("period")
    )
    return by_month.agg(
        count("value").alias("n_values"),
        *[
            bool_or(col("series_group") == group).alias(GROUP_FLAG_COLUMNS[group])
            for group in GROUP_FLAG_COLUMNS
        ],
        *indicator_columns(),
    )


def pivot_means(observations: DataFrame, *indicators: str) -> DataFrame:
    """Pivot unrounded means to wide format for months in which any of `indicators` has a value."""
    staged = stage_indicators(observations, *indicators)
    return pivot_indicators(staged, dict.fromkeys(indicators, exact_mean))


def monthly_inflation(observations: DataFrame) -> DataFrame:
    """Return each economy's monthly `cpi`, dropping months at or below -100% as data errors."""
    return pivot_means(observations, "cpi").filter(col("cpi") > -100)


def forward_fill_months(
    monthly: DataFrame, keys: Sequence[str] = ECONOMY_INDICATOR
) -> DataFrame:
    """Forward-fill missing months between each key's rows, recording the age in `months_stale`."""
    month = month_number("period")
    gap_months = coalesce(lead(month).over(period_window(keys)) - month - 1, lit(0))
    return (
        monthly.withColumn("months_stale", gap_months)
        .withColumn("months_stale", explode(sequence(lit(0), "months_stale")))
        .withColumn("period", add_months("period", col("months_stale")))
    )
