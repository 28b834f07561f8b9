"""Build the aligned monthly indicators and the panel and trend marts derived from them.

Window frames and offsets count an entity's observed months, not calendar months.
"""

from collections.abc import Mapping, Sequence
from datetime import date
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    desc,
    last_day,
    lead,
    lit,
    row_number,
)

from macroloom.domain import ECONOMY_KEYS, HISTORY_YEARS
from macroloom.functions.numbers import round_half_away
from macroloom.functions.rates import annualize_rate, percent_change
from macroloom.functions.windows import period_window, compound_rows

ALIGNED_COLUMNS = (
    "cpi",
    "cpi_mid",
    "gpi",
    "cpi_12m",
    "cpi_12m_fwd",
    "policy_rate",
    "daily_rate",
    "annual_rate",
    "fx_usd",
    "fx_eur",
    "delinquency",
    "spread",
)

# Maps each percent change column in the panel to (indicator, lag in rows).
PANEL_CHANGES = {
    "cpi_mom": ("cpi", 1),
    "cpi_yoy": ("cpi", 12),
    "fx_usd_mom": ("fx_usd", 1),
    "fx_usd_yoy": ("fx_usd", 12),
    "policy_rate_yoy": ("policy_rate", 12),
}

# Decimal places for the moving averages of each indicator in the trend mart.
TREND_DECIMAL_PLACES = {"policy_rate": 2, "cpi": 2, "fx_usd": 4}


def apply_retention(
    df: DataFrame,
    run_date: date | Column,
    years: int = HISTORY_YEARS,
    day: str = "period",
) -> DataFrame:
    """Keep the months that begin on or after the run date minus `years`.

    When no earlier history is needed, apply this to raw observations with `day` set to their date
    column, so that the filter is pushed down to the scan.
    """
    cutoff = add_months(lit(run_date), -12 * years)
    return df.filter(col(day) >= last_day(cutoff - 1) + 1)


def with_derived_rates(
    monthly: DataFrame, keys: Sequence[str] = ECONOMY_KEYS
) -> DataFrame:
    """Add trailing and forward twelve-row inflation, and the annualised daily rate."""
    rounded = {
        "cpi_12m": round_half_away(col("cpi_12m")),
        "annual_rate": annualize_rate(col("daily_rate")),
    }
    return (
        monthly.withColumn("cpi_12m", compound_rows("cpi", keys, -11, 0))
        .withColumns(rounded)
        .withColumn("cpi_12m_fwd", lead("cpi_12m", 12).over(period_window(keys)))
    )


def align_indicators(
    monthly: DataFrame, run_date: date | Column, keys: Sequence[str] = ECONOMY_KEYS
) -> DataFrame:
    """Build the base table for all marts from the output of `pivot_indicators`.

    Retention is applied after compounding, so the oldest retained month has its full
    twelve-month rate.
    """
    aligned = apply_retention(with_derived_rates(monthly, keys), run_date)
    return aligned.select(*keys, "period", *ALIGNED_COLUMNS)


def with_changes(
    monthly: DataFrame,
    changes: Mapping[str, tuple[str, int]],
    keys: Sequence[str] = ECONOMY_KEYS,
) -> DataFrame:
    """Add percent changes. `changes` maps each output column to (source column, lag in rows)."""
    window = period_window(keys)
    lagged = {
        name: F.lag(column, lag).over(window) for name, (column, lag) in changes.items()
    }
    return monthly.withColumns(lagged).withColumns(
        {
            name: percent_change(col(column), col(name))
            for name, (column, _) in changes.items()
        }
    )


def macro_panel(aligned: DataFrame, keys: Sequence[str] = ECONOMY_KEYS) -> DataFrame:
    """Build the main mart: monthly indicators with month-over-month and year-over-year changes.

    `cpi_yoy` is the relative change of the monthly rate. Yearly inflation is `cpi_12m`.
    """
    return with_changes(aligned.drop("cpi_12m_fwd", "daily_rate"), PANEL_CHANGES, keys)


def moving_averages(
    aligned: DataFrame,
    keys: Sequence[str] = ECONOMY_KEYS,
    decimal_places: Mapping[str, int] = TREND_DECIMAL_PLACES,
    window_sizes: Sequence[int] = (3, 6, 12),
) -> DataFrame:
    """Build the trend mart of trailing averages, allowing partial windows and ignoring nulls."""
    windows = {
        size: period_window(keys).rowsBetween(1 - size, 0) for size in window_sizes
    }
    averages, rounded = {}, {}
    for indicator, size in product(decimal_places, window_sizes):
        name = f"{indicator}_ma{size}"
        averages[name] = avg(indicator).over(windows[size])
        rounded[name] = round_half_away(col(name), decimal_places[indicator])
    return (
        aligned.withColumns(averages)
        .withColumns(rounded)
        .select(*keys, "period", *rounded)
    )


def select_latest_months(
    monthly: DataFrame, n_months: int, keys: Sequence[str] = ECONOMY_KEYS
) -> DataFrame:
    """Return each entity's latest `n_months` rows, ranked by `recency` (1 is the latest)."""
    window = Window.partitionBy(*keys).orderBy(desc("period"))
    ranked = monthly.withColumn("recency", row_number().over(window))
    return ranked.filter(col("recency") <= n_months)
