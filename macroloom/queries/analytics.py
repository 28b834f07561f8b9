"""Analytical queries on prices, interest rates, currencies, surveys and series history."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from macroloom.analytics import (
    correlations,
    currencies,
    history,
    interest,
    prices,
    surveys,
)
from macroloom.domain import LEVEL_INDICATORS
from macroloom.operators.resample import forward_fill_months, resample_monthly
from macroloom.operators.staging import stage_indicators
from macroloom.sinks.store import Store
from macroloom.sources.tables import load

# Quarter start dates from April 2022 through July 2025.
VINTAGES = tuple(
    date(2022 + quarter // 4, 1 + quarter % 4 * 3, 1) for quarter in range(1, 15)
)


def compound_ytd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute compounded year-to-date inflation."""
    return prices.compound_year_to_date(load(spark, data_dir, "observations"))


def period_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up observations by quarter and year, using each indicator's aggregation rule."""
    return prices.period_rollup(load(spark, data_dir, "observations"))


def price_index_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build chained price index levels from monthly rates."""
    return prices.price_index_chain(load(spark, data_dir, "observations"))


def range_compound(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compound inflation or interest over each requested date range."""
    ranges = load(spark, data_dir, "fetch_ranges")
    catalog = load(spark, data_dir, "series_catalog")
    return prices.range_compound(ranges, catalog, load(spark, data_dir, "observations"))


def seasonal_adjustment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seasonally adjusted monthly inflation."""
    return prices.seasonal_adjustment(load(spark, data_dir, "observations"))


def inflation_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all economies by twelve-month inflation in each month."""
    return prices.inflation_ranking(load(spark, data_dir, "observations"))


def pct_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the month-over-month and year-over-year change of each series."""
    return history.compute_series_changes(load(spark, data_dir, "observations"))


def monthly_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the level indicators to monthly frequency and forward-fill missing months."""
    levels = stage_indicators(load(spark, data_dir, "observations"), *LEVEL_INDICATORS)
    return forward_fill_months(resample_monthly(levels)).select(
        "economy_id",
        "indicator",
        "period",
        col("end_value").alias("value"),
        col("last_date").alias("source_date"),
        "months_stale",
    )


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every published version of each observation to a table and read it back."""
    versions = history.revision_history(load(spark, data_dir, "series_records"))
    return Store.scratch(spark).save("marts/revision_history", versions)


def panel_vintages(
    spark: SparkSession, data_dir: str, days: Sequence[date] = VINTAGES
) -> DataFrame:
    """Return each indicator's latest known monthly value as of each date in `days`."""
    return history.compute_vintages(load(spark, data_dir, "observations"), days)


def policy_rate_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's annualised overnight rate with the policy target in effect."""
    return interest.policy_rate_gap(load(spark, data_dir, "observations"))


def real_interest_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly real interest rates, net of realised and of expected inflation."""
    observations = load(spark, data_dir, "observations")
    return interest.real_interest_rate(observations, load(spark, data_dir, "forecasts"))


def policy_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each economy's tightening and easing cycles."""
    return interest.policy_cycles(load(spark, data_dir, "observations"))


def fx_cross_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each economy's implied EUR/USD cross rate with the daily median."""
    return currencies.compute_cross_rates(load(spark, data_dir, "observations"))


def fx_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly volatility and maximum drawdown of each exchange rate series."""
    return currencies.compute_volatility(load(spark, data_dir, "observations"))


def fx_inflation_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the lag in months from USD exchange rate changes to inflation, per economy."""
    return currencies.compute_inflation_lead_lag(load(spark, data_dir, "observations"))


def rolling_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing twelve-month correlations of policy rate, inflation and USD rate."""
    return correlations.compute_rolling_correlations(
        load(spark, data_dir, "observations")
    )


def indicator_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise indicator correlations within each economy."""
    return correlations.compute_correlation_matrix(
        load(spark, data_dir, "observations")
    )


def forecast_mirror_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag economies whose survey forecasts merely duplicate realised inflation."""
    return surveys.flag_forecasts_matching_actuals(
        *_load_forecasts_and_observations(spark, data_dir)
    )


def forecast_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each economy's survey against a naive baseline of the previous year's inflation."""
    return surveys.forecast_skill(*_load_forecasts_and_observations(spark, data_dir))


def forecast_accuracy_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute survey forecast errors for every price index and horizon."""
    return surveys.compute_accuracy_by_horizon(
        *_load_forecasts_and_observations(spark, data_dir)
    )


def policy_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-end policy rate forecast errors by lead time."""
    return surveys.policy_forecast_accuracy(
        *_load_forecasts_and_observations(spark, data_dir)
    )


def forecast_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each forecast's revision since the previous survey and over four weeks."""
    return surveys.forecast_revisions(load(spark, data_dir, "forecasts"))


def _load_forecasts_and_observations(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "forecasts"), load(spark, data_dir, "observations")
