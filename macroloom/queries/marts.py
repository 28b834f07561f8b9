"""Queries for the staging and intermediate layers, the marts and the dashboards."""

import uuid
from datetime import date, datetime, time, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from macroloom.analytics import dashboards
from macroloom.domain import SERIES_GROUPS
from macroloom.operators import forecasts, incremental, panel, resample, staging
from macroloom.plans import layers
from macroloom.plans.marts import export_panel, refresh_panel, write_panel
from macroloom.plans.summaries import series_months
from macroloom.quality.drift import panel_drift
from macroloom.queries import RUN_DATE
from macroloom.sinks.store import Store
from macroloom.sinks.table import Table
from macroloom.sources.tables import input_table, load

# The date of the earlier build that the incremental queries start from.
EARLIER_RUN_DATE = date(2025, 1, 15)

_MONTH_KEY = ("economy_id", "period")


def stage_series(
    spark: SparkSession, data_dir: str, group: str | None = None
) -> DataFrame:
    """Return the stored observations with a non-null value."""
    return staging.stage_series(load(spark, data_dir, "observations"), group)


def stage_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twelve-month inflation surveys with a non-null median."""
    return staging.stage_forecasts(load(spark, data_dir, "forecasts"))


def union_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four staged series groups as one long-format table, keeping duplicates."""
    observations = load(spark, data_dir, "observations")
    staged = staging.stage_series(observations).filter(
        col("series_group").isin(*SERIES_GROUPS)
    )
    return staged.select("economy_id", "obs_date", "indicator", "value")


def resample_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each indicator to monthly frequency, with its mean and last value."""
    return resample.resample_monthly(load(spark, data_dir, "observations"))


def resample_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly mean of each indicator."""
    return resample_monthly(spark, data_dir).select(
        *_MONTH_KEY, "indicator", "mean_value"
    )


def resample_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last value of each indicator per month."""
    return resample_monthly(spark, data_dir).select(
        *_MONTH_KEY, "indicator", "end_value"
    )


def pivot_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the nine panel indicators into columns, by month, over the full history."""
    return resample.pivot_indicators(load(spark, data_dir, "observations"))


def compound_trailing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compound inflation over each economy's trailing twelve observed months (full history)."""
    return _derived_rate(spark, data_dir, "cpi", "cpi_12m")


def compound_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compound inflation over each economy's next twelve observed months (full history)."""
    return _derived_rate(spark, data_dir, "cpi", "cpi_12m_fwd")


def annualize_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annualise each month's mean daily rate (full history)."""
    return _derived_rate(spark, data_dir, "daily_rate", "annual_rate")


def retention_filter(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the monthly indicators in the ten-year retention window before the run date."""
    retained = panel.apply_retention(
        load(spark, data_dir, "observations"), run_date, day="obs_date"
    )
    return resample.pivot_indicators(retained)


def aligned_indicators(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return one row per economy and month, with compounded inflation and annualised daily rate."""
    return panel.align_indicators(pivot_indicators(spark, data_dir), run_date)


def macro_panel(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Write and read back the main mart of monthly indicators and their changes."""
    mart = panel.macro_panel(aligned_indicators(spark, data_dir, run_date))
    return write_panel(mart, Store.scratch(spark))


def moving_averages(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Write and read back the trend mart of trailing 3-, 6- and 12-month moving averages."""
    mart = panel.moving_averages(retention_filter(spark, data_dir, run_date))
    return Store.scratch(spark).save("marts/moving_averages", mart)


def forecast_month_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest twelve-month inflation forecast in each month."""
    return forecasts.monthly_forecasts(load(spark, data_dir, "forecasts"))


def horizon_join(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Join each month's forecast to the realised inflation over its horizon."""
    monthly_forecasts = forecast_month_last(spark, data_dir)
    return forecasts.horizon_join(
        monthly_forecasts, aligned_indicators(spark, data_dir, run_date)
    )


def forecast_vs_actual(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each month's forecast with its actual value and errors, including open horizons."""
    return forecasts.with_errors(horizon_join(spark, data_dir, run_date))


def forecast_error(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the signed errors of forecasts whose horizon has closed."""
    closed_horizons = forecasts.filter_closed_horizons(
        forecast_vs_actual(spark, data_dir, run_date)
    )
    return closed_horizons.select(*_MONTH_KEY, "error", "error_pct")


def forecast_accuracy(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Write and read back the accuracy mart of mean absolute errors per year."""
    mart = forecasts.forecast_accuracy(forecast_vs_actual(spark, data_dir, run_date))
    return Store.scratch(spark).save("marts/forecast_accuracy", mart)


def lookback_filter(
    spark: SparkSession, data_dir: str, earlier_run_date: date = EARLIER_RUN_DATE
) -> DataFrame:
    """Return the months an incremental refresh would recompute or add after an earlier run."""
    observations = load(spark, data_dir, "observations")
    existing = resample.pivot_indicators(
        _filter_loaded_before(observations, earlier_run_date)
    )
    months = resample.pivot_indicators(observations).select(*_MONTH_KEY)
    return incremental.lookback_filter(months, existing)


def panel_incremental(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    earlier_run_date: date = EARLIER_RUN_DATE,
) -> DataFrame:
    """Return the stored panel after an earlier full build and a refresh on the run date."""
    observations = load(spark, data_dir, "observations")
    store = Store.scratch(spark)
    existing = _filter_loaded_before(observations, earlier_run_date)
    refresh_panel(series_months(store, existing), store, earlier_run_date)
    new_observations = observations.filter(_is_loaded_since(earlier_run_date))
    return refresh_panel(
        series_months(store, observations, new_observations), store, run_date
    )


def panel_drift_audit(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Find the months and cells where the incremental panel differs from a full rebuild."""
    rebuilt = panel.macro_panel(aligned_indicators(spark, data_dir, run_date))
    return panel_drift(panel_incremental(spark, data_dir, run_date), rebuilt)


def materialize_layers(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Publish all layers without quality checks and return the size of each view and table."""
    series, surveys, indicator_lines = _load_build_inputs(spark, data_dir)
    relations = layers.derive_relations(
        series.read(), surveys.read(), indicator_lines, run_date
    )
    store = Store.scratch(spark)
    published = layers.publish_layers(
        series, surveys, relations, store, _scratch_namespace()
    )
    return layers.relation_sizes(published)


def build_marts(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run all transformations with quality checks and return the size of each relation."""
    inputs = _load_build_inputs(spark, data_dir)
    store = Store.scratch(spark)
    build = layers.build_layers(*inputs, store, run_date, _scratch_namespace())
    return layers.relation_sizes(build.published)


def ordered_output(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Export the panel's main columns to CSV files in chronological order and read them back."""
    return export_panel(
        aligned_indicators(spark, data_dir, run_date), Store.scratch(spark)
    )


def recent_panel(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return inflation, policy rate and USD exchange rate for each economy's latest 24 months."""
    return dashboards.recent_panel(retention_filter(spark, data_dir, run_date))


def latest_values(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each indicator's latest value and its monthly change."""
    return dashboards.latest_values(retention_filter(spark, data_dir, run_date))


def credit_comparison(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compare household delinquency with the lending spread by month."""
    return dashboards.credit_comparison(retention_filter(spark, data_dir, run_date))


def rate_spread_correlation(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute the correlation between policy rate and lending spread for each economy."""
    return dashboards.compute_rate_spread_correlation(
        retention_filter(spark, data_dir, run_date)
    )


def recent_forecast_errors(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compare forecasts with actuals for each economy's latest twelve closed horizons."""
    return dashboards.get_recent_forecast_errors(
        forecast_vs_actual(spark, data_dir, run_date)
    )


def _derived_rate(
    spark: SparkSession, data_dir: str, source: str, rate_col: str
) -> DataFrame:
    rates = panel.with_derived_rates(pivot_indicators(spark, data_dir))
    return rates.select(*_MONTH_KEY, source, rate_col)


def _filter_loaded_before(observations: DataFrame, day: date) -> DataFrame:
    """Return rows ingested before `day`. A null `ingested_at` counts as already ingested."""
    return observations.filter(col("ingested_at").isNull() | ~_is_loaded_since(day))


def _is_loaded_since(day: date) -> Column:
    return col("ingested_at") >= datetime.combine(day, time.min, timezone.utc)


def _load_build_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[Table, Table, DataFrame]:
    return (
        input_table(spark, data_dir, "observations"),
        input_table(spark, data_dir, "forecasts"),
        load(spark, data_dir, "indicator_lines"),
    )


def _scratch_namespace() -> str:
    return f"scratch_{uuid.uuid4().hex[:8]}"
