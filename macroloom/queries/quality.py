"""Data quality queries: validation of incoming rows, and checks, audits and profiles of tables."""

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from macroloom.operators.panel import apply_retention
from macroloom.operators.resample import resample_monthly
from macroloom.operators.staging import stage_indicators
from macroloom.plans import layers
from macroloom.quality import audits, batches, checks, coverage, keys, profiles
from macroloom.quality.contracts import (
    FORECAST_CONTRACT,
    SERIES_CONTRACT,
    decoded_violations,
)
from macroloom.queries import RUN_DATE
from macroloom.sinks.store import Store
from macroloom.sources.catalog import indicator_dimension
from macroloom.sources.feeds import resolve_pages
from macroloom.sources.payloads import select_data_rows, decode_forecasts, decode_series
from macroloom.sources.tables import load
from macroloom.storage import materialize

# Default freshness check time: the evening of the last load into a data directory's tables.
CHECK_TIME = datetime(2025, 6, 30, 22, tzinfo=timezone.utc)


def series_contract(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return contract violations in decoded records. If `strict`, raise `ContractError` on any."""
    records = load(spark, data_dir, "series_records")
    invalid_records = records.filter(SERIES_CONTRACT.is_broken()).distinct()
    if strict:
        SERIES_CONTRACT.enforce(invalid_records)
    violations = SERIES_CONTRACT.violations(invalid_records)
    return violations.select("record_id", "rule", "economy_id", "series_group")


def forecast_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contract violations in the canonical entries of the landed survey pages."""
    entries = select_data_rows(
        decode_forecasts(load(spark, data_dir, "forecast_pages"))
    )
    violations = decoded_violations(entries, FORECAST_CONTRACT)
    return violations.select("response_id", "entry_no", "rule", "economy_id")


def rejected_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run ingestion of both feeds and return the rejection reasons for each failing batch."""
    points = materialize(
        decode_series(load(spark, data_dir, "series_payloads")), "points"
    )
    pages = load(spark, data_dir, "forecast_pages")
    resolved_pages = materialize(resolve_pages(pages), "pages")
    entries = batches.entries_read(decode_forecasts(pages), resolved_pages)
    return batches.rejection_reasons(
        batches.series_violations(points),
        batches.forecast_violations(entries, resolved_pages),
    )


def quality_report(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run every declared check on the raw tables, the dimension and all layers."""
    relations = layers.derive_relations(
        load(spark, data_dir, "observations"),
        load(spark, data_dir, "forecasts"),
        load(spark, data_dir, "indicator_lines"),
        run_date,
    )
    return layers.quality_report(relations, Store.scratch(spark))


def source_freshness(
    spark: SparkSession,
    data_dir: str,
    checked_at: datetime = CHECK_TIME,
    warn_after: float = coverage.WARN_AFTER_HOURS,
    error_after: float = coverage.ERROR_AFTER_HOURS,
) -> DataFrame:
    """Check the freshness of the raw tables for each economy."""
    observations = load(spark, data_dir, "observations")
    forecasts = load(spark, data_dir, "forecasts")
    return coverage.source_freshness(
        observations, forecasts, checked_at, warn_after, error_after
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored forecasts with a null indicator, date or median."""
    violations = layers.SURVEY_FIELDS_NOT_NULL.violations(
        load(spark, data_dir, "forecasts")
    )
    return violations.select(
        "forecast_id", "economy_id", "indicator", "horizon", "survey_date"
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate and missing keys in the indicator dimension."""
    return keys.find_dimension_key_violations(
        indicator_dimension(load(spark, data_dir, "indicator_lines"))
    )


def check_compound_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate observations, which the monthly means would double-count."""
    return keys.find_duplicate_points(load(spark, data_dir, "observations"))


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged observations whose indicator is not in the catalog for their economy."""
    observations = load(spark, data_dir, "observations")
    return keys.find_orphan_points(
        observations, load(spark, data_dir, "series_catalog")
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast indicators and horizons that are not among the accepted values."""
    return keys.find_unknown_forecast_labels(load(spark, data_dir, "forecasts"))


def check_between(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return panel months whose policy rate is outside the range 0 to 100."""
    return layers.POLICY_RATE_RANGE.violations(_policy_rates(spark, data_dir, run_date))


def check_predicate(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return panel months that fail the custom non-negative policy rate check."""
    return layers.POLICY_RATE_NON_NEGATIVE.violations(
        _policy_rates(spark, data_dir, run_date)
    )


def check_policy_rate(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return one row per panel month and violated policy rate rule."""
    rates = _policy_rates(spark, data_dir, run_date)
    violations = checks.find_row_violations(
        rates, [layers.POLICY_RATE_RANGE, layers.POLICY_RATE_NON_NEGATIVE]
    )
    return violations.select("economy_id", "period", "rule", "policy_rate")


def catalog_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mismatches between the series catalog and its CSV mirror."""
    dimension = indicator_dimension(load(spark, data_dir, "indicator_lines"))
    return keys.catalog_drift(load(spark, data_dir, "series_catalog"), dimension)


def store_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data the store misses due to first-write-wins inserts and watermark-based fetches."""
    records = load(spark, data_dir, "series_records")
    return audits.reconcile_store(records, load(spark, data_dir, "observations"))


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gaps in each series, based on its expected frequency."""
    observations = load(spark, data_dir, "observations")
    return audits.series_gaps(observations, load(spark, data_dir, "series_catalog"))


def outlier_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outliers within each stored series, such as values with a misplaced decimal point."""
    return audits.outlier_points(load(spark, data_dir, "observations"))


def duplicate_series_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clusters of series that have the same values under different codes."""
    return audits.duplicate_series(load(spark, data_dir, "observations"))


def value_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate yearly percentiles of each indicator across all economies."""
    return profiles.value_quantiles(load(spark, data_dir, "observations"))


def active_series_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of the series and economies reporting each indicator."""
    return profiles.active_series(load(spark, data_dir, "observations"))


def load_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return percentiles of the delay, in days, between observation date and ingestion."""
    return profiles.load_delays(load(spark, data_dir, "observations"))


def _policy_rates(spark: SparkSession, data_dir: str, run_date: date) -> DataFrame:
    staged_rates = stage_indicators(
        load(spark, data_dir, "observations"), "policy_rate"
    )
    monthly = resample_monthly(apply_retention(staged_rates, run_date, day="obs_date"))
    return monthly.select(
        "economy_id", "period", monthly.end_value.alias("policy_rate")
    )
