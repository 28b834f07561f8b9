"""Hand-computed cases for resampling, compounding, changes, moving averages and forecast errors."""

from datetime import date, timedelta

import pytest
from pyspark.sql.functions import lit

from macroloom.functions.rates import annualize_rate
from macroloom.operators import forecasts, panel
from macroloom.operators.resample import pivot_indicators, resample_monthly
from macroloom.operators.staging import stage_series
from tests.support import (
    RUN_DATE,
    collect_ordered_column,
    make_input_df,
    month,
    make_monthly_observations,
    rows,
)


def build_aligned_panel(spark, records, run_date=RUN_DATE):
    return panel.align_indicators(
        pivot_indicators(make_input_df(spark, "observations", records)), run_date
    )


def collect_by_period(result, column):
    return collect_ordered_column(result, "period", column)


@pytest.fixture(scope="module")
def steady(spark):
    """Build an 18-month panel of constant values. Series sampled every 5 days end a month early."""
    monthly_values = {
        "cpi": 0.5,
        "cpi_mid": 0.45,
        "gpi": 0.3,
        "policy_rate": 10.75,
        "spread": 20,
    }
    records = [
        record
        for name, value in monthly_values.items()
        for record in make_monthly_observations([value] * 18, indicator=name)
    ]
    records += [
        {"indicator": name, "obs_date": month(0) + timedelta(5 * step), "value": value}
        for name, value in {"daily_rate": 0.04, "fx_usd": 5, "fx_eur": 5.5}.items()
        for step in range(104)
    ]
    return build_aligned_panel(spark, records, date(2024, 7, 1))


def test_constant_rates_are_compounded_and_annualized(steady):
    result = steady.toArrow()
    assert collect_by_period(result, "cpi_12m") == [None] * 11 + [6.17] * 7
    assert collect_by_period(result, "cpi_12m_fwd") == [6.17] * 6 + [None] * 12
    assert collect_by_period(result, "annual_rate") == [10.6] * 17 + [None]


def test_constant_series_have_zero_mom_and_yoy_changes(steady):
    result = panel.macro_panel(steady).toArrow()
    assert collect_by_period(result, "cpi_mom") == [None] + [0] * 17
    assert collect_by_period(result, "fx_usd_yoy") == [None] * 12 + [0] * 5 + [None]
    assert collect_by_period(result, "policy_rate_yoy") == [None] * 12 + [0] * 6


def test_constant_series_equal_their_moving_averages(steady):
    averages = rows(
        panel.moving_averages(steady), "policy_rate_ma12", "cpi_ma6", "fx_usd_ma3"
    )
    assert averages == [(10.75, 0.5, 5.0)] * 18


def test_forecast_accuracy_covers_only_completed_horizons(spark, steady):
    surveys = [
        {"survey_date": month(offset, day=5), "median": 4.5} for offset in range(18)
    ]
    forecasts_df = forecasts.monthly_forecasts(
        make_input_df(spark, "forecasts", surveys)
    )
    accuracy_df = forecasts.forecast_accuracy(
        forecasts.forecast_vs_actual(forecasts_df, steady)
    )
    assert rows(accuracy_df) == [(1, 2023, "cpi_12m", 6, 1.67, 37.11)]


def test_resample_ignores_nulls_and_breaks_ties_by_highest_value(spark):
    days_and_values = [(1, 1), (2, 2), (3, 6), (3, -7), (4, None), (1, 0), (2, 0)]
    records = [
        {"obs_date": month(0, day=day), "value": value}
        for day, value in days_and_values
    ]
    monthly_df = resample_monthly(make_input_df(spark, "observations", records))
    assert rows(monthly_df, "n_points", "mean_value", "end_value") == [
        (6, 0.3333333333, 6)
    ]


@pytest.mark.parametrize("sign", [1, -1])
def test_mean_rounds_half_away_from_zero_to_ten_decimals(spark, sign):
    records = [{"value": sign * 0.0001}] + [{"value": 0}] * 127
    monthly_df = resample_monthly(make_input_df(spark, "observations", records))
    assert rows(monthly_df, "mean_value") == [(sign * 0.0000007813,)]


def test_cpi_12m_compounds_over_twelve_row_window(spark):
    ones = [1.0] * 6
    cases = {
        "complete": (ones + ones, 12.68),
        "skips a month that no series has": (ones + [None] + ones, 12.68),
        "lacks only inflation in a month": (ones + [None] + ones, None),
        "holds a total collapse": (ones + [-100] + ones[1:], None),
        "ends on an exact half": ([0] * 11 + [1.005], 1.01),
        "ends on a negative half": ([0] * 11 + [-0.125], -0.13),
    }
    records = [
        {"economy_id": 2, "indicator": "unlisted", "obs_date": month(6), "value": 1}
    ]
    for economy_id, (values, _) in enumerate(cases.values()):
        records += make_monthly_observations(values, economy_id=economy_id)
    latest_rates = collect_ordered_column(
        panel.select_latest_months(build_aligned_panel(spark, records), 1),
        "economy_id",
        "cpi_12m",
    )
    assert dict(zip(cases, latest_rates)) == {
        name: rate for name, (_, rate) in cases.items()
    }


def test_percent_change_is_null_for_zero_base_and_flips_sign_for_negative_base(spark):
    result = panel.macro_panel(
        build_aligned_panel(
            spark, make_monthly_observations([2, 3, 0, 5, -1, 1, 8, 8.0004])
        )
    )
    assert collect_by_period(result, "cpi_mom") == [
        None,
        50,
        -100,
        None,
        -120,
        -200,
        700,
        0.01,
    ]


def test_moving_average_ignores_nulls_and_rounds_half_away_from_zero(spark):
    records = make_monthly_observations([1, None, 4, 7]) + make_monthly_observations(
        [1] * 4, indicator="gpi"
    )
    records += make_monthly_observations([-2.34, -2.35], indicator="policy_rate")
    result = panel.moving_averages(build_aligned_panel(spark, records)).toArrow()
    assert collect_by_period(result, "cpi_ma3") == [1, 1, 2.5, 5.5]
    assert collect_by_period(result, "policy_rate_ma3") == [-2.34, -2.35, -2.35, -2.35]


def test_retention_filter_applies_after_compounding_and_before_changes(spark):
    retained_df = build_aligned_panel(
        spark, make_monthly_observations([1] * 21, year=2013), date(2024, 7, 15)
    )
    assert rows(panel.macro_panel(retained_df), "period", "cpi_12m", "cpi_mom") == [
        (date(2014, 8, 1), 12.68, None),
        (date(2014, 9, 1), 12.68, 0),
    ]


def test_annualized_rate_depends_on_input_precision_and_is_null_on_overflow(spark):
    rates = [
        annualize_rate(lit(rate)) for rate in (0.0437, 0.043739, 99999999.9999, -100.0)
    ]
    assert tuple(spark.range(1).select(*rates).first()) == (11.64, 11.65, None, -100)


def test_accuracy_skips_null_actuals_and_excludes_zero_forecasts_from_percentage_error(
    spark,
):
    pairs_df = spark.sql("""
        SELECT 1 AS economy_id, DATE '2023-01-01' AS period, 'cpi_12m' AS indicator, *
        FROM VALUES (4d, 5d), (0d, 2d), (5d, NULL) AS pairs (forecast, actual)
        """)
    accuracy_df = forecasts.forecast_accuracy(forecasts.with_errors(pairs_df))
    assert rows(accuracy_df, "n_periods", "mae", "mean_abs_error_pct") == [(2, 1.5, 25)]


@pytest.mark.parametrize("keys", [(), ("economy_id", "series_group")])
def test_marts_support_custom_entity_keys(spark, keys):
    records = make_monthly_observations([1, 2]) + make_monthly_observations(
        [3, 6], economy_id=2
    )
    monthly_df = pivot_indicators(
        make_input_df(spark, "observations", records), keys=keys
    )
    result = panel.macro_panel(panel.align_indicators(monthly_df, RUN_DATE, keys), keys)
    expected = (
        [(1, None), (2, 100), (3, None), (6, 100)] if keys else [(2, None), (4, 100)]
    )
    assert rows(result, "cpi", "cpi_mom") == expected


def test_unknown_series_group_raises(spark):
    with pytest.raises(ValueError, match="unknown series group"):
        stage_series(make_input_df(spark, "observations", []), "Inflation")
