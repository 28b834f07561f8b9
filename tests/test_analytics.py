"""Test each analytics query on small synthetic inputs with hand-computed expected results."""

import math
from datetime import date, datetime, timezone
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from macroloom.queries.registry import QUERIES
from macroloom.schemas import INPUT_TABLES
from tests.support import (
    make_arrow_table,
    timestamp_at_hour,
    month,
    make_monthly_observations,
    rows,
)


@pytest.fixture
def run(spark, tmp_path):
    """Provide a query runner that returns selected columns, rounded to six decimal places."""

    def round_numeric(value):
        return round(float(value), 6) if isinstance(value, (float, Decimal)) else value

    def run_query(name, columns, observations=(), **tables):
        tables["observations"] = observations
        for table in INPUT_TABLES:
            pq.write_table(
                make_arrow_table(table, tables.get(table, [])),
                tmp_path / f"{table}.parquet",
            )
        result_rows = rows(QUERIES[name](spark, str(tmp_path)), *columns.split())
        return [tuple(map(round_numeric, row)) for row in result_rows]

    return run_query


def day(number):
    return date(2023, 1, number)


def make_daily_observations(values, **columns):
    return [
        {"obs_date": day(n), "value": value, **columns} for n, value in values.items()
    ]


def make_monthly_surveys(medians, **columns):
    return [
        {"survey_date": month(n), "median": x, **columns} for n, x in medians.items()
    ]


def test_ytd_compounding_stops_at_gap_and_resets_in_january(run):
    points = make_monthly_observations([10, 10, None, 10] + [None] * 8 + [5])
    actual = run("compound_ytd", "period cpi_ytd", points)
    assert actual == [(month(0), 10), (month(1), 21), (month(3), None), (month(12), 5)]


def test_rollup_compounds_quarterly_and_annual_rates(run):
    points = make_monthly_observations([10, 10, 0, 100, 0, 0, -50, 0, 0, 0, 0, 10])
    actual = run("period_rollup", "grain period_start cpi", points)
    assert [cpi for _, _, cpi in actual] == [21, 100, -50, 10, 33.1]


def test_price_index_chain_restarts_after_missing_month(run):
    actual = run(
        "price_index_chain",
        "chain_start index_level",
        make_monthly_observations([10, 10, -100, 50]),
    )
    assert actual == [(month(0), 110), (month(0), 121), (month(3), 150)]


def test_range_factor_equals_product_of_subrange_factors(run):
    ranges = [(0, 2), (0, 0), (1, 2), (2, 3), (2, 0)]
    actual = run(
        "range_compound",
        "range_id n_points factor",
        make_monthly_observations([10, 100, -50, -100]),
        series_catalog=[{}],
        fetch_ranges=[
            {"start_date": month(start), "end_date": month(end)}
            for start, end in ranges
        ],
    )
    assert actual == [(1, 3, 1.1), (2, 1, 1.1), (3, 2, 1), (4, 2, None), (5, 0, None)]


def test_seasonal_adjustment_separates_zero_sum_seasonality_from_trend(run):
    seasonal = [3, -1, -2] + [0] * 9
    points = make_monthly_observations([n / 10 + seasonal[n % 12] for n in range(24)])
    actual = run("seasonal_adjustment", "period seasonal adjusted", points)
    assert actual == [(month(n), seasonal[n % 12], n / 10) for n in range(24)]


def test_tied_economies_share_a_rank(run):
    initial_cpi = {1: 7, 2: 7, 3: 2, 4: 1}
    points = [
        p
        for e, x in initial_cpi.items()
        for p in make_monthly_observations([x] + [0] * 11, economy_id=e)
    ]
    actual = run(
        "inflation_ranking", "economy_id inflation_rank median_cpi_12m", points
    )
    assert actual == [(1, 1, 4.5), (2, 1, 4.5), (3, 3, 4.5), (4, 4, 4.5)]


def test_pct_change_lags_by_row_and_requires_nonzero_base(run):
    actual = run(
        "pct_change", "period mom", make_monthly_observations([2, None, 3, 0, 1])
    )
    assert [mom for _, mom in actual] == [None, 50, -100, None]


def test_gaps_are_forward_filled_only(run):
    points = make_monthly_observations(
        [None, 5, None, None, 6, None], indicator="spread"
    )
    actual = run("monthly_gap_fill", "period value months_stale", points)
    assert actual == [
        (month(1), 5, 0),
        (month(2), 5, 1),
        (month(3), 5, 2),
        (month(4), 6, 0),
    ]


def test_revision_validity_intervals_are_contiguous(run):
    updates = [(0, 1), (1, 1), (2, 9), (2, None), (3, 1)]
    records = [
        {"received_at": timestamp_at_hour(hour), "value": value}
        for hour, value in updates
    ]
    actual = run(
        "revision_history",
        "version_no value valid_from valid_to",
        series_records=records,
    )
    assert actual == [
        (1, 1, timestamp_at_hour(0), timestamp_at_hour(2)),
        (2, None, timestamp_at_hour(2), timestamp_at_hour(3)),
        (3, 1, timestamp_at_hour(3), None),
    ]


def test_vintage_includes_only_previously_ingested_rows(run):
    load_times = {
        1: datetime(2025, 3, 31, 23, tzinfo=timezone.utc),
        3: timestamp_at_hour(-1),
        8: None,
    }
    points = [
        {"obs_date": month(26), "value": x, "ingested_at": ts}
        for x, ts in load_times.items()
    ]
    actual = run("panel_vintages", "vintage value_then value_now", points)
    assert actual == [(date(2025, 4, 1), 1, 4), (date(2025, 7, 1), 2, 4)]


def test_policy_rate_gap_uses_rate_as_of_observation_date(run):
    points = make_daily_observations({1: 0, 5: 0.05}, indicator="daily_rate")
    points += make_daily_observations({2: 13, 6: 99}, indicator="policy_rate")
    actual = run("policy_rate_gap", "obs_date annual_rate gap", points)
    assert actual == [(day(1), 0, None), (day(5), 13.42, 0.42)]


def test_real_rates_use_exact_fisher_equation(run):
    points = make_monthly_observations([25] + [0] * 11)
    points += [{"obs_date": month(11), "indicator": "daily_rate", "value": 0}]
    surveys = make_monthly_surveys({11: 100})
    actual = run(
        "real_interest_rate", "real_trailing real_expected", points, forecasts=surveys
    )
    assert actual == [(-20, -50)]


def test_rate_hold_does_not_end_policy_cycle(run):
    points = make_monthly_observations([5, 6, 6, 7, 4], indicator="policy_rate")
    assert run(
        "policy_cycles", "start_date direction n_moves rate_before rate_after", points
    ) == [
        (month(1), "tightening", 2, 5, 7),
        (month(4), "easing", 1, 7, 4),
    ]


def test_cross_rates_are_compared_with_median(run):
    points = [
        point
        for economy, quotes in {1: (2, 2), 2: (5, 15)}.items()
        for indicator, quote in zip(("fx_usd", "fx_eur"), quotes)
        for point in make_daily_observations(
            {1: quote}, economy_id=economy, indicator=indicator
        )
    ]
    assert run("fx_cross_rate", "cross_rate consensus ratio", points) == [
        (1, 2, 0.5),
        (3, 2, 1.5),
    ]


def test_volatility_skips_long_gaps_but_drawdown_does_not(run):
    points = make_daily_observations({1: 4, 2: 8, 3: 4, 20: 2}, indicator="fx_usd")
    volatility = round(100 * math.log(2) * math.sqrt(2 * 252), 6)
    actual = run("fx_volatility", "n_returns volatility max_drawdown", points)
    assert actual == [(2, volatility, 75)]


def test_lead_lag_correlation_identifies_fx_to_inflation_lag(run):
    fx_increases = [n * n % 7 < 2 for n in range(30)]
    points = make_monthly_observations(
        [2 ** sum(fx_increases[: n + 1]) for n in range(30)], indicator="fx_usd"
    )
    points += make_monthly_observations([None, None, *fx_increases])
    actual = run("fx_inflation_lead_lag", "lag_months n_pairs correlation", points)
    assert [row for row in actual if row[2] == 1] == [(2, 29, 1)] and actual[12] == (
        12,
        19,
        None,
    )


def test_rolling_correlations_require_six_months_and_nonzero_variance(run):
    points = make_monthly_observations(range(6)) + make_monthly_observations(
        range(0, -12, -2), indicator="policy_rate"
    )
    points += make_monthly_observations([3] * 6, indicator="fx_usd")
    actual = run("rolling_correlation", "period policy_cpi cpi_fx", points)
    assert actual[4:] == [(month(4), None, None), (month(5), -1, None)]


def test_indicator_correlations_require_twelve_overlapping_months(run):
    series = {"a": [1, 0, 0] * 4, "b": [0, 1, 0] * 4, "c": [2] * 12, "d": range(11)}
    points = [
        p
        for name, values in series.items()
        for p in make_monthly_observations(values, indicator=name)
    ]
    actual = run(
        "indicator_correlations", "indicator_a indicator_b correlation", points
    )
    assert actual == [("a", "b", -0.5), ("a", "c", None), ("b", "c", None)]


def test_survey_matching_trailing_inflation_is_flagged(run):
    points = make_monthly_observations([1] * 23)
    surveys = make_monthly_surveys(dict.fromkeys(range(11, 23), 12.69))
    columns = "n_trailing trailing_matches n_forward suspect"
    assert run("forecast_mirror_check", columns, points, forecasts=surveys) == [
        (12, 12, 0, True)
    ]


def test_forecast_skill_compares_survey_with_prior_year_baseline(run):
    points = make_monthly_observations([2] + [0] * 11 + [10] + [0] * 11)
    columns = "survey_mae naive_mae mae_ratio survey_wins"
    assert run(
        "forecast_skill", columns, points, forecasts=make_monthly_surveys({11: 12})
    ) == [(2, 8, 0.25, 1)]


def test_forecasts_are_scored_over_their_horizon_window(run):
    points = make_monthly_observations([99, 10, 10, 0, 0])
    surveys = make_monthly_surveys({0: 20, 1: 17, 2: 0}, horizon="3m")
    actual = run(
        "forecast_accuracy_by_horizon",
        "n_scored bias mae rmse",
        points,
        forecasts=surveys,
    )
    assert actual == [(2, -3, 4, 5)]


def test_policy_forecasts_are_scored_only_for_completed_years(run):
    points = make_monthly_observations(
        [None] * 10 + [6, None, 9], indicator="policy_rate"
    )
    surveys = make_monthly_surveys({2: 8}, indicator="policy_rate", horizon="2023")
    surveys += make_monthly_surveys({2: 8}, indicator="policy_rate", horizon="2024")
    actual = run(
        "policy_forecast_accuracy", "months_ahead bias mae", points, forecasts=surveys
    )
    assert actual == [(9, -2, 2)]


def test_forecast_revisions_use_first_write_of_each_survey(run):
    entries = [
        (1, 4, None),
        (15, 9, None),
        (15, 5, timestamp_at_hour(0)),
        (15, 8, timestamp_at_hour(1)),
        (29, 7, None),
    ]
    surveys = [
        {"survey_date": day(n), "median": x, "ingested_at": ts} for n, x, ts in entries
    ]
    actual = run(
        "forecast_revisions", "streak change_last change_4w", forecasts=surveys
    )
    assert actual == [(0, None, None), (1, 1, None), (2, 2, 3)]


def test_smoothing_updates_level_and_slope(run):
    actual = run(
        "exponential_smoothing",
        "level slope forecast",
        make_monthly_observations([10, 20, None, 30]),
    )
    assert actual == [(10, 0, None), (15, 0.5, 10), (22.75, 1.225, 15.5)]


def test_bias_regression_recovers_intercept_and_slope(run):
    points = make_monthly_observations([0] * 12 + [3] + [0] * 11 + [7] + [0] * 11)
    surveys = make_monthly_surveys({n: 1 if n < 12 else 3 for n in range(24)})
    actual = run(
        "forecast_bias_regression",
        "intercept slope r_squared",
        points,
        forecasts=surveys,
    )
    assert actual == [(1, 2, 1)]


def test_ar_backtest_trains_only_on_prior_observations(run):
    points = make_monthly_observations([1, 4] * 12 + [1, 50])
    assert run("inflation_ar_backtest", "n_train actual predicted", points) == [
        (24, 50, 4)
    ]
