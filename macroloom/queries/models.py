"""Queries that fit models per series, per economy, or across all economies."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from macroloom.models import filters, regimes, regressions
from macroloom.models.clusters import cluster_economies
from macroloom.models.factor import fit_common_factor
from macroloom.models.nowcast import nowcast_inflation
from macroloom.models.peers import find_nearest_peers
from macroloom.models.policy_moves import classify_moves
from macroloom.models.profiles import build_inflation_profiles
from macroloom.models.shocks import shock_responses
from macroloom.sinks.store import Store
from macroloom.sources.tables import load

# First month of the three-year window over which economies are compared.
PROFILE_START = date(2022, 1, 1)


def exponential_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the smoothed level, slope and one-step-ahead forecast of each series."""
    return filters.exponential_smoothing(load(spark, data_dir, "observations"))


def trend_cycle_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each series into trend and cycle components."""
    return filters.decompose_trend_cycle(load(spark, data_dir, "observations"))


def forecast_bias_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of realised on expected inflation for each economy."""
    forecasts = load(spark, data_dir, "forecasts")
    return regressions.forecast_bias(forecasts, load(spark, data_dir, "observations"))


def inflation_ar_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest an autoregressive inflation model, refitting it each month on prior data."""
    return regressions.autoregression_backtest(load(spark, data_dir, "observations"))


def inflation_peers(
    spark: SparkSession, data_dir: str, start: date = PROFILE_START
) -> DataFrame:
    """Find each economy's five nearest neighbours by inflation profile."""
    return find_nearest_peers(
        build_inflation_profiles(load(spark, data_dir, "observations"), start)
    )


def inflation_common_factor(
    spark: SparkSession, data_dir: str, start: date = PROFILE_START
) -> DataFrame:
    """Estimate each economy's loading on the common inflation factor."""
    profiles = build_inflation_profiles(load(spark, data_dir, "observations"), start)
    return fit_common_factor(profiles, Store.scratch(spark))


def economy_clusters(
    spark: SparkSession, data_dir: str, start: date = PROFILE_START
) -> DataFrame:
    """Group economies into four clusters by inflation profile."""
    profiles = build_inflation_profiles(load(spark, data_dir, "observations"), start)
    return cluster_economies(profiles, Store.scratch(spark))


def inflation_nowcast(
    spark: SparkSession, data_dir: str, holdout_start: date = date(2024, 1, 1)
) -> DataFrame:
    """Nowcast inflation for each holdout month from indicators that are released earlier."""
    observations = load(spark, data_dir, "observations")
    return nowcast_inflation(observations, Store.scratch(spark), holdout_start)


def policy_move_classifier(
    spark: SparkSession, data_dir: str, holdout_start: date = date(2023, 1, 1)
) -> DataFrame:
    """Return the predicted and actual rate move for each policy meeting in the holdout set."""
    observations = load(spark, data_dir, "observations")
    return classify_moves(observations, Store.scratch(spark), holdout_start)


def inflation_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect low- and high-volatility inflation regimes per economy, with their forecast errors."""
    observations = load(spark, data_dir, "observations")
    return regimes.detect_inflation_regimes(
        observations, load(spark, data_dir, "forecasts")
    )


def policy_shock_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate responses of prices, USD rate, spread and delinquency to a policy rate shock."""
    return shock_responses(load(spark, data_dir, "observations"))
