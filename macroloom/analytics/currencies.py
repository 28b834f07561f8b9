"""Exchange rate analytics: cross rates, volatility and pass-through to inflation."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    datediff,
    log,
    posexplode,
    stddev_samp,
    when,
    year,
)

from macroloom.domain import BUSINESS_DAYS, ECONOMY_KEYS
from macroloom.functions.aggregates import correlation, exact_mean, indicator_value
from macroloom.functions.windows import value_at_month_offset
from macroloom.operators.order_statistics import with_group_median
from macroloom.operators.resample import pivot_means
from macroloom.operators.staging import stage_indicators
from macroloom.storage import materialize


def compute_cross_rates(observations: DataFrame) -> DataFrame:
    """Compare each economy's implied USD-per-EUR rate with the daily median across economies."""
    daily_quotes = _get_valid_fx_quotes(observations).groupBy(*ECONOMY_KEYS, "obs_date")
    implied_rate = exact_mean(indicator_value("fx_eur")) / exact_mean(
        indicator_value("fx_usd")
    )
    cross_rates = materialize(
        daily_quotes.agg(implied_rate.alias("cross_rate")).dropna(), "cross_rates"
    )
    return with_group_median(
        cross_rates, ["obs_date"], "cross_rate", "consensus"
    ).select(
        *cross_rates.columns,
        "consensus",
        (col("cross_rate") / col("consensus")).alias("ratio"),
    )


def compute_volatility(observations: DataFrame, max_gap_days: int = 5) -> DataFrame:
    """Compute annualised volatility and maximum drawdown, in percent, per series and year."""
    daily_quotes = _get_valid_fx_quotes(observations).groupBy("series_id", "obs_date")
    series_window = Window.partitionBy("series_id").orderBy("obs_date")
    ytd_window = Window.partitionBy("series_id", "year").orderBy("obs_date")
    within_max_gap = (
        datediff("obs_date", F.lag("obs_date").over(series_window)) <= max_gap_days
    )
    log_return = when(
        within_max_gap, log(col("quote") / F.lag("quote").over(series_window))
    )
    return (
        daily_quotes.agg(F.max("value").cast("double").alias("quote"))
        .withColumns({"year": year("obs_date"), "log_return": log_return})
        .withColumn(
            "drawdown", 100 * (1 - col("quote") / F.max("quote").over(ytd_window))
        )
        .groupBy("series_id", "year")
        .agg(
            count("log_return").alias("n_returns"),
            (stddev_samp("log_return") * 100 * math.sqrt(BUSINESS_DAYS)).alias(
                "volatility"
            ),
            F.max("drawdown").alias("max_drawdown"),
        )
    )


def compute_inflation_lead_lag(
    observations: DataFrame, max_lag: int = 12, min_pairs: int = 24
) -> DataFrame:
    """Correlate monthly USD returns with inflation 0 to `max_lag` months later."""
    monthly = pivot_means(observations, "fx_usd", "cpi").withColumns(
        {
            "fx_usd": when(col("fx_usd") > 0, col("fx_usd")),
            "cpi": when(col("cpi") > -100, col("cpi")),
        }
    )
    fx_returns = monthly.select(
        *ECONOMY_KEYS,
        (col("fx_usd") / value_at_month_offset("fx_usd", ECONOMY_KEYS, -1) - 1).alias(
            "move"
        ),
        array(
            *[
                value_at_month_offset("cpi", ECONOMY_KEYS, lag)
                for lag in range(max_lag + 1)
            ]
        ).alias("later"),
    )
    return (
        fx_returns.filter(col("move").isNotNull())
        .select(*ECONOMY_KEYS, "move", posexplode("later").alias("lag_months", "cpi"))
        .groupBy(*ECONOMY_KEYS, "lag_months")
        .agg(
            count("cpi").alias("n_pairs"),
            correlation(col("move"), col("cpi"), min_pairs).alias("correlation"),
        )
    )


def _get_valid_fx_quotes(observations: DataFrame) -> DataFrame:
    return stage_indicators(observations, "fx_usd", "fx_eur").filter(col("value") > 0)
