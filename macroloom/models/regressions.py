"""Simple linear regressions per economy, computed with Spark's built-in moment aggregates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    least,
    try_divide,
    var_pop,
    when,
)

from macroloom.analytics.surveys import (
    align_forecasts_with_inflation,
    add_realized_inflation,
)
from macroloom.domain import ECONOMY_KEYS
from macroloom.functions.aggregates import correlation
from macroloom.functions.windows import period_window, value_at_month_offset
from macroloom.operators.resample import monthly_inflation

# Differences between compounded values below this threshold are floating-point noise.
_ZERO_TOLERANCE = 1e-9


def forecast_bias(
    forecasts: DataFrame, observations: DataFrame, min_months: int = 24
) -> DataFrame:
    """Regress realised on expected inflation. An unbiased survey has intercept 0 and slope 1."""
    x, y = col("forecast"), col("forward")
    slope = when(F.min(x) < F.max(x), try_divide(covar_pop(x, y), var_pop(x)))
    both_vary = least(F.max(x) - F.min(x), F.max(y) - F.min(y)) >= _ZERO_TOLERANCE
    return (
        add_realized_inflation(align_forecasts_with_inflation(forecasts, observations))
        .filter(y.isNotNull())
        .groupBy(*ECONOMY_KEYS)
        .agg(
            count("*").alias("n_periods"),
            (avg(y) - slope * avg(x)).alias("intercept"),
            slope.alias("slope"),
            when(both_vary, correlation(x, y) ** 2).alias("r_squared"),
        )
        .filter(col("n_periods") >= min_months)
    )


def autoregression_backtest(observations: DataFrame, min_train: int = 24) -> DataFrame:
    """Backtest an AR(1) model of monthly inflation, fitting each prediction on earlier months.

    The moments accumulate over an expanding window, so all refits of an economy take one pass.
    """
    x, y = col("previous"), col("cpi")
    window = period_window(ECONOMY_KEYS).rowsBetween(Window.unboundedPreceding, -1)
    ols_slope = try_divide(covar_pop(x, y).over(window), var_pop(x).over(window))
    slope = when(F.min(x).over(window) < F.max(x).over(window), ols_slope).otherwise(0)
    return (
        monthly_inflation(observations)
        .withColumn("previous", value_at_month_offset("cpi", ECONOMY_KEYS, -1))
        .filter(x.isNotNull())
        .select(
            *ECONOMY_KEYS,
            "period",
            count("*").over(window).alias("n_train"),
            y.alias("actual"),
            (avg(y).over(window) + slope * (x - avg(x).over(window))).alias(
                "predicted"
            ),
        )
        .filter(col("n_train") >= min_train)
    )
