"""Score twelve-month inflation forecasts against realised inflation over their horizon."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, try_divide, year

from macroloom.domain import ECONOMY_KEYS
from macroloom.functions.aggregates import latest_value
from macroloom.functions.dates import month_start
from macroloom.functions.numbers import SCALE_FACTOR, round_half_away, to_fixed_point
from macroloom.operators.staging import stage_forecasts

SCORED_INDICATOR = "cpi_12m"


def monthly_forecasts(
    forecasts: DataFrame, keys: Sequence[str] = ECONOMY_KEYS
) -> DataFrame:
    """Return each month's `forecast`: the median of its latest twelve-month inflation survey."""
    by_month = stage_forecasts(forecasts).groupBy(
        *keys, month_start("survey_date").alias("period")
    )
    return by_month.agg(latest_value(col("median"), "survey_date").alias("forecast"))


def horizon_join(
    forecasts: DataFrame, aligned: DataFrame, keys: Sequence[str] = ECONOMY_KEYS
) -> DataFrame:
    """Join each monthly forecast to its `actual`, which is null until the horizon has elapsed."""
    actuals = aligned.select(*keys, "period", col("cpi_12m_fwd").alias("actual"))
    return forecasts.join(actuals, [*keys, "period"], "left").select(
        *keys, "period", lit(SCORED_INDICATOR).alias("indicator"), "forecast", "actual"
    )


def with_errors(df: DataFrame) -> DataFrame:
    """Add the signed `error` in points and `error_pct` as a percentage of the forecast."""
    forecast = to_fixed_point(col("forecast"))
    error = to_fixed_point(col("actual")) - forecast
    return df.withColumns(
        {
            "error": round_half_away(error / SCALE_FACTOR),
            "error_pct": round_half_away(try_divide(error * 100, forecast)),
        }
    )


def forecast_vs_actual(
    forecasts: DataFrame, aligned: DataFrame, keys: Sequence[str] = ECONOMY_KEYS
) -> DataFrame:
    """Return each monthly forecast with its actual value and errors."""
    return with_errors(horizon_join(forecasts, aligned, keys))


def filter_closed_horizons(df: DataFrame) -> DataFrame:
    """Keep the forecasts whose `actual` is not null."""
    return df.filter(col("actual").isNotNull())


def forecast_accuracy(df: DataFrame, keys: Sequence[str] = ECONOMY_KEYS) -> DataFrame:
    """Build the accuracy mart: mean absolute errors by the year the forecasts were made."""
    return (
        filter_closed_horizons(df)
        .groupBy(*keys, year("period").alias("year"), "indicator")
        .agg(
            count("*").alias("n_periods"),
            round_half_away(avg(F.abs("error"))).alias("mae"),
            round_half_away(avg(F.abs("error_pct"))).alias("mean_abs_error_pct"),
        )
    )
