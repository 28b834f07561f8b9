"""Dashboard metrics derived from the aligned monthly indicators."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lag, max_by, year

from macroloom.domain import ECONOMY_KEYS
from macroloom.functions.aggregates import correlation
from macroloom.functions.rates import percent_change
from macroloom.functions.windows import period_window
from macroloom.operators.forecasts import filter_closed_horizons
from macroloom.operators.panel import select_latest_months
from macroloom.operators.resample import PANEL_RULES


def recent_panel(aligned: DataFrame, months: int = 24) -> DataFrame:
    """Return inflation, the policy rate and the USD rate for each economy's latest months."""
    recent = select_latest_months(aligned, months)
    return recent.select(
        *ECONOMY_KEYS, "period", "recency", "cpi", "policy_rate", "fx_usd"
    )


def latest_values(aligned: DataFrame) -> DataFrame:
    """Return each indicator's latest value and percent change from the previous panel month."""
    lag_cols = {
        f"{name}_before": lag(name).over(period_window(ECONOMY_KEYS))
        for name in PANEL_RULES
    }
    stack_args = ", ".join(f"'{name}', {name}, {name}_before" for name in PANEL_RULES)
    unpivot_expr = (
        f"stack({len(PANEL_RULES)}, {stack_args}) as (indicator, value, previous_value)"
    )
    latest = (
        aligned.withColumns(lag_cols)
        .selectExpr(*ECONOMY_KEYS, "period", unpivot_expr)
        .filter(col("value").isNotNull())
        .groupBy(*ECONOMY_KEYS, "indicator")
        .agg(
            F.max("period").alias("period"),
            max_by("value", "period").alias("value"),
            max_by("previous_value", "period").alias("previous_value"),
        )
    )
    change_pct = percent_change(col("value"), col("previous_value"))
    return latest.withColumn("change_pct", change_pct)


def credit_comparison(aligned: DataFrame) -> DataFrame:
    """Return household delinquency and the lending spread by month."""
    return aligned.select(*ECONOMY_KEYS, "period", "delinquency", "spread")


def compute_rate_spread_correlation(aligned: DataFrame) -> DataFrame:
    """Correlate the lending spread with the policy rate over months where both are non-null."""
    rate = col("policy_rate")
    spread = col("spread")
    return aligned.groupBy(*ECONOMY_KEYS).agg(
        count_if(rate.isNotNull() & spread.isNotNull()).alias("n_pairs"),
        correlation(rate, spread).alias("correlation"),
    )


def get_recent_forecast_errors(
    forecast_pairs: DataFrame, horizons: int = 12
) -> DataFrame:
    """Return forecasts, actuals and errors for each economy's latest closed horizons."""
    return select_latest_months(
        filter_closed_horizons(forecast_pairs), horizons
    ).select(
        *ECONOMY_KEYS, "period", "recency", "forecast", "actual", "error", "error_pct"
    )


def build_mart_overview(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Join monthly headline metrics with the USD moving average and annual forecast accuracy."""
    month_keys = [*ECONOMY_KEYS, "period"]
    metric_cols = ["cpi", "cpi_12m", "policy_rate", "fx_usd", "fx_usd_yoy"]
    return (
        marts["macro_panel"]
        .withColumn("year", year("period"))
        .join(marts["moving_averages"], month_keys, "left")
        .join(marts["forecast_accuracy"], [*ECONOMY_KEYS, "year"], "left")
        .select(*month_keys, *metric_cols, "fx_usd_ma3", "mae", "n_periods")
    )
