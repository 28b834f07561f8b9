"""Inflation over calendar periods. Unlike in the panel, missing months are never skipped."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    create_map,
    date_sub,
    exp,
    explode,
    lag,
    lit,
    log,
    posexplode,
    trunc,
    when,
    year,
)

from macroloom.domain import ECONOMY_KEYS, PRICE_INDICES
from macroloom.functions.aggregates import exact_mean, latest_value
from macroloom.functions.dates import month_number
from macroloom.functions.numbers import round_half_away, null_on_overflow
from macroloom.functions.rates import compound_rates, growth_factor
from macroloom.functions.windows import (
    period_window,
    calendar_month_window,
    compound_months,
)
from macroloom.operators.joins import asof_join, broadcast_if_small, lookup_join
from macroloom.operators.order_statistics import medians_from_positions, value_positions
from macroloom.operators.resample import (
    ECONOMY_INDICATOR,
    monthly_inflation,
    monthly_means,
    pivot_indicators,
    pivot_means,
)
from macroloom.operators.staging import stage_indicators, stage_series
from macroloom.storage import materialize


def compound_year_to_date(observations: DataFrame) -> DataFrame:
    """Compound year-to-date inflation. A missing month makes the rest of that year null."""
    ytd_window = Window.partitionBy(*ECONOMY_KEYS, year("period")).orderBy("period")
    cpi_ytd = compound_rates(col("cpi"), F.month("period"), ytd_window)
    return pivot_means(observations, "cpi").withColumn("cpi_ytd", cpi_ytd)


def period_rollup(observations: DataFrame) -> DataFrame:
    """Roll up to quarters and years: compounded inflation, mean USD rate and period-end levels."""
    agg_rules = {
        "cpi": exact_mean,
        "fx_usd": exact_mean,
        "policy_rate": latest_value,
        "delinquency": latest_value,
    }
    period_starts = create_map(
        lit("quarter"), trunc("period", "quarter"), lit("year"), trunc("period", "year")
    )
    expected_months = when(col("grain") == "quarter", 3).otherwise(12)
    return (
        pivot_indicators(observations, agg_rules)
        .select("*", explode(period_starts).alias("grain", "period_start"))
        .groupBy(*ECONOMY_KEYS, "grain", "period_start")
        .agg(
            count("*").alias("n_months"),
            compound_rates(col("cpi"), expected_months).alias("cpi"),
            avg("fx_usd").alias("fx_usd"),
            latest_value(col("policy_rate"), "period").alias("policy_rate"),
            latest_value(col("delinquency"), "period").alias("delinquency"),
        )
    )


def price_index_chain(observations: DataFrame) -> DataFrame:
    """Chain monthly rates into index levels, restarting from base 100 after a missing month."""
    rates = monthly_means(stage_indicators(observations, *PRICE_INDICES)).filter(
        "value > -100"
    )
    indicator_window = period_window(ECONOMY_INDICATOR)
    month = month_number("period")
    is_chain_start = ~lag(month).over(indicator_window).eqNullSafe(month - 1)
    chain_window = period_window([*ECONOMY_INDICATOR, "chain_start"])
    # Sum in log space so a long chain can recover after its level overflows or underflows a double.
    level = null_on_overflow(
        100 * exp(F.sum(log(growth_factor(col("value")))).over(chain_window))
    )
    return (
        rates.withColumn("chain_start", when(is_chain_start, col("period")))
        .withColumn("chain_start", F.max("chain_start").over(indicator_window))
        .select(*ECONOMY_INDICATOR, "period", "chain_start", level.alias("index_level"))
    )


def range_compound(
    ranges: DataFrame, catalog: DataFrame, observations: DataFrame
) -> DataFrame:
    """Compute the growth `factor` of a price or daily rate series over each requested date range.

    Prefix sums are computed once per series and differenced at each range's endpoints. The cost
    scales with observations plus ranges, regardless of range length or repetition.
    """
    eligible_series = catalog.filter(
        col("indicator").isin(*PRICE_INDICES, "daily_rate")
    )
    eligible_ranges = lookup_join(
        ranges, eligible_series.select("series_id"), ["series_id"], "left_semi"
    )
    is_valid_range = col("start_date") <= col("end_date")
    bounds = [
        when(is_valid_range, day)
        for day in (date_sub("start_date", 1), col("end_date"))
    ]
    exploded_bounds = posexplode(array(*bounds)).alias("is_end", "obs_date")
    endpoints = materialize(
        eligible_ranges.select("range_id", "series_id", exploded_bounds), "range_ends"
    )

    observation_keys = ["series_id", "obs_date"]
    log_factors = (
        stage_series(observations)
        .groupBy(*observation_keys)
        .agg(log(growth_factor(F.max("value"))).alias("log_factor"))
        .join(endpoints.select("series_id").distinct(), "series_id", "left_semi")
    )
    cumulative_window = Window.partitionBy("series_id").orderBy("obs_date")
    prefix_sums = {
        "n_points": count("*").over(cumulative_window),
        "n_usable": count("log_factor").over(cumulative_window),
        "log_factor": F.sum("log_factor").over(cumulative_window),
    }
    lookup_dates = endpoints.select(*observation_keys).dropna().distinct()
    endpoint_totals = asof_join(
        lookup_dates, log_factors.withColumns(prefix_sums), ["series_id"], "obs_date"
    )

    sign = 2 * col("is_end") - 1
    range_totals = (
        lookup_join(endpoints, endpoint_totals, observation_keys, "left")
        .groupBy("range_id", "series_id")
        .agg(
            *[F.sum(sign * coalesce(name, lit(0))).alias(name) for name in prefix_sums]
        )
    )
    all_points_valid = (col("n_points") > 0) & (col("n_usable") == col("n_points"))
    factor = when(all_points_valid, null_on_overflow(exp("log_factor")))
    return range_totals.select(
        "range_id", "series_id", "n_points", factor.alias("factor")
    )


def seasonal_adjustment(observations: DataFrame) -> DataFrame:
    """Apply classical additive decomposition to monthly inflation, with a centred 2 x 12 trend."""
    left_window = calendar_month_window(ECONOMY_KEYS, -6, 5)
    right_window = calendar_month_window(ECONOMY_KEYS, -5, 6)
    is_complete = count("cpi").over(left_window) + count("cpi").over(right_window) == 24
    trend = when(
        is_complete,
        (F.sum("cpi").over(left_window) + F.sum("cpi").over(right_window)) / 24,
    )

    month_of_year_window = Window.partitionBy(*ECONOMY_KEYS, F.month("period"))
    effect_cols = {
        "effect": avg(col("cpi") - col("trend")).over(month_of_year_window),
        "is_first_year": col("period") == F.min("period").over(month_of_year_window),
    }
    economy_window = Window.partitionBy(*ECONOMY_KEYS)
    deduped_effect = when(col("is_first_year"), col("effect"))
    seasonal = when(
        count(deduped_effect).over(economy_window) == 12,
        col("effect") - avg(deduped_effect).over(economy_window),
    )
    return (
        monthly_inflation(observations)
        .withColumn("trend", trend)
        .withColumns(effect_cols)
        .withColumn("seasonal", seasonal)
        .withColumn("adjusted", col("cpi") - col("seasonal"))
        .drop(*effect_cols)
    )


def inflation_ranking(observations: DataFrame) -> DataFrame:
    """Rank economies by 12-month inflation in each month and include that month's median."""
    cpi_12m = compound_months("cpi", ECONOMY_KEYS, -11, 0).alias("cpi_12m")
    rates = (
        monthly_inflation(observations)
        .select(*ECONOMY_KEYS, "period", cpi_12m)
        .dropna()
    )
    rates = materialize(
        rates.withColumn("cpi_12m", round_half_away(col("cpi_12m"))), "inflation"
    )
    positions = materialize(value_positions(rates, ["period"], "cpi_12m"), "positions")
    medians = medians_from_positions(positions, ["period"], "cpi_12m", "median_cpi_12m")
    rates_with_positions = rates.join(
        broadcast_if_small(positions), ["period", "cpi_12m"]
    )
    return lookup_join(rates_with_positions, medians, ["period"]).select(
        *rates.columns,
        (col("n_total") - col("n_below") - col("n_equal") + 1).alias("inflation_rank"),
        col("n_total").alias("n_economies"),
        "median_cpi_12m",
    )
