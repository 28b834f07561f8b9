"""Interest rate analytics: policy rate gaps, real rates and policy cycles."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, max_by, min_by, when

from macroloom.domain import ECONOMY_KEYS
from macroloom.functions.aggregates import exact_mean
from macroloom.functions.rates import annualize_rate, real_rate
from macroloom.functions.windows import compound_months, run_number
from macroloom.operators.forecasts import monthly_forecasts
from macroloom.operators.joins import asof_join
from macroloom.operators.resample import pivot_means
from macroloom.operators.staging import stage_indicators


def policy_meetings(observations: DataFrame) -> DataFrame:
    """Return one row per economy and `meeting_date`, with its `rate` and `previous_rate`."""
    meetings = (
        stage_indicators(observations, "policy_rate")
        .groupBy(*ECONOMY_KEYS, col("obs_date").alias("meeting_date"))
        .agg(F.max("value").alias("rate"))
    )
    meeting_window = Window.partitionBy(*ECONOMY_KEYS).orderBy("meeting_date")
    return meetings.withColumn("previous_rate", lag("rate").over(meeting_window))


def policy_rate_gap(observations: DataFrame) -> DataFrame:
    """Compute each day's annualised overnight rate minus the policy target as of that day."""
    overnight_rates = (
        stage_indicators(observations, "daily_rate")
        .groupBy(*ECONOMY_KEYS, "obs_date")
        .agg(annualize_rate(exact_mean(col("value"))).alias("annual_rate"))
    )
    policy_targets = policy_meetings(observations).select(
        *ECONOMY_KEYS,
        col("meeting_date").alias("obs_date"),
        col("meeting_date").alias("policy_date"),
        col("rate").cast("double").alias("policy_rate"),
    )
    joined = asof_join(overnight_rates, policy_targets, ECONOMY_KEYS, "obs_date")
    return joined.withColumn("gap", col("annual_rate") - col("policy_rate"))


def real_interest_rate(observations: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Adjust each month's annualised overnight rate for trailing and for expected inflation."""
    monthly = (
        pivot_means(observations, "daily_rate", "cpi")
        .withColumn("trailing", compound_months("cpi", ECONOMY_KEYS, -11, 0))
        .filter(col("daily_rate").isNotNull())
        .withColumn("annual_rate", annualize_rate(col("daily_rate")))
    )
    return monthly.join(
        monthly_forecasts(forecasts), [*ECONOMY_KEYS, "period"], "left"
    ).select(
        *ECONOMY_KEYS,
        "period",
        "annual_rate",
        col("forecast").alias("expected"),
        real_rate(col("annual_rate"), col("trailing")).alias("real_trailing"),
        real_rate(col("annual_rate"), col("forecast")).alias("real_expected"),
    )


def policy_cycles(observations: DataFrame) -> DataFrame:
    """Group rate changes into tightening and easing cycles. A rate hold does not end a cycle."""
    is_hike = col("rate") > col("previous_rate")
    meeting_window = Window.partitionBy(*ECONOMY_KEYS).orderBy("meeting_date")
    return (
        policy_meetings(observations)
        .filter(col("rate") != col("previous_rate"))
        .withColumn("direction", when(is_hike, "tightening").otherwise("easing"))
        .withColumn("cycle", run_number(col("direction"), meeting_window))
        .groupBy(*ECONOMY_KEYS, "cycle")
        .agg(
            F.min("meeting_date").alias("start_date"),
            F.max("meeting_date").alias("end_date"),
            F.min("direction").alias("direction"),
            count("*").alias("n_moves"),
            min_by("previous_rate", "meeting_date").alias("rate_before"),
            max_by("rate", "meeting_date").alias("rate_after"),
        )
        .drop("cycle")
    )
