"""Nowcast monthly inflation before its release, using a regression pooled across economies.

Stored values can contain extreme outliers. The model therefore starts from a median anchor that is
robust to one bad input, and learns a bounded correction from each input's deviation from it.
Deviations are scaled by the economy's typical monthly change, which makes them scale-invariant.
"""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    least,
    lit,
    percentile_approx,
    sort_array,
    tanh,
    try_divide,
    when,
    zeroifnull,
)

from macroloom.domain import ECONOMY_KEYS
from macroloom.functions.numbers import soft_clip, median_nonzero_magnitude
from macroloom.functions.windows import calendar_month_window, value_at_month_offset
from macroloom.operators.resample import pivot_means
from macroloom.sinks.store import Store
from macroloom.storage import materialize

# Deviations from the anchor are soft-clipped at this multiple of the typical monthly change.
_CLIP_LIMIT = 8.0
_RIDGE_PENALTY = 1e-3


def nowcast_inflation(
    observations: DataFrame, store: Store, holdout_start: date
) -> DataFrame:
    """Train on the months before `holdout_start` and predict the remaining months.

    Saves a report of the mean absolute errors of the model and a naive previous-month baseline.
    """
    examples = materialize(_build_examples(observations), "examples")
    examples = examples.withColumn("features", array_to_vector("inputs"))
    training = examples.filter(col("period") < holdout_start)
    holdout = examples.filter(col("period") >= holdout_start)
    if training.isEmpty():
        predictions = holdout.withColumn("prediction", lit(0.0))
    else:
        predictions = (
            LinearRegression(regParam=_RIDGE_PENALTY).fit(training).transform(holdout)
        )
    predicted_cpi = (col("anchor") + col("spread") * col("prediction")).alias(
        "predicted"
    )
    estimates = predictions.select(
        *ECONOMY_KEYS, "period", "actual", "naive", predicted_cpi
    )
    errors = estimates.agg(
        count("*").alias("n_months"),
        avg(F.abs(col("predicted") - col("actual"))).alias("model_mae"),
        avg(F.abs(col("naive") - col("actual"))).alias("naive_mae"),
    )
    store.save("reports/nowcast_errors", errors)
    return estimates


def _build_examples(observations: DataFrame) -> DataFrame:
    """Build examples for months with current, previous and mid-month CPI, without target leakage."""
    lag_features = {
        "naive": value_at_month_offset("cpi", ECONOMY_KEYS, -1),
        "year_ago": value_at_month_offset("cpi", ECONOMY_KEYS, -12),
        "usual": percentile_approx("cpi", 0.5).over(
            calendar_month_window(ECONOMY_KEYS, -12, -1)
        ),
        "previous_mid": value_at_month_offset("cpi_mid", ECONOMY_KEYS, -1),
        "previous_fx": value_at_month_offset("fx_usd", ECONOMY_KEYS, -1),
    }
    # Use the smaller of two spread estimates, as one outlier can dominate either in a short history.
    spreads = [
        median_nonzero_magnitude(
            col("cpi") - col("naive"), calendar_month_window(ECONOMY_KEYS, -24, -1)
        ),
        median_nonzero_magnitude(
            col("cpi_mid") - col("previous_mid"),
            calendar_month_window(ECONOMY_KEYS, -23, 0),
        ),
    ]

    def scaled_deviation(col_name: str) -> Column:
        return zeroifnull(
            soft_clip(col(col_name) - col("anchor"), col("spread"), _CLIP_LIMIT)
        )

    anchor = sort_array(array("cpi_mid", "naive", "usual"))[1]
    level_cols = ("cpi_mid", "gpi", "naive", "year_ago", "usual")
    fx_change = zeroifnull(tanh(10 * (try_divide("fx_usd", "previous_fx") - 1)))
    return (
        pivot_means(observations, "cpi", "cpi_mid", "gpi", "fx_usd")
        .withColumn("cpi", when(col("cpi") > -100, col("cpi")))
        .withColumns(lag_features)
        .dropna(subset=["cpi", "naive", "cpi_mid"])
        .withColumns({"anchor": anchor, "spread": least(*map(zeroifnull, spreads))})
        .select(
            *ECONOMY_KEYS,
            "period",
            col("cpi").alias("actual"),
            "naive",
            "anchor",
            "spread",
            array(*map(scaled_deviation, level_cols), fx_change).alias("inputs"),
            scaled_deviation("cpi").alias("label"),
        )
    )
