"""Predict policy rate decisions (cut, hold or raise) using a model pooled across economies."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    coalesce,
    col,
    concat,
    count,
    get,
    lit,
    signum,
    transform,
)

from macroloom.analytics.interest import policy_meetings
from macroloom.domain import ECONOMY_KEYS
from macroloom.functions.dates import month_start
from macroloom.functions.numbers import soft_clip, median_nonzero_magnitude
from macroloom.functions.windows import calendar_month_window, value_at_month_offset
from macroloom.operators.joins import asof_join
from macroloom.operators.resample import monthly_inflation
from macroloom.sinks.store import Store
from macroloom.storage import materialize

MOVES = ("cut", "hold", "raise")

# The lookback, in meetings or months, for estimating scale, and the soft-clip limit in scaled units.
_LOOKBACK_PERIODS = 36
_CLIP_LIMIT = 4.0


def classify_moves(
    observations: DataFrame, store: Store, holdout_start: date
) -> DataFrame:
    """Train on the meetings before `holdout_start` and predict the remaining meetings.

    Holds are the majority class, so class weights give each move the same total weight. Saves a
    report of per-class recall.
    """
    examples = materialize(_build_examples(observations), "examples")
    examples = examples.withColumn("features", array_to_vector("inputs"))
    training = examples.filter(col("meeting_date") < holdout_start)
    holdout = examples.filter(col("meeting_date") >= holdout_start)
    class_counts = dict(training.groupBy("label").count().collect())
    if len(class_counts) < 2:
        fallback_label = next(iter(class_counts), MOVES.index("hold"))
        predictions = holdout.withColumn("prediction", lit(fallback_label))
    else:
        class_weights = [
            max(class_counts.values()) / class_counts.get(label, 1)
            for label in range(len(MOVES))
        ]
        weighted = training.withColumn("weight", get(lit(class_weights), col("label")))
        classifier = LogisticRegression(
            family="multinomial", weightCol="weight", regParam=1e-3, tol=1e-3
        )
        predictions = classifier.fit(weighted).transform(holdout)
    moves = predictions.select(
        *ECONOMY_KEYS,
        "meeting_date",
        _label_to_move("label").alias("actual"),
        _label_to_move("prediction").alias("predicted"),
    )
    is_correct = (col("predicted") == col("actual")).cast("int")
    recall = moves.groupBy("actual").agg(
        count("*").alias("n_meetings"), avg(is_correct).alias("share_correct")
    )
    store.save("reports/policy_move_recall", recall)
    return moves


def _build_examples(observations: DataFrame) -> DataFrame:
    """Build examples from the last three moves and inflation changes before the meeting's month.

    Magnitudes are scaled by the economy's typical change up to that point.
    """
    meeting_window = Window.partitionBy(*ECONOMY_KEYS).orderBy("meeting_date")
    rate_change = (col("rate") - col("previous_rate")).cast("double")
    lag_features = [
        signum(F.lag(rate_change, lag).over(meeting_window)) for lag in (1, 2, 3)
    ]
    rate_change_scale = median_nonzero_magnitude(
        rate_change, meeting_window.rowsBetween(-_LOOKBACK_PERIODS, -1)
    )
    lag_features.append(
        soft_clip(
            F.lag(rate_change).over(meeting_window), rate_change_scale, _CLIP_LIMIT
        )
    )
    meetings = policy_meetings(observations).select(
        *ECONOMY_KEYS,
        "meeting_date",
        month_start("meeting_date").alias("known_at"),
        (signum(rate_change) + 1).cast("int").alias("label"),
        array(*lag_features).alias("earlier_moves"),
    )
    # A month's excess over the same month a year earlier is its effect on year-over-year inflation.
    excess = col("cpi") - value_at_month_offset("cpi", ECONOMY_KEYS, -12)
    excess_scale = median_nonzero_magnitude(
        col("excess"), calendar_month_window(ECONOMY_KEYS, -_LOOKBACK_PERIODS, 0)
    )
    excess_lags = {
        f"excess_{lag}": value_at_month_offset("excess", ECONOMY_KEYS, -lag)
        for lag in (0, 1, 2)
    }
    inflation = (
        monthly_inflation(observations)
        .withColumn("excess", excess)
        .withColumn("excess", soft_clip(col("excess"), excess_scale, _CLIP_LIMIT))
        .withColumns(excess_lags)
        .select(*ECONOMY_KEYS, add_months("period", 1).alias("known_at"), *excess_lags)
    )
    features = concat("earlier_moves", array(*excess_lags))
    return asof_join(
        meetings.dropna(subset=["label"]), inflation, ECONOMY_KEYS, "known_at"
    ).select(
        *ECONOMY_KEYS,
        "meeting_date",
        "label",
        transform(features, lambda x: coalesce(x, lit(0.0))).alias("inputs"),
    )


def _label_to_move(label_col: str) -> Column:
    return get(lit(list(MOVES)), col(label_col).cast("int"))
