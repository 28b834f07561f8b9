"""Mergeable quantile sketches with a relative error bound, stored as DataFrame rows.

A sketch counts values in logarithmic buckets, as in Masson et al., "DDSketch" (2019).
Sketches merge by adding counts, so results are independent of partitioning and merge order,
and a sketch has a few hundred rows regardless of input size.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, greatest, lit, log, when

RELATIVE_ERROR = 0.01
# Smaller values are clamped to this minimum.
MIN_INDEXABLE_VALUE = 1e-6
_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def build_sketches(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Build one sketch per key as rows of `bucket` and `n`.

    Values must be non-negative. Nulls are ignored.
    """
    bucket = ceil(
        log(greatest(col(value_col), lit(MIN_INDEXABLE_VALUE)))
        / math.log(_BUCKET_GROWTH_FACTOR)
    )
    non_null = df.filter(col(value_col).isNotNull())
    return non_null.groupBy(*keys, bucket.alias("bucket")).agg(count("*").alias("n"))


def merge_sketches(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches with the same `keys`, for example across sources or batches."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("n").alias("n"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return one row per key with the value count `n` and a column for each named quantile."""
    key_window = Window.partitionBy(*keys)
    cumulative_fraction = F.sum("n").over(key_window.orderBy("bucket")) / F.sum(
        "n"
    ).over(key_window)
    bucket_value = F.pow(lit(_BUCKET_GROWTH_FACTOR), col("bucket")) * (
        1 - RELATIVE_ERROR
    )
    quantile_aggs = [
        F.min(when(col("reached") >= probability, bucket_value)).alias(name)
        for name, probability in probabilities.items()
    ]
    grouped = sketches.withColumn("reached", cumulative_fraction).groupBy(*keys)
    return grouped.agg(F.sum("n").alias("n"), *quantile_aggs)
