"""Exact ranks and medians of groups that are too large to sort in one task.

Rows are first counted per distinct value. The distinct values are then assigned to narrow,
order-preserving buckets, and a value's position is the size of all earlier buckets plus its offset
within its own. A task processes at most a group's bucket totals or one bucket's distinct values.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, log1p, signum

from macroloom.operators.joins import lookup_join

# Buckets per unit of log(1 + |value|): one bucket spans about 0.006% of its values' magnitude.
_NUM_BUCKETS = 2**14


def value_positions(
    df: DataFrame, keys: Sequence[str], value_col: str, only_middle: bool = False
) -> DataFrame:
    """Return row counts `n_below`, `n_equal` and `n_total` per group and distinct non-null value.

    With `only_middle`, values outside the buckets that contain the median are skipped.
    """
    bucket = (signum(value_col) * log1p(F.abs(value_col)) * _NUM_BUCKETS).cast("long")
    value_counts = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(count("*").alias("n_equal"))
        # A non-nullable join key lets Spark compute these counts once for both sides of the join.
        .withColumn("bucket", coalesce(bucket, lit(0)))
    )
    buckets = (
        value_counts.groupBy(*keys, "bucket")
        .agg(F.sum("n_equal").alias("size"))
        .withColumn("bucket_start", _exclusive_running_sum("size", keys, "bucket"))
        .withColumn("n_total", F.sum("size").over(Window.partitionBy(*keys)))
    )
    if only_middle:
        buckets = buckets.filter(_contains_median("bucket_start", "size"))
    n_below = col("bucket_start") + _exclusive_running_sum(
        "n_equal", [*keys, "bucket"], value_col
    )
    return value_counts.join(buckets.hint("merge"), [*keys, "bucket"]).select(
        *keys, value_col, n_below.alias("n_below"), "n_equal", "n_total"
    )


def medians_from_positions(
    positions: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute each group's median from `value_positions`, averaging the middle one or two values."""
    middle_values = positions.filter(_contains_median("n_below", "n_equal"))
    return middle_values.groupBy(*keys).agg(avg(value_col).alias(output_col))


def with_group_median(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add the exact median of each row's group as `output_col`."""
    positions = value_positions(df, keys, value_col, only_middle=True)
    return lookup_join(
        df, medians_from_positions(positions, keys, value_col, output_col), keys, "left"
    )


def _contains_median(start_col: str, size_col: str) -> Column:
    return (col("n_total") / 2).between(col(start_col), col(start_col) + col(size_col))


def _exclusive_running_sum(
    count_col: str, keys: Sequence[str], order_by: str
) -> Column:
    window = (
        Window.partitionBy(*keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(count_col).over(window) - col(count_col)
