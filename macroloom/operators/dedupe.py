"""Deduplicate by key. Partial aggregation keeps one row per key per task, avoiding hot-key skew."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, ordered by the `order_by` columns."""
    return _deduplicate_by_key(df, keys, order_by, F.min)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row for each key, ordered by the `order_by` columns."""
    return _deduplicate_by_key(df, keys, order_by, F.max)


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_fn: Callable[[Column], Column],
) -> DataFrame:
    # The other columns break any remaining tie, so a retried task picks the same row.
    tiebreakers = [name for name in df.columns if name not in (*keys, *order_by)]
    deduplicated = df.groupBy(*keys).agg(
        agg_fn(struct(*order_by, *tiebreakers)).alias("_winner")
    )
    return deduplicated.select(*keys, "_winner.*").select(*df.columns)
