"""Skew-aware joins and as-of joins."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    isnull,
    last,
    lit,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from macroloom.storage import materialize

# This many narrow rows produce a hash table of a few tens of megabytes.
BROADCAST_ROWS = 500_000

# A key with more rows than this is salted across multiple tasks.
ROWS_PER_SALT = 200_000
_SAMPLE_FRACTION = 0.01
# Any key outside the N most frequent accounts for less than 1/N of the rows.
_MAX_HOT_KEYS = 100_000


def is_broadcastable(n_rows: int) -> bool:
    """Return whether a narrow table with `n_rows` rows is small enough to broadcast."""
    return n_rows <= BROADCAST_ROWS


def broadcast_if_small(df: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Add a broadcast or sort-merge join hint to a narrow table based on its row count.

    `n_rows` is an upper bound on the row count; if omitted, the rows are counted. Spark's own
    estimate uses file size, but millions of keys can compress to a few megabytes. Small tables are
    broadcast, so the other side is not shuffled and its skew does not matter. Large tables use a
    sort-merge join, where adaptive execution splits the other side's skewed partitions.
    """
    n_rows = df.count() if n_rows is None else n_rows
    return df.hint("broadcast" if is_broadcastable(n_rows) else "merge")


def lookup_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed `df` to a lookup table with one row per join key.

    `lookup` is eagerly materialised and counted. See `stored_lookup_join` for the join strategy.
    """
    return stored_lookup_join(df, materialize(lookup, "lookup"), on, how)


def stored_lookup_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a lookup that is cheap to read, broadcasting it if small and salting otherwise.

    If each partition of the lookup is small enough, a shuffled hash join streams `df` without
    sorting it, so task memory does not depend on the size of `df`.
    """
    n_rows = lookup.count()
    if is_broadcastable(n_rows):
        return df.join(lookup.hint("broadcast"), list(on), how)
    n_partitions = df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    fits_in_memory = n_partitions.isdigit() and is_broadcastable(
        n_rows // int(n_partitions)
    )
    return salted_join(
        df, lookup, on, how, "shuffle_hash" if fits_in_memory else "merge"
    )


def hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find hot keys by sampling and materialise them with their salt counts in `_n_salts`."""
    key_counts = (
        df.select(*keys).sample(_SAMPLE_FRACTION, seed=0).groupBy(*keys).count()
    )
    n_salts = ceil(col("count") / (_SAMPLE_FRACTION * ROWS_PER_SALT)).cast("int")
    skewed_keys = key_counts.select(*keys, n_salts.alias("_n_salts")).filter(
        col("_n_salts") > 1
    )
    return materialize(
        skewed_keys.orderBy(desc("_n_salts")).limit(_MAX_HOT_KEYS), "hot-keys"
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    strategy: str = "merge",
) -> DataFrame:
    """Perform an inner, left, semi or anti join, salting hot keys to spread them across tasks.

    Hot keys are detected from a sample of `df`, and their lookup rows are replicated once per salt.
    Sampling affects only partitioning, never the join result. `strategy` is Spark's join hint.
    """
    keys = list(on)
    skewed_keys = hot_keys(df, keys)
    if skewed_keys.isEmpty():
        # Give this side its own shuffle so adaptive execution can still split mildly skewed keys.
        return df.join(lookup.hint("rebalance").hint(strategy), keys, how)

    salt_col, count_col = unique_column_names(
        [*df.columns, *lookup.columns], "salt", "n_salts"
    )
    skewed_keys = broadcast(skewed_keys.withColumnRenamed("_n_salts", count_col))
    n_salts = coalesce(col(count_col), lit(1))
    # Null join keys never match, so these rows can go to any partition.
    partition_id = spark_partition_id()
    has_null = reduce(or_, map(isnull, keys))
    salted = df.join(skewed_keys, keys, "left")
    salted = salted.withColumn(
        salt_col, when(has_null, partition_id).otherwise(partition_id % n_salts)
    )
    replicated = lookup.join(skewed_keys, keys, "left").withColumn(
        salt_col, explode(sequence(lit(0), n_salts - 1))
    )
    return (
        salted.drop(count_col)
        .join(replicated.drop(count_col).hint(strategy), [*keys, salt_col], how)
        .drop(salt_col)
    )


def unlisted(
    aggregated: DataFrame, reference: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the rows of `aggregated` whose join key is not in `reference`.

    Spark would push an anti join below the aggregation, then shuffle and sort every raw row once
    `reference` is too large to broadcast. An outer join is not pushed down.
    """
    (match_col,) = unique_column_names(aggregated.columns, "listed")
    keys = reference.select(*on).distinct().withColumn(match_col, lit(True))
    return (
        aggregated.join(keys, list(on), "left")
        .filter(isnull(match_col))
        .drop(match_col)
    )


def unique_column_names(existing_names: Sequence[str], *base_names: str) -> list[str]:
    """Return temporary column names that do not collide with `existing_names`."""
    prefix, existing_lower = "_", {name.lower() for name in existing_names}
    while any(prefix + name in existing_lower for name in base_names):
        prefix += "_"
    return [prefix + name for name in base_names]


def asof_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], on: str
) -> DataFrame:
    """Join each left row to the latest right row with the same key on or before its date.

    Both sides are unioned and sorted once, avoiding a range join. Reduce each side to one row per
    key and date first, so that the work per key is bounded by the number of dates.
    """
    value_cols = [name for name in right.columns if name not in (*keys, on)]
    combined = left.withColumn("_is_left", lit(True)).unionByName(
        right.select(
            *keys, on, lit(False).alias("_is_left"), struct(*value_cols).alias("_match")
        ),
        allowMissingColumns=True,
    )
    window = (
        Window.partitionBy(*keys)
        .orderBy(on, "_is_left")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    matched = combined.withColumn(
        "_match", last("_match", ignorenulls=True).over(window)
    )
    return matched.filter("_is_left").select(*left.columns, "_match.*")
