"""Size-balanced sharding by sampled range boundaries, using only built-in Spark functions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    octet_length,
    row_number,
    struct,
    when,
    xxhash64,
)

from macroloom.llm.ranges import KeyRanges, lookup_by_range, plan_ranges
from macroloom.operators.joins import unique_column_names
from macroloom.storage import materialize

_RANGES_PER_SHARD = 128


def record_size() -> Column:
    """Return the text's UTF-8 byte length plus one terminator byte. A null text has size 1."""
    return coalesce(octet_length("text"), lit(0)).cast("long") + 1


def assign_shards(
    docs: DataFrame,
    n_shards: int = 16,
    tolerance: float = 0.02,
    range_bytes: int = 1 << 30,
    seed: int = 0,
) -> DataFrame:
    """Add each row's `size`, `shard` and `slot`, a contiguous zero-based index within the shard.

    Rows are ordered by a seeded hash of their text, which randomizes the corpus order, and a shard
    consists of consecutive key ranges. A range is split again if it reaches twice `range_bytes`,
    or if it crosses a shard boundary and exceeds `tolerance` times the target shard size. A shard
    therefore deviates from its target by at most twice that tolerance plus the largest row, and
    no task numbers the rows of more than one range at a time.

    Identical texts stay in one shard unless their combined size exceeds the tolerance. Such a
    skewed group is split by id, and then by input position if duplicates of one row also exceed it.
    Null and empty texts and null ids are sharded normally, and each duplicate gets its own slot.
    With fewer rows than shards, some shards are empty.
    """
    if n_shards < 1 or tolerance <= 0:
        raise ValueError("n_shards and tolerance must be positive")
    hash_col, row_id_col, skew_col, key_col, range_col = unique_column_names(
        docs.columns, "group", "serial", "heavy", "key", "range"
    )
    rows = docs.withColumns(
        {"size": record_size(), hash_col: xxhash64(lit(seed), "text")}
    )
    rows = rows.withColumn(row_id_col, lit(0).cast("long"))

    weights = _compute_key_weights(rows, hash_col, row_id_col)
    max_duplicate_expr = F.max(when(col("n_rows") > 1, col("size")))
    total_size, max_duplicate_size = weights.agg(
        F.sum("size"), max_duplicate_expr
    ).first()
    shard_size = (total_size or 1) / n_shards
    split_threshold = max(int(min(tolerance * shard_size, range_bytes)), 1)
    if (max_duplicate_size or 0) > split_threshold:
        rows = materialize(
            rows.withColumn(row_id_col, monotonically_increasing_id()), "numbered"
        )
        weights = _compute_key_weights(rows, hash_col, row_id_col)

    # At most total_size / split_threshold groups can be skewed, which bounds the broadcast size.
    skewed_groups = (
        weights.groupBy(hash_col)
        .agg((F.sum("size") > split_threshold).alias(skew_col))
        .filter(skew_col)
    )

    def add_sort_key(df: DataFrame) -> DataFrame:
        tiebreaker = when(
            col(skew_col), struct("doc_id", col(row_id_col).alias("serial"))
        )
        sort_key = struct(col(hash_col).alias("text_hash"), tiebreaker.alias("place"))
        return df.join(broadcast(skewed_groups), hash_col, "left").withColumn(
            key_col, sort_key
        )

    key_weights = add_sort_key(weights).groupBy(col(key_col).alias("key"))
    key_weights = key_weights.agg(
        F.sum("size").alias("size"), F.sum("n_rows").alias("n_rows")
    )
    plan = plan_ranges(
        materialize(key_weights, "shard-keys"),
        lambda current_plan: _compute_split_counts(
            current_plan, shard_size, split_threshold, range_bytes
        ),
        seed,
    )
    shards, slot_offsets = _assign_ranges_to_shards(plan, shard_size, n_shards)

    range_window = Window.partitionBy(range_col).orderBy(key_col, "doc_id")
    assignment_exprs = {
        "shard": lookup_by_range(shards, col(range_col)).cast("int"),
        "slot": lookup_by_range(slot_offsets, col(range_col))
        + row_number().over(range_window)
        - 1,
    }
    rows_with_range = add_sort_key(rows).withColumn(
        range_col, plan.index_of(col(key_col))
    )
    return rows_with_range.withColumns(assignment_exprs).drop(
        hash_col, row_id_col, skew_col, key_col, range_col
    )


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write a new Parquet table partitioned by `shard`, with each file sorted by `slot`."""
    sharded_docs.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)


def _compute_key_weights(rows: DataFrame, hash_col: str, row_id_col: str) -> DataFrame:
    totals = F.sum("size").alias("size"), count("*").alias("n_rows")
    return materialize(
        rows.groupBy(hash_col, "doc_id", row_id_col).agg(*totals), "shard-weights"
    )


def _compute_split_counts(
    plan: KeyRanges, shard_size: float, split_threshold: int, range_bytes: int
) -> list[int]:
    """Return the number of subranges to split each range into."""
    split_counts = []
    for offset, key_range in zip(plan.sizes_before(), plan.ranges):
        n_boundaries = int(
            (offset + key_range.size - 1) // shard_size - offset // shard_size
        )
        boundary_splits = min(
            2 * key_range.divisible_size // split_threshold,
            n_boundaries * _RANGES_PER_SHARD,
        )
        split_counts.append(
            max(boundary_splits, key_range.divisible_size // range_bytes)
        )
    return split_counts


def _assign_ranges_to_shards(
    plan: KeyRanges, shard_size: float, n_shards: int
) -> tuple[list[int], list[int]]:
    """Return each range's shard (the one containing its midpoint) and its slot offset."""
    shards = []
    slot_offsets = []
    shard_row_counts = [0] * n_shards
    for offset, key_range in zip(plan.sizes_before(), plan.ranges):
        shard = min(int((offset + key_range.size / 2) / shard_size), n_shards - 1)
        shards.append(shard)
        slot_offsets.append(shard_row_counts[shard])
        shard_row_counts[shard] += key_range.n_rows
    return shards, slot_offsets
