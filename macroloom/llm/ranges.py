"""Weighted range partitioning with sampled boundaries.

Keys are sampled with probability proportional to their size, and the sample quantiles become range
boundaries. Exact range sizes are then computed, and oversized ranges are sampled and split again.
Only the boundaries and one row of totals per range are collected to the driver.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate, count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    floor,
    from_json,
    get,
    greatest,
    lag,
    lit,
    to_json,
    when,
)

from macroloom.llm.rows import deterministic_uniform

_SAMPLES_PER_SPLITTER = 8


@dataclass(frozen=True)
class KeyRange:
    """A key range from the JSON-encoded `start` (inclusive) to the next range's start (exclusive)."""

    start: str
    size: int = 0
    n_rows: int = 0
    # Size excluding the largest key, since a single key cannot be split.
    divisible_size: int = 0


@dataclass(frozen=True)
class KeyRanges:
    """Sorted ranges that cover the whole key space."""

    key_type: str
    ranges: Sequence[KeyRange]

    def index_of(self, key: Column) -> Column:
        """Return the index of the range containing `key`, using binary search."""
        starts = f"[{','.join(key_range.start for key_range in self.ranges)}]"
        starts = from_json(lit(starts), f"array<{self.key_type}>")
        steps = [1 << bit for bit in reversed(range(len(self.ranges).bit_length()))]
        return aggregate(
            lit(steps),
            lit(0),
            lambda index, step: when(
                get(starts, index + step) <= key, index + step
            ).otherwise(index),
        )

    def rows_before(self) -> list[int]:
        """Return the cumulative row count before each range."""
        return [0, *accumulate(key_range.n_rows for key_range in self.ranges[:-1])]

    def sizes_before(self) -> list[int]:
        """Return the cumulative size before each range."""
        return [0, *accumulate(key_range.size for key_range in self.ranges[:-1])]


def lookup_by_range(values: Sequence[int], index: Column) -> Column:
    """Look up the element of `values` for the range at `index`."""
    return get(from_json(lit(json.dumps(values)), "array<bigint>"), index)


def plan_ranges(
    weights: DataFrame,
    get_split_counts: Callable[[KeyRanges], Sequence[int]],
    seed: int = 0,
) -> KeyRanges:
    """Split the key space until `get_split_counts` returns at most 1 for every splittable range.

    `weights` is a materialized table with one row per `key`, its positive `size` and its `n_rows`.
    """
    plan = KeyRanges(weights.schema["key"].dataType.simpleString(), [KeyRange("null")])
    for attempt in count():
        plan = _compute_range_weights(weights, plan)
        split_counts = [
            n if key_range.divisible_size else 1
            for key_range, n in zip(plan.ranges, get_split_counts(plan))
        ]
        if max(split_counts) <= 1:
            return plan
        plan = _split_ranges(weights, plan, split_counts, seed + attempt)


def plan_balanced_ranges(
    weights: DataFrame, target_size: int, seed: int = 0
) -> KeyRanges:
    """Plan ranges of about `target_size`. Excluding its largest key, each is under twice that."""
    return plan_ranges(
        weights,
        lambda plan: [
            key_range.divisible_size // target_size for key_range in plan.ranges
        ],
        seed,
    )


def _compute_range_weights(weights: DataFrame, plan: KeyRanges) -> KeyRanges:
    totals = weights.groupBy(plan.index_of(col("key"))).agg(
        F.sum("size"), F.sum("n_rows"), F.sum("size") - F.max("size")
    )
    stats_by_range = {index: stats for index, *stats in totals.collect()}
    weighted_ranges = [
        KeyRange(key_range.start, *stats_by_range.get(i, ()))
        for i, key_range in enumerate(plan.ranges)
    ]
    return replace(plan, ranges=weighted_ranges)


def _split_ranges(
    weights: DataFrame, plan: KeyRanges, split_counts: Sequence[int], seed: int
) -> KeyRanges:
    sample_intervals = [
        max(key_range.divisible_size // (n * _SAMPLES_PER_SPLITTER), 1) if n > 1 else 0
        for key_range, n in zip(plan.ranges, split_counts)
    ]
    interval, size = col("spacing"), col("size")
    sample = (
        weights.withColumn("range", plan.index_of(col("key")))
        .withColumn("spacing", lookup_by_range(sample_intervals, col("range")))
        .filter((interval > 0) & (deterministic_uniform(seed, "key") * interval < size))
    )
    range_window = Window.partitionBy("range").orderBy("key")
    sample_weight = greatest(size, interval)
    midpoint = F.sum(sample_weight).over(range_window) - sample_weight / 2
    boundaries = (
        sample.withColumn("piece", floor(midpoint / (interval * _SAMPLES_PER_SPLITTER)))
        .withColumn("opens_piece", col("piece") > lag("piece").over(range_window))
        .filter("opens_piece")
        .select("range", "piece", to_json(array("key")))
    )
    starts = [(i, -1, key_range.start) for i, key_range in enumerate(plan.ranges)]
    starts += [
        (i, split_index, json_array[1:-1])
        for i, split_index, json_array in boundaries.collect()
    ]
    return replace(plan, ranges=[KeyRange(start) for *_, start in sorted(starts)])
