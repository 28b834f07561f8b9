"""Correlations between indicators within each economy."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_repeat,
    arrays_zip,
    ceil,
    col,
    collect_list,
    count,
    explode,
    flatten,
    get,
    greatest,
    inline,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from macroloom.domain import ECONOMY_KEYS
from macroloom.functions.aggregates import correlation
from macroloom.functions.dates import month_number
from macroloom.functions.windows import calendar_month_window
from macroloom.operators.joins import lookup_join
from macroloom.operators.resample import pivot_indicators, resample_monthly
from macroloom.storage import materialize

ROLLING_PAIRS = {
    "policy_cpi": ("policy_rate", "cpi"),
    "policy_fx": ("policy_rate", "fx_usd"),
    "cpi_fx": ("cpi", "fx_usd"),
}


def compute_rolling_correlations(
    observations: DataFrame, months: int = 12, min_pairs: int = 6
) -> DataFrame:
    """Correlate the policy rate, inflation and USD rate pairwise over trailing calendar months."""
    trailing_window = calendar_month_window(ECONOMY_KEYS, 1 - months, 0)
    correlations = [
        correlation(col(x), col(y), min_pairs, trailing_window).alias(name)
        for name, (x, y) in ROLLING_PAIRS.items()
    ]
    return pivot_indicators(observations).select(*ECONOMY_KEYS, "period", *correlations)


def compute_correlation_matrix(
    observations: DataFrame, min_months: int = 12, tile_size: int = 32
) -> DataFrame:
    """Compute the upper triangle of each economy's correlation matrix over overlapping months.

    Each indicator's history is collected into one row, bounded in size by the number of months,
    so the join produces one row per matrix cell. The join is split into square tiles of about
    `tile_size` indicators per side to spread economies with many indicators across tasks.
    """
    histories = materialize(
        _collect_indicator_histories(observations, min_months), "histories"
    )
    band_counts = histories.groupBy(*ECONOMY_KEYS).agg(
        ceil(count("*") / tile_size).alias("n_bands")
    )
    with_band_counts = lookup_join(histories, band_counts, ECONOMY_KEYS)

    def replicate_to_tiles(
        side: str, hash_axis: str, replicated_axis: str
    ) -> DataFrame:
        return with_band_counts.select(
            *ECONOMY_KEYS,
            col("indicator").alias(f"indicator_{side}"),
            struct("first", "values").alias(f"history_{side}"),
            pmod(xxhash64("indicator"), col("n_bands")).alias(hash_axis),
            explode(sequence(lit(0), col("n_bands") - 1)).alias(replicated_axis),
        )

    pairs = replicate_to_tiles("a", "row", "column").join(
        replicate_to_tiles("b", "column", "row"), [*ECONOMY_KEYS, "row", "column"]
    )
    pair_keys = (*ECONOMY_KEYS, "indicator_a", "indicator_b")
    overlap_start = greatest("history_a.first", "history_b.first")

    def align_history(side: str) -> Column:
        history = col(f"history_{side}")
        offset = overlap_start - history.first
        return F.slice(history.values, offset + 1, size(history.values)).alias(side)

    return (
        pairs.filter(col("indicator_a") < col("indicator_b"))
        .select(
            *pair_keys,
            inline(arrays_zip(align_history("a"), align_history("b"))).alias("a", "b"),
        )
        .dropna(subset=["a", "b"])
        .groupBy(*pair_keys)
        .agg(
            count("*").alias("n_months"),
            correlation(col("a"), col("b")).alias("correlation"),
        )
        .filter(col("n_months") >= min_months)
    )


def _collect_indicator_histories(observations: DataFrame, min_months: int) -> DataFrame:
    """Collect each indicator's `first` month and monthly `values`, padding gaps with nulls."""

    def pad_gap(entry: Column, index: Column) -> Column:
        gap_months = zeroifnull(entry.month - get("months", index - 1).month - 1)
        return array_append(
            array_repeat(lit(None).cast("double"), gap_months), entry.mean_value
        )

    entry = struct(month_number("period").alias("month"), "mean_value")
    return (
        resample_monthly(observations)
        .groupBy(*ECONOMY_KEYS, "indicator")
        .agg(sort_array(collect_list(entry)).alias("months"))
        .filter(size("months") >= min_months)
        .withColumn("first", col("months")[0].month)
        .withColumn("values", flatten(transform("months", pad_gap)))
        .drop("months")
    )
