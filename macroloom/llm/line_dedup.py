"""Remove boilerplate lines that appear on many sites, such as notices, menus and licence lines."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    nullif,
    posexplode,
    sequence,
    split,
    transform,
    when,
    xxhash64,
)

from macroloom.llm.rows import row_key
from macroloom.operators.joins import (
    lookup_join,
    salted_join,
    unique_column_names,
    stored_lookup_join,
)
from macroloom.storage import materialize

_WHITESPACE = " \t\r\v\f"
# Use an exact count when the estimate is within this many standard errors of the threshold.
_STANDARD_ERRORS = 6


def remove_cross_site_lines(
    docs: DataFrame,
    min_sites: int = 5,
    site: Column | str = "source",
    precision: int = 10,
) -> DataFrame:
    """Remove from `text` every line found on `min_sites` or more sites.

    Lines are split on line feeds and compared with surrounding whitespace trimmed. A line found
    on fewer sites is kept, however often it occurs. The result has every row and column of
    `docs`, plus `n_lines` (before removal) and `n_removed`. Each HyperLogLog sketch has
    2**`precision` registers.

    Blank lines are always kept. All null sites count as one site, so duplicate rows do not affect
    site counts. A null text stays null and has no lines. Removing every line leaves an empty text.
    """
    key_col, removed_col = unique_column_names(docs.columns, "key", "removed")
    hashed = docs.select(
        row_key().alias("key"),
        xxhash64(site).alias("site"),
        transform(split("text", "\n"), _line_hash).alias("lines"),
    )
    occurrences = (
        materialize(hashed, "line-hashes")
        .select("key", "site", posexplode("lines").alias("position", "line"))
        .filter(col("line").isNotNull())
    )
    cross_site_lines = find_cross_site_lines(occurrences, min_sites, precision)
    positions = (
        lookup_join(occurrences, cross_site_lines.select("line"), ["line"], "left_semi")
        .groupBy(col("key").alias(key_col))
        .agg(collect_set("position").alias(removed_col))
    )
    # Position lists grow with text length, so this side of the join is never broadcast.
    docs_with_positions = salted_join(
        docs.withColumn(key_col, row_key()), positions, [key_col], "left"
    )
    return _remove_lines_by_position(docs_with_positions, removed_col).drop(
        key_col, removed_col
    )


def find_cross_site_lines(
    occurrences: DataFrame, min_sites: int, precision: int = 10
) -> DataFrame:
    """Return each `line` on at least `min_sites` distinct sites, with `n_sites` and `is_exact`.

    Each task aggregates its occurrences into one HyperLogLog sketch per line, so a line on a
    billion pages costs one sketch per task. Only lines whose merged estimate is within the error
    margin of the threshold are counted exactly.
    """
    if min_sites < 1:
        raise ValueError("min_sites must be positive")
    margin = math.ceil(min_sites * _STANDARD_ERRORS * 1.04 / math.sqrt(2**precision))
    n_sites = col("n_sites")
    estimate = hll_sketch_estimate(hll_sketch_agg("site", precision))
    estimates = occurrences.groupBy("line").agg(estimate.alias("n_sites"))
    estimates = materialize(
        estimates.filter(n_sites >= min_sites - margin), "line-spread"
    )

    is_above_margin = n_sites > min_sites + margin
    borderline_lines = estimates.filter(~is_above_margin).select("line")
    exact_counts = (
        stored_lookup_join(occurrences, borderline_lines, ["line"], "left_semi")
        .groupBy("line")
        .agg(count_distinct("site").alias("n_sites"), lit(True).alias("is_exact"))
    )
    approx_counts = estimates.filter(is_above_margin).withColumn("is_exact", lit(False))
    return approx_counts.unionByName(exact_counts.filter(n_sites >= min_sites))


def _line_hash(line: Column) -> Column:
    """Return the hash of the trimmed line, or null if it is blank."""
    return nullif(xxhash64(btrim(line, lit(_WHITESPACE))), xxhash64(lit("")))


def _remove_lines_by_position(docs: DataFrame, removed_col: str) -> DataFrame:
    (lines_col,) = unique_column_names(docs.columns, "lines")
    retained_positions = array_except(
        sequence(lit(0), array_size(lines_col) - 1), removed_col
    )
    cleaned_text = array_join(
        transform(retained_positions, lambda position: get(lines_col, position)), "\n"
    )
    output_columns = {
        "text": when(col(removed_col).isNull(), col("text")).otherwise(cleaned_text),
        "n_lines": coalesce(array_size(lines_col), lit(0)).cast("long"),
        "n_removed": coalesce(array_size(removed_col), lit(0)).cast("long"),
    }
    return (
        docs.withColumn(lines_col, split("text", "\n"))
        .withColumns(output_columns)
        .drop(lines_col)
    )
