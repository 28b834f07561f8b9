"""Data quality reports for duplicate keys, orphan records, unknown labels and catalogue drift."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    explode,
    lit,
    repeat,
    sort_array,
    struct,
    translate,
    when,
)

from macroloom.domain import HORIZON_MONTHS, PRICE_INDICES, TARGET_YEAR_PATTERN
from macroloom.operators.joins import lookup_join, unlisted
from macroloom.operators.staging import stage_series, union_all
from macroloom.quality.checks import accepted_values, not_null, unique
from macroloom.storage import materialize

FORECAST_LABEL_CHECKS = {
    "indicator": accepted_values("indicator", (*PRICE_INDICES, "policy_rate")),
    "horizon": accepted_values("horizon", tuple(HORIZON_MONTHS), TARGET_YEAR_PATTERN),
}


def find_dimension_key_violations(dimension: DataFrame) -> DataFrame:
    """Find duplicate series ids, duplicate indicators within an economy, and nulls in either."""

    def find_duplicates(rule: str, *key_columns: str) -> DataFrame:
        counts = (
            dimension.dropna(subset=list(key_columns))
            .groupBy(*key_columns)
            .agg(F.min("line_id").alias("first_line_id"), count("*").alias("n_rows"))
        )
        key_value = col(key_columns[-1]).cast("string").alias("key_value")
        return counts.filter(col("n_rows") > 1).select(
            lit(rule).alias("rule"), "first_line_id", key_value, "n_rows"
        )

    null_keys = (
        not_null("series_id", "indicator")
        .violations(dimension)
        .select(
            lit("null_key").alias("rule"),
            col("line_id").alias("first_line_id"),
            lit(1).alias("n_rows"),
        )
    )
    duplicate_ids = find_duplicates("repeated_series_id", "series_id")
    duplicate_indicators = find_duplicates(
        "repeated_indicator", "economy_id", "indicator"
    )
    return union_all([duplicate_ids, duplicate_indicators, null_keys])


def find_duplicate_points(observations: DataFrame) -> DataFrame:
    """Find duplicate observations across all series groups and count their distinct values."""
    key_columns = ("series_id", "obs_date")
    duplicate_keys = unique(*key_columns).violations(observations).select(*key_columns)
    duplicates = lookup_join(observations, duplicate_keys, key_columns, "left_semi")
    duplicates = materialize(
        duplicates.groupBy(*key_columns, "series_group", "value").count(), "copies"
    )
    # Repeat each group's label from its count, so no task collects every duplicate row of a key.
    label_suffix = repeat(
        concat(lit(","), "series_group"), (F.sum("count") - 1).cast("int")
    )
    group_labels = (
        duplicates.groupBy(*key_columns, "series_group")
        .agg(
            struct(
                "series_group", concat("series_group", label_suffix).alias("text")
            ).alias("label")
        )
        .groupBy(*key_columns)
        .agg(
            array_join(sort_array(collect_list("label")).text, ",").alias(
                "series_groups"
            )
        )
    )
    counts = duplicates.groupBy(*key_columns).agg(
        F.sum("count").alias("n_rows"), count_distinct("value").alias("n_values")
    )
    return counts.join(group_labels, list(key_columns))


def find_orphan_points(observations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Summarise staged observations whose economy and indicator have no match in the catalogue."""
    join_keys = ["economy_id", "indicator"]
    grain = ("economy_id", "series_group", "indicator")
    per_series = (
        stage_series(observations)
        .groupBy(*grain, "series_id")
        .agg(
            count("*").alias("n_rows"),
            F.min("obs_date").alias("first_date"),
            F.max("obs_date").alias("last_date"),
        )
    )
    totals = per_series.groupBy(*grain).agg(
        F.sum("n_rows").alias("n_rows"),
        count("*").alias("n_series"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )
    return unlisted(totals, catalog, join_keys).select(*totals.columns)


def find_unknown_forecast_labels(forecasts: DataFrame) -> DataFrame:
    """Find indicators and horizons outside the accepted values, which staging silently drops."""
    violations = union_all(
        check.violations(forecasts).select(
            lit(column).alias("column_name"),
            col(column).alias("found_value"),
            "economy_id",
        )
        for column, check in FORECAST_LABEL_CHECKS.items()
    )
    return violations.groupBy("column_name", "found_value").agg(
        count("*").alias("n_rows"), count_distinct("economy_id").alias("n_economies")
    )


def catalog_drift(catalog: DataFrame, dimension: DataFrame) -> DataFrame:
    """Return one row per mismatch between a series' catalogue entry and its CSV dimension rows."""
    compared_columns = {
        "economy": col("economy_id"),
        "indicator": col("indicator"),
        "frequency": _ascii_lower("frequency"),
    }
    # Aggregate the dimension to one row per series, keeping a value only if all its rows agree.
    common_values = [
        _common_value(column).alias(name) for name, column in compared_columns.items()
    ]
    dimension_by_series = dimension.dropna(subset=["series_id"]).groupBy("series_id")
    catalog_struct = struct(
        *[column.alias(name) for name, column in compared_columns.items()]
    )
    joined = catalog.select("series_id", catalog_struct.alias("listed")).join(
        dimension_by_series.agg(struct(*common_values).alias("described")),
        "series_id",
        "full",
    )
    differences = [
        when(~col("listed")[name].eqNullSafe(col("described")[name]), f"{name}_differs")
        for name in compared_columns
    ]
    drift_labels = (
        when(col("described").isNull(), array(lit("missing_in_dimension")))
        .when(col("listed").isNull(), array(lit("missing_in_catalog")))
        .otherwise(array_compact(array(*differences)))
    )
    return joined.select("series_id", explode(drift_labels).alias("drift"))


def _common_value(column: Column) -> Column:
    all_equal = (F.min(column) == F.max(column)) & (count(column) == count("*"))
    return when(all_equal, F.min(column))


def _ascii_lower(column: str) -> Column:
    return translate(column, ascii_uppercase, ascii_lowercase)
