"""Raw table profiles for setting check thresholds, computed from fixed-size sketches."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    create_map,
    datediff,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    trunc,
    when,
    year,
)

from macroloom.functions.dates import month_start, utc_date
from macroloom.operators.joins import lookup_join
from macroloom.operators.staging import stage_series

# A HyperLogLog sketch with 2**14 registers has a standard error of 0.8%.
_SKETCH_BITS = 14


def value_quantiles(observations: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of each indicator's values per year."""
    percentiles = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    value = col("value").cast("double")
    estimates = percentile_approx(
        value, list(percentiles.values()), round(1 / rank_error)
    )
    grouped = stage_series(observations).groupBy(
        "indicator", year("obs_date").alias("year")
    )
    return grouped.agg(
        count("*").alias("n_values"),
        *[estimates[index].alias(name) for index, name in enumerate(percentiles)],
    )


def load_delays(observations: DataFrame) -> DataFrame:
    """Profile ingestion lag in days per indicator, excluding each series' initial backfill.

    The date range bounds the number of distinct delays, so their counts form an exact histogram.
    """
    ingested = observations.filter(col("ingested_at").isNotNull())
    backfills = ingested.groupBy("series_id").agg(
        F.min("ingested_at").alias("backfilled_at")
    )
    window = Window.partitionBy("indicator")
    cumulative_share = F.sum("count").over(window.orderBy("delay")) / F.sum(
        "count"
    ).over(window)
    quantiles = [
        F.min(when(col("share") >= percent / 100, col("delay"))).alias(
            f"p{percent}_days"
        )
        for percent in (50, 90, 99)
    ]
    return (
        lookup_join(ingested, backfills, ["series_id"])
        .filter(col("ingested_at") > col("backfilled_at"))
        .groupBy(
            "indicator", datediff(utc_date("ingested_at"), "obs_date").alias("delay")
        )
        .count()
        .withColumn("share", cumulative_share)
        .groupBy("indicator")
        .agg(
            F.sum("count").alias("n_points"),
            F.max("delay").alias("max_days"),
            *quantiles,
        )
    )


def active_series(observations: DataFrame) -> DataFrame:
    """Estimate distinct series and economy counts for each indicator, per month and per year.

    Observations are scanned once; each yearly sketch is the union of its monthly sketches.
    """
    grouped = stage_series(observations).groupBy(
        "indicator", month_start("obs_date").alias("month")
    )
    sketches = grouped.agg(
        count("*").alias("n_points"),
        hll_sketch_agg("series_id", _SKETCH_BITS).alias("series"),
        hll_sketch_agg("economy_id", _SKETCH_BITS).alias("economies"),
    )
    period_starts = create_map(
        lit("month"), col("month"), lit("year"), trunc("month", "year")
    )
    return (
        sketches.select("*", explode(period_starts).alias("grain", "period_start"))
        .groupBy("indicator", "grain", "period_start")
        .agg(
            F.sum("n_points").alias("n_points"),
            hll_sketch_estimate(hll_union_agg("series")).alias("n_series"),
            hll_sketch_estimate(hll_union_agg("economies")).alias("n_economies"),
        )
    )


def yearly_totals(observations: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Compute exact control totals per source and year to verify that a copy is complete."""
    source = concat(lit("series_"), "series_group")
    combined = observations.select(source, "obs_date", "value", "ingested_at").union(
        forecasts.select(lit("forecasts"), "survey_date", "median", "ingested_at")
    )
    return (
        combined.toDF("source", "day", "figure", "ingested_at")
        .groupBy("source", year("day").alias("year"))
        .agg(
            count("*").alias("n_rows"),
            count_if(col("figure").isNull()).alias("null_values"),
            count_if(col("ingested_at").isNull()).alias("null_load_times"),
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
            F.sum(col("figure").cast("decimal(18,4)")).alias("value_sum"),
        )
    )
