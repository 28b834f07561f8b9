"""Inflation profiles: normalized vectors for comparing inflation histories across economies."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    map_from_entries,
    sequence,
    sqrt,
    struct,
    transform,
    try_element_at,
    var_pop,
    zip_with,
)

from macroloom.domain import ECONOMY_KEYS
from macroloom.functions.dates import month_number
from macroloom.operators.resample import monthly_inflation
from macroloom.storage import materialize


@dataclass(frozen=True)
class Profiles:
    """Per-economy profiles. `rows` holds the monthly `profile` vector and `n_months` observed."""

    rows: DataFrame
    first_month: date
    months: int

    def period(self, month_index: Column) -> Column:
        """Convert an index in the profile vector to its calendar month."""
        return add_months(lit(self.first_month), month_index)


def build_inflation_profiles(
    observations: DataFrame, first_month: date, months: int = 36, min_months: int = 24
) -> Profiles:
    """Mean-centre and L2-normalize each economy's monthly inflation, filling missing months with 0.

    The dot product of two profiles approximates the correlation of the two histories. Economies
    with fewer than `min_months` values, or with constant inflation, are excluded.
    """
    start = lit(first_month)
    in_date_range = (col("obs_date") >= start) & (
        col("obs_date") < add_months(start, months)
    )
    month_index = month_number("period") - month_number(start)
    economy_stats = (
        monthly_inflation(observations.filter(in_date_range))
        .groupBy(*ECONOMY_KEYS)
        .agg(
            count("*").alias("n_months"),
            (F.min("cpi") < F.max("cpi")).alias("varies"),
            avg("cpi").alias("mean"),
            sqrt(var_pop("cpi") * count("*")).alias("length"),
            map_from_entries(collect_list(struct(month_index, "cpi"))).alias("values"),
        )
    )

    def normalize_month(month: Column) -> Column:
        centred = try_element_at("values", month) - col("mean")
        return coalesce(centred / col("length"), lit(0.0))

    profile = transform(sequence(lit(0), lit(months - 1)), normalize_month)
    eligible = economy_stats.filter(col("varies") & (col("n_months") >= min_months))
    profiles_df = eligible.select(*ECONOMY_KEYS, "n_months", profile.alias("profile"))
    return Profiles(materialize(profiles_df, "profiles"), first_month, months)


def dot(a: Column, b: Column) -> Column:
    """Return the dot product of two array columns."""
    return aggregate(
        zip_with(a, b, lambda x, y: x * y), lit(0.0), lambda acc, x: acc + x
    )
