"""Test that rounded double-precision results match exact rational arithmetic."""

import random
from fractions import Fraction

import pyarrow as pa
from pyspark.sql.functions import avg, col

from macroloom.functions.aggregates import rounded_mean
from macroloom.functions.numbers import round_half_away
from macroloom.functions.rates import percent_change
from tests.support import collect_ordered_column


def round_exact(number, scale):
    magnitude = int(abs(number) * 10**scale + Fraction(1, 2)) / 10**scale
    return magnitude if number > 0 else -magnitude


def random_decimal_value(rng, digits):
    return Fraction(rng.randrange(1, 10**digits) * rng.choice([1, 1, -1]), 10_000)


def test_percent_change_is_exact_at_and_near_rounding_ties(spark):
    rng, pairs = random.Random(1), []
    for _ in range(5000):
        base = 2 * rng.randrange(1, 10 ** rng.randrange(1, 7))
        tie_rate = Fraction(2 * rng.randrange(-30_000, 30_000) + 1, 20_000)
        pairs.append(
            (base * (1 + tie_rate) + Fraction(rng.choice([-1, 0, 0, 1]), 10_000), base)
        )
    values, bases = ([float(number) for number in column] for column in zip(*pairs))
    table = pa.table({"n": range(len(pairs)), "value": values, "base": bases})
    change = percent_change(col("value"), col("base"))
    actual = collect_ordered_column(
        spark.createDataFrame(table).withColumn("change", change), "n", "change"
    )
    assert actual == [
        round_exact(100 * (value - base) / base, 2) for value, base in pairs
    ]


def test_rounded_means_of_small_groups_are_exact(spark):
    rng = random.Random(2)
    groups = [
        [random_decimal_value(rng, digits) for _ in range(size)]
        for digits in (2, 3, 5)
        for size in rng.choices([2, 3, 6, 12], k=1500)
    ]
    records = [(n, float(value)) for n, group in enumerate(groups) for value in group]
    df = spark.createDataFrame(pa.table(list(zip(*records)), names=["n", "value"]))
    means_df = df.groupBy("n").agg(
        round_half_away(avg("value"), 2).alias("2"),
        round_half_away(avg("value"), 4).alias("4"),
        rounded_mean(col("value")).alias("10"),
    )
    for scale in (2, 4, 10):
        expected = [round_exact(sum(group) / len(group), scale) for group in groups]
        assert collect_ordered_column(means_df, "n", str(scale)) == expected
