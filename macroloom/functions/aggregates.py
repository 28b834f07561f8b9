"""Aggregate expressions over stored values. All aggregates return doubles.

Each uses a small, fixed-width aggregation buffer, so Spark can apply partial hash aggregation
before the shuffle. Each task emits one row per group, regardless of group size.
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    covar_pop,
    greatest,
    least,
    lit,
    pmod,
    stddev_pop,
    try_divide,
    unix_date,
    when,
)

from macroloom.functions.numbers import SCALE_FACTOR, to_fixed_point
from macroloom.schemas import VALUE

# Size of the stored decimal type's unscaled range, covering positive and negative values.
_VALUE_SPAN = 2 * 10**VALUE.precision


def indicator_value(indicator: str) -> Column:
    """Return an observation's value if it belongs to `indicator`, otherwise null."""
    return when(col("indicator") == indicator, col("value"))


def exact_mean(value: Column) -> Column:
    """Return the double nearest to the exact mean, independent of row order.

    Equal means produce identical doubles, so a pegged series stays exactly constant.
    """
    return try_divide(F.sum(to_fixed_point(value)), count(value) * SCALE_FACTOR)


def rounded_mean(value: Column) -> Column:
    """Return the mean to ten decimal places, rounding half away from zero."""
    return F.round(exact_mean(value), 10)


def latest_value(value: Column, day: Column | str = "obs_date") -> Column:
    """Return the latest non-null value by date, breaking ties by the greatest value.

    Date and value are packed into one integer because `max` on a struct would force a sort.
    """
    offset_value = to_fixed_point(value).cast("long") + _VALUE_SPAN // 2
    max_packed = F.max(offset_value + unix_date(day) * _VALUE_SPAN)
    return (pmod(max_packed, _VALUE_SPAN) - _VALUE_SPAN // 2) / SCALE_FACTOR


def correlation(
    x: Column, y: Column, min_pairs: int = 2, over: WindowSpec | None = None
) -> Column:
    """Compute the Pearson correlation of non-null pairs in a group or the window frame `over`.

    Return null for too few pairs or a constant input, where `corr` would fail or return NaN.
    """
    x, y = when(y.isNotNull(), x), when(x.isNotNull(), y)
    moments = [count(x), covar_pop(x, y), stddev_pop(x), stddev_pop(y)]
    extrema = [F.min(x), F.max(x), F.min(y), F.max(y)]
    n, covariance, x_stddev, y_stddev, x_min, x_max, y_min, y_max = (
        aggregate if over is None else aggregate.over(over)
        for aggregate in moments + extrema
    )
    is_defined = (n >= min_pairs) & (x_min < x_max) & (y_min < y_max)
    coefficient = try_divide(covariance, x_stddev * y_stddev)
    return when(is_defined, greatest(lit(-1.0), least(lit(1.0), coefficient)))
