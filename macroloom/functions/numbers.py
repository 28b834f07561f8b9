"""Fast fixed-point arithmetic using doubles, and rounding that tolerates floating-point error."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lit,
    nullif,
    nullifzero,
    percentile_approx,
    rint,
    signum,
    tanh,
    try_divide,
    when,
)

from macroloom.schemas import VALUE

SCALE_FACTOR = 10**VALUE.scale

# Tolerances for detecting rounding ties after about a dozen floating-point operations. The
# absolute tolerance covers cancellation error, in units of the last retained decimal place.
_RELATIVE_TOLERANCE = 2e-15
_ABSOLUTE_TOLERANCE = 3e-11
# At or above this many units of the last decimal place, the tolerance would alter the result.
_LARGE_VALUE_THRESHOLD = 1e12


def to_fixed_point(value: Column) -> Column:
    """Scale a value with up to four decimal places to whole ten-thousandths, as a double.

    Sums and differences of these values are exact up to 2**53 and do not overflow beyond it.
    They also aggregate about twice as fast as high-precision decimals.
    """
    return rint(value.cast("double") * SCALE_FACTOR)


def round_half_away(number: Column, places: int = 2) -> Column:
    """Round a double half away from zero, compensating for floating-point error.

    Naive rounding would round 1.005, computed as 1.00499999999999, down to 1.00.
    """
    adjusted = (
        number * (10**places * (1 + _RELATIVE_TOLERANCE))
        + signum(number) * _ABSOLUTE_TOLERANCE
    )
    # Adding zero normalizes -0.0 to 0.0.
    rounded = rint(adjusted) / 10**places + 0.0
    is_below_threshold = F.abs(number) < _LARGE_VALUE_THRESHOLD / 10**places
    return when(is_below_threshold, rounded).otherwise(F.round(number, places))


def null_on_overflow(number: Column) -> Column:
    """Replace a double that overflowed to positive infinity with null."""
    return nullif(number, lit(float("inf")))


def soft_clip(number: Column, scale: Column, limit: float) -> Column:
    """Divide `number` by `scale` and smoothly bound it to [-limit, limit] using tanh."""
    return limit * tanh(try_divide(number, limit * scale))


def median_nonzero_magnitude(number: Column, over: WindowSpec) -> Column:
    """Return the approximate median of nonzero absolute values in a window, or null if none."""
    return percentile_approx(nullifzero(F.abs(number)), 0.5).over(over)
