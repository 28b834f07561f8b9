"""Rate calculations. All rates are percentages, so 0.50 means 0.5%."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide, when

from macroloom.domain import BUSINESS_DAYS
from macroloom.functions.numbers import round_half_away, null_on_overflow


def growth_factor(rate: Column) -> Column:
    """Return `1 + rate / 100`, or null for rates of -100% or less, which cannot be compounded."""
    return when(rate > -100, 1 + rate.cast("double") / 100)


def compound_rates(
    rate: Column, periods: Column | int, over: WindowSpec | None = None
) -> Column:
    """Compound the rates in a group or the window frame `over`.

    Return null unless there are exactly `periods` valid rates.
    """
    factor = growth_factor(rate)
    count = F.count(factor)
    product = F.product(factor)
    if over is not None:
        count = count.over(over)
        product = product.over(over)
    return when(count == periods, 100 * (product - 1))


def annualize_rate(daily_rate: Column, days: int = BUSINESS_DAYS) -> Column:
    """Annualize a business-day rate, rounded to two decimal places. Return null on overflow."""
    annual_rate = 100 * (F.pow(1 + daily_rate.cast("double") / 100, days) - 1)
    return null_on_overflow(round_half_away(annual_rate))


def percent_change(value: Column, base: Column) -> Column:
    """Return the percent change from `base` to two decimal places, or null if `base` is zero."""
    return round_half_away(100 * (try_divide(value.cast("double"), base) - 1))


def real_rate(nominal: Column, inflation: Column) -> Column:
    """Adjust a nominal rate for inflation using the Fisher equation."""
    return 100 * (try_divide(1 + nominal / 100, growth_factor(inflation)) - 1)
