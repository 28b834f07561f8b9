"""Window frames over monthly rows.

These windows are applied after aggregating to one row per entity and month, so partition size
is bounded by the number of months, regardless of how many raw observations an entity has.
"""

from collections.abc import Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lag

from macroloom.functions.dates import month_number
from macroloom.functions.rates import compound_rates


def period_window(keys: Sequence[str]) -> WindowSpec:
    """Return a per-entity window ordered by period. Row offsets skip missing months."""
    return Window.partitionBy(*keys).orderBy("period")


def calendar_month_window(keys: Sequence[str], start: int, end: int) -> WindowSpec:
    """Return a range window from `start` to `end` calendar months relative to the current row."""
    return (
        Window.partitionBy(*keys)
        .orderBy(month_number("period"))
        .rangeBetween(start, end)
    )


def value_at_month_offset(
    column: Column | str, keys: Sequence[str], offset: int
) -> Column:
    """Return the value `offset` calendar months later (earlier if negative), or null."""
    return F.max(column).over(calendar_month_window(keys, offset, offset))


def compound_rows(rate: str, keys: Sequence[str], start: int, end: int) -> Column:
    """Compound `rate` over a row frame. Return null if any rate is missing or invalid."""
    return compound_rates(
        col(rate), end - start + 1, period_window(keys).rowsBetween(start, end)
    )


def compound_months(rate: str, keys: Sequence[str], start: int, end: int) -> Column:
    """Compound `rate` over calendar months. Return null if any rate is missing or invalid."""
    return compound_rates(
        col(rate), end - start + 1, calendar_month_window(keys, start, end)
    )


def run_number(label: Column, window: WindowSpec) -> Column:
    """Assign a group number to each run of consecutive equal labels (gaps and islands)."""
    is_run_start = ~label.eqNullSafe(lag(label).over(window))
    return count_if(is_run_start).over(window.rowsBetween(Window.unboundedPreceding, 0))
