"""Detect drift between the incremental panel and a rebuild, caused by late data or retention."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    inline,
    lit,
    struct,
    when,
)

from macroloom.domain import ECONOMY_KEYS


def panel_drift(
    stored: DataFrame, rebuilt: DataFrame, tolerance: float = 1e-6
) -> DataFrame:
    """Return one `finding` per `changed` value and per `only_stored` or `only_rebuilt` month.

    Null versus non-null counts as a change. An empty result means a full refresh changes nothing.
    """
    join_keys = [*ECONOMY_KEYS, "period"]
    value_columns = stored.drop(*join_keys).columns
    old, new = col("old"), col("new")

    def build_finding(
        name: str, drift_type: str, before: Column | None, after: Column | None
    ) -> Column:
        return struct(
            lit(name).alias("column_name"),
            lit(drift_type).alias("finding"),
            lit(before).cast("double").alias("stored_value"),
            lit(after).cast("double").alias("rebuilt_value"),
        )

    def compare_column(name: str) -> Column:
        exceeds_tolerance = F.abs(old[name] - new[name]) > tolerance
        has_changed = coalesce(
            exceeds_tolerance, old[name].isNull() != new[name].isNull()
        )
        return when(has_changed, build_finding(name, "changed", old[name], new[name]))

    findings = (
        when(new.isNull(), array(build_finding("*", "only_stored", None, None)))
        .when(old.isNull(), array(build_finding("*", "only_rebuilt", None, None)))
        .otherwise(array_compact(array(*map(compare_column, value_columns))))
    )
    joined = stored.select(*join_keys, struct(*value_columns).alias("old")).join(
        rebuilt.select(*join_keys, struct(*value_columns).alias("new")),
        join_keys,
        "full",
    )
    return joined.filter(~old.eqNullSafe(new)).select(*join_keys, inline(findings))
