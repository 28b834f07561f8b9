"""Ingestion contracts: the rules a row must satisfy before it is written to a raw table."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    col,
    concat,
    explode,
    expr,
    lit,
    size,
    struct,
    when,
)
from pyspark.sql.types import StructType

from macroloom.schemas import DATE, LONG, TEXT, VALUE, require_columns, schema_of


class ContractError(ValueError):
    """Raised when rows violate a contract. `violations` holds every violation."""

    def __init__(self, message: str, violations: DataFrame):
        super().__init__(message)
        self.violations = violations


@dataclass(frozen=True)
class Contract:
    """A required schema and named rules, each a SQL predicate that matches invalid rows.

    Columns with a different type are cast to the schema type. A value that fails the cast
    violates the rule `<column>_unreadable`, and no other rule for that column.
    """

    schema: StructType
    rules: Mapping[str, str]

    def broken_rules(self, *extra_violations: Column) -> Column:
        """Return an array of a row's violated rule names and any non-null `extra_violations`."""
        rule_exprs = [
            when(expr(condition), rule) for rule, condition in self.rules.items()
        ]
        return array_compact(array(*extra_violations, *rule_exprs))

    def is_broken(self) -> Column:
        return expr(
            " or ".join(f"({condition}) is true" for condition in self.rules.values())
        )

    def violations(self, df: DataFrame) -> DataFrame:
        """Return one row per input row and violated `rule`, with the original uncast values."""
        cast_failures = self._failures(df)
        cast_errors = [
            when(failed, f"{name}_unreadable") for name, failed in cast_failures.items()
        ]
        suppressed_rules = [
            when(failed, f"{name}_null") for name, failed in cast_failures.items()
        ]
        annotated = df.select(
            *self.schema.names,
            struct("*").alias("given"),
            array_compact(array(*cast_errors).cast("array<string>")).alias(
                "unreadable"
            ),
            array(*suppressed_rules).cast("array<string>").alias("explained"),
        )
        violated_rules = concat(
            "unreadable", array_except(self.broken_rules(), "explained")
        )
        invalid = annotated.withColumns(self._casts(df)).filter(
            self.is_broken() | (size("unreadable") > 0)
        )
        return invalid.select("given.*", explode(violated_rules).alias("rule"))

    def judged(self, df: DataFrame) -> DataFrame:
        """Cast rows to the contract schema and add an `is_valid` flag."""
        is_castable = ~reduce(or_, self._failures(df).values(), lit(False))
        coerced = df.withColumns({**self._casts(df), "is_valid": is_castable})
        return coerced.withColumn("is_valid", col("is_valid") & ~self.is_broken())

    def valid_rows(self, df: DataFrame) -> DataFrame:
        """Return the rows that pass every rule, cast to the contract schema."""
        return self.judged(df).filter("is_valid").drop("is_valid")

    def enforce(self, df: DataFrame) -> DataFrame:
        """Return the cast rows if all are valid, or raise `ContractError` with every violation."""
        violations = self.violations(df)
        counts = sorted(violations.groupBy("rule").count().collect())
        if counts:
            raise ContractError(
                ", ".join(f"{rule}: {n}" for rule, n in counts), violations
            )
        casts = self._casts(df)
        return df.withColumns(casts) if casts else df

    def _casts(self, df: DataFrame) -> dict[str, Column]:
        require_columns(df.schema, self.schema.names)
        return {
            field.name: col(field.name).try_cast(field.dataType)
            for field in self.schema
            if df.schema[field.name].dataType != field.dataType
        }

    def _failures(self, df: DataFrame) -> dict[str, Column]:
        casts = self._casts(df).items()
        return {
            name: col(name).isNotNull() & coerced.isNull() for name, coerced in casts
        }


SERIES_CONTRACT = Contract(
    schema=schema_of(series_id=LONG, indicator=TEXT, obs_date=DATE, value=VALUE),
    rules={
        "series_id_null": "series_id is null",
        "series_id_not_positive": "series_id <= 0",
        "indicator_null": "indicator is null",
        "indicator_too_long": "length(indicator) > 50",
        "obs_date_null": "obs_date is null",
    },
)

FORECAST_CONTRACT = Contract(
    schema=schema_of(
        indicator=TEXT, horizon=TEXT, survey_date=DATE, median=VALUE, mean=VALUE
    ),
    rules={
        "indicator_null": "indicator is null",
        "indicator_too_long": "length(indicator) > 50",
        "horizon_null": "horizon is null",
        "horizon_too_long": "length(horizon) > 20",
        "survey_date_null": "survey_date is null",
        "median_null": "median is null",
    },
)


def decoded_violations(decoded: DataFrame, contract: Contract) -> DataFrame:
    """Return one row per decoded row and violated `rule`, including decoding errors in `fault`."""
    invalid = decoded.filter(col("fault").isNotNull() | contract.is_broken())
    return invalid.withColumn("rule", explode(contract.broken_rules(col("fault"))))


def filter_valid_keys(records: DataFrame) -> DataFrame:
    """Return the records with a valid key: a positive `series_id` and a non-null `obs_date`."""
    return records.filter((col("series_id") > 0) & col("obs_date").isNotNull())
