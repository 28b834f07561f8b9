"""Declarative data quality checks. Each returns its violations and passes if there are none."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, when

from macroloom.operators.joins import hot_keys, unlisted
from macroloom.operators.staging import union_all

# Counting this many distinct keys uses about 200 MB of memory per task.
_KEYS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class RowCheck:
    """Row-level check that fails for each row matching the SQL predicate `violated_if`."""

    rule: str
    violated_if: str

    def violations(self, df: DataFrame) -> DataFrame:
        return df.filter(self.violated_if)


@dataclass(frozen=True)
class Unique:
    """Uniqueness check on `columns`. Fails once per duplicate key, ignoring keys with a null."""

    columns: tuple[str, ...]
    rule: str = "unique"

    def violations(self, df: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
        """Return the duplicate keys with their row counts in `n_rows`.

        Nearly all keys are unique, so the number of tasks scales with the row count.
        Hot keys are split off and pre-aggregated before the shuffle to avoid skew.
        """
        keys = [*self.columns, *group_by]
        n_tasks, subsets = df.count() // _KEYS_PER_TASK + 1, [df]
        if n_tasks > df.sparkSession.sparkContext.defaultParallelism:
            skewed_keys = broadcast(hot_keys(df, keys))
            non_skewed = df.join(skewed_keys, keys, "left_anti").repartition(
                n_tasks, *keys
            )
            subsets = [non_skewed, df.join(skewed_keys, keys, "left_semi")]
        counts = union_all(
            _key_counts(subset, self.columns, group_by) for subset in subsets
        )
        return counts.filter("n_rows > 1")


@dataclass(frozen=True)
class Relationship:
    """Foreign key check. Fails for each row whose non-null `columns` have no match in `parent`."""

    columns: tuple[str, ...]
    parent: str
    rule: str = "relationships"

    def violations(
        self, df: DataFrame, parent_df: DataFrame, group_by: Sequence[str] = ()
    ) -> DataFrame:
        """Return the orphaned keys with their row counts in `n_rows`."""
        return unlisted(
            _key_counts(df, self.columns, group_by), parent_df, self.columns
        )


Check = RowCheck | Unique | Relationship


@dataclass(frozen=True)
class Suite:
    """The checks for one relation.

    With `split_by`, rows are grouped by that column, and `parts` maps each value to be checked
    to its relation name in the report. All groups are checked in the same pass.
    """

    relation: str
    checks: Sequence[Check]
    split_by: str | None = None
    parts: Mapping[str, str] = field(default_factory=dict)


def not_null(*columns: str) -> RowCheck:
    """Build a check that fails for each row with a null in any of `columns`."""
    return RowCheck(
        "not_null", " or ".join(f"`{column}` is null" for column in columns)
    )


def unique(*columns: str) -> Unique:
    return Unique(columns)


def between(column: str, low: float, high: float, only_if: str = "true") -> RowCheck:
    """Build an inclusive range check for rows matching `only_if`. Nulls pass."""
    return RowCheck(
        "between", f"({only_if}) and (`{column}` < {low} or `{column}` > {high})"
    )


def accepted_values(
    column: str, values: Sequence[str], pattern: str | None = None
) -> RowCheck:
    """Build a check that `column` is in `values` or matches the regex `pattern`. Nulls pass."""
    predicate = f"`{column}` in ({', '.join(map(_sql_string_literal, values))})"
    if pattern is not None:
        predicate += f" or `{column}` rlike {_sql_string_literal(pattern)}"
    return RowCheck("accepted_values", f"not ({predicate})")


def find_row_violations(df: DataFrame, checks: Sequence[RowCheck]) -> DataFrame:
    """Return one row per input row and violated `rule`, evaluating all checks in one pass."""
    violates_any = " or ".join(f"({check.violated_if})" for check in checks)
    rules = ", ".join(
        f"if({check.violated_if}, {_sql_string_literal(check.rule)}, null)"
        for check in checks
    )
    return df.filter(violates_any).selectExpr(
        "*", f"explode(array_compact(array({rules}))) as rule"
    )


def run_checks(
    relations: Mapping[str, DataFrame], suites: Sequence[Suite]
) -> DataFrame:
    """Run the suites and return the `failures` count and `status` per relation and rule."""
    results = [
        result for suite in suites for result in _evaluate_suite(suite, relations)
    ]
    # Add a zero count for every declared rule so that passing rules appear in the report.
    values_sql = ", ".join(
        f"({_sql_string_literal(name)}, {_sql_string_literal(check.rule)}, 0L)"
        for suite in suites
        for name in suite.parts.values() or [suite.relation]
        for check in suite.checks
    )
    zero_counts = (
        results[0].sparkSession.sql(f"VALUES {values_sql}").toDF(*results[0].columns)
    )
    return (
        union_all([zero_counts, *results])
        .groupBy("relation", "rule")
        .agg(F.sum("failures").alias("failures"))
        .withColumn("status", when(col("failures") == 0, "pass").otherwise("fail"))
    )


def _evaluate_suite(
    suite: Suite, relations: Mapping[str, DataFrame]
) -> Iterator[DataFrame]:
    """Yield a suite's partial failure counts as DataFrames of `relation`, `rule` and `failures`."""
    df, relation_expr, group_by = (
        relations[suite.relation],
        _sql_string_literal(suite.relation),
        [],
    )
    if suite.split_by is not None:
        df = df.filter(col(suite.split_by).isin(*suite.parts))
        group_by = [suite.split_by]
        map_args = ", ".join(
            _sql_string_literal(text) for item in suite.parts.items() for text in item
        )
        relation_expr = f"map({map_args})[`{suite.split_by}`]"

    def to_failure_counts(
        violations: DataFrame, rule_expr: str, count_expr: str = "1L"
    ) -> DataFrame:
        return violations.selectExpr(relation_expr, rule_expr, count_expr).toDF(
            "relation", "rule", "failures"
        )

    if row_checks := [check for check in suite.checks if isinstance(check, RowCheck)]:
        yield to_failure_counts(find_row_violations(df, row_checks), "rule")
    for check in suite.checks:
        if isinstance(check, Unique):
            yield to_failure_counts(
                check.violations(df, group_by), _sql_string_literal(check.rule)
            )
        elif isinstance(check, Relationship):
            orphans = check.violations(df, relations[check.parent], group_by)
            yield to_failure_counts(orphans, _sql_string_literal(check.rule), "n_rows")


def _key_counts(
    df: DataFrame, columns: Sequence[str], group_by: Sequence[str]
) -> DataFrame:
    non_null_rows = df.filter(f"not ({not_null(*columns).violated_if})")
    return non_null_rows.groupBy(*columns, *group_by).agg(count("*").alias("n_rows"))


def _sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
