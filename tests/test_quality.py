"""Test that contracts, quality checks, freshness and audits flag bad data and pass valid rows."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date
from decimal import Decimal

import pytest

from macroloom.quality import checks
from macroloom.quality.contracts import (
    FORECAST_CONTRACT,
    SERIES_CONTRACT,
    ContractError,
)
from macroloom.quality.coverage import source_freshness
from macroloom.quality.drift import panel_drift
from macroloom.queries import quality
from macroloom.schemas import SchemaError
from tests.support import (
    collect_ordered_column,
    create_duckdb_connection,
    make_input_df,
    timestamp_at_hour,
    month,
    rows,
)


def test_series_contract_allows_null_values_and_extra_columns(spark):
    df = make_input_df(
        spark, "series_records", [{"value": 4.31}, {"value": None, "indicator": ""}]
    )
    assert SERIES_CONTRACT.enforce(df) is df


def test_strict_contract_reports_all_violations_together(spark):
    records = [
        {"series_id": 0, "indicator": None},
        {"series_id": -1},
        {"series_id": None},
    ]
    with pytest.raises(ContractError) as exc_info:
        SERIES_CONTRACT.enforce(make_input_df(spark, "series_records", records))
    assert (
        str(exc_info.value)
        == "indicator_null: 1, series_id_not_positive: 2, series_id_null: 1"
    )
    assert exc_info.value.violations.count() == 4


def test_forecast_contract_requires_median_but_not_mean(spark):
    surveys_df = make_input_df(
        spark, "forecasts", [{"survey_date": month(0), "median": 1}, {"mean": 1}]
    )
    assert rows(FORECAST_CONTRACT.violations(surveys_df), "forecast_id", "rule") == [
        (2, "median_null"),
        (2, "survey_date_null"),
    ]


def test_missing_required_column_raises(spark):
    with pytest.raises(SchemaError, match="obs_date"):
        SERIES_CONTRACT.violations(
            make_input_df(spark, "series_records", []).drop("obs_date")
        )


def test_checks_count_failures_and_only_not_null_rejects_nulls(spark):
    relations = {
        "child": spark.sql(
            "VALUES (1, 'a'), (1, 'a'), (1, 'it\\'s'), (101, 'B'), (NULL, NULL), (NULL, NULL)"
        ).toDF("n", "label"),
        "parent": spark.sql("SELECT 101 AS n"),
    }
    child_checks = [
        checks.not_null("n", "label"),
        checks.unique("n"),
        checks.unique("n", "label"),
        checks.between("n", 2, 100, only_if="label <> 'a'"),
        checks.accepted_values("label", ["a", "b", "it's"]),
        checks.Relationship(("n",), "parent"),
    ]
    parent_checks = [checks.RowCheck("odd", "n % 2 = 0")]
    suites = [
        checks.Suite("child", child_checks),
        checks.Suite("parent", parent_checks),
    ]
    assert rows(checks.run_checks(relations, suites)) == [
        ("child", "accepted_values", 1, "fail"),
        ("child", "between", 2, "fail"),
        ("child", "not_null", 2, "fail"),
        ("child", "relationships", 3, "fail"),
        ("child", "unique", 2, "fail"),
        ("parent", "odd", 0, "pass"),
    ]


def test_freshness_thresholds_are_inclusive_and_configurable_per_source(spark):
    records = [
        {
            "economy_id": economy_id,
            "series_group": group,
            "ingested_at": timestamp_at_hour(-age),
        }
        for economy_id, age in enumerate([-1, 36, 37, 72, 73])
        for group in ("fx", "credit")
    ]
    observations = make_input_df(spark, "observations", records)
    forecasts = make_input_df(spark, "forecasts", [])
    report = source_freshness(
        observations, forecasts, timestamp_at_hour(0), own_limits={"credit": (72, 900)}
    )
    statuses = {
        source: collect_ordered_column(
            report.filter(report.source == source), "economy_id", "status"
        )
        for source in ("fx", "credit", "forecasts")
    }
    assert statuses == {
        "fx": ["pass", "pass", "warn", "warn", "error"],
        "credit": ["pass", "pass", "pass", "pass", "warn"],
        "forecasts": ["error"] * 5,
    }


def assert_quantiles(values, estimates, rank_error):
    for quantile, estimate in estimates.items():
        lo_rank = bisect_left(values, estimate)
        hi_rank = bisect_right(values, estimate)
        assert lo_rank < hi_rank
        assert (
            lo_rank / len(values) - rank_error
            <= quantile
            <= hi_rank / len(values) + rank_error
        )


def test_value_quantiles_are_within_rank_error(spark, data_dir):
    exact = create_duckdb_connection(data_dir).sql("""
        SELECT indicator, year(obs_date), list(value::DOUBLE ORDER BY value)
        FROM observations WHERE value IS NOT NULL GROUP BY ALL ORDER BY ALL
        """)
    result = rows(quality.value_quantiles_approx(spark, data_dir))
    for (*group, values), (*actual, n, p05, p50, p95) in zip(
        exact.fetchall(), result, strict=True
    ):
        assert (actual, n) == (group, len(values))
        assert_quantiles(values, {0.05: p05, 0.5: p50, 0.95: p95}, 0.01)


def test_load_delay_quantiles_are_within_rank_error(spark, data_dir):
    exact = create_duckdb_connection(data_dir).sql("""
        SELECT indicator, list_sort(list(ingested_at::DATE - obs_date))
        FROM (
            FROM observations QUALIFY ingested_at > min(ingested_at) OVER (PARTITION BY series_id)
        )
        GROUP BY ALL ORDER BY ALL
        """)
    result = rows(quality.load_delay_quantiles(spark, data_dir))
    for (indicator, delays), (*actual, p50, p90, p99) in zip(
        exact.fetchall(), result, strict=True
    ):
        assert actual == [indicator, len(delays), delays[-1]]
        assert_quantiles(delays, {0.5: p50, 0.9: p90, 0.99: p99}, 0.002)


def test_active_series_approx_counts_are_within_tolerance(spark, data_dir):
    exact = create_duckdb_connection(data_dir).sql("""
        SELECT
            indicator, grain, date_trunc(grain, obs_date)::DATE,
            count(*), count(DISTINCT series_id), count(DISTINCT economy_id)
        FROM (SELECT *, unnest(['month', 'year']) AS grain FROM observations)
        WHERE value IS NOT NULL GROUP BY ALL ORDER BY ALL
        """)
    result = rows(quality.active_series_approx(spark, data_dir))
    for expected, actual in zip(exact.fetchall(), result, strict=True):
        assert actual[:4] == expected[:4]
        assert actual[4:] == pytest.approx(expected[4:], rel=0.05)


def test_contract_coerces_types_and_reports_all_cast_failures(spark):
    records = [
        ("x7", "cpi", "2020-01-01", "abc"),
        ("0", "cpi", "soon", None),
        (None, "cpi", "2020-01-01", "1e9"),
        ("7", "cpi", "2020-01-01", "4.31"),
    ]
    raw_df = spark.createDataFrame(
        records, "series_id indicator obs_date value".split()
    )
    assert rows(SERIES_CONTRACT.violations(raw_df), "series_id", "rule") == [
        (None, "series_id_null"),
        (None, "value_unreadable"),
        ("0", "obs_date_unreadable"),
        ("0", "series_id_not_positive"),
        ("x7", "series_id_unreadable"),
        ("x7", "value_unreadable"),
    ]
    expected = [(7, "cpi", date(2020, 1, 1), Decimal("4.31"))]
    assert rows(SERIES_CONTRACT.valid_rows(raw_df)) == expected
    assert rows(SERIES_CONTRACT.enforce(raw_df.filter("series_id = '7'"))) == expected


def test_panel_drift_reports_changed_values_and_unmatched_periods(spark):
    schema = "economy_id long, period int, cpi double, spread double"
    stored = [
        (1, 1, 1.0, None),
        (1, 2, 1.0, None),
        (1, 3, 1.0, 2.0),
        (1, 4, None, None),
    ]
    rebuilt = [
        (1, 1, 1.0000001, None),
        (1, 2, 1.1, 0.0),
        (1, 3, 1.0, 2.0),
        (1, 5, 1.0, 1.0),
    ]
    assert rows(
        panel_drift(*(spark.createDataFrame(x, schema) for x in (stored, rebuilt)))
    ) == [
        (1, 2, "cpi", "changed", 1.0, 1.1),
        (1, 2, "spread", "changed", None, 0.0),
        (1, 4, "*", "only_stored", None, None),
        (1, 5, "*", "only_rebuilt", None, None),
    ]


def test_relationship_check_aggregates_keys_before_join(spark):
    child_df = spark.range(1000).selectExpr("nullif(id % 4, 0) AS id")
    orphans_df = checks.Relationship(("id",), "listed").violations(
        child_df, spark.range(3)
    )
    plan = orphans_df._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Join") < plan.index("partial_count")
    assert rows(orphans_df) == [(3, 250)]


def test_unique_check_scales_partitions_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(checks, "_KEYS_PER_TASK", 200)
    monkeypatch.setattr("macroloom.operators.joins.ROWS_PER_SALT", 1000)
    df = spark.range(30_000).selectExpr("least(id div 2, 10000) AS id")
    duplicates_df = checks.unique("id").violations(df)
    result = duplicates_df.selectExpr("*", "spark_partition_id() AS task").toArrow()
    assert rows(result, "id", "n_rows") == [(n, 2) for n in range(10_000)] + [
        (10_000, 10_000)
    ]
    assert max(Counter(result["task"].to_pylist()).values()) <= 200
