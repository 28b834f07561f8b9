"""Test physical plan properties that determine whether jobs scale on a large cluster."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, spark_partition_id, when, xxhash64

from macroloom import storage
from macroloom.operators import joins
from macroloom.operators.panel import macro_panel
from macroloom.operators.staging import stage_series
from macroloom.queries import marts
from macroloom.queries.registry import QUERIES
from macroloom.sources.payloads import select_data_rows, decode_forecasts, decode_series
from macroloom.sources.tables import load, load_stream
from macroloom.streaming import ingest
from tests.support import (
    assert_same_rows,
    run_reference_query,
    make_input_df,
    rows,
    settings,
)


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_panel_prunes_columns_and_partially_aggregates_before_two_shuffles(
    spark, sample_dir
):
    plan = plan_of(macro_panel(marts.aligned_indicators(spark, sample_dir)))
    assert "PushedFilters: [IsNotNull(value)]" in plan
    assert re.findall(r"(\w+):", plan.split("ReadSchema:")[1]) == [
        "obs_date",
        "economy_id",
        "indicator",
        "value",
    ]
    assert plan.count("Exchange") == 2
    assert "partial_sum" in plan.split("Exchange")[-1]
    assert "SortAggregate" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "retention_filter",
        "recent_panel",
        "latest_values",
        "credit_comparison",
        "check_policy_rate",
    ],
)
def test_retention_filter_is_pushed_down_to_scan(spark, sample_dir, name):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        (pushed,) = re.findall(
            r"PushedFilters: \[.*?\]", plan_of(QUERIES[name](spark, sample_dir))
        )
    assert "GreaterThanOrEqual(obs_date,2015-10-01)" in pushed


def test_relationships_query_aggregates_before_join(spark, sample_dir):
    plan = plan_of(QUERIES["check_relationships"](spark, sample_dir))
    assert plan.index("Join") < plan.index("partial_count")


def test_stream_filters_payloads_without_shuffling_observations(
    spark, store, odd_dir, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        ingest, "insert_first", lambda _, df, *args: plans.append(plan_of(df))
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        ingest.stream_series(load_stream(spark, odd_dir, "series_payloads"), store)
    assert plans and not any("hashpartitioning" in plan for plan in plans)


def test_union_series_uses_single_scan(spark, sample_dir):
    assert plan_of(marts.union_series(spark, sample_dir)).count("FileScan") == 1


def test_stage_series_prunes_partitions_by_group(spark, store):
    store.start_from(make_input_df(spark, "observations", [{"series_group": "fx"}]))
    plan = plan_of(stage_series(store.series.read_with_folders(), "fx"))
    assert re.search(r"PartitionFilters: \[[^]]*group#\d+ = fx", plan)


@pytest.mark.parametrize(
    "decode, table",
    [(decode_series, "series_payloads"), (decode_forecasts, "forecast_pages")],
)
def test_payload_body_is_parsed_once_and_never_shuffled(
    spark, sample_dir, decode, table
):
    plan = plan_of(
        select_data_rows(decode(load(spark, sample_dir, table))).where("fault is null")
    )
    assert plan.count("parseJson") == 1
    assert "Exchange" not in plan[plan.index("body#") :]


@pytest.mark.parametrize(
    "name",
    [
        "forecast_vs_actual",
        "latest_values",
        "source_freshness",
        "inflation_ranking",
        "fx_cross_rate",
        "range_compound",
        "policy_rate_gap",
        "panel_vintages",
        "indicator_correlations",
        "ordered_output",
    ],
)
def test_plans_have_no_python_udf_cross_join_or_single_partition(
    spark, odd_dir, monkeypatch, name
):
    dfs, save = [], storage.save
    monkeypatch.setattr(
        storage, "save", lambda df, path: dfs.append(df) or save(df, path)
    )
    dfs.append(QUERIES[name](spark, odd_dir))
    for plan in map(plan_of, dfs):
        assert not re.search(
            "EvalPython|InPandas|Cartesian|NestedLoop|SinglePartition", plan
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_distributes_hot_key_without_aqe(spark, monkeypatch, how):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 2000)
    key = when(col("id") % 3 == 0, 0).when(col("id") % 7 != 0, col("id") % 1000)
    facts_df = spark.range(90_000, numPartitions=16).select(key.alias("key"), "id")
    lookup_df = spark.range(how == "left_anti", 900).selectExpr(
        "id AS key", "-id AS _salt"
    )
    no_aqe_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, no_aqe_conf):
        joined_df = joins.salted_join(facts_df, lookup_df, ["key"], how)
        result = joined_df.withColumn("task", spark_partition_id()).toArrow()
    assert rows(result.drop_columns("task")) == rows(
        facts_df.join(lookup_df, "key", how)
    )
    hot_key_partitions = [
        partition for key, partition in rows(result, "key", "task") if key == 0
    ]
    assert max(Counter(hot_key_partitions).values()) < len(hot_key_partitions) / 3


def test_lookup_join_splits_skewed_partition_above_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 999)
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1000)
    facts_df = spark.range(300_000, numPartitions=8).select(
        key.alias("key"), xxhash64("id")
    )
    skew_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
    }
    with settings(spark, skew_conf):
        joined_df = joins.lookup_join(
            facts_df, facts_df.groupBy("key").count(), ["key"], "left"
        )
        assert joined_df.toArrow().num_rows == 300_000
        assert "skew=true" in plan_of(joined_df)


@pytest.mark.parametrize(
    "limit, join", [(50, "ShuffledHashJoin"), (10, "SortMergeJoin")]
)
def test_lookup_join_uses_sort_merge_only_when_too_large_to_hash(
    spark, monkeypatch, limit, join
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", limit)
    facts_df = spark.range(1000).select((col("id") % 100).alias("key"))
    joined_df = joins.lookup_join(facts_df, facts_df.groupBy("key").count(), ["key"])
    assert join in plan_of(joined_df)
    assert rows(joined_df) == [(key, 10) for key in range(100) for _ in range(10)]


@pytest.mark.parametrize(
    "name",
    [
        "series_insert_new",
        "keyed_replace",
        "duplicate_series_clusters",
        "range_compound",
        "fx_cross_rate",
    ],
)
def test_results_match_reference_above_broadcast_limit(
    spark, odd_dir, monkeypatch, name
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    assert_same_rows(QUERIES[name](spark, odd_dir), run_reference_query(name, odd_dir))
