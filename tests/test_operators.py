"""Test generic operators against brute-force results on small random inputs with skew and ties."""

import random
import statistics

import pyarrow as pa
import pytest

from macroloom.analytics.correlations import compute_correlation_matrix
from macroloom.operators.components import connected_components
from macroloom.operators.joins import asof_join
from macroloom.operators.order_statistics import value_positions, with_group_median
from macroloom.sources.tables import load
from tests.support import assert_same_rows, run_reference_query, rows


def table(spark, records, *names):
    return spark.createDataFrame(pa.table(list(zip(*records)), names=list(names)))


@pytest.fixture(scope="module")
def groups():
    rng = random.Random(5)
    clustered = [rng.choice([1.08, 1.08 + rng.random() * 1e-4]) for _ in range(400)]
    dispersed = [rng.gauss(0, 1) * 10 ** rng.randrange(-9, 90) for _ in range(101)]
    return dict(
        enumerate([clustered, dispersed, [3.0], [-1.0, 0.0], [2.0, 2.0, 5.0, 5.0]])
    )


def test_positions_and_medians_are_exact(spark, groups):
    records = [
        (key, value) for key, values in groups.items() for value in [*values, None]
    ]
    df = table(spark, records, "key", "value")
    assert rows(
        value_positions(df, ["key"], "value"), "key", "n_below", "n_equal", "value"
    ) == [
        (key, sorted(values).index(value), values.count(value), value)
        for key, values in groups.items()
        for value in sorted(set(values))
    ]
    medians = rows(with_group_median(df, ["key"], "value", "middle"), "key", "middle")
    assert medians == [(key, statistics.median(groups[key])) for key, _ in records]


def test_asof_join_matches_latest_row_even_if_value_is_null(spark):
    left_df = table(
        spark, [(key, day) for key in (1, 2) for day in (0, 3, 4, 7)], "key", "day"
    )
    versions = [(1, 1, "a"), (1, 4, None), (1, 7, "b"), (3, 0, "c")]
    right_df = table(spark, versions, "key", "day", "text")
    assert rows(asof_join(left_df, right_df, ["key"], "day")) == [
        (1, 0, None),
        (1, 3, "a"),
        (1, 4, None),
        (1, 7, "b"),
        *[(2, day, None) for day in (0, 3, 4, 7)],
    ]


def test_connected_components_match_brute_force(spark):
    rng = random.Random(9)
    edges = [(rng.randrange(-90, 90), rng.randrange(-90, 90)) for _ in range(110)]
    edges += [(500, neighbor) for neighbor in range(400, 460)] + [(1000, 1000)]
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(nodes)) for node, nodes in components.items() if len(nodes) > 1
    )
    assert (
        rows(connected_components(table(spark, edges, "a", "b"), "a", "b")) == expected
    )


def test_correlation_matrix_is_independent_of_tile_size(spark, odd_dir):
    matrix_df = compute_correlation_matrix(
        load(spark, odd_dir, "observations"), tile_size=3
    )
    assert_same_rows(matrix_df, run_reference_query("indicator_correlations", odd_dir))
