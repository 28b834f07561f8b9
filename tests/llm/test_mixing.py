from collections import Counter

import pytest
from pyspark.sql.functions import array, lit, posexplode, xxhash64

from macroloom.llm.mixing import MixtureLevel, allocate_budget, mix_sources
from tests.llm.corpus import (
    make_documents,
    edge_case_rows,
    preserves_extra_columns,
    random_text,
    records,
    split_words,
)

MIXTURE_LEVELS = [
    MixtureLevel("domain", {"web": 3, "books": 1, "spam": 0}),
    MixtureLevel("lang", {"books/en": 3}),
    MixtureLevel("source"),
]
SUPPLY = {
    "web/en/big": 10_000,
    "web/en/small": 50,
    "web/de/big": 10_000,
    "books/en/old": 300,
    "books/de/old": 20,
    "spam/en/any": 10_000,
}


@pytest.mark.parametrize(
    "budget, expected",
    [
        # Siblings cover each shortfall, so totals stay at 300 per web language and 200 for books.
        (800, [250, 50, 300, 180, 20, 0]),
        # Books are exhausted, so their unused budget goes to web, split evenly by language.
        (4000, [1790, 50, 1840, 300, 20, 0]),
        (10**9, [10_000, 50, 10_000, 300, 20, 0]),
    ],
)
def test_reallocates_unused_budget_to_siblings_before_ancestors(
    spark, budget, expected
):
    rows = [(path.split("/"), supply) for path, supply in SUPPLY.items()]
    leaves = spark.createDataFrame(rows, "path array<string>, supply long")
    actual = records(allocate_budget(leaves, MIXTURE_LEVELS, budget, max_epochs=1))
    assert {"/".join(row["path"]): row["budget"] for row in actual} == dict(
        zip(SUPPLY, expected)
    )


def test_each_leaf_fills_budget_with_shortest_prefix_of_seeded_epochs(spark):
    rows = [
        (n, random_text(n, 5 + n * 7 % 57), "en", "big" if n % 10 else "rare")
        for n in range(400)
    ]
    docs = make_documents(spark, rows)
    budgets = {"big": 2000, "rare": 3000}
    mixed_df = mix_sources(
        docs, [MixtureLevel("source", budgets)], 5000, max_epochs=4, seed=3
    )

    sort_keys = [xxhash64(lit(3), lit(n), xxhash64("doc_id", "text")) for n in range(4)]
    candidates_df = docs.select(
        "*", posexplode(array(*sort_keys)).alias("epoch", "draw")
    )
    expected = []
    for row in records(candidates_df.orderBy("epoch", "draw")):
        if budgets[row["source"]] > 0:
            budgets[row["source"]] -= len(split_words(row["text"]))
            expected.append((row["doc_id"], row["epoch"]))
    assert sorted((row["doc_id"], row["epoch"]) for row in records(mixed_df)) == sorted(
        expected
    )
    assert max(epoch for _, epoch in expected) == 2


def test_edge_case_rows_when_budget_exceeds_supply(spark):
    docs = make_documents(spark, edge_case_rows(), clashing=True)
    mixed_df = mix_sources(
        docs, [MixtureLevel("lang"), MixtureLevel("source")], 5.0, max_epochs=2
    )
    actual = records(mixed_df)
    expected = Counter(row[:2] for row in edge_case_rows() * 2 if split_words(row[1]))
    assert Counter((row["doc_id"], row["text"]) for row in actual) == expected
    assert mixed_df.columns == [*docs.columns, "epoch"] and preserves_extra_columns(
        actual
    )


def test_empty_input(spark):
    assert mix_sources(make_documents(spark, []), [MixtureLevel("source")]).isEmpty()


def test_rejects_negative_weights():
    with pytest.raises(ValueError):
        MixtureLevel("source", {"a": -1})
