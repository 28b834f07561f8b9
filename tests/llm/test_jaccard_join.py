"""Jaccard similarity join tests using near-duplicates generated by random edits."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from macroloom import storage
from macroloom.llm import definitions, jaccard_prefixes, queries
from macroloom.llm.jaccard_join import (
    SimilarityConfig,
    choose_size_boundary,
    drop_near_duplicates,
    find_jaccard_components,
)
from tests.llm.corpus import (
    assert_matches_reference_sql,
    make_documents,
    edge_case_rows,
    preserves_extra_columns,
    random_text,
    records,
    split_words,
)


def make_corpus():
    """Build chains and dense clusters of near-duplicates of varying length, some sharing a passage."""
    rng, texts = random.Random(8), []
    for chain_id, length in enumerate(
        [1, 2, 4, 5, 8, 9, 11, 14, 20, 30, 45, 70, 100, 150] * 2
    ):
        words = split_words(random_text(chain_id, length)) + split_words(
            random_text("passage", 30)
        ) * (chain_id % 3 == 0)
        for _ in range(8):
            texts.append(" ".join(words))
            pos = rng.choice([len(words), len(words) - 1, rng.randrange(len(words))])
            words[pos : pos + rng.randint(0, 1)] = [rng.choice(["Ab", "aB", "É", "é"])]
    for variant_id in range(150):
        variant_words = split_words(random_text("crowd", 120))
        for _ in range(rng.choice([1, 1, 1, 2, 4])):
            variant_words[rng.randrange(len(variant_words))] = f"edit{variant_id % 50}"
        texts.append(" ".join(variant_words))
    texts += [random_text("copies")] * 40
    rng.shuffle(texts)
    return [(n, text, "en", "a") for n, text in enumerate(texts)] + edge_case_rows()


def brute_force(rows, width, threshold):
    """Compare all pairs and return each row's ID, shingle count, component ID and link count."""
    shingle_sets = []
    for _, text, *_ in rows:
        words = [word.encode().lower() for word in split_words(text)]
        starts = range(max(len(words) - width, 0) + 1) if words else ()
        shingle_sets.append({tuple(words[start : start + width]) for start in starts})
    components = [{n} for n in range(len(rows))]
    n_links = Counter()
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and Fraction(
            overlap, len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ) >= Fraction(threshold):
            n_links.update([a, b])
            merged = components[a] | components[b]
            for member in merged:
                components[member] = merged
    member_ids = [
        [rows[n][0] for n in component if rows[n][0] is not None]
        for component in components
    ]
    return [
        (row[0], len(shingle_sets[n]), min(member_ids[n], default=None), n_links[n])
        for n, row in enumerate(rows)
    ]


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(4, 0.85),
        SimilarityConfig(2, 0.5, subset_size=3, boundary=25, block_sets=40),
    ],
    ids=["by cost", "small blocks and many small sets"],
)
def test_components_and_links_match_brute_force(spark, similarity):
    result = find_jaccard_components(
        make_documents(spark, make_corpus(), clashing=True), similarity
    )
    expected = brute_force(make_corpus(), similarity.width, str(similarity.threshold))
    assert Counter(tuple(row)[:4] for row in result.collect()) == Counter(expected)


def test_keeps_one_row_per_component_with_dense_clusters_and_frequent_shingles(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard_prefixes, "_SAMPLE_ONE_IN", 2)
    docs = make_documents(spark, make_corpus(), clashing=True)
    result = records(drop_near_duplicates(docs, SimilarityConfig(block_sets=10)))
    labelled = zip(make_corpus(), brute_force(make_corpus(), 5, "0.8"))
    expected = {
        row[:2] for row, (doc_id, _, component, _) in labelled if doc_id == component
    }
    assert Counter((row["doc_id"], row["text"]) for row in result) == Counter(expected)
    assert preserves_extra_columns(result)


def test_looks_up_each_text_once_across_tiles(spark, monkeypatch):
    saved, original_save = {}, storage.save
    monkeypatch.setattr(
        storage,
        "save",
        lambda df, path: saved.setdefault(path, original_save(df, path)),
    )
    near_duplicates = [
        (n, f"{random_text('crowd', 120)} edit{n}", "en", "a") for n in range(60)
    ]
    result = find_jaccard_components(
        make_documents(spark, near_duplicates), SimilarityConfig(4, 0.85, block_sets=6)
    )
    assert [tuple(row)[2:4] for row in result.collect()] == [(0, 59)] * 60
    assert [df.count() for path, df in saved.items() if "/lookup-" in path] == [60]


def test_size_boundary_increases_with_posting_list_length(spark):
    def compute_boundary(log_length):
        rows = [(5 * n, list(range(n + 1)), n, n * log_length) for n in range(1, 60)]
        schema = "size long, prefix array<long>, n_listed long, log_lengths double"
        return choose_size_boundary(
            spark.createDataFrame(rows, schema), SimilarityConfig()
        )

    assert (
        compute_boundary(0.0)
        == 0
        < compute_boundary(2.0)
        < compute_boundary(10.0)
        < 5 * 59
    )


def test_empty_input(spark):
    assert drop_near_duplicates(make_documents(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, sample_dir):
    result = queries.near_duplicate_groups(spark, sample_dir)
    assert_matches_reference_sql(
        result, definitions.NEAR_DUPLICATE_GROUPS_SQL, sample_dir
    )
