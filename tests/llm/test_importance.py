import math
from collections import Counter

import pytest
from pyspark.sql.functions import avg, col, log

from macroloom.llm import queries
from macroloom.llm.importance import gumbel_top_k, resample_by_importance
from tests.llm.corpus import (
    make_documents,
    edge_case_rows,
    random_text,
    records,
    split_words,
)


def ngrams(text):
    words = split_words(text.lower())
    return words + list(zip(words, words[1:]))


def test_weights_match_target_to_raw_likelihood_ratio(spark):
    texts = [
        "The cat sat on the mat",
        "the cat ran",
        "buy buy now now buy",
        "sat on now",
    ]
    target_counts = Counter(gram for text in texts[:2] for gram in ngrams(text))
    raw_counts = Counter(gram for text in texts for gram in ngrams(text))
    scale = target_counts.total() / raw_counts.total()
    docs = make_documents(spark, list(enumerate(texts)))
    result = resample_by_importance(
        docs, docs.filter("doc_id < 2"), 2, example_length=1000
    )
    for row in records(result):
        grams = ngrams(texts[row["doc_id"]])
        log_ratio = sum(
            math.log((target_counts[gram] + 5) / (raw_counts[gram] * scale + 5))
            for gram in grams
        )
        assert row["log_weight"] == pytest.approx(1000 * log_ratio / len(grams))
        assert row["kept"] == (row["doc_id"] < 2)


def test_top_k_samples_in_proportion_to_weights(spark):
    weighted = spark.range(60_000).select(col("id").alias("key"))
    weighted = weighted.withColumn("log_weight", log(1 + 2 * (col("key") % 2)))
    ranked = sorted(
        records(gumbel_top_k(weighted, 2000)), key=lambda row: -row["gumbel_key"]
    )
    assert [row["rank"] for row in ranked] == list(range(1, 60_001))
    sampled_parities = [row["key"] % 2 for row in ranked if row["kept"]]
    assert len(sampled_parities) == 2000
    assert sum(sampled_parities) / 2000 == pytest.approx(0.75, abs=0.03)


def test_edge_case_rows_with_empty_target(spark):
    docs = make_documents(spark, edge_case_rows(), clashing=True)
    result = records(resample_by_importance(docs, make_documents(spark, []), 1.0))
    gumbel_keys = [row["gumbel_key"] for row in result if row["kept"]]
    for row in result:
        expected_rank = (
            1 + sum(key > row["gumbel_key"] for key in gumbel_keys)
            if row["kept"]
            else None
        )
        assert row["rank"] == expected_rank
    assert (
        len(result) == len(edge_case_rows())
        and len(set(gumbel_keys)) == len(gumbel_keys) - 1
    )
    assert {(row["log_weight"], row["kept"]) for row in result} == {
        (0.0, True),
        (None, False),
    }
    assert sum(row["kept"] for row in result) == sum(
        bool(split_words(row[1])) for row in edge_case_rows()
    )


def test_empty_input(spark):
    target = make_documents(spark, [(1, random_text(1))])
    assert resample_by_importance(make_documents(spark, []), target, 0.5).isEmpty()


def test_resampling_separates_held_out_documents_by_quality(spark, sample_dir):
    docs, labels = (
        queries.read(spark, sample_dir, name) for name in ("documents", "labels")
    )
    target = docs.join(
        labels.filter("doc_id % 2 = 0 and quality = 1"), "doc_id", "left_semi"
    )
    result = resample_by_importance(docs, target, 0.85).join(labels, "doc_id")
    held_out = result.filter("doc_id % 2 = 1").groupBy("quality")
    retention_rates = dict(held_out.agg(avg(col("kept").cast("int"))).collect())
    assert retention_rates[1] > 0.9 and retention_rates[0] < 0.3
