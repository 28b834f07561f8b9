"""Quality filter tests. The low-quality text in this module is synthetic."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, exp, lit

from macroloom.llm import quantile_sketch, queries
from macroloom.llm.quality_rules import filter_by_quality, evaluate_quality
from tests.llm.corpus import (
    make_documents,
    edge_case_rows,
    preserves_extra_columns,
    random_text,
    records,
    split_words,
)

BASE_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_metrics_match_python_reference(spark):
    rng = random.Random(6)
    fragments = ["a ", "A ", "b\n", "#é ", "\n", " \r\n", "<&>\t", "😀 ", "a "]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randint(0, 90)))) for n in range(400)
    ]
    rows += [
        (500, "a b c d e " * 2 + random_text(1, 40)),
        (501, "a b c d e " * 2 + random_text(1, 39)),
    ]
    actual = records(
        evaluate_quality(make_documents(spark, rows + edge_case_rows(), clashing=True))
    )
    expected = Counter(
        (row[0], *reference_metrics(row[1])) for row in rows + edge_case_rows()
    )
    assert (
        Counter((row["doc_id"], *map(row.get, BASE_METRIC_COLUMNS)) for row in actual)
        == expected
    )
    assert not any(row["kept"] for row in actual if row["base_failed"])


def test_thresholds_adapt_to_language_and_source(spark):
    def make_compound_text(seed):
        return re.sub(r"(\S+) (\S+) (\S+) ", r"\1\2\3 ", random_text(seed, 240))

    def make_table_text(seed):
        return random_text(seed).replace(" ", " | ")

    rows = [(n, random_text(n), "en", "news") for n in range(200)]
    rows += [(n, make_compound_text(n), "de", "news") for n in range(200, 260)]
    rows += [(n, make_table_text(n), "en", None) for n in range(260, 320)]
    rows += [
        (400, make_compound_text(400), "de", "rare"),
        (401, random_text(401), "rare", "rare"),
    ]
    outliers = [
        (500, make_compound_text(500), "en", "news"),
        (501, make_table_text(501), "en", "news"),
        (502, random_text(502).upper(), "en", "news"),
        (503, make_table_text(503), "de", "rare"),
        (504, None, "en", "news"),
    ]
    filtered = records(
        filter_by_quality(make_documents(spark, rows + outliers, clashing=True))
    )
    assert sorted(row["doc_id"] for row in filtered) == [row[0] for row in rows]
    assert preserves_extra_columns(filtered)


def test_merged_sketches_stay_within_error_bound(spark):
    values = spark.range(20_000).select(
        (col("id") % 7).alias("part"),
        lit(0).alias("all"),
        exp(col("id") / 2000).alias("x"),
    )
    merged = quantile_sketch.merge_sketches(
        quantile_sketch.build_sketches(values, ["all", "part"], "x"), ["all"]
    )
    (actual,) = quantile_sketch.estimate_quantiles(
        merged, ["all"], {"low": 0.1, "high": 0.99}
    ).collect()
    assert actual.n == 20_000
    assert (actual.low, actual.high) == pytest.approx(
        tuple(np.exp([0.9995, 9.8995])), rel=0.0101
    )


def test_empty_input(spark):
    assert filter_by_quality(make_documents(spark, [])).isEmpty()


def test_query_agrees_with_sample_labels(spark, sample_dir):
    evaluated_df = queries.adaptive_quality(spark, sample_dir).filter("not base_failed")
    labelled_df = evaluated_df.join(queries.read(spark, sample_dir, "labels"), "doc_id")
    pass_rates = dict(
        labelled_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.1
