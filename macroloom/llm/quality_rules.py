"""Quality rules whose thresholds adapt to each language and source.

A fixed cutoff that suits English prose rejects German for its long words and a technical source
for its symbols. Instead, thresholds are Tukey fences based on the interquartile range (IQR) of the
document's peer group. Unlike a percentile cutoff, they reject nothing from a source without
outliers.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    explode,
    expr,
    greatest,
    lit,
    max_by,
    size,
    sqrt,
    struct,
    try_divide,
    when,
)

from macroloom.llm import quantile_sketch
from macroloom.llm.rows import row_key, sanitize_text, exclude_documents
from macroloom.llm.text_counts import COUNTS, compute_text_counts
from macroloom.operators.joins import lookup_join
from macroloom.storage import materialize

# Too short or too repetitive for any language or source.
BASE_FAILURE_CONDITION = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"


@dataclass(frozen=True)
class QualityRule:
    """An outlier check on `signal`, a SQL expression over the text counts.

    High outliers always fail, and low outliers also fail if `two_sided` is set. `least_spread` is
    a floor on the IQR, needed for example when a signal is zero in most documents.
    """

    name: str
    signal: str
    least_spread: float
    two_sided: bool = False


RULES = (
    QualityRule("word_length", "try_divide(word_chars, n_words)", 0.5, two_sided=True),
    QualityRule("symbols", "try_divide(n_symbols, n_words)", 0.03),
    QualityRule("capitals", "try_divide(n_upper_words, n_words)", 0.05),
    QualityRule("non_words", "try_divide(n_words - n_letter_words, n_words)", 0.05),
    QualityRule("repeated_lines", "try_divide(n_dup_lines, n_words)", 0.02),
)


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    iqr_multiplier: float = 3.0,
    min_peers: int = 50,
) -> DataFrame:
    """Return `doc_id`, the text counts, `base_failed`, `kept`, `broken_rules` and `key` per row.

    A document is kept if it passes the base rule and each signal lies within `iqr_multiplier`
    IQRs of the quartiles, inclusive. Ratios over few words are noisy, so for documents shorter
    than the peer median the fences widen with the square root of median length / document length.

    Peers are the documents of the same language and source that pass the base rule. A group with
    fewer than `min_peers` falls back to the whole language, and then to the whole corpus.
    A null language or source forms its own group. Null and empty texts have all-zero counts and
    fail the base rule. Each duplicate row counts as a peer and gets its own output row.
    """
    group = array(col("lang").cast("string"), col("source").cast("string"))
    texts = docs.select(
        row_key().alias("key"), group.alias("group"), sanitize_text().alias("text")
    )
    text_counts = compute_text_counts(texts).withColumn(
        "base_failed", expr(BASE_FAILURE_CONDITION)
    )
    text_counts = materialize(text_counts, "text-counts")

    quartiles = compute_peer_quartiles(
        text_counts.filter(~col("base_failed")), rules, min_peers
    )
    violations = [
        when(_violates_rule(rule, iqr_multiplier), rule.name) for rule in rules
    ]
    evaluated = lookup_join(text_counts, quartiles, ["group"], "left").withColumn(
        "broken_rules", concat_ws(",", when(col("base_failed"), "base"), *violations)
    )
    passes_rules = (col("broken_rules") == "").alias("kept")
    return evaluated.select(
        "key.doc_id", *COUNTS, "base_failed", passes_rules, "broken_rules", "key"
    )


def filter_by_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    iqr_multiplier: float = 3.0,
    min_peers: int = 50,
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`.

    If a row is rejected, all rows with the same id and text are dropped.
    """
    return exclude_documents(
        docs,
        evaluate_quality(docs, rules, iqr_multiplier, min_peers).filter(~col("kept")),
    )


def compute_peer_quartiles(
    text_counts: DataFrame, rules: Sequence[QualityRule], min_peers: int
) -> DataFrame:
    """Estimate the peer quartiles of each `group`.

    The `peers` struct holds `low`, `median` and `high` for each signal and for `length`.
    """
    signals = {"length": "n_words", **{rule.name: rule.signal for rule in rules}}
    values = text_counts.select(
        "group",
        *(expr(signal).cast("double").alias(name) for name, signal in signals.items())
    ).unpivot("group", list(signals), "signal", "value")
    sketches = materialize(
        quantile_sketch.build_sketches(values, ["group", "signal"], "value"), "sketches"
    )

    scope = explode(array(*(F.slice("group", 1, depth) for depth in range(3)))).alias(
        "scope"
    )
    merged = quantile_sketch.merge_sketches(
        sketches.select("*", scope), ["scope", "signal"]
    )
    probabilities = {"low": 0.25, "median": 0.5, "high": 0.75}
    signal_aggs = [
        F.max(when(col("signal") == name, struct(*probabilities))).alias(name)
        for name in signals
    ]
    scope_quartiles = (
        quantile_sketch.estimate_quantiles(merged, ["scope", "signal"], probabilities)
        .groupBy("scope")
        .agg(F.max("n").alias("n"), struct(*signal_aggs).alias("peers"))
        .filter((col("n") >= min_peers) | (size("scope") == 0))
    )
    scopes = sketches.select("group").distinct().select("group", scope)
    most_specific_peers = max_by("peers", size("scope")).alias("peers")
    return (
        lookup_join(scopes, scope_quartiles, ["scope"])
        .groupBy("group")
        .agg(most_specific_peers)
    )


def _violates_rule(rule: QualityRule, iqr_multiplier: float) -> Column:
    peers, value = col("peers"), expr(rule.signal)
    q1 = peers[rule.name]["low"]
    q3 = peers[rule.name]["high"]
    noise_factor = sqrt(
        greatest(try_divide(peers["length"]["median"], "n_words"), lit(1.0))
    )
    margin = iqr_multiplier * greatest(
        (q3 - q1) * noise_factor, lit(rule.least_spread) * sqrt(noise_factor)
    )
    return (value > q3 + margin) | (lit(rule.two_sided) & (value < q1 - margin))
