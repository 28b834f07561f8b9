"""Detect personally identifiable information (PII) by bootstrapped contextual extraction.

Base rules recognise e-mail addresses, IP addresses, card numbers and international phone numbers.
These are the seeds, together with high-entropy quoted strings, which are labelled `secret`.
The tokens around each candidate identifier form its context patterns, such as `call me on <>`, and
patterns and instances form a bipartite graph over the whole corpus.

Scores are propagated iteratively: a pattern is trusted for a kind if most of its distinct instances
are of that kind, and an unlabelled instance is accepted if it matches trusted patterns. Accepted
instances seed the next pass, as in Agichtein and Gravano, "Snowball" (2000).
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    greatest,
    inline,
    lit,
    lower,
    product,
    regexp_replace,
    sort_array,
    sqrt,
    struct,
    transform,
    xxhash64,
)

from macroloom.llm.pii_mentions import BASE_KINDS, Mention, find_mentions
from macroloom.llm.rows import select_keyed_texts, build_output_schema
from macroloom.llm.words import iter_text_chunks
from macroloom.operators.joins import lookup_join, salted_join
from macroloom.storage import materialize

_MENTION_SCHEMA = (
    "struct<kind string, start long, end long, value string, patterns array<string>>"
)
# A pattern's confidence is this many standard errors below its proportion of known instances.
_WILSON_Z_SCORE = 2.0


def detect_pii(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    min_confidence: float = 0.5,
    max_passes: int = 5,
) -> DataFrame:
    """Return each row's `doc_id`, `key` and PII `spans` (`kind`, `start`, `end`, `is_base`).

    Spans use code point offsets with an exclusive end, ordered by kind and start. `seeds` may add
    known identifiers of any `kind` by their `value`. Instances are normalized to lowercase letters
    and digits, and every occurrence of an accepted instance is marked. Iteration stops when a
    pass finds nothing new; `max_passes` limits how far patterns can drift from the seeds.

    Null and empty texts have no spans. The graph counts distinct instances, so duplicate texts and
    rows add no evidence. Ties between kinds resolve to the alphabetically last one. Only hashes of
    identifiers are shuffled or stored.
    """
    doc_mentions = materialize(scan_mentions(docs), "mentions")
    mentions = doc_mentions.select("key", inline("mentions"))
    labels = mentions.select("instance", "kind")
    if seeds is not None:
        labels = labels.unionByName(
            seeds.select(_instance_hash(col("value")).alias("instance"), "kind")
        )
    edges = mentions.select("instance", explode("patterns").alias("pattern"))
    accepted = bootstrap_instances(
        edges, labels.filter(col("kind").isNotNull()), min_confidence, max_passes
    )

    best_kinds = accepted.groupBy("instance").agg(
        F.max(struct("score", "kind"))["kind"].alias("kind")
    )
    unlabelled = mentions.filter(col("kind").isNull()).select(
        "key", "start", "end", "instance"
    )
    span = struct("kind", "start", "end", lit(False).alias("is_base"))
    inferred_spans = lookup_join(unlabelled, best_kinds, ["instance"]).groupBy("key")
    inferred_spans = inferred_spans.agg(collect_set(span).alias("added"))

    rule_spans = transform(
        F.filter("mentions", lambda m: m.kind.isNotNull()),
        lambda m: struct(
            m.kind, m.start, m.end, m.kind.isin(*BASE_KINDS).alias("is_base")
        ),
    )
    joined = salted_join(
        doc_mentions.select("key", rule_spans.alias("by_rule")),
        inferred_spans,
        ["key"],
        "left",
    )
    spans = _sort_spans(coalesce(concat("by_rule", "added"), col("by_rule")))
    return joined.select("key.doc_id", "key", spans.alias("spans"))


def scan_mentions(docs: DataFrame) -> DataFrame:
    """Return each row's `key` and `mentions`, with hashed `instance` and `patterns` fields."""
    field_types = (
        pa.string(),
        pa.int64(),
        pa.int64(),
        pa.string(),
        pa.list_(pa.string()),
    )
    arrow_type = pa.list_(pa.struct(zip(Mention._fields, field_types)))

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            mentions = [find_mentions(text) for text in chunk["text"].to_pylist()]
            yield pa.record_batch(
                {"key": chunk["key"], "mentions": pa.array(mentions, arrow_type)}
            )

    def hash_mention(mention: Column) -> Column:
        patterns = transform(mention.patterns, lambda pattern: xxhash64(pattern))
        hashes = _instance_hash(mention.value).alias("instance"), patterns.alias(
            "patterns"
        )
        return struct(mention.kind, mention.start, mention.end, *hashes)

    texts = select_keyed_texts(docs)
    scanned = texts.mapInArrow(
        scan_partition, build_output_schema(texts, f"mentions array<{_MENTION_SCHEMA}>")
    )
    return scanned.withColumn("mentions", transform("mentions", hash_mention))


def bootstrap_instances(
    edges: DataFrame, seeds: DataFrame, min_confidence: float, max_passes: int
) -> DataFrame:
    """Return each accepted `instance` with its `kind` and `score`. Seeds have a score of 1.

    `edges` has columns `pattern` and `instance`, and `seeds` has columns `instance` and `kind`.
    """
    seeds = materialize(seeds.distinct().withColumn("score", lit(1.0)), "seeds")
    edges = materialize(edges.distinct(), "pattern-edges")
    degrees = edges.groupBy("pattern").agg(count("*").alias("n"))
    # Prune patterns with too few instances to reach `min_confidence` even if all were known.
    degrees = degrees.filter(_wilson_lower_bound(col("n"), col("n")) >= min_confidence)
    graph = materialize(lookup_join(edges, degrees, ["pattern"]), "pattern-graph")
    non_seed_edges = lookup_join(
        graph, seeds.select("instance").distinct(), ["instance"], "left_anti"
    )

    accepted, n_inferred = seeds, 0
    for _ in range(max_passes):
        trusted_patterns = (
            lookup_join(graph, accepted, ["instance"])
            .groupBy("pattern", "kind")
            .agg(_wilson_lower_bound(F.sum("score"), F.max("n")).alias("confidence"))
            .filter(col("confidence") >= min_confidence)
        )
        grouped_matches = lookup_join(
            non_seed_edges, trusted_patterns, ["pattern"]
        ).groupBy("instance", "kind")
        noisy_or_score = F.round(1 - product(1 - col("confidence")), 6)
        inferred = materialize(
            grouped_matches.agg(noisy_or_score.alias("score")), "instances"
        )
        accepted = seeds.unionByName(inferred)
        n_previous = n_inferred
        n_inferred = inferred.count()
        if n_inferred == n_previous:
            break
    return accepted


def _wilson_lower_bound(n_known: Column, n: Column) -> Column:
    """Return the Wilson score interval's lower bound for the proportion of known instances."""
    z2 = _WILSON_Z_SCORE**2
    margin = _WILSON_Z_SCORE * sqrt(
        greatest(n_known * (n - n_known) / n, lit(0)) + z2 / 4
    )
    return F.round((n_known + z2 / 2 - margin) / (n + z2), 6)


def _instance_hash(value: Column) -> Column:
    return xxhash64(lower(regexp_replace(value, r"[^\p{L}\p{N}]", "")))


def _sort_spans(spans: Column) -> Column:
    """Sort spans by kind (`BASE_KINDS` order, then other kinds alphabetically), then by start."""

    def add_rank(span: Column) -> Column:
        rank = -array_position(lit(list(reversed(BASE_KINDS))), span.kind)
        return struct(rank.alias("rank"), span.alias("span"))

    return sort_array(transform(spans, add_rank))["span"]
