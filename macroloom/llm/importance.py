"""Select raw documents that resemble a target corpus using importance resampling.

The method is from Xie et al., "Data Selection for Language Models via Importance Resampling"
(2023). A bag-of-n-grams model over hashed unigrams and bigrams is fitted to each of the target and
raw corpora. A document's importance weight is its likelihood ratio under the two models. Taking
the top k by log weight plus Gumbel noise gives a weighted sample without replacement.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, log, try_divide

from macroloom.llm.ranges import plan_balanced_ranges, lookup_by_range
from macroloom.llm.rows import (
    select_keyed_texts,
    build_output_schema,
    deterministic_uniform,
    sanitize_text,
)
from macroloom.llm.words import (
    sum_runs,
    split_words,
    iter_text_chunks,
    hash_windows,
    hash_words,
)
from macroloom.operators.joins import salted_join
from macroloom.storage import materialize

_NGRAM_ORDERS = (1, 2)
_MAX_BUCKETS = 1 << 22
_ROWS_PER_RANGE = 1_000_000
_MIN_RANGES = 512


def resample_by_importance(
    docs: DataFrame,
    target: DataFrame,
    keep: int | float,
    n_buckets: int = 1 << 18,
    example_length: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Return `doc_id`, `n_ngrams`, `log_weight`, `gumbel_key`, `rank`, `kept` and `key` per row.

    `keep` is a row count or, if a float, a fraction of the rows. `target` only needs a `text`
    column. Log weights grow with document length, so each is normalized to `example_length`
    n-grams; larger values favour high-weight documents more strongly.

    Documents without words have a null weight and rank and are never selected. If the target has
    no text, all weights are equal and the sample is uniform. Duplicate rows share a rank, so the
    sample can exceed `keep` only by the duplicates of its last row.
    """
    if keep < 0:
        raise ValueError("keep must not be negative")
    log_ratios = compute_log_ratios(
        count_ngrams(target, n_buckets), count_ngrams(docs, n_buckets)
    )
    log_weight = try_divide("log_ratio", "n_ngrams") * example_length
    weighted = score_documents(docs, log_ratios).withColumn("log_weight", log_weight)
    ranked = gumbel_top_k(weighted, keep, seed)
    return ranked.select(
        "key.doc_id", "n_ngrams", "log_weight", "gumbel_key", "rank", "kept", "key"
    )


def count_ngrams(docs: DataFrame, n_buckets: int) -> np.ndarray:
    """Count the unigrams and bigrams in each hash bucket across all documents."""
    if not 0 < n_buckets <= _MAX_BUCKETS:
        raise ValueError(f"n_buckets must be between 1 and {_MAX_BUCKETS}")

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_buckets, np.int64)
        for chunk in iter_text_chunks(batches):
            for buckets, _ in _hash_ngrams_to_buckets(chunk["text"], n_buckets):
                np.add.at(counts, buckets, 1)
        nonzero_buckets = np.flatnonzero(counts)
        yield pa.record_batch({"bucket": nonzero_buckets, "n": counts[nonzero_buckets]})

    partial_counts = docs.select(sanitize_text().alias("text")).mapInArrow(
        count_partition, "bucket long, n long"
    )
    bucket_counts = (
        partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    )
    totals = np.zeros(n_buckets, np.int64)
    totals[bucket_counts["bucket"].to_numpy()] = bucket_counts["n"].to_numpy()
    return totals


def compute_log_ratios(
    target: np.ndarray, raw: np.ndarray, smoothing: float = 5.0
) -> np.ndarray:
    """Compute each bucket's target-to-raw log probability ratio from n-gram counts.

    Both models get the same additive smoothing, equivalent to `smoothing` target n-grams per
    bucket, so a bucket that is rare in both has a log ratio near zero.
    """
    expected = raw * (target.sum() / max(raw.sum(), 1))
    return np.log(target + smoothing) - np.log(expected + smoothing)


def score_documents(docs: DataFrame, log_ratios: np.ndarray) -> DataFrame:
    """Return each document's `key`, `n_ngrams` and `log_ratio` summed over its n-grams."""
    model = docs.sparkSession.sparkContext.broadcast(log_ratios)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            ngrams_by_order = list(
                _hash_ngrams_to_buckets(chunk["text"], len(model.value))
            )
            n_ngrams = sum(np.diff(offsets) for _, offsets in ngrams_by_order)
            scores = sum(
                sum_runs(model.value[buckets], offsets)
                for buckets, offsets in ngrams_by_order
            )
            yield pa.record_batch(
                {"key": chunk["key"], "n_ngrams": n_ngrams, "log_ratio": scores}
            )

    texts = select_keyed_texts(docs)
    return texts.mapInArrow(
        score_batches, build_output_schema(texts, "n_ngrams long, log_ratio double")
    )


def gumbel_top_k(weighted: DataFrame, keep: int | float, seed: int = 0) -> DataFrame:
    """Add `gumbel_key`, a 1-based `rank` and `kept` to rows with a `key` and a `log_weight`.

    The sample may be most of the corpus, so rows are ranked within range partitions of the Gumbel
    key and offset by the row counts of preceding ranges. This avoids a single-partition window.
    """
    noise = -log(-log(deterministic_uniform(seed, "key")))
    perturbed = materialize(
        weighted.withColumn("gumbel_key", col("log_weight") + noise), "weights"
    )
    n_rows = perturbed.count()
    k = math.ceil(keep * n_rows) if isinstance(keep, float) else keep

    key_counts = perturbed.dropna(subset="gumbel_key").groupBy(
        (-col("gumbel_key")).alias("key")
    )
    key_counts = materialize(
        key_counts.agg(lit(1).alias("size"), count("*").alias("n_rows")), "ties"
    )
    plan = plan_balanced_ranges(
        key_counts, min(n_rows // _MIN_RANGES + 64, _ROWS_PER_RANGE), seed
    )
    n_preceding = F.sum("n_rows").over(
        Window.partitionBy("range").orderBy("key")
    ) - col("n_rows")
    ranks = key_counts.withColumn("range", plan.index_of(col("key"))).select(
        (-col("key")).alias("gumbel_key"),
        (lookup_by_range(plan.rows_before(), col("range")) + n_preceding + 1).alias(
            "rank"
        ),
    )
    ranked = salted_join(perturbed, ranks, ["gumbel_key"], "left")
    return ranked.withColumn("kept", coalesce(col("rank") <= k, lit(False)))


def _hash_ngrams_to_buckets(
    texts: pa.Array, n_buckets: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the bucket indices and per-text offsets for each n-gram order."""
    words = split_words(pc.utf8_lower(texts))
    word_hashes = hash_words(words)
    for order in _NGRAM_ORDERS:
        ngram_hashes, offsets = hash_windows(word_hashes, words.offsets, order)
        yield (ngram_hashes % np.uint64(n_buckets)).astype(np.intp), offsets
