"""Predefined queries that run each operator with production settings on a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    avg,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    transform,
)

from macroloom.llm.decontamination import flag_contamination
from macroloom.llm.html_extraction import extract_main_text
from macroloom.llm.importance import resample_by_importance
from macroloom.llm.jaccard_join import SimilarityConfig, find_jaccard_components
from macroloom.llm.line_dedup import remove_cross_site_lines
from macroloom.llm.mixing import word_count
from macroloom.llm.pii import detect_pii
from macroloom.llm.pii_mentions import BASE_KINDS
from macroloom.llm.quality_rules import evaluate_quality
from macroloom.llm.recipe import N_SHARDS, source_domain, build_training_mixture
from macroloom.llm.sharding import assign_shards
from macroloom.llm.token_files import read_token_documents, write_token_files
from macroloom.llm.tokenizing import Vocabulary
from macroloom.operators.joins import lookup_join
from macroloom.sources.tables import input_path
from macroloom.storage import scratch_folder


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the `documents`, `pages`, `benchmark` or `labels` table from `data_dir`."""
    return spark.read.parquet(input_path(data_dir, table))


def cross_site_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines shared by five or more sources from every document."""
    cleaned = remove_cross_site_lines(read(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "text", "n_lines", "n_removed")


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of every web page as plain text."""
    return extract_main_text(read(spark, data_dir, "pages"))


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight and whether resampling selects it.

    The target set is the documents labelled high quality and non-toxic. The sampling fraction is
    the proportion of labelled documents that are high quality, or 1.0 if there are no labels.
    """
    docs = read(spark, data_dir, "documents")
    labels = read(spark, data_dir, "labels")
    is_high_quality = col("quality") == 1
    (sample_fraction,) = labels.agg(
        coalesce(avg(is_high_quality.cast("double")), lit(1.0))
    ).first()
    target_ids = labels.filter(is_high_quality & (col("toxic") == 0)).select("doc_id")
    target = lookup_join(docs, target_ids, ["doc_id"], "left_semi")
    return resample_by_importance(docs, target, sample_fraction).drop("key")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training mixture, with one row per document and epoch in which it is sampled."""
    mixture = build_training_mixture(read(spark, data_dir, "documents"))
    n_tokens = word_count().cast("long").alias("n_tokens")
    return mixture.select(
        "doc_id", source_domain().alias("domain"), "lang", "source", "epoch", n_tokens
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's checksum and its assignment to one of 16 size-balanced shards."""
    checksum = crc32(coalesce("text", lit("")).cast("binary"))
    docs = read(spark, data_dir, "documents").withColumn("text_crc32", checksum)
    return assign_shards(docs, N_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination in each document and report the closest matching item."""
    docs = read(spark, data_dir, "documents")
    benchmark = read(spark, data_dir, "benchmark")
    flagged = flag_contamination(docs, benchmark)
    return flagged.select("doc_id", "contaminated", "n_items", "closest_item", "edits")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component and edge count in the near-duplicate graph.

    Uses a Jaccard similarity threshold of 0.85 over four-word shingles.
    """
    components = find_jaccard_components(
        read(spark, data_dir, "documents"), SimilarityConfig(4, 0.85)
    )
    return components.select("doc_id", "n_shingles", "component_id", "n_links")


def token_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str = ""
) -> DataFrame:
    """Write all documents to token files, then read back each one's offset, length and checksum.

    `tokenizer_dir` defaults to the `TOKENIZER_DIR` environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )
    output_dir = scratch_folder(spark, "tokens")
    vocabulary = Vocabulary.from_file(tokenizer_path, end_id=1, by_word=True)
    write_token_files(read(spark, data_dir, "documents"), output_dir, vocabulary)
    tokenized_docs = read_token_documents(spark, output_dir)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def adaptive_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and quality result under its language and source thresholds."""
    return evaluate_quality(read(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "broken_rules",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the base matches."""

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    def count_base_spans(kind: str) -> Column:
        return array_size(F.filter("base", lambda span: span.kind == kind)).cast("long")

    detections = detect_pii(read(spark, data_dir, "documents"))
    return detections.withColumn(
        "base", F.filter("spans", lambda span: span.is_base)
    ).select(
        "doc_id",
        *(count_base_spans(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        sha2(format_spans(col("base")), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        (array_size("spans") - array_size("base")).cast("long").alias("n_added"),
    )
