"""Five-stage pipeline that turns raw documents into sharded training data.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER

Each stage takes a session, the previous stage's output and the data directory. Its result is
written to Parquet and read back, so losing an executor only reruns tasks from one stage. See each
operator for its edge case handling. Extra columns are passed through, and empty input produces
empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from macroloom.llm.decontamination import decontaminate
from macroloom.llm.jaccard_join import drop_near_duplicates
from macroloom.llm.quality_rules import filter_by_quality
from macroloom.llm.queries import read
from macroloom.llm.recipe import N_SHARDS, build_training_mixture
from macroloom.llm.sharding import assign_shards, write_shards
from macroloom.operators.joins import unique_column_names
from macroloom.session import build_session
from macroloom.storage import Location, save, scratch_folder, scratch_scope


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the adaptive quality rules, including null and empty texts."""
    return filter_by_quality(docs)


def keep_one_per_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate to one lowest-id row per cluster (five-word shingles, Jaccard threshold 0.8)."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that overlap with the `benchmark` table. Null and empty texts are kept."""
    return decontaminate(docs, read(spark, data_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Emit each document once per epoch required of its source, dropping those with no words."""
    (epoch_col,) = unique_column_names(docs.columns, "epoch")
    return build_training_mixture(docs, epoch_col).drop(epoch_col)


def place_in_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add `size`, `shard` and `slot` to every row, including duplicates."""
    return assign_shards(docs, N_SHARDS)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("jaccard_join", keep_one_per_group),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_weights),
    ("sharding", place_in_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, storing at most two stage outputs at a time."""
    docs = read(spark, data_dir, "documents")
    previous_output = None
    for name, stage in STAGES:
        stage_dir = scratch_folder(spark, name)
        with scratch_scope(spark):
            docs = save(stage(spark, docs, data_dir), stage_dir)
        if previous_output:
            previous_output.remove()
        previous_output = Location(spark, stage_dir)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into sharded training data."
    )
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("out", help="new folder for the shards")
    args = parser.parse_args()
    write_shards(run(build_session(), args.data), args.out)


if __name__ == "__main__":
    main()
