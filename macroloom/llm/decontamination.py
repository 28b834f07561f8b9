"""Detect documents that contain benchmark text, even if it was reformatted or lightly edited.

Text is normalized to lowercase letters and digits. Each benchmark item is split into overlapping
passages to detect partial matches. A document is contaminated if any substring is within the
maximum edit distance of a passage. The corpus is scanned once per group of benchmark blocks,
and only the matches are shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    struct,
    xxhash64,
)

from macroloom.llm.qgrams import PassageIndex, normalize_texts
from macroloom.llm.rows import (
    join_on_row_key,
    select_keyed_texts,
    build_output_schema,
    sanitize_text,
    exclude_documents,
)
from macroloom.llm.words import iter_text_chunks
from macroloom.operators.staging import union_all
from macroloom.storage import materialize


@dataclass(frozen=True)
class MatchConfig:
    """Fuzzy matching parameters. Lengths are measured in alphanumeric characters."""

    passage_length: int = 64
    stride: int = 16
    # Shorter items could match by chance and are not evidence of contamination.
    min_length: int = 24
    error_rate: float = 0.1
    q: int = 8
    # Approximate number of passage characters per index; the default uses about 45 MB.
    block_length: int = 2_000_000
    # Number of blocks broadcast together and searched in one corpus scan.
    blocks_per_scan: int = 6

    def __post_init__(self):
        if not 0 < self.q <= self.min_length <= self.passage_length:
            raise ValueError("need 0 < q <= min_length <= passage_length")
        if not 0 <= self.error_rate < 0.5 or not 0 < self.stride <= self.passage_length:
            raise ValueError(
                "need 0 <= error_rate < 0.5 and 0 < stride <= passage_length"
            )
        if min(self.block_length, self.blocks_per_scan) < 1:
            raise ValueError("block_length and blocks_per_scan must be positive")


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per matching pair of document `key` and benchmark `item_id`.

    `edits` is the minimum edit distance across passages. `start` and `end` span all matches, in
    code points of the original text; `start` may be off by the edit distance. `benchmark` must
    have `item_id` and `text`. Null, empty or too-short texts in either input never match. Items
    with identical text are reported separately, and duplicate rows in either input count once.
    """
    passages = materialize(extract_benchmark_passages(benchmark, config), "passages")
    n_blocks = (
        math.ceil(passages.count() * config.passage_length / config.block_length) or 1
    )
    n_scans = math.ceil(n_blocks / config.blocks_per_scan)
    blocks = passages.withColumn(
        "block", pmod(xxhash64("item_id", "passage"), lit(n_blocks))
    )
    texts = select_keyed_texts(docs)
    scan_id = col("block") % n_scans
    scan_results = [
        _scan(texts, blocks.filter(scan_id == n), config) for n in range(n_scans)
    ]
    span_aggs = F.min("start").alias("start"), F.max("end").alias("end")
    return (
        union_all(scan_results)
        .groupBy("key", "item_id")
        .agg(F.min("edits").alias("edits"), *span_aggs)
    )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add `contaminated`, `n_items`, and the `closest_item` with its `edits`, to every row.

    Ties are broken by the lowest item id. `closest_item` and `edits` are null for clean rows.
    """
    matches_by_doc = find_contamination(docs, benchmark, config).groupBy("key")
    match_stats = matches_by_doc.agg(
        count("*").alias("n_items"),
        F.min(struct("edits", "item_id"))["item_id"].alias("closest_item"),
        F.min("edits").alias("edits"),
    )
    n_items = coalesce(col("n_items"), lit(0))
    return join_on_row_key(docs, match_stats).withColumns(
        {"n_items": n_items, "contaminated": n_items > 0}
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Remove the documents matched by `find_contamination`."""
    return exclude_documents(docs, find_contamination(docs, benchmark, config))


def extract_benchmark_passages(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Return each item's distinct normalized passages, with the last aligned to the item's end."""

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            passage_lists = [
                _split_passages(text, config) for text in chunk["text"].to_pylist()
            ]
            passages = pa.array(passage_lists, pa.list_(pa.string()))
            yield pa.record_batch({"item_id": chunk["item_id"], "passages": passages})

    items = benchmark.select("item_id", sanitize_text().alias("text"))
    item_passages = items.mapInArrow(
        split_batches, build_output_schema(items, "passages array<string>")
    )
    return item_passages.select(
        "item_id", explode("passages").alias("passage")
    ).distinct()


def _split_passages(text: str, config: MatchConfig) -> list[str]:
    normalized = normalize_texts([text])[0].tobytes().decode("utf-32-le")
    if len(normalized) < config.min_length:
        return []
    last_start = max(len(normalized) - config.passage_length, 0)
    starts = [*range(0, last_start, config.stride), last_start]
    return [normalized[start : start + config.passage_length] for start in starts]


def _scan(texts: DataFrame, passages: DataFrame, config: MatchConfig) -> DataFrame:
    """Broadcast the given passage blocks, search all texts and materialize the matches."""
    passage_table = passages.toArrow()
    blocks = [
        passage_table.filter(pc.field("block") == n)
        for n in passage_table["block"].unique().to_pylist()
    ]
    broadcast_blocks = texts.sparkSession.sparkContext.broadcast(blocks)

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not broadcast_blocks.value:
            return
        indexes = [
            PassageIndex(block["passage"].to_pylist(), config.error_rate, config.q)
            for block in broadcast_blocks.value
        ]
        item_ids_by_block = [
            block["item_id"].combine_chunks() for block in broadcast_blocks.value
        ]
        for chunk in iter_text_chunks(batches):
            yield from _matches(chunk, indexes, item_ids_by_block)

    id_type = passages.schema["item_id"].dataType.simpleString()
    schema = build_output_schema(
        texts, f"item_id {id_type}, edits int, start long, end long"
    )
    matches = materialize(texts.mapInArrow(scan_batches, schema), "matches")
    broadcast_blocks.destroy()
    return matches


def _matches(
    chunk: pa.RecordBatch,
    indexes: list[PassageIndex],
    item_ids_by_block: list[pa.Array],
) -> Iterator[pa.RecordBatch]:
    texts = chunk["text"].to_pylist()
    text_lengths = np.array([len(text) for text in texts])
    normalized, positions, text_starts = normalize_texts(
        texts, gap=2 * max(index.band for index in indexes)
    )
    matches = (
        (ids.take(passage_indices), index.lengths[passage_indices], edits, ends)
        for index, ids in zip(indexes, item_ids_by_block)
        for passage_indices, edits, ends in index.search(normalized)
    )
    for item_ids, lengths, edits, ends in matches:
        first_pos, middle_pos, last_pos = positions.take(
            [ends - lengths, ends - 1 - lengths // 2, ends - 1], mode="clip"
        )
        row_indices = text_starts.searchsorted(middle_pos, side="right") - 1
        yield pa.record_batch(
            {
                "key": chunk["key"].take(row_indices),
                "item_id": item_ids,
                "edits": edits,
                "start": np.maximum(first_pos - text_starts[row_indices], 0),
                "end": np.minimum(
                    last_pos + 1 - text_starts[row_indices], text_lengths[row_indices]
                ),
            }
        )
