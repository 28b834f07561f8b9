"""Prefix filtering for Jaccard candidate generation, using each set's rarest shared shingles.

Two sets with a Jaccard similarity of t share at least ceil(t * size) shingles, for either set's
size. Under a global shingle ordering, their first c shared shingles lie within the first
size - ceil(t * size) + c of each set. Ordering by ascending frequency keeps boilerplate out of
these prefixes. A typical document's prefix contains only unique shingles, so it is pruned.

The ordering requires a corpus-wide count of every shingle, so sets are processed in batches:

1. Each batch (`bundle`) hash-partitions its shingles into packets of six bytes per shingle.
2. Each partition (`part`) counts its shingles and returns the repeated ones with a frequency level.
3. Each batch sorts the returned shingles and extracts the prefixes of its sets.

Each batch also records its row-to-set mapping, so the corpus is shingled only once.

To avoid partition skew, shingles that are very frequent in a sample stay with their batch and sort
last. Neither sampling error nor collisions of truncated hashes can cause a missed pair, because
any ordering is valid as long as all sets use the same one.
"""

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, octet_length, when

from macroloom.llm.rows import select_keyed_texts
from macroloom.llm.shingles import ShingleSets, build_shingle_sets
from macroloom.llm.words import (
    pack_runs,
    lengths_to_offsets,
    expand_run_indices,
    sum_runs,
    iter_text_chunks,
    unpack_runs,
)
from macroloom.storage import materialize

_BYTES_PER_WORD = 6
_SHINGLES_PER_BATCH = 1 << 20
# At terabyte scale, batches and partitions grow with the square root of the corpus size so that a
# packet still holds this many shingles. At 100 TB, each batch and partition has about 16 million.
_SHINGLES_PER_PACKET = 16
# Leaves room for one more text chunk while keeping set indices within 16 bits.
_SETS_PER_BATCH = 1 << 15
_SMALL_PART = 1 << 17
_LARGE_PART = 1 << 22
_ENOUGH_PARTS = 1 << 10

_SAMPLE_ONE_IN = 256
_FREQUENT_IN_SAMPLE = 32
_MAX_FREQUENT = 1 << 20
_LEVELS_PER_DOUBLING = 4
_MAX_FREQUENCY_LEVEL = int(
    _LEVELS_PER_DOUBLING * np.log2(_SAMPLE_ONE_IN * _FREQUENT_IN_SAMPLE)
)
# A shingle's sort key packs its frequency level, partition and hash fragment into one integer.
_LEVEL_SHIFT, _PART_SHIFT = 57, 32

# Three packet types bypass counting: a batch's rows, its set metadata and its frequent shingles.
_ROWS, _SETS, _FREQUENT, _FIRST_PART = 0, 1, 2, 3
_PACKET_SCHEMA = "bundle long, part long, fragments binary, owners binary"
_ROW_OR_PREFIX_SCHEMA = (
    "key struct<doc_id: long, text_hash: long>, fingerprint long, size long, "
    "prefix array<long>, n_listed long, log_lengths double"
)


def compute_min_overlap(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the minimum number of shingles each set must share with another to match it."""
    return -(-sizes * threshold.numerator // threshold.denominator)


def build_fingerprints_and_prefixes(
    docs: DataFrame, width: int, threshold: Fraction, subset_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return two materialized tables: the row-to-set mapping and the prefixes of candidate sets.

    The first has each row's `key`, and the `fingerprint` and `size` that identify its set. The
    second has each set's `fingerprint`, `size` and `prefix`, and may contain duplicate sets.

    Matching sets share `subset_size` prefix shingles, provided their overlap is that large,
    including one of the first `n_listed`. `log_lengths` is the sum of log2 set frequencies over
    those first `n_listed` shingles.
    """
    (n_bytes,) = docs.agg(coalesce(F.sum(octet_length("text")), lit(0))).first()
    n_shingles = n_bytes // _BYTES_PER_WORD
    scaled_size = math.isqrt(_SHINGLES_PER_PACKET * n_shingles)
    batch_size = max(_SHINGLES_PER_BATCH, scaled_size)
    partition_size = max(_LARGE_PART, scaled_size)
    n_partitions = 1 + max(
        min(n_shingles // _SMALL_PART, _ENOUGH_PARTS), n_shingles // partition_size
    )
    texts = select_keyed_texts(docs)
    frequent_hashes = docs.sparkSession.sparkContext.broadcast(
        _find_frequent_shingles(texts, width)
    )

    def partition_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        first_batch_id = TaskContext.get().partitionId() << 32
        for batch_id, (rows, sets) in enumerate(
            _iter_shingle_batches(batches, width, batch_size), first_batch_id
        ):
            yield from _build_shuffle_packets(
                batch_id, rows, sets, frequent_hashes.value, n_partitions
            )

    def extract_rows_and_prefixes(packets: pa.Table) -> pa.Table:
        is_row_packet = packets["part"].to_numpy() == _ROWS
        rows = pa.ipc.open_stream(
            packets["fragments"].filter(is_row_packet)[0].as_py()
        ).read_all()
        prefixes = _extract_prefixes(
            packets.filter(~is_row_packet), threshold, subset_size
        )
        return pa.concat_tables([rows, prefixes], promote_options="default")

    # Sorting keeps batches deterministic across task retries and makes duplicates adjacent.
    shuffle_packets = texts.sortWithinPartitions(
        "key.text_hash", "key.doc_id"
    ).mapInArrow(partition_shingles, _PACKET_SCHEMA)
    shuffle_key = when(col("part") >= _FIRST_PART, col("part")).otherwise(
        -col("bundle")
    )
    counted = shuffle_packets.groupBy(shuffle_key).applyInArrow(
        _count_partition_shingles, f"{_PACKET_SCHEMA}, levels binary"
    )
    combined = materialize(
        counted.groupBy("bundle").applyInArrow(
            extract_rows_and_prefixes, _ROW_OR_PREFIX_SCHEMA
        ),
        "prefixes",
    )
    is_row = col("n_listed").isNull()
    return combined.filter(is_row).select(
        "key", "fingerprint", "size"
    ), combined.filter(~is_row).drop("key")


def _find_frequent_shingles(texts: DataFrame, width: int) -> np.ndarray:
    """Return the hashes of the most frequent shingles in a sample, by ascending frequency."""

    def emit_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, sets in _iter_shingle_batches(batches, width, _SHINGLES_PER_BATCH):
            yield pa.record_batch({"shingle": sets.hashes.view(np.int64)})

    counts = (
        texts.filter(col("key.text_hash") % _SAMPLE_ONE_IN == 0)
        .mapInArrow(emit_shingles, "shingle long")
        .groupBy("shingle")
        .count()
        .filter(col("count") >= _FREQUENT_IN_SAMPLE)
    )
    top_shingles = (
        counts.orderBy(desc("count"), "shingle").limit(_MAX_FREQUENT).toArrow()
    )
    return top_shingles["shingle"].to_numpy().view(np.uint64)[::-1]


def _iter_shingle_batches(
    batches: Iterator[pa.RecordBatch], width: int, size: int
) -> Iterator[tuple[pa.Table, ShingleSets]]:
    """Yield the row-to-set mapping and distinct sets in batches of about `size` shingles."""
    rows, pending, n_shingles, n_sets = [], [], 0, 0
    for chunk in iter_text_chunks(batches):
        sets = build_shingle_sets(chunk["text"], width)
        keys = pa.StructArray.from_arrays(
            chunk["key"].flatten(), ["doc_id", "text_hash"]
        )
        row_columns = {
            "key": keys,
            "fingerprint": sets.fingerprints(),
            "size": sets.sizes,
        }
        # Copy the rows, because a slice would keep the whole record batch's texts in memory.
        rows.append(pa.table(row_columns).take(np.arange(chunk.num_rows)))
        pending.append(sets.distinct())
        n_shingles = n_shingles + len(pending[-1].hashes)
        n_sets = n_sets + chunk.num_rows
        if n_shingles >= size or n_sets >= _SETS_PER_BATCH:
            yield pa.concat_tables(rows), ShingleSets.joined(pending)
            rows, pending, n_shingles, n_sets = [], [], 0, 0
    if pending:
        yield pa.concat_tables(rows), ShingleSets.joined(pending)


def _build_shuffle_packets(
    bundle: int,
    rows: pa.Table,
    sets: ShingleSets,
    frequent_hashes: np.ndarray,
    n_partitions: int,
) -> Iterator[pa.RecordBatch]:
    def build_packets(
        partition_ids: np.ndarray, fragments: pa.Array, set_indices: pa.Array
    ) -> pa.RecordBatch:
        columns = [
            np.full(len(partition_ids), bundle),
            partition_ids.astype(np.int64),
            fragments,
            set_indices,
        ]
        return pa.record_batch(columns, names=["bundle", "part", "fragments", "owners"])

    row_buffer = pa.BufferOutputStream()
    with pa.ipc.new_stream(row_buffer, rows.schema) as stream:
        stream.write_table(rows.combine_chunks())
    yield build_packets(
        np.array([_ROWS]),
        pa.array([row_buffer.getvalue().to_pybytes()]),
        pa.array([b""]),
    )

    set_metadata = np.concatenate([sets.fingerprints(), sets.sizes]).tobytes()
    yield build_packets(np.array([_SETS]), pa.array([set_metadata]), pa.array([b""]))

    fragments = sets.hashes.astype(np.uint32)
    partition_ids = (sets.hashes >> np.uint64(32)).astype(np.uint32) % np.uint32(
        n_partitions
    ) + _FIRST_PART
    partition_ids = partition_ids.astype(np.min_scalar_type(n_partitions + _FIRST_PART))
    frequency_ranks = (
        pc.index_in(sets.hashes, pa.array(frequent_hashes)).fill_null(-1).to_numpy()
    )
    frequent_indices = np.flatnonzero(frequency_ranks >= 0)
    partition_ids[frequent_indices], fragments[frequent_indices] = (
        _FREQUENT,
        frequency_ranks[frequent_indices],
    )

    order = partition_ids.argsort(kind="stable")
    nonempty_partitions, lengths = np.unique(partition_ids[order], return_counts=True)
    set_indices = sets.owners().astype(np.uint16)[order]
    offsets = lengths_to_offsets(lengths)
    yield build_packets(
        nonempty_partitions,
        pack_runs(fragments[order], offsets),
        pack_runs(set_indices, offsets),
    )


def _count_partition_shingles(packets: pa.Table) -> pa.Table:
    """Drop shingles that occur only once from the packets and add frequency `levels`."""
    fragments, lengths = unpack_runs(packets["fragments"], np.uint32)
    set_indices, n_set_indices = unpack_runs(packets["owners"], np.uint16)
    if packets["part"][0].as_py() < _FIRST_PART:
        levels = np.full(len(set_indices), _MAX_FREQUENCY_LEVEL, np.uint8)
        return packets.append_column(
            "levels", pack_runs(levels, lengths_to_offsets(n_set_indices))
        )

    fragment_ids = pa.array(fragments).dictionary_encode().indices.to_numpy()
    counts = np.bincount(fragment_ids)[fragment_ids]
    is_shared = counts > 1
    levels = np.minimum(
        _LEVELS_PER_DOUBLING * np.log2(counts[is_shared]), _MAX_FREQUENCY_LEVEL - 1
    )
    offsets = lengths_to_offsets(sum_runs(is_shared, lengths_to_offsets(lengths)))
    return pa.table(
        {
            "bundle": packets["bundle"],
            "part": packets["part"],
            "fragments": pack_runs(fragments[is_shared], offsets),
            "owners": pack_runs(set_indices[is_shared], offsets),
            "levels": pack_runs(levels.astype(np.uint8), offsets),
        }
    )


def _extract_prefixes(
    packets: pa.Table, threshold: Fraction, subset_size: int
) -> pa.Table:
    is_metadata = packets["part"].to_numpy() == _SETS
    set_metadata, _ = unpack_runs(packets["fragments"].filter(is_metadata), np.int64)
    fingerprints, sizes = np.split(set_metadata, 2)
    packets = packets.filter(~is_metadata)

    set_indices, lengths = unpack_runs(packets["owners"], np.uint16)
    sort_keys = np.repeat(packets["part"].to_numpy() << _PART_SHIFT, lengths)
    sort_keys += unpack_runs(packets["fragments"], np.uint32)[0]
    sort_keys += (
        unpack_runs(packets["levels"], np.uint8)[0].astype(np.int64) << _LEVEL_SHIFT
    )

    # Shingles that occur only once sort first and count toward the prefix length.
    n_shared = np.bincount(set_indices, minlength=len(sizes))
    n_listed = n_shared - compute_min_overlap(sizes, threshold) + 1
    is_candidate = n_listed > 0
    sort_keys = sort_keys[is_candidate[set_indices]]
    set_indices = set_indices[is_candidate[set_indices]]
    sort_keys = sort_keys[np.lexsort((sort_keys, set_indices))]

    n_shared = n_shared[is_candidate]
    n_listed = n_listed[is_candidate]
    starts = lengths_to_offsets(n_shared)[:-1]
    prefix_lengths = np.minimum(n_listed + subset_size - 1, n_shared)
    prefixes = pa.ListArray.from_arrays(
        lengths_to_offsets(prefix_lengths),
        sort_keys[expand_run_indices(starts, prefix_lengths)],
    )
    levels = sort_keys[expand_run_indices(starts, n_listed)] >> _LEVEL_SHIFT
    return pa.table(
        {
            "fingerprint": fingerprints[is_candidate],
            "size": sizes[is_candidate],
            "prefix": prefixes,
            "n_listed": n_listed,
            "log_lengths": sum_runs(levels, lengths_to_offsets(n_listed))
            / _LEVELS_PER_DOUBLING,
        }
    )
