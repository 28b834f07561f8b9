"""Verify candidates in tiles, each comparing a bounded block of sets with another or with itself.

Each tile computes exact overlaps using a local inverted index. It returns a spanning forest and
each set's match count, so a cluster of near-duplicates is never expanded into a table of pairs.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    explode,
    monotonically_increasing_id,
    shiftleft,
    shiftright,
    when,
)

from macroloom.llm.rows import select_keyed_texts
from macroloom.llm.shingles import ShingleSets, build_shingle_sets
from macroloom.llm.words import (
    lengths_to_offsets,
    expand_run_indices,
    mark_run_starts,
    iter_text_chunks,
)
from macroloom.operators.joins import lookup_join
from macroloom.storage import materialize

# Longer posting lists are cheaper to scan as columns of a matrix product.
_SHORT_LIST_THRESHOLD = 8
_COLUMNS_PER_PRODUCT = 2048
_TILES_PER_BATCH = 256
# A set's tile assignment (`seat`) is the tile ID followed by one flag bit per side of the tile.
_LEFT, _RIGHT, _SIDE_BITS = 1, 2, 2


def verify_tiles(
    docs: DataFrame,
    members: DataFrame,
    tiles: DataFrame,
    width: int,
    threshold: Fraction,
) -> DataFrame:
    """Return the component `root` and match count `n_links` of each matched `node` per tile.

    `members` has each set's `node`, `block`, number of `copies` and the `key` of a representative
    document. `tiles` has the `left` and `right` blocks. `n_links` counts documents, not sets.
    """

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = (
            _verify_tile(*tile, threshold)
            for tile in _iter_complete_tiles(batches, width)
        )
        while result_batch := list(islice(results, _TILES_PER_BATCH)):
            yield pa.record_batch(
                list(np.hstack(result_batch)), names=["node", "root", "n_links"]
            )

    def encode_side(side: str, flag: int) -> Column:
        return when(col("block") == col(side), flag).otherwise(0)

    tiles = materialize(
        tiles.withColumn("tile", monotonically_increasing_id()), "tiles"
    )
    tile_blocks = tiles.withColumn(
        "block", explode(array_distinct(array("left", "right")))
    )
    assignment = (
        shiftleft("tile", _SIDE_BITS)
        + encode_side("left", _LEFT)
        + encode_side("right", _RIGHT)
    )
    # Look up each text only once, regardless of how many tiles need it.
    tile_members = members.select("key", "node", "copies", "block").join(
        tile_blocks, "block"
    )
    assignments = tile_members.groupBy("key", "node", "copies").agg(
        collect_list(assignment).alias("seats")
    )
    return (
        lookup_join(select_keyed_texts(docs), assignments, ["key"])
        .select(explode("seats").alias("seat"), "node", "copies", "text")
        .repartition(shiftright("seat", _SIDE_BITS))
        .sortWithinPartitions("seat")
        .mapInArrow(verify_partition, "node long, root long, n_links long")
    )


def compute_overlaps(left: ShingleSets, right: ShingleSets) -> np.ndarray:
    """Return the intersection size of each left set with each right set."""
    n_left = len(left.sizes)
    n_right = len(right.sizes)
    right_order = right.hashes.argsort()
    left_order = left.hashes.argsort()
    index_hashes = right.hashes[right_order]
    postings = right.owners()[right_order]
    probe_hashes = left.hashes[left_order]
    rows = left.owners()[left_order]
    starts = index_hashes.searchsorted(probe_hashes)
    lengths = index_hashes.searchsorted(probe_hashes, side="right") - starts

    is_short = lengths <= _SHORT_LIST_THRESHOLD
    pair_indices = postings[expand_run_indices(starts[is_short], lengths[is_short])]
    pair_indices += np.repeat(rows[is_short] * n_right, lengths[is_short])
    counts = np.bincount(pair_indices, minlength=n_left * n_right).reshape(
        n_left, n_right
    )

    rows = rows[~is_short]
    starts = starts[~is_short]
    lengths = lengths[~is_short]
    unique_starts, first_indices, columns = np.unique(
        starts, return_index=True, return_inverse=True
    )
    for offset in range(0, len(unique_starts), _COLUMNS_PER_PRODUCT):
        list_indices = first_indices[offset : offset + _COLUMNS_PER_PRODUCT]
        in_chunk = (columns >= offset) & (columns < offset + len(list_indices))
        left_matrix = np.zeros((n_left, len(list_indices)), np.float32)
        left_matrix[rows[in_chunk], columns[in_chunk] - offset] = 1
        right_matrix = np.zeros((len(list_indices), n_right), np.float32)
        chunk_postings = postings[
            expand_run_indices(starts[list_indices], lengths[list_indices])
        ]
        right_matrix[
            np.repeat(np.arange(len(list_indices)), lengths[list_indices]),
            chunk_postings,
        ] = 1
        counts += (left_matrix @ right_matrix).astype(np.int64)
    return counts


def _iter_complete_tiles(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple[np.ndarray, ShingleSets]]:
    """Yield each tile's metadata (`seat`, `node`, `copies`) and sets from rows sorted by `seat`.

    Most tiles contain only two or three texts, so many tiles are shingled together.
    """

    def iter_tile_slices() -> Iterator[tuple[int, np.ndarray, ShingleSets]]:
        for chunk in iter_text_chunks(batches):
            hashes, sizes = build_shingle_sets(chunk["text"], width)
            metadata = np.stack(
                [chunk[name].to_numpy() for name in ("seat", "node", "copies")]
            )
            tile_ids = metadata[0] >> _SIDE_BITS
            offsets = lengths_to_offsets(sizes)
            for start, stop in pairwise(
                [*np.flatnonzero(mark_run_starts(tile_ids)), len(tile_ids)]
            ):
                sets = ShingleSets(
                    hashes[offsets[start] : offsets[stop]], sizes[start:stop]
                )
                yield tile_ids[start], metadata[:, start:stop], sets

    for _, tile_slices in groupby(iter_tile_slices(), itemgetter(0)):
        _, metadata, sets = zip(*tile_slices)
        yield np.hstack(metadata), ShingleSets.joined(sets)


def _verify_tile(
    metadata: np.ndarray, sets: ShingleSets, threshold: Fraction
) -> np.ndarray:
    assignments, nodes, copies = metadata
    is_left = assignments & _LEFT > 0
    is_right = assignments & _RIGHT > 0
    is_self_join = is_left[0] and is_right[0]
    rows = np.flatnonzero(is_left)
    columns = np.flatnonzero(is_right)
    left, right = (
        ShingleSets(
            sets.hashes[np.repeat(side_mask, sets.sizes)], sets.sizes[side_mask]
        )
        for side_mask in (is_left, is_right)
    )

    overlaps = compute_overlaps(left, right)
    union_sizes = left.sizes[:, None] + right.sizes - overlaps
    is_match = overlaps * threshold.denominator >= union_sizes * threshold.numerator
    if is_self_join:
        np.fill_diagonal(is_match, False)

    n_links = np.zeros(len(nodes), np.int64)
    n_links[rows], n_links[columns] = (
        is_match @ copies[columns],
        copies[rows] @ is_match,
    )
    adjacency = np.zeros((len(nodes), len(nodes)), bool)
    adjacency[np.ix_(rows, columns)] = is_match
    roots = _find_component_roots(adjacency | adjacency.T)
    has_match = n_links > 0
    min_node_ids = np.full(len(nodes), np.iinfo(np.int64).max)
    np.minimum.at(min_node_ids, roots, nodes)
    return np.stack(
        [nodes[has_match], min_node_ids[roots[has_match]], n_links[has_match]]
    )


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest index in each node's connected component, using breadth-first search."""
    roots = np.arange(len(adjacency))
    unvisited = adjacency.any(axis=1)
    while unvisited.any():
        frontier = np.array([unvisited.argmax()])
        root = frontier[0]
        while len(frontier):
            roots[frontier], unvisited[frontier] = root, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return roots
