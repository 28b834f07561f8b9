"""Find each economy's nearest inflation profiles without comparing all pairs.

Random-hyperplane locality-sensitive hashing (LSH) groups similar profiles into small blocks
(Charikar, 2002). Each block yields top-k candidates for its members, and the best candidates across
several independent hash tables are kept. Similarities are exact; only peer selection is
approximate. The number of tables needed depends on the data, so tables are added until recall,
measured against the exact peers of a sample of profiles, meets a target.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    ceil,
    col,
    desc,
    lit,
    pmod,
    posexplode,
    row_number,
    xxhash64,
)

from macroloom.models.profiles import Profiles
from macroloom.operators.joins import lookup_join
from macroloom.storage import materialize

_RECALL_SAMPLE_SIZE = 400
_CANDIDATE_SCHEMA = "economy_id long, peer_id long, similarity double"
_LSH_BLOCK_KEYS = ["table", "code", "block"]


def find_nearest_peers(
    profiles: Profiles,
    k: int = 5,
    recall: float = 0.97,
    tolerance: float = 0.05,
    block_size: int = 256,
    seed: int = 7,
) -> DataFrame:
    """Return the `k` most similar other economies for each economy, ranked by `similarity`.

    For at least a fraction `recall` of the sampled rows, the similarity is within `tolerance` of
    the exact result at the same rank.
    """
    if block_size < 8 * k or not 0 <= recall <= 1:
        raise ValueError(
            "need a block_size of at least eight times k, and a recall from 0 to 1"
        )
    profiles_df = profiles.rows.select("economy_id", "profile")
    n_blocks = max(math.ceil(profiles_df.count() / block_size), 1)
    # Random blocks are well populated, so even a profile with no LSH collisions gets peers.
    random_blocks = profiles_df.withColumn(
        "block", pmod(xxhash64("economy_id"), lit(n_blocks))
    )
    peers = _select_top_k(_find_block_candidates(random_blocks, ["block"], k), k)
    if n_blocks == 1:
        return peers

    n_bits = math.ceil(math.log2(n_blocks))
    rng = np.random.default_rng(seed)
    exact_peers = materialize(
        _find_exact_peers_for_sample(profiles_df, k), "true-peers"
    )
    for attempt in count(1):
        planes = rng.standard_normal((2 * attempt * n_bits, n_bits, profiles.months))
        candidates = _find_block_candidates(
            _assign_lsh_blocks(profiles_df, planes, block_size, attempt),
            _LSH_BLOCK_KEYS,
            k,
        )
        peers = materialize(
            _select_top_k(candidates.unionByName(peers.drop("peer_rank")), k), "peers"
        )
        if _estimate_recall(peers, exact_peers, tolerance) >= recall:
            return peers


def _assign_lsh_blocks(
    profiles_df: DataFrame, planes: np.ndarray, block_size: int, salt: int
) -> DataFrame:
    """Return one row per profile and hash table, with its LSH `code` and `block`."""
    hashed = profiles_df.mapInArrow(
        partial(_add_lsh_codes, planes=planes),
        "economy_id long, profile array<double>, codes array<long>",
    )
    bucketed = materialize(hashed, "codes").select(
        "economy_id", "profile", posexplode("codes").alias("table", "code")
    )
    # Salt oversized buckets, such as those with many identical profiles, into several blocks.
    block_counts = bucketed.groupBy("table", "code").agg(
        ceil(F.count("*") / block_size).alias("n_blocks")
    )
    block = pmod(xxhash64("economy_id", "table", lit(salt)), col("n_blocks"))
    return lookup_join(bucketed, block_counts, ["table", "code"]).withColumn(
        "block", block
    )


def _find_block_candidates(
    profiles_df: DataFrame, block_keys: list[str], k: int
) -> DataFrame:
    return profiles_df.groupBy(*block_keys).applyInArrow(
        lambda block: _find_nearest_neighbors(block, block, k), _CANDIDATE_SCHEMA
    )


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("economy_id").orderBy(
        desc("similarity"), "peer_id"
    )
    return (
        candidates.repartition("economy_id")
        .groupBy("economy_id", "peer_id")
        .agg(F.max("similarity").alias("similarity"))
        .withColumn("peer_rank", row_number().over(rank_window))
        .filter(col("peer_rank") <= k)
        .select("economy_id", "peer_rank", "peer_id", "similarity")
    )


def _find_exact_peers_for_sample(profiles_df: DataFrame, k: int) -> DataFrame:
    """Find exact peers for a fixed-size sample by comparing it with all profiles, batch by batch."""
    sample = (
        profiles_df.orderBy(xxhash64("economy_id", lit("probe")))
        .limit(_RECALL_SAMPLE_SIZE)
        .toArrow()
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _find_nearest_neighbors(sample, pa.table(batch), k).to_batches()

    return _select_top_k(profiles_df.mapInArrow(search_partition, _CANDIDATE_SCHEMA), k)


def _estimate_recall(
    peers: DataFrame, exact_peers: DataFrame, tolerance: float
) -> float:
    expected = exact_peers.select(
        "economy_id", "peer_rank", col("similarity").alias("best")
    )
    is_close = col("similarity") >= col("best") - tolerance - 1e-9
    sampled_peers = peers.join(broadcast(expected), ["economy_id", "peer_rank"])
    return sampled_peers.agg(avg(is_close.cast("double"))).first()[0]


def _to_matrix(profiles: pa.Array) -> np.ndarray:
    return profiles.flatten().to_numpy().reshape(len(profiles), -1)


def _add_lsh_codes(
    batches: Iterator[pa.RecordBatch], planes: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Add each profile's LSH code for every hash table, with one sign bit per hyperplane."""
    for batch in batches:
        sign_bits = np.einsum("nm,pbm->npb", _to_matrix(batch["profile"]), planes) > 0
        codes = sign_bits @ (1 << np.arange(planes.shape[1]))
        yield batch.append_column("codes", pa.array(list(codes), pa.list_(pa.int64())))


def _find_nearest_neighbors(
    queries: pa.Table, candidates: pa.Table, k: int
) -> pa.Table:
    """Return the `k` most similar candidates for each query, excluding self-matches."""
    candidates = candidates.sort_by("economy_id")
    query_ids = queries["economy_id"].to_numpy()
    candidate_ids = candidates["economy_id"].to_numpy()
    query_vectors, candidate_vectors = (
        _to_matrix(table["profile"].combine_chunks()) for table in (queries, candidates)
    )
    # Round so that equal profiles tie exactly and the stable sort prefers the lowest id.
    similarity = np.where(
        query_ids[:, None] == candidate_ids,
        -np.inf,
        np.round(query_vectors @ candidate_vectors.T, 12),
    )
    top_indices = np.argsort(-similarity, axis=1, kind="stable")[:, :k]
    top_similarities = np.take_along_axis(similarity, top_indices, axis=1).ravel()
    pairs = {
        "economy_id": np.repeat(query_ids, top_indices.shape[1]),
        "peer_id": candidate_ids[top_indices].ravel(),
    }
    return pa.table({**pairs, "similarity": top_similarities}).filter(
        np.isfinite(top_similarities)
    )
