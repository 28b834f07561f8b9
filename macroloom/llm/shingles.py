"""Represent texts as sets of hashed word shingles."""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from macroloom.llm.words import (
    HASH_MULTIPLIER,
    lengths_to_offsets,
    expand_run_indices,
    mark_run_starts,
    sum_runs,
    split_words,
    hash_windows,
    hash_words,
)


class ShingleSets(NamedTuple):
    """A batch of shingle sets, stored as a flat array of hashes and the size of each set."""

    hashes: np.ndarray
    sizes: np.ndarray

    @classmethod
    def joined(cls, batches: Iterable["ShingleSets"]) -> "ShingleSets":
        """Concatenate the batches in order."""
        return cls(*map(np.concatenate, zip(*batches)))

    def owners(self) -> np.ndarray:
        """Return the index of the set that each hash belongs to."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    def fingerprints(self) -> np.ndarray:
        """Return a 64-bit hash of each set."""
        mixed = self.hashes * HASH_MULTIPLIER
        mixed ^= mixed >> np.uint64(29)
        return sum_runs(mixed, lengths_to_offsets(self.sizes)).view(np.int64)

    def distinct(self) -> "ShingleSets":
        """Return the distinct non-empty sets."""
        dedup_keys = np.stack([self.fingerprints(), self.sizes], axis=1)
        set_indices = np.unique(dedup_keys, axis=0, return_index=True)[1]
        set_indices = set_indices[self.sizes[set_indices] > 0]
        hash_indices = expand_run_indices(
            lengths_to_offsets(self.sizes)[set_indices], self.sizes[set_indices]
        )
        return ShingleSets(self.hashes[hash_indices], self.sizes[set_indices])


def build_shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Build each text's set of hashed `width`-word shingles, lowercasing ASCII letters only."""
    words = split_words(pc.ascii_lower(texts))
    hashes, offsets = hash_windows(hash_words(words), words.offsets, width)
    for start, stop in zip(offsets.tolist(), offsets[1:].tolist()):
        hashes[start:stop].sort()
    is_first_occurrence = mark_run_starts(hashes)
    is_first_occurrence[offsets[offsets < len(hashes)]] = True
    return ShingleSets(
        hashes[is_first_occurrence], sum_runs(is_first_occurrence, offsets)
    )
