"""Approximate passage matching by edit distance: a q-gram filter, then a banded alignment.

The filter follows Rasmussen et al., "Efficient q-Gram Filters for Finding All ε-Matches over a
Given Length" (2006). By the q-gram lemma, text within k edits of a passage of m characters shares
at least m + 1 - q(k + 1) of its q-grams, and these lie on k + 1 adjacent diagonals. A band with
fewer hits cannot contain a match, so the filter has no false negatives.
"""

from collections.abc import Iterator, Sequence

import numpy as np

from macroloom.llm.words import (
    HASH_MULTIPLIER,
    lengths_to_offsets,
    expand_run_indices,
    slice_by_weight,
)

_TABLE_BITS = 22
_DIAGONAL_BITS = 32
# Diagonals per cell. Bands that start in the same cell are aligned together.
_CELL_SIZE = 8
_HITS_PER_STEP = 1 << 20
_ALIGNMENTS_PER_STEP = 1 << 12


def normalize_texts(
    texts: Sequence[str], gap: int = 0
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Concatenate the texts' lowercased alphanumerics, with `gap` zeros around each text.

    Returns the normalized code points, the position of each in the unnormalized concatenation,
    and the start offset of each text in that concatenation.
    """
    separator = "\0" * gap
    code_points = np.frombuffer(
        separator.join(["", *texts, ""]).encode("utf-32-le"), np.uint32
    )
    char_counts = np.bincount(code_points)
    char_map = np.zeros(len(char_counts), np.uint32)
    for code_point in np.flatnonzero(char_counts):
        char_map[code_point] = (
            ord(chr(code_point).lower()[0]) if chr(code_point).isalnum() else 0
        )
    normalized = char_map[code_points]
    starts = lengths_to_offsets(
        np.fromiter(map(len, texts), np.int64, len(texts)) + gap
    )
    keep_mask = normalized != 0
    keep_mask[expand_run_indices(starts, np.full(len(starts), gap))] = True
    positions = np.flatnonzero(keep_mask)
    return normalized[positions], positions, starts[:-1] + gap


def compute_max_edits(length: np.ndarray, error_rate: float, q: int) -> np.ndarray:
    """Return the edits allowed per passage at `error_rate`, capped to leave one q-gram intact."""
    return np.minimum(
        np.floor(length * error_rate + 1e-9).astype(np.int64), length // q - 1
    )


class PassageIndex:
    """Hash index of the q-grams of normalized passages, each at least `q` characters long."""

    def __init__(self, passages: Sequence[str], error_rate: float, q: int):
        self.q = q
        self.lengths = np.fromiter(map(len, passages), np.int64, len(passages))
        self.budgets = compute_max_edits(self.lengths, error_rate, q)
        self.thresholds = self.lengths + 1 - q * (self.budgets + 1)
        self.starts = lengths_to_offsets(self.lengths)[:-1]
        self.points = np.frombuffer("".join(passages).encode("utf-32-le"), np.uint32)
        self.slack = int(self.budgets.max())
        self.band = _CELL_SIZE + 2 * self.slack
        self.reach = int(self.lengths.max()) + self.band

        n_grams = self.lengths - q + 1
        passage_ids = np.repeat(np.arange(len(passages)), n_grams)
        positions = expand_run_indices(self.starts, n_grams)
        slots = self._slots(self.points)[positions]
        # Adding a text position to an entry packs the hit's passage id and diagonal in one integer.
        entries = (
            (passage_ids << _DIAGONAL_BITS)
            + self.reach
            - (positions - self.starts[passage_ids])
        )
        self.entries = entries[slots.argsort()]
        counts = np.bincount(slots, minlength=1 << _TABLE_BITS)
        self.occupied = counts > 0
        self.first_entry = lengths_to_offsets(counts).astype(np.int32)

    def search(
        self, text: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of matches in normalized text as (passage ids, edit distances, end offsets).

        Concatenated texts must be separated by at least `band` zeros.
        """
        padded = np.pad(text, self.reach)
        for regions in self._regions(text):
            for offset in range(0, len(regions), _ALIGNMENTS_PER_STEP):
                yield self._align(
                    padded, regions[offset : offset + _ALIGNMENTS_PER_STEP]
                )

    def _slots(self, code_points: np.ndarray) -> np.ndarray:
        hashes = np.zeros(max(len(code_points) - self.q + 1, 0), np.uint32)
        for shift in range(self.q):
            hashes += code_points[shift : shift + len(hashes)]
            hashes *= np.uint32(HASH_MULTIPLIER >> np.uint64(32))
        return (hashes >> np.uint32(32 - _TABLE_BITS)).astype(np.intp)

    def _regions(self, text: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the passage id and first diagonal of cells where a band with enough hits starts."""
        slots = self._slots(text)
        positions = np.flatnonzero(self.occupied[slots])
        slots = slots[positions]
        entry_starts = self.first_entry[slots]
        n_hits = self.first_entry[slots + 1] - entry_starts
        for batch in slice_by_weight(n_hits, _HITS_PER_STEP):
            # Batches overlap by more than a match's length, so one batch contains all of its hits.
            batch = slice(batch.start, batch.stop + self.reach)
            hits = self.entries[expand_run_indices(entry_starts[batch], n_hits[batch])]
            hits += np.repeat(positions[batch], n_hits[batch])
            hits.sort()
            passage_ids = hits >> _DIAGONAL_BITS
            last_index = np.arange(len(hits)) + self.thresholds[passage_ids] - 1
            diagonal_span = hits.take(last_index, mode="clip") - hits
            is_candidate = (last_index < len(hits)) & (
                diagonal_span <= self.budgets[passage_ids]
            )
            yield np.unique(hits[is_candidate] // _CELL_SIZE) * _CELL_SIZE

    def _align(
        self, padded: np.ndarray, regions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each passage's closest substring match in its band, if within the edit limit."""
        passage_ids = regions >> _DIAGONAL_BITS
        lengths = self.lengths[passage_ids]
        starts = self.starts[passage_ids]
        band_starts = (regions & ((1 << _DIAGONAL_BITS) - 1)) - self.slack
        text_windows = padded.take(
            band_starts + np.arange(self.reach)[:, None], mode="clip"
        )
        band_offsets = np.arange(self.band, dtype=np.int32)[:, None]
        costs = np.zeros((self.band, len(regions)), np.int32)
        for row in range(int(lengths.max())):
            passage_chars = self.points.take(starts + row, mode="clip")
            next_costs = costs + (text_windows[row : row + self.band] != passage_chars)
            np.minimum(next_costs[:-1], costs[1:] + 1, out=next_costs[:-1])
            next_costs = np.minimum.accumulate(next_costs - band_offsets) + band_offsets
            costs = np.where(row < lengths, next_costs, costs)
        edits = costs.min(axis=0)
        ends = band_starts + lengths + costs.argmin(axis=0) - self.reach
        is_match = edits <= self.budgets[passage_ids]
        return passage_ids[is_match], edits[is_match], ends[is_match]
