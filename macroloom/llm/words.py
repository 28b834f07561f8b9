"""Words and word windows of a batch of texts, as flat arrays, for use inside tasks."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Arrays for this much text stay in the processor's cache.
CHUNK_BYTES = 1 << 19
_ROW_BYTES = 64
# An odd constant with well-mixed bits: 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TokenizedTexts(NamedTuple):
    """Text `i` consists of the words `vocabulary[ids[offsets[i]:offsets[i + 1]]]`."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut a sequence into slices that weigh `limit` at most, apart from their last item."""
    starts = np.flatnonzero(
        np.diff((np.cumsum(weights) - weights) // limit, prepend=-1)
    )
    for start, stop in zip(starts, [*starts[1:], len(weights)]):
        yield slice(int(start), int(stop))


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """The rows in batches of about `limit` bytes of `text`. No text is cut."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + _ROW_BYTES
        for rows in slice_by_weight(sizes, limit):
            yield batch[rows]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where runs of these lengths start, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def sum_runs(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each run of `values`, which is 0 for an empty run."""
    filled = offsets[1:] > offsets[:-1]
    found = np.add.reduceat(values, offsets[:-1][filled])
    sums = np.zeros(len(filled), found.dtype)
    sums[filled] = found
    return sums


def expand_run_indices(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All indexes of the runs with these starts and lengths, one run after another."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def mark_run_starts(ordered: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    starts = np.ones(len(ordered), bool)
    starts[1:] = ordered[1:] != ordered[:-1]
    return starts


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split at spaces, tabs, line ends, vertical tabs and form feeds."""
    pieces = pc.ascii_split_whitespace(texts)
    encoded = pieces.flatten().dictionary_encode()
    ids = encoded.indices.to_numpy()
    offsets = pieces.offsets.to_numpy().astype(np.int64)
    blanks = np.flatnonzero(ids == encoded.dictionary.index("").as_py())
    return TokenizedTexts(
        encoded.dictionary,
        np.delete(ids, blanks),
        offsets - blanks.searchsorted(offsets),
    )


def hash_words(words: TokenizedTexts) -> np.ndarray:
    """A 64-bit hash for each word of each text."""
    spellings = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, spellings), np.uint64, len(spellings)
    )
    return hashes[words.ids]


def hash_windows(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all windows of `width` words, and the offsets of each text's windows.

    A text with fewer words is one window, and a text without words has none.
    """
    n_words = np.diff(offsets)
    starts = offsets[:-1] + np.arange(len(n_words)) * width
    padded = np.zeros(len(hashes) + (len(n_words) + 1) * width, np.uint64)
    padded[expand_run_indices(starts, n_words)] = hashes
    windows = np.zeros(len(padded) - width, np.uint64)
    for shift in range(width):
        windows += padded[shift : shift + len(windows)]
        windows *= HASH_MULTIPLIER
    windows ^= windows >> np.uint64(32)
    n_windows = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
    return windows[expand_run_indices(starts, n_windows)], lengths_to_offsets(n_windows)


def pack_runs(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Each run of `values` as one binary value, without a copy."""
    positions = pa.py_buffer((offsets * values.itemsize).astype(np.int32))
    buffers = [None, positions, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack_runs(
    column: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Undo `binary_runs`: all values, and the length of each run."""
    lengths = pc.binary_length(column).to_numpy() // np.dtype(dtype).itemsize
    return (
        np.frombuffer(b"".join(column.to_numpy(zero_copy_only=False)), dtype),
        lengths,
    )
