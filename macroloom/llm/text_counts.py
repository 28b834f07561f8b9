"""Text statistics used by the quality rules, computed in a single pass."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from macroloom.llm.rows import build_output_schema
from macroloom.llm.words import (
    HASH_MULTIPLIER,
    TokenizedTexts,
    expand_run_indices,
    sum_runs,
    split_words,
    iter_text_chunks,
    hash_windows,
    hash_words,
)

SYMBOLS = "[#*$%&|<>]"
REPEAT_WINDOW = 5

COUNTS = {
    "n_words": "runs of characters other than ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": f"characters of {SYMBOLS}",
    "n_dup_lines": "lines that have a word and equal an earlier line",
    "n_repeat_words": "words in five-word windows that occur twice or more, the first included",
    "n_upper_words": "words with letters, all of them capitals",
    "n_letter_words": "words with at least one letter",
}


def compute_text_counts(df: DataFrame) -> DataFrame:
    """Replace the non-null `text` column with the columns listed in `COUNTS`."""
    counts_ddl = ", ".join(f"{name} long" for name in COUNTS)
    return df.mapInArrow(_count_batches, build_output_schema(df, counts_ddl))


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        output_batch = chunk.drop_columns("text")
        for name, values in _compute_chunk_counts(chunk["text"]).items():
            output_batch = output_batch.append_column(
                name, pa.array(values, pa.int64())
            )
        yield output_batch


def _compute_chunk_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    words = split_words(texts)

    def sum_per_text(vocab_values: pa.Array) -> np.ndarray:
        return sum_runs(
            vocab_values.to_numpy(zero_copy_only=False)[words.ids], words.offsets
        )

    raw_texts = texts.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return {
        "n_words": np.diff(words.offsets),
        "word_chars": sum_per_text(pc.utf8_length(words.vocabulary)),
        "n_symbols": pc.count_substring_regex(texts, SYMBOLS).to_numpy(),
        "n_dup_lines": np.array([_count_duplicate_lines(text) for text in raw_texts]),
        "n_repeat_words": sum_runs(_in_repeated_window(words), words.offsets),
        "n_upper_words": sum_per_text(pc.utf8_is_upper(words.vocabulary)),
        "n_letter_words": sum_per_text(
            pc.match_substring_regex(words.vocabulary, r"\pL")
        ),
    }


def _count_duplicate_lines(text: bytes) -> int:
    lines = list(filter(bytes.strip, text.split(b"\n")))
    return len(lines) - len(set(lines))


def _in_repeated_window(words: TokenizedTexts) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that occurs more than once in their text."""
    window_hashes, offsets = hash_windows(
        hash_words(words), words.offsets, REPEAT_WINDOW
    )
    n_windows = np.diff(offsets)
    window_hashes += np.repeat(
        np.arange(len(n_windows), dtype=np.uint64) * HASH_MULTIPLIER, n_windows
    )
    order = window_hashes.argsort()
    same_as_next = np.flatnonzero(np.diff(window_hashes[order]) == 0)
    duplicate_indices = order[np.concatenate([same_as_next, same_as_next + 1])]
    window_starts = expand_run_indices(words.offsets[:-1], n_windows)[duplicate_indices]
    is_covered = np.zeros(len(words.ids), bool)
    for shift in range(REPEAT_WINDOW):
        is_covered[window_starts + shift] = True
    return is_covered
