"""Tokenize texts using a vocabulary file from the `tokenizers` library."""

from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from macroloom.llm.rows import select_keyed_texts, build_output_schema
from macroloom.llm.words import (
    pack_runs,
    lengths_to_offsets,
    expand_run_indices,
    sum_runs,
    split_words,
    iter_text_chunks,
)

_CHUNK_BYTES = 1 << 21
_WORD_CACHE_SIZE = 750_000
_PROBE_CHARACTERS = 1000
# Latin letters, none of which combines with an adjacent character.
_LETTERS = frozenset(filter(str.isalpha, map(chr, range(0x130))))
_PUNCTUATION = ".,;:!?"


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON definition and the end-of-document id appended to each document.

    Enable `by_word` for tokenizers that drop whitespace and encode each run of letters
    independently. Word encodings are then cached per task, which is several times faster. The start
    of every chunk is validated against full-text encoding, and a mismatch raises `ValueError`.
    """

    definition: str
    end_id: int
    by_word: bool = False

    @classmethod
    def from_file(cls, path: str, end_id: int, by_word: bool = False) -> "Vocabulary":
        """Load the file on the driver, so executors do not need a copy of it."""
        return cls(Path(path).read_text(encoding="utf-8"), end_id, by_word)

    def tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def id_type(self) -> np.dtype:
        """Return uint16 if every token id fits in it, otherwise uint32."""
        max_id = max([self.end_id, *self.tokenizer().get_vocab().values()])
        return np.dtype("<u2" if max_id < 1 << 16 else "<u4")


def encode_documents(
    docs: DataFrame, vocabulary: Vocabulary, id_type: np.dtype
) -> DataFrame:
    """Return each row's `key` and token `ids`, including the end id, packed as `id_type` bytes."""
    broadcast_definition = docs.sparkSession.sparkContext.broadcast(
        vocabulary.definition
    )
    end_id = vocabulary.end_id
    by_word = vocabulary.by_word

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _Encoder(
            Vocabulary(broadcast_definition.value, end_id).tokenizer(), id_type
        )
        for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
            ids, lengths = (encoder.by_word if by_word else encoder.by_text)(
                chunk["text"]
            )
            terminated_ids = np.insert(ids, np.cumsum(lengths), end_id)
            yield pa.record_batch(
                {
                    "key": chunk["key"],
                    "ids": pack_runs(terminated_ids, lengths_to_offsets(lengths + 1)),
                }
            )

    texts = select_keyed_texts(docs)
    return texts.mapInArrow(encode_partition, build_output_schema(texts, "ids binary"))


class _Encoder(dict):
    """Encode texts as flat token ids and per-text token counts. The dict caches word encodings."""

    def __init__(self, tokenizer: Tokenizer, id_type: np.dtype):
        super().__init__()
        self.tokenizer = tokenizer
        self.model = tokenizer.model
        self.id_type = id_type
        self.spellings = {ord(letter): self._spelling(letter) for letter in _LETTERS}
        self.ignores_case = all(
            self._spelling(letter.lower()) == self.spellings[ord(letter)]
            for letter in _LETTERS
        )

    def by_text(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return self._joined([self._encode(text) for text in texts.to_pylist()])

    def by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if len(self) > _WORD_CACHE_SIZE:
            self.clear()
        sample = pa.array([texts[0].as_py()[:_PROBE_CHARACTERS] + " Two words."])
        if not np.array_equal(self._from_words(sample)[0], self.by_text(sample)[0]):
            raise ValueError("this tokenizer does not encode word by word")
        return self._from_words(texts)

    def __missing__(self, word: str) -> bytes:
        stripped = word.rstrip(_PUNCTUATION)
        if not stripped or not _LETTERS.issuperset(stripped):
            ids = self._encode(word)
        elif stripped != word:
            ids = self[stripped] + self[word[len(stripped) :]]
        elif self.ignores_case and word != word.lower():
            ids = self[word.lower()]
        else:
            ids = self._packed(
                [
                    token.id
                    for token in self.model.tokenize(word.translate(self.spellings))
                ]
            )
        self[word] = ids
        return ids

    def _from_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(texts)
        unique_words = words.vocabulary.to_numpy(zero_copy_only=False)
        ids, lengths = self._joined(list(map(self.__getitem__, unique_words)))
        starts = lengths_to_offsets(lengths)[words.ids]
        lengths = lengths[words.ids]
        return ids[expand_run_indices(starts, lengths)], sum_runs(
            lengths, words.offsets
        )

    def _spelling(self, letter: str) -> str:
        """Return the model input for `letter` after normalization and pre-tokenization."""
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        letter = normalizer.normalize_str(letter) if normalizer else letter
        return (
            "".join(piece for piece, _ in pre_tokenizer.pre_tokenize_str(letter))
            if pre_tokenizer
            else letter
        )

    def _encode(self, text: str) -> bytes:
        return self._packed(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _packed(self, ids: list[int]) -> bytes:
        return pack(f"<{len(ids)}{self.id_type.char}", *ids)

    def _joined(self, buffers: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        lengths = (
            np.fromiter(map(len, buffers), np.int64, len(buffers))
            // self.id_type.itemsize
        )
        return np.frombuffer(b"".join(buffers), self.id_type), lengths
