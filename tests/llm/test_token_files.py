import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from macroloom.llm import queries
from macroloom.llm.token_files import (
    TokenSequences,
    read_token_documents,
    write_token_files,
)
from macroloom.llm.tokenizing import Vocabulary, encode_documents
from tests.llm.corpus import make_documents, edge_case_rows, random_text, records


def vocabulary(filename="word_bpe_49k.json", end_id=1, by_word=True):
    return Vocabulary.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], filename), end_id, by_word
    )


def reference_encode(vocab, texts):
    encodings = vocab.tokenizer().encode_batch(
        [x or "" for x in texts], add_special_tokens=False
    )
    return [(*encoding.ids, vocab.end_id) for encoding in encodings]


def test_token_files_round_trip_all_documents_in_order(spark, tmp_path):
    rng = random.Random(3)
    fragments = [*map(chr, range(9, 0x180)), *"  ..,'ś  中", "<|ENDOFTEXT|>", "'LL"]
    random_rows = [
        (n, "".join(rng.choices(fragments + [" "] * 90, k=300))) for n in range(200)
    ]
    rows = [
        *random_rows,
        *edge_case_rows(),
        (50, random_text("longer than two batches", 350_000)),
    ]
    output_dir = str(tmp_path / "token files")
    manifest = write_token_files(
        make_documents(spark, rows, clashing=True), output_dir, vocabulary(), 100
    )

    actual = sorted(
        records(read_token_documents(spark, output_dir)), key=lambda row: row["start"]
    )
    token_ids = [tuple(np.frombuffer(row["ids"], "<u4").tolist()) for row in actual]
    doc_ids = [row["doc_id"] for row in actual]
    expected = zip(
        (row[0] for row in rows), reference_encode(vocabulary(), (x[1] for x in rows))
    )
    assert Counter(zip(doc_ids, token_ids)) == Counter(expected)
    assert doc_ids == sorted(
        doc_ids, key=lambda doc_id: (doc_id is not None, doc_id or 0)
    )
    assert [row["start"] for row in actual] == [
        0,
        *np.cumsum(list(map(len, token_ids)))[:-1],
    ]

    sequences = TokenSequences(output_dir)
    unpadded = [row["input_ids"].filter(row["attention_mask"]) for row in sequences]
    assert pa.concat_arrays(unpadded).to_pylist() == [
        token for doc_tokens in token_ids for token in doc_tokens
    ]
    assert sum(len(tokens) < 100 for tokens in unpadded) <= manifest.count() > 1
    allocated_bytes = pa.total_allocated_bytes()
    middle_sequence = sequences[len(sequences) // 2]["input_ids"].to_numpy(
        zero_copy_only=True
    )
    assert (
        len(middle_sequence),
        middle_sequence.dtype,
        pa.total_allocated_bytes(),
    ) == (100, np.uint16, allocated_bytes)

    with pytest.raises(FileExistsError):
        write_token_files(make_documents(spark, rows), output_dir, vocabulary())


def test_whitespace_preserving_tokenizer_requires_full_text_encoding(spark):
    docs = make_documents(spark, [(1, "Two  words,\nkept as they are")])
    full_text_vocab = vocabulary("byte_bpe_50k.json", end_id=70_000, by_word=False)
    (row,) = encode_documents(
        docs, full_text_vocab, full_text_vocab.id_type()
    ).collect()
    assert [tuple(np.frombuffer(row.ids, "<u4"))] == reference_encode(
        full_text_vocab, [docs.first().text]
    )
    with pytest.raises(Exception, match="word by word"):
        encode_documents(
            docs, vocabulary("byte_bpe_50k.json"), full_text_vocab.id_type()
        ).collect()


def test_empty_input(spark, tmp_path):
    assert write_token_files(
        make_documents(spark, []), str(tmp_path), vocabulary()
    ).isEmpty()
    assert read_token_documents(spark, str(tmp_path)).isEmpty()
    assert len(TokenSequences(str(tmp_path))) == 0


def test_query_checksums_match_reference_encoding(spark, sample_dir):
    docs = (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pydict()
    )
    expected, start = [], 0
    for doc_id, token_ids in zip(
        docs["doc_id"], reference_encode(vocabulary(), docs["text"])
    ):
        expected.append(
            (doc_id, start, len(token_ids), zlib.crc32(np.array(token_ids, "<u4")))
        )
        start += len(token_ids)
    assert (
        sorted(map(tuple, queries.token_sequences(spark, sample_dir).collect()))
        == expected
    )
