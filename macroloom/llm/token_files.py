"""Store token ids as fixed-length sequences in Arrow IPC files, for zero-copy random access.

Documents are packed in document id order. Each file holds one range of document ids, with one
sequence per row:

    input_ids        fixed-size list of uint16 or uint32 token ids
    attention_mask   fixed-size list of booleans, false only for the padding at the end of a file
    document_starts  fixed-size list of booleans, true for the first token of a document
    doc_ids          list of the ids of the documents that start in the sequence

The Parquet table `manifest.parquet` in the same folder lists the files. It is written last, so a
folder without it is incomplete.
"""

import uuid
from collections.abc import Iterator
from itertools import chain
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from macroloom.llm.ranges import plan_balanced_ranges
from macroloom.llm.rows import row_key
from macroloom.llm.sharding import record_size
from macroloom.llm.tokenizing import Vocabulary, encode_documents
from macroloom.llm.words import (
    pack_runs,
    lengths_to_offsets,
    slice_by_weight,
    unpack_runs,
)
from macroloom.storage import Location, materialize

MANIFEST = "manifest.parquet"
_TOKENS_PER_BATCH = 1 << 19
_LEAST_FILES, _LEAST_FILE_BYTES = 48, 1 << 18


def write_token_files(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    sequence_length: int = 2048,
    pad_id: int = 0,
    file_bytes: int = 1 << 28,
) -> DataFrame:
    """Tokenize `docs`, write them to a new or empty folder and return the manifest.

    Each file covers about `file_bytes` of text, or less for a small corpus. Tasks stream to
    temporary files through Arrow's file systems and rename them on completion, so retries are safe.

    A null or empty text encodes to just the end-of-document id. Null document ids sort first, and
    rows with the same id are ordered by text hash. An empty DataFrame produces an empty manifest.
    """
    spark = docs.sparkSession
    id_type = vocabulary.id_type()
    if sequence_length < 1:
        raise ValueError("sequence_length must be positive")
    if Location(spark, f"{folder}/*").matches():
        raise FileExistsError(f"{folder} is not empty")
    folder = Location(spark, folder).uri()

    size_aggs = F.sum(record_size()).alias("size"), count("*").alias("n_rows")
    key_sizes = materialize(
        docs.groupBy(row_key().alias("key")).agg(*size_aggs), "text-sizes"
    )
    (total_bytes,) = key_sizes.agg(coalesce(F.sum("size"), lit(0))).first()
    plan = plan_balanced_ranges(
        key_sizes, min(file_bytes, max(total_bytes // _LEAST_FILES, _LEAST_FILE_BYTES))
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first_batch in batches:
            file_index = first_batch["number"][0].as_py()
            sequences = _pack_sequences(
                chain([first_batch], batches), id_type, sequence_length, pad_id
            )
            counts = _write_file(
                folder, file_name := f"part-{file_index:06d}.arrow", sequences
            )
            yield pa.RecordBatch.from_pylist(
                [{"number": file_index, "file": file_name, **counts}]
            )

    file_stats = (
        encode_documents(docs, vocabulary, id_type)
        .withColumn("number", plan.index_of(col("key")))
        .repartitionById(len(plan.ranges), "number")
        .sortWithinPartitions("key.doc_id", "key.text_hash")
        .select("number", "key.doc_id", "ids")
        .mapInArrow(
            write_partition, "number long, file string, n_sequences long, n_tokens long"
        )
    )
    preceding_files = Window.orderBy("number").rowsBetween(
        Window.unboundedPreceding, -1
    )
    start_offsets = {
        f"first_{unit}": coalesce(F.sum(f"n_{unit}s").over(preceding_files), lit(0))
        for unit in ("sequence", "token")
    }
    file_stats.withColumns(start_offsets).write.parquet(f"{folder}/{MANIFEST}")
    return spark.read.parquet(f"{folder}/{MANIFEST}")


def read_token_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's `doc_id`, global token offset `start`, `n_tokens` and `ids`.

    Padding is excluded. `ids` holds little-endian unsigned 32-bit integers.
    """
    folder = Location(spark, folder).uri()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with _open_file(folder, entry["file"]) as source:
                yield from _unpack_documents(
                    pa.ipc.open_file(source), entry["first_token"]
                )

    manifest = spark.read.parquet(f"{folder}/{MANIFEST}")
    partitioned_by_file = manifest.repartitionById(
        max(manifest.count(), 1), col("number").cast("int")
    )
    return partitioned_by_file.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


class TokenSequences:
    """Random-access training dataset over a folder's sequences. Local files are memory-mapped."""

    def __init__(self, folder: str):
        file_system, path = _resolve_file_system(folder)
        manifest = pq.read_table(f"{path}/{MANIFEST}", filesystem=file_system).sort_by(
            "number"
        )
        self._folder = folder
        self._names = manifest["file"].to_pylist()
        self._offsets = lengths_to_offsets(manifest["n_sequences"].to_numpy())
        self._readers: dict[int, pa.ipc.RecordBatchFileReader] = {}

    def __len__(self) -> int:
        return int(self._offsets[-1])

    def __getitem__(self, index: int) -> dict[str, pa.Array]:
        if not 0 <= index < len(self):
            raise IndexError(index)
        file_index = int(self._offsets.searchsorted(index, side="right")) - 1
        if file_index not in self._readers:
            self._readers[file_index] = pa.ipc.open_file(
                _open_file(self._folder, self._names[file_index])
            )
        reader = self._readers[file_index]
        batch_size = _sequences_per_batch(
            reader.schema.field("input_ids").type.list_size
        )
        batch_index, row_index = divmod(
            index - int(self._offsets[file_index]), batch_size
        )
        batch = reader.get_batch(batch_index)
        return {name: batch[name][row_index].values for name in batch.schema.names}


def _resolve_file_system(folder: str) -> tuple[fs.FileSystem, str]:
    uri = folder if ":/" in folder else f"file://{folder}"
    return fs.FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe=":/@"))


def _open_file(folder: str, file_name: str) -> pa.NativeFile:
    file_system, path = _resolve_file_system(folder)
    is_local = isinstance(file_system, fs.LocalFileSystem)
    return (pa.memory_map if is_local else file_system.open_input_file)(
        f"{path}/{file_name}"
    )


def _sequences_per_batch(sequence_length: int) -> int:
    return max(_TOKENS_PER_BATCH // sequence_length, 1)


def _write_file(
    folder: str, file_name: str, batches: Iterator[pa.RecordBatch]
) -> dict[str, int]:
    file_system, path = _resolve_file_system(folder)
    file_system.create_dir(path)
    temp_path = f"{path}/.{file_name}.{uuid.uuid4().hex}"
    first_batch = next(batches)
    counts = {"n_sequences": 0, "n_tokens": 0}
    with file_system.open_output_stream(temp_path) as sink, pa.ipc.new_file(
        sink, first_batch.schema
    ) as writer:
        for batch in chain([first_batch], batches):
            writer.write_batch(batch)
            counts["n_sequences"] += batch.num_rows
            counts["n_tokens"] += batch["attention_mask"].values.true_count
    file_system.move(temp_path, f"{path}/{file_name}")
    return counts


def _pack_sequences(
    documents: Iterator[pa.RecordBatch],
    id_type: np.dtype,
    sequence_length: int,
    pad_id: int,
) -> Iterator[pa.RecordBatch]:
    """Pack documents into batches of sequences. All batches except the last have the same size."""
    capacity = _sequences_per_batch(sequence_length) * sequence_length
    tokens = np.empty(0, id_type)
    starts = np.empty(0, np.int64)
    doc_ids = pa.array([], pa.int64())
    for batch in documents:
        for row_slice in slice_by_weight(
            pc.binary_length(batch["ids"]).to_numpy(), capacity
        ):
            ids, lengths = unpack_runs(batch["ids"][row_slice], id_type)
            starts = np.concatenate(
                [starts, len(tokens) + lengths_to_offsets(lengths)[:-1]]
            )
            tokens = np.concatenate([tokens, ids])
            doc_ids = pa.concat_arrays([doc_ids, batch["doc_id"][row_slice]])
            while len(tokens) >= capacity:
                n_docs = starts.searchsorted(capacity)
                yield _build_sequence_batch(
                    tokens[:capacity],
                    starts[:n_docs],
                    doc_ids[:n_docs],
                    sequence_length,
                    pad_id,
                )
                tokens = tokens[capacity:]
                starts = starts[n_docs:] - capacity
                doc_ids = doc_ids[n_docs:]
    if len(tokens):
        yield _build_sequence_batch(tokens, starts, doc_ids, sequence_length, pad_id)


def _build_sequence_batch(
    tokens: np.ndarray,
    starts: np.ndarray,
    doc_ids: pa.Array,
    sequence_length: int,
    pad_id: int,
) -> pa.RecordBatch:
    padded = np.pad(tokens, (0, -len(tokens) % sequence_length), constant_values=pad_id)
    is_token, is_start = np.zeros((2, len(padded)), bool)
    is_token[: len(tokens)] = is_start[starts] = True
    flat_columns = {
        "input_ids": padded,
        "attention_mask": is_token,
        "document_starts": is_start,
    }
    columns = {
        name: pa.FixedSizeListArray.from_arrays(flat_columns[name], sequence_length)
        for name in flat_columns
    }
    doc_id_offsets = starts.searchsorted(np.arange(0, len(padded) + 1, sequence_length))
    return pa.record_batch(
        {**columns, "doc_ids": pa.ListArray.from_arrays(doc_id_offsets, doc_ids)}
    )


def _unpack_documents(
    reader: pa.ipc.RecordBatchFileReader, token_offset: int
) -> Iterator[pa.RecordBatch]:
    """Invert `_pack_sequences`, buffering each batch's last document as it may span batches."""
    tokens = np.empty(0, "<u4")
    starts = np.empty(0, np.int64)
    doc_ids = pa.array([], pa.int64())
    for batch_index in range(reader.num_record_batches):
        batch = reader.get_batch(batch_index)
        is_start = batch["document_starts"].values.to_numpy(zero_copy_only=False)
        n_tokens = batch["attention_mask"].values.true_count
        starts = np.concatenate([starts, len(tokens) + np.flatnonzero(is_start)])
        tokens = np.concatenate(
            [tokens, batch["input_ids"].values.to_numpy()[:n_tokens]]
        )
        doc_ids = pa.concat_arrays([doc_ids, batch["doc_ids"].flatten()])
        is_last = batch_index == reader.num_record_batches - 1
        boundaries = np.append(starts, len(tokens)) if is_last else starts
        n_docs = len(boundaries) - 1
        n_consumed = int(boundaries[-1])
        yield pa.record_batch(
            {
                "doc_id": doc_ids[:n_docs],
                "start": token_offset + boundaries[:-1],
                "n_tokens": np.diff(boundaries),
                "ids": pack_runs(tokens, boundaries),
            }
        )
        tokens = tokens[n_consumed:]
        starts = starts[n_docs:] - n_consumed
        doc_ids = doc_ids[n_docs:]
        token_offset += n_consumed
