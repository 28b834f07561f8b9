"""Apply a vectorized recursion to many monthly histories at once.

Spark shuffles and sorts the rows by entity. Within a task, the histories in an Arrow batch become
the columns of a matrix, so NumPy computes each time step for all of them together. A history has
at most one row per calendar month, which bounds its size.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructField, StructType

from macroloom.functions.dates import month_number, month_from_number
from macroloom.schemas import DOUBLE

# Maps a (time steps, histories) matrix with trailing NaN padding to matrices of the same shape.
Recursion = Callable[[np.ndarray], Sequence[np.ndarray]]

# Histories share a matrix only if they fall in the same length bucket, which limits padding.
_LENGTH_BUCKET_SIZE = 256


def map_histories(
    monthly: DataFrame,
    key_col: str,
    value_col: str,
    recursion: Recursion,
    output_cols: Sequence[str],
) -> DataFrame:
    """Apply `recursion` to each key's non-null values in `period` order, adding `output_cols`."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in _iter_complete_histories(batches, key_col):
            results = _apply_recursion(
                recursion,
                table[key_col].to_numpy(),
                table[value_col].to_numpy(),
                len(output_cols),
            )
            for name, result in zip(output_cols, results):
                table = table.append_column(
                    name, pa.array(result, mask=np.isnan(result))
                )
            yield from table.to_batches()

    # Month numbers are much faster than dates to transfer to Python workers.
    with_month_numbers = monthly.withColumn("period", month_number("period"))
    schema = StructType(
        [
            *with_month_numbers.schema,
            *[StructField(name, DOUBLE) for name in output_cols],
        ]
    )
    return (
        with_month_numbers.repartition(key_col)
        .sortWithinPartitions(key_col, "period")
        .mapInArrow(process_partition, schema)
        .withColumn("period", month_from_number(col("period")))
    )


def _iter_complete_histories(
    batches: Iterator[pa.RecordBatch], key_col: str
) -> Iterator[pa.Table]:
    """Regroup sorted batches so that no history is split across tables."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*buffered, batch])
        keys = table[key_col].to_numpy()
        last_start = int(np.searchsorted(keys, keys[-1]))
        buffered = table.slice(last_start).to_batches()
        yield table.slice(0, last_start)
    if buffered:
        yield pa.Table.from_batches(buffered)


def _apply_recursion(
    recursion: Recursion, keys: np.ndarray, values: np.ndarray, n_outputs: int
) -> np.ndarray:
    """Apply `recursion` to rows sorted by key and time, returning one array per output."""
    _, starts, lengths = np.unique(keys, return_index=True, return_counts=True)
    steps = np.arange(len(keys)) - np.repeat(starts, lengths)
    length_buckets = lengths // _LENGTH_BUCKET_SIZE
    results = np.empty((n_outputs, len(keys)))
    for bucket in np.unique(length_buckets):
        in_bucket = np.repeat(length_buckets == bucket, lengths)
        indices = steps[in_bucket], np.cumsum(steps[in_bucket] == 0) - 1
        matrix = np.full([index.max() + 1 for index in indices], np.nan)
        matrix[indices] = values[in_bucket]
        results[:, in_bucket] = [result[indices] for result in recursion(matrix)]
    return results
