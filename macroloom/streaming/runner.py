"""Start a streaming query checkpointed in a store and wait for it to terminate."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from macroloom.sinks.store import Store


def run_stream(
    stream: DataFrame,
    store: Store,
    name: str,
    handle_batch: Callable[[DataFrame, int], object],
    every: str | None = None,
) -> None:
    """Pass the new or changed rows of each micro-batch to `handle_batch`.

    By default, the query terminates after processing all available input. If `every` is a trigger
    interval such as `"1 minute"`, it runs until stopped. Spark replays an incomplete batch with
    the same batch ID, so `handle_batch` must be idempotent.
    """
    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    query = (
        stream.writeStream.foreachBatch(handle_batch)
        .outputMode("update")
        .option("checkpointLocation", store.path(f"checkpoints/{name}"))
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
