"""Ingest feed responses into the raw tables as they arrive.

Validation is per response: an invalid one is quarantined with its rejection reasons and the
stream continues. The raw table serves as the state, so there is no lateness limit or state expiry.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from macroloom.operators.joins import broadcast_if_small
from macroloom.plans.ingestion import insert_first, get_inserted_rows
from macroloom.quality.contracts import (
    FORECAST_CONTRACT,
    SERIES_CONTRACT,
    Contract,
    decoded_violations,
)
from macroloom.schemas import DATE, ENTRY_ORDER, LONG, POINT_ORDER, TEXT, schema_of
from macroloom.session import run_concurrently
from macroloom.sinks.store import Store
from macroloom.sinks.table import Table
from macroloom.sources.payloads import select_data_rows, decode_forecasts, decode_series
from macroloom.storage import temporary_table
from macroloom.streaming.runner import run_stream

_RUN_ID = "stream"
_QUARANTINE_SCHEMA = schema_of(run_date=DATE, response_id=LONG, reason=TEXT)


def stream_series(
    responses: DataFrame, store: Store, every: str | None = None
) -> DataFrame:
    """Ingest a stream of series responses and return all rows inserted by streaming runs."""
    return _ingest_stream(
        responses, store, "series", decode_series, SERIES_CONTRACT, POINT_ORDER, every
    )


def stream_forecasts(
    pages: DataFrame, store: Store, every: str | None = None
) -> DataFrame:
    """Ingest a stream of survey pages and return all rows inserted by streaming runs."""
    return _ingest_stream(
        pages,
        store,
        "forecasts",
        decode_forecasts,
        FORECAST_CONTRACT,
        ENTRY_ORDER,
        every,
    )


def quarantine_table(store: Store, feed: str) -> Table:
    """Return the table of rejected `series` or `forecasts` responses, with one row per reason."""
    key_columns = tuple(_QUARANTINE_SCHEMA.names)
    return store.table(
        f"reports/set_aside_{feed}",
        _QUARANTINE_SCHEMA,
        key_columns,
        year="year(run_date)",
    )


def _ingest_stream(
    responses: DataFrame,
    store: Store,
    feed: str,
    decode: Callable[..., DataFrame],
    contract: Contract,
    order_by: Sequence[str],
    every: str | None,
) -> DataFrame:
    table = store.series if feed == "series" else store.forecasts

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        # No separate deduplication step is needed: both writes keep one row per key.
        with temporary_table(decode(batch, distinct=False)) as decoded:
            data_rows = select_data_rows(decoded)
            unusable = decoded.filter(col("content") == "unusable")
            reasons = unusable.select(
                "run_date", "response_id", col("content").alias("reason")
            )
            reasons = reasons.union(
                decoded_violations(data_rows, contract).select(
                    "run_date", "response_id", "rule"
                )
            ).distinct()
            with temporary_table(reasons) as rejections:
                rejected_ids = broadcast_if_small(rejections.select("response_id"))
                valid_rows = data_rows.join(rejected_ids, "response_id", "left_anti")
                run_concurrently(
                    store.spark,
                    lambda: quarantine_table(store, feed).insert_new(rejections),
                    lambda: insert_first(
                        table, valid_rows, order_by, col("fetched_at"), _RUN_ID
                    ),
                )

    run_stream(responses, store, f"ingest_{feed}", load_batch, every)
    return get_inserted_rows(table, _RUN_ID)
