"""Streaming monitors for feed health: delivery gaps and failed requests."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    floor,
    lag,
    lit,
    octet_length,
    unix_micros,
)

from macroloom.functions.dates import MICROS_PER_HOUR, hour_start, hours_between
from macroloom.operators.incremental import GROUP_GRAIN
from macroloom.operators.staging import union_all
from macroloom.quality.coverage import (
    ERROR_AFTER_HOURS,
    WARN_AFTER_HOURS,
    freshness_status,
)
from macroloom.schemas import DOUBLE, LONG, TEXT, TIME, schema_of
from macroloom.sinks.live_table import LiveTable
from macroloom.sinks.store import Store
from macroloom.storage import temporary_table
from macroloom.streaming.runner import run_stream

_LAST_DELIVERY_SCHEMA = schema_of(economy_id=LONG, series_group=TEXT, seen_until=TIME)
_DELIVERY_GAP_SCHEMA = schema_of(
    economy_id=LONG,
    series_group=TEXT,
    silent_from=TIME,
    silent_until=TIME,
    silent_hours=DOUBLE,
    status=TEXT,
)


def stream_silences(
    records: DataFrame,
    store: Store,
    warn_after: float = WARN_AFTER_HOURS,
    error_after: float = ERROR_AFTER_HOURS,
    every: str | None = None,
) -> LiveTable:
    """Record each gap longer than `warn_after` hours between a source's consecutive deliveries.

    The state holds each source's last delivery time. Older records are ignored, so batches
    should arrive in `received_at` order.
    """
    last_deliveries = store.live("last_deliveries", _LAST_DELIVERY_SCHEMA, GROUP_GRAIN)
    delivery_gaps = store.live(
        "silences", _DELIVERY_GAP_SCHEMA, [*GROUP_GRAIN, "silent_from"]
    )

    def record_gaps(batch: DataFrame, batch_id: int) -> None:
        # A reportable gap cannot fit in a time bucket of half the warning threshold, so only each
        # bucket's first and last delivery matter, regardless of the source's volume.
        bucket = floor(unix_micros("received_at") / (warn_after * MICROS_PER_HOUR / 2))
        bucket_bounds = batch.groupBy(*GROUP_GRAIN, bucket.alias("slot")).agg(
            F.min("received_at").alias("first"), F.max("received_at").alias("last")
        )
        with temporary_table(bucket_bounds) as buckets:
            sources = buckets.select(*GROUP_GRAIN).distinct()
            previous_state = last_deliveries.read(among=sources, before=batch_id)
            new_buckets = buckets.join(
                previous_state, list(GROUP_GRAIN), "left"
            ).filter(col("seen_until").isNull() | (col("last") > col("seen_until")))
            delivery_gaps.write(
                _find_delivery_gaps(new_buckets, warn_after, error_after), batch_id
            )
            updated_state = new_buckets.groupBy(*GROUP_GRAIN).agg(
                F.max("last").alias("seen_until")
            )
            last_deliveries.write(updated_state, batch_id)

    run_stream(
        records.select(*GROUP_GRAIN, "received_at"),
        store,
        "silences",
        record_gaps,
        every,
    )
    return delivery_gaps


def _find_delivery_gaps(
    buckets: DataFrame, warn_after: float, error_after: float
) -> DataFrame:
    previous_delivery = lag("last").over(
        Window.partitionBy(*GROUP_GRAIN).orderBy("slot")
    )
    gap_bounds = {
        "silent_from": coalesce(previous_delivery, "seen_until"),
        "silent_until": col("first"),
    }
    gap_hours = col("silent_hours")
    return (
        buckets.withColumns(gap_bounds)
        .withColumn("silent_hours", hours_between("silent_from", "silent_until"))
        .filter(gap_hours > warn_after)
        .withColumn("status", freshness_status(gap_hours, warn_after, error_after))
    )


def stream_fetch_health(
    responses: DataFrame, pages: DataFrame, store: Store, every: str | None = None
) -> LiveTable:
    """Maintain hourly counts of responses, retries and failures for both feeds.

    Responses are deduplicated without a watermark, so even late duplicates count only once.
    As a result, response IDs remain in the state store indefinitely.
    """
    all_responses = union_all(
        df.select(
            lit(feed).alias("feed"),
            "response_id",
            hour_start("fetched_at").alias("hour_start"),
            "attempt",
            "http_status",
            coalesce(octet_length("body"), lit(0)).alias("size"),
        )
        for feed, df in (("series", responses), ("forecasts", pages))
    )
    status = col("http_status")
    hourly_metrics = (
        all_responses.dropDuplicates(["feed", "response_id"])
        .groupBy("feed", "hour_start")
        .agg(
            count("*").alias("n_responses"),
            count_if(col("attempt") > 1).alias("n_retries"),
            count_if(status.isNull()).alias("n_timeouts"),
            count_if(~status.between(200, 299)).alias("n_errors"),
            F.sum("size").alias("body_bytes"),
        )
    )
    health_table = store.live(
        "fetch_health", hourly_metrics.schema, ["feed", "hour_start"]
    )
    run_stream(hourly_metrics, store, "fetch_health", health_table.write, every)
    return health_table
