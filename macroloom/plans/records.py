"""Load observations that are already decoded. Invalid records are dropped individually."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit, when

from macroloom.operators.dedupe import last_per_key
from macroloom.plans.ingestion import insert_first
from macroloom.quality.contracts import SERIES_CONTRACT
from macroloom.schemas import ARRIVAL_ORDER, SERIES_KEY
from macroloom.sinks.store import Store


def report_violations(records: DataFrame, store: Store, run_id: str) -> DataFrame:
    """Save and return a report of each record's contract violations."""
    violations = SERIES_CONTRACT.violations(records).distinct()
    return store.save(f"reports/record_violations/run={run_id}", violations)


def insert_records(records: DataFrame, store: Store, run_id: str) -> DataFrame:
    """Insert the earliest valid record for each new key. Existing rows are never updated.

    Returns the saved report with the `sent`, `inserted` and `invalid` record counts.
    """
    valid = SERIES_CONTRACT.valid_rows(records)
    inserted = insert_first(
        store.series, valid, ARRIVAL_ORDER, col("received_at"), run_id
    )
    status = when(col("is_valid"), "sent").otherwise("invalid").alias("fate")
    received = (
        SERIES_CONTRACT.judged(records)
        .select("record_id", status)
        .distinct()
        .select("fate")
    )
    statuses = received.union(inserted.select(lit("inserted")))
    counts = [
        count_if(col("fate") == name).alias(name)
        for name in ("sent", "inserted", "invalid")
    ]
    return store.save(f"reports/record_loads/run={run_id}", statuses.agg(*counts))


def merge_records(records: DataFrame, store: Store, run_id: str) -> None:
    """Upsert the latest valid record for each key, so that revisions replace existing rows."""
    latest = last_per_key(
        SERIES_CONTRACT.valid_rows(records), SERIES_KEY, ARRIVAL_ORDER
    )
    with_metadata = latest.withColumns(
        {"ingested_at": col("received_at"), "run_id": lit(run_id)}
    )
    store.series.upsert(with_metadata)
