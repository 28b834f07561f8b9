"""Live per-series metrics from a stream with duplicate, late and revised records."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lead

from macroloom.functions.aggregates import latest_value, rounded_mean
from macroloom.functions.dates import month_start
from macroloom.functions.rates import percent_change
from macroloom.operators.dedupe import last_per_key
from macroloom.quality.contracts import filter_valid_keys
from macroloom.schemas import ARRIVAL_ORDER, DATE, DOUBLE, LONG, TIME, VALUE, schema_of
from macroloom.sinks.live_table import LiveTable
from macroloom.sinks.store import Store
from macroloom.streaming.runner import run_stream

_POINT_SCHEMA = schema_of(
    series_id=LONG, obs_date=DATE, received_at=TIME, record_id=LONG, value=VALUE
)
_LATEST_VALUE_SCHEMA = schema_of(
    series_id=LONG,
    obs_date=DATE,
    value=VALUE,
    previous_date=DATE,
    previous_value=VALUE,
    change_pct=DOUBLE,
)


def stream_monthly_figures(
    records: DataFrame, store: Store, every: str | None = None
) -> LiveTable:
    """Maintain the mean and last value for each series and month.

    An observation's latest record supersedes earlier ones, and a null value retracts it.
    The state holds the latest record per observation, so each batch recomputes only the affected
    months and there is no lateness limit.
    """
    month_key = ["series_id", "period"]
    period = month_start("obs_date").alias("period")
    valid_records = filter_valid_keys(records).select(*_POINT_SCHEMA.names, period)
    state_table = store.state("monthly_points", valid_records.schema, month_key)

    def aggregate_monthly(latest_records: DataFrame) -> DataFrame:
        value = col("value")
        return latest_records.groupBy(*month_key).agg(
            count(value).alias("n_points"),
            rounded_mean(value).alias("mean_value"),
            latest_value(value).cast(VALUE).alias("end_value"),
        )

    monthly_metrics = store.live(
        "monthly_figures", aggregate_monthly(valid_records).schema, month_key
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        previous_state = state_table.read(
            among=batch.select(*month_key).distinct(), before=batch_id
        )
        latest_records = last_per_key(
            batch.unionByName(previous_state), ["series_id", "obs_date"], ARRIVAL_ORDER
        )
        monthly_metrics.write(
            aggregate_monthly(state_table.write(latest_records, batch_id)),
            batch_id,
            keep_if="n_points > 0",
        )

    run_stream(valid_records, store, "monthly_points", process_batch, every)
    return monthly_metrics


def stream_latest_cards(
    records: DataFrame, store: Store, every: str | None = None
) -> LiveTable:
    """Maintain each series' latest value and its percent change from the previous observation.

    The state holds the latest record for each of a series' two most recent dates.
    Null values are ignored.
    """
    state_table = store.state("latest_points", _POINT_SCHEMA, ["series_id"])
    latest_values = store.live("latest_cards", _LATEST_VALUE_SCHEMA, ["series_id"])

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        newest_first = Window.partitionBy("series_id").orderBy(desc("obs_date"))
        row_number = F.row_number().over(newest_first)
        previous_state = state_table.read(
            among=batch.select("series_id").distinct(), before=batch_id
        )
        latest_records = last_per_key(
            batch.unionByName(previous_state), ["series_id", "obs_date"], ARRIVAL_ORDER
        )
        updated_state = state_table.write(
            latest_records.withColumn("place", row_number).filter("place <= 2"),
            batch_id,
        )
        with_previous = updated_state.withColumns(
            {
                "place": row_number,
                "previous_date": lead("obs_date").over(newest_first),
                "previous_value": lead("value").over(newest_first),
            }
        )
        change_pct = percent_change(col("value"), col("previous_value"))
        latest_values.write(
            with_previous.filter("place = 1").withColumn("change_pct", change_pct),
            batch_id,
        )

    non_null_records = filter_valid_keys(records).filter(col("value").isNotNull())
    run_stream(
        non_null_records.select(*_POINT_SCHEMA.names),
        store,
        "latest_cards",
        process_batch,
        every,
    )
    return latest_values
