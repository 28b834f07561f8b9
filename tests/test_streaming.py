"""Test that streaming output matches batch output across micro-batch splits and replays."""

import os
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pyarrow.parquet as pq
import pytest

from macroloom.domain import SERIES_GROUPS
from macroloom.plans.records import merge_records
from macroloom.schemas import SchemaError
from macroloom.sinks.store import Store
from macroloom.sources.tables import load, load_stream
from macroloom.streaming import ingest, marts, monitors, series
from tests.support import (
    RUN_DATE,
    assert_same_rows,
    run_reference_query,
    collect_ordered_column,
    make_input_df,
    timestamp_at_hour,
    rows,
    make_series_body,
)

# Maps each reference query name to its streaming job and streaming source tables.
STREAMS = {
    "stream_refresh_marts": (marts.stream_marts, ["observations"]),
    "stream_ingest": (ingest.stream_series, ["series_payloads"]),
    "stream_ingest_forecasts": (ingest.stream_forecasts, ["forecast_pages"]),
    "stream_forecast_scoring": (
        marts.stream_forecast_scores,
        ["forecasts", "observations"],
    ),
    "stream_monthly_resample": (series.stream_monthly_figures, ["series_records"]),
    "stream_latest_values": (series.stream_latest_cards, ["series_records"]),
    "stream_feed_silences": (monitors.stream_silences, ["series_records"]),
    "stream_fetch_health": (
        monitors.stream_fetch_health,
        ["series_payloads", "forecast_pages"],
    ),
}
# Sort keys for jobs that require ordered input. The other jobs receive shuffled rows.
DELIVERY_ORDER = {
    "stream_ingest": ["fetched_at", "response_id"],
    "stream_ingest_forecasts": ["fetched_at", "response_id"],
    "stream_feed_silences": ["received_at"],
}


def write_landing_batches(source_dir, landing_dir, table, sort_cols, batch_ids):
    """Split a table into three batches and write the selected ones to the landing directory."""
    source_table = pq.read_table(f"{source_dir}/{table}.parquet")
    if sort_cols:
        source_table = source_table.sort_by(
            [(column, "ascending") for column in sort_cols]
        )
    batch_size = source_table.num_rows // 3 + 1
    (landing_dir / f"{table}.parquet").mkdir(parents=True, exist_ok=True)
    for batch_id in batch_ids:
        batch_path = landing_dir / f"{table}.parquet" / f"part-{batch_id}.parquet"
        pq.write_table(
            source_table.slice(batch_id * batch_size, batch_size), batch_path
        )
        os.utime(batch_path, (0, batch_path.stat().st_mtime + batch_id))


def run_with_a_stop(spark, name, source_dir, folder):
    """Run two micro-batches, simulate a crash before the second commits, and restart with a third."""
    job, tables = STREAMS[name]
    store = Store(spark, str(folder / "store"))
    landing_dir = folder / "landing"
    forecasts_df = load(spark, source_dir, "forecasts")
    if job.__module__ == ingest.__name__:
        store.start_from(load(spark, source_dir, "observations"), forecasts_df)
    job_args = (
        (forecasts_df, store, RUN_DATE) if job is marts.stream_marts else (store,)
    )
    for batch_ids in ([0, 1], [2]):
        for commit_file in folder.glob("store/checkpoints/*/commits/*1*"):
            commit_file.unlink()
        for table in tables:
            write_landing_batches(
                source_dir, landing_dir, table, DELIVERY_ORDER.get(name), batch_ids
            )
        result = job(
            *[load_stream(spark, landing_dir, table, 1) for table in tables], *job_args
        )
    assert len(list(folder.glob("store/checkpoints/*/commits/[0-9]"))) == 3
    return result


@pytest.fixture(scope="module")
def finished(spark, odd_dir, tmp_path_factory):
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {
            name: pool.submit(
                run_with_a_stop, spark, name, odd_dir, tmp_path_factory.mktemp(name)
            )
            for name in STREAMS
        }


@pytest.mark.parametrize("name", list(STREAMS)[1:])
def test_stream_matches_batch_result_after_restart(finished, odd_dir, name):
    result = finished[name].result()
    actual_df = result if name.startswith("stream_ingest") else result.read()
    assert_same_rows(actual_df, run_reference_query(name, odd_dir))


def test_invalid_responses_are_quarantined_once_with_reasons(spark, store, tmp_path):
    # Synthetic responses: one unusable, one empty, one with an invalid value, and one valid.
    responses = [
        {"body": "<html>"},
        {"body": "[]"},
        {
            "body": '[{"data": "1/1/2001", "valor": "1"}, {"data": "1/2/2001", "valor": "x"}]'
        },
        {"body": '[{"data": "1/1/2001", "valor": "2"}]'},
    ]
    for _ in range(2):
        payloads_df = make_input_df(spark, "series_payloads", responses)
        payloads_df.write.parquet(str(tmp_path / "series_payloads.parquet"), "append")
        inserted_df = ingest.stream_series(
            load_stream(spark, tmp_path, "series_payloads"), store
        )
    assert rows(inserted_df, "value") == [(2,)]
    assert rows(
        ingest.quarantine_table(store, "series").read(), "response_id", "reason"
    ) == [
        (1, "unusable"),
        (3, "bad_value"),
    ]


def test_late_records_do_not_create_duplicate_or_false_feed_gaps(
    spark, store, tmp_path
):
    for batch_hours in ([0, 36, 109], [1, 108], [145]):
        batch_df = make_input_df(
            spark,
            "series_records",
            [{"received_at": timestamp_at_hour(h)} for h in batch_hours],
        )
        batch_df.write.parquet(str(tmp_path / "series_records.parquet"), "append")
        gaps_table = monitors.stream_silences(
            load_stream(spark, tmp_path, "series_records"), store
        )
    assert rows(gaps_table.read()) == [
        (1, "inflation", timestamp_at_hour(36), timestamp_at_hour(109), 73, "error")
    ]


def test_missing_column_fails_stream_before_batch_commit(spark, store, tmp_path):
    landing_path = str(tmp_path / "series_records.parquet")
    records = [{"value": 1}, {"value": None}]
    make_input_df(spark, "series_records", records).write.parquet(landing_path)
    stream_df = load_stream(spark, tmp_path, "series_records")
    series.stream_monthly_figures(stream_df, store)
    renamed_df = make_input_df(spark, "series_records", records).withColumnRenamed(
        "value", "amount"
    )
    renamed_df.write.parquet(landing_path, "append")
    with pytest.raises(Exception, match="missing column value"):
        series.stream_monthly_figures(stream_df, store)
    assert len(list(tmp_path.glob("store/checkpoints/*/commits/[0-9]"))) == 1

    renamed_df.write.parquet(str(tmp_path / "other" / "series_records.parquet"))
    with pytest.raises(SchemaError, match="value"):
        load_stream(spark, tmp_path / "other", "series_records")


def test_landed_responses_and_revisions_propagate_to_live_panel_via_raw_table(
    spark, store, tmp_path
):
    def refresh_panel_cpi(run_date):
        panel_table = marts.stream_raw_to_marts(store, lambda: run_date)["macro_panel"]
        return collect_ordered_column(panel_table.read(), "period", "cpi")

    seed_rows = [{"series_group": group, "value": 1} for group in SERIES_GROUPS]
    store.start_from(make_input_df(spark, "observations", seed_rows))
    assert refresh_panel_cpi(RUN_DATE) == [1]
    payloads_df = make_input_df(
        spark, "series_payloads", [{"body": make_series_body(("1/8/2025", "2"))}]
    )
    payloads_df.write.parquet(str(tmp_path / "series_payloads.parquet"))
    ingest.stream_series(load_stream(spark, tmp_path, "series_payloads"), store)
    merge_records(
        make_input_df(spark, "series_records", [{"value": 5}]), store, "revision"
    )
    assert refresh_panel_cpi(RUN_DATE) == [2, 2]
    merge_records(
        make_input_df(spark, "series_records", [{"value": 6}]), store, "revision"
    )
    assert refresh_panel_cpi(date(2035, 7, 15)) == [2]
