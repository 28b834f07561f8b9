"""Test rejection, watermarks, idempotency and restarts in ingestion, daily runs and record loads.

All responses, valid or malformed, are synthetic.
"""

import shutil
from datetime import date
from decimal import Decimal

import pytest

from macroloom.cli import main
from macroloom.domain import SERIES_GROUPS
from macroloom.plans import daily
from macroloom.plans.ingestion import Run, ingest_forecasts, ingest_series
from macroloom.plans.records import insert_records, merge_records
from macroloom.sources.feeds import fetch_series, replay_transport
from tests.support import (
    RUN_DATE,
    make_input_df,
    timestamp_at_hour,
    month,
    rows,
    make_series_body,
    corrupt_files_preserving_mtime,
    stop,
    make_survey_body,
    make_survey_entry,
)

RUN = Run(RUN_DATE)
AUGUST = make_series_body(("01/08/2025", "0.3"))


def responses(spark, *records):
    return make_input_df(spark, "series_payloads", records)


def test_invalid_point_rejects_batch_and_all_violations_are_reported(spark, store):
    responses_df = responses(
        spark,
        {
            "body": make_series_body(
                ("31/02/2020", "1"), ("01/08/2025", "4,31"), ("01/07/2025", "1")
            )
        },
        {"body": "<html>"},
        {"body": AUGUST, "series_id": 0},
        {"body": AUGUST, "series_id": 2},
        {"body": AUGUST, "series_id": 3, "series_group": "fx"},
        {"body": "[]", "series_id": None, "series_group": "fx"},
    )
    result = ingest_series(responses_df, store, RUN)
    assert rows(result.violations, "request_id", "point_no", "rule") == [
        (1, 1, "bad_date"),
        (1, 1, "obs_date_null"),
        (1, 2, "bad_value"),
        (2, None, "no_usable_response"),
        (3, 1, "series_id_not_positive"),
    ]
    assert rows(store.series.read(), "series_id", "ingested_at") == [(3, RUN.load_time)]


@pytest.mark.parametrize("per_series, months", [(False, [6]), (True, [4, 6])])
def test_lagging_series_is_backfilled_only_with_per_series_watermark(
    spark, store, per_series, months
):
    existing = [
        {"obs_date": date(2025, 3, 1)},
        {"series_id": 2, "obs_date": date(2025, 6, 1)},
    ]
    store.start_from(make_input_df(spark, "observations", existing))
    body = make_series_body(*[(f"1/{month}/2025", "1") for month in (2, 3, 4, 6, 10)])
    result = ingest_series(
        responses(spark, {"body": body}), store, RUN, per_series=per_series
    )
    assert [
        obs_date.month for (obs_date,) in rows(result.inserted, "obs_date")
    ] == months


def test_ingestion_filters_by_group_and_rejects_unknown_group(spark, store):
    responses_df = responses(
        spark, {"body": AUGUST}, {"body": AUGUST, "series_group": "fx"}
    )
    with pytest.raises(ValueError, match="unknown series group"):
        ingest_series(responses_df, store, RUN, "currencies")
    ingest_series(responses_df, store, RUN, "fx")
    assert rows(store.series.read(), "series_group") == [("fx",)]


def test_restart_completes_load_when_only_latest_partition_was_written(spark, store):
    responses_df = responses(
        spark, {"body": make_series_body(("01/12/2024", "1"), ("01/01/2025", "2"))}
    )
    first_result = ingest_series(responses_df, store, RUN)
    expected_rows = rows(store.series.read())
    expected_summary = rows(first_result.summary)
    shutil.rmtree(f"{store.series.path}/group=inflation/year=2024")

    assert rows(ingest_series(responses_df, store, RUN).summary) == expected_summary
    assert rows(store.series.read()) == expected_rows

    later_result = ingest_series(responses_df, store, Run(RUN_DATE, "evening"))
    assert rows(later_result.summary, "sent", "inserted") == [(1, 0)]
    assert rows(store.series.read()) == expected_rows


def test_null_median_or_missing_page_rejects_fetch(spark, store):
    valid_entry = make_survey_entry("2025-07-01")
    pages = [
        {
            "economy_id": 1,
            "body": make_survey_body(
                [valid_entry, make_survey_entry("2025-07-02", None)]
            ),
        },
        {"economy_id": 2, "body": make_survey_body([valid_entry] * 1000)},
        {
            "economy_id": 3,
            "body": make_survey_body([valid_entry, make_survey_entry("2025-07-01", 9)]),
        },
        {
            "economy_id": 3,
            "page_skip": 1000,
            "body": make_survey_body([make_survey_entry("past the end")]),
        },
    ]
    for _ in range(2):
        result = ingest_forecasts(
            make_input_df(spark, "forecast_pages", pages), store, RUN
        )
    assert rows(result.violations, "economy_id", "rule") == [
        (1, "bad_median"),
        (1, "median_null"),
        (2, "incomplete_fetch"),
    ]
    assert rows(store.forecasts.read(), "economy_id", "median") == [(3, Decimal("4.5"))]


def test_rerun_after_interrupted_mart_refresh_is_idempotent(spark, store, monkeypatch):
    groups_by_economy = {1: SERIES_GROUPS, 2: SERIES_GROUPS[:3], 3: SERIES_GROUPS}
    responses_df = responses(
        spark,
        *[
            {
                "economy_id": economy,
                "series_id": economy,
                "series_group": group,
                "body": AUGUST,
            }
            for economy, groups in groups_by_economy.items()
            for group in groups
        ],
    )
    pages_df = make_input_df(
        spark, "forecast_pages", [{"economy_id": 3, "http_status": 500}]
    )
    history_only = [
        {"economy_id": 4, "series_id": 4, "series_group": group}
        for group in SERIES_GROUPS
    ]
    store.start_from(make_input_df(spark, "observations", history_only))

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(daily, "refresh_marts", stop)
        daily.feeds_to_marts(responses_df, pages_df, store, RUN)
    panel_df = daily.feeds_to_marts(responses_df, pages_df, store, RUN)

    assert rows(panel_df, "economy_id", "period", "cpi") == [(1, date(2025, 8, 1), 0.3)]
    assert rows(store.publications.read()) == [(RUN.id, 1)]
    assert store.series.read().count() == 4 + 11
    report_df = spark.read.parquet(store.path(f"reports/loads/run={RUN.id}")).filter(
        "source = 'fx'"
    )
    assert rows(report_df, "economy_id", "inserted", "blocked_by") == [
        (1, 1, []),
        (2, 1, ["empty_source"]),
        (3, 1, ["rejected_batch"]),
        (4, 0, ["nothing_sent"]),
    ]


def make_series_payloads_df(spark, *batches):
    """Return a payload per series group and (economy, run date, point), and no forecast pages."""
    records = [
        {
            "economy_id": economy,
            "series_id": economy,
            "series_group": group,
            "run_date": run_date,
        }
        | {"body": make_series_body(point)}
        for economy, run_date, point in batches
        for group in SERIES_GROUPS
    ]
    return responses(spark, *records), make_input_df(spark, "forecast_pages", [])


def test_replay_recovers_from_interruption_in_later_run(spark, store, monkeypatch):
    feed_dfs = make_series_payloads_df(
        spark,
        (1, date(2025, 7, 5), ("1/7/2025", "1")),
        (1, date(2025, 8, 5), ("1/8/2025", "2")),
        (2, date(2025, 8, 9), ("1/8/2025", "3")),
        (2, date(2025, 9, 9), ("1/7/2025", "4")),
    )
    side_effects = iter([daily.refresh_marts, stop])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(daily, "refresh_marts", lambda *args: next(side_effects)(*args))
        daily.replay_daily_runs(*feed_dfs, store, RUN)
    # The last point predates the watermark set by the first run, so it triggers no publication.
    published_df = daily.replay_daily_runs(*feed_dfs, store, RUN)
    assert rows(published_df) == [(1, date(2025, 8, 5)), (2, date(2025, 8, 9))]
    assert rows(store.panel.read(), "economy_id", "cpi") == [(1, 1), (1, 2), (2, 3)]


def test_watermarks_reflect_other_writers_without_rescanning_history(spark, store):
    store.start_from(
        make_input_df(spark, "observations", [{"obs_date": date(2020, 1, 1)}])
    )
    ingest_series(
        responses(spark, {"body": make_series_body(("1/5/2025", "1"))}), store, RUN
    )
    corrupt_files_preserving_mtime(f"{store.series.path}/group=inflation/year=2020")
    merge_records(
        make_input_df(spark, "series_records", [{"obs_date": date(2025, 7, 1)}]),
        store,
        "other",
    )
    body = make_series_body(("1/6/2025", "1"), ("1/8/2025", "1"))
    result = ingest_series(
        responses(spark, {"body": body}), store, Run(RUN_DATE, "later")
    )
    assert rows(result.inserted, "obs_date") == [(date(2025, 8, 1),)]


def test_same_day_retry_with_new_label_clears_rejection(spark, store):
    for label, value, exit_code in (("first", "4,31", 1), ("retry", "4.31", 0)):
        responses_df = responses(spark, {"body": make_series_body(("1/8/2025", value))})
        landing = store.landing("series_payloads", label)
        fetch_series(
            responses_df, replay_transport(responses_df, ["request_id"]), landing
        )
        options = ["--store", store.root, "--run-date", str(RUN_DATE), "--label", label]
        assert main(["ingest-series", *options], spark) == exit_code
    assert rows(store.series.read(), "value") == [(Decimal("4.31"),)]


@pytest.fixture
def revisions(spark, store):
    """Return two records for a stored null, two for a new key and one invalid, all duplicated."""
    store.start_from(
        make_input_df(
            spark, "observations", [{"value": None}, {"series_id": 9, "value": 9}]
        )
    )
    records = [
        {"value": 1, "received_at": timestamp_at_hour(1)},
        {"value": 2, "received_at": timestamp_at_hour(0)},
        {"series_id": 2, "value": 3},
        {"series_id": 2, "value": None},
        {"series_id": 3, "indicator": None},
    ]
    return make_input_df(spark, "series_records", records).union(
        make_input_df(spark, "series_records", records)
    )


def test_first_write_wins_even_with_a_null(store, revisions):
    for run_id, inserted_count in (("first", 1), ("first", 1), ("second", 0)):
        assert rows(insert_records(revisions, store, run_id)) == [
            (4, inserted_count, 1)
        ]
    assert rows(store.series.read(), "series_id", "value") == [
        (1, None),
        (2, 3),
        (9, 9),
    ]


def test_last_write_wins_even_with_a_null(store, revisions):
    for _ in range(2):
        merge_records(revisions, store, "merge")
    assert rows(store.series.read(), "series_id", "value") == [
        (1, 1),
        (2, None),
        (9, 9),
    ]
