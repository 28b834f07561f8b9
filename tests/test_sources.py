"""Tests for table and CSV readers, payload decoding, and feed transports.

All responses, valid or malformed, are synthetic; none come from a real service.
"""

import json
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import expr, lit

from macroloom.operators.incremental import incremental_ranges, split_date_ranges
from macroloom.plans.ingestion import Run, ingest_forecasts, ingest_series
from macroloom.plans.layers import seed_dimension
from macroloom.schemas import INPUT_TABLES, SchemaError
from macroloom.sources import feeds, payloads
from macroloom.sources.catalog import read_description_files
from macroloom.sources.http import HttpFeed, http_get
from macroloom.sources.tables import read_table
from tests.support import (
    RUN_DATE,
    collect_ordered_column,
    make_input_df,
    timestamp_at_hour,
    rows,
    make_series_body,
    settings,
    make_survey_body,
    make_survey_entry,
)


def decode_bodies(spark, *bodies):
    return payloads.decode_series(
        make_input_df(spark, "series_payloads", [{"body": b} for b in bodies])
    )


def make_mock_feed(url, log_path, handler):
    """Build a feed backed by `handler(url, params, prior_calls)` that logs requests and waits."""

    def append_log(entry):
        with log_path.open("a") as log_file:
            log_file.write(json.dumps(entry) + "\n")

    def mock_get(request_url, params):
        call = {"url": request_url, **params}
        prior_calls = log_path.read_text().splitlines().count(json.dumps(call))
        append_log(call)
        return handler(request_url, params, prior_calls)

    log_path.touch()
    return HttpFeed(
        url,
        connections=1,
        get=mock_get,
        sleep=lambda seconds: append_log({"wait": seconds}),
    )


def read_logged_values(log_path, field):
    entries = map(json.loads, log_path.read_text().splitlines())
    return [entry[field] for entry in entries if field in entry]


@pytest.mark.parametrize(
    "change, message",
    [
        (lambda df: df.drop("value"), "missing columns: value"),
        (lambda df: df.withColumn("value", lit(1.0)), "value:double should be decimal"),
    ],
)
def test_missing_or_mistyped_column_raises_schema_error(spark, store, change, message):
    store.save("changed", change(make_input_df(spark, "observations", [{}])))
    with pytest.raises(SchemaError, match=message):
        read_table(spark, store.path("changed"), INPUT_TABLES["observations"])


def test_read_table_casts_narrow_ids_and_timestamp_ntz_to_schema(spark, store):
    compatible_cols = {
        "series_id": lit(7),
        "ingested_at": expr("timestamp_ntz'2025-07-01 02:00'"),
    }
    store.save(
        "other", make_input_df(spark, "observations", [{}]).withColumns(compatible_cols)
    )
    result_df = read_table(spark, store.path("other"), INPUT_TABLES["observations"])
    assert rows(result_df, "series_id", "ingested_at") == [(7, timestamp_at_hour(2))]


def test_seed_dimension_loads_description_files_and_reports_invalid_lines(
    spark, store, tmp_path
):
    partition_dir = tmp_path / "descriptions" / "economy_id=4"
    partition_dir.mkdir(parents=True)
    (partition_dir / "series.csv").write_bytes(
        b"series_id,indicator,full_name,unit,frequency,publisher\r\n"
        b'12,cpi,"Prices, ""all""",, monthly,Office\r\n\r\nn/a,cpi,a,b,c,d\n13,gpi\n'
    )
    dimension_df = seed_dimension(
        read_description_files(spark, str(partition_dir.parent)), store
    )
    assert rows(dimension_df.drop("line_id")) == [
        (4, 12, "cpi", 'Prices, "all"', None, " monthly", "Office")
    ]
    assert rows(
        spark.read.parquet(store.path("reports/bad_lines")), "problem", "line"
    ) == [
        ("bad_series_id", "n/a,cpi,a,b,c,d"),
        ("field_count", "13,gpi"),
    ]


def test_long_date_ranges_are_split_into_contiguous_windows(spark):
    ranges = [
        {"start_date": date(2000, 1, 1), "end_date": date(2024, 1, 1)},
        {"start_date": date(2024, 1, 1), "end_date": date(2024, 6, 1)},
        {"start_date": date(2024, 1, 2), "end_date": date(2024, 1, 1)},
        {"start_date": date(2024, 1, 2)},
    ]
    windows_df = split_date_ranges(make_input_df(spark, "fetch_ranges", ranges))
    assert rows(windows_df, "range_id", "window_no", "window_start", "window_end") == [
        (1, 1, date(2000, 1, 1), date(2009, 12, 29)),
        (1, 2, date(2009, 12, 30), date(2019, 12, 28)),
        (1, 3, date(2019, 12, 29), date(2024, 1, 1)),
        (2, 1, date(2024, 1, 1), date(2024, 6, 1)),
    ]


def test_decode_series_parses_day_first_dates_and_allows_empty_values(spark):
    body = make_series_body(
        ("01/02/2020", "4.31"),
        ("31/12/2021", ""),
        ("31/02/2020", "0.07"),
        ("1/3/2020", "4,31"),
    )
    assert rows(
        decode_bodies(spark, body), "point_no", "obs_date", "value", "fault"
    ) == [
        (1, date(2020, 2, 1), Decimal("4.31"), None),
        (2, date(2021, 12, 31), None, None),
        (3, None, Decimal("0.07"), "bad_date"),
        (4, date(2020, 3, 1), None, "bad_value"),
    ]


def test_extreme_numbers_round_correctly_or_decode_to_null(spark):
    expected = {
        "0e999999999": 0,
        "1e-999999999": 0,
        "1e999999999": None,
        "0.00004999999999999999999999999999999999999999999": 0,
        "-99999999.99994": Decimal("-99999999.9999"),
        "-99999999.99995": None,
        "12345E-5": Decimal("0.1235"),
        "1\n": None,
    }
    decoded_df = decode_bodies(
        spark, make_series_body(*[("1/1/2020", text) for text in expected])
    )
    assert (
        dict(zip(expected, collect_ordered_column(decoded_df, "point_no", "value")))
        == expected
    )


def test_unusable_responses_are_distinguished_from_empty_responses(spark):
    decoded_df = decode_bodies(
        spark, " [ ] ", "<html>", '{"error": 1}', "[] trailing", None
    )
    contents = collect_ordered_column(
        payloads.responses_without_data(decoded_df), "response_id", "content"
    )
    assert contents == ["empty"] + ["unusable"] * 4
    assert payloads.select_data_rows(decoded_df).isEmpty()


@pytest.mark.parametrize("variant_allows_repeats", ["false", "true"])
def test_json_validation_is_independent_of_session_config(
    spark, store, variant_allows_repeats
):
    point = (
        '{"data": "01/07/2025", "valor": "9", "valor": 1.5, "note": "a", "note": "b"}'
    )
    entry = json.dumps(make_survey_entry("2025-07-01"))[:-1] + ', "note": 1, "note": 2}'
    injected_suffixes = [
        ',"macroloom: end of body"] <html>',
        "]}",
        ", 1",
        " x",
        '], "pair": [[]',
    ]

    def make_bodies(valid_body):
        malformed = [
            valid_body[:-1],
            valid_body.replace('"note"', "'note'"),
            valid_body.replace(", 7]", ", NaN]"),
        ]
        return [
            valid_body,
            *malformed,
            *(valid_body + suffix for suffix in injected_suffixes),
        ]

    responses_df = make_input_df(
        spark, "series_payloads", [{"body": x} for x in make_bodies(f"[{point}, 7]")]
    )
    survey_bodies = enumerate(make_bodies(f'{{"value": [{entry}, 7]}}'))
    pages_df = make_input_df(
        spark,
        "forecast_pages",
        [{"economy_id": n, "body": x} for n, x in survey_bodies],
    )
    requests_df = pages_df.withColumn("start_date", lit(RUN_DATE))
    with settings(
        spark, {"spark.sql.variant.allowDuplicateKeys": variant_allows_repeats}
    ):
        points_df = payloads.select_data_rows(payloads.decode_series(responses_df))
        assert rows(points_df, "response_id", "point_no", "value", "fault") == [
            (1, 1, Decimal("1.5"), None),
            (1, 2, None, "bad_date"),
        ]
        entries_df = payloads.select_data_rows(payloads.decode_forecasts(pages_df))
        assert rows(entries_df, "response_id", "median") == [(1, Decimal("4.5"))]
        transport = feeds.replay_transport(responses_df, ["request_id"])
        outcomes_df = feeds.fetch_series(
            responses_df, transport, store.landing("series_payloads")
        )
        assert (
            collect_ordered_column(outcomes_df, "request_id", "outcome")
            == ["ok"] + ["failed"] * 8
        )
        transport, landing = feeds.replay_transport(
            pages_df, feeds.FETCH_KEY
        ), store.landing("forecast_pages")
        outcomes_df = feeds.fetch_forecasts(requests_df, transport, landing)
        assert (
            collect_ordered_column(outcomes_df, "economy_id", "n_entries")
            == [2] + [0] * 8
        )


def test_decode_forecasts_keeps_only_canonical_entry_per_date(spark):
    entries = [
        make_survey_entry("2025-07-01", Suavizada=smoothed, baseCalculo=base)
        for smoothed in "SN"
        for base in (0, 1)
    ]
    pages_df = make_input_df(
        spark, "forecast_pages", [{"body": make_survey_body(entries)}]
    )
    assert rows(payloads.decode_forecasts(pages_df), "entry_no", "median") == [
        (3, Decimal("4.5"))
    ]


def test_http_series_fetch_retries_lands_idempotently_and_feeds_ingestion(
    spark, store, tmp_path
):
    body = make_series_body(("01/08/2025", "0.3"))
    responses = {
        "feed/1": [(503, None), (200, "<html>"), (200, body)],
        "feed/2": [(None, None), (200, "[NaN]"), (500, body)],
        "feed/3": [(200, body)],
        "feed/4": [(200, "null")],
    }
    log_path = tmp_path / "calls"
    feed = make_mock_feed(
        "feed/{series_id}",
        log_path,
        lambda url, _, calls: responses[url][calls % len(responses[url])],
    )
    groups = ("inflation", "fx", "fx", "rates")
    catalog_df = make_input_df(
        spark, "series_catalog", [{"series_group": group} for group in groups]
    )
    existing_df = make_input_df(
        spark, "observations", [{"series_group": group} for group in groups]
    )
    requests_df = feeds.series_requests(
        incremental_ranges(catalog_df, existing_df, RUN_DATE)
    )
    landing = store.landing("series_payloads")

    outcomes_df = feeds.fetch_series(requests_df, feed.series, landing)
    assert rows(outcomes_df, "outcome", "attempts", "wait_seconds", "n_points") == [
        ("failed", 3, 6, None),
        ("malformed", 1, 0, None),
        ("ok", 1, 0, 1),
        ("ok", 3, 6, 1),
    ]
    assert read_logged_values(log_path, "wait") == [2, 4, 2, 4]
    assert read_logged_values(log_path, "dataInicial") == ["01/07/2025"] * 8
    assert read_logged_values(log_path, "dataFinal") == ["15/09/2025"] * 8

    feeds.fetch_series(requests_df, feed.series, landing)
    assert landing.read().count() == 4
    assert rows(
        ingest_series(landing.read(), store, Run(RUN_DATE)).inserted, "series_id"
    ) == [(1,)]


def test_http_survey_fetch_paginates_until_short_or_invalid_page(
    spark, store, tmp_path
):
    full_page = make_survey_body([make_survey_entry("2025-07-01")] * 1000)
    empty_page = make_survey_body([])

    def handle_request(url, params, prior_calls):
        if params["$skip"] == "1000" and (url == "surveys/2" or prior_calls == 0):
            return 200, '{"message": "slow down"}'
        return 200, empty_page if params["$skip"] == "2000" else full_page

    log_path = tmp_path / "calls"
    feed = make_mock_feed("surveys/{economy_id}", log_path, handle_request)
    existing_df = make_input_df(
        spark, "forecasts", [{"survey_date": date(2025, 6, 27)}]
    )
    economies_df = make_input_df(
        spark, "series_catalog", [{"economy_id": 1}, {"economy_id": 2}, {}]
    )
    landing = store.landing("forecast_pages")
    requests_df = feeds.forecast_requests(economies_df, existing_df, RUN_DATE)

    assert rows(feeds.fetch_forecasts(requests_df, feed.forecasts, landing)) == [
        (1, RUN_DATE, 3, 2000, True),
        (2, RUN_DATE, 1, 1000, False),
    ]
    assert sorted(read_logged_values(log_path, "$skip")) == ["0"] * 2 + ["1000"] * 5 + [
        "2000"
    ]
    assert {
        text.split(" ge ")[1] for text in read_logged_values(log_path, "$filter")
    } == {
        "'2025-06-27'",
        "'2015-01-01'",
    }
    inserted_df = ingest_forecasts(landing.read(), store, Run(RUN_DATE)).inserted
    assert rows(inserted_df, "economy_id") == [(1,)]


def test_http_get_returns_no_response_for_unreachable_url(tmp_path):
    assert http_get((tmp_path / "absent").as_uri(), {}) == (None, None)
