"""Synthetic input tables with as many edge cases per row as their schemas allow.

The JSON and CSV samples below include intentionally malformed input.
"""

import json
import random
from datetime import date, datetime, timedelta, timezone

import pyarrow.parquet as pq

from tests.support import (
    make_arrow_table,
    timestamp_at_hour,
    month,
    make_survey_body,
    make_survey_entry,
)

ECONOMY_IDS = (-3, 0, 1, 2, 7, 2**40)
INVALID_GROUPS = ("", "FX", "forecasts", "a/b=c%20", "other")
GROUP_BY_INDICATOR = {
    "cpi": "inflation",
    "cpi_mid": "inflation",
    "gpi": "inflation",
    "CPI": "inflation",
    "cpi_prévia": "inflation",
    "daily_rate": "rates",
    "policy_rate": "rates",
    "fx_usd": "fx",
    "fx_eur": "fx",
    "delinquency": "credit",
    "spread": "credit",
}
SERIES = [
    {
        "economy_id": economy_id,
        "series_id": 2**33 + 100 * economy_index + indicator_index,
        "indicator": indicator,
        "series_group": group,
    }
    for economy_index, economy_id in enumerate(ECONOMY_IDS)
    for indicator_index, (indicator, group) in enumerate(GROUP_BY_INDICATOR.items())
    if (economy_id, group) != (7, "credit")
]
MALFORMED_JSON = (
    None,
    "",
    " ",
    "<html>",
    '[{"data":"01/',
    "[] x",
    "[]]",
    "[{'data': 1}]",
    "[],[]",
)
UNEXPECTED_JSON = (
    '{"error": "closed"}',
    "null",
    '"[]"',
    "7",
    '{"value": null}',
    '{"value": "[]"}',
)
VALID_VALUES = (
    "1.5",
    2.25,
    " 0.00005 ",
    "-0.00005",
    "1e2",
    1e-7,
    "",
    None,
    ".5",
    "5.",
    "+3",
)
INVALID_VALUES = (
    "4,31",
    "n/a",
    "NaN",
    "Infinity",
    "99999999.99995",
    "1e400",
    " ",
    True,
    [1],
    "1d",
)
INVALID_DATES = (
    "31/02/2025",
    "2025-07-01",
    "1/7/25",
    None,
    " 01/07/2025",
    "01/07/0000",
    20250701,
)
EDGE_CASE_LINES = (
    "",
    " ",
    "series_id,indicator,full_name,unit,frequency,publisher",
    '"series_id",indicator',
    ",,,,,",
    '+5, cpi ,"Prices, ""all""","",MONTHLY,統計室',
    '"-5",cpi,back\\slash\\,unit,monthly,"two\nlines"',
    "9223372036854775807,cpi,a,b,c,d",
    "9223372036854775808,cpi,a,b,c,d",
    " 5,cpi,a,b,c,d",
    "5.0,cpi,a,b,c,d",
    "٥,cpi,a,b,c,d",
    "005,cpi,a,b,c,d,",
    "005,#cpi,null,NULL,c,d",
    "5,cpi,a,b,c",
)


def write_edge_case_tables(data_dir, seed=11):
    """Write all input tables to `data_dir` as Parquet files."""
    rng = random.Random(seed)
    generators = {
        "observations": _generate_observations,
        "forecasts": _generate_forecasts,
        "series_catalog": _generate_catalog,
        "indicator_lines": _lines,
        "fetch_ranges": _generate_date_ranges,
        "series_payloads": _generate_responses,
        "forecast_pages": _generate_pages,
        "series_records": _generate_records,
    }
    for name, generate_rows in generators.items():
        table = make_arrow_table(name, list(generate_rows(rng)))
        row_indices = list(range(table.num_rows))
        if name in ("series_payloads", "forecast_pages", "series_records"):
            row_indices += rng.choices(row_indices, k=len(row_indices) // 4)
        rng.shuffle(row_indices)
        pq.write_table(table.take(row_indices), f"{data_dir}/{name}.parquet")


def _maybe_edge_case(rng, probability, default, *edge_cases):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _random_load_time(rng, day):
    midnight = datetime(day.year, day.month, day.day, tzinfo=timezone.utc)
    delay = timedelta(
        days=rng.choice([0, 30, 31, 400]), microseconds=rng.choice([-1, 0, 1])
    )
    cutoffs = [
        datetime(2025, 6, 30, 22, tzinfo=timezone.utc) - timedelta(hours=h)
        for h in (36, 72)
    ]
    return _maybe_edge_case(
        rng, 0.05, min(midnight + delay, cutoffs[day.day % 2]), None
    )


def _generate_observations(rng):
    for series in SERIES:
        economy_id = series["economy_id"]
        indicator = series["indicator"]
        for offset in range(130 if economy_id == 7 else 0, 138):
            if (economy_id == 2 and offset % 29 == 0) or rng.random() < 0.01:
                continue
            days = [1] if series["series_group"] != "fx" else rng.sample(range(1, 9), 3)
            for day in days * _maybe_edge_case(rng, 0.1, 1, 2, 3):
                value = round(rng.gauss(0.6, 0.5), rng.choice([1, 2, 4]))
                if indicator == "policy_rate":
                    value = rng.choice([-0.25, 0, 5, 5, 5, 5.25, 8, 100, 100.5])
                if economy_id == 0:
                    value = 0.1
                if economy_id == 1:
                    value = _maybe_edge_case(
                        rng, 0.04, value, 0, -100, -250, 99999999.9999, 70
                    )
                yield {
                    **series,
                    "series_group": _maybe_edge_case(
                        rng, 0.01, series["series_group"], *INVALID_GROUPS
                    ),
                    "obs_date": month(offset, 2014, day),
                    "value": _maybe_edge_case(rng, 0.01, value, None),
                    "ingested_at": _random_load_time(rng, month(offset, 2014, day)),
                }
    for series_index in range(6):
        for year in (2015 + series_index, 2016 + series_index):
            for offset in range(7):
                point = {
                    "obs_date": month(offset, year),
                    "value": year + min(offset, year % 3 + 4),
                }
                yield {"series_id": 50 - series_index, "indicator": "chained", **point}
    yield {
        "economy_id": 8,
        "series_group": "forecasts",
        "value": None,
        "ingested_at": timestamp_at_hour(0),
    }
    yield {"economy_id": 9, "obs_date": date(1899, 12, 31), "value": -99999999.9999}
    yield {
        "economy_id": 9,
        "obs_date": date(1969, 12, 30),
        "indicator": "spread",
        "value": -1,
    }
    yield {
        "economy_id": 9,
        "obs_date": date(1969, 12, 31),
        "indicator": "spread",
        "value": -2,
    }
    yield {
        "economy_id": 9,
        "obs_date": date(2031, 2, 28),
        "indicator": "policy_rate",
        "value": 3,
    }


def _generate_forecasts(rng):
    indicator_horizons = [
        ("cpi", "12m"),
        ("cpi", "3m"),
        ("gpi", "24m"),
        ("CPI", "12m "),
        ("cpi_mid", "6m"),
    ]
    indicator_horizons += [
        ("policy_rate", year) for year in ("2020", "2025", "2020\n", "２０２０")
    ]
    for economy_id in (*ECONOMY_IDS[:4], 10):
        for indicator, horizon in indicator_horizons:
            for offset in range(10, 138, 1 if horizon == "12m" else 5):
                for day in rng.sample(range(1, 29), 2):
                    median = rng.choice(
                        [7.445, 7.5, 7.5, 8, 6.4, 0, -1.005, -100, None]
                    )
                    yield {
                        "economy_id": economy_id,
                        "indicator": indicator,
                        "horizon": horizon,
                        "survey_date": month(offset, 2014, day),
                        "median": 1.22 if economy_id == 0 else median,
                        "ingested_at": _random_load_time(rng, month(offset, 2014, day)),
                    }


def _generate_catalog(rng):
    frequencies = ("daily", "weekly", "monthly", "meeting", "Monthly")
    for series in [*SERIES[:-2], {"series_id": 5}, {"series_id": -5, "economy_id": 11}]:
        yield {**series, "frequency": rng.choice(frequencies)}


def _lines(rng):
    yield from ({"line": line} for line in EDGE_CASE_LINES)
    for series in rng.choices(SERIES, k=80):
        frequency = rng.choice(["daily", "MONTHLY", "monthly", "", "WEEKLY"])
        line = (
            f"{series['series_id']},{series['indicator']},Name,unit,{frequency},Office"
        )
        yield {
            "economy_id": _maybe_edge_case(rng, 0.1, series["economy_id"], 1),
            "line": line,
        }


def _generate_date_ranges(rng):
    for series in rng.choices(SERIES, k=150):
        start = month(rng.randrange(-300, 140), 2014)
        end = start + timedelta(
            rng.choice([-1, 0, 30, 31, 365, 3650, 3651, 7301, 7302])
        )
        yield {
            "series_id": _maybe_edge_case(rng, 0.05, series["series_id"], 5, 6),
            "start_date": _maybe_edge_case(rng, 0.05, start, None),
            "end_date": _maybe_edge_case(rng, 0.05, end, None),
        }


def _attempts(rng, body, failure_rate):
    """Yield responses to one request: up to three failures, then up to two successes with `body`."""
    failures = [
        {"http_status": rng.choice([None, 199, 300, 500]), "body": body},
        {"body": rng.choice(MALFORMED_JSON)},
        {"body": rng.choice(MALFORMED_JSON + UNEXPECTED_JSON)},
    ]
    responses = rng.sample(failures, _maybe_edge_case(rng, failure_rate, 0, 1, 2, 2, 3))
    responses += [{"http_status": rng.choice([200, 299]), "body": body}] * (
        _maybe_edge_case(rng, 0.1, 1, 0, 2, 2)
    )
    for response_no, response in enumerate(responses, 1):
        attempt = _maybe_edge_case(rng, 0.2, response_no, 1, 7)
        yield {
            **response,
            "attempt": attempt,
            "fetched_at": timestamp_at_hour(rng.randrange(6) / 2),
        }


def _generate_responses(rng):
    for request_id, series in enumerate(rng.choices(SERIES, k=260)):
        edge_case_rate = 0.0 if series["economy_id"] in (-3, 7) else 0.05
        points = []
        for _ in range(rng.randrange(6)):
            day = month(rng.randrange(4, 10), _maybe_edge_case(rng, 0.1, 2025, 2014), 1)
            date_str = rng.choice(
                [f"{day:%d/%m/%Y}", f"{day.day}/{day.month}/{day.year}"]
            )
            point = {
                "data": _maybe_edge_case(rng, edge_case_rate, date_str, *INVALID_DATES),
                "valor": _maybe_edge_case(
                    rng, edge_case_rate, rng.choice(VALID_VALUES), *INVALID_VALUES
                ),
            }
            points.append(
                _maybe_edge_case(
                    rng,
                    edge_case_rate,
                    point,
                    None,
                    3,
                    {"data": date_str, "VALOR": "x"},
                )
            )
        request = {
            **series,
            "request_id": request_id,
            "run_date": date(2025, 8, 20) + timedelta(rng.randrange(20)),
            "series_group": _maybe_edge_case(
                rng, 0.05, series["series_group"], *INVALID_GROUPS
            ),
            "series_id": _maybe_edge_case(
                rng, edge_case_rate, series["series_id"], None, 0, 5
            ),
            "indicator": _maybe_edge_case(
                rng, edge_case_rate, series["indicator"], None, "é" * 50, "x" * 51
            ),
        }
        responses = list(_attempts(rng, json.dumps(points), 0.4))
        for response in (
            responses if edge_case_rate else [*responses, {"body": json.dumps(points)}]
        ):
            yield {**request, **response}


def _generate_pages(rng):
    edge_case_overrides = (
        {"Indicador": "cpi"},
        {"Suavizada": "S", "Mediana": None},
        {"baseCalculo": 1},
        {"baseCalculo": None},
        {"Media": None},
        {"numeroRespondentes": 2**31},
        {"numeroRespondentes": "many"},
    )
    invalid_overrides = (
        {"Mediana": None},
        {"Media": "x"},
        {"Data": "2025-02-30"},
        {"Data": "2025-7-1"},
    )
    invalid_overrides += ({"Mediana": 1e8}, {"Data": None, "Mediana": True})
    for economy_id in (*ECONOMY_IDS[1:], 12):
        for day in range(1, 7):
            page_sizes = _maybe_edge_case(
                rng, 0.3, [5], [1000, 0], [1001, 3], [1000], [4, 6], [0]
            )
            for page_no, page_size in enumerate(page_sizes):
                entries = [
                    make_survey_entry(
                        date(2025, 6, 1) + timedelta(rng.randrange(90)),
                        rng.choice([4.00005, -4.00005, 3, 0]),
                        **_maybe_edge_case(rng, 0.3, {}, *edge_case_overrides),
                    )
                    | _maybe_edge_case(rng, 0.2 / page_size, {}, *invalid_overrides)
                    for _ in range(page_size)
                ]
                page = {
                    "economy_id": economy_id,
                    "run_date": date(2025, 8, day),
                    "page_skip": _maybe_edge_case(
                        rng, 0.1, 1000 * page_no, 500, -1000, 3000
                    ),
                }
                for response in _attempts(rng, make_survey_body(entries), 0.3):
                    yield {**page, **response}


def _generate_records(rng):
    for series in rng.choices(SERIES[::4], k=1500):
        base_timestamp = timestamp_at_hour(rng.choice([0, 36, 72, 144, 400]))
        day = month(rng.randrange(4, 8), 2025, rng.choice([1, 1, 2]))
        yield {
            **series,
            "series_group": _maybe_edge_case(
                rng, 0.1, series["series_group"], *INVALID_GROUPS
            ),
            "series_id": _maybe_edge_case(
                rng, 0.05, series["series_id"], None, 0, -1, 5
            ),
            "indicator": _maybe_edge_case(
                rng, 0.05, "cpi", None, "", "😀" * 50, "x" * 51
            ),
            "obs_date": _maybe_edge_case(rng, 0.03, day, None, date(1960, 1, 1)),
            "value": rng.choice([None, None, 0, 1, 1, 1.0001, -8, 8.0004]),
            "received_at": base_timestamp
            + timedelta(minutes=_maybe_edge_case(rng, 0.4, 0, 1, 2, 59, 61)),
        }
