"""Fetch from the series feed and the paginated survey feed, and resolve each request's outcome.

A transport maps a DataFrame of requests to one row per attempt. `replay_transport` replays
recorded responses, while `macroloom.sources.http` calls a live service. This module selects the
final response for each request, using the same rules for every transport.
"""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    bool_or,
    coalesce,
    col,
    count_if,
    date_format,
    format_string,
    lit,
    map_from_arrays,
    row_number,
    struct,
    when,
    xxhash64,
)

from macroloom.domain import ECONOMY_KEYS, get_history_start
from macroloom.operators.incremental import high_water_marks, split_date_ranges
from macroloom.operators.joins import lookup_join
from macroloom.sinks.table import Table
from macroloom.sources import payloads
from macroloom.storage import materialize

Transport = Callable[[DataFrame], DataFrame]

# Attempts per call, delay before the first retry (doubled for each retry), and entries per page.
MAX_ATTEMPTS = 3
INITIAL_BACKOFF_SECONDS = 2
PAGE_SIZE = 1000

# Columns that identify one paginated fetch from the survey feed.
FETCH_KEY = ("economy_id", "run_date")


def replay_transport(responses: DataFrame, key: Sequence[str]) -> Transport:
    """Return a transport that replays the recorded responses matching each request on `key`."""
    return lambda requests: lookup_join(
        responses, requests.select(*key), key, "left_semi"
    )


def series_requests(ranges: DataFrame, per_series: bool = False) -> DataFrame:
    """Build a request per `incremental_ranges` window, from the group or series high-water mark."""
    start_col = "series_start_date" if per_series else "start_date"
    key = ("series_id", "window_start", "window_end", "run_date")
    windows = split_date_ranges(ranges, start_col).withColumn(
        "run_date", col("end_date")
    )
    return windows.select(
        xxhash64(*key).alias("request_id"),
        "economy_id",
        "series_group",
        "indicator",
        *key,
    )


def forecast_requests(
    economies: DataFrame, existing: DataFrame, run_date: date
) -> DataFrame:
    """Build one request per economy, starting from its latest stored survey date."""
    latest_dates = high_water_marks(existing, ECONOMY_KEYS, "survey_date")
    return (
        economies.select(*ECONOMY_KEYS)
        .distinct()
        .join(latest_dates, list(ECONOMY_KEYS), "left")
        .select(
            *ECONOMY_KEYS,
            lit(run_date).alias("run_date"),
            coalesce("mark", lit(get_history_start(run_date))).alias("start_date"),
        )
    )


def fetch_series(
    requests: DataFrame, transport: Transport, landing: Table
) -> DataFrame:
    """Send the requests, write each final response to `landing`, and return the outcomes.

    An accepted response is written once. The last response of a failed request is also written,
    because ingestion has to reject the batch it belongs to.
    """
    # Query parameters for the series feed.
    params = _string_map(
        formato=lit("json"),
        dataInicial=date_format("window_start", "dd/MM/yyyy"),
        dataFinal=date_format("window_end", "dd/MM/yyyy"),
    )
    responses = transport(requests.withColumn("params", params))
    final = _select_final_responses(
        responses, ["request_id"], payloads.POINTS_PATH, col("is_json")
    )
    final = materialize(final, "requests")
    _write_to_landing(responses, final, landing)
    outcome = (
        when(~col("accepted"), "failed")
        .when(col("n_elements").isNull(), "malformed")
        .otherwise("ok")
    )
    wait_seconds = INITIAL_BACKOFF_SECONDS * (F.pow(2, col("attempts") - 1) - 1)
    return final.select(
        "request_id",
        when(col("accepted"), col("response_id")).alias("response_id"),
        outcome.alias("outcome"),
        "attempts",
        wait_seconds.cast("int").alias("wait_seconds"),
        col("n_elements").alias("n_points"),
    )


def fetch_forecasts(
    requests: DataFrame, transport: Transport, landing: Table
) -> DataFrame:
    """Fetch the pages for each request, write them to `landing`, and return the outcomes.

    Each page that was read is written once, as is any failed response that ended a fetch.
    """
    filter_template = (
        f"Indicador eq '{payloads.CANONICAL_INDICATOR}'"
        f" and Suavizada eq '{payloads.CANONICAL_SMOOTHING}'"
        f" and baseCalculo eq {payloads.CANONICAL_BASE} and Data ge '%s'"
    )
    # OData query options for the survey feed. The transport adds the offset of each page.
    options = {
        "$format": lit("json"),
        "$filter": format_string(filter_template, col("start_date").cast("string")),
        "$orderby": lit("Data"),
        "$top": lit(str(PAGE_SIZE)),
    }
    responses = transport(requests.withColumn("params", _string_map(**options)))
    pages = materialize(resolve_pages(responses), "pages")
    _write_to_landing(responses, pages.filter("reached"), landing)
    return fetch_outcomes(pages)


def resolve_pages(responses: DataFrame) -> DataFrame:
    """Return one row per page with its final response, `n_elements` and `was_read` flag.

    A page is `reached` if all preceding pages were accepted and full.
    """
    is_valid_offset = (col("page_skip") >= 0) & (col("page_skip") % PAGE_SIZE == 0)
    pages = _select_final_responses(
        responses,
        [*FETCH_KEY, "page_skip"],
        payloads.ENTRIES_PATH,
        is_valid_offset & col("n_elements").isNotNull(),
    )
    window = (
        Window.partitionBy(*FETCH_KEY)
        .orderBy("page_skip")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    n_full_pages = count_if(col("accepted") & (col("n_elements") >= PAGE_SIZE)).over(
        window
    )
    reached = n_full_pages * PAGE_SIZE == col("page_skip")
    return pages.withColumns(
        {"reached": reached, "was_read": col("accepted") & reached}
    )


def fetch_outcomes(pages: DataFrame) -> DataFrame:
    """Count the pages and entries read per fetch. It is `complete` if its last page is not full."""
    was_read = col("was_read")
    n_entries = col("n_elements")
    return pages.groupBy(*FETCH_KEY).agg(
        count_if(was_read).alias("n_pages"),
        F.sum(when(was_read, n_entries).otherwise(0)).alias("n_entries"),
        bool_or(was_read & (n_entries < PAGE_SIZE)).alias("complete"),
    )


def _select_final_responses(
    responses: DataFrame, key: Sequence[str], path: str, accepted: Column
) -> DataFrame:
    """Select each request's first accepted response, or else its last, within `MAX_ATTEMPTS`.

    Bodies are validated before the shuffle, so only a few values per response are shuffled.
    """
    parsed = payloads.with_elements(responses, path, ["unused"]).select(
        *key,
        "attempt",
        "response_id",
        "is_json",
        array_size("elements").alias("n_elements"),
    )
    attempt_window = Window.partitionBy(*key).orderBy("attempt", "response_id")
    # Spark also applies this limit within each task, before the shuffle.
    ranked = (
        parsed.dropDuplicates(["response_id"])
        .withColumn("attempts", row_number().over(attempt_window))
        .filter(col("attempts") <= MAX_ATTEMPTS)
    )
    response = struct(
        "attempts", "response_id", accepted.alias("accepted"), "n_elements"
    )
    final_response = coalesce(F.min(when(accepted, response)), F.max(response))
    return (
        ranked.groupBy(*key).agg(final_response.alias("reply")).select(*key, "reply.*")
    )


def _write_to_landing(
    responses: DataFrame, selected: DataFrame, landing: Table
) -> None:
    deduped = responses.dropDuplicates(["response_id"])
    landing.insert_new(
        deduped.join(selected.select("response_id"), "response_id", "left_semi")
    )


def _string_map(**entries: Column) -> Column:
    return map_from_arrays(lit(list(entries)), array(*entries.values()))
