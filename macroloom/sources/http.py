"""HTTP transports that call the live feeds from the executors."""

import itertools
import json
import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from http.client import HTTPException
from typing import Any
from urllib.error import HTTPError
from urllib.parse import quote, urlencode
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from macroloom.schemas import INPUT_TABLES
from macroloom.sources.feeds import INITIAL_BACKOFF_SECONDS, MAX_ATTEMPTS, PAGE_SIZE
from macroloom.storage import materialize

TIMEOUT_SECONDS = 30

Row = dict[str, Any]


def http_get(url: str, params: Mapping[str, str]) -> tuple[int | None, str | None]:
    """Send a GET request and return its status and body. Both are `None` if no response arrives."""
    try:
        with urlopen(
            f"{url}?{urlencode(params, quote_via=quote)}", None, TIMEOUT_SECONDS
        ) as resp:
            return resp.status, resp.read().decode(errors="replace")
    except HTTPError as error:
        return error.code, None
    except (OSError, HTTPException):
        return None, None


@dataclass(frozen=True)
class HttpFeed:
    """HTTP client for a live feed. Use its `series` or `forecasts` method as a fetch transport.

    `url` may have request columns as placeholders, as in `https://feed.example/series/{series_id}`.
    `connections` sets the number of tasks, which limits the load on the service.
    """

    url: str
    connections: int = 8
    get: Callable[[str, Mapping[str, str]], tuple[int | None, str | None]] = http_get
    sleep: Callable[[float], None] = time.sleep

    def series(self, requests: DataFrame) -> DataFrame:
        """Request each series window, retrying if the response is not valid JSON."""
        return self._send(
            requests, self._series_attempts, INPUT_TABLES["series_payloads"]
        )

    def forecasts(self, requests: DataFrame) -> DataFrame:
        """Paginate until a page is not full or cannot be read."""
        return self._send(requests, self._page_attempts, INPUT_TABLES["forecast_pages"])

    def _send(
        self,
        requests: DataFrame,
        fetch: Callable[[Row], Iterator[Row]],
        schema: StructType,
    ) -> DataFrame:
        arrow_schema = to_arrow_schema(schema)

        def send_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for request in batch.to_pylist():
                    for response in fetch(request):
                        yield pa.RecordBatch.from_pylist(
                            [request | response], arrow_schema
                        )

        responses = requests.repartition(self.connections).mapInArrow(
            send_requests, schema
        )
        # Exclude the fetch time from the ID so that identical responses are deduplicated on landing.
        hash_cols = [
            name for name in schema.names if name not in ("response_id", "fetched_at")
        ]
        # Materialize now, or every action on the lazy DataFrame would call the service again.
        return materialize(
            responses.withColumn("response_id", xxhash64(*hash_cols)), "replies"
        )

    def _series_attempts(self, request: Row) -> Iterator[Row]:
        for response in self._attempts(request, {}):
            yield response
            if "document" in response:
                return

    def _page_attempts(self, request: Row) -> Iterator[Row]:
        for offset in itertools.count(0, PAGE_SIZE):
            entries = []
            for response in self._attempts(request, {"$skip": str(offset)}):
                yield response | {"page_skip": offset}
                match response:
                    case {"document": {"value": list(entries)}}:
                        break
            if len(entries) < PAGE_SIZE:
                return

    def _attempts(self, request: Row, extra_params: Mapping[str, str]) -> Iterator[Row]:
        """Lazily yield one response per attempt, up to `MAX_ATTEMPTS`, with exponential backoff."""
        for attempt in range(1, MAX_ATTEMPTS + 1):
            if attempt > 1:
                self.sleep(INITIAL_BACKOFF_SECONDS * 2 ** (attempt - 2))
            params = {**dict(request["params"]), **extra_params}
            status, body = self.get(self.url.format(**request), params)
            yield {
                "attempt": attempt,
                "http_status": status,
                "fetched_at": time.time_ns() // 1000,
                "body": body,
                **_parse_body(status, body),
            }


def _parse_body(status: int | None, body: str | None) -> Row:
    """Return a 2xx response's parsed JSON under the key `document`, or else an empty dict."""
    if status is None or not 200 <= status <= 299:
        return {}
    try:
        # Python accepts NaN and Infinity by default, but they are invalid JSON; `int` rejects them.
        return {"document": json.loads(body or "", parse_constant=int)}
    except ValueError:
        return {}
