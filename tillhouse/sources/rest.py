"""Call a REST API from the executors and store the responses in a table.

The input is a DataFrame of calls with ``call_id``, ``endpoint`` and an optional ``params`` map.
Every attempt is stored. :mod:`tillhouse.sources.replies` and :mod:`tillhouse.sources.paging` parse
the responses.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tillhouse.operators.shaping import union_all
from tillhouse.session import to_struct_type, utc_now
from tillhouse.sources import paging
from tillhouse.sources.replies import FIRST_ERROR_STATUS, MAX_ATTEMPTS, UNPAGED
from tillhouse.storage.scratch import Stager, stage

_RESPONSE_SCHEMA = (
    "call_id bigint, endpoint string, page int, attempt int, status_code int, "
    "content_type string, body string, fetched_at timestamp_ntz"
)


def _create_http_session() -> Any:
    try:
        import requests
    except ImportError as error:
        raise ImportError(
            "fetching needs the requests package on the executors"
        ) from error
    return requests.Session()


@dataclass(frozen=True)
class RestService:
    """Connection settings for a REST service.

    Attributes:
        base_url: URL prefix for every endpoint.
        token: Bearer token. Never included in query plans, logs or stored responses.
        timeout: Timeout per attempt, in seconds.
        backoff: Delay before the first retry, in seconds. Doubles with each further retry.
        connections: Maximum number of concurrent requests across the cluster.
        page_param: Query parameter for the page number.
        size_param: Query parameter for ``page_size``, sent only if that is set.
        open_session: Factory for each task's HTTP client, compatible with ``requests.Session``.
    """

    base_url: str
    token: str | None = field(default=None, repr=False)
    timeout: float = 30
    backoff: float = 1
    connections: int = 8
    page_param: str = "page"
    size_param: str = "limit"
    page_size: int | None = None
    open_session: Callable[[], Any] = _create_http_session


def fetch(
    requests_df: DataFrame, service: RestService, stager: Stager = stage
) -> DataFrame:
    """Send each request, with up to three attempts, and return the staged responses.

    A request is a call with an optional ``page``. Timeouts, error statuses and non-JSON bodies are
    all retried. Responses are materialized before they are returned, so that downstream actions
    never call the service again.
    """
    defaults = {
        "page": F.lit(UNPAGED),
        "params": F.lit(None).cast("map<string,string>"),
    }
    missing_cols = {
        name: value
        for name, value in defaults.items()
        if name not in requests_df.columns
    }
    requests_df = requests_df.withColumns(missing_cols)
    arrow_schema = to_arrow_schema(to_struct_type(_RESPONSE_SCHEMA))

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with service.open_session() as session:
            for request in (
                request for batch in batches for request in batch.to_pylist()
            ):
                yield pa.RecordBatch.from_pylist(
                    list(_request_with_retries(session, service, request)), arrow_schema
                )

    responses_df = (
        requests_df.select("call_id", "endpoint", "page", "params")
        .repartition(service.connections, "call_id", "page")
        .mapInArrow(fetch_partition, _RESPONSE_SCHEMA)
    )
    response_id = F.xxhash64("call_id", "page", "attempt").alias("response_id")
    return stager(responses_df.select(response_id, "*"))


def fetch_pages(
    calls_df: DataFrame,
    service: RestService,
    max_pages: int | None = None,
    stager: Stager = stage,
) -> DataFrame:
    """Fetch the pages of all paginated calls concurrently and return the staged responses.

    Page 1 is fetched first. If a call reports ``total_pages``, its remaining pages are fetched in
    one parallel round. Otherwise each round doubles the number of pages fetched so far. Pages past
    the end are ignored by :func:`tillhouse.sources.paging.get_pagination_status`.
    """
    response_dfs = []
    requests_df = calls_df.withColumn("page", F.lit(1))
    while not response_dfs or not requests_df.isEmpty():
        response_dfs.append(fetch(requests_df, service, stager))
        pages_df = paging.parse_pages(union_all(response_dfs))
        pending_calls_df = paging.get_pagination_status(pages_df, max_pages).where(
            "NOT (complete OR next_requested)"
        )
        page_totals_df = pages_df.select(
            "call_id", F.col("page").alias("last_page"), "total_pages"
        )
        last_page = F.col("last_page")
        target_page = F.least(
            F.coalesce("total_pages", 2 * last_page), F.lit(max_pages or None)
        )
        next_calls_df = pending_calls_df.join(
            page_totals_df, ["call_id", "last_page"]
        ).join(calls_df, "call_id")
        next_pages = F.explode(
            F.sequence(last_page + 1, target_page).cast("array<int>")
        ).alias("page")
        requests_df = stager(next_calls_df.select(*calls_df.columns, next_pages))
    return union_all(response_dfs)


def _request_with_retries(
    session: Any, service: RestService, request: Mapping[str, Any]
) -> Iterator[dict]:
    url = f"{service.base_url.rstrip('/')}/{request['endpoint'].lstrip('/')}"
    headers = {"Authorization": f"Bearer {service.token}"} if service.token else {}
    params = dict(request["params"] or ())
    if request["page"] != UNPAGED:
        params[service.page_param] = request["page"]
        params |= {service.size_param: service.page_size} if service.page_size else {}

    for attempt in range(1, MAX_ATTEMPTS + 1):
        if attempt > 1:
            time.sleep(service.backoff * 2 ** (attempt - 2))
        try:
            response = session.get(
                url, params=params, headers=headers, timeout=service.timeout
            )
        except OSError:
            yield {**request, "attempt": attempt, "fetched_at": utc_now()}
            continue
        body = response.content.decode(errors="replace")
        yield {
            **request,
            "attempt": attempt,
            "fetched_at": utc_now(),
            "status_code": response.status_code,
            "content_type": response.headers.get("Content-Type"),
            "body": body,
        }
        if response.status_code < FIRST_ERROR_STATUS and _is_json(body):
            return


def _is_json(text: str) -> bool:
    try:
        # `json.loads` accepts NaN and Infinity by default; `parse_constant=int` rejects both.
        json.loads(text, parse_constant=int)
    except (ValueError, RecursionError):
        return False
    return True
