"""Test REST extraction against a fake service with a dummy token. No network ports are opened."""

import io
import json
import sys
from urllib.parse import parse_qsl, urlsplit

import pytest
import requests
from pyspark import cloudpickle

from tests.support import rows, values
from tillhouse.plans.jobs import PipelineRun
from tillhouse.plans.run_log import read_steps
from tillhouse.session import to_struct_type
from tillhouse.sources import paging, replies, rest
from tillhouse.sources.json_text import extract_record_fields

cloudpickle.register_pickle_by_value(sys.modules[__name__])

TOKEN = "made-up-token"
CALLS_SCHEMA = "call_id bigint, endpoint string"


class FakeRestService(requests.adapters.BaseAdapter):
    """Transport adapter that serves canned responses to a real ``requests.Session``."""

    def __init__(self):
        super().__init__()
        self.flaky_replies = iter([None, (200, "<html>"), (200, "[1]")])

    def send(self, request, timeout=None, **_):
        url = urlsplit(request.url)
        query = dict(parse_qsl(url.query))
        page = int(query.get("page", 0))
        data = [{"n": page}] if page <= 5 else []
        bodies = {
            "/v1/echo": {"query": query, "timeout": timeout},
            "/v1/counted": {"data": data, "meta": {"total_pages": 5}},
            "/v1/uncounted": data,
            "/v1/breaking": data if page != 3 else None,
        }
        reply = (
            (404, "{}")
            if bodies.get(url.path) is None
            else (200, json.dumps(bodies[url.path]))
        )
        if url.path == "/v1/flaky" and not (reply := next(self.flaky_replies)):
            raise requests.Timeout
        if request.headers.get("Authorization") != f"Bearer {TOKEN}":
            reply = 401, "{}"
        response = requests.Response()
        response.status_code, response.raw = reply[0], io.BytesIO(reply[1].encode())
        return response

    def close(self):
        pass


def open_session():
    session = requests.Session()
    session.mount("https://", FakeRestService())
    return session


SETTINGS = {
    "base_url": "https://shop.invalid/v1/",
    "backoff": 0,
    "open_session": open_session,
}
SERVICE = rest.RestService(token=TOKEN, **SETTINGS)


def test_request_includes_token_timeout_and_query_params(frame):
    calls_df = frame(
        f"{CALLS_SCHEMA}, page int, params map<string,string>",
        (1, "/echo", 2, [("q", "a b&c")]),
    )
    service = rest.RestService(token=TOKEN, page_size=50, **SETTINGS)
    (body,) = values(rest.fetch(calls_df, service), "body")
    assert json.loads(body) == {
        "query": {"q": "a b&c", "page": "2", "limit": "50"},
        "timeout": 30,
    }
    assert TOKEN not in repr(service)


def test_fetch_retries_twice_and_records_every_attempt(frame):
    responses_df = rest.fetch(frame(CALLS_SCHEMA, (1, "flaky"), (2, "absent")), SERVICE)
    assert rows(responses_df, "call_id", "attempt", "status_code") == [
        *[(1, 1, None), (1, 2, 200), (1, 3, 200)],
        *[(2, 1, 404), (2, 2, 404), (2, 3, 404)],
    ]
    outcomes_df = replies.summarize_retries(responses_df)
    assert rows(outcomes_df, "call_id", "succeeded", "wait_seconds") == [
        (1, True, 3),
        (2, False, 3),
    ]


def test_retries_use_exponential_backoff(frame):
    service = rest.RestService(**SETTINGS | {"backoff": 0.2})
    first, second, third = values(
        rest.fetch(frame(CALLS_SCHEMA, (1, "echo")), service), "fetched_at"
    )
    assert (second - first).total_seconds() >= 0.2
    assert (third - second).total_seconds() >= 0.4


def test_pagination_continues_until_last_page_or_failure(frame):
    calls_df = frame(CALLS_SCHEMA, (1, "counted"), (2, "uncounted"), (3, "breaking"))
    responses_df = rest.fetch_pages(calls_df, SERVICE)
    assert values(responses_df.filter("call_id = 1"), "page") == [1, 2, 3, 4, 5]
    status_df = paging.get_pagination_status(paging.parse_pages(responses_df))
    assert rows(status_df.drop("next_requested")) == [
        (1, 5, True),
        (2, 5, True),
        (3, 2, False),
    ]
    assert rows(paging.get_failed_paged_calls(status_df)) == [(3, 2, "broke off")]
    records_df = extract_record_fields(
        paging.extract_paged_records(paging.parse_pages(responses_df), status_df),
        to_struct_type("n int"),
    )
    assert values(records_df.filter("source_endpoint = 'breaking'"), "n") == [1, 2]


def make_api_job(endpoint, **overrides):
    service = SETTINGS | {"token_variable": "SHOP_TOKEN"}
    return {
        "type": "api",
        "endpoint": endpoint,
        "service": service,
        "table_name": "t",
        **overrides,
    }


@pytest.fixture
def run(warehouse, monkeypatch):
    monkeypatch.setenv("SHOP_TOKEN", TOKEN)
    return PipelineRun(warehouse, "live")


def test_api_job_flattens_nested_response(run):
    loaded_df = (
        run.job("job", make_api_job("echo", params={"size": 3}, flatten=True))
        .checked()
        .written
    )
    assert rows(loaded_df, "query_size", "timeout", "source_endpoint") == [
        ("3", 30, "echo")
    ]
    assert TOKEN not in str(read_steps(run.warehouse).collect())


def test_api_job_stops_at_max_pages(run):
    loaded_df = (
        run.job("job", make_api_job("uncounted", paged=True, max_pages=3))
        .checked()
        .written
    )
    assert values(loaded_df, "n") == [1, 2, 3]


def test_api_job_fails_without_loading_when_retries_are_exhausted(run):
    assert "no answer" in str(run.job("job", make_api_job("absent")).error)
    assert not run.warehouse.exists("t")
