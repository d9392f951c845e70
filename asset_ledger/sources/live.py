"""Crawling the paged dashboard listing of many workspaces in parallel.

The crawl runs on the executors: the target workspaces are spread over
tasks and each task pages through its workspaces with the caller's
``fetch`` function.  Every HTTP request becomes one row in the shape of the
recorded listing (``listing_pages``): run, host, page, attempt, token sent,
status, ``Retry-After`` header, body and fetch time.  The follow, crawl and
report functions of :mod:`asset_ledger.sources.listing` then apply the
paging and failure rules to those rows, so a live crawl and a recorded one
are processed by the same code.

Rules per workspace: pages of ``page_size`` records; status 429 is retried up
to ``max_attempts`` attempts in all, waiting ``Retry-After`` seconds or else
1, 2, 4, 8, 16; any other non-200 status ends the workspace (the rows record
it as failed); paging stops after an empty page or a page without a
continuation token.  A fetch that raises is recorded as status 0 with the
error text as body.

Pages should be written once (for example with :func:`crawl_to_table`)
before records are derived, because a re-run task repeats its requests.
"""

from __future__ import annotations

import json
import sys
import time
import uuid
from collections.abc import Callable, Iterator
from datetime import datetime, timezone
from itertools import islice
from typing import NamedTuple

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# One response: status code, Retry-After header (or None) and body text.
Response = tuple[int, "str | None", str]
Fetch = Callable[[str, "str | None", int], Response]

PAGE_COLUMNS = [
    "request_id", "run_id", "request_host", "workspace_name", "page_no", "attempt",
    "page_token", "status_code", "retry_after", "body", "fetched_at",
]
PAGE_SCHEMA = (
    "request_id string, run_id bigint, request_host string, workspace_name string, "
    "page_no int, attempt int, page_token string, status_code int, retry_after string, "
    "body string, fetched_at timestamp"
)
RATE_LIMITED = 429
# Responses a task holds before it passes them on.
PAGES_HELD = 20


def _wait_seconds(retry_after: str | None, attempt: int) -> float:
    if retry_after:
        try:
            return float(int(retry_after))
        except ValueError:
            pass
    return float(2 ** (attempt - 1))


def _page_state(body: str | None) -> tuple[int, str | None]:
    try:
        data = json.loads(body or "")
    except ValueError:
        return 0, None
    if not isinstance(data, dict):
        return 0, None
    records = data.get("dashboards") or []
    token = data.get("next_page_token")
    return (len(records) if isinstance(records, list) else 0), (token or None)


class Request(NamedTuple):
    """The next request of a workspace's crawl."""

    page: int = 1
    attempt: int = 1
    token: str | None = None
    # The wait that the previous attempt's answer asked for.
    retry_after: str | None = None


def next_request(answer: dict, max_attempts: int) -> Request | None:
    """What to ask for after an answer (a page row), or None where paging ends or fails."""
    if answer["status_code"] == RATE_LIMITED and answer["attempt"] < max_attempts:
        return Request(answer["page_no"], answer["attempt"] + 1, answer["page_token"], answer["retry_after"])
    if answer["status_code"] != 200:
        return None
    records, token = _page_state(answer["body"])
    return Request(answer["page_no"] + 1, 1, token) if records and token else None


def crawl_workspace(host: str, name: str | None, run_id: int, fetch: Fetch, page_size: int,
                    max_attempts: int, sleep: Callable[[float], None],
                    request: Request | None = Request()) -> Iterator[dict]:
    """Every request of one workspace's crawl from ``request`` on, as page rows."""
    while request:
        if request.attempt > 1:
            sleep(_wait_seconds(request.retry_after, request.attempt - 1))
        try:
            status, retry_after, body = fetch(host, request.token, page_size)
        except Exception as exc:  # recorded as a failed request
            status, retry_after, body = 0, None, json.dumps({"error": str(exc)})
        answer = {
            "request_id": str(uuid.uuid4()), "run_id": run_id, "request_host": host,
            "workspace_name": name, "page_no": request.page, "attempt": request.attempt,
            "page_token": request.token, "status_code": int(status), "retry_after": retry_after,
            "body": body, "fetched_at": datetime.now(timezone.utc),
        }
        yield answer
        request = next_request(answer, max_attempts)


def crawl_live(targets: DataFrame, fetch: Fetch, run_id: int, page_size: int = 100,
               max_attempts: int = 5, sleep: Callable[[float], None] = time.sleep,
               tasks: int | None = None) -> DataFrame:
    """Crawl every target workspace on the executors; one row per request.

    ``targets`` has ``request_host`` and ``workspace_name``.  Workspaces are
    hash-spread over ``tasks`` tasks (default: the shuffle partition count);
    pages of one workspace are fetched in order inside one task, as paging
    requires.  ``fetch`` must be importable on the executors (a closure or a
    module function); credentials stay inside it, never in columns.
    """
    # The task code travels with the job, so executors need not have this
    # package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    n = tasks or int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = targets.select("request_host", "workspace_name").repartition(n, "request_host")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for host, name in zip(batch["request_host"], batch["workspace_name"]):
                if host is None:
                    continue
                pages = crawl_workspace(host, name, run_id, fetch, page_size, max_attempts, sleep)
                while rows := list(islice(pages, PAGES_HELD)):
                    yield pd.DataFrame(rows, columns=PAGE_COLUMNS)

    return spread.mapInPandas(run, PAGE_SCHEMA)


def crawl_to_table(targets: DataFrame, fetch: Fetch, run_id: int, location: str,
                   **options) -> DataFrame:
    """Run :func:`crawl_live` once, write its rows to ``location`` and read them back."""
    crawl_live(targets, fetch, run_id, **options).write.mode("errorifexists").parquet(location)
    return targets.sparkSession.read.parquet(location)


def http_fetch(path: str, headers: Callable[[str], dict], timeout: float = 60.0) -> Fetch:
    """A ``fetch`` that GETs ``<host><path>?page_size=..&page_token=..`` over HTTPS.

    ``headers(host)`` returns the request headers (for example an
    authorization header); it runs on the executor for each request.
    """
    import urllib.error
    import urllib.parse
    import urllib.request

    def fetch(host: str, token: str | None, page_size: int) -> Response:
        query = {"page_size": page_size}
        if token:
            query["page_token"] = token
        url = f"{host.rstrip('/')}{path}?{urllib.parse.urlencode(query)}"
        req = urllib.request.Request(url, headers=headers(host))
        try:
            with urllib.request.urlopen(req, timeout=timeout) as resp:
                return resp.status, resp.headers.get("Retry-After"), resp.read().decode()
        except urllib.error.HTTPError as err:
            return err.code, err.headers.get("Retry-After"), err.read().decode(errors="replace")

    return fetch


def crawl_targets_frame(workspaces: DataFrame) -> DataFrame:
    """Crawl targets from deduplicated running workspaces: host and name."""
    from asset_ledger.functions.hosts import normalize_host
    from asset_ledger.sources.workspaces import dedupe_workspaces

    return dedupe_workspaces(workspaces).select(
        normalize_host("workspace_url").alias("request_host"), "workspace_name"
    ).where(F.col("request_host").isNotNull())
