"""The parallel crawl against a scripted fetch: retries, waits, paging, failures.

The responses are made up for the test; no server or port is used.
"""

from __future__ import annotations

import json

from asset_ledger.sources import listing
from asset_ledger.sources.live import crawl_live, crawl_workspace

PAGE = json.dumps({"dashboards": [{"dashboard_id": "a"}], "next_page_token": "t2"})
LAST = json.dumps({"dashboards": [{"dashboard_id": "b"}]})
EMPTY_WITH_TOKEN = json.dumps({"dashboards": [], "next_page_token": "t3"})
LIMITED = json.dumps({"error_code": "REQUEST_LIMIT_EXCEEDED"})

SCRIPT = {
    "https://ok.x.test": {None: [(429, None, LIMITED), (429, "7", LIMITED), (200, None, PAGE)],
                          "t2": [(200, None, LAST)]},
    "https://limited.x.test": {None: [(429, None, LIMITED)] * 5},
    "https://broken.x.test": {None: [(500, None, "{}")]},
    "https://empty.x.test": {None: [(200, None, EMPTY_WITH_TOKEN)]},
    "https://second.x.test": {None: [(200, None, PAGE)], "t2": [(403, None, "{}")]},
}


def scripted_fetch():
    calls = {}

    def fetch(host, token, page_size):
        n = calls.get((host, token), 0)
        calls[(host, token)] = n + 1
        answers = SCRIPT[host][token]
        return answers[min(n, len(answers) - 1)]

    return fetch


def test_one_workspace_retries_with_waits():
    waits = []
    rows = list(crawl_workspace("https://ok.x.test", "ok", 1, scripted_fetch(), 100, 5,
                                waits.append))
    assert [(r["page_no"], r["attempt"], r["status_code"]) for r in rows] == [
        (1, 1, 429), (1, 2, 429), (1, 3, 200), (2, 1, 200)]
    assert waits == [1.0, 7.0]
    assert rows[3]["page_token"] == "t2"
    waits.clear()
    limited = list(crawl_workspace("https://limited.x.test", "l", 1, scripted_fetch(), 100, 5,
                                   waits.append))
    assert len(limited) == 5 and waits == [1.0, 2.0, 4.0, 8.0]
    broken = list(crawl_workspace("https://broken.x.test", "b", 1, scripted_fetch(), 100, 5,
                                  waits.append))
    assert [r["attempt"] for r in broken] == [1]


def test_parallel_crawl_feeds_the_paging_rules(spark):
    targets = spark.createDataFrame([(h, h.split("//")[1].split(".")[0]) for h in SCRIPT],
                                    "request_host string, workspace_name string")
    pages = crawl_live(targets, scripted_fetch(), run_id=9, sleep=lambda s: None, tasks=3)
    report = {r["request_host"]: r for r in listing.crawl_report(pages).collect()}
    assert report["https://ok.x.test"]["records"] == 2 and not report["https://ok.x.test"]["failed"]
    assert report["https://limited.x.test"]["error_status"] == 429
    assert report["https://broken.x.test"]["error_status"] == 500
    assert report["https://empty.x.test"]["pages"] == 1 and report["https://empty.x.test"]["records"] == 0
    assert report["https://second.x.test"]["failed"] and report["https://second.x.test"]["records"] == 0
    records = listing.crawl_workspaces(pages).collect()
    assert sorted(r["request_host"] for r in records) == ["https://ok.x.test"] * 2
