"""A crawl stopped at any request goes on without asking again, against a scripted fetch.

The answers are made up for the test; no server or port is used.
"""

from __future__ import annotations

import json
import os

from asset_ledger.sources import live, resumed

HOSTS = {f"https://w{n}.x.test": n for n in range(1, 7)}


def scripted_fetch(log: str, breaks_after: int = 10**9):
    """Workspace n has n pages; page 2 of the third is limited twice, the fourth fails on page 3."""
    def fetch(host, token, page_size):
        page, n = int(token or 1), HOSTS[host]
        with open(log, "a") as file:
            file.write(f"{host} {page}\n")
        asked = open(log).read().splitlines()
        if len(asked) > breaks_after:
            raise KeyboardInterrupt  # stands for a killed worker
        if (n, page) == (3, 2) and asked.count(f"{host} 2") < 3:
            return 429, "5", "{}"
        if (n, page) == (4, 3):
            return 403, None, "{}"
        body = {"dashboards": [{"dashboard_id": f"{n}-{page}"}]}
        return 200, None, json.dumps(body | ({"next_page_token": str(page + 1)} if page < n else {}))

    return fetch


def crawl(journal, log, host, breaks_after=10**9):
    """One workspace's requests, saved as a task does."""
    saved, last = resumed.Journal(journal, host), None
    for last in saved.answers():
        pass
    request = live.next_request(last, 5) if last else live.Request()
    for answer in live.crawl_workspace(host, "w", 1, scripted_fetch(log, breaks_after), 100, 5,
                                       lambda s: None, request):
        saved.save(answer)


def test_a_stop_at_any_request_repeats_none_that_was_answered(scratch):
    host = "https://w3.x.test"
    whole = ["1", "2", "2", "2", "3"]
    for stop in range(len(whole)):
        journal, log = f"{scratch}/journal-{stop}", f"{scratch}/log-{stop}"
        try:
            crawl(journal, log, host, breaks_after=stop)
        except KeyboardInterrupt:
            pass
        os.rename(log, f"{log}-first")
        # The scripted limits count requests, so the answered ones stand in the new log.
        with open(f"{log}-first") as first, open(log, "w") as file:
            file.writelines(first.readlines()[:stop])
        crawl(journal, log, host)
        assert [line.split()[1] for line in open(log)] == whole
        answers = list(resumed.Journal(journal, host).answers())
        assert [(a["page_no"], a["attempt"]) for a in answers] == [(1, 1), (2, 1), (2, 2), (2, 3), (3, 1)]


def test_resumed_crawl_equals_one_that_never_stopped(spark, scratch):
    targets = spark.createDataFrame([(h, f"w{n}") for h, n in HOSTS.items()] + [(None, "no host")],
                                    "request_host string, workspace_name string")
    log = f"{scratch}/log"
    whole = live.crawl_to_table(targets, scripted_fetch(log), 1, f"{scratch}/whole", sleep=lambda s: None)
    stored = whole.where("page_no = 1 or (page_no = 2 and attempt = 1)")
    later = f"{scratch}/later"
    with open(later, "w") as file:  # the attempt already stored
        file.write("https://w3.x.test 2\n")
    again = [resumed.resume_to_tables(targets, scripted_fetch(later), 1, f"{scratch}/crawl", stored,
                                      last_crawl=whole, sleep=lambda s: None) for _ in range(2)]
    want = {(n, p, p > 2 or (n, p) == (3, 2)) for n in (1, 2, 3, 5, 6) for p in range(1, n + 1)}
    for records in again:
        got = [(*map(int, json.loads(r["record"])["dashboard_id"].split("-")), r["resumed"]) for r in records.collect()]
        assert sorted(got) == sorted(want)
    asked = open(later).read().splitlines()[1:]
    assert len(asked) == whole.count() - stored.count()  # the second call asked for nothing
    failed = spark.read.parquet(f"{scratch}/crawl/failures/*").select("request_host", "error_status").distinct()
    assert [tuple(r) for r in failed.collect()] == [("https://w4.x.test", 403)]


def test_longest_workspaces_are_crawled_first(spark):
    targets = spark.createDataFrame([(h, "w") for h in HOSTS], "request_host string, workspace_name string")
    last = spark.sql("select concat('https://w', n, '.x.test') request_host, timestamp_seconds(n * m) fetched_at "
                     "from values (1), (2), (3), (4), (5) t(n), values (0), (10) u(m)")
    parts = resumed.longest_first(targets, last).selectExpr("spark_partition_id() p", "request_host").collect()
    assert [r["request_host"][9] for r in sorted(parts)] == list("654321")
