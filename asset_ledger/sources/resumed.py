"""Listing crawls that can be stopped at any point and go on where they were.

Every answer is saved in the crawl's journal, a shared folder, before the next
request is made: one small JSON file for each request, in a folder for each
workspace.  A task that starts on a workspace first reads what the journal holds of
it, so neither a new run nor a task repeated after a lost executor asks again for a
page that has been answered.  Pages stored elsewhere, such as those of a crawl made
without a journal, can be passed as a table.

Given an earlier crawl, workspaces are crawled longest first, each in a task of its own.  Spark
starts a partition whenever a core is free, so the crawl takes at most a third longer than the
best possible split of the workspaces over the cores, if they take as long as last time.
"""

from __future__ import annotations

import hashlib
import json
import sys
import time
from collections.abc import Callable, Iterator
from datetime import datetime
from itertools import islice

import pandas as pd
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from asset_ledger.functions.ranking import rank_within
from asset_ledger.sources import live
from asset_ledger.sources.inventory import write_version
from asset_ledger.sources.listing import (PAGE_KEY, crawl_failures, crawl_outcomes, crawl_workspaces,
                                          follow_listing_pages)


class Journal:
    """The saved answers of one workspace."""

    def __init__(self, location: str, host: str) -> None:
        self.files, root = fs.FileSystem.from_uri(location)
        self.folder = f"{root}/{hashlib.sha256(host.encode()).hexdigest()[:32]}"

    def answers(self) -> Iterator[dict]:
        """What was saved, in the order of the requests."""
        held = self.files.get_file_info(fs.FileSelector(self.folder, allow_not_found=True))
        for path in sorted(f.path for f in held if f.path.endswith(".json")):
            with self.files.open_input_stream(path) as file:
                answer = json.loads(file.read())
            yield answer | {"fetched_at": datetime.fromisoformat(answer["fetched_at"])}

    def save(self, answer: dict) -> None:
        """Write an answer whole or not at all."""
        path = f"{self.folder}/{answer['page_no']:09d}-{answer['attempt']:03d}.json"
        unfinished = f"{path}.{answer['request_id']}"
        self.files.create_dir(self.folder, recursive=True)
        with self.files.open_output_stream(unfinished) as file:
            file.write(json.dumps(answer | {"fetched_at": answer["fetched_at"].isoformat()}).encode())
        self.files.move(unfinished, path)


def longest_first(targets: DataFrame, last_crawl: DataFrame) -> DataFrame:
    """``targets`` with a partition for each workspace, in falling order of the last crawl's time.

    Workspaces that the last crawl (page rows) did not reach come first, since they may take long.
    """
    seconds = last_crawl.groupBy("request_host").agg(
        (F.max("fetched_at").cast("double") - F.min("fetched_at").cast("double")).alias("_seconds"))
    ranked = rank_within(targets.join(seconds, "request_host", "left"), [],
                         [F.col("_seconds").desc_nulls_first(), F.col("request_host")])
    n = max(ranked.count(), 1)
    return ranked.withColumn("_place", F.col("rank") - 1).repartitionById(n, "_place").select(*targets.columns)


def resume_crawl(targets: DataFrame, fetch: live.Fetch, run_id: int, journal: str,
                 stored: DataFrame | None = None, last_crawl: DataFrame | None = None,
                 page_size: int = 100, max_attempts: int = 5,
                 sleep: Callable[[float], None] = time.sleep) -> DataFrame:
    """The page rows still missing from a crawl of ``targets``, fetched or read from its journal.

    ``targets`` names each ``request_host`` once, with its ``workspace_name``; a null host is
    passed over.  ``stored`` holds page rows of the same run that the journal lacks; the
    result does not repeat them.  ``last_crawl`` holds page rows that tell how long each workspace takes.
    """
    for module in (live, sys.modules[__name__]):  # executors need not have this package
        cloudpickle.register_pickle_by_value(module)
    todo = targets.select("request_host", "workspace_name")
    if stored is None:
        todo = todo.withColumn("last", F.lit(None).cast("string"))
    else:
        answer = F.struct("page_no", "attempt", "page_token", "status_code", "retry_after", "body")
        todo = todo.join(stored.groupBy("request_host").agg(F.to_json(
            F.max_by(answer, F.struct("page_no", "attempt")), {"ignoreNullFields": "false"}).alias("last")),
            "request_host", "left")
    todo = todo.repartition("request_host") if last_crawl is None else longest_first(todo, last_crawl)

    def missing_pages(host: str, name: str | None, last: dict | None) -> Iterator[dict]:
        saved = Journal(journal, host)
        for answer in saved.answers():
            last = answer
            yield answer
        request = live.next_request(last, max_attempts) if last else live.Request()
        for answer in live.crawl_workspace(host, name, run_id, fetch, page_size, max_attempts, sleep, request):
            saved.save(answer)
            yield answer

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for host, name, last in zip(batch["request_host"], batch["workspace_name"], batch["last"]):
                if host is not None:
                    pages = missing_pages(host, name, json.loads(last) if last else None)
                    while rows := list(islice(pages, live.PAGES_HELD)):
                        yield pd.DataFrame(rows, columns=live.PAGE_COLUMNS)

    return todo.mapInPandas(run, live.PAGE_SCHEMA)


def resume_to_tables(targets: DataFrame, fetch: live.Fetch, run_id: int, location: str,
                     stored: DataFrame, **options) -> DataFrame:
    """Finish a crawl and return its records; ``resumed`` marks those of pages answered after the stop.

    Under ``location`` are the crawl's journal, the pages fetched since the stop, and the failed
    workspaces with their status.  Calling it again after another stop goes on from there.
    """
    spark = targets.sparkSession
    fetched = spark.read.parquet(write_version(
        resume_crawl(targets, fetch, run_id, f"{location}/journal", stored, **options),
        f"{location}/pages", columns=live.PAGE_COLUMNS))
    answers = stored.select(*live.PAGE_COLUMNS).unionByName(fetched)
    pages = follow_listing_pages(answers)
    outcomes = crawl_outcomes(pages)
    failures = crawl_failures(outcomes)
    write_version(failures, f"{location}/failures", columns=failures.columns)
    late = fetched.select(*PAGE_KEY).distinct().withColumn("resumed", F.lit(True))
    return crawl_workspaces(answers, pages, outcomes).join(late, PAGE_KEY, "left").withColumn(
        "resumed", F.coalesce("resumed", F.lit(False)))
