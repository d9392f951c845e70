"""Seeding the inventory from a listing crawl.

Bootstrap: create the table if absent, take one crawl run of every running
workspace (one per name, the largest id), keep the records of workspaces
whose paging succeeded, stage them as inventory rows and upsert them.
Single-workspace mode resolves one host to its workspace and seeds only it.

Staged rows are checkpointed once (to ``spark.checkpoint.dir``) before they
are checked, counted and merged, so the pages are parsed once and a re-run
task cannot see different pages.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from asset_ledger.operators.merge import SNAPSHOT_POLICY, merge_plan
from asset_ledger.plans.upsert import upsert_parts, write_key_report, write_upsert
from asset_ledger.session import checkpoint_root
from asset_ledger.sources.inventory import create_inventory, folder, read_inventory
from asset_ledger.sources.listing import (
    WORKSPACE_KEY, crawl_outcomes, crawl_workspaces, flatten_listing, follow_listing_pages,
    resolve_workspace, stage_rows, staged_rows,
)
from asset_ledger.sources.workspaces import dedupe_workspaces, normalize_workspaces
from asset_ledger.functions.hosts import normalize_host


@dataclass
class SeedResult:
    """What a seed run wrote and reported."""

    table: DataFrame
    report: DataFrame
    row_count: int
    written: bool


def run_pages(listing_pages: DataFrame, run_id: int) -> DataFrame:
    return listing_pages.where(F.col("run_id") == F.lit(run_id))


def crawl_targets(workspaces: DataFrame) -> DataFrame:
    """Hosts to crawl: one running workspace per name, largest id, normalised host."""
    deduped = dedupe_workspaces(workspaces)
    return deduped.select(normalize_host("workspace_url").alias("request_host"),
                          "workspace_id", "workspace_name")


def bootstrap_crawl(workspaces: DataFrame, listing_pages: DataFrame,
                    run_id: int) -> tuple[DataFrame, DataFrame]:
    """(records, report) of one recorded crawl run of the deduplicated workspaces.

    A target without any recorded response counts as failed.
    """
    targets = crawl_targets(workspaces)
    pages_rows = run_pages(listing_pages, run_id).join(
        targets.select("request_host"), "request_host", "left_semi")
    # Per-page outcomes are small (no bodies); materialised once, they serve the
    # records, the outcomes and the report without parsing the bodies again.
    pages = follow_listing_pages(pages_rows).checkpoint()
    outcomes = crawl_outcomes(pages)
    records = crawl_workspaces(pages_rows, pages, outcomes)
    silent = targets.join(outcomes.select("request_host"), "request_host", "left_anti").select(
        F.lit(run_id).cast("long").alias("run_id"), "request_host", "workspace_name",
        F.lit(0).alias("pages"), F.lit(0).cast("long").alias("records"),
        F.lit(True).alias("failed"), F.lit(None).cast("int").alias("error_status"))
    report = outcomes.unionByName(silent)
    return records, report


def upsert_snapshot(spark: SparkSession, location: str, staged: DataFrame, run_ts: datetime,
                    source_location: str | None = None, parts: int | None = None) -> tuple[DataFrame, bool]:
    """Apply staged seed rows to the inventory; skip the write when there are none.

    Returns the current table and whether a version was written.  A null or
    repeated staged key fails the write, and the previous version stays
    current.  The row changes and the ids that break the key of the written
    table are stored beside it.  With ``parts``, a table seeded in place is kept
    in so many parts, and only those with listed dashboards are read and written.
    """
    if parts and source_location not in (None, location):
        raise ValueError("only a table seeded in place can be kept in parts")
    current = read_inventory(spark, source_location or location)
    if staged.isEmpty():
        return current, False
    if parts:
        path, _ = upsert_parts(spark, location, staged, SNAPSHOT_POLICY, run_ts, parts=parts)
    else:
        path, _ = write_upsert(merge_plan(current, staged), SNAPSHOT_POLICY, location, run_ts)
    written = read_inventory(spark, location)
    write_key_report(spark, written, location, path)
    return written, True


def _seed(spark: SparkSession, location: str, staged: DataFrame, report: DataFrame, run_ts: datetime,
          source_location: str | None = None) -> SeedResult:
    """Record the crawl's outcome for each workspace, failures included, then upsert its rows."""
    report.write.mode("append").parquet(f"{folder(spark, location)}/_crawl_reports")
    table, written = upsert_snapshot(spark, location, staged.checkpoint(), run_ts, source_location)
    return SeedResult(table=table, report=report, row_count=table.count(), written=written)


def bootstrap(spark: SparkSession, location: str, workspaces: DataFrame,
              listing_pages: DataFrame, run_id: int, run_ts: datetime) -> SeedResult:
    """Create the inventory if absent and seed it from crawl run ``run_id``."""
    checkpoint_root(spark)
    create_inventory(spark, location)
    records, report = bootstrap_crawl(workspaces, listing_pages, run_id)
    return _seed(spark, location, staged_rows(flatten_listing(records), workspaces, run_ts), report, run_ts)


def crawl_and_seed(spark: SparkSession, location: str, workspaces: DataFrame, listing_pages: DataFrame,
                   run_id: int, run_ts: datetime, source_location: str | None = None) -> SeedResult:
    """Seed the inventory from a crawl, filing each record under the workspace that was crawled.

    ``listing_pages`` holds the answers of run ``run_id``: recorded ones, or those
    that :func:`asset_ledger.sources.live.crawl_to_table` has just fetched.  Unlike
    :func:`bootstrap`, a row's workspace name and id come from the crawled workspace
    itself, not from the listing.  ``source_location`` may name another table to
    start from.  The inventory is created when absent.
    """
    checkpoint_root(spark)
    create_inventory(spark, location)
    records, report = bootstrap_crawl(workspaces, listing_pages, run_id)
    own = crawl_targets(workspaces).select("request_host", F.col("workspace_id").alias("_id"),
                                           F.col("workspace_name").alias("_name"))
    staged = stage_rows(flatten_listing(records).join(own, "request_host"), run_ts,
                        F.col("_id"), F.col("_name"))
    return _seed(spark, location, staged, report, run_ts, source_location)


class CrawlFailed(RuntimeError):
    """The crawl of the single workspace failed or recorded nothing."""


def seed_single_workspace(spark: SparkSession, source_location: str, target_location: str,
                          workspaces: DataFrame, listing_pages: DataFrame, host: str,
                          run_id: int, run_ts: datetime) -> DataFrame:
    """Seed one workspace, resolved from ``host``, into the inventory.

    The host's pages of ``run_id`` are followed; a failed crawl or one with
    no response raises :class:`CrawlFailed` and writes nothing.  Records are
    staged with the resolved name, id, tier and flag, then upserted.
    """
    checkpoint_root(spark)
    hosts = spark.createDataFrame([(host,)], "host string")
    resolved = resolve_workspace(hosts, workspaces).first()
    rows = run_pages(listing_pages, run_id).where(F.col("request_host") == F.lit(host))
    pages = follow_listing_pages(rows)
    outcomes = crawl_outcomes(pages).collect()
    if not outcomes or any(o["failed"] for o in outcomes):
        status = outcomes[0]["error_status"] if outcomes else None
        raise CrawlFailed(f"crawl of {host} failed (status {status})")
    records = crawl_workspaces(rows, pages)
    staged = stage_rows(flatten_listing(records), run_ts,
                        F.lit(resolved["workspace_id"]).cast("long"),
                        F.lit(resolved["workspace_name"]).cast("string"))
    table, _ = upsert_snapshot(spark, target_location, staged.checkpoint(), run_ts, source_location)
    return table


def crawl_scope_ids(workspaces: DataFrame, listing_pages: DataFrame, run_id: int) -> DataFrame:
    """Workspace ids whose paging succeeded in crawl run ``run_id``."""
    outcomes = crawl_outcomes(follow_listing_pages(run_pages(listing_pages, run_id)))
    ids = normalize_workspaces(workspaces).where(F.col("host").isNotNull()) \
        .select(F.col("host").alias("request_host"), "workspace_id")
    return outcomes.where(~F.col("failed")).select(*WORKSPACE_KEY).join(
        ids, "request_host").select("workspace_id")
