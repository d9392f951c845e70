"""The paged dashboard listing: pages, records and seed rows.

A crawl stores one row per HTTP request (``listing_pages``): run, host, page
number, attempt, status and raw JSON body.  From those rows:

* :func:`follow_listing_pages` replays the paging rules per run and host --
  the last attempt decides a page; 429 is retried, any other non-200 status
  fails the workspace; paging stops after an empty page or a page without a
  continuation token;
* :func:`crawl_workspaces` keeps the records of every workspace whose paging
  succeeded and none of a workspace that failed on any page;
* :func:`flatten_listing` and :func:`stage_snapshot` turn records into
  inventory rows.

Bodies are parsed where they are read; only small per-page columns (no body)
go through the shuffle and the paging window, and the bodies are then picked
by a join on the page key, which spreads a large workspace over many tasks.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from asset_ledger.functions.hosts import host_first_label, normalize_host, workspace_id_long
from asset_ledger.functions.tiers import classify_tier_seed, flag_deprecated_seed
from asset_ledger.functions.timestamps import parse_iso_timestamp
from asset_ledger.schema import INVENTORY_COLUMNS, SOURCE_SEED, STATUS_ACTIVE, utc_date

PAGE_KEY = ["run_id", "request_host", "page_no"]
WORKSPACE_KEY = ["run_id", "request_host"]
BODY_SCHEMA = "struct<dashboards: array<string>, next_page_token: string>"
RATE_LIMITED = 429


def _body_fields(body: Column) -> tuple[Column, Column]:
    parsed = F.from_json(body, BODY_SCHEMA)
    records = F.coalesce(F.size(parsed.getField("dashboards")), F.lit(0))
    records = F.when(records < 0, F.lit(0)).otherwise(records)
    token = parsed.getField("next_page_token")
    return records, F.coalesce(token.isNotNull() & (token != ""), F.lit(False))


def follow_listing_pages(listing_pages: DataFrame) -> DataFrame:
    """One row per page reached, per run and host, with its outcome.

    Columns: run_id, request_host, page_no, attempts, status_code (of the
    last attempt), records, has_token, final (true on the page where paging
    ended or failed), failed (true on a failing page), workspace_name.
    """
    records, has_token = _body_fields(F.col("body"))
    ok = F.col("status_code") == 200
    per_attempt = listing_pages.select(
        *PAGE_KEY, "attempt", "status_code", "workspace_name",
        F.when(ok, records).otherwise(F.lit(0)).alias("records"),
        F.when(ok, has_token).otherwise(F.lit(False)).alias("has_token"),
    )
    pages = per_attempt.groupBy(*PAGE_KEY).agg(
        F.max("attempt").alias("attempts"),
        F.max_by(F.struct("status_code", "records", "has_token"), "attempt").alias("last"),
        F.max("workspace_name").alias("workspace_name"),
    ).select(*PAGE_KEY, "attempts", "last.*", "workspace_name")
    page_ok = F.col("status_code") == 200
    goes_on = page_ok & (F.col("records") > 0) & F.col("has_token")
    order = Window.partitionBy(*WORKSPACE_KEY).orderBy("page_no")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    walked = pages.withColumn("_stops_before", F.coalesce(
        F.sum(F.when(goes_on, 0).otherwise(1)).over(before), F.lit(0))
    ).withColumn("_seq", F.row_number().over(order))
    reached = walked.where((F.col("_stops_before") == 0) & (F.col("page_no") == F.col("_seq")))
    return reached.select(
        *PAGE_KEY, F.col("attempts").cast("int").alias("attempts"),
        F.col("status_code").cast("int").alias("status_code"),
        F.col("records").cast("int").alias("records"), "has_token",
        (~goes_on).alias("final"), (~page_ok).alias("failed"), "workspace_name",
    )


def crawl_outcomes(pages: DataFrame) -> DataFrame:
    """Per run and host: pages reached, records, failure and its status.

    A workspace fails when a reached page failed; it then reports zero
    records, matching what the crawl keeps.
    """
    failing = F.col("failed")
    agg = pages.groupBy(*WORKSPACE_KEY).agg(
        F.max("workspace_name").alias("workspace_name"),
        F.count(F.lit(1)).cast("int").alias("pages"),
        F.sum("records").cast("long").alias("_records"),
        F.max(failing).alias("failed"),
        F.max(F.when(failing, F.col("status_code"))).alias("error_status"),
    )
    failed = F.col("failed")
    return agg.select(
        *WORKSPACE_KEY, "workspace_name", "pages",
        F.when(failed, F.lit(0)).otherwise(F.col("_records")).cast("long").alias("records"),
        "failed",
        F.col("error_status").cast("int").alias("error_status"),
    )


def crawl_report(listing_pages: DataFrame) -> DataFrame:
    """Per crawled run and host: pages and records fetched, or the failure."""
    return crawl_outcomes(follow_listing_pages(listing_pages))


def crawl_workspaces(listing_pages: DataFrame, pages: DataFrame | None = None,
                     outcomes: DataFrame | None = None) -> DataFrame:
    """Records of every workspace whose paging succeeded, one row per record.

    Columns: run_id, request_host, workspace_name, page_no, position (1-based
    place in the page's array) and record (JSON object text).  A failed
    workspace contributes nothing, not even pages fetched before the failure.
    """
    pages = pages if pages is not None else follow_listing_pages(listing_pages)
    outcomes = outcomes if outcomes is not None else crawl_outcomes(pages)
    good = outcomes.where(~F.col("failed")).select(*WORKSPACE_KEY)
    wanted = pages.where(F.col("records") > 0).join(good, WORKSPACE_KEY, "left_semi") \
        .select(*PAGE_KEY, F.col("attempts").alias("attempt"))
    rows = listing_pages.where(F.col("status_code") == 200).join(
        wanted, PAGE_KEY + ["attempt"], "left_semi")
    parsed = rows.select(*WORKSPACE_KEY, "workspace_name", "page_no",
                         F.from_json("body", BODY_SCHEMA).getField("dashboards").alias("d"))
    return parsed.select(*WORKSPACE_KEY, "workspace_name", "page_no",
                         F.posexplode("d").alias("_pos", "record")).select(
        *WORKSPACE_KEY, "workspace_name", "page_no",
        (F.col("_pos") + 1).cast("int").alias("position"), "record")


def crawl_failures(outcomes: DataFrame) -> DataFrame:
    """Each failed workspace with the status that failed it."""
    return outcomes.where(F.col("failed")).select(
        *WORKSPACE_KEY, "workspace_name", "error_status")


def flatten_listing(records: DataFrame) -> DataFrame:
    """Inventory fields of each listed record, as the seed reads the JSON.

    creator: an object's ``user_name`` (null without one), a string as it
    is, null for JSON null or absent.  lifecycle_status: the value when the
    key is present, so JSON null stays null; ACTIVE only when absent.  Time
    texts are kept raw.  The record is parsed once into a variant.
    """
    v = F.try_parse_json("record")
    with_v = records.withColumn("_v", v)
    creator = F.variant_get(F.col("_v"), "$.creator", "variant")
    creator_kind = F.schema_of_variant(creator)
    status = F.variant_get(F.col("_v"), "$.lifecycle_status", "variant")

    def text(path: str) -> Column:
        return F.try_variant_get(F.col("_v"), path, "string")

    return with_v.select(
        *WORKSPACE_KEY, "page_no", "position",
        text("$.dashboard_id").alias("dashboard_id"),
        F.when(creator_kind.startswith("OBJECT"), text("$.creator.user_name"))
        .when(creator_kind == "STRING", text("$.creator"))
        .alias("creator_user_name"),
        text("$.parent_path").alias("parent_path"),
        F.when(status.isNull(), F.lit(STATUS_ACTIVE)).otherwise(text("$.lifecycle_status"))
        .alias("lifecycle_status"),
        text("$.create_time").alias("create_time_text"),
        text("$.update_time").alias("update_time_text"),
        "workspace_name",
    )


def parse_timestamps(flat: DataFrame) -> DataFrame:
    """The record's time texts parsed to UTC instants; malformed gives null."""
    return flat.select(
        *WORKSPACE_KEY, "page_no", "position",
        parse_iso_timestamp("create_time_text").alias("create_time"),
        parse_iso_timestamp("update_time_text").alias("update_time"),
    )


def listing_quarantine(flat: DataFrame) -> DataFrame:
    """One row per record and unusable field, with the offending text.

    Reasons: bad_create_time / bad_update_time (text present but unparseable,
    empty included), no_creator, null_status.
    """
    ct = F.col("create_time_text")
    ut = F.col("update_time_text")
    reasons = F.array(
        F.when(ct.isNotNull() & parse_iso_timestamp(ct).isNull(),
               F.struct(F.lit("bad_create_time").alias("reason"), ct.alias("value"))),
        F.when(ut.isNotNull() & parse_iso_timestamp(ut).isNull(),
               F.struct(F.lit("bad_update_time").alias("reason"), ut.alias("value"))),
        F.when(F.col("creator_user_name").isNull(),
               F.struct(F.lit("no_creator").alias("reason"),
                        F.lit(None).cast("string").alias("value"))),
        F.when(F.col("lifecycle_status").isNull(),
               F.struct(F.lit("null_status").alias("reason"),
                        F.lit(None).cast("string").alias("value"))),
    )
    return flat.select(*WORKSPACE_KEY, "page_no", "position", "dashboard_id",
                       F.explode(F.filter(reasons, lambda r: r.isNotNull())).alias("q")) \
        .select(*WORKSPACE_KEY, "page_no", "position", "dashboard_id", "q.reason", "q.value")


def workspace_ids_by_host(workspaces: DataFrame) -> DataFrame:
    """host -> workspace_id over all workspaces; the smallest id if a host repeats."""
    norm = workspaces.select(
        normalize_host("workspace_url").alias("request_host"),
        workspace_id_long("workspace_id").alias("workspace_id"),
    ).where(F.col("request_host").isNotNull())
    return norm.groupBy("request_host").agg(F.min("workspace_id").alias("workspace_id"))


def key_checked(df: DataFrame, key: str = "dashboard_id") -> DataFrame:
    """``df``, failing every job that reads it when a key is null or repeated.

    The check is a filter on a window count, so it runs whichever columns the
    job uses, even for a mere count.
    """
    n = F.count(F.lit(1)).over(Window.partitionBy(key))
    bad = F.col(key).isNull() | (n > 1)
    error = F.raise_error(F.concat(F.lit(f"null or repeated {key}: "), F.coalesce(F.col(key), F.lit("<null>"))))
    return df.withColumn("_bad", bad).where(
        F.when(F.col("_bad"), error.cast("boolean")).otherwise(True)).drop("_bad")


def stage_rows(flat: DataFrame, run_ts: datetime, workspace_id: Column,
               workspace_name: Column) -> DataFrame:
    """Inventory rows from flattened records with the given workspace columns."""
    tier = classify_tier_seed(workspace_name)
    parsed_create = parse_iso_timestamp("create_time_text")
    parsed_update = parse_iso_timestamp("update_time_text")
    return flat.select(
        "dashboard_id", "creator_user_name",
        parsed_create.alias("create_time"), parsed_update.alias("update_time"),
        "parent_path", "lifecycle_status",
        workspace_name.alias("workspace_name"),
        workspace_id.cast("long").alias("workspace_id"),
        tier.alias("workspace_environment"),
        flag_deprecated_seed(tier).alias("is_deprecated"),
        F.lit(utc_date(run_ts)).alias("first_seen_date"),
        F.lit(SOURCE_SEED).alias("source"),
        F.lit(run_ts).alias("seed_timestamp"),
    )


def staged_rows(flat: DataFrame, workspaces: DataFrame, run_ts: datetime) -> DataFrame:
    """Seed rows of flattened records: inventory schema, workspace attributes, origin, run time.

    The workspace name is the crawler's name on the listing rows; the id is
    that of the workspace whose normalised URL is the called host (null when
    none); tier and flag follow the seed rules on the name.  Keys are not
    checked here; the upsert that takes the rows does it.
    """
    ids = workspace_ids_by_host(workspaces)
    joined = flat.join(ids, "request_host", "left")
    return stage_rows(joined, run_ts, F.col("workspace_id"), F.col("workspace_name"))


def stage_snapshot(flat: DataFrame, workspaces: DataFrame, run_ts: datetime) -> DataFrame:
    """``staged_rows`` for use on their own: a null or repeated dashboard id fails the job."""
    return key_checked(staged_rows(flat, workspaces, run_ts)).select(INVENTORY_COLUMNS)


def resolve_workspace(hosts: DataFrame, workspaces: DataFrame) -> DataFrame:
    """Map each called host to a workspace of any status, with a fallback name.

    Candidates are workspaces whose URL is the host or the host followed by
    one ``/``, exactly.  The smallest numeric id wins.  Without a candidate the
    id is null and the name is the host's first label (``unknown`` for no
    host).  Tier and flag follow the seed rules on the name.
    """
    url = F.col("workspace_url")
    keys = F.array_distinct(F.array(
        url, F.when(url.endswith("/"), F.expr("substring(workspace_url, 1, length(workspace_url) - 1)"))))
    cand = workspaces.select(
        F.explode(F.filter(keys, lambda k: k.isNotNull())).alias("host"),
        workspace_id_long("workspace_id").alias("_id"), "workspace_name",
    )
    best = cand.groupBy("host").agg(
        F.min_by(F.struct(F.col("_id").alias("workspace_id"), "workspace_name"), "_id").alias("w"))
    resolved = hosts.select("host").distinct().join(best, "host", "left")
    name = F.when(F.col("w").isNotNull(), F.col("w.workspace_name")).otherwise(
        host_first_label("host"))
    tier = classify_tier_seed(name)
    return resolved.select(
        "host", F.col("w.workspace_id").alias("workspace_id"), name.alias("workspace_name"),
        tier.alias("workspace_environment"), flag_deprecated_seed(tier).alias("is_deprecated"))


def crawl_retry_waits(listing_pages: DataFrame) -> DataFrame:
    """Per crawl run and host: requests made, rate-limited answers, seconds waited, duration.

    A rate-limited answer is followed by a wait of its ``Retry-After`` header
    in seconds, or else 1, 2, 4, 8 s by attempt, when another attempt of the
    same page follows it.  ``elapsed_seconds`` spans the first to the last
    request.  Helps size crawl schedules and spot throttled workspaces.
    """
    page = Window.partitionBy(*PAGE_KEY)
    limited = F.col("status_code") == RATE_LIMITED
    retried = F.col("attempt") < F.max("attempt").over(page)
    wait = F.coalesce(F.col("retry_after").try_cast("double"),
                      F.pow(F.lit(2.0), F.col("attempt") - 1))
    rows = listing_pages.select(*PAGE_KEY, "attempt", "status_code", "retry_after", "fetched_at") \
        .withColumn("_wait", F.when(limited & retried, wait).otherwise(F.lit(0.0)))
    return rows.groupBy(*WORKSPACE_KEY).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(limited).alias("rate_limited"),
        F.sum("_wait").cast("double").alias("wait_seconds"),
        ((F.unix_micros(F.max("fetched_at")) - F.unix_micros(F.min("fetched_at"))) / 1e6)
        .cast("double").alias("elapsed_seconds"),
    )


JSON_TYPES = {"STRING": "string", "BOOLEAN": "boolean", "OBJECT": "object", "ARRAY": "array", "VOID": "null"}


def _entries(rows: DataFrame) -> DataFrame:
    """``name`` and ``value`` of every key of the objects in ``record``."""
    return rows.lateralJoin(rows.sparkSession.tvf.variant_explode(F.col("record").outer())).withColumnRenamed("key", "name") \
        .where(F.col("name").isNotNull())


def record_keys(records: DataFrame) -> DataFrame:
    """Every key of listing records with the JSON type of its value, one row for each record and key.

    A key inside an object is named by the keys on the way to it, joined by dots.  Arrays
    are not looked into.  The loop has a turn for each level of nesting.
    """
    def keys(level: DataFrame, prefix: Column) -> DataFrame:
        kind = F.regexp_extract(F.schema_of_variant("value"), "^[A-Z]+", 0)
        named = F.create_map(*[F.lit(x) for pair in JSON_TYPES.items() for x in pair])
        return level.select("run_id", prefix.alias("key"), F.coalesce(F.try_element_at(named, kind), F.lit("number")).alias("json_type"),
                            "value")

    top = records.select("run_id", F.try_parse_json("record").alias("record"))
    level = keys(_entries(top), F.col("name")).checkpoint()
    found = level
    while not (objects := level.where("json_type = 'object'")).isEmpty():
        inner = objects.select("run_id", F.col("key").alias("outer"), F.col("value").alias("record"))
        level = keys(_entries(inner), F.concat_ws(".", "outer", "name")).checkpoint()
        found = found.union(level)
    return found.drop("value")


def listing_drift(listing_pages: DataFrame, old_run: int, new_run: int) -> DataFrame:
    """Keys and value types of two crawls' records, with how many records of each have them.

    ``change`` is ``new``, ``gone`` or ``kept``: the seed reads a fixed set of keys and would
    not notice by itself.
    """
    records = crawl_workspaces(listing_pages.where(F.col("run_id").isin(old_run, new_run)))
    counts = record_keys(records).groupBy("key", "json_type").agg(
        F.count_if(F.col("run_id") == old_run).alias("old_records"), F.count_if(F.col("run_id") == new_run).alias("new_records"))
    return counts.withColumn("change", F.when(F.col("old_records") == 0, "new").when(F.col("new_records") == 0, "gone")
                             .otherwise("kept"))
