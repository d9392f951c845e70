"""Daily evaluation of new dashboards per environment tier, and the tier alerts.

"New" means inserted into the inventory on the day (by ``seed_timestamp``),
not created that day.  Each tier has one alert rule (``alert_rules``): name,
report ordinal, tier, prefix, notice text, notification policy, subscribers,
message templates, link and threshold text.  The inventory is scanned once
and grouped by tier; the per-tier results are joined to the four rules.
The rules table is a fixed, four-row configuration table, so windows over it
(and over the alert history, one or two rows per alert and day) are bounded.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from asset_ledger.functions.ranking import rank_within
from asset_ledger.schema import REPORTED_TIERS, STATUS_ACTIVE

TRIGGERED, OK, ERROR = "TRIGGERED", "OK", "ERROR"
ALERT_COLUMN = "dashboard_id"
ALERT_CONDITION = "IS_NOT_NULL"
MAX_TABLE_ROWS = 100
ALERT_ROW_COLUMNS = ["dashboard_id", "creator", "workspace_name", "created_at"]


def day_bounds(day: date) -> tuple[datetime, datetime]:
    """[start, end) of a UTC calendar day as instants."""
    start = datetime.combine(day, time(0), tzinfo=timezone.utc)
    return start, start + timedelta(days=1)


def new_today(inventory: DataFrame, day: date, tiers: list[str] | None = None) -> DataFrame:
    """Active rows of the reported tiers inserted on ``day`` (UTC), unchanged.

    The day becomes a timestamp range, which the parquet scan can use.
    """
    start, end = day_bounds(day)
    return inventory.where(
        (F.col("lifecycle_status") == STATUS_ACTIVE)
        & F.col("workspace_environment").isin(tiers or REPORTED_TIERS)
        & (F.col("seed_timestamp") >= F.lit(start))
        & (F.col("seed_timestamp") < F.lit(end))
    )


def count_new_by_tier(inventory: DataFrame, rules: DataFrame, day: date) -> DataFrame:
    """New rows per rule tier, zeros included: tier, ordinal, new_dashboards."""
    counts = new_today(inventory, day).groupBy(
        F.col("workspace_environment").alias("tier")).agg(F.count(F.lit(1)).alias("n"))
    return rules.select("tier", "ordinal").join(counts, "tier", "left").select(
        "tier", "ordinal", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("new_dashboards"))


def _summary_parts(ordinal: Column, tier: Column, count: Column) -> Column:
    """Aggregate: (ordinal, 'tier=count') of the non-zero tiers."""
    return F.collect_list(F.when(count > 0, F.struct(
        ordinal.alias("o"), F.concat(tier, F.lit("="), count.cast("string")).alias("p"))))


def _summary_text(parts: Column) -> Column:
    """OK, or 'TRIGGERED: ' and the parts joined by ', ' in ordinal order."""
    joined = F.array_join(F.transform(F.array_sort(parts), lambda x: x["p"]), ", ")
    return F.when(F.size(parts) == 0, F.lit(OK)).otherwise(F.concat(F.lit("TRIGGERED: "), joined))


def run_summary(counts: DataFrame) -> DataFrame:
    """The run's one-line outcome from per-tier counts, one row: summary."""
    parts = _summary_parts(F.col("ordinal"), F.col("tier"), F.col("new_dashboards"))
    return counts.agg(parts.alias("_parts")).select(_summary_text(F.col("_parts")).alias("summary"))


def _notice(prefix: Column, count: Column, tier: Column, text: Column) -> Column:
    return F.when(count > 0, F.concat(prefix, F.lit(" "), count.cast("string"),
                                      F.lit(" new dashboard(s) in "), tier, F.lit(". "), text)
                  ).otherwise(F.concat(F.lit("No new dashboards in "), tier))


def tier_notices(counts: DataFrame, rules: DataFrame) -> DataFrame:
    """One notice per tier, whatever happened the day before."""
    return counts.join(rules.select("tier", "prefix", "notice"), "tier").select(
        "tier", "new_dashboards", (F.col("new_dashboards") > 0).alias("triggered"),
        _notice(F.col("prefix"), F.col("new_dashboards"), F.col("tier"),
                F.col("notice")).alias("notice"))


def evaluate_new_dashboards(inventory: DataFrame, rules: DataFrame, day: date) -> DataFrame:
    """Per-tier report: count, notice, and the run's summary on every row."""
    counts = count_new_by_tier(inventory, rules, day)
    # One window over the four rule rows carries the summary to every row.
    everything = Window.partitionBy()
    per_tier = counts.join(rules.select("tier", "prefix", "notice"), "tier")
    parts = _summary_parts(F.col("ordinal"), F.col("tier"), F.col("new_dashboards"))
    return per_tier.select(
        "tier", "ordinal", "new_dashboards",
        _notice(F.col("prefix"), F.col("new_dashboards"), F.col("tier"),
                F.col("notice")).alias("notice"),
        parts.over(everything).alias("_parts"),
    ).select("tier", "ordinal", "new_dashboards", "notice",
             _summary_text(F.col("_parts")).alias("summary"))


def _alert_candidates(inventory: DataFrame, rules: DataFrame, day: date) -> DataFrame:
    tiers = rules.select(F.col("tier").alias("workspace_environment"))
    rows = new_today(inventory, day).where(F.col("create_time").isNotNull())
    return rows.join(tiers, "workspace_environment", "left_semi").select(
        F.col("workspace_environment").alias("tier"),
        "dashboard_id",
        F.col("creator_user_name").alias("creator"),
        "workspace_name",
        "create_time",
        F.date_format("create_time", "yyyy-MM-dd HH:mm").alias("created_at"),
    )


def _alert_order() -> list[Column]:
    return [F.col("create_time").desc(), F.col("dashboard_id").asc(),
            F.col("creator").asc_nulls_first(), F.col("workspace_name").asc_nulls_first()]


def alert_rows(inventory: DataFrame, rules: DataFrame, day: date) -> DataFrame:
    """Each tier's new active rows with a create time, newest first, ranked.

    Ranks come from a balanced global sort, so a day on which one tier gets
    a very large number of rows (a backfill) does not sort them in one task.
    """
    cand = _alert_candidates(inventory, rules, day)
    ranked = rank_within(cand, ["tier"], _alert_order())
    return ranked.select("tier", "rank", *ALERT_ROW_COLUMNS)


def alert_counts(inventory: DataFrame, rules: DataFrame, day: date) -> DataFrame:
    """Per rule: alert_name, tier, n_rows (alert rows of its tier) and the rule columns."""
    counts = _alert_candidates(inventory, rules, day).groupBy("tier").agg(
        F.count(F.lit(1)).alias("_n"))
    return rules.join(counts, "tier", "left").withColumn(
        "n_rows", F.coalesce(F.col("_n"), F.lit(0)).cast("long")).drop("_n")


def alert_status(inventory: DataFrame, rules: DataFrame, day: date) -> DataFrame:
    """Each alert's status for ``day``: TRIGGERED when its query returns a row.

    The unary not-null test on dashboard_id is true exactly when there is a
    row; the threshold text plays no part and an empty result is OK.
    """
    return alert_counts(inventory, rules, day).select(
        "alert_name", "tier", F.lit(day).alias("day"), "n_rows",
        F.when(F.col("n_rows") > 0, F.lit(TRIGGERED)).otherwise(F.lit(OK)).alias("status"))


def _cell(c: Column) -> Column:
    return F.regexp_replace(F.coalesce(c.cast("string"), F.lit("")), r"\|", r"\\|")


def result_tables(inventory: DataFrame, rules: DataFrame, day: date,
                  max_rows: int = MAX_TABLE_ROWS) -> DataFrame:
    """Per tier, a Markdown table of its first ``max_rows`` alert rows and a 'more' line.

    ``row_number() <= max_rows`` is planned with a per-partition group limit
    before the shuffle, so only the top rows of each tier are moved.
    """
    cand = _alert_candidates(inventory, rules, day)
    w = Window.partitionBy("tier").orderBy(*_alert_order())
    top = cand.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= max_rows)
    line = F.concat(F.lit("| "), F.concat_ws(" | ", *[_cell(F.col(c)) for c in ALERT_ROW_COLUMNS]),
                    F.lit(" |"))
    ordered = F.array_sort(F.collect_list(F.struct(F.col("_r").alias("r"), line.alias("l"))))
    return top.groupBy("tier").agg(
        F.array_join(F.transform(ordered, lambda x: x["l"]), "\n").alias("_lines"))


def _render_table(lines: Column, n_rows: Column, max_rows: int) -> Column:
    header = ("| " + " | ".join(ALERT_ROW_COLUMNS) + " |\n| "
              + " | ".join(["---"] * len(ALERT_ROW_COLUMNS)) + " |")
    more = F.when(n_rows > max_rows, F.concat(
        F.lit("\n\n_and "), (n_rows - max_rows).cast("string"), F.lit(" more rows_"))
    ).otherwise(F.lit(""))
    body = F.when(lines.isNull() | (lines == ""), F.lit("")).otherwise(F.concat(F.lit("\n"), lines))
    return F.concat(F.lit(header), body, more)


def _fill(template: Column, values: dict[str, Column]) -> Column:
    # Longer placeholders first, so none is a prefix of one replaced later.
    out = template
    for name in sorted(values, key=len, reverse=True):
        out = F.replace(out, F.lit(name), F.coalesce(values[name], F.lit("")))
    return out


def alert_messages(inventory: DataFrame, rules: DataFrame, day: date,
                   max_rows: int = MAX_TABLE_ROWS) -> DataFrame:
    """Subject and Markdown body of each alert for ``day``, from the rule's templates."""
    status = alert_counts(inventory, rules, day).withColumn(
        "status", F.when(F.col("n_rows") > 0, F.lit(TRIGGERED)).otherwise(F.lit(OK)))
    tables = result_tables(inventory, rules, day, max_rows)
    joined = status.join(tables, "tier", "left")
    table = _render_table(F.col("_lines"), F.col("n_rows"), max_rows)
    subject = _fill(F.col("subject_template"), {
        "@ALERT_NAME": F.col("alert_name"), "@ALERT_STATUS": F.col("status")})
    body = _fill(F.col("body_template"), {
        "@ALERT_NAME": F.col("alert_name"),
        "@ALERT_STATUS": F.col("status"),
        "@ALERT_COLUMN": F.lit(ALERT_COLUMN),
        "@ALERT_CONDITION": F.lit(ALERT_CONDITION),
        "@ALERT_THRESHOLD": F.col("threshold"),
        "@ALERT_URL": F.col("url"),
    })
    # The table comes last, so that placeholders in dashboard names stay as they are.
    body = F.replace(body, F.lit("@QUERY_RESULT_TABLE"), table)
    return joined.select("alert_name", "status", "n_rows", subject.alias("subject"),
                         body.alias("body"), "tier", "policy", "subscribers")


def previous_status(evaluations: DataFrame, before: datetime) -> DataFrame:
    """Per alert, the status of its latest evaluation strictly before ``before``."""
    return evaluations.where(F.col("evaluated_at") < F.lit(before)).groupBy("alert_name").agg(
        F.max_by("status", F.struct("evaluated_at", "evaluation_id")).alias("previous_status"))


def tier_alert_run(inventory: DataFrame, rules: DataFrame, evaluations: DataFrame,
                   day: date, at: datetime | None = None) -> DataFrame:
    """The four alerts for ``day``: status, count, whether each notifies, and its message.

    An alert notifies when triggered and its policy is ``always``; or is a number
    of seconds, and its last mail is at least that old ``at`` the time of the run
    (the end of the day by default); or else if its latest earlier evaluation is
    not TRIGGERED (none counts as not).
    Recipients are the distinct subscribers, ascending, when it notifies.
    """
    start, end = day_bounds(day)
    msgs = alert_messages(inventory, rules, day)
    earlier = evaluations.where(F.col("evaluated_at") < F.lit(start))
    mailed = earlier.join(spaced_evaluations(earlier, rules), ["alert_name", "evaluation_id"]).groupBy(
        "alert_name").agg(F.max("evaluated_at").alias("mailed_at"))
    joined = msgs.join(previous_status(evaluations, start), "alert_name", "left").join(mailed, "alert_name", "left")
    wait = F.expr("try_cast(policy AS decimal(18, 6)) * 1000000")
    rested = F.unix_micros(F.lit(at or end)) - F.unix_micros("mailed_at") >= wait
    notify = (F.col("status") == TRIGGERED) & (
        F.when(F.col("policy") == "always", True).when(wait.isNotNull(), F.coalesce(rested, F.lit(True)))
        .otherwise(~F.coalesce(F.col("previous_status") == TRIGGERED, F.lit(False))))
    return joined.select(
        "alert_name", "status", "n_rows", notify.alias("notify"), "subject",
        F.when(notify, F.array_sort(F.array_distinct("subscribers")))
        .otherwise(F.array().cast("array<string>")).alias("recipients"),
        "body")


def alert_outbox(run: DataFrame, day: date) -> DataFrame:
    """One message row per notifying alert and distinct address; none on recovery to OK.

    A null or empty address gets no message.
    """
    return run.where("notify").select(
        "alert_name", F.lit(day).alias("day"), F.explode("recipients").alias("recipient"), "status",
        "subject", "body").where("recipient <> ''")


def spaced_evaluations(evaluations: DataFrame, rules: DataFrame) -> DataFrame:
    """Evaluations that notify under a policy in seconds: ``alert_name`` and ``evaluation_id``.

    A TRIGGERED evaluation notifies unless the last one that did is less than the
    policy's seconds older; an OK in between doesn't end the wait.  Each mail depends
    on the one before, so an alert's evaluations, one or two a day, are walked in order.
    """
    waits = rules.select("alert_name", F.expr("try_cast(policy AS decimal(18, 6)) * 1000000").alias("wait")).where("wait IS NOT NULL")
    triggered = evaluations.where(F.col("status") == TRIGGERED).join(waits, "alert_name")
    in_order = triggered.groupBy("alert_name", "wait").agg(F.array_sort(F.collect_list(F.struct(
        F.unix_micros("evaluated_at").alias("at"), F.col("evaluation_id").alias("id")))).alias("all"))
    return in_order.select("alert_name", F.explode(F.expr("""
        aggregate(all, slice(all, 1, 0), (sent, e) ->
            IF(e.at - try_element_at(sent, -1).at < wait, sent, array_append(sent, e)))""")).alias("sent")).select(
        "alert_name", F.col("sent.id").alias("evaluation_id"))


def alert_notifications(evaluations: DataFrame, rules: DataFrame) -> DataFrame:
    """Past evaluations that sent mail, one row per distinct subscriber.

    ``always``: every TRIGGERED evaluation.  ``once``: a TRIGGERED evaluation
    whose previous evaluation of the same alert was not TRIGGERED.  A number:
    as ``always``, but so many seconds apart.  OK and ERROR never notify.
    Evaluations of alerts without a rule give nothing.
    """
    w = Window.partitionBy("alert_name").orderBy("evaluated_at", "evaluation_id")
    with_prev = evaluations.withColumn("_prev", F.lag("status").over(w))
    spaced = spaced_evaluations(evaluations, rules).withColumn("_spaced", F.lit(True))
    joined = with_prev.join(rules.select("alert_name", "policy", "subscribers"), "alert_name").join(
        spaced, ["alert_name", "evaluation_id"], "left")
    notify = (F.col("status") == TRIGGERED) & (
        (F.col("policy") == "always") | F.col("_spaced")
        | ((F.col("policy") == "once") & ~F.coalesce(F.col("_prev") == TRIGGERED, F.lit(False))))
    return joined.where(notify).select(
        "evaluation_id", "alert_name", "evaluated_at",
        F.explode(F.array_distinct("subscribers")).alias("recipient"))


def alert_history_summary(evaluations: DataFrame) -> DataFrame:
    """Per alert: evaluations, triggered, errors, longest triggered streak, first and last.

    Streaks are islands of consecutive TRIGGERED rows in (evaluated_at,
    evaluation_id) order; the island id is the running count of other
    statuses, so any other status breaks a streak and a missing day does not.
    """
    w = Window.partitionBy("alert_name").orderBy("evaluated_at", "evaluation_id") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    trig = F.col("status") == TRIGGERED
    islands = evaluations.withColumn(
        "_island", F.sum(F.when(trig, 0).otherwise(1)).over(w)).withColumn("_trig", trig)
    per_island = islands.groupBy("alert_name", "_island").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if("_trig").alias("_streak"),
        F.count_if(F.col("status") == ERROR).alias("_errors"),
        F.min("evaluated_at").alias("_first"),
        F.max("evaluated_at").alias("_last"),
    )
    return per_island.groupBy("alert_name").agg(
        F.sum("_rows").cast("long").alias("evaluations"),
        F.sum("_streak").cast("long").alias("triggered"),
        F.sum("_errors").cast("long").alias("errors"),
        F.max("_streak").cast("long").alias("longest_streak"),
        F.min("_first").alias("first_at"),
        F.max("_last").alias("last_at"),
    )
