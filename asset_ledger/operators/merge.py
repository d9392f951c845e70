"""Keyed upserts of the inventory, expressed as joins.

Parquet has no MERGE, so an upsert is a plan: every target row and every
source row is matched on ``dashboard_id`` once, labelled

* ``update``    -- a target row whose id is in the source,
* ``untouched`` -- a target row whose id is not,
* ``insert``    -- a source row matching no target row that passes the
  insert condition,
* ``discarded`` -- a source row matching no target row that does not,

and the new table, the change feed and the metrics are projections of that
one plan.

Per-column update policies say how a matched row changes:

* ``keep``      -- target value (the default);
* ``overwrite`` -- source value, even null;
* ``fill``      -- target value unless null, else source value;
* ``greatest``  -- the larger of both, ignoring a null.

A target id stored twice is updated in both rows.  The source key must be
unique and non-null; the check runs inside the same job (a window count that
shares the join's shuffle) and fails it before anything is committed.

The plan is one full outer join at every size.  Spark picks the join from the
sizes it knows, and splits the partitions of frequent keys at run time.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from asset_ledger.schema import INVENTORY_COLUMNS

KEY = "dashboard_id"
UPDATE, UNTOUCHED, INSERT, DISCARDED = "update", "untouched", "insert", "discarded"

# The audit upsert: keep the later update time, take the status of the
# latest events, fill six columns only where the target has none.
AUDIT_POLICY = {
    "update_time": "greatest",
    "lifecycle_status": "overwrite",
    "parent_path": "fill",
    "creator_user_name": "fill",
    "workspace_name": "fill",
    "workspace_id": "fill",
    "workspace_environment": "fill",
    "is_deprecated": "fill",
}

# The seed upsert: the listing overwrites time, path and status blindly.
SNAPSHOT_POLICY = {
    "update_time": "overwrite",
    "parent_path": "overwrite",
    "lifecycle_status": "overwrite",
}


def _t(c: str) -> str:
    return f"t__{c}"


def _s(c: str) -> str:
    return f"s__{c}"


# The plan's projections are written as SQL expressions: one call builds a
# whole projection, which keeps planning cheap for jobs that upsert often.

def _side_exprs(prefix: str) -> list[str]:
    return [f"`{c}` AS `{prefix}{c}`" for c in INVENTORY_COLUMNS]


def _sides(target: DataFrame, src: DataFrame) -> tuple[DataFrame, DataFrame]:
    t = target.selectExpr(*_side_exprs("t__"), "true AS _in_t")
    s = src.selectExpr(*_side_exprs("s__"), "_bad_key", "_insert", "true AS _in_s")
    return t, s


_ACTION_SQL = f"""
CASE
  WHEN coalesce(_bad_key, false) THEN raise_error(concat('null or repeated source key: ',
                                                         coalesce(s__{KEY}, '<null>')))
  WHEN coalesce(_in_t, false) AND coalesce(_in_s, false) THEN '{UPDATE}'
  WHEN coalesce(_in_t, false) THEN '{UNTOUCHED}'
  WHEN coalesce(_insert, false) THEN '{INSERT}'
  ELSE '{DISCARDED}'
END AS action"""


def merge_plan(target: DataFrame, source: DataFrame, *,
               insert_if: Column | None = None) -> DataFrame:
    """Match target and source rows on the key and label each with an action.

    Returns the columns of both sides prefixed ``t__`` and ``s__`` plus
    ``action``.  ``insert_if`` is a condition on the source columns (by their
    plain names) for inserting an unmatched source row; by default every one
    is inserted.  A null or repeated source key fails the job that consumes
    the plan, before it commits anything.
    """
    per_key = F.count(F.lit(1)).over(Window.partitionBy(KEY))
    src = source.select(
        *INVENTORY_COLUMNS, (F.col(KEY).isNull() | (per_key > 1)).alias("_bad_key"),
        (insert_if if insert_if is not None else F.lit(True)).alias("_insert"))
    t, s = _sides(target, src)
    joined = t.join(s, F.col(_t(KEY)) == F.col(_s(KEY)), "full_outer")
    return joined.selectExpr(*[_t(c) for c in INVENTORY_COLUMNS],
                             *[_s(c) for c in INVENTORY_COLUMNS], _ACTION_SQL)


def plan_actions(plan: DataFrame) -> DataFrame:
    """``dashboard_id`` and ``action`` of every planned row."""
    return plan.select(F.coalesce(F.col(_t(KEY)), F.col(_s(KEY))).alias(KEY), "action")


def _merged_sql(c: str, policy: dict[str, str]) -> str:
    rule = policy.get(c, "keep")
    t, s = _t(c), _s(c)
    if rule == "keep":
        return t
    if rule == "overwrite":
        return s
    if rule == "fill":
        return f"coalesce({t}, {s})"
    if rule == "greatest":
        return f"greatest({t}, {s})"
    raise ValueError(f"unknown update policy {rule!r} for {c}")


def _after_sql(c: str, policy: dict[str, str]) -> str:
    return (f"CASE action WHEN '{UPDATE}' THEN {_merged_sql(c, policy)} "
            f"WHEN '{UNTOUCHED}' THEN {_t(c)} ELSE {_s(c)} END")


def _row_after(policy: dict[str, str]) -> list[str]:
    return [f"{_after_sql(c, policy)} AS {c}" for c in INVENTORY_COLUMNS]


def apply_plan(plan: DataFrame, policy: dict[str, str]) -> DataFrame:
    """The table after the upsert: target rows (updated or not) plus inserts."""
    return plan.where(F.col("action") != DISCARDED).selectExpr(*_row_after(policy))


def change_feed(plan: DataFrame, policy: dict[str, str], commit_ts: datetime) -> DataFrame:
    """Row changes of the upsert: each insert once, each matched row as pre- and post-image.

    Untouched and discarded rows give nothing.  Replacing every preimage in
    the previous table by its postimage and adding the inserts reproduces the
    upserted table.
    """
    def image(values: list[str], kind: str) -> str:
        fields = ", ".join(f"'{c}', {v}" for c, v in zip(INVENTORY_COLUMNS, values))
        return f"named_struct({fields}, 'change_type', '{kind}')"

    before = image([_t(c) for c in INVENTORY_COLUMNS], "update_preimage")
    after = image([_after_sql(c, policy) for c in INVENTORY_COLUMNS], "update_postimage")
    inserted = image([_s(c) for c in INVENTORY_COLUMNS], "insert")
    images = (f"explode(CASE WHEN action = '{UPDATE}' THEN array({before}, {after}) "
              f"ELSE array({inserted}) END) AS c")
    # Only rows with a source take part, so the join need not carry the others.
    changed = plan.where(F.col(_s(KEY)).isNotNull() & F.col("action").isin(UPDATE, INSERT)) \
        .selectExpr(images)
    return changed.select("c.*", F.lit(commit_ts).alias("commit_ts"))


def metrics_columns() -> list[Column]:
    """Aggregates that summarise a plan's actions as the upsert reports them."""
    return [
        F.expr(f"count_if(action IN ('{INSERT}', '{UPDATE}'))").alias("num_affected_rows"),
        F.expr(f"count_if(action = '{UPDATE}')").alias("num_updated_rows"),
        F.expr("CAST(0 AS bigint)").alias("num_deleted_rows"),
        F.expr(f"count_if(action = '{INSERT}')").alias("num_inserted_rows"),
    ]


def merge_metrics(plan: DataFrame) -> DataFrame:
    """One row of counts: affected, updated, deleted (always 0) and inserted."""
    return plan.agg(*metrics_columns())


def observed_apply(plan: DataFrame, policy: dict[str, str]) -> tuple[DataFrame, Observation]:
    """The upserted table, with the merge counts collected while it is written.

    The counts come from the same job that writes the table, with no second
    pass over the plan; read them from the returned Observation after the
    write.
    """
    obs = Observation("merge_metrics")
    observed = plan.observe(obs, *metrics_columns())
    return apply_plan(observed, policy), obs


def metrics_from_observation(obs: Observation) -> dict[str, int]:
    got = obs.get
    return {k: int(got.get(k) or 0) for k in
            ("num_affected_rows", "num_updated_rows", "num_deleted_rows", "num_inserted_rows")}


def merge_audit(target: DataFrame, shaped: DataFrame) -> DataFrame:
    """Audit upsert: ids seen created are inserted, matched rows follow AUDIT_POLICY."""
    plan = merge_plan(target, shaped, insert_if=F.col("create_time").isNotNull())
    return apply_plan(plan, AUDIT_POLICY)


def merge_snapshot(target: DataFrame, staged: DataFrame) -> DataFrame:
    """Seed upsert: listed rows overwrite time, path and status, others are inserted."""
    return apply_plan(merge_plan(target, staged), SNAPSHOT_POLICY)


def replay_change_feed(previous: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply a change feed to the previous table.

    Each preimage or delete removes one previous row with exactly those values
    (nulls equal); postimages and inserts are added.  Only previous rows whose id
    has a preimage take part in the matching: the others pass through an
    anti join on the id.  Among those, rows are counted per distinct value
    tuple (an id stored twice is handled row for row) and matched with a
    null-safe comparison of all 13 columns.
    """
    cols = INVENTORY_COLUMNS
    removed = changes.where(F.col("change_type").isin("update_preimage", "delete")).select(cols)
    added = changes.where(F.col("change_type").isin("update_postimage", "insert")).select(cols)
    touched_ids = removed.select(KEY).distinct()
    untouched = previous.select(cols).join(touched_ids, KEY, "left_anti")
    touched = previous.select(cols).join(touched_ids, KEY, "left_semi")
    prev_n = touched.groupBy(cols).agg(F.count(F.lit(1)).alias("_n"))
    rem_n = removed.groupBy(cols).agg(F.count(F.lit(1)).alias("_r"))
    cond = [prev_n[c].eqNullSafe(rem_n[c]) for c in cols]
    left = prev_n.join(rem_n, cond, "left").select(
        *[prev_n[c] for c in cols],
        (F.col("_n") - F.coalesce(F.col("_r"), F.lit(0))).alias("_keep"),
    ).where(F.col("_keep") > 0)
    survivors = left.select(*cols, F.explode(F.sequence(F.lit(1), F.col("_keep"))).alias("_i")) \
        .drop("_i")
    return untouched.unionByName(survivors).unionByName(added)
