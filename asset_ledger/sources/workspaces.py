"""The workspace dimension: latest state per workspace.

It is small next to the audit log but grows with it, so joins to it carry no
broadcast hint: Spark broadcasts it while its size estimate stays under
``spark.sql.autoBroadcastJoinThreshold`` and falls back to a shuffle join
beyond that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from asset_ledger.functions.hosts import normalize_host, workspace_id_long
from asset_ledger.functions.tiers import (
    classify_tier, classify_tier_seed, flag_deprecated, flag_deprecated_seed,
)
from asset_ledger.schema import WORKSPACE_RUNNING


def running_workspaces(workspaces: DataFrame) -> DataFrame:
    """Workspaces whose status is exactly RUNNING: id, name and URL unchanged."""
    return workspaces.where(F.col("status") == WORKSPACE_RUNNING).select(
        "workspace_id", "workspace_name", "workspace_url"
    )


def dedupe_workspaces(workspaces: DataFrame) -> DataFrame:
    """One running workspace per name; the largest numeric id wins.

    Names compare exactly and null names form one group.  A grouped
    ``max_by`` rather than a ranking window: it aggregates partially before
    the shuffle, so a name shared by many workspaces costs no more than one.
    """
    running = running_workspaces(workspaces).withColumn(
        "_id", workspace_id_long("workspace_id")
    )
    picked = running.groupBy("workspace_name").agg(
        F.max_by(F.struct("workspace_id", "workspace_url"), F.col("_id")).alias("w")
    )
    return picked.select(
        F.col("w.workspace_id").alias("workspace_id"),
        "workspace_name",
        F.col("w.workspace_url").alias("workspace_url"),
    )


def normalize_workspaces(workspaces: DataFrame) -> DataFrame:
    """Each workspace's integer id and the host the crawler calls."""
    return workspaces.select(
        workspace_id_long("workspace_id").alias("workspace_id"),
        normalize_host("workspace_url").alias("host"),
    )


def audit_tiers(workspaces: DataFrame) -> DataFrame:
    """Every workspace classified by the audit rules."""
    return workspaces.select(
        "workspace_id", "workspace_name",
        classify_tier("workspace_name").alias("workspace_environment"),
        flag_deprecated("workspace_name").alias("is_deprecated"),
    )


def seed_tiers(workspaces: DataFrame) -> DataFrame:
    """Every workspace classified by the seed rules."""
    tier = classify_tier_seed("workspace_name")
    return workspaces.select(
        "workspace_id", "workspace_name",
        tier.alias("workspace_environment"),
        flag_deprecated_seed(tier).alias("is_deprecated"),
    )


def running_workspace_dimension(workspaces: DataFrame) -> DataFrame:
    """Running workspaces keyed by integer id, with name, audit tier and flag.

    The join side of the audit path; ids are unique in the dimension.
    """
    running = workspaces.where(F.col("status") == WORKSPACE_RUNNING)
    return running.select(
        workspace_id_long("workspace_id").alias("workspace_id"),
        "workspace_name",
        classify_tier("workspace_name").alias("workspace_environment"),
        flag_deprecated("workspace_name").alias("is_deprecated"),
    )


def classifier_disagreement(workspaces: DataFrame) -> DataFrame:
    """Workspaces that the seed and audit rules put in different tiers or flag differently."""
    audit_tier = classify_tier("workspace_name")
    audit_dep = flag_deprecated("workspace_name")
    seed_tier = classify_tier_seed("workspace_name")
    seed_dep = flag_deprecated_seed(seed_tier)
    return workspaces.select(
        "workspace_id", "workspace_name",
        audit_tier.alias("audit_tier"), audit_dep.alias("audit_deprecated"),
        seed_tier.alias("seed_tier"), seed_dep.alias("seed_deprecated"),
    ).where((F.col("audit_tier") != F.col("seed_tier"))
            | (F.col("audit_deprecated") != F.col("seed_deprecated")))
