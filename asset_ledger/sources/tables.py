"""Named input tables stored as parquet under one folder.

A folder holds one ``<name>.parquet`` per table: ``workspaces``,
``audit_log``, ``listing_pages``, ``dashboard_state``, ``alert_rules``,
``alert_evaluations`` and ``mail_log``.  Readers never infer anything beyond the file schema;
column pruning and filters reach the parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

WORKSPACES = "workspaces"
AUDIT_LOG = "audit_log"
LISTING_PAGES = "listing_pages"
DASHBOARD_STATE = "dashboard_state"
ALERT_RULES = "alert_rules"
ALERT_EVALUATIONS = "alert_evaluations"


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from the folder ``root``."""
    return spark.read.parquet(table_path(root, name))


class Tables:
    """The input tables of one folder, each read once, on first use."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._frames: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return table_path(self.root, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._frames:
            self._frames[name] = load(self.spark, self.root, name)
        return self._frames[name]
