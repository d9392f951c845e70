"""Small hand-made tables in the shapes of the inputs.

Every value here is made up for the tests; ids, emails and hosts only look
like real ones.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from asset_ledger.schema import INVENTORY_COLUMNS, INVENTORY_SCHEMA

NULLABLE_INVENTORY = T.StructType([T.StructField(f.name, f.dataType, True)
                                   for f in INVENTORY_SCHEMA.fields])
WORKSPACE_SCHEMA = ("workspace_id string, account_id string, workspace_name string, "
                    "workspace_url string, status string, create_time timestamp")
PAGE_SCHEMA = ("request_id string, run_id bigint, request_host string, workspace_name string, "
               "page_no int, attempt int, page_token string, status_code int, "
               "retry_after string, body string, fetched_at timestamp")
RULES_SCHEMA = ("alert_name string, ordinal int, tier string, prefix string, notice string, "
                "policy string, subscribers array<string>, subject_template string, "
                "body_template string, url string, threshold string")
EVAL_SCHEMA = ("evaluation_id bigint, alert_name string, evaluated_at timestamp, "
               "status string, n_rows int")


def ts(*parts) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


_counter = iter(range(10 ** 9))


def workspaces(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """(id, name, url, status) tuples."""
    return spark.createDataFrame(
        [(i, "acct", n, u, s, ts(2024, 1, 1)) for i, n, u, s in rows], WORKSPACE_SCHEMA)


def inventory(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Inventory rows from dicts; missing columns are null."""
    return spark.createDataFrame([tuple(r.get(c) for c in INVENTORY_COLUMNS) for r in rows],
                                 NULLABLE_INVENTORY)


def pages(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """(host, page_no, attempt, status, body) tuples of run 1."""
    return spark.createDataFrame(
        [(f"q{i}", 1, h, h.split("//")[-1].split(".")[0], p, a, None, s, None, b, ts(2026, 1, 1))
         for i, (h, p, a, s, b) in enumerate(rows)], PAGE_SCHEMA)


def rules(spark: SparkSession, policies: dict | None = None) -> DataFrame:
    policies = policies or {}
    spec = [("new_sit", 1, "SIT", "[SIT]"), ("new_test", 2, "Test", "[TEST]"),
            ("new_dev", 3, "Dev", "[DEV]"), ("new_prod", 4, "Production", "[PROD]")]
    return spark.createDataFrame(
        [(name, o, tier, prefix, f"notice {tier}", policies.get(name, "always"),
          ["b@x.test", "a@x.test", "b@x.test"], "@ALERT_NAME - @ALERT_STATUS",
          "## @ALERT_NAME @ALERT_STATUS @ALERT_COLUMN @ALERT_CONDITION @ALERT_THRESHOLD\n"
          "@QUERY_RESULT_TABLE\n@ALERT_URL", "https://alerts.x.test/1", "0")
         for name, o, tier, prefix in spec], RULES_SCHEMA)
