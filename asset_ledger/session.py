"""Session settings and shared storage locations.

All times in the inventory are UTC instants and every date the jobs derive is
a UTC date, so jobs pin the session time zone to UTC.  Intermediate tables and
checkpoints go to the shared folder named by ``spark.checkpoint.dir``; a
cluster must set it.  Only a local session without it gets a fresh temporary
folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> None:
    """Make UTC the session zone, so casts to date and date formats are UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Read from ``spark.checkpoint.dir``.  When unset on a local master a fresh
    temporary folder is made and registered; on a cluster an unset value is an
    error, since a machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    root = sc.getConf().get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_CONF} must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="asset-ledger-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_location(spark: SparkSession, name: str) -> str:
    """A location no earlier run has used, under the shared folder."""
    return f"{checkpoint_root(spark)}/asset-ledger/{name}-{uuid.uuid4().hex[:12]}"


def new_table_name(prefix: str = "inventory") -> str:
    """A catalog name no earlier run has used."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def local_session(app: str = "asset-ledger", cores: int = 8, shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """A local session with the settings the jobs expect (tests, benchmarks)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]").appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
