"""Python code on the executors."""

from __future__ import annotations

from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

import asset_ledger

# Texts vary from a few bytes to megabytes, so batches for Python are cut by bytes, not only by rows.
BATCH_BYTES = 8 << 20
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def ready_workers(spark: SparkSession) -> None:
    """Let Python workers import this package.

    A cluster's executors have it by ``--py-files``, an installed wheel or
    PYTHONPATH.  The workers of a local session get it from here.
    """
    context = spark.sparkContext
    package = Path(asset_ledger.__file__).parent
    if context.master.startswith("local[") or context.master == "local":
        if not any(f.rstrip("/").endswith(f"/{package.name}") for f in context.listFiles):
            context.addFile(str(package), recursive=True)


def map_arrow(df: DataFrame, function: Callable, schema: StructType) -> DataFrame:
    """``df.mapInArrow`` with this package importable in the workers.

    Batches hold about ``BATCH_BYTES``, unless the session sets another limit.
    """
    ready_workers(df.sparkSession)
    if df.sparkSession.conf.get(_BATCH_BYTES_CONF, None) is None:
        df.sparkSession.conf.set(_BATCH_BYTES_CONF, str(BATCH_BYTES))
    return df.mapInArrow(function, schema)
