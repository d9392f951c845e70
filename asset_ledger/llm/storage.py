"""Intermediate tables in the shared folder, so that a lost executor costs no redo."""

from __future__ import annotations

from pyspark.sql import DataFrame

from asset_ledger.session import new_location


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a new Parquet table under ``spark.checkpoint.dir`` and read it back.

    Later steps all see the same rows, even if tasks run again, and Spark
    knows the table's true size when it picks a join.
    """
    location = new_location(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)
