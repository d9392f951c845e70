"""Loading a table from a JSON array file or a headed CSV file.

The format follows the file suffix: ``.json`` is one JSON array of objects
(read as a multi-line document, one row per element); ``.csv`` has a header
line and every value stays text, an empty field being null.  Any other
suffix is an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_input(spark: SparkSession, path: str) -> DataFrame:
    """Read ``path`` by its suffix; CSV values stay strings."""
    lower = path.lower()
    if lower.endswith(".json"):
        return spark.read.option("multiLine", True).option("primitivesAsString", True).json(path)
    if lower.endswith(".csv"):
        return (spark.read.option("header", True).option("inferSchema", False)
                .option("multiLine", True).option("escape", '"').csv(path))
    raise ValueError(f"unsupported input format: {path}")
