"""Samples of bounded size that do not depend on how the rows are stored."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_STEPS = 1_000_000_000


def sample_by_key(rows: DataFrame, key: str, label: str, most: int) -> DataFrame:
    """About ``most`` rows of each label, or all if it has fewer, chosen by a hash of the key.

    Rows with a null label are left out.
    """
    labelled = rows.where(F.col(label).isNotNull())
    counts = labelled.groupBy(label).count().collect()
    if not counts:
        return labelled
    chosen = F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(_STEPS))
    limit = F.lit(0)
    for row in counts:
        limit = F.when(F.col(label) == F.lit(row[label]), int(_STEPS * min(1.0, most / row["count"]))
                       ).otherwise(limit)
    return labelled.where(chosen < limit)
