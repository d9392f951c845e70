"""Column functions checked against plain-Python references, row by row."""

from __future__ import annotations

import random
import re
from datetime import datetime, timezone

from pyspark.sql import Window
from pyspark.sql import functions as F

from asset_ledger.functions.hosts import host_first_label, normalize_host
from asset_ledger.functions.ranking import rank_within

_ISO = re.compile(r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?)?(Z|[+-]\d{2}:\d{2})?$")


def reference_parse(text):
    """The accepted grammar, parsed with the standard library."""
    if text is None or not _ISO.match(text):
        return None
    t = text[:-1] + "+00:00" if text.endswith("Z") else text
    if re.match(r"^\d{4}-\d{2}-\d{2}[+-]", t):
        t = t[:10] + "T00:00" + t[10:]
    m = re.match(r"^(.*\.)(\d+)(.*)$", t)
    if m:
        t = m.group(1) + (m.group(2) + "000000")[:6] + m.group(3)
    try:
        value = datetime.fromisoformat(t)
    except ValueError:
        return None
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc).replace(tzinfo=None)


ODD_TEXTS = [
    "2024-01-02T03:04:05+02:00", "", "2024", "03:04:05", "2024-01-02", "2024-01-02T03:04",
    "2024-01-02 03:04:05.123", "12/31/2024 10:00", "20240102T030405Z", "2024-13-01",
    "2024-02-30T00:00:00Z", "2024-01-02T24:00:00", "2024-01-02T03:04:05-05:30",
    "2024-01-02T03:04:05.1234567Z", "2024-01-02Z", " 2024-01-02", None,
]


def test_hosts(spark):
    df = spark.createDataFrame([("ws.x.test/",), ("https://ws.x.test//",), ("HTTPS://ws.x.test",),
                                ("",), (None,), (" https://ws.x.test",)], "u string")
    got = [r[0] for r in df.select(normalize_host("u")).collect()]
    assert got == ["https://ws.x.test", "https://ws.x.test", "https://HTTPS://ws.x.test", None,
                   None, "https:// https://ws.x.test"]
    labels = spark.createDataFrame([("https://abc.x.test",), (None,), ("",)], "h string")
    assert [r[0] for r in labels.select(host_first_label("h")).collect()] == \
        ["abc", "unknown", "unknown"]


def test_balanced_rank_equals_row_number_with_a_hot_group(spark):
    rng = random.Random(7)
    rows = [("hot" if rng.random() < 0.4 else f"g{rng.randrange(20)}", rng.randrange(50),
             f"k{i}") for i in range(3000)] + [(None, 1, "n1"), (None, 1, "n2")]
    df = spark.createDataFrame(rows, "g string, v int, k string")
    order = [F.col("v").desc(), F.col("k").asc()]
    ranked = rank_within(df, ["g"], order, partitions=7)
    expected = df.withColumn("rank", F.row_number().over(
        Window.partitionBy("g").orderBy(*order)))
    assert sorted(map(tuple, ranked.select("g", "v", "k", "rank").collect()), key=str) == \
        sorted(map(tuple, expected.select("g", "v", "k", "rank").collect()), key=str)
