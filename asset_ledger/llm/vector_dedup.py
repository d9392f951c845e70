"""Near copies among embedding vectors by Euclidean p-stable hashing.

Vectors are scaled to length one, so that a cosine of at least c means a distance of
at most sqrt(2 - 2c).  Several tables hash each vector by random projections cut into
steps; close vectors share a bucket in at least one table almost surely, and
within a bucket cosines are computed exactly in double precision.  A pair that
meets in several tables counts in the first.  Large buckets are compared in
blocks.  The number of projections follows the number of vectors, and the number
of tables follows from the share of pairs that must be found.

Equal vectors are one class with a count from the start, so a vector stored a
million times is compared once.  Only vectors with equal, non-null labels are
compared.  Vectors that are null, empty, zero or hold a null or non-finite
component, and those without a label, are linked with nothing.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from asset_ledger.llm.components import cells, connected_components, in_cells, local_components
from asset_ledger.llm.storage import store
from asset_ledger.llm.workers import map_arrow

# Share of pairs exactly at the threshold that no table may bring together.
MISSED = 1e-6
# Vectors of a bucket to aim for; more are compared in blocks.
BUCKET_ROWS = 1000


def collision(distance: float, step: float) -> float:
    """Chance that one projection puts two vectors at this distance in the same step."""
    r = step / distance
    return (math.erf(r / math.sqrt(2))
            - 2 / (math.sqrt(2 * math.pi) * r) * (1 - math.exp(-r * r / 2)))


def table_sizes(n: int, distance: float, step: float) -> tuple[int, int]:
    """Projections in a table and number of tables for n vectors."""
    far = collision(math.sqrt(2), step)
    projections = max(2, math.ceil(math.log(max(n, 1) / BUCKET_ROWS) / -math.log(far)))
    together = collision(distance, step) ** projections
    return projections, math.ceil(math.log(MISSED) / math.log(1 - together))


def _unit_rows(vectors: list) -> list[np.ndarray | None]:
    """Each vector in double precision at length one, or None where it can't be compared."""
    out = []
    for v in vectors:
        x = None if v is None or None in v else np.array(v, dtype=np.float64)
        size = 0.0 if x is None or not np.isfinite(x).all() else float(np.abs(x).max(initial=0))
        out.append(x / size / np.linalg.norm(x / size) if size else None)
    return out


def _hashed(rows: DataFrame, projections: int, tables: int, step: float) -> DataFrame:
    """id, label, digest (of the vector), dimensions, vector and buckets (one for each table)."""
    schema = T.StructType([
        T.StructField("id", T.LongType()), T.StructField("label", T.LongType()),
        T.StructField("digest", T.BinaryType()), T.StructField("dimensions", T.IntegerType()),
        T.StructField("vector", T.BinaryType()), T.StructField("buckets", T.ArrayType(T.LongType()))])

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
        for batch in batches:
            found = _unit_rows(batch.column("vector").to_pylist())
            digests, buckets = [], []
            for unit in found:
                if unit is None:
                    digests.append(None)
                    buckets.append(None)
                    continue
                if len(unit) not in planes:
                    random = np.random.Generator(np.random.PCG64(41))
                    n = projections * tables
                    planes[len(unit)] = (random.normal(size=(n, len(unit))), random.uniform(0, step, n),
                                         random.integers(1, 2**62, projections) * 2 + 1)
                plane, shift, factors = planes[len(unit)]
                steps = np.floor((plane @ unit + shift) / step).astype(np.int64)
                digests.append(hashlib.blake2b(unit.tobytes(), digest_size=16).digest())
                buckets.append((steps.reshape(tables, projections) * factors).sum(axis=1))
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), batch.column("label"), pa.array(digests, pa.binary()),
                pa.array([None if u is None else len(u) for u in found], pa.int32()),
                pa.array([None if u is None else u.tobytes() for u in found], pa.binary()),
                pa.array(buckets, pa.list_(pa.int64()))], names=schema.names)

    return map_arrow(rows, compute, schema)


def _links(classes: DataFrame, tables: int, cosine: float) -> DataFrame:
    """id, links (copies of other linked classes) and root (a smaller linked class, or itself)."""
    group = ["label", "dimensions", "table", "bucket"]
    rows = classes.select("*", F.posexplode("buckets").alias("table", "bucket"))
    schema = T.StructType([T.StructField(n, T.LongType()) for n in ("id", "links", "root")])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in cells(batches, group):
            ids, copies = cell["id"].to_numpy(), cell["copies"].to_numpy()
            order = np.argsort(ids)
            vectors = np.frombuffer(b"".join(cell["vector"].to_pylist())).reshape(len(ids), -1)
            table = cell["table"][0].as_py()
            a, b = np.nonzero(np.triu(vectors @ vectors.T >= cosine, 1))
            if cell["row_block"][0].as_py() != cell["column_block"][0].as_py():
                block = cell["block"].to_numpy()
                a, b = a[block[a] != block[b]], b[block[a] != block[b]]
            if table and len(a):
                buckets = cell["buckets"].combine_chunks().flatten().to_numpy().reshape(len(ids), tables)
                new = np.ones(len(a), dtype=bool)
                for earlier in range(table):
                    new &= buckets[a, earlier] != buckets[b, earlier]
                a, b = a[new], b[new]
            if not len(a):
                continue
            links = (np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))).astype(np.int64)
            rank = np.empty(len(ids), dtype=np.int64)
            rank[order] = np.arange(len(ids))
            root = ids[order][local_components(len(ids), rank[a], rank[b])[rank]]
            some = links > 0
            yield pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(links[some]), pa.array(root[some])],
                                             names=schema.names)

    return map_arrow(in_cells(rows, group, "id"), compare, schema)


def near_vectors(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding",
                 label: str = "label", cosine: float = 0.98) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of ``vectors``."""
    distance = math.sqrt(2 - 2 * cosine)
    step = 5 * distance
    projections, tables = table_sizes(vectors.count(), distance, step)
    rows = vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(label).cast("long").alias("label"),
                          F.col(vector).alias("vector"))
    hashed = store(_hashed(rows, projections, tables, step), "hashed-vectors")
    same = ["label", "dimensions", "digest"]
    classes = store(hashed.where("digest is not null and label is not null").groupBy(*same).agg(
        F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"),
        F.first("vector").alias("vector"), F.first("buckets").alias("buckets")), "distinct-vectors")
    links = store(_links(classes, tables, cosine), "vector-links")
    components = connected_components(links.select(F.col("id").alias("a"), F.col("root").alias("b")))
    found = (classes.select(*same, "id", "copies")
             .join(links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
             .join(components.withColumnRenamed("node", "id"), "id", "left")
             .select(*same, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                     F.coalesce("component", "id").alias("component")))
    alone = F.coalesce("component", "id")
    return hashed.select("id", *same).join(found, same, "left").select(
        F.col("id").alias(vec_id), F.coalesce("links", F.lit(0)).alias("n_links"),
        alone.alias("component_id"), (alone == F.col("id")).alias("kept"))
