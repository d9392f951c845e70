"""Near copies of documents by a forest of sorted MinHash signatures.

A document is the set of its five-word runs; documents are linked when their sets
overlap by three quarters or more (Jaccard).  Documents with equal sets are one
class from the start.  The rest works on one document of each class:

1. Its MinHash signature is read in several orders.  In each order the signatures
   are sorted over the cluster, so that documents sharing a long prefix are
   neighbours.  Where many share the first value, longer prefixes are asked for,
   and what still shares the longest is compared in blocks over the cluster.
   Neighbours whose signatures agree well enough are candidates; of these, each
   region passes on only as many as hold it together.
2. Candidates fall into families.  The full sets of each family are compared
   exactly, in blocks if the family has many texts or long ones, and the true links' components are
   the result.

No pair list is made, and no candidate is dropped for being one of many.  Classes have
numbers of their own, so identifiers may be null or repeated.  Rows with a null or
blank text have an empty set, are linked with nothing and all stay; of every other
group exactly one row stays.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from asset_ledger.llm import words as W
from asset_ledger.llm.components import cells, connected_components, in_cells, local_components
from asset_ledger.llm.storage import store
from asset_ledger.llm.workers import map_arrow

ORDERS, DEPTH = 16, 4
REGION_ROWS = 2000
# Share of agreeing two-bit values: 0.81 is expected at similarity 0.75, with a deviation of 0.05.
LEAST_AGREEMENT = 0.57
_HASHES = W._random_values(ORDERS * DEPTH, 31) | np.uint64(1)
_U64 = np.uint64


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingles of each text."""
    data, bounds = W.text_bytes(texts)
    starts, words = W.word_starts(data, bounds)
    runs, ranges = W.shingles(W.word_hashes(data, starts), words)
    return [np.unique(runs[a:b]) for a, b in zip(ranges[:-1], ranges[1:], strict=True)]


def set_digest(shingles: np.ndarray) -> bytes:
    """128 bits that two different sets share only by an accident not to be expected."""
    other = W.mix(shingles ^ _U64(0xD6E8FEB86659FD93))
    return np.array([shingles.sum(dtype=_U64), other.sum(dtype=_U64)]).tobytes()


def signatures(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """For non-empty sets: 32-bit MinHash values, and two bits of each packed into 16 bytes."""
    flat, firsts = np.concatenate(sets), np.cumsum([0, *map(len, sets)])[:-1]
    least = np.stack([np.minimum.reduceat(flat * h, firsts) for h in _HASHES], axis=1)
    values = (W.mix(least) >> _U64(32)).astype(np.uint32)
    shifts = (np.arange(32, dtype=_U64) * _U64(2))[None, :]
    low = (values & 3).astype(_U64)
    return values, np.stack([(low[:, :32] << shifts).sum(axis=1, dtype=_U64),
                             (low[:, 32:] << shifts).sum(axis=1, dtype=_U64)], axis=1)


def fingerprints(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """doc_id, text_hash, n_shingles, digest, signature and sketch of each row."""
    schema = T.StructType([
        T.StructField("doc_id", T.LongType()), T.StructField("text_hash", T.LongType()),
        T.StructField("n_shingles", T.LongType()), T.StructField("digest", T.BinaryType()),
        T.StructField("signature", T.BinaryType()), T.StructField("sketch", T.BinaryType())])

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.small_batches(batches, rows=2000):
            sets = shingle_sets(batch.column("text"))
            full = [s for s in sets if len(s)]
            values, sketches = signatures(full) if full else ([], [])
            found = iter([(v.astype(">u4").tobytes(), s.tobytes()) for v, s in zip(values, sketches, strict=True)])
            both = [next(found) if len(s) else (None, None) for s in sets]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), batch.column("text_hash"),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([set_digest(s) if len(s) else None for s in sets], pa.binary()),
                pa.array([b[0] for b in both], pa.binary()), pa.array([b[1] for b in both], pa.binary())],
                names=schema.names)

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.xxhash64(text).alias("text_hash"),
                       F.col(text).alias("text"))
    return map_arrow(rows, compute, schema)


def _regions(tree: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Region of each sorted row: rows that share a prefix, longer where many share it."""
    shared = np.zeros(len(tree), dtype=np.int64)
    equal = tree[1:] == tree[:-1]
    for d in range(DEPTH):
        equal = equal & (values[1:, d] == values[:-1, d])
        shared[1:] += equal
    depth = np.ones(len(tree), dtype=np.int64)
    for _ in range(DEPTH):
        region = np.cumsum(shared < depth)
        crowded = np.bincount(region)[region] > REGION_ROWS
        if not (crowded & (depth < DEPTH)).any():
            break
        depth[crowded & (depth < DEPTH)] += 1
    return region


def linked_neighbours(tree: np.ndarray, values: np.ndarray, sketch: np.ndarray) -> list[tuple[int, int]]:
    """Pairs of rows of a region that agree well, enough to hold their groups together."""
    region = _regions(tree, values)
    label, pairs = np.arange(len(tree)), []
    rows = np.arange(len(tree) - 1)
    ones = _U64(0x5555555555555555)
    for apart in range(1, min(REGION_ROWS, len(tree) - 1) + 1):
        rows = rows[rows + apart < len(tree)]
        rows = rows[region[rows] == region[rows + apart]]
        if not len(rows):
            break
        open_rows = rows[label[rows] != label[rows + apart]]
        differ = sketch[open_rows] ^ sketch[open_rows + apart]
        differ = np.bitwise_count((differ | (differ >> _U64(1))) & ones).sum(axis=1)
        near = open_rows[differ <= (1 - LEAST_AGREEMENT) * len(_HASHES)]
        if len(near):
            pairs += zip(near.tolist(), (near + apart).tolist(), strict=True)
            label = _merged(label, near, near + apart)
    return pairs


def agreeing_sketches(sketch: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links (row, earlier found row) that hold together all rows that agree well."""
    left, ones = np.arange(len(sketch)), _U64(0x5555555555555555)
    found_a, found_b = [left[:0]], [left[:0]]
    while len(left):
        reached, left = [left[0]], left[1:]
        # Each row reached looks only at those that none has reached yet.
        while reached and len(left):
            row = reached.pop()
            differ = sketch[left] ^ sketch[row]
            differ = np.bitwise_count((differ | (differ >> _U64(1))) & ones).sum(axis=1)
            near = differ <= (1 - LEAST_AGREEMENT) * len(_HASHES)
            found_a.append(left[near])
            found_b.append(np.full(near.sum(), row))
            reached += left[near].tolist()
            left = left[~near]
    return np.concatenate(found_a), np.concatenate(found_b)


def _merged(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The labels once the groups of each a and b are one."""
    touched, at = np.unique(np.concatenate([label[a], label[b]]), return_inverse=True)
    joined = local_components(len(touched), at[:len(a)], at[len(a):])
    target = np.arange(len(label))
    target[touched] = touched[joined]
    return target[label]


def _families(classes: DataFrame) -> DataFrame:
    """node and component: groups of classes within which all links lie."""
    order = F.explode(F.sequence(F.lit(0), F.lit(ORDERS - 1))).alias("tree")
    size = 4 * DEPTH
    rows = classes.select("id", "signature", "sketch", order).select(
        "tree", F.expr(f"substring(signature, tree * {size} + 1, {size})").alias("prefix"), "id", "sketch")
    sorted_rows = rows.repartitionByRange("tree", "prefix", "id").sortWithinPartitions("tree", "prefix", "id")

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        part = pa.Table.from_batches(held)
        ids = part["id"].to_numpy()
        prefix = np.frombuffer(b"".join(part["prefix"].to_pylist()), dtype=">u4").reshape(-1, DEPTH)
        sketch = np.frombuffer(b"".join(part["sketch"].to_pylist()), dtype=_U64).reshape(-1, 2)
        pairs = np.array(linked_neighbours(part["tree"].to_numpy(), prefix.astype(np.uint32), sketch),
                         dtype=np.int64).reshape(-1, 2)
        yield pa.RecordBatch.from_arrays([pa.array(ids[pairs[:, 0]]), pa.array(ids[pairs[:, 1]])],
                                         names=["a", "b"])

    def crowded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in cells(batches, ["region"]):
            ids = cell["id"].to_numpy()
            sketch = np.frombuffer(b"".join(cell["sketch"].to_pylist()), dtype=_U64).reshape(-1, 2)
            a, b = agreeing_sketches(sketch)
            yield pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b])], names=["a", "b"])

    schema = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.LongType())])
    # Rows that share the longest prefix with more than a region holds may lie too far apart above.
    regions = rows.select(F.xxhash64("tree", "prefix").alias("region"), "id", "sketch")
    return connected_components(map_arrow(sorted_rows, candidates, schema).union(
        map_arrow(in_cells(regions, ["region"], "id", more_than=REGION_ROWS), crowded, schema)))


def exact_links(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of sets with 100 * intersection >= percent * union, by shared members."""
    n, sizes = len(sets), np.array([len(s) for s in sets])
    flat, owner = np.concatenate(sets), np.repeat(np.arange(n), sizes)
    order = np.argsort(flat, kind="stable")
    owners = owner[order]
    starts = np.flatnonzero(np.concatenate([[True], np.diff(flat[order]) != 0]))
    lengths = np.diff(np.append(starts, len(flat)))
    member = np.empty(len(flat), dtype=np.int64)
    member[order] = np.repeat(np.arange(len(starts)), lengths)
    found_a, found_b = [], []
    for i, (a, b) in enumerate(zip(np.cumsum(sizes) - sizes, np.cumsum(sizes), strict=True)):
        own = member[a:b]
        own = own[lengths[own] > 1]
        n_each = lengths[own]
        at = np.arange(n_each.sum()) + np.repeat(starts[own] - np.cumsum(n_each) + n_each, n_each)
        shared = np.bincount(owners[at], minlength=n)[i + 1:]
        hit = np.flatnonzero(100 * shared >= percent * (sizes[i] + sizes[i + 1:] - shared)) + i + 1
        found_a.append(np.full(len(hit), i))
        found_b.append(hit)
    return np.concatenate(found_a), np.concatenate(found_b)


def _place(doc_id: str, text_hash: Column) -> Column:
    """Identifier and text of a row as one key; as fields of a struct, null identifiers are equal."""
    return F.struct(F.col(doc_id).cast("long").alias("doc_id"), text_hash.alias("text_hash"))


def _true_links(docs: DataFrame, members: DataFrame, doc_id: str, text: str, percent: int) -> DataFrame:
    """Links (a, b) that hold the components of the truly similar sets of each family together."""
    texts = docs.select(_place(doc_id, F.xxhash64(text)).alias("place"), F.col(text).alias("text"))
    # Rows equal in identifier and text are one text here.
    once = texts.join(members, "place").groupBy("place").agg(
        *[F.any_value(c).alias(c) for c in ("id", "family", "n_shingles", "text")]).drop("place")
    rows = in_cells(once, ["family"], "id", weight="n_shingles")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in cells(batches, ["family"]):
            ids, first = np.unique(cell["id"].to_numpy(), return_index=True)
            block = cell["block"].to_numpy()[first]
            sets = shingle_sets(cell["text"].take(pa.array(first)))
            a, b = exact_links(sets, percent)
            if cell["row_block"][0].as_py() != cell["column_block"][0].as_py():
                across = block[a] != block[b]
                a, b = a[across], b[across]
            root = local_components(len(ids), a, b)
            joined = np.flatnonzero(root != np.arange(len(ids)))
            yield pa.RecordBatch.from_arrays([pa.array(ids[joined]), pa.array(ids[root[joined]])],
                                             names=["a", "b"])

    schema = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.LongType())])
    return map_arrow(rows, compare, schema)


def near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                percent: int = 75) -> DataFrame:
    """doc_id, text_hash, n_shingles, component_id and kept for every row.

    ``component_id`` is the smallest identifier reachable by links, or null if none of
    these rows has one.  One row with that identifier is kept.
    """
    prints = store(fingerprints(docs, doc_id, text).withColumn("row", F.monotonically_increasing_id()),
                   "fingerprints")
    # Numbered in order of their first rows, so that a component's smallest class has its first row.
    first = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash", "row")
    classes = store(prints.where("n_shingles > 0").groupBy("digest", "n_shingles").agg(
        F.min(F.struct(first.alias("first"), "signature", "sketch")).alias("one"))
        .select("digest", "n_shingles", "one.*").orderBy("first")
        .withColumn("id", F.monotonically_increasing_id()), "shingle-sets")
    families = _families(classes).withColumnsRenamed({"node": "id", "component": "family"})
    members = classes.select("id", "n_shingles", _place("first.doc_id", F.col("first.text_hash")).alias("place")).join(
        families, "id")
    links = connected_components(_true_links(docs, members, doc_id, text, percent))
    heads = links.join(classes.select(F.col("id").alias("component"), F.col("first").alias("head")), "component")
    found = classes.join(heads.select(F.col("node").alias("id"), "head"), "id", "left").select(
        "digest", "n_shingles", F.coalesce("head", "first").alias("head"))
    return prints.select("doc_id", "text_hash", "n_shingles", "digest", "row").join(
        found, ["digest", "n_shingles"], "left").select(
        "doc_id", "text_hash", "n_shingles",
        F.when(F.col("head").isNull(), F.col("doc_id")).otherwise(F.col("head.doc_id")).alias("component_id"),
        F.coalesce(F.col("head.row") == F.col("row"), F.lit(True)).alias("kept"))


def drop_near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, one document of each group of near copies."""
    kept = store(near_copies(docs, doc_id, text).groupBy(_place("doc_id", F.col("text_hash")).alias("_place"))
                 .agg(F.bool_or("kept").alias("kept"), F.sum(F.when(F.col("n_shingles") > 0, 1)).alias("alike"))
                 .where("kept"), "kept")
    place = _place(doc_id, F.xxhash64(text))
    repeated = kept.where("alike > 1")
    single = docs.join(kept.where("alike is null or alike = 1"), place == F.col("_place"), "left_semi")
    if repeated.isEmpty():
        return single
    row = F.struct(*[F.col(c) for c in docs.columns])
    one = (docs.select(place.alias("_place"), row.alias("_row")).join(repeated, "_place", "left_semi")
           .groupBy("_place").agg(F.any_value("_row").alias("_row")))
    return single.unionByName(one.select(*[F.col("_row")[c].alias(c) for c in docs.columns]))
