"""Near-duplicate embeddings by iterative quantisation and Hamming tables.

A rotation is learnt on a bounded sample so that the signs of the rotated
principal components lose little and split the vectors evenly. The signs form
a code, cut into parts; each part is the key of one table. Vectors that are
close differ in few bits, so some of their parts are equal and they meet in an
entry of that table, where their own vectors are compared.

Links are never written out as pairs. An entry yields, for each vector with
links, how many they are and one vector that they lead to. A pair that meets in
several tables counts in the first of them only, so the sums are right. Large
entries are cut into blocks, and each pair of blocks is compared on its own.

Pairs near the threshold can miss each other in every table. For directions
drawn at random, which no code can fit, about 2 % of the pairs at a cosine of
0.9 do with the default tables, and fewer above it. ``part_bits=0`` puts all
vectors into one entry: every pair is compared, at a cost that grows with the
square of their number. For very large tables take longer parts and more tables.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from segmentry.llm.components import connected_components
from segmentry.llm.shared import checkpointed

SAMPLE_ROWS = 20_000  # vectors that the rotation is learnt from
BLOCK_ROWS = 2048  # vectors of one entry compared with as many others in one task
ROWS_AT_ONCE = 256


def _unit_rows(column: pa.Array, width: int) -> np.ndarray:
    """Vectors scaled to length one; those of another width are cut or filled with zeros."""
    sizes = np.asarray(column.value_lengths(), np.int64)
    row = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    kept = place < width
    out = np.zeros((len(sizes), width))
    out[row[kept], place[kept]] = np.asarray(column.flatten(), np.float64)[kept]
    for scale in (np.abs(out).max(1, initial=0), None):  # the largest number first, so that no square overflows
        scale = np.linalg.norm(out, axis=1) if scale is None else scale
        out /= np.where(scale > 0, scale, 1)[:, None]
    return out


def learn_rotations(sample: np.ndarray, bits: int, rounds: int = 30) -> tuple[np.ndarray, np.ndarray]:
    """Mean and projection whose signs are the code of a vector.

    Codes longer than the vectors take further rotations, learnt from other starts.
    """
    rng = np.random.default_rng(0)
    mean = sample.mean(0)
    _, axes = np.linalg.eigh(np.atleast_2d(np.cov((sample - mean).T)))
    axes = axes[:, ::-1][:, :bits]
    data = (sample - mean) @ axes
    learnt = [np.empty((len(mean), 0))]
    for _ in range(0, bits, axes.shape[1] or 1):
        rotation = np.linalg.qr(rng.normal(size=(axes.shape[1],) * 2))[0]
        for _ in range(rounds):
            left, _, right = np.linalg.svd(np.where(data @ rotation >= 0, 1.0, -1.0).T @ data)
            rotation = (left @ right).T
        learnt.append(axes @ rotation)
    return mean, np.concatenate(learnt, 1)[:, :bits]


def _codes(mean: np.ndarray, projection: np.ndarray, part_bits: int, tables: int):
    """Each vector's key in every table."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = (_unit_rows(batch["vector"], len(mean)) - mean) @ projection >= 0
            keys = bits.reshape(len(bits), tables, part_bits) @ (1 << np.arange(part_bits))
            ends = pa.array(np.arange(len(bits) + 1, dtype=np.int32) * tables)
            yield batch.append_column("keys", pa.ListArray.from_arrays(ends, pa.array(keys.ravel().astype(np.int32))))
    return run


def join_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give the groups of nodes that links ``a``-``b`` connect one root each, the smallest."""
    while len(a):
        a, b = root[a], root[b]
        apart = a != b
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root[:] = root[root]


def _links(threshold: float):
    """For each vector with links in two blocks of an entry, their number and where they lead."""
    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        first = table.slice(0, 1).select(["size", "part", "low", "high"]).to_pylist()[0]
        ids, times, block = (np.asarray(table[x]) for x in ("id", "times", "block"))
        vectors = _unit_rows(table["vector"].combine_chunks(), first["size"])
        earlier = np.asarray(table["keys"].combine_chunks().flatten()).reshape(len(ids), -1)[:, :first["part"]]
        left, right = np.flatnonzero(block == first["low"]), np.flatnonzero(block == first["high"])
        root, links = np.arange(len(ids)), np.zeros(len(ids), np.int64)
        for begin in range(0, len(left) if len(right) else 0, ROWS_AT_ONCE):
            rows = left[begin:begin + ROWS_AT_ONCE]
            a, b = np.nonzero(vectors[rows] @ vectors[right].T >= threshold)
            a, b = rows[a], right[b]
            if first["low"] == first["high"]:
                a, b = a[a < b], b[a < b]
            new = ~(earlier[a] == earlier[b]).any(1)
            a, b = a[new], b[new]
            np.add.at(links, a, times[b])
            np.add.at(links, b, times[a])
            join_roots(root, a, b)
        found = np.flatnonzero(links)
        return pa.table({"a": ids[found], "b": ids[root[found]], "links": links[found]})
    return run


def near_duplicates(rows: DataFrame, threshold: float = 0.9, id_col: str = "vec_id", vector_col: str = "embedding",
                    part_bits: int = 10, tables: int = 16) -> DataFrame:
    """Vectors with a cosine of ``threshold`` or more to each other.

    One row per input row: ``vec_id``, ``n_links`` (other vectors linked with
    it) and ``component_id`` (the smallest id that links lead to, its own
    included). Vectors link only with others of their length; those that are
    null, empty, all zero or hold null or non-finite numbers link with nothing.
    Rows that share an id share its links: the most that one of them has, and
    the smallest component. Rows without an id are left out.
    """
    kind = rows.schema[vector_col].dataType
    narrow = isinstance(kind, ArrayType) and isinstance(kind.elementType, FloatType)
    base = rows.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"),
        F.col(vector_col).cast("array<float>" if narrow else "array<double>").alias("vector"))
    largest = F.array_max(F.transform("vector", F.abs))
    usable = base.where(~F.exists("vector", F.isnull) & (largest > 0) & (largest < float("inf")))

    # Exact copies count through one of them.
    usable = usable.select("*", F.xxhash64("vector").alias("same"), F.xxhash64(F.lit(1), "vector").alias("too"))
    distinct = checkpointed(usable.groupBy("same", "too").agg(
        F.min("id").alias("id"), F.first("vector").alias("vector"), F.count("*").alias("times")))
    sizes = distinct.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    alone = base.select(F.col("id").alias("vec_id"), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    if sizes is None:
        return alone

    # A node is one distinct vector, named by the smallest id that has it.
    bits = part_bits * tables
    mean, projection = np.zeros(sizes["size"]), np.zeros((sizes["size"], bits))
    if bits and sizes["count"] > 1:
        sample = distinct.where(F.size("vector") == sizes["size"]).orderBy(F.xxhash64("id"), "same").limit(
            SAMPLE_ROWS).select("vector").toArrow()
        mean, projection = learn_rotations(_unit_rows(sample["vector"].combine_chunks(), sizes["size"]), bits)
    vectors = distinct.select("id", "times", "vector")
    coded = checkpointed(vectors.mapInArrow(
        _codes(mean, projection, part_bits, tables),
        f"id long, times long, vector {'array<float>' if narrow else 'array<double>'}, keys array<int>"))

    entry = ["size", "part", "key"]
    entries = coded.select("*", F.size("vector").alias("size"), F.posexplode("keys").alias("part", "key"))
    # Only entries beyond one block: at most tables * 2 ** part_bits for each length of vectors.
    large = entries.groupBy(entry).agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks")).where("blocks > 1")
    blocks = F.coalesce("blocks", F.lit(1))
    sides = (entries.join(F.broadcast(large), entry, "left")
             .withColumn("block", F.pmod(F.xxhash64("id"), blocks))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
             .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")))
    links = checkpointed(sides.groupBy(*entry, "low", "high").applyInArrow(_links(threshold), "a long, b long, links long"))
    groups = connected_components(links.select("a", "b")).withColumnRenamed("node", "id")
    counts = links.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))

    classes = (distinct.select("same", "too", "id", "times").join(groups, "id", "left").join(counts, "id", "left")
               .select("same", "too", (F.coalesce("links", F.lit(0)) + F.col("times") - 1).alias("n_links"),
                       F.coalesce("component", "id").alias("component_id")))
    found = usable.select("id", "same", "too").join(classes, ["same", "too"]).groupBy("id").agg(
        F.max("n_links").alias("n_links"), F.min("component_id").alias("component_id"))
    return alone.select(F.col("vec_id").alias("id")).join(found, "id", "left").select(
        F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"))
