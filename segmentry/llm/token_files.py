"""Compact files of token ids, in order of document.

Documents are sorted by id over all files. Each row of the files is a segment
of consecutive documents. Its ids are replaced by their rank in the segment,
the most frequent first, and a rank takes one to four whole bytes. The numbers
of bytes stand apart, four to a control byte, so a reader finds every rank by
looking up tables instead of testing bits. The segment carries its own list of
ids by rank and so can be read alone.

The files are Parquet: Spark writes and reads them on any store, and a lost
executor leaves no half-written file behind.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from segmentry.llm.encoding import encoded_texts, id_bytes, tokenizer_path

SEGMENT_TOKENS = 2_000_000

_SEGMENTS = ("part int, segment int, n_tokens long, doc_ids array<long>, doc_tokens array<long>,"
             " ids_by_rank binary, control binary, data binary")
_IDS = "doc_id long, start long, n_tokens long, ids binary"

# Bytes of each of the four ranks that a control byte describes.
_SIZES = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1


def pack(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """Ids by rank, control bytes and data bytes."""
    counts = np.bincount(ids)
    by_rank = np.argsort(-counts, kind="stable")[:np.count_nonzero(counts)]
    rank = np.empty(len(counts), "<u4")
    rank[by_rank] = np.arange(len(by_rank))
    ranks = rank[ids]
    sizes = 1 + (ranks >= 1 << 8).astype(np.uint8) + (ranks >= 1 << 16) + (ranks >= 1 << 24)
    control = np.zeros(-(-len(ids) // 4) * 4, np.uint8)
    control[:len(ids)] = sizes - 1
    control = (control.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(1, dtype=np.uint8)
    data = ranks.view(np.uint8).reshape(-1, 4)[np.arange(4) < sizes[:, None]]
    return by_rank.astype("<u4").tobytes(), control.tobytes(), data.tobytes()


def unpack(ids_by_rank: bytes, control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ids that `pack` was given."""
    sizes = _SIZES[np.frombuffer(control, np.uint8)].ravel()[:n]
    ends = np.cumsum(sizes)
    data = np.concatenate([np.frombuffer(data, np.uint8), np.zeros(3, np.uint8)])
    ranks = np.zeros(n, np.uint32)
    for k in range(int(sizes.max(initial=0))):
        ranks |= np.where(sizes > k, data[ends - sizes + k], 0).astype(np.uint32) << np.uint32(8 * k)
    return np.frombuffer(ids_by_rank, "<u4")[ranks]


def _write_segments(path: str, end_id: int, segment_tokens: int):
    def segment(number: int, held: list) -> pa.RecordBatch:
        ids = np.concatenate([x[1] for x in held])
        table, control, data = pack(ids)
        return pa.RecordBatch.from_pydict({
            "part": pa.array([TaskContext.get().partitionId()], pa.int32()),
            "segment": pa.array([number], pa.int32()), "n_tokens": [len(ids)],
            "doc_ids": pa.array([[d for x in held for d in x[0]]], pa.list_(pa.int64())),
            "doc_tokens": [np.concatenate([x[2] for x in held])],
            "ids_by_rank": [table], "control": [control], "data": [data]})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, total, number = [], 0, 0
        for part, ids, bounds in encoded_texts(batches, path, end_id):
            held.append((part["doc_id"].to_pylist(), ids, np.diff(bounds)))
            total += len(ids)
            if total >= segment_tokens:
                yield segment(number, held)
                held, total, number = [], 0, number + 1
        if held:
            yield segment(number, held)
    return run


def write_tokens(docs: DataFrame, path: str, tokenizer: str | None = None, end_id: int = 2,
                 id_col: str = "doc_id", text_col: str = "text",
                 segment_tokens: int = SEGMENT_TOKENS) -> None:
    """Encode every text, append ``end_id`` and write the ids to ``path``.

    ``path`` must not exist yet. A null text counts as empty. Rows without an
    id come first, and rows with equal ids stay side by side in no fixed order.
    """
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
     .repartitionByRange(partitions, "doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(_write_segments(tokenizer or tokenizer_path(), end_id, segment_tokens), _SEGMENTS)
     .write.parquet(path))


def _read_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            x = {name: batch[name][row] for name in batch.schema.names}
            ids = unpack(*(x[k].as_py() for k in ("ids_by_rank", "control", "data", "n_tokens")))
            bounds = np.concatenate([[0], np.cumsum(np.asarray(x["doc_tokens"].values))]).astype(np.int64)
            yield pa.RecordBatch.from_pydict({
                "doc_id": x["doc_ids"].values, "start": bounds[:-1] + x["before"].as_py(),
                "n_tokens": np.diff(bounds), "ids": id_bytes(ids, bounds)})


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents of token files.

    One row per document: ``doc_id``, ``start`` (ids of all documents before
    it), ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers).
    """
    segments = spark.read.parquet(path)
    # One row per written partition, so this ordering stays small.
    parts = segments.groupBy("part").agg(F.sum("n_tokens").alias("tokens")).withColumn(
        "before_part", F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens")).drop("tokens")
    places = segments.select("part", "segment", "n_tokens").join(parts, "part").select(
        "part", "segment", (F.col("before_part") - F.col("n_tokens") + F.sum("n_tokens").over(
            Window.partitionBy("part").orderBy("segment"))).alias("before"))
    return segments.join(F.broadcast(places), ["part", "segment"]).mapInArrow(_read_segments, _IDS)
