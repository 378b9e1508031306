"""Compact codes for vectors: each part of a vector becomes the number of a codebook entry.

Vectors are cut into equal parts, and each part position has its own codebook,
refined over a few rounds: parts choose their nearest entry, and entries move
to the mean of the parts that chose them. All numbers are integers, so results
do not depend on the order in which Spark adds them up.

Most parts keep their entry from round to round, and a bound proves it without
comparing all entries. When a part is compared with all of them, it notes the
distance of the second nearest and the round, its stamp. Codebooks of all
rounds are kept. Later no other entry can be nearer than that distance less the
way which any of them has come since the stamp. That way is taken in a straight
line from the entry of the stamped round to today's: the norm of the summed
moves, never more than the sum of their norms, and often far less. Only parts
whose own entry is not nearer than this bound are compared with all entries
again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentry.llm.shared import checkpointed

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
LARGEST = 1 << 20  # integers beyond it count as it; squared distances then stay exact in doubles
ROWS_AT_ONCE = 2000

_STATE = "id long, label int, vector array<int>, chosen binary, bounds binary, stamps binary, error long"


def nearest(parts: np.ndarray, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry to each part, the first of equals, and the distance of the second nearest."""
    apart = ((parts * parts).sum(1)[:, None] - 2 * (parts @ codebook.T)) + (codebook * codebook).sum(1)
    chosen = apart.argmin(1)
    if len(codebook) == 1:
        return chosen, np.full(len(parts), np.inf)
    return chosen, np.sqrt(np.maximum(np.partition(apart, 1, axis=1)[:, 1], 0))


def reassign(parts: np.ndarray, history: list[np.ndarray], chosen: np.ndarray, bounds: np.ndarray,
             stamps: np.ndarray) -> int:
    """Give parts of one position their nearest entry in the last codebook, in place; returns how many were rescanned.

    ``bounds`` holds the distance of the second nearest entry in the codebook
    that ``stamps`` names; stamp -1 marks parts that were never compared.
    """
    now = history[-1]
    unsure = stamps < 0
    for stamp in np.unique(stamps[~unsure]):
        held = np.flatnonzero(stamps == stamp)
        moved = np.sqrt(((now - history[stamp]) ** 2).sum(1))
        first = int(moved.argmax())
        # The way of the entries other than the part's own.
        others = np.where(chosen[held] == first, np.delete(moved, first).max(initial=0), moved[first])
        own = np.sqrt(((parts[held] - now[chosen[held]]) ** 2).sum(1))
        # A margin for rounding in square roots; ties are compared anew.
        unsure[held] = own * (1 + 1e-9) >= bounds[held] - others * (1 + 1e-9)
    rows = np.flatnonzero(unsure)
    chosen[rows], bounds[rows] = nearest(parts[rows], now)
    stamps[rows] = len(history) - 1
    return len(rows)


def _assign(history: list[list[np.ndarray]]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = history[-1]
        for whole in batches:
            for begin in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(begin, ROWS_AT_ONCE)
                n = batch.num_rows
                vectors = np.asarray(batch["vector"].flatten(), np.float64).reshape(n, len(books), -1)
                chosen, bounds, stamps = (
                    np.frombuffer(b"".join(batch[name].to_pylist()), kind).reshape(n, -1).T.copy()
                    for name, kind in (("chosen", np.uint8), ("bounds", np.float64), ("stamps", np.int8)))
                error = np.zeros(n)
                for part, book in enumerate(books):
                    reassign(vectors[:, part], [x[part] for x in history], chosen[part], bounds[part], stamps[part])
                    error += ((vectors[:, part] - book[chosen[part]]) ** 2).sum(1)
                state = [pa.array([row.tobytes() for row in np.ascontiguousarray(x.T)], pa.binary()) for x in (chosen, bounds, stamps)]
                yield pa.RecordBatch.from_arrays(
                    [batch["id"], batch["label"], batch["vector"], *state, pa.array(error.astype(np.int64))],
                    ["id", "label", "vector", "chosen", "bounds", "stamps", "error"])
    return run


def _sum_parts(parts: int):
    """For each part position and entry, how many parts chose it and the sum of their components."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = np.asarray(batch["vector"].flatten(), np.int64).reshape(batch.num_rows, parts, -1)
            chosen = np.frombuffer(b"".join(batch["chosen"].to_pylist()), np.uint8).reshape(-1, parts)
            for part in range(parts):
                entries, of = np.unique(chosen[:, part], return_inverse=True)
                sums = np.zeros((len(entries), vectors.shape[2]), np.int64)
                np.add.at(sums, of, vectors[:, part])
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([part] * len(entries), pa.int32()), "entry": pa.array(entries, pa.int32()),
                    "n": np.bincount(of), "sums": pa.array([*sums], pa.list_(pa.int64()))})
    return run


def _moved(books: list[np.ndarray], state: DataFrame) -> list[np.ndarray]:
    """Entries at the mean of their parts, rounded down; the sums are one row per part position and entry."""
    width = books[0].shape[1]
    sums = (state.select("vector", "chosen").mapInArrow(_sum_parts(len(books)), "part int, entry int, n long, sums array<long>")
            .groupBy("part", "entry").agg(F.sum("n").alias("n"), *(F.sum(F.col("sums")[k]).alias(f"s{k}") for k in range(width))))
    books = [x.copy() for x in books]
    for row in sums.collect():
        books[row.part][row.entry] = [row[f"s{k}"] // row.n for k in range(width)]
    return books


def compress(rows: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE,
             id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks: an array of part, entry and component.

    One row per vector: ``vec_id``, ``label``, ``codes`` (binary, one byte per
    part) and ``error`` (its squared distance from the entries it was given).
    Components are multiplied by ``scale`` and rounded down. Codebooks start
    from the vectors with the smallest ids, ``entries`` of them or all there are
    (at most 256); among rows with one id the smaller vector comes first, and
    rows without an id come last.

    Left out are vectors that are null or empty, hold null or non-finite
    numbers, or have another length than the first kept vector. A length that
    ``parts`` does not divide raises an error. An empty table gives no rows.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a code is one byte: entries must lie between 1 and 256")
    spark = rows.sparkSession
    wide = F.col(vector_col).cast("array<double>")
    whole = F.forall("wide", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    limited = F.transform("wide", lambda x: F.floor(F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), x * scale))).cast("int"))
    kept = (rows.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("int").alias("label"), wide.alias("wide"))
            .where((F.size("wide") > 0) & whole).select("id", "label", limited.alias("vector")))
    order = [F.col("id").asc_nulls_last(), "vector"]
    first = kept.orderBy(*order).select("vector").first()
    if first is None:
        return kept.select(F.col("id").alias("vec_id"), "label", F.lit(b"").alias("codes"), F.lit(0).cast("long").alias("error")), np.zeros((parts, 0, 0), np.int64)
    length = len(first.vector)
    if length % parts:
        raise ValueError(f"vectors of {length} numbers cannot be cut into {parts} equal parts")
    kept = kept.where(F.size("vector") == length)
    start = np.array([r.vector for r in kept.orderBy(*order).select("vector").limit(entries).collect()], np.float64)
    history = [list(start.reshape(len(start), parts, -1).transpose(1, 0, 2))]

    state = kept.select("*", F.lit(bytes(parts)).alias("chosen"), F.lit(bytes(8 * parts)).alias("bounds"),
                        F.lit(b"\xff" * parts).alias("stamps"))
    for _ in range(rounds):
        state = checkpointed(state.mapInArrow(_assign(history), _STATE))
        history.append(_moved(history[-1], state))
    state = state.mapInArrow(_assign(history), _STATE)
    return (state.select(F.col("id").alias("vec_id"), "label", F.col("chosen").alias("codes"), "error"),
            np.array(history[-1]).astype(np.int64))
