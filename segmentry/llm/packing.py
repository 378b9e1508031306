"""Packing of documents into token sequences of one length.

Every document's ids are cut into whole sequences and a tail. Tails are sorted
into length classes. All combinations of a few classes that fill a sequence
are listed, and non-negative least squares finds how often to repeat each so
that the tails used match the tails there are. What rounding leaves over is
packed greedily: cut to fill the small gaps of the planned sequences, then laid
end to end.

Tasks read their share of the documents in shards and plan each shard by its
own lengths, so nothing is shuffled and memory does not grow with the corpus.
Only the last sequence of a shard can need padding.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentry.llm.encoding import encoded_texts, id_bytes, tokenizer_path

LENGTH = 1024
SHARD_TOKENS = 4_000_000
CLASSES = 32
MOST_TAILS = 4  # in one planned sequence

_PIECES = ("doc_id long, start long, length long, doc_tokens long, sequence_id long,"
           " offset long, ids binary")


@lru_cache
def combinations(classes: int = CLASSES, most: int = MOST_TAILS) -> np.ndarray:
    """Every way to fill a sequence with up to ``most`` tails: a column of counts by class."""
    found: list[list[int]] = []

    def extend(chosen: list[int], left: int) -> None:
        if left == 0:
            found.append(chosen)
        elif len(chosen) < most:
            for size in range(min(left, chosen[-1] if chosen else left), 0, -1):
                extend([*chosen, size], left - size)

    extend([], classes)
    out = np.zeros((classes, len(found)))
    for column, sizes in enumerate(found):
        np.add.at(out[:, column], np.array(sizes) - 1, 1)
    return out


def least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The x >= 0 with the smallest ``|a x - b|``, by the active set method."""
    x = np.zeros(a.shape[1])
    active = np.zeros(len(x), bool)
    for _ in range(3 * len(x)):
        slope = np.where(active, -np.inf, a.T @ (b - a @ x))
        if slope.max() <= 1e-8 * max(1.0, np.abs(b).max()):
            break
        active[slope.argmax()] = True
        while active.any():
            best = np.zeros(len(x))
            best[active] = np.linalg.lstsq(a[:, active], b, rcond=None)[0]
            below = active & (best <= 1e-12)
            if not below.any():
                x = best
                break
            step = np.min(x[below] / np.maximum(x[below] - best[below], 1e-300))
            x += step * (best - x)
            active &= x > 1e-12
            x[~active] = 0
    return x


def plan(tails: np.ndarray, length: int = LENGTH) -> list[list[int]]:
    """Groups of tails (by index) that fit one sequence each; some tails stay out."""
    classes = -(-tails * CLASSES // length)
    waiting = {c: list(np.flatnonzero(classes == c)) for c in np.unique(classes)}
    table = combinations()
    repeats = least_squares(table, np.bincount(classes, minlength=CLASSES + 1)[1:].astype(float))
    groups = []
    for column in np.argsort(-repeats):
        sizes = np.repeat(np.arange(1, CLASSES + 1), table[:, column].astype(int))
        for _ in range(int(repeats[column])):
            need, counts = np.unique(sizes, return_counts=True)
            if any(len(waiting.get(c, ())) < n for c, n in zip(need, counts, strict=True)):
                break
            groups.append([waiting[c].pop() for c in sizes])
    return groups


def pack(sizes: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """Pieces of documents of the given sizes: rows of document, start, length, sequence, offset."""
    whole, tails = sizes // length, sizes % length
    doc = np.repeat(np.arange(len(sizes)), whole)
    number = np.arange(len(doc)) - np.repeat(np.cumsum(whole) - whole, whole)
    full = np.stack([doc, number * length, np.full(len(doc), length), np.arange(len(doc)), np.zeros(len(doc), int)], 1)

    some = np.flatnonzero(tails)
    groups = [[int(some[i]) for i in group] for group in plan(tails[some], length)]
    planned = {i for group in groups for i in group}
    # What is left to lay out: document, start, length.
    rest = [(int(i), int(sizes[i] - tails[i]), int(tails[i])) for i in some if i not in planned]
    pieces, sequence, at = [], len(doc), 0
    while at < len(groups) or rest:
        filled = 0
        for i in groups[at] if at < len(groups) else ():
            pieces.append((i, sizes[i] - tails[i], tails[i], sequence, filled))
            filled += int(tails[i])
        at += 1
        while filled < length:
            if not rest:
                if at >= len(groups):
                    break
                rest = [(i, int(sizes[i] - tails[i]), int(tails[i])) for i in groups.pop()]
            i, start, size = rest.pop()
            used = min(size, length - filled)
            pieces.append((i, start, used, sequence, filled))
            filled += used
            if used < size:
                rest.append((i, start + used, size - used))
        sequence += 1
    return np.concatenate([full, np.array(pieces, int).reshape(-1, 5)])


def _pack_shards(path: str, end_id: int, length: int, shard_tokens: int):
    def shard(held: list, first: int) -> tuple[pa.Table, int]:
        docs = [d for x in held for d in x[0]]
        sizes = np.concatenate([x[2] for x in held])
        pieces = pack(sizes, length)
        pieces = pieces[np.lexsort((pieces[:, 1], pieces[:, 0]))]
        doc, start, size, sequence, offset = pieces.T
        # In order of document and start, pieces follow each other like the ids.
        ids = id_bytes(np.concatenate([x[1] for x in held]), np.concatenate([[0], np.cumsum(size)]))
        held.clear()  # the ids are copied; the caller starts anew
        return pa.table({
            "doc_id": pa.array(docs, pa.int64()).take(pa.array(doc)), "start": start, "length": size,
            "doc_tokens": sizes[doc], "sequence_id": sequence + first, "offset": offset, "ids": ids,
        }), first + int(sequence.max()) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, total = [], 0
        first = TaskContext.get().partitionId() << 40
        for part, ids, bounds in encoded_texts(batches, path, end_id):
            held.append((part["doc_id"].to_pylist(), ids, np.diff(bounds)))
            total += len(ids)
            if total >= shard_tokens:
                table, first = shard(held, first)
                yield from table.to_batches(max_chunksize=10_000)
                del table
                total = 0
        if held:
            yield from shard(held, first)[0].to_batches(max_chunksize=10_000)
    return run


def pack_documents(docs: DataFrame, tokenizer: str | None = None, end_id: int = 0, length: int = LENGTH,
                   id_col: str = "doc_id", text_col: str = "text",
                   shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Encode every text, append ``end_id`` and lay all ids out in sequences.

    One row per piece: ``doc_id``, ``start`` (its document's ids before it),
    ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence and
    ``ids`` (little-endian unsigned 32-bit integers). Pieces fill a sequence
    from 0 without gaps.

    A null text counts as empty and yields its end id alone. Rows are packed
    one by one: repeated rows and rows without an id are packed as well.
    """
    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
            .mapInArrow(_pack_shards(tokenizer or tokenizer_path(), end_id, length, shard_tokens), _PIECES))
