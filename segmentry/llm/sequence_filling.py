"""Packing of documents into as few token sequences as possible.

Documents stay whole wherever they can. Only one longer than a sequence is
cut: its last pieces fill sequences of their own and its first piece takes the
rest. What remains is bin packing.

Open sequences are counted by the gap left in them. Each piece goes to the gap
for which the sum of the squares of these counts ends up smallest. So no gap
piles up: a piece either closes a gap exactly, or turns a frequent gap into a
rare one. A new sequence starts only when no gap is wide enough, and the
longest pieces are placed first.

A task packs its documents in groups, so nothing is shuffled and memory does
not grow with the corpus. A group leaves room in its last few sequences only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentry.llm.encoding import encoded_texts, id_bytes, tokenizer_path

LENGTH = 1024
GROUP_TOKENS = 8_000_000

_PIECES = "doc_id long, piece int, start long, length long, sequence_id long, offset long, ids binary"


def place(sizes: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of pieces of 1 to ``length`` tokens."""
    sequence, offset = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
    open_by_gap: list[list[int]] = [[] for _ in range(length + 1)]
    counts = np.zeros(length + 1)
    started = 0
    for piece in np.argsort(-sizes, kind="stable"):
        size = int(sizes[piece])
        # Half the change in the sum of squares; a closed gap is not counted again.
        change = counts[:length + 1 - size] - counts[size:] + 1
        change[0] -= 0.5
        change[counts[size:] == 0] = np.inf
        left = int(change.argmin())
        if change[left] < np.inf:
            gap = left + size
            sequence[piece] = open_by_gap[gap].pop()
            counts[gap] -= 1
        else:
            gap, left = length, length - size
            sequence[piece] = started
            started += 1
        offset[piece] = length - gap
        if left:
            open_by_gap[left].append(int(sequence[piece]))
            counts[left] += 1
    return sequence, offset


def cut(sizes: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, number and length of every piece; all but a document's first piece are full."""
    pieces = -(-sizes // length)
    doc = np.repeat(np.arange(len(sizes)), pieces)
    number = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    return doc, number, np.where(number == 0, (sizes - (pieces - 1) * length)[doc], length)


def _fill(path: str, end_id: int, length: int, group_tokens: int):
    def group(held: list, first: int) -> tuple[pa.Table, int]:
        doc, number, size = cut(np.concatenate([x[2] for x in held]), length)
        sequence, offset = place(size, length)
        bounds = np.concatenate([[0], np.cumsum(size)])
        begins = bounds[:-1][number == 0]
        return pa.table({
            "doc_id": pa.concat_arrays([x[0] for x in held]).take(pa.array(doc)),
            "piece": number.astype(np.int32), "start": bounds[:-1] - begins[doc], "length": size,
            "sequence_id": sequence + first, "offset": offset,
            "ids": id_bytes(np.concatenate([x[1] for x in held]), bounds),
        }), first + int(sequence.max()) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, total = [], 0
        first = TaskContext.get().partitionId() << 40
        for part, ids, bounds in encoded_texts(batches, path, end_id):
            held.append((part["doc_id"], ids, np.diff(bounds)))
            total += len(ids)
            if total >= group_tokens:
                table, first = group(held, first)
                yield from table.to_batches(max_chunksize=10_000)
                held, total = [], 0
        if held:
            yield from group(held, first)[0].to_batches(max_chunksize=10_000)
    return run


def fill_sequences(docs: DataFrame, tokenizer: str | None = None, end_id: int = 2, length: int = LENGTH,
                   id_col: str = "doc_id", text_col: str = "text", group_tokens: int = GROUP_TOKENS) -> DataFrame:
    """Encode every text, append ``end_id`` and place it in sequences of at most ``length`` tokens.

    One row per piece: ``doc_id``, ``piece`` (its number in the document, from
    0), ``start`` (its document's ids before it), ``length``, ``sequence_id``,
    ``offset`` in the sequence and ``ids`` (little-endian unsigned 32-bit
    integers). Pieces follow each other in a sequence from 0 without gaps.

    A null text counts as empty and yields its end id alone. Rows are placed
    one by one: repeated rows and rows without an id are placed as well. An
    empty table gives no rows; other columns of ``docs`` play no part.
    """
    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
            .mapInArrow(_fill(tokenizer or tokenizer_path(), end_id, length, group_tokens), _PIECES))
