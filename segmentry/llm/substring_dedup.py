"""Removal of word passages that occur earlier in the corpus.

Repeats are found by recompression. The words of a text are rewritten in
rounds: first every run of one symbol, then every pair of neighbours whose
left symbol is on the left side of the alphabet and whose right symbol is on
the right side, becomes one new symbol. A symbol's name is a hash of what it
stands for, and its side is a bit of its name, so names and sides agree over
the whole corpus without a shared dictionary, and equal passages get equal
symbols everywhere but near their ends.

Spark then works in three global steps, each on fewer words than the last:

1. Whole texts: a later copy of a text is a repeat from end to end.
2. Symbols: each window of words is filed under one interior symbol (with the
   neighbours that fixed it). Only windows whose symbol occurs elsewhere can
   repeat.
3. Windows: those that are left are compared by a 128-bit hash, and all but
   the first occurrence are marked.

Documents are dealt into blocks. A block reports a symbol or window once, so
a passage that a third of all documents share reaches the shuffle as one row
per block.
"""

from __future__ import annotations

import math
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from segmentry.llm import words as W
from segmentry.llm.shared import checkpointed

ROUNDS = 2
BLOCK_DOCUMENTS = 400
NONE = np.uint64(0xFFFFFFFFFFFFFFFF)
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_PLACES = np.uint64((1 << 28) - 1)  # low bits of a name that give way to its index

_WINDOWS = "block long, doc long, start long, settled long, hash_a long, hash_b long"
_RESULT = "doc_id long, text string, n_words long, n_removed long"


def compress(names: np.ndarray, text_of: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray]:
    """Recompression of a sequence of word names.

    Returns, for each symbol left, the span [low, high) of words that fix it:
    any other place with the same words in that span has the same symbol. A
    symbol that the end of its text helped to fix gets a span beyond the text.
    """
    low = np.arange(len(names))
    high = low + 1
    for turn in range(rounds):
        # Runs: a run ends where its neighbours differ, so they help to fix it.
        new = np.ones(len(names), bool)
        new[1:] = (names[1:] != names[:-1]) | (text_of[1:] != text_of[:-1])
        head = np.flatnonzero(new)
        tail = np.append(head[1:], len(names)) - 1
        length = (tail - head + 1).astype(np.uint64)
        low, high = _before(low, text_of)[head], _after(high, text_of)[tail]
        names, text_of = np.where(length > 1, W.mix(names[head] + length), names[head]), text_of[head]

        # Pairs: a left symbol joins the right symbol that follows it.
        right = (W.mix(names ^ np.uint64(turn + 1)) & np.uint64(1)).astype(bool)
        joins = np.zeros(len(names), bool)
        joins[:-1] = ~right[:-1] & right[1:] & (text_of[1:] == text_of[:-1])
        joined = np.zeros(len(names), bool)
        joined[1:] = joins[:-1]
        single = ~joins & ~joined
        below, above = _before(low, text_of), _after(high, text_of)
        next_name = np.append(names[1:], np.uint64(0))
        low = np.where(single & right, below, low)
        high = np.where(single & right, high, above)
        names = np.where(joins, W.mix(names * np.uint64(3) + next_name), names)
        low, high, names, text_of = (x[~joined] for x in (low, high, names, text_of))
    return low, high


def _before(low: np.ndarray, text_of: np.ndarray) -> np.ndarray:
    out = np.full(len(low), -(1 << 40))
    out[1:] = np.where(text_of[1:] == text_of[:-1], low[:-1], out[1:])
    return out


def _after(high: np.ndarray, text_of: np.ndarray) -> np.ndarray:
    out = np.full(len(high), 1 << 40)
    out[:-1] = np.where(text_of[1:] == text_of[:-1], high[1:], out[:-1])
    return out


def window_symbols(hashes: np.ndarray, text_of: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The symbol that each window is filed under, and that symbol's place.

    Entry p is for the window that starts at word p. Among the symbols fixed
    inside the window it is the one with the smallest name; windows without
    any have NONE.
    """
    low, high = compress(hashes, text_of)
    inside = (low >= 0) & (high <= len(hashes)) & (high - low <= window)
    low, high = low[inside], high[inside]
    first = np.ones(len(low), bool)
    first[1:] = low[1:] != low[:-1]
    low, high = low[first], high[first]
    names = W.Spans(hashes).of(low, high)
    best, place = np.full(len(hashes), NONE), np.full(len(hashes), -1)
    if not len(low):
        return best, place

    # Symbols begin[p]:end[p] are fixed inside window p; the smallest of a
    # range comes from two ranges of a power of two that cover it.
    counts = lambda at: np.concatenate([[0], np.cumsum(np.bincount(at, minlength=len(hashes) + 1))])
    begin = counts(low)[:len(hashes)]
    end = counts(high)[np.minimum(np.arange(len(hashes)) + window, len(hashes)) + 1]
    width = np.maximum(end - begin, 0)
    smallest = (names & ~_PLACES) | np.arange(len(names), dtype=np.uint64)
    step = 1
    while step <= width.max():
        at = np.flatnonzero((width >= step) & (width < 2 * step))
        chosen = np.minimum(smallest[begin[at]], smallest[end[at] - step]) & _PLACES
        best[at], place[at] = names[chosen.astype(np.int64)], low[chosen.astype(np.int64)]
        smallest = np.minimum(smallest, np.append(smallest[step:], np.full(min(step, len(names)), NONE)))
        step *= 2
    return best, place


def _window_starts(bounds: np.ndarray, window: int) -> np.ndarray:
    """Mask of the words at which a whole window of their text starts."""
    ends = np.repeat(bounds[1:], np.diff(bounds))
    return np.arange(len(ends)) + window <= ends


class _Block:
    """The documents of one block in order of id, one for each id."""

    def __init__(self, table: pa.Table, found: pa.Table | None = None) -> None:
        table = table.sort_by([("doc", "ascending"), ("text", "ascending")])
        ids = np.asarray(table["doc"]).astype(np.int64)
        first = np.ones(len(ids), bool)
        first[1:] = ids[1:] != ids[:-1]
        self.ids = ids[first]
        self.block = table["block"][0].as_py() if len(ids) else 0
        self.texts = pc.fill_null(table["text"].filter(pa.array(first)), "")
        self.words = W.split(self.texts)
        self.text_of = self.words.text_of()
        self.found = found
        self.copy = np.isin(self.ids, self.of(0, "doc"))

    def of(self, kind: int, column: str) -> np.ndarray:
        if self.found is None:
            return np.empty(0, np.int64)
        return np.asarray(self.found[column])[np.asarray(self.found["kind"]) == kind]

    def symbols(self, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Hashes, the windows of texts that are no copies, their symbols and places."""
        hashes = self.words.hashes()
        names, place = window_symbols(hashes, self.text_of, window)
        starts = np.flatnonzero(_window_starts(self.words.bounds, window) & ~self.copy[self.text_of])
        return hashes, starts, names[starts], place[starts]


def _symbols_of(window: int):
    def run(docs: pa.Table, found: pa.Table) -> pa.Table:
        block = _Block(docs, found)
        names = np.unique(block.symbols(window)[2])
        names = names[names != NONE].view(np.int64)
        return pa.table({"block": np.full(len(names), block.block), "symbol": names})
    return run


def _windows_of(window: int):
    def run(docs: pa.Table, found: pa.Table) -> pa.Table:
        block = _Block(docs, found)
        hashes, starts, names, place = block.symbols(window)
        # Windows whose symbol is in other blocks or at two places of this one.
        change = np.ones(len(names), bool)
        change[1:] = (names[1:] != names[:-1]) | (place[1:] != place[:-1])
        own, times = np.unique(names[change], return_counts=True)
        shared = np.concatenate([own[times > 1], block.of(1, "symbol").view(np.uint64), [NONE]])
        starts = starts[np.isin(names, shared)]
        a = W.Spans(hashes).of(starts, starts + window).view(np.int64)
        b = W.Spans(block.words.hashes(1), 1).of(starts, starts + window).view(np.int64)
        order = np.lexsort((starts, b, a))
        first = np.ones(len(order), bool)
        first[1:] = (a[order][1:] != a[order][:-1]) | (b[order][1:] != b[order][:-1])
        # Later ones in this block are settled; they leave as runs of starts.
        again = np.sort(starts[order[~first]])
        text = block.text_of[again]
        head = np.ones(len(again), bool)
        head[1:] = (np.diff(again) > 1) | (np.diff(text) > 0)
        head = np.flatnonzero(head)
        runs = np.diff(np.append(head, len(again)))
        at = np.concatenate([starts[order[first]], again[head]])
        text = block.text_of[at]
        return pa.table({
            "block": np.full(len(at), block.block), "doc": block.ids[text],
            "start": at - block.words.bounds[text],
            "settled": np.concatenate([np.zeros(first.sum(), np.int64), runs]),
            "hash_a": np.concatenate([a[order[first]], W.mix(again[head].astype(np.uint64)).view(np.int64)]),
            "hash_b": np.concatenate([b[order[first]], block.ids[block.text_of[again[head]]]])})
    return run


def _without(text: str, removed: np.ndarray) -> str:
    """The text less its removed words and the white space between them."""
    at = [m.span() for m in _WORD.finditer(text)]
    edges = np.flatnonzero(np.diff(np.concatenate([[0], removed, [0]])))
    kept, done = [], 0
    for first, last in edges.reshape(-1, 2):
        kept.append(text[done:at[first][0]])
        done = at[last - 1][1]
    return "".join([*kept, text[done:]])


def _cut(window: int, keep_layout: bool):
    def run(docs: pa.Table, found: pa.Table) -> pa.Table:
        block = _Block(docs, found)
        bounds, total = block.words.bounds, len(block.words)
        doc, start, runs = (block.of(2, x) for x in ("doc", "start", "symbol"))
        at = bounds[np.searchsorted(block.ids, doc)] + start
        change = np.bincount(at, minlength=total + 1)[:total + 1] - np.bincount(
            at + runs + window - 1, minlength=total + 1)[:total + 1]
        removed = np.cumsum(change)[:total] > 0
        removed |= (block.copy & (np.diff(bounds) >= window))[block.text_of]
        counts = np.diff(np.concatenate([[0], np.cumsum(removed)])[bounds])
        if keep_layout:
            texts = pa.array([_without(text, removed[a:b]) if n else text for text, a, b, n in zip(
                block.texts.to_pylist(), bounds[:-1], bounds[1:], counts, strict=True)], pa.string())
        else:
            texts = block.words.join(~removed).cast(pa.string())
        return pa.table({"doc_id": block.ids, "text": texts,
                         "n_words": np.diff(bounds), "n_removed": counts})
    return run


def remove_repeats(docs: DataFrame, window: int = 20, id_col: str = "doc_id",
                   text_col: str = "text", keep_layout: bool = False,
                   block_documents: int = BLOCK_DOCUMENTS) -> DataFrame:
    """Each document without the words of repeated passages.

    A word goes if it lies in a run of ``window`` words that also starts
    earlier: in a document with a smaller id, or earlier in the same document.
    Words are what ASCII white space separates. Returns ``doc_id``, ``text``
    (the words kept, joined by one space), ``n_words`` and ``n_removed``.
    With ``keep_layout``, passages are cut out of the text as it is, and all
    white space around them stays.

    Null texts have no words and come back empty. Rows without an id are left
    out; of rows that repeat an id, the one with the smallest text counts.
    Other columns are ignored.
    """
    blocks = math.ceil((docs.count() + 1) / block_documents)
    base = docs.where(F.col(id_col).isNotNull()).select(
        F.pmod(F.xxhash64(F.col(id_col).cast("long")), F.lit(blocks)).alias("block"),
        F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    none = F.lit(0).cast("long")

    def over(found: DataFrame, run, schema: str) -> DataFrame:
        found = found.select(*(F.col(c).alias(c) for c in found.columns))  # both sides stem from `base`
        return base.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(run, schema)

    texts = base.groupBy(F.xxhash64("text").alias("a"), F.md5("text").alias("b")).agg(
        F.min("doc").alias("first"), F.count("*").alias("times")).where("times > 1 AND b IS NOT NULL")
    copies = checkpointed(base.select("block", "doc", F.xxhash64("text").alias("a"), F.md5("text").alias("b")).join(
        texts, ["a", "b"]).where("doc > first").select(
        "block", F.lit(0).alias("kind"), "doc", none.alias("start"), none.alias("symbol")))

    everywhere = Window.partitionBy("symbol")
    symbols = over(copies, _symbols_of(window), "block long, symbol long").withColumn(
        "blocks", F.count("*").over(everywhere)).where("blocks > 1").select(
        "block", F.lit(1).alias("kind"), none.alias("doc"), none.alias("start"), "symbol")

    same = Window.partitionBy("hash_a", "hash_b")
    place = F.struct("doc", "start")
    windows = over(copies.unionByName(symbols), _windows_of(window), _WINDOWS).withColumn(
        "first", F.min(place).over(same)).where((F.col("settled") > 0) | (place > F.col("first"))).select(
        "block", F.lit(2).alias("kind"), "doc", "start", F.greatest("settled", F.lit(1)).alias("symbol"))
    return over(copies.unionByName(windows), _cut(window, keep_layout), _RESULT)
