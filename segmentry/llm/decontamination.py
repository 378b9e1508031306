"""Search for benchmark passages in documents, and their removal.

All normalised benchmark items go into one suffix automaton. A task streams
the words of its documents through it and always knows the longest run of
latest words that some item contains. Where that run is as long as a window,
the document holds a passage of an item. Only runs of words that occur in some
item at all are streamed; numpy finds those first.

An automaton holds a bounded number of words. Larger benchmarks are split over
several, which the documents pass one after the other in the same task.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentry.llm import words as W

WINDOW = 10
ITEMS_PER_AUTOMATON = 20_000

_NORMAL = W.byte_table(lower=True, alphanumeric=True)
_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_ADDED = "n_words long, spans array<struct<start: long, end: long>>, items array<long>"


class SuffixAutomaton:
    """The words of all items, and which windows belong to which items."""

    def __init__(self, items: list[tuple[int, list[int]]], window: int = WINDOW) -> None:
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        self.windows: dict[int, set[int]] = defaultdict(set)  # items by the state of a whole window
        self.short: dict[int, set[int]] = defaultdict(set)  # shorter items by their state
        for item, words in items:
            state = matched = 0
            for word in words:
                state, matched = self.step(state, matched, word)
                if matched == window:
                    self.windows[state].add(item)
            if 0 < len(words) < window:
                self.short[state].add(item)
        self.short_lengths = {s: len(w) for i, w in items for s in [self._state(w)]
                              if 0 < len(w) < window}
        self.least = min([window, *self.short_lengths.values()])
        # The nearest state at or above each that stands for a short item.
        self.above = [-1] * len(self.link)
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            self.above[state] = state if state in self.short else self.above[self.link[state]]

    def _state(self, words: list[int]) -> int:
        state = 0
        for word in words[:self.window]:
            state = self.next[state][word]
        return state

    def _new(self, length: int, edges: dict[int, int], link: int) -> int:
        self.next.append(edges)
        self.length.append(length)
        self.link.append(link)
        return len(self.link) - 1

    def _split(self, state: int, word: int) -> int:
        """The state for exactly the words of ``state`` and ``word``."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._new(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._new(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def step(self, state: int, matched: int, word: int) -> tuple[int, int]:
        """Read a word; the match is the longest suffix read that items contain, up to a window."""
        while state and word not in self.next[state]:
            state = self.link[state]
            matched = self.length[state]
        if word not in self.next[state]:
            return 0, 0
        state, matched = self.next[state][word], min(matched + 1, self.window)
        while self.length[self.link[state]] >= matched:
            state = self.link[state]
        return state, matched

    def matches(self, words: list[int]) -> Iterator[tuple[int, int, set[int]]]:
        """Start, end and items of every window and short item among the words."""
        state = matched = 0
        for at, word in enumerate(words, 1):
            state, matched = self.step(state, matched, word)
            if matched == self.window and state in self.windows:
                yield at - matched, at, self.windows[state]
            short = self.above[state] if state else -1
            while short > 0:
                if (length := self.short_lengths[short]) <= matched:
                    yield at - length, at, self.short[short]
                short = self.above[self.link[short]]


def _match(known, automaton):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, machine = known.value, automaton.value
        for whole in batches:
            for begin in range(0, whole.num_rows, 200):
                batch = whole.slice(begin, 200)
                words = W.split(batch["text"], _NORMAL)
                hashes, text_of = words.hashes(), words.text_of()
                at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                inside = vocabulary[at] == hashes
                edge = np.ones(len(at) + 1, bool)
                edge[1:-1] = (inside[1:] != inside[:-1]) | (text_of[1:] != text_of[:-1])
                edges = np.flatnonzero(edge)
                long = (np.diff(edges) >= machine.least) & inside[edges[:-1]] if len(at) else []
                spans, items = batch["spans"].to_pylist(), batch["items"].to_pylist()
                for start, end in zip(edges[:-1][long], edges[1:][long], strict=True):
                    text = text_of[start]
                    first = int(start - words.bounds[text])
                    for low, high, found in machine.matches(at[start:end].tolist()):
                        low, high = low + first, high + first
                        if spans[text] and low <= spans[text][-1]["end"] and low >= spans[text][-1]["start"]:
                            spans[text][-1]["end"] = max(high, spans[text][-1]["end"])
                        else:
                            spans[text].append({"start": low, "end": high})
                        items[text] = {*items[text], *found}
                out = {name: batch[name] for name in batch.schema.names}
                out |= {"n_words": np.diff(words.bounds), "items": [sorted(x) for x in items], "spans": spans}
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, batch.schema.field(k).type) for k, x in out.items()], list(out))
    return run


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, id_col: str = "doc_id",
                  text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
                  items_per_automaton: int = ITEMS_PER_AUTOMATON) -> DataFrame:
    """Where each document repeats ``window`` consecutive words of an item.

    Words are runs of letters and digits, with A-Z in lower case. An item with
    fewer words counts as one window. Returns ``doc_id``, ``text``,
    ``n_words``, ``spans`` (of words, start and end; spans may overlap) and
    ``items`` (ids found).

    Null texts have no words, and items without words or id are never found.
    Every row is searched by itself, repeated rows and rows without id too.
    """
    spark = docs.sparkSession
    found = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"),
        F.lit(0).cast("long").alias("n_words"),
        F.expr("cast(array() as array<struct<start: bigint, end: bigint>>)").alias("spans"),
        F.expr("cast(array() as array<bigint>)").alias("items"))
    items = benchmark.where(F.col(item_col).isNotNull()).select(
        F.col(item_col).cast("long").alias("item"), F.col(item_text_col).alias("text"))
    parts = -(-items.count() // items_per_automaton) or 1
    for part in range(parts):
        table = items.where(F.pmod(F.xxhash64("item"), F.lit(parts)) == part).toArrow()
        words = W.split(table["text"], _NORMAL)
        vocabulary, coded = np.unique(np.append(words.hashes(), np.uint64(0)), return_inverse=True)
        texts = [coded[a:b].tolist() for a, b in zip(words.bounds[:-1], words.bounds[1:], strict=True)]
        automaton = SuffixAutomaton(list(zip(table["item"].to_pylist(), texts, strict=True)), window)
        found = found.mapInArrow(
            _match(spark.sparkContext.broadcast(vocabulary), spark.sparkContext.broadcast(automaton)),
            f"doc_id long, text string, {_ADDED}")
    return found


def hit_words(n_words: int, spans: list) -> np.ndarray:
    """Mask of the words that lie in a span."""
    change = np.zeros(n_words + 1, np.int64)
    for span in spans:
        change[span["start"]] += 1
        change[span["end"]] -= 1
    return np.cumsum(change)[:-1] > 0


def _without(text: str, hit: np.ndarray) -> str:
    data = text.encode()
    at = np.array([m.span() for m in _WORD.finditer(data)])
    edge = np.flatnonzero(np.diff(np.concatenate([[0], hit, [0]])))
    kept, done = [], 0
    for first, last in edge.reshape(-1, 2):
        kept.append(data[done:at[first][0]])
        done = at[last - 1][1]
    return b"".join([*kept, data[done:]]).decode()


def _measure(remove: bool, most_coverage: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hits, texts = np.zeros(batch.num_rows, np.int64), batch["text"].to_pylist() if remove else None
            counts = batch["n_words"].to_pylist()
            for row in np.flatnonzero(np.asarray(batch["spans"].value_lengths())):
                hit = hit_words(counts[row], batch["spans"][int(row)].as_py())
                hits[row] = hit.sum()
                if remove:
                    texts[row] = _without(texts[row], hit) if hits[row] <= most_coverage * counts[row] else None
            out = {"doc_id": batch["doc_id"], "n_words": batch["n_words"], "n_hit": hits, "items": batch["items"]}
            yield pa.RecordBatch.from_pydict(out | ({"text": pa.array(texts, pa.string())} if remove else {}))
    return run


def count_hits(found: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_hit`` and ``items`` of `find_passages`."""
    return found.select("doc_id", F.when(F.size("spans") > 0, 1).alias("_"), "n_words", "spans", "items",
                        F.lit(None).cast("string").alias("text")).drop("_").mapInArrow(
        _measure(False, 0), "doc_id long, n_words long, n_hit long, items array<long>")


def remove_passages(found: DataFrame, most_coverage: float = 0.5) -> DataFrame:
    """The same with ``text`` less its benchmark passages.

    A text of which more than ``most_coverage`` of the words are hit is of no
    use without them; it comes back as null, with ``n_hit`` above 0.
    """
    return found.mapInArrow(_measure(True, most_coverage),
                            "doc_id long, n_words long, n_hit long, items array<long>, text string")
