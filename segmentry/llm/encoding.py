"""Token ids of whole Arrow batches of text.

A byte-level BPE never merges across the start of a word, so a text may be cut
before any single space between two visible characters, and between a letter
and the punctuation that follows it, without changing its ids. Strings of added
tokens such as <|endoftext|> stay whole. Each distinct cutting is encoded once
and looked up from then on.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

TOKENIZER_FILE = "byte_bpe_50k.json"
KNOWN_CUTTINGS = 600_000  # kept per Python worker before starting afresh
TEXTS_AT_ONCE = 1000  # texts whose ids are handed on together
TEXTS_PER_LOOKUP = 250  # texts that share one look-up of their distinct cuttings; it takes 30 times their memory

# A byte-level vocabulary writes each byte as a visible character: printable
# Latin-1 as it is, the others in order from U+0100.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_VISIBLE = dict(zip((b for b in range(256) if b not in _PRINTABLE), map(chr, range(256, 512)), strict=False))



def _visible(word: str) -> str:
    """A word as the vocabulary writes it; in ASCII words only the space differs."""
    return word.replace(" ", _VISIBLE[32]) if word.isascii() else word.encode().decode("latin-1").translate(_VISIBLE)


# First bytes of the characters outside ASCII that include white space.
_SPACE_LEADS = (0xC2, 0xE1, 0xE2, 0xE3)


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer's file in a folder, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@lru_cache(maxsize=2)
def encoder(path: str) -> "Encoder":
    """One encoder per file and Python worker."""
    return Encoder(path)


_SPACE_LEAD = np.isin(np.arange(256), _SPACE_LEADS)
_LETTER = np.array([chr(b).isalpha() and b < 128 for b in range(256)])
_MARK = np.array([32 < b < 127 and not chr(b).isalnum() for b in range(256)])


class Encoder:
    """Encodes texts as the tokenizer does by default, strings of special tokens included."""

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.whole = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self._forget()

    def _forget(self) -> None:
        self._rows: dict[str, int] = {}
        self._ids = np.empty(1 << 20, np.uint32)
        self._bounds = np.zeros(KNOWN_CUTTINGS, np.int64)

    def _learn(self, new: list[str]) -> None:
        """Words go straight to the model, everything else through the whole tokenizer."""
        words = [x.isalpha() or x[:1] == " " and x[1:].isalpha() for x in new]
        rest = iter(self.tokenizer.encode_batch_fast(
            [x for x, word in zip(new, words, strict=True) if not word], add_special_tokens=False))
        merge = self.tokenizer.model.tokenize
        coded = [[t.id for t in merge(_visible(x))] if word else next(rest).ids
                 for x, word in zip(new, words, strict=True)]
        n = len(self._rows)
        ends = self._bounds[n] + np.cumsum([len(x) for x in coded])
        if n + len(new) >= len(self._bounds):
            self._bounds = np.resize(self._bounds, 2 * (n + len(new)))
        if ends[-1] > len(self._ids):
            self._ids = np.resize(self._ids, 2 * ends[-1])
        self._ids[self._bounds[n]:ends[-1]] = np.fromiter(chain.from_iterable(coded), np.uint32)
        self._bounds[n + 1:n + 1 + len(new)] = ends
        self._rows.update(zip(new, range(n, n + len(new)), strict=True))

    def encode(self, texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and the bounds of each text's ids; a null text counts as empty."""
        cuttings, bounds = _cut(texts, self.whole)
        if not len(cuttings):
            return np.empty(0, np.uint32), bounds
        coded = cuttings.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self._rows) > KNOWN_CUTTINGS:
            self._forget()
        if new := [x for x in distinct if x not in self._rows]:
            self._learn(new)
        rows = np.fromiter(map(self._rows.__getitem__, distinct), np.int64, len(distinct))
        rows = rows[np.asarray(coded.indices)]
        starts = self._bounds[rows]
        lengths = self._bounds[rows + 1] - starts
        ends = np.concatenate([[0], np.cumsum(lengths)])
        at = np.arange(ends[-1]) + np.repeat(starts - ends[:-1], lengths)
        return self._ids[at], ends[bounds]


def encoded_texts(batches: Iterator[pa.RecordBatch], path: str, end_id: int,
                  ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of batches with the ids of their ``text``, ``end_id`` after each, and the bounds of each text's ids."""
    code = encoder(path)
    for batch in batches:
        for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
            part = batch.slice(at, TEXTS_AT_ONCE)
            coded = [close_texts(*code.encode(part["text"].slice(k, TEXTS_PER_LOOKUP)), end_id)
                     for k in range(0, part.num_rows, TEXTS_PER_LOOKUP)]
            sizes = np.concatenate([np.diff(bounds) for _, bounds in coded])
            yield part, np.concatenate([ids for ids, _ in coded]), np.concatenate([[0], np.cumsum(sizes)])


def close_texts(ids: np.ndarray, bounds: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids with ``end_id`` after each text's, and the new bounds."""
    return np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))


def id_bytes(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Spans of consecutive ids as binary values of little-endian 32-bit integers."""
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(bounds) - 1,
        [None, pa.py_buffer(np.ascontiguousarray(bounds * 4, np.int64)), pa.py_buffer(np.ascontiguousarray(ids, "<u4"))]
    ).cast(pa.binary())


def _cut(texts: pa.Array | pa.ChunkedArray, whole: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Cuttings of all texts, none inside a string of ``whole``, and the bounds of each text's cuttings."""
    if isinstance(texts, pa.ChunkedArray):
        texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.string())
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets, data = texts.buffers()[1:]
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:][:len(texts) + 1]
    if data is None or offsets[0] == offsets[-1]:
        return pa.array([], pa.large_string()), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    padded = np.concatenate([np.zeros(3, np.uint8), data, np.zeros(1, np.uint8)])
    lead = _SPACE_LEAD[padded]
    visible = padded > 32
    n = len(data)
    cut = _LETTER[padded[2:n + 2]] & _MARK[data]
    cut |= padded[1:n + 1] == 0xC3
    cut &= _MARK[data] & (padded[2:n + 2] != 0x97) & (padded[2:n + 2] != 0xB7)  # the signs among those letters
    between = visible[2:n + 2] & visible[4:n + 4] & ~lead[4:n + 4] & ~lead[1:n + 1] & ~lead[:n]
    cut |= (data == 32) & between
    line = (data == 10) & between
    cut |= line
    cut[1:] |= line[:-1]
    held = data.tobytes()
    for string in whole:
        at = held.find(string)
        while at >= 0:
            cut[at + 1:at + len(string)] = False
            at = held.find(string, at + 1)
    cut[offsets[:-1][np.diff(offsets) > 0]] = True
    # White space that ends its text has nothing visible after it there.
    last = offsets[1:][np.diff(offsets) > 1] - 1
    cut[last[data[last] <= 32]] = False
    starts = np.flatnonzero(cut)
    return (pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(np.append(starts, n)), pa.py_buffer(data.copy())),
            np.searchsorted(starts, offsets))
