"""Words of whole Arrow batches of text, as numpy arrays of hashes.

Texts are split by Arrow; hashes of words and of word spans come from running
sums, so their cost does not depend on how long a word or a span is.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BYTES_AT_ONCE = 1 << 18  # of words hashed together; running sums take 40 times the memory

_LOWER = bytes(range(ord("A"), ord("Z") + 1))
_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xD1B54A32D192ED03], np.uint64)
_INVERSES = np.array([pow(int(m), -1, 1 << 64) for m in _MULTIPLIERS], np.uint64)


def byte_table(lower: bool = False, alphanumeric: bool = False) -> np.ndarray:
    """Byte map applied before splitting.

    ``lower`` maps A-Z to a-z; ``alphanumeric`` turns every ASCII byte that is
    neither a digit nor a letter into a space. Bytes of other scripts stay.
    """
    table = np.arange(256, dtype=np.uint8)
    if lower:
        table[list(_LOWER)] += 32
    if alphanumeric:
        for b in range(128):
            if not chr(b).isalnum():
                table[b] = 32
    return table


def _mapped(texts: pa.Array, table: np.ndarray) -> pa.Array:
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets, data = texts.buffers()[1:]
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or offsets[-1] == offsets[0]:
        return texts
    data = table[np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]]]
    return pa.LargeStringArray.from_buffers(
        len(texts), pa.py_buffer(offsets - offsets[0]), pa.py_buffer(data))


@dataclass
class Words:
    """Words of consecutive texts: text i has words bounds[i]:bounds[i + 1]."""

    words: pa.LargeStringArray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.words)

    def hashes(self, lane: int = 0) -> np.ndarray:
        """A 64-bit hash of every word; the two lanes are independent."""
        if not len(self.words):
            return np.empty(0, np.uint64)
        offsets, data = self.words.buffers()[1:]
        offsets = np.frombuffer(offsets, np.int64)[self.words.offset:][:len(self.words) + 1]
        data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]]
        offsets = offsets - offsets[0]
        found, begin = np.empty(len(self.words), np.uint64), 0
        while begin < len(found):
            end = max(begin + 1, int(np.searchsorted(offsets, offsets[begin] + BYTES_AT_ONCE, "right")) - 1)
            part = offsets[begin:end + 1] - offsets[begin]
            spans = Spans(_BYTES[lane][data[offsets[begin]:offsets[end]]], lane)
            found[begin:end] = spans.of(part[:-1], part[1:])
            begin = end
        return found

    def text_of(self) -> np.ndarray:
        """Index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def join(self, keep: np.ndarray) -> pa.Array:
        """The words kept of each text, joined by one space."""
        kept = np.concatenate([[0], np.cumsum(keep)])[self.bounds]
        words = self.words if keep.all() else self.words.filter(pa.array(keep))
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(kept, pa.int32()), words),
                              pa.scalar(" ", pa.large_string()))


def split(texts: pa.Array | pa.ChunkedArray, table: np.ndarray | None = None) -> Words:
    """Words between ASCII white space; a null text has none."""
    if isinstance(texts, pa.ChunkedArray):
        texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], texts.type)
    texts = pc.fill_null(texts, "").cast(pa.large_string()) if table is None else _mapped(texts, table)
    parts = pc.ascii_split_whitespace(texts)
    words, bounds = parts.flatten(), np.asarray(parts.offsets).astype(np.int64)
    bounds -= bounds[0]
    full = np.asarray(pc.binary_length(words)) > 0
    if not full.all():
        bounds = np.concatenate([[0], np.cumsum(full)])[bounds]
        words = words.filter(pa.array(full))
    return Words(words, bounds)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


class Spans:
    """Fingerprints of spans [start, end) of a sequence, in constant time each."""

    def __init__(self, hashes: np.ndarray, lane: int = 0) -> None:
        powers, self._shift = _powers(len(hashes) + 1, lane)
        self._sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(hashes * powers[:len(hashes)], out=self._sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        spans = self._sums[end]
        spans -= self._sums[start]
        spans *= self._shift[start]
        spans += (end - start).astype(np.uint64)
        return mix(spans)


_CACHE: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(n: int, lane: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the lane's multiplier and of its inverse, kept for the next call."""
    if lane not in _CACHE or len(_CACHE[lane][0]) < n:
        both = [np.full(1 << max(18, n.bit_length()), m, np.uint64)
                for m in (_MULTIPLIERS[lane], _INVERSES[lane])]
        for powers in both:
            powers[0] = 1
            np.cumprod(powers, out=powers)
        _CACHE[lane] = (both[0], both[1])
    powers, inverses = _CACHE[lane]
    return powers[:n], inverses[:n]


# A random value for each byte, for each lane.
_BYTES = mix(np.arange(1, 513, dtype=np.uint64)).reshape(2, 256)
