"""Toxicity scores from a linear model over hashed words and word pairs.

The model is a logistic regression trained by FTRL-proximal: every coordinate
has its own learning rate, and an L1 penalty leaves most weights at exactly 0.
What remains is small enough to send to every task. Features are single words,
pairs of neighbours and pairs with one word between them, hashed into a fixed
number of slots, so neither the vocabulary nor the model grows with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentry.llm import words as W

SLOT_BITS = 20
SAMPLE_ROWS = 20_000
_NORMAL = W.byte_table(lower=True, alphanumeric=True)


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text index and slot of every feature, repeats included."""
    words = W.split(texts, _NORMAL)
    hashes, text_of = words.hashes(), words.text_of()
    slots, owners = [hashes], [text_of]
    for gap in (1, 2):
        same = text_of[gap:] == text_of[:-gap]
        pairs = hashes[:-gap] * np.uint64(2 * gap + 1) + hashes[gap:] * np.uint64(0x9E3779B97F4A7C15)
        slots.append(pairs[same])
        owners.append(text_of[gap:][same])
    return np.concatenate(owners), (W.mix(np.concatenate(slots)) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


class Ftrl:
    """FTRL-proximal for examples that are sets of slots."""

    def __init__(self, alpha: float = 3.0, beta: float = 1.0, l1: float = 5.0, l2: float = 0.0) -> None:
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.z, self.n = np.zeros(1 << SLOT_BITS), np.zeros(1 << SLOT_BITS)
        self.bias_z = self.bias_n = 0.0

    def _weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z) * self.l1 - z
        return np.where(np.abs(z) > self.l1, shrunk / ((self.beta + np.sqrt(n)) / self.alpha + self.l2), 0)

    def _bias(self) -> float:
        return -self.bias_z * self.alpha / (self.beta + self.bias_n ** 0.5)

    def learn(self, slots: np.ndarray, label: int) -> None:
        z, n = self.z[slots], self.n[slots]
        weights, bias = self._weights(z, n), self._bias()
        gradient = 1 / (1 + np.exp(-np.clip(weights.sum() + bias, -35, 35))) - label
        rate = (np.sqrt(n + gradient ** 2) - np.sqrt(n)) / self.alpha
        self.z[slots] = z + gradient - rate * weights
        self.n[slots] = n + gradient ** 2
        self.bias_z += gradient - ((self.bias_n + gradient ** 2) ** 0.5 - self.bias_n ** 0.5) / self.alpha * bias
        self.bias_n += gradient ** 2

    def model(self) -> tuple[np.ndarray, np.ndarray, float]:
        """Slots with a weight, their weights, and the constant."""
        weights = self._weights(self.z, self.n)
        slots = np.flatnonzero(weights)
        return slots, weights[slots], self._bias()


def _train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    learner = Ftrl()
    for batch in batches:
        for begin in range(0, batch.num_rows, 200):
            part = batch.slice(begin, 200)
            owner, slots = features(part["text"])
            both = np.unique(owner << SLOT_BITS | slots)
            bounds = np.searchsorted(both, np.arange(part.num_rows + 1) << SLOT_BITS)
            slots = both & (1 << SLOT_BITS) - 1
            for row, label in enumerate(part["label"].to_pylist()):
                learner.learn(slots[bounds[row]:bounds[row + 1]], label)
    slots, weights, bias = learner.model()
    yield pa.RecordBatch.from_pydict({"slot": np.append(slots, -1), "weight": np.append(weights, bias)})


def train(labelled: DataFrame, epochs: int = 4) -> tuple[np.ndarray, np.ndarray, float]:
    """Fit the model to ``text`` and ``label`` (0 or 1; rows without one are left out).

    One task streams over the rows in a fixed random order, so its memory holds
    the model alone; callers bound the number of rows. Returns the slots with a
    weight, the weights and the constant; without rows, no slots and 0.
    """
    rows = (labelled.where("label IN (0, 1)").select(F.col("label").cast("int").alias("label"), "text")
            .withColumn("epoch", F.explode(F.sequence(F.lit(1), F.lit(epochs))))
            .withColumn("turn", F.xxhash64("epoch", "text")))
    model = (rows.repartition(1).sortWithinPartitions("epoch", "turn").select("label", "text")
             .mapInArrow(_train, "slot long, weight double").toArrow())
    slots, weights = np.asarray(model["slot"]), np.asarray(model["weight"])
    return slots[slots >= 0], weights[slots >= 0], float(weights[slots < 0].sum())


def _score(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots, weights, bias = model.value
        table = np.zeros(1 << SLOT_BITS)
        table[slots] = weights
        for batch in batches:
            for begin in range(0, batch.num_rows, 200):
                part = batch.slice(begin, 200)
                owner, slot = features(part["text"])
                used = table[slot] != 0
                both = np.unique(owner[used] << SLOT_BITS | slot[used])
                total = np.bincount(both >> SLOT_BITS, table[both & (1 << SLOT_BITS) - 1], part.num_rows)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part["doc_id"], "score": 1 / (1 + np.exp(-np.clip(total + bias, -35, 35)))})
    return run


def score(docs: DataFrame, model: tuple, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher for toxic) of every row.

    A null or empty text gets the score of the constant alone.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        _score(held), "doc_id long, score double")


def learn_from(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> tuple:
    """Fit the model to at most ``sample_rows`` labelled documents.

    Documents whose id has a CRC-32 divisible by 5 are held out for tests.
    The sample is the same for the same labels.
    """
    sample = (labels.where(~held_out("doc_id") & F.col("toxic").isin(0, 1))
              .select("doc_id", F.col("toxic").alias("label")).dropDuplicates(["doc_id"])
              .orderBy(F.xxhash64("doc_id")).limit(sample_rows))
    return train(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"))


def held_out(id_col: str):
    """Whether a document's label is kept for tests."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0
