"""Groups of documents whose sets of word n-grams are nearly equal.

The join is exact. All n-grams stand in one global order, long ones before
short ones and very frequent ones last. If two sets overlap enough, they share
an n-gram among the first few of each in that order, the prefix; so it is
enough to index prefixes. An n-gram that is frequent would bring together far
too many documents. For those the prefix is one longer, which makes sure of
two shared n-grams, and pairs of frequent n-grams are indexed instead.

An n-gram of a passage that many different documents quote is long, but as
good as useless for telling near copies. So the prefixes are counted first, and
n-grams in more than ``ENTRY_ROWS`` of them move behind all others that are not
frequent. Documents then meet in such an entry only if they hold little else,
and the number of compared pairs grows with the documents, not with its square.

Documents with equal sets form one class and are indexed once. In each entry
of the index the classes are first compared with one leader, the class with
the fewest rarer n-grams. Most near copies link to it. Only classes that do not
end up with their leader are then compared with the others, so a large group
of near copies is not paired out.

Each set has a sketch: a bit for each hash value that an odd number of its
n-grams have. Two sketches never differ in more bits than the sets differ in
n-grams, so pairs whose sketches differ too much are dropped without a loss.
The others are decided by their whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmentry.llm import words as W
from segmentry.llm.components import connected_components
from segmentry.llm.shared import checkpointed

SIZE = 3
PERCENT = 90
FREQUENT_SHARE = 0.005  # of documents that hold a frequent n-gram
ENTRY_ROWS = 100  # prefixes that hold an n-gram before it counts as widely quoted
QUOTED_SHARE = 0.00001  # of all documents, the least for such an n-gram; bounds the memory for their list
SKETCH_LONGS = 16
FOLDED_LONGS = 4  # of a sketch in the index, where most pairs are easily told apart
WIDE_SKETCH_LONGS = 128  # for candidates only; tells sets of up to about 40,000 n-grams apart
BROADCAST_ROWS = 1_000_000  # 16 MB of ids

_LOWER = W.byte_table(lower=True)
_HASH = np.uint64((1 << 55) - 1)
_QUOTED = np.uint64(1 << 62)
_FREQUENT = np.uint64(1 << 63)
_PLAIN = ~(_QUOTED | _FREQUENT)


def gram_sets(texts: pa.Array, size: int = SIZE, frequent: np.ndarray | None = None,
              quoted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of every text in the global order, and each text's bounds.

    An n-gram is 55 bits of hash under 7 bits that are smaller for longer
    n-grams; widely quoted ones have the next bit set, frequent ones the top bit.
    """
    words = W.split(texts, _LOWER)
    bounds, text_of = words.bounds, words.text_of()
    spans = W.Spans(words.hashes())
    counts = np.diff(bounds)
    starts = np.flatnonzero(np.arange(len(words)) + np.minimum(size, np.repeat(counts, counts)) <= np.repeat(bounds[1:], counts))
    ends = np.minimum(starts + size, bounds[1:][text_of[starts]])
    lengths = np.concatenate([[0], np.cumsum(np.asarray(pc.binary_length(words.words)))])
    length = np.minimum(lengths[ends] - lengths[starts], 127).astype(np.uint64)
    grams = spans.of(starts, ends) & _HASH | (np.uint64(127) - length) << np.uint64(55)
    for known, mark in ((quoted, _QUOTED), (frequent, _FREQUENT)):
        if known is not None and len(known):
            at = np.minimum(np.searchsorted(known, grams), len(known) - 1)
            grams[known[at] == grams] |= mark
    order = np.lexsort((grams, text_of[starts]))
    grams, owner = grams[order], text_of[starts][order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
    return grams[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))


def _slices(batches: Iterator[pa.RecordBatch], rows: int = 200) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for begin in range(0, batch.num_rows, rows):
            yield batch.slice(begin, rows)


def _names(grams: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A 64-bit name for each set; equal sets have equal names."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(W.mix(grams & _PLAIN))])
    return W.mix(sums[bounds[1:]] - sums[bounds[:-1]] + np.diff(bounds).astype(np.uint64)).view(np.int64)


def _sketches(grams: np.ndarray, bounds: np.ndarray, longs: int = SKETCH_LONGS) -> np.ndarray:
    bits = 64 * longs
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    at = owner * bits + (W.mix(grams & _PLAIN) % np.uint64(bits)).astype(np.int64)
    odd = np.bincount(at, minlength=(len(bounds) - 1) * bits) % 2
    return np.packbits(odd.astype(np.uint8).reshape(-1, bits), 1).view(np.int64)


def _describe(size: int):
    """A row for each document (its id, set size and set name), and counts of n-grams seen often."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(batches, 500):
            grams, bounds = gram_sets(part["text"], size)
            distinct, counts = np.unique(grams, return_counts=True)
            often = counts >= max(5, FREQUENT_SHARE * part.num_rows)
            n = int(often.sum())
            yield pa.RecordBatch.from_pydict({
                "doc": pa.concat_arrays([part["doc"], pa.nulls(n, pa.int64())]),
                "n": np.concatenate([np.diff(bounds), counts[often]]),
                "name": np.concatenate([_names(grams, bounds), distinct[often].view(np.int64)]),
                "gram": np.arange(part.num_rows + n) >= part.num_rows,
                "sketch": pa.array([*_sketches(grams, bounds), *[None] * n], pa.list_(pa.int64()))})
    return run


def _index(size: int, percent: int, frequent, quoted=None):
    """Index entries of every document: key, set name, place of the key in the set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(batches):
            grams, bounds = gram_sets(part["text"], size, frequent.value, quoted and quoted.value)
            sizes, names = np.diff(bounds), _names(grams, bounds)
            prefix = sizes + (-percent * sizes // 100) + 1
            # Different sets can only link from a certain size on.
            prefix[sizes * (100 - percent) < percent] = 0
            owner = np.repeat(np.arange(len(sizes)), sizes)
            place = np.arange(len(grams)) - bounds[:-1][owner]
            common = grams >= _FREQUENT
            single = (place < prefix[owner]) & ~common
            keys, owners, places = [grams[single]], [owner[single]], [place[single]]
            double = np.flatnonzero((place < prefix[owner] + 1) & (prefix[owner] > 0) & common)
            for start, end in zip(*_runs(owner[double]), strict=True):
                a, b = np.triu_indices(end - start, 1)
                held = double[start:end]
                keys.append(W.mix(grams[held[a]] * np.uint64(3) + grams[held[b]]) | _FREQUENT)
                owners.append(owner[held[a]])
                places.append(place[held[a]])
            owners = np.concatenate(owners)
            yield pa.RecordBatch.from_pydict({
                "key": np.concatenate(keys).view(np.int64), "name": names[owners],
                "place": np.concatenate(places).astype(np.int32)})
    return run


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edge = np.flatnonzero(np.diff(values, prepend=-1))
    return edge, np.append(edge[1:], len(values)) if len(values) else edge


def _xor_all(columns: list[Column]) -> Column:
    return reduce(Column.bitwiseXOR, columns)


def _sorted_grams(found: DataFrame) -> np.ndarray:
    """The n-grams in the only column of ``found``."""
    return np.sort(np.asarray(found.toArrow()[0]).astype(np.int64).view(np.uint64))


def _described_again(size: int, column: str):
    """The ``sketch`` or the ``grams`` of texts whose n-grams still have the given name.

    A row may carry the id of a class and another text; it is left out.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(batches):
            grams, bounds = gram_sets(part["text"], size)
            if column == "sketch":
                found = pa.array([*_sketches(grams, bounds, WIDE_SKETCH_LONGS)], pa.list_(pa.int64()))
            else:
                found = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(grams.view(np.int64)))
            same = pa.array(np.asarray(part["name"]) == _names(grams, bounds))
            yield pa.RecordBatch.from_pydict({"name": part["name"], "n": np.diff(bounds), column: found}).filter(same)
    return run


def similar_documents(docs: DataFrame, size: int = SIZE, percent: int = PERCENT,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of documents that links of ``percent`` Jaccard similarity connect.

    Returns ``doc_id``, ``n_shingles`` (distinct n-grams of ``size`` words;
    a shorter text counts as one) and ``component_id``, the smallest id that
    links lead to. A-Z count as lower case.

    Texts that are null or hold no words have no n-grams and link with nothing.
    Rows without an id are left out; rows that repeat an id are kept.
    """
    spark = docs.sparkSession
    base = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    described = checkpointed(base.mapInArrow(_describe(size), "doc long, n long, name long, gram boolean, sketch array<long>"))
    members = described.where("NOT gram").select("doc", "n", "name", "sketch")
    # At most (n-grams per document) / FREQUENT_SHARE n-grams can be this frequent.
    documents = members.count()
    least = FREQUENT_SHARE * documents
    frequent = described.where("gram").groupBy("name").agg(F.sum("n").alias("n")).where(F.col("n") >= max(5, least))
    frequent = spark.sparkContext.broadcast(_sorted_grams(frequent.select("name")))
    classes = members.where("n > 0").groupBy("name").agg(F.min("doc").alias("doc"), F.first("n").alias("n"), F.first("sketch").alias("sketch"))

    # Keys of pairs of frequent n-grams are negative.
    quoted = base.mapInArrow(_index(size, percent, frequent), "key long, name long, place int").where("key >= 0").groupBy(
        "key").count().where(F.col("count") > max(ENTRY_ROWS, QUOTED_SHARE * documents)).select("key")

    # Dealt by key once, for the entries' leaders and for their members; Spark
    # would filter nulls of one use only and then not see that both are the same.
    index = base.mapInArrow(_index(size, percent, frequent, spark.sparkContext.broadcast(_sorted_grams(quoted))),
                            "key long, name long, place int").where("key IS NOT NULL AND name IS NOT NULL").repartition("key")
    shared = index.groupBy("key").agg(
        F.min(F.struct("place", "name")).alias("leader"), F.min("name").alias("low"), F.max("name").alias("high"),
    ).where("low < high").select("key", F.col("leader.name").alias("leader"))
    entries = checkpointed(index.join(shared, "key").distinct().join(classes.select(
        "name", "n", F.array(*[_xor_all([F.col("sketch")[k] for k in range(at, SKETCH_LONGS, FOLDED_LONGS)])
                               for at in range(FOLDED_LONGS)]).alias("sketch")), "name"))

    def can_link(x: str, y: str, longs: int) -> Column:
        """Whether neither the places in the entry nor the sketches rule out a link."""
        both = F.col(f"{x}.n") + F.col(f"{y}.n")
        rest = F.least(F.col(f"{x}.n") - F.col(f"{x}.place"), F.col(f"{y}.n") - F.col(f"{y}.place"))
        differ = sum(F.bit_count(F.col(f"{x}.sketch")[k].bitwiseXOR(F.col(f"{y}.sketch")[k])) for k in range(longs))
        return ((100 + percent) * rest >= percent * both) & ((100 + percent) * differ <= (100 - percent) * both)

    def members_of(pairs: DataFrame, column: str) -> DataFrame:
        """Name, size and ``column`` of every set in ``pairs``, from its text."""
        ends = checkpointed(pairs.select("a").union(pairs.select("b")).distinct().join(
            classes, F.col("a") == F.col("name")).select("name", "doc"))
        if ends.count() <= BROADCAST_ROWS:  # else the texts are shuffled to them
            ends = F.broadcast(ends)
        return checkpointed(base.join(ends, "doc").select("name", "text").mapInArrow(
            _described_again(size, column), f"name long, n long, {column} array<long>").dropDuplicates(["name"]))

    def linked(pairs: DataFrame, closest: bool = False) -> DataFrame:
        """The pairs that link: first judged by wide sketches, then by their whole sets.

        ``closest`` tries one partner for each ``a``.
        """
        pairs = checkpointed(pairs.distinct())
        sketches = members_of(pairs, "sketch")
        differ = F.aggregate(F.zip_with("x.sketch", "y.sketch", lambda p, q: F.bit_count(p.bitwiseXOR(q))),
                             F.lit(0), lambda total, bits: total + bits)
        close = (pairs.join(sketches.alias("x"), F.col("a") == F.col("x.name"))
                 .join(sketches.alias("y"), F.col("b") == F.col("y.name"))
                 .where((100 + percent) * differ <= (100 - percent) * (F.col("x.n") + F.col("y.n")))
                 .select("a", "b", differ.alias("differ")))
        if closest:
            close = close.groupBy("a").agg(F.min(F.struct("differ", "b")).alias("best")).select("a", "best.b")
        close = checkpointed(close.select("a", "b"))
        sets = members_of(close, "grams")
        return (close.join(sets.select(F.col("name").alias("a"), F.col("grams").alias("x")), "a")
                .join(sets.select(F.col("name").alias("b"), F.col("grams").alias("y")), "b")
                .where((100 + percent) * F.size(F.array_intersect("x", "y")) >= percent * (F.size("x") + F.size("y")))
                .select("a", "b"))

    leaders = entries.where("name = leader")
    pairs = entries.where("name <> leader").alias("x").join(leaders.alias("y"), "key").where(can_link("x", "y", FOLDED_LONGS))
    links = checkpointed(linked(pairs.select(F.col("x.name").alias("a"), F.col("y.name").alias("b")), closest=True))
    groups = connected_components(links)

    grouped = entries.join(groups.withColumnRenamed("node", "name"), "name", "left").withColumn(
        "component", F.coalesce("component", "name"))
    home = grouped.where("name = leader").select("key", F.col("component").alias("home"))
    grouped = grouped.select("key", "name", "n", "place", "component").join(home, "key")
    mixed = grouped.where("component <> home").select("key").distinct()
    # Members of a large group differ little, so whole sketches tell them apart.
    apart = grouped.join(mixed, "key").join(classes.select("name", "sketch"), "name").repartition("key")
    pairs = apart.where("component <> home").alias("x").join(apart.alias("y"), "key").where(
        (F.col("x.component") != F.col("y.component")) & can_link("x", "y", SKETCH_LONGS)
        & ((F.col("y.component") == F.col("y.home")) | (F.col("x.name") < F.col("y.name"))))
    links = links.union(linked(pairs.select(F.greatest("x.name", "y.name").alias("a"), F.least("x.name", "y.name").alias("b"))))
    groups = connected_components(links).join(classes.select(F.col("name").alias("node"), "doc"), "node")

    first = groups.groupBy("component").agg(F.min("doc").alias("component_id"))
    classes = classes.select("name", "doc").join(
        groups.select(F.col("node").alias("name"), "component").join(first, "component"), "name", "left").select(
        "name", F.coalesce("component_id", "doc").alias("component_id"))
    return members.join(classes, "name", "left").select(
        F.col("doc").alias("doc_id"), F.col("n").alias("n_shingles"), F.coalesce(
            F.when(F.col("n") > 0, F.col("component_id")), "doc").alias("component_id"))
