"""Spelling variants: words that differ by one letter, grouped under the usual form.

A set of words is indexed by position: for each position and letter, one bit
per word tells whether the word has that letter there. A query reads its own
letters from left to right and keeps, again as one bit per word, which words
agree so far without an error, which agree after one replaced letter, and which
agree after one letter more than the query has. That last set reads the index
one position further on. Every step is an AND or OR over whole sets of bits,
so all words of the index advance together.

Only words that can be near each other share an index. If two words differ by
one letter and the shorter has m letters, they share their first m // 2 or
their last m // 2 letters. Spark groups words by these halves, and groups with
the same m are hashed into blocks of bounded size. A half that very many words
share is split into parts, and each pair of parts makes a group of its own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmentry.llm.shared import checkpointed

LETTERS = "[A-Za-zÀ-ÿ]+"
BLOCK_WORDS = 8192
QUERIES_AT_ONCE = 256
RATIO = 5  # how many times more frequent the usual form is

_NEAR = "word string, n long, near string, near_n long"


def near_words(words: list[str], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of words that differ by one letter, the first of ``length`` letters.

    The second has as many or one more; pairs of equal length come both ways
    round. ``words`` have ``length`` or ``length + 1`` letters and no repeats.
    """
    longs = -(-len(words) // 64)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    letters = np.zeros((len(words), length + 1), np.uint32)
    for size in (length, length + 1):
        same = np.flatnonzero(sizes == size)
        text = "".join(words[i] for i in same).encode("utf-32-le", "surrogatepass")
        letters[same, :size] = np.frombuffer(text, "<u4").reshape(len(same), size)
    known, codes = np.unique(letters, return_inverse=True)
    codes = codes.reshape(letters.shape)

    def bits(members: np.ndarray) -> np.ndarray:
        held = np.zeros(longs * 64, bool)
        held[members] = True
        return np.packbits(held, bitorder="little").view(np.uint64)

    index = np.zeros((length + 1, len(known), longs), np.uint64)
    for position in range(length + 1):
        order = np.argsort(codes[:, position], kind="stable")
        edges = np.searchsorted(codes[order, position], np.arange(len(known) + 1))
        for letter in np.flatnonzero(np.diff(edges)):
            index[position, letter] = bits(order[edges[letter]:edges[letter + 1]])
    shorter, longer = bits(np.flatnonzero(sizes == length)), bits(np.flatnonzero(sizes > length))

    first, second = [], []
    queries = np.flatnonzero(sizes == length)
    for begin in range(0, len(queries), QUERIES_AT_ONCE):
        held = queries[begin:begin + QUERIES_AT_ONCE]
        exact = np.full((len(held), longs), ~np.uint64(0))
        replaced, added = np.zeros_like(exact), exact
        for position in range(length):
            letter = codes[held, position]
            here = index[position, letter]
            replaced = replaced & here | exact & ~here
            exact = exact & here
            # The extra letter stands before this one, or after all of them.
            added = added & index[position + 1, letter] | exact
        found = replaced & shorter | added & longer
        query, at = np.nonzero(found)
        hit, bit = np.nonzero(np.unpackbits(found[query, at].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
        first.append(held[query[hit]])
        second.append(at[hit] * 64 + bit)
    none = [np.empty(0, np.int64)]
    return np.concatenate(first or none), np.concatenate(second or none)


def _search(key: tuple, block: pa.Table) -> pa.Table:
    """Near words of one block, each pair from both sides."""
    length = key[0].as_py()
    block = block.group_by("word").aggregate([("n", "max")])
    words, n = block["word"].to_pylist(), np.asarray(block["n_max"])
    a, b = near_words(words, length)
    grown = np.fromiter((len(words[i]) > length for i in b), bool, len(b))
    a, b = np.concatenate([a, b[grown]]), np.concatenate([b, a[grown]])
    words = pa.array(words, pa.string())
    return pa.table({"word": words.take(pa.array(a)), "n": n[a], "near": words.take(pa.array(b)), "near_n": n[b]})


def words_of(docs: DataFrame, pattern: str = LETTERS, min_length: int = 6,
             id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every run of ``pattern`` with at least ``min_length`` letters: ``doc_id`` and ``word``.

    A-Z come out in lower case. Null and empty texts have no words.
    """
    runs = docs.select(F.col(id_col).alias("doc_id"),
                       F.explode(F.regexp_extract_all(F.col(text_col), F.lit(pattern), F.lit(0))).alias("run"))
    return runs.where(F.length("run") >= min_length).select(
        "doc_id", F.translate("run", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz").alias("word"))


def vocabulary(words: DataFrame, min_length: int = 6, min_count: int = 5) -> DataFrame:
    """How often each ``word`` occurs, as ``n``; short and rare ones are left out."""
    return (words.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
            .where(F.col("n") >= min_count))


def _blocks(words: DataFrame, block_words: int) -> DataFrame:
    """Each word once for every group of words that may be near it."""
    def halves(length: Column) -> list[Column]:
        half = F.floor(length / 2).cast("int")
        return [F.struct(length.alias("length"), F.lit(side).alias("side"), part.alias("part"))
                for side, part in (("first", F.substring("word", F.lit(1), half)),
                                   ("last", F.substring("word", F.length("word") - half + 1, half)))]

    size = F.length("word")
    entries = words.select("word", "n", F.explode(F.array(*halves(size), *halves(size - 1))).alias("half"))
    crowded = entries.groupBy("half").count().where(F.col("count") > block_words).select(
        "half", F.ceil(F.col("count") / block_words).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("word"), F.col("parts")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.struct(F.least(own, other), F.greatest(own, other)))
    return (entries.join(crowded, "half", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
            .select("word", "n", "half", F.explode(pairs).alias("pair")))


def spelling_variants(words: DataFrame, ratio: int = RATIO, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The usual form of each word of a vocabulary with columns ``word`` and ``n``.

    Two words are near if one inserted, deleted or replaced letter turns one
    into the other. One row per word: ``word``, ``n``, ``n_near`` (near words),
    ``form`` (the most frequent near word, the smallest of equals, if it occurs
    at least ``ratio`` times as often; else null), ``form_n`` and ``root``, the
    word that forms lead to at last (the word itself without a form).

    Words must not repeat; null words and words of fewer than two letters are
    near nothing. An empty vocabulary gives no rows.
    """
    words = checkpointed(words.select("word", "n"))
    long_enough = words.where(F.length("word") >= 2)
    blocks = max(1, 4 * words.count() // block_words)
    near = (_blocks(long_enough, block_words)
            .groupBy(F.col("half.length").alias("length"), F.pmod(F.xxhash64("half", "pair"), F.lit(blocks)).alias("block"))
            .applyInArrow(_search, _NEAR))
    best = F.array_min(F.transform("near", lambda x: F.struct((-x["near_n"]).alias("n"), x["near"].alias("word"))))
    # A word has no more near words than its letters and the alphabet allow.
    forms = (near.groupBy("word").agg(F.collect_set(F.struct("near", "near_n")).alias("near"))
             .select("word", F.size("near").cast("long").alias("n_near"), best.alias("best")))
    enough = -F.col("best.n") >= ratio * F.col("n")
    found = checkpointed(words.join(forms, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(enough, F.col("best.word")).alias("form"),
        F.when(enough, -F.col("best.n")).alias("form_n")))
    return found.join(_roots(found), "word", "left").withColumn("root", F.coalesce("root", "word"))


def _roots(found: DataFrame) -> DataFrame:
    """Where forms lead to; each round doubles the steps taken, and counts grow with every step."""
    steps = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = checkpointed(steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        if steps.where("next IS NOT NULL").isEmpty():
            return steps.select("word", "root")
        steps = steps.drop("next")
