"""Sequence filling, spelling variants and vector codes against plain Python versions."""

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from segmentry.llm import sequence_filling, spelling, vector_codes
from segmentry.llm.encoding import tokenizer_path


def squares(gaps: list[int]) -> int:
    return sum(gaps.count(g) ** 2 for g in set(gaps) if g)


@pytest.mark.parametrize("length", [10, 64])
def test_each_piece_leaves_the_fewest_squared_gaps(length):
    sizes = np.random.default_rng(length).integers(1, length + 1, 300)
    sequence, offset = sequence_filling.place(sizes, length)
    gaps: dict[int, int] = {}
    for i in np.argsort(-sizes, kind="stable"):
        s, size = int(sequence[i]), int(sizes[i])
        after = {k: squares([*(g for j, g in gaps.items() if j != k), gaps[k] - size]) for k in gaps if gaps[k] >= size}
        if after:
            assert after[s] == min(after.values())
        else:
            assert s == len(gaps)
        assert offset[i] == length - gaps.get(s, length)
        gaps[s] = gaps.get(s, length) - size


def test_few_sequences_are_used():
    sizes = np.random.default_rng(1).lognormal(5.5, 1.2, 8000).astype(int) + 1
    _, _, pieces = sequence_filling.cut(sizes)
    sequence, _ = sequence_filling.place(pieces)
    assert sequence.max() + 1 <= 1.005 * sizes.sum() / sequence_filling.LENGTH


def test_documents_fill_sequences_with_their_ids(spark):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    texts = [None, "", " ", "same", "same", "one two three", "word " * 3000, "é 日本 " * 40, "x" * 5000, *["a b c " * k for k in range(40)]]
    rows = [(i if i != 3 else None, t, "x", 1) for i, t in enumerate(texts)] + [(5, "one two three", "y", 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, piece int")
    got = sequence_filling.fill_sequences(docs, group_tokens=3000).collect()
    want = [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for _, t, *_ in rows]
    for i, ids in enumerate(want):
        pieces = sorted((r.piece, r.start, bytes(r.ids)) for r in got if r.doc_id == rows[i][0])
        if i == 5 or i == len(want) - 1:
            pieces = pieces[:1]
        assert np.frombuffer(b"".join(x for *_, x in pieces), "<u4").tolist() == ids
        assert [p for p, *_ in pieces] == list(range(-(-len(ids) // 1024)))
    places: dict[int, list] = {}
    for r in got:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
        assert len(r.ids) == 4 * r.length and (r.piece == 0 or r.length == 1024)
    for held in places.values():
        ends = np.cumsum([n for _, n in sorted(held)])
        assert [a for a, _ in sorted(held)] == [0, *ends[:-1]] and ends[-1] <= 1024
    assert sequence_filling.fill_sequences(docs.limit(0)).count() == 0


def one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.mark.parametrize("block_words", [8192, 30])
def test_spelling_variants_match_all_pairs(spark, block_words):
    """Made-up words over a small alphabet; small blocks split the halves that many words share."""
    rng = random.Random(1)
    words = sorted({"".join(rng.choices("abé😀", k=rng.randint(1, 7))) for _ in range(700)} | {"x" * 5000, "x" * 5001, "x" * 99 + "y"})
    n = {w: rng.choice([1, 5, 30, 200, 2000]) for w in words}
    want = {}
    for w in words:
        near = [x for x in words if min(len(w), len(x)) >= 2 and one_edit(w, x)]
        best = min(near, key=lambda x: (-n[x], x), default=None)
        want[w] = (n[w], len(near), best if best and n[best] >= 5 * n[w] else None)

    def root(w: str) -> str:
        return root(want[w][2]) if want[w][2] else w

    rows = spark.createDataFrame([(w, k, "x") for w, k in n.items()], "word string, n long, root string")
    got = spelling.spelling_variants(rows, block_words=block_words).collect()
    assert {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in got} == {
        w: (*x, n[x[2]] if x[2] else None, root(w)) for w, x in want.items()}


def test_vocabulary_counts_whole_words(spark):
    texts = ["Straße STRAßE straße, Élan-élan", None, "", "straße1Straße short", "x" * 3000]
    docs = spark.createDataFrame([(i, t, "w") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    found = spelling.vocabulary(spelling.words_of(docs), min_count=1).collect()
    assert {r.word: r.n for r in found} == {"straße": 5, "x" * 3000: 1}
    assert spelling.spelling_variants(spelling.vocabulary(spelling.words_of(docs.limit(0)))).count() == 0


def plain_codes(vectors: np.ndarray, parts: int, entries: int, rounds: int):
    """Codes, errors and codebooks by comparing everything in every round."""
    x = np.floor(vectors * 256).astype(int).reshape(len(vectors), parts, -1)
    books = x[:entries].copy()
    for step in range(rounds + 1):
        apart = ((x[:, None] - books[None]) ** 2).sum(3)
        codes = apart.argmin(1)
        if step < rounds:
            for p in range(parts):
                for e in set(codes[:, p]):
                    held = x[codes[:, p] == e, p]
                    books[e, p] = held.sum(0) // len(held)
    return codes, apart.min(1).sum(1), books.transpose(1, 0, 2)


@pytest.mark.parametrize("rounds", [0, 2, 6])
def test_vector_codes_match_full_comparisons(spark, rounds):
    """Clustered vectors, repeated ones, and rows that cannot be coded."""
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(12, 16))[rng.integers(0, 12, 400)] + rng.normal(scale=0.2, size=(400, 16))
    vectors[50:60] = vectors[3]
    vectors[:30] = np.round(vectors[:30], 1)
    codes, error, books = plain_codes(vectors, 4, 9, rounds)
    odd = [None, [], [None] * 16, [float("nan")] * 16, [float("inf")] * 16, [1.0]]
    rows = [(i, v.tolist(), i % 3 or None, "x") for i, v in enumerate(vectors)] + [(-i, v, 1, "y") for i, v in enumerate(odd[:5], 1)] + [(900, odd[5], 1, "z")]
    rng.shuffle(rows)
    found, got_books = vector_codes.compress(spark.createDataFrame(
        [tuple(r) for r in rows], "vec_id long, embedding array<double>, label int, codes string"), parts=4, entries=9, rounds=rounds)
    assert (got_books == books).all()
    assert {r.vec_id: (list(r.codes), r.error, r.label) for r in found.collect()} == {
        i: (codes[i].tolist(), error[i], i % 3 or None) for i in range(400)}


def test_bounds_spare_most_comparisons():
    rng = np.random.default_rng(6)
    centres = rng.normal(scale=300, size=(20, 4)).round()
    parts = centres[rng.integers(0, 20, 5000)] + rng.integers(-9, 9, (5000, 4))
    chosen, bounds, stamps = np.zeros(5000, np.uint8), np.zeros(5000), np.full(5000, -1, np.int8)
    history = [centres + 5]
    assert vector_codes.reassign(parts, history, chosen, bounds, stamps) == 5000
    history += [centres - 5, centres + 4]
    assert vector_codes.reassign(parts, history, chosen, bounds, stamps) < 500
    assert (chosen == vector_codes.nearest(parts, history[-1])[0]).all()


def test_few_or_no_vectors_can_be_coded(spark):
    schema = "vec_id long, embedding array<float>, label int"
    found, books = vector_codes.compress(spark.createDataFrame([], schema))
    assert found.count() == 0 and books.size == 0
    found, books = vector_codes.compress(spark.createDataFrame([(None, [0.5] * 16, None)] * 2, schema))
    assert [(bytes(r.codes), r.error) for r in found.collect()] == [(bytes(16), 0)] * 2 and books.shape == (16, 2, 1)
    with pytest.raises(ValueError):
        vector_codes.compress(spark.createDataFrame([(1, [0.5] * 15, None)], schema))
