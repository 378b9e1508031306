"""Operators on whole texts against plain Python versions, odd rows included."""

import re

import numpy as np
import pyarrow as pa
import pytest

from segmentry.llm import decontamination, license_scan, ngram_join, substring_dedup, toxicity
from segmentry.llm.shared import checkpointed

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, kind int, block long, name string"


def passage(start: int, n: int) -> str:
    return " ".join(f"w{k}" for k in range(start, start + n))


def odd_rows() -> list[tuple[int, str | None]]:
    """Made-up texts: copies, near copies, shared passages, runs, empty and null ones."""
    base = passage(0, 60)
    rng = np.random.default_rng(3)
    texts = [None, "", " \n\t", "one", "two words", base, base, base.upper(), base.replace("w30", "x"),
             "a " * 50, "b " + "a " * 30 + "c", "x y " * 40, passage(100, 30) + "\n" + base,
             base[:150] + " " + passage(300, 25), passage(310, 25) + " é ü", passage(0, 3000)]
    texts += [" ".join(rng.choice(["p", "q", "r"], 80)) for _ in range(8)]
    edited = [w.split() for w in [passage(500, 150)] * 12]
    for k, words in enumerate(edited):
        for at in rng.integers(0, 150, k):
            words[at] = f"edit{k}_{at}"
    return list(enumerate(texts + [" ".join(x) for x in edited]))


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, None, 1, "n") for i, t in odd_rows()], SCHEMA)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.mark.parametrize("window", [5, 20])
def test_repeated_passages_go(docs, window):
    seen, want = set(), {}
    for i, text in odd_rows():
        held = words(text)
        hit = [False] * len(held)
        for p in range(len(held) - window + 1):
            key = tuple(held[p:p + window])
            if key in seen:
                hit[p:p + window] = [True] * window
            seen.add(key)
        want[i] = (" ".join(w for w, h in zip(held, hit, strict=True) if not h), len(held), sum(hit))
    got = substring_dedup.remove_repeats(docs, window, block_documents=5).collect()
    assert {r.doc_id: (r.text, r.n_words, r.n_removed) for r in got} == want


def test_untouched_texts_keep_their_layout(spark):
    rows = spark.createDataFrame([(1, "a\n b"), (2, passage(0, 20)), (3, passage(0, 20)), (None, "x")], "doc_id long, text string")
    got = substring_dedup.remove_repeats(rows, 10, keep_layout=True)
    assert {r.doc_id: r.text for r in got.collect()} == {1: "a\n b", 2: passage(0, 20), 3: ""}


def test_texts_keep_their_layout_around_removed_passages(spark):
    code = "def f(x):\n    return  x\n\n"
    rows = [(1, passage(0, 20)), (2, f"{code}{passage(0, 20)}\n\t- é list\n{passage(0, 12)}\n"), (3, f" {passage(5, 12)} ")]
    got = substring_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), 10, keep_layout=True)
    assert {r.doc_id: (r.text, r.n_removed) for r in got.collect()} == {
        1: (passage(0, 20), 0), 2: (f"{code}\n\t- é list\n\n", 32), 3: ("  ", 12)}


def jaccard_groups(rows, size, percent):
    sets = {}
    for i, text in rows:
        held = words((text or "").translate(LOWER))
        sets[i] = {tuple(held[k:k + size]) for k in range(max(1, len(held) - size + 1))} if held else set()
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and group[i] != group[j] and 100 * len(a & b) >= percent * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
                    changed = True
    return {i: (len(s), group[i]) for i, s in sets.items()}


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_similar_documents_match_all_pairs(docs, size, percent):
    got = ngram_join.similar_documents(docs, size, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == jaccard_groups(odd_rows(), size, percent)


def test_passages_of_items_are_found(spark, docs):
    items = [(1, passage(10, 12)), (2, "One"), (3, None), (4, ""), (5, passage(505, 10) + " zz"), (6, "a a a"), (7, passage(10, 12))]
    bench = spark.createDataFrame(items, "item_id long, text string")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
    windows: dict[tuple, set[int]] = {}
    for item, text in items:
        held = split(text)
        for k in range(max(1, len(held) - 9) if held else 0):
            windows.setdefault(tuple(held[k:k + 10]), set()).add(item)
    for per_automaton in (20_000, 3):
        found = decontamination.find_passages(docs, bench, items_per_automaton=per_automaton)
        got = {r.doc_id: (r.n_words, r.n_hit, set(r["items"])) for r in decontamination.count_hits(found).collect()}
        for i, text in odd_rows():
            held, hit, ids = split(text), set(), set()
            for window, of in windows.items():
                for k in range(len(held) - len(window) + 1):
                    if tuple(held[k:k + len(window)]) == window:
                        hit |= set(range(k, k + len(window)))
                        ids |= of
            assert got[i] == (len(held), len(hit), ids), i


def test_passages_are_cut_out_and_the_rest_stays(spark):
    item = passage(0, 10)
    rows = spark.createDataFrame([(1, f"Keep this, {item}! And  that: it is longer than the item by a few words."),
                                  (2, item), (3, "clean\n text")], "doc_id long, text string")
    bench = spark.createDataFrame([(1, item)], "item_id long, text string")
    found = decontamination.remove_passages(decontamination.find_passages(rows, bench))
    assert {r.doc_id: r.text for r in found.collect()} == {
        1: "Keep this, ! And  that: it is longer than the item by a few words.", 2: None, 3: "clean\n text"}


def test_licenses_are_found_once_and_in_place(spark):
    notice = license_scan.TEMPLATES["Apache-2.0"]
    rows = [(1, f"{passage(0, 50)}\n{notice}\n{passage(50, 50)}"), (2, notice.upper()), (3, "Licensed by nobody"), (4, None),
            (5, license_scan.TEMPLATES["MIT text"].replace("hereby", "herewith"))]
    got = license_scan.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.license, r.start_word, r.end_word) for r in got} >= {(1, "Apache-2.0", 50, 58), (2, "Apache-2.0", 0, 8)}
    assert {r.doc_id for r in got} == {1, 2, 5}


@pytest.mark.parametrize(("notice", "names"), [
    ("This work is licensed under the GNU General Public License, version 2", {"GPL-2.0"}),
    ("This work is licensed under the GNU General Public License, version 3.", {"GPL-3.0"}),
    ("This work is licensed under the GNU General Public License, version 9", set()),
    ("This work is licensed under the GNU Lesser General Public License, version 2.1", {"LGPL-2.1"}),
    ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General"
     " Public License as published by the Free Software Foundation; either version 3 of the License", {"LGPL-3.0 header"}),
    ("Licensed under the MIT License", {"MIT"}), ("Licensed under the ISC license", {"ISC"}),
    ("Licensed under the Mozilla Public License, version 2.0", {"MPL-2.0"}), ("Licensed under CC0 1.0", {"CC0-1.0"}),
    ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", {"CC-BY-SA-4.0"}),
    ("Licensed under CC BY-NC 4.0.", {"CC-BY-NC-4.0"}), ("Licensed under the Apache License, Version 1.1", set())])
def test_licenses_are_told_apart_by_name_and_version(notice, names):
    held = license_scan.Templates(license_scan.TEMPLATES)
    hashes, _ = license_scan.shingles(pa.array([f"{passage(0, 9)} {notice} {passage(9, 9)}"]))
    assert {name for name, *_ in held.search(hashes, 0.8)} == names


def test_classifier_learns_words_it_can_generalise(spark):
    """Made-up labels: texts with the word "vile" are toxic."""
    rng = np.random.default_rng(0)
    texts = [" ".join(rng.choice([f"v{k}" for k in range(300)], 30)) for _ in range(1500)]
    labels = [int(k % 5 == 0) for k in range(len(texts))]
    texts = [t + " Vile, " + t[:20] if label else t for t, label in zip(texts, labels, strict=True)]
    rows = spark.createDataFrame(list(zip(range(len(texts)), texts, labels, strict=True)), "doc_id long, text string, label int")
    model = toxicity.train(rows.where("doc_id < 1000"))
    scores = {r.doc_id: r.score for r in toxicity.score(rows.where("doc_id >= 1000"), model).collect()}
    assert np.mean([(scores[i] >= 0.5) == labels[i] for i in scores]) > 0.97
    empty = spark.createDataFrame([(1, None), (2, ""), (None, "x")], "doc_id long, text string")
    assert all(0 <= r.score < 0.5 for r in toxicity.score(empty, model).collect())


def test_classifier_without_labels_is_neutral(spark):
    model = toxicity.train(spark.createDataFrame([], "text string, label int"))
    row = toxicity.score(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), model).first()
    assert row.score == 0.5


def test_features_do_not_cross_texts():
    one, _ = toxicity.features(pa.array(["a b", None, "c"]))
    assert np.bincount(one, minlength=3).tolist() == [3, 0, 1]


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    bench = spark.createDataFrame([], "item_id long, text string")
    assert substring_dedup.remove_repeats(none).count() == 0
    assert ngram_join.similar_documents(none).count() == 0
    assert license_scan.find_licenses(none).count() == 0
    assert decontamination.find_passages(none, bench).count() == 0


def test_an_id_with_two_texts_is_judged_by_each(spark):
    """Two rows share id 1: one is a near copy of document 2, the other of nothing."""
    near = passage(0, 99)
    rows = spark.createDataFrame([(1, passage(500, 90)), (1, passage(0, 100)), (2, near), (2, near)], "doc_id long, text string")
    found = {(r.doc_id, r.n_shingles): r.component_id for r in ngram_join.similar_documents(rows).collect()}
    assert found == {(1, 88): 1, (1, 98): 1, (2, 97): 1}


def test_a_quoted_passage_does_not_pair_its_documents(spark, monkeypatch):
    """Long documents that share one passage and nothing else are hardly ever compared."""
    monkeypatch.setattr(ngram_join, "FREQUENT_SHARE", 2)  # stands for a passage too rare to be frequent
    kept = []
    monkeypatch.setattr(ngram_join, "checkpointed", lambda frame: kept.append(checkpointed(frame)) or kept[-1])
    quoted = " ".join(f"quotedpassageword{k}" for k in range(100))
    rows = [(d, f"{quoted} " + " ".join(f"w{d}x{k}" for k in range(1500))) for d in range(150)]
    rows.append((150, rows[7][1] + " more"))
    found = ngram_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {d: 7 if d == 150 else d for d in range(151)}
    assert max(frame.count() for frame in kept if frame.columns == ["a", "b"]) < 10
