"""Every stage of the corpus pipeline on small documents made up for the test."""

import os
import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def words(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(n))


@pytest.fixture
def stage(spark, scratch_dir):
    """Runs one stage over ``{doc_id: text}`` and returns what it keeps."""
    def run(name, texts, **tables):
        for table, (rows, schema) in tables.items():
            spark.createDataFrame(rows, schema).write.parquet(os.path.join(scratch_dir, f"{table}.parquet"))
        docs = spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in texts], COLUMNS)
        kept = dict(corpus_pipeline.STAGES)[name](spark, docs, scratch_dir)
        if name != "packing":
            assert kept.columns == docs.columns
            rows = kept.collect()
            assert all(r.n_chars == len(r.text or "") for r in rows)
            return sorted(((r.doc_id, r.text) for r in rows), key=repr)
        return kept.collect()
    return run


def test_toxic_documents_go_and_clean_ones_stay(stage):
    texts = [(i, words(i, 30) + (" you vile awful scum" if i % 3 == 0 else " have a lovely day")) for i in range(300)]
    labels = [(i, 1, int(i % 3 == 0)) for i in range(240)]
    odd = [(1000, None), (1001, ""), (None, "have a lovely day")]
    kept = stage("toxicity", texts + odd, labels=(labels, "doc_id long, quality int, toxic int"))
    assert kept == sorted([x for x in texts if x[0] % 3] + odd, key=repr)


def test_one_of_each_group_of_near_copies_stays(stage):
    text = words(1, 100)
    texts = [(3, text), (5, text), (4, text + " more"), (6, words(2, 100)), (7, None), (8, None), (9, ""), (None, text)]
    assert stage("near copies", texts) == sorted([x for x in texts if x[0] not in (4, 5)], key=repr)


def test_repeated_passages_are_cut_once(stage):
    passage = words(3, 60)
    texts = [(1, f"{words(4, 9)}\n{passage}"), (2, f"{words(5, 9)}\n\n{passage}\n  end"), (3, passage), (4, words(3, 40)), (5, None)]
    kept = dict(stage("repeated passages", texts))
    assert kept.keys() == {1, 2, 4, 5} and kept[1] == texts[0][1] and kept[4] == texts[3][1]
    assert kept[2].split() == [*words(5, 9).split(), "end"] and "\n" in kept[2]


def test_benchmark_passages_are_cut(stage):
    item = words(6, 20)
    texts = [(1, f"{words(7, 80)} {item} {words(8, 80)}"), (2, words(9, 50)), (3, item), (4, None), (None, words(9, 5))]
    kept = dict(stage("benchmark passages", texts, benchmark=([(1, item), (2, None)], "item_id long, text string")))
    assert kept.keys() == {1, 2, 4, None} and kept[2] == texts[1][1]
    assert kept[1].split() == [*words(7, 80).split(), *words(8, 80).split()]


def test_no_task_needs_two_python_workers_to_cut_benchmark_passages(spark, scratch_dir):
    """Each worker takes memory of its own, so a shuffle parts the search from the removal."""
    spark.createDataFrame([(1, words(6, 20))], "item_id long, text string").write.parquet(
        os.path.join(scratch_dir, "benchmark.parquet"))
    docs = spark.createDataFrame([(1, words(6, 20), "en", "web", 139)], COLUMNS)
    plan = corpus_pipeline.cut_benchmarks(spark, docs, scratch_dir)._jdf.queryExecution().executedPlan().toString()
    assert [part.count("MapInArrow") for part in plan.split("Exchange") if "MapInArrow" in part] == [1, 1]


def test_all_that_is_left_is_packed(stage):
    rows = stage("packing", [(1, words(1, 900)), (2, ""), (3, None)])
    assert {r.doc_id for r in rows} == {1, 2, 3}
    assert all(r.length <= 1024 for r in rows)
