"""Folder scans, tenure, churn scores and CSV intake on hand-built rows. Ids, names and texts are made up."""

import os

import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import functions as F

from segmentry.plans import churn_model, lookup_intake, tenure
from segmentry.sources.schemas import schema_of
from segmentry.sources.tables import read_csv_exact, scan_folders
from tests.tables import write_root

A, B = "Nimbus/Tel", "Kestrel/Link"


def link(ifa, period, names=(), measured=()):
    return (ifa, [(n, "4G") for n in names], [("Cellular", n) for n in measured], "QZ", period)


def save_folders(spark, root, rows):
    for period in sorted({r[4] for r in rows}):
        month = spark.createDataFrame([r for r in rows if r[4] == period], schema_of("connections")).drop("country", "period")
        (month.drop("mm_connection") if period < "2021" else month).write.parquet(f"{root}/QZ/{period}")


def test_tenure_reads_plain_folders_whose_files_differ(spark, scratch_dir):
    rows = [link("d1", "202011", [A], [A]), link("d1", "202102", [A, A, "NaN", None], [B]), link("d1", "202102", [], [A]),
            link("d1", "202102", [A], [B]), link("d1", "202103", [A, B]), link("d2", "202103", [], [A]),
            link(None, "202103", [A]), ("d3", None, None, "QZ", "202103"), link("d1", "202109", [A])]
    root = os.path.join(scratch_dir, "plain")
    save_folders(spark, root, rows)
    got = {tuple(r) for r in tenure.carrier_tenure_history(spark, f"{root}/*/*").collect()}
    assert got == {("d1", A, "202011", "202109", 4, 5, 1), ("d1", B, "202103", "202103", 1, 0, 0)}
    scan = scan_folders(spark, f"{root}/*/*", "connections")
    assert {tuple(r) for r in scan.where("period = '202103'").select("country", "period").distinct().collect()} == {("QZ", "202103")}
    assert scan.where("period < '2021' AND mm_connection IS NOT NULL").isEmpty()


def test_churn_scores_follow_loyalty_and_ignore_the_future(spark, scratch_dir):
    """Loyal devices stay; the others come every second month."""
    months = [f"{y}{m:02d}" for y in (2020, 2021) for m in range(1, 13)]
    rows = [link(f"loyal{i}", p, [A]) for i in range(6) for p in months]
    rows += [link(f"loose{i}", p, [B, B]) for i in range(6) for k, p in enumerate(months) if k % 2 == i % 2]
    rows += [link(None, "202111", [A])]

    def run(name, held):
        root = write_root(spark, os.path.join(scratch_dir, name), connections=held)
        out = os.path.join(scratch_dir, f"{name}-out")
        return {(r.carrier, r.ifa): (r.churned, r.score) for r in churn_model.churn_scores(spark, root, out=out).collect()}, out

    got, out = run("full", rows * 2)
    assert got.keys() == {(A, f"loyal{i}") for i in range(6)} | {(B, f"loose{i}") for i in range(0, 6, 2)}
    assert all(churned == (c == B) and (score > 0.8 if churned else score < 0.2) for (c, _), (churned, score) in got.items())
    cut, _ = run("cut", [r for r in rows if r[4] != "202112"] * 2)
    assert {k: round(s, 9) for k, (_, s) in cut.items()} == {k: round(s, 9) for k, (_, s) in got.items()}
    # The saved model scores a later month.
    model = LogisticRegressionModel.load(f"{out}/model-202111")
    history = churn_model.carrier_history(spark.createDataFrame(rows, schema_of("connections")))
    later = churn_model.score(history, model, 2021 * 12 + 12)
    assert {r.ifa for r in later.where("score < 0.2").collect()} == {f"loyal{i}" for i in range(6)}
    nothing, _ = run("none", [link("d1", "202111", [A])])
    assert nothing == {(A, "d1"): (True, pytest.approx(0.5))}


def test_csv_values_arrive_unchanged(spark, scratch_dir):
    path = os.path.join(scratch_dir, "cells.csv")
    with open(path, "w", newline="") as file:
        file.write('geohash,area\n a ,"x, ""y"" \\"\n"","line\nbreak\r\nend"\n,\\\n"\\""","""quoted"""\nlast,""\n')
    got = [tuple(r) for r in read_csv_exact(spark, path, schema_of("geo_area")).collect()]
    assert got == [(" a ", 'x, "y" \\'), ("", "line\nbreak\r\nend"), (None, "\\"), ('\\"', '"quoted"'), ("last", "")]


def test_each_lookup_row_gets_its_first_status(spark, scratch_dir):
    tables = {
        "app_master": ["bundle,app_level_id,app_lifestage_id", "a,l1,s1", "a,l1,s1", "a,l1,s1", "b,l1,", "b,l2,", "c,l9,s1",
                       'd,"",s9', 'e,"",', ",l1,s1", ",l1,s1", '"",l1,s1', "f,l3,"],
        "app_level": ["app_level_id,app_l1_name,app_l2_name,app_l3_name", "l1,Games,G,g", "l2,Tools,T,t", "l3,X,,", "l3,Y,,"],
        "app_lifestage": ["app_lifestage_id,lifestage_name", "s1,Students"],
        "geo_area": ["geohash,area", "g1,Port", "g1,Town", "g1,Port"]}
    folder, out = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "out")
    os.makedirs(folder)
    for name, lines in tables.items():
        with open(f"{folder}/{name}.csv", "w") as file:
            file.write("\n".join(lines) + "\n")
    got = {(r.lookup, r.status): (r.n_rows, r.keys) for r in lookup_intake.lookup_csv_intake(spark, folder, out).collect()}
    assert len(got) == 20
    assert {k: v for k, v in got.items() if v[0]} == {
        ("app_master", "accepted"): (3, 3), ("app_master", "repeat"): (2, 1), ("app_master", "conflict"): (2, 1),
        ("app_master", "dangling"): (2, 2), ("app_master", "no_key"): (3, 1), ("app_level", "accepted"): (2, 2),
        ("app_level", "conflict"): (2, 1), ("app_lifestage", "accepted"): (1, 1), ("geo_area", "accepted"): (2, 1),
        ("geo_area", "repeat"): (1, 1)}
    saved = spark.read.parquet(f"{out}/app_master.parquet").select("bundle").collect()
    assert {r.bundle for r in saved} == {"a", "e", "f"}
    rejected = spark.read.parquet(f"{out}/rejected/app_master.parquet")
    assert rejected.where(F.col("status") == "conflict").count() == 2
