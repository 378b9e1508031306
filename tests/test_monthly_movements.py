"""Carrier switching, snapshot cleaning, target exports and the exclusion
funnel on hand-built rows with known answers. Ids and names are made up."""

import os

from segmentry.plans import churn, cleaning, network
from segmentry.streaming.daily_reach import carrier_hits, reach_of
from tests.tables import activity_row, app, conn, write_root

A, B = "Nimbus/Tel", "Kestrel/Link"


def link(ifa, period, *names):
    return (ifa, [(n, "4G") for n in names], [], "QZ", period)


def test_switching_counts_every_pair_and_skips_absent_months(spark, scratch_dir):
    root = write_root(spark, os.path.join(scratch_dir, "r"), connections=[
        link("d1", "202101", A, B), link("d1", "202103", A, B), link("d1", "202103", A, None),
        link("d2", "202101", A), link("d3", "202103", B), link("d4", "202101", "NaN"),
        link(None, "202101", A)])
    got = {(r.period, r.next_period, r.from_carrier, r.to_carrier): r.devices
           for r in network.carrier_switching(spark, root).collect()}
    m = ("202101", "202103")
    assert got == {(*m, A, A): 1, (*m, A, B): 1, (*m, B, A): 1, (*m, B, B): 1,
                   (*m, A, None): 1, (*m, None, B): 1}


def test_cleaning_keeps_one_of_equal_rows_and_is_stable(spark, scratch_dir):
    twice = activity_row("d1", apps=[app("b1"), app("b2")])
    turned = activity_row("d1", apps=[app("b2"), app("b1")])
    root = write_root(spark, os.path.join(scratch_dir, "r"), activity=[
        twice, twice, twice, turned, activity_row(None), activity_row(None),
        activity_row(cleaning.SHARED_ID)])
    out = os.path.join(scratch_dir, "clean")
    got = {r.status: (r.n_rows, r.devices)
           for r in cleaning.activity_snapshot_cleaning(spark, root, out).collect()}
    assert got == {"accepted": (2, 1), "repeat": (2, 1), "no_id": (2, 0), "shared_id": (1, 1)}
    accepted = cleaning.saved_rows(spark, out).where("status = 'accepted'").drop("status")
    again = cleaning.with_status(accepted).groupBy("status").count().collect()
    assert [tuple(r) for r in again] == [("accepted", 2)]


def test_target_exports_replace_a_list_that_became_empty(spark, scratch_dir):
    lapsed = [activity_row("d1", "202103", conns=[conn(A)])]
    never = [activity_row("d2", "202102", conns=[conn(B)], cities=["Alderport"])]
    listed = [("d1", "nimbus"), ("d2", "kestrel"), ("d2", "kestrel"), (None, "nimbus")]
    out = os.path.join(scratch_dir, "lists")

    def run(name, rows):
        root = write_root(spark, os.path.join(scratch_dir, name), activity=rows, churn_list=listed)
        found = {tuple(r) for r in churn.churn_target_exports(spark, root, out=out).collect()}
        files = {tuple(r) for n in ("never_user", "lapsed")
                 for r in spark.read.csv(f"{out}/{n}", header=True).collect()}
        assert files == found
        return found

    assert run("r1", lapsed + never) == {("lapsed", "d1", "nimbus"), ("never_user", "d2", "kestrel")}
    assert run("r2", never) == {("never_user", "d2", "kestrel")}


def test_exclusion_funnel_counts_list_rows_and_devices(spark, scratch_dir):
    root = write_root(spark, os.path.join(scratch_dir, "r"),
                      churn_list=[("d1", "kestrel"), ("d1", "orbita"), ("d2", "kestrel"), ("d3", "kestrel")],
                      connections=[link("d1", "202104", B), link("d2", "202104", B),
                                   link("d2", "202005", A), link("d9", "202104", B)],
                      home_location=[("d1", "Alderport", "t", "QZ", "202102"),
                                     ("d2", "Alderport City", "t", "QZ", "202102")])
    got = [(r.n_rows, r.devices) for r in churn.churn_exclusion_funnel(spark, root).collect()]
    assert got == [(4, 3), (3, 2), (2, 1), (0, 0), (3, 2)]


def test_rows_without_a_tracked_carrier_fold_into_their_day(spark):
    rows = [(f"d{i}", [("Wifi", "Wifi", 2)], "QZ", "20211001") for i in range(50)]
    rows.append(("d1", [(A, "Cellular", 6), (A, "Cellular", 6)], "QZ", "20211001"))
    daily = spark.createDataFrame(rows, "ifa string, connection array<struct<req_carrier_name string,"
                                        "mm_con_type_desc string, req_con_type int>>, country string, period string")
    hits = carrier_hits(daily, [A, B])
    assert sorted(map(tuple, hits.collect()), key=str) == [("20211001", A, "d1"), ("20211001", None, None)]
    assert {(r.carrier, r.reach) for r in reach_of(hits, [A, B]).collect()} == {(A, 1), (B, 0)}
