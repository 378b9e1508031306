"""The device master and app affinity on hand-built rows; ids and names are made up."""

import os

import pytest

from segmentry.plans import affinity, devices
from segmentry.plans.defaults import SHARED_ID
from tests.tables import activity_row, app, conn, device, write_root


@pytest.fixture
def tables(spark, scratch_dir):
    acts = [
        activity_row("d1", "202101", conns=[conn("A"), conn("B"), conn("B")], dev=device("Old")),
        activity_row("d1", "202102", conns=[conn("NaN"), conn(None)], dev=device("null")),
        activity_row("d2", "202102", conns=[conn("C"), conn("B")], dev=device("")),
        activity_row("d2", "202103", conns=None, dev=device("New")),
        activity_row(SHARED_ID, "202101", conns=[conn("A")]), activity_row(None, "202101", conns=[conn("A")])]
    model = [("d1", "age", "25-34", "50+", "QZ", "202101"), ("d1", "age", None, "18-24", "QZ", "202103"),
             ("d3", "gender", "", "F", "QZ", "202102")]
    return write_root(spark, os.path.join(scratch_dir, "tables"), activity=acts, demographics=model,
                      home_location=[("d1", "North", "t", "QZ", "202101"), ("d1", "South", "t", "QZ", "202102")])


WANT = [("d1", "202101", "202103", "B", "Old", "South", None, "25-34", None),
        ("d2", "202102", "202103", "B", "New", None, None, None, None),
        ("d3", "202102", "202102", None, None, None, None, None, "F")]


def test_latest_usable_value_wins(spark, scratch_dir, tables):
    got = devices.device_master(spark, tables, out=os.path.join(scratch_dir, "master"))
    assert sorted(map(tuple, got.collect())) == WANT


@pytest.mark.parametrize("order", [["202101", "202102", "202103"], ["202103", "202101", "202102", "202102"]])
def test_months_added_one_by_one_give_the_same_table(spark, scratch_dir, tables, order):
    """Also when they come late or twice."""
    path = os.path.join(scratch_dir, "master")
    devices.device_master(spark, write_root(spark, os.path.join(scratch_dir, "none")), out=path)
    for month in order:
        devices.add_months(spark, tables, path, [month])
    got = devices.saved_devices(spark, path).select(
        "ifa", "first_period", "last_period", "carrier", "handset", "home_district", "affluence", "age", "gender")
    assert sorted(map(tuple, got.collect())) == WANT


def test_affinity_counts_devices_once(spark, scratch_dir):
    """x and y share two of four devices; z is used with x by one; 'null' is no app."""
    used = {"d1": "xxy", "d2": "xy", "d3": "xz", "d4": "z"}
    acts = [activity_row(d, apps=[app("b", a) for a in names]) for d, names in used.items()] * 2
    acts += [activity_row("d5", apps=[app("b", "null"), app("b", None)]), activity_row(SHARED_ID, apps=[app("b", "y"), app("b", "z")])]
    root = write_root(spark, os.path.join(scratch_dir, "tables"), activity=acts)
    assert sorted(map(tuple, affinity.app_affinity(spark, root).collect())) == [
        ("202101", "x", "y", 2, 3, 2, 4 * 2 / 6), ("202101", "x", "z", 1, 3, 2, 4 * 1 / 6)]
    assert [r.app_b for r in affinity.app_affinity(spark, root, min_percent=50).collect()] == ["y"]
