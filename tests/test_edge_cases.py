"""Edge cases on hand-built rows: missing values, ties, repeated ids, and
both modes of the literal/strict options. Ids and names are made up."""

import os

import pytest

from segmentry.operators import segments as ops
from segmentry.plans import (campaign, carrier_profiles, churn, drilldown, geo, network,
                             population, scans, segment_jobs)
from tests.tables import activity_row, app, conn, device, taxonomy, write_root

A = "Nimbus/Tel"


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


@pytest.fixture()
def root(spark, scratch_dir):
    def make(**tables):
        return write_root(spark, os.path.join(scratch_dir, f"root{len(os.listdir(scratch_dir))}"),
                          **tables)
    return make


def test_flattening_skips_empty_and_null_arrays(spark, root):
    r = root(activity=[activity_row("d1", apps=[app("b1"), app("b2")]),
                       activity_row("d2", apps=[]), activity_row("d3", apps=None)])
    assert rows(scans.app_usage(spark, r), "ifa", "bundle") == [("d1", "b1"), ("d1", "b2")]


def test_categories_drop_null_and_null_string(spark, root):
    tax = taxonomy(("g1", "L1", "Games", "Action", None), ("g2", "L2", "Games", "Puzzle", None),
                   ("n1", "L3", "null", "x", None), ("n2", "L4", None, "y", None))
    r = root(activity=[activity_row("d1", apps=[app("g1"), app("g2")], conns=[conn(A)]),
                       activity_row("d2", apps=[app("n1")], conns=[conn(A)]),
                       activity_row("d3", apps=[app("n2")], conns=[conn(A)])], **tax)
    out = carrier_profiles.top_categories(spark, r, carriers=[A])
    assert rows(out, "app_l1_name", "reach", "rank") == [("Games", 1, 1)]


def test_age_distribution_keeps_members_without_age(spark, root):
    r = root(activity=[activity_row("d1", conns=[conn(A)]), activity_row("d2", conns=[conn(A)])],
             demographics=[("d1", "age", None, "25-34", "QZ", "202101")])
    out = carrier_profiles.age_distribution(spark, r, carriers=[A])
    assert {(x.age, x.reach) for x in out.collect()} == {("25-34", 1), (None, 1)}


def test_price_grade_recoding(spark, root):
    acts = [activity_row(f"d{i}", conns=[conn(A)], dev=device(grade=g))
            for i, g in enumerate(["1", "4", "x", None], start=1)]
    acts.append(activity_row("d5", conns=[conn(A)], dev=None))
    acts[-1] = ("d5", [], [conn(A)], [], None, "QZ", "202101")
    out = carrier_profiles.price_grade_distribution(spark, root(activity=acts), carriers=[A])
    assert rows(out, "grade", "reach") == [("high", 1), ("unknown", 4)]


def _seven_categories():
    entries, acts = [], []
    for i in range(7):
        entries.append((f"b{i}", f"L{i}", f"C{i}", f"G{i}", None))
    for d in range(7):
        # device d uses categories 0..(6-d): category i is used by 7-i devices
        acts.append(activity_row(f"d{d}", conns=[conn(A)],
                                 apps=[app(f"b{i}", asn=f"app{i}") for i in range(7 - d)]))
    return entries, acts


@pytest.mark.parametrize("skip,expected", [(1, [6, 5, 4, 3, 2]), (0, [7, 6, 5, 4, 3])])
def test_drilldown_skips_the_leader_by_default(spark, root, skip, expected):
    entries, acts = _seven_categories()
    r = root(activity=acts, **taxonomy(*entries))
    out = drilldown.top_apps_by_category(spark, r, carriers=[A], skip=skip)
    got = sorted({(x.category_rank, x.reach) for x in out.collect()})
    assert [reach for _, reach in got] == expected
    assert [rank for rank, _ in got] == list(range(skip + 1, skip + 6))


def test_ties_break_by_name_with_null_last(spark, root):
    acts = [activity_row("d1", conns=[conn(A)], apps=[app("x", asn="b"), app("y", asn="a"),
                                                       app("z", asn=None)])]
    out = carrier_profiles.top_handsets(spark, root(activity=acts), carriers=[A], k=1)
    assert out.count() == 1
    r = root(activity=[activity_row(i, conns=[conn(A)], dev=device(name=n))
                       for i, n in [("d1", "b"), ("d2", "a"), ("d3", None)]])
    ranked = carrier_profiles.top_handsets(spark, r, carriers=[A], k=2)
    assert rows(ranked, "rank", "device_name") == [(1, "a"), (2, "b")]


def test_app_listed_under_category_and_genre(spark, root):
    entries = [("b1", "L1", "X", "Y", None), ("b2", "L2", "Y", "Z", None),
               ("b3", "L3", "W", "V", None)]
    acts = [activity_row(f"d{i}", conns=[conn(A)],
                         apps=[app("b3", asn="w")] + ([app("b1", asn="both")] if i < 3 else [])
                         + ([app("b2", asn="y")] if i < 2 else []))
            for i in range(4)]
    out = drilldown.top_apps_by_category(spark, root(activity=acts, **taxonomy(*entries)),
                                         carriers=[A])
    listed = {(x.category, x.asn) for x in out.collect()}
    assert ("X", "both") in listed and ("Y", "both") in listed


def test_mean_requests_ignore_repeated_segment_ids(spark, root):
    entries = [("b0", "L0", "Lead", "Lead", None), ("b1", "L1", "C", "G", None)]
    lead = [app("b0", asn="lead")]
    acts = [activity_row("d1", conns=[conn(A)], apps=lead + [app("b1", asn="x", brq=10)]),
            activity_row("d1", conns=[conn(A)], apps=[]),
            activity_row("d2", conns=[conn(A)], apps=lead + [app("b1", asn="x", brq=40)]),
            activity_row("d3", conns=[conn(A)], apps=lead)]
    out = drilldown.top_apps_with_usage(spark, root(activity=acts, **taxonomy(*entries)),
                                        carriers=[A])
    assert rows(out, "category", "asn", "reach", "avg_requests") == [("C", "x", 2, 25.0)]


def test_price_tiers_overlap_at_edges(spark, root):
    demo = [(f"d{i}", "age", None, "25-34", "QZ", "202112") for i in range(4)]
    aff = []
    for i, price in enumerate([350.0, 500.0, 750.0, None]):
        aff.append(tuple([f"d{i}", f"P{i}", None, None, price] + [None] * 31 + ["QZ", "202112"]))
    out = drilldown.top_handsets_by_price_tier(spark, root(demographics=demo, affluence=aff))
    named = {(x.tier, x.device_name) for x in out.collect() if x.device_name}
    assert named == {("t4", "P0"), ("t3", "P0"), ("t3", "P1"), ("t2", "P1"), ("t2", "P2"),
                     ("t1", "P2")}


def test_span_hours_round_half_up(spark, root):
    entries = [("g", "L1", "Games", "G", None)]
    acts = [activity_row("d1", apps=[app("g", minutes=29)]),
            activity_row("d2", apps=[app("g", minutes=30)]),
            activity_row("d3", apps=[app("g", minutes=150)])]
    out = population.activity_span_histogram(spark, root(activity=acts, **taxonomy(*entries)))
    assert rows(out, "span_hours", "reach") == [(0.0, 1), (1.0, 1), (3.0, 1)]


def test_request_bands_are_open(spark, root):
    apps = [app("b", brq=v) for v in [1, 2, 500, 501, 1000, 1001, 192828, None]]
    r = root(activity=[activity_row("d1", period="202112", apps=apps)],
             churn_list=[("d1", "kestrel"), ("d1", "kestrel")])
    band = churn.request_bands(spark, r).collect()[0]
    assert (band.low_rows, band.mid_rows, band.high_rows, band.other_rows) == (1, 1, 1, 5)
    stats = churn.request_stats(spark, r).collect()[0]
    assert (stats.min_requests, stats.max_requests, stats.n_rows) == (1, 192828, 7)


def test_cellular_and_wifi_on_different_records_count_as_both(spark, root):
    acts = [activity_row("d1", conns=[conn(A, "Cellular", 6), conn("NaN", "Wifi", 2)]),
            activity_row("d2", conns=[conn(A, "Cellular", 2)])]
    mix = network.connectivity_mix_monthly(spark, root(activity=acts)).collect()[0]
    assert (mix.cellular_devices, mix.wifi_devices, mix.both_devices) == (2, 2, 2)


def test_4g_needs_carrier_and_generation_on_one_record(spark, root):
    c = [("d1", [(A, "3G"), ("Orbita", "4G")], [], "QZ", "202101"),
         ("d2", [(A, "4G")], [], "QZ", "202101")]
    out = segment_jobs.fourg_carrier_segments(spark, root(connections=c), carriers=[A, "Orbita"])
    assert rows(out, "carrier", "ifa") == [(A, "d2"), ("Orbita", "d1")]


@pytest.mark.parametrize("mode,expected", [("any", ["d1", "d2"]), ("never", ["d2"])])
def test_other_carrier_literal_and_never(spark, root, mode, expected):
    acts = [activity_row("d1", conns=[conn(A), conn("B")]), activity_row("d2", conns=[conn("B")]),
            activity_row("d3", conns=[conn(A)]), activity_row("d4", conns=[conn(None)])]
    r = root(activity=acts)
    out = ops.other_carrier_segment(spark.read.parquet(f"{r}/activity.parquet"), A, None,
                                    mode=mode)
    assert sorted(x.ifa for x in out.collect()) == expected


def test_multi_sim_counts_cellular_names_only(spark, root):
    c = [("d1", [], [("Cellular", "A"), ("Cellular", "B"), ("Cellular", "B")], "QZ", "202101"),
         ("d2", [], [("Cellular", "A"), ("Fixed", "B")], "QZ", "202101")]
    out = network.multi_sim_distribution(spark, root(connections=c))
    assert rows(out, "sims", "reach", "dual_sim") == [(2, 1, 1)]


def _aff(ifa, geohash, period="202112", price=600.0, name="P"):
    return tuple([ifa, name, None, None, price] + [None] * 13 + [geohash] + [None] * 17
                 + ["QZ", period])


def test_geofence_keeps_empty_cells(spark, root):
    r = root(geo_area=[("c1", "A1"), ("c2", "A1"), ("c2", "A1")],
             affluence=[_aff("d1", "c1"), _aff("d1", "c1")])
    assert rows(geo.geohash_reach(spark, r), "geohash", "reach") == [("c1", 1), ("c2", 0)]
    size = geo.geofence_size(spark, r).collect()[0]
    assert (size.n_rows, size.reach) == (2, 1)
    handsets = geo.geofence_premium_handsets(spark, r).collect()
    assert sorted((x.device_name or "", x.reach) for x in handsets) == [("", 0), ("P", 1)]


@pytest.mark.parametrize("strict,expected", [(False, ["d1", "d2"]), (True, ["d1"])])
def test_city_match_literal_and_strict(spark, root, strict, expected):
    r = root(churn_list=[("d1", "kestrel"), ("d2", "kestrel")],
             activity=[activity_row("d1", cities=["Alderport"]),
                       activity_row("d2", cities=["alderport"])])
    out = churn.churn_list_city_match(spark, r, strict=strict)
    assert sorted(x.ifa for x in out.collect()) == expected


def test_minus_collapses_repeated_ids(spark, root):
    r = root(churn_list=[("d1", "x"), ("d1", "x"), ("d2", "x")],
             activity=[activity_row("d2", period="202112", conns=[conn(A)])])
    assert rows(segment_jobs.segment_minus(spark, r), "ifa") == [("d1",)]


def test_history_and_flags(spark, root):
    c = [("d1", [("Kestrel/Link", "4G"), ("Nimbus/Tel", "3G"), ("NaN", None)], [], "QZ",
          "202101")]
    r = root(churn_list=[("d1", "kestrel")], connections=c)
    hist = churn.churn_carrier_history(spark, r, "202101", "202102").collect()[0]
    assert (hist.m202101, hist.m202102) == ("kestrel,nimbus", "")
    flags = churn.churn_carrier_period_flags(spark, r).collect()[0]
    assert (flags.focal_2021, flags.focal_2020) == ("Yes", "No")


def test_campaign_gain(spark, root):
    acts = ([activity_row(d, period="202101", conns=[conn(A)]) for d in ["d1", "d2"]]
            + [activity_row(d, period="202102", conns=[conn(A)]) for d in ["d2", "d3", "d4"]])
    lst = [(d, "Alderport", "Kestrel", "1", "0") for d in ["d1", "d2", "d3", "d3"]]
    r = root(activity=acts, campaign_list=lst)
    assert rows(campaign.campaign_gain(spark, r), "ifa") == [("d3",)]
    presence = campaign.campaign_presence(spark, r).collect()
    by = {(x.period, x.seen): (x.n_rows, x.reach) for x in presence}
    assert by[("202101", True)] == (2, 2) and by[("202101", False)] == (2, 1)
    assert by[("202102", True)] == (3, 2) and by[("202102", False)] == (1, 1)


def test_repeating_every_row_leaves_reach_unchanged(spark, sf001, scratch_dir):
    src = spark.read.parquet(os.path.join(sf001, "activity.parquet"))
    doubled = os.path.join(scratch_dir, "doubled")
    for name in ["app_master", "app_level", "app_lifestage"]:
        spark.read.parquet(os.path.join(sf001, f"{name}.parquet")).write.parquet(
            os.path.join(doubled, f"{name}.parquet"))
    src.unionByName(src).write.parquet(os.path.join(doubled, "activity.parquet"))
    once = carrier_profiles.top_categories(spark, sf001).collect()
    twice = carrier_profiles.top_categories(spark, doubled).collect()
    assert sorted(once) == sorted(twice)


def test_repeated_list_rows_count_again_on_request(spark, root):
    acts = [activity_row("d1", period="202112", apps=[app("b", brq=100), app("b", brq=700)]),
            activity_row("d2", period="202112", apps=[app("b", brq=10)])]
    r = root(activity=acts, churn_list=[("d1", "kestrel"), ("d1", "kestrel"), ("d1", "orbita"), ("d2", "kestrel")])
    once = churn.request_stats(spark, r).collect()[0]
    again = churn.request_stats(spark, r, distinct=False).collect()[0]
    assert (once.avg_requests, once.n_rows) == (270.0, 3)
    assert (again.avg_requests, again.n_rows) == (pytest.approx(2410 / 7), 7)
    assert (again.min_requests, again.max_requests) == (once.min_requests, once.max_requests)
    bands = churn.request_bands(spark, r, distinct=False).collect()[0]
    assert (bands.low_rows, bands.mid_rows, bands.high_rows, bands.other_rows) == (4, 3, 0, 0)


def test_usage_means_weigh_repeated_members_on_request(spark, root):
    """d1 has three rows on the carrier, so its three records count three times each."""
    tax = taxonomy(("g1", "L1", "Games", "Action", None), ("t1", "L2", "Tools", "Files", None))
    acts = [activity_row("d1", apps=[app("g1", "Run", brq=100)], conns=[conn(A)])] * 3
    acts += [activity_row("d2", apps=[app("g1", "Run", brq=10), app("t1", "Sort")], conns=[conn(A), conn(A)])]
    r = root(activity=acts, **tax)
    for distinct, mean in ((True, 310 / 4), (False, 910 / 10)):
        out = drilldown.top_apps_with_usage(spark, r, carriers=[A], skip=0, distinct=distinct)
        got = {x.asn: (x.reach, x.avg_requests) for x in out.collect()}
        assert got == {"Run": (2, pytest.approx(mean)), "Sort": (1, pytest.approx(10.0))}


def test_campaign_effect_compares_neighbours(spark, root):
    """d1 to d4 live in Alderport; d5 used the carrier before, d6 is on another district's list."""
    acts = [activity_row(f"d{i}", "202101", conns=[conn(A if i == 5 else "Orbita")]) for i in range(1, 7)]
    acts += [activity_row(d, "202102", conns=[conn(A)]) for d in ("d1", "d3", "d6")]
    listed = [("d1", "Alderport"), ("d1", "Alderport"), ("d2", "Alderport"), ("d5", "Alderport"), ("d6", "Veyrane"), ("d9", None)]
    r = root(activity=acts, home_location=[(f"d{i}", "Alderport", "t", "QZ", "202101") for i in range(1, 7)],
             campaign_list=[(d, where, "Orbita", "1", "0") for d, where in listed])
    got = {x.district: x for x in campaign.campaign_effect(spark, r).collect()}
    assert tuple(got["Alderport"])[1:6] == (2, 1, 2, 1, 0.0)
    assert got["Alderport"].low == pytest.approx(-got["Alderport"].high) and got["Alderport"].high > 0.5
    assert tuple(got["Veyrane"])[1:] == (0, 0, 0, 0, None, None, None)
