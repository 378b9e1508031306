"""Laws between results on the regular tables."""

from pyspark.sql import functions as F

from segmentry.operators import segments as ops
from segmentry.plans import campaign, churn, geo, network, segment_jobs
from segmentry.sources.tables import Tables, month_range


def ids(df, *cols):
    return {tuple(r) for r in df.select(*cols).collect()}


def test_strict_results_are_subsets_of_literal_ones(spark, sf001):
    literal = ids(churn.churn_list_city_match(spark, sf001), "ifa", "carrier")
    strict = ids(churn.churn_list_city_match(spark, sf001, strict=True), "ifa", "carrier")
    assert strict <= literal and len(strict) < len(literal)
    act = Tables(spark, sf001).activity
    months = month_range("202101", "202107")
    any_ = ids(ops.other_carrier_segment(act, "Nimbus/Tel", months), "ifa")
    never = ids(ops.other_carrier_segment(act, "Nimbus/Tel", months, mode="never"), "ifa")
    assert never <= any_ and len(never) < len(any_)


def test_multi_period_run_is_union_of_single_period_runs(spark, sf001):
    both = ids(segment_jobs.carrier_segments_monthly(spark, sf001, periods=["202101", "202102"]),
               "carrier", "period", "ifa")
    one = ids(segment_jobs.carrier_segments_monthly(spark, sf001, periods=["202101"]),
              "carrier", "period", "ifa")
    two = ids(segment_jobs.carrier_segments_monthly(spark, sf001, periods=["202102"]),
              "carrier", "period", "ifa")
    assert both == one | two


def test_presence_rows_add_up_to_list_size(spark, sf001):
    sizes = {r.district: r["count"] for r in Tables(spark, sf001).campaign_list
             .where(F.col("district").isNotNull()).groupBy("district").count().collect()}
    totals = {}
    for r in campaign.campaign_presence(spark, sf001).collect():
        totals[(r.district, r.period)] = totals.get((r.district, r.period), 0) + r.n_rows
    assert all(totals[(d, p)] == sizes[d] for d, p in totals)


def test_funnels_narrow(spark, sf001):
    steps = {r.step: r.devices for r in churn.churn_intersection_funnel(spark, sf001).collect()}
    assert steps[1] >= steps[2] >= steps[3] and steps[5] <= min(steps[3], steps[4])
    excl = {r.step: (r.n_rows, r.devices) for r in churn.churn_exclusion_funnel(spark, sf001)
            .collect()}
    assert all(a >= b for step in (1, 2, 3) for a, b in zip(excl[step], excl[step + 1]))
    assert all(excl[1][i] >= excl[5][i] >= excl[4][i] for i in (0, 1))


def test_reach_bounds(spark, sf001):
    size = geo.geofence_size(spark, sf001).collect()[0]
    assert size.reach <= size.n_rows
    cells = dict(ids(geo.geohash_reach(spark, sf001), "geohash", "reach"))
    area_cells = Tables(spark, sf001).geo_area.where("area IS NOT NULL AND geohash IS NOT NULL")
    per_area = {}
    for r in area_cells.select("area", "geohash").distinct().collect():
        per_area[r.area] = per_area.get(r.area, 0) + cells.get(r.geohash, 0)
    for area, reach in ids(geo.area_reach(spark, sf001), "area", "reach"):
        assert reach <= per_area.get(area, 0)
    mix = network.connectivity_mix_monthly(spark, sf001).collect()
    for r in mix:
        assert max(r.listed_network_devices, r.cellular_devices, r.wifi_devices) <= r.any_devices
        assert r.both_devices <= min(r.cellular_devices, r.wifi_devices)
    overlap = churn.list_carrier_overlap(spark, sf001).collect()[0]
    assert overlap.both_devices <= min(overlap.a_devices, overlap.b_devices)
