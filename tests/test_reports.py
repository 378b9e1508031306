"""Composite profiles agree with the single-measure reports they contain."""

import pytest
from pyspark.sql import functions as F

from segmentry.plans import carrier_profiles, churn, network, population, reports, segment_jobs
from tests.oracle import duckdb_rows, normalise


def _block(report, measure, cols):
    return report.where(F.col("measure") == measure).select(*cols).collect()


def test_gamer_profile_carriers_equal_gamer_carrier_reach(spark, sf001):
    report = reports.gamer_monthly_profile(spark, sf001)
    got = _block(report, "carrier", ["period", "value", "reach"])
    want = (population.carrier_reach_among_gamers(spark, sf001).where("reach > 0")
            .select("period", "carrier", "reach").collect())
    assert normalise(got) == normalise(want)
    spans = report.where(F.col("measure") == "span_hours")
    assert spans.groupBy("period").count().where("count > 25").count() == 0


def test_population_connectivity_equals_mix(spark, sf001):
    report = reports.population_monthly_profile(spark, sf001)
    got = {(r.period, r.value): r.reach for r in _block(report, "connectivity",
                                                       ["period", "value", "reach"])}
    for r in network.connectivity_mix_monthly(spark, sf001).collect():
        for value, col in [("any", "any_devices"), ("listed_network", "listed_network_devices"),
                           ("cellular", "cellular_devices"), ("wifi", "wifi_devices"),
                           ("both", "both_devices")]:
            assert got.get((r.period, value), 0) == r[col]
    sizes = {r.period: r.reach for r in _block(report, "reach", ["period", "reach"])}
    cols, rows = duckdb_rows(sf001, "SELECT period, count(DISTINCT ifa) FROM activity GROUP BY 1")
    assert sizes == dict(rows)


def test_carrier_profile_categories_equal_top_categories(spark, sf001):
    report = reports.carrier_monthly_profile(spark, sf001, k=20)
    got = _block(report, "category", ["segment", "period", "value", "reach", "rank"])
    want = carrier_profiles.top_categories(spark, sf001).collect()
    assert normalise(got) == normalise(want)


def test_4g_profile_sizes_equal_saved_segments(spark, sf001):
    report = reports.carrier_4g_profile(spark, sf001)
    got = _block(report, "reach", ["segment", "period", "reach"])
    want = (segment_jobs.fourg_carrier_segments(spark, sf001)
            .groupBy("carrier", "period").count().collect())
    assert normalise(got) == normalise(want)


def test_city_interest_segment_sizes_match_sql(spark, sf001):
    report = reports.city_app_interest_profile(spark, sf001)
    got = _block(report, "reach", ["segment", "period", "reach"])
    _, want = duckdb_rows(sf001, """
        WITH v AS (SELECT DISTINCT g.city AS segment, a.period, a.ifa
                   FROM activity a, unnest(a.gps) AS u(g)
                   WHERE a.ifa IS NOT NULL AND g.city IN ('Alderport', 'Veyrane')),
        o AS (SELECT DISTINCT a.period, a.ifa FROM activity a, unnest(a.connection) AS u(c)
              WHERE a.ifa IS NOT NULL AND c.req_carrier_name IS NOT NULL
                AND c.req_carrier_name NOT IN ('Nimbus/Tel', 'NaN'))
        SELECT segment, period, count(*) FROM v JOIN o USING (period, ifa) GROUP BY 1, 2""")
    assert normalise(got) == normalise(want)


def test_age_band_profile_sizes(spark, sf001):
    report = reports.age_band_app_profile(spark, sf001, period="202112")
    got = _block(report, "reach", ["segment", "reach"])
    want = segment_jobs.age_band_segments(spark, sf001).groupBy("band").count().collect()
    assert normalise(got) == normalise(want)
    tiers = report.where(F.col("measure") == "tier_handsets")
    assert tiers.select("grp").distinct().count() == 4


def test_churn_target_profile_sizes_equal_target_lists(spark, sf001):
    report = reports.churn_target_profile(spark, sf001)
    got = dict((r.segment, r.reach) for r in _block(report, "reach", ["segment", "reach"]))
    never = churn.churn_never_user_targets(spark, sf001).where("strict")
    lapsed = churn.churn_lapsed_user_targets(spark, sf001).where("lapsed")
    assert got.get("never_user", 0) == never.select("ifa").distinct().count()
    assert got.get("lapsed", 0) == lapsed.select("ifa").distinct().count()


def test_population_lists_are_whole_and_show_apps_inside_categories(spark, sf001):
    report = reports.population_monthly_profile(spark, sf001)
    report = report.where(F.col("period") == "202106").cache()
    got = {(r.measure, r.value): r.reach for r in report.where("measure IN ('os', 'handset', 'app')").collect()}
    for measure, value in (("os", "a.device.major_os"),
                           ("handset", "CASE WHEN a.device.device_name IS NOT NULL OR a.device.device_model IS NOT NULL THEN "
                                       "coalesce(a.device.device_name, '?') || ' / ' || coalesce(a.device.device_model, '?') END")):
        _, want = duckdb_rows(sf001, f"SELECT {value}, count(DISTINCT ifa) FROM activity a WHERE period = '202106' "
                                     "AND ifa IS NOT NULL GROUP BY 1")
        assert {v: n for (m, v), n in got.items() if m == measure} == dict(want)
    inside = report.where("measure = 'category_apps'").collect()
    assert len({r.grp for r in inside}) == 5
    assert all(r.reach <= got["app", r.value] for r in inside)


def test_age_bands_are_profiled_in_every_month(spark, sf001):
    months = reports.age_band_app_profile(spark, sf001).where("measure = 'tier_handsets'").select("period").distinct()
    assert sorted(r.period for r in months.collect()) == [f"2021{m:02d}" for m in range(6, 13)]


@pytest.mark.parametrize("profile", [reports.working_adult_monthly_profile, reports.gamer_monthly_profile])
def test_device_ids_cross_the_network_once_for_all_values(spark, sf0001, profile):
    """Values are folded per device; none is dealt out together with its device id."""
    report = profile(spark, sf0001)
    plan = report._jdf.queryExecution().executedPlan().toString()
    dealt = [line for line in plan.splitlines() if "Exchange hashpartitioning(" in line and "ifa#" in line]
    assert dealt
    assert not [line for line in dealt if any(f"{name}#" in line for name in ("measure", "value", "asn", "app_l1_name", "app_l2_name"))]
