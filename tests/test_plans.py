"""Physical plans: native expressions only, no all-pairs joins, pruned
nested reads, pushed filters and broadcast lookups."""

import contextlib
import io

import pytest

from segmentry.jobs import JOBS
from segmentry.plans import carrier_profiles, geo, population, scans
from tests.oracle import duckdb_rows

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
             "BroadcastNestedLoopJoin", "FlatMapGroupsInPandas")


def plan(df, mode: str = "formatted") -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode=mode)
    return buf.getvalue()


@pytest.mark.parametrize("name", sorted(n for n in JOBS if n != "daily_carrier_reach_stream"))
def test_no_python_evaluation_or_all_pairs_join(spark, sf0001, name):
    text = plan(JOBS[name](spark, sf0001))
    for op in FORBIDDEN:
        assert op not in text, op


def test_top_categories_prunes_nested_fields_and_broadcasts_taxonomy(spark, sf0001):
    text = plan(carrier_profiles.top_categories(spark, sf0001))
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    activity = [s for s in schemas if "connection" in s or "app" in s]
    assert activity and all("gps" not in s and "device" not in s for s in activity)
    assert all("asn" not in s and "brq_count" not in s for s in activity)
    assert "BroadcastHashJoin" in text


def test_taxonomy_comes_to_the_records(spark, sf001):
    """Also where neither side of the segment join is small enough to broadcast."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "200k")
    try:
        text = plan(carrier_profiles.top_categories(spark, sf001), "simple")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    joins = [line for line in text.splitlines() if "Join" in line and "bundle" in line]
    assert joins and all("BroadcastHashJoin" in line and "BuildRight" in line for line in joins)


def test_period_filter_reaches_the_scan(spark, sf0001):
    text = plan(scans.activity_month_scan(spark, sf0001))
    assert "PushedFilters: [IsNotNull(country), IsNotNull(period), EqualTo(country,QZ), " \
           "EqualTo(period,202106)]" in text


def test_hot_device_is_combined_before_the_shuffle(spark, sf0001):
    text = plan(carrier_profiles.top_apps(spark, sf0001))
    assert "HashAggregate" in text and "partial" in text.lower()


def test_approximate_category_reach_within_five_percent(spark, sf001):
    approx = {(r.period, r.app_l1_name): r.approx_reach
              for r in population.approx_monthly_category_reach(spark, sf001).collect()}
    _, exact = duckdb_rows(sf001, """
        SELECT a.period, l.app_l1_name, count(DISTINCT a.ifa)
        FROM activity a, unnest(a.app) AS u(e)
        JOIN app_master m ON m.bundle = e.bundle
        JOIN app_level l ON l.app_level_id = m.app_level_id
        WHERE a.ifa IS NOT NULL AND l.app_l1_name IS NOT NULL AND l.app_l1_name <> 'null'
        GROUP BY 1, 2""")
    assert set(approx) == {(p, c) for p, c, _ in exact}
    for p, c, n in exact:
        assert abs(approx[(p, c)] - n) <= 0.05 * n


def test_wide_affluence_table_is_read_narrowly(spark, sf0001):
    for job in (geo.geohash_reach, geo.geofence_premium_handsets, geo.area_listed_handsets):
        schemas = [line for line in plan(job(spark, sf0001)).splitlines()
                   if line.startswith("ReadSchema") and "geohash" in line and "ifa" in line]
        assert schemas and all("indicators" not in s and "poi_name" not in s for s in schemas)
