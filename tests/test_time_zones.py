"""Local timestamps give the same reports whatever the session time zone,
including across a daylight-saving change."""

import pytest

from segmentry.plans import population, scans
from segmentry.plans import sql
from tests.oracle import compare

JOBS = {
    "activity_span_histogram": population.activity_span_histogram,
    "reach_by_first_seen_hour": population.reach_by_first_seen_hour,
    "reach_by_first_seen_date": population.reach_by_first_seen_date,
    "app_usage": scans.app_usage,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_reports_ignore_the_session_time_zone(spark, sf001, name):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        compare(JOBS[name](spark, sf001), sf001, sql.load(name))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
