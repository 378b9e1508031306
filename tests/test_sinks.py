"""Save steps: round trips, partition overwrite, restarts and file formats."""

import glob
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from segmentry.plans import churn, drilldown, geo, reports, segment_jobs
from segmentry.session import OUTPUT_DIR_CONF
from segmentry.sources import sinks
from segmentry.sources.schemas import DDL
from segmentry.sources.tables import (load_segment, read_csv, read_dataset, scan_days,
                                      scan_history, scan_month)
from tests.oracle import normalise


def _read_segments(spark, path):
    return segment_jobs.saved_segments(spark, path)


def _partitions(spark, path):
    return {tuple(r) for r in _read_segments(spark, path).select("carrier", "period").distinct().collect()}


def test_carrier_segments_rerun_replaces_only_its_periods(spark, sf001, scratch_dir):
    out = os.path.join(scratch_dir, "segments")
    full = segment_jobs.carrier_segments_monthly(spark, sf001, out=out)
    assert normalise(_read_segments(spark, out).collect()) == normalise(full.collect())
    before = _partitions(spark, out)
    # Rerun two months only: other partitions stay, these two are replaced.
    part = segment_jobs.carrier_segments_monthly(spark, sf001, periods=["202101", "202102"],
                                                 out=out)
    assert part.select("period").distinct().count() == 2
    assert _partitions(spark, out) == before
    assert normalise(_read_segments(spark, out).collect()) == normalise(full.collect())


def test_restarted_segment_run_leaves_same_partitions(spark, sf001, scratch_dir):
    once = os.path.join(scratch_dir, "once")
    twice = os.path.join(scratch_dir, "twice")
    segment_jobs.carrier_segments_monthly(spark, sf001, out=once)
    segment_jobs.carrier_segments_monthly(spark, sf001, periods=["202103"], out=twice)
    segment_jobs.carrier_segments_monthly(spark, sf001, out=twice)

    assert _partitions(spark, once) == _partitions(spark, twice)
    assert normalise(_read_segments(spark, once).collect()) == \
        normalise(_read_segments(spark, twice).collect())


def test_gamer_segment_fails_on_existing_target_unless_overwrite(spark, sf001, scratch_dir):
    out = os.path.join(scratch_dir, "gamers")
    seg = segment_jobs.gamer_segment(spark, sf001, out=out)
    with pytest.raises(AnalysisException):
        segment_jobs.gamer_segment(spark, sf001, out=out)
    segment_jobs.gamer_segment(spark, sf001, out=out, overwrite=True)
    back = spark.read.schema("ifa string, period string").parquet(out).select("period", "ifa")
    assert normalise(back.collect()) == normalise(seg.collect())


def test_lifestage_segment_csv_round_trip(spark, sf001, scratch_dir):
    out = os.path.join(scratch_dir, "lifestage")
    seg = segment_jobs.lifestage_segment(spark, sf001, out=out)
    back = spark.read.schema("ifa string, period string").csv(out, header=True)
    assert normalise(back.select("period", "ifa").collect()) == normalise(seg.collect())


def test_geofence_report_is_one_csv_in_rank_order(spark, sf001, scratch_dir):
    out = os.path.join(scratch_dir, "report")
    result = geo.geofence_premium_handsets(spark, sf001, out=out)
    files = glob.glob(os.path.join(out, "part-*.csv"))
    assert len(files) == 1
    lines = open(files[0]).read().splitlines()
    assert lines[0] == "device_name,reach,rank"
    ranks = [int(line.rsplit(",", 1)[1]) for line in lines[1:]]
    assert ranks == sorted(ranks) and len(ranks) == result.count()


def test_history_export_is_one_pipe_file_with_empty_fields(spark, sf001, scratch_dir):
    out = os.path.join(scratch_dir, "history")
    result = churn.churn_carrier_history_export(spark, sf001, out=out)
    files = glob.glob(os.path.join(out, "part-*"))
    assert len(files) == 1
    lines = open(files[0]).read().splitlines()
    assert lines[0].split("|")[:2] == ["ifa", "m202001"]
    assert len(lines) == result.count() + 1
    assert '"' not in "".join(lines)
    assert any("||" in line for line in lines[1:])


def test_delimited_writer_renders_null_and_empty_alike(spark, scratch_dir):
    out = os.path.join(scratch_dir, "delim")
    df = spark.createDataFrame([("a", "", None, "x,y")], "w string, x string, y string, z string")
    sinks.write_delimited(df, out)
    body = open(glob.glob(os.path.join(out, "part-*"))[0]).read().splitlines()
    assert body == ["w|x|y|z", "a|||x,y"]


def test_genre_exports_rewrite_only_present_genres(spark, sf001, scratch_dir):
    out = os.path.join(scratch_dir, "genres")
    first = drilldown.gamer_quarter_genre_app_exports(spark, sf001, out=out)
    genres = {r.genre for r in first.select("genre").distinct().collect()}
    assert len(genres) > 1
    folders = set(os.listdir(out))
    # A quarter with fewer genres: the other genres' folders stay.
    drilldown.gamer_quarter_genre_app_exports(spark, sf001, start="202112", end="202112",
                                              out=out)
    assert folders <= set(os.listdir(out))


def test_scans_fail_when_no_requested_period_exists(spark, sf001):
    with pytest.raises(ValueError):
        scan_month(spark, sf001, "activity", "QZ", "203001")
    with pytest.raises(ValueError):
        scan_days(spark, sf001, "daily_activity", "QZ", "20300101", "20300105")
    days = scan_days(spark, sf001, "daily_activity", "QZ", "20211130", "20211202")
    assert {r.period for r in days.select("period").distinct().collect()} <= \
        {"20211130", "20211201", "20211202"}


def test_saved_segment_reads_back(spark, sf001, scratch_dir):
    out = os.path.join(scratch_dir, "visitors")
    seg = segment_jobs.city_visitor_segment(spark, sf001, out=out)
    segment_jobs.city_visitor_segment(spark, sf001, out=out)
    back = load_segment(spark, out).select("period", "ifa")
    assert normalise(back.collect()) == normalise(seg.collect())
    assert read_dataset(spark, sf001, "activity").where(F.col("period") == "202101").count() > 0


def test_session_output_folder_turns_saving_on(spark, sf001, scratch_dir):
    spark.conf.set(OUTPUT_DIR_CONF, scratch_dir)
    try:
        seg = segment_jobs.fourg_carrier_segments(spark, sf001)
        report = reports.carrier_4g_profile(spark, sf001)
        report.count()
    finally:
        spark.conf.unset(OUTPUT_DIR_CONF)
    saved = _read_segments(spark, os.path.join(scratch_dir, "fourg_carrier_segments"))
    assert normalise(saved.collect()) == normalise(seg.collect())
    kept = spark.read.parquet(os.path.join(scratch_dir, "fourg_segment_monthly"))
    assert kept.select("ifa").distinct().count() == seg.select("ifa").distinct().count()


def test_csv_lookup_and_segment_round_trip(spark, sf001, scratch_dir):
    lookup = spark.read.parquet(os.path.join(sf001, "geo_area.parquet"))
    path = os.path.join(scratch_dir, "geo_area_csv")
    sinks.write_csv(lookup, path)
    back = read_csv(spark, path, DDL["geo_area"])
    assert normalise(back.collect()) == normalise(lookup.collect())
    history = scan_history(spark, sf001, "home_location", country="QZ")
    assert history.where(F.col("country") != "QZ").count() == 0
    assert history.select("period").distinct().count() > 1
