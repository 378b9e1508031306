"""The kernel operators on tiny frames built in the test (ids made up)."""

import contextlib
import io

from pyspark.sql import functions as F

from segmentry.functions.columns import carrier_token, list_to_string, recode_grade, span_hours
from segmentry.operators.profiles import device_sets, profile, profile_sets
from segmentry.operators.reach import rank_slice, top_by_reach
from segmentry.plans import carrier_profiles
from tests.test_plans import plan


def test_rank_slice_short_ranking_returns_what_exists(spark):
    df = spark.createDataFrame([("s", "a", 3), ("s", "b", 2), ("t", "c", 1)],
                               "seg string, v string, reach bigint")
    got = sorted((r.seg, r.v, r.rank) for r in rank_slice(df, ["seg"], ["v"]).collect())
    assert got == [("s", "b", 2)]


def test_top_by_reach_orders_null_last(spark):
    df = spark.createDataFrame([("s", None, 1), ("s", "b", 1), ("s", "a", 1)],
                               "seg string, v string, reach bigint")
    got = [r.v for r in top_by_reach(df, ["seg"], ["v"], 3).orderBy("rank").collect()]
    assert got == ["a", "b", None]


def _extended(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="extended")
    return buf.getvalue()


def test_set_kernel_equals_join_kernel(spark):
    members = spark.createDataFrame(
        [("A", "p", "d1"), ("B", "p", "d1"), ("A", "p", "d2"), ("A", "p", "d3")],
        "carrier string, period string, ifa string")
    values = spark.createDataFrame(
        [("p", "d1", "x"), ("p", "d1", None), ("p", "d2", "x"), ("p", "d9", "y")],
        "period string, ifa string, v string")
    by_join = profile(members, values, ["carrier", "period"], ["v"], how="left")
    by_sets = profile_sets(device_sets(members, "carrier", "segments_"),
                           device_sets(values, "v", "values_"), "carrier", "v", how="left")
    cols = ["carrier", "period", "v", "reach"]
    assert sorted(map(tuple, by_join.select(cols).collect()), key=str) == \
        sorted(map(tuple, by_sets.select(cols).collect()), key=str)


def test_column_helpers(spark):
    df = spark.createDataFrame(
        [("Nimbus/Tel", "1", ["b", "a"]), (" Kestrel /Link", "x", None), ("NaN", None, [])],
        "c string, g string, l array<string>")
    got = df.select(carrier_token("c").alias("t"), recode_grade("g").alias("g"),
                    list_to_string("l").alias("s")).collect()
    assert [tuple(r) for r in got] == [("nimbus", "high", "b,a"), ("kestrel", "unknown", ""),
                                       (None, "unknown", "")]
    spans = spark.sql("SELECT timestamp_ntz'2021-01-01 00:00:00' a, "
                      "timestamp_ntz'2020-12-31 21:30:00' b").select(span_hours("a", "b"))
    assert spans.collect()[0][0] == -3.0


def test_lifestage_without_missing_is_ranked(spark, sf001):
    out = carrier_profiles.lifestage_distribution(spark, sf001, drop_missing=True)
    assert out.where(F.col("lifestage_name").isNull()
                     | (F.col("lifestage_name") == "null")).count() == 0
    assert out.where("rank = 1").count() == out.select("carrier", "period").distinct().count()
