"""Monthly reports over the whole device population and over gamers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentry.functions.columns import array_of, present, span_hours
from segmentry.operators.enrich import app_records, connection_records, taxonomy_lookup
from segmentry.operators.profiles import profile
from segmentry.operators.reach import top_by_reach, zero_fill
from segmentry.operators.segments import app_segment, carrier_segments
from segmentry.plans.defaults import CARRIERS, GAMES
from segmentry.sources.tables import Tables


def gamers(t: Tables, category: str = GAMES, periods: Sequence[str] | None = None) -> DataFrame:
    """``(period, ifa)``: devices with an app of the gaming category that month."""
    lookup = taxonomy_lookup(t.app_master, t.app_level, t.app_lifestage, ["app_l1_name"])
    return app_segment(t.activity, lookup, "app_l1_name", category, periods)


def population_size_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct devices and app-active devices of every monthly
    snapshot, per country. Rows without an id count as rows only."""
    t = Tables(spark, root)
    per_device = (t.activity.groupBy("country", "period", "ifa")
                  .agg(F.count(F.lit(1)).alias("n"),
                       F.bool_or(F.size(F.coalesce(F.col("app"), F.array())) > 0)
                       .alias("active")))
    return (per_device.groupBy("country", "period")
            .agg(F.sum("n").alias("n_rows"), F.count("ifa").alias("reach"),
                 F.count_if(F.col("active") & F.col("ifa").isNotNull()).alias("active_reach"))
            .select("country", "period", F.col("n_rows").cast("bigint"), "reach",
                    "active_reach"))


def reach_by_first_seen_date(spark: SparkSession, root: str) -> DataFrame:
    """Devices per calendar date of an app record's first sight, per monthly
    snapshot. Late records keep their snapshot's period."""
    t = Tables(spark, root)
    recs = app_records(t.activity, ["first_seen"], ["period", "ifa"])
    return (recs.groupBy("period", F.to_date("first_seen").alias("first_seen_date"))
            .agg(F.count_distinct("ifa").alias("reach")))


def reach_by_first_seen_hour(spark: SparkSession, root: str) -> DataFrame:
    """Devices per hour of day of an app record's first sight, per monthly
    snapshot; a device counts in every hour it touched."""
    t = Tables(spark, root)
    recs = app_records(t.activity, ["first_seen"], ["period", "ifa"])
    return (recs.groupBy("period", F.hour("first_seen").cast("int").alias("hour"))
            .agg(F.count_distinct("ifa").alias("reach")))


def activity_span_histogram(spark: SparkSession, root: str, category: str = GAMES,
                            k: int = 25) -> DataFrame:
    """Gamers per rounded hours between first and last sight of an app
    record (any app), per month; keeps the ``k`` longest spans."""
    t = Tables(spark, root)
    recs = app_records(t.activity.where(F.col("ifa").isNotNull()),
                       ["first_seen", "last_seen"], ["period", "ifa"])
    spans = (recs.where(F.col("first_seen").isNotNull() & F.col("last_seen").isNotNull())
             .select("period", "ifa",
                     span_hours("first_seen", "last_seen").alias("span_hours"))
             .distinct())
    counts = profile(gamers(t, category), spans, ["period"], ["span_hours"])
    ranked = top_by_reach(counts, ["period"], [], k, metric="span_hours")
    return ranked.select("period", "span_hours", "reach")


def approx_monthly_category_reach(spark: SparkSession, root: str, log_size: int = 16) -> DataFrame:
    """Approximate devices per app category and month, for dashboards.

    Every group gets one theta sketch of up to ``2 ** log_size`` hashes, merged
    map-side without an exact distinct shuffle. A sketch counts exactly until
    it is full and stays within about 1% after that.
    """
    t = Tables(spark, root)
    lookup = taxonomy_lookup(t.app_master, t.app_level, t.app_lifestage, ["app_l1_name"])
    recs = app_records(t.activity.where(F.col("ifa").isNotNull()), ["bundle"],
                       ["period", "ifa"])
    return (recs.join(lookup, "bundle").where(present("app_l1_name"))
            .groupBy("period", "app_l1_name")
            .agg(F.theta_sketch_estimate(F.theta_sketch_agg("ifa", log_size))
                 .cast("double").alias("approx_reach")))


def demographic_prediction_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Per month and attribute: labelled rows, rows where the model agrees
    with the surveyed label, and their ratio."""
    t = Tables(spark, root)
    d = t.demographics
    labelled = F.col("ifa").isNotNull() & F.col("label").isNotNull() & \
        F.col("prediction").isNotNull()
    out = (d.groupBy("period", "attribute")
           .agg(F.count_if(labelled).alias("labelled_rows"),
                F.count_if(labelled & (F.col("label") == F.col("prediction")))
                .alias("agree_rows")))
    return out.withColumn(
        "agreement",
        F.when(F.col("labelled_rows") > 0,
               F.col("agree_rows") / F.col("labelled_rows")).cast("double"))


def carrier_reach_among_gamers(spark: SparkSession, root: str,
                               carriers: Sequence[str] = CARRIERS,
                               category: str = GAMES) -> DataFrame:
    """Gamers per named carrier and month; 0 for carriers not seen."""
    t = Tables(spark, root)
    members = carrier_segments(t.activity, carriers)
    counts = profile(members, gamers(t, category), ["period", "carrier"], [])
    frame = t.activity.select("period").distinct().select(
        "period", F.explode(array_of(carriers)).alias("carrier"))
    return zero_fill(frame, counts, ["period", "carrier"], ["reach"]).select(
        "period", "carrier", "reach")


def network_type_distribution(spark: SparkSession, root: str,
                              category: str = GAMES) -> DataFrame:
    """Gamers per network code each month; gamers without a code count
    under NULL."""
    t = Tables(spark, root)
    codes = (connection_records(t.activity.where(F.col("ifa").isNotNull()),
                                fields=["req_con_type"], keep=["period", "ifa"])
             .distinct())
    return profile(gamers(t, category), codes, ["period"], ["req_con_type"], how="left")
