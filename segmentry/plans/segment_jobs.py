"""Jobs that build and save device segments for later reports.

Each job returns its segment and saves it in the layout later jobs read
back: to ``out``, else to the output folder of the session, else to a fresh
folder in the shared checkpoint folder (see ``segmentry.session``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from segmentry.operators.enrich import taxonomy_lookup
from segmentry.operators import segments as ops
from segmentry.plans.defaults import (ADULT_18_49, AGE_BANDS, CARRIERS, CITY, FOCAL, GAMES,
                                      LISTED_HANDSET_PREFIXES, NO_CARRIER, PREMIUM_PRICE,
                                      SECOND_CITY, WORKING_ADULTS)
from segmentry.session import output_target
from segmentry.sources.sinks import KEEP_SPACES, write_parquet
from segmentry.sources.tables import Tables, month_range
from segmentry.sources.versions import publish, read_published

CARRIER_KEYS = ("carrier", "period")


def _target(spark, out, name):
    return out or output_target(spark, name)


def carrier_segments_monthly(spark: SparkSession, root: str,
                             carriers: Sequence[str] = CARRIERS,
                             periods: Sequence[str] | None = None,
                             out: str | None = None) -> DataFrame:
    """Every carrier's monthly user segment ``(carrier, period, ifa)``.

    Saved partitioned by carrier and period (see ``sources.versions``); a
    rerun for some periods or carriers replaces only their partitions, those
    left without members included. A run stopped part-way leaves the saved
    segments as they were, so restarting gives the same partitions as an
    uninterrupted run. ``saved_segments`` reads them back.
    """
    t = Tables(spark, root)
    seg = ops.carrier_segments(t.activity, carriers, periods=periods).select(
        "carrier", "period", "ifa")
    target = _target(spark, out, "carrier_segments_monthly")
    covers = None if set(CARRIERS) <= set(carriers) else F.col("carrier").isin(list(carriers))
    if periods is not None:
        months = F.col("period").isin(list(periods))
        covers = months if covers is None else covers & months
    publish(seg, target, CARRIER_KEYS, covers)
    return seg


def saved_segments(spark: SparkSession, path: str, keys: Sequence[str] = CARRIER_KEYS) -> DataFrame:
    """Segments as last saved by a job of this module: their keys and ``ifa``."""
    return read_published(spark, path, StructType([StructField(c, StringType()) for c in (*keys, "ifa")]), keys)


def fourg_carrier_segments(spark: SparkSession, root: str,
                           carriers: Sequence[str] = CARRIERS, generation: str = "4G",
                           out: str | None = None) -> DataFrame:
    """Each carrier's 4G users per month: the carrier and the generation
    must appear on the **same** request record. Saved partitioned by
    carrier and period."""
    t = Tables(spark, root)
    seg = ops.record_segments(t.connections, carriers,
                              lambda e: e["req_con_type_desc"] == generation)
    seg = seg.select("carrier", "period", "ifa")
    target = _target(spark, out, "fourg_carrier_segments")
    publish(seg, target, CARRIER_KEYS,
            None if set(CARRIERS) <= set(carriers) else F.col("carrier").isin(list(carriers)))
    return seg


def gamer_segment(spark: SparkSession, root: str, category: str = GAMES,
                  out: str | None = None, overwrite: bool = False) -> DataFrame:
    """Devices that used an app of the gaming category, per month.

    Saved as Parquet with one folder per period; saving fails when the
    target exists unless ``overwrite`` is requested.
    """
    t = Tables(spark, root)
    lookup = taxonomy_lookup(t.app_master, t.app_level, t.app_lifestage, ["app_l1_name"])
    seg = ops.app_segment(t.activity, lookup, "app_l1_name", category)
    target = _target(spark, out, "gamer_segment")
    if target is not None:
        mode = "overwrite" if overwrite else "errorifexists"
        seg.write.mode(mode).partitionBy("period").parquet(target)
    return seg


def lifestage_segment(spark: SparkSession, root: str, stage: str = WORKING_ADULTS,
                      out: str | None = None) -> DataFrame:
    """Devices that used an app tagged with a life stage, per month.
    Saved as header CSV, one folder per period."""
    t = Tables(spark, root)
    lookup = taxonomy_lookup(t.app_master, t.app_level, t.app_lifestage, ["lifestage_name"])
    seg = ops.app_segment(t.activity, lookup, "lifestage_name", stage)
    target = _target(spark, out, "lifestage_segment")
    if target is not None:
        seg.write.mode("overwrite").options(**KEEP_SPACES).partitionBy("period").csv(target, header=True)
    return seg


def age_band_segments(spark: SparkSession, root: str, bands: Sequence[str] = AGE_BANDS,
                      start: str = "202106", end: str = "202112",
                      out: str | None = None) -> DataFrame:
    """Age-band segments from predictions pooled over several months; a
    device predicted in two bands appears under both. Saved as Parquet,
    one partition per band."""
    t = Tables(spark, root)
    seg = ops.band_segments(t.demographics, bands, periods=month_range(start, end))
    target = _target(spark, out, "age_band_segments")
    publish(seg, target, ["band"], None if set(AGE_BANDS) <= set(bands) else F.col("band").isin(list(bands)))
    return seg


def persona_segment(spark: SparkSession, root: str, period: str = "202112",
                    ages: Sequence[str] = ADULT_18_49) -> DataFrame:
    """Members of two personas in one month: low affluence aged 18-49
    (``low_18_49``) and female aged 18-49 (``female_18_49``)."""
    t = Tables(spark, root)
    adults = ops.attribute_segment(t.demographics, "age", ages, periods=[period])
    female = ops.attribute_segment(t.demographics, "gender", ["F"], periods=[period])
    low = (t.affluence.where((F.col("period") == period) & F.col("ifa").isNotNull()
                             & (F.col("final_affluence") == "Low")).select("ifa"))
    return (ops.segment_intersect(low, adults).select(F.lit("low_18_49").alias("persona"), "ifa")
            .unionByName(ops.segment_intersect(female, adults)
                         .select(F.lit("female_18_49").alias("persona"), "ifa")))


def city_visitor_segment(spark: SparkSession, root: str, city: str = CITY,
                         out: str | None = None) -> DataFrame:
    """Devices seen in a city (exact, case-sensitive), per month. Saved as
    Parquet, replacing any earlier run."""
    t = Tables(spark, root)
    seg = ops.city_segment(t.activity, city)
    target = _target(spark, out, "city_visitor_segment")
    if target is not None:
        write_parquet(seg, target, overwrite=True)
    return seg


def home_district_segment(spark: SparkSession, root: str, name: str = SECOND_CITY,
                          start: str = "202107", end: str = "202112") -> DataFrame:
    """Devices whose home district equals (``equals``) or contains
    (``contains``) a name in any of the months."""
    t = Tables(spark, root)
    months = month_range(start, end)
    eq = ops.home_segment(t.home_location, name, "equals", months)
    contains = ops.home_segment(t.home_location, name, "contains", months)
    return (eq.select(F.lit("equals").alias("match_kind"), "ifa")
            .unionByName(contains.select(F.lit("contains").alias("match_kind"), "ifa")))


def premium_handset_segment(spark: SparkSession, root: str, period: str = "202112",
                            min_price: float = PREMIUM_PRICE) -> DataFrame:
    """Devices whose handset price reaches a threshold, with the price."""
    t = Tables(spark, root)
    return ops.price_segment(t.affluence, min_price, [period])


def listed_handset_segment(spark: SparkSession, root: str, period: str = "202112",
                           prefixes: Sequence[str] = LISTED_HANDSET_PREFIXES) -> DataFrame:
    """Devices whose handset is on a client's list of models."""
    t = Tables(spark, root)
    return ops.handset_segment(t.affluence, prefixes, [period])


def churn_list_segment(spark: SparkSession, root: str,
                       carriers: Sequence[str] = ("kestrel", "orbita")) -> DataFrame:
    """Devices an external churn list names under the given carriers,
    spelt exactly as in the list."""
    t = Tables(spark, root)
    return ops.list_segment(t.churn_list, carriers)


def other_carrier_segment(spark: SparkSession, root: str, focal: str = FOCAL,
                          start: str = "202101", end: str = "202107") -> DataFrame:
    """Devices seen on a carrier other than the focal one (months pooled),
    with ``never_focal`` true when they never used the focal carrier."""
    t = Tables(spark, root)
    return ops.other_carrier_segment(t.activity, focal, month_range(start, end),
                                     ignore=(NO_CARRIER,))


def competitor_cellular_segment(spark: SparkSession, root: str, focal: str = FOCAL,
                                start: str = "202110", end: str = "202112") -> DataFrame:
    """Per competing carrier, devices with some cellular record and that
    carrier in the window (conditions may hold on different records)."""
    t = Tables(spark, root)
    return ops.competitor_segments(t.activity, focal, month_range(start, end),
                               ignore=(NO_CARRIER,))


def segment_intersect(spark: SparkSession, root: str, period: str = "202112",
                          carrier: str = "Kestrel/Link", district: str = CITY,
                          category: str = GAMES) -> DataFrame:
    """Devices that are gamers, users of one carrier and residents of one
    district in the same month."""
    t = Tables(spark, root)
    lookup = taxonomy_lookup(t.app_master, t.app_level, t.app_lifestage, ["app_l1_name"])
    gamers = ops.app_segment(t.activity, lookup, "app_l1_name", category, [period])
    users = ops.carrier_segments(t.activity, [carrier], periods=[period])
    homes = ops.home_segment(t.home_location, district, "equals", [period])
    return ops.segment_intersect(gamers, users, homes)


def segment_minus(spark: SparkSession, root: str, period: str = "202112",
                      focal: str = FOCAL) -> DataFrame:
    """Predicted churners (any carrier) who did not use the focal carrier
    in a month; churners absent from that month stay."""
    t = Tables(spark, root)
    return ops.segment_minus(ops.list_segment(t.churn_list),
                             ops.focal_users(t.activity, focal, [period]))


def persona_sizes(spark: SparkSession, root: str, period: str = "202112",
                  ages: Sequence[str] = ADULT_18_49) -> DataFrame:
    """Size of two personas in one month: joined row pairs and devices.

    ``n_rows`` is the number of (persona row, age row) pairs on equal ids,
    as an inner join of the rows would give. It is computed as the sum
    over devices of the product of their row counts on each side, so a
    device with many repeated rows never expands into its pairs.
    """
    t = Tables(spark, root)
    adults = ops.attribute_segment(t.demographics, "age", ages, periods=[period])
    female = ops.attribute_segment(t.demographics, "gender", ["F"], periods=[period])
    low = (t.affluence.where((F.col("period") == period) & F.col("ifa").isNotNull()
                             & (F.col("final_affluence") == "Low")).select("ifa"))
    age_rows = adults.groupBy("ifa").agg(F.count(F.lit(1)).alias("b"))

    def size(rows: DataFrame, name: str) -> DataFrame:
        per_device = rows.groupBy("ifa").agg(F.count(F.lit(1)).alias("a")).join(age_rows, "ifa")
        return per_device.agg(
            F.lit(name).alias("persona"),
            F.coalesce(F.sum(F.col("a") * F.col("b")), F.lit(0)).cast("bigint").alias("n_rows"),
            F.count(F.lit(1)).alias("reach"))

    return size(low, "low_18_49").unionByName(size(female, "female_18_49"))
