"""Reports on every carrier's monthly segment.

Each carrier's users in a month form a segment; the reports below profile
all carriers and all months in one plan, with ``carrier`` and ``period``
as grouping keys instead of a loop per month and carrier.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentry.functions.columns import array_of
from segmentry.operators.enrich import taxonomy_lookup
from segmentry.operators.profiles import (app_values, demographic_values,
                                          device_field_values, device_sets, grade_values,
                                          long_values, profile, profile_sets)
from segmentry.operators.reach import top_by_reach, zero_fill
from segmentry.operators.segments import carrier_segments
from segmentry.plans.defaults import CARRIERS, GAMES
from segmentry.sources.tables import Tables, month_range

SEG = ("carrier", "period")


def carrier_members(t: Tables, carriers: Sequence[str] = CARRIERS,
                    periods: Sequence[str] | None = None, distinct: bool = True) -> DataFrame:
    """``(carrier, period, ifa)`` for every carrier's monthly segment."""
    return carrier_segments(t.activity, carriers, periods=periods, distinct=distinct)


def carrier_sets(t: Tables, carriers: Sequence[str] = CARRIERS) -> DataFrame:
    """``(period, ifa, segments_)``: each device's carriers of the list."""
    return device_sets(carrier_members(t, carriers), "carrier", "segments_", keep_null=False)


def _set_profile(t: Tables, carriers, values: DataFrame, column: str,
                 keep_null: bool = True) -> DataFrame:
    """Reach per (carrier, period, ``column``) for a bounded-domain value."""
    return profile_sets(carrier_sets(t, carriers),
                        device_sets(values, column, "values_", keep_null), "carrier", column)


def segment_size(spark: SparkSession, root: str, carriers: Sequence[str] = CARRIERS) -> DataFrame:
    """Rows, devices and app-active devices of every carrier's monthly segment.

    ``n_rows`` counts activity rows with a record naming the carrier
    (repeats and rows without an id included); ``reach`` is the segment
    size; ``active_reach`` the members with an app record that month.
    Every (carrier, period) appears, with zeros when empty.
    """
    t = Tables(spark, root)
    act = t.activity
    wanted = array_of(carriers)
    names = F.array_distinct(F.filter(F.col("connection.req_carrier_name"),
                                      lambda x: F.array_contains(wanted, x)))
    n_rows = (act.select("period", F.explode(names).alias("carrier"))
              .groupBy(*SEG).agg(F.count(F.lit(1)).alias("n_rows")))
    # One aggregate per device: its carriers (bounded by the list) and
    # whether any of its rows has an app record.
    per_device = (act.where(F.col("ifa").isNotNull())
                  .select("period", "ifa", F.explode_outer(names).alias("carrier"),
                          (F.size(F.coalesce(F.col("app"), F.array())) > 0).alias("has_app"))
                  .groupBy("period", "ifa")
                  .agg(F.collect_set("carrier").alias("carriers"),
                       F.bool_or("has_app").alias("active")))
    sizes = (per_device.select(F.explode("carriers").alias("carrier"), "period", "active")
             .groupBy(*SEG)
             .agg(F.count(F.lit(1)).alias("reach"), F.count_if("active").alias("active_reach")))
    frame = act.select("period").distinct().select(
        F.explode(array_of(carriers)).alias("carrier"), "period")
    out = zero_fill(frame, n_rows.join(sizes, list(SEG), "full"), SEG,
                    ["n_rows", "reach", "active_reach"])
    return out.select("carrier", "period", F.col("n_rows").cast("bigint"),
                      F.col("reach").cast("bigint"), F.col("active_reach").cast("bigint"))


def _demographic_distribution(spark, root, attribute, carriers):
    t = Tables(spark, root)
    values = demographic_values(t.demographics, attribute)
    out = profile(carrier_members(t, carriers), values, SEG, [attribute], how="left")
    return out.select("carrier", "period", attribute, "reach")


def age_distribution(spark: SparkSession, root: str, carriers: Sequence[str] = CARRIERS) -> DataFrame:
    """Reach by predicted age band in every carrier's monthly segment;
    members without a prediction count under NULL."""
    return _demographic_distribution(spark, root, "age", carriers)


def gender_distribution(spark: SparkSession, root: str,
                        carriers: Sequence[str] = CARRIERS) -> DataFrame:
    """Reach by predicted gender in every carrier's monthly segment;
    members without a prediction count under NULL."""
    return _demographic_distribution(spark, root, "gender", carriers)


def price_grade_distribution(spark: SparkSession, root: str,
                             carriers: Sequence[str] = CARRIERS) -> DataFrame:
    """Reach by handset price grade (high, mid, low, unknown) in every
    carrier's monthly segment."""
    t = Tables(spark, root)
    out = _set_profile(t, carriers, grade_values(t.activity), "grade", keep_null=False)
    return out.select("carrier", "period", "grade", "reach")


def lifestage_distribution(spark: SparkSession, root: str,
                           carriers: Sequence[str] = CARRIERS,
                           drop_missing: bool = False) -> DataFrame:
    """Reach by app life stage in every carrier's monthly segment.

    A device counts under every life stage it touched; apps the catalog
    does not know, or without a life stage, count under NULL. With
    ``drop_missing`` NULL and 'null' life stages are dropped and the rows
    carry a ``rank`` by reach.
    """
    t = Tables(spark, root)
    lookup = taxonomy_lookup(t.app_master, t.app_level, t.app_lifestage, ["lifestage_name"])
    values = app_values(t.activity, lookup, ["lifestage_name"], drop_missing=drop_missing)
    out = _set_profile(t, carriers, values, "lifestage_name")
    if drop_missing:
        ranked = top_by_reach(out, SEG, ["lifestage_name"], None)
        return ranked.select("carrier", "period", "lifestage_name", "reach",
                             F.col("rank").cast("int"))
    return out.select("carrier", "period", "lifestage_name", "reach")


def affluence_distribution(spark: SparkSession, root: str, carriers: Sequence[str] = CARRIERS,
                           start: str = "202107", end: str = "202112") -> DataFrame:
    """Reach by final affluence class in every carrier's monthly segment,
    for the months the affluence model covers. '{}' stays a value;
    members without a row count under NULL."""
    t = Tables(spark, root)
    months = month_range(start, end)
    values = (t.affluence.where(F.col("ifa").isNotNull() & F.col("period").isin(months))
              .select("period", "ifa", "final_affluence").distinct())
    members = carrier_members(t, carriers, months)
    out = profile(members, values, SEG, ["final_affluence"], how="left")
    return out.select("carrier", "period", "final_affluence", "reach")


def carrier_profile_long(spark: SparkSession, root: str,
                         carriers: Sequence[str] = CARRIERS) -> DataFrame:
    """Age, gender and price grade of every carrier's monthly segment as
    one long table ``(carrier, period, attribute, value, reach)``."""
    t = Tables(spark, root)
    values = long_values({
        "age": demographic_values(t.demographics, "age"),
        "gender": demographic_values(t.demographics, "gender"),
    })
    members = carrier_members(t, carriers)
    attrs = members.select(*SEG, "ifa", F.explode(F.array(F.lit("age"), F.lit("gender")))
                           .alias("attribute"))
    demo = profile(attrs, values, SEG + ("attribute",), ["value"], how="left",
                   on=("period", "ifa", "attribute"))
    grade = (_set_profile(t, carriers, grade_values(t.activity, "value"), "value",
                          keep_null=False)
             .select(*SEG, F.lit("grade").alias("attribute"), "value", "reach"))
    out = demo.select(*SEG, "attribute", "value", "reach").unionByName(grade)
    return out


def top_categories(spark: SparkSession, root: str, carriers: Sequence[str] = CARRIERS,
                   k: int = 20) -> DataFrame:
    """The ``k`` top-level app categories by reach in every carrier's
    monthly segment; NULL and 'null' categories are dropped."""
    t = Tables(spark, root)
    lookup = taxonomy_lookup(t.app_master, t.app_level, t.app_lifestage, ["app_l1_name"])
    values = app_values(t.activity, lookup, ["app_l1_name"])
    counts = _set_profile(t, carriers, values, "app_l1_name", keep_null=False)
    out = top_by_reach(counts, SEG, ["app_l1_name"], k)
    return out.select("carrier", "period", "app_l1_name", "reach", F.col("rank").cast("int"))


def top_subcategories(spark: SparkSession, root: str, carriers: Sequence[str] = CARRIERS,
                      category: str = GAMES, k: int = 10) -> DataFrame:
    """The ``k`` genres (second-level categories) of one category by reach
    in every carrier's monthly segment."""
    t = Tables(spark, root)
    lookup = taxonomy_lookup(t.app_master, t.app_level, t.app_lifestage,
                             ["app_l2_name", "app_l1_name"])
    values = app_values(t.activity, lookup, ["app_l2_name"],
                        where=F.col("app_l1_name") == category)
    counts = _set_profile(t, carriers, values, "app_l2_name", keep_null=False)
    out = top_by_reach(counts, SEG, ["app_l2_name"], k)
    return out.select("carrier", "period", "app_l2_name", "reach", F.col("rank").cast("int"))


def top_apps(spark: SparkSession, root: str, carriers: Sequence[str] = CARRIERS,
             k: int = 20) -> DataFrame:
    """The ``k`` apps by reach in every carrier's monthly segment, grouped
    by display name so bundles sharing a name merge; apps missing from the
    catalog count too."""
    t = Tables(spark, root)
    values = app_values(t.activity, None, ["asn"])
    counts = profile(carrier_members(t, carriers), values, SEG, ["asn"])
    out = top_by_reach(counts, SEG, ["asn"], k)
    return out.select("carrier", "period", "asn", "reach", F.col("rank").cast("int"))


def top_handsets(spark: SparkSession, root: str, carriers: Sequence[str] = CARRIERS,
                 k: int = 20) -> DataFrame:
    """The ``k`` (handset name, model) pairs by reach in every carrier's
    monthly segment; unknown handsets compete as NULL."""
    t = Tables(spark, root)
    values = device_field_values(t.activity, ["device_name", "device_model"])
    counts = profile(carrier_members(t, carriers), values, SEG, ["device_name", "device_model"])
    out = top_by_reach(counts, SEG, ["device_name", "device_model"], k)
    return out.select("carrier", "period", "device_name", "device_model", "reach",
                      F.col("rank").cast("int"))


DEVICE_ATTRIBUTES = ("major_os", "device_manufacturer", "device_model",
                     "device_year_of_release")


def device_breakdown(spark: SparkSession, root: str, carriers: Sequence[str] = CARRIERS,
                     attributes: Sequence[str] = DEVICE_ATTRIBUTES, k: int = 10) -> DataFrame:
    """Reach by each handset attribute on its own (OS, manufacturer, model,
    release year), top ``k`` per carrier, month and attribute."""
    t = Tables(spark, root)
    pairs = F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(f"device.{a}").alias("value"))
                      for a in attributes])
    values = (t.activity.where(F.col("ifa").isNotNull())
              .select("period", "ifa", F.inline(pairs)).distinct())
    counts = profile(carrier_members(t, carriers), values, SEG + ("attribute",), ["value"])
    out = top_by_reach(counts, SEG + ("attribute",), ["value"], k)
    return out.select("carrier", "period", "attribute", "value", "reach",
                      F.col("rank").cast("int"))

