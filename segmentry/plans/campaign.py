"""Campaign measurement: which members of each campaign list were on the
focal carrier before and after the campaign, who was gained, and what
the lists and the gained members use."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentry.operators import segments as ops
from segmentry.operators.enrich import taxonomy_lookup
from segmentry.operators.profiles import app_values, profile
from segmentry.operators.reach import top_by_reach, zero_fill
from segmentry.plans.defaults import FOCAL
from segmentry.sources.tables import Tables


def _lists(t: Tables) -> DataFrame:
    """Campaign list rows ``(district, ifa)``, one list per district."""
    return t.campaign_list.where(F.col("district").isNotNull()).select("district", "ifa")


def campaign_presence(spark: SparkSession, root: str, focal: str = FOCAL,
                      periods: Sequence[str] = ("202101", "202102")) -> DataFrame:
    """Per list, month and ``seen``: list rows (repeats counted) and distinct
    members that were, or were not, seen on the focal carrier. All four
    rows per list appear; rows without an id count as not seen."""
    t = Tables(spark, root)
    # Repeated list rows are counted per (list, device) first, so an id
    # repeated very often reaches the join as one row.
    per_device = _lists(t).groupBy("district", "ifa").agg(F.count(F.lit(1)).alias("n"))
    rows = per_device.select("district", "ifa", "n",
                             F.explode(F.array(*[F.lit(p) for p in periods])).alias("period"))
    focal_users = ops.focal_users(t.activity, focal, periods).withColumn("hit", F.lit(True))
    marked = rows.join(focal_users, ["period", "ifa"], "left").withColumn(
        "seen", F.coalesce("hit", F.lit(False)))
    counts = (marked.groupBy("district", "period", "seen")
              .agg(F.sum("n").alias("n_rows"), F.count("ifa").alias("reach")))
    frame = (_lists(t).select("district").distinct()
             .select("district", F.explode(F.array(*[F.lit(p) for p in periods])).alias("period"))
             .select("district", "period", F.explode(F.array(F.lit(True), F.lit(False)))
                     .alias("seen")))
    return zero_fill(frame, counts, ["district", "period", "seen"], ["n_rows", "reach"]).select(
        "district", "period", "seen", "n_rows", "reach")


def gained_members(t: Tables, focal: str, before: str, after: str) -> DataFrame:
    """``(district, ifa)`` of list members on the focal carrier in ``after``
    but not in ``before``."""
    members = _lists(t).where(F.col("ifa").isNotNull()).distinct()
    users = ops.focal_users(t.activity, focal, [before, after])
    after_users = users.where(F.col("period") == after).select("ifa")
    before_users = users.where(F.col("period") == before).select("ifa")
    return (members.join(after_users, "ifa", "left_semi")
            .join(before_users, "ifa", "left_anti")
            .select("district", "ifa"))


def member_groups(t: Tables, focal: str, before: str, after: str) -> DataFrame:
    """``(district, member_group, ifa, period)``: each list's members
    (``list``) and its gained members (``gained``), dated ``before``."""
    members = _lists(t).where(F.col("ifa").isNotNull()).distinct()
    return (members.select("district", F.lit("list").alias("member_group"), "ifa")
            .unionByName(gained_members(t, focal, before, after)
                         .select("district", F.lit("gained").alias("member_group"), "ifa"))
            .withColumn("period", F.lit(before)))


def campaign_gain(spark: SparkSession, root: str, focal: str = FOCAL,
                  before: str = "202101", after: str = "202102") -> DataFrame:
    """List members on the focal carrier in the later month but not in the
    earlier one; a device in two lists appears under both."""
    t = Tables(spark, root)
    return gained_members(t, focal, before, after)


def campaign_profile(spark: SparkSession, root: str, focal: str = FOCAL,
                     before: str = "202101", after: str = "202102") -> DataFrame:
    """Life-stage reach of each campaign list (``list``) and of its gained
    members (``gained``), from the earlier month's app records."""
    t = Tables(spark, root)
    groups = member_groups(t, focal, before, after)
    lookup = taxonomy_lookup(t.app_master, t.app_level, t.app_lifestage, ["lifestage_name"])
    values = app_values(t.activity.where(F.col("period") == before), lookup,
                        ["lifestage_name"], drop_missing=False)
    out = profile(groups, values, ["district", "member_group"], ["lifestage_name"])
    return out.select("district", "member_group", "lifestage_name", "reach")


def campaign_app_profile(spark: SparkSession, root: str, focal: str = FOCAL,
                         before: str = "202101", after: str = "202102",
                         k: int = 20) -> DataFrame:
    """The ``k`` apps with the largest reach in each campaign list
    (``list``) and among its gained members (``gained``), from the earlier
    month's app records; apps grouped by display name, missing names
    dropped."""
    t = Tables(spark, root)
    groups = member_groups(t, focal, before, after)
    values = app_values(t.activity.where(F.col("period") == before), None, ["asn"])
    counts = profile(groups, values, ["district", "member_group"], ["asn"])
    ranked = top_by_reach(counts, ["district", "member_group"], ["asn"], k)
    return ranked.select("district", "member_group", "asn", "reach", F.col("rank").cast("int"))


def _wilson(gained: Column, n: Column, side: int, z: float = 1.96) -> Column:
    """The lower (``side`` -1) or upper (1) Wilson limit of ``gained / n``."""
    p = gained / n
    reach = z * F.sqrt(p * (1 - p) / n + z * z / (4 * n * n))
    return (p + z * z / (2 * n) + side * reach) / (1 + z * z / n)


def campaign_effect(spark: SparkSession, root: str, focal: str = FOCAL, before: str = "202101",
                    after: str = "202102") -> DataFrame:
    """Whether listed devices joined the focal carrier more often than unlisted ones of the same district.

    Both groups live in the district, were active in month ``before`` and did
    not use the carrier then; ``others`` are on no campaign list. ``effect`` is
    the difference of the shares that used it in month ``after``, with limits
    combined from both shares' 95 % Wilson limits; all three are NULL when a
    group is empty.
    """
    t = Tables(spark, root)
    uses = F.coalesce(F.array_contains("connection.req_carrier_name", focal), F.lit(False))
    early = F.col("period") == before
    devices = (t.activity.where(F.col("ifa").isNotNull() & F.col("period").isin(before, after))
               .groupBy("ifa").agg(F.bool_or(early).alias("active"), F.bool_or(early & uses).alias("had"),
                                   F.bool_or(~early & uses).alias("gained"))
               .where("active AND NOT had").select("ifa", "gained"))
    homes = (t.home_location.where((F.col("period") == before) & F.col("home_district").isNotNull())
             .select("ifa", F.col("home_district").alias("district")).distinct())
    lists = t.campaign_list.where(F.col("ifa").isNotNull()).groupBy("ifa").agg(F.collect_set("district").alias("lists"))
    districts = t.campaign_list.where(F.col("district").isNotNull()).select("district").distinct()
    living = (devices.join(homes, "ifa").join(lists, "ifa", "left")
              .withColumn("listed", F.when(F.col("lists").isNull(), False).when(F.array_contains("lists", F.col("district")), True))
              .where("listed IS NOT NULL"))
    listed, gained = F.col("listed"), F.col("gained")
    counts = living.groupBy("district").agg(
        F.count_if(listed).alias("listed"), F.count_if(listed & gained).alias("listed_gained"),
        F.count_if(~listed).alias("others"), F.count_if(~listed & gained).alias("others_gained"))
    found = districts.join(counts, "district", "left").na.fill(0)
    a, b = F.nullif("listed", F.lit(0)), F.nullif("others", F.lit(0))
    p, q = F.col("listed_gained") / a, F.col("others_gained") / b

    def apart(side: int) -> Column:
        return F.sqrt((p - _wilson(F.col("listed_gained"), a, side)) ** 2 + (q - _wilson(F.col("others_gained"), b, -side)) ** 2)

    return found.select("*", (p - q).alias("effect"), (p - q - apart(-1)).alias("low"), (p - q + apart(1)).alias("high"))
