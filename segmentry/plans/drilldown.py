"""Drill-down reports over every carrier's monthly segment, handsets per
price tier, and the quarter's app ranking per game genre."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentry.operators.drilldown import category_drilldown, genre_drilldown
from segmentry.operators.enrich import app_records, taxonomy_lookup
from segmentry.operators.profiles import profile
from segmentry.operators.reach import top_by_reach
from segmentry.operators.segments import app_segment, band_segments
from segmentry.plans.carrier_profiles import SEG, carrier_members
from segmentry.plans.defaults import AGE_BANDS, CARRIERS, GAMES
from segmentry.session import new_work_dir, output_target
from segmentry.sources.sinks import write_parquet, write_partitioned
from segmentry.sources.tables import Tables, month_range


def top_apps_by_category(spark: SparkSession, root: str, carriers: Sequence[str] = CARRIERS,
                         skip: int = 1, take: int = 5, k: int = 20) -> DataFrame:
    """For the categories ranked ``skip+1`` to ``skip+take`` in every
    carrier's monthly segment, the ``k`` apps with the largest reach
    among records whose category **or** genre is that category."""
    return _apps_by_category(spark, root, carriers, skip, take, k, with_usage=False)


def top_apps_with_usage(spark: SparkSession, root: str, carriers: Sequence[str] = CARRIERS,
                        skip: int = 1, take: int = 5, k: int = 10, distinct: bool = True) -> DataFrame:
    """``top_apps_by_category`` with the mean request count of the matching
    records beside each app, still ranked by reach. Without ``distinct`` the
    mean counts a device's records once for each of its rows on the carrier."""
    return _apps_by_category(spark, root, carriers, skip, take, k, with_usage=True, distinct=distinct)


def _apps_by_category(spark, root, carriers, skip, take, k, with_usage, distinct=True):
    t = Tables(spark, root)
    lookup = taxonomy_lookup(t.app_master, t.app_level, t.app_lifestage,
                             ["app_l1_name", "app_l2_name"])
    return category_drilldown(t.activity, lookup, carrier_members(t, carriers, distinct=distinct), SEG,
                              skip, take, k, with_usage)


def top_apps_by_subcategory(spark: SparkSession, root: str, carriers: Sequence[str] = CARRIERS,
                            category: str = GAMES, skip: int = 1, take: int = 5,
                            k: int = 10) -> DataFrame:
    """For the genres of ``category`` ranked ``skip+1`` to ``skip+take`` in
    every carrier's monthly segment, the ``k`` apps with the largest reach
    among records of that genre (whatever their top-level category)."""
    t = Tables(spark, root)
    lookup = taxonomy_lookup(t.app_master, t.app_level, t.app_lifestage,
                             ["app_l1_name", "app_l2_name"])
    return genre_drilldown(t.activity, lookup, carrier_members(t, carriers), SEG, category,
                           skip, take, k)


# Handset price tiers: name, lower bound, upper bound (both inclusive; None
# is open). Adjacent tiers share their edge values.
PRICE_TIERS = (("t1", 750.0, None), ("t2", 500.0, 750.0), ("t3", 350.0, 500.0),
               ("t4", None, 350.0))
TIER_LIMITS = {"t1": 10}
DEFAULT_TIER_LIMIT = 6


def price_tiers(price, tiers=PRICE_TIERS):
    """Array of the names of every tier containing ``price``. A float NaN
    lies above every bound, so only an upper-open tier takes it."""
    names = []
    for name, lo, hi in tiers:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (price >= F.lit(lo))
        if hi is not None:
            cond = cond & (price <= F.lit(hi))
        names.append(F.when(F.coalesce(cond, F.lit(False)), F.lit(name)))
    return F.filter(F.array(*names), lambda x: x.isNotNull())


def top_handsets_by_price_tier(spark: SparkSession, root: str, period: str = "202112",
                               bands: Sequence[str] = AGE_BANDS,
                               band_periods: Sequence[str] = tuple(month_range("202106", "202112")),
                               ) -> DataFrame:
    """Top handset names per predicted age band and price tier.

    Band members are the devices predicted in the band in any of
    ``band_periods`` (the half-year up to ``period`` by default); their handsets come from
    the affluence rows of ``period``.

    Each band member contributes the handset names of its rows in a tier,
    or NULL when it has none there; NULL competes for a rank. Tier t1 keeps
    10 names, the others 6.
    """
    t = Tables(spark, root)
    members = band_segments(t.demographics, bands, periods=band_periods)
    tier_names = F.array(*[F.lit(n) for n, _, _ in PRICE_TIERS])
    member_tiers = members.select("band", "ifa", F.explode(tier_names).alias("tier"))
    handsets = (t.affluence.where((F.col("period") == period) & F.col("ifa").isNotNull())
                .select("ifa", F.explode(price_tiers(F.col("price"))).alias("tier"),
                        "device_name")
                .distinct())
    counts = profile(member_tiers, handsets, ["band", "tier"], ["device_name"], how="left",
                     on=("ifa", "tier"))
    limit = F.lit(DEFAULT_TIER_LIMIT)
    for name, k in TIER_LIMITS.items():
        limit = F.when(F.col("tier") == name, F.lit(k)).otherwise(limit)
    ranked = top_by_reach(counts, ["band", "tier"], ["device_name"], None)
    return (ranked.where(F.col("rank") <= limit)
            .select("band", "tier", "device_name", "reach", F.col("rank").cast("int")))


def gamer_quarter_genre_app_exports(spark: SparkSession, root: str,
                                    start: str = "202110", end: str = "202112",
                                    category: str = GAMES, out: str | None = None) -> DataFrame:
    """Apps ranked by reach inside each genre of ``category`` among the
    quarter's gamers, months pooled, with no row limit.

    The ranking is saved with one folder per genre; rewriting replaces only
    the genres present in the new output, and only those are returned.
    """
    t = Tables(spark, root)
    months = month_range(start, end)
    lookup = taxonomy_lookup(t.app_master, t.app_level, t.app_lifestage,
                             ["app_l1_name", "app_l2_name"])
    gamers = app_segment(t.activity, lookup, "app_l1_name", category, months).select("ifa")
    genres = (t.app_level.where((F.col("app_l1_name") == category)
                                & F.col("app_l2_name").isNotNull())
              .select(F.col("app_l2_name").alias("genre")).distinct())
    recs = app_records(t.activity.where(F.col("ifa").isNotNull()
                                        & F.col("period").isin(months)),
                       ["bundle", "asn"], ["ifa"])
    used = (recs.join(lookup.select("bundle", F.col("app_l2_name").alias("genre")), "bundle")
            .join(genres, "genre", "left_semi")
            .select("genre", "asn", "ifa").distinct())
    counts = profile(gamers.distinct(), used, ["genre"], ["asn"], on=("ifa",))
    ranked = top_by_reach(counts, ["genre"], ["asn"], None)
    result = ranked.select("genre", "asn", "reach", F.col("rank").cast("int"))
    # Kept apart first: the target may hold genres of earlier runs.
    kept = new_work_dir(spark, "genre-apps")
    write_parquet(result, kept)
    result = spark.read.schema(result.schema).parquet(kept)
    write_partitioned(result, out or output_target(spark, "gamer_quarter_genre_app_exports"), ["genre"])
    return result
