"""Location reports: reach per geofence cell and named area, geofence
audience size and handsets inside geofences, and churn targets per home
sub-district.

Location is exact string equality on a precomputed geohash cell. Cell
lists are small lookups; the facts are first shrunk with a semi-join
against them and aggregated per cell, and only then are the (small)
aggregates joined back to the full cell list so that empty cells keep a
zero row. The preserved side of an outer join cannot be broadcast, so
this order keeps the large side on the shuffle-free path.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentry.operators.reach import top_by_reach
from segmentry.operators.segments import list_segment, listed_name
from segmentry.plans.defaults import CITY, LISTED_HANDSET_PREFIXES, PREMIUM_PRICE
from segmentry.session import output_target
from segmentry.sources.sinks import write_report
from segmentry.sources.tables import Tables, month_range


def _cells(geo: DataFrame) -> DataFrame:
    return geo.where(F.col("geohash").isNotNull()).select("geohash").distinct()


def _area_cells(geo: DataFrame) -> DataFrame:
    return (geo.where(F.col("geohash").isNotNull() & F.col("area").isNotNull())
            .select("area", "geohash").distinct())


def _month(aff: DataFrame, period: str) -> DataFrame:
    return aff.where(F.col("period") == period)


def geohash_reach(spark: SparkSession, root: str, period: str = "202112") -> DataFrame:
    """Devices per geofence cell in one month; empty cells report 0."""
    t = Tables(spark, root)
    cells = _cells(t.geo_area)
    inside = _month(t.affluence, period).join(cells, "geohash", "left_semi")
    counts = inside.groupBy("geohash").agg(F.count_distinct("ifa").alias("reach"))
    return cells.join(counts, "geohash", "left").fillna(0, ["reach"]).select("geohash", "reach")


def area_reach(spark: SparkSession, root: str, period: str = "202112") -> DataFrame:
    """Devices per named area (a group of cells) in one month; a device in
    two cells of one area counts once; empty areas report 0."""
    t = Tables(spark, root)
    areas = t.geo_area.where(F.col("area").isNotNull()).select("area").distinct()
    inside = (_month(t.affluence, period).select("geohash", "ifa")
              .join(_area_cells(t.geo_area), "geohash"))
    counts = inside.groupBy("area").agg(F.count_distinct("ifa").alias("reach"))
    return areas.join(counts, "area", "left").fillna(0, ["reach"]).select("area", "reach")


def geofence_size(spark: SparkSession, root: str, period: str = "202112") -> DataFrame:
    """Matched (cell, device) pairs, counting each empty cell once, beside
    the true number of distinct devices inside the geofence."""
    t = Tables(spark, root)
    cells = _cells(t.geo_area)
    pairs = (_month(t.affluence, period).where(F.col("ifa").isNotNull())
             .select("geohash", "ifa")
             .join(cells, "geohash", "left_semi")
             .distinct())
    empty = (cells.join(pairs.select("geohash"), "geohash", "left_anti")
             .select("geohash", F.lit(None).cast("string").alias("ifa")))
    return (pairs.unionByName(empty)
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("ifa").alias("reach")))


def geofence_premium_handsets(spark: SparkSession, root: str, period: str = "202112",
                              min_price: float = PREMIUM_PRICE,
                              out: str | None = None) -> DataFrame:
    """Handset names ranked by reach among expensive handsets seen inside
    geofence cells. When some cell has no such device, the NULL-name row
    is present, with reach 0 if nothing else puts it there.

    When an output folder is given (or configured on the session) the
    ranking is also written as one header CSV, rows in rank order.
    """
    t = Tables(spark, root)
    cells = _cells(t.geo_area)
    qualifying = (_month(t.affluence, period)
                  .where(F.col("price") >= F.lit(min_price).cast("float"))
                  .join(cells, "geohash", "left_semi"))
    counts = qualifying.groupBy("device_name").agg(F.count_distinct("ifa").alias("reach"))
    empty_cells = (_cells(t.geo_area).join(qualifying.select("geohash"), "geohash", "left_anti")
                   .select(F.lit(None).cast("string").alias("device_name"),
                           F.lit(0).cast("bigint").alias("reach")))
    merged = (counts.unionByName(empty_cells)
              .groupBy("device_name").agg(F.max("reach").alias("reach")))
    ranked = top_by_reach(merged, [], ["device_name"], None)
    result = ranked.select("device_name", "reach", F.col("rank").cast("int"))
    target = out or output_target(spark, "geofence_premium_handsets")
    if target is not None:
        write_report(result, target, ["rank"])
    return result


def area_listed_handsets(spark: SparkSession, root: str, period: str = "202112",
                         prefixes: Sequence[str] = LISTED_HANDSET_PREFIXES) -> DataFrame:
    """Reach of listed handset models per named area, with a (area, NULL, 0)
    row for areas where no listed handset is seen."""
    t = Tables(spark, root)
    area_cells = _area_cells(t.geo_area)
    qualifying = (_month(t.affluence, period).where(listed_name(prefixes))
                  .select("geohash", "device_name", "ifa")
                  .join(area_cells, "geohash"))
    counts = (qualifying.groupBy("area", "device_name")
              .agg(F.count_distinct("ifa").alias("reach")))
    empty = (area_cells.select("area").distinct()
             .join(qualifying.select("area"), "area", "left_anti")
             .select("area", F.lit(None).cast("string").alias("device_name"),
                     F.lit(0).cast("bigint").alias("reach")))
    return counts.unionByName(empty)


def home_thana_targets(spark: SparkSession, root: str, district: str = CITY,
                       start: str = "202110", end: str = "202112") -> DataFrame:
    """Predicted churners per home sub-district (thana) of one district.

    Home rows are filtered to the district **before** matching, so targets
    living elsewhere (or with no home row) fall under a NULL thana; a
    device that moved counts under each thana.
    """
    t = Tables(spark, root)
    targets = list_segment(t.churn_list)
    homes = (t.home_location.where(F.col("period").isin(month_range(start, end))
                                   & (F.col("home_district") == district))
             .select("ifa", "home_thana").distinct())
    counts = (targets.join(homes, "ifa", "left")
              .groupBy("home_thana").agg(F.count(F.lit(1)).alias("reach")))
    ranked = top_by_reach(counts, [], ["home_thana"], None)
    return ranked.select("home_thana", "reach", F.col("rank").cast("int"))

