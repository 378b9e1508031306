"""Carrier and network reports: connectivity mix, daily carrier reach,
multi-SIM devices, connection-record counts and competitor reach."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentry.functions.columns import array_of
from segmentry.operators.enrich import connection_records
from segmentry.operators.reach import zero_fill
from segmentry.operators.segments import carrier_segments, competitor_segments
from segmentry.plans.defaults import CARRIERS, CELLULAR, CITY, FOCAL, NO_CARRIER
from segmentry.sources.tables import Tables, month_range

# Network codes the connectivity report treats as known, and the Wi-Fi code.
LISTED_NETWORK_CODES = (1, 2, 4, 5, 6)
WIFI_CODE = 2


def connectivity_mix_monthly(spark: SparkSession, root: str,
                             listed_codes: Sequence[int] = LISTED_NETWORK_CODES,
                             wifi_code: int = WIFI_CODE,
                             cellular: str = CELLULAR) -> DataFrame:
    """Devices per month with any connection record, a known network code,
    a cellular record, a Wi-Fi record, and both cellular and Wi-Fi.

    Flags are per device over all its records of the month, so "both" may
    hold on different records.
    """
    t = Tables(spark, root)
    conn = F.col("connection")
    row_flags = {
        "any": F.size(F.coalesce(conn, F.array())) > 0,
        "listed": F.exists(conn, lambda c: c["req_con_type"].isin(list(listed_codes))),
        "cellular": F.exists(conn, lambda c: c["mm_con_type_desc"] == cellular),
        "wifi": F.exists(conn, lambda c: c["req_con_type"] == wifi_code),
    }
    per_device = (t.activity.groupBy("period", "ifa")
                  .agg(*[F.bool_or(F.coalesce(c, F.lit(False))).alias(n)
                         for n, c in row_flags.items()]))
    known = F.col("ifa").isNotNull()
    return (per_device.groupBy("period")
            .agg(F.count_if(known & F.col("any")).alias("any_devices"),
                 F.count_if(known & F.col("listed")).alias("listed_network_devices"),
                 F.count_if(known & F.col("cellular")).alias("cellular_devices"),
                 F.count_if(known & F.col("wifi")).alias("wifi_devices"),
                 F.count_if(known & F.col("cellular") & F.col("wifi")).alias("both_devices")))


def daily_carrier_reach(spark: SparkSession, root: str,
                        carriers: Sequence[str] = CARRIERS) -> DataFrame:
    """Devices per day and carrier over the daily snapshots, zeros included.

    A two-SIM device counts for both carriers, so reach does not add up
    across carriers.
    """
    t = Tables(spark, root)
    daily = t.daily_activity
    counts = (carrier_segments(daily, carriers)
              .groupBy("period", "carrier").agg(F.count(F.lit(1)).alias("reach")))
    frame = daily.select("period").distinct().select(
        "period", F.explode(array_of(carriers)).alias("carrier"))
    return zero_fill(frame, counts, ["period", "carrier"], ["reach"]).select(
        "period", "carrier", "reach")


def multi_sim_distribution(spark: SparkSession, root: str, cellular: str = CELLULAR) -> DataFrame:
    """Devices with more than one distinct cellular carrier name per month,
    by number of carriers (``sims``); name and type come from the same
    record."""
    t = Tables(spark, root)
    names = F.transform(
        F.filter("mm_connection", lambda e: (e["mm_con_type_desc"] == cellular)
                 & e["mm_carrier_name"].isNotNull()),
        lambda e: e["mm_carrier_name"])
    per_name = (t.connections.where(F.col("ifa").isNotNull())
                .select("period", "ifa", F.explode(F.array_distinct(names)).alias("name"))
                .distinct())
    sims = per_name.groupBy("period", "ifa").agg(F.count(F.lit(1)).alias("sims"))
    return (sims.where(F.col("sims") > 1)
            .groupBy("period", "sims").agg(F.count(F.lit(1)).alias("reach"))
            .select("period", "sims", "reach", F.lit(1).alias("dual_sim")))


def carrier_record_counts(spark: SparkSession, root: str, start: str = "202108",
                          end: str = "202112", exclude: str = "Nimbus") -> DataFrame:
    """Distinct connection records (not devices) per carrier name over pooled
    months, leaving out names that contain ``exclude`` (case-sensitive).
    A record is (ifa, carrier, connection type, network code); a NULL id
    is a value."""
    t = Tables(spark, root)
    recs = connection_records(t.activity.where(F.col("period").isin(month_range(start, end))),
                              keep=["ifa"])
    kept = recs.where(F.col("req_carrier_name").isNotNull()
                      & ~F.col("req_carrier_name").contains(exclude))
    return (kept.distinct().groupBy("req_carrier_name")
            .agg(F.count(F.lit(1)).alias("n_records")))


def city_connection_profile(spark: SparkSession, root: str, period: str = "202103",
                            city: str = CITY) -> DataFrame:
    """For devices seen in ``city`` in a month, every combination of the
    cities, carriers, connection types and network codes each showed that
    month (NULL is a value; a kind with no record contributes one NULL).

    One pass collects each device's distinct values of all kinds, which are
    few; combinations are formed for the city's visitors alone.
    """
    act = Tables(spark, root).activity.where((F.col("period") == period) & F.col("ifa").isNotNull())
    kinds = {"city": "gps.city", "req_carrier_name": "connection.req_carrier_name",
             "mm_con_type_desc": "connection.mm_con_type_desc", "req_con_type": "connection.req_con_type"}

    def seen(kind: str, field: str) -> F.Column:
        values = F.coalesce(F.col(field).cast("array<string>"), F.array().cast("array<string>"))
        return F.transform(F.array_distinct(values), lambda v: F.struct(F.lit(kind).alias("kind"), v.alias("value")))

    devices = (act.select("ifa", F.explode(F.concat(*(seen(*x) for x in kinds.items()))).alias("seen"))
               .groupBy("ifa").agg(F.collect_set("seen").alias("seen"))
               .where(F.array_contains("seen", F.struct(F.lit("city").alias("kind"), F.lit(city).alias("value")))))

    def held(kind: str) -> F.Column:
        return F.transform(F.filter("seen", lambda x: x["kind"] == kind), lambda x: x["value"])

    for kind in kinds:
        devices = devices.select("*", F.explode_outer(held(kind)).alias(kind))
    return devices.select("ifa", *list(kinds)[:-1], F.col("req_con_type").cast("int").alias("req_con_type"))


def competitor_reach(spark: SparkSession, root: str, start: str = "202110",
                     end: str = "202112", focal: str = FOCAL, city: str = CITY) -> DataFrame:
    """Reach of each competing carrier among devices that were seen in
    ``city`` and used cellular data in the window (months pooled)."""
    t = Tables(spark, root)
    seg = competitor_segments(t.activity, focal, month_range(start, end),
                              ignore=(NO_CARRIER,), city=city)
    return seg.groupBy("carrier").agg(F.count(F.lit(1)).alias("reach"))


def carrier_switching(spark: SparkSession, root: str,
                      carriers: Sequence[str] = CARRIERS) -> DataFrame:
    """Devices that had ``from_carrier`` in a month and ``to_carrier`` in the next.

    A device on none of ``carriers`` in a month, or without a row then,
    counts under NULL; pairs with NULL on both ends are left out. A device
    with several carriers counts for every pair. Each row is filed under its
    own month and the month before it, so one grouping by device holds both
    ends and no month is joined to another.
    """
    connections = Tables(spark, root).connections
    months = connections.agg(F.array_sort(F.collect_set("period"))).scalar()
    names = F.col("req_connection.req_carrier_name")
    seen = (connections.where(F.col("ifa").isNotNull())
            .select("ifa", names.alias("names"), months.alias("months"),
                    F.array_position(months, F.col("period")).cast("int").alias("at"))
            .select("ifa", "names", "months",
                    F.explode(F.array(F.struct("at", F.lit("from").alias("side")),
                                      F.struct((F.col("at") - 1).alias("at"),
                                               F.lit("to").alias("side")))).alias("end"))
            .where((F.col("end.at") > 0) & (F.col("end.at") < F.size("months")))
            .select("ifa", "names", "end.side", F.get("months", F.col("end.at") - 1).alias("period"),
                    F.get("months", F.col("end.at")).alias("next_period")))
    per_device = seen.groupBy("period", "next_period", "ifa").agg(*[
        F.coalesce(F.bool_or((F.col("side") == side) & F.array_contains("names", c)),
                   F.lit(False)).alias(f"{side}_{i}")
        for side in ("from", "to") for i, c in enumerate(carriers)])

    def held(side):
        found = F.filter(F.array(*[F.when(F.col(f"{side}_{i}"), F.lit(c))
                                   for i, c in enumerate(carriers)]), lambda x: x.isNotNull())
        return F.explode_outer(found).alias(f"{side}_carrier")

    return (per_device.select("*", held("from")).select("*", held("to"))
            .where("from_carrier IS NOT NULL OR to_carrier IS NOT NULL")
            .groupBy("period", "next_period", "from_carrier", "to_carrier")
            .agg(F.count(F.lit(1)).alias("devices")))
