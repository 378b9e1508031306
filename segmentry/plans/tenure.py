"""How long each device has used each carrier, over the whole connection history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentry.functions.columns import month_number
from segmentry.plans.defaults import NO_CARRIER
from segmentry.sources.tables import scan_folders


def carrier_tenure(connections: DataFrame) -> DataFrame:
    """One row per device and carrier of its requests, with the span, number and longest break of its months.

    ``measured_months`` are those months in which a measured connection of the
    device names the carrier too. Each row of ``connections`` sends every
    carrier it names once, and months meet in one set per device and carrier,
    so repeated rows neither count nor pile up.
    """
    def named(names: str, measured: bool) -> F.Column:
        return F.transform(F.array_distinct(F.coalesce(F.col(names), F.array().cast("array<string>"))),
                           lambda name: F.struct(name.alias("carrier"), F.lit(measured).alias("measured")))

    month = month_number("period")
    uses = (connections.where(F.col("ifa").isNotNull())
            .select("ifa", "period", F.inline(F.concat(named("req_connection.req_carrier_name", False),
                                                       named("mm_connection.mm_carrier_name", True))))
            .where(F.col("carrier").isNotNull() & (F.col("carrier") != NO_CARRIER)))
    months = uses.groupBy("ifa", "carrier").agg(
        F.min(F.when(~F.col("measured"), F.col("period"))).alias("first_period"),
        F.max(F.when(~F.col("measured"), F.col("period"))).alias("last_period"),
        F.array_sort(F.collect_set(F.when(~F.col("measured"), month))).alias("used"),
        F.collect_set(F.when(F.col("measured"), month)).alias("seen")).where(F.size("used") > 0)
    breaks = F.zip_with(F.slice("used", 2, F.size("used")), F.slice("used", 1, F.size("used") - 1), lambda b, a: b - a - 1)
    return months.select(
        "ifa", "carrier", "first_period", "last_period", F.size("used").cast("long").alias("months_used"),
        F.coalesce(F.array_max(breaks), F.lit(0)).cast("long").alias("longest_gap"),
        F.size(F.array_intersect("used", "seen")).cast("long").alias("measured_months"))


def carrier_tenure_history(spark: SparkSession, folders: str) -> DataFrame:
    """Tenure from plain monthly folders, ``folders`` being a wildcard such as ``/data/connections/*/*``.

    The last two folder names are taken as country and month. Countries are
    pooled, and months whose files lack a column count as having no values there.
    """
    return carrier_tenure(scan_folders(spark, folders, "connections"))
