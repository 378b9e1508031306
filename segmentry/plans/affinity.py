"""Apps that the same devices use more often than chance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentry.functions.columns import present
from segmentry.operators.enrich import app_records
from segmentry.plans.defaults import SHARED_ID
from segmentry.sources.tables import Tables


def app_affinity(spark: SparkSession, root: str, min_percent: float = 1) -> DataFrame:
    """Pairs of apps that ``min_percent`` of a month's app users have in common, with their lift.

    ``lift`` says how many times more devices use both apps than if they were
    chosen independently. Apps are told apart by display name, and the id that
    unrelated devices share is left out.

    Both apps of such a pair have at least as many users, so devices are first
    reduced to their widespread apps and only then form pairs. Pairs are counted
    before the shuffle.
    """
    activity = Tables(spark, root).activity.where(F.col("ifa") != SHARED_ID)
    devices = (app_records(activity, ("asn",), ("ifa", "period")).where(present("asn"))
               .groupBy("period", "ifa").agg(F.collect_set("asn").alias("apps")))
    everyone = devices.groupBy("period").agg(F.count(F.lit(1)).alias("everyone"))
    users = devices.select("period", F.explode("apps").alias("app")).groupBy("period", "app").agg(F.count(F.lit(1)).alias("users"))
    enough = F.col("everyone") * min_percent / 100
    widespread = users.join(everyone, "period").where(F.col("users") >= enough)

    # One row per month. Its list has at most 100 / min_percent times as many apps as a device has on average.
    lists = widespread.groupBy("period", "everyone").agg(F.collect_list("app").alias("widespread"))
    kept = devices.join(F.broadcast(lists), "period").select(
        "period", "everyone", F.array_sort(F.array_intersect("apps", "widespread")).alias("apps"))
    pairs = (kept.select("period", "everyone", "apps", F.posexplode("apps").alias("place", "app_a"))
             .select("period", "everyone", "app_a", F.explode(F.slice("apps", F.col("place") + 2, F.size("apps"))).alias("app_b"))
             .groupBy("period", "everyone", "app_a", "app_b").agg(F.count(F.lit(1)).alias("devices")).where(F.col("devices") >= enough))
    for side in ("a", "b"):
        pairs = pairs.join(widespread.select("period", F.col("app").alias(f"app_{side}"), F.col("users").alias(f"{side}_devices")),
                           ["period", f"app_{side}"])
    lift = F.col("devices").cast("double") * F.col("everyone") / (F.col("a_devices").cast("double") * F.col("b_devices"))
    return pairs.select("period", "app_a", "app_b", "devices", "a_devices", "b_devices", lift.alias("lift"))
