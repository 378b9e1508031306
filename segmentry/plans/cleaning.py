"""Cleaning of the monthly activity snapshots before segments are built."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from segmentry.functions.columns import array_of
from segmentry.plans.defaults import SHARED_ID
from segmentry.session import output_target
from segmentry.sources.schemas import schema_of
from segmentry.sources.tables import Tables
from segmentry.sources.versions import publish, read_published

CLEANED_KEYS = ("status", "period")
STATUSES = ("accepted", "no_id", "shared_id", "repeat")


def with_status(activity: DataFrame) -> DataFrame:
    """Every row with its ``status``; of equal rows one is accepted.

    Rows count as equal when all columns are, nested fields and their order
    included. Only rows with a usable id are compared, and equal ones are
    counted before the shuffle.
    """
    reason = F.when(F.col("ifa").isNull(), "no_id").when(F.col("ifa") == SHARED_ID, "shared_id")
    rejected = activity.withColumn("status", reason).where("status IS NOT NULL")
    copies = (activity.where(F.col("ifa") != SHARED_ID).groupBy(*activity.columns)
              .agg(F.count(F.lit(1)).alias("copies")))
    compared = copies.select(*activity.columns, F.posexplode(
        F.array_repeat(F.lit(True), F.col("copies").cast("int"))).alias("copy", "one"))
    return rejected.unionByName(compared.select(
        *activity.columns, F.when(F.col("copy") == 0, "accepted").otherwise("repeat").alias("status")))


def saved_rows(spark: SparkSession, path: str) -> DataFrame:
    """All activity rows as last cleaned, each with its ``status``."""
    schema = StructType([*schema_of("activity").fields, StructField("status", StringType())])
    return read_published(spark, path, schema, CLEANED_KEYS)


def activity_snapshot_cleaning(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rows and devices per month and status, after saving the cleaned rows.

    All rows are saved once, partitioned by status and month, under ``out``
    (else the session's output folder; see ``sources.versions``): the clean
    table has status 'accepted', the other partitions hold what was set aside.
    ``saved_rows`` reads them back.
    """
    activity = Tables(spark, root).activity
    target = out or output_target(spark, "activity_snapshot_cleaning")
    publish(with_status(activity), target, CLEANED_KEYS)
    saved = saved_rows(spark, target)
    counts = saved.groupBy("period", "status").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("ifa").alias("devices"))
    frame = activity.select("period").distinct().select(
        "period", F.explode(array_of(STATUSES)).alias("status"))
    return frame.join(counts, ["period", "status"], "left").na.fill(0, ["n_rows", "devices"])
