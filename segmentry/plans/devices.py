"""One current record per device, kept up to date month by month."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from segmentry.plans.defaults import SHARED_ID
from segmentry.session import output_target
from segmentry.sources.tables import Tables
from segmentry.sources.versions import publish, read_published

UNUSABLE = ("", "null", "NaN", "{}")  # spellings of a missing value
TRAITS = ("carrier", "handset", "home_district", "affluence", "age_label", "age_prediction", "gender_label", "gender_prediction")
# Devices seen lately are what most readers want, so the saved table is laid out by that.
SAVED_KEYS = ("last_period",)


def _facts(t: Tables, periods: Sequence[str] | None) -> DataFrame:
    """``(ifa, period, trait, value)``, at least one row for every row of the tables."""
    def of(table: DataFrame, facts: Column) -> DataFrame:
        rows = table.where(F.col("ifa") != SHARED_ID)
        rows = rows if periods is None else rows.where(F.col("period").isin(list(periods)))
        return rows.select("ifa", "period", F.inline(facts))

    def fact(trait: str | Column, value: str | Column) -> Column:
        return F.struct((F.lit(trait) if isinstance(trait, str) else trait).alias("trait"),
                        (F.col(value) if isinstance(value, str) else value).alias("value"))

    carriers = F.transform("connection.req_carrier_name", lambda name: fact("carrier", name))
    handset = F.array(fact("handset", "device.device_name"))
    modelled = [fact(F.concat("attribute", F.lit(f"_{source}")), source) for source in ("label", "prediction")]
    return (of(t.activity, F.when(F.col("connection").isNull(), handset).otherwise(F.concat(handset, carriers)))
            .union(of(t.affluence, F.array(fact("affluence", "final_affluence"))))
            .union(of(t.home_location, F.array(fact("home_district", "home_district"))))
            .union(of(t.demographics, F.array(*modelled))))


def _summary(t: Tables, periods: Sequence[str] | None = None) -> DataFrame:
    """Per device its first and last month, and the best value of each trait.

    The best value is the smallest ``(-month, -occurrences, value)``: the latest,
    then the most frequent, then the first in order. So two summaries merge by
    taking the smaller one.
    """
    counted = _facts(t, periods).groupBy("ifa", "period", "trait", "value").agg(F.count(F.lit(1)).alias("n"))
    value = F.struct((-F.col("period").cast("int")).alias("month"), (-F.col("n")).alias("times"), "value")
    usable = F.col("value").isNotNull() & ~F.col("value").isin(*UNUSABLE)
    return counted.groupBy("ifa").agg(
        F.min("period").alias("first_period"), F.max("period").alias("last_period"),
        *(F.min(F.when((F.col("trait") == x) & usable, value)).alias(x) for x in TRAITS))


def _saved(spark: SparkSession, path: str) -> DataFrame:
    traits = ", ".join(f"{x} struct<month int, times bigint, value string>" for x in TRAITS)
    schema = StructType.fromDDL(f"ifa string, first_period string, last_period string, {traits}")
    return read_published(spark, path, schema, SAVED_KEYS)


def add_months(spark: SparkSession, root: str, path: str, periods: Sequence[str]) -> None:
    """Bring the table saved at ``path`` up to date with some months, reading only these.

    Months may come late or twice: an older one fills gaps only, and a repeated
    one changes nothing. One that was corrected since takes a full rebuild.
    """
    both = _saved(spark, path).unionByName(_summary(Tables(spark, root), periods))
    publish(both.groupBy("ifa").agg(
        F.min("first_period").alias("first_period"), F.max("last_period").alias("last_period"),
        *(F.min(x).alias(x) for x in TRAITS)), path, SAVED_KEYS)


def saved_devices(spark: SparkSession, path: str) -> DataFrame:
    """The saved records with plain values; surveyed age and gender go before predicted ones."""
    def modelled(name: str) -> Column:
        return F.coalesce(f"{name}_label.value", f"{name}_prediction.value").alias(name)

    plain = (F.col(f"{x}.value").alias(x) for x in TRAITS[:4])
    return _saved(spark, path).select("ifa", "first_period", "last_period", *plain, modelled("age"), modelled("gender"))


def device_master(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every device with its latest known carrier, handset, home, affluence, age and gender.

    Values may stem from different months: a newer missing value never replaces
    an older known one. The table is saved under ``out`` (else the session's
    output folder), where ``add_months`` adds to it.
    """
    path = out or output_target(spark, "device_master")
    publish(_summary(Tables(spark, root)), path, SAVED_KEYS)
    return saved_devices(spark, path).select(
        "ifa", "first_period", "last_period", "carrier", "handset", "home_district", "affluence", "age", "gender")
