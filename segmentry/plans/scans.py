"""Snapshot scans and flattened views of the nested activity data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentry.operators import enrich
from segmentry.sources import tables
from segmentry.sources.tables import Tables


def activity_month_scan(spark: SparkSession, root: str, country: str = "QZ",
                        period: str = "202106") -> DataFrame:
    """One country's monthly activity snapshot with the declared nested
    schema; fails when the month is absent."""
    return tables.scan_month(spark, root, "activity", country, period)


def daily_range_scan(spark: SparkSession, root: str, country: str = "QZ",
                     start: str = "20211101", end: str = "20211130") -> DataFrame:
    """Daily snapshots of one country over a calendar range; missing days
    are skipped and the scan fails when none exists."""
    return tables.scan_days(spark, root, "daily_activity", country, start, end)


def pooled_months_scan(spark: SparkSession, root: str, country: str = "QZ",
                       months: Sequence[str] = ("202107", "202108", "202109")) -> DataFrame:
    """Several monthly snapshots pooled into one table without the month."""
    return tables.scan_months(spark, root, "activity", country, months)


def app_taxonomy(spark: SparkSession, root: str) -> DataFrame:
    """Category, genre, sub-genre and life stage of every catalog bundle."""
    t = Tables(spark, root)
    return enrich.app_taxonomy(t.app_master, t.app_level, t.app_lifestage)


def app_usage(spark: SparkSession, root: str) -> DataFrame:
    """Every app record of every monthly activity row with its taxonomy;
    bundles the catalog does not know keep NULL names."""
    t = Tables(spark, root)
    lookup = enrich.taxonomy_lookup(t.app_master, t.app_level, t.app_lifestage,
                                    enrich.TAXONOMY_COLUMNS)
    out = enrich.app_usage(t.activity, lookup)
    return out.select("ifa", "country", "period", "bundle", "asn", "brq_count", "first_seen",
                      "last_seen", *enrich.TAXONOMY_COLUMNS)


def connection_records(spark: SparkSession, root: str) -> DataFrame:
    """Every connection record of every monthly activity row, its fields
    side by side."""
    t = Tables(spark, root)
    return enrich.connection_records(t.activity)


def demographic_attribute(spark: SparkSession, root: str,
                          source: str = "prediction") -> DataFrame:
    """Age and gender as one column each, from the model's prediction or the
    surveyed label (``source``); one row per demographics row."""
    t = Tables(spark, root)
    d = t.demographics.where(F.col("ifa").isNotNull()
                             & F.col("attribute").isin("age", "gender"))
    value = F.col(source)
    return d.select("ifa", "period",
                    F.when(F.col("attribute") == "age", value).alias("age"),
                    F.when(F.col("attribute") == "gender", value).alias("gender"))
