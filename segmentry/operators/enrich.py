"""Enrichment: the app taxonomy, flattened app and connection records, and
demographic attributes.

Nested arrays are flattened with ``inline(arrays_zip(a.x, a.y, ...))``
over only the fields a report needs, so the Parquet scan reads just those
leaf columns of the array instead of the whole record.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentry.session import new_work_dir

TAXONOMY_COLUMNS = ("app_l1_name", "app_l2_name", "app_l3_name", "lifestage_name")


def app_taxonomy(master: DataFrame, level: DataFrame, lifestage: DataFrame,
                 columns: Sequence[str] = TAXONOMY_COLUMNS) -> DataFrame:
    """Category, genre, sub-genre and life stage for every catalog bundle.

    Every ``app_master`` row is kept (repeats too). Level and life-stage
    rows attach by exact id; NULL ids match nothing and several matches
    give one row each. Names stay as stored, 'null' and trailing spaces
    included. Only the requested name ``columns`` are attached.
    """
    want = list(columns)
    out = master
    level_cols = [c for c in want if c.startswith("app_l")]
    if level_cols:
        lv = level.select("app_level_id", *level_cols)
        out = out.join(lv, "app_level_id", "left")
    if "lifestage_name" in want:
        ls = lifestage.select("app_lifestage_id", "lifestage_name")
        out = out.join(ls, "app_lifestage_id", "left")
    return out.select("bundle", *want)


def taxonomy_lookup(master: DataFrame, level: DataFrame, lifestage: DataFrame,
                    columns: Sequence[str]) -> DataFrame:
    """Bundle -> names, restricted to bundles with a catalog row.

    The lookup is saved and read back. Spark then knows its true size, which it
    vastly overrates for the joins behind it, and brings the lookup to the
    records instead of shuffling all records by bundle.
    """
    spark = master.sparkSession
    path = new_work_dir(spark, "taxonomy")
    names = app_taxonomy(master, level, lifestage, columns).where(F.col("bundle").isNotNull())
    names.coalesce(1).write.parquet(path)
    return spark.read.schema(names.schema).parquet(path)


def records(df: DataFrame, array: str, fields: Sequence[str],
            keep: Sequence[str] = ("ifa", "country", "period"),
            alias: dict[str, str] | None = None) -> DataFrame:
    """One row per array element, with the element's ``fields`` side by side.

    NULL or empty arrays give no row; a NULL element gives one row of NULL
    fields. Only the listed leaf fields are read from storage.
    """
    alias = alias or {}
    zipped = F.arrays_zip(*[F.col(f"{array}.{f}").alias(alias.get(f, f)) for f in fields])
    return df.select(*keep, F.inline(zipped))


def app_records(activity: DataFrame, fields: Sequence[str] = ("bundle",),
                keep: Sequence[str] = ("ifa", "country", "period")) -> DataFrame:
    """Flattened ``app`` elements of activity rows."""
    return records(activity, "app", fields, keep)


def connection_records(df: DataFrame, array: str = "connection",
                       fields: Sequence[str] = ("req_carrier_name", "mm_con_type_desc",
                                                "req_con_type"),
                       keep: Sequence[str] = ("ifa", "country", "period")) -> DataFrame:
    """Flattened connection elements, each record's fields kept together."""
    return records(df, array, fields, keep)


def app_usage(activity: DataFrame, taxonomy: DataFrame,
              fields: Sequence[str] = ("bundle", "asn", "brq_count", "first_seen", "last_seen"),
              keep: Sequence[str] = ("ifa", "country", "period")) -> DataFrame:
    """App records with their taxonomy names; unknown bundles keep NULL names.

    ``taxonomy`` maps ``bundle`` to names (see ``taxonomy_lookup``); a bundle
    with several catalog rows gives one row per match.
    """
    fields = list(fields) if "bundle" in fields else ["bundle", *fields]
    return app_records(activity, fields, keep).join(taxonomy, "bundle", "left")


def demographic(demographics: DataFrame, attribute: str, source: str = "prediction",
                name: str | None = None) -> DataFrame:
    """``(ifa, period, <name>)`` for one attribute ('age' or 'gender').

    ``source`` picks the model output ('prediction') or the surveyed truth
    ('label'); values stay as stored.
    """
    name = name or attribute
    return (demographics.where(F.col("attribute") == attribute)
            .select("ifa", "period", F.col(source).alias(name)))

