"""Intake of the app taxonomy and the geofence cells from delivered CSV files.

Reports join their records to these lists, so a repeated or contradictory row
would count devices twice. Every delivered row gets a status; accepted rows are
saved as the lookups that reports read, all others apart, with their status.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentry.functions.columns import array_of
from segmentry.session import output_target
from segmentry.sources.schemas import LOOKUPS, schema_of
from segmentry.sources.sinks import write_parquet
from segmentry.sources.tables import read_csv_exact

STATUSES = ("accepted", "no_key", "repeat", "conflict", "dangling")
SEVERAL_ROWS_A_KEY = ("geo_area",)  # a cell may belong to several areas
REFERENCES = {"app_master": {"app_level_id": "app_level", "app_lifestage_id": "app_lifestage"}}


def _filled(column: str) -> F.Column:
    return F.col(column).isNotNull() & (F.col(column) != "")


def with_status(name: str, delivered: dict[str, DataFrame]) -> DataFrame:
    """Every row of the list ``name`` with the first ``status`` that applies.

    ``no_key``: the first column is null or empty. ``repeat``: another row is
    equal in every column; one of them goes on. ``conflict``: a different row
    that goes on has the same key. ``dangling``: an id names nothing in the
    list it refers to. Otherwise ``accepted``.
    """
    rows = delivered[name]
    key, columns = rows.columns[0], rows.columns
    different = rows.groupBy(*columns).agg(F.count("*").cast("int").alias("copies"))
    keys = different.where(_filled(key)).groupBy(F.col(key).alias("_key")).agg(F.count("*").alias("n"))
    judged = different.join(keys, F.col(key) == F.col("_key"), "left")
    dangling = F.lit(False)
    for column, other in REFERENCES.get(name, {}).items():
        known = delivered[other].select(F.col(delivered[other].columns[0]).alias(f"_{column}")).distinct()
        judged = judged.join(known, F.col(column) == F.col(f"_{column}"), "left")
        dangling |= _filled(column) & F.col(f"_{column}").isNull()
    first = (F.when(~_filled(key), "no_key")
             .when(F.lit(name not in SEVERAL_ROWS_A_KEY) & (F.col("n") > 1), "conflict")
             .when(dangling, "dangling").otherwise("accepted"))
    copies = F.transform(F.sequence(F.lit(1), "copies"), lambda k: F.when((k == 1) | ~_filled(key), first).otherwise("repeat"))
    return judged.select(*columns, F.explode(copies).alias("status"))


def lookup_csv_intake(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Rows and distinct keys per lookup and status, after saving the rows.

    ``folder`` holds one ``<lookup>.csv`` each, a file or a folder of files with
    headers. Accepted rows go to ``<out>/<lookup>.parquet``, ready to be read
    as lookups, and the others to ``<out>/rejected/<lookup>.parquet``.
    """
    target = out or output_target(spark, "lookups")
    delivered = {name: read_csv_exact(spark, f"{folder}/{name}.csv", schema_of(name)) for name in LOOKUPS}
    reports = []
    for name in LOOKUPS:
        judged = with_status(name, delivered)
        accepted, rejected = f"{target}/{name}.parquet", f"{target}/rejected/{name}.parquet"
        write_parquet(judged.where("status = 'accepted'").drop("status"), accepted, overwrite=True)
        write_parquet(judged.where("status <> 'accepted'"), rejected, overwrite=True)
        saved = (spark.read.schema(schema_of(name)).parquet(accepted).withColumn("status", F.lit("accepted"))
                 .unionByName(spark.read.schema(judged.schema).parquet(rejected)))
        reports.append(saved.select(F.lit(name).alias("lookup"), "status", F.col(saved.columns[0]).alias("key")))
    rows = reports[0]
    for report in reports[1:]:
        rows = rows.unionByName(report)
    counts = rows.groupBy("lookup", "status").agg(F.count("*").alias("n_rows"), F.count_distinct("key").alias("keys"))
    frame = spark.range(1).select(F.explode(array_of(LOOKUPS)).alias("lookup")).select(
        "lookup", F.explode(array_of(STATUSES)).alias("status"))
    return frame.join(counts, ["lookup", "status"], "left").na.fill(0, ["n_rows", "keys"])
