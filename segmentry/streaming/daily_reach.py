"""Daily carrier reach maintained continuously as daily snapshots arrive.

Daily snapshot files are consumed as an append-only file stream. Each
micro-batch is reduced to its distinct ``(day, carrier, device)`` rows,
where a row that names no tracked carrier only notes its day, so the many
such rows of a day fold into one before the shuffle. They are saved under
the batch's number: a replayed batch replaces its own rows, and a restarted
query resumes from the saved offsets without counting any row twice.

The reach of the days a batch touched is then counted anew from all saved
rows, which makes repeats and rows arriving late harmless. Only those days
are replaced in the result table; other days stay readable throughout.

Saved rows are merged as batches add up: every ``MERGE``-th batch also writes
one folder for the last ``MERGE`` batches, every ``MERGE``-th of those one for
the last ``MERGE`` such folders, and so on. Which folders hold everything up to
a batch follows from its number alone, so readers open a few folders however
many batches there were, and a replayed batch writes the same folders again.
Merged folders may be deleted by hand.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from segmentry.functions.columns import array_of
from segmentry.plans.defaults import CARRIERS
from segmentry.session import new_work_dir
from segmentry.sources.schemas import schema_of
from segmentry.sources.sinks import write_partitioned
from segmentry.sources.tables import dataset_path

RESULT_SCHEMA = "period string, carrier string, reach bigint"
HITS_SCHEMA = "carrier string, ifa string, period string"
MERGE = 16


def merged_folders(batches: int, merge: int = MERGE) -> list[str]:
    """The folders that together hold the first ``batches`` batches, largest first."""
    folders, done, level = [], 0, 0
    while merge ** (level + 1) <= batches:
        level += 1
    for k in range(level, -1, -1):
        while done + merge ** k <= batches:
            folders.append(f"level={k}/part={done // merge ** k}")
            done += merge ** k
    return folders


def save_batch(hits: DataFrame, devices: str, batch: int, merge: int = MERGE) -> None:
    """Save a batch's rows, and the merged folders that it completes."""
    spark, level = hits.sparkSession, 0
    hits.write.mode("overwrite").partitionBy("period").parquet(f"{devices}/level=0/part={batch}")
    while (batch + 1) % merge ** (level + 1) == 0:
        first = (batch + 1) // merge ** level - merge
        parts = [f"{devices}/level={level}/part={first + k}" for k in range(merge)]
        level += 1
        (read_hits(spark, parts).distinct().write.mode("overwrite").partitionBy("period")
         .parquet(f"{devices}/level={level}/part={(batch + 1) // merge ** level - 1}"))


def read_hits(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """Rows of several saved folders; each is laid out by day on its own."""
    parts = [spark.read.schema(HITS_SCHEMA).parquet(folder) for folder in folders]
    return reduce(DataFrame.unionByName, parts)


def carrier_hits(daily: DataFrame, carriers: Sequence[str] = CARRIERS) -> DataFrame:
    """Distinct ``(period, carrier, ifa)`` of rows that name a tracked carrier,
    and one row ``(period, NULL, NULL)`` for the days of all others."""
    named = F.when(F.col("ifa").isNotNull(), F.array_intersect(
        array_of(carriers), F.col("connection.req_carrier_name")))
    return (daily.select("period", "ifa", F.explode_outer(named).alias("carrier"))
            .select("period", "carrier", F.when(F.col("carrier").isNotNull(), F.col("ifa")).alias("ifa"))
            .distinct())


def reach_of(hits: DataFrame, carriers: Sequence[str] = CARRIERS) -> DataFrame:
    """Reach per day and carrier, with a zero for every day and carrier unseen."""
    days = hits.select("period").distinct().select(
        "period", F.explode(array_of(carriers)).alias("carrier"), F.lit(None).cast("string").alias("ifa"))
    return (hits.where("carrier IS NOT NULL").select("period", "carrier", "ifa").unionByName(days)
            .groupBy("period", "carrier").agg(F.count_distinct("ifa").alias("reach")))


def start_daily_carrier_reach(spark: SparkSession, source: str, table: str, checkpoint: str,
                              carriers: Sequence[str] = CARRIERS,
                              available_now: bool = False,
                              processing_time: str = "1 minute") -> StreamingQuery:
    """Start the continuous job.

    ``source`` is the folder (or glob) where daily snapshot files land,
    ``table`` the result folder, partitioned by day, and ``checkpoint`` the
    shared folder holding the offsets. The devices seen are kept beside the
    result, in ``<table>-devices``. With ``available_now`` the query
    processes what has arrived and stops.
    """
    devices = f"{table.rstrip('/')}-devices"
    stream = spark.readStream.schema(schema_of("daily_activity")).parquet(source)

    def publish(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        save_batch(carrier_hits(batch, carriers), devices, batch_id)
        touched = read_hits(session, [f"{devices}/level=0/part={batch_id}"]).select("period").distinct()
        hits = read_hits(session, [f"{devices}/{folder}" for folder in merged_folders(batch_id + 1)])
        write_partitioned(reach_of(hits.join(touched, "period", "left_semi"), carriers),
                          table, ["period"])

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(publish)
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime=processing_time))
    return writer.start()


def read_result(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(RESULT_SCHEMA).parquet(table).select("period", "carrier", "reach")


def daily_carrier_reach_stream(spark: SparkSession, root: str,
                               carriers: Sequence[str] = CARRIERS,
                               work_dir: str | None = None) -> DataFrame:
    """Run the stream over every daily snapshot under ``root`` until it has
    caught up, and return the published result table.

    Offsets, devices and the result go to ``work_dir``, by default a fresh folder
    under the session's checkpoint root.
    """
    work = work_dir or new_work_dir(spark, "daily-carrier-reach")
    table, checkpoint = f"{work}/result", f"{work}/checkpoint"
    query = start_daily_carrier_reach(spark, dataset_path(root, "daily_activity") + "*", table,
                                      checkpoint, carriers, available_now=True)
    query.awaitTermination()
    return read_result(spark, table)
