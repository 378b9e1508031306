"""The continuous daily carrier reach equals the batch report whatever
the arrival order, batch split, repeats and restarts."""

import os

from pyspark.sql import functions as F

from segmentry.plans.network import daily_carrier_reach
from segmentry.streaming.daily_reach import (merged_folders, read_hits, read_result, save_batch,
                                             start_daily_carrier_reach)
from tests.oracle import normalise


def _land(df, folder, name):
    df.write.mode("errorifexists").parquet(os.path.join(folder, name))


def test_stream_survives_restart_late_rows_and_repeats(spark, sf001, scratch_dir):
    daily = spark.read.parquet(os.path.join(sf001, "daily_activity.parquet"))
    # Rows of the last days arrive first, early days' rows arrive late.
    bucket = F.abs(F.hash("ifa", "period")) % 3
    late_first = daily.where(F.col("period") >= "20211201")
    rest = daily.where(F.col("period") < "20211201")
    landing = os.path.join(scratch_dir, "landing")
    table = os.path.join(scratch_dir, "result")
    checkpoint = os.path.join(scratch_dir, "checkpoint")
    _land(late_first, landing, "b0")
    _land(rest.where(bucket == 0), landing, "b1")
    q = start_daily_carrier_reach(spark, landing + "/*", table, checkpoint, available_now=True)
    q.awaitTermination()
    partial = read_result(spark, table).count()
    assert partial > 0

    # The query stopped; more files land, one of them a repeat of a batch.
    _land(rest.where(bucket == 1), landing, "b2")
    _land(rest.where(bucket == 2), landing, "b3")
    _land(rest.where(bucket == 0), landing, "b4")
    q = start_daily_carrier_reach(spark, landing + "/*", table, checkpoint, available_now=True)
    q.awaitTermination()

    got = read_result(spark, table).select("period", "carrier", "reach").collect()
    want = daily_carrier_reach(spark, sf001).collect()
    assert normalise(got) == normalise(want)


def test_few_folders_hold_thousands_of_batches():
    for batches in range(1, 5000):
        folders = merged_folders(batches)
        assert len(folders) <= 15 * 4
        held = 0
        for folder in folders:
            level, part = (int(x.split("=")[1]) for x in folder.split("/"))
            assert part * 16 ** level == held
            held += 16 ** level
        assert held == batches


def test_merged_folders_hold_every_batch_and_replays_change_nothing(spark, scratch_dir):
    devices = os.path.join(scratch_dir, "devices")
    for batch in (*range(5), 4, *range(5, 9), 8):
        rows = spark.createDataFrame([("20211001", "Orbita", f"d{batch}"), ("20211001", "Orbita", "same"),
                                      (f"2021110{batch}", None, None)], "period string, carrier string, ifa string")
        save_batch(rows, devices, batch, merge=2)
        folders = merged_folders(batch + 1, merge=2)
        assert len(folders) == bin(batch + 1).count("1")
        found = {tuple(r) for r in read_hits(spark, [f"{devices}/{f}" for f in folders]).select("period", "ifa").collect()}
        assert found == {("20211001", f"d{k}") for k in range(batch + 1)} | {("20211001", "same")} | {
            (f"2021110{k}", None) for k in range(batch + 1)}
