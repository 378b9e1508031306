"""Published tables: stopped runs, partial reruns and emptied partitions, on made-up devices."""

import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from segmentry.plans import segment_jobs
from segmentry.sources.versions import publish, read_published
from tests.tables import activity_row, conn, write_root

SCHEMA = StructType([StructField(c, StringType()) for c in ("carrier", "period", "ifa")])
KEYS = ["carrier", "period"]
A, B = "Nimbus/Tel", "Kestrel/Link"


def rows(spark, *members):
    return spark.createDataFrame(members, SCHEMA)


def current(spark, root):
    return sorted(map(tuple, read_published(spark, root, SCHEMA, KEYS).collect()), key=str)


def test_a_stopped_run_leaves_the_rows_before_it(spark, scratch_dir):
    root = os.path.join(scratch_dir, "table")
    with pytest.raises(ValueError):
        read_published(spark, root, SCHEMA, KEYS)
    publish(rows(spark, (A, "202101", "d1"), (B, "202101", "d2")), root, KEYS)
    before = current(spark, root)
    broken = rows(spark, (A, "202101", "d3"), (B, "202102", "stop")).repartition(2).withColumn(
        "ifa", F.when(F.col("ifa") == "stop", F.raise_error(F.lit("stopped for the test"))).otherwise(F.col("ifa")))
    with pytest.raises(PySparkException):
        publish(broken, root, KEYS)
    assert current(spark, root) == before == [(B, "202101", "d2"), (A, "202101", "d1")]
    # A run that wrote its rows but stopped before naming them is not seen either.
    rows(spark, (A, "202103", "d9")).write.partitionBy(*KEYS).parquet(f"{root}/data/_run=unfinished")
    assert current(spark, root) == before


def test_partial_runs_own_the_partitions_they_cover(spark, scratch_dir):
    root = os.path.join(scratch_dir, "table")
    publish(rows(spark, (A, "202101", "d1"), (B, "202101", "d2"), (A, "202102", "d3"), (None, "202101", "d4")), root, KEYS)
    publish(rows(spark, (A, "202101", "d5")), root, KEYS, F.col("period") == "202101")
    assert current(spark, root) == [(A, "202101", "d5"), (A, "202102", "d3")]
    publish(rows(spark), root, KEYS, F.col("carrier") == A)
    assert current(spark, root) == []
    publish(rows(spark, (None, "202101", "")), root, KEYS)
    assert current(spark, root) == [(None, "202101", "")]


def test_an_emptied_carrier_leaves_the_saved_segments(spark, scratch_dir):
    def root(name, second):
        return write_root(spark, os.path.join(scratch_dir, name), activity=[
            activity_row("d1", "202101", conns=[conn(A)]), activity_row("d2", "202101", conns=[conn(second)]),
            activity_row("d2", "202102", conns=[conn(B)])])

    out = os.path.join(scratch_dir, "segments")
    segment_jobs.carrier_segments_monthly(spark, root("before", B), out=out)
    segment_jobs.carrier_segments_monthly(spark, root("after", A), periods=["202101"], out=out)
    saved = segment_jobs.saved_segments(spark, out).collect()
    assert {tuple(r) for r in saved} == {(A, "202101", "d1"), (A, "202101", "d2"), (B, "202102", "d2")}
