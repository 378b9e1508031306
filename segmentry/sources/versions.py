"""Partitioned tables whose new version appears all at once.

A table folder holds two folders. ``data`` has one folder per run, laid out by
the partition keys. ``versions`` has one folder per version, with a single
small file naming the partitions the table consists of and the run that wrote
each. A run first writes its rows, then that file. Until the file is there,
readers see the version before, so a run may stop at any point without a loss.

A run that covers part of the table takes over the partitions of all others.
Partitions it covers are its own: one that has no rows any more is gone.

Runs never delete anything. Data of runs that no version names can be removed
when no reader uses it any more.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.sql.utils import AnalysisException

RUN = "_run"


def _parts(root: str) -> tuple[str, str]:
    return f"{root.rstrip('/')}/data", f"{root.rstrip('/')}/versions"


def _latest(spark: SparkSession, root: str, keys: Sequence[str]) -> tuple[int, DataFrame | None]:
    """Number and partitions of the current version; 0 and None when there is none."""
    schema = ", ".join(f"`{k}` string" for k in (RUN, *keys)) + ", version bigint"
    try:
        rows = spark.read.schema(schema).parquet(_parts(root)[1])
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0, None
    version = rows.agg(F.max("version")).first()[0]
    if version is None:
        return 0, None
    return version, rows.where((F.col("version") == version) & F.col(RUN).isNotNull()).drop("version")


def publish(df: DataFrame, root: str, keys: Sequence[str], covers: Column | None = None) -> None:
    """Make the rows of ``df`` the current content of the partitions it covers.

    ``covers`` is a condition on ``keys`` that says which partitions this run
    answers for, by default all of them. Key columns are saved as text. Of two
    runs that publish at the same time the later one fails and can be repeated.
    """
    spark = df.sparkSession
    data, versions = _parts(root)
    run = uuid.uuid4().hex
    mine = f"{data}/{RUN}={run}"
    df.withColumns({k: F.col(k).cast("string") for k in keys}).write.partitionBy(*keys).parquet(mine)
    written = spark.read.schema(", ".join(f"`{k}` string" for k in keys)).parquet(mine).distinct()
    entries = written.select(F.lit(run).alias(RUN), *keys)
    version, before = _latest(spark, root, keys)
    if before is not None and covers is not None:
        entries = entries.unionByName(before.where(~F.coalesce(covers, F.lit(False))))
    # A table without rows still has a version.
    none = spark.range(1).select(*(F.lit(None).cast("string").alias(c) for c in (RUN, *keys)))
    entries.unionByName(none).coalesce(1).write.parquet(f"{versions}/version={version + 1}")


def read_published(spark: SparkSession, root: str, schema: StructType, keys: Sequence[str]) -> DataFrame:
    """The current rows; ``schema`` gives all columns, keys included."""
    _, entries = _latest(spark, root, keys)
    if entries is None:
        raise ValueError(f"nothing has been published in {root}")
    # One name per run that still owns a partition; other runs are not listed as input.
    runs = [r[0] for r in entries.select(RUN).distinct().collect()]
    whole = StructType([*schema.fields, StructField(RUN, StringType())])
    rows = spark.read.schema(whole).parquet(_parts(root)[0]).where(F.col(RUN).isin(runs)).alias("rows")
    same = F.lit(True)
    for key in (RUN, *keys):
        same &= F.col(f"rows.{key}").eqNullSafe(F.col(f"entries.{key}"))
    return rows.join(entries.alias("entries"), same, "left_semi").select(*schema.names)
