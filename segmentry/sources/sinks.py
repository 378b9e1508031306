"""Sinks for segments and reports.

All writers go through Spark's file commit protocol: output appears only
when the job commits, so a stopped run leaves nothing half-written in the
target and a rerun replaces it. A partitioned writer swaps partitions one
by one when it commits, so a stop at that moment can leave old and new
partitions side by side; run the job again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

# Spark's CSV writer trims values unless told not to.
KEEP_SPACES = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_parquet(df: DataFrame, path: str, overwrite: bool = False) -> None:
    """Save as Parquet; fails when ``path`` exists unless ``overwrite``."""
    df.write.mode("overwrite" if overwrite else "errorifexists").parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Save as header CSV in parallel, one file per partition, overwriting."""
    df.write.mode("overwrite").options(**KEEP_SPACES).csv(path, header=True)


def write_partitioned(df: DataFrame, path: str, keys: Sequence[str],
                      fmt: str = "parquet") -> None:
    """Save one folder per value of ``keys``.

    Rerunning with a subset of the keys replaces only those folders and
    leaves the rest as they were, folders of values that no longer occur
    included. Where those must go, publish the table (``sources.versions``).
    """
    (df.write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*keys)
       .format(fmt)
       .save(path))


def write_report(df: DataFrame, path: str, order: Sequence[str | Column],
                 files: int = 1, **options: str) -> None:
    """A small ranked report as header CSV in ``files`` files, rows in order.

    The report is computed in parallel; only the final write runs in
    ``files`` tasks. Use it for bounded outputs such as top-k rankings.
    """
    out = df.repartition(files) if files > 1 else df.repartition(1)
    (out.sortWithinPartitions(*order)
        .write.mode("overwrite")
        .options(header="true", **KEEP_SPACES, **options)
        .csv(path))


def write_delimited(df: DataFrame, path: str, sep: str = "|",
                    order: Sequence[str | Column] = ()) -> None:
    """One delimited text file with a header row.

    NULL and the empty string both become an empty, unquoted field, which
    is what downstream loaders of these exports expect.
    """
    out = df.repartition(1)
    if order:
        out = out.sortWithinPartitions(*order)
    (out.write.mode("overwrite")
        .options(header="true", sep=sep, emptyValue="", nullValue="", **KEEP_SPACES)
        .csv(path))
