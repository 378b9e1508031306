"""Snapshot scans.

A dataset lives at ``<root>/<name>.parquet``: a single file, or a folder of
files that may be laid out as ``country=../period=..`` partitions. The same
``where`` on ``period`` becomes partition pruning for the folder layout and
a pushed Parquet row-group filter for a flat file, so callers never build
paths by hand.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from segmentry.sources.schemas import schema_of


def dataset_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_dataset(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Every row of a dataset, read with its declared schema."""
    return spark.read.schema(schema_of(name)).parquet(dataset_path(root, name))


class Tables:
    """Lazy access to the datasets under one root folder.

    Each dataset is resolved once per instance, so a job that uses a
    table in several branches lists its files once.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._frames:
            self._frames[name] = read_dataset(self.spark, self.root, name)
        return self._frames[name]


def month_range(start: str, end: str) -> list[str]:
    """Calendar months from ``start`` to ``end`` inclusive, as 'yyyyMM'."""
    y, m = int(start[:4]), int(start[4:6])
    last = (int(end[:4]), int(end[4:6]))
    out = []
    while (y, m) <= last:
        out.append(f"{y:04d}{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def day_range(start: str, end: str) -> list[str]:
    """Calendar days from ``start`` to ``end`` inclusive, as 'yyyyMMdd'."""
    a = dt.datetime.strptime(start, "%Y%m%d").date()
    b = dt.datetime.strptime(end, "%Y%m%d").date()
    return [(a + dt.timedelta(days=i)).strftime("%Y%m%d")
            for i in range((b - a).days + 1)]




def require_periods(df: DataFrame, periods: Iterable[str], all_of: bool) -> None:
    """Fail when the requested periods are missing from ``df``.

    With ``all_of`` every period must exist; otherwise at least one. The
    check reads only the ``period`` column of the requested snapshots and
    brings back at most one row per requested period.
    """
    wanted = sorted(set(periods))
    found = {r[0] for r in (df.where(F.col("period").isin(wanted))
                            .select("period").distinct().collect())}
    missing = [p for p in wanted if p not in found]
    if (all_of and missing) or not found:
        raise ValueError(f"periods not found in the data: {missing}")


def scan_month(spark: SparkSession, root: str, name: str, country: str,
               period: str) -> DataFrame:
    """One country's snapshot for one period; fails if the period is absent."""
    df = read_dataset(spark, root, name).where(
        (F.col("country") == country) & (F.col("period") == period))
    require_periods(df, [period], all_of=True)
    return df


def scan_days(spark: SparkSession, root: str, name: str, country: str,
              start: str, end: str) -> DataFrame:
    """Daily snapshots of one country from ``start`` to ``end`` inclusive.

    Days are generated from the calendar, so impossible dates never enter
    the filter; days missing from the data are skipped, and the scan fails
    only when none of them exists.
    """
    days = day_range(start, end)
    df = read_dataset(spark, root, name).where(
        (F.col("country") == country) & F.col("period").isin(days))
    require_periods(df, days, all_of=False)
    return df


def scan_months(spark: SparkSession, root: str, name: str, country: str,
                months: Sequence[str]) -> DataFrame:
    """Several months pooled into one table without the month column.

    Months missing from the data are skipped; the scan fails when none of
    them exists. Repeated rows and a device's rows in several months stay.
    """
    df = read_dataset(spark, root, name).where(
        (F.col("country") == country) & F.col("period").isin(list(months)))
    require_periods(df, months, all_of=False)
    return df.drop("period")


def scan_history(spark: SparkSession, root: str, name: str,
                 country: str | None = None) -> DataFrame:
    """Every period of a dataset, optionally for one country."""
    df = read_dataset(spark, root, name)
    return df if country is None else df.where(F.col("country") == country)


def scan_folders(spark: SparkSession, folders: str, name: str,
                 levels: Sequence[str] = ("country", "period")) -> DataFrame:
    """A dataset kept in plain folders, ``folders`` being a wildcard that matches them.

    The files hold no column of ``levels``; their values are the names of the
    innermost folders, in this order. Filters on them skip whole files. Columns
    that some files lack are null there.
    """
    schema = StructType([f for f in schema_of(name) if f.name not in levels])
    names = F.split(F.col("_metadata.file_path"), "/")
    found = spark.read.schema(schema).parquet(folders)
    return found.select("*", *(F.element_at(names, at - len(levels) - 1).alias(level) for at, level in enumerate(levels)))


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A header CSV, file or glob, with every column read as declared."""
    return spark.read.csv(path, header=True, schema=schema)


# Stands for a quoted empty field while a file is read; a private-use character that no text holds.
_QUOTED_EMPTY = "\ue000"


def read_csv_exact(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A header CSV of text columns with every value as delivered.

    Outer spaces, doubled quotes, backslashes and line breaks inside quotes all
    stay. An empty field is null, a quoted empty one the empty string. Each
    file is read by one task, since a quoted line break cannot be told from the
    end of a row by looking at part of a file.
    """
    rows = spark.read.csv(path, header=True, schema=schema, multiLine=True, escape='"', emptyValue=_QUOTED_EMPTY,
                          ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, mode="FAILFAST")
    return rows.select(*(F.when(F.col(c) == _QUOTED_EMPTY, "").otherwise(F.col(c)).alias(c) for c in rows.columns))


def load_segment(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read back a saved id list written as Parquet or header CSV.

    Folder names such as ``period=202101`` come back as the strings they were.
    """
    reader = spark.read.format(fmt).option("header", True)
    saved = reader.load(path)
    text = ", ".join(f"`{f.name}` {'string' if f.name in ('period', 'carrier', 'band') else f.dataType.simpleString()}"
                     for f in saved.schema)
    return reader.schema(text).load(path)
