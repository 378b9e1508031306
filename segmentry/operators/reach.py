"""The reach kernel: attach values to segment members, count distinct
devices per value, and rank.

Scale notes. One device id (the all-zero advertising id) can hold a large
share of all rows. Every kernel here de-duplicates ``(period, ifa, value)``
rows before joining, and Spark does that with a map-side partial
aggregate, so a hot id reaches the shuffle as at most one row per distinct
value and map task. Joins of members to values then see a handful of rows
per id instead of millions. Reach is ``count(DISTINCT ifa)``, which Spark
plans as a two-level aggregate with partial aggregation on both levels.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def value_order(*cols: str) -> list[Column]:
    """Ascending order with NULL last, the tie-break of every ranking."""
    return [F.col(c).asc_nulls_last() for c in cols]


def rank_within(df: DataFrame, group: Sequence[str], order: Sequence[Column],
                k: int | Column | None = None, name: str = "rank") -> DataFrame:
    """Number rows 1.. within each group by ``order``; keep ranks <= k.

    ``order`` must be total (metric, then every key) so that ties resolve
    the same way on every run. A literal ``k`` lets Spark apply its
    per-partition group limit before the window's shuffle.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    out = df.withColumn(name, F.row_number().over(w))
    if k is None:
        return out
    limit = k if isinstance(k, Column) else F.lit(k)
    return out.where(F.col(name) <= limit)


def top_by_reach(df: DataFrame, group: Sequence[str], keys: Sequence[str],
                 k: int | None, metric: str = "reach", name: str = "rank") -> DataFrame:
    """Top ``k`` rows per group by ``metric`` descending, then ``keys``
    ascending with NULL last."""
    return rank_within(df, group, [F.col(metric).desc()] + value_order(*keys), k, name)


def rank_slice(df: DataFrame, group: Sequence[str], keys: Sequence[str],
               skip: int = 1, take: int = 5, metric: str = "reach",
               name: str = "rank") -> DataFrame:
    """Positions ``skip + 1`` to ``skip + take`` of a ranking per group.

    With the default the leader is skipped and positions 2 to 6 are kept;
    ``skip=0`` gives a true top five. Short rankings return what exists.
    """
    ranked = top_by_reach(df, group, keys, skip + take, metric, name)
    return ranked.where(F.col(name) > skip)


def zero_fill(frame: DataFrame, counts: DataFrame, on: Sequence[str],
              metrics: Sequence[str]) -> DataFrame:
    """Left-join ``counts`` onto a complete ``frame`` of keys, 0 for gaps."""
    out = frame.join(counts, list(on), "left")
    return out.fillna(0, subset=list(metrics))
