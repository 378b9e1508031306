"""Two-level drill-down: rank categories inside each segment, pick a slice
of the ranking, then rank apps inside each picked category.

The picked categories stay a DataFrame and are joined back, so the whole
drill-down is one Spark plan for every segment and period; nothing is
collected to the driver between the two rankings.

``members`` are distinct ``(*keys, ifa)`` rows where ``keys`` end with
``period``; ``lookup`` maps ``bundle`` to taxonomy names.

The picked slice is broadcast: it holds at most ``take`` rows per segment
and period, whatever the number of devices or records, so its size is
bounded by the segment list and the months covered. Joining app records
to it by shuffle would instead send every record of a popular category
to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmentry.functions.columns import present
from segmentry.operators.enrich import app_records
from segmentry.operators.profiles import app_values, device_sets, profile, profile_sets
from segmentry.operators.reach import rank_slice, top_by_reach


def _one_segment(keys: Sequence[str]) -> bool:
    return len(keys) == 2 and keys[1] == "period"


def member_sets(members: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Per-device sets of segment names, when ``keys`` is (segment, period).

    Built once and used by both rankings of a drill-down, so Spark reuses
    its shuffle instead of computing the members twice.
    """
    if not _one_segment(keys):
        return None
    return device_sets(members, keys[0], "segments_", keep_null=False)


def chosen_categories(members: DataFrame, values: DataFrame, keys: Sequence[str], column: str,
                      skip: int, take: int, name: str,
                      sets: DataFrame | None = None) -> DataFrame:
    """``(*keys, <name>, <name>_rank)``: positions ``skip+1`` to ``skip+take``
    of the ranking of ``column`` by reach in each segment.

    Category names come from the catalog, a bounded domain, so with one
    segment column (``sets`` from ``member_sets``) the members and values
    are folded into per-device sets and joined without a further exchange.
    """
    if sets is not None:
        counts = profile_sets(sets, device_sets(values, column, "values_", keep_null=False),
                              keys[0], column)
    else:
        counts = profile(members, values, keys, [column])
    return (rank_slice(counts, keys, [column], skip, take, name=f"{name}_rank")
            .select(*keys, F.col(column).alias(name), f"{name}_rank"))


def category_app_stats(activity: DataFrame, lookup: DataFrame, match_columns: Sequence[str],
                       chosen: DataFrame, name: str, with_usage: bool) -> DataFrame:
    """Per (period, ifa, category, asn): app records whose taxonomy name in
    any of ``match_columns`` equals a chosen category (once when several
    match), pre-aggregated per device so that a device with a huge number
    of records ships one row. Missing app names are dropped."""
    fields = ["bundle", "asn", "brq_count"] if with_usage else ["bundle", "asn"]
    recs = app_records(activity.where(F.col("ifa").isNotNull()), fields, ["period", "ifa"])
    recs = recs.join(lookup, "bundle").where(present("asn"))
    matched = recs.select("period", "ifa", "asn", *(["brq_count"] if with_usage else []),
                          F.explode(F.array_distinct(F.array(*match_columns))).alias(name))
    wanted = F.broadcast(chosen.select("period", name).distinct())
    matched = matched.join(wanted, ["period", name], "left_semi")
    if with_usage:
        return (matched.groupBy("period", "ifa", name, "asn")
                .agg(F.sum("brq_count").alias("brq_sum"), F.count("brq_count").alias("brq_n")))
    # One row per device crosses the network, and the join to the members needs no other exchange.
    per_device = matched.groupBy("period", "ifa").agg(F.collect_set(F.struct(name, "asn")).alias("found"))
    return per_device.select("period", "ifa", F.inline("found"))


def drill_apps(members: DataFrame, chosen: DataFrame, stats: DataFrame, keys: Sequence[str],
               name: str, k: int | None, with_usage: bool,
               sets: DataFrame | None = None) -> DataFrame:
    """Apps by reach (and mean requests) inside each chosen category.

    A member with ``copies`` weighs that much in the mean.
    """
    if sets is not None:
        joined = (sets.join(stats, ["period", "ifa"])
                  .withColumn(keys[0], F.explode("segments_")).drop("segments_"))
    else:
        joined = members.join(stats, ["period", "ifa"])
    joined = joined.join(F.broadcast(chosen), [*keys, name])
    aggs = [F.count(F.lit(1)).alias("reach")]
    if with_usage:
        weight = F.col("copies") if "copies" in joined.columns else F.lit(1)
        aggs.append((F.sum(F.col("brq_sum") * weight) / F.sum(F.col("brq_n") * weight)).alias("avg_requests"))
    counts = joined.groupBy(*keys, name, f"{name}_rank", "asn").agg(*aggs)
    return top_by_reach(counts, [*keys, name], ["asn"], k)


def category_drilldown(activity: DataFrame, lookup: DataFrame, members: DataFrame,
                       keys: Sequence[str], skip: int = 1, take: int = 5, k: int | None = 20,
                       with_usage: bool = False) -> DataFrame:
    """Top apps inside the categories ranked ``skip+1..skip+take``; an app
    belongs to a category when its category **or** genre has that name.

    ``lookup`` must carry ``app_l1_name`` and ``app_l2_name``. If ``members``
    has ``copies``, means weigh each member by it; reach stays distinct.
    Output: ``*keys, category, category_rank, asn, reach, [avg_requests], rank``.
    """
    sets = member_sets(members, keys)
    values = app_values(activity, lookup.select("bundle", "app_l1_name"), ["app_l1_name"],
                        distinct=sets is None)
    chosen = chosen_categories(members, values, keys, "app_l1_name", skip, take, "category",
                               sets)
    stats = category_app_stats(activity, lookup, ["app_l1_name", "app_l2_name"], chosen,
                               "category", with_usage)
    # Per-device sets cannot carry a member's copies.
    out = drill_apps(members, chosen, stats, keys, "category", k, with_usage,
                     None if "copies" in members.columns else sets)
    cols: list[str | Column] = [*keys, "category", F.col("category_rank").cast("int"), "asn",
                                "reach"]
    if with_usage:
        cols.append("avg_requests")
    return out.select(*cols, F.col("rank").cast("int"))


def genre_drilldown(activity: DataFrame, lookup: DataFrame, members: DataFrame,
                    keys: Sequence[str], category: str, skip: int = 1, take: int = 5,
                    k: int | None = 10) -> DataFrame:
    """Top apps inside the genres of ``category`` ranked ``skip+1..skip+take``;
    apps match on genre only, whatever their top-level category.
    Output: ``*keys, genre, genre_rank, asn, reach, rank``."""
    sets = member_sets(members, keys)
    values = app_values(activity, lookup, ["app_l2_name"],
                        where=F.col("app_l1_name") == category, distinct=sets is None)
    chosen = chosen_categories(members, values, keys, "app_l2_name", skip, take, "genre", sets)
    stats = category_app_stats(activity, lookup.select("bundle", "app_l2_name"),
                               ["app_l2_name"], chosen, "genre", with_usage=False)
    out = drill_apps(members, chosen, stats, keys, "genre", k, with_usage=False, sets=sets)
    return out.select(*keys, "genre", F.col("genre_rank").cast("int"), "asn", "reach",
                      F.col("rank").cast("int"))
