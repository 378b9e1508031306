"""Audience profiles: attribute values per device, and reach per value
inside segments.

A *values* frame holds distinct ``(period, ifa, value...)`` rows for
non-null devices; a *members* frame holds distinct ``(segment keys...,
period, ifa)``. ``profile`` joins them on ``(period, ifa)`` and counts
rows per value. Because both sides are distinct, each output row is one
(member, value) pair and ``count(*)`` equals the distinct-device count,
which saves the extra shuffle an exact ``count(DISTINCT)`` would add.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from segmentry.functions.columns import array_of, present, recode_grade
from segmentry.operators.enrich import app_records
from segmentry.operators.reach import rank_within, value_order

DEVICE_KEYS = ("period", "ifa")


def _known(df: DataFrame) -> DataFrame:
    return df.where(F.col("ifa").isNotNull())


def app_values(activity: DataFrame, lookup: DataFrame | None, columns: Sequence[str],
               drop_missing: bool = True, where: Column | None = None,
               extra_keys: Sequence[str] = (), distinct: bool = True) -> DataFrame:
    """Distinct ``(period, ifa, *columns)`` over devices' app records.

    ``lookup`` maps ``bundle`` to taxonomy names; pass ``None`` when the
    columns are app record fields (``asn``). ``drop_missing`` removes NULL
    and 'null' values of the first column; ``where`` filters records.
    """
    fields = ["bundle"] if lookup is not None else list(columns)
    recs = app_records(_known(activity), fields, ["period", "ifa", *extra_keys])
    if lookup is not None:
        how = "inner" if drop_missing else "left"
        recs = recs.join(lookup, "bundle", how)
    if where is not None:
        recs = recs.where(where)
    if drop_missing:
        recs = recs.where(present(columns[0]))
    out = recs.select(*extra_keys, *DEVICE_KEYS, *columns)
    return out.distinct() if distinct else out


def device_field_values(activity: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Distinct ``(period, ifa, *fields)`` from the ``device`` struct; a NULL
    struct gives NULL fields."""
    return (_known(activity)
            .select(*DEVICE_KEYS, *[F.col(f"device.{f}").alias(f) for f in fields])
            .distinct())


def grade_values(activity: DataFrame, name: str = "grade", distinct: bool = True) -> DataFrame:
    """Distinct ``(period, ifa, grade)`` with the price grade recoded to
    high, mid, low or unknown."""
    out = _known(activity).select(*DEVICE_KEYS, recode_grade("device.pricegrade").alias(name))
    return out.distinct() if distinct else out


def demographic_values(demographics: DataFrame, attribute: str, name: str | None = None,
                       source: str = "prediction", distinct: bool = True) -> DataFrame:
    """Distinct ``(period, ifa, <name>)`` from one demographic attribute."""
    out = (_known(demographics).where(F.col("attribute") == attribute)
           .select(*DEVICE_KEYS, F.col(source).alias(name or attribute)))
    return out.distinct() if distinct else out


def profile(members: DataFrame, values: DataFrame, keys: Sequence[str],
            value_cols: Sequence[str], how: str = "inner",
            on: Sequence[str] = DEVICE_KEYS) -> DataFrame:
    """Reach per ``(keys, value_cols)``.

    ``members`` and ``values`` must be distinct on their columns. With
    ``how='left'`` members without a value count under a NULL value.
    """
    joined = members.join(values, list(on), how)
    return joined.groupBy(*keys, *value_cols).agg(F.count(F.lit(1)).alias("reach"))


def long_values(frames: dict[str, DataFrame], value: str = "value") -> DataFrame:
    """Stack several single-value frames into ``(period, ifa, attribute,
    value)``; each frame's last column is its value."""
    out = None
    for attr, df in frames.items():
        vcol = df.columns[-1]
        part = df.select(*DEVICE_KEYS, F.lit(attr).alias("attribute"),
                         F.col(vcol).cast("string").alias(value))
        out = part if out is None else out.unionByName(part)
    return out


class Measure:
    """One measure of a profile report.

    ``values`` holds ``(period, ifa, value)`` rows; repeats are allowed, as
    the report de-duplicates all measures' values together. ``how='left'``
    reports members without a value under NULL. ``k`` keeps the top ``k``
    values per segment and period. ``rank_by='value'`` ranks by the value
    descending instead of by reach (e.g. the longest activity spans).
    ``within_members`` declares that every device in ``values`` is already
    a member (the segment is the whole population the values come from),
    so the join to the members is skipped.
    """

    def __init__(self, name: str, values: DataFrame, how: str = "inner", k: int | None = None,
                 rank_by: str = "reach", within_members: bool = False):
        self.name, self.values, self.how, self.k = name, values, how, k
        self.rank_by, self.within_members = rank_by, within_members


def profile_report(members: DataFrame, measures: Sequence[Measure],
                   keys: Sequence[str] = ("segment", "period")) -> DataFrame:
    """Reach of every measure's values in every segment and period, as one
    long table ``(segment, period, measure, grp, value, reach,
    avg_requests, rank)``; ``grp`` and ``avg_requests`` are NULL here and
    used by drill-down parts added with ``report_part``.

    All measures share one plan shape: their values are stacked and folded
    into one set per device, so that the device id crosses the network once
    and not with every value. The sets are joined to the members where they
    are, counted in one aggregate and ranked in one window whose per-measure
    limit is a column.
    """
    names = array_of([m.name for m in measures])

    def stack(wanted):
        out = None
        for at, m in enumerate(measures):
            if m in wanted:
                part = m.values.select(*DEVICE_KEYS, F.struct(
                    F.lit(at).alias("at"), F.col("value").cast("string").alias("value")).alias("shown"))
                out = part if out is None else out.unionByName(part)
        return out.groupBy(*DEVICE_KEYS).agg(F.collect_set("shown").alias("shown"))

    def count(shown, by):
        return (shown.select(*by, F.inline("shown")).groupBy(*by, "at", "value").agg(F.count(F.lit(1)).alias("reach"))
                .withColumn("measure", names[F.col("at")]))

    group_keys = [*keys, "measure", "value"]
    counts = []
    joined = [m for m in measures if not m.within_members]
    inside = [m for m in measures if m.within_members]
    if joined:
        shown = members.join(stack(joined), list(DEVICE_KEYS), "left")
        found = F.coalesce("shown", F.array().cast(shown.schema["shown"].dataType))
        missing = [F.when(~F.array_contains(found["at"], at),
                          F.struct(F.lit(at).alias("at"), F.lit(None).cast("string").alias("value")))
                   for at, m in enumerate(measures) if m in joined and m.how == "left"]
        if missing:
            found = F.concat(found, F.filter(F.array(*missing), lambda x: x.isNotNull()))
        counts.append(count(shown.withColumn("shown", found), keys))
    if inside:
        seg = members.select(*keys).distinct()
        counts.append(count(stack(inside), ["period"]).join(seg, "period"))
    out = counts[0].select(*group_keys, "reach")
    for c in counts[1:]:
        out = out.unionByName(c.select(*group_keys, "reach"))

    by_value = [m.name for m in measures if m.rank_by == "value"]
    numeric = F.col("value").cast("double")
    first = (F.when(F.col("measure").isin(by_value), -numeric) if by_value
             else F.lit(None).cast("double"))
    order = [first.asc_nulls_last(), F.col("reach").desc(), *value_order("value")]
    limit = F.lit(None).cast("int")
    for m in measures:
        if m.k is not None:
            limit = F.when(F.col("measure") == m.name, F.lit(m.k)).otherwise(limit)
    ranked = rank_within(out, [*keys, "measure"], order)
    ranked = ranked.where(limit.isNull() | (F.col("rank") <= limit))
    return ranked.select(*keys, "measure", F.lit(None).cast("string").alias("grp"), "value",
                         F.col("reach").cast("bigint"),
                         F.lit(None).cast("double").alias("avg_requests"),
                         F.col("rank").cast("int"))


def report_part(df: DataFrame, measure: str, grp: str | None = None, value: str = "value",
                avg: str | None = None) -> DataFrame:
    """Shape a ranked frame into the long report columns."""
    return df.select(
        F.col("segment").cast("string"), "period", F.lit(measure).alias("measure"),
        (F.col(grp) if grp else F.lit(None)).cast("string").alias("grp"),
        F.col(value).cast("string").alias("value"), F.col("reach").cast("bigint"),
        (F.col(avg) if avg else F.lit(None)).cast("double").alias("avg_requests"),
        F.col("rank").cast("int"))


def device_sets(df: DataFrame, value: str, name: str, keep_null: bool = True) -> DataFrame:
    """``(period, ifa, <name>)``: each device's distinct values as an array.

    Use only for values from a bounded domain (a carrier list, a lookup's
    categories, recoded grades): the set per device is bounded by the
    domain, and ``collect_set`` combines map-side, so even a device with a
    huge number of rows ships one small set per map task. With
    ``keep_null`` NULL is kept as a value (sets hold one-field structs);
    otherwise NULL values are left out.
    """
    item = F.struct(F.col(value).alias("v")) if keep_null else F.col(value)
    return (df.where(F.col("ifa").isNotNull())
            .groupBy(*DEVICE_KEYS)
            .agg(F.collect_set(item).alias(name)))


def _item(df: DataFrame, array: str, alias: str) -> Column:
    element = df.schema[array].dataType.elementType
    return F.col(f"{alias}.v") if isinstance(element, StructType) else F.col(alias)


def profile_sets(member_sets: DataFrame, value_sets: DataFrame, segment: str, value: str,
                 how: str = "inner") -> DataFrame:
    """Reach per ``(segment, period, value)`` from per-device sets.

    Both inputs come out of an aggregate on ``(period, ifa)``, so Spark
    joins them without another exchange; each device then contributes one
    row per (segment, value) pair of its two bounded sets, and those rows
    are combined map-side before the final count. With ``how='left'``
    members without values count under a NULL value.
    """
    seg_item, val_item = _item(member_sets, "segments_", "s"), _item(value_sets, "values_", "x")
    joined = member_sets.join(value_sets, list(DEVICE_KEYS), how)
    explode = F.explode if how == "inner" else F.explode_outer
    pairs = joined.select(F.explode("segments_").alias("s"), "period",
                          explode("values_").alias("x"))
    return (pairs.select(seg_item.alias(segment), "period", val_item.alias(value))
            .groupBy(segment, "period", value).agg(F.count(F.lit(1)).alias("reach")))
