"""Segment builders.

A segment is a set of devices: distinct, non-null ``ifa`` values, named by
``segment`` (or a more specific column such as ``carrier``) and usually
scoped to a ``period``. Builders are lazy; callers that reuse a segment
save it (see ``sources.sinks``) rather than caching it here.

Device-level conditions that may hold on different records or months
("has a cellular record and, possibly on another record, a competitor")
are evaluated as per-row ``exists`` flags folded per device with
``bool_or``. That aggregate is combined map-side, so a device with
millions of rows costs one row per map task in the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmentry.functions.columns import array_of, one_of
from segmentry.operators.enrich import app_records

def _known(df: DataFrame) -> DataFrame:
    return df.where(F.col("ifa").isNotNull())


def _periods(df: DataFrame, periods: Sequence[str] | None) -> DataFrame:
    return df if periods is None else df.where(F.col("period").isin(list(periods)))


def carrier_segments(df: DataFrame, carriers: Sequence[str], array: str = "connection",
                     field: str = "req_carrier_name",
                     periods: Sequence[str] | None = None, distinct: bool = True) -> DataFrame:
    """``(carrier, period, ifa)``: devices with a record naming the carrier.

    Names compare exactly (case and spaces matter). A device seen on two
    carriers in a month belongs to both segments. Without ``distinct`` each
    member also has ``copies``, the number of its rows that name the carrier.
    """
    wanted = array_of(carriers)
    names = F.filter(F.col(f"{array}.{field}"), lambda x: F.array_contains(wanted, x))
    rows = _periods(_known(df), periods).select(
        F.explode(F.array_distinct(names)).alias("carrier"), "period", "ifa")
    return rows.distinct() if distinct else with_copies(rows)


def with_copies(rows: DataFrame) -> DataFrame:
    """Each different row once, with the number of ``copies`` there are.

    Statistics weighted by it equal those over a join with the repeated rows,
    while every device still sends one row.
    """
    return rows.groupBy(*rows.columns).agg(F.count("*").alias("copies"))


def record_segments(df: DataFrame, carriers: Sequence[str], condition,
                    array: str = "req_connection", field: str = "req_carrier_name",
                    periods: Sequence[str] | None = None) -> DataFrame:
    """``(carrier, period, ifa)`` where the carrier and ``condition(element)``
    hold on the **same** record of ``array``."""
    wanted = array_of(carriers)
    names = F.transform(
        F.filter(F.col(array), lambda e: F.array_contains(wanted, e[field]) & condition(e)),
        lambda e: e[field])
    return (_periods(_known(df), periods)
            .select(F.explode(F.array_distinct(names)).alias("carrier"), "period", "ifa")
            .distinct())


def app_segment(activity: DataFrame, lookup: DataFrame, column: str, value: str,
                periods: Sequence[str] | None = None) -> DataFrame:
    """``(period, ifa)``: devices with an app whose ``column`` equals ``value``.

    ``lookup`` maps ``bundle`` to names; it is cut to the matching bundles
    first, so the semi-join ships only those.
    """
    bundles = lookup.where(F.col(column) == value).select("bundle")
    recs = app_records(_periods(_known(activity), periods), ["bundle"], ["period", "ifa"])
    return recs.join(bundles, "bundle", "left_semi").select("period", "ifa").distinct()


def city_segment(activity: DataFrame, city: str | None,
                 periods: Sequence[str] | None = None) -> DataFrame:
    """``(period, ifa)``: devices with a GPS record in ``city`` (exact).

    With ``city=None``, devices with any GPS record.
    """
    if city is None:
        cond = F.size(F.coalesce(F.col("gps"), F.array())) > 0
    else:
        cond = F.exists("gps", lambda g: g["city"] == city)
    return (_periods(_known(activity), periods).where(cond)
            .select("period", "ifa").distinct())


def home_segment(home: DataFrame, name: str, match: str = "equals",
                 periods: Sequence[str] | None = None) -> DataFrame:
    """``ifa`` whose home district equals, or contains, ``name`` in any of
    the periods (case-sensitive)."""
    district = F.col("home_district")
    cond = district == name if match == "equals" else district.contains(name)
    return _periods(_known(home), periods).where(cond).select("ifa").distinct()


def price_segment(affluence: DataFrame, min_price: float,
                  periods: Sequence[str] | None = None) -> DataFrame:
    """``(ifa, price)`` of handsets priced at least ``min_price``.

    A float NaN price compares above every number and qualifies; NULL fails.
    """
    return (_periods(_known(affluence), periods)
            .where(F.col("price") >= F.lit(min_price).cast("float"))
            .select("ifa", "price").distinct())


def listed_name(prefixes: Sequence[str], column: str = "device_name") -> Column:
    """True when ``column`` starts with one of ``prefixes`` (case-sensitive)."""
    cond = F.lit(False)
    for p in prefixes:
        cond = cond | F.coalesce(F.col(column).startswith(p), F.lit(False))
    return cond


def handset_segment(affluence: DataFrame, prefixes: Sequence[str],
                    periods: Sequence[str] | None = None) -> DataFrame:
    """``(ifa, device_name)`` whose handset name starts with a listed prefix."""
    return (_periods(_known(affluence), periods).where(listed_name(prefixes))
            .select("ifa", "device_name").distinct())


def list_segment(lst: DataFrame, carriers: Sequence[str] | None = None,
                 distinct: bool = True) -> DataFrame:
    """``ifa`` named in an external list, optionally under given carriers
    (exact spelling as in the list); without ``distinct`` with its ``copies``."""
    out = _known(lst)
    if carriers is not None:
        out = out.where(one_of("carrier", carriers))
    return out.select("ifa").distinct() if distinct else with_copies(out.select("ifa"))


def carrier_flags(df: DataFrame, flags: dict[str, Column],
                  periods: Sequence[str] | None = None,
                  keys: Sequence[str] = ("ifa",)) -> DataFrame:
    """One row per device (and ``keys``) with each named row-level flag
    folded by ``bool_or`` over all its rows in ``periods``."""
    return (_periods(_known(df), periods)
            .groupBy(*keys)
            .agg(*[F.bool_or(F.coalesce(c, F.lit(False))).alias(n) for n, c in flags.items()]))


def other_carrier_segment(activity: DataFrame, focal: str, periods: Sequence[str] | None,
                          ignore: Sequence[str] = ("NaN",), mode: str = "any") -> DataFrame:
    """``(ifa, never_focal)``: devices with a record on a carrier other than
    ``focal``; records with NULL or ignored names do not count.

    ``mode='any'`` keeps every such device (a two-SIM focal user passes,
    flagged false); ``mode='never'`` keeps only devices with no focal record.
    """
    name = "req_carrier_name"

    def usable(c: Column) -> Column:
        return c[name].isNotNull() & ~c[name].isin(list(ignore))

    flags = carrier_flags(activity, {
        "other": F.exists("connection", lambda c: usable(c) & (c[name] != focal)),
        "focal": F.exists("connection", lambda c: c[name] == focal),
    }, periods)
    out = flags.where("other").select("ifa", (~F.col("focal")).alias("never_focal"))
    return out.where("never_focal") if mode == "never" else out


def competitor_segments(activity: DataFrame, focal: str, periods: Sequence[str] | None,
                        ignore: Sequence[str] = ("NaN",), city: str | None = None,
                        cellular: str = "Cellular") -> DataFrame:
    """``(carrier, ifa)``: per competing carrier, devices that show some
    cellular record and that carrier, optionally also a GPS record in
    ``city``, anywhere in the window (conditions may hold on different
    records and months)."""
    name = "req_carrier_name"
    known = _periods(_known(activity), periods)
    conds = {"cell": F.exists("connection", lambda c: c["mm_con_type_desc"] == cellular)}
    if city is not None:
        conds["city"] = F.exists("gps", lambda g: g["city"] == city)
    qualified = carrier_flags(known, conds)
    for n in conds:
        qualified = qualified.where(F.col(n))
    others = F.filter(F.col(f"connection.{name}"),
                      lambda x: x.isNotNull() & ~x.isin([focal, *ignore]))
    carriers = (known.select("ifa", F.explode(F.array_distinct(others)).alias("carrier"))
                .distinct())
    return carriers.join(qualified.select("ifa"), "ifa", "left_semi").select("carrier", "ifa")


def band_segments(demographics: DataFrame, bands: Sequence[str], attribute: str = "age",
                  source: str = "prediction",
                  periods: Sequence[str] | None = None) -> DataFrame:
    """``(band, ifa)`` for devices predicted in each band in any period; a
    device predicted in two bands in different months is in both."""
    return (_periods(_known(demographics), periods)
            .where((F.col("attribute") == attribute) & one_of(source, bands))
            .select(F.col(source).alias("band"), "ifa").distinct())


def attribute_segment(demographics: DataFrame, attribute: str, values: Sequence[str],
                      source: str = "prediction",
                      periods: Sequence[str] | None = None) -> DataFrame:
    """``ifa`` rows (repeats kept) with ``attribute`` in ``values``."""
    return (_periods(_known(demographics), periods)
            .where((F.col("attribute") == attribute) & one_of(source, values))
            .select("ifa"))


def focal_users(activity: DataFrame, focal: str,
                periods: Sequence[str] | None = None) -> DataFrame:
    """``(period, ifa)``: devices with a record naming ``focal`` exactly."""
    return (_periods(_known(activity), periods)
            .where(F.exists("connection", lambda c: c["req_carrier_name"] == focal))
            .select("period", "ifa").distinct())


def segment_intersect(*segments: DataFrame) -> DataFrame:
    """Devices present in every segment (distinct ``ifa``)."""
    out = segments[0].select("ifa").distinct()
    for s in segments[1:]:
        out = out.join(s.select("ifa").distinct(), "ifa", "left_semi")
    return out


def segment_minus(left: DataFrame, right: DataFrame) -> DataFrame:
    """Distinct ``ifa`` of ``left`` that are not in ``right``."""
    return left.select("ifa").distinct().join(right.select("ifa"), "ifa", "left_anti")
