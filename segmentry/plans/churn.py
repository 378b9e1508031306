"""Churn targeting: external churn lists checked against carrier history,
city visits and home district, and the usage of listed devices.

Lists are inputs (the output of a churn model). Device-level conditions
over a window are per-row flags folded with ``bool_or``; usage statistics
are pre-aggregated per device before they meet the list, so a device
with a very large number of records reaches the join as one row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentry.functions.columns import carrier_token, list_to_string, yes_no
from segmentry.operators import segments as ops
from segmentry.operators.enrich import app_records
from segmentry.plans.defaults import (CELLULAR, CITY, COMPETITOR_LIST_NAMES, FOCAL,
                                      FOCAL_LIST_NAME, NO_CARRIER)
from segmentry.session import new_work_dir, output_target
from segmentry.sources.sinks import write_csv, write_delimited
from segmentry.sources.tables import Tables, month_range


def _has_carrier(name: str) -> Column:
    return F.exists("connection", lambda c: c["req_carrier_name"] == name)


def _has_other(focal: str, ignore: Sequence[str] = (NO_CARRIER,)) -> Column:
    return F.exists("connection", lambda c: c["req_carrier_name"].isNotNull()
                    & ~c["req_carrier_name"].isin([focal, *ignore]))


def _has_cellular(cellular: str = CELLULAR) -> Column:
    return F.exists("connection", lambda c: c["mm_con_type_desc"] == cellular)


def _in_city(city: str) -> Column:
    return F.exists("gps", lambda g: g["city"] == city)


def list_carrier_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Reach per carrier as recorded in the churn list and in each campaign
    list (a campaign list is named by its district)."""
    t = Tables(spark, root)
    churn = t.churn_list.select(F.lit("churn").alias("list_name"), "carrier", "ifa")
    campaign = (t.campaign_list.where(F.col("district").isNotNull())
                .select(F.col("district").alias("list_name"), "carrier", "ifa"))
    return (churn.unionByName(campaign).groupBy("list_name", "carrier")
            .agg(F.count_distinct("ifa").alias("reach")))


def list_carrier_overlap(spark: SparkSession, root: str, a: str = "kestrel",
                         b: str = "orbita") -> DataFrame:
    """Devices listed under carrier ``a``, under ``b``, and under both."""
    t = Tables(spark, root)
    flags = ops.carrier_flags(t.churn_list, {"in_a": F.col("carrier") == a,
                                             "in_b": F.col("carrier") == b})
    return flags.agg(F.count_if("in_a").alias("a_devices"),
                     F.count_if("in_b").alias("b_devices"),
                     F.count_if(F.col("in_a") & F.col("in_b")).alias("both_devices"))


def churn_list_city_match(spark: SparkSession, root: str, city: str = CITY,
                          start: str = "202101", end: str = "202103",
                          strict: bool = False) -> DataFrame:
    """Every (device, carrier) of the churn list with ``in_city``: whether the
    device was seen in ``city`` in the window. With ``strict`` only the
    devices seen there are kept."""
    t = Tables(spark, root)
    listed = t.churn_list.where(F.col("ifa").isNotNull()).select("ifa", "carrier").distinct()
    visitors = ops.city_segment(t.activity, city, month_range(start, end)).select("ifa")
    visitors = visitors.distinct().withColumn("in_city", F.lit(True))
    out = listed.join(visitors, "ifa", "left").select(
        "ifa", "carrier", F.coalesce("in_city", F.lit(False)).alias("in_city"))
    return out.where("in_city") if strict else out


def churn_never_user_targets(spark: SparkSession, root: str, focal: str = FOCAL,
                             carriers: Sequence[str] = COMPETITOR_LIST_NAMES,
                             city: str = CITY, start: str = "202101",
                             end: str = "202105") -> DataFrame:
    """Competitors' predicted churners as targets for the focal carrier.

    ``strict`` is true when, over the window, the device used cellular
    data, was seen on another carrier, was seen in ``city`` and never used
    the focal carrier; the conditions may hold on different records.
    """
    t = Tables(spark, root)
    listed = (t.churn_list.where(F.col("ifa").isNotNull() & F.col("carrier").isin(list(carriers)))
              .select("ifa", "carrier").distinct())
    flags = ops.carrier_flags(t.activity, {
        "cell": _has_cellular(), "other": _has_other(focal), "city": _in_city(city),
        "focal": _has_carrier(focal)}, month_range(start, end))
    strict = flags.select("ifa", (F.col("cell") & F.col("other") & F.col("city")
                                  & ~F.col("focal")).alias("strict"))
    return listed.join(strict, "ifa", "left").select(
        "ifa", "carrier", F.coalesce("strict", F.lit(False)).alias("strict"))


def churn_lapsed_user_targets(spark: SparkSession, root: str, focal: str = FOCAL,
                              list_name: str = FOCAL_LIST_NAME,
                              recent_start: str = "202110", recent_end: str = "202112",
                              earlier_start: str = "202101",
                              earlier_end: str = "202109") -> DataFrame:
    """The focal carrier's predicted churners with every other carrier each
    used recently (when it also used cellular data recently; NULL when
    none), and ``lapsed``: focal use earlier but none recently."""
    t = Tables(spark, root)
    recent = month_range(recent_start, recent_end)
    earlier = month_range(earlier_start, earlier_end)
    listed = ops.list_segment(t.churn_list, [list_name])
    others = ops.competitor_segments(t.activity, focal, recent, ignore=(NO_CARRIER,))
    period = F.col("period")
    flags = ops.carrier_flags(t.activity, {
        "focal_recent": period.isin(recent) & _has_carrier(focal),
        "focal_earlier": period.isin(earlier) & _has_carrier(focal)}, recent + earlier)
    lapsed = flags.select("ifa", (F.col("focal_earlier") & ~F.col("focal_recent"))
                          .alias("lapsed"))
    return (listed.join(others.withColumnRenamed("carrier", "other_carrier"), "ifa", "left")
            .join(lapsed, "ifa", "left")
            .select("ifa", "other_carrier", F.coalesce("lapsed", F.lit(False)).alias("lapsed")))


def churner_tokens(t: Tables, periods: Sequence[str]) -> DataFrame:
    """Distinct ``(ifa, period, token)``: short carrier spellings of listed
    churners' request records in ``periods``."""
    targets = ops.list_segment(t.churn_list)
    conn = (t.connections.where(F.col("ifa").isNotNull() & F.col("period").isin(list(periods)))
            .select("ifa", "period",
                    F.explode(F.col("req_connection.req_carrier_name")).alias("name")))
    tokens = (conn.select("ifa", "period", carrier_token("name").alias("token"))
              .where(F.col("token").isNotNull()).distinct())
    return tokens.join(targets, "ifa", "left_semi")


def churn_carrier_history(spark: SparkSession, root: str, start: str = "202001",
                          end: str = "202107") -> DataFrame:
    """One row per listed churner and one column ``m<yyyyMM>`` per month
    holding its sorted, comma-joined carrier tokens; '' when absent."""
    t = Tables(spark, root)
    months = month_range(start, end)
    per_month = (churner_tokens(t, months).groupBy("ifa").pivot("period", months)
                 .agg(F.array_sort(F.collect_list("token"))))
    targets = ops.list_segment(t.churn_list)
    joined = targets.join(per_month, "ifa", "left")
    return joined.select("ifa", *[list_to_string(F.col(m)).alias(f"m{m}") for m in months])


def churn_carrier_history_export(spark: SparkSession, root: str, start: str = "202001",
                                 end: str = "202107", out: str | None = None) -> DataFrame:
    """``churn_carrier_history``, saved (when an output folder is given or
    configured) as one pipe-separated file with a header row, empty and
    missing values as empty unquoted fields."""
    result = churn_carrier_history(spark, root, start, end)
    target = out or output_target(spark, "churn_carrier_history_export")
    if target is not None:
        write_delimited(result, target, "|", order=["ifa"])
    return result


WINDOWS = {"focal_2021": ("202101", "202107"), "focal_2020": ("202001", "202012")}


def churn_carrier_period_flags(spark: SparkSession, root: str,
                               token: str = FOCAL_LIST_NAME,
                               windows: dict[str, tuple[str, str]] | None = None,
                               out: str | None = None) -> DataFrame:
    """Per listed churner, 'Yes'/'No' for use of the focal carrier (by its
    short token) in each named window; saved as one pipe-separated file
    when an output folder is given or configured."""
    t = Tables(spark, root)
    windows = windows or WINDOWS
    ranges = {name: month_range(a, b) for name, (a, b) in windows.items()}
    every = sorted({m for r in ranges.values() for m in r})
    tokens = churner_tokens(t, every).where(F.col("token") == token)
    flags = tokens.groupBy("ifa").agg(*[
        F.bool_or(F.col("period").isin(r)).alias(name) for name, r in ranges.items()])
    targets = ops.list_segment(t.churn_list)
    result = targets.join(flags, "ifa", "left").select(
        "ifa", *[yes_no(F.col(name)).alias(name) for name in ranges])
    target = out or output_target(spark, "churn_carrier_period_flags")
    if target is not None:
        write_delimited(result, target, "|", order=["ifa"])
    return result


def _target_usage(t: Tables, period: str, distinct: bool) -> tuple[DataFrame, DataFrame]:
    """App records of one month, and the listed churners with how often each counts."""
    recs = app_records(t.activity.where((F.col("period") == period)
                                        & F.col("ifa").isNotNull()),
                       ["brq_count"], ["ifa"])
    targets = ops.list_segment(t.churn_list, distinct=distinct)
    return recs, targets.withColumn("copies", F.lit(1)) if distinct else targets


def request_stats(spark: SparkSession, root: str, period: str = "202112",
                  distinct: bool = True) -> DataFrame:
    """Minimum, mean and maximum request count over listed churners' app
    records of one month (a repeated activity row counts again). Without
    ``distinct`` a device's records count once for each of its list rows."""
    t = Tables(spark, root)
    recs, targets = _target_usage(t, period, distinct)
    per_device = (recs.groupBy("ifa")
                  .agg(F.min("brq_count").alias("lo"), F.max("brq_count").alias("hi"),
                       F.sum("brq_count").alias("total"), F.count("brq_count").alias("n")))
    joined = per_device.join(targets, "ifa")
    n = F.sum(F.col("n") * F.col("copies"))
    return joined.agg(F.min("lo").alias("min_requests"),
                      (F.sum(F.col("total") * F.col("copies")) / n).cast("double").alias("avg_requests"),
                      F.max("hi").alias("max_requests"),
                      F.coalesce(n, F.lit(0)).cast("bigint").alias("n_rows"))


# Open request-count bands (lower, upper): values on a bound are in no band.
REQUEST_BANDS = (("low_rows", 1, 500), ("mid_rows", 500, 1000), ("high_rows", 1000, 192828))


def request_bands(spark: SparkSession, root: str, period: str = "202112",
                  bands=REQUEST_BANDS, distinct: bool = True) -> DataFrame:
    """Listed churners' app records of one month counted in open
    request-count bands; ``other_rows`` holds everything else. Without
    ``distinct`` a device's records count once for each of its list rows."""
    t = Tables(spark, root)
    recs, targets = _target_usage(t, period, distinct)
    b = F.col("brq_count")
    conds = {name: (b > lo) & (b < hi) for name, lo, hi in bands}
    any_band = F.lit(False)
    for c in conds.values():
        any_band = any_band | F.coalesce(c, F.lit(False))
    per_device = recs.groupBy("ifa").agg(
        *[F.count_if(F.coalesce(c, F.lit(False))).alias(n) for n, c in conds.items()],
        F.count_if(~any_band).alias("other_rows"))
    joined = per_device.join(targets, "ifa")
    return joined.agg(*[F.coalesce(F.sum(F.col(n) * F.col("copies")), F.lit(0)).cast("bigint").alias(n)
                        for n in (*conds, "other_rows")])


def _membership(sets: dict[str, DataFrame], counts: dict[str, DataFrame] | None = None) -> DataFrame:
    """One row per device with a boolean column per named id set, and an
    ``n_<name>`` row count per named counted set, from a single
    ``unionByName`` and ``groupBy('ifa')``."""
    counts = counts or {}
    parts = [df.select("ifa", F.lit(name).alias("set"), F.lit(1).cast("bigint").alias("n"))
             for name, df in sets.items()]
    parts += [df.groupBy("ifa").agg(F.count(F.lit(1)).alias("n"))
              .select("ifa", F.lit(name).alias("set"), "n") for name, df in counts.items()]
    tagged = parts[0]
    for p in parts[1:]:
        tagged = tagged.unionByName(p)
    aggs = [F.bool_or(F.col("set") == n).alias(n) for n in sets]
    aggs += [F.coalesce(F.sum(F.when(F.col("set") == n, F.col("n"))), F.lit(0))
             .alias(f"n_{n}") for n in counts]
    aggs += [F.bool_or(F.col("set") == n).alias(n) for n in counts]
    return tagged.groupBy("ifa").agg(*aggs)


def _steps(rows: list[tuple[int, Column]]) -> DataFrame:
    return F.inline(F.array(*[F.struct(F.lit(i).cast("int").alias("step"),
                                       c.cast("bigint").alias("devices")) for i, c in rows]))


def churn_intersection_funnel(spark: SparkSession, root: str, exclude: str = "Nimbus",
                              district: str = CITY,
                              recent: tuple[str, str] = ("202108", "202112"),
                              earlier: tuple[str, str] = ("202101", "202107")) -> DataFrame:
    """Devices left at each step of the churn-target funnel.

    1 listed; 2 listed and seen on another carrier in the recent window;
    3 also resident in ``district`` then; 4 listed, other carrier and
    resident in the earlier window; 5 the overlap of steps 3 and 4. A
    carrier is "other" when its name is non-null and does not contain
    ``exclude``; residence is a home district containing ``district``.
    """
    t = Tables(spark, root)
    w1, w2 = month_range(*recent), month_range(*earlier)
    other = F.exists("connection", lambda c: c["req_carrier_name"].isNotNull()
                     & ~c["req_carrier_name"].contains(exclude))

    def other_in(months):
        return (t.activity.where(F.col("ifa").isNotNull() & F.col("period").isin(months) & other)
                .select("ifa").distinct())

    def home_in(months):
        return ops.home_segment(t.home_location, district, "contains", months)

    flags = _membership({"listed": ops.list_segment(t.churn_list),
                         "other_recent": other_in(w1), "home_recent": home_in(w1),
                         "other_earlier": other_in(w2), "home_earlier": home_in(w2)})
    listed, other_recent, home_recent, other_earlier, home_earlier = (
        F.col(c) for c in ("listed", "other_recent", "home_recent", "other_earlier",
                           "home_earlier"))
    recent_targets = listed & other_recent & home_recent
    earlier_targets = listed & other_earlier & home_earlier
    return flags.agg(
        F.count_if(listed).alias("s1"), F.count_if(listed & other_recent).alias("s2"),
        F.count_if(recent_targets).alias("s3"), F.count_if(earlier_targets).alias("s4"),
        F.count_if(recent_targets & earlier_targets).alias("s5"),
    ).select(_steps([(i, F.col(f"s{i}")) for i in range(1, 6)]))


EXCLUSION_STEPS = (
    "listed",
    "listed, on another carrier",
    "listed, on another carrier, no earlier client use",
    "listed, on another carrier, no earlier client use, living elsewhere",
    "listed, less residents who are not new to the client",
)


def churn_exclusion_funnel(spark: SparkSession, root: str, exclude: str = "Nimbus",
                           district: str = CITY,
                           list_names: Sequence[str] = (FOCAL_LIST_NAME, *COMPETITOR_LIST_NAMES),
                           recent: tuple[str, str] = ("202103", "202107"),
                           history: tuple[str, str] = ("202001", "202101"),
                           homes: tuple[str, str] = ("202101", "202106")) -> DataFrame:
    """Listed churners narrowed by nested exclusions, with the churn-list
    rows (``n_rows``) and devices left at each step.

    Steps 1 to 4 each narrow the one before: listed under ``list_names``;
    seen in the recent window on a carrier whose name does not contain
    ``exclude``; without a record containing ``exclude`` in the history
    window; without a home district containing ``district``. Step 5 takes
    the list again and drops only residents of the district who fail
    step 2 or 3. A repeated list row counts again in ``n_rows``.
    """
    t = Tables(spark, root)
    name = F.col("name")

    def seen(months, condition):
        return (t.connections.where(F.col("ifa").isNotNull() & F.col("period").isin(months))
                .select("ifa", F.explode("req_connection.req_carrier_name").alias("name"))
                .where(condition).select("ifa").distinct())

    list_rows = t.churn_list.where(F.col("ifa").isNotNull()
                                   & F.col("carrier").isin(list(list_names)))
    flags = _membership(
        {"other": seen(month_range(*recent), ~name.contains(exclude)),
         "resident": ops.home_segment(t.home_location, district, "contains",
                                      month_range(*homes)),
         "client": seen(month_range(*history), name.contains(exclude))},
        counts={"listed": list_rows})
    listed, other, resident, client = (F.col(c) for c in ("listed", "other", "resident",
                                                          "client"))
    conds = [listed, listed & other, listed & other & ~client,
             listed & other & ~client & ~resident, listed & (~resident | (other & ~client))]
    out = flags.agg(*[a for i, c in enumerate(conds) for a in (
        F.coalesce(F.sum(F.when(c, F.col("n_listed"))), F.lit(0)).cast("bigint").alias(f"r{i}"),
        F.count_if(c).alias(f"d{i}"))])
    structs = [F.struct(F.lit(i + 1).cast("int").alias("step"), F.lit(label).alias("name"),
                        F.col(f"r{i}").alias("n_rows"), F.col(f"d{i}").alias("devices"))
               for i, label in enumerate(EXCLUSION_STEPS)]
    return out.select(F.inline(F.array(*structs)))


def churn_target_exports(spark: SparkSession, root: str, focal: str = FOCAL,
                         list_name: str = FOCAL_LIST_NAME,
                         competitors: Sequence[str] = COMPETITOR_LIST_NAMES, city: str = CITY,
                         never_window: tuple[str, str] = ("202101", "202105"),
                         earlier: tuple[str, str] = ("202101", "202109"),
                         recent: tuple[str, str] = ("202110", "202112"),
                         out: str | None = None) -> DataFrame:
    """The two campaign lists ``(target_list, ifa, carrier)``, delivered as files.

    'never_user': competitors' churners who used cellular data, another
    carrier and ``city`` in the window but never the focal carrier.
    'lapsed': the focal carrier's churners who used it earlier and not
    recently. All conditions come from one pass over the activity. Each
    list is written as header CSV in its own folder under ``out`` (else the
    session's output folder); a rerun replaces both, also by an empty list.
    """
    t = Tables(spark, root)
    window, before, now = (month_range(*w) for w in (never_window, earlier, recent))
    period = F.col("period")
    flags = ops.carrier_flags(t.activity, {
        "cell": period.isin(window) & _has_cellular(),
        "other": period.isin(window) & _has_other(focal),
        "city": period.isin(window) & _in_city(city),
        "focal": period.isin(window) & _has_carrier(focal),
        "focal_before": period.isin(before) & _has_carrier(focal),
        "focal_now": period.isin(now) & _has_carrier(focal)},
        sorted({*window, *before, *now}))
    lists = F.when(F.col("carrier").isin(list(competitors))
                   & F.expr("cell AND other AND city AND NOT focal"), "never_user").when(
        (F.col("carrier") == list_name) & F.expr("focal_before AND NOT focal_now"), "lapsed")
    listed = t.churn_list.where(F.col("ifa").isNotNull()).select("ifa", "carrier").distinct()
    found = (listed.join(flags, "ifa").select(lists.alias("target_list"), "ifa", "carrier")
             .where("target_list IS NOT NULL"))
    work = new_work_dir(spark, "churn-targets")
    found.write.parquet(work)
    saved = spark.read.schema(found.schema).parquet(work)
    target = out or output_target(spark, "churn_target_exports")
    for name in ("never_user", "lapsed"):
        write_csv(saved.where(F.col("target_list") == name), f"{target}/{name}")
    return saved


def request_stats_by_carrier(spark: SparkSession, root: str, bands=REQUEST_BANDS) -> DataFrame:
    """Request statistics and usage bands of listed churners, per carrier as
    the list spells it (NULL included) and month.

    App records are reduced to one row per device and month before they
    meet the list. A repeated activity row counts again, a repeated list row
    does not; a list without usage in a month has a row of zeros.
    """
    t = Tables(spark, root)
    b = F.col("brq_count")
    inside = {n: F.coalesce((b > lo) & (b < hi), F.lit(False)) for n, lo, hi in bands}
    usage = (app_records(t.activity.where(F.col("ifa").isNotNull()), ["brq_count"],
                         ["ifa", "period"])
             .groupBy("ifa", "period")
             .agg(F.count(F.lit(1)).alias("n"), F.count(b).alias("known"), F.sum(b).alias("total"),
                  F.min(b).alias("lo"), F.max(b).alias("hi"),
                  *[F.count_if(c).alias(n) for n, c in inside.items()]))
    listed = t.churn_list.where(F.col("ifa").isNotNull()).select("ifa", "carrier").distinct()
    used = listed.join(usage, "ifa").drop("ifa").withColumn("used", F.lit(1))
    # One row per month and list spelling, so that unused lists keep a row.
    spellings = t.churn_list.agg(F.collect_set(F.struct("carrier"))).scalar()
    frame = t.activity.select("period").distinct().select("period", F.inline(spellings))
    rows = used.unionByName(frame, allowMissingColumns=True).groupBy("carrier", "period")

    def total(name):
        return F.coalesce(F.sum(name), F.lit(0)).cast("bigint")

    names = list(inside)
    return rows.agg(
        F.count("used").alias("devices"), total("n").alias("usage_rows"),
        F.min("lo").alias("min_requests"),
        (F.sum("total") / F.nullif(F.sum("known"), F.lit(0))).cast("double").alias("avg_requests"),
        F.max("hi").alias("max_requests"), *[total(n).alias(n) for n in names],
    ).withColumn("other_rows", F.col("usage_rows") - sum(F.col(n) for n in names))
