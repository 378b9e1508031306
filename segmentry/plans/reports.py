"""Composite monthly profiles: one saved segment, many measures, one long
report table.

Every report has the columns ``segment, period, measure, grp, value,
reach, avg_requests, rank``: one block of rows per measure, segment and
month. ``grp`` names the category or price tier a drill-down row belongs
to; ``avg_requests`` is filled only by drill-downs with usage.

The segment is materialised once as Parquet (under the output folder when
one is configured, otherwise under the shared checkpoint folder), which
cuts its lineage so that the many measures read the stored segment
instead of recomputing it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentry.functions.columns import array_of, span_hours
from segmentry.operators import segments as ops
from segmentry.operators.drilldown import category_drilldown
from segmentry.operators.enrich import app_records, taxonomy_lookup
from segmentry.operators.profiles import (Measure, app_values, demographic_values,
                                          grade_values, profile, profile_report, report_part)
from segmentry.operators.reach import top_by_reach
from segmentry.plans import churn
from segmentry.plans.defaults import (AGE_BANDS, CARRIERS, CELLULAR, CITY, FOCAL, GAMES,
                                      NO_CARRIER, SECOND_CITY, WORKING_ADULTS)
from segmentry.plans.drilldown import PRICE_TIERS, price_tiers
from segmentry.plans.network import LISTED_NETWORK_CODES, WIFI_CODE
from segmentry.session import new_work_dir, output_dir, output_target
from segmentry.sources.sinks import write_partitioned
from segmentry.sources.tables import Tables, month_range

KEYS = ("segment", "period")


def materialise(spark: SparkSession, df: DataFrame, name: str,
                partition_by: Sequence[str] = ("period",)) -> DataFrame:
    """Save ``df`` and read it back, cutting its lineage.

    The segment goes to a fresh folder under the shared checkpoint root, so
    no earlier run mixes in, and later stages read columnar Parquet instead
    of recomputing the segment. When the session names an output folder,
    the segment is saved there as well.
    """
    target = new_work_dir(spark, name)
    df.write.partitionBy(*partition_by).parquet(target)
    saved = spark.read.schema(df.schema).parquet(target).select(*df.columns)
    if output_dir(spark) is not None:
        write_partitioned(saved, output_target(spark, name), partition_by)
    return saved


# ---- measure values: (period, ifa, value), de-duplicated by the report ----

def connectivity_values(activity: DataFrame) -> DataFrame:
    conn = F.col("connection")
    flags = [
        ("any", F.size(F.coalesce(conn, F.array())) > 0),
        ("listed_network",
         F.exists(conn, lambda c: c["req_con_type"].isin(list(LISTED_NETWORK_CODES)))),
        ("cellular", F.exists(conn, lambda c: c["mm_con_type_desc"] == CELLULAR)),
        ("wifi", F.exists(conn, lambda c: c["req_con_type"] == WIFI_CODE)),
    ]
    names = F.filter(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(n))
                               for n, c in flags]), lambda x: x.isNotNull())
    per_row = (activity.where(F.col("ifa").isNotNull())
               .select("period", "ifa", F.explode(names).alias("value")))
    both = (per_row.groupBy("period", "ifa")
            .agg(F.bool_or(F.col("value") == "cellular").alias("c"),
                 F.bool_or(F.col("value") == "wifi").alias("w"))
            .where("c AND w").select("period", "ifa", F.lit("both").alias("value")))
    return per_row.unionByName(both)


def carrier_values(activity: DataFrame, carriers: Sequence[str] = CARRIERS) -> DataFrame:
    return ops.carrier_segments(activity, carriers).select(
        "period", "ifa", F.col("carrier").alias("value"))


def handset_values(activity: DataFrame) -> DataFrame:
    """'name / model'; an unknown half reads '?', and NULL when both are unknown."""
    name, model = F.col("device.device_name"), F.col("device.device_model")
    label = F.concat(F.coalesce(name, F.lit("?")), F.lit(" / "), F.coalesce(model, F.lit("?")))
    return (activity.where(F.col("ifa").isNotNull())
            .select("period", "ifa", F.when(name.isNotNull() | model.isNotNull(), label)
                    .alias("value")))


def device_values(activity: DataFrame, field: str) -> DataFrame:
    """One field of the handset; NULL when unknown."""
    return activity.where(F.col("ifa").isNotNull()).select("period", "ifa", F.col(f"device.{field}").alias("value"))


def hour_values(activity: DataFrame) -> DataFrame:
    recs = app_records(activity.where(F.col("ifa").isNotNull()), ["first_seen"],
                       ["period", "ifa"])
    return recs.select("period", "ifa", F.hour("first_seen").alias("value"))


def span_values(activity: DataFrame) -> DataFrame:
    recs = app_records(activity.where(F.col("ifa").isNotNull()), ["first_seen", "last_seen"],
                       ["period", "ifa"])
    return (recs.where(F.col("first_seen").isNotNull() & F.col("last_seen").isNotNull())
            .select("period", "ifa", span_hours("first_seen", "last_seen").alias("value")))


def daily_values(daily: DataFrame) -> DataFrame:
    """Days each device was seen in the daily snapshots, keyed by month."""
    return (daily.where(F.col("ifa").isNotNull())
            .select(F.substring("period", 1, 6).alias("period"), "ifa",
                    F.col("period").alias("value")))


def multi_sim_values(connections: DataFrame) -> DataFrame:
    names = F.transform(
        F.filter("mm_connection", lambda e: (e["mm_con_type_desc"] == CELLULAR)
                 & e["mm_carrier_name"].isNotNull()),
        lambda e: e["mm_carrier_name"])
    per_name = (connections.where(F.col("ifa").isNotNull())
                .select("period", "ifa", F.explode(F.array_distinct(names)).alias("n"))
                .distinct())
    return (per_name.groupBy("period", "ifa").agg(F.count(F.lit(1)).alias("value"))
            .where(F.col("value") > 1))


def _lookup(t: Tables, *cols: str) -> DataFrame:
    return taxonomy_lookup(t.app_master, t.app_level, t.app_lifestage, list(cols))


def _demo(t: Tables, attribute: str) -> DataFrame:
    return demographic_values(t.demographics, attribute, "value", distinct=False)


def _categories(t: Tables, activity: DataFrame) -> DataFrame:
    return (app_values(activity, _lookup(t, "app_l1_name"), ["app_l1_name"], distinct=False)
            .withColumnRenamed("app_l1_name", "value"))


def _apps(activity: DataFrame) -> DataFrame:
    return app_values(activity, None, ["asn"], distinct=False).withColumnRenamed("asn", "value")


def _lifestages(t: Tables, activity: DataFrame) -> DataFrame:
    return (app_values(activity, _lookup(t, "lifestage_name"), ["lifestage_name"],
                       drop_missing=False, distinct=False)
            .withColumnRenamed("lifestage_name", "value"))


def _drilldown_part(t: Tables, members: DataFrame, with_usage: bool, k: int | None) -> DataFrame:
    lookup = _lookup(t, "app_l1_name", "app_l2_name")
    apps = category_drilldown(t.activity, lookup, members, KEYS, 1, 5, k, with_usage)
    return report_part(apps, "category_apps", grp="category", value="asn",
                       avg="avg_requests" if with_usage else None)


def _standard_measures(t: Tables, activity: DataFrame, k: int | None,
                       population: bool = False) -> list[Measure]:
    inside = population
    return [
        Measure("connectivity", connectivity_values(activity), within_members=inside),
        Measure("carrier", carrier_values(activity), within_members=inside),
        Measure("handset", handset_values(activity), k=k, within_members=inside),
        Measure("os", device_values(activity, "major_os"), within_members=inside),
        Measure("manufacturer", device_values(activity, "device_manufacturer"), k=k, within_members=inside),
        Measure("gender", _demo(t, "gender"), how="left"),
        Measure("age", _demo(t, "age"), how="left"),
        Measure("category", _categories(t, activity), k=k, within_members=inside),
        Measure("app", _apps(activity), k=k, within_members=inside),
        Measure("first_seen_hour", hour_values(activity), within_members=inside),
        Measure("daily_reach", daily_values(t.daily_activity)),
    ]


def _size(members: DataFrame, inside: bool = False) -> Measure:
    values = members.select("period", "ifa", F.lit("all").alias("value"))
    return Measure("reach", values, within_members=inside)


def population_monthly_profile(spark: SparkSession, root: str, k: int | None = None) -> DataFrame:
    """Monthly profile of every device: reach, connectivity, carriers,
    handsets, operating systems, manufacturers, gender, age, life stages,
    categories, apps, the apps inside the categories ranked 2 to 6, hour of
    first sight and days seen in the daily snapshots. ``k`` limits the lists
    of handsets, manufacturers, categories and apps.

    The segment is the whole population, so measures taken from the same
    activity rows skip the join to the members.
    """
    t = Tables(spark, root)
    act = t.activity
    members = (act.where(F.col("ifa").isNotNull())
               .select(F.lit("all").alias("segment"), "period", "ifa").distinct())
    members = materialise(spark, members, "population_monthly_profile_segment")
    lifestage = _lifestages(t, act)
    measures = [_size(members), *_standard_measures(t, act, k, population=True),
                Measure("lifestage", lifestage, within_members=True)]
    return profile_report(members, measures).unionByName(_drilldown_part(t, members, with_usage=False, k=k))


def gamer_monthly_profile(spark: SparkSession, root: str, category: str = GAMES,
                          k: int | None = None) -> DataFrame:
    """Monthly gamer segments, saved per month, profiled by gender, age,
    carriers, handsets, genres, apps, the apps inside the categories ranked 2
    to 6, and usage (activity spans, keeping the 25 longest). ``k`` limits the
    lists of handsets, manufacturers, categories, genres and apps."""
    t = Tables(spark, root)
    act = t.activity
    gamers = ops.app_segment(act, _lookup(t, "app_l1_name"), "app_l1_name", category)
    members = materialise(spark, gamers.select(F.lit("gamers").alias("segment"), "period",
                                               "ifa"), "gamer_segment_monthly")
    genres = (app_values(act, _lookup(t, "app_l1_name", "app_l2_name"), ["app_l2_name"],
                         where=F.col("app_l1_name") == category, distinct=False)
              .withColumnRenamed("app_l2_name", "value"))
    measures = [_size(members), *_standard_measures(t, act, k),
                Measure("genre", genres, k=k),
                Measure("span_hours", span_values(act), k=25, rank_by="value")]
    return profile_report(members, measures).unionByName(_drilldown_part(t, members, with_usage=False, k=k))


def working_adult_monthly_profile(spark: SparkSession, root: str,
                                  stage: str = WORKING_ADULTS, k: int | None = None) -> DataFrame:
    """The monthly life-stage segment (Working Adults), saved per month,
    profiled by reach, connectivity, carriers, handsets, operating systems,
    manufacturers, gender, age, categories, apps and the apps inside the
    categories ranked 2 to 6. ``k`` limits the lists of handsets,
    manufacturers, categories and apps."""
    t = Tables(spark, root)
    act = t.activity
    seg = ops.app_segment(act, _lookup(t, "lifestage_name"), "lifestage_name", stage)
    members = materialise(spark, seg.select(F.lit(stage).alias("segment"), "period", "ifa"),
                          "lifestage_segment_monthly")
    report = profile_report(members, [_size(members), *_standard_measures(t, act, k)])
    return report.unionByName(_drilldown_part(t, members, with_usage=False, k=k))


def carrier_monthly_profile(spark: SparkSession, root: str,
                            carriers: Sequence[str] = CARRIERS, k: int | None = None) -> DataFrame:
    """Every carrier's monthly segment, saved per carrier and month,
    profiled by gender, age, price grade, categories, apps and multi-SIM
    use (devices by number of cellular carriers). ``k`` limits the lists of
    categories and apps."""
    t = Tables(spark, root)
    act = t.activity
    seg = ops.carrier_segments(act, carriers).select(F.col("carrier").alias("segment"),
                                                     "period", "ifa")
    members = materialise(spark, seg, "carrier_segment_monthly", ("segment", "period"))
    measures = [
        _size(members),
        Measure("gender", _demo(t, "gender"), how="left"),
        Measure("age", _demo(t, "age"), how="left"),
        Measure("price_grade", grade_values(act, "value", distinct=False)),
        Measure("category", _categories(t, act), k=k),
        Measure("app", _apps(act), k=k),
        Measure("multi_sim", multi_sim_values(t.connections)),
    ]
    return profile_report(members, measures)


def carrier_4g_profile(spark: SparkSession, root: str, carriers: Sequence[str] = CARRIERS,
                       generation: str = "4G", k: int | None = None) -> DataFrame:
    """Each carrier's 4G users (carrier and 4G on the same record), saved
    per carrier and month, profiled by gender, age, price grade, app
    categories, apps and life stage. ``k`` limits the lists of categories and apps."""
    t = Tables(spark, root)
    act = t.activity
    seg = ops.record_segments(t.connections, carriers,
                              lambda e: e["req_con_type_desc"] == generation)
    members = materialise(spark, seg.select(F.col("carrier").alias("segment"), "period", "ifa"),
                          "fourg_segment_monthly", ("segment", "period"))
    lifestage = _lifestages(t, act)
    measures = [
        _size(members),
        Measure("gender", _demo(t, "gender"), how="left"),
        Measure("age", _demo(t, "age"), how="left"),
        Measure("price_grade", grade_values(act, "value", distinct=False)),
        Measure("category", _categories(t, act), k=k),
        Measure("app", _apps(act), k=k),
        Measure("lifestage", lifestage),
    ]
    return profile_report(members, measures)


def city_app_interest_profile(spark: SparkSession, root: str,
                              cities: Sequence[str] = (CITY, SECOND_CITY),
                              focal: str = FOCAL, k: int | None = 20) -> DataFrame:
    """Devices seen in each of the named cities in a month and on some
    carrier other than the client's that month, with their ``k`` top app
    categories and the ``k`` top apps inside the categories ranked 2 to 6."""
    t = Tables(spark, root)
    act = t.activity.where(F.col("ifa").isNotNull())
    other = F.exists("connection", lambda c: c["req_carrier_name"].isNotNull()
                     & ~c["req_carrier_name"].isin([focal, NO_CARRIER]))
    visits = act.select("period", "ifa", F.explode(F.array_distinct(
        F.filter("gps.city", lambda x: F.array_contains(array_of(cities), x)))).alias("segment"))
    switchers = act.where(other).select("period", "ifa").distinct()
    members = visits.distinct().join(switchers, ["period", "ifa"], "left_semi")
    members = materialise(spark, members.select("segment", "period", "ifa"),
                          "city_other_carrier_segment", ("segment", "period"))
    categories = (_categories(t, act))
    report = profile_report(members, [_size(members), Measure("category", categories, k=k)])
    return report.unionByName(_drilldown_part(t, members, with_usage=False, k=k))


def age_band_app_profile(spark: SparkSession, root: str, bands: Sequence[str] = AGE_BANDS,
                         start: str = "202106", end: str = "202112",
                         period: str | None = None, k: int | None = 10) -> DataFrame:
    """Per predicted age band (predictions pooled over ``start..end``) and month
    of that window, or ``period`` alone: the ``k`` top app categories, apps
    inside the categories ranked 2 to 6 with mean requests, and handsets per
    price tier, with carriers and affluence levels."""
    t = Tables(spark, root)
    months = month_range(start, end) if period is None else [period]
    shown = F.col("period").isin(months)
    act = t.activity.where(shown)
    bands_seg = ops.band_segments(t.demographics, bands, periods=month_range(start, end))
    members = materialise(spark, bands_seg.select(F.col("band").alias("segment"),
                                                  F.explode(array_of(months)).alias("period"), "ifa"),
                          "age_band_segment", ("segment",))
    owners = t.affluence.where(shown & F.col("ifa").isNotNull())
    measures = [
        _size(members),
        Measure("category", _categories(t, act), k=k),
        Measure("carrier", carrier_values(act)),
        Measure("affluence", owners.select("period", "ifa", F.col("final_affluence").alias("value")), how="left"),
    ]
    report = profile_report(members, measures)
    report = report.unionByName(_drilldown_part(t, members, with_usage=True, k=k))
    tier_names = F.array(*[F.lit(n) for n, _, _ in PRICE_TIERS])
    member_tiers = members.select(*KEYS, "ifa", F.explode(tier_names).alias("tier"))
    handsets = owners.select("period", "ifa", F.explode(price_tiers(F.col("price"))).alias("tier"),
                             "device_name").distinct()
    tiers = profile(member_tiers, handsets, [*KEYS, "tier"], ["device_name"], how="left",
                    on=("period", "ifa", "tier"))
    tiers = top_by_reach(tiers, [*KEYS, "tier"], ["device_name"], k)
    return report.unionByName(report_part(tiers, "tier_handsets", grp="tier",
                                          value="device_name"))


def churn_target_profile(spark: SparkSession, root: str, period: str = "202112",
                         focal: str = FOCAL, k: int | None = 10) -> DataFrame:
    """Profile of the two churn target lists in one month: competitors'
    churners that truly never used the focal carrier (``never_user``) and
    the focal carrier's churners whose use lapsed (``lapsed``), by age,
    gender, life stage, network code and the ``k`` top app categories."""
    t = Tables(spark, root)
    never = (churn.churn_never_user_targets(spark, root, focal=focal).where("strict")
             .select(F.lit("never_user").alias("segment"), "ifa"))
    lapsed = (churn.churn_lapsed_user_targets(spark, root, focal=focal).where("lapsed")
              .select(F.lit("lapsed").alias("segment"), "ifa"))
    members = materialise(spark, never.unionByName(lapsed).distinct()
                          .withColumn("period", F.lit(period)).select(*KEYS, "ifa"),
                          "churn_target_segment", ("segment",))
    act = t.activity.where(F.col("period") == period)
    lifestage = _lifestages(t, act)
    codes = (act.where(F.col("ifa").isNotNull())
             .select("period", "ifa", F.explode("connection.req_con_type").alias("value")))
    measures = [
        _size(members),
        Measure("gender", _demo(t, "gender"), how="left"),
        Measure("age", _demo(t, "age"), how="left"),
        Measure("lifestage", lifestage),
        Measure("network_code", codes, how="left"),
        Measure("category", _categories(t, act), k=k),
    ]
    return profile_report(members, measures)


def gamer_quarter_profile(spark: SparkSession, root: str,
                          periods: Sequence[str] = ("202012", "202101", "202102"),
                          labels_of: str = "202101") -> DataFrame:
    """One quarter's gamers as a single pool: ``(measure, value, detail, reach, share)``.

    A device counts once per value over the quarter, and values stay as
    stored, NULL included. Age and gender are the surveyed labels of month
    ``labels_of``. ``share`` is the part of all gamers that shows the value.
    """
    t = Tables(spark, root)
    quarter = t.activity.where(F.col("ifa").isNotNull() & F.col("period").isin(list(periods)))
    names = taxonomy_lookup(t.app_master, t.app_level, t.app_lifestage,
                            ["app_l1_name", "app_l2_name", "lifestage_name"]).distinct()
    bundles = app_records(quarter, ["bundle"], ["ifa"]).distinct()
    usage = bundles.join(names, "bundle", "left")
    game = F.col("app_l1_name") == GAMES
    gamers = materialise(spark, usage.where(game).select("ifa").distinct(),
                         "gamer_quarter_profile", partition_by=())

    def value(measure, first, second=None):
        return F.struct(F.lit(measure).alias("measure"), F.col(first).cast("string").alias("value"),
                        (F.lit(None) if second is None else F.col(second)).cast("string")
                        .alias("detail"))

    made, model = "device.device_manufacturer", "device.device_model"
    handsets = quarter.select("ifa", F.inline(F.array(
        value("manufacturer", made), value("model", model),
        value("release_year", "device.device_year_of_release"),
        value("manufacturer_model", made, model))))
    apps = usage.select("ifa", F.explode(F.array(
        value("lifestage", "lifestage_name"),
        F.when(game, value("genre", "app_l2_name")))).alias("v")).where("v IS NOT NULL")
    surveyed = t.demographics.where(F.col("period") == labels_of)
    people = [gamers.join(surveyed.where(F.col("attribute") == a).select("ifa", "label"),
                          "ifa", "left").select("ifa", F.inline(F.array(value(a, "label"))))
              for a in ("age", "gender")]
    shown = handsets.unionByName(apps.select("ifa", "v.*")).distinct().join(gamers, "ifa", "left_semi")
    for part in (*people, gamers.select("ifa", F.lit("gamers").alias("measure"),
                                        F.lit(None).cast("string").alias("value"),
                                        F.lit(None).cast("string").alias("detail"))):
        shown = shown.unionByName(part)
    total = gamers.agg(F.count(F.lit(1))).scalar()
    return (shown.groupBy("measure", "value", "detail").agg(F.count_distinct("ifa").alias("reach"))
            .withColumn("share", F.col("reach") / total))
