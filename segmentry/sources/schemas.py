"""Declared schemas of the audience datasets.

Snapshots carry ``country`` and ``period`` ('yyyyMM' monthly, 'yyyyMMdd'
daily). Every other field may be null. Scans read with these schemas
instead of inferring one, so a file with a drifted type fails loudly and
nested-field pruning sees the exact struct layout.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

APP_RECORD = ("struct<bundle:string,asn:string,brq_count:bigint,"
              "first_seen:timestamp_ntz,last_seen:timestamp_ntz>")
CONNECTION_RECORD = ("struct<req_carrier_name:string,mm_con_type_desc:string,"
                     "req_con_type:int>")
GPS_RECORD = "struct<city:string>"
DEVICE = ("struct<device_name:string,device_model:string,device_vendor:string,"
          "device_manufacturer:string,major_os:string,"
          "device_year_of_release:string,pricegrade:string>")

DDL = {
    # device x month: apps, connection records, cities and handset
    "activity": (
        f"ifa string, app array<{APP_RECORD}>, "
        f"connection array<{CONNECTION_RECORD}>, gps array<{GPS_RECORD}>, "
        f"device {DEVICE}, country string, period string"),
    # device x day: connection records only
    "daily_activity": (
        f"ifa string, connection array<{CONNECTION_RECORD}>, "
        "country string, period string"),
    # device x month: request-side and measured connection records
    "connections": (
        "ifa string, "
        "req_connection array<struct<req_carrier_name:string,req_con_type_desc:string>>, "
        "mm_connection array<struct<mm_con_type_desc:string,mm_carrier_name:string>>, "
        "country string, period string"),
    # device x month: handset, price, place and affluence scores
    "affluence": (
        "ifa string, device_name string, device_model string, "
        "device_year_of_release string, price float, pricegrade string, "
        "device_manufacturer string, platform string, major_os string, "
        "device_affluence_id string, device_affluence_level string, "
        "poi_affluence_id string, poi_name string, unique_id string, "
        "level_id string, latitude string, longitude string, radius string, "
        "geohash string, affluence_id string, poi_affluence_level string, "
        "affluence_brq_count int, geohash_6 string, home_geohash string, "
        "property_name string, property_affluence_level string, "
        "property_affluence_id string, state_only string, property_score int, "
        "device_score int, poi_score int, total_score float, final_score float, "
        "final_affluence string, indicators string, final_affluence_id string, "
        "country string, period string"),
    # device x month x attribute: model output and surveyed label
    "demographics": (
        "ifa string, attribute string, label string, prediction string, "
        "country string, period string"),
    "home_location": (
        "ifa string, home_district string, home_thana string, "
        "country string, period string"),
    "churn_list": "ifa string, carrier string",
    "campaign_list": (
        "ifa string, district string, carrier string, game_lovers string, "
        "video_lovers string"),
    "app_master": "bundle string, app_level_id string, app_lifestage_id string",
    "app_level": ("app_level_id string, app_l1_name string, app_l2_name string, "
                  "app_l3_name string"),
    "app_lifestage": "app_lifestage_id string, lifestage_name string",
    "geo_area": "geohash string, area string",
}

# Lookup tables whose size does not grow with the fact tables. Joins may
# broadcast them after a row-count check (see operators.reach).
LOOKUPS = ("app_master", "app_level", "app_lifestage", "geo_area")


def schema_of(name: str) -> StructType:
    """The declared StructType of a dataset."""
    return StructType.fromDDL(DDL[name])
