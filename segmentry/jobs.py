"""Catalog of the named jobs: name -> function of (spark, root)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from segmentry.plans import affinity
from segmentry.plans import campaign
from segmentry.plans import carrier_profiles as cp
from segmentry.plans import churn
from segmentry.plans import churn_model
from segmentry.plans import cleaning
from segmentry.plans import devices
from segmentry.plans import drilldown as dd
from segmentry.plans import geo
from segmentry.plans import network as net
from segmentry.plans import population as pop
from segmentry.plans import reports
from segmentry.plans import scans
from segmentry.plans import segment_jobs as sj
from segmentry.streaming import daily_reach

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "segment_size": cp.segment_size,
    "age_distribution": cp.age_distribution,
    "gender_distribution": cp.gender_distribution,
    "price_grade_distribution": cp.price_grade_distribution,
    "lifestage_distribution": cp.lifestage_distribution,
    "affluence_distribution": cp.affluence_distribution,
    "carrier_profile_long": cp.carrier_profile_long,
    "top_categories": cp.top_categories,
    "top_subcategories": cp.top_subcategories,
    "top_apps": cp.top_apps,
    "top_handsets": cp.top_handsets,
    "device_breakdown": cp.device_breakdown,
    "top_apps_by_category": dd.top_apps_by_category,
    "top_apps_with_usage": dd.top_apps_with_usage,
    "top_apps_by_subcategory": dd.top_apps_by_subcategory,
    "top_handsets_by_price_tier": dd.top_handsets_by_price_tier,
    "gamer_quarter_genre_app_exports": dd.gamer_quarter_genre_app_exports,
    "population_size_monthly": pop.population_size_monthly,
    "reach_by_first_seen_date": pop.reach_by_first_seen_date,
    "reach_by_first_seen_hour": pop.reach_by_first_seen_hour,
    "activity_span_histogram": pop.activity_span_histogram,
    "approx_monthly_category_reach": pop.approx_monthly_category_reach,
    "demographic_prediction_agreement": pop.demographic_prediction_agreement,
    "carrier_reach_among_gamers": pop.carrier_reach_among_gamers,
    "network_type_distribution": pop.network_type_distribution,
    "connectivity_mix_monthly": net.connectivity_mix_monthly,
    "daily_carrier_reach": net.daily_carrier_reach,
    "daily_carrier_reach_stream": daily_reach.daily_carrier_reach_stream,
    "multi_sim_distribution": net.multi_sim_distribution,
    "carrier_record_counts": net.carrier_record_counts,
    "city_connection_profile": net.city_connection_profile,
    "competitor_reach": net.competitor_reach,
    "geohash_reach": geo.geohash_reach,
    "area_reach": geo.area_reach,
    "geofence_size": geo.geofence_size,
    "geofence_premium_handsets": geo.geofence_premium_handsets,
    "area_listed_handsets": geo.area_listed_handsets,
    "home_thana_targets": geo.home_thana_targets,
    "carrier_segments_monthly": sj.carrier_segments_monthly,
    "fourg_carrier_segments": sj.fourg_carrier_segments,
    "gamer_segment": sj.gamer_segment,
    "lifestage_segment": sj.lifestage_segment,
    "age_band_segments": sj.age_band_segments,
    "persona_segment": sj.persona_segment,
    "persona_sizes": sj.persona_sizes,
    "city_visitor_segment": sj.city_visitor_segment,
    "home_district_segment": sj.home_district_segment,
    "premium_handset_segment": sj.premium_handset_segment,
    "listed_handset_segment": sj.listed_handset_segment,
    "churn_list_segment": sj.churn_list_segment,
    "other_carrier_segment": sj.other_carrier_segment,
    "competitor_cellular_segment": sj.competitor_cellular_segment,
    "segment_intersect": sj.segment_intersect,
    "segment_minus": sj.segment_minus,
    "list_carrier_breakdown": churn.list_carrier_breakdown,
    "list_carrier_overlap": churn.list_carrier_overlap,
    "churn_list_city_match": churn.churn_list_city_match,
    "churn_never_user_targets": churn.churn_never_user_targets,
    "churn_lapsed_user_targets": churn.churn_lapsed_user_targets,
    "churn_carrier_history_export": churn.churn_carrier_history_export,
    "churn_carrier_period_flags": churn.churn_carrier_period_flags,
    "request_stats": churn.request_stats,
    "churn_intersection_funnel": churn.churn_intersection_funnel,
    "churn_exclusion_funnel": churn.churn_exclusion_funnel,
    "request_bands": churn.request_bands,
    "campaign_presence": campaign.campaign_presence,
    "campaign_gain": campaign.campaign_gain,
    "campaign_effect": campaign.campaign_effect,
    "campaign_profile": campaign.campaign_profile,
    "campaign_app_profile": campaign.campaign_app_profile,
    "churn_target_profile": reports.churn_target_profile,
    "population_monthly_profile": reports.population_monthly_profile,
    "gamer_monthly_profile": reports.gamer_monthly_profile,
    "working_adult_monthly_profile": reports.working_adult_monthly_profile,
    "carrier_monthly_profile": reports.carrier_monthly_profile,
    "carrier_4g_profile": reports.carrier_4g_profile,
    "city_app_interest_profile": reports.city_app_interest_profile,
    "age_band_app_profile": reports.age_band_app_profile,
    "churn_target_exports": churn.churn_target_exports,
    "request_stats_by_carrier": churn.request_stats_by_carrier,
    "carrier_switching": net.carrier_switching,
    "activity_snapshot_cleaning": cleaning.activity_snapshot_cleaning,
    "gamer_quarter_profile": reports.gamer_quarter_profile,
    "churn_scores": churn_model.churn_scores,
    "app_affinity": affinity.app_affinity,
    "device_master": devices.device_master,
    "activity_month_scan": scans.activity_month_scan,
    "daily_range_scan": scans.daily_range_scan,
    "pooled_months_scan": scans.pooled_months_scan,
    "app_taxonomy": scans.app_taxonomy,
    "app_usage": scans.app_usage,
    "connection_records": scans.connection_records,
    "demographic_attribute": scans.demographic_attribute,
}
