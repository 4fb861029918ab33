"""Every analysis with a reference SQL statement, compared with DuckDB.

Each job runs on Spark over the dataset folder; its SQL runs in DuckDB over
the same Parquet files. Rows are compared as multisets (order is checked
separately in ``test_ordering.py``). Both the regular data and the small
``odd`` copy (NULLs, repeated rows and keys) are checked.
"""

from __future__ import annotations

import pytest

from oracle import diff, duck_for, duck_rows, spark_rows
from storelens.jobs import loads, reports, streams, web
from storelens.plans import companies, quality, retail, survey, titles, tracks
from storelens.plans.web import channels, journeys, kpis, pages, products, refunds, seasonality, traffic, visitors
from storelens.sources import web_load
from storelens.streaming import counts

CASES = [
    (web.traffic_sources, traffic.TRAFFIC_SOURCES_SQL),
    (web.session_conversion, traffic.SESSION_CONVERSION_SQL),
    (web.weekly_sessions, traffic.WEEKLY_SESSIONS_SQL),
    (web.conversion_by_device, traffic.CONVERSION_BY_DEVICE_SQL),
    (web.weekly_device_sessions, traffic.WEEKLY_DEVICE_SESSIONS_SQL),
    (web.top_pages, pages.TOP_PAGES_SQL),
    (web.entry_pages, pages.ENTRY_PAGES_SQL),
    (web.bounce_rate, pages.BOUNCE_RATE_SQL),
    (web.page_first_seen, pages.PAGE_FIRST_SEEN_SQL),
    (web.landing_page_test, pages.LANDING_PAGE_TEST_SQL),
    (web.landing_page_trend, pages.LANDING_PAGE_TREND_SQL),
    (web.conversion_funnel, pages.CONVERSION_FUNNEL_SQL),
    (web.billing_page_test, pages.BILLING_PAGE_TEST_SQL),
    (web.weekly_channel_sessions, channels.WEEKLY_CHANNEL_SESSIONS_SQL),
    (web.channel_mobile_share, channels.CHANNEL_MOBILE_SHARE_SQL),
    (web.channel_device_conversion, channels.CHANNEL_DEVICE_CONVERSION_SQL),
    (web.channel_device_trend, channels.CHANNEL_DEVICE_TREND_SQL),
    (web.free_traffic_trend, channels.FREE_TRAFFIC_TREND_SQL),
    (web.monthly_seasonality, seasonality.MONTHLY_SEASONALITY_SQL),
    (web.weekly_seasonality, seasonality.WEEKLY_SEASONALITY_SQL),
    (web.hour_weekday_profile, seasonality.HOUR_WEEKDAY_PROFILE_SQL),
    (web.monthly_sales_margin, products.MONTHLY_SALES_MARGIN_SQL),
    (web.product_launch_trend, products.PRODUCT_LAUNCH_TREND_SQL),
    (web.product_pathing, products.PRODUCT_PATHING_SQL),
    (web.pages_after_product, products.PAGES_AFTER_PRODUCT_SQL),
    (web.product_funnel_counts, products.PRODUCT_FUNNEL_COUNTS_SQL),
    (web.product_funnel_rates, products.PRODUCT_FUNNEL_RATES_SQL),
    (web.cross_sell_impact, products.CROSS_SELL_IMPACT_SQL),
    (web.portfolio_pre_post, products.PORTFOLIO_PRE_POST_SQL),
    (web.product_refund_rates, products.PRODUCT_REFUND_RATES_SQL),
    (web.repeat_visit_distribution, visitors.REPEAT_VISIT_DISTRIBUTION_SQL),
    (web.time_to_repeat, visitors.TIME_TO_REPEAT_SQL),
    (web.repeat_channel_mix, visitors.REPEAT_CHANNEL_MIX_SQL),
    (web.new_vs_repeat_value, visitors.NEW_VS_REPEAT_VALUE_SQL),
    (web.daily_web_kpis, kpis.DAILY_WEB_KPIS_SQL),
    (web.weekly_landing_bounce, kpis.WEEKLY_LANDING_BOUNCE_SQL),
    (web.pages_per_session_histogram, kpis.PAGES_PER_SESSION_HISTOGRAM_SQL),
    (web.product_refund_lag, refunds.PRODUCT_REFUND_LAG_SQL),
    (web.campaign_funnels, journeys.CAMPAIGN_FUNNELS_SQL),
    (web.page_transitions, journeys.PAGE_TRANSITIONS_SQL),
    (web.visitor_cohort_value, visitors.VISITOR_COHORT_VALUE_SQL),
    (reports.retail_product_pairs, retail.RETAIL_PRODUCT_PAIRS_SQL),
    (reports.survey_group_trends, survey.SURVEY_GROUP_TRENDS_SQL),
    (loads.company_table_inserts, companies.COMPANY_TABLE_INSERTS_SQL),
    (reports.retail_order_count, retail.RETAIL_ORDER_COUNT_SQL),
    (reports.retail_product_order_count, retail.RETAIL_PRODUCT_ORDER_COUNT_SQL),
    (reports.retail_ordering_accounts, retail.RETAIL_ORDERING_ACCOUNTS_SQL),
    (reports.retail_cheapest_products, retail.RETAIL_CHEAPEST_PRODUCTS_SQL),
    (reports.retail_product_revenue, retail.RETAIL_PRODUCT_REVENUE_SQL),
    (reports.retail_sales_at_address, retail.RETAIL_SALES_AT_ADDRESS_SQL),
    (reports.retail_bulk_buyers, retail.RETAIL_BULK_BUYERS_SQL),
    (reports.retail_city_units, retail.RETAIL_CITY_UNITS_SQL),
    (reports.retail_busy_locations, retail.RETAIL_BUSY_LOCATIONS_SQL),
    (reports.retail_product_family_units, retail.RETAIL_PRODUCT_FAMILY_UNITS_SQL),
    (reports.retail_spend_per_account, retail.RETAIL_SPEND_PER_ACCOUNT_SQL),
    (reports.retail_units_per_account, retail.RETAIL_UNITS_PER_ACCOUNT_SQL),
    (reports.retail_top_product, retail.RETAIL_TOP_PRODUCT_SQL),
    (reports.industry_headcount, companies.INDUSTRY_HEADCOUNT_SQL),
    (reports.industry_revenue, companies.INDUSTRY_REVENUE_SQL),
    (reports.leave_bands, companies.LEAVE_BANDS_SQL),
    (reports.strong_benefit_companies, companies.STRONG_BENEFIT_COMPANIES_SQL),
    (reports.weak_benefit_industries, companies.WEAK_BENEFIT_INDUSTRIES_SQL),
    (reports.company_surrogate_key, companies.COMPANY_SURROGATE_KEY_SQL),
    (reports.titles_count, titles.TITLES_COUNT_SQL),
    (reports.titles_latest_added, titles.TITLES_LATEST_ADDED_SQL),
    (reports.titles_alphabetical, titles.TITLES_ALPHABETICAL_SQL),
    (reports.titles_director, titles.TITLES_DIRECTOR_SQL),
    (reports.titles_oldest, titles.TITLES_OLDEST_SQL),
    (reports.top_artists, tracks.TOP_ARTISTS_SQL),
    (reports.top_tracks_danceability, tracks.TOP_TRACKS_DANCEABILITY_SQL),
    (reports.artist_popularity, tracks.ARTIST_POPULARITY_SQL),
    (reports.artist_hit_share, tracks.ARTIST_HIT_SHARE_SQL),
    (reports.survey_subgroups, survey.SURVEY_SUBGROUPS_SQL),
    (reports.survey_recode, survey.SURVEY_RECODE_SQL),
    (reports.survey_slice, survey.SURVEY_SLICE_SQL),
    (reports.survey_wide_table, survey.SURVEY_WIDE_TABLE_SQL),
    (reports.survey_published, survey.SURVEY_WIDE_TABLE_SQL),
    (loads.track_table_check, quality.TRACK_TABLE_CHECK_SQL),
    (loads.web_constraint_check, quality.WEB_CONSTRAINT_CHECK_SQL),
    (loads.web_integrity_report, quality.WEB_INTEGRITY_REPORT_SQL),
    (loads.web_dedup_load, web_load.WEB_DEDUP_LOAD_SQL),
    (loads.session_orders_table, kpis.SESSION_ORDERS_TABLE_SQL),
    (loads.retail_monthly_load, retail.RETAIL_MONTHLY_LOAD_SQL),
    (loads.sessions_upsert_merge, web_load.SESSIONS_UPSERT_MERGE_SQL),
    (streams.streaming_hourly_channel_sessions, counts.STREAMING_HOURLY_CHANNEL_SESSIONS_SQL),
    (streams.streaming_daily_orders, counts.STREAMING_DAILY_ORDERS_SQL),
]


@pytest.fixture(scope="module")
def duck_sf001(sf001):
    return duck_for(sf001)


@pytest.fixture(scope="module")
def duck_odd(odd):
    return duck_for(odd)


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_sql(spark, sf001, duck_sf001, job, sql):
    got = spark_rows(job(spark, sf001))
    assert diff(got, duck_rows(duck_sf001, sql)) == ""


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_sql_on_odd_rows(spark, odd, duck_odd, job, sql):
    got = spark_rows(job(spark, odd))
    assert diff(got, duck_rows(duck_odd, sql)) == ""
