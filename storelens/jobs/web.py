"""Jobs for the clickstream and commerce studies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storelens.plans.web import (attribution, channels, journeys, kpis, pages, products, refunds, seasonality, traffic,
                                 visitors)
from storelens.sources.catalog import WebTables


def traffic_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    return traffic.traffic_sources(WebTables(spark, base_dir).sessions)


def session_conversion(spark: SparkSession, base_dir: str) -> DataFrame:
    t = WebTables(spark, base_dir)
    return traffic.session_conversion(t.sessions, t.orders)


def weekly_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    return traffic.weekly_sessions(WebTables(spark, base_dir).sessions)


def conversion_by_device(spark: SparkSession, base_dir: str) -> DataFrame:
    t = WebTables(spark, base_dir)
    return traffic.conversion_by_device(t.sessions, t.orders)


def weekly_device_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    return traffic.weekly_device_sessions(WebTables(spark, base_dir).sessions)


def top_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return pages.top_pages(WebTables(spark, base_dir).pageviews)


def entry_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return pages.entry_pages(WebTables(spark, base_dir).pageviews)


def bounce_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return pages.bounce_rate(WebTables(spark, base_dir).pageviews)


def page_first_seen(spark: SparkSession, base_dir: str) -> DataFrame:
    return pages.page_first_seen(WebTables(spark, base_dir).pageviews)


def landing_page_test(spark: SparkSession, base_dir: str) -> DataFrame:
    t = WebTables(spark, base_dir)
    return pages.landing_page_test(t.sessions, t.pageviews)


def landing_page_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    t = WebTables(spark, base_dir)
    return pages.landing_page_trend(t.sessions, t.pageviews)


def conversion_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    t = WebTables(spark, base_dir)
    return pages.conversion_funnel(t.sessions, t.pageviews)


def billing_page_test(spark: SparkSession, base_dir: str) -> DataFrame:
    t = WebTables(spark, base_dir)
    return pages.billing_page_test(t.pageviews, t.orders)


def weekly_channel_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    return channels.weekly_channel_sessions(WebTables(spark, base_dir).sessions)


def channel_mobile_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return channels.channel_mobile_share(WebTables(spark, base_dir).sessions)


def channel_device_conversion(spark: SparkSession, base_dir: str) -> DataFrame:
    t = WebTables(spark, base_dir)
    return channels.channel_device_conversion(t.sessions, t.orders)


def channel_device_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return channels.channel_device_trend(WebTables(spark, base_dir).sessions)


def free_traffic_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return channels.free_traffic_trend(WebTables(spark, base_dir).sessions)


def monthly_seasonality(spark: SparkSession, base_dir: str) -> DataFrame:
    t = WebTables(spark, base_dir)
    return seasonality.monthly_seasonality(t.sessions, t.orders)


def weekly_seasonality(spark: SparkSession, base_dir: str) -> DataFrame:
    t = WebTables(spark, base_dir)
    return seasonality.weekly_seasonality(t.sessions, t.orders)


def hour_weekday_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return seasonality.hour_weekday_profile(WebTables(spark, base_dir).sessions)


def monthly_sales_margin(spark: SparkSession, base_dir: str) -> DataFrame:
    return products.monthly_sales_margin(WebTables(spark, base_dir).orders)


def product_launch_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    t = WebTables(spark, base_dir)
    return products.product_launch_trend(t.sessions, t.orders)


def product_pathing(spark: SparkSession, base_dir: str) -> DataFrame:
    return products.product_pathing(WebTables(spark, base_dir).pageviews)


def pages_after_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct URLs viewed after a product page in the same session."""
    return products.pages_after(WebTables(spark, base_dir).pageviews)


def product_funnel_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return products.product_funnel_counts(WebTables(spark, base_dir).pageviews)


def product_funnel_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    counts = products.product_funnel_counts(WebTables(spark, base_dir).pageviews)
    return products.product_funnel_rates(counts)


def cross_sell_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    t = WebTables(spark, base_dir)
    return products.cross_sell_impact(t.pageviews, t.orders)


def portfolio_pre_post(spark: SparkSession, base_dir: str) -> DataFrame:
    t = WebTables(spark, base_dir)
    return products.portfolio_pre_post(t.sessions, t.orders)


def product_refund_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    t = WebTables(spark, base_dir)
    return products.product_refund_rates(t.items, t.refunds)


def repeat_visit_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return visitors.repeat_visit_distribution(WebTables(spark, base_dir).sessions)


def time_to_repeat(spark: SparkSession, base_dir: str) -> DataFrame:
    return visitors.time_to_repeat(WebTables(spark, base_dir).sessions)


def repeat_channel_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    return visitors.repeat_channel_mix(WebTables(spark, base_dir).sessions)


def new_vs_repeat_value(spark: SparkSession, base_dir: str) -> DataFrame:
    t = WebTables(spark, base_dir)
    return visitors.new_vs_repeat_value(t.sessions, t.orders)


def daily_web_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    t = WebTables(spark, base_dir)
    return kpis.daily_web_kpis(t.sessions, t.pageviews, t.orders)


def weekly_landing_bounce(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.weekly_landing_bounce(WebTables(spark, base_dir).pageviews)


def pages_per_session_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.pages_per_session_histogram(WebTables(spark, base_dir).pageviews)


def approx_daily_visitors(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.approx_daily_visitors(WebTables(spark, base_dir).sessions)


def approx_session_length_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.approx_session_length_quantiles(WebTables(spark, base_dir).pageviews)


def visitor_journey_attribution(spark: SparkSession, base_dir: str) -> DataFrame:
    t = WebTables(spark, base_dir)
    return attribution.visitor_journey_attribution(t.sessions, t.orders)


def channel_credit_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    t = WebTables(spark, base_dir)
    return attribution.channel_credit_summary(
        attribution.visitor_journey_attribution(t.sessions, t.orders))


def weekly_visitor_sketches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct visitors per Sunday-first week and device, from daily sketches."""
    return kpis.weekly_visitors(kpis.daily_visitor_sketches(WebTables(spark, base_dir).sessions))


def product_refund_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    t = WebTables(spark, base_dir)
    return refunds.product_refund_lag(t.items, t.refunds)


def campaign_funnels(spark: SparkSession, base_dir: str) -> DataFrame:
    t = WebTables(spark, base_dir)
    return journeys.campaign_funnels(t.sessions, t.pageviews)


def page_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    return journeys.page_transitions(WebTables(spark, base_dir).pageviews)


def visitor_cohort_value(spark: SparkSession, base_dir: str) -> DataFrame:
    t = WebTables(spark, base_dir)
    return visitors.visitor_cohort_value(t.sessions, t.orders)


def return_survival(spark: SparkSession, base_dir: str) -> DataFrame:
    return visitors.return_survival(WebTables(spark, base_dir).sessions)


def channel_removal_effect(spark: SparkSession, base_dir: str) -> DataFrame:
    t = WebTables(spark, base_dir)
    return attribution.channel_removal_effect(t.sessions, t.orders)


def page_test_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    t = WebTables(spark, base_dir)
    return pages.page_test_intervals(t.sessions, t.pageviews, t.orders)
