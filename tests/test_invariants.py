"""Properties that must hold whatever the data: totals agree, bounds hold, partitioning is irrelevant."""

from __future__ import annotations

from pyspark.sql import functions as F

from oracle import diff, spark_rows
from storelens.plans.web import attribution, kpis
from storelens.sources.catalog import WebTables


def test_daily_and_weekly_totals_agree(spark, sf001):
    t = WebTables(spark, sf001)
    daily = kpis.daily_web_kpis(t.sessions, t.pageviews, t.orders)
    assert daily.where(F.col("bounced") > F.col("sessions")).count() == 0
    assert daily.agg(F.sum("sessions")).first()[0] == t.sessions.select("website_session_id").distinct().count()
    weekly = kpis.weekly_landing_bounce(t.pageviews)
    histogram = kpis.pages_per_session_histogram(t.pageviews)
    sessions_with_views = t.pageviews.select("website_session_id").distinct().count()
    assert weekly.agg(F.sum("sessions")).first()[0] == sessions_with_views
    assert histogram.agg(F.sum("sessions")).first()[0] == sessions_with_views
    assert (weekly.agg(F.sum("bounced")).first()[0]
            == histogram.where(F.col("pages") == 1).select("sessions").first()[0])


def test_results_do_not_depend_on_input_partitioning(spark, odd):
    t = WebTables(spark, odd)
    base = attribution.visitor_journey_attribution(t.sessions, t.orders)
    shuffled = attribution.visitor_journey_attribution(
        t.sessions.repartition(13), t.orders.repartition(3, "primary_product_id"))
    assert diff(spark_rows(base), spark_rows(shuffled)) == ""
    kpi_a = kpis.daily_web_kpis(t.sessions, t.pageviews, t.orders)
    kpi_b = kpis.daily_web_kpis(t.sessions.coalesce(1), t.pageviews.repartition(7), t.orders.repartition(5))
    assert diff(spark_rows(kpi_a), spark_rows(kpi_b)) == ""
