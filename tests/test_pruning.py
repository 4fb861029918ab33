"""Studies give the same answer when session pruning is skipped (large key sets)."""

from __future__ import annotations

import pytest

from oracle import diff, duck_for, duck_rows, spark_rows
from storelens.jobs import web
from storelens.operators import web as web_ops
from storelens.plans.web import channels, pages, products, seasonality, traffic, visitors

CASES = [
    (web.bounce_rate, pages.BOUNCE_RATE_SQL),
    (web.landing_page_test, pages.LANDING_PAGE_TEST_SQL),
    (web.landing_page_trend, pages.LANDING_PAGE_TREND_SQL),
    (web.conversion_funnel, pages.CONVERSION_FUNNEL_SQL),
    (web.product_pathing, products.PRODUCT_PATHING_SQL),
    (web.pages_after_product, products.PAGES_AFTER_PRODUCT_SQL),
    (web.product_funnel_counts, products.PRODUCT_FUNNEL_COUNTS_SQL),
    (web.cross_sell_impact, products.CROSS_SELL_IMPACT_SQL),
    (web.session_conversion, traffic.SESSION_CONVERSION_SQL),
    (web.conversion_by_device, traffic.CONVERSION_BY_DEVICE_SQL),
    (web.monthly_seasonality, seasonality.MONTHLY_SEASONALITY_SQL),
    (web.weekly_seasonality, seasonality.WEEKLY_SEASONALITY_SQL),
    (web.channel_device_conversion, channels.CHANNEL_DEVICE_CONVERSION_SQL),
    (web.product_launch_trend, products.PRODUCT_LAUNCH_TREND_SQL),
    (web.portfolio_pre_post, products.PORTFOLIO_PRE_POST_SQL),
    (web.new_vs_repeat_value, visitors.NEW_VS_REPEAT_VALUE_SQL),
]


def _no_pruning(rows, keys, on, max_broadcast_keys=0):
    return rows


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_same_result_without_pruning(spark, odd, monkeypatch, job, sql):
    monkeypatch.setattr(pages, "prune_to_keys", _no_pruning)
    monkeypatch.setattr(products, "prune_to_keys", _no_pruning)
    monkeypatch.setattr(web_ops, "prune_to_keys", _no_pruning)
    assert diff(spark_rows(job(spark, odd)), duck_rows(duck_for(odd), sql)) == ""
