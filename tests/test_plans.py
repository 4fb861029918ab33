"""Physical plans stay on the JVM and never pair rows wholesale.

No Python evaluation nodes, no Cartesian products or nested-loop joins, no
window without a partition key, and the study windows reach the Parquet scan
as pushed filters.
"""

from __future__ import annotations

import re

import pytest

from storelens.jobs import loads, streams, web
from test_oracles import CASES

WRITING = {loads, streams}
LAZY = [job for job, _ in CASES
        if job.__module__ not in {m.__name__ for m in WRITING} and job.__name__ != "survey_published"]
LAZY += [web.visitor_journey_attribution, web.approx_daily_visitors, web.approx_session_length_quantiles,
         web.channel_credit_summary, web.weekly_visitor_sketches]

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", LAZY, ids=[j.__name__ for j in LAZY])
def test_plan_has_no_forbidden_nodes(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for node in FORBIDDEN:
        assert node not in plan, node
    for spec in re.findall(r"windowspecdefinition\(([^,)]*)", plan):
        unpartitioned = " ASC " in f"{spec} " or " DESC " in f"{spec} "
        # the only window without a key runs over one row per partition (row numbering offsets)
        # and the one that looks up the first row of the next slice, which has one row per slice
        per_part = spec.startswith("_part#") or re.search(rf"lead\(_first#.*?\) windowspecdefinition\({re.escape(spec)}", plan)
        assert not unpartitioned or per_part, f"window without a partition key: {spec}"


@pytest.mark.parametrize("job,table", [
    (web.session_conversion, "website_sessions"),
    (web.new_vs_repeat_value, "website_sessions"),
    (web.product_refund_rates, "order_items"),
    (web.top_pages, "website_pageviews"),
])
def test_time_window_is_pushed_to_the_scan(spark, sf001, job, table):
    plan = _plan(job(spark, sf001))
    scans = [line for line in plan.split("\n") if "FileScan" in line and f"{table}.parquet" in line]
    assert scans
    assert any(re.search(r"PushedFilters: \[[^\]]*created_at", s) for s in scans)


def _ancestors(plan: str, marker: str) -> list[str]:
    """The plan lines above the first line holding ``marker``, nearest ancestor first."""
    lines = plan.split("\n")
    at = next(k for k, line in enumerate(lines) if marker in line)

    def depth(line: str) -> int:
        return len(line) - len(line.lstrip(" :+-"))

    out, level = [], depth(lines[at])
    for line in reversed(lines[:at]):
        if depth(line) < level:
            out.append(line)
            level = depth(line)
    return out


@pytest.mark.parametrize("job", [
    web.conversion_by_device, web.monthly_seasonality, web.new_vs_repeat_value, web.billing_page_test,
    web.cross_sell_impact])
def test_orders_are_pruned_to_the_study_before_their_first_shuffle(spark, sf001, job):
    ancestors = _ancestors(_plan(job(spark, sf001)), "web_orders.parquet")
    first_shuffle = next(k for k, line in enumerate(ancestors) if "Exchange" in line)
    assert any("BroadcastHashJoin" in line and "LeftSemi" in line for line in ancestors[:first_shuffle])


@pytest.mark.parametrize("job", [web.repeat_visit_distribution, web.time_to_repeat])
def test_repeat_visits_read_the_sessions_once_at_most(spark, sf001, job):
    # The running totals are checkpointed, so what is left to read is not the table itself.
    assert _plan(job(spark, sf001)).count("website_sessions.parquet") <= 1


def test_weekly_bounces_need_no_distinct_count(spark, sf001):
    plan = _plan(web.weekly_landing_bounce(spark, sf001))
    assert "website_pageviews.parquet" in plan and "distinct" not in plan.lower()


@pytest.mark.parametrize("job,scans", [(web.billing_page_test, 0), (web.landing_page_test, 2)])
def test_page_tests_find_their_sessions_once(spark, sf001, job, scans):
    # The sessions are checkpointed. What is left is the landing test's bounces, and its variant's first view.
    assert _plan(job(spark, sf001)).count("website_pageviews.parquet") == scans
