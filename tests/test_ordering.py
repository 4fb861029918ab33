"""Sorted outputs come back in their stated order (the SQL comparison ignores order)."""

from __future__ import annotations

import pytest

from storelens.jobs import reports, web

CASES = [
    (web.traffic_sources, lambda r: (-r.sessions,)),
    (web.top_pages, lambda r: (-r.pageviews,)),
    (web.repeat_channel_mix, lambda r: (-r.repeat_sessions, r.channel_group)),
    (reports.industry_headcount, lambda r: (r.avg_employees is not None, r.avg_employees or 0)),
    (reports.industry_revenue, lambda r: (-r.avg_revenue,)),
    (reports.titles_alphabetical, lambda r: (r.title is None, r.title or "", r.show_id)),
    (reports.artist_popularity, lambda r: (-r.avg_popularity, r.artist_name)),
]


@pytest.mark.parametrize("job,key", CASES, ids=[j.__name__ for j, _ in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_rows_come_sorted(spark, request, folder, job, key):
    rows = job(spark, request.getfixturevalue(folder)).collect()
    assert [key(r) for r in rows] == sorted(key(r) for r in rows)
