"""Physical plans: the shapes that keep the jobs cheap at scale."""

from __future__ import annotations

from trendlens.operators import ranking
from trendlens.plans import jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_category_join_is_broadcast_and_scan_is_pruned(spark, small):
    text = plan(jobs.engagement_table(spark, small))
    assert "BroadcastHashJoin" in text
    assert "description" not in text.split("ReadSchema")[1].split("\n")[0]


def test_top_n_uses_window_group_limit(spark, small):
    text = plan(ranking.top_engagement(jobs.engagement_table(spark, small), 5))
    assert "WindowGroupLimit" in text


def test_core_jobs_have_no_python_udf(spark, small):
    for df in (jobs.engagement_table(spark, small), jobs.raw_tag_table(spark, small),
               jobs.validate_snapshot_rows(spark, small)):
        text = plan(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_single_country_jobs_push_a_prefix_filter_to_the_scan(spark, small):
    text = plan(jobs.country_top_engagement(spark, small, "US", 10))
    assert "PushedFilters" in text or "StringStartsWith" in text
    assert "StringStartsWith(file_name,US)" in text.replace(" ", "")
