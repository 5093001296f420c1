"""Physical-plan properties: no Python UDFs, one fact scan where promised, dimensions broadcast, filters pushed."""

from __future__ import annotations

import pytest

from revloom import jobs


@pytest.fixture(scope="module")
def source(data_root):
    return f"{data_root}/sf0.01"


def executed(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [
    "closed_revenue", "rep_scorecard", "sales_velocity", "weighted_open_value", "first_meeting_to_close",
    "classify_questions", "activity_pivot", "search_objects", "period_scorecard", "data_quality_audit",
])
def test_no_python_udf(spark, source, name):
    plan = executed(getattr(jobs, name)(spark, source))
    assert "PythonUDF" not in plan and "EvalPython" not in plan and "MapInPandas" not in plan


@pytest.mark.parametrize("name, table, scans", [
    ("sales_velocity", "deals.parquet", 1),
    ("rep_scorecard", "deals.parquet", 1),
    ("funnel_stage_counts", "contacts.parquet", 1),
    ("win_rate", "deals.parquet", 1),
    ("activity_summary", "engagements.parquet", 1),
    ("activities_by_owner", "engagements.parquet", 1),
    ("discover_properties", "engagements.parquet", 1),
    ("discover_properties", "custom_records.parquet", 1),
])
def test_one_fact_scan(spark, source, name, table, scans):
    plan = executed(getattr(jobs, name)(spark, source))
    assert plan.count(table) == scans


def test_owner_dimension_is_broadcast(spark, source):
    plan = executed(jobs.rep_scorecard(spark, source))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_link_filters_reach_the_scan(spark, source):
    df = jobs.deal_meeting_counts(spark, source)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(to_type,meetings)" in plan and "EqualTo(from_type,deals)" in plan
