"""Report rows carry exactly the section queries' figures; the approximate median meets its rank bound."""

from __future__ import annotations

import math
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from revloom import jobs
from revloom.operators.scope import Scope, utc
from revloom.plans.reports import REPORTS, compare_reports
from revloom.session import run_dir
from revloom.sources.sinks import read_reports
from tests.rows import deal, raw


@pytest.fixture(scope="module")
def source(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def report_rows(spark, source):
    return [r.asDict() for r in jobs.write_reports(spark, source).collect()]


def test_all_reports_written_with_unique_keys(report_rows):
    assert {r["report"] for r in report_rows} == set(REPORTS)
    keys = [(r["report"], r["section"], r["label"], r["currency"], r["metric"]) for r in report_rows]
    assert len(keys) == len(set(keys))


@pytest.mark.parametrize("report, section, key", [
    ("executive", "closed_revenue", ["currency"]),
    ("executive", "win_rate", []),
    ("executive", "open_deal_value", ["currency"]),
    ("executive", "avg_deal_size", ["currency"]),
    ("executive", "sales_velocity", []),
    ("executive", "weighted_open_value", ["currency"]),
    ("pipeline", "sales_cycle_length", []),
    ("revenue", "revenue_by_owner", ["hs_owner_id", "currency"]),
    ("revenue", "closed_revenue", ["currency"]),
    ("closed_lost", "lost_by_rep", ["currency", "hs_owner_id"]),
    ("closed_lost", "lost_totals", ["currency"]),
    ("closed_lost", "lost_data_quality", []),
    ("forecast", "forecast_bucket_totals", ["bucket", "currency"]),
    ("forecast", "forecast_pivot", ["currency", "rep_name"]),
    ("meetings", "meetings_by_rep", ["rep_name"]),
    ("meetings", "meeting_summary", []),
    ("activity", "activity_summary", ["activity_type"]),
    ("funnel", "funnel_stage_counts", ["stage"]),
    ("funnel", "lead_source_breakdown", ["hs_analytics_source"]),
    ("pipeline", "open_value_by_stage", ["pipeline", "dealstage", "currency"]),
    ("team", "rep_scorecard", ["hs_owner_id", "currency"]),
    ("closed_lost", "lost_by_reason", ["currency", "reason"]),
    ("funnel", "funnel_conversion_rates", ["step"]),
    ("activity", "activity_pivot", ["owner_name"]),
    ("meetings", "effort_sinks", ["id"]),
])
def test_section_values_match_their_query(spark, source, report_rows, report, section, key):
    df = getattr(jobs, section)(spark, source)
    numeric = [f.name for f in df.schema.fields
               if f.name not in key and f.dataType.typeName() in ("long", "integer", "double", "boolean")]
    expected = {}
    for row in df.collect():
        label = " / ".join("(none)" if row[k] is None else str(row[k]) for k in key if k != "currency")
        currency = row["currency"] if "currency" in df.columns else ""
        for m in numeric:
            v = row[m]
            expected[(label, currency, m)] = None if v is None else float(v)
    got = {(r["label"], r["currency"], r["metric"]): r["value"]
           for r in report_rows if r["report"] == report and r["section"] == section}
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert (got[k] is None and v is None) or math.isclose(got[k], v, rel_tol=1e-9, abs_tol=1e-9), k


def test_rerunning_one_report_keeps_the_others(spark, source, report_rows):
    jobs.team_report(spark, source)
    table = read_reports(spark, jobs.report_table_path(spark, source))
    assert {r.report for r in table.select("report").distinct().collect()} == set(REPORTS)
    assert table.where(F.col("report") == "team").count() == sum(1 for r in report_rows if r["report"] == "team")


def test_reports_of_one_pipeline_and_quarter(spark):
    source = run_dir(spark, "test_scoped_reports")
    raw(spark, "stage_defs", [{"object_type": "deals", "pipeline_id": p, "pipeline_label": f"{p} sales", "stage_id": "won", "pipeline_order": 1} for p in ("a", "b")]).write.parquet(f"{source}/stage_defs.parquet")
    raw(spark, "owners", []).write.parquet(f"{source}/owners.parquet")
    deals = [deal(1, pipeline="a", amount="10"), deal(2, pipeline="b", amount="20"), deal(3, pipeline="a", amount="40", closedate="2025-09-01")]
    raw(spark, "deals", deals).write.parquet(f"{source}/deals.parquet")
    quarter = Scope(utc(2025, 4, 1), utc(2025, 6, 30, 23, 59, 59), as_of=utc(2025, 7, 1))
    rows = jobs.run_reports(spark, source, ["revenue"], quarter, "A Sales").where("metric = 'total_revenue' AND section = 'closed_revenue'")
    assert [r.value for r in rows.collect()] == [10.0]
    with pytest.raises(ValueError, match="no pipeline"):
        jobs.run_reports(spark, source, ["revenue"], quarter, "c")
    # A report that is empty now leaves nothing of its earlier rows.
    assert jobs.team_report(spark, source).count() > 0
    raw(spark, "deals", []).write.mode("overwrite").parquet(f"{source}/deals.parquet")
    assert jobs.team_report(spark, source).count() == 0


def test_groups_add_up_when_null_keys_are_kept(spark):
    source = run_dir(spark, "test_null_keys")
    raw(spark, "stage_defs", [{"object_type": "deals", "pipeline_id": "a", "pipeline_label": "A", "stage_id": "won", "pipeline_order": 1}]).write.parquet(f"{source}/stage_defs.parquet")
    raw(spark, "owners", []).write.parquet(f"{source}/owners.parquet")
    raw(spark, "associations", []).write.parquet(f"{source}/associations.parquet")
    lost, opened = {"hs_is_closed_won": "false"}, {"hs_is_closed": "false", "hs_is_closed_won": "false"}
    raw(spark, "deals", [
        deal(1, amount="10"), deal(2, amount="20", hs_owner_id=None), deal(3, amount="5", hs_owner_id=None, **lost), deal(4, amount="7", **lost),
        deal(5, amount="3", pipeline=None, hs_owner_id=None, **opened),
    ]).write.parquet(f"{source}/deals.parquet")
    rows = jobs.run_reports(spark, source, ["pipeline", "revenue", "team", "closed_lost"], keep_null_keys=True).collect()
    got = {(r.section, r.label, r.metric): r.value for r in rows if r.report != "pipeline" or r.section == "open_value_by_stage"}
    assert (got["revenue_by_owner", "1", "total_revenue"], got["revenue_by_owner", "(none)", "total_revenue"]) == (10.0, 20.0)
    assert (got["lost_by_rep", "1", "lost_value"], got["lost_by_rep", "(none)", "lost_value"]) == (7.0, 5.0)
    assert (got["rep_scorecard", "(none)", "closed_won_revenue"], got["rep_scorecard", "(none)", "open_pipeline"]) == (20.0, 3.0)
    assert got["open_value_by_stage", "(none) / closedwon", "total_value"] == 3.0
    assert (got["closed_revenue", "", "total_revenue"], got["lost_totals", "", "total_lost_value"]) == (30.0, 12.0)
    with pytest.raises(ValueError, match="no pipeline"):
        jobs.run_reports(spark, source, ["team"], pipeline="unknown")
    assert not Path(jobs.report_table_path(spark, source, pipeline="unknown")).exists()


def test_periods_side_by_side(spark):
    schema = "report string, section string, label string, currency string, metric string, value double"
    before = spark.createDataFrame([("r", "s", None, "USD", "m", 4.0), ("r", "s", "gone", "USD", "m", 1.0), ("r", "s", "zero", "USD", "m", 0.0)], schema)
    after = spark.createDataFrame([("r", "s", None, "USD", "m", 5.0), ("r", "s", "new", "USD", "m", 2.0), ("r", "s", "zero", "USD", "m", 2.0)], schema)
    got = {r.label: tuple(r)[5:] for r in compare_reports(before, after).collect()}
    assert got == {None: (4.0, 5.0, 125.0), "gone": (1.0, None, None), "new": (None, 2.0, None), "zero": (0.0, 2.0, None)}


def test_two_periods_share_their_inputs(spark, source):
    def written() -> set[Path]:
        return set(Path(run_dir(spark, "report_inputs")).parent.glob("*"))

    before = written()
    assert jobs.compare_periods(spark, source).count() > 0
    assert len(written() - before) == 1


def test_approximate_median_within_rank_bound(spark, source):
    exact = jobs.first_meeting_to_close(spark, source).where(F.col("days_to_close").isNotNull()).collect()
    approx = jobs.approx_meeting_to_close_median(spark, source).collect()[0]
    for won, med, n in ((True, approx.median_days_won, approx.won_values), (False, approx.median_days_lost, approx.lost_values)):
        values = sorted(r.days_to_close for r in exact if r.is_won == won)
        assert n == len(values)
        if n == 0:
            assert med == 0.0
            continue
        ranks = [i + 1 for i, v in enumerate(values) if v == med]
        assert ranks and min(abs(r - (n + 1) / 2) for r in ranks) <= 0.01 * n + 0.5
