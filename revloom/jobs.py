"""Ready-made jobs: each takes ``(spark, source_dir)`` and returns a DataFrame.

``source_dir`` holds the raw CRM exports as ``<table>.parquet``.  Each job
conforms what it reads inside its own plan, so only the columns it needs are
scanned.  The jobs use one reporting scope, ``STANDARD_SCOPE`` (calendar 2025
in UTC, reported as of 2025-12-15), and the example parameters below; call
the operators in ``revloom.plans`` and ``revloom.operators`` directly for
other scopes and parameters.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revloom.operators import filters as flt
from revloom.operators import enrich, links, search
from revloom.operators import periods
from revloom.operators.scope import Scope, utc
from revloom.plans import accounts, activity, deal_metrics, forecast, funnel, history, lost, meetings, responses, revenue, targets, team
from revloom.sources.tables import CrmTables

STANDARD_SCOPE = Scope.calendar_year(2025, as_of=utc(2025, 12, 15))

# Example parameters of the single-purpose jobs.
EXAMPLE_STAGE = "discovery"
EXAMPLE_OWNER = "41000137"
EXAMPLE_LIFECYCLE_STAGE = "lead"
EXAMPLE_SOURCE = "ORGANIC_SEARCH"
EXAMPLE_INDUSTRY = "COMPUTER_SOFTWARE"
EXAMPLE_PIPELINE_TEXT = "partner "
EXAMPLE_PIPELINE = "renewals"
EXAMPLE_QUARTERS = ["q1-2025", "q2-2025", "q3-2025"]
EXAMPLE_LINK_TARGET = "contacts"
EXAMPLE_CUSTOM_TYPE = "2-4410001"
# Declared properties of the example custom type, in output column order.
EXAMPLE_CUSTOM_PROPERTIES = ["subscription_name", "plan", "seats", "renewal_date", "status"]
EXAMPLE_PERIOD_NAMES = ["mtd", "last_month", "Jun", "q4", "q1-2024", "45d", "3m", "soon"]
WIN_SCORES_AS_OF = utc(2025, 7, 1)
EXAMPLE_SEARCH = [
    [search.Filter("pipeline", "EQ", "default"), search.Filter("amount", "GTE", 10000)],
    [search.Filter("dealstage", "IN", ["closedwon", "7741207"])],
    [search.Filter("closed_lost_reason", "CONTAINS_TOKEN", "price")],
]


def tables(spark: SparkSession, source: str) -> CrmTables:
    return CrmTables.from_exports(spark, source)


# ---- typed tables and dimensions -------------------------------------------------

def load_owners(spark: SparkSession, source: str) -> DataFrame:
    return tables(spark, source).owners


def load_stages(spark: SparkSession, source: str) -> DataFrame:
    return tables(spark, source).stages


# ---- filters ------------------------------------------------------------------------

def open_deals(spark: SparkSession, source: str) -> DataFrame:
    d = tables(spark, source).deals
    return flt.open_deals(d).select("id", "amount", "currency", "dealstage", "pipeline", "hs_owner_id", "closedate")


def closed_deals(spark: SparkSession, source: str) -> DataFrame:
    d = tables(spark, source).deals
    return flt.closed_deals(d, STANDARD_SCOPE).select(
        "id", "amount", "currency", "is_won", "closedate", "createdate", "hs_owner_id", "pipeline"
    )


def won_deals(spark: SparkSession, source: str) -> DataFrame:
    d = tables(spark, source).deals
    return flt.won_deals(d, STANDARD_SCOPE).select(
        "id", "amount", "currency", "closedate", "createdate", "hs_owner_id", "pipeline"
    )


def lost_deals(spark: SparkSession, source: str) -> DataFrame:
    d = tables(spark, source).deals
    return flt.lost_deals(d, STANDARD_SCOPE).select(
        "id", "amount", "currency", "closedate", "hs_owner_id", "closed_lost_reason", "dealname"
    )


def search_in_period(spark: SparkSession, source: str) -> DataFrame:
    d = tables(spark, source).deals
    return flt.search_in_period(d, STANDARD_SCOPE, "createdate").select("id", "createdate")


def deals_by_stage(spark: SparkSession, source: str) -> DataFrame:
    return flt.deals_by_stage(tables(spark, source).deals, EXAMPLE_STAGE).select("id", "dealstage", "pipeline")


def deals_by_owner(spark: SparkSession, source: str) -> DataFrame:
    d = tables(spark, source).deals
    return flt.deals_by_owner(d, EXAMPLE_OWNER, STANDARD_SCOPE).select("id", "hs_owner_id", "createdate")


def contacts_by_lifecycle(spark: SparkSession, source: str) -> DataFrame:
    c = tables(spark, source).contacts
    return flt.contacts_by_lifecycle(c, EXAMPLE_LIFECYCLE_STAGE, STANDARD_SCOPE).select("id", "lifecyclestage", "createdate")


def contacts_by_source(spark: SparkSession, source: str) -> DataFrame:
    c = tables(spark, source).contacts
    return flt.contacts_by_source(c, EXAMPLE_SOURCE, STANDARD_SCOPE).select("id", "hs_analytics_source", "createdate")


def new_contacts(spark: SparkSession, source: str) -> DataFrame:
    c = tables(spark, source).contacts
    return flt.new_contacts(c, STANDARD_SCOPE).select("id", "createdate", "lifecyclestage", "hs_analytics_source")


def companies_by_industry(spark: SparkSession, source: str) -> DataFrame:
    c = tables(spark, source).companies
    return flt.companies_by_industry(c, EXAMPLE_INDUSTRY).select("id", "name", "industry")


def new_companies(spark: SparkSession, source: str) -> DataFrame:
    c = tables(spark, source).companies
    return flt.new_companies(c, STANDARD_SCOPE).select("id", "name", "createdate")


def stale_open_deals(spark: SparkSession, source: str) -> DataFrame:
    d = tables(spark, source).deals
    return flt.stale_open_deals(d, STANDARD_SCOPE.as_of).select("id", "closedate", "hs_owner_id", "amount", "currency")


def activities_in_period(spark: SparkSession, source: str) -> DataFrame:
    return flt.activities_in_period(tables(spark, source).engagements, STANDARD_SCOPE)


def scope_to_sales_process(spark: SparkSession, source: str) -> DataFrame:
    t = tables(spark, source)
    return flt.scope_to_pipeline(t.deals, t.stages, EXAMPLE_PIPELINE_TEXT).select("id", "pipeline")


def search_objects(spark: SparkSession, source: str) -> DataFrame:
    return search.search_objects(tables(spark, source).deals, EXAMPLE_SEARCH)


def count_objects(spark: SparkSession, source: str) -> DataFrame:
    return search.count_objects(tables(spark, source).deals, EXAMPLE_SEARCH)


def tag_periods(spark: SparkSession, source: str) -> DataFrame:
    d = tables(spark, source).deals
    won = d.where((F.col("is_closed") == F.lit(True)) & F.col("is_won")).select("id", "closedate")
    bounds = periods.period_bounds(spark, EXAMPLE_PERIOD_NAMES, STANDARD_SCOPE.as_of)
    return periods.tag_periods(won, bounds).select("period_name", "period_start", "period_end", "id")


# ---- joins and links ------------------------------------------------------------------

def with_owner_name(spark: SparkSession, source: str) -> DataFrame:
    t = tables(spark, source)
    return enrich.with_owner_name(t.deals.select("id", "hs_owner_id"), t.owners, "unassigned")


def with_stage_label(spark: SparkSession, source: str) -> DataFrame:
    t = tables(spark, source)
    return enrich.with_stage_label(t.deals.select("id", "pipeline", "dealstage"), t.stages)


def with_stage_probability(spark: SparkSession, source: str) -> DataFrame:
    t = tables(spark, source)
    return enrich.with_stage_probability(t.deals.select("id", "dealstage"), t.stages, 0.5)


def with_stage_outcome(spark: SparkSession, source: str) -> DataFrame:
    t = tables(spark, source)
    return enrich.with_stage_outcome(t.deals.select("id", "pipeline", "dealstage"), t.stages)


def associated_ids(spark: SparkSession, source: str) -> DataFrame:
    t = tables(spark, source)
    return links.associated_ids(t.deals, t.associations, EXAMPLE_LINK_TARGET)


def ghost_deals(spark: SparkSession, source: str) -> DataFrame:
    t = tables(spark, source)
    return lost.ghost_deals(t.deals, t.associations, STANDARD_SCOPE)


def deal_meeting_counts(spark: SparkSession, source: str) -> DataFrame:
    t = tables(spark, source)
    return meetings.deal_meeting_counts(t.deals, t.associations, STANDARD_SCOPE)


def first_meeting_to_close(spark: SparkSession, source: str) -> DataFrame:
    t = tables(spark, source)
    return meetings.first_meeting_to_close(t.deals, t.associations, t.engagements, STANDARD_SCOPE)


# ---- pipeline and revenue --------------------------------------------------------------

def primary_currency(spark: SparkSession, source: str) -> DataFrame:
    return deal_metrics.avg_deal_size(tables(spark, source).deals, STANDARD_SCOPE).select(
        "currency", "deal_count", "is_primary"
    )


def open_deal_value(spark: SparkSession, source: str) -> DataFrame:
    return deal_metrics.open_deal_value(tables(spark, source).deals)


def open_value_by_stage(spark: SparkSession, source: str) -> DataFrame:
    t = tables(spark, source)
    return deal_metrics.open_value_by_stage(t.deals, t.stages)


def win_rate(spark: SparkSession, source: str) -> DataFrame:
    return deal_metrics.win_rate(tables(spark, source).deals, STANDARD_SCOPE)


def avg_deal_size(spark: SparkSession, source: str) -> DataFrame:
    return deal_metrics.avg_deal_size(tables(spark, source).deals, STANDARD_SCOPE)


def sales_cycle_length(spark: SparkSession, source: str) -> DataFrame:
    return deal_metrics.sales_cycle_length(tables(spark, source).deals, STANDARD_SCOPE)


def sales_velocity(spark: SparkSession, source: str) -> DataFrame:
    return deal_metrics.sales_velocity(tables(spark, source).deals, STANDARD_SCOPE)


def closed_revenue(spark: SparkSession, source: str) -> DataFrame:
    return revenue.closed_revenue(tables(spark, source).deals, STANDARD_SCOPE)


def revenue_by_owner(spark: SparkSession, source: str) -> DataFrame:
    t = tables(spark, source)
    return revenue.revenue_by_owner(t.deals, t.owners, STANDARD_SCOPE)


def revenue_by_sales_process(spark: SparkSession, source: str) -> DataFrame:
    return revenue.revenue_by_pipeline(tables(spark, source).deals, STANDARD_SCOPE)


def recurring_revenue(spark: SparkSession, source: str) -> DataFrame:
    return revenue.recurring_revenue(tables(spark, source).deals, STANDARD_SCOPE)


def monthly_revenue_trend(spark: SparkSession, source: str) -> DataFrame:
    return revenue.monthly_revenue_trend(tables(spark, source).deals, STANDARD_SCOPE)


def period_revenue(spark: SparkSession, source: str) -> DataFrame:
    d = tables(spark, source).deals
    return revenue.period_revenue(spark, d, EXAMPLE_PERIOD_NAMES, STANDARD_SCOPE.as_of)


def format_money(spark: SparkSession, source: str) -> DataFrame:
    from revloom.functions.money import format_money as money_text

    rev = revenue.closed_revenue(tables(spark, source).deals, STANDARD_SCOPE)
    return rev.select("currency", "total_revenue", money_text("total_revenue", "currency").alias("display"))


# ---- forecast ----------------------------------------------------------------------------

def weighted_open_value(spark: SparkSession, source: str) -> DataFrame:
    t = tables(spark, source)
    return forecast.weighted_open_value(t.deals, t.stages, 0.5)


def forecast_by_category(spark: SparkSession, source: str) -> DataFrame:
    return forecast.forecast_by_category(tables(spark, source).deals)


def assign_forecast_buckets(spark: SparkSession, source: str) -> DataFrame:
    t = tables(spark, source)
    return forecast.assign_forecast_buckets(t.deals, t.stages, t.owners, STANDARD_SCOPE)


def forecast_buckets_by_rep(spark: SparkSession, source: str) -> DataFrame:
    return forecast.forecast_buckets_by_rep(assign_forecast_buckets(spark, source))


def forecast_bucket_totals(spark: SparkSession, source: str) -> DataFrame:
    return forecast.forecast_bucket_totals(assign_forecast_buckets(spark, source))


def forecast_pivot(spark: SparkSession, source: str) -> DataFrame:
    return forecast.forecast_pivot(forecast_buckets_by_rep(spark, source))


# ---- team and lost deals -------------------------------------------------------------------

def rep_scorecard(spark: SparkSession, source: str) -> DataFrame:
    t = tables(spark, source)
    return team.rep_scorecard(t.deals, t.owners, STANDARD_SCOPE)


def period_scorecard(spark: SparkSession, source: str) -> DataFrame:
    t = tables(spark, source)
    return team.period_scorecard(spark, t.deals, t.owners, EXAMPLE_PERIOD_NAMES, STANDARD_SCOPE.as_of)


def lost_by_rep(spark: SparkSession, source: str) -> DataFrame:
    t = tables(spark, source)
    return lost.lost_by_rep(t.deals, t.owners, STANDARD_SCOPE)


def lost_by_reason(spark: SparkSession, source: str) -> DataFrame:
    return lost.lost_by_reason(tables(spark, source).deals, STANDARD_SCOPE)


def lost_totals(spark: SparkSession, source: str) -> DataFrame:
    return lost.lost_totals(tables(spark, source).deals, STANDARD_SCOPE)


def lost_data_quality(spark: SparkSession, source: str) -> DataFrame:
    t = tables(spark, source)
    return lost.lost_data_quality(t.deals, t.associations, STANDARD_SCOPE)


# ---- funnel ----------------------------------------------------------------------------------

def funnel_stage_counts(spark: SparkSession, source: str) -> DataFrame:
    return funnel.funnel_stage_counts(tables(spark, source).contacts, STANDARD_SCOPE)


def funnel_conversion_rates(spark: SparkSession, source: str) -> DataFrame:
    return funnel.funnel_conversion_rates(funnel_stage_counts(spark, source))


def funnel_shape(spark: SparkSession, source: str) -> DataFrame:
    return funnel.funnel_shape(funnel_stage_counts(spark, source))


def lead_source_breakdown(spark: SparkSession, source: str) -> DataFrame:
    return funnel.lead_source_breakdown(tables(spark, source).contacts, STANDARD_SCOPE)


# ---- activity and meetings --------------------------------------------------------------------

def activity_summary(spark: SparkSession, source: str) -> DataFrame:
    return activity.activity_summary(activity.activity_counts(tables(spark, source).engagements, STANDARD_SCOPE))


def activities_by_owner(spark: SparkSession, source: str) -> DataFrame:
    t = tables(spark, source)
    return activity.activities_by_owner(activity.activity_counts(t.engagements, STANDARD_SCOPE), t.owners)


def activity_pivot(spark: SparkSession, source: str) -> DataFrame:
    return activity.activity_pivot(activities_by_owner(spark, source))


def meetings_by_rep(spark: SparkSession, source: str) -> DataFrame:
    t = tables(spark, source)
    return meetings.meetings_by_rep(t.deals, t.associations, t.owners, STANDARD_SCOPE)


def meeting_summary(spark: SparkSession, source: str) -> DataFrame:
    """The per-deal meeting frame is written once, since the exact medians read it twice."""
    t = tables(spark, source)
    frame = meetings.closed_deal_meetings(t.deals, t.associations, t.engagements, STANDARD_SCOPE)
    return meetings.meeting_summary_from_frame(_written(spark, "meeting_summary", frame))


def approx_meeting_to_close_median(spark: SparkSession, source: str) -> DataFrame:
    t = tables(spark, source)
    return meetings.approx_meeting_to_close_median(t.deals, t.associations, t.engagements, STANDARD_SCOPE)


def effort_sinks(spark: SparkSession, source: str) -> DataFrame:
    t = tables(spark, source)
    return meetings.effort_sinks(t.deals, t.associations, t.owners, STANDARD_SCOPE, 10)


# ---- typed tables written by the conform jobs -----------------------------------------------

def _written(spark: SparkSession, job: str, df: DataFrame, sort_by: list[str] | None = None) -> DataFrame:
    from revloom.session import run_dir
    from revloom.sources.sinks import write_table

    return write_table(df, f"{run_dir(spark, job)}/table", sort_by=sort_by)


def conform_deals(spark: SparkSession, source: str) -> DataFrame:
    return _written(spark, "conform_deals", tables(spark, source).deals, ["closedate"])


def conform_contacts(spark: SparkSession, source: str) -> DataFrame:
    return _written(spark, "conform_contacts", tables(spark, source).contacts, ["createdate"])


def conform_companies(spark: SparkSession, source: str) -> DataFrame:
    return _written(spark, "conform_companies", tables(spark, source).companies, ["createdate"])


def conform_engagements(spark: SparkSession, source: str) -> DataFrame:
    return _written(spark, "conform_engagements", tables(spark, source).engagements, ["activity_type"])


# ---- catalog and custom objects -------------------------------------------------------------

def custom_objects(spark: SparkSession, source: str) -> DataFrame:
    from revloom.sources.custom import custom_objects as records_of

    t = tables(spark, source)
    return records_of(t.raw("custom_records"), EXAMPLE_CUSTOM_TYPE, EXAMPLE_CUSTOM_PROPERTIES, STANDARD_SCOPE)


def discover_properties(spark: SparkSession, source: str) -> DataFrame:
    from revloom.sources.catalog import discover_properties as profile

    t = tables(spark, source)
    return profile(t.raw("deals"), t.raw("contacts"), t.raw("companies"), t.raw("engagements"),
                   t.raw("custom_records"), t.raw("property_defs"))


def catalog_summary(spark: SparkSession, source: str, refresh: bool = True) -> DataFrame:
    """The catalog summary over dimension tables written under the shared folder.

    The owner, stage and property dimensions are (re)written when ``refresh``
    is set or when none were written before for this source.
    """
    import hashlib

    from pyspark.sql.utils import AnalysisException

    from revloom.session import shared_dir
    from revloom.sources.catalog import catalog_summary as summarise
    from revloom.sources.sinks import write_table

    t = tables(spark, source)
    root = f"{shared_dir(spark)}/revloom/catalog/{hashlib.sha1(source.encode()).hexdigest()[:12]}"
    dims = {}
    for name, build in (("owners", lambda: t.owners), ("stages", lambda: t.stages),
                        ("properties", lambda: t.raw("property_defs"))):
        path = f"{root}/{name}"
        if not refresh:
            try:
                dims[name] = spark.read.parquet(path)
                continue
            except AnalysisException:
                pass
        dims[name] = write_table(build(), path)
    return summarise(dims["properties"], dims["stages"], dims["owners"], t.associations)


def data_quality_audit(spark: SparkSession, source: str) -> DataFrame:
    from revloom.plans.quality import data_quality_audit as audit

    t = tables(spark, source)
    return audit(t.raw("deals"), t.associations, t.owners, t.stages, STANDARD_SCOPE)


# ---- change feed and streams ------------------------------------------------------------------

def merge_deal_updates(spark: SparkSession, source: str) -> DataFrame:
    """The current deals table, written after the feed was merged."""
    from revloom.session import run_dir
    from revloom.streaming.deal_updates import merge_deal_updates as merge

    t = tables(spark, source)
    return _written(spark, "current_deals", merge(spark, t.raw("deals"), t.raw("deal_updates"), run_dir(spark, "merge_deal_updates")))


def stream_deal_updates(spark: SparkSession, source: str) -> DataFrame:
    """The current deals table, written after the stream has caught up."""
    from revloom.session import run_dir
    from revloom.streaming.deal_updates import stream_deal_updates as stream

    t = tables(spark, source)
    current = stream(spark, t.raw("deals"), f"{t.path}/deal_updates.parquet", run_dir(spark, "stream_deal_updates"))
    return _written(spark, "current_deals", current)


def streaming_activity_counts(spark: SparkSession, source: str) -> DataFrame:
    from revloom.session import run_dir
    from revloom.streaming.activity_counts import streaming_activity_counts as counts

    t = tables(spark, source)
    return counts(spark, f"{t.path}/engagements.parquet", run_dir(spark, "streaming_activity_counts"))


# ---- reports and questions --------------------------------------------------------------------

def report_table_path(spark: SparkSession, source: str, scope: Scope = STANDARD_SCOPE, pipeline: str | None = None,
                      keep_null_keys: bool = False) -> str:
    """The shared report table of one source, period and pipeline, partitioned by report."""
    from revloom.session import shared_dir

    named = hashlib.sha256(repr((source.rstrip("/"), scope, pipeline, keep_null_keys)).encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/revloom/report_table/{named}"


def report_inputs(spark: SparkSession, source: str, reports: list[str] | None = None, pipeline: str | None = None) -> CrmTables:
    """The tables that the given reports (all nine by default) read, for any number of periods.

    Fact tables that several of them scan are conformed and written once.  ``pipeline`` limits all deals to one sales process
    by its name; a name that none has is an error, raised before anything is written.
    """
    from revloom.plans.reports import REPORTS
    from revloom.session import run_dir
    from revloom.sources.tables import REPORT_FIELDS, materialize, tables_to_write

    t = tables(spark, source)
    if pipeline:
        t.deals = flt.scope_to_pipeline(t.deals, t.stages, pipeline, strict=True)
    names = tables_to_write(reports or REPORTS)
    for name in set(names) & set(REPORT_FIELDS):
        setattr(t, name, getattr(t, name).select(*REPORT_FIELDS[name]))
    return materialize(t, run_dir(spark, "report_inputs"), names)


def run_reports(spark: SparkSession, source: str, reports: list[str] | None = None, scope: Scope = STANDARD_SCOPE,
                pipeline: str | None = None, keep_null_keys: bool = False, inputs: CrmTables | None = None) -> DataFrame:
    """Compute the given reports (all nine by default), write them to the report table and read them back.

    ``pipeline`` limits all deals to one sales process by its name.  ``inputs`` are its ``report_inputs``, if there are any yet;
    runs for several periods share them.  ``keep_null_keys`` gives records without an owner, stage or source groups of their own.
    The result reads the table as this run left it: read it before the same reports run again for the same scope, which replaces
    the files.
    """
    from revloom.plans.reports import REPORTS, all_report_rows
    from revloom.sources.sinks import read_reports, write_reports

    reports = reports or REPORTS
    typed = inputs or report_inputs(spark, source, reports, pipeline)
    path = report_table_path(spark, source, scope, pipeline, keep_null_keys)
    write_reports(all_report_rows(typed, scope, reports, keep_null_keys), path, reports)
    return read_reports(spark, path, reports)


def scoped_reports(spark: SparkSession, source: str) -> DataFrame:
    """All nine reports for one named pipeline and quarter, with groups that add up to the totals."""
    scope = periods.named_scope(spark, EXAMPLE_QUARTERS[-1], STANDARD_SCOPE.as_of)
    return run_reports(spark, source, scope=scope, pipeline=EXAMPLE_PIPELINE, keep_null_keys=True)


def compare_periods(spark: SparkSession, source: str) -> DataFrame:
    """Every figure of all nine reports in two quarters, side by side."""
    from revloom.plans.reports import compare_reports

    inputs = report_inputs(spark, source)
    before, after = (
        run_reports(spark, source, scope=periods.named_scope(spark, name, STANDARD_SCOPE.as_of), inputs=inputs) for name in EXAMPLE_QUARTERS[:2]
    )
    return compare_reports(before, after)


def executive_report(spark: SparkSession, source: str) -> DataFrame:
    return run_reports(spark, source, ["executive"])


def open_deals_report(spark: SparkSession, source: str) -> DataFrame:
    return run_reports(spark, source, ["pipeline"])


def revenue_report(spark: SparkSession, source: str) -> DataFrame:
    return run_reports(spark, source, ["revenue"])


def funnel_report(spark: SparkSession, source: str) -> DataFrame:
    return run_reports(spark, source, ["funnel"])


def team_report(spark: SparkSession, source: str) -> DataFrame:
    return run_reports(spark, source, ["team"])


def closed_lost_report(spark: SparkSession, source: str) -> DataFrame:
    return run_reports(spark, source, ["closed_lost"])


def forecast_report(spark: SparkSession, source: str) -> DataFrame:
    return run_reports(spark, source, ["forecast"])


def meetings_report(spark: SparkSession, source: str) -> DataFrame:
    return run_reports(spark, source, ["meetings"])


def activity_report(spark: SparkSession, source: str) -> DataFrame:
    return run_reports(spark, source, ["activity"])


def write_reports(spark: SparkSession, source: str) -> DataFrame:
    return run_reports(spark, source)


def classify_questions(spark: SparkSession, source: str) -> DataFrame:
    from revloom.plans.questions import classify_questions as classify

    t = tables(spark, source)
    return classify(t.raw("questions"), t.raw("question_terms"))


def answer_questions(spark: SparkSession, source: str) -> DataFrame:
    """One answer per question.  Only the reports that some question needs are computed (at most ten names are collected)."""
    from revloom.plans.questions import RETENTION, retention_rows, with_headline
    from revloom.plans.questions import answer_questions as answer
    from revloom.sources.sinks import REPORT_SCHEMA

    classified = classify_questions(spark, source)
    needed = {r.report for r in with_headline(classified).select("headline.report").na.drop().distinct().collect()}
    reports = sorted(needed - {RETENTION})
    rows = run_reports(spark, source, reports) if reports else spark.createDataFrame([], REPORT_SCHEMA)
    if RETENTION in needed:
        rows = rows.unionByName(retention_rows(net_revenue_retention(spark, source)))
    return answer(classified, rows)


# ---- further analyses of the same tables ------------------------------------------------------

def lifecycle_stage_durations(spark: SparkSession, source: str) -> DataFrame:
    return funnel.lifecycle_stage_durations(tables(spark, source).contacts, STANDARD_SCOPE)


def deal_activity_counts(spark: SparkSession, source: str) -> DataFrame:
    t = tables(spark, source)
    return activity.deal_activity_counts(flt.closed_deals(t.deals, STANDARD_SCOPE), t.associations)


def sales_cycle_by_rep(spark: SparkSession, source: str) -> DataFrame:
    t = tables(spark, source)
    return deal_metrics.sales_cycle_by_rep(t.deals, t.owners, STANDARD_SCOPE)


def deals_created_trend(spark: SparkSession, source: str) -> DataFrame:
    return deal_metrics.deals_created_trend(tables(spark, source).deals, STANDARD_SCOPE)


def revenue_by_lead_source(spark: SparkSession, source: str) -> DataFrame:
    t = tables(spark, source)
    return revenue.revenue_by_lead_source(t.deals, t.associations, t.contacts, STANDARD_SCOPE)


def quota_attainment(spark: SparkSession, source: str) -> DataFrame:
    t = tables(spark, source)
    return targets.quota_attainment(t.raw("quotas"), t.deals, t.owners)


def net_revenue_retention(spark: SparkSession, source: str) -> DataFrame:
    return targets.net_revenue_retention(tables(spark, source).raw("account_mrr"), 2025)


def retention_cohorts(spark: SparkSession, source: str) -> DataFrame:
    return targets.retention_cohorts(tables(spark, source).raw("account_mrr"))


# ---- accounts ---------------------------------------------------------------------------------

def account_engagement(spark: SparkSession, source: str) -> DataFrame:
    t = tables(spark, source)
    return accounts.account_engagement(t.companies, t.deals, t.engagements, t.associations, STANDARD_SCOPE.as_of)


def duplicate_companies(spark: SparkSession, source: str) -> DataFrame:
    return accounts.duplicate_companies(tables(spark, source).companies)


# ---- stage history and response times ---------------------------------------------------------

def deal_stage_history(spark: SparkSession, source: str) -> DataFrame:
    t = tables(spark, source)
    return history.stage_progress(t.raw("deal_stage_history"), t.stages)


def forecast_accuracy(spark: SparkSession, source: str) -> DataFrame:
    t = tables(spark, source)
    return history.forecast_accuracy(t.raw("deal_stage_history"), t.deals, t.stages, 2025)


def open_value_movement(spark: SparkSession, source: str) -> DataFrame:
    t = tables(spark, source)
    return history.open_value_movement(t.raw("deal_stage_history"), t.deals, t.stages, 2025)


def stage_age_risks(spark: SparkSession, source: str) -> DataFrame:
    t = tables(spark, source)
    return history.stage_age_risks(t.raw("deal_stage_history"), t.deals, t.stages, t.owners, STANDARD_SCOPE.as_of)


def deal_win_scores(spark: SparkSession, source: str) -> DataFrame:
    """Scores as of mid-2025, so that they can be held against how the deals ended since."""
    from revloom.plans.win_scores import win_scores

    t = tables(spark, source)
    return win_scores(t.raw("deal_stage_history"), t.deals, t.stages, WIN_SCORES_AS_OF)


def email_response_times(spark: SparkSession, source: str) -> DataFrame:
    """The replies are written once, since the exact medians read them several times."""
    from revloom.operators.stats import exact_median

    t = tables(spark, source)
    replies = _written(spark, "email_response_times", responses.email_replies(t.engagements, t.associations, STANDARD_SCOPE))
    return responses.response_times(replies, exact_median(replies, "hours", ["hs_owner_id"], 1.0), t.owners)
