"""The nine reports as one long table: (report, section, label, currency, metric, value, display).

Each section is a metric query's output.  Every numeric or boolean column
that is not a key becomes one row per output row: ``label`` joins the key
values other than currency with ' / ' (null as '(none)', '' when the section
has no key), ``currency`` is the row's currency ('' when the section has
none), ``value`` is the figure as a double (booleans as 1 or 0) and
``display`` is human-readable text.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revloom.functions.money import format_money
from revloom.operators.scope import Scope
from revloom.plans import activity, deal_metrics, forecast, funnel, lost, meetings, revenue, team
from revloom.session import run_dir
from revloom.sources.sinks import REPORT_COLUMNS, write_table
from revloom.sources.tables import CrmTables

REPORTS = [
    "executive", "pipeline", "revenue", "funnel", "team", "closed_lost", "forecast", "meetings", "activity",
]

# Metrics shown as money in the display text.
MONEY_METRICS = {
    "total_value", "avg_deal_size", "total_revenue", "max_deal", "min_deal", "avg_won_deal", "weighted_value",
    "unweighted_value", "avg_value", "mrr", "arr", "open_pipeline", "closed_won_revenue", "lost_revenue",
    "lost_value", "avg_lost_deal", "total_lost_value", "value", "commit_amount", "highly_likely_amount",
    "best_case_amount", "total_amount", "amount", "velocity_per_day", "velocity_per_month",
}
PERCENT_METRICS = {"win_rate", "loss_rate", "conversion_rate", "nrr_pct"}


@dataclass(frozen=True)
class Section:
    name: str
    frame: DataFrame
    keys: list[str]


def long_rows(report: str, section: Section) -> DataFrame:
    """One section in the long layout."""
    df = section.frame
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    label_keys = [k for k in section.keys if k != "currency"]
    metrics = [
        c for c, t in types.items()
        if c not in section.keys and isinstance(t, (T.NumericType, T.BooleanType))
    ]
    label = (
        F.concat_ws(" / ", *[F.coalesce(F.col(k).cast("string"), F.lit("(none)")) for k in label_keys])
        if label_keys else F.lit("")
    )
    currency = F.coalesce(F.col("currency"), F.lit("")) if "currency" in types else F.lit("")
    values = [
        F.struct(
            F.lit(m).alias("metric"),
            (F.col(m).cast("int") if isinstance(types[m], T.BooleanType) else F.col(m)).cast("double").alias("value"),
        )
        for m in metrics
    ]
    exploded = df.select(label.alias("label"), currency.alias("currency"), F.explode(F.array(*values)).alias("m"))
    v = F.col("m.value")
    metric = F.col("m.metric")
    display = (
        F.when(v.isNull(), F.lit(""))
        .when(metric.isin(*MONEY_METRICS) & (F.col("currency") != ""), format_money(v, F.col("currency")))
        .when(metric.isin(*PERCENT_METRICS), F.concat(F.format_number(v, 1), F.lit("%")))
        .otherwise(F.regexp_replace(F.format_number(v, 2), r"\.00$", ""))
    )
    return exploded.select(
        F.lit(report).alias("report"),
        F.lit(section.name).alias("section"),
        "label",
        "currency",
        metric.alias("metric"),
        v.alias("value"),
        display.alias("display"),
    )


def _written_once(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once and written as a table in a new folder under the shared folder.

    Several sections read such a frame; each would otherwise prune it
    differently and rescan the facts.  Writing it cuts its lineage, runs it
    exactly once (an eager checkpoint of an unpersisted frame runs it twice)
    and keeps column pruning for the readers.
    """
    return write_table(df, f"{run_dir(df.sparkSession, 'report_' + name)}/table")


def _shared_summary(t: CrmTables, scope: Scope) -> DataFrame:
    """The per-currency deal summary shared by the deal sections (one row per currency), written once per run of reports."""
    if "deal_summary" not in t.shared:
        t.shared["deal_summary"] = _written_once(deal_metrics.currency_summary(t.deals, t.stages, scope), "deal_summary")
    return t.shared["deal_summary"]


def report_sections(report: str, t: CrmTables, scope: Scope, keep_null_keys: bool = False) -> list[Section]:
    """The sections of one report, each a metric query over the same tables.

    Where several sections share an input, that input is aggregated once and
    written, so each report scans each fact table once.  With ``keep_null_keys``, deals and contacts without an owner,
    stage or source have groups of their own, and so groups add up to the totals.
    """
    if report == "executive":
        # All six sections come from one per-currency aggregation of the deals.
        summary = _shared_summary(t, scope)
        return [
            Section("open_deal_value", deal_metrics.open_value_from_summary(summary), ["currency"]),
            Section("win_rate", deal_metrics.win_rate_from_summary(summary), []),
            Section("avg_deal_size", deal_metrics.won_size_from_summary(summary), ["currency"]),
            Section("sales_velocity", deal_metrics.velocity_from_summary(summary), []),
            Section("closed_revenue", deal_metrics.closed_revenue_from_summary(summary), ["currency"]),
            Section("weighted_open_value", deal_metrics.weighted_from_summary(summary), ["currency"]),
        ]
    if report == "pipeline":
        summary = _shared_summary(t, scope)
        return [
            Section("open_deal_value", deal_metrics.open_value_from_summary(summary), ["currency"]),
            Section("open_value_by_stage", deal_metrics.open_value_by_stage(t.deals, t.stages, keep_null_keys), ["pipeline", "dealstage", "currency"]),
            Section("win_rate", deal_metrics.win_rate_from_summary(summary), []),
            Section("sales_cycle_length", deal_metrics.sales_cycle_length(t.deals, scope), []),
            Section("sales_velocity", deal_metrics.velocity_from_summary(summary), []),
        ]
    if report == "revenue":
        summary = _shared_summary(t, scope)
        recurring = deal_metrics.recurring_from_summary(summary)
        any_recurring = recurring.agg(F.max(F.greatest(F.col("mrr"), F.col("arr"))).alias("_m")).scalar()
        return [
            Section("closed_revenue", deal_metrics.closed_revenue_from_summary(summary), ["currency"]),
            Section("revenue_by_owner", revenue.revenue_by_owner(t.deals, t.owners, scope, keep_null_keys), ["hs_owner_id", "currency"]),
            Section("recurring_revenue", recurring.where(F.coalesce(any_recurring > 0, F.lit(False))), ["currency"]),
        ]
    if report == "funnel":
        counts = _written_once(funnel.funnel_stage_counts(t.contacts, scope), "funnel_counts")
        return [
            Section("funnel_stage_counts", counts, ["stage"]),
            Section("funnel_conversion_rates", funnel.funnel_conversion_rates(counts), ["step"]),
            Section("lead_source_breakdown", funnel.lead_source_breakdown(t.contacts, scope, keep_null_keys), ["hs_analytics_source"]),
        ]
    if report == "team":
        return [Section("rep_scorecard", team.rep_scorecard(t.deals, t.owners, scope, keep_null_keys), ["hs_owner_id", "currency"])]
    if report == "closed_lost":
        summary = _written_once(lost.lost_summary(t.deals, t.associations, scope), "lost_summary")
        return [
            Section("lost_by_rep", lost.lost_by_rep_from_summary(summary, t.owners, keep_null_keys), ["currency", "hs_owner_id"]),
            Section("lost_by_reason", lost.lost_by_reason_from_summary(summary), ["currency", "reason"]),
            Section("lost_totals", lost.lost_totals_from_summary(summary), ["currency"]),
            Section("lost_data_quality", lost.lost_data_quality_from_summary(summary), []),
        ]
    if report == "forecast":
        buckets = _written_once(forecast.assign_forecast_buckets(t.deals, t.stages, t.owners, scope), "forecast_buckets")
        return [
            Section("forecast_bucket_totals", forecast.forecast_bucket_totals(buckets), ["bucket", "currency"]),
            Section("forecast_pivot", forecast.forecast_pivot(forecast.forecast_buckets_by_rep(buckets)),
                    ["currency", "rep_name"]),
        ]
    if report == "meetings":
        frame = _written_once(meetings.closed_deal_meetings(t.deals, t.associations, t.engagements, scope), "deal_meetings")
        return [
            Section("meetings_by_rep", meetings.meetings_by_rep_from_frame(frame, t.owners), ["rep_name"]),
            Section("meeting_summary", meetings.meeting_summary_from_frame(frame), []),
            Section("effort_sinks", meetings.effort_sinks_from_frame(frame, t.owners), ["id"]),
        ]
    if report == "activity":
        counts = _written_once(activity.activity_counts(t.engagements, scope), "activity_counts")
        return [
            Section("activity_summary", activity.activity_summary(counts), ["activity_type"]),
            Section("activity_pivot", activity.activity_pivot(activity.activities_by_owner(counts, t.owners)),
                    ["owner_name"]),
        ]
    raise ValueError(f"unknown report: {report}")


def report_rows(report: str, t: CrmTables, scope: Scope, keep_null_keys: bool = False) -> DataFrame:
    """All rows of one report."""
    parts = [long_rows(report, sec) for sec in report_sections(report, t, scope, keep_null_keys)]
    return reduce(DataFrame.unionByName, parts).select(*REPORT_COLUMNS)


def all_report_rows(t: CrmTables, scope: Scope, reports: list[str] | None = None, keep_null_keys: bool = False) -> DataFrame:
    """The rows of several reports (all nine by default) in one frame."""
    t.shared.clear()  # what reports share holds for one scope
    return reduce(DataFrame.unionByName, [report_rows(r, t, scope, keep_null_keys) for r in (reports or REPORTS)])


def compare_reports(before: DataFrame, after: DataFrame) -> DataFrame:
    """Every figure of two runs of reports side by side, and the second in percent of the first.

    A figure that only one run has is null in the other; the ratio is null then, and when the first is 0.
    """
    keys = ["report", "section", "label", "currency", "metric"]
    both = before.select(*keys, F.col("value").alias("value_before"), F.lit(None).cast("double").alias("value_after")).unionByName(
        after.select(*keys, F.lit(None).cast("double").alias("value_before"), F.col("value").alias("value_after"))
    )
    # Keys are unique in a run, so each group holds one value of either side at most; null keys match.
    found = both.groupBy(*keys).agg(F.max("value_before").alias("value_before"), F.max("value_after").alias("value_after"))
    return found.withColumn("ratio_pct", F.when(F.col("value_before") != 0, F.col("value_after") / F.col("value_before") * 100))
