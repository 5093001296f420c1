"""Meeting effort on closed deals: per rep, first meeting to close, and effort sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revloom.operators.enrich import with_owner_name
from revloom.operators.filters import closed_deals, lost_deals
from revloom.operators.links import with_first_meeting, with_meeting_count
from revloom.operators.scope import Scope
from revloom.operators.stats import exact_median


def deal_meeting_counts(deals: DataFrame, associations: DataFrame, scope: Scope) -> DataFrame:
    """Distinct linked meetings per deal closed in the period, zero included."""
    closed = closed_deals(deals, scope).select("id", "is_won")
    return with_meeting_count(closed, associations).select("id", "is_won", "meeting_count")


def first_meeting_to_close(deals: DataFrame, associations: DataFrame, engagements: DataFrame, scope: Scope) -> DataFrame:
    """Earliest credited in-period meeting per closed deal and the fractional days to close."""
    closed = closed_deals(deals, scope).select("id", "is_won", "closedate")
    return with_first_meeting(closed, associations, engagements, scope).select(
        "id", "is_won", "first_meeting_at", "days_to_close"
    )


def meetings_by_rep(deals: DataFrame, associations: DataFrame, owners: DataFrame, scope: Scope) -> DataFrame:
    """Per rep name: mean meetings and count of won deals, and of lost deals (0 for a missing side)."""
    closed = closed_deals(deals, scope).select("id", "is_won", "hs_owner_id")
    counted = with_meeting_count(closed, associations)
    named = with_owner_name(counted, owners, "unassigned", name_col="rep_name").where(F.col("rep_name").isNotNull())
    g = named.groupBy("rep_name").agg(
        F.avg(F.when(F.col("is_won"), F.col("meeting_count"))).alias("avg_meetings_won"),
        F.count_if(F.col("is_won")).cast("bigint").alias("won_deals"),
        F.avg(F.when(~F.col("is_won"), F.col("meeting_count"))).alias("avg_meetings_lost"),
        F.count_if(~F.col("is_won")).cast("bigint").alias("lost_deals"),
    )
    return g.select(
        "rep_name",
        F.coalesce(F.col("avg_meetings_won"), F.lit(0.0)).alias("avg_meetings_won"),
        "won_deals",
        F.coalesce(F.col("avg_meetings_lost"), F.lit(0.0)).alias("avg_meetings_lost"),
        "lost_deals",
    )


def meeting_summary(deals: DataFrame, associations: DataFrame, engagements: DataFrame, scope: Scope) -> DataFrame:
    """Exact medians of first-meeting-to-close days (won, lost), total meetings and deals analysed."""
    return meeting_summary_from_frame(closed_deal_meetings(deals, associations, engagements, scope))


def approx_meeting_to_close_median(
    deals: DataFrame, associations: DataFrame, engagements: DataFrame, scope: Scope, accuracy: int = 10_000
) -> DataFrame:
    """Approximate medians (rank error at most 1/accuracy of the count) with exact value counts.

    ``percentile_approx`` keeps a bounded sketch per task, so it suits inputs
    too large for the exact median's per-value state.
    """
    closed = closed_deals(deals, scope).select("id", "is_won", "closedate")
    frame = with_first_meeting(closed, associations, engagements, scope).where(F.col("days_to_close").isNotNull())
    won, lost = F.col("is_won"), ~F.col("is_won")
    g = frame.agg(
        F.percentile_approx(F.when(won, F.col("days_to_close")), 0.5, accuracy).alias("w"),
        F.count_if(won).cast("bigint").alias("won_values"),
        F.percentile_approx(F.when(lost, F.col("days_to_close")), 0.5, accuracy).alias("l"),
        F.count_if(lost).cast("bigint").alias("lost_values"),
    )
    return g.select(
        F.coalesce(F.col("w"), F.lit(0.0)).alias("median_days_won"),
        "won_values",
        F.coalesce(F.col("l"), F.lit(0.0)).alias("median_days_lost"),
        "lost_values",
    )


def effort_sinks(deals: DataFrame, associations: DataFrame, owners: DataFrame, scope: Scope, n: int = 10) -> DataFrame:
    """The ``n`` lost deals with the most linked meetings (ties by smaller id), zero included."""
    lost = lost_deals(deals, scope).select("id", "dealname", "hs_owner_id", "amount", "currency", "closedate")
    top = with_meeting_count(lost, associations).orderBy(F.col("meeting_count").desc(), F.col("id")).limit(n)
    return with_owner_name(top, owners, "unassigned", name_col="rep_name").select(
        "id", "dealname", "rep_name", "amount", "currency", "meeting_count", "closedate"
    )


def closed_deal_meetings(deals: DataFrame, associations: DataFrame, engagements: DataFrame, scope: Scope) -> DataFrame:
    """Closed deals of the period with owner, money, meeting count and first credited meeting.

    The meeting sections of a report are all computed from this one frame.
    """
    closed = closed_deals(deals, scope).select("id", "is_won", "closedate", "hs_owner_id", "dealname", "amount", "currency")
    return with_first_meeting(with_meeting_count(closed, associations), associations, engagements, scope)


def meetings_by_rep_from_frame(frame: DataFrame, owners: DataFrame) -> DataFrame:
    named = with_owner_name(frame, owners, "unassigned", name_col="rep_name").where(F.col("rep_name").isNotNull())
    g = named.groupBy("rep_name").agg(
        F.avg(F.when(F.col("is_won"), F.col("meeting_count"))).alias("avg_meetings_won"),
        F.count_if(F.col("is_won")).cast("bigint").alias("won_deals"),
        F.avg(F.when(~F.col("is_won"), F.col("meeting_count"))).alias("avg_meetings_lost"),
        F.count_if(~F.col("is_won")).cast("bigint").alias("lost_deals"),
    )
    return g.select(
        "rep_name",
        F.coalesce(F.col("avg_meetings_won"), F.lit(0.0)).alias("avg_meetings_won"),
        "won_deals",
        F.coalesce(F.col("avg_meetings_lost"), F.lit(0.0)).alias("avg_meetings_lost"),
        "lost_deals",
    )


def meeting_summary_from_frame(frame: DataFrame) -> DataFrame:
    """Exact medians of ``days_to_close`` for won and lost deals, total meetings and deals analysed.

    The medians come from ``exact_median``, which ranks values only inside
    the buckets holding the middle ranks, so no task gathers all values.  Its
    rows and the deal rows meet in one global aggregate.
    """
    medians = exact_median(frame, "days_to_close", ["is_won"]).select(
        "is_won", F.col("median").cast("double").alias("_median"),
        F.lit(None).cast("bigint").alias("meeting_count"), F.lit(0).alias("_deal"),
    )
    deals = frame.select("is_won", F.lit(None).cast("double").alias("_median"), "meeting_count", F.lit(1).alias("_deal"))
    g = deals.unionByName(medians).agg(
        F.max(F.when(F.col("is_won"), F.col("_median"))).alias("w"),
        F.max(F.when(~F.col("is_won"), F.col("_median"))).alias("l"),
        F.coalesce(F.sum("meeting_count"), F.lit(0)).cast("bigint").alias("total_meetings"),
        F.coalesce(F.sum("_deal"), F.lit(0)).cast("bigint").alias("closed_deals_analyzed"),
    )
    return g.select(
        F.coalesce(F.col("w"), F.lit(0.0)).alias("median_days_won"),
        F.coalesce(F.col("l"), F.lit(0.0)).alias("median_days_lost"),
        "total_meetings",
        "closed_deals_analyzed",
    )


def effort_sinks_from_frame(frame: DataFrame, owners: DataFrame, n: int = 10) -> DataFrame:
    top = frame.where(~F.col("is_won")).orderBy(F.col("meeting_count").desc(), F.col("id")).limit(n)
    return with_owner_name(top, owners, "unassigned", name_col="rep_name").select(
        "id", "dealname", "rep_name", "amount", "currency", "meeting_count", "closedate"
    )
