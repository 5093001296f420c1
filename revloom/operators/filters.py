"""Record filters: open, closed, won and lost deals, periods, stages, owners and activities.

Open, closed, won and lost are defined once here.  ``is_closed`` may be null
(its text was neither true nor false); such deals are neither open nor
closed, except for the stale check, which treats them as not closed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revloom.operators.scope import Scope, ts
from revloom.sources.raw import ACTIVITY_TYPES


def is_open() -> Column:
    return F.col("is_closed") == F.lit(False)


def is_closed_in(scope: Scope) -> Column:
    return (F.col("is_closed") == F.lit(True)) & scope.contains("closedate")


def open_deals(deals: DataFrame) -> DataFrame:
    """The open pipeline snapshot: ``is_closed`` false, whatever the period."""
    return deals.where(is_open())


def closed_deals(deals: DataFrame, scope: Scope) -> DataFrame:
    """Deals closed in the period, won or lost."""
    return deals.where(is_closed_in(scope))


def won_deals(deals: DataFrame, scope: Scope) -> DataFrame:
    """Deals closed in the period with the won flag true."""
    return deals.where(is_closed_in(scope) & F.col("is_won"))


def lost_deals(deals: DataFrame, scope: Scope) -> DataFrame:
    """Deals closed in the period and not won; a null won flag reads as false."""
    return deals.where(is_closed_in(scope) & ~F.col("is_won"))


def search_in_period(df: DataFrame, scope: Scope, date_property: str = "createdate") -> DataFrame:
    """Records whose ``date_property`` lies in the period, both ends inclusive."""
    return df.where(scope.contains(date_property))


def deals_by_stage(deals: DataFrame, stage_id: str) -> DataFrame:
    """Deals now in one stage id, in any pipeline; exact text match."""
    return deals.where(F.col("dealstage") == F.lit(stage_id))


def deals_by_owner(deals: DataFrame, owner_id: str, scope: Scope | None = None) -> DataFrame:
    """One owner's deals, optionally only those created in the period."""
    out = deals.where(F.col("hs_owner_id") == F.lit(owner_id))
    return out if scope is None else search_in_period(out, scope, "createdate")


def contacts_by_lifecycle(contacts: DataFrame, stage: str, scope: Scope | None = None) -> DataFrame:
    """Contacts now at one lifecycle stage (exact text), optionally created in the period."""
    out = contacts.where(F.col("lifecyclestage") == F.lit(stage))
    return out if scope is None else search_in_period(out, scope, "createdate")


def contacts_by_source(contacts: DataFrame, source: str, scope: Scope | None = None) -> DataFrame:
    """Contacts from one original source (exact text), optionally created in the period."""
    out = contacts.where(F.col("hs_analytics_source") == F.lit(source))
    return out if scope is None else search_in_period(out, scope, "createdate")


def new_contacts(contacts: DataFrame, scope: Scope) -> DataFrame:
    """Contacts created in the period."""
    return search_in_period(contacts, scope, "createdate")


def companies_by_industry(companies: DataFrame, industry: str) -> DataFrame:
    """Companies in one industry (exact text)."""
    return companies.where(F.col("industry") == F.lit(industry))


def new_companies(companies: DataFrame, scope: Scope) -> DataFrame:
    """Companies created in the period."""
    return search_in_period(companies, scope, "createdate")


def stale_open_deals(deals: DataFrame, as_of) -> DataFrame:
    """Deals not closed (false or null) whose close date is strictly before ``as_of``."""
    not_closed = ~F.coalesce(F.col("is_closed"), F.lit(False))
    return deals.where(not_closed & (F.col("closedate") < ts(as_of)))


def main_activity_date() -> Column:
    """The date an activity happened: meeting start for meetings, else ``hs_timestamp``."""
    return F.when(F.col("activity_type") == "meetings", F.col("hs_meeting_start_time")).otherwise(
        F.col("hs_timestamp")
    )


def activities_in_period(engagements: DataFrame, scope: Scope) -> DataFrame:
    """Activities of the five types in the period, with a per-type date fallback.

    A type contributes the rows whose main date is in the period if it has any;
    only a type with none falls back to ``hs_lastmodifieddate``.  The set of
    types with main-date hits (at most five values) is computed by a scalar
    subquery, so the rows are filtered without a join or a per-type window.
    """
    acts = engagements.where(F.col("activity_type").isin(ACTIVITY_TYPES))
    in_main = scope.contains(main_activity_date())
    typed_hits = acts.where(in_main).agg(F.collect_set("activity_type").alias("types")).scalar()
    has_main = F.array_contains(typed_hits, F.col("activity_type"))
    picked = acts.where(F.when(has_main, in_main).otherwise(scope.contains("hs_lastmodifieddate")))
    return picked.select(
        "activity_type",
        "id",
        "hs_owner_id",
        F.when(has_main, main_activity_date()).otherwise(F.col("hs_lastmodifieddate")).alias("activity_at"),
        (~has_main).alias("used_fallback"),
    )


def scope_to_pipeline(deals: DataFrame, stages: DataFrame, name_or_id: str | None, strict: bool = False) -> DataFrame:
    """Keep one pipeline's deals, the pipeline given by id or name.

    The trimmed text matches a pipeline id exactly, else a label ignoring
    case, else a label containing it ignoring case; within a tier the smallest
    ``pipeline_order`` wins.  Blank text, 'all' or no match keeps every deal.
    The resolution runs as a scalar subquery over the stage dimension.  With ``strict``, a name
    that matches no pipeline is an error at once.
    """
    text = (name_or_id or "").strip()
    if text == "" or text.lower() == "all":
        return deals
    pipelines = stages.where(F.col("object_type") == "deals").select(
        "pipeline_id", "pipeline_label", "pipeline_order"
    ).distinct()
    label = F.lower(F.col("pipeline_label"))
    needle = F.lit(text.lower())
    tier = (
        F.when(F.col("pipeline_id") == F.lit(text), 1)
        .when(label == needle, 2)
        .when(label.contains(needle), 3)
    )
    if strict and pipelines.where(tier.isNotNull()).isEmpty():
        raise ValueError(f"no pipeline is named {text!r}")
    resolved = (
        pipelines.where(tier.isNotNull())
        .agg(F.min_by("pipeline_id", F.struct(tier, F.col("pipeline_order"), F.col("pipeline_id"))).alias("p"))
        .scalar()
    )
    return deals.where(F.when(resolved.isNull(), F.lit(True)).otherwise(F.col("pipeline") == resolved))
