"""Company accounts: how much they are worked on, and records that seem to be the same account."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revloom.operators.components import components
from revloom.operators.filters import is_open
from revloom.operators.links import link_pairs
from revloom.operators.scope import ts


def activities_of_companies(companies_of: DataFrame, engagements: DataFrame, associations: DataFrame, as_of: datetime, recent_days: int) -> DataFrame:
    """Per company: distinct activities of its deals up to ``as_of``, those of the last ``recent_days``, and the latest date.

    ``companies_of`` holds distinct pairs of ``deal`` and ``company``.  Activities are first added up by the set of deals that they
    are linked to, mostly a single one.  So companies meet one row per such set instead of every activity of a busy deal.
    """
    at = F.when(F.col("activity_type") == "meetings", F.col("hs_meeting_start_time")).otherwise(F.col("hs_timestamp"))
    dated = engagements.select("activity_type", "id", at.alias("at")).where(F.col("at") <= ts(as_of))
    links = associations.where("from_type = 'deals'").select(F.col("to_type").alias("activity_type"), F.col("to_id").alias("id"), F.col("from_id").alias("deal"))
    relevant = links.join(companies_of.select("deal"), "deal", "left_semi")
    linked = relevant.join(dated, ["activity_type", "id"]).groupBy("activity_type", "id", "at").agg(F.array_sort(F.collect_set("deal")).alias("deals"))
    by_deals = linked.groupBy("deals").agg(
        F.count("*").alias("activities"), F.count_if(F.col("at") >= ts(as_of - timedelta(days=recent_days))).alias("recent"), F.max("at").alias("latest")
    )
    figures = F.struct("activities", "recent", "latest")
    # Several deals of one set may belong to one company, which then counts the set once.
    met = by_deals.select("deals", figures.alias("f"), F.explode("deals").alias("deal")).join(companies_of, "deal").select("company", "deals", "f").distinct()
    return met.groupBy("company").agg(F.sum("f.activities").alias("activities"), F.sum("f.recent").alias("recent_activities"), F.max("f.latest").alias("last_activity_at"))


def account_engagement(
    companies: DataFrame, deals: DataFrame, engagements: DataFrame, associations: DataFrame, as_of: datetime, recent_days: int = 90
) -> DataFrame:
    """Per company: linked contacts, open deals, and how often and how recently its deals were worked on, up to ``as_of``.

    Meetings are dated by their start, other activities by their own time; those without a date don't count.  An activity
    counts once, however many deals lead to it.  Counts are 0 for companies without links.
    """
    links = link_pairs(associations, "deals", ["companies"]).select(F.col("from_id").alias("deal"), F.col("to_id").alias("company"))
    known = links.join(deals.select(F.col("id").alias("deal"), is_open().alias("open")), "deal")
    opened = known.where("open").groupBy("company").agg(F.count("*").alias("open_deals"))
    contacts = link_pairs(associations, "contacts", ["companies"]).groupBy(F.col("to_id").alias("company")).agg(F.count("*").alias("contacts"))
    worked = activities_of_companies(known.drop("open"), engagements, associations, as_of, recent_days)
    rows = companies.select(F.col("id").alias("company"), "name")
    for part in (contacts, opened, worked):
        rows = rows.join(part, "company", "left")
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("contacts", "open_deals", "activities", "recent_activities")]
    return rows.select(F.col("company").alias("id"), "name", *counts, "last_activity_at")


def duplicate_companies(companies: DataFrame) -> DataFrame:
    """Companies that share a domain or a name with another one, directly or through others, with their group's least id.

    Case and outer spaces don't matter, nor does ``www.`` before a domain; null and empty values link nothing.  Each company is
    linked to the first one with its name or domain, so a frequent value makes one link per company, not one per pair.
    """
    name, domain = F.lower(F.trim("name")), F.regexp_replace(F.lower(F.trim("domain")), r"^www\.", "")
    values = F.array(F.struct(F.lit("name").alias("kind"), name.alias("value")), F.struct(F.lit("domain").alias("kind"), domain.alias("value")))
    keys = companies.select("id", F.explode(values).alias("k")).where("k.value <> ''").select("id", "k.kind", "k.value")
    first = keys.groupBy("kind", "value").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    found = components(keys.join(first, ["kind", "value"]).select(F.col("id").alias("a"), F.col("first").alias("b")))
    sizes = found.groupBy("root").agg((F.count("*") + 1).alias("group_size"))
    members = found.unionByName(sizes.select(F.col("root").alias("node"), "root")).join(sizes, "root")
    return companies.join(members, F.col("id") == F.col("node")).select("id", F.col("root").alias("group_id"), "group_size", "name", "domain")
