"""Closed-won revenue: per currency, owner, pipeline, month, recurring and per named period."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revloom.functions.numeric import money_sum
from revloom.operators.currency import mark_primary
from revloom.operators.enrich import with_owner_name
from revloom.operators.filters import won_deals
from revloom.operators.periods import period_bounds, tag_periods
from revloom.operators.scope import Scope


def closed_revenue(deals: DataFrame, scope: Scope) -> DataFrame:
    """Won revenue per currency with count, mean, max, min and the primary mark."""
    agg = won_deals(deals, scope).groupBy("currency").agg(
        money_sum("amount").alias("total_revenue"),
        F.count("*").alias("deal_count"),
        F.max("amount").alias("max_deal"),
        F.min("amount").alias("min_deal"),
    )
    agg = agg.withColumn("avg_deal_size", F.col("total_revenue") / F.col("deal_count"))
    return mark_primary(agg).select(
        "currency", "total_revenue", "deal_count", "avg_deal_size", "max_deal", "min_deal", "is_primary", "total_deals"
    )


def revenue_by_owner(deals: DataFrame, owners: DataFrame, scope: Scope, keep_null_keys: bool = False) -> DataFrame:
    """Won revenue per (owner, currency), '' kept; raw-id name fallback.

    Deals without an owner are left out unless ``keep_null_keys``, which makes the rows add up to all won revenue.
    """
    agg = (
        won_deals(deals, scope)
        .where(F.col("hs_owner_id").isNotNull() | F.lit(keep_null_keys))
        .groupBy("hs_owner_id", "currency")
        .agg(money_sum("amount").alias("total_revenue"), F.count("*").alias("deal_count"))
        .withColumn("avg_deal_size", F.col("total_revenue") / F.col("deal_count"))
    )
    return with_owner_name(agg, owners, "raw").select(
        "hs_owner_id", "currency", "total_revenue", "deal_count", "avg_deal_size", "owner_name"
    )


def revenue_by_pipeline(deals: DataFrame, scope: Scope, keep_null_keys: bool = False) -> DataFrame:
    """Won revenue per (pipeline, currency), '' kept; a null pipeline only with ``keep_null_keys``."""
    return (
        won_deals(deals, scope)
        .where(F.col("pipeline").isNotNull() | F.lit(keep_null_keys))
        .groupBy("pipeline", "currency")
        .agg(money_sum("amount").alias("total_revenue"), F.count("*").alias("deal_count"))
    )


def recurring_revenue(deals: DataFrame, scope: Scope) -> DataFrame:
    """MRR and ARR sums of the period's wins per currency; ARR is summed, never derived."""
    agg = won_deals(deals, scope).groupBy("currency").agg(
        money_sum("hs_mrr").alias("mrr"),
        money_sum("hs_arr").alias("arr"),
        F.count("*").alias("deal_count"),
    )
    return mark_primary(agg).select("currency", "mrr", "arr", "deal_count", "is_primary", "total_deals")


def monthly_revenue_trend(deals: DataFrame, scope: Scope) -> DataFrame:
    """Won revenue per calendar month (UTC) and currency."""
    return (
        won_deals(deals, scope)
        .groupBy(F.date_trunc("month", "closedate").alias("close_month"), "currency")
        .agg(money_sum("amount").alias("revenue"), F.count("*").alias("deal_count"))
    )


def period_revenue(spark: SparkSession, deals: DataFrame, names: list[str], as_of: datetime) -> DataFrame:
    """Won revenue per (named period, currency) for many periods in one job."""
    won = deals.where((F.col("is_closed") == F.lit(True)) & F.col("is_won") & F.col("closedate").isNotNull())
    tagged = tag_periods(won.select("id", "closedate", "currency", "amount"), period_bounds(spark, names, as_of))
    agg = (
        tagged.groupBy("period_name", "currency")
        .agg(money_sum("amount").alias("total_revenue"), F.count("*").alias("deal_count"))
        .withColumn("avg_deal_size", F.col("total_revenue") / F.col("deal_count"))
    )
    return mark_primary(agg, by=["period_name"], total_col=None).select(
        "period_name", "currency", "total_revenue", "deal_count", "avg_deal_size", "is_primary"
    )


NO_SOURCE = "(no source)"


def revenue_by_lead_source(deals: DataFrame, associations: DataFrame, contacts: DataFrame, scope: Scope) -> DataFrame:
    """Won revenue of the period per (lead source, currency), credited by first touch.

    Each won deal is credited to the ``hs_analytics_source`` of its linked
    contact created first (ties to the smaller contact id; contacts without a
    creation date come last).  Deals with no linked current contact, or
    whose first contact has no source, are credited to '(no source)'.  Links
    are reduced to distinct pairs and to one row per deal before meeting the
    deals, and every won deal is counted exactly once.
    """
    won = won_deals(deals, scope).select("id", "currency", "amount")
    pairs = (
        associations.where((F.col("from_type") == "deals") & (F.col("to_type") == "contacts"))
        .select(F.col("from_id").alias("_deal"), F.col("to_id").alias("_contact"))
        .distinct()
        .join(won.select(F.col("id").alias("_deal")), "_deal", "left_semi")
    )
    people = contacts.select(F.col("id").alias("_contact"), "createdate", "hs_analytics_source")
    first = (
        pairs.join(people, "_contact", "inner")
        .groupBy("_deal")
        .agg(F.min_by("hs_analytics_source", F.struct(
            F.col("createdate").isNull().alias("_undated"), F.col("createdate"), F.col("_contact")
        )).alias("_source"))
    )
    credited = won.join(first, F.col("id") == F.col("_deal"), "left").withColumn(
        "lead_source", F.coalesce(F.col("_source"), F.lit(NO_SOURCE))
    )
    return credited.groupBy("lead_source", "currency").agg(
        money_sum("amount").alias("total_revenue"), F.count("*").cast("bigint").alias("deal_count")
    )
