"""Lost-deal analysis: by rep, by reason, totals and data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revloom.functions.numeric import merged_money, money_parts, money_sum, money_total
from revloom.operators.currency import mark_primary
from revloom.operators.enrich import with_owner_name
from revloom.operators.filters import lost_deals
from revloom.operators.links import ghost_deals as _ghosts
from revloom.operators.links import with_ghost_flag
from revloom.operators.scope import Scope

NO_REASON = "(no reason)"


def ghost_deals(deals: DataFrame, associations: DataFrame, scope: Scope) -> DataFrame:
    """Lost deals of the period with no linked meeting, call, email or note."""
    lost = lost_deals(deals, scope).select("id", "hs_owner_id", "amount", "currency")
    return _ghosts(lost, associations)


def lost_by_rep(deals: DataFrame, owners: DataFrame, scope: Scope, keep_null_keys: bool = False) -> DataFrame:
    """Lost deals per (currency, owner): count, value and mean.

    Deals without an owner are left out unless ``keep_null_keys``, which makes the rows add up to all lost deals.
    """
    agg = (
        lost_deals(deals, scope)
        .where(F.col("hs_owner_id").isNotNull() | F.lit(keep_null_keys))
        .groupBy("currency", "hs_owner_id")
        .agg(F.count("*").alias("deals_lost"), money_sum("amount").alias("lost_value"))
        .withColumn("avg_lost_deal", F.col("lost_value") / F.col("deals_lost"))
    )
    return with_owner_name(agg, owners, "unassigned", name_col="rep_name").select(
        "currency", "hs_owner_id", "deals_lost", "lost_value", "avg_lost_deal", "rep_name"
    )


def lost_by_reason(deals: DataFrame, scope: Scope) -> DataFrame:
    """Lost deals per (currency, reason as written); null or '' is '(no reason)'."""
    reason = F.coalesce(F.nullif(F.col("closed_lost_reason"), F.lit("")), F.lit(NO_REASON))
    return (
        lost_deals(deals, scope)
        .groupBy("currency", reason.alias("reason"))
        .agg(F.count("*").alias("deals_lost"), money_sum("amount").alias("lost_value"))
    )


def lost_totals(deals: DataFrame, scope: Scope) -> DataFrame:
    """Lost count and value per currency with the primary mark (most lost deals)."""
    agg = lost_deals(deals, scope).groupBy("currency").agg(
        F.count("*").alias("total_lost_deals"), money_sum("amount").alias("total_lost_value")
    )
    return mark_primary(agg, count_col="total_lost_deals", total_col=None).select(
        "currency", "total_lost_deals", "total_lost_value", "is_primary"
    )


def lost_data_quality(deals: DataFrame, associations: DataFrame, scope: Scope) -> DataFrame:
    """Ghost count, lost-reason coverage and a warning when coverage is below one half."""
    lost = with_ghost_flag(lost_deals(deals, scope).select("id", "closed_lost_reason"), associations)
    missing = F.col("closed_lost_reason").isNull() | (F.col("closed_lost_reason") == "")
    g = lost.agg(
        F.count("*").cast("bigint").alias("total_lost_deals"),
        F.count_if(F.col("is_ghost")).cast("bigint").alias("ghost_deal_count"),
        F.count_if(missing).alias("_missing"),
    )
    coverage = F.when(F.col("total_lost_deals") == 0, F.lit(1.0)).otherwise(
        1.0 - F.col("_missing") / F.col("total_lost_deals")
    )
    return g.select(
        "total_lost_deals",
        "ghost_deal_count",
        coverage.alias("lost_reason_coverage"),
        (coverage < 0.5).alias("coverage_warning"),
    )


def lost_summary(deals: DataFrame, associations: DataFrame, scope: Scope) -> DataFrame:
    """Lost deals of the period aggregated per (currency, owner, reason as written, ghost flag).

    Every lost-deal section is a further aggregation of these rows, so a
    report scans the deals and links once.
    """
    lost = with_ghost_flag(lost_deals(deals, scope).select("id", "currency", "hs_owner_id", "closed_lost_reason", "amount"),
                           associations)
    return lost.groupBy("currency", "hs_owner_id", "closed_lost_reason", "is_ghost").agg(
        F.count("*").alias("n"), money_parts("amount").alias("value")
    )


def lost_by_rep_from_summary(summary: DataFrame, owners: DataFrame, keep_null_keys: bool = False) -> DataFrame:
    agg = (
        summary.where(F.col("hs_owner_id").isNotNull() | F.lit(keep_null_keys))
        .groupBy("currency", "hs_owner_id")
        .agg(F.sum("n").cast("bigint").alias("deals_lost"), money_total(merged_money("value")).alias("lost_value"))
        .withColumn("avg_lost_deal", F.col("lost_value") / F.col("deals_lost"))
    )
    return with_owner_name(agg, owners, "unassigned", name_col="rep_name").select(
        "currency", "hs_owner_id", "deals_lost", "lost_value", "avg_lost_deal", "rep_name"
    )


def lost_by_reason_from_summary(summary: DataFrame) -> DataFrame:
    reason = F.coalesce(F.nullif(F.col("closed_lost_reason"), F.lit("")), F.lit(NO_REASON))
    return summary.groupBy("currency", reason.alias("reason")).agg(
        F.sum("n").cast("bigint").alias("deals_lost"), money_total(merged_money("value")).alias("lost_value")
    )


def lost_totals_from_summary(summary: DataFrame) -> DataFrame:
    agg = summary.groupBy("currency").agg(
        F.sum("n").cast("bigint").alias("total_lost_deals"), money_total(merged_money("value")).alias("total_lost_value")
    )
    return mark_primary(agg, count_col="total_lost_deals", total_col=None).select(
        "currency", "total_lost_deals", "total_lost_value", "is_primary"
    )


def lost_data_quality_from_summary(summary: DataFrame) -> DataFrame:
    missing = F.col("closed_lost_reason").isNull() | (F.col("closed_lost_reason") == "")
    g = summary.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_lost_deals"),
        F.coalesce(F.sum(F.when(F.col("is_ghost"), F.col("n"))), F.lit(0)).cast("bigint").alias("ghost_deal_count"),
        F.coalesce(F.sum(F.when(missing, F.col("n"))), F.lit(0)).alias("_missing"),
    )
    coverage = F.when(F.col("total_lost_deals") == 0, F.lit(1.0)).otherwise(
        1.0 - F.col("_missing") / F.col("total_lost_deals")
    )
    return g.select(
        "total_lost_deals", "ghost_deal_count", coverage.alias("lost_reason_coverage"),
        (coverage < 0.5).alias("coverage_warning"),
    )
