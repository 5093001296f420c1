"""Open pipeline, win rate, deal size, sales cycle and velocity.

Money is never added across currencies: every money figure is per currency.
Counts may span currencies where the metric says so (win rate, velocity).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revloom.functions.numeric import floor_days, money_parts, money_sum, money_total, ratio_percent
from revloom.operators.currency import mark_primary
from revloom.operators.enrich import with_stage_label
from revloom.operators.filters import closed_deals, open_deals, won_deals
from revloom.operators.scope import Scope


def open_deal_value(deals: DataFrame) -> DataFrame:
    """Open pipeline per currency: total, count, mean, primary mark and all-currency total."""
    agg = open_deals(deals).groupBy("currency").agg(
        money_sum("amount").alias("total_value"),
        F.count("*").alias("deal_count"),
    )
    agg = agg.withColumn("avg_deal_size", F.col("total_value") / F.col("deal_count"))
    return mark_primary(agg).select(
        "currency", "total_value", "deal_count", "avg_deal_size", "is_primary", "total_deals"
    )


def open_value_by_stage(deals: DataFrame, stages: DataFrame, keep_null_keys: bool = False) -> DataFrame:
    """Open pipeline per (pipeline, stage, currency) with 'Stage (Pipeline)' labels.

    Deals with a null pipeline or stage are left out unless ``keep_null_keys``; labels are attached to
    the aggregated rows, not to every deal.
    """
    agg = (
        open_deals(deals)
        .where(F.col("pipeline").isNotNull() & F.col("dealstage").isNotNull() | F.lit(keep_null_keys))
        .groupBy("pipeline", "dealstage", "currency")
        .agg(F.count("*").alias("deal_count"), money_sum("amount").alias("total_value"))
        .withColumn("avg_value", F.col("total_value") / F.col("deal_count"))
    )
    return with_stage_label(agg, stages).select(
        "pipeline", "dealstage", "currency", "deal_count", "total_value", "avg_value", "stage_label", "pipeline_label"
    )


def win_rate(deals: DataFrame, scope: Scope) -> DataFrame:
    """Won, lost and closed counts of the period over all currencies, and the win rate in percent."""
    c = closed_deals(deals, scope).agg(
        F.count_if(F.col("is_won")).alias("won"),
        F.count("*").alias("total_closed"),
    )
    return c.select(
        F.col("won").cast("bigint").alias("won"),
        (F.col("total_closed") - F.col("won")).cast("bigint").alias("lost"),
        F.col("total_closed").cast("bigint").alias("total_closed"),
        ratio_percent("won", "total_closed").alias("win_rate"),
    )


def avg_deal_size(deals: DataFrame, scope: Scope) -> DataFrame:
    """Won deal size per currency in the period, with the primary mark and all-currency total."""
    agg = won_deals(deals, scope).groupBy("currency").agg(
        money_sum("amount").alias("total_revenue"),
        F.count("*").alias("deal_count"),
    )
    agg = agg.withColumn("avg_deal_size", F.col("total_revenue") / F.col("deal_count"))
    return mark_primary(agg).select(
        "currency", "avg_deal_size", "total_revenue", "deal_count", "is_primary", "total_deals"
    )


def sales_cycle_length(deals: DataFrame, scope: Scope) -> DataFrame:
    """Mean and median floored days from creation to close of the period's wins."""
    days = (
        won_deals(deals, scope)
        .where(F.col("createdate").isNotNull() & F.col("closedate").isNotNull())
        .select(floor_days("closedate", "createdate").alias("days"))
    )
    return days.agg(
        F.avg("days").alias("avg_days"),
        F.median("days").cast("double").alias("median_days"),
        F.count("*").cast("bigint").alias("deal_count"),
    )


def sales_velocity(deals: DataFrame, scope: Scope) -> DataFrame:
    """Velocity per day and month: open deals x win rate x primary won size / mean cycle.

    One scan of the deals computes per-currency open, closed, won and cycle
    figures; a global aggregate then picks the primary won currency's mean
    with ``max_by``.
    """
    is_open = F.col("is_closed") == F.lit(False)
    closed = (F.col("is_closed") == F.lit(True)) & scope.contains("closedate")
    won = closed & F.col("is_won")
    has_cycle = won & F.col("createdate").isNotNull() & F.col("closedate").isNotNull()
    per_currency = deals.groupBy("currency").agg(
        F.count_if(is_open).alias("open_n"),
        F.count_if(closed).alias("closed_n"),
        F.count_if(won).alias("won_n"),
        money_parts(F.when(won, F.col("amount"))).alias("won_sum"),
        F.sum(F.when(has_cycle, floor_days("closedate", "createdate"))).alias("cycle_sum"),
        F.count_if(has_cycle).alias("cycle_n"),
    )
    return velocity_from_summary(per_currency)


def sales_cycle_by_rep(deals: DataFrame, owners: DataFrame, scope: Scope) -> DataFrame:
    """Per owner: the period's wins with both dates, mean and median floored days to close.

    Days are whole numbers within the span of the data, so the exact median's
    per-value state per owner stays small.  Null owners are dropped; the name
    follows the 'unassigned' rule.
    """
    from revloom.operators.enrich import with_owner_name

    days = (
        won_deals(deals, scope)
        .where(F.col("createdate").isNotNull() & F.col("closedate").isNotNull() & F.col("hs_owner_id").isNotNull())
        .select("hs_owner_id", floor_days("closedate", "createdate").alias("days"))
    )
    agg = days.groupBy("hs_owner_id").agg(
        F.count("*").cast("bigint").alias("deal_count"),
        F.avg("days").alias("avg_days"),
        F.median("days").cast("double").alias("median_days"),
    )
    return with_owner_name(agg, owners, "unassigned", name_col="rep_name").select(
        "hs_owner_id", "rep_name", "deal_count", "avg_days", "median_days"
    )


def deals_created_trend(deals: DataFrame, scope: Scope) -> DataFrame:
    """Deals created in the period per calendar month (UTC), pipeline and currency: count and value.

    A null pipeline is kept as its own group here, so counts add up to all
    deals created in the period.
    """
    return (
        deals.where(scope.contains("createdate"))
        .groupBy(F.date_trunc("month", "createdate").alias("create_month"), "pipeline", "currency")
        .agg(F.count("*").cast("bigint").alias("deals_created"), money_sum("amount").alias("created_value"))
    )


def currency_summary(deals: DataFrame, stages: DataFrame, scope: Scope, default_probability: float = 0.5) -> DataFrame:
    """One aggregation per currency over open deals and deals closed in the period.

    Carries the exact partial figures the executive sections need (open,
    weighted, won, closed and cycle sums and counts), so a report derives all
    of them from a single scan of the deals.
    """
    from revloom.operators.enrich import with_stage_probability

    is_open = F.col("is_closed") == F.lit(False)
    closed = (F.col("is_closed") == F.lit(True)) & scope.contains("closedate")
    won = closed & F.col("is_won")
    has_cycle = won & F.col("createdate").isNotNull() & F.col("closedate").isNotNull()
    relevant = deals.where(is_open | closed).select(
        "currency", "amount", "dealstage", "is_closed", "is_won", "closedate", "createdate", "hs_mrr", "hs_arr"
    )
    probs = with_stage_probability(relevant, stages, default_probability)
    return probs.groupBy("currency").agg(
        F.count_if(is_open).alias("open_n"),
        money_parts(F.when(is_open, F.col("amount"))).alias("open_sum"),
        money_parts(F.when(is_open, F.col("amount") * F.col("probability"))).alias("open_weighted"),
        F.count_if(closed).alias("closed_n"),
        F.count_if(won).alias("won_n"),
        money_parts(F.when(won, F.col("amount"))).alias("won_sum"),
        F.max(F.when(won, F.col("amount"))).alias("won_max"),
        F.min(F.when(won, F.col("amount"))).alias("won_min"),
        money_parts(F.when(won, F.col("hs_mrr"))).alias("won_mrr"),
        money_parts(F.when(won, F.col("hs_arr"))).alias("won_arr"),
        F.sum(F.when(has_cycle, floor_days("closedate", "createdate"))).alias("cycle_sum"),
        F.count_if(has_cycle).alias("cycle_n"),
    )


def open_value_from_summary(summary: DataFrame) -> DataFrame:
    rows = summary.where(F.col("open_n") > 0).select(
        "currency", money_total("open_sum").alias("total_value"), F.col("open_n").alias("deal_count")
    ).withColumn("avg_deal_size", F.col("total_value") / F.col("deal_count"))
    return mark_primary(rows).select("currency", "total_value", "deal_count", "avg_deal_size", "is_primary", "total_deals")


def weighted_from_summary(summary: DataFrame) -> DataFrame:
    rows = summary.where(F.col("open_n") > 0).select(
        "currency", money_total("open_weighted").alias("weighted_value"), money_total("open_sum").alias("unweighted_value"),
        F.col("open_n").alias("deal_count"),
    )
    return mark_primary(rows).select("currency", "weighted_value", "unweighted_value", "deal_count", "is_primary", "total_deals")


def won_size_from_summary(summary: DataFrame) -> DataFrame:
    rows = summary.where(F.col("won_n") > 0).select(
        "currency", money_total("won_sum").alias("total_revenue"), F.col("won_n").alias("deal_count")
    ).withColumn("avg_deal_size", F.col("total_revenue") / F.col("deal_count"))
    return mark_primary(rows).select("currency", "avg_deal_size", "total_revenue", "deal_count", "is_primary", "total_deals")


def closed_revenue_from_summary(summary: DataFrame) -> DataFrame:
    rows = summary.where(F.col("won_n") > 0).select(
        "currency", money_total("won_sum").alias("total_revenue"), F.col("won_n").alias("deal_count"),
        F.col("won_max").alias("max_deal"), F.col("won_min").alias("min_deal"),
    ).withColumn("avg_deal_size", F.col("total_revenue") / F.col("deal_count"))
    return mark_primary(rows).select(
        "currency", "total_revenue", "deal_count", "avg_deal_size", "max_deal", "min_deal", "is_primary", "total_deals"
    )


def recurring_from_summary(summary: DataFrame) -> DataFrame:
    rows = summary.where(F.col("won_n") > 0).select(
        "currency", money_total("won_mrr").alias("mrr"), money_total("won_arr").alias("arr"), F.col("won_n").alias("deal_count")
    )
    return mark_primary(rows).select("currency", "mrr", "arr", "deal_count", "is_primary", "total_deals")


def win_rate_from_summary(summary: DataFrame) -> DataFrame:
    g = summary.agg(F.coalesce(F.sum("won_n"), F.lit(0)).alias("won"), F.coalesce(F.sum("closed_n"), F.lit(0)).alias("total_closed"))
    return g.select(
        F.col("won").cast("bigint").alias("won"),
        (F.col("total_closed") - F.col("won")).cast("bigint").alias("lost"),
        F.col("total_closed").cast("bigint").alias("total_closed"),
        ratio_percent("won", "total_closed").alias("win_rate"),
    )


def velocity_from_summary(summary: DataFrame) -> DataFrame:
    g = summary.agg(
        F.sum("open_n").cast("bigint").alias("open_deals"),
        F.sum("closed_n").alias("closed_n"),
        F.sum("won_n").alias("won_n"),
        F.max_by(
            F.struct(F.col("currency"), (money_total("won_sum") / F.col("won_n")).alias("mean")),
            F.when(F.col("won_n") > 0, F.struct(F.col("won_n"), F.col("currency"))),
        ).alias("primary"),
        F.sum("cycle_sum").alias("cycle_sum"),
        F.sum("cycle_n").alias("cycle_n"),
    )
    avg_cycle = F.col("cycle_sum") / F.col("cycle_n")
    out = g.select(
        F.coalesce(F.col("open_deals"), F.lit(0)).cast("bigint").alias("open_deals"),
        ratio_percent(F.coalesce(F.col("won_n"), F.lit(0)), F.coalesce(F.col("closed_n"), F.lit(0))).alias("win_rate"),
        F.coalesce(F.col("primary.currency"), F.lit("USD")).alias("currency"),
        F.coalesce(F.col("primary.mean"), F.lit(0.0)).alias("avg_won_deal"),
        F.when(avg_cycle.isNull() | (avg_cycle <= 0), F.lit(1.0)).otherwise(avg_cycle).alias("avg_cycle_days"),
    )
    out = out.withColumn(
        "velocity_per_day",
        F.col("open_deals") * F.col("win_rate") / 100.0 * F.col("avg_won_deal") / F.col("avg_cycle_days"),
    )
    return out.withColumn("velocity_per_month", F.col("velocity_per_day") * 30.0)
