"""Weighted pipeline, forecast categories and the forecast-month buckets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revloom.functions.numeric import money_sum
from revloom.operators.currency import mark_primary
from revloom.operators.enrich import forecast_bucket, with_owner_name, with_stage_probability
from revloom.operators.filters import open_deals
from revloom.operators.scope import Scope, ts


def weighted_open_value(deals: DataFrame, stages: DataFrame, default_probability: float = 0.5) -> DataFrame:
    """Open pipeline per currency weighted by stage probability (unknown stages at the default)."""
    opened = with_stage_probability(open_deals(deals).select("id", "dealstage", "amount", "currency"), stages,
                                    default_probability)
    agg = opened.groupBy("currency").agg(
        money_sum(F.col("amount") * F.col("probability")).alias("weighted_value"),
        money_sum("amount").alias("unweighted_value"),
        F.count("*").alias("deal_count"),
    )
    return mark_primary(agg).select(
        "currency", "weighted_value", "unweighted_value", "deal_count", "is_primary", "total_deals"
    )


def forecast_by_category(deals: DataFrame) -> DataFrame:
    """Open pipeline per (forecast category as written, currency); null categories dropped."""
    return (
        open_deals(deals)
        .where(F.col("hs_forecast_category").isNotNull())
        .groupBy("hs_forecast_category", "currency")
        .agg(money_sum("amount").alias("total_value"), F.count("*").alias("deal_count"))
        .withColumn("avg_deal_size", F.col("total_value") / F.col("deal_count"))
    )


def assign_forecast_buckets(deals: DataFrame, stages: DataFrame, owners: DataFrame, scope: Scope) -> DataFrame:
    """Open deals closing in the ``as_of`` month, each put in Commit, Highly Likely or Best Case.

    Stage probabilities default to 0 for unknown stages here.  The month runs
    from the 1st 00:00 through the next month's first instant, inclusive.
    """
    start, end = scope.forecast_month()
    month = open_deals(deals).where(F.col("closedate").between(ts(start), ts(end)))
    month = month.select("id", "hs_owner_id", "currency", "amount", "dealstage", "hs_forecast_category")
    probs = with_stage_probability(month, stages, 0.0)
    named = with_owner_name(probs, owners, "unassigned", name_col="rep_name")
    return named.select(
        "id",
        "rep_name",
        "currency",
        "amount",
        "probability",
        forecast_bucket(F.col("probability"), F.col("hs_forecast_category"), F.col("stage_label")).alias("bucket"),
    )


def forecast_buckets_by_rep(buckets: DataFrame) -> DataFrame:
    """Per (rep name, currency, bucket): value and deal count; namesakes merge."""
    return (
        buckets.where(F.col("rep_name").isNotNull())
        .groupBy("rep_name", "currency", "bucket")
        .agg(money_sum("amount").alias("value"), F.count("*").alias("deals"))
    )


def forecast_bucket_totals(buckets: DataFrame) -> DataFrame:
    """Per (bucket, currency): value and deal count."""
    return buckets.groupBy("bucket", "currency").agg(money_sum("amount").alias("value"), F.count("*").alias("deals"))


def forecast_pivot(by_rep: DataFrame) -> DataFrame:
    """One row per (currency, rep) with the three bucket values, zero-filled, and their total."""
    p = by_rep.groupBy("currency", "rep_name").pivot("bucket", ["Commit", "Highly Likely", "Best Case"]).agg(
        F.sum("value")
    )
    c, h, b = (F.coalesce(F.col(x), F.lit(0.0)) for x in ("Commit", "Highly Likely", "Best Case"))
    return p.select(
        "currency",
        "rep_name",
        c.alias("commit_amount"),
        h.alias("highly_likely_amount"),
        b.alias("best_case_amount"),
        (c + h + b).alias("total_amount"),
    )
