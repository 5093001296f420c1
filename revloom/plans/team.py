"""The rep scorecard, for one period or many named periods in one job."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revloom.functions.numeric import money_sum, ratio_percent
from revloom.operators.enrich import with_owner_name
from revloom.operators.periods import period_bounds
from revloom.operators.scope import Scope

SCORECARD_COLUMNS = [
    "hs_owner_id", "currency", "rep_name", "open_pipeline", "open_deals", "closed_won_revenue",
    "lost_revenue", "deals_won", "deals_lost", "deals_closed", "win_rate", "loss_rate", "avg_deal_size",
]


def _partial(df: DataFrame, keys: list[str], is_open: Column, in_period: Column, keep_null_keys: bool = False) -> DataFrame:
    """Exact partial sums and counts per (keys, owner, currency); null owners count nowhere unless ``keep_null_keys``."""
    counted = F.col("hs_owner_id").isNotNull() | F.lit(keep_null_keys)
    amount = F.col("amount")
    o, w, lo = is_open & counted, in_period & F.col("is_won") & counted, in_period & ~F.col("is_won") & counted
    return df.groupBy(*keys, "hs_owner_id", "currency").agg(
        money_sum(F.when(o, amount)).alias("open_pipeline"),
        F.count_if(o).alias("open_n"),
        money_sum(F.when(w, amount)).alias("closed_won_revenue"),
        money_sum(F.when(lo, amount)).alias("lost_revenue"),
        F.count_if(w).alias("won_n"),
        F.count_if(lo).alias("lost_n"),
    )


def _finish(parts: DataFrame, keys: list[str], owners: DataFrame) -> DataFrame:
    out = parts.select(
        *keys,
        "hs_owner_id",
        "currency",
        "open_pipeline",
        F.col("open_n").cast("bigint").alias("open_deals"),
        "closed_won_revenue",
        "lost_revenue",
        F.col("won_n").cast("bigint").alias("deals_won"),
        F.col("lost_n").cast("bigint").alias("deals_lost"),
    )
    out = (
        out.withColumn("deals_closed", F.col("deals_won") + F.col("deals_lost"))
        .withColumn("win_rate", ratio_percent("deals_won", "deals_closed"))
        .withColumn("loss_rate", ratio_percent("deals_lost", "deals_closed"))
        .withColumn(
            "avg_deal_size",
            F.when(F.col("deals_won") > 0, F.col("closed_won_revenue") / F.col("deals_won")).otherwise(F.lit(0.0)),
        )
    )
    named = with_owner_name(out, owners, "unassigned", name_col="rep_name")
    return named.select(*keys, *SCORECARD_COLUMNS)


def rep_scorecard(deals: DataFrame, owners: DataFrame, scope: Scope, keep_null_keys: bool = False) -> DataFrame:
    """Per (owner, currency) with an open deal or one closed in the period: the scorecard figures.

    One aggregation over the deals computes every figure.  Deals with a null
    owner are counted nowhere; their (null, currency) rows carry zeros and the
    name 'Unassigned'.  With ``keep_null_keys`` these rows have the real figures, so all rows add up to the totals.
    """
    is_open = F.col("is_closed") == F.lit(False)
    in_period = (F.col("is_closed") == F.lit(True)) & scope.contains("closedate")
    relevant = deals.where(is_open | in_period)
    return _finish(_partial(relevant, [], is_open, in_period, keep_null_keys), [], owners)


def period_scorecard(
    spark: SparkSession, deals: DataFrame, owners: DataFrame, names: list[str], as_of: datetime
) -> DataFrame:
    """The scorecard for every named period in one job and one scan of the deals.

    The period table has one row per name, so it travels as a scalar
    subquery: an array of (name, start, end).  Each deal keeps the periods it
    counts in (an open deal every period, a closed deal those containing its
    close date), is exploded over them, and one aggregation per (period,
    owner, currency) follows.
    """
    bounds = period_bounds(spark, list(dict.fromkeys(names)), as_of)
    periods = bounds.agg(F.collect_list(F.struct("period_name", "period_start", "period_end"))).scalar()
    is_open = F.col("is_closed") == F.lit(False)
    is_closed = F.col("is_closed") == F.lit(True)
    slim = deals.where(is_open | (is_closed & F.col("closedate").isNotNull())).select(
        "hs_owner_id", "currency", "amount", "is_closed", "is_won", "closedate", periods.alias("_periods")
    )
    counts_in = F.filter(
        "_periods", lambda p: is_open | F.col("closedate").between(p["period_start"], p["period_end"])
    )
    tagged = slim.select("*", F.explode(counts_in).alias("_p")).withColumn("period_name", F.col("_p.period_name"))
    return _finish(_partial(tagged, ["period_name"], is_open, is_closed), ["period_name"], owners)
