"""Activity counts per type and per owner, and the owner-by-type table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revloom.operators.enrich import with_owner_name
from revloom.operators.filters import main_activity_date
from revloom.operators.scope import Scope
from revloom.sources.raw import ACTIVITY_TYPES


def activity_counts(engagements: DataFrame, scope: Scope) -> DataFrame:
    """Activities of the period per owner and type, ``n``, null owners included.

    Same rule as ``activities_in_period``: a type without any main date in the period is counted by its
    modified date.  Both are counted in one pass, and the choice per type is made on the counts.
    """
    counts = (
        engagements.where(F.col("activity_type").isin(ACTIVITY_TYPES))
        .groupBy("hs_owner_id", "activity_type")
        .agg(
            F.count_if(scope.contains(main_activity_date())).alias("dated"),
            F.count_if(scope.contains("hs_lastmodifieddate")).alias("modified"),
        )
    )
    # At this point a type has one row per owner, so the window stays small however many activities there are.
    dated = F.sum("dated").over(Window.partitionBy("activity_type"))
    chosen = F.when(dated > 0, F.col("dated")).otherwise(F.col("modified"))
    return counts.select("hs_owner_id", "activity_type", chosen.alias("n")).where("n > 0")


def activity_summary(counts: DataFrame) -> DataFrame:
    """Count per activity type present, plus a 'total' row that is always there (0 on empty input).

    ``counts`` comes from ``activity_counts``.  ``rollup`` gives the per-type rows and the grand total in one aggregation.
    On empty input it gives no rows, so its result is outer-joined to a
    one-row 'total' literal; the join touches only the aggregated rows.
    """
    rolled = counts.rollup("activity_type").agg(
        F.sum("n").cast("bigint").alias("activity_count"), F.grouping("activity_type").alias("_g")
    ).select(
        F.when(F.col("_g") == 1, F.lit("total")).otherwise(F.col("activity_type")).alias("activity_type"),
        "activity_count",
    )
    total = counts.sparkSession.createDataFrame([("total",)], "activity_type string")
    joined = rolled.join(total.withColumn("_t", F.lit(True)), "activity_type", "full_outer")
    return joined.select("activity_type", F.coalesce(F.col("activity_count"), F.lit(0)).cast("bigint").alias("activity_count"))


def activities_by_owner(counts: DataFrame, owners: DataFrame) -> DataFrame:
    """Count per (owner, type) with the owner's name, else the raw owner text; null owners dropped."""
    agg = counts.where(F.col("hs_owner_id").isNotNull()).select(
        "hs_owner_id", "activity_type", F.col("n").cast("bigint").alias("activity_count")
    )
    return with_owner_name(agg, owners, "raw").select("hs_owner_id", "activity_type", "activity_count", "owner_name")


def activity_pivot(by_owner: DataFrame) -> DataFrame:
    """One row per owner name, one column per activity type: the mean count over namesakes, 0 if none."""
    p = (
        by_owner.where(F.col("owner_name").isNotNull())
        .groupBy("owner_name")
        .pivot("activity_type", ACTIVITY_TYPES)
        .agg(F.avg("activity_count"))
    )
    return p.select("owner_name", *[F.coalesce(F.col(t), F.lit(0.0)).alias(t) for t in ACTIVITY_TYPES])


def deal_activity_counts(deals: DataFrame, associations: DataFrame) -> DataFrame:
    """Distinct linked activities of each type per deal, zero included, and their total.

    Links are reduced to distinct (deal, type, activity) triples and counted
    per deal with a pivot over the five known types before meeting the deals.
    """
    triples = (
        associations.where((F.col("from_type") == "deals") & F.col("to_type").isin(ACTIVITY_TYPES))
        .select("from_id", "to_type", "to_id")
        .distinct()
    )
    counts = triples.groupBy(F.col("from_id").alias("_deal")).pivot("to_type", ACTIVITY_TYPES).count()
    joined = deals.select("id").join(counts, F.col("id") == F.col("_deal"), "left")
    cols = [F.coalesce(F.col(t), F.lit(0)).cast("bigint").alias(t) for t in ACTIVITY_TYPES]
    total = sum((F.coalesce(F.col(t), F.lit(0)) for t in ACTIVITY_TYPES), F.lit(0)).cast("bigint")
    return joined.select("id", *cols, total.alias("total_activities"))
