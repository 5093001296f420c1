"""Association (link) operators: linked ids, ghost deals, meeting counts, first meetings.

Links are the largest table and one record may hold a large share of them,
so every operator here filters links by type first and aggregates them before
joining deals.  Distinct pairs shuffle on (from_id, to_id), which spreads a
hot record's links over many tasks; per-deal counts then use partial
(map-side) aggregation.  Ids are unique only within an object type, so both
``from_type`` and ``to_type`` are always constrained.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revloom.functions.numeric import elapsed_days
from revloom.operators.filters import activities_in_period
from revloom.operators.scope import Scope

ENGAGING_TYPES = ["meetings", "calls", "emails", "notes"]
#: Span of the ids that are gathered together.
RUN = 100_000


def link_pairs(associations: DataFrame, from_type: str, to_types: list[str]) -> DataFrame:
    """Distinct (from_id, to_id) pairs between two object types, labels ignored."""
    return (
        associations.where((F.col("from_type") == from_type) & F.col("to_type").isin(to_types))
        .select("from_id", "to_id")
        .distinct()
    )


def linked_pairs(records: DataFrame, associations: DataFrame, to_type: str, from_type: str = "deals") -> DataFrame:
    """Distinct (from_id, to_id) pairs of the given records and what they link to, spread by both ids."""
    pairs = link_pairs(associations, from_type, [to_type])
    return pairs.join(records.select(F.col("id").alias("from_id")), "from_id", "left_semi")


def associated_ids(records: DataFrame, associations: DataFrame, to_type: str, from_type: str = "deals") -> DataFrame:
    """For each record, the sorted distinct ids it links to of one target type ([] if none).

    The links of a busy record are first gathered and sorted in runs of neighbouring ids, over many tasks; its array is
    then made of whole runs.
    """
    pairs = link_pairs(associations, from_type, [to_type])
    runs = pairs.groupBy("from_id", F.floor(F.col("to_id") / F.lit(RUN)).alias("run")).agg(F.sort_array(F.collect_list("to_id")).alias("ids"))
    in_order = F.sort_array(F.collect_list(F.struct("run", "ids")))
    per_record = runs.groupBy("from_id").agg(F.flatten(F.transform(in_order, lambda r: r["ids"])).alias("to_ids"))
    return (
        records.select("id")
        .join(per_record, F.col("id") == F.col("from_id"), "left")
        .select("id", F.coalesce(F.col("to_ids"), F.array().cast("array<bigint>")).alias("to_ids"))
    )


def engaged_deal_ids(associations: DataFrame) -> DataFrame:
    """Deal ids with at least one link to a meeting, call, email or note (tasks do not count)."""
    return (
        associations.where((F.col("from_type") == "deals") & F.col("to_type").isin(ENGAGING_TYPES))
        .groupBy(F.col("from_id").alias("_engaged_id"))
        .agg(F.lit(True).alias("_engaged"))
    )


def ghost_deals(deals: DataFrame, associations: DataFrame) -> DataFrame:
    """Deals with no link to a meeting, call, email or note at any time."""
    return deals.join(engaged_deal_ids(associations), F.col("id") == F.col("_engaged_id"), "left_anti")


def with_ghost_flag(deals: DataFrame, associations: DataFrame) -> DataFrame:
    """Add ``is_ghost`` to each deal, without changing the row count."""
    joined = deals.join(engaged_deal_ids(associations), F.col("id") == F.col("_engaged_id"), "left")
    return joined.withColumn("is_ghost", F.col("_engaged").isNull()).drop("_engaged_id", "_engaged")


def meeting_counts(associations: DataFrame) -> DataFrame:
    """Distinct linked meetings per deal id, over all time."""
    return (
        link_pairs(associations, "deals", ["meetings"])
        .groupBy(F.col("from_id").alias("_mc_id"))
        .agg(F.count("*").alias("_mc"))
    )


def with_meeting_count(deals: DataFrame, associations: DataFrame) -> DataFrame:
    """Add ``meeting_count`` (0 when none) to each deal."""
    joined = deals.join(meeting_counts(associations), F.col("id") == F.col("_mc_id"), "left")
    return joined.withColumn("meeting_count", F.coalesce(F.col("_mc"), F.lit(0)).cast("bigint")).drop("_mc_id", "_mc")


def with_first_meeting(
    closed: DataFrame, associations: DataFrame, engagements: DataFrame, scope: Scope
) -> DataFrame:
    """Add ``first_meeting_at`` and fractional ``days_to_close`` to each closed deal.

    Meetings are the in-period meetings of ``activities_in_period``.  A meeting
    linked to several of the given deals is credited to the greatest deal id
    only.
    """
    deal_ids = closed.select(F.col("id").alias("_deal"))
    pairs = link_pairs(associations, "deals", ["meetings"])
    credited = (
        pairs.join(deal_ids, F.col("from_id") == F.col("_deal"), "inner")
        .groupBy("to_id")
        .agg(F.max("from_id").alias("_credit"))
    )
    meetings = activities_in_period(engagements, scope).where(F.col("activity_type") == "meetings").select(
        F.col("id").alias("_mid"), "activity_at"
    )
    first = (
        credited.join(meetings, F.col("to_id") == F.col("_mid"), "inner")
        .groupBy("_credit")
        .agg(F.min("activity_at").alias("first_meeting_at"))
    )
    joined = closed.join(first, F.col("id") == F.col("_credit"), "left").drop("_credit")
    return joined.withColumn(
        "days_to_close",
        F.when(F.col("first_meeting_at").isNotNull(), elapsed_days("closedate", "first_meeting_at")),
    )
