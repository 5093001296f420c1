"""CRM hygiene: how many deal records fail each data-quality check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revloom.functions.parse import DECIMAL_PATTERN, parse_time
from revloom.operators.enrich import with_stage_outcome
from revloom.operators.links import with_ghost_flag
from revloom.operators.scope import Scope
from revloom.sources.conform import latest_version, type_deals


def data_quality_audit(
    raw_deals: DataFrame, associations: DataFrame, owners: DataFrame, stages: DataFrame, scope: Scope
) -> DataFrame:
    """One row per check: (check_name, affected, checked).

    Checks over current deals: stale open deals, lost deals without links
    to engagement or without a reason, missing or unknown owners, unknown
    stages, unreadable amount and close-date text, and unknown closed flags;
    plus repeated raw rows.  All checks come from one aggregation over the
    current deals; only the raw row count is a separate (count-only) scan.
    """
    current_raw = latest_version(raw_deals, ["id"]).select(
        "*", F.col("amount").alias("_raw_amount"), F.col("closedate").alias("_raw_closedate")
    )
    conformed = type_deals(current_raw, keep=["_raw_amount", "_raw_closedate"])
    owner_keys = owners.select(F.col("owner_id").cast("string").alias("_owner_key")).distinct()
    with_owner = conformed.join(owner_keys, F.col("hs_owner_id") == F.col("_owner_key"), "left")
    tagged = with_stage_outcome(with_owner, stages)
    flagged = with_ghost_flag(tagged, associations)

    in_period = (F.col("is_closed") == F.lit(True)) & scope.contains("closedate")
    lost = in_period & ~F.col("is_won")
    no_owner = F.col("hs_owner_id").isNull() | (F.col("hs_owner_id") == "")
    stale = ~F.coalesce(F.col("is_closed"), F.lit(False)) & (F.col("closedate") < F.lit(scope.as_of))
    raw_amount = F.col("_raw_amount")
    raw_close = F.col("_raw_closedate")
    g = flagged.agg(
        F.count("*").alias("deals"),
        F.count_if(stale).alias("stale_open"),
        F.count_if(lost).alias("lost"),
        F.count_if(lost & F.col("is_ghost")).alias("ghost_lost"),
        F.count_if(lost & (F.col("closed_lost_reason").isNull() | (F.col("closed_lost_reason") == ""))).alias(
            "missing_lost_reason"),
        F.count_if(no_owner).alias("no_owner"),
        F.count_if(~no_owner & F.col("_owner_key").isNull()).alias("unknown_owner"),
        F.count_if(F.col("stage_outcome").isNull()).alias("unknown_stage"),
        F.count_if(raw_amount.isNotNull() & ~raw_amount.rlike(DECIMAL_PATTERN)).alias("unreadable_amount"),
        F.count_if(raw_close.isNotNull() & parse_time(raw_close).isNull()).alias("unreadable_closedate"),
        F.count_if(F.col("is_closed").isNull()).alias("unknown_closed_flag"),
    )
    raw_rows = raw_deals.agg(F.count("*")).scalar()
    checks = [
        ("stale_open", "deals"), ("ghost_lost", "lost"), ("missing_lost_reason", "lost"), ("no_owner", "deals"),
        ("unknown_owner", "deals"), ("unknown_stage", "deals"), ("unreadable_amount", "deals"),
        ("unreadable_closedate", "deals"), ("unknown_closed_flag", "deals"),
    ]
    rows = [F.struct(F.lit("repeated_rows").alias("check_name"), (raw_rows - F.col("deals")).cast("bigint").alias("affected"),
                     raw_rows.cast("bigint").alias("checked"))]
    rows += [
        F.struct(F.lit(name).alias("check_name"), F.col(name).cast("bigint").alias("affected"),
                 F.col(base).cast("bigint").alias("checked"))
        for name, base in checks
    ]
    return g.select(F.explode(F.array(*rows)).alias("c")).select("c.*")
