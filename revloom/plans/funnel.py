"""Lifecycle funnel of new contacts, conversion between stages, funnel shape and lead sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revloom.functions.numeric import ratio_percent
from revloom.operators.filters import new_contacts
from revloom.operators.scope import Scope, utc, ts
from revloom.sources.raw import LIFECYCLE_STAGES

FUNNEL_STAGES = ["subscriber"] + LIFECYCLE_STAGES

# A stage counts as reached from one millisecond after the epoch: the epoch
# itself marks an unset date.
REACHED_FROM = utc(1970, 1, 1, 0, 0, 0, 1000)


def funnel_stage_counts(contacts: DataFrame, scope: Scope) -> DataFrame:
    """Six rows (stage, stage_order, contact_count) for contacts created in the period.

    All six counts come from one aggregation; stages are counted
    independently, so a later stage may exceed an earlier one.  No contacts
    in the period give no rows.
    """
    reached = [
        F.count_if(F.col(f"hs_lifecyclestage_{s}_date") >= ts(REACHED_FROM)).alias(s) for s in LIFECYCLE_STAGES
    ]
    counts = new_contacts(contacts, scope).agg(F.count("*").alias("subscriber"), *reached)
    counts = counts.where(F.col("subscriber") > 0)
    stacked = F.explode(
        F.array(*[
            F.struct(F.lit(s).alias("stage"), F.lit(i + 1).alias("stage_order"), F.col(s).cast("bigint").alias("contact_count"))
            for i, s in enumerate(FUNNEL_STAGES)
        ])
    )
    return counts.select(stacked.alias("r")).select("r.*")


def funnel_conversion_rates(stage_counts: DataFrame) -> DataFrame:
    """Five adjacent-stage steps '<from>_to_<to>' with counts and the conversion rate in percent.

    The window runs over the six stage rows only.
    """
    w = Window.orderBy("stage_order")
    nxt = stage_counts.select(
        "stage",
        "stage_order",
        F.col("contact_count").alias("from_count"),
        F.lead("stage").over(w).alias("_to"),
        F.lead("contact_count").over(w).alias("to_count"),
    ).where(F.col("_to").isNotNull())
    return nxt.select(
        F.concat(F.col("stage"), F.lit("_to_"), F.col("_to")).alias("step"),
        "from_count",
        "to_count",
        ratio_percent("to_count", "from_count").alias("conversion_rate"),
    )


def funnel_shape(stage_counts: DataFrame) -> DataFrame:
    """Each stage's count as a share of the largest stage (0 when the largest is 0)."""
    top = F.max("contact_count").over(Window.partitionBy())
    return stage_counts.select(
        "stage",
        "stage_order",
        "contact_count",
        F.when(top == 0, F.lit(0.0)).otherwise(F.col("contact_count") / top).alias("share"),
    )


def lead_source_breakdown(contacts: DataFrame, scope: Scope, keep_null_keys: bool = False) -> DataFrame:
    """New contacts per original source as written; those without a source only with ``keep_null_keys``."""
    return (
        new_contacts(contacts, scope)
        .where(F.col("hs_analytics_source").isNotNull() | F.lit(keep_null_keys))
        .groupBy("hs_analytics_source")
        .agg(F.count("*").alias("contact_count"))
    )


def lifecycle_stage_durations(contacts: DataFrame, scope: Scope, accuracy: int = 10_000) -> DataFrame:
    """Time between consecutive lifecycle entries of contacts created in the period.

    Steps run from creation to the lead entry, then lead through customer.  A
    contact counts in a step when both dates are set (stage dates from one
    millisecond after the epoch).  Days are fractional elapsed time and may be
    negative when a later stage was entered first.  Per step: ``contacts``,
    ``avg_days`` and ``approx_median_days`` (rank error at most 1/accuracy of
    the count), computed in one aggregation.
    """
    reached = ts(REACHED_FROM)
    dates = [F.col("createdate")] + [
        F.when(F.col(f"hs_lifecyclestage_{s}_date") >= reached, F.col(f"hs_lifecyclestage_{s}_date")) for s in LIFECYCLE_STAGES
    ]
    days = [
        F.when(a.isNotNull() & b.isNotNull(), (F.unix_micros(b) - F.unix_micros(a)) / F.lit(86_400_000_000.0))
        for a, b in zip(dates[:-1], dates[1:])
    ]
    steps = [f"{a}_to_{b}" for a, b in zip(FUNNEL_STAGES[:-1], FUNNEL_STAGES[1:])]
    rows = new_contacts(contacts, scope).select(F.explode(F.array(*[
        F.struct(F.lit(i + 1).alias("step_order"), F.lit(name).alias("step"), d.alias("days"))
        for i, (name, d) in enumerate(zip(steps, days))
    ])).alias("s")).select("s.*")
    return (
        rows.where(F.col("days").isNotNull())
        .groupBy("step_order", "step")
        .agg(
            F.count("*").cast("bigint").alias("contacts"),
            F.avg("days").alias("avg_days"),
            F.percentile_approx("days", 0.5, accuracy).alias("approx_median_days"),
        )
        .select("step", "step_order", "contacts", "avg_days", "approx_median_days")
    )
