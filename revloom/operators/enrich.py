"""Dimension joins: owner names, stage labels, stage probabilities and outcomes.

Dimensions are joined without hints.  Owners and stages are small, so Spark
broadcasts them when their estimated size is under
``spark.sql.autoBroadcastJoinThreshold`` (and AQE does so at run time from the
measured size); a larger dimension falls back to a shuffle join.  Each
dimension is reduced to one row per join key first, so no join multiplies
facts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revloom.functions.numeric import round_half_even

FORECAST_BUCKETS = ["Commit", "Highly Likely", "Best Case"]


def owner_name_column(matched: Column, full_name: Column, owner_text: Column, fallback: str) -> Column:
    """The rep name rule: a matched owner's full name, else the raw id text.

    In mode 'unassigned' a null or '' id becomes 'Unassigned'; in mode 'raw'
    the text is kept as it is.
    """
    if fallback not in ("unassigned", "raw"):
        raise ValueError("fallback must be 'unassigned' or 'raw'")
    if fallback == "raw":
        return F.when(matched, full_name).otherwise(owner_text)
    return F.when(matched, full_name).otherwise(
        F.coalesce(F.nullif(owner_text, F.lit("")), F.lit("Unassigned"))
    )


def with_owner_name(
    df: DataFrame, owners: DataFrame, fallback: str = "unassigned", owner_col: str = "hs_owner_id",
    name_col: str = "owner_name",
) -> DataFrame:
    """Attach the owner's display name by ``owner_col`` text equal to the decimal owner id."""
    dim = owners.select(
        F.col("owner_id").cast("string").alias("_owner_key"),
        F.col("full_name").alias("_full_name"),
        F.lit(True).alias("_matched"),
    )
    joined = df.join(dim, F.col(owner_col) == F.col("_owner_key"), "left")
    name = owner_name_column(F.coalesce(F.col("_matched"), F.lit(False)), F.col("_full_name"), F.col(owner_col), fallback)
    return joined.withColumn(name_col, name).drop("_owner_key", "_full_name", "_matched")


def with_stage_label(df: DataFrame, stages: DataFrame) -> DataFrame:
    """Attach 'Stage (Pipeline)' labels by (pipeline, dealstage).

    Unmatched deals keep their raw stage id as the label and get an empty
    pipeline label.
    """
    dim = stages.where(F.col("object_type") == "deals").select(
        F.col("pipeline_id").alias("_sp"),
        F.col("stage_id").alias("_ss"),
        F.col("label").alias("_label"),
        F.col("pipeline_label").alias("_plabel"),
    ).dropDuplicates(["_sp", "_ss"])
    joined = df.join(dim, (F.col("pipeline") == F.col("_sp")) & (F.col("dealstage") == F.col("_ss")), "left")
    matched = F.col("_sp").isNotNull()
    stage_label = (
        F.when(matched & (F.col("_plabel") != ""), F.concat(F.col("_label"), F.lit(" ("), F.col("_plabel"), F.lit(")")))
        .when(matched, F.col("_label"))
        .otherwise(F.col("dealstage"))
    )
    return (
        joined.withColumn("stage_label", stage_label)
        .withColumn("pipeline_label", F.when(matched, F.col("_plabel")).otherwise(F.lit("")))
        .drop("_sp", "_ss", "_label", "_plabel")
    )


def normalize_probability(p: Column) -> Column:
    """A stage probability as a fraction: above 1 it is a percentage; rounded to 2 places."""
    frac = F.when(p > 1, p / 100.0).otherwise(p)
    return round_half_even(frac, 2)


def stage_probability_dimension(stages: DataFrame) -> DataFrame:
    """One row per stage id across all object types, the greatest ``source_order`` winning."""
    return stages.groupBy("stage_id").agg(
        F.max_by(F.struct(normalize_probability(F.col("probability")).alias("p"), F.lower("label").alias("l")),
                 F.col("source_order")).alias("_s")
    ).select(F.col("stage_id").alias("_sid"), F.col("_s.p").alias("_p"), F.col("_s.l").alias("_l"))


def with_stage_probability(df: DataFrame, stages: DataFrame, default: float = 0.5) -> DataFrame:
    """Attach ``probability`` and lower-cased ``stage_label`` by stage id alone.

    An unknown or null stage gets ``default`` and ''.  The deal's own
    probability property is ignored.
    """
    joined = df.join(stage_probability_dimension(stages), F.col("dealstage") == F.col("_sid"), "left")
    matched = F.col("_sid").isNotNull()
    return (
        joined.withColumn("probability", F.when(matched, F.col("_p")).otherwise(F.lit(float(default))))
        .withColumn("stage_label", F.when(matched, F.col("_l")).otherwise(F.lit("")))
        .drop("_sid", "_p", "_l")
    )


def with_stage_outcome(df: DataFrame, stages: DataFrame) -> DataFrame:
    """Tag each deal 'won', 'lost' or 'open' from its (pipeline, stage) flags; null if unknown."""
    dim = stages.where(F.col("object_type") == "deals").select(
        F.col("pipeline_id").alias("_op"),
        F.col("stage_id").alias("_os"),
        F.when(F.col("is_won"), "won").when(F.col("is_closed"), "lost").otherwise("open").alias("stage_outcome"),
    ).dropDuplicates(["_op", "_os"])
    joined = df.join(dim, (F.col("pipeline") == F.col("_op")) & (F.col("dealstage") == F.col("_os")), "left")
    return joined.drop("_op", "_os")


def forecast_bucket(probability: Column, category: Column, stage_label: Column) -> Column:
    """'Commit', 'Highly Likely' or 'Best Case' from probability, category and stage label."""
    label = F.lower(F.coalesce(stage_label, F.lit("")))
    commit = (
        (probability >= 0.8)
        | F.lower(category).eqNullSafe("commit")
        | label.contains("proposal")
        | label.contains("contract")
    )
    return F.when(commit, "Commit").when(probability >= 0.5, "Highly Likely").otherwise("Best Case")
