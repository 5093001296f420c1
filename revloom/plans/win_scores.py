"""How likely open deals are to be won, learned from how earlier deals ended."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revloom.functions.numeric import elapsed_days
from revloom.operators.scope import ts
from revloom.plans.history import with_stage_flags

#: Days in a stage from which the next class of waiting time begins; and the most stages that are told apart by number.
WAITS, MOST_STEPS = (7, 14, 30, 60, 90, 180), 8
TRAITS = ["stage", "step", "wait"]
HASHED = 4096


def stage_stays(history: DataFrame, stages: DataFrame, as_of: datetime) -> DataFrame:
    """Every stay of a deal in a stage up to ``as_of``: its ``step`` (1 for the deal's first), when it ended, and the deal's next closed stage.

    ``left_at`` and ``outcome`` (``entered_at`` and ``won`` of that closed stage) are null if nothing followed.
    """
    past = history.where(F.col("entered_at") <= ts(as_of)).select("deal_id", "entered_at", "pipeline", "stage_id").distinct()
    order = [F.col(c) for c in ("entered_at", "pipeline", "stage_id")]
    onward = Window.partitionBy("deal_id").orderBy(*order)
    backward = Window.partitionBy("deal_id").orderBy(*[c.desc() for c in order])
    ending = F.when(F.col("closed"), F.struct("entered_at", "won"))
    return with_stage_flags(past, stages).select(
        "*",
        F.row_number().over(onward).alias("step"),
        F.lag("entered_at").over(backward).alias("left_at"),
        F.last(ending, ignorenulls=True).over(backward.rowsBetween(Window.unboundedPreceding, -1)).alias("outcome"),
    )


def _traits(at: Column) -> list[Column]:
    """What a stay looks like at an instant, as few classes."""
    waited = elapsed_days(at, "entered_at")
    return [
        F.concat_ws("/", F.coalesce("pipeline", F.lit("")), F.coalesce("stage_id", F.lit(""))).alias("stage"),
        F.least("step", F.lit(MOST_STEPS)).cast("string").alias("step"),
        sum((F.when(waited >= days, 1).otherwise(0) for days in WAITS), F.lit(0)).cast("string").alias("wait"),
    ]


def win_scores(history: DataFrame, deals: DataFrame, stages: DataFrame, as_of: datetime) -> DataFrame:
    """``win_probability`` of each deal that is open at ``as_of``: the chance that it is won once it closes.

    Logistic regression on the deal's stage, how many stages it has been through, and its time in the present one.  It learns from
    all deals that had closed by ``as_of``, as they stood at the start of each month while they were open, which is how open
    deals are seen now.  Nothing after ``as_of`` is read.  Equal cases are counted first, so the fit takes as many rows as there
    are kinds of cases, whatever the number of deals.  Without any closed deal all scores are 0.5.
    """
    stays = stage_stays(history, stages, as_of).where("NOT closed")
    month = F.date_trunc("month", F.col("entered_at"))
    starts = F.filter(F.sequence(month, F.col("left_at"), F.expr("INTERVAL 1 MONTH")), lambda m: (m >= F.col("entered_at")) & (m < F.col("left_at")))
    seen = stays.where("outcome IS NOT NULL").select("*", F.explode(starts).alias("seen_at"))
    cases = seen.select(*_traits(F.col("seen_at")), F.col("outcome.won").cast("double").alias("won")).groupBy(*TRAITS, "won").agg(F.count("*").cast("double").alias("cases"))
    # One win and one loss of no particular kind, so that either outcome stays possible.
    even = history.sparkSession.createDataFrame([(None, None, None, won, 1.0) for won in (0.0, 1.0)], "stage string, step string, wait string, won double, cases double")
    hasher = FeatureHasher(inputCols=TRAITS, outputCol="features", numFeatures=HASHED)
    learner = LogisticRegression(labelCol="won", weightCol="cases", regParam=0.001, standardization=False)
    model = learner.fit(hasher.transform(cases.unionByName(even).repartition(1)))
    opened = stays.where("left_at IS NULL").select("deal_id", *_traits(ts(as_of))).join(deals.select("id"), F.col("deal_id") == F.col("id"))
    return model.transform(hasher.transform(opened)).select("id", vector_to_array("probability")[1].alias("win_probability"))
