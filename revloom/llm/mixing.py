"""Mixing of sources to target weights by weighted fair queueing.

Each source is a queue of its documents in a shuffled (hashed) order, and is served in proportion to
its target.  A document's virtual finish time is the number of words its source has served up to and
including it, divided by the source's target.  Sorting all documents of all sources by that time
interleaves them evenly, and a source short of its target starts a second pass.

The targets add up to the word budget, so the sorted sequence reaches the budget at virtual time 1,
where every source has served exactly its target.  Cutting there needs no running total over the whole sequence.

Running totals per source are taken in two steps, within hashed buckets and over bucket sums, so
one source may hold most of all documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revloom.llm.stored import stored

#: Words are runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
BUCKETS = 4096
#: How often one document may occur in the mix.
PASSES = 2


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float) -> DataFrame:
    """Words that each source should give: ``source``, ``source_size``, ``target``.

    ``sizes`` has ``source`` and ``source_size``, one row per source (a small table, ranked in one task).
    Sources in code-point order, null last, take ``weights`` in turn and divide ``share`` times all words by
    them.  No target exceeds ``PASSES`` times its source's words; the excess goes to the others by weight.

    With sources in order of limit per weight, the level (words per unit of weight) left after filling
    the first k sources grows while they are full and falls afterwards, so the common level is the largest one.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    rest = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    every = Window.partitionBy(F.lit(0))
    turn = F.array(*[F.lit(float(w)) for w in weights])
    return (
        sizes.withColumn("weight", F.element_at(turn, ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int")))
        .withColumn("limit", F.col("source_size").cast("double") * PASSES)
        .withColumn("budget", F.sum("source_size").over(every) * F.lit(float(share)))
        .withColumn("level", (F.col("budget") - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(rest))
        .withColumn("target", F.least("limit", F.col("weight") * F.max("level").over(every)))
        .select("source", "source_size", "target")
    )


def fair_mix(
    docs: DataFrame,
    weights: Sequence[float],
    share: float,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Plan of the mix, one row per document, those it leaves out included.

    Returns ``key``, the ``keep`` columns in a struct ``kept``, ``size`` (words; null text: 0), ``source_size``,
    ``target``, and ``served``: for each pass that takes the document, its virtual ``finish`` and the
    ``words`` taken.  The document at a source's cut gives only its first words.  Texts without words are
    never taken.  Reruns agree; repeated rows count as separate documents.
    """
    hashed = F.xxhash64(F.lit("mix"), F.col(key))
    # Never null, so that windows and the join below share one shuffle of the texts.
    queue = F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit(""))
    rows = docs.select(
        F.col(key).alias("key"),
        F.col(source).alias("source"),
        queue.alias("queue"),
        F.struct(*[F.col(c) for c in keep] or [F.lit(None).alias("nothing")]).alias("kept"),
        word_count(F.col(text)).alias("size"),
        hashed.alias("hash"),
        F.pmod(hashed, F.lit(BUCKETS)).cast("int").alias("bucket"),
    )
    buckets = stored(rows.groupBy("source", "queue", "bucket").agg(F.sum("size").alias("words")), "mix_buckets")
    targets = source_targets(buckets.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share)
    starts = buckets.select(
        F.col("source").alias("of"),
        "queue",
        "bucket",
        (F.sum("words").over(Window.partitionBy("queue").orderBy("bucket")) - F.col("words")).alias("start"),
    )
    places = starts.join(targets, F.col("of").eqNullSafe(F.col("source"))).drop("source", "of")
    inside = Window.partitionBy("queue", "bucket").orderBy("hash", "key", "size").rowsBetween(Window.unboundedPreceding, 0)
    quota = F.round("target").cast("long")

    def served(turn: int) -> Column:
        end = F.col("end") + turn * F.col("source_size")
        words = F.least(F.col("size"), quota - end + F.col("size"))
        return F.when(words > 0, F.struct((end / F.col("target")).alias("finish"), words.alias("words")))

    return (
        rows.withColumn("inside", F.sum("size").over(inside))
        .join(places, ["queue", "bucket"])
        .withColumn("end", F.col("start") + F.col("inside"))
        .select("key", "kept", "size", "source_size", "target", F.array_compact(F.array(*[served(i) for i in range(PASSES)])).alias("served"))
    )


def mixed_documents(docs: DataFrame, weights: Sequence[float], share: float) -> DataFrame:
    """The mix itself: rows of ``docs``, sorted by virtual finish time, taken twice where a source needs it.

    Texts stay whole: the document at a source's cut is in if at least half of its words are.
    """
    names = docs.columns
    return (
        fair_mix(docs, weights, share, keep=tuple(names))
        .select("kept", "size", F.explode("served").alias("pass"))
        .filter(2 * F.col("pass.words") >= F.col("size"))
        .orderBy("pass.finish")
        .select(*[F.col("kept").getField(c).alias(c) for c in names])
    )
