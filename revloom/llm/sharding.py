"""Shards of near-equal size from a fixed number of virtual slots.

A record's key is hashed into one of a few thousand slots and never changes its slot.  A small
table maps slots to shards.  Balancing works on that table alone: bytes are summed per slot, and the
largest slots are dealt first, each to the shard with the fewest bytes so far.  Later versions of
the map move only the slots that must move, so the records of all other slots stay where they are.

Everything here is built-in Spark expressions.  Only the slot table (``slots`` rows, a parameter)
is ever gathered in one task or broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revloom.llm.stored import stored

SLOTS = 4096


def slot_of(*key: Column, slots: int = SLOTS) -> Column:
    """The virtual slot of a record.  The key should be nearly unique; null keys share one slot."""
    return F.pmod(F.xxhash64(*key), F.lit(slots)).cast("int")


def slot_weights(records: DataFrame, slots: int = SLOTS) -> DataFrame:
    """Bytes and records of every slot, empty ones included, from columns ``virtual_slot`` and ``size``."""
    summed = records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("records"))
    every = records.sparkSession.range(slots).select(F.col("id").cast("int").alias("virtual_slot"))
    return every.join(F.broadcast(summed), "virtual_slot", "left").na.fill(0, ["bytes", "records"])


def _deal(slots: DataFrame, held: DataFrame) -> DataFrame:
    """Give each slot, largest first, to the shard that then holds the fewest bytes.

    ``held``: bytes that each shard holds already (``shard``, ``bytes``).  Both tables are bounded by
    the number of slots and shards, so one row carries them through the fold.
    """

    def place(state: Column, slot: Column) -> Column:
        least = F.array_min(state["loads"])
        grown = F.transform(
            state["loads"],
            lambda x: F.struct(
                F.when(x["shard"] == least["shard"], x["bytes"] + slot["bytes"]).otherwise(x["bytes"]).alias("bytes"),
                x["shard"].alias("shard"),
            ),
        )
        return F.struct(grown.alias("loads"), F.concat(state["placed"], F.array(least["shard"])).alias("placed"))

    loads = held.agg(F.collect_list(F.struct(F.col("bytes").cast("long").alias("bytes"), F.col("shard").cast("int").alias("shard"))).alias("loads"))
    order = F.sort_array(F.collect_list(F.struct("bytes", "virtual_slot")), asc=False)
    start = F.struct(F.col("loads"), F.expr("cast(array() as array<int>)").alias("placed"))
    return (
        slots.agg(order.alias("slots"))
        .crossJoin(loads)
        .select("slots", F.aggregate("slots", start, place)["placed"].alias("shards"))
        .select(F.inline(F.arrays_zip(F.col("slots.virtual_slot").alias("virtual_slot"), F.col("shards").alias("shard"))))
    )


def _shards(spark: SparkSession, shards: int) -> DataFrame:
    return spark.range(shards).select(F.col("id").cast("int").alias("shard"))


def first_map(weights: DataFrame, shards: int) -> DataFrame:
    """Version 1 of the slot map: ``map_version``, ``virtual_slot``, ``shard``."""
    dealt = _deal(weights, _shards(weights.sparkSession, shards).withColumn("bytes", F.lit(0)))
    return dealt.select(F.lit(1).alias("map_version"), "virtual_slot", "shard")


def rebalanced_map(current: DataFrame, weights: DataFrame, shards: int) -> DataFrame:
    """The next version of a slot map, for new slot weights or another number of shards.

    Each remaining shard keeps its slots, smallest first, up to an equal share of all bytes.  Only the
    slots beyond that share, and those of removed shards, are dealt anew.
    """
    share = weights.agg((F.sum("bytes") / shards).alias("share"))
    own = Window.partitionBy("shard").orderBy("bytes", "virtual_slot")
    marked = (
        current.join(F.broadcast(weights), "virtual_slot")
        .crossJoin(F.broadcast(share))
        .withColumn("keeps", (F.col("shard") < shards) & (F.sum("bytes").over(own) <= F.col("share")))
    )
    kept = marked.filter("keeps")
    held = (
        _shards(weights.sparkSession, shards)
        .join(kept.groupBy("shard").agg(F.sum("bytes").alias("bytes")), "shard", "left")
        .na.fill(0, ["bytes"])
    )
    version = current.agg((F.max("map_version") + 1).alias("map_version"))
    return (
        kept.select("virtual_slot", "shard")
        .unionByName(_deal(marked.filter("not keeps"), held))
        .crossJoin(F.broadcast(version))
        .select("map_version", "virtual_slot", "shard")
    )


def sharded(records: DataFrame, slot_map: DataFrame) -> DataFrame:
    """Add each record's ``shard`` and its ``position`` there, gapless from 0.

    ``records`` has ``virtual_slot`` and the columns ``key`` and ``text_crc32`` that order a slot.  A
    shard's positions are its slots' ranges one after another, so no task sorts a whole shard.
    """
    counts = records.groupBy("virtual_slot").agg(F.count("*").alias("records"))
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = slot_map.join(F.broadcast(counts), "virtual_slot").withColumn(
        "slot_start", F.coalesce(F.sum("records").over(before), F.lit(0).cast("long"))
    )
    within = Window.partitionBy("virtual_slot").orderBy("key", "text_crc32")
    return (
        records.withColumn("place", F.row_number().over(within) - 1)
        .join(F.broadcast(starts.drop("records")), "virtual_slot")
        .withColumn("position", F.col("slot_start") + F.col("place"))
        .drop("slot_start", "place")
    )


def shard_texts(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text", slots: int = SLOTS) -> DataFrame:
    """Shard every row of ``docs`` by bytes; other columns of ``docs`` are ignored.

    Returns ``key``, ``size`` (UTF-8 bytes plus 16 for the record; null text: 16), ``text_crc32`` (null
    text: that of no bytes), ``virtual_slot``, ``map_version``, ``shard`` and ``position``.  An empty table gives no rows.
    Repeated rows are separate records.  The texts are read once; later steps use the small record table.
    """
    records = stored(
        docs.select(
            F.col(key).alias("key"),
            (F.coalesce(F.octet_length(text), F.lit(0)) + 16).cast("long").alias("size"),
            F.crc32(F.coalesce(F.col(text), F.lit("")).cast("binary")).alias("text_crc32"),
        ).withColumn("virtual_slot", slot_of(F.col("key"), slots=slots)),
        "shard_records",
    )
    slot_map = stored(first_map(slot_weights(records, slots), shards), "slot_map")
    return sharded(records, slot_map)
