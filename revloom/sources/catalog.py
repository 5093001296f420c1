"""The CRM catalog: profiling properties found in records, and a per-type summary.

Profiling counts the filled values of all properties of a table in one aggregation over its current
records, and turns the few resulting rows into one row per property.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revloom.sources.raw import (
    ACTIVITY_TYPE_PROPERTIES,
    COMMON_ACTIVITY_PROPERTIES,
    COMPANY_PROPERTIES,
    CONTACT_PROPERTIES,
    DEAL_PROPERTIES,
)
from revloom.sources.conform import latest_version


def _filled(value: F.Column) -> F.Column:
    return value.isNotNull() & (value != "")


def _type_profile(current: DataFrame, object_type: F.Column, properties: dict[str, list[str]]) -> DataFrame:
    """Record and fill counts of the properties that each type has, from one aggregation over the records.

    ``properties`` maps the types in ``current`` to their property names.
    """
    names = list(dict.fromkeys(n for own in properties.values() for n in own))
    counts = current.groupBy(object_type.alias("object_type")).agg(
        F.count("*").alias("_records"), *[F.count_if(_filled(F.col(n))).alias(n) for n in names]
    )
    cells = [
        F.when(
            F.col("object_type").isin([t for t, own in properties.items() if n in own]),
            F.struct(F.lit(n).alias("name"), F.col(n).alias("filled_count")),
        )
        for n in names
    ]
    return counts.select("object_type", F.col("_records").alias("record_count"), F.inline(F.array_compact(F.array(*cells))))


def _custom_profile(live: DataFrame) -> DataFrame:
    """The same for records whose properties are name-value pairs; a record counts once per name."""
    pairs = F.coalesce("properties", F.array().cast(live.schema["properties"].dataType))
    filled = F.transform(F.filter(pairs, lambda p: _filled(p["value"])), lambda p: p["name"])
    # Besides its properties, each record gives one cell that counts the record itself.
    cells = F.concat(
        F.array(F.struct(F.lit(None).cast("string").alias("name"), F.lit(False).alias("filled"), F.lit(True).alias("is_record"))),
        F.transform(
            F.array_distinct(F.transform(pairs, lambda p: p["name"])),
            lambda n: F.struct(n.alias("name"), F.array_contains(filled, n).alias("filled"), F.lit(False).alias("is_record")),
        ),
    )
    counts = live.select("object_type", F.inline(cells)).groupBy("object_type", "is_record", "name").agg(
        F.count("*").alias("_cells"), F.count_if("filled").alias("filled_count")
    )
    records = F.max(F.when(F.col("is_record"), F.col("_cells"))).over(Window.partitionBy("object_type"))
    return counts.select("object_type", records.alias("record_count"), "name", "filled_count")


def property_profile(
    deals: DataFrame, contacts: DataFrame, companies: DataFrame, engagements: DataFrame, custom_records: DataFrame
) -> DataFrame:
    """Record and fill counts per type and property over current raw records, each table scanned once.

    Custom types also have a row without a name, so that a type whose records have no properties is known.
    """
    activities = {t: COMMON_ACTIVITY_PROPERTIES + own for t, own in ACTIVITY_TYPE_PROPERTIES.items()}
    return (
        _type_profile(latest_version(deals, ["id"]), F.lit("deals"), {"deals": DEAL_PROPERTIES})
        .unionByName(_type_profile(latest_version(contacts, ["id"]), F.lit("contacts"), {"contacts": CONTACT_PROPERTIES}))
        .unionByName(_type_profile(latest_version(companies, ["id"]), F.lit("companies"), {"companies": COMPANY_PROPERTIES}))
        .unionByName(_type_profile(latest_version(engagements, ["activity_type", "id"]), F.col("activity_type"), activities))
        .unionByName(_custom_profile(latest_version(custom_records, ["id"]).where(~F.col("archived"))))
    )


def discover_properties(
    deals: DataFrame, contacts: DataFrame, companies: DataFrame, engagements: DataFrame,
    custom_records: DataFrame, property_defs: DataFrame,
) -> DataFrame:
    """One row per (object_type, name) found in records or declared, with fill counts and metadata."""
    found = property_profile(deals, contacts, companies, engagements, custom_records).withColumn("present", F.lit(True))
    declared = property_defs.select("object_type", "name", "label", "type").dropDuplicates(["object_type", "name"])
    both = found.join(declared.withColumn("declared", F.lit(True)), ["object_type", "name"], "full_outer")
    # A declared property that no record has still tells how many records its type has.
    type_count = F.max("record_count").over(Window.partitionBy("object_type"))
    return both.select(
        "object_type",
        "name",
        F.coalesce(type_count, F.lit(0)).cast("bigint").alias("record_count"),
        F.coalesce(F.col("filled_count"), F.lit(0)).cast("bigint").alias("filled_count"),
        F.coalesce(F.col("present"), F.lit(False)).alias("present"),
        F.coalesce(F.col("declared"), F.lit(False)).alias("declared"),
        "label",
        "type",
    ).where(F.col("name").isNotNull())


def catalog_summary(
    property_defs: DataFrame, stages: DataFrame, owners: DataFrame, associations: DataFrame
) -> DataFrame:
    """One row per object type declared in properties or stages: counts, names, stage chains, owners and links."""
    props = property_defs.select("object_type", "name").distinct().groupBy("object_type").agg(
        F.count("*").alias("property_count"),
        F.slice(F.sort_array(F.collect_list("name")), 1, 10).alias("first_properties"),
    )
    chains = (
        stages.groupBy("object_type", "pipeline_id", "pipeline_label", "pipeline_order")
        .agg(F.array_sort(F.collect_list(F.struct("display_order", "source_order", "label"))).alias("_s"))
        .select(
            "object_type",
            "pipeline_order",
            "pipeline_id",
            F.concat(F.col("pipeline_label"), F.lit(": "),
                     F.array_join(F.transform("_s", lambda x: x["label"]), " > ")).alias("chain"),
        )
        .groupBy("object_type")
        .agg(F.array_sort(F.collect_list(F.struct("pipeline_order", "pipeline_id", "chain"))).alias("_c"))
        .select("object_type", F.transform("_c", lambda x: x["chain"]).alias("stage_chains"))
    )
    types = property_defs.select("object_type").union(stages.select("object_type")).distinct()
    owner_count = owners.agg(F.count_distinct("owner_id")).scalar()
    link_pairs = associations.agg(
        F.sort_array(F.collect_set(F.concat(F.col("from_type"), F.lit("->"), F.col("to_type"))))
    ).scalar()
    out = types.join(props, "object_type", "left").join(chains, "object_type", "left")
    return out.select(
        "object_type",
        F.col("object_type").startswith("2-").alias("is_custom"),
        F.coalesce(F.col("property_count"), F.lit(0)).cast("bigint").alias("property_count"),
        F.coalesce(F.col("first_properties"), F.array().cast("array<string>")).alias("first_properties"),
        F.coalesce(F.col("stage_chains"), F.array().cast("array<string>")).alias("stage_chains"),
        owner_count.cast("bigint").alias("owner_count"),
        link_pairs.alias("link_pairs"),
    )
