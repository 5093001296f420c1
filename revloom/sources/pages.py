"""Reading CRM search-result pages: JSON documents of ``{"results": [{id, properties, ...}]}``.

A page holds up to a few hundred records, each with a text ``id``, a map of
property text, ``updatedAt`` and ``archived``.  The pages are read with a
declared schema, exploded to one row per record and flattened into the same
raw columns as a table export, so every conforming job reads them unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revloom.functions.parse import parse_time
from revloom.sources.raw import SCHEMAS

PAGE_SCHEMA = T.StructType([
    T.StructField("results", T.ArrayType(T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("properties", T.MapType(T.StringType(), T.StringType())),
        T.StructField("updatedAt", T.StringType()),
        T.StructField("archived", T.BooleanType()),
    ]))),
])

# Export columns that are record metadata rather than properties.
METADATA = {"id", "updated_at", "archived", "activity_type"}


def read_record_pages(spark: SparkSession, path: str, table: str, activity_type: str | None = None) -> DataFrame:
    """Records of ``table`` from JSON result pages, in the raw export columns of that table.

    Properties missing from a record come back as null.  For activities, pass
    the ``activity_type`` the pages hold.
    """
    schema = SCHEMAS[table]
    records = spark.read.schema(PAGE_SCHEMA).json(path).select(F.explode("results").alias("r")).select("r.*")
    cols = []
    for f in schema.fields:
        if f.name == "id":
            cols.append(F.col("id").try_cast("bigint").alias("id"))
        elif f.name == "updated_at":
            cols.append(parse_time(F.col("updatedAt")).alias("updated_at"))
        elif f.name == "archived":
            cols.append(F.coalesce(F.col("archived"), F.lit(False)).alias("archived"))
        elif f.name == "activity_type":
            cols.append(F.lit(activity_type).cast("string").alias("activity_type"))
        elif isinstance(f.dataType, T.StringType):
            cols.append(F.try_element_at(F.col("properties"), F.lit(f.name)).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return records.select(*cols)
