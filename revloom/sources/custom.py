"""Records of custom object types known only at run time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revloom.functions.parse import parse_time
from revloom.operators.scope import Scope


def property_value(name: str) -> F.Column:
    """The text value of property ``name`` in a ``properties`` list (first entry wins), else null."""
    matches = F.filter(F.col("properties"), lambda p: p["name"] == F.lit(name))
    return F.get(matches, 0)["value"]


def declared_properties(property_defs: DataFrame, object_type: str) -> list[str]:
    """Names declared for one object type, in declaration order (catalog metadata, collected)."""
    rows = property_defs.where(F.col("object_type") == object_type).select("name").collect()
    return list(dict.fromkeys(r["name"] for r in rows))


def custom_objects(records: DataFrame, object_type: str, names: list[str], scope: Scope | None = None) -> DataFrame:
    """One row per live record of ``object_type``: a text column per declared property and the parsed createdate.

    Archived records are left out.  With a scope, only records whose
    createdate parses into the period are kept; a missing or junk createdate
    excludes the record.
    """
    live = records.where((F.col("object_type") == F.lit(object_type)) & ~F.col("archived"))
    created = parse_time(property_value("createdate"))
    cols = [property_value(n).alias(n) for n in names if n != "createdate"]
    out = live.select("id", *cols, created.alias("createdate"))
    if scope is not None:
        out = out.where(scope.contains("createdate"))
    return out
