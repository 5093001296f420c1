"""The CRM search language: an OR of AND-groups of (property, operator, value) filters.

Filters fold into one Spark ``Column`` and are applied with ``where``, so the
optimizer can push them into the scan of a typed table.  Comparison values
are cast to the column's type; for timestamp columns a number is read as
epoch milliseconds.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Operators of the search language.
OPERATORS = [
    "EQ", "NEQ", "LT", "LTE", "GT", "GTE", "BETWEEN", "IN", "NOT_IN",
    "HAS_PROPERTY", "NOT_HAS_PROPERTY", "CONTAINS_TOKEN", "NOT_CONTAINS_TOKEN",
]


@dataclass(frozen=True)
class Filter:
    property: str
    operator: str
    value: Any = None
    high_value: Any = None


def _literal(value: Any, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.TimestampType) and isinstance(value, (int, float)) and not isinstance(value, bool):
        return F.timestamp_millis(F.lit(int(value)))
    return F.lit(value).try_cast(dtype) if not isinstance(dtype, T.StringType) else F.lit(value).cast("string")


def filter_column(f: Filter, schema: T.StructType) -> Column:
    """One filter as a boolean column; null-valued properties follow the language's rules."""
    op = f.operator.upper()
    if op not in OPERATORS:
        raise ValueError(f"unknown search operator: {f.operator}")
    if f.property not in schema.fieldNames():
        raise ValueError(f"unknown property: {f.property}")
    col = F.col(f.property)
    dtype = schema[f.property].dataType
    if op == "EQ":
        return col == _literal(f.value, dtype)
    if op == "NEQ":
        return ~col.eqNullSafe(_literal(f.value, dtype))
    if op == "LT":
        return col < _literal(f.value, dtype)
    if op == "LTE":
        return col <= _literal(f.value, dtype)
    if op == "GT":
        return col > _literal(f.value, dtype)
    if op == "GTE":
        return col >= _literal(f.value, dtype)
    if op == "BETWEEN":
        return col.between(_literal(f.value, dtype), _literal(f.high_value, dtype))
    if op in ("IN", "NOT_IN"):
        values = [_literal(v, dtype) for v in (f.value or [])]
        member = col.isin(*values)
        return member if op == "IN" else ~F.coalesce(member, F.lit(False))
    text = col.cast("string")
    if op == "HAS_PROPERTY":
        return text.isNotNull() & (text != "")
    if op == "NOT_HAS_PROPERTY":
        return text.isNull() | (text == "")
    # Whole-word match, ignoring case: the value bounded by non-word characters.
    pattern = r"(?iu)(^|[^\p{L}\p{N}_])" + re.escape(str(f.value)) + r"($|[^\p{L}\p{N}_])"
    found = text.rlike(pattern)
    if op == "CONTAINS_TOKEN":
        return F.coalesce(found, F.lit(False))
    return ~F.coalesce(found, F.lit(False))


def search_predicate(groups: list[list[Filter]], schema: T.StructType) -> Column:
    """OR of AND-groups; no groups matches every row."""
    if not groups:
        return F.lit(True)
    ors = None
    for group in groups:
        ands = None
        for f in group:
            c = F.coalesce(filter_column(f, schema), F.lit(False))
            ands = c if ands is None else ands & c
        ands = F.lit(True) if ands is None else ands
        ors = ands if ors is None else ors | ands
    return ors


def search_objects(
    df: DataFrame,
    groups: list[list[Filter]],
    properties: list[str] | None = None,
    sort: list[Column] | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Rows matching the filter groups, projected to ``id`` and the requested properties.

    With ``properties`` omitted, the filtered properties are returned.  A
    ``limit`` applies only when given: there is no implicit row cap.
    """
    out = df.where(search_predicate(groups, df.schema))
    if properties is None:
        properties = []
        for group in groups:
            for f in group:
                if f.property not in properties and f.property != "id":
                    properties.append(f.property)
    out = out.select("id", *properties)
    if sort:
        out = out.orderBy(*sort)
    if limit is not None:
        out = out.limit(limit)
    return out


def count_objects(df: DataFrame, groups: list[list[Filter]]) -> DataFrame:
    """One row with ``record_count``: the uncapped number of matching records."""
    return df.where(search_predicate(groups, df.schema)).agg(F.count("*").cast("bigint").alias("record_count"))
