"""Builders of small raw CRM tables for tests; every value is made up for the test."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from revloom.sources.raw import SCHEMAS

T0 = datetime(2025, 1, 1, tzinfo=timezone.utc)


def raw(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    """A raw export with the declared schema; omitted columns are null, ``updated_at`` defaults to T0."""
    schema = SCHEMAS[table]
    filled = []
    for r in rows:
        r = dict(r)
        if "updated_at" in schema.fieldNames():
            r.setdefault("updated_at", T0)
        filled.append(tuple(r.get(f.name) for f in schema.fields))
    return spark.createDataFrame(filled, schema)


def deal(i: int, **props) -> dict:
    """A closed-won 2025 USD deal unless overridden."""
    base = {
        "id": i, "amount": "100", "hs_is_closed": "true", "hs_is_closed_won": "true",
        "closedate": "2025-06-01T00:00:00.000Z", "createdate": "2025-05-01T00:00:00.000Z",
        "deal_currency_code": "USD", "pipeline": "default", "dealstage": "closedwon", "hs_owner_id": "1",
    }
    base.update(props)
    return base
