"""Each query with reference SQL gives the same rows in Spark and in DuckDB, on every test scale."""

from __future__ import annotations

import duckdb
import pytest

from revloom import jobs
from revloom.reference_sql import all_reference_sql
from tests.conftest import same_rows

TABLES = [
    "deals", "deal_updates", "contacts", "companies", "engagements", "associations",
    "stage_defs", "owners", "property_defs", "custom_records", "questions", "deal_stage_history", "account_mrr",
]
QUERIES = sorted(all_reference_sql())


def duck(source: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source}/{t}.parquet')")
    return con


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def source(request, data_root):
    return f"{data_root}/{request.param}" if request.param != "odd" else f"{data_root.rstrip('/')}/odd"


@pytest.mark.parametrize("name", QUERIES)
def test_matches_reference_sql(spark, source, name):
    expected = duck(source).execute(all_reference_sql()[name]).fetchall()
    df = getattr(jobs, name)(spark, source)
    got = [tuple(r) for r in df.collect()]
    ok, why = same_rows(got, expected)
    assert ok, f"{name}: {why}"
