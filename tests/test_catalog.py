"""Properties found in records and declared ones, on a few records."""

from __future__ import annotations

from revloom.sources.catalog import discover_properties
from tests.rows import raw


def test_counts_per_type_and_property(spark):
    tables = [
        raw(spark, "deals", [{"id": 1, "dealname": "a"}, {"id": 2, "dealname": ""}]),
        raw(spark, "contacts", []),
        raw(spark, "companies", [{"id": 1, "name": "x"}]),
        raw(spark, "engagements", [
            {"id": 1, "activity_type": "calls", "hs_call_status": "DONE"},
            {"id": 1, "activity_type": "notes", "hs_call_status": "not a property of notes"},
        ]),
        raw(spark, "custom_records", [
            {"id": 1, "object_type": "2-1", "archived": False, "properties": [("plan", None), ("plan", "gold"), ("seats", "")]},
            {"id": 2, "object_type": "2-1", "archived": False, "properties": None},
            {"id": 3, "object_type": "2-2", "archived": False, "properties": []},
            {"id": 4, "object_type": "2-1", "archived": True, "properties": [("old", "1")]},
        ]),
        raw(spark, "property_defs", [
            {"object_type": "2-2", "name": "color", "label": "Color", "type": "string"},
            {"object_type": "deals", "name": "never_seen", "label": "Never", "type": "string"},
            {"object_type": "contacts", "name": "email", "label": "Email", "type": "string"},
        ]),
    ]
    got = {(r.object_type, r.name): (r.record_count, r.filled_count, r.present, r.declared) for r in discover_properties(*tables).collect()}
    assert got["deals", "dealname"] == (2, 1, True, False)
    assert got["deals", "never_seen"] == (2, 0, False, True)
    assert got["contacts", "email"] == (0, 0, False, True)
    assert got["calls", "hs_call_status"] == (1, 1, True, False) and ("notes", "hs_call_status") not in got
    assert {k: v for k, v in got.items() if k[0].startswith("2-")} == {
        ("2-1", "plan"): (2, 1, True, False),
        ("2-1", "seats"): (2, 0, True, False),
        ("2-2", "color"): (1, 0, False, True),
    }
