"""Activity, meeting, recurring revenue, source and catalog figures worked out by hand, with null keys and namesakes."""

from __future__ import annotations

import pytest

from revloom.operators.scope import Scope, utc
from revloom.plans import activity, funnel, meetings, revenue
from revloom.sources.catalog import catalog_summary
from revloom.sources.conform import conform_contacts, conform_deals, conform_engagements
from revloom.sources.dimensions import load_owners, load_stages
from tests.rows import deal, raw

YEAR = Scope.calendar_year(2025, as_of=utc(2025, 12, 15))


@pytest.fixture(scope="module")
def owners(spark):
    """Owners 1 and 2 have one name."""
    names = [(1, "Ann", "Lee"), (2, "Ann", "Lee"), (3, "Bo", None)]
    return load_owners(raw(spark, "owners", [{"owner_id": i, "first_name": a, "last_name": b} for i, a, b in names]))


@pytest.fixture(scope="module")
def activities(spark):
    def done(i, kind, owner, at="2025-05-01"):
        return {"id": i, "activity_type": kind, "hs_owner_id": owner, "hs_meeting_start_time" if kind == "meetings" else "hs_timestamp": at}

    return conform_engagements(raw(spark, "engagements", [
        done(1, "calls", "1"), done(2, "calls", "1"), done(3, "calls", "1"), done(4, "calls", "2"), done(5, "meetings", "1"), done(6, "emails", None),
        done(7, "emails", ""), done(8, "notes", "77"), done(9, "calls", "3", "2024-12-31T23:59:59Z"),
    ]))


def test_activities_by_owner_and_type(spark, owners, activities):
    by_owner = activity.activities_by_owner(activity.activity_counts(activities, YEAR), owners)
    got = {(r.hs_owner_id, r.activity_type): (r.activity_count, r.owner_name) for r in by_owner.collect()}
    assert got == {("1", "calls"): (3, "Ann Lee"), ("2", "calls"): (1, "Ann Lee"), ("1", "meetings"): (1, "Ann Lee"), ("", "emails"): (1, ""), ("77", "notes"): (1, "77")}
    table = {r.owner_name: (r.calls, r.emails, r.meetings, r.notes, r.tasks) for r in activity.activity_pivot(by_owner).collect()}
    # Namesakes share a row with their mean.
    assert table == {"Ann Lee": (2.0, 0.0, 1.0, 0.0, 0.0), "": (0.0, 1.0, 0.0, 0.0, 0.0), "77": (0.0, 0.0, 0.0, 1.0, 0.0)}


def test_meetings_of_won_and_lost_deals(spark, owners):
    lost = {"hs_is_closed_won": "false"}
    deals = conform_deals(raw(spark, "deals", [
        deal(1, hs_owner_id="1"), deal(2, hs_owner_id="2"), deal(3, hs_owner_id="1", dealname="C", amount="5", **lost), deal(4, hs_owner_id=None, dealname="D", **lost),
        deal(5, hs_owner_id="3", dealname="E", **lost), deal(6, hs_owner_id="1", closedate="2024-06-01", **lost),
    ]))
    links = [(1, 10), (1, 11), (1, 11), (1, 12), (3, 10), (4, 13), (4, 14), (6, 15), (6, 16), (6, 17)]
    associations = raw(spark, "associations", [{"from_type": "deals", "from_id": d, "to_type": "meetings", "to_id": m} for d, m in links])
    by_rep = {r.rep_name: tuple(r)[1:] for r in meetings.meetings_by_rep(deals, associations, owners, YEAR).collect()}
    assert by_rep == {"Ann Lee": (1.5, 2, 1.0, 1), "Unassigned": (0.0, 0, 2.0, 1), "Bo": (0.0, 0, 0.0, 1)}
    sinks = meetings.effort_sinks(deals, associations, owners, YEAR, 2).collect()
    assert sorted((r.id, r.dealname, r.rep_name, r.amount, r.meeting_count) for r in sinks) == [(3, "C", "Ann Lee", 5.0, 1), (4, "D", "Unassigned", 100.0, 2)]


def test_recurring_revenue_per_currency(spark):
    deals = conform_deals(raw(spark, "deals", [
        deal(1, hs_mrr="10.5", hs_arr="100"), deal(2, hs_mrr="n/a", hs_arr="26"), deal(3, hs_mrr="7", deal_currency_code="EUR"), deal(4, hs_mrr="900", hs_is_closed_won="false"),
        deal(5, hs_mrr="900", closedate="2026-01-01"), deal(6, hs_mrr="1", deal_currency_code=None),
    ]))
    got = {r.currency: tuple(r)[1:] for r in revenue.recurring_revenue(deals, YEAR).collect()}
    assert got == {"USD": (11.5, 126.0, 3, True, 4), "EUR": (7.0, 0.0, 1, False, 4)}


def test_lead_sources_as_written(spark):
    people = [("PAID", "2025-01-01"), ("PAID", "2025-12-31T23:59:59.999Z"), ("paid", "2025-02-01"), ("", "2025-02-01"), (None, "2025-02-01"), ("PAID", "2026-01-01")]
    contacts = conform_contacts(raw(spark, "contacts", [{"id": i, "hs_analytics_source": s, "createdate": at} for i, (s, at) in enumerate(people)]))
    assert dict(map(tuple, funnel.lead_source_breakdown(contacts, YEAR).collect())) == {"PAID": 2, "paid": 1, "": 1}
    assert dict(map(tuple, funnel.lead_source_breakdown(contacts, YEAR, keep_null_keys=True).collect()))[None] == 1


def test_catalog_of_two_types(spark, owners):
    properties = raw(spark, "property_defs", [{"object_type": t, "name": n} for t, n in [("deals", "b"), ("deals", "a"), ("2-77", "plan")]])
    stages = load_stages(raw(spark, "stage_defs", [
        {"object_type": "deals", "pipeline_id": "p", "pipeline_label": "P", "pipeline_order": 0, "stage_id": s, "label": s.title(), "display_order": i, "source_order": i} for i, s in enumerate(["new", "won"])]))
    links = raw(spark, "associations", [{"from_type": "deals", "from_id": i, "to_type": "contacts", "to_id": 1} for i in range(3)])
    got = {r.object_type: tuple(r)[1:] for r in catalog_summary(properties, stages, owners, links).collect()}
    assert got == {
        "deals": (False, 2, ["a", "b"], ["P: New > Won"], 3, ["deals->contacts"]),
        "2-77": (True, 1, ["plan"], [], 3, ["deals->contacts"]),
    }
