"""Metric rules on small built tables: currency, flags, owners, links, periods, funnel and forecast."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest

from revloom.operators import filters, links
from revloom.operators.periods import period_bounds, tag_periods
from revloom.operators.scope import Scope, utc
from revloom.plans import activity, deal_metrics, forecast, funnel, lost, meetings, revenue, team
from revloom.sources.conform import conform_contacts, conform_deals, conform_engagements
from revloom.sources.dimensions import load_owners, load_stages
from tests.rows import T0, deal, raw

YEAR = Scope.calendar_year(2025, as_of=utc(2025, 12, 15))


def deals_of(spark, rows):
    return conform_deals(raw(spark, "deals", rows))


def stages_of(spark, rows):
    base = {"object_type": "deals", "pipeline_id": "default", "pipeline_label": "Sales", "pipeline_order": 0,
            "display_order": 0, "source_order": 0, "is_closed": "false", "is_won": "false"}
    return load_stages(raw(spark, "stage_defs", [{**base, **r} for r in rows]))


def owners_of(spark, rows):
    return load_owners(raw(spark, "owners", rows))


def test_current_version_wins_and_copies_collapse(spark):
    d = deals_of(spark, [
        deal(1, amount="10", updated_at=T0),
        deal(1, amount="99", updated_at=T0 + timedelta(days=1)),
        deal(2, amount="5"), deal(2, amount="5"),
    ])
    assert sorted((r.id, r.amount) for r in d.collect()) == [(1, 99.0), (2, 5.0)]


def test_primary_currency_tie_goes_to_last_code_and_junk_amounts_count(spark):
    d = deals_of(spark, [deal(1, deal_currency_code="JPY", amount="1000000"), deal(2, amount="n/a"),
                         deal(3, deal_currency_code="", amount="50"), deal(4, deal_currency_code="usd")])
    rows = {r.currency: r for r in revenue.closed_revenue(d, YEAR).collect()}
    assert rows["USD"].is_primary and not rows["JPY"].is_primary and not rows["usd"].is_primary
    assert rows["USD"].deal_count == 2 and rows["USD"].min_deal == 0.0 and rows["USD"].avg_deal_size == 25.0
    assert rows["USD"].total_deals == 4


def test_null_closed_flag_is_neither_open_nor_closed_but_stale(spark):
    d = deals_of(spark, [deal(1, hs_is_closed="no", closedate="2025-01-01"), deal(2, hs_is_closed="False", closedate="2025-01-01")])
    assert [r.id for r in filters.open_deals(d).collect()] == [2]
    assert filters.closed_deals(d, YEAR).count() == 0
    assert sorted(r.id for r in filters.stale_open_deals(d, YEAR.as_of).collect()) == [1, 2]


def test_won_plus_lost_is_closed_and_win_rate_rounds_half_even(spark):
    rows = [deal(i, hs_is_closed_won="TRUE" if i < 1 else None) for i in range(16)]
    rows[0]["hs_is_closed_won"] = "True"
    d = deals_of(spark, rows)
    w = deal_metrics.win_rate(d, YEAR).collect()[0]
    assert (w.won, w.lost, w.total_closed) == (1, 15, 16)
    assert w.win_rate == 6.2


def test_scorecard_null_owner_row_is_zero_and_empty_owner_counts(spark):
    d = deals_of(spark, [deal(1, hs_owner_id=None), deal(2, hs_owner_id=""), deal(3, hs_owner_id="7", hs_is_closed_won="false"),
                         deal(4, hs_owner_id="7", hs_is_closed="false")])
    o = owners_of(spark, [{"owner_id": 7, "first_name": " Ann", "last_name": "Lee ", "email": "a@x"}])
    rows = {r.hs_owner_id: r for r in team.rep_scorecard(d, o, YEAR).collect()}
    assert rows[None].rep_name == "Unassigned" and rows[None].deals_won == 0 and rows[None].closed_won_revenue == 0.0
    assert rows[""].rep_name == "Unassigned" and rows[""].deals_won == 1
    assert rows["7"].rep_name == "Ann Lee" and rows["7"].deals_lost == 1 and rows["7"].open_deals == 1
    assert rows["7"].loss_rate == 100.0 and rows["7"].avg_deal_size == 0.0


def test_deal_with_only_tasks_is_a_ghost(spark):
    d = deals_of(spark, [deal(i, hs_is_closed_won="false") for i in (1, 2, 3)])
    a = raw(spark, "associations", [
        {"from_type": "deals", "from_id": 1, "to_type": "tasks", "to_id": 10},
        {"from_type": "deals", "from_id": 2, "to_type": "notes", "to_id": 11},
        {"from_type": "contacts", "from_id": 3, "to_type": "meetings", "to_id": 12},
    ])
    assert sorted(r.id for r in lost.ghost_deals(d, a, YEAR).collect()) == [1, 3]
    q = lost.lost_data_quality(d, a, YEAR).collect()[0]
    assert (q.total_lost_deals, q.ghost_deal_count, q.lost_reason_coverage, q.coverage_warning) == (3, 2, 0.0, True)


def test_activity_fallback_is_per_type_all_or_nothing(spark):
    e = conform_engagements(raw(spark, "engagements", [
        {"id": 1, "activity_type": "calls", "hs_timestamp": "2025-02-01", "hs_lastmodifieddate": "2024-01-01"},
        {"id": 2, "activity_type": "calls", "hs_timestamp": None, "hs_lastmodifieddate": "2025-03-01"},
        {"id": 3, "activity_type": "notes", "hs_timestamp": None, "hs_lastmodifieddate": "2025-04-01"},
        {"id": 4, "activity_type": "meetings", "hs_timestamp": "2025-01-05", "hs_meeting_start_time": "2024-12-01"},
    ]))
    got = {(r.activity_type, r.id): r.used_fallback for r in filters.activities_in_period(e, YEAR).collect()}
    assert got == {("calls", 1): False, ("notes", 3): True}
    summary = {r.activity_type: r.activity_count for r in activity.activity_summary(activity.activity_counts(e, YEAR)).collect()}
    assert summary == {"calls": 1, "notes": 1, "total": 2}


def test_activity_summary_total_row_on_empty_input(spark):
    e = conform_engagements(raw(spark, "engagements", []))
    rows = activity.activity_summary(activity.activity_counts(e, YEAR)).collect()
    assert [(r.activity_type, r.activity_count) for r in rows] == [("total", 0)]


def test_shared_meeting_is_credited_to_the_greatest_deal(spark):
    d = deals_of(spark, [deal(1, closedate="2025-04-10T00:00:00Z"), deal(2, closedate="2025-04-10T12:00:00Z"),
                         deal(3, hs_is_closed_won="false")])
    a = raw(spark, "associations", [
        {"from_type": "deals", "from_id": 1, "to_type": "meetings", "to_id": 100},
        {"from_type": "deals", "from_id": 2, "to_type": "meetings", "to_id": 100},
        {"from_type": "deals", "from_id": 2, "to_type": "meetings", "to_id": 100, "association_label": "again"},
        {"from_type": "deals", "from_id": 1, "to_type": "meetings", "to_id": 101},
    ])
    e = conform_engagements(raw(spark, "engagements", [
        {"id": 100, "activity_type": "meetings", "hs_meeting_start_time": "2025-04-01T00:00:00Z"},
        {"id": 101, "activity_type": "meetings", "hs_meeting_start_time": "2025-04-05T00:00:00Z"},
    ]))
    first = {r.id: r for r in meetings.first_meeting_to_close(d, a, e, YEAR).collect()}
    assert first[2].days_to_close == 9.5 and first[1].days_to_close == 5.0 and first[3].first_meeting_at is None
    counts = {r.id: r.meeting_count for r in meetings.deal_meeting_counts(d, a, YEAR).collect()}
    assert counts == {1: 2, 2: 1, 3: 0}
    s = meetings.meeting_summary(d, a, e, YEAR).collect()[0]
    assert (s.median_days_won, s.median_days_lost, s.total_meetings, s.closed_deals_analyzed) == (7.25, 0.0, 3, 3)


def test_funnel_ignores_epoch_dates_and_steps_can_pass_100(spark):
    c = conform_contacts(raw(spark, "contacts", [
        {"id": 1, "createdate": "2025-02-01", "hs_lifecyclestage_lead_date": "1970-01-01T00:00:00.000Z",
         "hs_lifecyclestage_customer_date": "2026-02-01"},
        {"id": 2, "createdate": "2025-02-01", "hs_lifecyclestage_customer_date": "1"},
        {"id": 3, "createdate": "2024-02-01", "hs_lifecyclestage_lead_date": "2024-03-01"},
    ]))
    counts = {r.stage: r.contact_count for r in funnel.funnel_stage_counts(c, YEAR).collect()}
    assert counts == {"subscriber": 2, "lead": 0, "marketingqualifiedlead": 0, "salesqualifiedlead": 0,
                      "opportunity": 0, "customer": 2}
    steps = {r.step: r.conversion_rate for r in funnel.funnel_conversion_rates(funnel.funnel_stage_counts(c, YEAR)).collect()}
    assert steps["subscriber_to_lead"] == 0.0 and steps["opportunity_to_customer"] == 0.0
    shape = {r.stage: r.share for r in funnel.funnel_shape(funnel.funnel_stage_counts(c, YEAR)).collect()}
    assert shape["customer"] == 1.0


def test_period_names(spark):
    as_of = utc(2025, 12, 15)
    names = ["mtd", "last_month", "Jun", "q4", "q1-2024", "45d", "3m", "soon", "", " MARCH "]
    b = {r.period_name: (r.period_start, r.period_end) for r in period_bounds(spark, names, as_of).collect()}
    assert b["mtd"] == (datetime(2025, 12, 1), datetime(2025, 12, 15))
    assert b["last_month"] == (datetime(2025, 11, 1), datetime(2025, 11, 30, 23, 59, 59))
    assert b["Jun"] == (datetime(2025, 6, 1), datetime(2025, 6, 30, 23, 59, 59))
    assert b["q4"] == (datetime(2025, 10, 1), datetime(2025, 12, 31, 23, 59, 59, 999999))
    assert b["q1-2024"] == (datetime(2024, 1, 1), datetime(2024, 3, 31, 23, 59, 59, 999999))
    assert b["45d"] == (datetime(2025, 10, 31), datetime(2025, 12, 15))
    assert b["3m"] == (datetime(2025, 9, 16), datetime(2025, 12, 15))
    assert b["soon"] == b[""] == (datetime(2025, 9, 16), datetime(2025, 12, 15))
    assert b[" MARCH "] == (datetime(2025, 3, 1), datetime(2025, 3, 31, 23, 59, 59))


@pytest.mark.parametrize("bad", ["ytd", "q5", "xm"])
def test_malformed_period_names_fail(spark, bad):
    with pytest.raises(Exception, match="period name"):
        period_bounds(spark, [bad], utc(2025, 12, 15)).collect()


def test_tag_periods_pairs_each_deal_with_every_period(spark):
    d = deals_of(spark, [deal(1, closedate="2025-12-01T00:00:00Z"), deal(2, closedate="2025-11-30T23:59:59.5Z")])
    tagged = tag_periods(d.select("id", "closedate"), period_bounds(spark, ["mtd", "last_month", "q4"], utc(2025, 12, 15)))
    assert sorted((r.period_name, r.id) for r in tagged.collect()) == [("mtd", 1), ("q4", 1), ("q4", 2)]


def test_forecast_buckets_and_month_boundary(spark):
    s = stages_of(spark, [
        {"stage_id": "neg", "label": "Negotiation", "probability": "80"},
        {"stage_id": "cs", "label": "Contract Sent", "probability": "0.6"},
        {"stage_id": "ev", "label": "Evaluation", "probability": "0.6"},
        {"stage_id": "q", "label": "Qualified", "probability": "0.2"},
        {"stage_id": "q", "label": "Qualified again", "probability": "0.55", "source_order": 5, "pipeline_id": "other"},
    ])
    open_deal = {"hs_is_closed": "false", "hs_is_closed_won": "false", "closedate": "2025-12-20"}
    d = deals_of(spark, [
        deal(1, dealstage="neg", **open_deal), deal(2, dealstage="cs", **open_deal), deal(3, dealstage="ev", **open_deal),
        deal(4, dealstage="zzz", **open_deal), deal(5, dealstage="ev", hs_forecast_category="COMMIT", **open_deal),
        deal(6, dealstage="q", **{**open_deal, "closedate": "2026-01-01T00:00:00Z"}),
        deal(7, dealstage="q", **{**open_deal, "closedate": "2026-01-01T00:00:00.001Z"}),
    ])
    o = owners_of(spark, [])
    got = {r.id: (r.bucket, r.probability) for r in forecast.assign_forecast_buckets(d, s, o, YEAR).collect()}
    assert got == {1: ("Commit", 0.8), 2: ("Commit", 0.6), 3: ("Highly Likely", 0.6), 4: ("Best Case", 0.0),
                   5: ("Commit", 0.6), 6: ("Highly Likely", 0.55)}
    w = {r.currency: r for r in forecast.weighted_open_value(d, s).collect()}
    assert w["USD"].weighted_value == pytest.approx(100 * (0.8 + 0.6 + 0.6 + 0.5 + 0.6 + 0.55 + 0.55))


def test_scope_to_pipeline_tiers(spark):
    s = stages_of(spark, [
        {"pipeline_id": "p1", "pipeline_label": "Partner Channel", "pipeline_order": 2, "stage_id": "a", "label": "A"},
        {"pipeline_id": "p2", "pipeline_label": "Partner", "pipeline_order": 3, "stage_id": "b", "label": "B"},
        {"pipeline_id": "p3", "pipeline_label": "Big Partner Deals", "pipeline_order": 1, "stage_id": "c", "label": "C"},
    ])
    d = deals_of(spark, [deal(1, pipeline="p1"), deal(2, pipeline="p2"), deal(3, pipeline="p3"), deal(4, pipeline=None)])

    def kept(text):
        return sorted(r.id for r in filters.scope_to_pipeline(d, s, text).collect())

    assert kept("partner ") == [2]
    assert kept("p3") == [3]
    assert kept("deals") == [3]
    assert kept("chan") == [1]
    assert kept("ALL") == kept("") == kept("nothing") == [1, 2, 3, 4]


def test_associated_ids_are_distinct_and_sorted(spark):
    d = deals_of(spark, [deal(1), deal(2)])
    a = raw(spark, "associations", [
        {"from_type": "deals", "from_id": 1, "to_type": "contacts", "to_id": 9},
        {"from_type": "deals", "from_id": 1, "to_type": "contacts", "to_id": 3, "association_label": "x"},
        {"from_type": "deals", "from_id": 1, "to_type": "contacts", "to_id": 9, "association_label": "y"},
        {"from_type": "deals", "from_id": 1, "to_type": "companies", "to_id": 4},
        {"from_type": "deals", "from_id": 77, "to_type": "contacts", "to_id": 5},
    ])
    got = {r.id: r.to_ids for r in links.associated_ids(d, a, "contacts").collect()}
    assert got == {1: [3, 9], 2: []}


def test_sales_velocity_mixes_counts_and_primary_mean(spark):
    d = deals_of(spark, [
        deal(1, hs_is_closed="false", hs_is_closed_won="false"), deal(2, hs_is_closed="false", hs_is_closed_won="false"),
        deal(3, deal_currency_code="JPY", amount="1000000"), deal(4, amount="40000"), deal(5, amount="60000"),
        deal(6, hs_is_closed_won="false"),
    ])
    v = deal_metrics.sales_velocity(d, YEAR).collect()[0]
    assert (v.open_deals, v.win_rate, v.currency, v.avg_won_deal, v.avg_cycle_days) == (2, 75.0, "USD", 50000.0, 31.0)
    assert v.velocity_per_day == pytest.approx(2 * 0.75 * 50000 / 31)


def test_scorecard_totals_reconcile_with_revenue(spark):
    rows = [deal(i, hs_owner_id=str(i % 3), amount=str(1000 * i), hs_is_closed_won=["true", "True", "TRUE"][i % 3])
            for i in range(1, 9)]
    d = deals_of(spark, rows)
    o = owners_of(spark, [{"owner_id": 0, "first_name": "A", "last_name": "B"}])
    total = sum(r.total_revenue for r in revenue.closed_revenue(d, YEAR).collect())
    by_owner = sum(r.total_revenue for r in revenue.revenue_by_owner(d, o, YEAR).collect())
    card = sum(r.closed_won_revenue for r in team.rep_scorecard(d, o, YEAR).collect())
    assert total == by_owner == card == 36000.0


def test_lifecycle_stage_durations_against_brute_force(spark):
    base = datetime(2025, 3, 1, tzinfo=timezone.utc)
    rows = []
    for i in range(40):
        r = {"id": i, "createdate": (base + timedelta(hours=i)).isoformat()}
        if i % 4 != 0:
            r["hs_lifecyclestage_lead_date"] = (base + timedelta(hours=i, days=i % 7)).isoformat()
        if i % 3 == 0:
            r["hs_lifecyclestage_marketingqualifiedlead_date"] = (base + timedelta(days=10 - i % 5)).isoformat()
        if i == 5:
            r["hs_lifecyclestage_marketingqualifiedlead_date"] = "1970-01-01T00:00:00.000Z"
        rows.append(r)
    c = conform_contacts(raw(spark, "contacts", rows))
    got = {r.step: r for r in funnel.lifecycle_stage_durations(c, YEAR).collect()}

    def parse(s):
        return None if s is None or s.startswith("1970") else datetime.fromisoformat(s)

    def brute(a_key, b_key):
        out = []
        for r in rows:
            a, b = parse(r.get(a_key)), parse(r.get(b_key))
            if a is not None and b is not None:
                out.append((b - a).total_seconds() / 86400)
        return sorted(out)

    for step, a_key, b_key in [
        ("subscriber_to_lead", "createdate", "hs_lifecyclestage_lead_date"),
        ("lead_to_marketingqualifiedlead", "hs_lifecyclestage_lead_date", "hs_lifecyclestage_marketingqualifiedlead_date"),
    ]:
        values = brute(a_key, b_key)
        assert got[step].contacts == len(values)
        assert got[step].avg_days == pytest.approx(sum(values) / len(values))
        ranks = [i + 1 for i, v in enumerate(values) if v == pytest.approx(got[step].approx_median_days)]
        assert ranks and min(abs(r - (len(values) + 1) / 2) for r in ranks) <= 0.5 + 0.01 * len(values)
    assert set(got) == {"subscriber_to_lead", "lead_to_marketingqualifiedlead"}


def test_owner_names_trim_white_space_and_fall_back_to_email(spark):
    o = owners_of(spark, [
        {"owner_id": 1, "first_name": "\tAnn", "last_name": "Lee\n", "email": "ann@example.com"},
        {"owner_id": 2, "first_name": None, "last_name": None, "email": "bo@example.com"},
        {"owner_id": 3, "first_name": "  ", "last_name": None, "email": None, "teams": ["a", "b"]},
        {"owner_id": 4, "first_name": "Old", "last_name": "Name", "updated_at": T0},
        {"owner_id": 4, "first_name": "New", "last_name": "Name", "updated_at": T0 + timedelta(days=1)},
    ])
    got = {r.owner_id: (r.first_name, r.last_name, r.full_name, r.teams) for r in o.collect()}
    assert got == {1: ("\tAnn", "Lee\n", "Ann Lee", []), 2: ("", "", "bo@example.com", []),
                   3: ("  ", "", None, ["a", "b"]), 4: ("New", "Name", "New Name", [])}
