"""Quota attainment and revenue retention, with figures worked out by hand."""

from __future__ import annotations

from datetime import timedelta

from revloom.operators.scope import utc
from revloom.plans.targets import net_revenue_retention, quota_attainment
from revloom.sources.conform import conform_deals
from revloom.sources.dimensions import load_owners
from tests.rows import T0, deal, raw


def test_quota_attainment(spark):
    quarter = {"owner_id": 1, "period_start": utc(2025, 4, 1), "period_end": utc(2025, 6, 30), "currency": "USD"}
    year = {"owner_id": 1, "period_start": utc(2025, 1, 1), "period_end": utc(2025, 12, 31), "currency": "USD"}
    quotas = raw(spark, "quotas", [
        {**quarter, "amount": "50"}, {**quarter, "amount": "200", "updated_at": T0 + timedelta(days=1)},
        {**year, "amount": "n/a"}, {**quarter, "currency": "EUR", "amount": "10"}, {**quarter, "owner_id": 2, "amount": "10"},
    ])
    deals = conform_deals(raw(spark, "deals", [
        deal(1, amount="100"), deal(2, amount="60", closedate="2025-09-01"), deal(3, amount="7", deal_currency_code="EUR"),
        deal(4, amount="30", hs_is_closed="false", hs_is_closed_won="false"), deal(5, amount="9", hs_is_closed_won="false"), deal(6, hs_owner_id=None),
    ]))
    owners = load_owners(raw(spark, "owners", [{"owner_id": 1, "first_name": "Ann", "last_name": "Lee"}]))
    got = {(r.owner_id, r.period_start.month, r.currency): r for r in quota_attainment(quotas, deals, owners).collect()}
    assert len(got) == 4
    first = got[1, 4, "USD"]
    assert (first.rep_name, first.quota, first.won_revenue, first.deals_won, first.attainment_pct, first.coverage) == ("Ann Lee", 200, 100, 1, 50, 0.15)
    assert (got[1, 1, "USD"].won_revenue, got[1, 1, "USD"].attainment_pct) == (160, None)
    assert got[1, 4, "EUR"].attainment_pct == 70 and got[1, 4, "EUR"].open_pipeline == 0
    assert (got[2, 4, "USD"].won_revenue, got[2, 4, "USD"].deals_won, got[2, 4, "USD"].rep_name) == (0, 0, "2")


def test_net_revenue_retention(spark):
    def read(company, month, mrr, day=5, currency="USD", year=2025):
        return {"company_id": company, "taken_at": utc(year, month, day), "currency": currency, "mrr": mrr}

    steady = [read(1, m, "100") for m in range(1, 12)]
    rows = raw(spark, "account_mrr", [
        read(1, 12, "80", year=2024), read(1, 12, "90", day=20, year=2024), *steady, read(1, 12, "70"),
        read(2, 12, "50", year=2024), read(2, 12, "50", year=2024), read(3, 12, "n/a", year=2024), read(3, 1, "9"), read(1, 12, "5", currency="usd", year=2024),
    ])
    got = {(r.company_id, r.currency): tuple(r)[2:] for r in net_revenue_retention(rows, 2025).collect()}
    assert got[1, "USD"] == (90, 10, 30, 70, 70 / 90 * 100)
    assert got[2, "USD"] == (50, 0, 50, 0, 0)
    assert got[None, "USD"] == (140, 10, 80, 70, 50)
    assert got[None, "usd"] == got[1, "usd"] == (5, 0, 5, 0, 0) and len(got) == 5
