"""One small set of deals with hand-computed answers, with missing owners and pipelines and two currencies."""

from __future__ import annotations

import pytest

from revloom.operators import enrich, filters
from revloom.operators.scope import Scope, utc
from revloom.plans import deal_metrics, forecast, revenue
from revloom.sources.conform import conform_companies, conform_contacts, conform_deals
from revloom.sources.dimensions import load_owners, load_stages
from tests.rows import deal, raw

YEAR = Scope.calendar_year(2025, as_of=utc(2025, 12, 15))


@pytest.fixture(scope="module")
def deals(spark):
    running = {"hs_is_closed": "false", "hs_is_closed_won": "false", "pipeline": "p"}
    return conform_deals(raw(spark, "deals", [
        deal(1, amount="100"),
        deal(2, amount="300", hs_owner_id=None, pipeline=None, closedate="2025-06-20"),
        deal(3, amount="50", deal_currency_code="EUR", pipeline="partner", closedate="2025-07-02"),
        deal(4, amount="1000", dealstage="demo", closedate="2025-12-20", hs_forecast_category="COMMIT", **running),
        deal(5, amount="200", dealstage="gone", closedate="2025-12-05", deal_currency_code="EUR", hs_owner_id="9", createdate="2024-12-31", **running),
    ]))


@pytest.fixture(scope="module")
def stages(spark):
    return load_stages(raw(spark, "stage_defs", [
        {"object_type": "deals", "pipeline_id": "p", "pipeline_label": "Direct", "pipeline_order": 0, "stage_id": "demo",
         "label": "Demo", "display_order": 0, "probability": "0.6", "is_closed": "false", "is_won": "false", "source_order": 0},
    ]))


@pytest.fixture(scope="module")
def owners(spark):
    return load_owners(raw(spark, "owners", [{"owner_id": 1, "first_name": "Ada", "last_name": "Byron"}]))


def test_revenue_by_owner_and_pipeline_with_and_without_null_keys(deals, owners):
    by_owner = {("1", "USD"): 100.0, ("1", "EUR"): 50.0}
    by_pipeline = {("default", "USD"): 100.0, ("partner", "EUR"): 50.0}
    for keep, missing in ((False, {}), (True, {(None, "USD"): 300.0})):
        rows = revenue.revenue_by_owner(deals, owners, YEAR, keep_null_keys=keep).collect()
        assert {(r.hs_owner_id, r.currency): r.total_revenue for r in rows} == by_owner | missing
        rows = revenue.revenue_by_pipeline(deals, YEAR, keep_null_keys=keep).collect()
        assert {(r.pipeline, r.currency): r.total_revenue for r in rows} == by_pipeline | missing


def test_monthly_trend_and_deal_size(deals):
    months = {(r.close_month.month, r.currency) for r in revenue.monthly_revenue_trend(deals, YEAR).collect()}
    assert months == {(6, "USD"), (7, "EUR")}
    sizes = {r.currency: (r.avg_deal_size, r.deal_count) for r in deal_metrics.avg_deal_size(deals, YEAR).collect()}
    assert sizes == {"USD": (200.0, 2), "EUR": (50.0, 1)}


def test_period_named_twice_counts_once(spark, deals):
    once, twice = (revenue.period_revenue(spark, deals, names, YEAR.as_of).collect() for names in (["q2"], ["q2", "q2"]))
    assert once and sorted(once) == sorted(twice)


def test_forecast_of_the_month(deals, stages, owners):
    assert [(r.hs_forecast_category, r.currency, r.total_value) for r in forecast.forecast_by_category(deals).collect()] == [("COMMIT", "USD", 1000.0)]
    buckets = forecast.assign_forecast_buckets(deals, stages, owners, YEAR)
    totals = {(r.bucket, r.currency): (r.value, r.deals) for r in forecast.forecast_bucket_totals(buckets).collect()}
    assert totals == {("Commit", "USD"): (1000.0, 1), ("Best Case", "EUR"): (200.0, 1)}
    by_rep = forecast.forecast_buckets_by_rep(buckets)
    assert [(r.bucket, r.value) for r in by_rep.where("rep_name = 'Ada Byron'").collect()] == [("Commit", 1000.0)]
    row = forecast.forecast_pivot(by_rep).where("rep_name = 'Ada Byron'").collect()[0]
    assert (row.commit_amount, row.highly_likely_amount, row.best_case_amount, row.total_amount) == (1000.0, 0.0, 0.0, 1000.0)


def test_stage_labels_outcomes_and_open_value(deals, stages):
    running = filters.open_deals(deals)
    assert {r.id: r.stage_label for r in enrich.with_stage_label(running, stages).collect()} == {4: "Demo (Direct)", 5: "gone"}
    assert {r.id: r.stage_outcome for r in enrich.with_stage_outcome(running, stages).collect()} == {4: "open", 5: None}
    values = {(r.dealstage, r.currency): r.total_value for r in deal_metrics.open_value_by_stage(deals, stages).collect()}
    assert values == {("demo", "USD"): 1000.0, ("gone", "EUR"): 200.0}


def test_filters_by_exact_value(spark, deals):
    def ids(rows):
        return sorted(r.id for r in rows.collect())

    assert ids(filters.deals_by_stage(deals, "demo")) == [4]
    assert ids(filters.deals_by_owner(deals, "1")) == [1, 3, 4]
    assert ids(filters.deals_by_owner(deals, "9", YEAR)) == []
    contacts = conform_contacts(raw(spark, "contacts", [
        {"id": 1, "lifecyclestage": "lead", "hs_analytics_source": "REFERRALS", "createdate": "2025-02-01"},
        {"id": 2, "lifecyclestage": "Lead", "hs_analytics_source": None, "createdate": "2025-02-01"},
        {"id": 3, "lifecyclestage": "lead", "hs_analytics_source": "referrals", "createdate": "2023-02-01"},
    ]))
    assert ids(filters.contacts_by_lifecycle(contacts, "lead")) == [1, 3]
    assert ids(filters.contacts_by_lifecycle(contacts, "lead", YEAR)) == [1]
    assert ids(filters.contacts_by_source(contacts, "REFERRALS")) == [1]
    companies = conform_companies(raw(spark, "companies", [{"id": 1, "industry": "RETAIL"}, {"id": 2, "industry": "Retail"}, {"id": 3}]))
    assert ids(filters.companies_by_industry(companies, "RETAIL")) == [1]
