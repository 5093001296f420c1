"""Company accounts, retention cohorts and win scores, with figures worked out by hand."""

from __future__ import annotations

from datetime import timedelta

import pytest

from revloom.operators.components import components
from revloom.operators.scope import utc
from revloom.plans.accounts import account_engagement, duplicate_companies
from revloom.plans.targets import retention_cohorts
from revloom.plans.win_scores import win_scores
from revloom.sources.conform import conform_companies, conform_deals, conform_engagements
from revloom.sources.dimensions import load_stages
from tests.rows import deal, raw

AS_OF = utc(2025, 12, 15)


def test_account_engagement_counts_each_activity_once(spark):
    def link(from_type, from_id, to_type, to_id, label=None):
        return {"from_type": from_type, "from_id": from_id, "to_type": to_type, "to_id": to_id, "association_label": label}

    companies = conform_companies(raw(spark, "companies", [{"id": 1, "name": "Ash"}, {"id": 2, "name": None}, {"id": 3, "name": "Oak"}]))
    deals = conform_deals(raw(spark, "deals", [deal(10, hs_is_closed="false"), deal(11), deal(12, hs_is_closed="n/a")]))
    engagements = conform_engagements(raw(spark, "engagements", [
        {"activity_type": "calls", "id": 1, "hs_timestamp": "2025-09-16T00:00:00Z"},
        {"activity_type": "emails", "id": 1, "hs_timestamp": "2025-09-15T23:59:59Z"},
        {"activity_type": "meetings", "id": 2, "hs_timestamp": "2025-01-01", "hs_meeting_start_time": "2025-12-15T00:00:00Z"},
        {"activity_type": "meetings", "id": 3, "hs_timestamp": "2025-01-01", "hs_meeting_start_time": "2025-12-16"},
        {"activity_type": "notes", "id": 4, "hs_timestamp": None},
    ]))
    links = raw(spark, "associations", [
        link("deals", 10, "companies", 1), link("deals", 10, "companies", 1, "primary"), link("deals", 11, "companies", 1), link("deals", 11, "companies", 2),
        link("deals", 12, "companies", 2), link("deals", 99, "companies", 3), link("deals", 99, "calls", 1),
        link("deals", 10, "calls", 1), link("deals", 11, "calls", 1), link("deals", 11, "calls", 1, "again"), link("deals", 10, "emails", 1),
        link("deals", 11, "meetings", 2), link("deals", 11, "meetings", 3), link("deals", 10, "notes", 4),
        link("contacts", 5, "companies", 1), link("contacts", 5, "companies", 1, "again"), link("contacts", 6, "companies", 1), link("companies", 7, "companies", 1),
    ])
    got = {r.id: tuple(r)[1:] for r in account_engagement(companies, deals, engagements, links, AS_OF).collect()}
    naive = {i: (*row[:-1], row[-1] and (row[-1].month, row[-1].day)) for i, row in got.items()}
    assert naive == {1: ("Ash", 2, 1, 3, 2, (12, 15)), 2: (None, 0, 0, 2, 2, (12, 15)), 3: ("Oak", 0, 0, 0, 0, None)}


def test_duplicate_companies_follow_chains(spark):
    rows = [(1, "Ash", "ash.test"), (2, " ash ", "WWW.elm.test"), (3, "Elm", "elm.test "), (4, "ELM", None), (5, "", "www."), (6, "", ""), (7, None, "www."), (8, "Fir", "fir.test")]
    table = raw(spark, "companies", [{"id": i, "name": n, "domain": d} for i, n, d in rows + rows[:2]])
    got = {r.id: (r.group_id, r.group_size, r.name) for r in duplicate_companies(conform_companies(table)).collect()}
    assert got == {1: (1, 4, "Ash"), 2: (1, 4, " ash "), 3: (1, 4, "Elm"), 4: (1, 4, "ELM")}
    assert duplicate_companies(conform_companies(raw(spark, "companies", []))).count() == 0


def test_components_of_a_long_chain(spark):
    # 7 and 200 share no factor, so the chain visits all numbers out of order.
    order = [i * 7 % 200 for i in range(200)]
    edges = spark.createDataFrame(list(zip(order, order[1:])) + [(500, 501), (600, 600)], "a long, b long")
    got = {r.node: r.root for r in components(edges).collect()}
    assert got == {i: 0 for i in range(1, 200)} | {501: 500}


def test_retention_cohorts(spark):
    def read(company, month, mrr, day=5, currency="USD", year=2025):
        return {"company_id": company, "taken_at": utc(year, month, day), "currency": currency, "mrr": mrr}

    rows = raw(spark, "account_mrr", [
        read(1, 11, "0", year=2024), read(1, 12, "100", year=2024), read(1, 1, "50"), read(1, 1, "60", day=9), read(1, 3, "90"),
        read(2, 12, "300", year=2024), read(2, 12, "300", year=2024), read(2, 1, "n/a"), read(3, 2, "10"), read(4, 1, "0"), read(5, 3, "7", currency="usd"),
    ])
    got = sorted((r.currency, r.cohort_month.month, *tuple(r)[2:]) for r in retention_cohorts(rows).collect())
    assert got == [
        ("USD", 2, 0, 1, 1, 10, 10, 100, 100),
        ("USD", 2, 1, 1, 0, 10, 0, 0, 0),
        ("USD", 12, 0, 2, 2, 400, 400, 100, 100),
        ("USD", 12, 1, 2, 1, 400, 60, 50, 15),
        ("USD", 12, 2, 2, 0, 400, 0, 0, 0),
        ("USD", 12, 3, 2, 1, 400, 90, 50, 22.5),
        ("usd", 3, 0, 1, 1, 7, 7, 100, 100),
    ]
    assert retention_cohorts(raw(spark, "account_mrr", [])).count() == 0


def test_win_scores_learn_from_stages_and_ignore_the_future(spark):
    stages = load_stages(raw(spark, "stage_defs", [
        {"object_type": "deals", "pipeline_id": "p", "stage_id": s, "is_closed": str(s in ("won", "lost")), "is_won": str(s == "won")} for s in ("early", "late", "won", "lost")
    ]))

    def change(deal_id, days, stage):
        return {"deal_id": deal_id, "entered_at": AS_OF + timedelta(days=days), "pipeline": "p", "stage_id": stage}

    # Of 40 closed deals, those last seen in the late stage were won, all but one in ten, and the others lost.
    past = [c for i in range(40) for c in (change(i, -200, "late" if i % 2 else "early"), change(i, -100, "won" if i % 2 and i % 20 != 1 else "lost"))]
    now = [change(100, -20, "late"), change(101, -20, "early"), change(102, -20, None), change(103, -20, "late"), change(103, -1, "won"), change(104, 1, "late"), change(105, -20, "late")]
    deals = conform_deals(raw(spark, "deals", [deal(i) for i in [*range(40), *range(100, 105)]]))
    score = {r.id: r.win_probability for r in win_scores(raw(spark, "deal_stage_history", past + now), deals, stages, AS_OF).collect()}
    assert set(score) == {100, 101, 102} and score[101] < 0.2 < score[102] < score[100] and score[100] > 0.7
    later = win_scores(raw(spark, "deal_stage_history", past + now + [change(100, 5, "lost"), change(101, 5, "won")]), deals, stages, AS_OF)
    assert {r.id: r.win_probability for r in later.collect()} == pytest.approx(score)
    untaught = win_scores(raw(spark, "deal_stage_history", now[:1]), deals, stages, AS_OF).collect()
    assert [(r.id, round(r.win_probability, 3)) for r in untaught] == [(100, 0.5)]
