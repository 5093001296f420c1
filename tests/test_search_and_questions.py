"""The search language's operators and the question router."""

from __future__ import annotations

import pytest

from revloom.operators.search import Filter, count_objects, search_objects, search_predicate
from revloom.plans.questions import answer_questions, classify_questions
from revloom.sources.conform import conform_deals
from revloom.sources.sinks import REPORT_SCHEMA
from tests.rows import deal, raw


@pytest.fixture(scope="module")
def deals(spark):
    return conform_deals(raw(spark, "deals", [
        deal(1, amount="5000", closed_lost_reason="Price too high"),
        deal(2, amount="20000", closed_lost_reason="  price"),
        deal(3, amount=None, closed_lost_reason="Pricey", pipeline=None),
        deal(4, amount="n/a", closed_lost_reason=None, pipeline="other"),
    ]))


@pytest.mark.parametrize("f, ids", [
    (Filter("amount", "GTE", 5000), [1, 2]),
    (Filter("amount", "LT", 5000), [3, 4]),
    (Filter("pipeline", "EQ", "default"), [1, 2]),
    (Filter("pipeline", "NEQ", "default"), [3, 4]),
    (Filter("pipeline", "IN", ["other", "x"]), [4]),
    (Filter("pipeline", "NOT_IN", ["other"]), [1, 2, 3]),
    (Filter("amount", "BETWEEN", 5000, 20000), [1, 2]),
    (Filter("pipeline", "HAS_PROPERTY"), [1, 2, 4]),
    (Filter("pipeline", "NOT_HAS_PROPERTY"), [3]),
    (Filter("closed_lost_reason", "CONTAINS_TOKEN", "PRICE"), [1, 2]),
    (Filter("closed_lost_reason", "NOT_CONTAINS_TOKEN", "price"), [3, 4]),
    (Filter("closedate", "GTE", 1748736000000), [1, 2, 3, 4]),
])
def test_operators(deals, f, ids):
    assert sorted(r.id for r in search_objects(deals, [[f]]).collect()) == ids


def test_groups_or_of_ands_and_uncapped_count(deals):
    groups = [[Filter("pipeline", "EQ", "default"), Filter("amount", "GTE", 10000)],
              [Filter("closed_lost_reason", "CONTAINS_TOKEN", "pricey")]]
    out = search_objects(deals, groups)
    assert out.columns == ["id", "pipeline", "amount", "closed_lost_reason"]
    assert sorted(r.id for r in out.collect()) == [2, 3]
    assert count_objects(deals, groups).collect()[0].record_count == 2
    assert count_objects(deals, []).collect()[0].record_count == 4
    assert count_objects(deals, [[Filter("pipeline", "EQ", "none")]]).collect()[0].record_count == 0


def test_unknown_operator_or_property_fails(deals):
    with pytest.raises(ValueError):
        search_objects(deals, [[Filter("amount", "LIKE", 1)]])
    with pytest.raises(ValueError):
        search_objects(deals, [[Filter("nope", "EQ", 1)]])


# Made-up questions typed by users, with the report and metric that each should lead to.
ASKED = [
    ("How many PHONE calls last week?", "activity", None),
    ("why did we lose these", "closed_lost", None),
    ("numbers for the board", "executive", None),
    ("  Commit vs best case  ", "forecast", None),
    ("which source brings subscribers", "funnel", None),
    ("demo count", "meetings", None),
    ("what is still open per stage", "pipeline", None),
    ("Umsatz im Juni", "revenue", None),
    ("top performer", "team", None),
    ("Gewinnquote?", "executive", "win_rate"),
    ("office party", None, None),
    (None, None, None),
    ("revenue per stage", "pipeline", None),
]
TERMS = {
    "report": {"activity": ["Phone"], "closed_lost": ["lose"], "executive": ["board"], "forecast": ["commit", "Best Case"], "funnel": ["source"],
               "meetings": ["demo"], "pipeline": ["stage", "still open"], "revenue": ["revenue", "Umsatz"], "team": ["performer", " ", None]},
    "metric": {"win_rate": ["gewinnquote"]},
}


def test_questions_get_a_report_and_one_answer(spark):
    questions = raw(spark, "questions", [{"question_id": i, "text": text} for i, (text, _, _) in enumerate(ASKED)])
    terms = raw(spark, "question_terms", [{"kind": k, "name": n, "term": t} for k, names in TERMS.items() for n, ts in names.items() for t in ts])
    classified = classify_questions(questions, terms)
    got = {r.question_id: r for r in classified.collect()}
    assert [(got[i].report_type, got[i].metric) for i in range(len(ASKED))] == [(r, m) for _, r, m in ASKED]
    assert got[3].matched_keywords == ["best case", "commit"] and got[3].score == 2 and got[10].confidence == "low"
    figures = [("team", "rep_scorecard", "Ann", "USD", "closed_won_revenue", 5.0, "$5"), ("team", "rep_scorecard", "Bo", "USD", "closed_won_revenue", 9.0, "$9"),
               ("pipeline", "win_rate", "", "", "win_rate", 40.0, "40.0%")]
    answers = {r.question_id: r for r in answer_questions(classified, spark.createDataFrame(figures, REPORT_SCHEMA)).collect()}
    assert len(answers) == len(ASKED)
    assert (answers[8].label, answers[8].display) == ("Bo", "$9")
    assert (answers[9].metric, answers[9].value) == ("win_rate", 40.0)
    assert answers[10].display.startswith("No report") and answers[0].display.startswith("No data")


def test_tokens_ignore_case_beyond_ascii(spark):
    rows = spark.createDataFrame([("Grande ÉCOLE",), ("écoles",)], "v string")
    assert rows.where(search_predicate([[Filter("v", "CONTAINS_TOKEN", "école")]], rows.schema)).count() == 1
