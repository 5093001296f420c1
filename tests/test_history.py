"""Stage history, response times and large amounts, with figures worked out by hand."""

from __future__ import annotations

import pytest

from revloom.operators.links import associated_ids, linked_pairs
from revloom.operators.scope import Scope, utc
from revloom.plans import deal_metrics, lost, revenue, team
from revloom.plans.responses import email_replies, response_times
from revloom.sources.conform import conform_deals, conform_engagements
from revloom.sources.dimensions import load_owners, load_stages
from tests.rows import deal, raw

YEAR = Scope.calendar_year(2025, as_of=utc(2025, 12, 15))


def _stages(spark):
    def stage(i, name, closed="false", won="false", probability="0.5", pipeline="p"):
        return {"object_type": "deals", "pipeline_id": pipeline, "pipeline_label": pipeline.upper(), "pipeline_order": 0, "stage_id": name,
                "label": name.title(), "display_order": i, "source_order": i, "is_closed": closed, "is_won": won, "probability": probability}

    return load_stages(raw(spark, "stage_defs", [
        stage(0, "new", probability="0.2"), stage(1, "talk"), stage(2, "lost", "true"), stage(3, "won", "true", "true"), stage(0, "unused", pipeline="q"),
    ]))


def _changes(spark, *rows):
    """(deal, day, stage, expected close date) of deals in pipeline p."""
    return raw(spark, "deal_stage_history", [
        {"deal_id": i, "entered_at": at, "pipeline": None if stage is None else "p", "stage_id": stage, "closedate": due} for i, at, stage, due in rows
    ])


def test_linked_ids_come_in_order_over_runs(spark):
    ids = [5, 250_000, 7, 120_000, 99_999, 100_000, 5]
    links = raw(spark, "associations", [{"from_type": "deals", "from_id": 1, "to_type": "contacts", "to_id": i} for i in ids] + [
        {"from_type": "deals", "from_id": 9, "to_type": "contacts", "to_id": 1}])
    records = spark.createDataFrame([(1,), (2,)], "id long")
    assert dict(map(tuple, associated_ids(records, links, "contacts").collect())) == {1: sorted(set(ids)), 2: []}
    assert linked_pairs(records, links, "contacts").count() == 6


@pytest.mark.parametrize("size", [23, 30, 40])
def test_amounts_of_any_size_add_up(spark, size):
    big = "7" * size
    rows = [deal(1, amount=big), deal(2, amount="0.25"), deal(3, amount=big, hs_is_closed_won="false"), deal(4, amount=big, hs_is_closed="false")]
    deals = conform_deals(raw(spark, "deals", rows)).repartition(4)
    owners = load_owners(raw(spark, "owners", []))
    assert revenue.closed_revenue(deals, YEAR).first().total_revenue == float(big)
    score = team.rep_scorecard(deals, owners, YEAR).first()
    assert (score.closed_won_revenue, score.lost_revenue, score.open_pipeline) == (float(big),) * 3
    assert lost.lost_totals(deals, YEAR).first().total_lost_value == float(big)
    summary = deal_metrics.currency_summary(deals, _stages(spark), YEAR)
    assert deal_metrics.weighted_from_summary(summary).first().weighted_value == pytest.approx(float(big) / 2)
