"""Cases with hand-computed answers, including absent columns and other export formats."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from revloom.operators.periods import period_bounds
from revloom.operators.scope import Scope, utc
from revloom.plans import deal_metrics, forecast, funnel, lost, meetings, revenue, team
from revloom.sources.conform import conform_contacts, conform_deals, conform_engagements
from revloom.sources.dimensions import load_owners, load_stages
from revloom.sources.raw import read_export
from revloom.sources.tables import CrmTables
from revloom.session import run_dir
from tests.conftest import same_rows
from tests.rows import deal, raw

YEAR = Scope.calendar_year(2025, as_of=utc(2025, 12, 15))


def test_open_value_keeps_currencies_apart(spark):
    open_ = {"hs_is_closed": "false", "hs_is_closed_won": "false"}
    d = conform_deals(raw(spark, "deals", [deal(1, amount="990000", deal_currency_code="JPY", **open_),
                                           deal(2, amount="5000", **open_), deal(3, amount="3000", **open_)]))
    rows = {r.currency: r for r in deal_metrics.open_deal_value(d).collect()}
    assert (rows["USD"].total_value, rows["USD"].avg_deal_size, rows["USD"].is_primary, rows["USD"].total_deals) == (
        8000.0, 4000.0, True, 3)
    assert rows["JPY"].total_value == 990000.0


def test_win_rate_three_of_five(spark):
    d = conform_deals(raw(spark, "deals", [deal(i, hs_is_closed_won="true" if i < 3 else "false") for i in range(5)]))
    assert deal_metrics.win_rate(d, YEAR).collect()[0].win_rate == 60.0


def test_cycle_of_31_and_36_days(spark):
    d = conform_deals(raw(spark, "deals", [
        deal(1, createdate="2025-01-01T00:00:00Z", closedate="2025-02-01T00:00:00Z"),
        deal(2, createdate="2025-01-01T00:00:00Z", closedate="2025-02-06T00:00:00Z"),
        deal(3, hs_is_closed_won="false", createdate="2025-01-01T00:00:00Z", closedate="2025-03-01T00:00:00Z"),
    ]))
    r = deal_metrics.sales_cycle_length(d, YEAR).collect()[0]
    assert (r.deal_count, r.avg_days, r.median_days) == (2, 33.5, 33.5)


def test_empty_cycle_gives_nulls(spark):
    r = deal_metrics.sales_cycle_length(conform_deals(raw(spark, "deals", [])), YEAR).collect()[0]
    assert (r.deal_count, r.avg_days, r.median_days) == (0, None, None)


def test_mixed_case_won_flags_reconcile(spark):
    rows = [deal(1, amount="100000", hs_is_closed_won="true", hs_owner_id="1"),
            deal(2, amount="50000", hs_is_closed_won="True", hs_owner_id="1"),
            deal(3, amount="1000", hs_is_closed_won="TRUE", hs_owner_id="2"),
            deal(4, amount="300", hs_is_closed_won="tRuE", hs_owner_id="2")]
    d = conform_deals(raw(spark, "deals", rows))
    o = load_owners(raw(spark, "owners", [{"owner_id": 1, "first_name": "A", "last_name": "B"}]))
    assert revenue.closed_revenue(d, YEAR).collect()[0].total_revenue == 151300.0
    assert sum(r.total_revenue for r in revenue.revenue_by_owner(d, o, YEAR).collect()) == 151300.0
    assert sum(r.closed_won_revenue for r in team.rep_scorecard(d, o, YEAR).collect()) == 151300.0


def test_weighted_pipeline_per_currency(spark):
    s = load_stages(raw(spark, "stage_defs", [
        {"object_type": "deals", "pipeline_id": "p", "pipeline_label": "P", "pipeline_order": 0, "stage_id": "a",
         "label": "A", "display_order": 0, "probability": "0.6", "source_order": 0},
        {"object_type": "deals", "pipeline_id": "p", "pipeline_label": "P", "pipeline_order": 0, "stage_id": "b",
         "label": "B", "display_order": 1, "probability": "80", "source_order": 1},
    ]))
    open_ = {"hs_is_closed": "false", "hs_is_closed_won": "false"}
    d = conform_deals(raw(spark, "deals", [deal(1, amount="1000000", deal_currency_code="JPY", dealstage="a", **open_),
                                           deal(2, amount="50000", dealstage="a", **open_),
                                           deal(3, amount="100000", dealstage="b", **open_)]))
    rows = {r.currency: r.weighted_value for r in forecast.weighted_open_value(d, s).collect()}
    assert rows == {"JPY": 600000.0, "USD": 110000.0}


def test_absent_amount_column_counts_as_zero(spark):
    path = f"{run_dir(spark, 'test_absent')}/deals"
    raw(spark, "deals", [deal(1)]).drop("amount").write.parquet(path)
    d = conform_deals(read_export(spark, path, "deals"))
    o = load_owners(raw(spark, "owners", []))
    r = team.rep_scorecard(d, o, YEAR).collect()[0]
    assert (r.closed_won_revenue, r.deals_won, r.avg_deal_size) == (0.0, 1, 0.0)


def test_lost_reasons_and_coverage_warning(spark):
    d = conform_deals(raw(spark, "deals", [
        deal(1, hs_is_closed_won="false", closed_lost_reason="", amount="100", hs_owner_id="1"),
        deal(2, hs_is_closed_won="false", closed_lost_reason="", amount="300", hs_owner_id="1"),
        deal(3, hs_is_closed_won="false", closed_lost_reason="Price", amount="500", hs_owner_id="2"),
        deal(4, hs_is_closed_won="false", closed_lost_reason="  Price", amount="200", hs_owner_id="2"),
    ]))
    a = raw(spark, "associations", [{"from_type": "deals", "from_id": 1, "to_type": "meetings", "to_id": 5}])
    o = load_owners(raw(spark, "owners", []))
    by_rep = {r.hs_owner_id: r.lost_value for r in lost.lost_by_rep(d, o, YEAR).collect()}
    assert by_rep == {"1": 400.0, "2": 700.0}
    assert lost.lost_totals(d, YEAR).collect()[0].total_lost_value == 1100.0
    reasons = {r.reason: r.deals_lost for r in lost.lost_by_reason(d, YEAR).collect()}
    assert reasons == {"(no reason)": 2, "Price": 1, "  Price": 1}
    q = lost.lost_data_quality(d, a, YEAR).collect()[0]
    assert (q.ghost_deal_count, q.lost_reason_coverage, q.coverage_warning) == (3, 0.5, False)


def test_meeting_to_close_median(spark):
    d = conform_deals(raw(spark, "deals", [deal(1, closedate="2025-04-10T00:00:00Z"), deal(2)]))
    a = raw(spark, "associations", [{"from_type": "deals", "from_id": 1, "to_type": "meetings", "to_id": 9}])
    e = conform_engagements(raw(spark, "engagements", [
        {"id": 9, "activity_type": "meetings", "hs_meeting_start_time": "2025-04-01T00:00:00Z"}]))
    assert meetings.meeting_summary(d, a, e, YEAR).collect()[0].median_days_won == 9.0


def test_conversion_30_percent(spark):
    rows = [{"id": i, "createdate": "2025-02-01", "hs_lifecyclestage_lead_date": "2025-02-02",
             **({"hs_lifecyclestage_marketingqualifiedlead_date": "2025-02-03"} if i % 10 < 3 else {})}
            for i in range(400)]
    c = conform_contacts(raw(spark, "contacts", rows))
    steps = {r.step: r for r in funnel.funnel_conversion_rates(funnel.funnel_stage_counts(c, YEAR)).collect()}
    assert (steps["lead_to_marketingqualifiedlead"].from_count, steps["lead_to_marketingqualifiedlead"].conversion_rate) == (
        400, 30.0)
    assert funnel.funnel_stage_counts(conform_contacts(raw(spark, "contacts", [])), YEAR).count() == 0


def test_month_name_on_april_11(spark):
    b = period_bounds(spark, ["apr"], datetime(2026, 4, 11, 15, 30)).collect()[0]
    assert (b.period_start, b.period_end) == (datetime(2026, 4, 1), datetime(2026, 4, 11, 15, 30))


@pytest.mark.parametrize("fmt", ["json", "csv"])
def test_text_exports_give_the_same_metrics(spark, data_root, fmt):
    source = f"{data_root}/sf0.001"
    out = run_dir(spark, f"test_{fmt}_export")
    for name in ("deals", "owners"):
        df = spark.read.parquet(f"{source}/{name}.parquet")
        if fmt == "csv":
            df = df.drop("teams")
        # Keep microseconds: versions of one record may differ by less than a millisecond.
        (df.write.format(fmt).option("header", "true")
         .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").save(f"{out}/{name}"))
    text = CrmTables.from_exports(spark, out, fmt=fmt)
    base = CrmTables.from_exports(spark, source)
    a = [tuple(r) for r in revenue.closed_revenue(text.deals, YEAR).collect()]
    b = [tuple(r) for r in revenue.closed_revenue(base.deals, YEAR).collect()]
    assert len(a) > 0 and same_rows(a, b)[0]
    x = [tuple(r) for r in team.rep_scorecard(text.deals, text.owners, YEAR).collect()]
    y = [tuple(r) for r in team.rep_scorecard(base.deals, base.owners, YEAR).collect()]
    ok, why = same_rows(x, y)
    assert ok, why


def test_result_pages_give_the_same_typed_deals(spark, data_root):
    from revloom.sources.pages import read_record_pages
    from revloom.sources.raw import DEAL_PROPERTIES

    source = f"{data_root}/sf0.001"
    deals = spark.read.parquet(f"{source}/deals.parquet")
    records = deals.select(F.struct(
        F.col("id").cast("string").alias("id"),
        F.map_from_arrays(F.array(*[F.lit(p) for p in DEAL_PROPERTIES]), F.array(*[F.col(p) for p in DEAL_PROPERTIES]))
        .alias("properties"),
        F.date_format("updated_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").alias("updatedAt"),
        F.lit(False).alias("archived"),
    ).alias("r"))
    pages = records.withColumn("page", F.floor(F.rand(3) * 20)).groupBy("page").agg(F.collect_list("r").alias("results"))
    out = run_dir(spark, "test_pages")
    pages.select("results").write.json(out)
    a = [tuple(r) for r in conform_deals(read_record_pages(spark, out, "deals")).collect()]
    b = [tuple(r) for r in conform_deals(read_export(spark, f"{source}/deals.parquet", "deals")).collect()]
    ok, why = same_rows(a, b)
    assert ok, why


def test_catalog_reuses_dimensions_unless_refreshed(spark, data_root):
    from revloom import jobs

    source = f"{data_root}/sf0.001"
    first = sorted(tuple(r) for r in jobs.catalog_summary(spark, source, refresh=True).select("object_type", "property_count").collect())
    again = sorted(tuple(r) for r in jobs.catalog_summary(spark, source, refresh=False).select("object_type", "property_count").collect())
    assert first == again and len(first) > 0


def test_typed_tables_give_the_same_metrics(spark, data_root):
    from revloom.sources.tables import materialize

    exports = CrmTables.from_exports(spark, f"{data_root}/sf0.001")
    root = run_dir(spark, "test_typed")
    materialize(exports, root)
    typed = CrmTables.from_typed(spark, root)
    a = [tuple(r) for r in team.rep_scorecard(typed.deals, typed.owners, YEAR).collect()]
    b = [tuple(r) for r in team.rep_scorecard(exports.deals, exports.owners, YEAR).collect()]
    ok, why = same_rows(a, b)
    assert ok and len(a) > 0, why
