"""Routing user questions to reports by a vocabulary table, and answering each with a headline figure.

The vocabulary lists terms of reports and of metrics, in any language and case.  A question scores one point for each term of
a report found in its text, whatever the case.  The report with the most points wins, and a tie goes
to the alphabetically first; the detected metric is found the same way.  A question with only a metric goes to the
executive report; one with no hit at all gets no report and low confidence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The figure that sums up each report: section and metric.
REPORT_HEADLINES = {
    "activity": ("activity_summary", "activity_count"),
    "closed_lost": ("lost_totals", "total_lost_value"),
    "executive": ("closed_revenue", "total_revenue"),
    "forecast": ("forecast_bucket_totals", "value"),
    "funnel": ("funnel_stage_counts", "contact_count"),
    "meetings": ("meeting_summary", "total_meetings"),
    "pipeline": ("open_deal_value", "total_value"),
    "revenue": ("closed_revenue", "total_revenue"),
    "team": ("rep_scorecard", "closed_won_revenue"),
}
#: Retention of recurring revenue is no part of the nine reports; its totals come from their own query.
RETENTION = "retention"
#: The report, section and figure that answer a question about a metric.
METRIC_HEADLINES = {
    "churn": ("closed_lost", "lost_totals", "total_lost_value"),
    "cycle_length": ("pipeline", "sales_cycle_length", "avg_days"),
    "deal_size": ("executive", "avg_deal_size", "avg_deal_size"),
    "nrr": (RETENTION, "net_revenue_retention", "nrr_pct"),
    "pipeline_value": ("pipeline", "open_deal_value", "total_value"),
    "velocity": ("pipeline", "sales_velocity", "velocity_per_day"),
    "win_rate": ("pipeline", "win_rate", "win_rate"),
}

FALLBACK_TEXT = "No report matches this question; answer it from the raw CRM records instead."


def _best(text: Column, vocabulary: Column, kind: str) -> Column:
    """The name with the most terms in the text, as (minus hits, name, terms); null if none has any."""
    named = F.filter(vocabulary, lambda g: g["kind"] == kind)
    scored = F.transform(named, lambda g: F.struct(g["name"].alias("name"), F.filter(g["terms"], lambda t: F.contains(text, t)).alias("terms")))
    hits = F.filter(scored, lambda s: F.size(s["terms"]) > 0)
    return F.array_min(F.transform(hits, lambda s: F.struct((-F.size(s["terms"])).alias("less"), s["name"].alias("name"), s["terms"].alias("terms"))))


def classify_questions(questions: DataFrame, terms: DataFrame) -> DataFrame:
    """Each question with its report type, metric, confidence, matched terms and top score.

    ``terms`` has ``kind`` (``report`` or ``metric``), ``name`` and ``term``; it is small, and every row gets it as one array.
    """
    usable = terms.select("kind", "name", F.lower(F.trim("term")).alias("term")).filter("term <> '' AND name IS NOT NULL")
    groups = usable.groupBy("kind", "name").agg(F.sort_array(F.collect_set("term")).alias("terms"))
    vocabulary = groups.agg(F.sort_array(F.collect_list(F.struct("kind", "name", "terms")))).scalar()
    text = F.lower(F.coalesce("text", F.lit("")))
    found = questions.select("question_id", "asked_by", "text", vocabulary.alias("_terms"), text.alias("_text")).select(
        "question_id", "asked_by", "text", _best(F.col("_text"), F.col("_terms"), "report").alias("r"), _best(F.col("_text"), F.col("_terms"), "metric").alias("m")
    )
    none = F.array().cast("array<string>")
    return found.select(
        "question_id",
        "asked_by",
        "text",
        F.coalesce("r.name", F.when(F.col("m").isNotNull(), "executive")).alias("report_type"),
        F.col("m.name").alias("metric"),
        F.when(F.col("r").isNotNull() | F.col("m").isNotNull(), "high").otherwise("low").alias("confidence"),
        F.concat(F.coalesce("r.terms", none), F.coalesce("m.terms", none)).alias("matched_keywords"),
        F.coalesce(-F.col("r.less"), F.lit(0)).alias("score"),
    )


def with_headline(classified: DataFrame) -> DataFrame:
    """Add ``headline``: the report, section and metric of the figure that answers each question, null without a report."""

    def place(names: tuple[str, ...]) -> Column:
        return F.struct(*[F.lit(n).alias(c) for n, c in zip(names, ("report", "section", "metric"), strict=True)])

    known = {m: place(names) for m, names in METRIC_HEADLINES.items()}
    general = {r: place((r, *names)) for r, names in REPORT_HEADLINES.items()}
    found = F.coalesce(*[F.when(F.col("metric") == m, p) for m, p in known.items()], *[F.when(F.col("report_type") == r, p) for r, p in general.items()])
    return classified.withColumn("headline", found)


def retention_rows(retention: DataFrame) -> DataFrame:
    """The totals per currency of net revenue retention as report rows."""
    from revloom.plans.reports import Section, long_rows

    return long_rows(RETENTION, Section("net_revenue_retention", retention.where("company_id IS NULL").drop("company_id"), ["currency"]))


def answer_questions(classified: DataFrame, report_rows: DataFrame) -> DataFrame:
    """One row per question: its report and metric, and the headline figure that answers it.

    Where a section has several rows of that figure (per currency, stage or rep), the largest one is given, with
    its label and currency.  A question without a report, or whose report is empty, gets a text that says so.
    """
    figures = (
        report_rows.withColumn("headline", F.struct("report", "section", "metric"))
        .groupBy("headline")
        .agg(F.max_by(F.struct("label", "currency", "value", "display"), F.struct(F.coalesce("value", F.lit(float("-inf"))), "label", "currency")).alias("figure"))
    )
    # One row per kind of figure, a number that the reports fix.
    answered = with_headline(classified).join(F.broadcast(figures), "headline", "left")
    return answered.select(
        "question_id",
        "report_type",
        F.col("metric").alias("question_metric"),
        "confidence",
        "headline.section",
        "headline.metric",
        *[F.col("figure")[c].alias(c) for c in ("label", "currency", "value")],
        F.coalesce("figure.display", F.when(F.col("headline").isNull(), FALLBACK_TEXT).otherwise("No data for this figure in the period.")).alias("display"),
    )
