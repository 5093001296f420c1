"""Named reporting periods: parse names into bounds and tag facts with them.

Period names are job parameters; they become a small table whose bounds are
computed with Spark expressions relative to ``as_of``.  That table has one
row per name, so facts are matched to periods by filtering an array of the
bounds on each fact row: one pass over the facts, no join and no shuffle.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revloom.operators.scope import UTC, Scope, ts

# Period names in the order they are tried, after lower-casing, trimming and
# replacing '_' with '-'.
MONTH_TO_DATE_NAMES = ["month", "this-month", "thismonth", "mtd", "month-to-date"]
LAST_MONTH_NAMES = ["last-month", "lastmonth", "prev-month", "previous-month"]
# Month names and their three-letter abbreviations, January first.
MONTH_NAMES = [
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
]
MONTH_ABBREVIATIONS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]

DEFAULT_DAYS = 90


def _sql_list(values: list[str]) -> str:
    return "array(" + ", ".join("'" + v + "'" for v in values) + ")"


def period_bounds(spark: SparkSession, names: list[str], as_of: datetime) -> DataFrame:
    """A table (period_name, period_start, period_end) for the given names, each once.

    Rules: month-to-date names run from the 1st 00:00 to ``as_of``; last-month
    names cover the previous calendar month to 23:59:59 on its last day; a
    month name or abbreviation is that month of ``as_of``'s year, ending no
    later than ``as_of``; 'qN' or 'qN-YYYY' is the calendar quarter to
    23:59:59.999999, not capped; 'Nd' is the last N days and 'Nm' the last
    30N days; anything else is the last 90 days.  A name ending in 'd' or 'm'
    whose rest is not a whole number, or a quarter outside 1 to 4, fails the
    job with an error naming it.  The rules are one SQL projection over the
    table of names.
    """
    names_df = spark.createDataFrame([(n,) for n in dict.fromkeys(names)], "period_name string")
    now = ts(as_of)
    base = names_df.select(
        "period_name",
        F.regexp_replace(F.lower(F.trim(F.col("period_name"))), "_", "-").alias("x"),
        now.alias("now"),
    )
    month_index = (
        f"coalesce(nullif(array_position({_sql_list(MONTH_NAMES)}, x), 0), "
        f"nullif(array_position({_sql_list(MONTH_ABBREVIATIONS)}, x), 0))"
    )
    kinds = base.selectExpr(
        "period_name", "x", "now",
        "make_timestamp(year(now), month(now), 1, 0, 0, 0, 'UTC') AS this_month",
        f"{month_index} AS month_index",
        "try_cast(regexp_extract(x, '^q([0-9]+)(-([0-9]+))?$', 1) AS INT) AS q",
        "regexp_extract(x, '^q([0-9]+)(-([0-9]+))?$', 3) AS q_year_text",
        "substr(x, 1, length(x) - 1) AS rest",
        "substring(x, -1, 1) AS last",
    ).selectExpr(
        "*",
        f"""CASE WHEN x IN ({", ".join("'" + v + "'" for v in MONTH_TO_DATE_NAMES)}) THEN 'mtd'
             WHEN x IN ({", ".join("'" + v + "'" for v in LAST_MONTH_NAMES)}) THEN 'last_month'
             WHEN month_index IS NOT NULL THEN 'month'
             WHEN x RLIKE '^q[0-9]+(-[0-9]+)?$' THEN 'quarter'
             WHEN last IN ('d', 'm') THEN 'rolling'
             ELSE 'default' END AS kind""",
    )
    return kinds.selectExpr(
        "period_name",
        # A malformed name raises here: the check is evaluated before the start.
        f"""coalesce(
          CASE WHEN kind = 'quarter' AND NOT q BETWEEN 1 AND 4
                 THEN CAST(raise_error(concat('unknown quarter in period name: ', period_name)) AS TIMESTAMP)
               WHEN kind = 'rolling' AND NOT rest RLIKE '^[0-9]+$'
                 THEN CAST(raise_error(concat('malformed period name: ', period_name)) AS TIMESTAMP) END,
          CASE kind
            WHEN 'mtd' THEN this_month
            WHEN 'last_month' THEN this_month - INTERVAL 1 MONTH
            WHEN 'month' THEN make_timestamp(year(now), month_index, 1, 0, 0, 0, 'UTC')
            WHEN 'quarter' THEN make_timestamp(
              CASE WHEN q_year_text = '' THEN year(now) ELSE try_cast(q_year_text AS INT) END, (q - 1) * 3 + 1, 1, 0, 0, 0, 'UTC')
            WHEN 'rolling' THEN now - make_dt_interval(CAST(try_cast(rest AS BIGINT) * CASE WHEN last = 'm' THEN 30 ELSE 1 END AS INT))
            ELSE now - make_dt_interval({DEFAULT_DAYS}) END) AS period_start""",
        """CASE kind
            WHEN 'mtd' THEN now
            WHEN 'last_month' THEN this_month - INTERVAL 1 SECOND
            WHEN 'month' THEN least(make_timestamp(year(now), month_index, 1, 0, 0, 0, 'UTC') + INTERVAL 1 MONTH - INTERVAL 1 SECOND, now)
            WHEN 'quarter' THEN CASE WHEN q BETWEEN 1 AND 4 THEN make_timestamp(
              CASE WHEN q_year_text = '' THEN year(now) ELSE try_cast(q_year_text AS INT) END, (q - 1) * 3 + 1, 1, 0, 0, 0, 'UTC')
              + INTERVAL 3 MONTH - INTERVAL 1 MICROSECOND END
            ELSE now END AS period_end""",
    )


def named_scope(spark: SparkSession, name: str, as_of: datetime) -> Scope:
    """The reporting scope of one named period."""
    row = period_bounds(spark, [name], as_of).select(F.unix_micros("period_start"), F.unix_micros("period_end")).first()
    start, end = (datetime(1970, 1, 1, tzinfo=UTC) + timedelta(microseconds=micros) for micros in row)
    return Scope(start, end, as_of)


def tag_periods(facts: DataFrame, periods: DataFrame, date_col: str = "closedate") -> DataFrame:
    """Pair each fact with every period whose inclusive bounds contain ``date_col``.

    The period table holds one row per period name, a job parameter, so it
    travels as a scalar subquery: one array of (name, start, end) bound to a
    column.  Each fact keeps the periods containing its date and is exploded
    over them, in one pass with no join.
    """
    bounds = periods.agg(F.collect_list(F.struct("period_name", "period_start", "period_end"))).scalar()
    d = F.col(date_col)
    keyed = facts.select("*", bounds.alias("_periods"))
    matched = F.filter("_periods", lambda p: d.between(p["period_start"], p["period_end"]))
    return (
        keyed.select("*", F.explode(matched).alias("_p"))
        .select(*facts.columns, "_p.period_name", "_p.period_start", "_p.period_end")
    )
