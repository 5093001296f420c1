"""Conforming raw exports: keep each record's current version and type it.

The current version of a record is its row with the greatest ``updated_at``;
rows equal in key and ``updated_at`` are identical copies, so any one of them
may be kept.  The choice is a ``row_number`` window partitioned by the key.
Spark plans a partial per-partition top-1 before the shuffle, and the window
keeps column pruning: a query that needs three properties reads three.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revloom.functions.parse import (
    currency_code,
    parse_amount,
    parse_flag,
    parse_optional_number,
    parse_time,
    parse_tristate_flag,
)
from revloom.sources.raw import (
    COMPANY_PROPERTIES,
    CONTACT_PROPERTIES,
    DEAL_PROPERTIES,
    ENGAGEMENT_PROPERTIES,
)

DEAL_NUMBERS = ["amount", "hs_acv", "hs_arr", "hs_mrr", "hs_tcv", "hs_deal_stage_probability"]
DEAL_DATES = ["closedate", "createdate", "hs_lastmodifieddate", "notes_last_contacted", "notes_last_updated"]
CONTACT_DATES = [c for c in CONTACT_PROPERTIES if c in ("createdate", "hs_lastmodifieddate") or c.endswith("_date")]
COMPANY_NUMBERS = ["annualrevenue", "numberofemployees"]
COMPANY_DATES = ["createdate", "hs_lastmodifieddate"]
ENGAGEMENT_DATES = ["hs_timestamp", "hs_createdate", "hs_lastmodifieddate", "hs_meeting_start_time", "hs_meeting_end_time"]


def latest_version(df: DataFrame, keys: list[str], version: str = "updated_at") -> DataFrame:
    """One row per key: the row with the greatest ``version``."""
    w = Window.partitionBy(*keys).orderBy(F.col(version).desc())
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def type_deals(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Type the deal properties of raw rows, one output row per input row (``keep`` columns pass through)."""
    out = []
    for name in DEAL_PROPERTIES:
        if name in DEAL_NUMBERS:
            out.append(parse_amount(name).alias(name))
        elif name in DEAL_DATES:
            out.append(parse_time(name).alias(name))
        elif name == "hs_is_closed":
            out.append(parse_tristate_flag(name).alias("is_closed"))
        elif name == "hs_is_closed_won":
            out.append(parse_flag(name).alias("is_won"))
        elif name == "deal_currency_code":
            out.append(currency_code(name).alias("currency"))
        else:
            out.append(F.col(name))
    return raw.select("id", "updated_at", *out, *(keep or []))


def conform_deals(raw: DataFrame) -> DataFrame:
    """Typed deals: current version per id, numbers, dates, flags and currency typed.

    Numbers become doubles with junk as 0; dates become UTC timestamps with
    junk as null; ``is_closed`` is null when the text is neither true nor
    false, while ``is_won`` is true only for 'true' in any case.
    """
    return type_deals(latest_version(raw, ["id"]))


def conform_contacts(raw: DataFrame) -> DataFrame:
    """Typed contacts: current version per id with every date parsed."""
    cur = latest_version(raw, ["id"])
    cols = [parse_time(c).alias(c) if c in CONTACT_DATES else F.col(c) for c in CONTACT_PROPERTIES]
    return cur.select("id", "updated_at", *cols)


def conform_companies(raw: DataFrame) -> DataFrame:
    """Typed companies: current version per id; revenue and head count as numbers or null."""
    cur = latest_version(raw, ["id"])
    cols = []
    for c in COMPANY_PROPERTIES:
        if c in COMPANY_NUMBERS:
            cols.append(parse_optional_number(c).alias(c))
        elif c in COMPANY_DATES:
            cols.append(parse_time(c).alias(c))
        else:
            cols.append(F.col(c))
    return cur.select("id", "updated_at", *cols)


def conform_engagements(raw: DataFrame) -> DataFrame:
    """Typed activities: current version per (activity_type, id), dates and call duration typed."""
    cur = latest_version(raw, ["activity_type", "id"])
    cols = []
    for c in ENGAGEMENT_PROPERTIES:
        if c in ENGAGEMENT_DATES:
            cols.append(parse_time(c).alias(c))
        elif c == "hs_call_duration":
            cols.append(parse_optional_number(c).alias(c))
        else:
            cols.append(F.col(c))
    return cur.select("activity_type", "id", "updated_at", *cols)
