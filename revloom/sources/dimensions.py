"""Owner and pipeline-stage dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revloom.functions.parse import parse_amount, parse_flag
from revloom.sources.conform import latest_version


def load_owners(raw: DataFrame) -> DataFrame:
    """One row per owner id, the latest record winning, with a display name.

    Null first or last names become ''.  ``full_name`` is 'first last' with
    outer white space removed, or the email when that is empty.  A null team
    list becomes an empty list.
    """
    cur = latest_version(raw, ["owner_id"])
    first = F.coalesce(F.col("first_name"), F.lit(""))
    last = F.coalesce(F.col("last_name"), F.lit(""))
    full = F.regexp_replace(F.concat(first, F.lit(" "), last), r"^\s+|\s+$", "")
    return cur.select(
        "owner_id",
        "email",
        first.alias("first_name"),
        last.alias("last_name"),
        F.coalesce(F.col("teams"), F.array().cast("array<string>")).alias("teams"),
        F.when(full != "", full).otherwise(F.col("email")).alias("full_name"),
    )


def load_stages(raw: DataFrame) -> DataFrame:
    """One row per stage definition with a numeric probability and boolean flags.

    The probability is the text as a number (junk is 0) and is not rescaled;
    the flags are true only for 'true' in any case.
    """
    return raw.select(
        "object_type",
        "pipeline_id",
        "pipeline_label",
        "pipeline_order",
        "stage_id",
        "label",
        "display_order",
        parse_amount("probability").alias("probability"),
        parse_flag("is_closed").alias("is_closed"),
        parse_flag("is_won").alias("is_won"),
        "source_order",
    )
