"""How fast reps answer emails."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revloom.operators.enrich import with_owner_name
from revloom.operators.links import link_pairs
from revloom.operators.scope import Scope
from revloom.operators.sequences import with_next

RECEIVED, SENT = "INCOMING_EMAIL", "EMAIL"


def email_replies(engagements: DataFrame, associations: DataFrame, scope: Scope) -> DataFrame:
    """Emails received in the period with ``hours`` to their first reply, null if unanswered.

    The reply is the earliest email sent later, at any time, that shares a deal with the one received.  On each deal the
    emails are put in order and every one looks ahead to the next sent, so no two emails of a busy deal are paired.
    """
    emails = engagements.where((F.col("activity_type") == "emails") & F.col("hs_timestamp").isNotNull()).select(
        "id", F.col("hs_timestamp").alias("at"), "hs_owner_id", F.col("hs_email_direction").alias("direction")
    )
    received = emails.where((F.col("direction") == RECEIVED) & scope.contains("at"))
    on_deals = link_pairs(associations, "deals", ["emails"]).join(emails.drop("hs_owner_id"), F.col("to_id") == F.col("id"))
    ahead = with_next(on_deals, "from_id", "at", match=F.col("direction") == SENT)
    first = ahead.where(F.col("direction") == RECEIVED).groupBy(F.col("id").alias("_id")).agg(F.min("next.at").alias("replied_at"))
    hours = (F.unix_micros("replied_at") - F.unix_micros("at")) / F.lit(3_600_000_000.0)
    return received.join(first, F.col("id") == F.col("_id"), "left").select("id", "hs_owner_id", "at", "replied_at", hours.alias("hours"))


def response_times(replies: DataFrame, medians: DataFrame, owners: DataFrame) -> DataFrame:
    """Per owner of received emails, null and '' included: emails, answered ones, and mean and median hours to the reply.

    ``medians`` holds ``median`` of ``hours`` per ``hs_owner_id``.
    """
    counts = replies.groupBy("hs_owner_id").agg(
        F.count("*").alias("inbound_emails"), F.count("hours").alias("answered"), F.avg("hours").alias("avg_hours")
    )
    middle = medians.select(F.col("hs_owner_id").alias("_owner"), F.col("median").alias("median_hours"))
    joined = counts.join(middle, F.col("hs_owner_id").eqNullSafe(F.col("_owner")), "left")
    return with_owner_name(joined, owners, "unassigned", name_col="rep_name").select(
        "hs_owner_id", "rep_name", "inbound_emails", "answered", "avg_hours", "median_hours"
    )
