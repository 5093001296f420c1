"""Daily activity counts per type, maintained from the activity export read as a stream.

Arriving rows are appended to a table of versions, reduced to what the counts need.  The counts come from each activity's
current version, so a later version that moves an activity's date moves its count, repeated rows count once and late rows
are included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revloom.functions.parse import parse_time
from revloom.sources.conform import latest_version
from revloom.sources.sinks import write_table
from revloom.streaming.source import FILES_PER_BATCH, append_arrivals, read_as_stream

VERSION_COLUMNS = ["activity_type", "id", "updated_at", "hs_timestamp", "hs_meeting_start_time"]


def daily_counts(versions: DataFrame) -> DataFrame:
    """(activity_type, activity_day, activity_count) from all versions of activities; those without a date are left out."""
    main = F.when(F.col("activity_type") == "meetings", parse_time("hs_meeting_start_time")).otherwise(parse_time("hs_timestamp"))
    return (
        latest_version(versions, ["activity_type", "id"])
        .select("activity_type", main.alias("_at"))
        .where(F.col("_at").isNotNull())
        .groupBy("activity_type", F.to_date("_at").alias("activity_day"))
        .agg(F.count("*").cast("bigint").alias("activity_count"))
    )


def streaming_activity_counts(spark: SparkSession, export: str, root: str, fmt: str = "parquet", files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Read the activity export as a stream until it is caught up, then renew the counts table ``root/counts`` and return it.

    ``export`` is the path of a file, or of a folder of files, of which each micro-batch takes up to ``files_per_batch``.
    """
    stream = read_as_stream(spark, export, "engagements", fmt, files_per_batch).select(*VERSION_COLUMNS)
    return write_table(daily_counts(append_arrivals(stream, root)), f"{root}/counts")
