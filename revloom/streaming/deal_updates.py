"""Apply the deal change feed to the deals snapshot, in batch or as a stream.

Rows of the feed are only ever appended to a table of versions.  Reading picks each deal's current version: the one with the
greatest ``updated_at``, where a feed row beats a snapshot row on a tie.  A deal whose current version is archived is
deleted.  So it does not matter in which order rows arrive, how late, or whether they arrive twice, and a batch costs only
its own rows, however many deals it touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from revloom.sources.raw import DEAL_PROPERTIES, SCHEMAS
from revloom.streaming.source import FILES_PER_BATCH, append_arrivals, read_as_stream

CURRENT_COLUMNS = ["id", "updated_at"] + DEAL_PROPERTIES


def current_deals(snapshot: DataFrame, versions: DataFrame) -> DataFrame:
    """The current version of every deal that is not deleted, as raw text; one shuffle by id."""
    stored = snapshot.select(*CURRENT_COLUMNS, F.lit(False).alias("archived"), F.lit(0).alias("_source"))
    arrived = versions.select(*CURRENT_COLUMNS, F.coalesce("archived", F.lit(False)).alias("archived"), F.lit(1).alias("_source"))
    newest = Window.partitionBy("id").orderBy(F.col("updated_at").desc(), F.col("_source").desc())
    ranked = stored.unionByName(arrived).withColumn("_rank", F.row_number().over(newest))
    return ranked.where("_rank = 1 AND NOT archived").select(*CURRENT_COLUMNS)


def _stored_versions(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.schema(SCHEMAS["deal_updates"]).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def merge_deal_updates(spark: SparkSession, snapshot: DataFrame, feed: DataFrame, root: str) -> DataFrame:
    """Add the feed's new rows to the table of versions at ``root`` and return the current deals.

    The latest ``synced_at`` stored tells how far earlier runs came.  Rows of that very time are added again, since more of
    them may have arrived meanwhile, and so are rows without a time; neither changes the result.
    """
    path = f"{root}/versions"
    known = _stored_versions(spark, path)
    last = None if known is None else known.agg(F.max("synced_at").cast("string")).first()[0]
    pending = feed if last is None else feed.where(F.coalesce(F.col("synced_at") >= F.lit(last).cast("timestamp"), F.lit(True)))
    pending.select(*SCHEMAS["deal_updates"].fieldNames()).write.mode("append").parquet(path)
    return current_deals(snapshot, spark.read.schema(SCHEMAS["deal_updates"]).parquet(path))


def stream_deal_updates(spark: SparkSession, snapshot: DataFrame, feed: str, root: str, fmt: str = "parquet", files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Read the feed as a stream until it is caught up and return the current deals.

    ``feed`` is the path of a file, or of a folder of files, of which each micro-batch takes up to ``files_per_batch``.  There
    is no watermark: a late row counts whenever it arrives, if its ``updated_at`` is newer.
    """
    return current_deals(snapshot, append_arrivals(read_as_stream(spark, feed, "deal_updates", fmt, files_per_batch), root))
