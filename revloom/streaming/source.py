"""Exports read as streams of files, and kept as tables of all versions that arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revloom.sources.raw import SCHEMAS

#: Files that one micro-batch takes at most.
FILES_PER_BATCH = 1000


def read_as_stream(spark: SparkSession, path: str, table: str, fmt: str = "parquet", files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """The export at ``path``, a single file or a folder of part files, as a stream with its declared schema."""
    folder, _, name = path.rstrip("/").rpartition("/")
    return (
        spark.readStream.schema(SCHEMAS[table]).format(fmt)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true")
        # As a pattern, since a stream accepts a plain path only for folders.
        .load(f"{folder}/{{{name}}}")
    )


def append_arrivals(stream: DataFrame, root: str) -> DataFrame:
    """Append what the stream holds by now to the Parquet table ``root/versions`` and return that whole table.

    Spark's checkpoint in ``root/_checkpoint`` remembers what has been read, and its file sink lists each finished batch once;
    so a run that stops anywhere and starts again neither loses rows nor adds any twice.
    """
    query = (
        stream.writeStream.format("parquet")
        .option("path", f"{root}/versions")
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return stream.sparkSession.read.schema(stream.schema).parquet(f"{root}/versions")
