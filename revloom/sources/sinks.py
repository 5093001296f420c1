"""Writers for typed tables and the report table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

REPORT_COLUMNS = ["report", "section", "label", "currency", "metric", "value", "display"]
REPORT_SCHEMA = "report string, section string, label string, currency string, metric string, value double, display string"


def write_table(df: DataFrame, path: str, sort_by: list[str] | None = None, fmt: str = "parquet") -> DataFrame:
    """Write ``df`` to ``path`` (replacing it) and return the table read back.

    ``sort_by`` sorts rows within each task before writing, so Parquet
    row-group statistics on those columns let later filters skip data.
    Reading the written table back cuts the lineage of the returned frame.
    """
    out = df.sortWithinPartitions(*sort_by) if sort_by else df
    out.write.mode("overwrite").format(fmt).save(path)
    return df.sparkSession.read.schema(df.schema).format(fmt).load(path)


def write_reports(rows: DataFrame, path: str, reports: list[str]) -> None:
    """Write the rows of ``reports`` into the report table at ``path``, partitioned by report.

    Exactly the partitions of ``reports`` are replaced, also where a report has no rows now, so rerunning one leaves
    the others as they were.  Each partition holds one row without a section, which marks it as written.
    """
    rows = rows.select(*REPORT_COLUMNS)
    marks = rows.sparkSession.createDataFrame([(r, *[None] * (len(REPORT_COLUMNS) - 1)) for r in reports], REPORT_SCHEMA)
    (
        rows.unionByName(marks)
        .repartition("report")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("report")
        .parquet(path)
    )


def read_reports(spark: SparkSession, path: str, reports: list[str] | None = None) -> DataFrame:
    """The report table, optionally only some reports (read by partition)."""
    df = spark.read.schema(REPORT_SCHEMA).parquet(path).where(F.col("section").isNotNull())
    if reports is not None:
        df = df.where(F.col("report").isin(reports))
    return df.select(*REPORT_COLUMNS)
