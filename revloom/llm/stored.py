"""Tables written once in the shared work folder, so that later steps do not repeat earlier ones."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from revloom.session import run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write the rows under the session's shared folder and read them back.

    The result has no lineage: losing an executor later on costs no recomputation of ``df``.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def stored_meanwhile(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """Like ``stored``, for a table that nothing needs after the block: its files are removed then."""
    spark, path = df.sparkSession, run_dir(df.sparkSession, name)
    df.write.parquet(path)
    yield spark.read.schema(df.schema).parquet(path)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
