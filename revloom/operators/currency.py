"""Primary-currency marking over per-currency aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def mark_primary(
    df: DataFrame,
    count_col: str = "deal_count",
    by: list[str] | None = None,
    total_col: str | None = "total_deals",
) -> DataFrame:
    """Add ``is_primary`` (and optionally the all-currency total) to per-currency rows.

    The primary currency has the greatest count; a tie goes to the code last
    in code-point order, so USD beats JPY.  The window runs over rows already
    aggregated to one per currency (and per ``by`` group), never over facts.
    """
    by = by or []
    order = Window.partitionBy(*by).orderBy(F.col(count_col).desc(), F.col("currency").desc())
    whole = Window.partitionBy(*by)
    out = df.withColumn("is_primary", F.row_number().over(order) == 1)
    if total_col:
        out = out.withColumn(total_col, F.sum(count_col).over(whole).cast("bigint"))
    return out
