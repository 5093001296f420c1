"""Texts made up for the tests: sentences of invented words."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(seed: int, count: int, syllables: str = "ba ko lu mi ne ro sa ti") -> str:
    draw = random.Random(seed)
    parts = syllables.split()
    return " ".join("".join(draw.choices(parts, k=draw.randint(1, 4))) for _ in range(count))


def documents(spark: SparkSession, texts: list[tuple[int | None, str | None]], **more: str) -> DataFrame:
    """Rows with the columns of a documents table, and some whose names operators use inside."""
    rows = [(i, t, more.get("lang"), more.get("source", "web"), len(t or "")) for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'x' AS key", "1 AS size", "2 AS start", "3 AS part", "4 AS bucket")


def pairs_of_common_passages(count: int) -> list[tuple[int, str]]:
    """Pairs of near copies, numbered 2 i and 2 i + 1, that consist of passages which many others have too."""
    pool = [sentence(9000 + i, 30, "bak dol fim gur hes jov kaz lin mup nor pex quv rit sog tuz") for i in range(40)]
    texts = []
    for i in range(count):
        chosen = random.Random(1000 + i).sample(pool, 10)
        texts += [(2 * i, " ".join(chosen)), (2 * i + 1, " ".join(chosen[:9]))]
    return texts
