"""From raw documents to training sequences, in five stages.

Each stage is a function of ``(spark, docs, source_dir)`` that works on all its predecessor kept.  ``run`` writes each
stage's rows as Parquet in the shared work folder and reads them back, so a lost executor repeats one stage at most.
All stages but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revloom.llm.language import UNKNOWN, fit_tagger, labelled_words, with_language
from revloom.llm.mixing import mixed_documents
from revloom.llm.packing import pack_texts
from revloom.llm.queries import MIX_SHARE, MIX_WEIGHTS, SPECIAL, tokenizer_ranks
from revloom.llm.repeats import without_repeats
from revloom.llm.similar import near_duplicates
from revloom.llm.stored import stored


def in_known_language(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep documents in which some language is recognised; texts that are null or have no letters go."""
    known = docs.select(F.col("doc_id").alias("key"), "text", F.col("lang").alias("label"))
    tagger = fit_tagger(labelled_words(known))
    # Rows travel as one column, so that no name of theirs can clash with the stage's own.
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    return with_language(rows, tagger, "row.text").filter(F.col("lang_pred") != UNKNOWN).select("row.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates, and all others.

    Documents are told apart by id and text, since ids may repeat.
    """
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.xxhash64("doc_id", "text").alias("place"))
    first = near_duplicates(rows, key="place", text="row.text").select(F.col("class_id").alias("place")).distinct()
    return rows.join(first, "place", "left_semi").dropDuplicates(["place"]).select("row.*")


def without_repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Remove passages of 50 words or more that an earlier document has; documents left without words go."""
    cut = without_repeats(docs, keep=tuple(docs.columns)).filter("n_removed < n_words or n_words = 0")
    changed = {"text": F.col("kept"), "n_chars": F.length("kept").cast(docs.schema["n_chars"].dataType)}
    return cut.select(*[F.when(F.col("n_removed") > 0, changed[c]).otherwise(F.col("row")[c]).alias(c) if c in changed else F.col("row")[c].alias(c) for c in docs.columns])


def mixed_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Mix the sources to their target weights; documents of scarce sources may come twice.

    Documents without words add nothing to a mix and go; those without a source are a source of their own.
    """
    return mixed_documents(docs, MIX_WEIGHTS, MIX_SHARE)


def packed_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token sequences of 2048 ids, one row per piece of a document, with the ids.

    Null and empty texts are packed as their end token, and repeated rows each have their own pieces.
    """
    return pack_texts(docs, tokenizer_ranks(), with_ids=True, special=SPECIAL).withColumnRenamed("key", "doc_id")


STAGES = [
    ("language", in_known_language),
    ("near_duplicates", one_of_each_group),
    ("repeated_passages", without_repeated_passages),
    ("source_mix", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``source_dir``."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), f"pipeline_{name}")
    return docs
