"""Corpus jobs: each takes ``(spark, source_dir)``, reads whole tables there and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revloom.llm.byte_pairs import encoded_texts
from revloom.llm.html_text import with_main_text
from revloom.llm.infill import framed_texts, infilled
from revloom.llm.language import fit_tagger, labelled_words, with_language
from revloom.llm.merkle import fingerprint_edits
from revloom.llm.mixing import fair_mix
from revloom.llm.neighbours import nearest
from revloom.llm.packing import pack_texts
from revloom.llm.repeats import without_repeats
from revloom.llm.sharding import shard_texts
from revloom.llm.toxicity import fit_scorer, sampled_texts, with_toxicity
from revloom.llm.whitening import whitened

#: Relative weights of the sources, in turn, and the size of the mix as a share of all words.
MIX_WEIGHTS, MIX_SHARE = (3, 1, 2), 1.5


def _documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/documents.parquet")


def extract_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = spark.read.parquet(f"{source_dir}/pages.parquet")
    return with_main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def fingerprint_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merkle fingerprints of all documents and of an edited form of each, with their likeness."""
    return fingerprint_edits(_documents(spark, source_dir)).withColumnRenamed("key", "doc_id")


def _fold(key: Column, folds: int) -> Column:
    """Number of the fold a document belongs to, from its id's text."""
    return F.pmod(F.crc32(key.cast("string").cast("binary")), F.lit(folds))


def predict_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document's whole text; one fold in three is held out from training."""
    docs = _documents(spark, source_dir)
    held_out = _fold(F.col("doc_id"), 3) == 1
    known = docs.filter(~held_out).select(F.col("doc_id").alias("key"), "text", F.col("lang").alias("label"))
    tagged = with_language(docs.select("doc_id", "text"), fit_tagger(labelled_words(known)))
    return tagged.select("doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def score_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document's whole text; one fold in four is held out from training."""
    docs = _documents(spark, source_dir).select("doc_id", "text")
    held_out = _fold(F.col("doc_id"), 4) == 2
    labels = spark.read.parquet(f"{source_dir}/labels.parquet").filter(~held_out)
    sample = sampled_texts(docs.withColumnRenamed("doc_id", "key"), labels.select(F.col("doc_id").alias("key"), F.col("toxic").alias("label")))
    scored = with_toxicity(docs, fit_scorer(sample))
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.3).cast("int")
    )


def mix_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that a mix of all sources, weighted 3, 1, 2 in turn, takes from each document, in mix order."""
    plan = fair_mix(_documents(spark, source_dir), MIX_WEIGHTS, MIX_SHARE)
    taken = F.aggregate("served", F.lit(0).cast("long"), lambda total, x: total + x["words"])
    return plan.orderBy(F.get("served", F.lit(0))["finish"].asc_nulls_last(), "key").select(
        F.col("key").alias("doc_id"), "size", "source_size", "target", taken.alias("taken"), F.get("served", F.lit(0))["finish"].alias("finish")
    )


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest vectors, by inner product, of every vector whose id is divisible by 20."""
    vectors = spark.read.parquet(f"{source_dir}/embeddings.parquet")
    return nearest(vectors, F.col("vec_id") % 20 == 0, k=20)


def remove_repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of every document stand in passages of 50 words or more that an earlier document has, and a digest of the others."""
    kept = without_repeats(_documents(spark, source_dir))
    words = F.trim(F.regexp_replace("kept", r"[\x20\x09-\x0D]+", " "))
    return kept.select("row.doc_id", "n_words", "n_removed", F.sha2(words.cast("binary"), 256).alias("kept_sha256"))


#: Strings that the 50k vocabulary gives ids of their own.
SPECIAL = {"<|endoftext|>": 50256}


def tokenizer_ranks() -> str:
    """The rank file of the 50k byte-level BPE vocabulary, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def pack_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, one row per piece."""
    return pack_texts(_documents(spark, source_dir), tokenizer_ranks(), special=SPECIAL).drop("ids").withColumnRenamed("key", "doc_id")


def shard_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents in 40 shards of near-equal bytes; ``slot`` is a document's place in its shard."""
    return shard_texts(_documents(spark, source_dir), shards=40).select(
        F.col("key").alias("doc_id"),
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        "map_version",
    )


def infill_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """A fill-in-middle example of every document, as digests of it and of the text that it gives back."""
    return infilled(framed_texts(_documents(spark, source_dir))).withColumnRenamed("key", "doc_id")


def whiten_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every embedding along the 16 leading principal components, each scaled to a variance of 1."""
    return whitened(spark.read.parquet(f"{source_dir}/embeddings.parquet")).withColumnRenamed("key", "vec_id")


def encode_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token ids of every document in the multilingual 50k vocabulary, and the text decoded from them, as digests."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return encoded_texts(_documents(spark, source_dir), ranks).withColumnRenamed("key", "doc_id")
