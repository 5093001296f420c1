"""The whole pipeline on a small table made up for the test."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from tests.llm.texts import SCHEMA, documents, sentence


def test_stages_take_effect(spark, tmp_path):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR names no folder with vocabularies")
    shared = sentence(0, 80)
    texts = [*[(i, f"{sentence(i, 100)}\n{shared if i < 3 else ''}") for i in range(1, 40)], (50, sentence(7, 100)), (51, sentence(8, 100)), (52, sentence(9, 100) + "\n"), (60, None), (61, "12 34"), (62, "")]
    docs = spark.createDataFrame([(i, t, "aa", "web" if i % 2 else "books", len(t or "")) for i, t in texts], SCHEMA)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    left = {}
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.schema.names == SCHEMA.replace(" long", "").replace(" string", "").split(", ")
        left[name] = {r.doc_id: r.text for r in docs.collect()}
        docs = spark.createDataFrame(docs.collect(), docs.schema)
    assert left["language"].keys() == {i for i, _ in texts if i < 60}
    assert len(left["near_duplicates"]) == 39
    assert shared in left["repeated_passages"][1] and shared not in left["repeated_passages"][2]
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert packed.groupBy("sequence_id").sum("length").filter("`sum(length)` > 2048").count() == 0
    assert packed.select("doc_id").distinct().count() > 30
