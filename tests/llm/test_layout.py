"""Mixing, packing and sharding of texts made up for the tests."""

from __future__ import annotations

import os
import zlib
from array import array

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from revloom.llm.mixing import fair_mix, mixed_documents
from revloom.llm.packing import pack_texts
from revloom.llm.sharding import first_map, rebalanced_map, shard_texts, slot_weights
from tests.llm.texts import documents, sentence


def _sources(spark):
    big = documents(spark, [(i, sentence(i, 5 + i % 40)) for i in range(600)], source="a")
    small = documents(spark, [(1000 + i, sentence(i, 20)) for i in range(30)], source="b")
    odd = documents(spark, [(2000, None), (2001, " \n"), (2002, sentence(1, 50)), (2002, sentence(1, 50)), (None, "x y")]).withColumn("source", F.lit(None).cast("string"))
    return big.unionByName(small).unionByName(odd)


def test_mix_meets_targets(spark):
    docs = _sources(spark)
    rows = fair_mix(docs, [3, 1, 2], 1.5).collect()
    assert len(rows) == docs.count()
    taken: dict[float, int] = {}
    for r in rows:
        words = sum(x.words for x in r.served)
        assert words <= 2 * r["size"]
        taken[r.target] = taken.get(r.target, 0) + words
    # Source b and the null one are full at twice their size; a takes the rest.
    total = sum(r["size"] for r in rows)
    sizes = {r.target: r.source_size for r in rows}
    assert sorted(sizes) == sorted([2 * 600, 2 * 102, 1.5 * total - 1404])
    assert all(abs(words - target) < 1 for target, words in taken.items())
    assert sorted(rows, key=str) == sorted(fair_mix(docs.repartition(5), [3, 1, 2], 1.5).collect(), key=str)


def test_mixed_documents_keep_columns(spark):
    docs = _sources(spark)
    mixed = mixed_documents(docs, [3, 1, 2], 1.5)
    assert mixed.columns == docs.columns
    assert mixed.filter("source = 'b'").count() == 60
    assert mixed_documents(docs.limit(0), [1], 1).count() == 0


@pytest.fixture(scope="module")
def vocabulary() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no folder with vocabularies")
    return folder


def test_packing_round_trip(spark, vocabulary):
    texts = [(1, None), (2, ""), (3, " two  spaces\n\n and\ttabs "), (4, "naïve Ünï 漢字 😀 it's <|endoftext|>"), (5, sentence(5, 4000)), (5, sentence(5, 4000)), *[(i, sentence(i, i)) for i in range(10, 150)]]
    pieces = pack_texts(documents(spark, texts), f"{vocabulary}/byte_bpe_50k.tiktoken", capacity=512, with_ids=True).collect()
    tokenizer = Tokenizer.from_file(f"{vocabulary}/byte_bpe_50k.json")
    tokenizer.encode_special_tokens = True  # strings that look like special tokens are text
    wanted = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in texts}
    found: dict[int, list] = {}
    windows: dict[int, list] = {}
    for p in pieces:
        assert zlib.crc32(p.ids) == p.ids_crc32 and len(p.ids) == 4 * p.length and p.doc_tokens == len(wanted[p.key])
        assert list(array("I", p.ids)) == wanted[p.key][p.start : p.start + p.length]
        found.setdefault(p.key, []).extend(range(p.start, p.start + p.length))
        windows.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert {i: sorted(places) for i, places in found.items()} == {i: sorted([*range(len(ids))] * (2 if i == 5 else 1)) for i, ids in wanted.items()}
    for parts in windows.values():
        ends = [0]
        for offset, length in sorted(parts):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 512
    assert sum(len(ids) for ids in wanted.values()) + len(wanted[5]) > 0.85 * 512 * len(windows)
    assert pack_texts(documents(spark, []), f"{vocabulary}/byte_bpe_50k.tiktoken").count() == 0


def test_special_strings_have_their_own_ids(spark, vocabulary):
    text = "one <|endoftext|>two<|endoftext|><|endoftext|> three"
    tokenizer = Tokenizer.from_file(f"{vocabulary}/byte_bpe_50k.json")
    piece = pack_texts(documents(spark, [(1, text)]), f"{vocabulary}/byte_bpe_50k.tiktoken", with_ids=True, special={"<|endoftext|>": 50256}).first()
    assert list(array("I", piece.ids)) == [*tokenizer.encode(text, add_special_tokens=False).ids, 1]


def test_shards_are_even_and_positions_gapless(spark):
    texts = [*[(i, sentence(i, 20)) for i in range(2000)], (1, None), (1, ""), (1, ""), (None, "x")]
    rows = shard_texts(documents(spark, texts), shards=4, slots=256).collect()
    assert len(rows) == len(texts)
    shards: dict[int, list] = {}
    for r in rows:
        shards.setdefault(r.shard, []).append(r)
    sizes = [sum(r["size"] for r in part) for part in shards.values()]
    assert len(sizes) == 4 and max(sizes) < 1.02 * min(sizes)
    assert all(sorted(r.position for r in part) == list(range(len(part))) for part in shards.values())
    assert shard_texts(documents(spark, []), shards=4).count() == 0


def test_rebalancing_moves_only_what_a_new_shard_takes(spark):
    weights = slot_weights(spark.range(4000).selectExpr("cast(id % 128 AS int) AS virtual_slot", "id % 7 + 10 AS size"), 128)
    before = first_map(weights, 4)
    after = rebalanced_map(before, weights, 5)
    old, new = ({r.virtual_slot: r.shard for r in m.collect()} for m in (before, after))
    assert old.keys() == new.keys() and {r.map_version for r in after.collect()} == {2}
    moved = [slot for slot in old if old[slot] != new[slot]]
    assert len(moved) < 0.3 * 128
    assert sum(new[slot] == 4 for slot in moved) > 0.6 * len(moved)
