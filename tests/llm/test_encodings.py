"""Fill-in-middle examples and byte pairs against plain versions, on texts made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
import tracemalloc

import numpy as np
import pytest

from revloom.llm import infill
from revloom.llm.byte_pairs import chunks, encoded_texts, own_part
from revloom.llm.tokens import TextEncoder
from tests.llm.texts import documents, sentence

ODD = ["", " ", "a", "é", "a<S>b", "naïve 漢字 x😀y\n\n", "<", "ab" * 40, "1a2b3c" * 9, "x<P", "P>" * 5]


def _units(text: str) -> list[str]:
    return re.findall(r"[A-Za-z]+|[^A-Za-z]", text)


@pytest.mark.parametrize("size", [4, 7, 1000])
def test_places_in_frames(size):
    for text in [*ODD, sentence(1, 60)]:
        frames, count = infill.framed(text.encode(), size)
        units = _units(text)
        assert count == len(units)
        framed = infill.FramedText([dict(zip(("data", "units", "chars"), f, strict=True)) for f in frames], count)
        for cut in range(count + 1):
            place = framed.place(cut)
            before = "".join(units[:cut])
            assert place.chars == len(before)
            assert b"".join(framed.between(infill.Place(0, 0, 0), place)).decode() == before
            for form in ("plain", "psm", "spm"):
                if form == "plain" or "<S>" not in text:
                    assert b"".join(infill.restored(infill.written(framed, form, place, framed.place(count)), form)).decode() == text


def test_markers_may_cross_parts():
    example = b"<S>late<P>early<M>mid"
    parts = [example[i : i + 1] for i in range(len(example))]
    assert b"".join(infill.restored(parts, "spm")) == b"earlymidlate"


def test_infilled_texts(spark):
    texts = [*enumerate(ODD), (50, None), (51, sentence(2, 30_000)), (1, " "), (None, "no key"), *[(i, sentence(i, i)) for i in range(100, 200)]]
    rows = infill.infilled(infill.framed_texts(documents(spark, texts)), with_text=True).collect()
    assert len(rows) == len(texts)
    wanted = {(i, hashlib.sha256((t or "").encode()).hexdigest()): t or "" for i, t in texts}
    forms = set()
    for r in rows:
        text = wanted[r.key, r.restored_sha256]
        assert hashlib.sha256(r.output.encode()).hexdigest() == r.output_sha256 and r.n == len(_units(text))
        forms.add(r.form)
        if r.form == "plain":
            assert r.output == text and r.prefix_chars is None
        else:
            prefix, rest = text[: r.prefix_chars], text[r.prefix_chars :]
            middle, suffix = rest[: r.middle_chars], rest[r.middle_chars :]
            assert r.output == (f"<P>{prefix}<S>{suffix}<M>{middle}" if r.form == "psm" else f"<S>{suffix}<P>{prefix}<M>{middle}")
    assert forms == {"plain", "psm", "spm"}
    assert infill.infilled(infill.framed_texts(documents(spark, []))).count() == 0


@pytest.fixture(scope="module")
def ranks() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no folder with vocabularies")
    return f"{folder}/byte_bpe_multi_50k.tiktoken"


def _mixed(seed: int, count: int) -> str:
    draw = random.Random(seed)
    return "".join(draw.choices(["it's", "we'll ", " ", "  ", "\n", "\t", "don't", "abc", " x", "12", " 345", "!?", "...", "漢字", "。", "é", "'", " '", " ", "😀"], k=count))


def test_chunks_meet_where_readings_agree(ranks):
    encoder = TextEncoder(ranks)
    for seed in range(60):
        text = _mixed(seed, 150) + "a" * (seed % 3 * 40)
        parts = [own_part(part, begins, number == 0, last) for number, (part, begins, last) in enumerate(chunks(text, 16))]
        assert "".join(parts) == text and len(parts) > 5
        assert b"".join(map(encoder.encode, parts)) == encoder.encode(text)


def test_encoded_texts(spark, ranks):
    texts = [(1, None), (2, ""), (3, "<|endoftext|> it's"), (4, _mixed(1, 3000)), (4, _mixed(1, 3000)), (5, "a" * 3000), (None, _mixed(2, 2000)), *[(i, _mixed(i, i)) for i in range(10, 60)]]
    rows = encoded_texts(documents(spark, texts), ranks, chunk=200, with_ids=True).collect()
    encoder = TextEncoder(ranks)
    want = []
    for i, text in texts:
        ids = encoder._vocabulary.encode_ordinary(text or "")
        data = np.array(ids, dtype="<u4").tobytes()
        want.append((i, len(ids), hashlib.sha256(data).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest(), data))
    assert sorted(((r.key, r.n_tokens, r.ids_sha256, r.decoded_sha256, bytes(r.ids)) for r in rows), key=str) == sorted(want, key=str)
    assert encoded_texts(documents(spark, []), ranks).count() == 0


def test_texts_encoded_together_have_the_same_ids():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no folder with vocabularies")
    encoder = TextEncoder(f"{folder}/byte_bpe_50k.tiktoken", {"<|endoftext|>": 50256})
    texts = ["", "one", " two one", "one two\n\n one  two", "naïve 漢字 it's\x1c one", "a <|endoftext|> b", *[sentence(i, 50) for i in range(20)]]
    assert list(encoder.encode_all(texts)) == [encoder.encode(text) for text in texts]
    # Each distinct word is encoded once.
    assert len(encoder._together(["la " * 999 + "la"])[0]) == 1000 * (len(encoder._whole(" la")) // 4)


def test_encoding_many_texts_takes_bounded_memory(tmp_path):
    # A made-up vocabulary of single bytes.
    (tmp_path / "ranks").write_text("".join(f"{base64.b64encode(bytes([i])).decode()} {i}\n" for i in range(256)))
    encoder = TextEncoder(str(tmp_path / "ranks"))
    texts = ["ab " * 499 + "ab"] * 2000
    tracemalloc.start()
    try:
        assert sum(map(len, encoder.encode_all(texts))) == 4 * 1499 * 2000
        assert tracemalloc.get_traced_memory()[1] < 60_000_000
    finally:
        tracemalloc.stop()
