"""Language and toxicity models on held-out texts of invented languages."""

from __future__ import annotations

import numpy as np

from revloom.llm.language import fit_tagger, labelled_words, with_language
from revloom.llm.toxicity import fit_scorer, sampled_texts, slopes, with_toxicity
from tests.llm.texts import documents, sentence

SOUNDS = {"aa": "ba ko lu mi", "bb": "stren dorg vlin ek", "cc": "шу ня ро ты"}


def _labelled(spark, labels: dict):
    rows = [(n * 100 + i, sentence(n * 100 + i, 60, sounds), label) for n, (label, sounds) in enumerate(labels.items()) for i in range(40)]
    return spark.createDataFrame([*rows, (9001, None, rows[0][2]), (9002, "no label", None)], f"key long, text string, label {'string' if 'aa' in labels else 'int'}")


def test_language_of_unseen_texts(spark):
    tagger = fit_tagger(labelled_words(_labelled(spark, SOUNDS)))
    texts = [(i, sentence(5000 + i, 5 + 200 * (i % 5), sounds)) for i, sounds in enumerate(list(SOUNDS.values()) * 10)]
    want = dict(enumerate(list(SOUNDS) * 10)) | {100: "und", 101: "und", 102: "und", 103: "und"}
    got = with_language(documents(spark, [*texts, (100, None), (101, ""), (102, "12 !? 3"), (103, "½ ²")]), tagger).collect()
    assert {r.doc_id: r.lang_pred for r in got} == want
    assert all(0 <= r.lang_score <= 1 for r in got)


def test_rare_languages_are_learned(spark):
    rows = _labelled(spark, SOUNDS).unionByName(spark.createDataFrame([(9100, sentence(1, 60, "qua xi zy"), "dd")], "key long, text string, label string"))
    sample = labelled_words(rows, rows=20)
    assert {label for label, _ in sample} == {*SOUNDS, "dd"}
    assert sum(label == "aa" for label, _ in sample) >= 40


def test_language_without_training_rows(spark):
    tagger = fit_tagger([])
    assert [r.lang_pred for r in with_language(documents(spark, [(1, "some text")]), tagger).collect()] == ["und"]


def test_toxic_passage_decides_a_long_text(spark):
    known = _labelled(spark, {0: SOUNDS["aa"], 1: SOUNDS["bb"]})
    scorer = fit_scorer(sampled_texts(known.select("key", "text"), known))
    clean = [(i, sentence(7000 + i, 1 + 150 * i, SOUNDS["aa"])) for i in range(10)]
    mixed = [(100 + i, f"{sentence(i, 800, SOUNDS['aa'])} {sentence(i, 60, SOUNDS['bb'])} {sentence(i, 90, SOUNDS['aa'])}") for i in range(10)]
    got = {r.doc_id: r.toxicity for r in with_toxicity(documents(spark, [*clean, *mixed, (200, None), (201, "")]), scorer).collect()}
    assert all(got[i] < 0.3 for i, _ in clean)
    assert all(got[i] >= 0.3 for i, _ in mixed)
    assert got[200] == got[201] and 0 <= got[200] <= 1


def test_slopes_match_differences():
    scorer = fit_scorer([])
    batch = [(1, "one two three".split()), (0, "four five".split())]

    def loss() -> float:
        total = 0.0
        for label, words in batch:
            chance = scorer.score(scorer.word_units(words)[:, None, :].astype(float), np.ones((len(words), 1), bool))[0]
            total -= np.log(chance if label else 1 - chance)
        return total / len(batch)

    scorer.weights.update({name: w.astype(float) for name, w in scorer.weights.items()})
    for name in ("gate", "fresh", "focus", "out", "out_bias"):
        weights = scorer.weights[name]
        at = tuple(0 for _ in weights.shape)
        slope = slopes(scorer, batch)[name][1][at]
        before = weights[at]
        weights[at] = before + 1e-2
        high = loss()
        weights[at] = before - 1e-2
        low = loss()
        weights[at] = before
        assert np.isclose((high - low) / 2e-2, slope, rtol=0.02, atol=1e-5), name
