"""Language of texts, word by word, with a linear-chain conditional random field.

Every word of a text gets a language.  Its own evidence are the weights of its features: the word
(lexicon), its character n-grams and its affixes.  Learned transition weights make neighbours agree unless the evidence says
that the text switches.  Forward-backward gives each word's probabilities, and a text's language is
the one with the largest mean probability over all its words.

The model is fitted on a bounded sample of labelled rows.  Training sequences join spans of several texts, so
that the transitions learn how languages alternate.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revloom.llm.wordforms import FEATURES, WordTable, summed_features, text_groups, word_features

#: Most labelled rows that training takes, and words of each.
SAMPLE_ROWS, SAMPLE_WORDS = 4000, 48
#: Rows that each language has in training, if there are so many, however rare it is.
LEAST_ROWS = 50
SPAN, LENGTH, EPOCHS, BATCH, RATE = 16, 48, 4, 128, 0.5
#: Words that one worker labels at a time; a longer text is labelled alone.
BATCH_WORDS = 1_000_000
UNKNOWN = "und"


@dataclass
class WordTagger:
    """``weights``: of every feature for every language; ``moves``: of every pair of neighbouring languages."""

    languages: list[str]
    weights: np.ndarray
    moves: np.ndarray

    def evidence(self, words: list[str]) -> np.ndarray:
        """Scores per language of words; rows of NaN for those without letters, which have no language."""
        if not words:
            return np.empty((0, len(self.languages)), dtype=np.float32)
        scores = summed_features(words, self.weights)
        scores[[not any(map(str.isalpha, w)) for w in words]] = np.nan
        return scores


def forward_backward(scores: np.ndarray, lengths: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward weights of every word of many texts, each row up to a factor.

    ``scores`` holds the words of all texts ordered by position and then by text, longest text first, so
    the words at one position lie together.  ``lengths`` are the texts' numbers of words, falling.
    """
    emit = np.exp(scores - scores.max(axis=1, keepdims=True)).astype(np.float32)
    step = np.exp(moves - moves.max()).astype(np.float32)
    active = np.searchsorted(-lengths, -np.arange(lengths[0]), side="left")  # texts with a word at each position
    starts = np.concatenate([[0], np.cumsum(active)])
    forward, backward = np.empty_like(emit), np.ones_like(emit)
    for at, count in enumerate(active):
        here = emit[starts[at] : starts[at + 1]]
        if at:
            here = here * (forward[starts[at - 1] : starts[at - 1] + count] @ step)
        np.divide(here, here.sum(axis=1, keepdims=True), out=forward[starts[at] : starts[at + 1]])
    for at in range(len(active) - 1, 0, -1):
        here = slice(starts[at], starts[at + 1])
        before = (backward[here] * emit[here]) @ step.T
        np.divide(before, before.sum(axis=1, keepdims=True), out=backward[starts[at - 1] : starts[at - 1] + active[at]])
    return forward, backward


def _shares(weights: np.ndarray, axis: int | tuple[int, ...]) -> np.ndarray:
    return weights / weights.sum(axis=axis, keepdims=True)


def fit_tagger(texts: list[tuple[str, list[str]]], seed: int = 7) -> WordTagger:
    """Fit by gradient steps on ``(language, words)`` pairs; words without letters should be left out."""
    languages = sorted({language for language, words in texts if words})
    if not languages:
        return WordTagger([], np.zeros((FEATURES, 0)), np.zeros((0, 0)))
    number, count = {x: i for i, x in enumerate(languages)}, len(languages)
    spans = [(number[language], words[i : i + SPAN]) for language, words in texts for i in range(0, len(words), SPAN)]
    draw = np.random.default_rng(seed)
    weights, moves = np.zeros((FEATURES, count)), np.eye(count)
    seen, seen_moves = np.full((FEATURES, count), 1e-6), np.full((count, count), 1e-6)
    for _ in range(EPOCHS):
        order = draw.permutation(len(spans))
        # Neighbouring spans come from the same text half of the time and from any text otherwise.
        mixed = [j for i in order[: len(order) // 2 + 1] for j in (i, i if draw.random() < 0.5 else order[draw.integers(len(order))])]
        words = [w for i in mixed for w in spans[i][1]]
        gold = np.array([spans[i][0] for i in mixed for _ in spans[i][1]])
        for start in range(0, len(words), LENGTH * BATCH):
            part, target = words[start : start + LENGTH * BATCH], gold[start : start + LENGTH * BATCH]
            rows = max(1, len(part) // LENGTH)
            length = len(part) // rows
            part, target = part[: rows * length], target[: rows * length].reshape(rows, length)
            owner, feature = word_features(part)
            share = 1.0 / np.bincount(owner, minlength=len(part))
            scores = np.stack([np.bincount(owner, weights=weights[feature, i], minlength=len(part)) for i in range(count)], axis=1) * share[:, None]
            by_place = scores.reshape(rows, length, count).transpose(1, 0, 2).reshape(-1, count)
            forward, backward = (x.reshape(length, rows, count) for x in forward_backward(by_place, np.full(rows, length), moves))
            miss = np.eye(count)[target] - _shares(forward * backward, 2).transpose(1, 0, 2)
            step = (miss.reshape(-1, count) * share[:, None])[owner]
            slope = np.stack([np.bincount(feature, weights=step[:, i], minlength=FEATURES) for i in range(count)], axis=1)
            seen += slope**2
            weights += 8 * RATE * slope / np.sqrt(seen)
            ahead = np.exp(by_place - by_place.max(axis=1, keepdims=True)).reshape(length, rows, count) * backward
            pairs = _shares(forward[:-1, :, :, None] * np.exp(moves) * ahead[1:, :, None, :], (2, 3))
            real = np.zeros((count, count))
            np.add.at(real, (target[:, :-1].ravel(), target[:, 1:].ravel()), 1)
            slope = (real - pairs.sum(axis=(0, 1))) / rows
            seen_moves += slope**2
            moves = moves + RATE * slope / np.sqrt(seen_moves)
    return WordTagger(languages, weights.astype(np.float32), moves)


def labelled_words(docs: DataFrame, rows: int = SAMPLE_ROWS, words: int = SAMPLE_WORDS) -> list[tuple[str, list[str]]]:
    """A bounded sample of ``key``, ``text``, ``label``: up to ``rows`` texts by hash of the key, ``words`` words from a hashed place of each.

    Languages with fewer than ``LEAST_ROWS`` texts among them get up to that many, so that every language can be learned.
    """
    mixed = F.xxhash64("key", F.lit("sample"))
    letters = F.split(F.trim(F.regexp_replace("text", r"[^\p{L}\p{M}]+", " ")), " ")
    place = F.pmod(mixed, F.greatest(F.lit(1), F.size("words") - words + 1)).cast("int") + 1
    known = docs.filter(F.col("label").isNotNull() & F.col("text").isNotNull())

    def taken(sample: DataFrame) -> list[tuple[str, list[str]]]:
        found = sample.select("label", F.transform(letters, lambda w: w).alias("words"), "key").select("label", F.slice("words", place, words).alias("words"))
        return [(row.label, [w for w in row.words if w]) for row in found.collect()]

    found = taken(known.orderBy(mixed, "key").limit(rows))
    counts = Counter(label for label, _ in found)
    labels = docs.filter("label is not null").select("label").distinct().collect()
    rare = sorted(row.label for row in labels if counts[row.label] < LEAST_ROWS)
    if rare and len(found) == rows:
        turn = F.row_number().over(Window.partitionBy("label").orderBy(mixed, "key"))
        more = known.filter(F.col("label").isin(rare)).select("key", "text", "label", turn.alias("turn")).filter(F.col("turn") <= LEAST_ROWS)
        found = [row for row in found if counts[row[0]] >= LEAST_ROWS] + taken(more.orderBy("label", "turn"))
    return found


def tag_texts(tagger: WordTagger, table: WordTable, texts: list[str | None]) -> list[tuple[str, float]]:
    """Language of each text, and its mean probability over the text's words; ``und`` and 0 without letters."""
    found: list[tuple[str, float]] = [(UNKNOWN, 0.0)] * len(texts)
    if not tagger.languages:
        return found
    split = [(text or "").split() for text in texts]
    sizes = np.array([len(words) for words in split])
    scores = table.rows_of([w for words in split for w in words])
    text_of = np.repeat(np.arange(len(texts)), sizes)
    lettered = ~np.isnan(scores[:, 0])
    scores, text_of = scores[lettered], text_of[lettered]
    if not len(scores):
        return found
    lengths = np.bincount(text_of, minlength=len(texts))
    rank = np.empty(len(texts), dtype=np.int64)
    rank[np.argsort(-lengths, kind="stable")] = np.arange(len(texts))
    place = np.arange(len(scores)) - (np.cumsum(lengths) - lengths)[text_of]
    order = np.lexsort((rank[text_of], place))
    forward, backward = forward_backward(scores[order], -np.sort(-lengths[lengths > 0]), tagger.moves)
    chance, owner = _shares(forward * backward, 1), text_of[order]
    mean = np.stack([np.bincount(owner, weights=chance[:, i], minlength=len(texts)) for i in range(chance.shape[1])], axis=1)
    mean /= np.maximum(lengths, 1)[:, None]
    for at in np.flatnonzero(lengths):
        best = int(mean[at].argmax())
        found[at] = tagger.languages[best], float(min(1.0, mean[at, best]))
    return found


def with_language(docs: DataFrame, tagger: WordTagger, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` to every row, from its whole text alone.

    Texts that are null or have no letter get ``und`` and 0.  No rows are dropped, and repeated texts get equal results.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tagger)  # bounded: features times languages of the sample

    def predict(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        tagger = shared.value
        table = WordTable(tagger.evidence)
        for part in parts:
            found = [row for group in text_groups(part, BATCH_WORDS) for row in tag_texts(tagger, table, group)]
            yield pd.DataFrame(found, columns=["lang", "score"])

    named = F.pandas_udf(predict, "lang string, score double")(F.col(text))
    return docs.withColumn("_tagged", named).select(
        *[c for c in docs.columns if c not in ("lang_pred", "lang_score")],
        F.col("_tagged.lang").alias("lang_pred"),
        F.col("_tagged.score").alias("lang_score"),
    )
