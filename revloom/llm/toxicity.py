"""Toxicity of whole texts, with a small bidirectional gated recurrent network trained in numpy.

Each word enters as two vectors: one of the word itself and one of its character n-grams, both looked up by
hash.  Gated units read a window of words in both directions, attention pools their states, and a
logistic unit gives the window's score.  Windows overlap and cover the whole text; the highest one
decides, so a long text is judged by its worst passage.

The units are minimal: gate and candidate depend on the word alone, and only the state carries
context.  So a worker computes both once per word, and a step of the recurrence is one weighted mean.
The network is fitted on a bounded sample of labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from sys import intern

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revloom.llm.wordforms import FEATURES, WordTable, text_groups, word_features

WINDOW, STRIDE = 64, 32
#: Most labelled texts per class that training takes.
SAMPLE_PER_CLASS = 2000
#: Training rounds, and steps of each.
ROUNDS, STEPS, BATCH, RATE = 3, 120, 128, 0.05
#: Words and n-grams learn more slowly than the network, since most are rare.
RARE_RATE, PRIOR = 0.01, 10
UNITS, WORD_SIZE, GRAM_SIZE = 8, 4, 4
#: Lengths of character n-grams.
GRAMS = (3, 5, 8)
REMEMBERED = 400_000
BATCH_WORDS = 300_000


def _squash(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


@dataclass
class WindowScorer:
    """The network's weights, by name."""

    weights: dict[str, np.ndarray]

    def word_vectors(self, owner: np.ndarray, feature: np.ndarray, count: int) -> np.ndarray:
        """Vectors of ``count`` words: the word's own, then the mean of its n-grams'."""
        share = 1 / np.maximum(np.bincount(owner, minlength=count) - 1, 1)
        near = self.weights["grams"][feature[count:]]
        means = [np.bincount(owner[count:], weights=column, minlength=count) * share for column in near.T]
        return np.concatenate([self.weights["words"][feature[:count]], np.stack(means, axis=1)], axis=1)

    def units(self, vectors: np.ndarray) -> np.ndarray:
        """Gates, then candidates, of both directions' units for words with these vectors."""
        gates = _squash(vectors @ self.weights["gate"] + self.weights["gate_bias"])
        return np.concatenate([gates, np.tanh(vectors @ self.weights["fresh"] + self.weights["fresh_bias"])], axis=1)

    def word_units(self, words: list[str]) -> np.ndarray:
        if not words:
            return np.empty((0, 4 * UNITS), dtype=np.float32)
        return self.units(self.word_vectors(*word_features(words, GRAMS), len(words))).astype(np.float32)

    def states(self, units: np.ndarray) -> np.ndarray:
        """States (time, window, unit of both directions) for ``units`` (time, window, gates and candidates).

        A gate of 0, as in places past a window's end, leaves the state as it is.
        """
        gates, fresh = units[:, :, : 2 * UNITS], units[:, :, 2 * UNITS :]
        states = np.empty_like(gates)
        onward, backward = slice(None, UNITS), slice(UNITS, None)
        for part, times in ((onward, range(len(units))), (backward, range(len(units) - 1, -1, -1))):
            state = np.zeros_like(gates[0, :, part])
            for t in times:
                state = state + gates[t, :, part] * (fresh[t, :, part] - state)
                states[t, :, part] = state
        return states

    def pool(self, states: np.ndarray, present: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each window's mean state by attention, and the attention."""
        focus = np.exp(np.clip(states @ self.weights["focus"], -30, 30)) * present
        focus /= np.maximum(focus.sum(axis=0), 1e-9)
        return np.einsum("tw,twu->wu", focus, states), focus

    def score(self, units: np.ndarray, present: np.ndarray) -> np.ndarray:
        return _squash(self.pool(self.states(units), present)[0] @ self.weights["out"] + self.weights["out_bias"][0])


def fit_scorer(texts: list[tuple[int, list[str]]], seed: int = 11) -> WindowScorer:
    """Fit on ``(label, words)`` pairs.

    The label of a text says nothing about most of its windows.  So the first round learns from any window of each text,
    and later ones from the window that scored highest, which is the one that decides.
    The first component of word and n-gram vectors starts from how much more often texts of label 1 hold the
    feature, which spares most of the training.
    """
    draw = np.random.default_rng(seed)
    texts = [(int(label), words) for label, words in texts if words]
    size = WORD_SIZE + GRAM_SIZE
    weights = {
        "words": draw.normal(0, 0.05, (FEATURES, WORD_SIZE)),
        "grams": draw.normal(0, 0.05, (FEATURES, GRAM_SIZE)),
        "gate": draw.normal(0, size**-0.5, (size, 2 * UNITS)),
        "gate_bias": np.zeros(2 * UNITS),
        "fresh": draw.normal(0, size**-0.5, (size, 2 * UNITS)),
        "fresh_bias": np.zeros(2 * UNITS),
        "focus": draw.normal(0, 0.3, 2 * UNITS),
        "out": draw.normal(0, 0.3, 2 * UNITS),
        "out_bias": np.array([-2.0]),
    }
    scorer = WindowScorer(weights)
    if texts:
        held = np.zeros((2, FEATURES))
        for label, words in texts:
            held[label, np.unique(word_features(words, GRAMS)[1])] += 1
        known = np.bincount([label for label, _ in texts], minlength=2)
        # Each feature counts as seen PRIOR times more, in both labels alike, so that rare ones start near 0.
        share = (held + PRIOR * (known / known.sum())[:, None]) / np.maximum(known, 1)[:, None]
        lift = np.log(share[1] / share[0]) if known.all() else np.zeros(FEATURES)
        weights["words"][:, 0] = weights["grams"][:, 0] = lift
        seen = {name: np.full_like(w, 1e-4) for name, w in weights.items()}
        starts = np.array([draw.integers(max(1, len(words) - WINDOW + 1)) for _, words in texts])
        for step in range(ROUNDS * STEPS):
            if step and step % STEPS == 0:
                starts = best_windows(scorer, [words for _, words in texts])
            batch = [(texts[i][0], texts[i][1][starts[i] : starts[i] + WINDOW]) for i in draw.integers(len(texts), size=BATCH)]
            for name, (at, slope) in slopes(scorer, batch).items():
                seen[name][at] += slope**2
                weights[name][at] -= (RARE_RATE if name in ("words", "grams") else RATE) * slope / np.sqrt(seen[name][at])
    return WindowScorer({name: w.astype(np.float32) for name, w in weights.items()})


def slopes(scorer: WindowScorer, texts: list[tuple[int, list[str]]]) -> dict[str, tuple[np.ndarray | slice, np.ndarray]]:
    """Gradient of a batch's mean log loss: for each of the weights, the rows that it touches and their slopes."""
    weights = scorer.weights
    lengths = np.array([len(words) for _, words in texts])
    words = [w for _, words in texts for w in words]
    count = len(words)
    window = np.repeat(np.arange(len(texts)), lengths)
    time = np.arange(count) - (np.cumsum(lengths) - lengths)[window]
    owner, feature = word_features(words, GRAMS)
    vectors = scorer.word_vectors(owner, feature, count)
    units = np.zeros((lengths.max(), len(texts), 4 * UNITS))
    units[time, window] = scorer.units(vectors)
    gates, fresh = units[:, :, : 2 * UNITS], units[:, :, 2 * UNITS :]
    states = scorer.states(units)
    pooled, focus = scorer.pool(states, np.arange(lengths.max())[:, None] < lengths)
    miss = (_squash(pooled @ weights["out"] + weights["out_bias"][0]) - np.array([label for label, _ in texts])) / len(texts)
    by_pooled = miss[:, None] * weights["out"]
    by_focus = focus * ((states * by_pooled).sum(axis=2) - (pooled * by_pooled).sum(axis=1))
    by_state = focus[:, :, None] * by_pooled + by_focus[:, :, None] * weights["focus"]
    by_gate, by_fresh = np.empty_like(gates), np.empty_like(gates)
    last = len(units) - 1
    for part, times, step in ((slice(None, UNITS), range(last, -1, -1), 1), (slice(UNITS, None), range(last + 1), -1)):
        carried = np.zeros_like(by_state[0, :, part])
        for t in times:
            carried = carried + by_state[t, :, part]
            before = states[t - step, :, part] if 0 <= t - step <= last else 0.0
            by_gate[t, :, part] = carried * (fresh[t, :, part] - before)
            by_fresh[t, :, part] = carried * gates[t, :, part]
            carried = carried * (1 - gates[t, :, part])
    by_gate = (by_gate * gates * (1 - gates))[time, window]
    by_fresh = (by_fresh * (1 - fresh**2))[time, window]
    by_vector = by_gate @ weights["gate"].T + by_fresh @ weights["fresh"].T
    share = 1 / np.maximum(np.bincount(owner, minlength=count) - 1, 1)

    def rows(features: np.ndarray, slope: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        touched, at = np.unique(features, return_inverse=True)
        return touched, np.stack([np.bincount(at, weights=column, minlength=len(touched)) for column in slope.T], axis=1)

    dense = {
        "gate": vectors.T @ by_gate,
        "gate_bias": by_gate.sum(axis=0),
        "fresh": vectors.T @ by_fresh,
        "fresh_bias": by_fresh.sum(axis=0),
        "focus": (by_focus[:, :, None] * states).sum(axis=(0, 1)),
        "out": pooled.T @ miss,
        "out_bias": np.array([miss.sum()]),
    }
    return {name: (slice(None), slope) for name, slope in dense.items()} | {
        "words": rows(feature[:count], by_vector[:, :WORD_SIZE]),
        "grams": rows(feature[count:], (by_vector[:, WORD_SIZE:] * share[:, None])[owner[count:]]),
    }


def sampled_texts(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> list[tuple[int, list[str]]]:
    """Words of a bounded sample of labelled texts, whole: of each label, up to ``per_class`` keys by hash.

    ``labels`` has ``key`` and ``label``, ``docs`` has ``key`` and ``text``.  Keys are drawn from the labels alone and then
    sent to the texts, so no text is moved but those of the sample.
    """
    mixed = F.xxhash64("key", F.lit("sample"))
    known = labels.select("key", "label").na.drop()
    drawn = [known.filter(F.col("label") == label).orderBy(mixed, "key").limit(per_class) for label in (0, 1)]
    sample = docs.filter(F.col("text").isNotNull()).join(F.broadcast(drawn[0].unionByName(drawn[1])), "key")
    found = sorted((row.label, row.key, row.text) for row in sample.select("label", "key", "text").collect())
    return [(label, [intern(w) for w in text.split()]) for label, _, text in found]


def score_windows(scorer: WindowScorer, table: WordTable, split: list[list[str]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Score, text and first word of every window of the texts' words; a text without words is one empty window."""
    lengths = np.array([len(words) for words in split])
    rows = table.rows_of([w for words in split for w in words])
    windows = 1 + np.maximum(0, -(-(lengths - WINDOW) // STRIDE))
    text_of = np.repeat(np.arange(len(split)), windows)
    starts = (np.arange(windows.sum()) - (np.cumsum(windows) - windows)[text_of]) * STRIDE
    sizes = np.minimum(lengths[text_of] - starts, WINDOW)
    order = np.argsort(sizes, kind="stable")
    first = (np.cumsum(lengths) - lengths)[text_of] + starts
    scores = np.zeros(len(order))
    for at in range(0, len(order), 2048):  # windows of like length together
        group = order[at : at + 2048]
        time = np.arange(max(1, sizes[group].max()))[:, None]
        present = time < sizes[group]
        units = rows[np.where(present, first[group] + time, 0)] if len(rows) else np.zeros((1, len(group), 4 * UNITS), np.float32)
        if not present.all():
            units[~present] = 0
        scores[group] = scorer.score(units, present)
    return scores, text_of, starts


def best_windows(scorer: WindowScorer, split: list[list[str]], group: int = 256) -> np.ndarray:
    """First word of the highest-scoring window of each text, taking ``group`` texts at a time."""
    table, starts = WordTable(scorer.word_units, REMEMBERED), []
    for first in range(0, len(split), group):
        scores, text_of, at = score_windows(scorer, table, split[first : first + group])
        order = np.lexsort((scores, text_of))
        starts.append(at[order[np.cumsum(np.bincount(text_of)) - 1]])
    return np.concatenate(starts)


def score_texts(scorer: WindowScorer, table: WordTable, texts: list[str | None]) -> np.ndarray:
    """The highest window score of each text."""
    scores, text_of, _ = score_windows(scorer, table, [(text or "").split() for text in texts])
    best = np.zeros(len(texts))
    np.maximum.at(best, text_of, scores)
    return best


def with_toxicity(docs: DataFrame, scorer: WindowScorer, text: str = "text") -> DataFrame:
    """Add ``toxicity`` (0 to 1, higher: likelier toxic) to every row, from its whole text alone.

    Null texts count as empty.  No rows are dropped, and a column ``toxicity`` of ``docs`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(scorer)  # of fixed size

    def predict(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = shared.value
        table = WordTable(scorer.word_units, REMEMBERED)
        for part in parts:
            groups = [score_texts(scorer, table, group) for group in text_groups(part, BATCH_WORDS)]
            yield pd.Series(np.concatenate(groups) if groups else np.empty(0))

    return docs.withColumn("toxicity", F.pandas_udf(predict, "double")(F.col(text)))
