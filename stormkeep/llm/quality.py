"""Text quality learnt from weak labels.

Several rules of thumb each look at one trait of a document and vote for good,
for bad, or not at all. None is right always. How far each can be trusted is
estimated from how they agree: expectation maximisation finds the accuracies
under which the votes of all documents are likeliest. The resulting
probabilities are the labels from which a linear scorer over hashed features is
trained. It also judges documents on which the rules are silent or split.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GOOD, BAD, SILENT = 1, 0, 2
FEATURES = 1 << 16  # hashed features of the scorer
MAX_TRAINING = 10_000  # documents that the scorer is trained on, at most; the rules are weighed on all


def _vote(good: bool, bad: bool) -> int:
    return BAD if bad else GOOD if good else SILENT


def votes(text: str | None) -> tuple[int, ...]:
    """One vote a rule. A text without words is bad by all of them."""
    words = (text or "").split()
    n = len(words)
    if not n:
        return (BAD,) * 8
    different = len(set(words)) / n
    repeated = sum(a == b for a, b in zip(words, words[1:])) / n
    capitals = sum(map(str.isupper, words)) / n
    signs = sum(not w.isalnum() and not w[:-1].isalnum() for w in words) / n
    doubled = sum(len(w) > 1 and w[-1] == w[-2] and not w[-1].isalnum() for w in words) / n
    lone = sum(len(w) == 1 and not w.isalnum() for w in words) / n
    length = sum(map(len, words)) / n
    ends = sum(w[-1] in ".!?" for w in words) / n
    return (
        _vote(different > 0.4, n > 20 and different < 0.2),
        _vote(False, repeated > 0.3),
        _vote(False, n > 3 and capitals > 0.4),
        _vote(False, signs > 0.3),
        _vote(False, doubled > 0.2),
        _vote(False, lone > 0.2),
        _vote(3 < length < 8, length > 12 or length < 2),
        _vote(0.02 < ends < 0.3, n > 60 and ends < 0.005 or n > 10 and ends > 0.6),
    )


def _votes_column(text: Column) -> Column:
    @F.pandas_udf("string")
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(["".join(map(str, votes(t))) for t in batch], dtype=object)

    return of(text)


def agreement(patterns: dict[str, int], rounds: int = 200) -> dict[str, float]:
    """The probability that a document is good, for every pattern of votes.

    ``patterns`` counts the documents with each pattern. Junk shows few bad traits
    at once, so every bad vote lowers the probability from which the search starts.
    """
    if not patterns:
        return {}
    rows = np.array([[int(v) for v in p] for p in patterns])
    counts = np.array(list(patterns.values()), float)
    good = 0.9 * 0.4 ** (rows == BAD).sum(axis=1)
    for _ in range(rounds):
        logs = []
        for p in (1 - good, good):
            weights = counts * p
            score = np.log(weights.sum() + 1)
            for rule in range(rows.shape[1]):
                objects = (weights[rows[:, rule] == BAD].sum() + 1) / (weights.sum() + 2)
                score = score + np.log(np.where(rows[:, rule] == BAD, objects, 1 - objects))
            logs.append(score)
        new = 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -50, 50)))
        if abs(new - good).max() < 1e-6:
            break
        good = new
    return dict(zip(patterns, new.tolist()))


@lru_cache(200_000)
def _features(word: str) -> tuple[int, int]:
    """Hashes of a word and of its shape: case, letters, last sign and length."""
    shape = f"{word.isupper()}{word.isalpha()}{word[-1] if not word[-1].isalnum() else ''}{min(len(word), 12)}"
    return crc32(word.lower().encode("utf-8", "replace")) % FEATURES, crc32(shape.encode("utf-8", "replace")) % FEATURES


def hashed(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Places and values of a document's hashed features: shares of words and shapes, and how much repeats."""
    words = (text or "").split()
    found = Counter()
    for word, n in Counter(words).items():
        for place in _features(word):
            found[place] += n
    size = max(1, len(words))
    whole = f"length {size.bit_length()}", f"different {10 * len(set(words)) // size}"
    places = np.array([*found, *(crc32(w.encode()) % FEATURES for w in whole)], np.int64)
    return places, np.sqrt(np.array([*(n / size for n in found.values()), 1.0, 1.0]))


def _train(documents: list[tuple[np.ndarray, np.ndarray]], good: np.ndarray, steps: int = 150) -> np.ndarray:
    """Logistic regression on probabilities as labels, by adaptive gradient steps."""
    weights, squares = np.zeros(FEATURES + 1), np.full(FEATURES + 1, 1e-8)
    if not documents:
        return weights
    rows = np.repeat(np.arange(len(documents)), [len(p) for p, _ in documents])
    places, values = (np.concatenate(part) for part in zip(*documents))
    for _ in range(steps):
        total = np.bincount(rows, values * weights[places], len(documents)) + weights[-1]
        error = 1 / (1 + np.exp(-np.clip(total, -30, 30))) - good
        slope = np.append(np.bincount(places, values * error[rows], FEATURES), error.sum()) / len(documents) + 1e-5 * weights
        squares += slope * slope
        weights -= 0.3 * slope / np.sqrt(squares)
    return weights


def score(documents: DataFrame, max_training: int = MAX_TRAINING, id_column: str = "doc_id",
          text_column: str = "text") -> DataFrame:
    """``doc_id``, ``score`` and ``keep`` for every document.

    ``score`` is the probability that the text is good; ``keep`` is true from 0.5 on.
    The rules are weighed on all documents. The scorer is trained on at most
    about ``max_training`` of them, chosen by a hash of the text. Null and empty texts score like a text without words.
    """
    text = F.col(text_column)
    counted = documents.select(_votes_column(text).alias("votes")).groupBy("votes").count().collect()
    good = agreement({r.votes: r["count"] for r in counted})
    total = sum(r["count"] for r in counted)
    chosen = documents.where(F.pmod(F.xxhash64(text, F.lit(1)), F.lit(1 << 40)) < int((1 << 40) * min(1.0, max_training / max(1, total))))
    sample = chosen.select(text.alias("text")).limit(2 * max_training)

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(*hashed(t), good["".join(map(str, votes(t)))]) for t in batch["text"]]
            yield pd.DataFrame(rows, columns=["places", "shares", "good"])

    seen = sample.mapInPandas(features, "places array<int>, shares array<float>, good double").toPandas()
    weights = _train(list(zip(seen["places"], seen["shares"])), seen["good"].to_numpy(dtype=float)).astype(np.float32)

    @F.pandas_udf("double")
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            sums = [float(weights[places] @ shares + weights[-1]) for places, shares in map(hashed, batch)]
            yield pd.Series(1 / (1 + np.exp(-np.clip(sums, -30, 30))), dtype="float64")

    return documents.select(F.col(id_column).alias("doc_id"), of.asNondeterministic()(text).alias("score")).withColumn("keep", F.col("score") >= 0.5)
