"""Disguised words are restored, and planted insults are found in unseen documents."""

from __future__ import annotations

import random
from collections import Counter

import pandas as pd
from pyspark.sql import functions as F

from stormkeep.llm import toxicity
from tests.llm.conftest import ODD

WORDS = "the garden was green and all of them walked along a river until evening came with rain".split()


def corpus(rng, n, first, insults):
    """Made-up rows: every fifth document holds one of the ``insults``."""
    rows = []
    for i in range(first, first + n):
        words = rng.choices(WORDS, k=rng.choice([8, 40, 150]))
        if i % 5 == 0:
            words.insert(rng.randrange(len(words)), rng.choice(insults))
        rows.append((i, " ".join(words)))
    return rows


def test_restores_and_scores(spark, documents):
    rng = random.Random(6)
    training = corpus(rng, 600, 1000, ["blockhead", "nitwit"])
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i, _ in training] + [(None, 1), (7, None), (1000, 1)], "doc_id long, toxic int")
    docs = documents([*training, *ODD])
    model = toxicity.fit(docs, labels)
    assert [model.letters.restore(w) for w in ("bl0ckh3ad", "n1tw1t", "n!twi+", "nitwiiiit")] == ["blockhead", "nitwit", "nitwit", "nitwit"]
    plain = corpus(rng, 200, 5000, ["blockhead", "nitwit"])
    hidden = corpus(rng, 200, 6000, ["bl0ckhead", "n i t w i t", "n.1.t.w.i.t", "nnnitwit"])
    scored = documents([*plain, *hidden]).select("doc_id", model.score(F.col("text")).alias("score")).collect()
    assert all((r.score >= 0.5) == (r.doc_id % 5 == 0) for r in scored)
    odd = documents(ODD).select(model.score(F.col("text")).alias("score")).collect()
    assert all(0 <= r.score < 0.5 for r in odd)
    kept = toxicity.reject_toxic(docs, labels)
    assert kept.columns == docs.columns and kept.count() == 480 + len(ODD)


def test_without_labels(spark, documents):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    model = toxicity.fit(documents(ODD), none)
    assert all(r[0] < 0.5 for r in documents(ODD).select(model.score(F.col("text"))).collect())
    assert toxicity.reject_toxic(documents([]), none).count() == 0


def test_each_token_is_read_once(monkeypatch):
    read, words_of = Counter(), toxicity.words_of
    monkeypatch.setattr(toxicity, "words_of", lambda token, letters: read.update([token]) or words_of(token, letters))
    value = toxicity.ToxicityModel(toxicity.LetterModel({}), {"nit*": (50, 0)}, 50, 500).valuer()
    tokens = [f"nit{i}" for i in range(250_000)]
    assert list(map(value, tokens)) == list(map(value, tokens)) and value("nitwit") > value("knit") == 0
    assert set(read.values()) == {1}


def test_texts_that_hold_a_term():
    texts = pd.Series([None, "", "to tone toned", "Tone, tone! don't", "a b c d", "stonework stoneworks"])
    letters = toxicity.LetterModel({})
    found = toxicity._terms_held(texts, letters, None)
    expected = Counter()
    for text in texts:
        words = {w for token in toxicity.tokens_of(text) for w in toxicity.words_of(token, letters)}
        expected.update(words | {w[:n] + "*" for w in words for n in range(3, 9) if len(w) >= n})
    assert dict(zip(found["term"], found["n"])) == expected and expected["ton*"] == expected["tone"] == 2
    some = toxicity._terms_held(texts, letters, frozenset(["tone", "stonewor*", "river"]))
    assert dict(zip(some["term"], some["n"])) == {"tone": 2, "stonewor*": 1}
