"""Benchmark windows in documents against a plain scan."""

from __future__ import annotations

import random
import re

from stormkeep.llm import contamination
from tests.llm.conftest import ODD


def plain(text, items):
    """Number of words, hit words and items, by comparing every window with every item."""
    def words(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))

    found, hit, held = words(text), set(), set()
    for item, item_text in items:
        test = words(item_text)
        size = min(13, len(test))
        windows = {tuple(test[i:i + size]) for i in range(len(test) - size + 1)} if test else set()
        for at in range(len(found) - size + 1 if windows else 0):
            if tuple(found[at:at + size]) in windows:
                hit |= set(range(at, at + size))
                held.add(str(item))
    return len(found), len(hit), sorted(held)


def test_matches_plain_scan(spark, documents):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(30)] + ["Ärger", "été", "x9"]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([1, 3, 13, 14, 40]))).upper()) for i in range(12)]
    items = [(i, t if len(t.split()) > 1 else f"rare{i}") for i, t in items] + [(50, None), (51, "..."), (None, "w1 w2"), (9, items[2][1])]
    texts = []
    for i in range(60):
        parts = rng.choices(vocabulary, k=rng.choice([0, 5, 30, 300]))
        taken = (items[rng.randrange(12)][1]).split()
        parts[len(parts) // 2:len(parts) // 2] = taken[:rng.choice([0, 12, 13, 40])]
        texts.append((100 + i, rng.choice([" ", ", ", "\n"]).join(parts)))
    docs, benchmark = documents([*texts, *ODD]), spark.createDataFrame(items, "item_id long, text string")
    named = [(i, t) for i, t in items if i is not None]
    for blocks in (contamination.MAX_WINDOWS, 20):  # in one block, and in many
        rows = contamination.contamination(docs, benchmark, max_windows=blocks).collect()
        got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in rows}
        assert got == {i: plain(t, named) for i, t in [*texts, *((r[0], r[1]) for r in ODD)]}
        assert all(r.contaminated == (r.n_hit > 0 and 20 * r.n_hit >= r.n_words) for r in rows)
    spoilt = {r.doc_id for r in rows if r.contaminated}
    kept = contamination.remove_contaminated(docs, benchmark)
    assert spoilt and kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == sorted(str(r.doc_id) for r in docs.collect() if r.doc_id not in spoilt)


def test_without_items_or_documents(spark, documents):
    none = spark.createDataFrame([], "item_id long, text string")
    assert [r.contaminated for r in contamination.contamination(documents([(1, "a b")]), none).collect()] == [False]
    assert contamination.contamination(documents([]), none).count() == 0
