"""Quality on planted junk, and nearest neighbours against all distances."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from stormkeep.llm import neighbours, quality
from tests.llm.conftest import ODD
from tests.llm.test_passages import prose


def test_quality_without_labels(documents):
    rng = random.Random(8)
    rows = []
    for i in range(400):
        text = prose(rng, rng.choice([2, 10, 40]))
        junk = {0: text.upper().replace(" ", "!! "), 1: text.replace(" ", " | "), 2: " ".join(w + (" " + w) * 9 for w in text.split())}
        rows.append((1000 + i, junk.get(i % 12, text)))
    scored = quality.score(documents([*rows, *ODD])).collect()
    assert len(scored) == len(rows) + len(ODD) and all(0 <= r.score <= 1 for r in scored)
    right = [r.keep == (r.doc_id % 12 not in [(1000 + j) % 12 for j in range(3)]) for r in scored if (r.doc_id or 0) >= 1000]
    assert sum(right) >= 0.97 * len(right)
    assert quality.score(documents([])).count() == 0


def test_agreement_trusts_the_rules_that_agree():
    """Two rules are right; the third votes at random."""
    good = quality.agreement({"110": 400, "111": 400, "000": 100, "001": 100, "012": 5})
    assert good["110"] > 0.9 and good["111"] > 0.9 and good["000"] < 0.1 and good["001"] < 0.1


def test_neighbours(spark):
    rng = np.random.default_rng(9)
    vectors = rng.normal(size=(1500, 16)).astype("float32").tolist()
    rows = [(i, v, "x") for i, v in enumerate(vectors)] + [(2000 + i, vectors[100], "x") for i in range(300)]
    rows += [(3000, None, "x"), (3100, [0.0] * 16, "x"), (3200, [None] * 16, "x"), (3300, [float("nan")] * 16, "x"),
             (3400, [1.0] * 3, "x"), (None, vectors[0], "x"), (200, vectors[200], "x")]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score string")
    got = neighbours.search(frame, F.col("vec_id") % 100 == 0).toPandas()
    valid = {i: v for i, v, _ in rows if i is not None and i < 3000}
    ids, matrix = np.array(list(valid)), np.array(list(valid.values()), float)
    hits = total = 0
    for query in ids[ids % 100 == 0]:
        apart = np.sqrt(((matrix - np.array(valid[query], float)) ** 2).sum(axis=1))
        best = [i for i in np.lexsort((ids, apart)) if ids[i] != query][:10]
        mine = got[got.query_id == query].sort_values("rank")
        assert mine["rank"].tolist() == list(range(1, 11))
        assert np.allclose(mine.score, [apart[list(ids).index(i)] for i in mine.vec_id], rtol=1e-12)
        hits, total = hits + len(set(mine.vec_id) & set(ids[best])), total + 10
    assert set(got.query_id) == set(ids[ids % 100 == 0].tolist()) and hits >= 0.95 * total
    few = neighbours.search(frame.where("vec_id < 3 or vec_id >= 3000"), F.col("vec_id") == 0).collect()
    assert sorted(r.vec_id for r in few) == [1, 2]
    assert neighbours.search(frame.limit(0), F.lit(True)).count() == 0


def recall(got, vectors: dict[int, list[float]]) -> float:
    """The share of true neighbours found for every hundredth vector; as near as the tenth counts."""
    ids, matrix = np.array(list(vectors)), np.array(list(vectors.values()), float)
    hits = []
    for query in ids[ids % 100 == 0]:
        apart = np.sqrt(((matrix - np.array(vectors[query], float)) ** 2).sum(axis=1))
        tenth = np.sort(apart[ids != query])[9]
        hits.append((got[got.query_id == query].score <= tenth * (1 + 1e-9)).sum() / 10)
    return float(np.mean(hits))


def test_tight_groups_and_mixed_lengths(spark):
    """Near-copies a ten-thousandth apart, and some vectors a thousand times longer than the rest."""
    rng = np.random.default_rng(10)
    unit = rng.normal(size=(900, 16))
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    unit[600:] = unit[0] + rng.normal(size=(300, 16)) * 1e-4 / 4
    mixed = rng.normal(size=(900, 16)) * np.where(np.arange(900) % 30 == 7, 1000.0, 1.0)[:, None]
    for matrix in (unit, mixed):
        vectors = dict(enumerate(matrix.astype("float32").tolist()))
        frame = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<float>")
        assert recall(neighbours.search(frame, F.col("vec_id") % 100 == 0).toPandas(), vectors) >= 0.9
