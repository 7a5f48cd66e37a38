"""Source targets against step-by-step sharing, and samples against their targets."""

from __future__ import annotations

import random

import pytest

from stormkeep.llm import mixing
from tests.llm.conftest import ODD


def plain_targets(sizes, weights=(3, 1, 2), share=1.5, most=2):
    """Share out by weight, stop sources at their bound, share the excess again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    targets, left, open_ = {}, share * sum(sizes.values()), set(order)
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if unit * weight[s] >= most * sizes[s]}
        for s in full or open_:
            targets[s] = most * sizes[s] if full else unit * weight[s]
            left -= targets[s] if full else 0
        open_ -= full or set(open_)
    return targets


@pytest.mark.parametrize("sizes", [
    {"a": 100, "b": 100, "c": 100}, {"a": 10, "b": 500, "c": 7, "d": 90, None: 300}, {"B": 0, "a": 5, "é": 1000}, {None: 4}, {"z": 0}])
def test_targets(spark, sizes):
    frame = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(frame).collect()}
    assert got == pytest.approx(plain_targets(sizes))


def test_taken_words_come_near_the_targets(documents):
    rng = random.Random(4)
    rows = [(i, "w " * rng.choice([1, 5, 20, 100, 400]), rng.choice(["a", "a", "a", "b", "c", None])) for i in range(1500)]
    rows += [(2000 + i, "same text", "a") for i in range(1200)]  # more than fit into one block
    docs = documents([*rows, *ODD])
    got = mixing.mix(docs).collect()
    assert sorted(str(r.doc_id) for r in got) == sorted(str(r.doc_id) for r in docs.collect())
    assert {r.doc_id: r["size"] for r in got if r.doc_id is not None and r.doc_id >= 6} == {i: len(t.split()) for i, t, _ in rows if i >= 6}
    for source in {"a", "b", "c"}:
        mine = [r for r in got if r.source == source]
        assert mine[0].source_size == sum(r["size"] for r in mine)
        assert abs(sum(r["size"] * r["copies"] for r in mine) - mine[0].target) <= 2 * max(r["size"] for r in mine)
    assert all(0 <= r["copies"] <= 2 for r in got)
    again = mixing.mix(docs.repartition(7)).collect()
    assert sorted(map(str, again)) == sorted(map(str, got))
    drawn = mixing.draw(documents(rows))
    assert drawn.columns == docs.columns
    assert drawn.count() == sum(r["copies"] for r in mixing.mix(documents(rows)).collect())
    assert mixing.mix(documents([])).count() == 0 and mixing.draw(documents([])).count() == 0


def test_every_chosen_row_is_drawn(documents):
    """Rows without an id and different texts under one id are drawn like any other."""
    rows = [(None, f"text {i}", "a") for i in range(700)] + [(7, f"again {i}", "b") for i in range(40)]
    rows += [(100 + i, f"own {i}", "c") for i in range(300)] + [(None, "alike in all", "c")] * 5
    docs = documents(rows)
    chosen, drawn = mixing.mix(docs, share=2.0).collect(), mixing.draw(docs, share=2.0).collect()
    assert all(r["copies"] == 2 for r in chosen)
    assert sorted((str(r.doc_id), r.text, r.source) for r in drawn) == sorted((str(i), t, s) for i, t, s in rows * 2)
    some = [sorted(map(str, mixing.draw(d, share=0.7).collect())) for d in (docs, docs.repartition(7))]
    assert some[0] == some[1] and len(some[0]) == sum(r["copies"] for r in mixing.mix(docs, share=0.7).collect())
