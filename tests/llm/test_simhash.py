"""Near duplicates by SimHash against plain Python over all pairs."""

from __future__ import annotations

import random
import re

import pandas as pd
import pytest
import xxhash

from stormkeep.llm import simhash
from stormkeep.llm.components import components


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(values: dict, near) -> dict:
    """Smallest key reachable from each key of ``values``."""
    found = {}
    for start in sorted(values):
        todo = [start] if start not in found else []
        while todo:
            key = todo.pop()
            if key not in found:
                found[key] = start
                todo += [k for k in values if k not in found and near(values[key], values[k])]
    return found


TEXTS = [
    None, "", "   \n\t", "One", "one", "one two", "One two three", "ÀB Straße größe", "x y z w v",
    "a " * 400, "a\tb\nc d", "a b c d", "\U0001F600 b c",
]


@pytest.mark.parametrize("text", [*TEXTS, " ".join(str(i * i) for i in range(70_000))])
def test_fingerprint_matches_its_definition(text):
    assert simhash.fingerprint(text) % 2**64 == plain_fingerprint(text)


def test_groups_match_all_pairs(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    texts = list(TEXTS)
    for _ in range(40):
        base = rng.choices(words, k=rng.choice([20, 60, 200]))
        for _ in range(rng.choice([1, 2, 6])):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 2])):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    rng.shuffle(texts)
    docs = spark.createDataFrame([(i * 7 % 1009, t, "x", i) for i, t in enumerate(texts)],
                                 "doc_id long, text string, fingerprint string, component int")
    rows = simhash.near_duplicates(docs).collect()
    prints = {i * 7 % 1009: plain_fingerprint(t) for i, t in enumerate(texts)}
    assert {r.doc_id: r.fingerprint % 2**64 for r in rows} == prints
    expected = plain_components(prints, lambda a, b: (a ^ b).bit_count() <= 3)
    assert {r.doc_id: r.component_id for r in rows} == expected
    kept = simhash.keep_one_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(expected.values()))


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 4])
@pytest.mark.parametrize("per_bucket", [4, 2048])
def test_links_find_every_near_pair_and_no_other(spark, monkeypatch, distance, per_bucket):
    """Few values to a bucket force many buckets, so that variants cross their borders."""
    monkeypatch.setattr(simhash, "BUCKET_FINGERPRINTS", per_bucket)
    rng = random.Random(distance)
    values = set()
    for _ in range(12):
        base = rng.getrandbits(64)
        for flips in (0, 1, 2, 3, 4, 5):
            value = base
            for bit in rng.sample(range(64) if flips % 2 else range(56, 64), flips):
                value ^= 1 << bit
            values.add(value)
    signed = {v: v - 2**64 if v >= 2**63 else v for v in values}
    frame = spark.createDataFrame([(v,) for v in signed.values()], "fingerprint long")
    groups = components(simhash.near_links(frame, distance)).collect()
    found = {r.node: r.component for r in groups}
    by_key = plain_components({v: v for v in values}, lambda a, b: (a ^ b).bit_count() <= distance)
    pairs = {(a, b): by_key[a] == by_key[b] for a in values for b in values if a < b}
    assert pairs == {(a, b): found.get(signed[a], signed[a]) == found.get(signed[b], signed[b]) for a, b in pairs}


def test_components_of_chains_stars_and_odd_rows(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(500, i) for i in range(501, 560)]
    odd = [(7, 7), (None, 7), (8, None), (100, 101), (101, 100)]
    links = spark.createDataFrame(chain + star + odd, "a long, b long")
    found = pd.DataFrame([r.asDict() for r in components(links).collect()])
    assert sorted(found.node) == [*range(100, 161), *range(500, 560)]
    assert found.groupby(found.node // 300).component.nunique().tolist() == [1, 1]
    assert components(links.limit(0)).count() == 0


def test_no_rows_and_repeated_or_missing_ids(spark):
    schema = "doc_id long, text string"
    assert simhash.near_duplicates(spark.createDataFrame([], schema)).count() == 0
    assert simhash.keep_one_each(spark.createDataFrame([], schema)).count() == 0
    docs = spark.createDataFrame([(1, "a b c d"), (1, "a b c d"), (None, "a b c d"), (2, "A b c d"), (3, None)], schema)
    assert simhash.near_duplicates(docs).count() == 5
    assert sorted(simhash.keep_one_each(docs).collect(), key=str) == sorted(
        spark.createDataFrame([(1, "a b c d"), (3, None)], schema).collect(), key=str)


def test_every_group_keeps_one_row(documents):
    """Id 5 has three texts: a copy of an earlier one, the first of its group, and one of its own."""
    rows = [(1, "a b c d"), (5, "A b c d"), (5, "one two three four"), (7, "One two three four"), (5, "quite another text here"),
            (None, "nobody knows whose this is"), (None, "Nobody knows whose this is"), (None, "a b c D")]
    kept = simhash.keep_one_each(documents(rows))
    left = sorted((str(r.doc_id), r.text.lower()) for r in kept.collect())
    assert left == [("1", "a b c d"), ("5", "one two three four"), ("5", "quite another text here"), ("None", "nobody knows whose this is")]
