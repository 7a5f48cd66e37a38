"""Repeated passages are cut, wherever they stand, and nothing else is."""

from __future__ import annotations

import random

from stormkeep.llm import passages
from tests.llm.conftest import ODD


def prose(rng, sentences, length=9):
    """Made-up sentences of random words."""
    return " ".join(" ".join(f"w{rng.randrange(9999)}" for _ in range(length)).capitalize() + "." for _ in range(sentences))


def test_sentences_are_the_whole_text():
    rng = random.Random(1)
    for text in ["", "a", "One. Two!  Three?\n\nFour", prose(rng, 5, 40), "é. ü x. " * 9]:
        cut = passages.sentences(text)
        assert "".join(text[a:b] for a, b, _ in cut) == text


def test_repeats_go_and_first_occurrence_stays(documents):
    rng = random.Random(2)
    several, single = prose(rng, 6), prose(rng, 1, 60)
    own = [prose(rng, 4) for _ in range(8)]
    docs = documents([
        (10, f"{own[0]}\n{several}\n{own[1]}"), (11, f"{own[2]} {several.upper()} {own[3]}"),
        (12, f"{own[4]}\n{single}"), (13, f"{single}\n{own[5]}"), (14, own[6]), (15, f"{own[7]} {own[7]}"), *ODD])
    rows = passages.remove_repeats(docs).collect()
    left = {r.doc_id: r.text for r in rows}
    assert len(rows) == docs.count()
    assert left[10] == f"{own[0]}\n{several}\n{own[1]}" and left[14] == own[6]
    assert own[2] in left[11] and own[3] in left[11] and several.upper() not in left[11]
    assert len(left[11].split()) <= len((own[2] + " " + own[3]).split())
    assert left[12] == f"{own[4]}\n{single}"
    assert own[5] in left[13] and len(left[13].split()) < len(own[5].split()) + 25
    assert left[15].strip() == own[7]
    assert left[1] is None and left[2] == "" and left[3] == " \n\t " and left[4] == "same again"
    assert passages.remove_repeats(documents([])).count() == 0


def test_passages_of_short_sentences_are_covered_whole():
    """Lists, dialogue and number tables: all of a shared passage is in spans that both texts have."""
    rng = random.Random(3)
    menu = "".join(f"{rng.choice(['hot', 'cold'])} dish{i}\n" for i in range(9))
    table = " ".join(f"0.{rng.randrange(10**6)}" for _ in range(20)) + "\n"
    uneven = "One two three four five. Six seven eight nine ten. Up we all go now. Yes. No.\n"
    for passage in (menu, table, uneven):
        texts = [f"{prose(rng, 2)}\n{passage}{prose(rng, 2)}" for _ in range(2)]
        first = {value for value, *_ in passages.spans(texts[0])}
        shared = [{"start": a, "end": b} for value, a, b in passages.spans(texts[1]) if value in first]
        assert passages.without(texts[1], shared) == texts[1].replace(passage, "")
    assert passages.spans("Yes. No. Yes. No.") == [] and passages.spans("0.1 0.2 0.3 0.4 0.5 0.6 0.7") == []


def test_removed_ranges_equal_those_of_a_walk_through_all_texts(documents):
    """A plain version holds the spans of all texts in one dictionary."""
    rng = random.Random(4)
    shared = [prose(rng, 5, 7) for _ in range(6)]  # made-up passages that texts copy from each other
    rows = [(rng.randrange(30) or None, " ".join(rng.choice([*shared, prose(rng, 2), "Yes. No.\n"]) for _ in range(rng.randrange(6)))) for _ in range(60)]
    docs = documents(sorted(set(rows), key=str) * 2 + ODD)  # every document twice, which changes nothing
    seen, expected = {}, {}
    keyed = docs.select("doc_id", "text", passages.frames.row_key(docs.doc_id, docs.text).alias("key_")).distinct().collect()
    for r in sorted(keyed, key=lambda r: (r.doc_id is None, r.doc_id or 0, r.key_)):
        for value, start, end in passages.spans(r.text):
            if seen.setdefault(value, (r.key_, start)) != (r.key_, start):
                expected.setdefault((r.doc_id, r.text), set()).add((start, end))
    for r in docs.select("doc_id", "text").distinct().collect():
        expected.setdefault((r.doc_id, r.text), set())
    plain = {(i, passages.without(t, [{"start": a, "end": b} for a, b in cuts]), tuple(sorted(cuts))) for (i, t), cuts in expected.items()}
    assert {(r.doc_id, r.text, tuple((c.start, c.end) for c in r.removed)) for r in passages.remove_repeats(docs).collect()} == plain
