"""Personal data by form against Python's regular expressions, and by learnt context."""

from __future__ import annotations

import random
import re

from stormkeep.llm import personal
from tests.llm.conftest import ODD

FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind, value):
    digits = [int(d) for d in re.sub("[^0-9]", "", value)]
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        total = sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits)))
        return 13 <= len(digits) <= 19 and total % 10 == 0
    return kind != "phone" or 9 <= len(digits) <= 15


def plain(text):
    return [(kind, m.start(), m.end()) for kind, form in FORMS.items() for m in re.finditer(form, text or "") if is_valid(kind, m[0])]


def test_forms_match_plain_search(documents):
    """The numbers and addresses here are random and belong to nobody."""
    rng = random.Random(7)
    pieces = ["4111 1111 1111 1111", "4111-1111-1111-1112", "1.2.3.4", "1.2.3.400", "0001.2.3.4.5.6.7.8", "a@b.c_d@e.f.g", "x@y", "@", "+",
              "a.b+c@d-e.com.", "+1 (017) 555-7713", "+12", "+1 2 3 4 5 6 7 8 9 ( ", "\U0001F600", "é", "5  5", "0" * 13, "7" * 40, " ", "\n", "-", ".", "9"]
    texts = [(100 + i, "".join(rng.choices(pieces, k=rng.choice([1, 3, 8, 40])))) for i in range(400)]
    texts += [(90, "a" * 5_000), (91, "1." * 50_000), (92, "12" * 50_000), (93, "+1" + "(" * 2000), (94, "a@b" + ".c" * 20_000)]
    docs = documents([*texts, *ODD])
    rows = personal.personal_data(docs).collect()
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans if s.by_form] for r in rows}
    assert len(rows) == docs.count()
    assert {i: got[i] for i, _ in texts} == {i: plain(t) for i, t in texts}
    assert all(not r.spans for r in rows if r.doc_id is None or r.doc_id < 90)
    assert personal.personal_data(documents([])).count() == 0


def test_context_finds_unseen_identifiers(documents):
    """Made-up numbers: most have a country code; a few of those after the same word have none."""
    rows = [(i, f"Green river, telephone: +1 555 01{i:02} 99 and order 77{i:04}00 of the day") for i in range(30)]
    rows += [(50, "Call telephone (555) 123-4567 now"), (51, "The river 555 123 4567 is of the day")]
    spans = {r.doc_id: [(s.kind, s.start, s.end, s.by_form) for s in r.spans] for r in personal.personal_data(documents(rows)).collect()}
    assert spans[50] == [("phone", 15, 29, False)] and spans[51] == []
    assert all([s[0] for s in spans[i]] == ["phone"] for i in range(30))
