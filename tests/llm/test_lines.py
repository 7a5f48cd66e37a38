"""Lines of many sites go, except where they occur first."""

from __future__ import annotations

from stormkeep.llm import lines
from tests.llm.conftest import ODD


def plain(rows, min_sites):
    """The cleaned texts by plain loops; rows have different ids."""
    sites, first = {}, {}
    split = [(i, at, line, " ".join(line.lower().split()), site)
             for i, text, site in rows for at, line in enumerate((text or "").split("\n"))]
    for i, at, _, bare, site in sorted(split, key=lambda r: r[:2]):
        sites.setdefault(bare, set()).add(site)
        first.setdefault(bare, (i, at))
    keep = {}
    for i, at, line, bare, _ in split:
        if not bare or len(sites[bare] - {None}) < min_sites or first[bare] == (i, at):
            keep.setdefault(i, []).append(line)
    return {i: None if text is None else "\n".join(keep.get(i, [])) for i, text, _ in rows}


def test_matches_plain_loops_around_the_threshold(documents):
    rows = []
    for n in range(1, 16):  # a line on n sites, for n below, at and above the threshold
        for site in range(n):
            rows.append((len(rows), f"own {len(rows)}\n  Shared  by {n}\n\nlast {len(rows)}\nshared by {n}", f"site{site}"))
    rows += [(900, "Shared by 9", None), (901, "Shared by 15", None), (902, "shared by 15", "site0")]
    report = {r.doc_id: r for r in lines.line_report(documents(rows), min_sites=10).collect()}
    assert {i: r.text for i, r in report.items()} == plain(rows, 10)
    assert report[902].n_removed == 1 and report[902].text == ""


def test_odd_rows_stay(documents):
    docs = documents([*ODD, *((100 + i, "everywhere", f"s{i}") for i in range(12))])
    cleaned = lines.remove_widespread(docs)
    assert cleaned.columns == docs.columns and cleaned.count() == docs.count()
    assert sorted(cleaned.where("doc_id < 100 or doc_id is null").collect(), key=str) == \
        sorted(docs.where("doc_id < 100 or doc_id is null").collect(), key=str)
    assert {(r.doc_id, r.text, r.n_chars) for r in cleaned.where("doc_id in (100, 101)").collect()} == \
        {(100, "everywhere", 10), (101, "", 0)}
    assert lines.remove_widespread(documents([])).count() == 0
