"""Alignment of two vocabularies against a plain version that walks through every text."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from stormkeep.llm import alignment, vocabulary
from tests.llm.conftest import ODD

# Invented texts: white space, several scripts, names of special tokens, signs that a vocabulary changes.
TEXTS = ["The cat sat on the mat.", "The cat sat on the mat. The cat!", "  two  spaces \n\n and\ttabs ", "東京都に行く привет <s> </s> <|endoftext|>",
         "a▁b", "=" * 900, "0123456789" * 300, "🙂🙂 naïve", "<0x41>", "x"]


@pytest.fixture(scope="module")
def model():
    with open(f"{vocabulary.folder()}/piece_bpe_32k.model", "rb") as file:
        return file.read()


def plainly(texts, model):
    """The same, token by token and pair by pair, with the byte-level library itself."""
    a_library = Tokenizer.from_file(f"{vocabulary.folder()}/byte_bpe_50k.json")
    a_library.encode_special_tokens = True
    b_library = sentencepiece.SentencePieceProcessor(model_proto=model)
    letters, b_bytes = vocabulary._byte_letters(), alignment.piece_bytes(b_library).to_pylist()
    documents, counts = [], Counter()
    for text in texts:
        spaced = f" {text}".encode() if text else b""
        a = a_library.encode(spaced.decode(), add_special_tokens=False)
        a = [(i, bytes(letters[c] for c in t)) for i, t in zip(a.ids, a.tokens)]
        b = [(i, b_bytes[i]) for i in b_library.encode(text or "")]
        if not text or any(b"".join(part for _, part in side) != spaced for side in (a, b)):
            documents.append([])
            continue
        ends = [list(np.cumsum([len(part) for _, part in side])) for side in (a, b)]
        groups, i, j = [], 0, 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            to_i, to_j = ends[0].index(end, i) + 1, ends[1].index(end, j) + 1
            groups.append(([t for t, _ in a[i:to_i]], [t for t, _ in b[j:to_j]]))
            i, j = to_i, to_j
        documents.append(groups)
        counts.update({(x, y) for g in groups for x in g[0] for y in g[1]})
    best = {}
    for (x, _), n in counts.items():
        best[x] = max(best.get(x, 0), n)
    rows = []
    for groups in documents:
        links = [(x, y) for g in groups for x in g[0] for y in g[1]]
        rows.append((sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), len(links),
                     sum(counts[p] == best[p[0]] for p in links), sum(counts[p] for p in links),
                     ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)))
    return rows


@pytest.mark.parametrize("blocks", [{}, {"block_documents": 3, "block_pairs": 40}])
def test_equals_the_plain_version(documents, model, blocks):
    rng = random.Random(1)
    words = " ".join(t for t in TEXTS if len(t) < 99).split()
    texts = TEXTS + [" ".join(rng.choices(words, k=rng.randrange(30))) for _ in range(40)]
    rows = [(100 + i, t) for i, t in enumerate(texts)] + [r for r in ODD if r[0] != 5] + [(6, "word " * 2000)]
    found = alignment.align(documents(rows), vocabulary.read_merges(f"{vocabulary.folder()}/byte_bpe_50k.json"), model, **blocks).collect()
    expected = plainly([r[1] for r in rows], model)
    assert sorted((str(r[0]), *r[1:]) for r in found) == sorted((str(row[0]), *e) for row, e in zip(rows, expected))


def test_no_documents(documents, model):
    assert alignment.align(documents([]), vocabulary.read_merges(f"{vocabulary.folder()}/byte_bpe_50k.json"), model).count() == 0


def test_bitmaps_keep_their_documents():
    rng = np.random.default_rng(1)
    held = np.unique(np.concatenate([rng.integers(0, 50, 400) << 16 | rng.integers(0, 900, 400), 60 << 16 | np.arange(0, 900, 2)]))
    pairs, counts, packed = alignment.pack(held >> 16, held & 0xFFFF, 900)
    rows, places = alignment.unpack(counts, packed)
    assert sorted((pairs[rows] << 16 | places).tolist()) == held.tolist()
    assert len(packed[len(packed) - 1].as_py()) == 113  # the common pair is a bitmap


def test_long_groups_are_paired_by_distinct_ids(model):
    small = alignment.SMALL_GROUP
    aligner = alignment.Aligner(vocabulary.read_merges(f"{vocabulary.folder()}/byte_bpe_50k.json"), model)
    expected = aligner.align(TEXTS)
    alignment.SMALL_GROUP = 1
    try:
        found = aligner.align(TEXTS)
    finally:
        alignment.SMALL_GROUP = small
    assert found[0] == expected[0] and all((a == b).all() for a, b in zip(found[1:], expected[1:]))
