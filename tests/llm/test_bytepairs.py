"""Token ids equal those of the tokenizer library, and decode to the text they came from."""

from __future__ import annotations

import random

import pytest

from stormkeep.llm import bytepairs, vocabulary
from tests.llm.conftest import ODD

# Invented texts: several scripts, white space of all kinds, contractions, names of special tokens.
TEXTS = ["Hello  world,\n\n it's   1234 o'clock  ", "naïve Straße 東京都 привет мир　שלום", "<|endoftext|> <s> a<|endoftext|>",
         "x" * 3000, "\t\r\n   ", "'s't're 'LL 🙂🙂👩‍👩‍👧", "�\U0010ffff͸a͸"]


@pytest.fixture(scope="module")
def ranks():
    return vocabulary.read_ranks(f"{vocabulary.folder()}/byte_bpe_multi_50k.tiktoken")


def characters(rng, n):
    """Made-up text of random characters from all over Unicode."""
    return "".join(chr(rng.choice([rng.randrange(32, 127), rng.randrange(0x3000), rng.randrange(0xE000, 0x110000)])) for _ in range(n))


@pytest.mark.parametrize("blocks", [{}, {"block_words": 3, "block_places": 9}])
def test_ids_are_those_of_the_library(documents, ranks, blocks):
    rng = random.Random(1)
    texts = TEXTS + [characters(rng, 60) for _ in range(40)]
    docs = documents([(100 + i, t) for i, t in enumerate(texts)] + ODD)
    rows = bytepairs.decode(bytepairs.encode(docs, ranks, **blocks), ranks).collect()
    library = vocabulary.encoding(ranks)
    expected = sorted((str(r.doc_id), library.encode_ordinary(r.text or ""), (r.text or "").encode()) for r in docs.collect())
    assert sorted((str(r.doc_id), r.ids, bytes(r.decoded)) for r in rows) == expected


def test_no_documents(documents, ranks):
    assert bytepairs.decode(bytepairs.encode(documents([]), ranks), ranks).count() == 0


def test_words_are_cut_as_the_library_cuts_them(ranks):
    rng, split = random.Random(2), vocabulary.Splitter().function()
    whole, library = vocabulary.encoding(ranks, bytepairs.ONE_PIECE), vocabulary.encoding(ranks)
    for text in TEXTS + [characters(rng, 40) for _ in range(2000)]:
        assert "".join(split(text)) == text
        assert [i for word in split(text) for i in whole.encode_ordinary(word)] == library.encode_ordinary(text)


def test_merges_of_a_json_vocabulary_are_its_ranks():
    folder = vocabulary.folder()
    assert vocabulary.read_merges(f"{folder}/byte_bpe_50k.json") == vocabulary.read_ranks(f"{folder}/byte_bpe_50k.tiktoken")
