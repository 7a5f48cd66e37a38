"""Vocabulary files of tokenizers, and lookups in them for whole columns of ids."""

from __future__ import annotations

import base64
import json
import os

import numpy as np
import pyarrow as pa
import regex
import tiktoken

# How byte-level tokenizers cut a text into words before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def folder(path: str | None = None) -> str:
    """``path``, or the folder of tokenizer files that the environment names."""
    return path or os.environ["TOKENIZER_DIR"]


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file, with their ids."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: printable bytes stand
    for themselves, the others follow in order from code point 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def read_merges(path: str) -> dict[bytes, int]:
    """The tokens of a byte-level JSON vocabulary, special ones left out, with their ids.

    Ids have to rise with the order of the merges, as they do in files that training wrote.
    """
    with open(path, encoding="utf-8") as file:
        described = json.load(file)
    special, letters = {t["content"] for t in described["added_tokens"]}, _byte_letters()
    vocabulary = described["model"]["vocab"]
    merges = [vocabulary["".join(m) if isinstance(m, list) else m.replace(" ", "")] for m in described["model"]["merges"]]
    if merges != sorted(merges):
        raise ValueError(f"{path}: ids do not follow the order of the merges")
    return {bytes(letters[c] for c in token): i for token, i in vocabulary.items() if token not in special}


def encoding(ranks: dict[bytes, int], split: str = SPLIT) -> tiktoken.Encoding:
    """An encoder for ``ranks`` without special tokens."""
    return tiktoken.Encoding("ranks", pat_str=split, mergeable_ranks=ranks, special_tokens={})


def token_bytes(ranks: dict[bytes, int]) -> pa.Array:
    """The bytes of each id, as one array with the ids as places."""
    tokens = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, i in ranks.items():
        tokens[i] = token
    return pa.array(tokens, pa.binary())


def joined(parts: pa.Array, places: np.ndarray) -> tuple[memoryview, np.ndarray]:
    """The ``parts`` at ``places``, one after the other, and where each of them starts and ends."""
    taken = parts.cast(pa.large_binary()).take(pa.array(places))
    _, offsets, data = taken.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(taken) + 1, taken.offset * 8) if len(taken) else np.zeros(1, np.int64)
    return memoryview(data or b"").cast("B"), bounds


class Splitter:
    """Cuts texts as ``SPLIT`` does in the tokenizer library.

    That library and the ``regex`` module follow different Unicode versions. Texts with
    characters that only one of them takes for letters or digits are cut by a pattern
    that leaves those out.
    """

    def __init__(self):
        every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
        single = {bytes([b]): b for b in range(256)}
        classes, odd = {}, set()
        for name in (r"\p{L}", r"\p{N}"):
            known = set(bytes(encoding(single, name).encode_ordinary(every)).decode())
            here = set(regex.findall(name, every))
            wrong = f"--[{self._ranges(here - known)}]" if here - known else ""
            classes[name] = f"[{name}{self._ranges(known - here)}{wrong}]"
            odd |= here ^ known
        exact = SPLIT.replace(r"[^\s\p{L}\p{N}]", rf"[^\s{classes[r'\p{L}']}{classes[r'\p{N}']}]")
        for name, known in classes.items():
            exact = exact.replace(f"?{name}+", f"?{known}+")
        self.usual, self.exact = SPLIT, exact
        self.odd = f"[{self._ranges(odd)}]" if odd else None

    @staticmethod
    def _ranges(characters: set[str]) -> str:
        if not characters:
            return ""
        codes = np.array(sorted(map(ord, characters)))
        cuts = np.flatnonzero(np.diff(codes) > 1)
        firsts, lasts = codes[np.concatenate([[0], cuts + 1])], codes[np.concatenate([cuts, [len(codes) - 1]])]
        return "".join(f"\\U{a:08x}-\\U{b:08x}" for a, b in zip(firsts.tolist(), lasts.tolist()))

    def function(self):
        """A function from a text to its words."""
        usual, exact = regex.compile(self.usual), regex.compile(self.exact, regex.V1)
        odd = regex.compile(self.odd) if self.odd else None

        def split(text: str) -> list[str]:
            rare = odd is not None and not text.isascii() and odd.search(text)
            return (exact if rare else usual).findall(text)

        return split
