"""Benchmark passages in training documents.

The windows of all test items form a hash set that every task holds. A task
scans the word windows of its documents against the set, checks each hit word
by word, and marks the words that a hit covers. Nothing is shuffled.

The hash set is broadcast in blocks of bounded size. A test suite with more
windows than one block is scanned for block after block in the same pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormkeep.llm.frames import unused

WINDOW = 13
MAX_WINDOWS = 500_000  # windows broadcast at once
SHARE = 20  # a document is contaminated if one word in so many is hit

# ASCII letters, digits and all bytes of other characters belong to words.
_TO_WORDS = bytes(b if chr(b).isalnum() or b >= 128 else 32 for b in range(128)).lower() + bytes(range(128, 256))


def words(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and any other than ASCII characters; A-Z in lower case."""
    return (text or "").encode("utf-8", "replace").translate(_TO_WORDS).split()


class Windows:
    """Word windows of test items, found in documents by a rolling hash."""

    def __init__(self, items: list[tuple[str, str | None]], window: int = WINDOW):
        self.ids: dict[bytes, int] = {}
        self.items: dict[int, dict[bytes, set[str]]] = {}  # by length: the windows and their items
        for item, text in items:
            found = words(text)
            for word in found:
                self.ids.setdefault(word, len(self.ids) + 1)
            size = min(window, len(found))
            for at in range(len(found) - size + 1 if found else 0):
                self.items.setdefault(size, {}).setdefault(b" ".join(found[at:at + size]), set()).add(item)
        self.hashes = {size: np.unique(np.concatenate([self._rolled(self._numbers(w.split()), size) for w in held]))
                       for size, held in self.items.items()}

    def _numbers(self, found: list[bytes]) -> np.ndarray:
        get = self.ids.get
        return np.array([get(w, 0) for w in found], np.uint64)

    @staticmethod
    def _rolled(numbers: np.ndarray, size: int) -> np.ndarray:
        total = np.zeros(len(numbers) - size + 1, np.uint64)
        for at in range(size):
            total = total * np.uint64(0x9E3779B97F4A7C15) + numbers[at:at + len(total)]
        return total

    def scan(self, found: list[bytes]) -> tuple[np.ndarray, set[str]]:
        """Which words of a document a window covers, and the items whose windows occur."""
        hit, items = np.zeros(len(found), bool), set()
        numbers = self._numbers(found)
        known = np.concatenate([[0], np.cumsum(numbers > 0)])
        for size, held in self.items.items():
            if len(found) < size:
                continue
            # Only windows without a word that no item has can match.
            if not (starts := np.flatnonzero(known[size:] - known[:-size] == size)).size:
                continue
            maybe = starts[np.isin(self._rolled(numbers, size)[starts], self.hashes[size])]
            for at in maybe.tolist():
                if owners := held.get(b" ".join(found[at:at + size])):
                    hit[at:at + size] = True
                    items |= owners
        return hit, items


def _blocks(benchmark: DataFrame, window: int, max_windows: int, item_column: str) -> Iterator[list[tuple[str, str | None]]]:
    """Test items in blocks of at most ``max_windows`` windows."""
    size, block = 0, []
    rows = benchmark.select(F.col(item_column).cast("string").alias("item"), F.col("text"))
    for row in rows.where("item is not null and text is not null").toLocalIterator():
        n = max(1, len(words(row.text)) - window + 1)
        if block and size + n > max_windows:
            yield block
            size, block = 0, []
        block.append((row.item, row.text))
        size += n
    if block:
        yield block


def _scanner(spark, items: list[tuple[str, str | None]], window: int):
    """A column function: hit word ranges and items of one block, for a text."""
    shared = spark.sparkContext.broadcast(items)

    @F.pandas_udf("n_words long, hits array<struct<start:int,end:int>>, items array<string>")
    def scan(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        windows = Windows(shared.value, window)
        for batch in texts:
            rows = []
            for text in batch:
                found = words(text)
                hit, held = windows.scan(found)
                edges = np.flatnonzero(np.diff(np.concatenate([[0], hit.view(np.int8), [0]])))
                rows.append((len(found), [{"start": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()], sorted(held)))
            yield pd.DataFrame(rows, columns=["n_words", "hits", "items"])

    return scan.asNondeterministic()  # so that the optimizer never runs the scan twice


def _judged(documents: DataFrame, benchmark: DataFrame, window: int, max_windows: int,
            text_column: str, item_column: str) -> tuple[DataFrame, str]:
    """``documents`` with one more column, of which the name is given, that holds the findings."""
    blocks = list(_blocks(benchmark, window, max_windows, item_column)) or [[]]
    scans = F.array(*[_scanner(documents.sparkSession, items, window)(F.col(text_column)) for items in blocks])
    scanned, name = unused(documents, "scans"), unused(documents, "found")
    found = documents.withColumn(scanned, scans)  # one scan for each block of items
    hits, n_words = F.flatten(f"{scanned}.hits"), F.col(scanned)[0]["n_words"]
    hit_words = F.flatten(F.transform(hits, lambda r: F.sequence(r["start"], r["end"] - 1)))
    n_hit = F.size(F.array_distinct(hit_words)).cast("bigint")
    items = F.array_sort(F.array_distinct(F.flatten(f"{scanned}.items")))
    found = found.withColumn(name, F.struct(n_words.alias("n_words"), n_hit.alias("n_hit"), items.alias("items"), hits.alias("hits")))
    return found.drop(scanned), name


def contamination(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, max_windows: int = MAX_WINDOWS,
                  share: int = SHARE, id_column: str = "doc_id", text_column: str = "text",
                  item_column: str = "item_id") -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``n_hit``, ``items``, ``hits``, ``contaminated``.

    ``n_hit`` counts the words inside any occurrence of a test item's window of
    ``window`` words (a shorter item is one window); ``hits`` has their ranges.
    ``items`` are the sorted ids of the items with such an occurrence. A document
    is contaminated if at least one word in ``share`` is hit. Null and empty texts
    have no words. Items without an id or without words match nothing. Documents
    that repeat are judged alike.
    """
    found, name = _judged(documents, benchmark, window, max_windows, text_column, item_column)
    return found.select(F.col(id_column).alias("doc_id"), f"{name}.*", _contaminated(name, share).alias("contaminated"))


def _contaminated(found: str, share: int) -> Column:
    n_hit = F.col(f"{found}.n_hit")
    return (n_hit > 0) & (n_hit * share >= F.col(f"{found}.n_words"))


def remove_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                        max_windows: int = MAX_WINDOWS, share: int = SHARE) -> DataFrame:
    """``documents`` without the contaminated ones; all others stay as they are."""
    found, name = _judged(documents, benchmark, window, max_windows, "text", "item_id")
    return found.where(~_contaminated(name, share)).select(documents.columns)
