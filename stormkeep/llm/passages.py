"""Passages that repeat across documents, by sliding spans of sentences.

Every run of several consecutive sentences is hashed; where sentences are short,
as in lists and tables, a run takes in more of them. A hash that occurs more
than once marks a repeated span; all its occurrences but the first are cut out
of their documents, sentence by sentence.

A sentence ends at ``.``, ``!``, ``?`` or a line break. Long sentences are cut
further, after words that a hash of the word picks, so that a passage of one
long sentence is found too, wherever a copy of it begins.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import accumulate
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stormkeep.llm import frames

RUN = 3  # consecutive sentences that make a span
MIN_WORDS = 12  # spans of fewer words may repeat by chance, so they are extended
LONG_SENTENCE = 12  # words beyond which a sentence is cut further
PIECE = 1_000_000  # spans that a task compares by itself

_SENTENCE = re.compile(r"[^.!?\n]+[.!?\s]*|[.!?\s]+")
_WORD = re.compile(r"\S+\s*")


def sentences(text: str) -> list[tuple[int, int, int]]:
    """Start, end and number of words of the sentences; together they are the whole text."""
    found = []
    for match in _SENTENCE.finditer(text):
        start, end = match.span()
        n = len(match[0].split())
        if n > LONG_SENTENCE:
            n = 0
            for word in _WORD.finditer(text, start, end):
                n += 1
                if crc32(word[0].strip().lower().encode("utf-8", "replace")) % 6 == 0:
                    found.append((start, word.end(), n))
                    start, n = word.end(), 0
        if start < end:
            found.append((start, end, n))
    return found


def _runs(words: list[int], run: int, min_words: int) -> set[tuple[int, int]]:
    """First and last place of the shortest runs with sentences and words enough, from
    every sentence on and up to every sentence. Together they cover any longer run."""
    total, found, start, end = [0, *accumulate(words)], set(), 0, 0
    for first in range(len(words) - run + 1):
        end = max(end, first + run)
        while end < len(words) and total[end] - total[first] < min_words:
            end += 1
        if total[end] - total[first] < min_words:
            break
        found.add((first, end - 1))
    for last in range(run - 1, len(words)):
        while start + run <= last and total[last + 1] - total[start + 1] >= min_words:
            start += 1
        if total[last + 1] - total[start] >= min_words:
            found.add((start, last))
    return found


def spans(text: str | None, run: int = RUN, min_words: int = MIN_WORDS) -> list[tuple[int, int, int]]:
    """Hash, start and end of runs of ``run`` sentences, or of as many more as it takes to
    have ``min_words`` words.

    Case and white space make no difference.
    """
    text = text or ""
    cut = [s for s in sentences(text) if s[2]]
    digests = [xxhash.xxh64_digest(" ".join(text[a:b].lower().split()).encode("utf-8", "replace")) for a, b, _ in cut]
    # A sentence that starts within a word, as after the point of 0.12, does not count it again.
    words = [n - (a > 0 and not text[a - 1].isspace() and not text[a].isspace()) for a, _, n in cut]
    return [(xxhash.xxh64_intdigest(b"".join(digests[i:j + 1])) - (1 << 63), cut[i][0], cut[j][1])
            for i, j in sorted(_runs(words, run, min_words))]


def _flat_spans(run: int, min_words: int):
    """Spans as rows of ``hash``, ``id``, ``key`` and ``range``.

    Of spans that repeat within a piece of the input, only the first keeps its hash, to be
    compared with other pieces. However common a passage is, few rows of it have to meet.
    """
    def rows(ids: pa.Array, keys: pa.Array, found: list[np.ndarray]) -> pa.RecordBatch:
        owners, hashes, ranges = np.concatenate(found, axis=1)
        place = np.empty(len(ids), np.int64)
        place[pc.sort_indices(pa.table([ids, keys], ["id", "key"]), sort_keys=[("id", "ascending"), ("key", "ascending")])] = np.arange(len(ids))
        order = np.lexsort((ranges, place[owners], hashes))
        owners, hashes, ranges = owners[order], hashes[order], ranges[order]
        opens = np.diff(hashes, prepend=hashes[0] - 1) != 0
        first = np.flatnonzero(opens)[np.cumsum(opens) - 1]
        document = keys.to_numpy()[owners]
        again = (document != document[first]) | (ranges != ranges[first])
        kept = again | opens  # rows that repeat a whole document add nothing
        owners = pa.array(owners[kept])
        return pa.RecordBatch.from_arrays([pa.array(hashes[kept], mask=again[kept]), ids.take(owners), keys.take(owners), pa.array(ranges[kept])],
                                          ["hash", "id", "key", "range"])

    def flat(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, keys, texts in (batch.columns for batch in batches):
            found, held = [], 0
            for owner, text in enumerate(texts):
                if new := spans(text.as_py(), run, min_words):
                    hashes, starts, ends = np.array(new, np.int64).T
                    found.append(np.stack([np.full(len(new), owner), hashes, starts << 32 | ends]))
                    held += len(new)
                if held >= PIECE or owner == len(texts) - 1 and found:
                    yield rows(ids, keys, found)
                    found, held = [], 0

    return flat


def without(text: str | None, ranges) -> str | None:
    """A text without the characters in any of the ``ranges``."""
    if ranges is None or not len(ranges):
        return text
    kept, at = [], 0
    for start, end in sorted((r["start"], r["end"]) for r in ranges):
        kept.append(text[at:max(at, start)])
        at = max(at, end)
    return "".join([*kept, text[at:]])


def _without_column(text: Column, ranges: Column) -> Column:
    @F.pandas_udf("string")
    def of(texts: pd.Series, cuts: pd.Series) -> pd.Series:
        return pd.Series([without(t, c) for t, c in zip(texts, cuts)], dtype=object)

    return of.asNondeterministic()(text, ranges)  # so that the optimizer never runs it twice


def repeated_spans(documents: DataFrame, run: int = RUN, min_words: int = MIN_WORDS,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``key``, ``start``, ``end`` of each occurrence, but the first, of a repeated span.

    ``key`` is the document's ``frames.row_key``. First is the occurrence in the
    document of smallest id, null ids last, and there the one nearest the start.
    """
    rows = documents.select(F.col(id_column).alias("id"), frames.row_key(F.col(id_column), F.col(text_column)).alias("key"),
                            F.col(text_column).cast("string").alias("text"))
    schema = T.StructType([T.StructField("hash", T.LongType()), T.StructField("id", rows.schema["id"].dataType),
                           *T.StructType.fromDDL("key long, range long")])
    found = rows.mapInArrow(_flat_spans(run, min_words), schema)
    # Spans without a hash repeat for certain; their documents' keys spread them over the tasks.
    alike = Window.partitionBy(F.coalesce("hash", "key")).orderBy(F.col("hash").isNull(), F.col("id").isNull(), "id", "key", "range")
    again = found.withColumn("nth", F.rank().over(alike)).where("hash is null or nth > 1")
    return again.select("key", F.shiftright("range", 32).cast("int").alias("start"), F.col("range").bitwiseAND(0xFFFFFFFF).cast("int").alias("end"))


def remove_repeats(documents: DataFrame, run: int = RUN, min_words: int = MIN_WORDS,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, ``text`` without repeated spans, ``n_removed`` characters and the ``removed`` ranges.

    One row for each row of ``documents``. The first occurrence of a passage stays,
    also when it repeats within one document. Rows that repeat both id and text are
    one document and stay alike. Null texts stay null; short texts have no spans.
    """
    cuts = repeated_spans(documents, run, min_words, id_column, text_column)
    cuts = cuts.groupBy("key").agg(F.collect_set(F.struct("start", "end")).alias("removed"))
    rows = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"),
                            frames.row_key(F.col(id_column), F.col(text_column)).alias("key"))
    rows = rows.join(cuts, "key", "left").withColumn("left", _without_column(F.col("text"), F.col("removed")))
    return rows.select("doc_id", F.col("left").alias("text"),
                       F.coalesce(F.length("text") - F.length("left"), F.lit(0)).cast("bigint").alias("n_removed"),
                       F.array_sort(F.coalesce("removed", F.array().cast("array<struct<start:int,end:int>>"))).alias("removed"))
