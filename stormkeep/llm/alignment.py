"""How the tokens of two tokenizers line up.

Both tokenizers cut the same bytes. Where tokens of both end, a group ends, and the
tokens of a group are linked, each with each. For every pair of linked ids an inverted
list says which documents hold it: a bitmap over the documents of a block, packed as a
plain list of places where few of them hold the pair. Within a block, documents are
merged into the bitmaps; blocks hold different documents, so their counts add up.
How often a document holds a pair is kept in further bitmaps, one for each binary digit
of the repeats. The counts of the whole corpus go back to the documents the same way.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from stormkeep import context
from stormkeep.llm import vocabulary

BLOCK_DOCUMENTS = 1 << 16  # places of a block have 16 bits
BLOCK_PAIRS = 3_000_000  # pairs, counted once a document, at which a block ends
SLICE_BYTES = 2_000_000  # text aligned at once
SMALL_GROUP = 4_096  # links up to which a group's tokens are paired one by one
ID_BITS = 20


def piece_bytes(model: sentencepiece.SentencePieceProcessor) -> pa.Array:
    """The bytes that each id of a piece vocabulary stands for."""
    def of(i: int) -> bytes:
        piece = model.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()

    return pa.array([of(i) for i in range(model.get_piece_size())], pa.binary())


def _written(ids: range) -> pa.Array:
    """Each id as text before ``,``, then each before ``|``, then each before ``;``."""
    return pa.array([f"{i}{sign}".encode() for sign in ",|;" for i in ids], pa.binary())


class Aligner:
    """Aligns the tokens of texts that both vocabularies encode."""

    def __init__(self, ranks: dict[bytes, int], model: bytes):
        self.first = vocabulary.encoding(ranks)
        self.second = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.bytes = vocabulary.token_bytes(ranks), piece_bytes(self.second)
        self.size = max(map(len, self.bytes))
        self.written = _written(range(self.size))

    def tokens(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For both tokenizers: ids, their byte lengths, and ids for each text; a text whose
        tokens are not exactly its bytes has none."""
        spaced = [" " + t if t else "" for t in texts]
        found, agree = [], np.ones(len(texts), bool)
        for ids, parts in ((self.first.encode_ordinary_batch(spaced, num_threads=1), self.bytes[0]),
                           (self.second.encode(texts, num_threads=1), self.bytes[1])):
            counts = np.array([len(i) for i in ids], np.int64)
            flat = np.fromiter((i for each in ids for i in each), np.int64, counts.sum())
            data, ends = vocabulary.joined(parts, flat)
            cuts = ends[np.concatenate([[0], np.cumsum(counts)])].tolist()
            agree &= [data[a:b] == s.encode() for a, b, s in zip(cuts, cuts[1:], spaced)]
            found.append((flat, np.diff(ends), counts))
        return [(flat[kept], lengths[kept], counts * agree) for flat, lengths, counts in found
                for kept in [np.repeat(agree, counts)]]

    def align(self, texts: list[str]) -> tuple[list[tuple], np.ndarray, np.ndarray]:
        """For each text its tokens of A and B, groups, links and the groups' ids, and for all of them the linked pairs of
        ids with their text's place, each once and in order, and how often each occurs."""
        (a, a_bytes, n_a), (b, b_bytes, n_b) = self.tokens(texts)
        a_ends, b_ends = np.cumsum(a_bytes), np.cumsum(b_bytes)
        ends = np.intersect1d(a_ends, b_ends, assume_unique=True)
        a_group, b_group = np.searchsorted(ends, a_ends), np.searchsorted(ends, b_ends)
        in_a, in_b = np.bincount(a_group, minlength=len(ends)), np.bincount(b_group, minlength=len(ends))
        text_of = np.repeat(np.arange(len(texts)), n_a)[np.cumsum(in_a) - 1] if len(ends) else np.zeros(0, np.int64)
        n_groups = np.bincount(text_of, minlength=len(texts))
        n_links = np.zeros(len(texts), np.int64)
        np.add.at(n_links, text_of, in_a * in_b)
        described = self._described(a, b, a_group, b_group, in_a, in_b, n_a + n_b)
        rows = list(zip(n_a.tolist(), n_b.tolist(), n_groups.tolist(), n_links.tolist(), described))
        return rows, *self._pairs(a, b, a_group, in_a, in_b, text_of)

    def _described(self, a, b, a_group, b_group, in_a, in_b, tokens) -> list[str]:
        """The groups of each text as ``a1,a2|b1;a3|b2,b3``."""
        a_before, b_before = np.cumsum(in_a) - in_a, np.cumsum(in_b) - in_b
        order = np.empty(len(a) + len(b), np.int64)
        last_a, last_b = np.arange(len(a)) == (a_before + in_a - 1)[a_group], np.arange(len(b)) == (b_before + in_b - 1)[b_group]
        order[np.arange(len(a)) + b_before[a_group]] = a + last_a * self.size
        order[np.arange(len(b)) + (a_before + in_a)[b_group]] = b + last_b * (2 * self.size)
        data, ends = vocabulary.joined(self.written, order)
        cuts = ends[np.concatenate([[0], np.cumsum(tokens)])].tolist()
        return [str(data[a:max(a, b - 1)], "ascii") for a, b in zip(cuts, cuts[1:])]

    @staticmethod
    def _pairs(a, b, a_group, in_a, in_b, text_of) -> tuple[np.ndarray, np.ndarray]:
        a_first, b_first = np.cumsum(in_a) - in_a, np.cumsum(in_b) - in_b
        small = in_a * in_b <= SMALL_GROUP
        partners = np.where(small, in_b, 0)[a_group]  # each token of A takes all tokens of B in its group
        at = np.arange(partners.sum()) - np.repeat(np.cumsum(partners) - partners, partners)
        group = np.repeat(a_group, partners)
        keys = [_key(np.repeat(a, partners), b[b_first[group] + at], text_of[group])]
        times = [np.ones(len(keys[0]), np.int64)]
        for g in np.flatnonzero(~small):  # long groups: distinct ids first
            ids_a, times_a = np.unique(a[a_first[g]:a_first[g] + in_a[g]], return_counts=True)
            ids_b, times_b = np.unique(b[b_first[g]:b_first[g] + in_b[g]], return_counts=True)
            keys.append(_key(np.repeat(ids_a, len(ids_b)), np.tile(ids_b, len(ids_a)), text_of[g]))
            times.append(np.outer(times_a, times_b).ravel())
        return _summed(np.concatenate(keys), np.concatenate(times))


def _key(a, b, place):
    """A pair of ids and a document's place in its block, as one number that sorts by pair."""
    return (a << ID_BITS | b) << 16 | place


def _summed(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each key once, in order, with the sum of its ``times``."""
    order = np.argsort(keys, kind="stable")
    keys, times = keys[order], times[order]
    firsts = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[firsts], np.add.reduceat(times, firsts) if len(keys) else times


def pack(pairs: np.ndarray, places: np.ndarray, documents: int) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Each pair once, how many documents hold it, and which: two bytes for each place,
    or a bitmap over the block where that is shorter. ``pairs`` are in order."""
    firsts = np.flatnonzero(np.diff(pairs, prepend=-1))
    counts = np.diff(firsts, append=len(pairs))
    listed, width = places.astype("<u2").tobytes(), (documents + 7) // 8
    lengths, chunks, done = counts * 2, [], 0
    for i in np.flatnonzero(counts * 2 > width).tolist():
        first, end = firsts[i], firsts[i] + counts[i]
        bits = np.zeros(width * 8, bool)
        bits[places[first:end]] = True
        chunks += [listed[2 * done:2 * first], np.packbits(bits).tobytes()]
        lengths[i], done = width, end
    data = b"".join([*chunks, listed[2 * done:]])
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    held = pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(data)])
    return pairs[firsts], counts, held


def unpack(counts: np.ndarray, held: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and place of every document in packed bitmaps of ``counts`` documents."""
    data, ends = vocabulary.joined(held, np.arange(len(held)))
    lengths = np.diff(ends)
    listed = lengths == counts * 2
    raw = np.frombuffer(data, np.uint8, ends[-1])
    rows, places = [np.repeat(np.flatnonzero(listed), counts[listed])], [raw[np.repeat(listed, lengths)].view("<u2")]
    for i in np.flatnonzero(~listed).tolist():
        found = np.flatnonzero(np.unpackbits(raw[ends[i]:ends[i + 1]]))
        rows.append(np.full(len(found), i))
        places.append(found)
    return np.concatenate(rows), np.concatenate(places).astype(np.int64)


def _rows(schema: pa.Schema, n: int, **columns) -> pa.RecordBatch:
    """``n`` rows of ``schema``; columns that are not given are null, single values repeat."""
    def column(field: pa.Field) -> pa.Array:
        value = columns.get(field.name)
        if value is None or isinstance(value, int):
            return pa.array(np.full(n, value), field.type) if value is not None else pa.nulls(n, field.type)
        return value if isinstance(value, pa.Array) else pa.array(value, field.type)

    return pa.RecordBatch.from_arrays([column(f) for f in schema], schema=schema)


def _postings(schema: pa.Schema, block: int, found: list[tuple[np.ndarray, np.ndarray]], documents: int) -> Iterator[pa.RecordBatch]:
    """A block's inverted lists: those that count a document once in plane 0, then one plane
    for each binary digit of the repeats."""
    keys, times = _summed(*map(np.concatenate, zip(*found)))
    repeats = times - 1
    planes = [np.ones(len(keys), bool), *((repeats >> j & 1).astype(bool) for j in range(int(repeats.max(initial=0)).bit_length()))]
    for plane, held in enumerate(planes):
        pairs, counts, packed = pack(keys[held] >> 16, keys[held] & 0xFFFF, documents)
        yield _rows(schema, len(pairs), block=block, plane=plane, pair=pairs, documents=counts, held=packed)


def _indexed(ranks, model, schema: pa.Schema, digest: bool, block_documents: int, block_pairs: int):
    """Documents with their groups, and the inverted lists of each block of them."""
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, block, place, found = Aligner(ranks.value, model.value), TaskContext.get().partitionId() << 32, 0, []
        for batch in batches:
            ids, texts = batch.column(0), [t or "" for t in batch.column(1).to_pylist()]
            start = 0
            while start < len(texts):
                end, size = start, 0
                while end < len(texts) and size < SLICE_BYTES and place + end - start < block_documents:
                    size, end = size + len(texts[end]), end + 1
                rows, keys, times = aligner.align(texts[start:end])
                *numbers, groups = zip(*rows)
                if digest:
                    groups = [g and hashlib.sha256(g.encode()).hexdigest() for g in groups]
                yield _rows(schema, end - start, block=block, place=np.arange(place, place + end - start), id=ids[start:end],
                            groups=groups, **dict(zip(("n_a", "n_b", "n_groups", "n_links"), numbers)))
                found.append((keys + place, times))
                start, place = end, place + end - start
                if place >= block_documents or sum(len(k) for k, _ in found) >= block_pairs:
                    yield from _postings(schema, block, found, place)
                    block, place, found = block + 1, 0, []
        if found:
            yield from _postings(schema, block, found, place)

    return index


def _scored(documents: pa.Table, links: pa.Table) -> pa.Table:
    """What the inverted lists of one block return to its documents."""
    links = links.combine_chunks()
    rows, places = unpack(links["documents"].to_numpy(), links["held"].combine_chunks()) if links.num_rows else (np.zeros(0, np.int64),) * 2
    times = 1 << np.maximum(links["plane"].to_numpy().astype(np.int64) - 1, 0)
    at, scores = documents["place"].to_numpy(), []
    for score in (links["best"].to_numpy(), links["count"].to_numpy()):
        total = np.zeros(BLOCK_DOCUMENTS, np.int64)
        np.add.at(total, places, (times * score)[rows])
        scores.append(pa.array(total[at]))
    kept = documents.select(["id", "n_a", "n_b", "n_groups", "n_links"])
    return kept.append_column("n_best", scores[0]).append_column("count_sum", scores[1]).append_column("groups", documents["groups"])


def align(documents: DataFrame, ranks: dict[bytes, int], model: bytes, id_column: str = "doc_id", text_column: str = "text",
          digest: bool = False, block_documents: int = BLOCK_DOCUMENTS, block_pairs: int = BLOCK_PAIRS) -> DataFrame:
    """One row for each row of ``documents``: ``doc_id``, ``n_a`` and ``n_b`` tokens, ``n_groups``,
    ``n_links``, ``n_best``, ``count_sum`` and ``groups``.

    A is the byte-level vocabulary ``ranks``, which gets a space before the text, as B, the
    sentencepiece ``model``, adds one. A pair's count is the number of rows that hold it
    linked. ``n_best`` are the links whose pair has the highest count of its A id;
    ``count_sum`` adds the counts of all links. ``groups`` has the ids of A and B of each
    group as ``a1,a2|b1;a3|b2``; with ``digest``, the SHA-256 of that in hexadecimal.

    Null and empty texts have no tokens, nor have those that either vocabulary changes, as
    it happens with characters that it writes spaces with. Rows that repeat are documents
    of their own. Other columns are left alone.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    numbers = "n_a long, n_b long, n_groups long, n_links long"
    id_field = T.StructField("id", rows.schema["id"].dataType)
    indexed = T.StructType([id_field, *T.StructType.fromDDL(
        f"block long, place int, {numbers}, groups string, plane int, pair long, documents long, held binary")])
    result = T.StructType([id_field, *T.StructType.fromDDL(f"{numbers}, n_best long, count_sum long, groups string")])
    shared = spark.sparkContext.broadcast(ranks), spark.sparkContext.broadcast(model)
    folder = context.new_run_dir(spark, "alignment")  # read several times
    rows.mapInArrow(_indexed(*shared, to_arrow_schema(indexed), digest, block_documents, block_pairs), indexed).write.parquet(folder)

    def written() -> DataFrame:
        return spark.read.schema(indexed).parquet(folder)

    counts = written().where("plane = 0").groupBy("pair").agg(F.sum("documents").alias("count"))
    first = F.shiftright("pair", ID_BITS)
    highest = counts.groupBy(first.alias("first")).agg(F.max("count").alias("highest"))
    scores = (counts.withColumn("first", first).join(highest, "first")
              .select("pair", "count", (F.col("count") == F.col("highest")).cast("long").alias("best")))
    links = written().where("pair is not null").select("block", "pair", "plane", "documents", "held").join(scores, "pair")
    texts = written().where("place is not null").select("block", "place", "id", "n_a", "n_b", "n_groups", "n_links", "groups")
    scored = texts.groupBy("block").cogroup(links.drop("pair").groupBy("block")).applyInArrow(_scored, result)
    return scored.withColumnRenamed("id", "doc_id")
