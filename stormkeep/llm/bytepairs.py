"""Byte-level BPE: texts to token ids, and ids back to bytes.

Texts are cut into words. Each distinct word of the whole corpus is encoded once,
its ids are joined back to where it stands, and the ids of a text are put together
by position.

A common word stands in a text a million times over, so places are not shuffled
one by one: texts are taken in blocks, and a block lists each of its distinct words
once and writes its texts as numbers in that list. The list is dealt into buckets by
the words' hashes. A bucket brings equal words of all blocks together; their ids go
back to the blocks, and what meets in a task then is one block.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stormkeep import context
from stormkeep.llm import vocabulary

BLOCK_WORDS = 400_000  # distinct words at which a block of texts ends
BLOCK_PLACES = 4_000_000  # words at which it ends, distinct or not
TEXTS = 500  # texts put together at once
ONE_PIECE = r"(?s:.+)"  # a word is encoded whole

BLOCK_BITS = 16  # a block's number is its task's number and its place among the task's blocks
CUT = ["block", "id", "places", "bucket", "words", "lengths", "slots"]


def _packed(numbers: np.ndarray) -> bytes:
    """Whole numbers from 0 on, compressed: first all their lowest bytes, then all the next."""
    return zstandard.compress(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 3)


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()


def _shares(words: list[str], buckets: int) -> Iterator[tuple[int, bytes, bytes, bytes]]:
    """A block's words dealt by hash: bucket, the words end to end, their lengths, the steps between their slots."""
    dealt = np.fromiter((zlib.crc32(w.encode()) % buckets for w in words), np.int64, len(words))
    order = np.argsort(dealt, kind="stable")
    starts = np.flatnonzero(np.diff(dealt[order], prepend=-1))
    for slots in np.split(order, starts[1:]):
        share = [words[slot] for slot in slots]
        lengths = np.fromiter(map(len, share), np.int64, len(share))
        yield (int(dealt[slots[0]]), zstandard.compress("".join(share).encode(), 3), _packed(lengths),
               _packed(np.diff(slots, prepend=0)))


def _blocks(split, buckets: int, block_words: int, block_places: int):
    """Texts as numbers in their block's list of words; the list follows in rows of its own, one a bucket."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, partition, number = split.function(), TaskContext.get().partitionId() << BLOCK_BITS, 0
        words: dict[str, int] = {}
        places, id_type = 0, None

        def texts(ids, packed):
            nothing = [pa.nulls(len(packed), kind) for kind in (pa.int32(), pa.binary(), pa.binary(), pa.binary())]
            return pa.RecordBatch.from_arrays([pa.array([partition + number] * len(packed), pa.int64()), ids,
                                               pa.array(packed, pa.binary()), *nothing], CUT)

        def listed():
            dealt, *packed = zip(*_shares(list(words), buckets))
            return pa.RecordBatch.from_arrays([pa.array([partition + number] * len(dealt), pa.int64()), pa.nulls(len(dealt), id_type),
                                               pa.nulls(len(dealt), pa.binary()), pa.array(dealt, pa.int32()),
                                               *(pa.array(column, pa.binary()) for column in packed)], CUT)

        for batch in batches:
            first, packed, id_type = 0, [], batch.schema.field(0).type
            for text in batch.column(1):
                found = find(text.as_py() or "")
                numbers = np.fromiter((words.setdefault(w, len(words)) for w in found), np.int32, len(found))
                packed.append(_packed(numbers))
                places += len(found)
                if len(words) >= block_words or places >= block_places:
                    yield texts(batch.column(0)[first:first + len(packed)], packed)
                    yield listed()
                    first, packed, words, places, number = first + len(packed), [], {}, 0, number + 1
            if packed:
                yield texts(batch.column(0)[first:], packed)
        if words:
            yield listed()

    return cut


def _encoder(ranks):
    """The ids of each block's words, from rows that come in order of their buckets."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole, last = vocabulary.encoding(ranks.value, ONE_PIECE), None
        known: dict[str, list[int]] = {}  # words of one bucket: each distinct word is encoded once
        for batch in batches:
            for bucket, block, words, lengths, slots in zip(*(column.to_pylist() for column in batch.columns)):
                if bucket != last:
                    last, known = bucket, {}
                text, ends = zstandard.decompress(words).decode(), np.cumsum(_unpacked(lengths)).tolist()
                found = []
                for start, end in zip([0, *ends], ends):
                    word = text[start:end]
                    ids = known.get(word)
                    if ids is None:
                        ids = known[word] = whole.encode_ordinary(word)
                    found.append(ids)
                counts = np.fromiter(map(len, found), np.int64, len(found))
                flat = np.fromiter(chain.from_iterable(found), np.int64, int(counts.sum()))
                columns = [pa.array([value], pa.binary()) for value in (slots, _packed(counts), _packed(flat))]
                yield pa.RecordBatch.from_arrays([pa.array([block], pa.int64()), *columns], ["block", "slots", "counts", "ids"])

    return encode


def _assemble(texts: pa.Table, words: pa.Table) -> pa.Table:
    """The ids of each text of one block, from the ids of the block's words."""
    if words.num_rows:
        slots = np.concatenate([np.cumsum(_unpacked(p)) for p in words["slots"].to_pylist()])
        counts, ids = (np.concatenate([_unpacked(p) for p in words[c].to_pylist()]) for c in ("counts", "ids"))
        lists = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32), ids.view(np.int32))
        at = np.empty(len(slots), np.int32)
        at[slots] = np.arange(len(slots), dtype=np.int32)
    batches = []
    for batch in texts.select(["id", "places"]).to_batches(max_chunksize=TEXTS):
        found = [_unpacked(places) for places in batch["places"].to_pylist()]
        ends, ids = np.zeros(1, np.int32), pa.array([], pa.int32())
        if words.num_rows:
            taken = lists.take(pa.array(at[np.concatenate(found)]))
            ends, ids = taken.offsets.to_numpy(), taken.flatten()
        cuts = ends[np.concatenate([[0], np.cumsum([len(f) for f in found])]).astype(np.int64)]
        batches.append(pa.RecordBatch.from_arrays([batch["id"], pa.ListArray.from_arrays(cuts, ids)], ["id", "ids"]))
    return pa.Table.from_batches(batches)


def encode(documents: DataFrame, ranks: dict[bytes, int], id_column: str = "doc_id", text_column: str = "text",
           block_words: int = BLOCK_WORDS, block_places: int = BLOCK_PLACES) -> DataFrame:
    """``doc_id`` and ``ids``, one row for each row of ``documents``.

    ``ranks`` are a vocabulary's tokens and ids; every task holds them. Null and empty
    texts have no ids. Names of special tokens inside a text are ordinary text. Rows
    that repeat are encoded alike; other columns are left alone.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    id_field = T.StructField("id", rows.schema["id"].dataType)
    kinds = [T.LongType(), id_field.dataType, T.BinaryType(), T.IntegerType(), T.BinaryType(), T.BinaryType(), T.BinaryType()]
    cut = T.StructType([T.StructField(name, kind) for name, kind in zip(CUT, kinds)])
    buckets = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = rows.mapInArrow(_blocks(vocabulary.Splitter(), buckets, block_words, block_places), cut)
    blocks = _in_buckets(cuts)  # read twice, as a second cut could differ
    words = blocks.where("bucket is not null").select("bucket", "block", "words", "lengths", "slots")
    words = words.repartition("bucket").sortWithinPartitions("bucket")
    known = words.mapInArrow(_encoder(spark.sparkContext.broadcast(ranks)), "block long, slots binary, counts binary, ids binary")
    texts = blocks.where("places is not null").select(F.col("block").alias("of"), "id", "places")
    whole = texts.groupBy("of").cogroup(known.groupBy("block")).applyInArrow(
        _assemble, T.StructType([id_field, T.StructField("ids", T.ArrayType(T.IntegerType()))]))
    return whole.withColumnRenamed("id", "doc_id")


def _in_buckets(cuts: DataFrame) -> DataFrame:
    """``cuts``, written in buckets of blocks, so that texts need not move to meet their words."""
    spark, folder = cuts.sparkSession, context.new_run_dir(cuts.sparkSession, "words")
    name = f"words_{uuid.uuid4().hex}"  # Spark keeps buckets for tables only
    (cuts.write.bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), "block")
     .option("path", folder).option("compression", "zstd").saveAsTable(name))
    written = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # the files stay
    return written


def decode(encoded: DataFrame, ranks: dict[bytes, int], ids_column: str = "ids", bytes_column: str = "decoded") -> DataFrame:
    """``encoded`` with one more column: the bytes that its ids stand for.

    The vocabulary's table of ids and bytes is joined in every task. Null ids give no
    bytes; an id outside the vocabulary is an error. A column of the same name is replaced.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary.token_bytes(ranks))
    kept = [c for c in encoded.columns if c != bytes_column]
    schema = T.StructType([encoded.schema[c] for c in kept] + [T.StructField(bytes_column, T.BinaryType())])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(start, TEXTS) for whole in batches for start in range(0, whole.num_rows, TEXTS)):
            ids = batch.column(kept.index(ids_column))
            data, ends = vocabulary.joined(shared.value, ids.flatten().to_numpy(zero_copy_only=False))
            cuts = ends[np.concatenate([[0], np.cumsum(ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))])].tolist()
            column = pa.array([bytes(data[a:b]) for a, b in zip(cuts, cuts[1:])], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, column], [*kept, bytes_column])

    return encoded.select(kept).mapInArrow(join, schema)
