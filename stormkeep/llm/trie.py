"""The trie of conversations that begin alike, with totals over its subtrees.

A node is a distinct sequence of first turns. Turns are sorted by conversation and
place and cut into even ranges, also within a long conversation; every range hashes
its sequences, and what a conversation brings from earlier ranges is added after.

Totals rise by time-forward processing. Nodes are sorted by Spark in reverse level
order; each sends its totals to its parent, through a queue that is ordered as the
nodes are and that spills. A shard is a subtree with at most ``SHARD`` conversations.
Roots of shards send to the nodes above them, which form shards of the next level,
each of at most ``SHARD`` shards of the one below, until the root is reached. What
only one conversation reaches is a path, so its totals are known.
"""

from __future__ import annotations

import hashlib
import heapq
import os
import pickle
import tempfile
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormkeep import context

SHARD = 1_000
ROOT = bytes(16)
QUEUED = 500_000  # messages that a task keeps in memory
CHUNK = 5_000  # ids that are listed together before they are hashed

# Hashes of sequences are polynomials over a prime field, so that parts can be put together.
PRIME, BASES = (1 << 61) - 1, (0x123456789ABCDEF, 0xFEDCBA98765432)

STEP = "part int, conv_id long, depth long, node binary, parent binary, words long"


def _extend(state: tuple[int, int], turn: tuple[int, int]) -> tuple[int, int]:
    return (state[0] * BASES[0] + turn[0]) % PRIME, (state[1] * BASES[1] + turn[1]) % PRIME


def _key(state: tuple[int, int]) -> bytes:
    return state[0].to_bytes(8, "big") + state[1].to_bytes(8, "big")


def _state(key: bytes) -> tuple[int, int]:
    return int.from_bytes(key[:8], "big"), int.from_bytes(key[8:], "big")


def _sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every turn of one range with the sequences that end at it and before it, as far as
    they lie in the range."""
    part, last, depth, state = TaskContext.get().partitionId(), None, 0, (0, 0)
    for batch in batches:
        depths, nodes, parents = [], [], []
        ids, *turns, words = (column.to_pylist() for column in batch.columns)
        for conversation, *turn in zip(ids, *turns):
            if conversation != last:
                last, depth, state = conversation, 0, (0, 0)
            parents.append(_key(state))
            depth, state = depth + 1, _extend(state, turn)
            depths.append(depth)
            nodes.append(_key(state))
        yield pa.RecordBatch.from_arrays([pa.array([part] * len(ids), pa.int32()), pa.array(ids, pa.int64()), pa.array(depths, pa.int64()),
                                          pa.array(nodes, pa.binary()), pa.array(parents, pa.binary()), pa.array(words, pa.int64())],
                                         ["part", "conv_id", "depth", "node", "parent", "words"])


def _carried(ranges: list) -> dict[int, tuple[int, int, tuple[int, int]]]:
    """For each range that begins within a conversation: which one, how many of its turns
    lie in earlier ranges, and their hash. ``ranges`` are in order."""
    carried, last, depth, state = {}, None, 0, (0, 0)
    for r in ranges:
        before = (depth, state) if r.first == last else (0, (0, 0))
        if r.first == last:
            carried[r.part] = (last, *before)
        last, depth, state = r.last.conv_id, r.last.depth, _state(r.last.node)
        if r.first == last:  # the whole range belongs to one conversation
            state, depth = _appended(before[1], depth, state), before[0] + depth
    return carried


def _appended(before: tuple[int, int], length: int, state: tuple[int, int]) -> tuple[int, int]:
    """The hash of a sequence put before another of the given length."""
    return tuple((b * pow(base, length, PRIME) + s) % PRIME for b, base, s in zip(before, BASES, state))


def steps(turns: DataFrame) -> DataFrame:
    """Each turn as ``conv_id``, ``depth`` from 1, ``node``, ``parent`` and ``words`` of its text.

    Turns are taken in the order of ``turn``, null first; equal ones in an order of their own
    that reruns repeat. A null role or text is an empty one.
    """
    spark, folder = turns.sparkSession, context.new_run_dir(turns.sparkSession, "turns")
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    hashed = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", F.xxhash64(role, text).alias("a"),
                          F.xxhash64(text, F.lit(1), role).alias("b"), F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"))
    order = ["conv_id", F.col("turn").asc_nulls_first(), "a", "b"]
    (hashed.where("conv_id is not null").repartitionByRange(*order).sortWithinPartitions(*order)
     .select("conv_id", "a", "b", "words").mapInArrow(_sequences, STEP).write.parquet(folder))
    written = spark.read.schema(STEP).parquet(folder)
    here = F.struct("conv_id", "depth", "node")
    ranges = written.groupBy("part").agg(F.min("conv_id").alias("first"), F.max(here).alias("last")).orderBy("part")
    carried = _carried(ranges.collect())  # a row for each range

    def complete(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            for row in rows:
                conversation, depth, state = carried.get(row["part"], (None, 0, None))
                if row["conv_id"] == conversation:
                    for name, length in (("parent", row["depth"] - 1), ("node", row["depth"])):
                        row[name] = _key(_appended(state, length, _state(row[name])))
                    row["depth"] += depth
            yield pa.RecordBatch.from_pylist(rows, batch.schema)

    return written.mapInArrow(complete, STEP).drop("part")


class Messages:
    """A queue of messages in the order of their keys, spilled to the task's own disk.

    Keys that are put in never lie before those already taken out.
    """

    def __init__(self, limit: int = QUEUED):
        self.limit, self.heap, self.runs = limit, [], []

    def put(self, key: tuple, value: tuple) -> None:
        heapq.heappush(self.heap, (key, value))
        if len(self.heap) > self.limit:
            # Only this task reads the file; a task that runs again starts anew.
            file = tempfile.TemporaryFile(dir=os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0] or None)
            for item in sorted(self.heap):
                pickle.dump(item, file)
            file.seek(0)
            self.heap = []
            self._next(file)

    def _next(self, file) -> None:
        try:
            heapq.heappush(self.runs, (pickle.load(file), id(file), file))
        except EOFError:
            file.close()

    def take(self, key: tuple) -> Iterator[tuple]:
        """The values under ``key``."""
        while self.heap and self.heap[0][0] == key:
            yield heapq.heappop(self.heap)[1]
        while self.runs and self.runs[0][0][0] == key:
            (_, value), _, file = heapq.heappop(self.runs)
            yield value
            self._next(file)


TOTALS = ("n_children", "n_leaves", "saved_tokens", "n_convs")
SENT = "node binary, parent binary, is_top boolean, n_convs long, n_children long, n_leaves long, saved_tokens long"


def _forward(queued: int):
    """Totals of nodes that come shard by shard, deepest first."""
    def process(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        messages = Messages(queued)
        for batch in batches:
            rows = []
            for n in batch.to_pylist():
                received = [tuple(n[f"from_{t}"] for t in TOTALS), *messages.take((n["shard"], -n["depth"], n["node"]))]
                children, leaves, saved, convs = map(sum, zip(*received))
                alone = n["n_convs"] - convs - n["n_ends"]  # conversations that go on by themselves
                children, leaves, saved = children + alone, leaves + alone, saved + (n["n_convs"] - 1) * n["words"]
                leaves, top = leaves if children else 1, n["node"] == n["shard"]
                rows.append((n["node"], n["parent"], top, n["n_convs"], children, leaves, saved))
                if not top:
                    messages.put((n["shard"], 1 - n["depth"], n["parent"]), (1, leaves, saved, n["n_convs"]))
            names = [c.split()[0] for c in SENT.split(", ")]
            types = [pa.binary(), pa.binary(), pa.bool_(), *[pa.int64()] * 4]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names)

    return process


def _totals(shared: DataFrame, levels: int, queued: int) -> DataFrame:
    """Totals of the nodes that several conversations share, level after level of shards."""
    done = []
    for level in range(levels):
        nodes = shared.where(F.col("level") == level)
        if done:
            sent = reduce(DataFrame.unionByName, done).where("is_top").groupBy(F.col("parent").alias("node")).agg(
                F.count("*").alias("from_n_children"), *[F.sum(t).alias(f"from_{t}") for t in TOTALS[1:]])
            nodes = nodes.join(sent, "node", "left").fillna(0, [f"from_{t}" for t in TOTALS])
        else:
            nodes = nodes.withColumns({f"from_{t}": F.lit(0).cast("long") for t in TOTALS})
        order = ["shard", F.col("depth").desc(), "node"]
        done.append(context.cut_lineage(nodes.repartition("shard").sortWithinPartitions(*order).mapInArrow(_forward(queued), SENT)))
    return reduce(DataFrame.unionByName, done)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard: int = SHARD,
                queued: int = QUEUED) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and where each conversation ends.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text`` (see ``steps``);
    ``conversations`` may name more ``conv_id``, which have no turns and end at the root.
    Without any conversation there are no nodes. Rows without ``conv_id`` are left out.

    Nodes: ``node`` and ``parent`` (keys), ``conv_id`` (the smallest that passes the node),
    ``depth``, ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` and ``saved_tokens``: over the
    subtree, the words that need not be read again as conversations share them. Ends:
    ``conv_id`` and ``node``.
    """
    taken = steps(turns)
    ids = taken.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.select(F.col("conv_id").cast("long")).where("conv_id is not null"))
    roots = ids.distinct().select("conv_id", F.lit(0).cast("long").alias("depth"), F.lit(ROOT).alias("node"),
                                  F.lit(None).cast("binary").alias("parent"), F.lit(0).cast("long").alias("words"))
    paths = context.cut_lineage(taken.unionByName(roots))  # read four times below
    nodes = context.cut_lineage(paths.groupBy("node").agg(
        *[F.min(c).alias(c) for c in ("conv_id", "depth", "parent", "words")], F.count("*").alias("n_convs")))

    # A level holds the nodes with more conversations than the bound below and no more than its own.
    most, bounds = nodes.agg(F.max("n_convs")).first()[0] or 0, [shard]
    while bounds[-1] < most:
        bounds.append(bounds[-1] * shard)
    crowded = nodes.where(F.col("n_convs") > shard)
    passed = paths.join(context.broadcast_if_small(crowded.select("node", "n_convs")), "node", "left")
    here, few = F.struct("depth", "node"), F.coalesce("n_convs", F.lit(0))
    by_conversation = context.cut_lineage(passed.groupBy("conv_id").agg(
        F.max(here)["node"].alias("end"), F.array(*[F.min(F.when(few <= b, here))["node"] for b in bounds]).alias("shards")))
    ends = by_conversation.select("conv_id", F.col("end").alias("node"))

    level = F.size(F.filter(F.array(*[F.lit(b) for b in bounds]), lambda b: b < F.col("n_convs")))
    ended = nodes.join(ends.groupBy("node").agg(F.count("*").alias("n_ends")), "node", "left").fillna(0, ["n_ends"])
    shared = (ended.where("n_convs > 1").withColumn("level", level).join(by_conversation, "conv_id")
              .withColumn("shard", F.get("shards", "level")).drop("shards", "end"))
    totals = _totals(context.cut_lineage(shared), len(bounds), queued).select("node", *TOTALS[:3])
    alone = ended.where("n_convs = 1").select("node", (1 - F.col("n_ends")).alias("n_children"), F.lit(1).cast("long").alias("n_leaves"),
                                              F.lit(0).cast("long").alias("saved_tokens"))
    return _with_parents(nodes, crowded).join(totals.unionByName(alone), "node").drop("words"), ends


def _with_parents(nodes: DataFrame, crowded: DataFrame) -> DataFrame:
    """``nodes`` with ``parent_conv_id``. Only nodes that many conversations pass can have many
    children, so they are joined apart."""
    def named(parents: DataFrame) -> DataFrame:
        return parents.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))

    many = context.broadcast_if_small(named(crowded))
    return (nodes.join(many, "parent")
            .unionByName(nodes.where("parent is not null").join(many, "parent", "left_anti").join(named(nodes), "parent"))
            .unionByName(nodes.where("parent is null").withColumn("parent_conv_id", F.lit(None).cast("long"))))


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ids that follow each other at one node, as comma-joined lists of at most ``CHUNK``."""
    schema = pa.schema({"node": pa.binary(), "first": pa.int64(), "ids": pa.string()})
    for batch in batches:
        rows, last = [], None
        for node, conversation in zip(*(c.to_pylist() for c in batch.columns)):
            if node != last or len(rows[-1][1]) >= CHUNK:
                rows.append((node, []))
            rows[-1][1].append(conversation)
            last = node
        yield pa.RecordBatch.from_pylist([{"node": n, "first": ids[0], "ids": ",".join(map(str, ids))} for n, ids in rows], schema)


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    last, digest = None, None

    def rows(done):
        return pa.RecordBatch.from_pylist([{"node": n, "sha256": d.hexdigest()} for n, d in done],
                                          pa.schema({"node": pa.binary(), "sha256": pa.string()}))

    for batch in batches:
        done = []
        for node, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
            if node == last:
                digest.update(f",{ids}".encode())
                continue
            if last is not None:
                done.append((last, digest))
            last, digest = node, hashlib.sha256(ids.encode())
        yield rows(done)
    if last is not None:
        yield rows([(last, digest)])


def digests(ends: DataFrame) -> DataFrame:
    """``node`` and ``sha256`` of the ids of conversations that end there, ascending and joined
    by commas. Lists are made in ranges of the ids; a node's lists are then hashed in order."""
    lists = ends.select("node", "conv_id").repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
    lists = lists.mapInArrow(_listed, "node binary, first long, ids string")
    return lists.repartition("node").sortWithinPartitions("node", "first").drop("first").mapInArrow(_hashed, "node binary, sha256 string")
