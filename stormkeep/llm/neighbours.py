"""Approximate nearest neighbours on a graph built by neighbour descent.

A neighbour of a neighbour is likely to be a neighbour. The graph starts from
vectors thrown together at random. In each round a join brings the vectors of
all nodes linked to a node together; they are compared with each other, and each
keeps the nearest it has met. A query walks the graph greedily: it looks at the
links of the nearest nodes found so far until none of them is new.

Equal vectors are one node, so a vector that very many rows share costs no more
than any other. Graph and search compare the vectors themselves, so tight groups and
vectors of very different lengths are told apart as well as any others.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stormkeep import context

LINKS = 16  # nearest nodes that a node keeps
ROUNDS = 7  # of neighbour descent
GROUP = 48  # nodes compared with each other at once
MET = 6  # nearest nodes that a node takes along from one comparison
BEAM = 400  # nearest nodes that a query keeps while it walks
MAX_STEPS = 20  # of a walk; it ends before if nothing is new
BUCKET_NODES = 2_000  # nodes whose rows one task handles at a time


def _valid(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """Rows with an id and a vector of finite components, not all zero, of the usual length."""
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where("id is not null and vector is not null").where(finite & F.exists("vector", lambda x: x != 0))
    usual = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    return rows.where(F.size("vector") == (usual[0].n if usual else 0))


def _coded(vector: Column, kind: str) -> Column:
    """The components as bytes of the numpy type ``kind``."""
    @F.pandas_udf("binary")
    def of(batch: pd.Series) -> pd.Series:
        return pd.Series([v.astype(kind).tobytes() for v in batch], dtype=object)

    return of(vector)


def _matrix(codes: pd.Series, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(codes), kind).reshape(len(codes), -1).astype(np.float64)


def _nearest(rows: pd.DataFrame, keep: int) -> pd.DataFrame:
    """The ``keep`` nearest of each node, each once."""
    rows = rows.sort_values(["node", "distance", "near"]).drop_duplicates(["node", "near"])
    return rows[rows.groupby("node").cumcount() < keep]


def _compare(rows: pd.DataFrame, kind: str) -> pd.DataFrame:
    """Compare the members of each centre; for each, the nearest it meets."""
    rows = rows.sort_values(["centre", "member"])
    members, codes = rows["member"].to_numpy(), _matrix(rows["code"], kind)
    starts = np.flatnonzero(np.diff(rows["centre"].to_numpy(), prepend=-1 - rows["centre"].iloc[0]))
    nodes, near, distances = [], [], []
    for start, end in zip(starts, [*starts[1:], len(rows)]):
        for at in range(start, end, GROUP):  # a node that very many link to is met in parts
            here, ids = codes[at:min(end, at + GROUP)], members[at:min(end, at + GROUP)]
            if len(ids) < 2:
                continue
            here = here - here[0]  # small differences of long vectors would be lost in their squares
            norms = (here * here).sum(axis=1)
            apart = norms[:, None] + norms - 2 * here @ here.T
            np.fill_diagonal(apart, np.inf)
            n = min(MET, len(ids) - 1)
            best = np.argpartition(apart, n - 1, axis=1)[:, :n]
            nodes.append(np.repeat(ids, n))
            near.append(ids[best].ravel())
            distances.append(np.take_along_axis(apart, best, 1).ravel())
    if not nodes:
        return pd.DataFrame({"node": [], "near": [], "distance": []})
    return _nearest(pd.DataFrame({"node": np.concatenate(nodes), "near": np.concatenate(near),
                                  "distance": np.concatenate(distances)}), LINKS)


def _bucket(column: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(buckets)).alias("bucket")


def neighbour_graph(nodes: DataFrame, count: int, kind: str, rounds: int = ROUNDS) -> DataFrame:
    """``node``, ``near``, ``distance``: for each of the ``count`` nodes the nearest found.

    ``nodes`` has ``node`` and ``code``, the vector as bytes of the numpy type ``kind``.
    """
    schema, buckets = "node long, near long, distance float", 1 + count // BUCKET_NODES
    groups = 1 + count // GROUP
    links = nodes.select(F.explode(F.transform(F.sequence(F.lit(1), F.lit(3)), lambda i: F.pmod(F.xxhash64("node", i), F.lit(groups)) * 3 + i))
                         .alias("centre"), F.col("node").alias("member"))
    graph = None
    for _ in range(rounds):
        met = (links.join(nodes.withColumnRenamed("node", "member"), "member")
               .groupBy(_bucket("centre", buckets)).applyInPandas(lambda rows: _compare(rows, kind), schema))
        best = (met if graph is None else graph.union(met)).groupBy(_bucket("node", buckets))
        graph = context.cut_lineage(best.applyInPandas(lambda rows: _nearest(rows, LINKS), schema))
        links = both_ways(graph).toDF("centre", "member")
    return graph


def both_ways(graph: DataFrame) -> DataFrame:
    """All links of the graph as ``node``, ``near``, in both directions, each once."""
    return graph.select("node", "near").union(graph.select("near", "node")).distinct()


def _distances(nodes: pd.DataFrame, asked: pd.DataFrame, kind: str) -> pd.DataFrame:
    """Distances from the queries to the nodes that they ask for, all of one bucket."""
    places, codes = pd.Index(nodes["node"]), _matrix(nodes["code"], kind) if len(nodes) else None
    found = []
    for query, code, wanted in zip(asked["query"], asked["code"], asked["wanted"]):
        apart = codes[places.get_indexer(wanted)] - np.frombuffer(code, kind).astype(np.float64)
        found.append(pd.DataFrame({"query": query, "node": wanted, "distance": (apart * apart).sum(axis=1), "seen": False}))
    return pd.concat(found) if found else pd.DataFrame({"query": [], "node": [], "distance": [], "seen": []})


def walk(queries: DataFrame, nodes: DataFrame, graph: DataFrame, count: int, kind: str, beam: int = BEAM) -> DataFrame:
    """``query``, ``node``, ``distance`` of the nearest nodes that greedy search finds.

    ``queries`` has ``query``, the ``node`` of the graph where it starts, and its ``code``.
    """
    links, buckets = context.cut_lineage(both_ways(graph)), 1 + count // BUCKET_NODES
    held = queries.select("query", "node", F.lit(0.0).alias("distance"), F.lit(False).alias("seen"))
    nearest = Window.partitionBy("query").orderBy("distance", "node")
    for _ in range(MAX_STEPS):
        fresh = held.where(~F.col("seen"))
        if fresh.isEmpty():
            break
        wanted = fresh.select("query", "node").join(links, "node").select("query", F.col("near").alias("node")).distinct()
        wanted = wanted.join(held.select("query", "node"), ["query", "node"], "left_anti")
        asked = (wanted.groupBy("query", _bucket("node", buckets)).agg(F.collect_list("node").alias("wanted"))
                 .join(queries.select("query", "code"), "query"))
        met = (nodes.groupBy(_bucket("node", buckets)).cogroup(asked.groupBy("bucket"))
               .applyInPandas(lambda here, wants: _distances(here, wants, kind), "query long, node long, distance double, seen boolean"))
        held = held.withColumn("seen", F.lit(True)).union(met).withColumn("place", F.row_number().over(nearest))
        held = context.cut_lineage(held.where(F.col("place") <= beam).drop("place"))
    return held.drop("seen")


def search(vectors: DataFrame, is_query: Column, k: int = 10, beam: int = BEAM, id_column: str = "vec_id",
           vector_column: str = "embedding") -> DataFrame:
    """``query_id``, ``rank``, ``vec_id``, ``score``: the ``k`` nearest other rows found for each query.

    Queries are the rows of ``vectors`` for which ``is_query`` holds; all rows are
    searched. ``score`` is the Euclidean distance in double precision; ties go to the
    smaller id. Rows without an id, and vectors that are null, all zero, of unusual
    length or hold a null or non-finite component, take no part. A query has fewer
    than ``k`` rows where there are fewer others. Rows that repeat an id count once.
    """
    rows = _valid(vectors, id_column, vector_column)
    chosen = vectors.where(is_query).select(F.col(id_column).cast("long").alias("id")).distinct()
    distinct = context.cut_lineage(rows.groupBy("vector").agg(F.min("id").alias("node")))
    count = distinct.count()
    kind = "<f4" if vectors.schema[vector_column].dataType.elementType == T.FloatType() else "<f8"
    nodes = context.cut_lineage(distinct.select("node", _coded(F.col("vector"), kind).alias("code")))
    graph = neighbour_graph(nodes, count, kind)
    places = context.cut_lineage(rows.join(distinct, "vector").select("id", "node").distinct())
    queries = places.join(chosen, "id").select(F.col("id").alias("query"), "node").join(nodes, "node")
    queries = context.cut_lineage(queries)
    found = walk(queries, nodes, graph, count, kind, beam)
    # Each node has another row than the query's, but for its own: k + 1 nodes hold the k nearest rows. Some more
    # are taken, since sums in another order may differ in their last digit.
    near = found.withColumn("place", F.row_number().over(Window.partitionBy("query").orderBy("distance", "node")))
    near = near.where(F.col("place") <= 4 * k + 10)
    first = Window.partitionBy("node").orderBy("id")
    members = places.withColumn("place", F.row_number().over(first)).where(F.col("place") <= k + 1).select("node", "id")
    own = queries.join(distinct, "node").select("query", F.col("vector").alias("own"))
    apart = F.sqrt(F.aggregate(F.zip_with("own", "vector", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda a, b: a + b))
    scored = near.select("query", "node").join(distinct, "node").join(own, "query").select("query", "node", apart.alias("score"))
    ranked = scored.join(members, "node").where("id <> query").withColumn(
        "rank", F.row_number().over(Window.partitionBy("query").orderBy("score", "id")))
    return ranked.where(F.col("rank") <= k).select(F.col("query").alias("query_id"), "rank", F.col("id").alias("vec_id"), "score")
