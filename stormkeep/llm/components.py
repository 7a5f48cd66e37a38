"""Connected components of a link table, by repeated contraction.

Every round maps each node to the smallest node next to it (or to itself) and
replaces the ends of all links by what they map to. Links within one node
vanish; what is left is a smaller graph with the same components. Even rounds
compare node ids, which folds a star in one round; odd rounds compare hashes
that change from round to round, which shrinks any graph by a constant share,
long chains too. A node with very many links is only ever the key of a
partial aggregate or of a join that adaptive execution can split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormkeep import context


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node``, ``component`` for every node that has a link to another one.

    Two nodes have the same ``component`` (one of the nodes) if and only if a
    chain of links joins them. Loops, repeated links and links with a null end
    change nothing; an empty table gives an empty result.
    """
    ends = links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b").distinct()
    ends = context.cut_lineage(ends)
    found = None
    turn = 0
    while not ends.isEmpty():
        order = F.col("next") if turn % 2 == 0 else F.xxhash64("next", F.lit(turn))
        both = ends.union(ends.select("b", "a")).toDF("node", "next")
        near = both.union(ends.selectExpr("a", "a")).union(ends.selectExpr("b", "b"))
        target = context.cut_lineage(
            near.groupBy("node").agg(F.min(F.struct(order.alias("rank"), "next")).alias("least"))
            .select("node", F.col("least.next").alias("target")))
        if found is None:
            found = target.withColumnRenamed("target", "component")
        else:
            found = (found.join(target, found.component == target.node, "left")
                     .select(found.node, F.coalesce("target", "component").alias("component")))
        to_a, to_b = target.toDF("a", "new_a"), target.toDF("b", "new_b")
        ends = context.cut_lineage(
            ends.join(to_a, "a").join(to_b, "b").where("new_a <> new_b")
            .select(F.col("new_a").alias("a"), F.col("new_b").alias("b")).distinct())
        turn += 1
    return ends.toDF("node", "component") if found is None else found
