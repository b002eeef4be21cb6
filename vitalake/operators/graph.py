"""Connected components of a graph given as edges, and records linked by shared identifier values.

Each round contracts the graph: every node joins the neighbour (or itself)
that comes first in a random order drawn anew for the round, and the edges
are rewritten between the nodes that others joined.  Every component loses
nodes in every round, about two thirds of them on a long chain, so the
rounds grow with the logarithm of the longest chain and the tables shrink
geometrically.  There is no limit on rounds.  A node with a huge number of
edges is reduced by partial aggregation and its joins can be split, and each
round's table is written to the shared checkpoint folder, so a lost executor
costs only the round under way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalake.session import saved


def _drawn(node: str, turn: int) -> Column:
    """The node with its place in the random order of this round in front."""
    return F.struct(F.xxhash64(F.lit(turn), F.col(node)).alias("place"), F.col(node).alias("node"))


def components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every node of an edge; component is the smallest node it is connected to.

    Edges may repeat, run in either direction or join a node to itself; edges
    with a null end are ignored.
    """
    ends = edges.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a is not null and b is not null")
    graph = saved(ends.unionByName(ends.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    joined: list[DataFrame] = []
    while not graph.isEmpty():
        turn = len(joined)
        first = F.least(_drawn("a", turn), F.min(_drawn("b", turn)))["node"]
        step = saved(graph.groupBy("a").agg(first.alias("to")))
        joined.append(step)
        graph = saved(graph.join(step, "a").select(F.col("to").alias("a"), "b")
                      .join(step.select(F.col("a").alias("b"), F.col("to").alias("to_b")), "b")
                      .select("a", F.col("to_b").alias("b")).where("a <> b").distinct())
    if not joined:
        return graph.select(F.col("a").alias("node"), F.col("b").alias("component"))
    labels = joined.pop()
    while joined:
        later = labels.select(F.col("a").alias("to"), F.col("to").alias("last"))
        labels = joined.pop().join(later, "to", "left").select("a", F.coalesce("last", "to").alias("to"))
    labels = saved(labels)
    smallest = labels.groupBy("to").agg(F.min("a").alias("component"))
    return labels.join(smallest, "to").select(F.col("a").alias("node"), "component")


def shared_value_edges(holders: DataFrame, node: str, value: str) -> DataFrame:
    """``(a, b)``: each holder of a value that several nodes hold, with the smallest of them."""
    pairs = holders.select(F.col(node).alias("a"), F.col(value).alias("value"))
    held = pairs.groupBy("value").agg(F.min("a").alias("b"), F.max("a").alias("last")).where("b <> last")
    return pairs.join(held.drop("last"), "value").where("a <> b").select("a", "b")


IDENTIFIER_COLUMNS = ("SSN", "DRIVERS", "PASSPORT")


def identity_links(records: DataFrame, key: str = "Id", identifiers=IDENTIFIER_COLUMNS) -> DataFrame:
    """Records with different ids sharing a non-empty identifier value, clustered transitively.

    Output: ``(Id, cluster_id, cluster_size)`` for clusters of two or more
    records; ``cluster_id`` is the smallest id of the cluster.
    """
    parts = None
    for c in identifiers:
        part = records.where(F.col(c).isNotNull() & (F.col(c) != "")).select(
            F.col(key).alias("node"), F.concat(F.lit(c + ":"), F.col(c)).alias("value"))
        parts = part if parts is None else parts.unionByName(part)
    comp = components(shared_value_edges(parts, "node", "value"))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    out = comp.join(sizes, "component").where(F.col("cluster_size") >= 2)
    return out.select(F.col("node").alias(key), F.col("component").alias("cluster_id"),
                      F.col("cluster_size").cast("bigint").alias("cluster_size"))
