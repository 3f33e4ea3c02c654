"""Connected components of a graph, by repeatedly contracting it into stars.

Each round links every node straight to the smallest node around it, once for
its larger neighbours and once for its smaller ones (the alternating "large
star, small star" scheme).  Distances shrink by a constant factor each time, so
a chain of n nodes settles in about log(n) rounds, not n, and there is no limit
on the number of rounds: the loop ends when a round changes nothing.  All steps
are joins and ``min`` aggregations that Spark combines map-side; the links are
checkpointed every round in the session's checkpoint directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.relational import hot_keys, skew_split_join
from salesmart.sources.tables import checkpoint_root


def components_of_links(links: DataFrame) -> DataFrame:
    """Component of every linked node: ``(node, component)``, where ``component`` is its smallest node.

    ``links`` has columns ``a`` and ``b`` of one type; direction, repeats and
    self-links do not matter, and links with a NULL end are ignored.
    """
    checkpoint_root(links.sparkSession)
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = edges.distinct().checkpoint()
    state = _fingerprint(edges)
    while True:
        edges = _small_star(_large_star(edges)).checkpoint()
        settled, state = state, _fingerprint(edges)
        if settled == state:
            break
    members = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return members.unionByName(roots)


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node among it and all its neighbours.

    The centre of a finished star may hold most of the links; adaptive execution
    splits such a key's rows over several join tasks.
    """
    smallest = edges.groupBy("a").agg(F.min("b").alias("smallest"))
    return edges.join(smallest.withColumnRenamed("a", "b"), "b", "left").select(
        "a", F.coalesce("smallest", "b").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("smallest"))
    moved = edges.join(smallest, "a").where("b <> smallest").select(F.col("b").alias("a"), F.col("smallest").alias("b"))
    return moved.unionByName(smallest.withColumnRenamed("smallest", "b")).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    """Changes whenever the set of links does."""
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first())


def connected_components(memberships: DataFrame) -> DataFrame:
    """Component of every node, where nodes that share a group are linked: ``(node, component)``.

    ``memberships`` has columns ``node`` and ``group`` (both non-NULL; repeats
    are fine).  Members of a group are linked to its smallest member, never to
    each other, so a group of a million members means a million links.
    """
    checkpoint_root(memberships.sparkSession)
    members = memberships.select("node", "group").distinct().checkpoint()
    smallest = members.groupBy("group").agg(F.min("node").alias("smallest")).checkpoint()
    crowded = hot_keys(members, "group").checkpoint()
    links = skew_split_join(members, smallest, "group", "inner", hot=crowded).select(
        F.col("node").alias("a"), F.col("smallest").alias("b"))
    found = components_of_links(links)
    return members.select("node").distinct().join(found, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component"))
