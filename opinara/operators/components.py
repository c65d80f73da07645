"""Connected components of linked nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opinara.session import materialize


def link_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Label every linked node with the smallest node of its component.

    ``links`` holds undirected links between nodes ``a`` and ``b``. Every node points to
    a parent, at first itself. In each round a node and its parent adopt the smallest
    grandparent found over the node's links, and every node then points to its own
    grandparent. Trees merge and flatten together, so the number of rounds grows with
    the logarithm of the component's size, on long chains too. Rounds end when no
    pointer moves; each is checkpointed, which keeps plans short and lets a lost
    executor's work be read again.

    Returns ``node`` and ``component``, one row per node that has a link.
    """
    one_way = links.select(F.col(a).alias("u"), F.col(b).alias("v")).where("u <> v")
    edges = materialize(one_way.union(one_way.select("v", "u")).distinct())
    tree = materialize(edges.groupBy(F.col("u").alias("n")).agg(F.min("v").alias("v"))
                       .select("n", F.least("n", "v").alias("parent")))
    while True:
        up = tree.select(F.col("n").alias("parent"), F.col("parent").alias("grand"))
        tall = tree.join(up, "parent").select("n", "parent", "grand")
        seen = (edges.join(tall.select(F.col("n").alias("v"), F.col("grand").alias("offer")), "v")
                .groupBy(F.col("u").alias("n")).agg(F.min("offer").alias("offer")))
        offers = tall.join(seen, "n").select("n", "parent", F.least("grand", "offer").alias("offer"))
        best = (offers.select("n", "offer")
                .union(offers.select(F.col("parent").alias("n"), "offer"))
                .groupBy("n").agg(F.min("offer").alias("offer")))
        step = materialize(tree.join(best, "n")
                           .select("n", F.least("parent", "offer").alias("parent"), F.col("parent").alias("before")))
        tree = step.select("n", "parent")
        if not step.where("parent <> before").limit(1).count():
            return tree.select(F.col("n").alias("node"), F.col("parent").alias("component"))


def shared_key_components(nodes: DataFrame, memberships: DataFrame, node: str, key: str) -> DataFrame:
    """Label every node with the smallest node id of its component, where two nodes
    are linked when they carry the same ``key`` (directly or through other nodes).

    Each node of a key is linked to the key's smallest node only, so a key shared by
    millions of nodes costs one grouped minimum and as many links as it has nodes.

    Returns ``node`` and ``componente``.
    """
    own = memberships.select(F.col(node).alias("n"), F.col(key).alias("k")).where("n IS NOT NULL AND k IS NOT NULL")
    own = own.join(nodes.select(F.col(node).alias("n")), "n", "left_semi")
    hubs = own.groupBy("k").agg(F.min("n").alias("hub"))
    labels = link_components(own.join(hubs, "k"), "n", "hub")
    return (nodes.select(F.col(node).alias("n")).distinct()
            .join(labels, F.col("n") == F.col("node"), "left")
            .select(F.col("n").alias(node), F.coalesce("component", "n").alias("componente")))
