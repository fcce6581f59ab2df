"""Connected components of large graphs, in rounds that grow with the logarithm of the longest chain.

Links are rewritten until every node points straight at the smallest node of
its component.  Each round first hands every node's larger neighbours to its
smallest neighbour, then does the same for its smaller neighbours; both steps
shorten chains by half and never add links.  No step gathers the neighbours of
one node: the smallest neighbour is a ``groupBy`` minimum that pre-aggregates
per task, and it is joined back to the links, where adaptive execution splits
hot nodes.  Each round is checkpointed to the shared checkpoint folder, which
cuts the lineage and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import checkpoint_root


def _point_to_smallest(links: DataFrame) -> DataFrame:
    """One round: links (a, b) become links to the smallest neighbour of ``a`` on either side."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
    larger = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
    least = larger.groupBy("a").agg(F.min("b").alias("low"))
    return (larger.join(least, "a")
            .select(F.explode(F.array(F.struct("a", F.col("low").alias("b")),
                                      F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("l"))
            .select("l.*").where("a > b").distinct())


def component_labels(links: DataFrame, left: str, right: str) -> DataFrame:
    """(``node``, ``component``) of every node with a link to a smaller node of its component.

    ``component`` is the smallest node of the component.  Nodes without a row
    are the smallest of their own component.  Null ends and self-links are
    ignored.  The loop runs over rounds, never over data.
    """
    checkpoint_root(links.sparkSession)
    current = (links.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b"))
               .where(F.col(left).isNotNull() & F.col(right).isNotNull()).where("a > b").distinct().checkpoint())

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    before = state(current)
    while before[0]:
        current = _point_to_smallest(current).checkpoint()
        after = state(current)
        if after == before:
            break
        before = after
    return current.select(F.col("a").alias("node"), F.col("b").alias("component"))


def connected_components(nodes: DataFrame, links: DataFrame, node: str, value: str) -> DataFrame:
    """Label every node with the smallest node it is tied to through shared values, transitively.

    ``nodes`` holds the distinct ``node`` ids; ``links`` holds (``node``,
    ``value``) pairs.  Every node of a value is linked to the smallest node of
    that value, so a value shared by n nodes gives n links, not n * n pairs.
    Returns ``node``, ``component``.
    """
    pairs = links.select(node, value).where(F.col(node).isNotNull() & F.col(value).isNotNull()).distinct()
    first = pairs.groupBy(value).agg(F.min(node).alias("first_node"), F.count("*").alias("n")).where("n > 1")
    labels = component_labels(pairs.join(first, value).select(node, "first_node"), node, "first_node")
    return (nodes.join(labels, nodes[node] == labels["node"], "left")
            .select(nodes[node], F.coalesce("component", nodes[node]).alias("component")))
