"""Connected components of a graph, with DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.session import written


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, label) for every node; ``label`` is the smallest node of its
    component. ``nodes`` has a column ``node``; ``edges`` has ``node`` and
    ``key``, and nodes that share a key are linked. Node values must be
    orderable (numbers, strings or structs).

    A key links its nodes to the smallest of them, so a key shared by a huge
    number of nodes gives one link for each.
    """
    first = edges.groupBy("key").agg(F.min("node").alias("first"))
    labels = linked_groups(edges.join(first, "key").select("node", "first"))
    return (nodes.select("node").distinct().join(labels, "node", "left")
            .select("node", F.coalesce("label", "node").alias("label")))


def linked_groups(links: DataFrame) -> DataFrame:
    """(node, label) for every node of `links`, whose two columns name the ends of each
    link; ``label`` is the smallest node of its component.

    Large-star and small-star steps alternate: nodes link to the smallest
    neighbour instead of to each other. Each round roughly halves the length
    of chains, so the number of rounds grows with its logarithm. A round has a few
    times as many rows as there are links at most, and is written to storage.
    """
    a, b = (F.col(c) for c in links.columns)
    edges = written(links.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
                    .distinct(), "links")
    state = None
    while True:
        smallest = edges.groupBy(F.col("high").alias("low")).agg(F.min("low").alias("m"))
        wide = edges.join(smallest, "low", "left").select("high", F.coalesce("m", "low").alias("low"))
        lowest = wide.groupBy("high").agg(F.min("low").alias("m"))
        edges = written(wide.join(lowest, "high").where(F.col("low") != F.col("m"))
                        .select(F.col("low").alias("high"), F.col("m").alias("low"))
                        .unionAll(lowest.select("high", F.col("m").alias("low"))).distinct(), "links")
        found = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first()
        if found == state:
            break
        state = found
    roots = edges.select(F.col("low").alias("node")).distinct()
    return (edges.select(F.col("high").alias("node"), F.col("low").alias("label"))
            .unionAll(roots.select("node", F.col("node").alias("label"))))
