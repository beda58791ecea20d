"""Connected components of a graph that may have any number of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.common import materialize


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """The component of every node of ``links`` (columns a, b): node and root, one of the
    component's nodes.

    Every round moves each node to its smallest neighbour and merges the nodes that meet,
    which leaves a smaller graph. Node numbers should be spread at random, like hashes;
    then a few rounds suffice. Each round's tables are stored, so none is computed twice
    and a lost executor costs its own tasks only.
    """
    both = links.select("a", "b").union(links.select(F.col("b"), F.col("a"))).where("a != b").distinct()
    edges = materialize(spark, both)
    labels = None
    while not edges.isEmpty():
        moves = edges.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("to"))
        moves = materialize(spark, moves.select(F.col("a").alias("from"), "to"))
        if labels is None:
            labels = moves.select(F.col("from").alias("node"), F.col("to").alias("root"))
        else:
            moved = F.coalesce("to", "root").alias("root")
            labels = materialize(spark, labels.join(moves, F.col("root") == F.col("from"), "left").select("node", moved))
        left = edges.join(moves, F.col("a") == F.col("from")).select(F.col("to").alias("a"), "b")
        both = left.join(moves, F.col("b") == F.col("from")).select("a", F.col("to").alias("b"))
        edges = materialize(spark, both.where("a != b").distinct())
    return labels if labels is not None else edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def with_smallest_ids(spark: SparkSession, named: DataFrame, roots: DataFrame) -> DataFrame:
    """Documents (doc_id, name and size n of their set) with the smallest id of their
    component: doc_id, n_shingles, component_id. ``roots`` (node, root) holds the sets that
    are connected with others. Empty sets are connected with nothing."""
    label = F.when(F.col("n") > 0, F.coalesce("root", "name"))
    named = named.join(roots, F.col("name") == F.col("node"), "left").select("doc_id", "n", label.alias("label"))
    smallest = named.where("label is not null").groupBy("label").agg(F.min("doc_id").alias("smallest"))
    grouped = named.join(materialize(spark, smallest), "label", "left")
    component = F.coalesce("smallest", "doc_id").alias("component_id")
    return grouped.select("doc_id", F.col("n").alias("n_shingles"), component)
